"""Analyses of push and pull-request facts over the whole span.

Every job here starts from the deduplicated facts of the raw documents (one
row per key, highest ``seq`` winning), so they agree with the fact tables a
full load would produce.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions import monday_of
from eventide.operators import top_k_per_group, union_padded
from eventide.plans.facts import pull_request_facts, pull_request_rows, push_facts, push_rows
from eventide.sources import read_event_docs


def _facts(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    docs = read_event_docs(spark, tables_dir)
    return push_facts(docs), pull_request_facts(docs)


def _both(pushes: DataFrame, prs: DataFrame) -> DataFrame:
    """Both fact kinds stacked, with push and pull-request markers."""
    return union_padded(
        pushes.select("created_at", "actor", "repo", "commit_count", F.lit(1).alias("_push")),
        prs.select("created_at", "actor", "repo", "action", F.lit(1).alias("_pr")),
    )


def _zero(column: str) -> F.Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast("long")


def weekly_retention(facts: DataFrame) -> DataFrame:
    """How many actors of each weekly cohort have a fact in each later week, quiet weeks included.

    ``facts`` need ``actor`` and ``created_at``. An actor's weeks are gathered as one set, combined
    before the shuffle; everything after that holds one row per cohort and week.
    """
    weeks = facts.groupBy("actor").agg(F.collect_set(monday_of(F.col("created_at"))).alias("_weeks"))
    active = weeks.select(F.array_min("_weeks").alias("cohort_week"), F.explode("_weeks").alias("_week")) \
        .groupBy("cohort_week", "_week").agg(F.count(F.lit(1)).alias("_active"))
    cohorts = active.groupBy("cohort_week").agg(
        F.map_from_entries(F.collect_list(F.struct("_week", "_active"))).alias("_by_week"),
        F.max("_week").alias("_last"))
    last = F.max("_last").over(Window.partitionBy())  # over one row per cohort
    grid = cohorts.withColumn("_last", last).select(
        "cohort_week", F.explode(F.expr("sequence(cohort_week, _last, interval 7 days)")).alias("activity_week"), "_by_week")
    return grid.select("cohort_week", "activity_week", F.col("_by_week")[F.col("cohort_week")].alias("cohort_actors"),
                       F.coalesce(F.col("_by_week")[F.col("activity_week")], F.lit(0)).alias("active_actors"))


def actor_weekly_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week of first activity, how many users were active again in each later week."""
    docs = read_event_docs(spark, tables_dir)
    # Facts that collapse on one key share actor and time, so the plain rows give the same weeks.
    return weekly_retention(push_rows(docs).select("actor", "created_at")
                            .union(pull_request_rows(docs).select("actor", "created_at")))


def actor_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per actor over the span: pushes, pull requests, commits, active days, repos, first and last."""
    pushes, prs = _facts(spark, tables_dir)
    return _both(pushes, prs).groupBy("actor").agg(
        _zero("_push").alias("pushes"),
        _zero("_pr").alias("pull_requests"),
        _zero("commit_count").alias("commits"),
        F.count_distinct(F.to_date("created_at")).alias("active_days"),
        F.count_distinct("repo").alias("repos"),
        F.min("created_at").alias("first_activity"),
        F.max("created_at").alias("last_activity"),
    )


def repository_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per repo over the span: pushes, commits, contributors, PRs opened and closed, activity."""
    pushes, prs = _facts(spark, tables_dir)
    facts = _both(pushes, prs)
    return facts.groupBy("repo").agg(
        _zero("_push").alias("pushes"),
        _zero("commit_count").alias("commits"),
        F.count_distinct(F.when(F.col("_push") == 1, F.col("actor"))).alias("contributors"),
        F.count(F.when(F.col("action") == "opened", 1)).alias("prs_opened"),
        F.count(F.when(F.col("action") == "closed", 1)).alias("prs_closed"),
        F.count_distinct(F.to_date("created_at")).alias("active_days"),
        F.max("created_at").alias("last_activity"),
    )


def commits_by_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pushes, commits and last push per repo and cleaned branch or tag."""
    pushes, _ = _facts(spark, tables_dir)
    return pushes.groupBy("repo", "ref").agg(
        F.count(F.lit(1)).alias("pushes"),
        F.sum("commit_count").cast("long").alias("commits"),
        F.max("created_at").alias("last_push"),
    )


def daily_top_actors(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` actors of each day by push plus pull-request facts."""
    pushes, prs = _facts(spark, tables_dir)
    per_day = (
        union_padded(pushes.select("created_at", "actor"), prs.select("created_at", "actor"))
        .groupBy(F.to_date("created_at").alias("event_date"), "actor")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    return top_k_per_group(per_day, ["event_date"], [F.desc("events"), F.asc("actor")], top) \
        .select("event_date", F.col("rank").cast("int").alias("rank"), "actor", "events")


def daily_top_repositories(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` repositories of each day by push facts."""
    pushes, _ = _facts(spark, tables_dir)
    per_day = pushes.groupBy(F.to_date("created_at").alias("event_date"), "repo").agg(
        F.count(F.lit(1)).alias("pushes"))
    return top_k_per_group(per_day, ["event_date"], [F.desc("pushes"), F.asc("repo")], top) \
        .select("event_date", F.col("rank").cast("int").alias("rank"), "repo", "pushes")


def pull_request_close_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pull request: first opening, first closing at or after it, and hours between.

    The opening time is a grouped minimum (combined before the shuffle); the
    closings are then joined to it by pull request, a join that adaptive
    execution can split when one pull request holds a large share of rows.
    """
    _, prs = _facts(spark, tables_dir)
    numbered = prs.where(F.col("pr_number").isNotNull())
    opened = (
        numbered.where(F.col("action") == "opened")
        .groupBy("repo", "pr_number").agg(F.min("created_at").alias("opened_at"))
    )
    first_close = (
        numbered.where(F.col("action") == "closed")
        .select("repo", "pr_number", F.col("created_at").alias("closed_at"))
        .join(opened, ["repo", "pr_number"])
        .where(F.col("closed_at") >= F.col("opened_at"))
        .groupBy("repo", "pr_number").agg(F.min("closed_at").alias("closed_at"))
    )
    return (
        opened.join(first_close, ["repo", "pr_number"], "left")
        .withColumn(
            "hours_to_close",
            F.timestamp_diff("SECOND", F.col("opened_at"), F.col("closed_at")) / F.lit(3600.0),
        )
        .select("repo", "pr_number", "opened_at", "closed_at", "hours_to_close")
    )


def new_contributors_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per repo and day, the actors pushing to the repo for the first time in the data."""
    pushes, _ = _facts(spark, tables_dir)
    return (
        pushes.groupBy("repo", "actor").agg(F.min("created_at").alias("first_push"))
        .groupBy(F.to_date("first_push").alias("event_date"), "repo")
        .agg(F.count(F.lit(1)).alias("new_contributors"))
    )


def weekly_user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User activity rolled up to calendar weeks starting on Monday."""
    pushes, prs = _facts(spark, tables_dir)
    return (
        _both(pushes, prs)
        .groupBy(F.to_date(F.date_trunc("week", F.col("created_at"))).alias("week_start"),
                 "actor")
        .agg(
            _zero("_push").alias("pushes"),
            _zero("_pr").alias("pull_requests"),
            _zero("commit_count").alias("commits"),
            F.count_distinct(F.to_date("created_at")).alias("active_days"),
        )
    )


def pull_request_daily_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pull-request facts per day and action, with distinct repos and actors."""
    _, prs = _facts(spark, tables_dir)
    return prs.groupBy(F.to_date("created_at").alias("event_date"), "action").agg(
        F.count(F.lit(1)).alias("facts"),
        F.count_distinct("repo").alias("repos"),
        F.count_distinct("actor").alias("actors"),
    )


def approx_unique_contributors(spark: SparkSession, tables_dir: str,
                               lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct pushers per repo and day from mergeable HLL sketches.

    The sketches can be stored per day and unioned over any span with
    ``hll_union_agg``; small groups are counted exactly by the sketch's
    coupon mode.
    """
    # copies of a fact change no distinct count, so nothing is deduplicated first
    pushes = push_rows(read_event_docs(spark, tables_dir))
    return pushes.groupBy(F.to_date("created_at").alias("event_date"), "repo").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("actor", lg_config_k)).alias(
            "contributors_estimate"))


def repository_weekly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per Monday week and repo: pushes, commits, distinct pushers, PRs opened and closed.

    Distinct pushers are counted over the week itself; summing the daily
    mart's ``unique_contributors`` would count a person once per active day.
    """
    pushes, prs = _facts(spark, tables_dir)
    facts = _both(pushes, prs)
    return facts.groupBy(
        F.to_date(F.date_trunc("week", F.col("created_at"))).alias("week_start"), "repo"
    ).agg(
        _zero("_push").alias("pushes"),
        _zero("commit_count").alias("commits"),
        F.count_distinct(F.when(F.col("_push") == 1, F.col("actor"))).alias("contributors"),
        F.count(F.when(F.col("action") == "opened", 1)).alias("prs_opened"),
        F.count(F.when(F.col("action") == "closed", 1)).alias("prs_closed"),
    )


def daily_contributor_sketches(pushes: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """One HLL sketch of pushing actors per (day, repo), small enough to store beside the mart."""
    return pushes.groupBy(F.to_date("created_at").alias("event_date"), "repo").agg(
        F.hll_sketch_agg("actor", lg_config_k).alias("contributors_sketch"))


SKETCH_COLUMNS = ["repo", "contributors_sketch", "event_date"]


def publish_contributor_sketches(spark: SparkSession, pushes: DataFrame, path: str,
                                 days: list[dt.date]) -> list:
    """Store the daily contributor sketches of ``days`` in a date-partitioned table at ``path``.

    Days are replaced whole, like the marts, so the table can be refreshed
    alongside them; returns the days that got rows.
    """
    from eventide.plans.marts import facts_on_days
    from eventide.sources.tables import replace_partitions

    rows = daily_contributor_sketches(facts_on_days(pushes, min(days), max(days), days))
    return replace_partitions(spark, rows, path, SKETCH_COLUMNS, "event_date", days)


def contributors_from_sketches(spark: SparkSession, path: str, first: dt.date,
                               last: dt.date) -> DataFrame:
    """Estimated distinct pushers per repo over ``[first, last]`` from the stored sketches."""
    sketches = spark.read.parquet(path).where(F.col("event_date").between(F.lit(first),
                                                                          F.lit(last)))
    return sketches.groupBy("repo").agg(
        F.hll_sketch_estimate(F.hll_union_agg("contributors_sketch")).alias(
            "contributors_estimate"))


def repository_contributors_over_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct pushers per repo over the whole span, merged from daily sketches.

    Daily sketches are unioned per repo instead of rescanning the facts, so a
    dashboard can answer any span from one small row per day and repo.
    """
    pushes = push_rows(read_event_docs(spark, tables_dir))
    return daily_contributor_sketches(pushes).groupBy("repo").agg(
        F.min("event_date").alias("first_day"),
        F.max("event_date").alias("last_day"),
        F.hll_sketch_estimate(F.hll_union_agg("contributors_sketch")).alias(
            "contributors_estimate"),
    )


# What these analyses return, stated in DuckDB SQL; each reads the facts
# through the same statements as the extraction.
def _facts_sql() -> str:
    from eventide.plans.facts import PULL_REQUEST_EVENTS_EXTRACT_SQL, PUSH_EVENTS_EXTRACT_SQL
    return (f"WITH push_facts AS ({PUSH_EVENTS_EXTRACT_SQL}), "
            f"pr_facts AS ({PULL_REQUEST_EVENTS_EXTRACT_SQL}) ")


ACTOR_ACTIVITY_SUMMARY_SQL = _facts_sql() + """
, p AS (SELECT actor, count(*) AS pushes, sum(commit_count) AS commits FROM push_facts GROUP BY actor)
, r AS (SELECT actor, count(*) AS pull_requests FROM pr_facts GROUP BY actor)
, b AS (SELECT actor, repo, created_at FROM push_facts UNION ALL SELECT actor, repo, created_at FROM pr_facts)
, d AS (SELECT actor, count(DISTINCT CAST(created_at AS DATE)) AS active_days,
               count(DISTINCT repo) AS repos, min(created_at) AS first_activity,
               max(created_at) AS last_activity FROM b GROUP BY actor)
SELECT d.actor, coalesce(p.pushes, 0) AS pushes, coalesce(r.pull_requests, 0) AS pull_requests,
       CAST(coalesce(p.commits, 0) AS BIGINT) AS commits, d.active_days, d.repos,
       d.first_activity, d.last_activity
FROM d LEFT JOIN p ON d.actor = p.actor LEFT JOIN r ON d.actor = r.actor
"""

REPOSITORY_ACTIVITY_SUMMARY_SQL = _facts_sql() + """
, p AS (SELECT repo, count(*) AS pushes, sum(commit_count) AS commits,
               count(DISTINCT actor) AS contributors FROM push_facts GROUP BY repo)
, r AS (SELECT repo, count(*) FILTER (WHERE action = 'opened') AS prs_opened,
               count(*) FILTER (WHERE action = 'closed') AS prs_closed FROM pr_facts GROUP BY repo)
, b AS (SELECT repo, created_at FROM push_facts UNION ALL SELECT repo, created_at FROM pr_facts)
, d AS (SELECT repo, count(DISTINCT CAST(created_at AS DATE)) AS active_days,
               max(created_at) AS last_activity FROM b GROUP BY repo)
SELECT d.repo, coalesce(p.pushes, 0) AS pushes, CAST(coalesce(p.commits, 0) AS BIGINT) AS commits,
       coalesce(p.contributors, 0) AS contributors, coalesce(r.prs_opened, 0) AS prs_opened,
       coalesce(r.prs_closed, 0) AS prs_closed, d.active_days, d.last_activity
FROM d LEFT JOIN p ON d.repo = p.repo LEFT JOIN r ON d.repo = r.repo
"""

COMMITS_BY_BRANCH_SQL = _facts_sql() + """
SELECT repo, ref, count(*) AS pushes, CAST(sum(commit_count) AS BIGINT) AS commits,
       max(created_at) AS last_push
FROM push_facts GROUP BY repo, ref
"""

DAILY_TOP_ACTORS_SQL = _facts_sql() + """
, c AS (SELECT CAST(created_at AS DATE) AS event_date, actor, count(*) AS events
        FROM (SELECT created_at, actor FROM push_facts UNION ALL SELECT created_at, actor FROM pr_facts)
        GROUP BY ALL)
SELECT event_date, rank, actor, events FROM (
  SELECT event_date, CAST(row_number() OVER (PARTITION BY event_date ORDER BY events DESC, actor)
         AS INTEGER) AS rank, actor, events FROM c)
WHERE rank <= 10
"""

DAILY_TOP_REPOSITORIES_SQL = _facts_sql() + """
, c AS (SELECT CAST(created_at AS DATE) AS event_date, repo, count(*) AS pushes
        FROM push_facts GROUP BY ALL)
SELECT event_date, rank, repo, pushes FROM (
  SELECT event_date, CAST(row_number() OVER (PARTITION BY event_date ORDER BY pushes DESC, repo)
         AS INTEGER) AS rank, repo, pushes FROM c)
WHERE rank <= 10
"""

PULL_REQUEST_CLOSE_TIMES_SQL = _facts_sql() + """
, o AS (SELECT repo, pr_number, min(created_at) AS opened_at FROM pr_facts
        WHERE action = 'opened' AND pr_number IS NOT NULL GROUP BY ALL)
SELECT o.repo, o.pr_number, o.opened_at, c.closed_at,
       epoch(c.closed_at - o.opened_at) / 3600.0 AS hours_to_close
FROM o LEFT JOIN LATERAL (
  SELECT min(created_at) AS closed_at FROM pr_facts f
  WHERE f.repo = o.repo AND f.pr_number = o.pr_number AND f.action = 'closed'
    AND f.created_at >= o.opened_at) c ON true
"""

NEW_CONTRIBUTORS_PER_DAY_SQL = _facts_sql() + """
SELECT CAST(first_push AS DATE) AS event_date, repo, count(*) AS new_contributors
FROM (SELECT repo, actor, min(created_at) AS first_push FROM push_facts GROUP BY ALL)
GROUP BY ALL
"""

WEEKLY_USER_ACTIVITY_SQL = _facts_sql() + """
, b AS (SELECT created_at, actor, commit_count, 1 AS is_push, 0 AS is_pr FROM push_facts
        UNION ALL SELECT created_at, actor, NULL, 0, 1 FROM pr_facts)
SELECT CAST(date_trunc('week', created_at) AS DATE) AS week_start, actor,
       CAST(sum(is_push) AS BIGINT) AS pushes, CAST(sum(is_pr) AS BIGINT) AS pull_requests,
       CAST(coalesce(sum(commit_count), 0) AS BIGINT) AS commits,
       count(DISTINCT CAST(created_at AS DATE)) AS active_days
FROM b GROUP BY ALL
"""

PULL_REQUEST_DAILY_ACTIONS_SQL = _facts_sql() + """
SELECT CAST(created_at AS DATE) AS event_date, action, count(*) AS facts,
       count(DISTINCT repo) AS repos, count(DISTINCT actor) AS actors
FROM pr_facts GROUP BY ALL
"""

REPOSITORY_WEEKLY_STATS_SQL = _facts_sql() + """
, b AS (SELECT created_at, repo, actor, commit_count, 1 AS is_push, NULL AS action FROM push_facts
        UNION ALL SELECT created_at, repo, actor, NULL, 0, action FROM pr_facts)
SELECT CAST(date_trunc('week', created_at) AS DATE) AS week_start, repo,
       CAST(sum(is_push) AS BIGINT) AS pushes,
       CAST(coalesce(sum(commit_count), 0) AS BIGINT) AS commits,
       count(DISTINCT actor) FILTER (WHERE is_push = 1) AS contributors,
       count(*) FILTER (WHERE action = 'opened') AS prs_opened,
       count(*) FILTER (WHERE action = 'closed') AS prs_closed
FROM b GROUP BY ALL
"""

ACTOR_WEEKLY_RETENTION_SQL = """
WITH f AS (
  SELECT DISTINCT actor.login AS actor, CAST(date_trunc('week', CAST(substr(created_at, 1, 19) AS TIMESTAMP)) AS DATE) AS w
  FROM event_docs
  WHERE type IN ('PushEvent', 'PullRequestEvent') AND created_at IS NOT NULL
    AND actor.login IS NOT NULL AND repo.name IS NOT NULL
), c AS (SELECT actor, min(w) AS c FROM f GROUP BY actor),
g AS (SELECT c, count(*) AS n, unnest(generate_series(c, (SELECT max(w) FROM f), INTERVAL 7 DAY)) AS w FROM c GROUP BY c)
SELECT g.c AS cohort_week, CAST(g.w AS DATE) AS activity_week, any_value(g.n) AS cohort_actors, count(f.actor) AS active_actors
FROM g JOIN c ON c.c = g.c LEFT JOIN f ON f.actor = c.actor AND f.w = g.w
GROUP BY g.c, g.w
"""

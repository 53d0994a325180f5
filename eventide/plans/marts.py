"""Daily marts built from the fact tables and published one day at a time.

``user_activity`` has one row per (day, actor) and ``repository_stats`` one
row per (day, repo). A measure with no underlying fact is NULL, not 0: an
actor with only pull requests has a NULL ``push_count``, and a repo with only
pull requests a NULL ``unique_contributors``. ``last_pr_*_number`` is the
highest number among the day's opened (or closed) pull requests, not the
number of the latest one.

Both marts union the two fact tables and aggregate once, so partial
aggregation runs before the shuffle on (day, key). Publishing stages the new
rows apart from the published table and swaps whole days in; an empty day
still clears the day's old rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import ntz, to_int
from eventide.operators import union_padded
from eventide.schemas import (
    REPOSITORY_STATS_COLUMNS,
    REPOSITORY_STATS_SCHEMA,
    TABLE_SCHEMAS,
    USER_ACTIVITY_COLUMNS,
    USER_ACTIVITY_SCHEMA,
)
from eventide.session import job_folder
from eventide.sources import read_table
from eventide.sources.tables import (
    ensure_table,
    read_parquet,
    read_published,
    replace_partitions,
)

# Span of the scheduled runs, first and last day inclusive.
SPAN_FIRST_DAY = dt.date(2015, 1, 1)
SPAN_LAST_DAY = dt.date(2015, 1, 28)
# Day rebuilt by the single-day jobs.
DEFAULT_DAY = dt.date(2015, 1, 6)


def days_between(first: dt.date, last: dt.date) -> list[dt.date]:
    """Every day from ``first`` to ``last`` inclusive."""
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def facts_on_days(facts: DataFrame, first: dt.date, last: dt.date,
                  days: Sequence[dt.date] | None = None) -> DataFrame:
    """Facts with ``first <= created_at < last + 1 day``, and on ``days`` when given.

    The time range reaches the Parquet scan; when the facts carry an
    ``event_date`` or ``event_hour`` partition column, partitions are pruned
    to those days, so refreshing a few scattered days reads only them.
    """
    start = dt.datetime.combine(first, dt.time())
    end = dt.datetime.combine(last + dt.timedelta(days=1), dt.time())
    bounded = facts.where((F.col("created_at") >= ntz(start)) & (F.col("created_at") < ntz(end)))
    if "event_date" in facts.columns:
        bounded = bounded.where(F.col("event_date").between(F.lit(first), F.lit(last)))
    if "event_hour" in facts.columns:
        bounded = bounded.where(F.col("event_hour").between(
            F.lit(f"{first.isoformat()}T00"), F.lit(f"{last.isoformat()}T23")))
    if days is not None and len(set(days)) < (last - first).days + 1:
        wanted = [F.lit(d) for d in sorted(set(days))]
        if "event_date" in facts.columns:
            day = F.col("event_date")
        elif "event_hour" in facts.columns:
            day = F.to_date(F.substring("event_hour", 1, 10))
        else:
            day = F.to_date("created_at")
        bounded = bounded.where(day.isin(*wanted))
    return bounded


def user_activity(pushes: DataFrame, prs: DataFrame) -> DataFrame:
    """Per day and actor: pushes, pull-request events of any action, commits, latest time."""
    facts = union_padded(
        pushes.select("created_at", "actor", "commit_count", F.lit(1).alias("_push")),
        prs.select("created_at", "actor", F.lit(1).alias("_pr")),
    )
    return (
        facts.groupBy(F.to_date("created_at").alias("event_date"), "actor")
        .agg(
            to_int(F.sum("_push"), "push_count").alias("push_count"),
            to_int(F.sum("_pr"), "pr_count").alias("pr_count"),
            to_int(F.sum("commit_count"), "total_commits").alias("total_commits"),
            F.max("created_at").alias("last_activity"),
        )
        .select(*USER_ACTIVITY_COLUMNS)
    )


def repository_stats(pushes: DataFrame, prs: DataFrame) -> DataFrame:
    """Per day and repo: push totals and distinct pushers, then opened and closed PR stats."""
    facts = union_padded(
        pushes.select("created_at", "repo", "actor", "commit_count", F.lit(True).alias("_push")),
        prs.select("created_at", "repo", "pr_number", "action"),
    )
    push = F.col("_push")
    opened = F.col("action") == "opened"
    closed = F.col("action") == "closed"
    return (
        facts.groupBy(F.to_date("created_at").alias("event_date"), "repo")
        .agg(
            to_int(F.sum(F.when(push, 1)), "total_pushes").alias("total_pushes"),
            to_int(F.sum(F.when(push, F.col("commit_count"))), "total_commits")
            .alias("total_commits"),
            F.max(F.when(push, F.col("created_at"))).alias("last_push"),
            to_int(F.nullif(F.count_distinct(F.when(push, F.col("actor"))), F.lit(0)),
                   "unique_contributors").alias("unique_contributors"),
            to_int(F.sum(F.when(opened, 1)), "total_pr_opened").alias("total_pr_opened"),
            F.max(F.when(opened, F.col("pr_number"))).alias("last_pr_opened_number"),
            F.max(F.when(opened, F.col("created_at"))).alias("last_pr_opened_at"),
            to_int(F.sum(F.when(closed, 1)), "total_pr_closed").alias("total_pr_closed"),
            F.max(F.when(closed, F.col("pr_number"))).alias("last_pr_closed_number"),
            F.max(F.when(closed, F.col("created_at"))).alias("last_pr_closed_at"),
        )
        .select(*REPOSITORY_STATS_COLUMNS)
    )


MART_BUILDERS = {
    "user_activity": (user_activity, USER_ACTIVITY_COLUMNS, USER_ACTIVITY_SCHEMA),
    "repository_stats": (repository_stats, REPOSITORY_STATS_COLUMNS, REPOSITORY_STATS_SCHEMA),
}


def build_days(mart: str, pushes: DataFrame, prs: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """The rows of a mart on ``days``, built from the facts as they stand in one aggregation."""
    first, last = min(days), max(days)
    rows = MART_BUILDERS[mart][0](facts_on_days(pushes, first, last, days), facts_on_days(prs, first, last, days))
    return rows.where(F.col("event_date").isin(*[F.lit(d) for d in days]))


def refresh_days(spark: SparkSession, mart: str, pushes: DataFrame, prs: DataFrame,
                 mart_path: str, days: Sequence[dt.date]) -> list:
    """Rebuild ``days`` of a mart from the facts as they stand and publish them.

    All days are built in one aggregation; days without facts are cleared.
    """
    if not days:
        return []
    return replace_partitions(spark, build_days(mart, pushes, prs, days), mart_path, MART_BUILDERS[mart][1],
                              "event_date", days)


def ensure_mart(spark: SparkSession, mart: str, path: str, seed: DataFrame | None = None) -> None:
    """Create the mart at ``path`` if missing, starting from ``seed`` rows when given."""
    _, columns, schema = MART_BUILDERS[mart]
    ensure_table(spark, path, schema, "event_date",
                 seed.select(*columns) if seed is not None else None)


def mart_row_counts(spark: SparkSession, paths: dict[str, str], label: str = "mart") -> DataFrame:
    """Rows per (mart, event_date) of published marts."""
    return union_padded(*[
        read_parquet(spark, path, TABLE_SCHEMAS[name]).groupBy("event_date").count()
        .select(F.lit(name).alias(label), "event_date", F.col("count").alias("row_count"))
        for name, path in paths.items()
    ])


def _stored_facts(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return (read_table(spark, tables_dir, "dwh_push_events"),
            read_table(spark, tables_dir, "dwh_pull_request_events"))


def _published_marts(spark: SparkSession, tables_dir: str, job: str, target: str | None,
                     marts: Sequence[str] = tuple(MART_BUILDERS)) -> dict[str, str]:
    """Paths of the marts a job works on; a mart missing there starts from the stored one."""
    folder = job_folder(spark, job, target)
    paths = {mart: f"{folder}/{mart}" for mart in marts}
    for mart, path in paths.items():
        ensure_mart(spark, mart, path, read_table(spark, tables_dir, f"dm_{mart}"))
    return paths


def _refreshed_mart(spark: SparkSession, tables_dir: str, mart: str, job: str,
                    days: Sequence[dt.date], target: str | None) -> DataFrame:
    """A whole mart after ``days`` were rebuilt from the stored facts."""
    pushes, prs = _stored_facts(spark, tables_dir)
    path = _published_marts(spark, tables_dir, job, target, [mart])[mart]
    refresh_days(spark, mart, pushes, prs, path, days)
    return read_published(spark, path, MART_BUILDERS[mart][1], TABLE_SCHEMAS[mart])


def user_activity_daily_refresh(spark: SparkSession, tables_dir: str,
                                day: dt.date = DEFAULT_DAY,
                                target: str | None = None) -> DataFrame:
    """Rebuild one day of the per-user mart from the stored facts and publish it."""
    return _refreshed_mart(spark, tables_dir, "user_activity", "user_activity_refresh", [day], target)


def repository_stats_daily_refresh(spark: SparkSession, tables_dir: str,
                                   day: dt.date = DEFAULT_DAY,
                                   target: str | None = None) -> DataFrame:
    """Rebuild one day of the per-repository mart from the stored facts and publish it."""
    return _refreshed_mart(spark, tables_dir, "repository_stats", "repository_stats_refresh", [day], target)


def user_activity_backfill(spark: SparkSession, tables_dir: str,
                           first: dt.date = SPAN_FIRST_DAY,
                           last: dt.date = SPAN_LAST_DAY,
                           target: str | None = None) -> DataFrame:
    """Rebuild and publish every day of the span in the per-user mart."""
    return _refreshed_mart(spark, tables_dir, "user_activity", "user_activity_backfill",
                           days_between(first, last), target)


def repository_stats_backfill(spark: SparkSession, tables_dir: str,
                              first: dt.date = SPAN_FIRST_DAY,
                              last: dt.date = SPAN_LAST_DAY,
                              target: str | None = None) -> DataFrame:
    """Rebuild and publish every day of the span in the per-repository mart."""
    return _refreshed_mart(spark, tables_dir, "repository_stats", "repository_stats_backfill",
                           days_between(first, last), target)


def marts_daily(spark: SparkSession, tables_dir: str, day: dt.date = DEFAULT_DAY,
                target: str | None = None) -> DataFrame:
    """The daily mart job: rebuild one day in both marts and report rows per published day."""
    pushes, prs = _stored_facts(spark, tables_dir)
    paths = _published_marts(spark, tables_dir, "marts_daily", target)
    for mart, path in paths.items():
        refresh_days(spark, mart, pushes, prs, path, [day])
    return mart_row_counts(spark, paths)


def pending_mart_days(task_runs: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Days of the span with no successful mart build in the run log."""
    built = (
        task_runs.where((F.col("dag_id") == "marts_daily") & (F.col("task_id") == "build_marts")
                        & (F.col("state") == "success"))
        .select(F.to_date("data_interval_start").alias("event_date"),
                F.col("data_interval_start"))
        .where(F.col("data_interval_start") == F.col("event_date").cast("timestamp_ntz"))
        .select("event_date")
    )
    span = task_runs.sparkSession.createDataFrame(
        [(d,) for d in days_between(first, last)], "event_date date")
    return span.join(built, "event_date", "left_anti")


def marts_catchup_after_stop(spark: SparkSession, tables_dir: str,
                             first: dt.date = SPAN_FIRST_DAY,
                             last: dt.date = SPAN_LAST_DAY,
                             target: str | None = None) -> DataFrame:
    """Rebuild and publish every day whose mart build never succeeded; report each one."""
    runs = read_table(spark, tables_dir, "task_runs")
    pending = sorted(r[0] for r in pending_mart_days(runs, first, last).collect())
    pushes, prs = _stored_facts(spark, tables_dir)
    report = []
    for mart, path in _published_marts(spark, tables_dir, "marts_catchup", target).items():
        refresh_days(spark, mart, pushes, prs, path, pending)
        report.append(_rows_on_days(spark, path, mart, pending))
    return union_padded(*report)


def _rows_on_days(spark: SparkSession, path: str, mart: str, days: Sequence[dt.date]) -> DataFrame:
    """Rows per requested day of a published mart, 0 for a day without rows."""
    wanted = spark.createDataFrame([(d,) for d in days], "event_date date")
    counts = read_parquet(spark, path, TABLE_SCHEMAS[mart]).where(F.col("event_date").isin(*[F.lit(d) for d in days]))
    counts = counts.groupBy("event_date").count()
    return wanted.join(counts, "event_date", "left").select(
        F.lit(mart).alias("mart"), "event_date",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("row_count"))


# The published mart after a one-day refresh, stated in DuckDB SQL. The new
# day is built with full outer joins so the statement does not mirror the
# union-and-aggregate plan.
USER_ACTIVITY_DAILY_REFRESH_SQL = """
WITH p AS (
  SELECT actor, count(*) AS push_count, sum(commit_count) AS total_commits,
         max(created_at) AS last_push
  FROM dwh_push_events
  WHERE created_at >= TIMESTAMP '2015-01-06' AND created_at < TIMESTAMP '2015-01-07'
  GROUP BY actor
), r AS (
  SELECT actor, count(*) AS pr_count, max(created_at) AS last_pr
  FROM dwh_pull_request_events
  WHERE created_at >= TIMESTAMP '2015-01-06' AND created_at < TIMESTAMP '2015-01-07'
  GROUP BY actor
)
SELECT DATE '2015-01-06' AS event_date, coalesce(p.actor, r.actor) AS actor,
       CAST(p.push_count AS INTEGER) AS push_count, CAST(r.pr_count AS INTEGER) AS pr_count,
       CAST(p.total_commits AS INTEGER) AS total_commits,
       greatest(p.last_push, r.last_pr) AS last_activity
FROM p FULL OUTER JOIN r ON p.actor = r.actor
UNION ALL
SELECT event_date, actor, push_count, pr_count, total_commits, last_activity
FROM dm_user_activity WHERE event_date <> DATE '2015-01-06'
"""

REPOSITORY_STATS_DAILY_REFRESH_SQL = """
WITH p AS (
  SELECT repo, count(*) AS total_pushes, sum(commit_count) AS total_commits,
         max(created_at) AS last_push, count(DISTINCT actor) AS unique_contributors
  FROM dwh_push_events
  WHERE created_at >= TIMESTAMP '2015-01-06' AND created_at < TIMESTAMP '2015-01-07'
  GROUP BY repo
), o AS (
  SELECT repo, count(*) AS n, max(pr_number) AS num, max(created_at) AS at
  FROM dwh_pull_request_events
  WHERE created_at >= TIMESTAMP '2015-01-06' AND created_at < TIMESTAMP '2015-01-07'
    AND action = 'opened'
  GROUP BY repo
), c AS (
  SELECT repo, count(*) AS n, max(pr_number) AS num, max(created_at) AS at
  FROM dwh_pull_request_events
  WHERE created_at >= TIMESTAMP '2015-01-06' AND created_at < TIMESTAMP '2015-01-07'
    AND action = 'closed'
  GROUP BY repo
), any_pr AS (
  SELECT DISTINCT repo FROM dwh_pull_request_events
  WHERE created_at >= TIMESTAMP '2015-01-06' AND created_at < TIMESTAMP '2015-01-07'
), repos AS (
  SELECT repo FROM p UNION SELECT repo FROM any_pr
)
SELECT DATE '2015-01-06' AS event_date, repos.repo,
       CAST(p.total_pushes AS INTEGER) AS total_pushes,
       CAST(p.total_commits AS INTEGER) AS total_commits, p.last_push,
       CAST(p.unique_contributors AS INTEGER) AS unique_contributors,
       CAST(o.n AS INTEGER) AS total_pr_opened, o.num AS last_pr_opened_number,
       o.at AS last_pr_opened_at,
       CAST(c.n AS INTEGER) AS total_pr_closed, c.num AS last_pr_closed_number,
       c.at AS last_pr_closed_at
FROM repos LEFT JOIN p ON repos.repo = p.repo
LEFT JOIN o ON repos.repo = o.repo LEFT JOIN c ON repos.repo = c.repo
UNION ALL
SELECT * FROM dm_repository_stats WHERE event_date <> DATE '2015-01-06'
"""


def user_days_sql(pushes: str, prs: str, first: str, end: str) -> str:
    """DuckDB statement of the per-user rows of every day in ``[first, end)``.

    ``pushes`` and ``prs`` name tables or CTEs of facts. Written with a full
    outer join, independent of the union-and-aggregate plan.
    """
    where = f"created_at >= TIMESTAMP '{first}' AND created_at < TIMESTAMP '{end}'"
    return f"""
SELECT coalesce(p.d, r.d) AS event_date, coalesce(p.actor, r.actor) AS actor,
       CAST(p.n AS INTEGER) AS push_count, CAST(r.n AS INTEGER) AS pr_count,
       CAST(p.c AS INTEGER) AS total_commits, greatest(p.t, r.t) AS last_activity
FROM (SELECT CAST(created_at AS DATE) AS d, actor, count(*) AS n, sum(commit_count) AS c,
             max(created_at) AS t FROM {pushes} WHERE {where} GROUP BY ALL) p
FULL OUTER JOIN (SELECT CAST(created_at AS DATE) AS d, actor, count(*) AS n,
                        max(created_at) AS t FROM {prs} WHERE {where} GROUP BY ALL) r
  ON p.d = r.d AND p.actor = r.actor
"""


def repo_days_sql(pushes: str, prs: str, first: str, end: str) -> str:
    """DuckDB statement of the per-repository rows of every day in ``[first, end)``."""
    where = f"created_at >= TIMESTAMP '{first}' AND created_at < TIMESTAMP '{end}'"
    return f"""
SELECT k.d AS event_date, k.repo,
       CAST(p.n AS INTEGER) AS total_pushes, CAST(p.c AS INTEGER) AS total_commits,
       p.t AS last_push, CAST(p.u AS INTEGER) AS unique_contributors,
       CAST(o.n AS INTEGER) AS total_pr_opened, o.num AS last_pr_opened_number,
       o.t AS last_pr_opened_at,
       CAST(c.n AS INTEGER) AS total_pr_closed, c.num AS last_pr_closed_number,
       c.t AS last_pr_closed_at
FROM (SELECT DISTINCT CAST(created_at AS DATE) AS d, repo FROM {pushes} WHERE {where}
      UNION SELECT DISTINCT CAST(created_at AS DATE), repo FROM {prs} WHERE {where}) k
LEFT JOIN (SELECT CAST(created_at AS DATE) AS d, repo, count(*) AS n, sum(commit_count) AS c,
                  max(created_at) AS t, count(DISTINCT actor) AS u
           FROM {pushes} WHERE {where} GROUP BY ALL) p ON p.d = k.d AND p.repo = k.repo
LEFT JOIN (SELECT CAST(created_at AS DATE) AS d, repo, count(*) AS n, max(pr_number) AS num,
                  max(created_at) AS t
           FROM {prs} WHERE {where} AND action = 'opened' GROUP BY ALL) o
  ON o.d = k.d AND o.repo = k.repo
LEFT JOIN (SELECT CAST(created_at AS DATE) AS d, repo, count(*) AS n, max(pr_number) AS num,
                  max(created_at) AS t
           FROM {prs} WHERE {where} AND action = 'closed' GROUP BY ALL) c
  ON c.d = k.d AND c.repo = k.repo
"""


SPAN_SQL = ("2015-01-01", "2015-01-29")

USER_ACTIVITY_BACKFILL_SQL = (
    user_days_sql("dwh_push_events", "dwh_pull_request_events", *SPAN_SQL)
    + " UNION ALL SELECT * FROM dm_user_activity "
      "WHERE event_date NOT BETWEEN DATE '2015-01-01' AND DATE '2015-01-28'"
)

REPOSITORY_STATS_BACKFILL_SQL = (
    repo_days_sql("dwh_push_events", "dwh_pull_request_events", *SPAN_SQL)
    + " UNION ALL SELECT * FROM dm_repository_stats "
      "WHERE event_date NOT BETWEEN DATE '2015-01-01' AND DATE '2015-01-28'"
)

MARTS_DAILY_SQL = f"""
SELECT 'user_activity' AS mart, event_date, count(*) AS row_count
FROM ({USER_ACTIVITY_DAILY_REFRESH_SQL}) GROUP BY ALL
UNION ALL
SELECT 'repository_stats', event_date, count(*)
FROM ({REPOSITORY_STATS_DAILY_REFRESH_SQL}) GROUP BY ALL
"""

MARTS_CATCHUP_AFTER_STOP_SQL = f"""
WITH days AS (
  SELECT CAST(range AS DATE) AS d
  FROM range(TIMESTAMP '2015-01-01', TIMESTAMP '2015-01-29', INTERVAL 1 DAY)
), built AS (
  SELECT DISTINCT CAST(data_interval_start AS DATE) AS d FROM task_runs
  WHERE dag_id = 'marts_daily' AND task_id = 'build_marts' AND state = 'success'
    AND data_interval_start = CAST(CAST(data_interval_start AS DATE) AS TIMESTAMP)
), pending AS (SELECT d FROM days WHERE d NOT IN (SELECT d FROM built)),
u AS ({user_days_sql("dwh_push_events", "dwh_pull_request_events", *SPAN_SQL)}),
r AS ({repo_days_sql("dwh_push_events", "dwh_pull_request_events", *SPAN_SQL)})
SELECT 'user_activity' AS mart, p.d AS event_date, count(u.actor) AS row_count
FROM pending p LEFT JOIN u ON u.event_date = p.d GROUP BY ALL
UNION ALL
SELECT 'repository_stats', p.d, count(r.repo)
FROM pending p LEFT JOIN r ON r.event_date = p.d GROUP BY ALL
"""

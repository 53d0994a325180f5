"""Data-quality checks on stored facts, published marts and the natural key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import event_time
from eventide.operators import union_padded
from eventide.plans.facts import (
    FACT_TYPES,
    is_broken,
    pull_request_facts,
    push_facts,
)
from eventide.schemas import FACT_KEY
from eventide.sources import read_event_docs, read_table

FACT_TABLE_SOURCES = {
    "push_events": "dwh_push_events",
    "pull_request_events": "dwh_pull_request_events",
}


def contract_violations(facts: DataFrame, table_name: str) -> DataFrame:
    """Rows with a NULL key column, and keys held by more than one row (each counted once)."""
    null_key = F.col("created_at").isNull() | F.col("actor").isNull() | F.col("repo").isNull()
    nulls = facts.agg(F.count(F.when(null_key, 1)).alias("violations")).select(
        F.lit(table_name).alias("table_name"), F.lit("null_key").alias("rule"), "violations")
    repeated = (
        facts.where(~null_key).groupBy(*FACT_KEY).count().where("count > 1")
        .agg(F.count(F.lit(1)).alias("violations"))
        .select(F.lit(table_name).alias("table_name"), F.lit("duplicate_key").alias("rule"),
                "violations")
    )
    return nulls.unionByName(repeated)


def fact_contract_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both stored fact tables against their contract; four rows, one per table and rule."""
    checks = union_padded(*[
        contract_violations(read_table(spark, tables_dir, source), name)
        for name, source in FACT_TABLE_SOURCES.items()
    ])
    return checks.withColumn("passed", F.col("violations") == 0)


def natural_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact keys that distinct events collapse onto, and the ``seq`` whose row is kept."""
    docs = read_event_docs(spark, tables_dir)
    return (
        docs.where(F.col("type").isin(*FACT_TYPES) & F.col("created_at").isNotNull()
                   & ~is_broken())
        .groupBy(
            F.col("type").alias("event_type"),
            event_time(F.col("created_at")).alias("created_at"),
            F.col("actor.login").alias("actor"),
            F.col("repo.name").alias("repo"),
        )
        .agg(F.count_distinct("id").alias("documents"), F.max("seq").alias("winner_seq"))
        .where(F.col("documents") >= 2)
    )


def _same(left: str, right: str) -> Column:
    return F.col(left).eqNullSafe(F.col(right))


def upsert_changes(incoming: DataFrame, stored: DataFrame, values: list[str]) -> DataFrame:
    """What upserting ``incoming`` onto ``stored`` would do, per day and kind of change."""
    new = incoming.select(*FACT_KEY, *[F.col(v).alias(f"_new_{v}") for v in values],
                          F.lit(True).alias("_in_new"))
    old = stored.select(*FACT_KEY, *[F.col(v).alias(f"_old_{v}") for v in values],
                        F.lit(True).alias("_in_old"))
    agree = F.lit(True)
    for v in values:
        agree = agree & _same(f"_new_{v}", f"_old_{v}")
    change = (
        F.when(F.col("_in_old").isNull(), F.lit("insert"))
        .when(F.col("_in_new").isNull(), F.lit("keep"))
        .when(agree, F.lit("unchanged"))
        .otherwise(F.lit("update"))
    )
    return (
        new.join(old, FACT_KEY, "full_outer")
        .groupBy(F.to_date("created_at").alias("event_date"), change.alias("change"))
        .agg(F.count(F.lit(1)).alias("keys"))
    )


def push_upsert_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys an upsert of all push documents would insert, update, leave unchanged or keep."""
    docs = read_event_docs(spark, tables_dir)
    return upsert_changes(push_facts(docs), read_table(spark, tables_dir, "dwh_push_events"),
                          ["ref", "commit_count"])


def pr_upsert_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys an upsert of all pull-request documents would insert, update, leave or keep."""
    docs = read_event_docs(spark, tables_dir)
    return upsert_changes(pull_request_facts(docs),
                          read_table(spark, tables_dir, "dwh_pull_request_events"),
                          ["pr_number", "action"])


def mart_cross_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per published day, whether the two marts agree on pushes and commits."""
    users = read_table(spark, tables_dir, "dm_user_activity").groupBy("event_date").agg(
        F.sum("push_count").alias("user_pushes"), F.sum("total_commits").alias("user_commits"))
    repos = read_table(spark, tables_dir, "dm_repository_stats").groupBy("event_date").agg(
        F.sum("total_pushes").alias("repo_pushes"), F.sum("total_commits").alias("repo_commits"))
    zero = {c: F.coalesce(F.col(c), F.lit(0)).cast("long")
            for c in ("user_pushes", "repo_pushes", "user_commits", "repo_commits")}
    return (
        users.join(repos, "event_date", "full_outer")
        .select("event_date", *[expr.alias(name) for name, expr in zero.items()])
        .withColumn("consistent", (F.col("user_pushes") == F.col("repo_pushes"))
                    & (F.col("user_commits") == F.col("repo_commits")))
    )


def mart_fact_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the published per-user mart against the stored facts."""
    mart = read_table(spark, tables_dir, "dm_user_activity").groupBy("event_date").agg(
        F.sum("push_count").alias("mart_pushes"),
        F.sum("pr_count").alias("mart_prs"),
        F.count(F.lit(1)).alias("mart_actors"),
        F.sum("total_commits").alias("mart_commits"),
    )
    pushes = read_table(spark, tables_dir, "dwh_push_events")
    prs = read_table(spark, tables_dir, "dwh_pull_request_events")
    facts = union_padded(
        pushes.select("created_at", "actor", "commit_count", F.lit(1).alias("_push")),
        prs.select("created_at", "actor", F.lit(1).alias("_pr")),
    ).groupBy(F.to_date("created_at").alias("event_date")).agg(
        F.sum("_push").alias("fact_pushes"),
        F.sum("_pr").alias("fact_prs"),
        F.count_distinct("actor").alias("fact_actors"),
        F.sum("commit_count").alias("fact_commits"),
    )
    pairs = ["pushes", "prs", "actors", "commits"]
    columns = [f"{side}_{p}" for p in pairs for side in ("mart", "fact")]
    joined = mart.join(facts, "event_date", "full_outer").select(
        "event_date", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in columns])
    stale = F.lit(False)
    for p in pairs:
        stale = stale | (F.col(f"mart_{p}") != F.col(f"fact_{p}"))
    return joined.withColumn("is_stale", stale)


FACT_CONTRACT_CHECK_SQL = """
SELECT t.table_name, t.rule, t.violations, t.violations = 0 AS passed FROM (
  SELECT 'push_events' AS table_name, 'null_key' AS rule,
         count(*) FILTER (WHERE created_at IS NULL OR actor IS NULL OR repo IS NULL) AS violations
  FROM dwh_push_events
  UNION ALL
  SELECT 'push_events', 'duplicate_key', count(*) FROM (
    SELECT created_at, actor, repo FROM dwh_push_events
    WHERE created_at IS NOT NULL AND actor IS NOT NULL AND repo IS NOT NULL
    GROUP BY ALL HAVING count(*) > 1)
  UNION ALL
  SELECT 'pull_request_events', 'null_key',
         count(*) FILTER (WHERE created_at IS NULL OR actor IS NULL OR repo IS NULL)
  FROM dwh_pull_request_events
  UNION ALL
  SELECT 'pull_request_events', 'duplicate_key', count(*) FROM (
    SELECT created_at, actor, repo FROM dwh_pull_request_events
    WHERE created_at IS NOT NULL AND actor IS NOT NULL AND repo IS NOT NULL
    GROUP BY ALL HAVING count(*) > 1)
) t
"""

NATURAL_KEY_COLLISIONS_SQL = """
SELECT type AS event_type, CAST(substr(created_at, 1, 19) AS TIMESTAMP) AS created_at,
       actor.login AS actor, repo.name AS repo, count(DISTINCT id) AS documents,
       max(seq) AS winner_seq
FROM event_docs
WHERE type IN ('PushEvent', 'PullRequestEvent') AND created_at IS NOT NULL
  AND actor.login IS NOT NULL AND repo.name IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT id) >= 2
"""


def _upsert_changes_sql(facts_sql: str, stored: str, a: str, b: str) -> str:
    return f"""
WITH f AS ({facts_sql})
SELECT CAST(coalesce(f.created_at, s.created_at) AS DATE) AS event_date,
       CASE WHEN s.created_at IS NULL THEN 'insert'
            WHEN f.created_at IS NULL THEN 'keep'
            WHEN f.{a} IS NOT DISTINCT FROM s.{a} AND f.{b} IS NOT DISTINCT FROM s.{b}
              THEN 'unchanged'
            ELSE 'update' END AS change,
       count(*) AS keys
FROM f FULL OUTER JOIN {stored} s
  ON f.created_at = s.created_at AND f.actor = s.actor AND f.repo = s.repo
GROUP BY ALL
"""


def _extract_sql(name: str) -> str:
    from eventide.plans import facts
    return getattr(facts, name)


PUSH_UPSERT_CHANGES_SQL = _upsert_changes_sql(
    _extract_sql("PUSH_EVENTS_EXTRACT_SQL"), "dwh_push_events", "ref", "commit_count")
PR_UPSERT_CHANGES_SQL = _upsert_changes_sql(
    _extract_sql("PULL_REQUEST_EVENTS_EXTRACT_SQL"), "dwh_pull_request_events",
    "pr_number", "action")

MART_CROSS_CHECK_SQL = """
WITH u AS (SELECT event_date, sum(push_count) AS p, sum(total_commits) AS c
           FROM dm_user_activity GROUP BY ALL),
     r AS (SELECT event_date, sum(total_pushes) AS p, sum(total_commits) AS c
           FROM dm_repository_stats GROUP BY ALL)
SELECT coalesce(u.event_date, r.event_date) AS event_date,
       CAST(coalesce(u.p, 0) AS BIGINT) AS user_pushes, CAST(coalesce(r.p, 0) AS BIGINT) AS repo_pushes,
       CAST(coalesce(u.c, 0) AS BIGINT) AS user_commits, CAST(coalesce(r.c, 0) AS BIGINT) AS repo_commits,
       coalesce(u.p, 0) = coalesce(r.p, 0) AND coalesce(u.c, 0) = coalesce(r.c, 0) AS consistent
FROM u FULL OUTER JOIN r ON u.event_date = r.event_date
"""

MART_FACT_RECONCILIATION_SQL = """
WITH m AS (SELECT event_date, sum(push_count) AS pushes, sum(pr_count) AS prs,
                  count(*) AS actors, sum(total_commits) AS commits
           FROM dm_user_activity GROUP BY ALL),
     p AS (SELECT CAST(created_at AS DATE) AS event_date, count(*) AS pushes,
                  sum(commit_count) AS commits FROM dwh_push_events GROUP BY ALL),
     r AS (SELECT CAST(created_at AS DATE) AS event_date, count(*) AS prs
           FROM dwh_pull_request_events GROUP BY ALL),
     a AS (SELECT event_date, count(DISTINCT actor) AS actors FROM (
             SELECT CAST(created_at AS DATE) AS event_date, actor FROM dwh_push_events
             UNION ALL SELECT CAST(created_at AS DATE), actor FROM dwh_pull_request_events)
           GROUP BY ALL),
     d AS (SELECT event_date FROM m UNION SELECT event_date FROM p
           UNION SELECT event_date FROM r),
     x AS (
       SELECT d.event_date,
              CAST(coalesce(m.pushes, 0) AS BIGINT) AS mart_pushes,
              CAST(coalesce(p.pushes, 0) AS BIGINT) AS fact_pushes,
              CAST(coalesce(m.prs, 0) AS BIGINT) AS mart_prs,
              CAST(coalesce(r.prs, 0) AS BIGINT) AS fact_prs,
              CAST(coalesce(m.actors, 0) AS BIGINT) AS mart_actors,
              CAST(coalesce(a.actors, 0) AS BIGINT) AS fact_actors,
              CAST(coalesce(m.commits, 0) AS BIGINT) AS mart_commits,
              CAST(coalesce(p.commits, 0) AS BIGINT) AS fact_commits
       FROM d LEFT JOIN m USING (event_date) LEFT JOIN p USING (event_date)
       LEFT JOIN r USING (event_date) LEFT JOIN a USING (event_date))
SELECT *, (mart_pushes <> fact_pushes OR mart_prs <> fact_prs OR mart_actors <> fact_actors
           OR mart_commits <> fact_commits) AS is_stale
FROM x
"""

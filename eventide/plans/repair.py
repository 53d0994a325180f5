"""Repair of hours whose documents arrived after the hour had been loaded.

A repair reloads every such hour into both fact tables and rebuilds the mart days that this
touches. Each repair keeps a journal beside the tables: the hours it set out to load, the rows it is about to write
to each table, and how those differ from the rows stored so far. A step is written to the journal before
its table is changed, and every change can be repeated, so a repair that was stopped is finished by the next run with
the same rows, and its report still compares with the tables as they were before it began.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import latest_per_key, union_padded
from eventide.plans.loads import (
    FACT_TABLES,
    SPAN_FIRST_HOUR,
    SPAN_LAST_HOUR,
    read_facts,
    stage_hours,
    start_fact_tables,
    upsert_facts,
)
from eventide.plans.marts import MART_BUILDERS, build_days, ensure_mart
from eventide.plans.operations import late_events_missed_by_load
from eventide.schemas import FACT_KEY, REPOSITORY_STATS_KEY, TABLE_SCHEMAS, USER_ACTIVITY_KEY
from eventide.session import job_folder
from eventide.sources import read_event_docs, read_table
from eventide.sources.tables import build_once, open_journal, read_parquet, replace_partitions

MART_KEYS = {"user_activity": USER_ACTIVITY_KEY, "repository_stats": REPOSITORY_STATS_KEY}


def keyed_changes(before: DataFrame, after: DataFrame, keys: Sequence[str], values: Sequence[str], upsert: bool = False) -> DataFrame:
    """Rows added, changed and removed per ``event_date`` between two states of a table.

    With ``upsert``, ``after`` holds only the rows written, and nothing counts as removed. NULL equals NULL.
    """
    was, now = F.col("_was"), F.col("_now")
    both = before.select(*keys, F.struct(*values).alias("_was")).join(
        after.select(*keys, F.struct(*values).alias("_now")), list(keys), "right" if upsert else "full")
    day = F.col("event_date") if "event_date" in keys else F.to_date("created_at")
    return both.groupBy(day.alias("event_date")).agg(
        F.count_if(was.isNull()).alias("rows_added"),
        F.count_if(was.isNotNull() & now.isNotNull() & ~was.eqNullSafe(now)).alias("rows_changed"),
        F.count_if(now.isNull()).alias("rows_removed")).where("rows_added + rows_changed + rows_removed > 0")


def _repair_facts(spark: SparkSession, docs: DataFrame, table: str, path: str, journal: str,
                  hours: Sequence[dt.datetime]) -> tuple[DataFrame, list[dt.date]]:
    """Reload ``hours`` of one fact table; returns its changes and the dates of the facts written."""
    values = FACT_TABLES[table].columns[len(FACT_KEY):]

    def facts_to_write() -> DataFrame:
        _, rows = stage_hours(spark, docs, table, journal, hours)
        ordered = rows.withColumn("_order", F.struct("_hour", "seq"))
        return latest_per_key(ordered, FACT_KEY, ["_order"], [*values, "seq"])

    facts = build_once(spark, f"{journal}/{table}", facts_to_write)
    days = sorted(r[0] for r in facts.select(F.to_date("created_at")).distinct().collect())
    stored = read_facts(spark, path, table)
    changes = build_once(spark, f"{journal}/{table}_changes", lambda: keyed_changes(stored, facts, FACT_KEY, values, upsert=True))
    upsert_facts(spark, facts, table, path)
    return changes, days


def _repair_mart(spark: SparkSession, mart: str, path: str, facts: dict[str, str], journal: str,
                 days: Sequence[dt.date]) -> DataFrame:
    """Rebuild ``days`` of one mart from the repaired facts; returns its changes."""
    _, columns, _ = MART_BUILDERS[mart]
    pushes, prs = (read_facts(spark, facts[table], table) for table in ("push_events", "pull_request_events"))
    rows = build_once(spark, f"{journal}/{mart}", lambda: build_days(mart, pushes, prs, days))
    published = read_parquet(spark, path, TABLE_SCHEMAS[mart]).where(F.col("event_date").isin(*[F.lit(d) for d in days]))
    keys = MART_KEYS[mart]
    changes = build_once(spark, f"{journal}/{mart}_changes",
                    lambda: keyed_changes(published, rows, keys, [c for c in columns if c not in keys]))
    replace_partitions(spark, rows, path, columns, "event_date", days)
    return changes


def late_event_repair(spark: SparkSession, tables_dir: str, first: dt.datetime = SPAN_FIRST_HOUR,
                      last: dt.datetime = SPAN_LAST_HOUR, target: str | None = None) -> DataFrame:
    """Reload the hours that missed late documents, rebuild the mart days touched, and report what changed.

    With a ``target`` folder both fact tables and both marts last there, beside ``repairs``, one numbered journal per
    repair. In a journal, ``<table>_load_report`` names the hours that failed for a broken document. A run
    first finishes a repair that was stopped, and returns its report.
    """
    folder = job_folder(spark, "late_event_repair", target)
    facts = start_fact_tables(spark, tables_dir, folder, list(FACT_TABLES))
    marts = {mart: f"{folder}/{mart}" for mart in MART_BUILDERS}
    for mart, path in marts.items():
        ensure_mart(spark, mart, path, read_table(spark, tables_dir, f"dm_{mart}"))
    journal = open_journal(spark, f"{folder}/repairs")
    due = build_once(spark, f"{journal}/due", lambda: late_events_missed_by_load(spark, tables_dir, first, last)).collect()
    docs, changes, days = read_event_docs(spark, tables_dir), {}, set()
    for table, path in facts.items():
        hours = [r["interval_start"] for r in due if r["fact_table"] == table]
        if hours:
            changes[table], touched = _repair_facts(spark, docs, table, path, journal, hours)
            days.update(touched)
    if days:
        for mart, path in marts.items():
            changes[mart] = _repair_mart(spark, mart, path, facts, journal, sorted(days))
    if not changes:
        changes["push_events"] = spark.createDataFrame([], "event_date date, rows_added bigint, rows_changed bigint, rows_removed bigint")
    return build_once(spark, f"{journal}/report", lambda: union_padded(*[
        found.select(F.lit(table).alias("table_name"), "event_date", "rows_added", "rows_changed", "rows_removed")
        for table, found in changes.items()]))


def _late_event_repair_sql() -> str:
    from eventide.plans.loads import PULL_REQUEST_EVENTS_REPAIR_SQL, PUSH_EVENTS_REPAIR_SQL
    from eventide.plans.marts import SPAN_SQL, repo_days_sql, user_days_sql

    def changes(table: str, before: str, after: str, keys: list[str], values: list[str], day: str) -> str:
        same = " AND ".join(f"b.{k} = a.{k}" for k in keys)
        differs = " OR ".join(f"b.{v} IS DISTINCT FROM a.{v}" for v in values)
        return f"""
SELECT '{table}' AS table_name, {day} AS event_date, count(*) FILTER (WHERE b.{keys[0]} IS NULL) AS rows_added,
       count(*) FILTER (WHERE a.{keys[0]} IS NOT NULL AND b.{keys[0]} IS NOT NULL AND ({differs})) AS rows_changed,
       count(*) FILTER (WHERE a.{keys[0]} IS NULL) AS rows_removed
FROM {before} b FULL JOIN {after} a ON {same}
GROUP BY ALL HAVING rows_added + rows_changed + rows_removed > 0"""

    on_days = "WHERE event_date IN (SELECT d FROM days)"
    parts = [changes(table, FACT_TABLES[table].stored, name, FACT_KEY, FACT_TABLES[table].columns[3:],
                     "CAST(coalesce(a.created_at, b.created_at) AS DATE)")
             for table, name in (("push_events", "p"), ("pull_request_events", "r"))]
    parts += [changes(mart, f"(SELECT * FROM dm_{mart} {on_days})", f"(SELECT * FROM {name} {on_days})", MART_KEYS[mart],
                      [c for c in MART_BUILDERS[mart][1] if c not in MART_KEYS[mart]], "coalesce(a.event_date, b.event_date)")
              for mart, name in (("user_activity", "u"), ("repository_stats", "s"))]
    return f"""
WITH pl AS ({PUSH_EVENTS_REPAIR_SQL[0]}), rl AS ({PULL_REQUEST_EVENTS_REPAIR_SQL[0]}),
p AS ({PUSH_EVENTS_REPAIR_SQL[1]}), r AS ({PULL_REQUEST_EVENTS_REPAIR_SQL[1]}),
days AS (SELECT CAST(created_at AS DATE) AS d FROM pl UNION SELECT CAST(created_at AS DATE) FROM rl),
u AS ({user_days_sql("p", "r", *SPAN_SQL)}), s AS ({repo_days_sql("p", "r", *SPAN_SQL)})
{" UNION ALL ".join(parts)}
"""


LATE_EVENT_REPAIR_SQL = _late_event_repair_sql()

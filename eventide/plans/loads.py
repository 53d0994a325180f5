"""Hourly loads of event documents into the push and pull-request fact tables.

An hourly load takes the documents of one type whose ``created_at`` text lies
in ``[start, end)`` (text order, so ``+00:00`` and ``.000Z`` suffixes sort
before ``Z``). If any of them lacks an actor login or a repo name the hour
fails for that type and nothing is written; otherwise the hour's facts are
upserted by key: new keys are inserted, existing keys are overwritten in all
columns, nothing is deleted, and rerunning the hour changes nothing.

Loading many hours (a backfill, or catching up after the scheduler stopped)
is done in one pass rather than a loop over hours: every document is assigned
to the hourly interval whose text bounds hold it, hours with a broken document
are dropped whole, and within a key the later hour and then the higher ``seq``
wins, which is exactly what loading the hours one after another would leave.
Fact tables are Parquet folders partitioned by the day of ``created_at``, or by
its hour for large tables; a load rewrites only the partitions its keys fall
in.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eventide.functions import (
    event_time,
    hour_bucket_of_text,
    iso_text,
    ntz,
    text_in_interval,
)
from eventide.operators import latest_per_key, union_padded
from eventide.plans.facts import (
    PULL_REQUEST_EVENT,
    PUSH_EVENT,
    event_fields,
    fact_rows,
    is_broken,
)
from eventide.schemas import (
    FACT_KEY,
    PULL_REQUEST_FACT_COLUMNS,
    PULL_REQUEST_FACT_SCHEMA,
    PUSH_FACT_COLUMNS,
    PUSH_FACT_SCHEMA,
    FACT_GRANULARITY,
    TABLE_SCHEMAS,
    fact_table_schema,
)
from eventide.session import job_folder, run_folder
from eventide.sources import read_event_docs, read_table
from eventide.sources.tables import (
    close_swaps,
    enforce_contract,
    ensure_table,
    finish_publishing,
    partition_columns,
    read_parquet,
    swap_partition,
    swaps_folder,
    table_exists,
    upsert_by_key,
    write_text,
)

ONE_HOUR = dt.timedelta(hours=1)
# Span of the scheduled hourly runs: first and last interval start.
SPAN_FIRST_HOUR = dt.datetime(2015, 1, 1, 0)
SPAN_LAST_HOUR = dt.datetime(2015, 1, 28, 23)
# Interval loaded by the single-hour jobs.
DEFAULT_HOUR = dt.datetime(2015, 1, 6, 14)
LOAD_REPORT_SCHEMA = ("interval_start timestamp_ntz, status string, rows_loaded bigint, broken_docs bigint, "
                      "batch_docs bigint")


@dataclass(frozen=True)
class FactTable:
    """How one event type maps to its fact table."""

    name: str
    event_type: str
    task_id: str
    stored: str
    columns: list[str]
    schema: str


FACT_TABLES = {
    "push_events": FactTable("push_events", PUSH_EVENT, "load_push_events", "dwh_push_events",
                             PUSH_FACT_COLUMNS, PUSH_FACT_SCHEMA),
    "pull_request_events": FactTable(
        "pull_request_events", PULL_REQUEST_EVENT, "load_pull_request_events",
        "dwh_pull_request_events", PULL_REQUEST_FACT_COLUMNS, PULL_REQUEST_FACT_SCHEMA),
}


def hours_between(first: dt.datetime, last: dt.datetime) -> list[dt.datetime]:
    """Every hourly interval start from ``first`` to ``last`` inclusive."""
    count = int((last - first) / ONE_HOUR) + 1
    return [first + i * ONE_HOUR for i in range(count)]


def with_partition(facts: DataFrame, partition: str) -> DataFrame:
    """Facts with their partition column (``event_date`` or ``event_hour``) of ``created_at``."""
    if partition == "event_date":
        return facts.withColumn("event_date", F.to_date("created_at"))
    text = F.col("created_at").cast("string")
    return facts.withColumn(partition, F.concat(F.substring(text, 1, 10), F.lit("T"),
                                                F.substring(text, 12, 2)))


def day_of_partition(value) -> dt.date:
    """The day of a fact partition value (a date, or an 'YYYY-MM-DDTHH' hour)."""
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value)[:10])


def fact_partition(spark: SparkSession, path: str) -> str:
    """The partition column a fact table was created with (day unless it has hour folders)."""
    return "event_hour" if "event_hour" in partition_columns(spark, path) else "event_date"


def read_facts(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A fact table with its stored layout; reads also when it holds no rows yet."""
    return read_parquet(spark, path, fact_table_schema(table, fact_partition(spark, path)))


def fact_path(folder: str, table: str) -> str:
    return f"{folder}/{table}"


def ensure_fact_table(spark: SparkSession, table: str, path: str,
                      seed: DataFrame | None = None, granularity: str = "day") -> bool:
    """Create a fact table if it is missing, starting from ``seed`` facts when given.

    ``granularity`` is ``day`` or ``hour``: choose hour partitions when one day
    of facts is large, so an hourly load rewrites an hour rather than a day.
    """
    spec = FACT_TABLES[table]
    partition = FACT_GRANULARITY[granularity]
    if seed is not None:
        # Stored facts must be keyable: a NULL key column fails the write itself.
        rows = enforce_contract(seed.select(*spec.columns), FACT_KEY, table=table)
    else:
        rows = spark.createDataFrame([], spec.schema)
    return ensure_table(spark, path, spec.schema, partition, with_partition(rows, partition))


def load_hour(spark: SparkSession, docs: DataFrame, table: str, path: str,
              start: dt.datetime, end: dt.datetime | None = None) -> tuple[str, int]:
    """Upsert one interval of one event type; returns ``(status, keys written)``."""
    spec = FACT_TABLES[table]
    end = end or start + ONE_HOUR
    batch = docs.where((F.col("type") == spec.event_type)
                       & text_in_interval(F.col("created_at"), iso_text(start), iso_text(end)))
    # Broken documents are counted on the same pass that stages the facts;
    # the upsert stops before merging when any were seen.
    broken = Observation(f"broken_{table}_{uuid.uuid4().hex[:8]}")
    fields = event_fields(batch).observe(broken, F.count_if(F.col("reason").isNotNull()).alias("docs"))
    written, _ = upsert_facts(spark, fact_rows(fields, spec.event_type, spec.columns), table, path,
                              abort_if=lambda: broken.get["docs"] > 0)
    if broken.get["docs"] > 0:
        return "failed", 0
    return "loaded", written


def upsert_facts(spark: SparkSession, rows: DataFrame, table: str, path: str,
                 order_by: Sequence[str] = ("seq",), **options) -> tuple[int, list]:
    """Upsert fact-shaped rows, of each key the last in ``order_by``, with the ``seq`` they came from.

    ``seq`` is stored beside the fact columns, so that a stream can tell which document is newer.
    """
    spec, partition = FACT_TABLES[table], fact_partition(spark, path)
    ordered = rows.withColumns({f"_{i}": F.col(c) for i, c in enumerate(order_by)})
    facts = latest_per_key(ordered, FACT_KEY, [f"_{i}" for i in range(len(order_by))],
                           [*spec.columns[3:], "seq"])
    return upsert_by_key(spark, with_partition(facts, partition), path, FACT_KEY,
                         [*spec.columns, "seq"], partition, **options)


def load_hours(spark: SparkSession, docs: DataFrame, table: str, path: str, work: str,
               hours: Sequence[dt.datetime], report_path: str | None = None) -> DataFrame:
    """Load the given hourly intervals as if run one after another, in one pass.

    Returns one row per requested hour: ``interval_start``, ``status``
    ('loaded' or 'failed'), ``rows_loaded`` (distinct keys written by that
    hour), ``broken_docs`` and ``batch_docs``. The report is written to
    ``report_path``, by default under ``work``, where rows are staged.
    """
    if not hours:
        return spark.createDataFrame([], LOAD_REPORT_SCHEMA)
    report, good = stage_hours(spark, docs, table, work, hours, report_path)
    upsert_facts(spark, good, table, path, ("_hour", "seq"))
    return report


def stage_hours(spark: SparkSession, docs: DataFrame, table: str, work: str, hours: Sequence[dt.datetime],
                report_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """What ``load_hours`` reports, and the fact-shaped rows (with ``_hour`` and ``seq``) that it would load."""
    spec = FACT_TABLES[table]
    hours = sorted(set(hours))
    first, last = hours[0], hours[-1]
    wanted = spark.createDataFrame([(h,) for h in hours], "_hour timestamp_ntz")
    batch = docs.where((F.col("type") == spec.event_type)
                       & text_in_interval(F.col("created_at"), iso_text(first), iso_text(last + ONE_HOUR)))
    rows = (
        event_fields(batch, hour_bucket_of_text(F.col("created_at")).alias("_hour"))
        # One row per requested hour (bounded by the span): broadcast.
        .join(F.broadcast(wanted), "_hour", "left_semi")
        .withColumn("created_at", event_time(F.col("created_at")))
        .select("_hour", F.col("reason").isNotNull().alias("_broken"), *spec.columns, "seq")
    )
    # Cut the lineage: the staged rows feed the report, the failure list and the upsert.
    staged_path = f"{work}/{table}_batch_rows"
    rows.write.mode("overwrite").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    per_hour = staged.groupBy("_hour").agg(
        F.sum(F.col("_broken").cast("long")).alias("broken_docs"),
        F.count(F.lit(1)).alias("batch_docs"),
        F.count_distinct(F.when(~F.col("_broken") & F.col("created_at").isNotNull(), F.struct(*FACT_KEY))).alias("_keys"),
    )
    report_path = report_path or f"{work}/{table}_load_report"
    failures = Observation(f"failed_hours_{table}_{uuid.uuid4().hex[:8]}")
    (wanted.join(per_hour, "_hour", "left")
     .select(
         F.col("_hour").alias("interval_start"),
         F.when(F.col("broken_docs") > 0, F.lit("failed")).otherwise(F.lit("loaded"))
         .alias("status"),
         F.when(F.col("broken_docs") > 0, F.lit(0)).otherwise(F.coalesce("_keys", F.lit(0)))
         .cast("long").alias("rows_loaded"),
         F.coalesce("broken_docs", F.lit(0)).alias("broken_docs"),
         F.coalesce("batch_docs", F.lit(0)).alias("batch_docs"),
     )
     .observe(failures, F.collect_set(F.when(F.col("status") == "failed",
                                             F.col("interval_start"))).alias("failed"))
     .write.mode("overwrite").parquet(report_path))
    report = spark.read.parquet(report_path)
    failed = failures.get["failed"]
    good = staged.where(~F.col("_hour").isin(*[ntz(h) for h in failed])) if failed else staged
    return report, good.where(F.col("created_at").isNotNull())


def start_fact_tables(spark: SparkSession, tables_dir: str, folder: str,
                      tables: Sequence[str], granularity: str = "day") -> dict[str, str]:
    paths = {}
    for table in tables:
        paths[table] = fact_path(folder, table)
        ensure_fact_table(spark, table, paths[table],
                          read_table(spark, tables_dir, FACT_TABLES[table].stored), granularity)
    return paths


def _hourly_load_job(spark: SparkSession, tables_dir: str, table: str,
                     start: dt.datetime, target: str | None) -> DataFrame:
    folder = job_folder(spark, f"{table}_hourly_load", target)
    path = start_fact_tables(spark, tables_dir, folder, [table])[table]
    load_hour(spark, read_event_docs(spark, tables_dir), table, path, start)
    return read_facts(spark, path, table).select(*FACT_TABLES[table].columns)


def push_events_hourly_load(spark: SparkSession, tables_dir: str,
                            start: dt.datetime = DEFAULT_HOUR,
                            target: str | None = None) -> DataFrame:
    """Upsert one hour of push documents into the stored push facts; return the table."""
    return _hourly_load_job(spark, tables_dir, "push_events", start, target)


def pull_request_events_hourly_load(spark: SparkSession, tables_dir: str,
                                    start: dt.datetime = DEFAULT_HOUR,
                                    target: str | None = None) -> DataFrame:
    """Upsert one hour of pull-request documents into the stored facts; return the table."""
    return _hourly_load_job(spark, tables_dir, "pull_request_events", start, target)


def event_load_hourly(spark: SparkSession, tables_dir: str,
                      start: dt.datetime = DEFAULT_HOUR,
                      target: str | None = None) -> DataFrame:
    """One scheduled hourly run: both event types, each succeeding or failing alone.

    ``total_rows`` is NULL for a table that can't be read or written.
    """
    folder = job_folder(spark, "event_load_hourly", target)
    docs = read_event_docs(spark, tables_dir)
    outcomes = []
    for table in FACT_TABLES:
        status, written, total = "failed", 0, None
        try:
            path = start_fact_tables(spark, tables_dir, folder, [table])[table]
            loaded = load_hour(spark, docs, table, path, start)
            total = read_facts(spark, path, table).count()
            status, written = loaded
        # A failed write arrives as a Java error. The other type still loads.
        except (PySparkException, Py4JJavaError) as error:
            logging.getLogger(__name__).error("%s of %s failed: %s", table, start, error)
        outcomes.append((table, status, written, total))
    return spark.createDataFrame(outcomes, "fact_table string, status string, batch_rows bigint, total_rows bigint")


def _backfill_job(spark: SparkSession, tables_dir: str, table: str,
                  first: dt.datetime, last: dt.datetime, target: str | None) -> DataFrame:
    folder = job_folder(spark, f"{table}_backfill", target)
    path = start_fact_tables(spark, tables_dir, folder, [table])[table]
    load_hours(spark, read_event_docs(spark, tables_dir), table, path, run_folder(spark, "staging"),
               hours_between(first, last), f"{folder}/{table}_load_report")
    return read_facts(spark, path, table).select(*FACT_TABLES[table].columns)


def push_events_backfill(spark: SparkSession, tables_dir: str,
                         first: dt.datetime = SPAN_FIRST_HOUR,
                         last: dt.datetime = SPAN_LAST_HOUR,
                         target: str | None = None) -> DataFrame:
    """Load every hour of the span into the stored push facts; return the table.

    With a ``target`` folder the table lasts there, taken over from the stored one once, beside the
    report ``push_events_load_report`` of every hour and whether it failed.
    """
    return _backfill_job(spark, tables_dir, "push_events", first, last, target)


def pull_request_events_backfill(spark: SparkSession, tables_dir: str,
                                 first: dt.datetime = SPAN_FIRST_HOUR,
                                 last: dt.datetime = SPAN_LAST_HOUR,
                                 target: str | None = None) -> DataFrame:
    """Load every hour of the span into the stored pull-request facts; return the table.

    ``target`` works as for ``push_events_backfill``; the report is ``pull_request_events_load_report``.
    """
    return _backfill_job(spark, tables_dir, "pull_request_events", first, last, target)


def pending_load_hours(task_runs: DataFrame, table: str, first: dt.datetime,
                       last: dt.datetime) -> list[dt.datetime]:
    """Hours of the span whose load task for ``table`` never succeeded."""
    spec = FACT_TABLES[table]
    succeeded = {
        r[0] for r in task_runs.where(
            (F.col("dag_id") == "event_load_hourly") & (F.col("task_id") == spec.task_id)
            & (F.col("state") == "success")
            & F.col("data_interval_start").between(ntz(first), ntz(last))
        ).select("data_interval_start").distinct().collect()
    }
    return [h for h in hours_between(first, last) if h not in succeeded]


def catchup_after_stop(spark: SparkSession, tables_dir: str,
                       first: dt.datetime = SPAN_FIRST_HOUR,
                       last: dt.datetime = SPAN_LAST_HOUR,
                       target: str | None = None) -> DataFrame:
    """Load every hour whose load never succeeded, per fact table; report each such hour."""
    runs = read_table(spark, tables_dir, "task_runs")
    folder = job_folder(spark, "catchup_after_stop", target)
    paths = start_fact_tables(spark, tables_dir, folder, list(FACT_TABLES))
    docs = read_event_docs(spark, tables_dir)
    reports = []
    for table, path in paths.items():
        report = load_hours(spark, docs, table, path, run_folder(spark, "staging"),
                            pending_load_hours(runs, table, first, last), f"{folder}/{table}_load_report")
        reports.append(report.select(F.lit(table).alias("fact_table"), "interval_start",
                                     "status", "rows_loaded"))
    return union_padded(*reports)


def fact_row_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Rows per (table_name, event_date) of fact or mart tables, from partition values."""
    def table(name: str, path: str) -> DataFrame:
        if name not in FACT_TABLES:
            return read_parquet(spark, path, TABLE_SCHEMAS[name])
        facts = read_facts(spark, path, name)
        if "event_hour" in facts.columns:
            facts = facts.withColumn("event_date", F.to_date(F.substring("event_hour", 1, 10)))
        return facts

    return union_padded(*[
        table(name, path).groupBy("event_date").count()
        .select(F.lit(name).alias("table_name"), "event_date",
                F.col("count").alias("row_count"))
        for name, path in paths.items()
    ])


def sequential_hourly_replay(spark: SparkSession, tables_dir: str,
                             first: dt.datetime = SPAN_FIRST_HOUR,
                             last: dt.datetime = SPAN_LAST_HOUR,
                             target: str | None = None) -> DataFrame:
    """State of both fact tables after each hour of a replay of the hourly loads.

    Both tables are written after every hour (see ``replay_hours``). With a ``target`` folder they last
    there, and a replay that was stopped goes on after the last hour it finished.
    """
    folder = job_folder(spark, "sequential_hourly_replay", target)
    paths = start_fact_tables(spark, tables_dir, folder, list(FACT_TABLES), "hour")
    report = replay_hours(spark, read_event_docs(spark, tables_dir), paths, hours_between(first, last),
                          f"{folder}/replayed_hours")
    return report.where(F.col("interval_start").between(ntz(first), ntz(last)))


def event_backfill_full(spark: SparkSession, tables_dir: str,
                        first: dt.datetime = SPAN_FIRST_HOUR,
                        last: dt.datetime = SPAN_LAST_HOUR,
                        target: str | None = None) -> DataFrame:
    """Load every hour into both fact tables, then rebuild and publish every day of both marts."""
    from eventide.plans.marts import MART_BUILDERS, days_between, ensure_mart, refresh_days

    folder = job_folder(spark, "event_backfill_full", target)
    paths = start_fact_tables(spark, tables_dir, folder, list(FACT_TABLES))
    docs = read_event_docs(spark, tables_dir)
    for table, path in paths.items():
        load_hours(spark, docs, table, path, run_folder(spark, "staging"), hours_between(first, last),
                   f"{folder}/{table}_load_report")
    pushes = read_facts(spark, paths["push_events"], "push_events")
    prs = read_facts(spark, paths["pull_request_events"], "pull_request_events")
    days = days_between(first.date(), last.date())
    mart_paths = {}
    for mart in MART_BUILDERS:
        mart_paths[mart] = f"{folder}/{mart}"
        ensure_mart(spark, mart, mart_paths[mart], read_table(spark, tables_dir, f"dm_{mart}"))
        refresh_days(spark, mart, pushes, prs, mart_paths[mart], days)
    return fact_row_counts(spark, {**paths, **mart_paths})


def failed_load_intervals(spark: SparkSession, tables_dir: str,
                          first: dt.datetime = SPAN_FIRST_HOUR,
                          last: dt.datetime = SPAN_LAST_HOUR) -> DataFrame:
    """Hours and event types whose load must fail because of a broken document."""
    docs = read_event_docs(spark, tables_dir)
    types = [spec.event_type for spec in FACT_TABLES.values()]
    return (
        docs.where(F.col("type").isin(*types)
                   & text_in_interval(F.col("created_at"), iso_text(first),
                                      iso_text(last + ONE_HOUR)))
        .groupBy(F.col("type").alias("event_type"),
                 hour_bucket_of_text(F.col("created_at")).alias("interval_start"))
        .agg(F.sum(is_broken().cast("long")).alias("broken_docs"),
             F.count(F.lit(1)).alias("batch_docs"))
        .where(F.col("broken_docs") > 0)
    )


# What the loads leave behind, stated in DuckDB SQL.
_PUSH_MAPPING_SQL = """CAST(substr(created_at, 1, 19) AS TIMESTAMP) AS created_at,
         actor.login AS actor, repo.name AS repo,
         replace(coalesce(payload.ref, ''), 'refs/heads/', '') AS ref,
         CAST(coalesce(len(payload.commits), 0) AS INTEGER) AS commit_count"""
_PR_MAPPING_SQL = """CAST(substr(created_at, 1, 19) AS TIMESTAMP) AS created_at,
         actor.login AS actor, repo.name AS repo,
         payload.number AS pr_number, payload.action AS action"""
_HOUR_SQL = """CASE WHEN created_at >= substr(created_at, 1, 13) || ':00:00Z'
              THEN TRY_CAST(substr(created_at, 1, 13) || ':00:00' AS TIMESTAMP)
              ELSE TRY_CAST(substr(created_at, 1, 13) || ':00:00' AS TIMESTAMP)
                   - INTERVAL 1 HOUR END"""
_BROKEN_SQL = "(actor IS NULL OR actor.login IS NULL OR repo IS NULL OR repo.name IS NULL)"


def _upsert_sql(stored: str, loaded_sql: str, columns: list[str]) -> str:
    cols = ", ".join(columns)
    return f"""
WITH loaded AS ({loaded_sql})
SELECT {cols} FROM {stored} s
WHERE NOT EXISTS (SELECT 1 FROM loaded l WHERE l.created_at = s.created_at
                  AND l.actor = s.actor AND l.repo = s.repo)
UNION ALL
SELECT {cols} FROM loaded
"""


def _hourly_sql(event_type: str, mapping: str, values: list[str], stored: str,
                columns: list[str], start: str, end: str) -> str:
    order = ", ".join(f"{v} DESC NULLS LAST" for v in values)
    loaded = f"""
  SELECT * FROM (
    SELECT {mapping}, seq FROM event_docs
    WHERE type = '{event_type}' AND created_at >= '{start}' AND created_at < '{end}'
      AND (SELECT count(*) FROM event_docs
           WHERE type = '{event_type}' AND created_at >= '{start}' AND created_at < '{end}'
             AND {_BROKEN_SQL}) = 0)
  QUALIFY row_number() OVER (PARTITION BY created_at, actor, repo ORDER BY seq DESC, {order}) = 1
"""
    return _upsert_sql(stored, loaded, columns)


def _loaded_sql(event_type: str, mapping: str, values: list[str], start: str, end: str, due: str = "true") -> str:
    order = ", ".join(f"{v} DESC NULLS LAST" for v in values)
    return f"""
  WITH d AS (
    SELECT *, {_HOUR_SQL} AS h FROM event_docs
    WHERE type = '{event_type}' AND created_at >= '{start}' AND created_at < '{end}'
  ), failed AS (SELECT DISTINCT h FROM d WHERE {_BROKEN_SQL})
  SELECT * FROM (
    SELECT {mapping}, h, seq FROM d
    WHERE NOT EXISTS (SELECT 1 FROM failed f WHERE f.h = d.h) AND {due})
  QUALIFY row_number() OVER (PARTITION BY created_at, actor, repo
                             ORDER BY h DESC, seq DESC, {order}) = 1
"""


def _span_sql(event_type: str, mapping: str, values: list[str], stored: str,
              columns: list[str], start: str, end: str) -> str:
    return _upsert_sql(stored, _loaded_sql(event_type, mapping, values, start, end), columns)


def _repair_sql(table: str, event_type: str, mapping: str, values: list[str], loaded_as: str) -> tuple[str, str]:
    """The facts that reloading the hours with late documents writes, and the whole table afterwards."""
    from eventide.plans.operations import LATE_EVENTS_MISSED_BY_LOAD_SQL
    spec = FACT_TABLES[table]
    due = f"h IN (SELECT interval_start FROM ({LATE_EVENTS_MISSED_BY_LOAD_SQL}) WHERE fact_table = '{table}')"
    loaded = _loaded_sql(event_type, mapping, values, "2015-01-01T00:00:00Z", "2015-01-29T00:00:00Z", due)
    return loaded, _upsert_sql(spec.stored, f"SELECT * FROM {loaded_as}", spec.columns)


PUSH_EVENTS_REPAIR_SQL = _repair_sql("push_events", "PushEvent", _PUSH_MAPPING_SQL, ["ref", "commit_count"], "pl")
PULL_REQUEST_EVENTS_REPAIR_SQL = _repair_sql("pull_request_events", "PullRequestEvent", _PR_MAPPING_SQL,
                                             ["pr_number", "action"], "rl")


PUSH_EVENTS_HOURLY_LOAD_SQL = _hourly_sql(
    "PushEvent", _PUSH_MAPPING_SQL, ["ref", "commit_count"], "dwh_push_events",
    PUSH_FACT_COLUMNS, "2015-01-06T14:00:00Z", "2015-01-06T15:00:00Z")
PULL_REQUEST_EVENTS_HOURLY_LOAD_SQL = _hourly_sql(
    "PullRequestEvent", _PR_MAPPING_SQL, ["pr_number", "action"], "dwh_pull_request_events",
    PULL_REQUEST_FACT_COLUMNS, "2015-01-06T14:00:00Z", "2015-01-06T15:00:00Z")
PUSH_EVENTS_BACKFILL_SQL = _span_sql(
    "PushEvent", _PUSH_MAPPING_SQL, ["ref", "commit_count"], "dwh_push_events",
    PUSH_FACT_COLUMNS, "2015-01-01T00:00:00Z", "2015-01-29T00:00:00Z")
PULL_REQUEST_EVENTS_BACKFILL_SQL = _span_sql(
    "PullRequestEvent", _PR_MAPPING_SQL, ["pr_number", "action"], "dwh_pull_request_events",
    PULL_REQUEST_FACT_COLUMNS, "2015-01-01T00:00:00Z", "2015-01-29T00:00:00Z")

FAILED_LOAD_INTERVALS_SQL = f"""
SELECT type AS event_type, {_HOUR_SQL} AS interval_start,
       count(*) FILTER (WHERE {_BROKEN_SQL}) AS broken_docs, count(*) AS batch_docs
FROM event_docs
WHERE type IN ('PushEvent', 'PullRequestEvent')
  AND created_at >= '2015-01-01T00:00:00Z' AND created_at < '2015-01-29T00:00:00Z'
GROUP BY ALL HAVING count(*) FILTER (WHERE {_BROKEN_SQL}) > 0
"""


def _fact_counts_sql(table: str, facts_sql: str) -> str:
    return (f"SELECT '{table}' AS table_name, CAST(created_at AS DATE) AS event_date, "
            f"count(*) AS row_count FROM ({facts_sql}) GROUP BY ALL")


def _mart_counts_sql(mart: str, rows_sql: str) -> str:
    return (f"SELECT '{mart}' AS table_name, event_date, count(*) AS row_count "
            f"FROM ({rows_sql}) GROUP BY ALL")


def _event_backfill_full_sql() -> str:
    from eventide.plans.marts import SPAN_SQL, repo_days_sql, user_days_sql
    outside = "WHERE event_date NOT BETWEEN DATE '2015-01-01' AND DATE '2015-01-28'"
    users = (user_days_sql("bp", "br", *SPAN_SQL)
             + f" UNION ALL SELECT * FROM dm_user_activity {outside}")
    repos = (repo_days_sql("bp", "br", *SPAN_SQL)
             + f" UNION ALL SELECT * FROM dm_repository_stats {outside}")
    return f"""
WITH bp AS ({PUSH_EVENTS_BACKFILL_SQL}), br AS ({PULL_REQUEST_EVENTS_BACKFILL_SQL})
{_fact_counts_sql("push_events", "SELECT * FROM bp")}
UNION ALL {_fact_counts_sql("pull_request_events", "SELECT * FROM br")}
UNION ALL {_mart_counts_sql("user_activity", users)}
UNION ALL {_mart_counts_sql("repository_stats", repos)}
"""


EVENT_BACKFILL_FULL_SQL = _event_backfill_full_sql()


def _hour_stats_sql(event_type: str, mapping: str) -> str:
    """Per hour of the span: broken documents and distinct keys of the good ones."""
    return f"""
SELECT h, count(*) FILTER (WHERE broken) AS broken_docs,
       count(DISTINCT (created_at, actor, repo)) FILTER (WHERE NOT broken) AS keys
FROM (SELECT {_HOUR_SQL} AS h, {_BROKEN_SQL} AS broken, {mapping} FROM event_docs
      WHERE type = '{event_type}' AND created_at >= '2015-01-01T00:00:00Z'
        AND created_at < '2015-01-29T00:00:00Z')
GROUP BY h
"""


_SPAN_HOURS_SQL = """SELECT range AS h FROM range(TIMESTAMP '2015-01-01 00:00:00',
                                 TIMESTAMP '2015-01-29 00:00:00', INTERVAL 1 HOUR)"""


def _catchup_sql() -> str:
    parts = []
    for table, (event_type, task, mapping) in {
        "push_events": ("PushEvent", "load_push_events", _PUSH_MAPPING_SQL),
        "pull_request_events": ("PullRequestEvent", "load_pull_request_events",
                                _PR_MAPPING_SQL),
    }.items():
        parts.append(f"""
SELECT '{table}' AS fact_table, hours.h AS interval_start,
       CASE WHEN coalesce(s.broken_docs, 0) > 0 THEN 'failed' ELSE 'loaded' END AS status,
       CASE WHEN coalesce(s.broken_docs, 0) > 0 THEN 0 ELSE coalesce(s.keys, 0) END
         AS rows_loaded
FROM ({_SPAN_HOURS_SQL}) hours
LEFT JOIN ({_hour_stats_sql(event_type, mapping)}) s ON s.h = hours.h
WHERE hours.h NOT IN (SELECT data_interval_start FROM task_runs
                      WHERE dag_id = 'event_load_hourly' AND task_id = '{task}'
                        AND state = 'success')
""")
    return " UNION ALL ".join(parts)


CATCHUP_AFTER_STOP_SQL = _catchup_sql()


def _event_load_hourly_sql() -> str:
    parts = []
    for table, (event_type, mapping, total_sql) in {
        "push_events": ("PushEvent", _PUSH_MAPPING_SQL, PUSH_EVENTS_HOURLY_LOAD_SQL),
        "pull_request_events": ("PullRequestEvent", _PR_MAPPING_SQL,
                                PULL_REQUEST_EVENTS_HOURLY_LOAD_SQL),
    }.items():
        parts.append(f"""
SELECT '{table}' AS fact_table,
       CASE WHEN broken > 0 THEN 'failed' ELSE 'loaded' END AS status,
       CASE WHEN broken > 0 THEN 0 ELSE keys END AS batch_rows,
       (SELECT count(*) FROM ({total_sql})) AS total_rows
FROM (SELECT count(*) FILTER (WHERE {_BROKEN_SQL}) AS broken,
             count(DISTINCT (CAST(substr(created_at, 1, 19) AS TIMESTAMP), actor.login,
                             repo.name)) FILTER (WHERE NOT {_BROKEN_SQL}) AS keys
      FROM event_docs
      WHERE type = '{event_type}' AND created_at >= '2015-01-06T14:00:00Z'
        AND created_at < '2015-01-06T15:00:00Z')
""")
    return " UNION ALL ".join(parts)


EVENT_LOAD_HOURLY_SQL = _event_load_hourly_sql()


def _replay_sql() -> str:
    sides = {}
    for table, (event_type, mapping, stored) in {
        "push": ("PushEvent", _PUSH_MAPPING_SQL, "dwh_push_events"),
        "pr": ("PullRequestEvent", _PR_MAPPING_SQL, "dwh_pull_request_events"),
    }.items():
        sides[table] = f"""
SELECT hours.h,
       CASE WHEN coalesce(s.broken_docs, 0) > 0 THEN 'failed' ELSE 'loaded' END AS status,
       (SELECT count(*) FROM {stored})
         + sum(coalesce(n.new_keys, 0)) OVER (ORDER BY hours.h) AS total
FROM ({_SPAN_HOURS_SQL}) hours
LEFT JOIN ({_hour_stats_sql(event_type, mapping)}) s ON s.h = hours.h
LEFT JOIN (
  SELECT first_h, count(*) AS new_keys FROM (
    SELECT created_at, actor, repo, min(h) AS first_h FROM (
      SELECT {_HOUR_SQL} AS h, {_BROKEN_SQL} AS broken, {mapping} FROM event_docs
      WHERE type = '{event_type}' AND created_at >= '2015-01-01T00:00:00Z'
        AND created_at < '2015-01-29T00:00:00Z') d
    WHERE NOT broken AND h NOT IN (
      SELECT h FROM ({_hour_stats_sql(event_type, mapping)}) WHERE broken_docs > 0)
    GROUP BY ALL) k
  WHERE NOT EXISTS (SELECT 1 FROM {stored} st WHERE st.created_at = k.created_at
                    AND st.actor = k.actor AND st.repo = k.repo)
  GROUP BY first_h) n ON n.first_h = hours.h
"""
    return f"""
SELECT p.h AS interval_start, p.status AS push_status, r.status AS pr_status,
       CAST(p.total AS BIGINT) AS push_rows, CAST(r.total AS BIGINT) AS pr_rows
FROM ({sides["push"]}) p JOIN ({sides["pr"]}) r ON p.h = r.h
"""


SEQUENTIAL_HOURLY_REPLAY_SQL = _replay_sql()


#: Facts of one hour that a replay writes to one file, about.
ROWS_PER_FILE = 4_000_000
REPLAY_PROGRESS_SCHEMA = (
    "interval_start timestamp_ntz, push_status string, pr_status string, push_rows bigint, "
    "pr_rows bigint"
)


@dataclass(frozen=True)
class HourlyVersions:
    """What each hour of a replay leaves in one fact table, written beside it in ``folder``."""

    folder: str
    partition: str
    status: dict[dt.datetime, str]
    #: Rows of every partition that an hour touches, once that hour is loaded.
    touched: dict[str, dict[str, int]]
    #: Rows of every partition before the first hour.
    stored: dict[str, int]


def _hour_name(hour: dt.datetime) -> str:
    return f"{hour:%Y-%m-%dT%H}"


def stage_versions(spark: SparkSession, docs: DataFrame, table: str, path: str,
                   hours: Sequence[dt.datetime]) -> HourlyVersions:
    """Write, in one pass over ``docs``, each touched partition as it will be after each of the hours.

    An hour touches its own partition and, by a time exactly on the next hour, that hour's. So in a table
    with hour partitions a fact is written twice at most; with day partitions, up to 25 times.
    """
    spec, partition, folder = FACT_TABLES[table], fact_partition(spark, path), swaps_folder(path)
    report, good = stage_hours(spark, docs, table, f"{folder}/batch", hours)
    loaded = with_partition(good.select("_hour", *spec.columns, "seq"), partition)
    schema = loaded.drop("_hour").schema
    finish_publishing(spark, path, schema, partition)
    facts = read_parquet(spark, path, schema)
    # at most two partitions an hour, or the day and the next: small enough to broadcast
    versions = loaded.select(F.date_format("_hour", "yyyy-MM-dd'T'HH").alias("load_hour"),
                             F.col("_hour").alias("_until"), partition).distinct()
    rows = facts.withColumn("_hour", F.lit(None).cast("timestamp_ntz")).unionByName(loaded) \
        .join(F.broadcast(versions), partition).where("_hour is null or _hour <= _until") \
        .withColumn("_seq", F.col("seq"))
    merged = latest_per_key(rows, ["load_hour", partition, *FACT_KEY], ["_hour", "_seq"],
                            [c for c in (*spec.columns, "seq") if c not in FACT_KEY])
    # A task writes the folders of about eight hours; an hour with many rows is dealt to several tasks.
    outcomes = report.select("interval_start", "status", "batch_docs").collect()
    parts = 1 + max(r["batch_docs"] for r in outcomes) // ROWS_PER_FILE
    merged.select(*spec.columns, "seq", "load_hour", partition) \
        .repartition(1 + len(hours) * parts // 8, "load_hour", partition, F.pmod(F.xxhash64(*FACT_KEY), F.lit(parts))) \
        .write.partitionBy("load_hour", partition).parquet(f"{folder}/versions")
    written = read_parquet(spark, f"{folder}/versions", merged.schema)
    touched: dict[str, dict[str, int]] = {}
    for hour, value, count in written.groupBy("load_hour", partition).count().collect():
        touched.setdefault(hour, {})[str(value)] = count
    return HourlyVersions(folder, partition, {r["interval_start"]: r["status"] for r in outcomes}, touched,
                          {str(value): count for value, count in facts.groupBy(partition).count().collect()})


def replay_hours(spark: SparkSession, docs: DataFrame, paths: dict[str, str],
                 hours: Sequence[dt.datetime], progress_path: str) -> DataFrame:
    """Load hours strictly one after another, writing both fact tables after each hour.

    What every hour leaves in the partitions it touches is worked out in one pass (see ``stage_versions``).
    Then each hour in turn moves its partitions into the tables, which takes no Spark job, and adds one
    row to the progress table at ``progress_path``, a folder of JSON files. A rerun skips the hours recorded
    there and works out the others anew from the tables as they are, so a stopped replay
    goes on after its last finished hour; an hour that was interrupted is loaded again, which changes
    nothing twice. Replaced partitions stay beside their table, under ``<table>_swaps``, until its owner
    removes them. ``paths`` maps ``push_events`` and ``pull_request_events`` to their tables. Returns the
    progress table.
    """
    def progress() -> DataFrame:
        if not table_exists(spark, progress_path):
            return spark.createDataFrame([], REPLAY_PROGRESS_SCHEMA)
        return spark.read.schema(REPLAY_PROGRESS_SCHEMA).json(progress_path)

    pending = sorted(set(hours) - {r[0] for r in progress().select("interval_start").collect()})
    if not pending:
        return progress()
    staged = {table: stage_versions(spark, docs, table, path, pending) for table, path in paths.items()}
    rows = {table: dict(versions.stored) for table, versions in staged.items()}
    totals = {table: sum(counts.values()) for table, counts in rows.items()}
    for hour in pending:
        name = _hour_name(hour)
        for table, versions in staged.items():
            for value, count in sorted(versions.touched.get(name, {}).items()):
                swap_partition(spark, versions.folder, f"load_hour={name}", f"{versions.partition}={value}", paths[table])
                totals[table] += count - rows[table].get(value, 0)
                rows[table][value] = count
        write_text(spark, f"{progress_path}/{name}.json", json.dumps({
            "interval_start": hour.isoformat(),
            "push_status": staged["push_events"].status[hour], "pr_status": staged["pull_request_events"].status[hour],
            "push_rows": totals["push_events"], "pr_rows": totals["pull_request_events"]}))
    for versions in staged.values():
        close_swaps(spark, versions.folder)
    return progress()

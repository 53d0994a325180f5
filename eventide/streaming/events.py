"""Streaming loads of event documents into facts, marts and quarantine.

Every job takes an optional ``target`` folder for its tables and checkpoint; a second run with the
same folder goes on where the last one stopped.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import hour_of_text
from eventide.plans.facts import MISSING_REASONS, event_fields, fact_rows, quarantined
from eventide.plans.loads import (
    FACT_TABLES,
    day_of_partition,
    ensure_fact_table,
    fact_row_counts,
    read_facts,
    upsert_facts,
)
from eventide.plans.marts import MART_BUILDERS, ensure_mart, refresh_days
from eventide.schemas import (
    EVENT_DOC_SCHEMA,
    QUARANTINE_COLUMNS,
    QUARANTINE_SCHEMA,
    TABLE_SCHEMAS,
)
from eventide.session import job_folder
from eventide.sources import read_table, stream_files, stream_table
from eventide.sources.tables import (
    ensure_table,
    in_partitions,
    read_parquet,
    read_published,
    table_exists,
    upsert_by_key,
)
from eventide.streaming.runner import run_available

# Files per micro-batch: bounds what one batch persists and rewrites.
FILES_PER_BATCH = 1000


def document_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Event documents arriving as Parquet files in ``folder``."""
    return stream_files(spark, folder, EVENT_DOC_SCHEMA, file_glob,
                        max_files_per_trigger=max_files_per_trigger)


@dataclass
class EventBatchLoader:
    """Applies one micro-batch of documents to the fact tables, marts and quarantine.

    ``facts`` maps fact table names to their paths, ``marts`` mart names to
    theirs. Broken documents are skipped (and quarantined when a quarantine
    path is given) rather than failing the stream. The highest ``seq`` wins per
    key, within a batch and against the stored row, so files may arrive in any
    order. A batch holds documents or their ``event_fields``.
    """

    facts: dict[str, str]
    marts: dict[str, str] = field(default_factory=dict)
    quarantine: str | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch if "reason" in batch.columns else event_fields(batch)
        batch.persist()
        try:
            if self.quarantine:
                (quarantined(batch).withColumn("batch_id", F.lit(batch_id))
                 .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy("batch_id").parquet(self.quarantine))
            touched: set = set()
            for table, path in self.facts.items():
                spec = FACT_TABLES[table]
                _, parts = upsert_facts(spark, fact_rows(batch, spec.event_type, spec.columns), table,
                                        path, newer_by="seq")
                touched.update(day_of_partition(p) for p in parts)
            if self.marts and touched:
                pushes = read_facts(spark, self.facts["push_events"], "push_events")
                prs = read_facts(spark, self.facts["pull_request_events"],
                                 "pull_request_events")
                for mart, path in self.marts.items():
                    refresh_days(spark, mart, pushes, prs, path, sorted(touched))
        finally:
            batch.unpersist()


def _seeded_facts(spark: SparkSession, tables_dir: str, folder: str,
                  tables: list[str]) -> dict[str, str]:
    paths = {}
    for table in tables:
        paths[table] = f"{folder}/{table}"
        ensure_fact_table(spark, table, paths[table],
                          read_table(spark, tables_dir, FACT_TABLES[table].stored))
    return paths


def _seeded_marts(spark: SparkSession, tables_dir: str, folder: str,
                  marts: list[str]) -> dict[str, str]:
    paths = {}
    for mart in marts:
        paths[mart] = f"{folder}/{mart}"
        ensure_mart(spark, mart, paths[mart], read_table(spark, tables_dir, f"dm_{mart}"))
    return paths


def _run_loader(spark: SparkSession, tables_dir: str, folder: str,
                loader: EventBatchLoader) -> None:
    docs = stream_table(spark, tables_dir, "event_docs", EVENT_DOC_SCHEMA, FILES_PER_BATCH)
    run_available(event_fields(docs), f"{folder}/checkpoint", loader)


def streaming_push_events_upsert(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Keep the push fact table current from the document stream; return it at the end."""
    folder = job_folder(spark, "stream_push_events", target)
    facts = _seeded_facts(spark, tables_dir, folder, ["push_events"])
    _run_loader(spark, tables_dir, folder, EventBatchLoader(facts))
    return read_facts(spark, facts["push_events"], "push_events").select(
        *FACT_TABLES["push_events"].columns)


def streaming_pull_request_events_upsert(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Keep the pull-request fact table current from the document stream."""
    folder = job_folder(spark, "stream_pull_request_events", target)
    facts = _seeded_facts(spark, tables_dir, folder, ["pull_request_events"])
    _run_loader(spark, tables_dir, folder, EventBatchLoader(facts))
    return read_facts(spark, facts["pull_request_events"], "pull_request_events").select(
        *FACT_TABLES["pull_request_events"].columns)


def _streaming_mart(spark: SparkSession, tables_dir: str, mart: str, target: str | None) -> DataFrame:
    folder = job_folder(spark, f"stream_{mart}", target)
    facts = _seeded_facts(spark, tables_dir, folder, list(FACT_TABLES))
    marts = _seeded_marts(spark, tables_dir, folder, [mart])
    _run_loader(spark, tables_dir, folder, EventBatchLoader(facts, marts))
    return read_published(spark, marts[mart], MART_BUILDERS[mart][1], TABLE_SCHEMAS[mart])


def streaming_user_activity_refresh(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Keep the per-user mart current by rebuilding every day a micro-batch touches."""
    return _streaming_mart(spark, tables_dir, "user_activity", target)


def streaming_repository_stats_refresh(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Keep the per-repository mart current by rebuilding every day a micro-batch touches."""
    return _streaming_mart(spark, tables_dir, "repository_stats", target)


def incremental_event_load(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Load whatever has not been loaded, refresh touched mart days, quarantine broken documents.

    Returns rows per (table_name, event_date) of both fact tables and both
    marts at the end.
    """
    folder = job_folder(spark, "incremental_event_load", target)
    facts = _seeded_facts(spark, tables_dir, folder, list(FACT_TABLES))
    marts = _seeded_marts(spark, tables_dir, folder, list(MART_BUILDERS))
    loader = EventBatchLoader(facts, marts, f"{folder}/quarantine")
    _run_loader(spark, tables_dir, folder, loader)
    return fact_row_counts(spark, {**facts, **marts})


def streaming_bad_document_quarantine(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Divert broken push and pull-request documents from the stream into a quarantine table."""
    folder = job_folder(spark, "stream_quarantine", target)
    target = f"{folder}/quarantine"
    _run_loader(spark, tables_dir, folder, EventBatchLoader({}, {}, target))
    if not table_exists(spark, target):
        # No micro-batch ran, so nothing was quarantined.
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
    return read_published(spark, target, QUARANTINE_COLUMNS).where(F.col("reason").isin(*MISSING_REASONS))


@dataclass
class KeyedMerge:
    """Merges updated aggregate rows into a table by key, one micro-batch at a time."""

    path: str
    keys: list[str]
    columns: list[str]
    partition_by: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        upsert_by_key(batch.sparkSession, batch, self.path, self.keys, self.columns,
                      self.partition_by)


HOURLY_COUNT_COLUMNS = ["window_start", "type", "events"]
SEEN_ID_SCHEMA = "window_start timestamp_ntz, type string, id string, batch_id bigint, _day date"
HOURLY_COUNT_SCHEMA = "window_start timestamp_ntz, type string, events bigint, _day date"


@dataclass
class HourlyCountLoader:
    """Keeps distinct events per event-time hour and type current, one micro-batch at a time.

    The ids already counted live in a table partitioned by day (``seen``), not
    in stream state. A batch is first reduced to its distinct (hour, type, id)
    rows, which combines repeated and redelivered documents before any
    shuffle; ids not seen in an earlier batch are inserted; then every hour
    the batch touched is recounted from the table. A replayed batch finds the
    same earlier batches and rewrites the same rows, so it cannot count twice.
    """

    seen: str
    counts: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrived = (
            batch.where(F.col("created_at").isNotNull())
            .select(hour_of_text(F.col("created_at")).alias("window_start"), "type", "id")
            .distinct()
            .withColumn("_day", F.to_date("window_start"))
        )
        keys = ["window_start", "type", "id"]
        # only the days of this batch are read back, a bounded list
        arrived_days = [r[0] for r in arrived.select("_day").distinct().collect()]
        earlier = read_parquet(spark, self.seen, SEEN_ID_SCHEMA).where(
            (F.col("batch_id") < batch_id) & in_partitions("_day", arrived_days)).alias("earlier")
        same = [F.col(f"arrived.{k}").eqNullSafe(F.col(f"earlier.{k}")) for k in keys]
        first_seen = arrived.alias("arrived").join(earlier, same, "left_anti") \
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
        _, days = upsert_by_key(spark, first_seen, self.seen, keys,
                                ["window_start", "type", "id", "batch_id"], "_day")
        if not days:
            return
        recount = (
            read_parquet(spark, self.seen, SEEN_ID_SCHEMA)
            .where(in_partitions("_day", days))
            .groupBy("window_start", "type").agg(F.count(F.lit(1)).alias("events"))
            .withColumn("_day", F.to_date("window_start"))
        )
        upsert_by_key(spark, recount, self.counts, ["window_start", "type"],
                      HOURLY_COUNT_COLUMNS, "_day")


def streaming_hourly_event_counts(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Distinct events per one-hour window and type from the document stream, late ones included."""
    folder = job_folder(spark, "stream_hourly_counts", target)
    loader = HourlyCountLoader(f"{folder}/seen_ids", f"{folder}/hourly_event_counts")
    ensure_table(spark, loader.seen, SEEN_ID_SCHEMA, "_day")
    ensure_table(spark, loader.counts, HOURLY_COUNT_SCHEMA, "_day")
    docs = stream_table(spark, tables_dir, "event_docs", EVENT_DOC_SCHEMA, FILES_PER_BATCH)
    run_available(docs.select("created_at", "type", "id"), f"{folder}/checkpoint", loader)
    return read_published(spark, loader.counts, HOURLY_COUNT_COLUMNS, HOURLY_COUNT_SCHEMA)


__all__ = [
    "EventBatchLoader",
    "HourlyCountLoader",
    "KeyedMerge",
    "document_stream",
    "incremental_event_load",
    "streaming_bad_document_quarantine",
    "streaming_hourly_event_counts",
    "streaming_pull_request_events_upsert",
    "streaming_push_events_upsert",
    "streaming_repository_stats_refresh",
    "streaming_user_activity_refresh",
]


# What the streams leave behind once the whole table is consumed, in DuckDB SQL:
# every arriving key upserted onto the stored facts, and distinct ids per hour.
def _stream_upsert_sql(extract_sql: str, stored: str, columns: list[str]) -> str:
    cols = ", ".join(columns)
    return f"""
WITH loaded AS ({extract_sql})
SELECT {cols} FROM {stored} s
WHERE NOT EXISTS (SELECT 1 FROM loaded l WHERE l.created_at = s.created_at
                  AND l.actor = s.actor AND l.repo = s.repo)
UNION ALL
SELECT {cols} FROM loaded
"""


def _extract(name: str) -> str:
    from eventide.plans import facts
    return getattr(facts, name)


STREAMING_PUSH_EVENTS_UPSERT_SQL = _stream_upsert_sql(
    _extract("PUSH_EVENTS_EXTRACT_SQL"), "dwh_push_events", FACT_TABLES["push_events"].columns)
STREAMING_PULL_REQUEST_EVENTS_UPSERT_SQL = _stream_upsert_sql(
    _extract("PULL_REQUEST_EVENTS_EXTRACT_SQL"), "dwh_pull_request_events",
    FACT_TABLES["pull_request_events"].columns)
STREAMING_HOURLY_EVENT_COUNTS_SQL = """
SELECT CAST(substr(created_at, 1, 13) || ':00:00' AS TIMESTAMP) AS window_start, type,
       count(DISTINCT id) AS events
FROM event_docs WHERE created_at IS NOT NULL
GROUP BY ALL
"""


def _touched_marts_sql(kind: str) -> str:
    """The mart after every day holding an arriving fact is rebuilt from the final facts."""
    from eventide.plans.marts import repo_days_sql, user_days_sql
    build = user_days_sql if kind == "user_activity" else repo_days_sql
    return f"""
WITH fp AS ({STREAMING_PUSH_EVENTS_UPSERT_SQL}), fr AS ({STREAMING_PULL_REQUEST_EVENTS_UPSERT_SQL}),
touched AS (SELECT DISTINCT CAST(created_at AS DATE) AS d FROM ({_extract("PUSH_EVENTS_EXTRACT_SQL")})
            UNION SELECT DISTINCT CAST(created_at AS DATE)
            FROM ({_extract("PULL_REQUEST_EVENTS_EXTRACT_SQL")}))
SELECT * FROM ({build("fp", "fr", "1900-01-01", "2100-01-01")}) b
WHERE b.event_date IN (SELECT d FROM touched)
UNION ALL
SELECT * FROM dm_{kind} WHERE event_date NOT IN (SELECT d FROM touched)
"""


STREAMING_USER_ACTIVITY_REFRESH_SQL = _touched_marts_sql("user_activity")
STREAMING_REPOSITORY_STATS_REFRESH_SQL = _touched_marts_sql("repository_stats")

INCREMENTAL_EVENT_LOAD_SQL = f"""
SELECT 'push_events' AS table_name, CAST(created_at AS DATE) AS event_date, count(*) AS row_count
FROM ({STREAMING_PUSH_EVENTS_UPSERT_SQL}) GROUP BY ALL
UNION ALL
SELECT 'pull_request_events', CAST(created_at AS DATE), count(*)
FROM ({STREAMING_PULL_REQUEST_EVENTS_UPSERT_SQL}) GROUP BY ALL
UNION ALL
SELECT 'user_activity', event_date, count(*) FROM ({STREAMING_USER_ACTIVITY_REFRESH_SQL}) GROUP BY ALL
UNION ALL
SELECT 'repository_stats', event_date, count(*)
FROM ({STREAMING_REPOSITORY_STATS_REFRESH_SQL}) GROUP BY ALL
"""

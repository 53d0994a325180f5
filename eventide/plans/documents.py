"""Analyses of the raw document collection (all event types, before any load).

Repeated and redelivered documents share an ``id``, so counts of events are
distinct ``id`` counts. Time groupings read the ``created_at`` text directly:
the first 10 characters give the day and the first 13 the hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions import event_time, hour_of_text
from eventide.operators import first_document, latest_per_key, percentile_disc, top_k_per_group
from eventide.sources import read_event_docs

# Most blocks the arrival order is cut into when the frontier is computed: the
# running maximum over blocks orders at most this many rows in one task, and
# each block holds about 1/FRONTIER_BLOCKS of the documents.
FRONTIER_BLOCKS = 1 << 16


def event_day(text) -> F.Column:
    """The day named by the first 10 characters of the text."""
    return F.substring(text, 1, 10).try_cast("date")


def source_document_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch one document, of any type, to see that the collection can be read before loads start."""
    return first_document(read_event_docs(spark, tables_dir)).select(
        "seq", "id", "type", "created_at", F.col("actor.login").alias("actor_login"),
        F.col("repo.name").alias("repo_name"))


def arrival_delay_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event type, how long after an event its document first arrived: 50th, 95th, 99th percentile, maximum."""
    created = F.substring("created_at", 1, 19)
    first = latest_per_key(
        read_event_docs(spark, tables_dir).select("id", (-F.col("seq")).alias("_first"), "type", "created_at", "ingested_at"),
        ["id"], ["_first"], ["type", "created_at", "ingested_at"])
    delays = first.where(created.rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d$")).select(
        "type", F.timestamp_diff("MICROSECOND", event_time(F.col("created_at")), F.col("ingested_at")).alias("_delay")) \
        .where(F.col("_delay").isNotNull())
    marks = ["p50", "p95", "p99", "max_delay"]
    found = percentile_disc(delays, "_delay", dict(zip(marks, [50, 95, 99, 100])), ["type"], "events")
    return found.select("type", "events", *[(F.col(mark) / 1_000_000).alias(mark) for mark in marks])


def event_counts_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct events per hour of event time and event type."""
    docs = read_event_docs(spark, tables_dir)
    return (
        docs.where(F.col("created_at").isNotNull())
        .groupBy(hour_of_text(F.col("created_at")).alias("hour_start"), "type")
        .agg(F.count_distinct("id").alias("events"))
    )


def daily_distinct_actors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct acting logins per day and event type."""
    docs = read_event_docs(spark, tables_dir)
    return (
        docs.where(F.col("created_at").isNotNull() & F.col("actor.login").isNotNull())
        .groupBy(event_day(F.col("created_at")).alias("event_date"), "type")
        .agg(F.count_distinct("actor.login").alias("actors"))
    )


def approx_daily_active_actors(spark: SparkSession, tables_dir: str,
                               relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct acting logins per day (HyperLogLog++, ~1% standard error)."""
    docs = read_event_docs(spark, tables_dir)
    return (
        docs.where(F.col("created_at").isNotNull() & F.col("actor.login").isNotNull())
        .groupBy(event_day(F.col("created_at")).alias("event_date"))
        .agg(F.approx_count_distinct("actor.login", relative_error).alias("actors_estimate"))
    )


def approx_top_actors(spark: SparkSession, tables_dir: str, min_share_pct: int = 1) -> DataFrame:
    """Logins holding at least ``min_share_pct`` percent of all rows, with their row counts.

    Counting per login is a partial aggregate, so only one row per login and
    map task is shuffled; the counts returned are exact, which is within any
    error bound an estimate would be held to.
    """
    docs = read_event_docs(spark, tables_dir).where(F.col("actor.login").isNotNull())
    total = docs.count()
    counts = docs.groupBy(F.col("actor.login").alias("actor")).agg(
        F.count(F.lit(1)).alias("events_estimate"))
    return counts.where(F.col("events_estimate") * 100 >= F.lit(total * min_share_pct))


def actor_event_share(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` logins by distinct events, with each one's share of all distinct events."""
    docs = read_event_docs(spark, tables_dir).where(F.col("actor.login").isNotNull())
    total = docs.agg(F.count_distinct("id")).first()[0]
    per_actor = docs.groupBy(F.col("actor.login").alias("actor")).agg(
        F.count_distinct("id").alias("events"))
    leaders = per_actor.orderBy(F.desc("events"), F.asc("actor")).limit(top)
    ranked = top_k_per_group(leaders, [], [F.desc("events"), F.asc("actor")], top)
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), "actor", "events",
        (F.col("events") / F.lit(total)).cast("double").alias("share"),
    )


def redelivered_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events delivered more than once, with the number and span of deliveries."""
    docs = read_event_docs(spark, tables_dir)
    return (
        docs.groupBy("id").agg(
            F.count_distinct("seq").alias("deliveries"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .where(F.col("deliveries") >= 2)
    )


def late_event_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents whose event hour is before the latest hour already seen in arrival order.

    The frontier of a row is the latest hour among rows with a smaller
    ``seq``. It is a running maximum over the whole arrival order, computed
    without a single global window: rows are cut into blocks of ``seq``, the
    per-block maxima are combined into a running maximum over blocks (one row
    per block), and each block then orders only its own rows. Exact copies
    share ``seq``; they are counted into one row first (so a much-copied
    document cannot swell a block) and each late row is emitted once per copy.
    """
    docs = read_event_docs(spark, tables_dir)
    distinct_rows = (
        docs.where(F.col("created_at").isNotNull())
        .groupBy("seq", "id", hour_of_text(F.col("created_at")).alias("event_hour"))
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    low, high = docs.agg(F.min("seq"), F.max("seq")).first()
    width = max(1, -(-((high or 0) - (low or 0) + 1) // FRONTIER_BLOCKS))
    rows = distinct_rows.withColumn("_block", F.floor((F.col("seq") - F.lit(low or 0)) / width))
    block_max = rows.groupBy("_block").agg(F.max("event_hour").alias("_block_max"))
    before_block = block_max.withColumn(
        "_carried",
        F.max("_block_max").over(
            Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_block", "_carried")
    within = Window.partitionBy("_block").orderBy("seq").rangeBetween(
        Window.unboundedPreceding, -1)
    framed = (
        # At most FRONTIER_BLOCKS rows, one per block: broadcast.
        rows.join(F.broadcast(before_block), "_block")
        .withColumn("_inside", F.max("event_hour").over(within))
        .withColumn("frontier_hour", F.greatest("_carried", "_inside"))
    )
    return (
        framed.where(F.col("event_hour") < F.col("frontier_hour"))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
        .select(
            "seq", "id", "event_hour", "frontier_hour",
            F.timestamp_diff("HOUR", F.col("event_hour"), F.col("frontier_hour"))
            .cast("long").alias("lag_hours"),
        )
    )


EVENT_COUNTS_BY_HOUR_SQL = """
SELECT CAST(substr(created_at, 1, 13) || ':00:00' AS TIMESTAMP) AS hour_start, type,
       count(DISTINCT id) AS events
FROM event_docs WHERE created_at IS NOT NULL
GROUP BY ALL
"""

DAILY_DISTINCT_ACTORS_SQL = """
SELECT CAST(substr(created_at, 1, 10) AS DATE) AS event_date, type,
       count(DISTINCT actor.login) AS actors
FROM event_docs WHERE created_at IS NOT NULL AND actor.login IS NOT NULL
GROUP BY ALL
"""

ACTOR_EVENT_SHARE_SQL = """
WITH per AS (
  SELECT actor.login AS actor, count(DISTINCT id) AS events
  FROM event_docs WHERE actor.login IS NOT NULL GROUP BY ALL
), total AS (
  SELECT count(DISTINCT id) AS n FROM event_docs WHERE actor.login IS NOT NULL
), ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY events DESC, actor) AS INTEGER) AS rank, actor, events
  FROM per
)
SELECT rank, actor, events, events / (SELECT n FROM total) AS share
FROM ranked WHERE rank <= 20
"""

REDELIVERED_DOCUMENTS_SQL = """
SELECT id, count(DISTINCT seq) AS deliveries, min(ingested_at) AS first_ingested_at,
       max(ingested_at) AS last_ingested_at
FROM event_docs GROUP BY id HAVING count(DISTINCT seq) >= 2
"""

LATE_EVENT_DETECTION_SQL = """
WITH r AS (
  SELECT seq, id, CAST(substr(created_at, 1, 13) || ':00:00' AS TIMESTAMP) AS event_hour
  FROM event_docs WHERE created_at IS NOT NULL
), f AS (
  SELECT seq, id, event_hour,
         max(event_hour) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS frontier_hour
  FROM r
)
SELECT seq, id, event_hour, frontier_hour,
       CAST(floor(epoch(frontier_hour - event_hour) / 3600) AS BIGINT) AS lag_hours
FROM f WHERE event_hour < frontier_hour
"""

ARRIVAL_DELAY_PERCENTILES_SQL = """
WITH f AS (
  SELECT type, epoch_us(ingested_at) - epoch_us(TRY_CAST(substr(created_at, 1, 19) AS TIMESTAMP)) AS delay
  FROM (SELECT * FROM event_docs QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1)
), r AS (
  SELECT type, delay, row_number() OVER (PARTITION BY type ORDER BY delay) AS k, count(*) OVER (PARTITION BY type) AS n
  FROM f WHERE delay IS NOT NULL
)
SELECT type, any_value(n) AS events,
       max(delay) FILTER (WHERE k = (50 * n + 99) // 100) / 1e6 AS p50,
       max(delay) FILTER (WHERE k = (95 * n + 99) // 100) / 1e6 AS p95,
       max(delay) FILTER (WHERE k = (99 * n + 99) // 100) / 1e6 AS p99, max(delay) / 1e6 AS max_delay
FROM r GROUP BY type
"""

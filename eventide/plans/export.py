"""Ordered export of push facts for consumers that read files in order.

Positions 1, 2, 3, ... follow a total order without a global window: the facts
are range-partitioned on the order columns and sorted within each range, each
row's index inside its range is taken from ``monotonically_increasing_id``
(whose low bits count rows within a partition), the ranges are counted (one
row per range) and turned into starting offsets, and the offset is added back.
The numbered rows are staged once so the two uses see the same ranges; the
final files are written in range order, so reading them by file name and row
gives ascending positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.plans.facts import push_facts
from eventide.schemas import PUSH_FACT_COLUMNS
from eventide.session import run_folder
from eventide.sources import read_event_docs
from eventide.sources.tables import read_published, write_sorted

ROW_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def number_in_order(spark: SparkSession, df: DataFrame, order_by: Sequence[str], work: str,
                    position_col: str = "position") -> DataFrame:
    """``df`` with a 1-based position in ``order_by`` order (the order must be total)."""
    ranged = (
        df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
        .withColumn("_range", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id()
                    - F.shiftleft(F.col("_range").cast("long"), ROW_BITS))
    )
    staged_path = f"{work}/ranged"
    ranged.write.mode("overwrite").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    sizes = staged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(Window.orderBy("_range").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_range", "_offset")
    return (
        # One row per range (bounded by the partition count): broadcast.
        staged.join(F.broadcast(offsets), "_range")
        .withColumn(position_col, F.col("_offset") + F.col("_row") + 1)
        .drop("_range", "_row", "_offset")
    )


def time_ordered_push_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all push facts numbered in (created_at, actor, repo) order, sorted into files."""
    folder = run_folder(spark, "push_export")
    order = ["created_at", "actor", "repo"]
    numbered = number_in_order(spark, push_facts(read_event_docs(spark, tables_dir)), order,
                               folder)
    target = f"{folder}/push_events_in_order"
    write_sorted(numbered.select("position", *PUSH_FACT_COLUMNS), target, ["position"])
    return read_published(spark, target, ["position", *PUSH_FACT_COLUMNS])


def _export_sql() -> str:
    from eventide.plans.facts import PUSH_EVENTS_EXTRACT_SQL
    return f"""
WITH f AS ({PUSH_EVENTS_EXTRACT_SQL})
SELECT row_number() OVER (ORDER BY created_at, actor, repo) AS position,
       created_at, actor, repo, ref, commit_count
FROM f
"""


TIME_ORDERED_PUSH_EXPORT_SQL = _export_sql()

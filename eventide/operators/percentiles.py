"""Exact discrete percentiles of any ordered column, overall or per group.

The value at position ``ceil(p * N / 100)`` of the ascending non-NULL values,
with the position computed in integer arithmetic, never interpolated.

The work is distributed in two levels so no task ever orders more than a
bounded number of distinct values: a histogram of values is counted with a
partial aggregate, values are grouped into buckets whose running
counts locate the bucket holding each requested position, and only the
histogram rows of those buckets are ordered to resolve the exact value. Every step
starts from the same histogram, so the table is read and shuffled once.

Integers of up to 32 bits fall into buckets of a fixed width. Other types (longs, doubles,
decimals, dates, times, text) have no width that suits every spread of values, so their
histogram is dealt by ranges whose borders Spark samples from the values; it is written once
to the shared folder, which fixes the ranges for all later steps.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType, ShortType

from eventide.operators.sets import union_padded
from eventide.session import run_folder

# Width of the first-level buckets; at most this many distinct values are
# ordered together when a position is resolved.
BUCKET_WIDTH = 65536


def _in_sampled_ranges(hist: DataFrame, groups: Sequence[str]) -> DataFrame:
    """The histogram with the number of its range in (groups, value) order as bucket ``_b``."""
    path = f"{run_folder(hist.sparkSession, 'percentiles')}/histogram"
    hist.repartitionByRange(*groups, "_v").withColumn("_b", F.spark_partition_id()).write.parquet(path)
    return hist.sparkSession.read.parquet(path)


def percentile_disc(df: DataFrame, value_col: str, percents: Mapping[str, float],
                    group_cols: Sequence[str] = (), count_col: str = "n") -> DataFrame:
    """Discrete percentiles of ``value_col``; ``percents`` maps output names to percents.

    A percent may have decimals (99.9), which are taken as written. NaN is greater than any number.
    Returns one row per group present in ``df`` (a single row when there are
    no groups): the group columns, ``count_col`` = number of non-NULL values,
    and one column per percent, NULL when the count is 0. Values keep the
    input column's type.
    """
    groups = list(group_cols)
    value_type = df.schema[value_col].dataType
    # a NULL value counts 0, which keeps groups that have no other
    hist = df.select(*groups, F.col(value_col).alias("_v")).groupBy(*groups, "_v").agg(F.count("_v").alias("_c"))
    if isinstance(value_type, (ByteType, ShortType, IntegerType)):
        hist = hist.withColumn("_b", F.floor(F.col("_v") / BUCKET_WIDTH))
    else:
        hist = _in_sampled_ranges(hist, groups)
    shares = {name: Fraction(str(percent)) / 100 for name, percent in percents.items()}
    by_group = Window.partitionBy(*groups)
    running = by_group.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = (
        hist.groupBy(*groups, "_b").agg(F.sum("_c").alias("_bc"))
        .withColumn("_hi", F.sum("_bc").over(running))
        .withColumn("_n", F.sum("_bc").over(by_group))
        .withColumn("_lo", F.col("_hi") - F.col("_bc"))
    )
    wanted = F.explode(F.array(*[
        F.struct(F.lit(name).alias("name"), F.lit(share.numerator).cast("long").alias("part"),
                 F.lit(share.denominator).cast("long").alias("whole"))
        for name, share in shares.items()
    ])).alias("_want")
    positions = (
        buckets.select(*groups, "_b", "_lo", "_hi", "_n", wanted)
        .select(
            *groups, "_b", "_lo", "_hi",
            F.col("_want.name").alias("_name"),
            # ceil(part * n / whole) in integer arithmetic; position 0 means the first value
            F.greatest(F.expr("(_want.part * _n + _want.whole - 1) div _want.whole"), F.lit(1)).alias("_r"),
        )
        .where((F.col("_r") > F.col("_lo")) & (F.col("_r") <= F.col("_hi")))
        .drop("_hi")
    )
    within = Window.partitionBy(*groups, "_name").orderBy("_v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    # null-safe keys match a NULL group, and put no filter below the shared histogram
    keys = [*groups, "_b"]
    renamed = positions.withColumnsRenamed({key: f"_at_{key}" for key in keys})
    resolved = (
        hist.join(renamed, [F.col(key).eqNullSafe(F.col(f"_at_{key}")) for key in keys])
        .withColumn("_cum", F.col("_lo") + F.sum("_c").over(within))
        .where(F.col("_cum") >= F.col("_r"))
        .groupBy(*groups, "_name").agg(F.min("_v").alias("_v"))
    )
    combined = union_padded(hist.groupBy(*groups).agg(F.sum("_c").alias("_n")), resolved)
    aggregates = [
        F.coalesce(F.max("_n"), F.lit(0)).cast("long").alias(count_col),
        *[
            F.max(F.when(F.col("_name") == name, F.col("_v"))).cast(value_type).alias(name)
            for name in percents
        ],
    ]
    if groups:
        return combined.groupBy(*groups).agg(*aggregates)
    return combined.agg(*aggregates)

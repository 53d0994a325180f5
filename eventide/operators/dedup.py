"""Keep one row per key: the row that arrived last."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                   values: Sequence[str]) -> DataFrame:
    """One row per ``keys``, taken whole from the row with the greatest ``order_by``.

    The winner is the maximum of ``struct(*order_by, *values)``, so ties on the
    ordering columns resolve deterministically to the greatest values, and
    NULLs in ``values`` are carried over rather than skipped (which
    ``dropDuplicates`` and per-column ``max_by`` would not guarantee). It is a
    grouped aggregate, so rows are combined on the map side before the
    shuffle on ``keys``.
    """
    winner = F.max(F.struct(*[F.col(c) for c in (*order_by, *values)])).alias("_winner")
    return df.groupBy(*keys).agg(winner).select(
        *keys, *[F.col(f"_winner.{c}").alias(c) for c in values]
    )

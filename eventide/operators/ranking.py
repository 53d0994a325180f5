"""Per-group ranking: top-k lists and first-k tags."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, partition_by: Sequence[str | Column],
                    order_by: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group, numbered 1..k without gaps.

    ``row_number() <= k`` plans as a ``WindowGroupLimit`` that trims each
    group to ``k`` rows on the map side, so a hot group does not reach the
    final window whole.
    """
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return (
        df.withColumn(rank_col, F.row_number().over(window))
        .where(F.col(rank_col) <= k)
    )


def first_document(df: DataFrame, order_by: Sequence[str | Column] = ()) -> DataFrame:
    """The first row in ``order_by`` order (none for an empty input), as a repeatable sample.

    Plans as a per-task top-1 merged into one row, never a full sort. Without an
    order it is any row, and reading stops at the first one found.
    """
    return (df.orderBy(*order_by) if order_by else df).limit(1)


def tag_first_k(df: DataFrame, partition_by: Sequence[str | Column],
                orderings: Mapping[str, Sequence[Column]], k: int,
                tag_col: str) -> DataFrame:
    """One row per (input row, tag) for every ordering that ranks the row in its first ``k``.

    The flags are projected first and then exploded; a window inside the
    generator is not allowed. A row can carry several tags.
    """
    flags = []
    for tag, order in orderings.items():
        window = Window.partitionBy(*partition_by).orderBy(*order)
        flags.append(F.when(F.row_number().over(window) <= k, F.lit(tag)))
    flagged = df.withColumn("_tags", F.array(*flags))
    return (
        flagged.withColumn(tag_col, F.explode("_tags"))
        .where(F.col(tag_col).isNotNull())
        .drop("_tags")
    )

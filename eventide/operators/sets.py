"""Stacking inputs with different columns."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_padded(*dfs: DataFrame) -> DataFrame:
    """UNION ALL by column name; a column missing from an input is NULL there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_tagged(branches: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Stack filtered branches under a label; a row may appear under several."""
    return union_padded(*[df.withColumn(tag_col, F.lit(tag)) for tag, df in branches.items()])

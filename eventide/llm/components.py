"""Connected components of a link table, as repeated joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import run_folder


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (``a``, ``b``: longs) with its component's smallest node.

    Alternates two star contractions: neighbours above a node move to the
    smallest node around it, then neighbours below it do. Chains shorten by
    a constant factor each turn, and the table never holds more links than the
    input. Each turn is written to the shared folder, so a lost executor
    costs one turn at most.

    Returns ``node`` and ``component`` for nodes with a link; loops and links with
    a null end are ignored. An empty table gives an empty result.
    """
    spark = links.sparkSession
    folder = run_folder(spark, "components")
    edges = _stored(links.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), f"{folder}/0")
    state, turn = _fingerprint(edges), 0
    while state[0]:
        turn += 1
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        # the rebalanced side gives the join exchanges of its own, so adaptive execution can split a hot node
        upper = (both.join(lowest.hint("rebalance"), "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        upper = _stored(upper, f"{folder}/{turn}-upper")
        lowest = upper.groupBy("u").agg(F.min("v").alias("m"))
        lower = (upper.join(lowest.hint("rebalance"), "u").where("v > m")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")))
        edges = _stored(lower.union(lowest).distinct(), f"{folder}/{turn}")
        before, state = state, _fingerprint(edges)
        if state == before:
            break
    roots = edges.select(F.col("v").alias("node")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        roots.select("node", F.col("node").alias("component")))


def _stored(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

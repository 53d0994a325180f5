"""Fixity audit of web archives: Merkle trees over offset ranges, compared between two replicas.

The leaves of a tree are the hashes of records; an inner node hashes the nodes of the next lower level that lie in its
range of offsets, in order. Ranges grow by a fixed factor per level up to one root per archive. Comparing starts at
the roots and reads only ranges under a node that differs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import run_folder

#: Bytes of offsets in a lowest range, and how many ranges each higher one joins.
RANGE_BYTES, FAN_OUT = 1 << 16, 16


def record_hashes(records: DataFrame) -> DataFrame:
    """SHA-256 of every record with its place: ``archive``, ``offset``, ``hash``.

    ``records`` has ``archive``, ``offset`` and ``record`` (the raw bytes). A null record has the hash of an empty one;
    rows with a null archive or offset have no place and are left out. Different records at one
    place have one hash together.
    """
    found = records.where("archive is not null and offset is not null").groupBy("archive", "offset").agg(F.sort_array(
        F.collect_set(F.sha2(F.coalesce(F.col("record").cast("binary"), F.lit(b"")), 256))).alias("hashes"))
    together = F.sha2(F.array_join("hashes", "\n"), 256)
    return found.select("archive", "offset", F.when(F.size("hashes") == 1, F.col("hashes")[0]).otherwise(together).alias("hash"))


def build_tree(hashes: DataFrame, levels: int, folder: str) -> list[DataFrame]:
    """Levels 0 (records) to ``levels`` of the trees, each stored under ``folder``.

    Level ``k`` has one node per archive and range of ``RANGE_BYTES * FAN_OUT ** (k - 1)`` offsets.
    """
    spark, tree = hashes.sparkSession, []
    level = hashes.withColumnRenamed("offset", "at")
    for k in range(levels + 1):
        if k:
            width = RANGE_BYTES if k == 1 else FAN_OUT
            node = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "hash"))),
                                            lambda x: F.concat(x["at"].cast("string"), F.lit(":"), x["hash"])), "\n")
            level = tree[-1].groupBy("archive", F.floor(F.col("at") / width).cast("long").alias("at")) \
                .agg(F.sha2(node, 256).alias("hash"))
        level.write.parquet(f"{folder}/{k}")
        tree.append(spark.read.parquet(f"{folder}/{k}"))
    return tree


def _different(left: DataFrame, right: DataFrame) -> DataFrame:
    """Nodes that are not the same on both sides: ``archive``, ``at``, ``left_hash``, ``right_hash``."""
    pairs = left.withColumnRenamed("hash", "left_hash").join(
        right.withColumnRenamed("hash", "right_hash"), ["archive", "at"], "full")
    return pairs.where(~F.col("left_hash").eqNullSafe(F.col("right_hash")))


def audit_replicas(left: DataFrame, right: DataFrame) -> DataFrame:
    """Locate every record that differs between two replicas of the same archives.

    Both tables have ``archive``, ``offset`` and ``record``. Returns ``archive``, ``offset``, ``problem``
    (``altered``, ``missing_left`` or ``missing_right``), ``left_hash`` and ``right_hash``; equal replicas, or empty ones, give an empty
    result. See ``record_hashes`` for nulls and repeated rows.
    """
    spark, folder = left.sparkSession, run_folder(left.sparkSession, "audit")
    hashes = []
    for name, records in (("left", left), ("right", right)):
        record_hashes(records).write.parquet(f"{folder}/{name}-records")
        hashes.append(spark.read.parquet(f"{folder}/{name}-records"))
    last = hashes[0].union(hashes[1]).agg(F.max("offset")).first()[0] or 0
    levels = 1
    while RANGE_BYTES * FAN_OUT ** (levels - 1) <= last:
        levels += 1
    trees = [build_tree(h, levels, f"{folder}/{name}") for name, h in zip(("left", "right"), hashes)]

    found = _different(trees[0][levels], trees[1][levels])
    for k in range(levels - 1, -1, -1):
        width = FAN_OUT if k else RANGE_BYTES
        branches = found.select("archive", F.col("at").alias("above"))
        below = [tree[k].withColumn("above", F.floor(F.col("at") / width).cast("long"))
                 .join(branches, ["archive", "above"], "left_semi").drop("above") for tree in trees]
        _different(*below).write.parquet(f"{folder}/different-{k}")
        found = spark.read.parquet(f"{folder}/different-{k}")
    problem = F.when(F.col("left_hash").isNull(), "missing_left").when(F.col("right_hash").isNull(), "missing_right")
    return found.select("archive", F.col("at").alias("offset"), problem.otherwise("altered").alias("problem"),
                        "left_hash", "right_hash")

"""The tree of turns that conversations share from their start.

Every distinct opening of a conversation is a node. The tree is found from its deepest turns upwards: at each depth the
conversations that end there are merged with the nodes that survive from below, the groups are written as the nodes of
that depth, and each node then loses its last turn and takes part in the next depth. Counts of members, children and
leaves, and the text that shared openings save, are added up on the way.

Turns that only one conversation has (however long it goes on) need no such grouping; they are cut off together
beforehand, so there are as many steps as conversations share turns, and not as many as the longest one has.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import run_folder

NO_MEMBER_ENDS = hashlib.sha256(b"").hexdigest()


def _key(path: Column) -> Column:
    """A name for a sequence of turns."""
    return F.md5(F.array_join(path["digest"], ""))


def _paths(conversations: DataFrame, ids: DataFrame | None) -> DataFrame:
    """Per conversation its turns in order, each as the digest of role and text and the text's length."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    turns = conversations.select("conv_id", F.struct(
        "turn", role.alias("role"), digest.alias("digest"), F.length(text).cast("long").alias("chars")).alias("_turn"))
    if ids is not None:
        turns = turns.union(ids.select("conv_id", F.lit(None)))
    in_order = F.sort_array(F.collect_list("_turn"))
    return turns.where("conv_id is not null").groupBy("conv_id").agg(in_order.alias("_turns")).select(
        "conv_id", F.transform("_turns", lambda t: F.struct(t["digest"].alias("digest"), t["chars"].alias("chars"))).alias("path"))


def _hash_ids(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of the comma-joined ids of each key, from rows in order of key and id; holds one batch at a time."""
    key, digest = None, None
    for frame in frames:
        found = []
        for current, ids in frame.groupby("key", sort=False)["conv_id"]:
            joined = ",".join(map(str, ids)).encode()
            if current == key:
                digest.update(b"," + joined)
                continue
            if key is not None:
                found.append((key, digest.hexdigest()))
            key, digest = current, hashlib.sha256(joined)
        yield pd.DataFrame(found, columns=["key", "ends"])
    if key is not None:
        yield pd.DataFrame([(key, digest.hexdigest())], columns=["key", "ends"])


def _distinct_conversations(conversations: DataFrame, ids: DataFrame | None, folder: str) -> DataFrame:
    """Equal conversations as one row: ``path``, smallest ``conv_id``, number ``n``, hash ``ends`` of all ids.

    ``cut`` is a depth from which on no other conversation has the same turns, NULL if there is none. It is looked for at
    depths 1, 2, 4, 8 and so on.
    """
    spark = conversations.sparkSession
    _paths(conversations, ids).withColumn("key", _key(F.col("path"))).write.parquet(f"{folder}/paths")
    paths = spark.read.parquet(f"{folder}/paths")
    # A hash over ids in order can only be taken in one piece, so the ids of a very common conversation stream through one task.
    ends = paths.select("key", "conv_id").repartition("key").sortWithinPartitions("key", "conv_id") \
        .mapInPandas(_hash_ids, "key string, ends string")
    merged = paths.groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n"), F.any_value("path").alias("path"))
    merged.join(ends, "key").drop("key").write.parquet(f"{folder}/merged")
    merged = spark.read.parquet(f"{folder}/merged")
    depths = F.expr("filter(transform(sequence(0, 30), i -> shiftleft(1, i)), depth -> depth <= size(path))")
    opening = merged.select("conv_id", "path", F.explode(depths).alias("depth"))
    alone = opening.groupBy("depth", _key(F.slice("path", F.lit(1), F.col("depth"))).alias("key")) \
        .agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id")).where("n = 1")
    return merged.join(alone.groupBy("conv_id").agg(F.min("depth").alias("cut")), "conv_id", "left")


def _own_turns(found: DataFrame) -> DataFrame:
    """The nodes that belong to one conversation alone, from its ``cut`` to its end."""
    turns = found.where("cut is not null").select(
        "conv_id", "n", "ends", "cut", F.size("path").alias("last"),
        _key(F.slice("path", F.lit(1), F.col("cut") - 1)).alias("parent"), F.posexplode("path").alias("place", "turn")) \
        .withColumn("depth", F.col("place") + 1).where("depth >= cut")
    from_here = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    return turns.select(
        "conv_id", "depth", F.when(F.col("depth") == F.col("cut"), F.col("parent")).alias("parent"), F.col("n").alias("n_convs"),
        (F.col("depth") < F.col("last")).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
        ((F.col("n") - 1) * F.sum("turn.chars").over(from_here)).alias("saved_tokens"),
        F.when(F.col("depth") == F.col("last"), F.col("ends")).alias("ends"))


def prefix_trie(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations, from the root (no turns) to whole conversations.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are ordered by ``turn`` (null first), ties by
    role and then by a digest of the text. A null role or text is empty, repeated rows are turns of their own, and rows
    without a ``conv_id`` are ignored. ``ids`` may name conversations that have no turns; they belong to the root alone.

    Returns ``conv_id`` (smallest member), ``depth``, ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (childless nodes at or below), ``saved_tokens`` (characters that storing each node once saves, at or below)
    and ``ends_sha256`` (hash of the ascending comma-joined ids that end here). An empty table gives an empty result.
    """
    spark = conversations.sparkSession
    folder = run_folder(spark, "prefix-trie")
    _distinct_conversations(conversations, ids, folder).write.parquet(f"{folder}/distinct")
    found = spark.read.parquet(f"{folder}/distinct")

    cut = F.col("cut").isNotNull()
    own = F.expr("aggregate(slice(path, cut, size(path)), 0L, (sum, turn) -> sum + turn.chars)")
    found.select(
        F.coalesce(F.col("cut") - 1, F.size("path")).alias("depth"), "conv_id", "n", cut.cast("long").alias("children"),
        cut.cast("long").alias("leaves"), F.when(cut, (F.col("n") - 1) * own).otherwise(0).alias("saved"),
        F.when(~cut, F.col("ends")).alias("ends"), "path",
    ).withColumn("path", F.slice("path", F.lit(1), F.col("depth"))).write.partitionBy("depth").parquet(f"{folder}/entering")
    deepest = found.agg(F.max(F.coalesce(F.col("cut") - 1, F.size("path")))).first()[0]
    if deepest is None:
        return spark.createDataFrame([], "conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, "
                                         "n_leaves long, saved_tokens long, ends_sha256 string")
    entering = spark.read.parquet(f"{folder}/entering")
    schema = entering.drop("depth").schema
    surviving = spark.createDataFrame([], schema)
    for depth in range(deepest, -1, -1):
        members = entering.where(F.col("depth") == depth).drop("depth").unionByName(surviving)
        nodes = members.groupBy("path").agg(
            F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n", "children", "leaves", "saved")],
            F.max("ends").alias("ends"))
        last = F.coalesce(F.try_element_at("path", F.lit(-1))["chars"], F.lit(0))
        nodes.withColumns({"leaves": F.when(F.col("children") == 0, 1).otherwise(F.col("leaves")),
                           "saved": F.col("saved") + (F.col("n") - 1) * last}).write.parquet(f"{folder}/nodes/depth={depth}")
        written = spark.read.schema(schema).parquet(f"{folder}/nodes/depth={depth}")
        surviving = written.withColumns({"path": F.slice("path", 1, max(depth - 1, 0)), "children": F.lit(1).cast("long"),
                                         "ends": F.lit(None).cast("string")})

    nodes = spark.read.parquet(f"{folder}/nodes")
    shared = nodes.select(
        "conv_id", "depth", F.when(F.col("depth") > 0, _key(F.slice("path", F.lit(1), F.greatest(F.col("depth") - 1, F.lit(0)))))
        .alias("parent"), F.col("n").alias("n_convs"), F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"), "ends")
    own_turns = _own_turns(found)
    # The rebalanced side has exchanges of its own, so adaptive execution can split a node with very many children.
    parents = nodes.select(_key(F.col("path")).alias("parent"), F.col("conv_id").alias("parent_conv_id")).hint("rebalance")
    joined = shared.unionByName(own_turns.where("parent is not null")).where("parent is not null").join(parents, "parent")
    root = shared.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    deeper = own_turns.where("parent is null").withColumn("parent_conv_id", F.col("conv_id"))
    return joined.unionByName(root).unionByName(deeper).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends", F.lit(NO_MEMBER_ENDS)).alias("ends_sha256"))

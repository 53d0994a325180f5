"""Dealing documents into shards of equal row counts that keep linked documents together.

Balanced label propagation: every linked document carries the label of a shard. In each round it looks at the labels of the
documents it is linked with and asks to move to the shard that most of them name. A shard takes in as many as it has free
places, by blocks of neighbouring groups, so that a group enters whole or waits for the next round. Documents that have a place
may still exchange it, as many in one direction as in the other. Documents
without links, and what found no place as a whole, then fill the places that are left, so counts come out exact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.session import run_folder
from eventide.sources import read_table

SHARDS = 8
ROUNDS = 12
#: Blocks that requests and places are counted by; bounds every broadcast table and every window over counts.
BLOCKS = 8192


def _block(*of: Column) -> Column:
    return F.pmod(F.xxhash64(*of), F.lit(BLOCKS)).cast("int")


def _numbered(rows: DataFrame, within: list[str], block: Column, name: str) -> DataFrame:
    """``rows`` (with a unique ``node``) numbered from 0 without gaps inside each ``within``, in order of ``block``.

    Blocks are numbered on their own and then shifted by the counts of the blocks before them.
    """
    rows = rows.withColumn("_block", block)
    before = Window.partitionBy(*within).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = rows.groupBy(*within, "_block").agg(F.count("*").alias("_n")) \
        .select(*within, "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(*within, "_block").orderBy("node")) - 1
    # At most BLOCKS rows per shard.
    return rows.join(F.broadcast(shifts), [*within, "_block"]).withColumn(name, F.col("_before") + place) \
        .drop("_block", "_before")


def _enter(requests: DataFrame, free: list[int], turn: int) -> DataFrame:
    """The requests for free places that fit: per shard, blocks of groups from the largest down while places last."""
    places = F.array(*[F.lit(n).cast("long") for n in free])[F.col("wish")]
    requests = requests.withColumn("_block", _block(F.col("home"), F.lit(turn)))
    largest_first = Window.partitionBy("wish").orderBy(F.desc("_n"), "_block")
    granted = requests.groupBy("wish", "_block").agg(F.count("*").alias("_n")).where(F.col("_n") <= places) \
        .withColumn("_so_far", F.sum("_n").over(largest_first.rowsBetween(Window.unboundedPreceding, 0))) \
        .where(F.col("_so_far") <= places).select("wish", "_block")
    return requests.join(F.broadcast(granted), ["wish", "_block"], "left_semi").drop("_block")


def _exchange(requests: DataFrame, shards: int) -> DataFrame | None:
    """The requests for taken places that cancel out between each two shards, None if there are none."""
    asked = {(r["shard"], r["wish"]): r["count"] for r in requests.groupBy("shard", "wish").count().collect()}
    even = [min(asked.get((a, b), 0), asked.get((b, a), 0)) for a in range(shards) for b in range(shards)]
    if not any(even):
        return None
    allowed = F.array(*[F.lit(n) for n in even])[F.col("shard") * shards + F.col("wish")]
    return _numbered(requests, ["shard", "wish"], _block(F.col("home")), "_rank").where(F.col("_rank") < allowed)


def propagate_shards(nodes: DataFrame, links: DataFrame, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """Give each of ``nodes`` (unique long ``node``) a ``shard`` from 0; row counts differ by at most one.

    ``links`` has rows of ``node`` and ``link``: nodes with the same ``link`` are linked with one another; a node
    may have several. Null links tie nothing. A group larger than a shard is split over as few shards as have room.
    """
    spark, folder = nodes.sparkSession, run_folder(nodes.sparkSession, "shards")
    total = nodes.count()
    capacity = [total // shards + (s < total % shards) for s in range(shards)]

    # The rebalanced sides have exchanges of their own, so adaptive execution can split a link that very many nodes have.
    tying = links.where("link is not null").groupBy("link").agg(F.count("*").alias("_n")).where("_n > 1").select("link")
    links.join(tying.hint("rebalance"), "link").select("node", "link").write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    links.groupBy("node").agg(F.min("link").alias("home")).select(
        "node", "home", F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("placed")) \
        .write.parquet(f"{folder}/labels-0")
    labels = spark.read.parquet(f"{folder}/labels-0")
    free = list(capacity)
    named = [f"_votes{s}" for s in range(shards)]
    for turn in range(1, rounds + 1):
        votes = links.join(labels.select("node", "shard"), "node").groupBy("link").agg(
            *[F.count_if(F.col("shard") == s).alias(name) for s, name in enumerate(named)])
        heard = links.join(votes.hint("rebalance"), "link").groupBy("node").agg(
            (F.count("*") - 1).alias("own"), *[F.sum(name).alias(name) for name in named])
        # A document's own label counts once. Of equally named shards a group agrees on one by its own order.
        choice = [F.when(F.lit(free[s] > 0) | F.col("placed"),
                         F.struct((F.col(name) - F.when(F.col("shard") == s, F.col("own")).otherwise(0)).alias("votes"), F.pmod(F.xxhash64("home", F.lit(s)), F.lit(1 << 20)).alias("order"),
                                  F.lit(s).alias("shard"))) for s, name in enumerate(named)]
        wishes = labels.join(heard, "node").withColumn("wish", reduce(lambda a, b: F.greatest(a, b), choice)["shard"])
        # Only half of those with a place may ask in a round, or two linked documents would follow each other for ever.
        asks = ~F.col("placed") | ((F.col("wish") != F.col("shard")) & (F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(2)) == 0))
        wishes.where(F.col("wish").isNotNull() & asks).select("node", "home", "placed", "shard", "wish").write.parquet(f"{folder}/asking-{turn}")
        asking = spark.read.parquet(f"{folder}/asking-{turn}")
        moved = _enter(asking.where("not placed"), free, turn).select("node", "wish")
        exchanged = _exchange(asking.where("placed"), shards)
        if exchanged is not None:
            moved = moved.union(exchanged.select("node", "wish"))
        labels.join(moved, "node", "left").select(
            "node", "home", F.coalesce("wish", "shard").alias("shard"), (F.col("placed") | F.col("wish").isNotNull()).alias("placed"),
            F.col("wish").isNotNull().alias("moved")).write.parquet(f"{folder}/labels-{turn}")
        labels = spark.read.parquet(f"{folder}/labels-{turn}")
        taken = {r["shard"]: r for r in labels.where("placed").groupBy("shard").agg(
            F.count("*").alias("n"), F.count_if("moved").alias("moved")).collect()}
        free = [capacity[s] - (taken[s]["n"] if s in taken else 0) for s in range(shards)]
        if not any(r["moved"] for r in taken.values()):
            break

    placed = labels.where("placed").select("node", "shard")
    rest = nodes.select("node").join(placed, "node", "left_anti").join(labels.select("node", "home"), "node", "left")
    # Groups lie together in this order, 64 blocks to a group at most, and shards are filled one after another.
    group = F.pmod(F.xxhash64("home"), F.lit(BLOCKS // 64)) * 64 + F.pmod(F.xxhash64("node"), F.lit(64))
    numbered = _numbered(rest, [], F.when(F.col("home").isNotNull(), group).otherwise(BLOCKS + _block(F.col("node"))), "_place")
    ends = [sum(free[:s + 1]) for s in range(shards)]
    shard = F.coalesce(*[F.when(F.col("_place") < end, F.lit(s)) for s, end in enumerate(ends)])
    return placed.unionByName(numbered.select("node", shard.alias("shard")))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Deal ``docs`` into shards of equal row counts, equal texts together.

    Returns per row ``doc_id``, ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``shard`` and ``slot``, its place in the shard from 0
    without gaps. A null text counts as empty; rows repeated under one id are rows of their own.
    An empty table gives an empty result.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "sharded-documents")
    text = F.coalesce("text", F.lit(""))
    docs.select(F.monotonically_increasing_id().alias("node"), "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                F.crc32(text.cast("binary")).alias("text_crc32"), F.unhex(F.md5(text)).alias("link")).write.parquet(folder)
    rows = spark.read.parquet(folder)
    dealt = rows.drop("link").join(propagate_shards(rows.select("node"), rows.select("node", "link"), shards), "node")
    return _numbered(dealt, ["shard"], _block(F.col("node")), "slot").select(
        "doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shards 0 to 7 of every row of ``documents``, under the law that row counts differ by at most one."""
    dealt = shard_documents(read_table(spark, tables_dir, "documents"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))

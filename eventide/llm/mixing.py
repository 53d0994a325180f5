"""Mixing of sources to target weights by balanced sampling (the cube method).

A source's share of the mix makes every document of it wanted ``target / size`` times. The whole part is taken
outright; the fraction is an inclusion probability. Probabilities move inside the null space of two constraints,
the number of documents and the number of words, so both totals hold while one probability after another reaches 0 or 1.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import run_folder
from eventide.sources import read_table

#: Most documents balanced in one task at a time.
BLOCK = 500
#: A source is repeated at most this often.
MOST = 3
#: Weights of the sources in code-point order, repeating.
WEIGHTS = (1, 2, 3)

_EDGE = 1e-9


def source_targets(sizes: Sequence[int], weights: Sequence[float], most: float = MOST) -> list[float]:
    """Share ``sum(sizes)`` by weight; a source's excess over ``most`` times its size is shared again."""
    targets, open_ = [0.0] * len(sizes), [i for i, size in enumerate(sizes) if size]
    left = float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] > most * sizes[i]]
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else unit * weights[i]
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in full] if full else []
    return targets


def balance(chances: list[float], sizes: list[int], rng: np.random.Generator) -> list[int]:
    """Move ``chances`` to 0 or 1 in place, keeping their sum and their sum weighted by ``sizes``.

    Three open units always have a direction that changes neither sum. Returns the indexes, two at most, still between 0 and 1.
    """
    active: list[int] = []
    for i in range(len(chances)):
        active.append(i)
        if len(active) < 3:
            continue
        a, b, c = (sizes[k] for k in active)
        moves = (c - b, a - c, b - a) if not a == b == c else (1, -1, 0)
        up = min((1 - chances[k]) / m if m > 0 else chances[k] / -m for k, m in zip(active, moves) if m)
        down = min(chances[k] / m if m > 0 else (1 - chances[k]) / -m for k, m in zip(active, moves) if m)
        step = up if rng.random() * (up + down) < down else -down
        for k, m in zip(active, moves):
            chances[k] += step * m
            if chances[k] < _EDGE or chances[k] > 1 - _EDGE:
                chances[k] = float(round(chances[k]))
        active = [k for k in active if 0 < chances[k] < 1]
    return active


def _land(chances: list[float], sizes: list[int], wanted: float) -> None:
    """Round the last open units, then flip single units while that brings the word total nearer."""
    for i, chance in enumerate(chances):
        chances[i] = float(chance >= 0.5)
    sizes_, taken = np.array(sizes, float), np.array(chances)
    for _ in range(len(chances)):
        miss = wanted - float(sizes_ @ taken)
        after = np.abs(miss - np.where(taken == 0, sizes_, -sizes_))
        best = int(after.argmin())
        if after[best] >= abs(miss) - _EDGE:
            break
        taken[best] = 1 - taken[best]
    chances[:] = taken.tolist()


def _balance_block(frame: pd.DataFrame) -> pd.DataFrame:
    frame = frame.sort_values(["order", "doc_id", "size"], ignore_index=True)
    first = frame.iloc[0]
    rng = np.random.default_rng([len(frame), int(first["source_no"]), int(first["block"])])
    chances, sizes = frame["chance"].tolist(), frame["size"].tolist()
    wanted = float(np.dot(chances, sizes))
    balance(chances, sizes, rng)
    if first["blocks"] == 1:
        _land(chances, sizes, wanted)
    return frame.assign(chance=chances)


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST) -> DataFrame:
    """Decide how often each document enters a mix as large as the input, sharing it over sources by weight.

    ``docs`` has ``doc_id``, ``text`` and ``source``. Returns one row per input row: ``doc_id``, ``source``, ``size`` (its
    words), ``source_size``, ``target`` (words wanted from its source), ``copies`` (0 to ``most``) and ``taken`` (``copies * size``).

    Sources are ordered by code point, null (a source of its own) last, and take ``weights`` in turn. One row per
    source reaches the driver. Documents are balanced in blocks of at most about ``BLOCK``; each leaves two open
    probabilities, which form the blocks of the next turn, until a source fits one block and is rounded there.
    Documents without words are never taken. Equal inputs give equal results. An empty table gives an empty result.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "mix")
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), size.alias("size")) \
        .write.parquet(f"{folder}/sizes")
    sized = spark.read.parquet(f"{folder}/sizes")
    totals = sorted(((r["source"], r["total"]) for r in sized.groupBy("source").agg(F.sum("size").alias("total")).collect()),
                    key=lambda x: (x[0] is None, x[0] or ""))
    targets = source_targets([t for _, t in totals], [weights[i % len(weights)] for i in range(len(totals))], most)
    shares = spark.createDataFrame(
        [(i, s, t, target, target / t if t else 0.0) for i, ((s, t), target) in enumerate(zip(totals, targets))],
        "source_no int, source string, source_size long, target double, wanted double")
    planned = sized.join(F.broadcast(shares), sized["source"].eqNullSafe(shares["source"])).select(
        "doc_id", sized["source"], "size", "source_size", "target", "source_no",
        F.when(F.col("size") > 0, F.floor(F.col("wanted") + _EDGE)).otherwise(0).cast("int").alias("whole"),
        F.when(F.col("size") > 0, F.greatest(F.col("wanted") - F.floor(F.col("wanted") + _EDGE), F.lit(0.0)))
        .otherwise(0.0).alias("chance"))

    done = [planned.where(f"chance <= {_EDGE}").withColumn("chance", F.lit(0.0))]
    open_, turn = planned.where(f"chance > {_EDGE}"), 0
    while counts := open_.groupBy("source_no").count().collect():
        blocks = spark.createDataFrame([(r[0], -(-r[1] // BLOCK)) for r in counts], "source_no int, blocks int")
        order = F.xxhash64("doc_id", F.lit(turn))
        dealt = open_.join(F.broadcast(blocks), "source_no").withColumn("order", order) \
            .withColumn("block", F.pmod("order", "blocks").cast("int"))
        dealt.groupBy("source_no", "block").applyInPandas(_balance_block, dealt.schema) \
            .select(*planned.columns).write.parquet(f"{folder}/{turn}")
        moved = spark.read.parquet(f"{folder}/{turn}")
        done.append(moved.where("chance in (0, 1)"))
        open_, turn = moved.where("chance not in (0, 1)"), turn + 1
    result = done[0]
    for part in done[1:]:
        result = result.union(part)
    copies = F.col("whole") + F.col("chance").cast("int")
    return result.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"),
                         (copies * F.col("size")).alias("taken"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a source-balanced mix of all ``documents`` takes."""
    return mix_sources(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source")

"""Near-duplicate documents by b-bit MinHash.

Every text gets ``BANDS * ROWS`` minima of its shingle hashes. Documents that agree
in all minima of a band are candidates; of the minima themselves only two bits each are kept,
packed into longs, and counting equal bit pairs (corrected for chance agreement)
estimates a candidate's similarity. A parity bitmap of each set, one bit for each remainder of
its hashes, then gives a certain bound: two bitmaps never differ in more bits than their sets differ
in shingles. Candidates that pass both are confirmed on their full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.llm.shingles import constants, mix, shingle_sets
from eventide.session import run_folder, small_batches
from eventide.sources import read_table

#: A pair of similarity 0.75 misses every band with probability (1 - 0.75**5)**40, about 2 in 100,000.
BANDS, ROWS = 40, 5
#: Two bits of each minimum are kept: 32 minima in a long.
LONGS = -(-BANDS * ROWS // 32)
#: The estimate's standard deviation is below 0.035; candidates this far under the limit are not confirmed.
MARGIN = 0.2
#: Longs in a parity bitmap. It tells apart sets of up to a few thousand shingles; larger ones rest on the estimate.
PARITY_LONGS = 32

#: Pairs that one copy of a text is confirmed against; a text with more pairs is sent once for each part of them.
PAIRS_PER_TEXT = 512

_SKETCH = "doc_id long, n_shingles long, digest binary, bands array<long>, bits array<long>, parity array<long>"


def _minima(hashes: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Smallest value of each multiplicative permutation over a set of 32-bit hashes."""
    parts = [(factors[:, None] * hashes[None, k:k + 2048]).min(axis=1)
             for k in range(0, len(hashes), 2048)]
    return reduce(np.minimum, parts)


def _parity(hashes: np.ndarray) -> np.ndarray:
    """One bit for each remainder of the hashes: whether an odd number of them has it."""
    counts = np.bincount((hashes % np.uint64(64 * PARITY_LONGS)).astype(np.int64), minlength=64 * PARITY_LONGS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _sketches(frames: Iterator[pd.DataFrame], width: int) -> Iterator[pd.DataFrame]:
    factors = (constants(BANDS * ROWS, 3) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    row_factors, band_seeds = constants(ROWS, 4), constants(BANDS, 5)
    shifts = np.arange(0, 64, 2, dtype=np.uint64)
    for frame in frames:
        sizes, digests, parities = [], [], []
        minima = np.zeros((len(frame), BANDS * ROWS), np.uint32)
        for i, hashes in enumerate(shingle_sets(frame["text"], width)):
            sizes.append(len(hashes))
            parities.append(_parity(hashes))
            digests.append(hashlib.blake2b(hashes.tobytes(), digest_size=16).digest() if len(hashes) else None)
            if len(hashes):
                minima[i] = _minima((hashes >> np.uint64(32)).astype(np.uint32), factors)
        grouped = minima.reshape(-1, BANDS, ROWS).astype(np.uint64)
        bands = mix((grouped * row_factors).sum(axis=2, dtype=np.uint64) + band_seeds)
        codes = np.zeros((len(frame), LONGS * 32), np.uint64)
        codes[:, :BANDS * ROWS] = (minima * np.uint32(0x9E3779B1)) >> np.uint32(30)
        bits = np.bitwise_or.reduce(codes.reshape(-1, LONGS, 32) << shifts, axis=2)
        yield pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64"), "n_shingles": sizes, "digest": digests,
                            "bands": list(bands.view(np.int64)), "bits": list(bits.view(np.int64)),
                            "parity": parities})


def _estimate(a: str, b: str) -> Column:
    """Similarity of two packed sketches: the share of equal bit pairs, less what chance gives."""
    different = F.lit(0)
    for k in range(LONGS):
        x = F.col(a)[k].bitwiseXOR(F.col(b)[k])
        folded = x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x5555555555555555))
        different = different + F.bit_count(folded)
    same = 1 - different / F.lit(float(BANDS * ROWS))
    return (same - 0.25) / 0.75


def _may_link(percent: int) -> Column:
    """Whether the sketches of ``a`` and ``b`` allow a similarity of ``percent``.

    Sets that similar differ in at most ``(100 - percent) / (100 + percent)`` of their summed sizes.
    """
    unlike = F.aggregate(F.zip_with("parity_a", "parity_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                         F.lit(0), lambda total, n: total + n)
    return (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")) \
        & (_estimate("bits_a", "bits_b") >= percent / 100 - MARGIN) \
        & ((100 + percent) * unlike <= (100 - percent) * (F.col("n_a") + F.col("n_b")))


def _confirmed(frames: Iterator[pd.DataFrame], width: int, percent: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        keep = []
        known: dict[int, np.ndarray] = {}
        for b, left, right in zip(frame["b"], shingle_sets(frame["text_a"], width), frame["text_b"]):
            if b not in known:  # pairs arrive sorted by b
                known = {b: next(shingle_sets([right], width))}
            other = known[b]
            common = len(np.intersect1d(left, other, assume_unique=True))
            keep.append(100 * common >= percent * (len(left) + len(other) - common))
        yield frame.loc[keep, ["a", "b"]]


def _linked(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets are similar enough; ``pairs`` is a stored table.

    The pairs of a much-paired ``b`` are dealt to several parts by ``a``, so they don't meet in one task.
    """
    crowded = pairs.groupBy("b").count().where(F.col("count") > PAIRS_PER_TEXT) \
        .select("b", F.ceil(F.col("count") / PAIRS_PER_TEXT).alias("parts"))
    part = F.when(F.col("parts").isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64("a"), "parts")).cast("int")
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")) \
        .join(pairs.select("b").distinct(), "b", "left_semi").join(crowded, "b", "left") \
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)).cast("int") - 1))).drop("parts")
    dealt = pairs.join(crowded.hint("rebalance"), "b", "left").select("a", "b", part.alias("part"))
    return dealt.join(left, "a").join(right, ["b", "part"]).select("a", "b", "text_a", "text_b").mapInPandas(
        partial(_confirmed, width=width, percent=percent), "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored. Returns one row per
    input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable over
    links) and ``kept`` (whether that is the row's own id).

    Documents with equal sets are collapsed first, so thousands of copies cost one sketch. Every document is
    compared with the smallest id in its band buckets, then with the smallest id of each bucket whose component
    it isn't in yet; last, only pairs still in different components are compared. So a large group never yields all
    its pairs, and no candidate is left out. Null or empty texts and texts of white space have no shingles and stand alone;
    a null id stands alone with a null component and is kept; an empty table gives an empty result.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    with small_batches(spark):
        docs.mapInPandas(partial(_sketches, width=width), _SKETCH).write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")
    usable = sketches.where("doc_id is not null and digest is not null")
    first = usable.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    usable.select("doc_id", "digest").join(first.hint("rebalance"), "digest").select("doc_id", "first_id") \
        .write.parquet(f"{folder}/copies")
    copies = spark.read.parquet(f"{folder}/copies")
    single = sketches.join(copies.where("doc_id = first_id").select("doc_id").distinct(), "doc_id", "left_semi")

    rows = single.select("doc_id", F.explode("bands").alias("bucket"))
    buckets = rows.groupBy("bucket").agg(F.min("doc_id").alias("lead"), F.max("doc_id").alias("last")) \
        .where("lead < last").drop("last")
    rows.join(buckets.hint("rebalance"), "bucket").write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")

    texts = docs.where("doc_id is not null")
    bits = single.select("doc_id", "bits", "parity", "n_shingles")
    left, right = (bits.select(F.col("doc_id").alias(x), F.col("bits").alias(f"bits_{x}"),
                               F.col("parity").alias(f"parity_{x}"), F.col("n_shingles").alias(f"n_{x}")) for x in "ab")
    similar = _may_link(percent)

    def confirm(pairs: DataFrame, name: str) -> DataFrame:
        pairs.write.parquet(f"{folder}/pairs-{name}")
        with small_batches(spark):
            _linked(spark.read.parquet(f"{folder}/pairs-{name}"), texts, width, percent).write.parquet(f"{folder}/links-{name}")
        return spark.read.parquet(f"{folder}/links-{name}")

    def placed(links: DataFrame) -> DataFrame:
        """Bucket members with the component they are in so far."""
        labels = connected_components(links).withColumnRenamed("node", "doc_id")
        return members.join(labels, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))

    leads = members.where("doc_id <> lead").groupBy("doc_id").agg(F.min("lead").alias("lead"))
    pairs = leads.select(F.col("doc_id").alias("a"), F.col("lead").alias("b")).join(left, "a").join(right, "b")
    links = confirm(pairs.where(similar).select("a", "b"), "lowest")

    now = placed(links).where("doc_id <> lead").select("doc_id", "lead", "component").distinct()
    of_lead = placed(links).where("doc_id = lead").select("lead", F.col("component").alias("lead_component")).distinct()
    apart = now.join(of_lead, "lead").where("component <> lead_component").join(
        leads, ["doc_id", "lead"], "left_anti").select(F.col("doc_id").alias("a"), F.col("lead").alias("b"))
    links = links.union(confirm(apart.join(left, "a").join(right, "b").where(similar).select("a", "b"), "leads"))

    now = placed(links)
    mixed = now.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                      F.count("*").alias("n")).where("low < high and n > 2").select("bucket")
    now.join(mixed.hint("rebalance"), "bucket").where("doc_id <> lead").join(bits, "doc_id") \
        .write.parquet(f"{folder}/unsettled")
    rest = spark.read.parquet(f"{folder}/unsettled")
    left, right = (rest.select("bucket", *(F.col(c).alias(f"{n}{x}") for c, n in (
        ("doc_id", ""), ("component", "component_"), ("bits", "bits_"), ("parity", "parity_"),
        ("n_shingles", "n_")))) for x in "ab")
    pairs = left.join(right, "bucket").where("a > b and component_a <> component_b").where(similar) \
        .select("a", "b").distinct()
    labels = connected_components(links.union(confirm(pairs, "rest")))

    labels = copies.distinct().join(labels.withColumnRenamed("node", "first_id"), "first_id", "left") \
        .groupBy("doc_id").agg(F.min(F.coalesce("component", "first_id")).alias("component_id"))
    return sketches.select("doc_id", "n_shingles").join(labels, "doc_id", "left") \
        .withColumn("component_id", F.coalesce("component_id", "doc_id")) \
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups over every whole text of ``documents``: five-word shingles, similarity 0.75."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))

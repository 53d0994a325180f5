"""Exact deduplication with a separate path for texts that occur very often."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.session import run_folder
from eventide.sources import read_table

#: Digests that one task tracks, and that are broadcast at most. A text that more than one row in
#: ``TRACKED`` holds is always among those tracked.
TRACKED = 1024

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def misra_gries(values: Iterator[pd.Series], k: int = TRACKED) -> Counter:
    """Frequent values of a stream with lower bounds of their counts, never holding more than ``k`` between batches.

    Any value that makes up more than ``1 / (k + 1)`` of the stream is in the result.
    """
    counts: Counter = Counter()
    for batch in values:
        counts.update(batch)
        if len(counts) > k:
            cut = sorted(counts.values(), reverse=True)[k]
            counts = Counter({value: n - cut for value, n in counts.items() if n > cut})
    return counts


def _frequent(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = misra_gries(frame["text_sha256"] for frame in frames)
    if counts:
        yield pd.DataFrame({"text_sha256": list(counts), "n": list(counts.values())})


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Find the row that stays for every group of equal texts: the one with the largest ``doc_id``.

    Texts are equal when identical after lower-casing A-Z; null counts as empty. Returns one row per input
    row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Each task lists its frequent digests (Misra-Gries); counts and winners of the most frequent are then verified over all
    rows and broadcast, at most ``TRACKED`` of them, so their rows are settled where they lie. All other digests,
    none of which can be a large share of the rows, are shuffled. A null id wins only among null ids; rows
    repeated under one id all count, and all are kept if the id wins. An empty table gives an empty result.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "exact-duplicates")
    text = F.translate(F.coalesce("text", F.lit("")), _UPPER, _LOWER)
    docs.select("doc_id", F.sha2(text, 256).alias("text_sha256")).write.parquet(folder)
    digests = spark.read.parquet(folder)

    candidates = digests.select("text_sha256").mapInPandas(_frequent, "text_sha256 string, n long") \
        .groupBy("text_sha256").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "text_sha256").limit(TRACKED)
    winners = digests.join(F.broadcast(candidates.select("text_sha256")), "text_sha256").groupBy("text_sha256") \
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    winners.write.parquet(f"{folder}-winners")
    winners = F.broadcast(spark.read.parquet(f"{folder}-winners"))

    frequent = digests.join(winners, "text_sha256")
    same = Window.partitionBy("text_sha256")
    rest = digests.join(winners, "text_sha256", "left_anti") \
        .withColumn("keep_id", F.max("doc_id").over(same)).withColumn("group_size", F.count("*").over(same))
    return frequent.unionByName(rest).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def document_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts over every row of ``documents``, and which row of each stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


#: What ``document_exact_duplicates`` returns, over a view named ``documents``.
EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept, sha256(folded) AS text_sha256
FROM (SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
      FROM documents)
WINDOW same AS (PARTITION BY folded)
"""

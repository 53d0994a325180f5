"""Training corpus from raw documents: filter, deduplicate, mix and tokenize.

Each stage is a function of ``(spark, docs, tables_dir)``. Its result is written as Parquet and read
again as the next stage's ``docs``; all stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.byte_bpe import encode_and_decode
from eventide.llm.line_dedup import remove_repeated_windows
from eventide.llm.mixing import mix_sources
from eventide.llm.near_dedup import near_duplicates
from eventide.llm.quality import ACCEPTED, score_quality, train_quality
from eventide.session import run_folder
from eventide.sources import read_table


def _sized(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with ``n_chars``, where it has that column, brought up to its text."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    return docs.select(*columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = train_quality(docs, read_table(spark, tables_dir, "labels"))
    scored = score_quality(docs.select("text", F.struct(*docs.columns).alias("own")), model)
    return scored.where(F.col("score") >= ACCEPTED).select("own.*")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove three-line passages that an earlier document holds; a document may be left with an empty text."""
    return _sized(remove_repeated_windows(docs), docs.columns)


def _by_text(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_key``, which tells apart different texts under one id; null without an id."""
    return docs.withColumn("_key", F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, and one row of those equal in id and text.

    Different texts under one id are documents of their own. Rows with a null id belong to no group and all stay.
    """
    keyed = _by_text(docs)
    groups = near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text")).select(F.col("doc_id").alias("_key"), "component_id")
    smallest = F.min(F.struct("doc_id", "_key"))["_key"].alias("_key")
    kept = keyed.select("_key", "doc_id").where("_key is not null").join(groups.distinct(), "_key") \
        .groupBy("component_id").agg(smallest).select("_key")
    one = Window.partitionBy("_key").orderBy("text")
    unique = keyed.join(kept, "_key", "left_semi").withColumn("_copy", F.row_number().over(one)).where("_copy = 1")
    return unique.select(*docs.columns).union(docs.where("doc_id is null"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights; rows occur once per copy.

    Rows with a null id cannot be matched to their share and enter once.
    """
    keyed = _by_text(docs)
    copies = mix_sources(keyed.select(F.col("_key").alias("doc_id"), "text", "source")).where("copies > 0 and doc_id is not null") \
        .select(F.col("doc_id").alias("_key"), F.col("copies").alias("_copies")).dropDuplicates(["_key"])
    repeated = keyed.join(copies, "_key") \
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)
    return repeated.union(docs.where("doc_id is null"))


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with a check that they decode to its text.

    Returns ``doc_id``, ``n_tokens``, ``ids`` (little-endian unsigned 32-bit) and ``text`` as decoded.
    """
    return encode_and_decode(docs).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids",
        F.decode("decoded", "UTF-8").alias("text"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", cut_repeated_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("mixing to target weights", mix_to_weights),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, writing each result to the shared folder."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

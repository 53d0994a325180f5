"""Removal of repeated passages: overlapping windows of three lines or sentences, found over the whole corpus."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.session import run_folder
from eventide.sources import read_table

#: Lines, or sentences of lines, per window.
UNITS = 3
#: Words that make a passage of fewer.
LONG_WORDS = 50

#: What ends a sentence within a line.
_ENDS = (". ", "! ", "? ", "… ", "。", "！", "？")
_WHITE = " \t\n\r\f\v"


def _bare(text: Column) -> Column:
    return F.btrim(text, F.lit(_WHITE))


def _pieces(text: str) -> Column:
    """A text's lines, split further behind each of ``_ENDS``; so a piece with such an end is followed by more of its line."""
    marked = F.col(text)
    for end in _ENDS:
        marked = F.replace(marked, F.lit(end), F.lit(end + "\n"))
    return F.split(marked, "\n", -1)


def _ends_line(piece: Column) -> Column:
    return ~reduce(or_, (F.endswith(piece, F.lit(end)) for end in _ENDS))


def _joined(pieces: Column) -> Column:
    """Pieces in a row as text again."""
    text = F.array_join(pieces, "\n")
    for end in _ENDS:
        text = F.replace(text, F.lit(end + "\n"), F.lit(end))
    return text


def passage_windows(docs: DataFrame) -> DataFrame:
    """One row per window: its document, the numbers of its first and last piece of text and its hash.

    A text is a row of units: its lines, and within a line its sentences. Every three units in a row are a window, however short, and so
    are one or two with ``LONG_WORDS`` together. Blank lines and initials (one letter and a full stop within a line) are no
    units. Units are compared without white space around them.
    """
    def unit(piece, i):
        bare = _bare(piece)
        return F.struct(i.alias("at"), bare.alias("text"), F.size(F.split(bare, " ")).alias("words"),
                        (_ends_line(piece) | (F.length(bare) > 2)).alias("counts"))

    units = docs.where("doc_id is not null and text is not null").select(
        "doc_id", F.hash("text").alias("version"),
        F.filter(F.transform(_pieces("text"), unit), lambda x: (x["text"] != "") & x["counts"]).alias("units"))

    def windows_from(first, k):
        second, third = F.get("units", k + 1), F.get("units", k + 2)
        alone = first["words"] >= LONG_WORDS
        ends = [(alone, [first]), (~alone & (second["words"] < LONG_WORDS) & (first["words"] + second["words"] >= LONG_WORDS), [first, second]),
                (third.isNotNull(), [first, second, third])]
        return F.array(*(F.when(holds, F.struct(
            first["at"].alias("start"), rows[-1]["at"].alias("end"), F.xxhash64(*(r["text"] for r in rows)).alias("h"),
            F.hash(*(r["text"] for r in rows)).alias("check"))) for holds, rows in ends))

    windows = F.flatten(F.transform("units", windows_from))
    return units.select("doc_id", "version", F.explode(F.filter(windows, lambda w: w.isNotNull())).alias("w")) \
        .select("doc_id", "version", "w.*")


def _kept(pieces: str, runs: str) -> Column:
    """The pieces in ``runs`` as one text; a line that loses its end to a cut still ends."""
    def text(run, k):
        before = F.get(runs, k - 1)
        ends = (k > 0) & (run["length"] > 0) & (_ends_line(F.get(pieces, run["from"] - 1))
                                                | _ends_line(F.get(pieces, before["from"] + before["length"] - 1)))
        return F.concat(F.when(ends, "\n").otherwise(""), _joined(F.slice(pieces, run["from"] + 1, run["length"])))

    return F.array_join(F.transform(runs, text), "")


def remove_repeated_windows(docs: DataFrame) -> DataFrame:
    """Cut every later occurrence of a repeated window of lines or sentences out of the texts.

    ``docs`` needs ``doc_id`` and ``text``; all its columns are returned, with ``text`` rewritten and
    ``lines_removed`` added (replacing a column of that name): by how many lines the text is shorter, so 0 if only sentences within
    lines went. The occurrence with the smallest (``doc_id``, place) stays, so a removed passage always still stands
    earlier. Overlapping occurrences are merged to covered ranges first and each text is rebuilt from the ranges between them.

    No row is dropped: a document that only repeats earlier ones is left with an empty text. Null
    texts and null ids stay unchanged; rows repeated under one id with one text count as one document. See ``passage_windows`` for
    what counts as a passage; words shared only within sentences that differ stay.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "line-windows")
    passage_windows(docs).write.parquet(f"{folder}/all")
    windows = spark.read.parquet(f"{folder}/all")
    # Few windows repeat, so all of them are first counted by one hash alone; the rest is looked at for those that do.
    # The rebalanced sides have exchanges of their own, so adaptive execution can split a hot window.
    often = windows.groupBy("h").agg(F.count("*").alias("n")).where("n > 1").select("h")
    windows.join(often.hint("rebalance"), "h").write.parquet(f"{folder}/often")
    windows = spark.read.parquet(f"{folder}/often")
    first = F.struct("doc_id", "start", "version")
    repeated = windows.groupBy("h", "check").agg(F.min(first).alias("first"), F.max(first).alias("last")) \
        .where("first <> last").select("h", "check", "first")
    later = windows.join(repeated.hint("rebalance"), ["h", "check"]).where(first != F.col("first"))

    by_start = Window.partitionBy("doc_id", "version").orderBy("start")
    before = F.coalesce(F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1))
    gaps = later.select("doc_id", "version", "start", "end", (before + 1).alias("from")) \
        .withColumn("length", F.greatest(F.col("start") - F.col("from"), F.lit(0)))
    gap = F.when(F.col("length") > 0, F.struct("from", "length"))
    ranges = gaps.groupBy("doc_id", "version").agg(
        F.sort_array(F.collect_list(gap)).alias("kept_ranges"), (F.max("end") + 1).alias("tail"))

    columns = [F.col(f"docs.{c}") for c in docs.columns if c not in ("text", "lines_removed")]
    joined = docs.alias("docs").join(
        ranges.alias("r"), (F.col("docs.doc_id") == F.col("r.doc_id"))
        & (F.hash("docs.text") == F.col("r.version")), "left")
    changed = joined.select(*columns, "docs.text", "r.kept_ranges", "r.tail",
                            F.when(F.col("r.tail").isNotNull(), _pieces("docs.text")).alias("pieces"))
    last = F.struct(F.col("tail").alias("from"), (F.size("pieces") - F.col("tail")).alias("length"))
    changed = changed.withColumn("runs", F.when(F.col("tail").isNotNull(), F.concat("kept_ranges", F.array(last)))) \
        .withColumn("kept", F.when(F.col("tail").isNotNull(), _kept("pieces", "runs")))

    def lines(text):
        return F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1

    nothing = (F.size("runs") == 1) & (F.col("runs")[0]["length"] == 0)
    return changed.select(
        *(c for c in docs.columns if c not in ("text", "lines_removed")),
        F.when(F.col("tail").isNull(), F.col("text")).otherwise(F.col("kept")).alias("text"),
        F.when(F.col("tail").isNull(), 0).otherwise(
            lines(F.col("text")) - F.when(nothing, 0).otherwise(lines(F.col("kept")))).alias("lines_removed"))


def document_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``documents`` without the passages that an earlier document already holds."""
    return remove_repeated_windows(read_table(spark, tables_dir, "documents").select("doc_id", "text"))

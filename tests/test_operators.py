"""Small operators and column functions on hand-made rows, odd values included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventide.functions import (
    clean_ref,
    commit_count,
    day_first_date,
    event_time,
    format_time,
    hour_bucket_of_text,
)
from eventide.operators import first_document, latest_per_key, union_padded, union_tagged
from eventide.plans.facts import pull_request_events, push_events
from eventide.sources.tables import enforce_contract
from tests.eventdocs import docs_frame, golden_docs


def test_interval_extraction_is_half_open(spark):
    docs = docs_frame(spark, golden_docs())
    pushes = push_events(docs, "2015-01-01T00:00:00Z", "2015-01-01T01:00:00Z").collect()
    assert sorted((r["actor"], r["ref"]) for r in pushes) == [("ann", "dev"),
                                                            ("bob", "refs/tags/v1")]
    prs = pull_request_events(docs, "2015-01-01T00:00:00Z", "2015-01-02T00:00:00Z")
    assert prs.count() == 4


def test_column_functions_on_odd_values(spark):
    rows = [
        ("refs/heads/a/refs/heads/b", "2015-01-06T14:00:00+00:00", "8-1-2019 09:30"),
        (None, "2015-01-06T14:00:00.000Z", "31-02-2019"),
        ("refs/tags/v1", "2015-01-06T14:00:01Z", "garbage"),
    ]
    frame = spark.createDataFrame(rows, "ref string, created string, noted string").withColumn(
        "commits", F.when(F.col("ref").isNull(), F.lit(None)).otherwise(
            F.array(F.lit(True), F.lit(False))))
    out = frame.select(
        clean_ref(F.col("ref")).alias("ref"),
        commit_count(F.col("commits")).alias("n"),
        event_time(F.col("created")).alias("t"),
        hour_bucket_of_text(F.col("created")).alias("h"),
        day_first_date(F.col("noted")).alias("d"),
        format_time(event_time(F.col("created"))).alias("iso"),
        format_time(event_time(F.col("created")), "day").alias("day"),
    ).collect()
    assert [r["ref"] for r in out] == ["a/b", "", "refs/tags/v1"]
    assert [r["n"] for r in out] == [2, 0, 2]
    assert [r["h"] for r in out] == [dt.datetime(2015, 1, 6, 13), dt.datetime(2015, 1, 6, 13),
                                     dt.datetime(2015, 1, 6, 14)]
    assert [r["d"] for r in out] == [dt.date(2019, 1, 8), None, None]
    assert out[2]["iso"] == "2015-01-06T14:00:01Z" and out[0]["day"] == "2015-01-06"
    assert out[0]["t"] == dt.datetime(2015, 1, 6, 14)


def test_latest_per_key_keeps_the_whole_winning_row(spark):
    rows = [("k", 1, "old", 5), ("k", 3, None, None), ("k", 2, "mid", 7), ("j", 1, "x", 1)]
    frame = spark.createDataFrame(rows, "key string, seq long, a string, b int")
    got = {r["key"]: (r["a"], r["b"]) for r in
           latest_per_key(frame, ["key"], ["seq"], ["a", "b"]).collect()}
    assert got == {"k": (None, None), "j": ("x", 1)}


def test_unions_pad_and_tag(spark):
    left = spark.createDataFrame([(1, "a")], "id int, x string")
    right = spark.createDataFrame([(2, 3.5)], "id int, y double")
    padded = sorted(tuple(r) for r in union_padded(left, right).collect())
    assert padded == [(1, "a", None), (2, None, 3.5)]
    tagged = union_tagged({"low": left, "high": left}, "tag")
    assert sorted(r["tag"] for r in tagged.collect()) == ["high", "low"]


def test_first_document_is_repeatable_and_empty_safe(spark):
    frame = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "seq int, v string")
    assert [tuple(r) for r in first_document(frame, ["seq"]).collect()] == [(1, "a")]
    assert first_document(frame.where("false"), ["seq"]).count() == 0


def test_enforce_contract_rejects_null_and_repeated_keys(spark):
    frame = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    assert enforce_contract(frame, ["id"], ["id"], "t").count() == 2
    # Made-up bad rows: a NULL key, then a repeated key.
    with pytest.raises(Exception, match="NULL in id"):
        enforce_contract(frame.union(spark.createDataFrame([(None, "c")], frame.schema)),
                         ["id"], None, "t").collect()
    with pytest.raises(ValueError, match="held by several rows"):
        enforce_contract(frame.union(frame), ["id"], ["id"], "t")


def test_mart_counts_that_overflow_fail_instead_of_wrapping(spark):
    from eventide.functions import to_int

    # Made-up totals: one fits in 32 bits, one does not.
    frame = spark.createDataFrame([(2 ** 31 - 1,), (None,)], "v long")
    assert [r[0] for r in frame.select(to_int(F.col("v"), "v")).collect()] == [2 ** 31 - 1, None]
    too_big = spark.createDataFrame([(2 ** 31,)], "v long")
    original = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="does not fit"):
            too_big.select(to_int(F.col("v"), "v")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", original)

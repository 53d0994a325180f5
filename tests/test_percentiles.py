"""Exact discrete percentiles against a brute-force sort."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventide.operators import percentile_disc
from eventide.operators.percentiles import _in_sampled_ranges


def brute(values, pct):
    present = sorted(v for v in values if v is not None)
    if not present:
        return None
    rank = max(1, -(-pct * len(present) // 100))
    return present[rank - 1]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-200_000, 200_000)), max_size=60),
       st.sampled_from([0, 1, 5, 37, 50, 95, 100]))
def test_global_percentile_matches_sort(spark, values, pct):
    frame = spark.createDataFrame([(v,) for v in values], "temp int")
    row = percentile_disc(frame, "temp", {"p": pct}).first()
    assert row["n"] == sum(v is not None for v in values)
    assert row["p"] == brute(values, pct)


def test_grouped_percentiles_keep_groups_without_values(spark):
    # Made-up rooms: one with values spread over several buckets, one with only NULLs.
    rows = [("a", v) for v in (5, -70_000, 70_000, 3, 3, 200_000, 9)] + [("b", None)]
    frame = spark.createDataFrame(rows, "room string, temp int")
    got = {r["room"]: tuple(r)[1:] for r in
           percentile_disc(frame, "temp", {"p05": 5, "p50": 50, "p95": 95}, ["room"]).collect()}
    values = [v for room, v in rows if room == "a"]
    assert got["a"] == (7, brute(values, 5), brute(values, 50), brute(values, 95))
    assert got["b"] == (0, None, None, None)


@pytest.mark.parametrize("column", ["cast(v as double) / 7", "cast(v as decimal(20, 3))", "date_add(date'2000-01-01', cast(v % 9999 as int))",
                                    "v * 4000000000", "cast(v as string)"])
def test_any_ordered_column_matches_sort(spark, column):
    frame = spark.range(5000).selectExpr("id * 7919 % 4001 as v", "id % 3 as room").selectExpr("room", f"{column} as v")
    values = {}
    for r in frame.collect():
        values.setdefault(r["room"], []).append(r["v"])
    found = percentile_disc(frame, "v", {"p05": 5, "p999": 99.9}, ["room"])
    assert found.schema["p05"].dataType == frame.schema["v"].dataType
    assert {r["room"]: tuple(r)[1:] for r in found.collect()} == {
        room: (len(v), brute(v, 5), sorted(v)[-(-999 * len(v) // 1000) - 1]) for room, v in values.items()}


def test_no_task_sorts_all_distinct_values(spark):
    # Made-up doubles, all distinct, crowded in a narrow range but for a few far away.
    frame = spark.range(200_000).selectExpr("if(id % 5000 = 0, id * 1e12, 1 + id * 1e-9) as v")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # ranges this small would be merged
    try:
        hist = _in_sampled_ranges(frame.selectExpr("v as _v", "1L as _c"), [])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    sizes = [r["count"] for r in hist.groupBy("_b").count().collect()]
    assert len(sizes) > 4 and max(sizes) < 2 * 200_000 / len(sizes)
    assert percentile_disc(frame, "v", {"p": 50}).first()["p"] == sorted(r["v"] for r in frame.collect())[99_999]


def test_null_group_is_a_group(spark):
    frame = spark.createDataFrame([(None, 4), (None, 2), ("a", 7), ("b", None)], "room string, temp int")
    found = {tuple(r) for r in percentile_disc(frame, "temp", {"p": 50}, ["room"]).collect()}
    assert found == {(None, 2, 2), ("a", 1, 7), ("b", 0, None)}


def test_table_is_read_once(spark, tmp_path):
    spark.range(1000).selectExpr("id % 3 as room", "cast(id as int) as temp").write.parquet(f"{tmp_path}/t")
    found = percentile_disc(spark.read.parquet(f"{tmp_path}/t"), "temp", {"p05": 5, "p95": 95}, ["room"])
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan") == 1

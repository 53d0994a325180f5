"""The ordered export: positions are contiguous and files read in name order ascend."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from eventide.plans.export import number_in_order, time_ordered_push_export
from eventide.sources.tables import write_sorted


def test_files_in_name_order_give_ascending_positions(spark, data_root):
    exported = time_ordered_push_export(spark, os.path.join(data_root, "sf0.01"))
    files = sorted(f.removeprefix("file://") for f in exported.inputFiles())
    positions = []
    for path in files:
        positions.extend(pq.read_table(path, columns=["position"]).column(0).to_pylist())
    assert positions == list(range(1, len(positions) + 1))
    ordered = exported.orderBy("position").select("created_at", "actor", "repo").collect()
    keys = [tuple(r) for r in ordered]
    assert keys == sorted(keys)


def test_numbering_and_sorted_files_across_several_ranges(spark, tmp_path):
    # Made-up keys in scrambled order, with ties on the first column broken by the second.
    rows = [(i % 7, (i * 37) % 101, f"v{i}") for i in range(300)]
    frame = spark.createDataFrame(rows, "a int, b int, v string").repartition(5)
    numbered = number_in_order(spark, frame, ["a", "b"], str(tmp_path / "work"))
    write_sorted(numbered, str(tmp_path / "out"), ["position"], files=4)
    files = sorted(str(p) for p in (tmp_path / "out").glob("part-*.parquet"))
    assert len(files) == 4
    got = []
    for path in files:
        table = pq.read_table(path, columns=["position", "a", "b"]).to_pylist()
        got.extend((r["position"], r["a"], r["b"]) for r in table)
    assert [g[0] for g in got] == list(range(1, 301))
    assert [(g[1], g[2]) for g in got] == sorted((a, b) for a, b, _ in rows)

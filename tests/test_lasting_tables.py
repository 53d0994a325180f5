"""Jobs on lasting tables: tables stored as folders, second runs, late files, stops while publishing."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from eventide.__main__ import job_options
from eventide.plans import repair
from eventide.plans.archive import ARCHIVE_SCHEMA, archive_documents
from eventide.plans.facts import push_events_extract
from eventide.plans.loads import (
    ensure_fact_table,
    event_load_hourly,
    push_events_backfill,
    push_events_hourly_load,
    read_facts,
    sequential_hourly_replay,
)
from eventide.plans.marts import user_activity_daily_refresh
from eventide.schemas import PUSH_FACT_COLUMNS
from eventide.sources import tables
from eventide.sources.tables import ensure_table, read_parquet, upsert_by_key
from eventide.streaming import events, sensors
from tests.eventdocs import doc, docs_frame, readings_frame


@pytest.fixture(scope="module")
def part_files(spark, data_root, tmp_path_factory):
    """The smallest tables, with documents and readings as folders of several part files."""
    source, folder = os.path.join(data_root, "sf0.001"), tmp_path_factory.mktemp("parts")
    for name in ("event_docs", "sensor_readings", "dwh_push_events", "dwh_pull_request_events"):
        path = f"{source}/{name}.parquet"
        # part files in an order that has nothing to do with arrival
        spark.read.parquet(path).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def rows(frame):
    return sorted(map(str, frame.collect()))


@pytest.mark.parametrize("job", [events.streaming_push_events_upsert, events.streaming_hourly_event_counts,
                                 events.streaming_bad_document_quarantine,
                                 sensors.streaming_room_daily_temperatures])
def test_stream_reads_a_folder_like_a_single_file(spark, data_root, part_files, job):
    assert rows(job(spark, part_files)) == rows(job(spark, os.path.join(data_root, "sf0.001")))


def test_stream_goes_on_in_its_target(spark, part_files, tmp_path):
    first = rows(events.streaming_push_events_upsert(spark, part_files, f"{tmp_path}/t"))
    commits = os.listdir(f"{tmp_path}/t/checkpoint/commits")
    assert rows(events.streaming_push_events_upsert(spark, part_files, f"{tmp_path}/t")) == first
    assert os.listdir(f"{tmp_path}/t/checkpoint/commits") == commits


def test_hourly_loads_add_up_in_a_target(spark, part_files, tmp_path):
    target, hour = f"{tmp_path}/t", dt.datetime(2015, 1, 12, 9)
    before = push_events_hourly_load(spark, part_files, hour, target).count()
    after = push_events_hourly_load(spark, part_files, hour + dt.timedelta(hours=1), target)
    extracted = push_events_extract(spark, part_files).where(F.col("created_at").between(
        F.lit("2015-01-12 09:05").cast("timestamp_ntz"), F.lit("2015-01-12 10:55").cast("timestamp_ntz")))
    assert after.count() >= before and extracted.join(after, PUSH_FACT_COLUMNS[:3], "left_anti").count() == 0


def test_mart_refreshes_add_up_in_a_target(spark, data_root, tmp_path):
    source, target = os.path.join(data_root, "sf0.001"), f"{tmp_path}/t"
    days = [dt.date(2015, 1, 6), dt.date(2015, 1, 7)]
    user_activity_daily_refresh(spark, source, days[0], target)
    found = user_activity_daily_refresh(spark, source, days[1], target)
    for day in days:
        alone = user_activity_daily_refresh(spark, source, day)
        assert rows(found.where(F.col("event_date") == day)) == rows(alone.where(F.col("event_date") == day)) != []


def test_backfill_reports_failed_hours_in_its_target(spark, part_files, tmp_path):
    hour = dt.datetime(2015, 1, 12, 9)
    push_events_backfill(spark, part_files, hour, hour + dt.timedelta(hours=3), f"{tmp_path}/t")
    report = spark.read.parquet(f"{tmp_path}/t/push_events_load_report")
    assert report.count() == 4 and "status" in report.columns


@pytest.mark.parametrize("moves", [5, 6, 7])
def test_stopped_replay_goes_on_after_its_last_hour(spark, part_files, tmp_path, monkeypatch, moves):
    from eventide.plans import loads
    from eventide.sources import tables

    move, moved, staged, stage = tables._move, [], [], loads.stage_versions

    def stopping(*args):
        if len(moved) == moves:  # between two tables, or with a partition moved out and none in its place
            moved.append(None)
            raise RuntimeError("made-up stop")
        moved.append(args)
        move(*args)

    def noting(spark, docs, table, path, hours):
        staged.append(hours)
        return stage(spark, docs, table, path, hours)

    monkeypatch.setattr(tables, "_move", stopping)
    monkeypatch.setattr(loads, "stage_versions", noting)
    first = dt.datetime(2015, 1, 12, 9)
    span = first, first + dt.timedelta(hours=7)
    with pytest.raises(RuntimeError):
        sequential_hourly_replay(spark, part_files, *span, f"{tmp_path}/t")
    finished = spark.read.json(f"{tmp_path}/t/replayed_hours").count()
    found = rows(sequential_hourly_replay(spark, part_files, *span, f"{tmp_path}/t"))
    assert 0 < finished < 8 and staged[-1][0] == first + dt.timedelta(hours=finished)
    assert found == rows(sequential_hourly_replay(spark, part_files, *span)) and len(found) == 8
    whole = push_events_backfill(spark, part_files, *span)
    assert rows(read_facts(spark, f"{tmp_path}/t/push_events", "push_events").select(*whole.columns)) == rows(whole)


def test_older_document_in_a_later_batch_loses(spark, tmp_path):
    path = f"{tmp_path}/push_events"
    ensure_fact_table(spark, "push_events", path)
    loader = events.EventBatchLoader({"push_events": path})
    for batch, seq in enumerate((9, 3)):  # made-up documents of one key
        loader(docs_frame(spark, [doc(seq, "PushEvent", "2015-01-01T00:00:00Z", "ann", "org/a", f"refs/heads/v{seq}", 1)]), batch)
    assert [r["ref"] for r in read_facts(spark, path, "push_events").collect()] == ["v9"]


def test_unreadable_time_is_set_aside(spark, tmp_path):
    path = f"{tmp_path}/push_events"
    ensure_fact_table(spark, "push_events", path)
    batch = docs_frame(spark, [  # made-up documents, one with a damaged time
        doc(1, "PushEvent", "2015-01-99T00:00:00Z", "ann", "org/a", "refs/heads/m", 1),
        doc(2, "PushEvent", "2015-01-01T00:00:00Z", "ann", "org/a", "refs/heads/m", 1)])
    events.EventBatchLoader({"push_events": path}, {}, f"{tmp_path}/quarantine")(batch, 0)
    assert read_facts(spark, path, "push_events").count() == 1
    assert [(r["seq"], r["reason"]) for r in spark.read.parquet(f"{tmp_path}/quarantine").collect()] == [(1, "unreadable_time")]


def test_one_type_fails_alone(spark, part_files, monkeypatch):
    from pyspark.errors import PySparkException

    from eventide.plans import loads
    load = loads.load_hour

    def broken(spark, docs, table, *args):
        if table == "push_events":
            raise PySparkException("made-up failure")
        return load(spark, docs, table, *args)

    monkeypatch.setattr(loads, "load_hour", broken)
    found = {r["fact_table"]: r["status"] for r in event_load_hourly(spark, part_files).collect()}
    assert found == {"push_events": "failed", "pull_request_events": "loaded"}


@pytest.mark.parametrize("damaged,other", [("push_events", "pull_request_events"), ("pull_request_events", "push_events")])
def test_damaged_file_of_one_type_leaves_the_other(spark, part_files, tmp_path, damaged, other):
    target = f"{tmp_path}/t"
    hour = dt.datetime(2015, 1, 6, 14)
    before = {r["fact_table"]: r for r in event_load_hourly(spark, part_files, hour, target).collect()}
    for folder, _, files in os.walk(f"{target}/{damaged}/event_date=2015-01-06"):
        for name in files:
            if name.endswith(".parquet"):  # made-up damage: the stored bytes are replaced
                with open(f"{folder}/{name}", "wb") as file:
                    file.write(b"PAR1 no longer readable PAR1")
                os.path.exists(f"{folder}/.{name}.crc") and os.rename(f"{folder}/.{name}.crc", f"{tmp_path}/{name}.crc")
    found = {r["fact_table"]: r for r in event_load_hourly(spark, part_files, hour, target).collect()}
    assert found[damaged]["status"] == "failed" and found[damaged]["total_rows"] is None
    assert found[other] == before[other] and found[other]["status"] == "loaded"


def archived(spark, path):
    found = spark.read.schema(ARCHIVE_SCHEMA).parquet(path).collect()
    return {r["id"]: (r["seq"], r["event_date"] and r["event_date"].day, r["payload"]["commits"][0]["sha"]) for r in found}, len(found)


def test_archived_document_moves_with_its_date(spark, tmp_path, monkeypatch):
    def push(seq, day, id_):  # made-up pushes
        return doc(seq, "PushEvent", day and f"2015-01-{day:02d}T00:00:00Z", "ann", "org/a", "refs/heads/m", 1, doc_id=id_)

    path = f"{tmp_path}/docs"
    archive_documents(spark, docs_frame(spark, [push(1, 1, "a"), push(2, 2, "b"), push(2, 2, "b"), push(3, None, "c"), push(4, 2, "d")]), path)
    assert archived(spark, path) == ({"a": (1, 1, "sha1_0"), "b": (2, 2, "sha2_0"), "c": (3, None, "sha3_0"), "d": (4, 2, "sha4_0")}, 4)
    later = docs_frame(spark, [push(5, 3, "a"), push(6, 1, "c"), push(0, 9, "d"), push(7, 7, "e")])
    clear = tables._clear_partitions

    def stopped(*args):
        raise RuntimeError("made-up stop")

    with monkeypatch.context() as patch:  # after the new rows were published, before old partitions are emptied
        patch.setattr(tables, "_clear_partitions", stopped)
        with pytest.raises(RuntimeError):
            archive_documents(spark, later, path)
    assert tables._clear_partitions is clear
    want = {"a": (5, 3, "sha5_0"), "b": (2, 2, "sha2_0"), "c": (6, 1, "sha6_0"), "d": (4, 2, "sha4_0"), "e": (7, 7, "sha7_0")}
    for batch in (docs_frame(spark, []), later):  # the next run finishes, and repeating changes nothing
        archive_documents(spark, batch, path)
        assert archived(spark, path) == (want, 5)


def test_new_archive_shuffles_whole_documents_once(spark, tmp_path, monkeypatch):
    merged, publish = [], tables._publish

    def seen(rows, path, partition_by):
        merged.append(rows._jdf.queryExecution().optimizedPlan().toString())
        publish(rows, path, partition_by)

    def beside(*args):
        raise AssertionError("a new archive needs no copy beside it")

    monkeypatch.setattr(tables, "_publish", seen)
    monkeypatch.setattr(tables, "_publish_merged", beside)
    monkeypatch.setattr(tables, "ROWS_PER_FILE", 2)
    made_up = [doc(seq, "PushEvent", f"2015-01-{1 + seq % 3:02d}T00:00:00Z", "ann", "org/a", "refs/heads/m", 1, doc_id=str(seq % 8))
               for seq in range(20)]
    archive_documents(spark, docs_frame(spark, made_up), f"{tmp_path}/docs")
    found, n = archived(spark, f"{tmp_path}/docs")
    assert n == 8 and {k: v[:2] for k, v in found.items()} == {str(seq % 8): (seq, 1 + seq % 3) for seq in range(12, 20)}
    assert len(merged) == 1 and merged[0].count("Repartition") == 1 and "Rebalance" not in merged[0]


def test_repair_stopped_before_the_marts_is_finished(spark, data_root, tmp_path, monkeypatch):
    small, target = os.path.join(data_root, "sf0.001"), f"{tmp_path}/t"
    whole = rows(repair.late_event_repair(spark, small))

    def stopped(*args):
        raise RuntimeError("made-up stop")

    with monkeypatch.context() as patch:
        patch.setattr(repair, "_repair_mart", stopped)
        with pytest.raises(RuntimeError):
            repair.late_event_repair(spark, small, target=target)
    assert rows(repair.late_event_repair(spark, small, target=target)) == whole and whole
    state = rows(read_facts(spark, f"{target}/push_events", "push_events")), rows(spark.read.parquet(f"{target}/user_activity"))
    assert rows(repair.late_event_repair(spark, small, target=target)) == []  # nothing is left to change
    assert state == (rows(read_facts(spark, f"{target}/push_events", "push_events")),
                     rows(spark.read.parquet(f"{target}/user_activity")))


def test_late_reading_changes_only_its_own_day(spark, tmp_path):
    tables_dir, target = f"{tmp_path}/in", f"{tmp_path}/t"

    def arrive(*readings):  # made-up readings
        frame = readings_frame(spark, [(str(i), "r", day, temp, "In") for i, (day, temp) in enumerate(readings)])
        frame.write.mode("append").parquet(f"{tables_dir}/sensor_readings.parquet")
        return {str(r[0]): tuple(r)[1:] for r in sensors.incremental_temperature_band(spark, tables_dir, target).collect()}

    def counts():
        return {(str(r[0]), r[1]): r[2] for r in spark.read.parquet(f"{target}/daily_temperature_counts")
                .select("noted_date_dt", "temp", "readings").collect()}

    assert arrive(("1-1-2019", 5), ("03-01-2019 10:00", 9), ("03-01-2019", 9), ("no date", 1), ("4-1-2019", None)) == {
        "2019-01-01": (1, 1, 5, 5), "2019-01-03": (2, 3, 5, 9)}
    before = counts()
    assert arrive(("02-01-2019", -7)) == {
        "2019-01-01": (1, 1, 5, 5), "2019-01-02": (1, 2, -7, 5), "2019-01-03": (2, 4, -7, 9)}
    assert counts() == before | {("2019-01-02", -7): 1}


SCHEMA = "room string, day date, n int, month date"


def upsert(spark, path, found):
    frame = spark.createDataFrame(found, SCHEMA)
    return upsert_by_key(spark, frame, path, ["room", "day"], ["room", "day", "n"], "month")


def stored(spark, path):
    return sorted(((r["room"], r["n"]) for r in read_parquet(spark, path, SCHEMA).collect()))


def test_rows_without_a_partition_value_stay(spark, tmp_path):
    path = f"{tmp_path}/t"
    ensure_table(spark, path, SCHEMA, "month")
    upsert(spark, path, [("a", None, 1, None), ("b", None, 1, None)])
    upsert(spark, path, [("b", None, 2, None), ("c", None, 2, None)])
    assert stored(spark, path) == [("a", 1), ("b", 2), ("c", 2)]


def test_stop_while_publishing_loses_no_row(spark, tmp_path, monkeypatch):
    path, day = f"{tmp_path}/t", dt.date(2020, 1, 1)
    ensure_table(spark, path, SCHEMA, "month")
    upsert(spark, path, [("a", day, 1, day)])
    publish = tables._publish

    def stopped(rows, path, partition_by):
        publish(rows.limit(0).union(rows.where("room = 'b'")), path, partition_by)  # only a part arrives
        raise RuntimeError("made-up stop")

    with monkeypatch.context() as patch:
        patch.setattr(tables, "_publish", stopped)
        with pytest.raises(RuntimeError):
            upsert(spark, path, [("b", day, 2, day)])
    assert stored(spark, path) == [("b", 2)]
    upsert(spark, path, [("c", day, 3, day)])
    assert stored(spark, path) == [("a", 1), ("b", 2), ("c", 3)]


def test_hourly_load_reads_only_the_fields_it_needs(spark, part_files, tmp_path, monkeypatch):
    from eventide.plans import loads

    plans = []

    def seen(spark, batch, *args, **options):
        plans.append(batch._jdf.queryExecution().executedPlan().toString())
        return 0, []

    ensure_fact_table(spark, "push_events", f"{tmp_path}/p")
    monkeypatch.setattr(loads, "upsert_by_key", seen)
    fields = loads.event_fields(loads.read_event_docs(spark, part_files))
    loads.upsert_facts(spark, loads.fact_rows(fields, "PushEvent", PUSH_FACT_COLUMNS), "push_events", f"{tmp_path}/p")
    assert "ReadSchema" in plans[0] and "message" not in plans[0] and "body" not in plans[0]


def test_command_line_settings_follow_the_defaults():
    assert job_options(push_events_hourly_load, ["start=2015-01-06T14:00", "target=/t"]) == {
        "start": dt.datetime(2015, 1, 6, 14), "target": "/t"}
    with pytest.raises(ValueError, match="no parameter"):
        job_options(push_events_hourly_load, ["hour=1"])

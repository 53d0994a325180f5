"""Fact upserts and mart publishing on Parquet folders."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventide.plans.loads import (
    ensure_fact_table,
    read_facts,
    hours_between,
    load_hour,
    load_hours,
)
from eventide.plans.marts import ensure_mart, refresh_days
from eventide.schemas import (
    PULL_REQUEST_FACT_COLUMNS,
    PUSH_FACT_COLUMNS,
    TABLE_SCHEMAS,
    USER_ACTIVITY_COLUMNS,
)
from eventide.sources.tables import read_parquet, replace_partitions
from tests.eventdocs import doc, docs_frame, golden_docs

DAY1, DAY2 = dt.date(2015, 1, 1), dt.date(2015, 1, 2)


def rows_of(spark, path, table):
    columns = {"push_events": PUSH_FACT_COLUMNS, "pull_request_events": PULL_REQUEST_FACT_COLUMNS,
               "user_activity": USER_ACTIVITY_COLUMNS}[table]
    if table in ("push_events", "pull_request_events"):
        frame = read_facts(spark, path, table).select(*columns)
    else:
        frame = read_parquet(spark, path, TABLE_SCHEMAS[table]).select(*columns)
    return sorted(tuple(r) for r in frame.collect())


@pytest.fixture()
def loaded(spark, tmp_path):
    """Both fact tables and marts after loading and publishing the golden documents."""
    docs = docs_frame(spark, golden_docs())
    folder = str(tmp_path)
    paths = {t: f"{folder}/{t}" for t in ("push_events", "pull_request_events")}
    for table, path in paths.items():
        ensure_fact_table(spark, table, path)
        load_hours(spark, docs, table, path, folder,
                   hours_between(dt.datetime(2015, 1, 1), dt.datetime(2015, 1, 2, 23)))
    marts = {m: f"{folder}/{m}" for m in ("user_activity", "repository_stats")}
    pushes = read_parquet(spark, paths["push_events"], TABLE_SCHEMAS["push_events"])
    prs = read_parquet(spark, paths["pull_request_events"], TABLE_SCHEMAS["pull_request_events"])
    for mart, path in marts.items():
        ensure_mart(spark, mart, path)
        refresh_days(spark, mart, pushes, prs, path, [DAY1, DAY2])
    return docs, paths, marts


def facts_now(spark, paths):
    """Freshly listed fact tables (a DataFrame keeps the file list it was created with)."""
    return (read_parquet(spark, paths["push_events"], TABLE_SCHEMAS["push_events"]),
            read_parquet(spark, paths["pull_request_events"],
                         TABLE_SCHEMAS["pull_request_events"]))


def test_loaded_state(spark, loaded):
    _, paths, marts = loaded
    assert len(rows_of(spark, paths["push_events"], "push_events")) == 5
    assert len(rows_of(spark, paths["pull_request_events"], "pull_request_events")) == 4
    users = rows_of(spark, marts["user_activity"], "user_activity")
    assert [(r[0], r[1]) for r in users] == [(DAY1, "ann"), (DAY1, "bob"), (DAY1, "cat"),
                                             (DAY2, "bob")]


def test_loading_the_same_hour_again_changes_nothing(spark, loaded):
    docs, paths, _ = loaded
    before = rows_of(spark, paths["push_events"], "push_events")
    assert load_hour(spark, docs, "push_events", paths["push_events"],
                     dt.datetime(2015, 1, 1, 0)) == ("loaded", 2)
    assert rows_of(spark, paths["push_events"], "push_events") == before


def test_changed_document_overwrites_its_key(spark, loaded):
    _, paths, marts = loaded
    changed = docs_frame(spark, [doc(2, "PushEvent", "2015-01-01T00:00:00Z", "ann", "org/a",
                                     "refs/heads/dev", 5)])
    before = rows_of(spark, paths["push_events"], "push_events")
    assert load_hour(spark, changed, "push_events", paths["push_events"],
                     dt.datetime(2015, 1, 1, 0))[0] == "loaded"
    after = rows_of(spark, paths["push_events"], "push_events")
    assert len(after) == len(before)
    assert (dt.datetime(2015, 1, 1), "ann", "org/a", "dev", 5) in after
    refresh_days(spark, "user_activity", *facts_now(spark, paths), marts["user_activity"], [DAY1])
    ann = [r for r in rows_of(spark, marts["user_activity"], "user_activity")
           if r[:2] == (DAY1, "ann")]
    assert ann[0][4] == 6


def test_late_event_adds_a_row_and_leaves_other_days(spark, loaded):
    _, paths, marts = loaded
    # A made-up late push by a new actor.
    late = docs_frame(spark, [doc(30, "PushEvent", "2015-01-01T00:30:00Z", "dan", "org/a",
                                  "refs/heads/main", 1)])
    day2_before = [r for r in rows_of(spark, marts["user_activity"], "user_activity")
                   if r[0] == DAY2]
    load_hour(spark, late, "push_events", paths["push_events"], dt.datetime(2015, 1, 1, 0))
    refresh_days(spark, "user_activity", *facts_now(spark, paths), marts["user_activity"], [DAY1])
    users = rows_of(spark, marts["user_activity"], "user_activity")
    assert (DAY1, "dan", 1, None, 1, dt.datetime(2015, 1, 1, 0, 30)) in users
    assert [r for r in users if r[0] == DAY2] == day2_before


def test_empty_day_clears_old_rows_and_leaves_others(spark, loaded):
    _, paths, marts = loaded
    pushes, prs = facts_now(spark, paths)
    empty_pushes = pushes.where(F.lit(False))
    empty_prs = prs.where(F.lit(False))
    before_day1 = [r for r in rows_of(spark, marts["user_activity"], "user_activity")
                   if r[0] == DAY1]
    refresh_days(spark, "user_activity", empty_pushes, empty_prs, marts["user_activity"], [DAY2])
    after = rows_of(spark, marts["user_activity"], "user_activity")
    assert [r for r in after if r[0] == DAY2] == []
    assert [r for r in after if r[0] == DAY1] == before_day1


def test_batch_with_a_broken_document_fails_and_writes_nothing(spark, loaded):
    _, paths, _ = loaded
    # A made-up batch: one good push and one without an actor in the same hour.
    batch = docs_frame(spark, [
        doc(40, "PushEvent", "2015-01-01T05:10:00Z", "eve", "org/a", "refs/heads/main", 1),
        doc(41, "PushEvent", "2015-01-01T05:20:00Z", None, "org/a", "refs/heads/main", 1),
    ])
    before = rows_of(spark, paths["push_events"], "push_events")
    assert load_hour(spark, batch, "push_events", paths["push_events"],
                     dt.datetime(2015, 1, 1, 5)) == ("failed", 0)
    assert rows_of(spark, paths["push_events"], "push_events") == before


def test_failed_publish_leaves_the_old_partition_readable(spark, loaded):
    _, paths, marts = loaded
    pushes, prs = facts_now(spark, paths)
    before = rows_of(spark, marts["user_activity"], "user_activity")
    from eventide.plans.marts import user_activity
    failing = user_activity(pushes, prs).withColumn(
        "push_count", F.raise_error(F.lit("made-up failure during the write")).cast("int"))
    with pytest.raises(Exception):
        replace_partitions(spark, failing, marts["user_activity"], USER_ACTIVITY_COLUMNS,
                           "event_date", [DAY1])
    assert rows_of(spark, marts["user_activity"], "user_activity") == before


@pytest.mark.parametrize("granularity", ["day", "hour"])
def test_backfill_in_one_pass_equals_hour_by_hour(spark, tmp_path, granularity):
    docs = docs_frame(spark, golden_docs() + [
        # Made-up edge rows: an on-the-hour '+00:00' time loads with the previous hour,
        # and a broken pull request fails its hour.
        doc(50, "PushEvent", "2015-01-01T02:00:00+00:00", "ann", "org/a", "refs/heads/z", 7),
        doc(51, "PullRequestEvent", "2015-01-01T03:10:00Z", None, "org/a", action="opened",
            number=1),
    ])
    # Hours holding documents; the other hours of the span load nothing either way.
    hours = [dt.datetime(2015, 1, 1, h) for h in (0, 1, 2, 3, 4, 5, 23)] + [
        dt.datetime(2015, 1, 2, 0)]
    results = {}
    for mode in ("one_pass", "hourly"):
        for table in ("push_events", "pull_request_events"):
            path = f"{tmp_path}/{mode}/{table}"
            ensure_fact_table(spark, table, path, granularity=granularity)
            if mode == "one_pass":
                report = load_hours(spark, docs, table, path, f"{tmp_path}/{mode}", hours)
                if table == "pull_request_events":
                    failed = [r["interval_start"] for r in report.collect()
                              if r["status"] == "failed"]
                    assert failed == [dt.datetime(2015, 1, 1, 3)]
            else:
                for hour in hours:
                    load_hour(spark, docs, table, path, hour)
            results[(mode, table)] = rows_of(spark, path, table)
    for table in ("push_events", "pull_request_events"):
        assert results[("one_pass", table)] == results[("hourly", table)]
    assert (dt.datetime(2015, 1, 1, 2), "ann", "org/a", "x/y", 1) in \
        results[("one_pass", "push_events")]


def test_sequential_replay_resumes_and_matches_the_one_pass_report(spark, tmp_path):
    from eventide.plans.loads import replay_hours

    docs = docs_frame(spark, golden_docs() + [
        # A made-up broken pull request that fails its hour.
        doc(51, "PullRequestEvent", "2015-01-01T03:10:00Z", None, "org/a", action="opened",
            number=1),
    ])
    hours = [dt.datetime(2015, 1, 1, h) for h in range(0, 6)]
    paths = {t: f"{tmp_path}/seq/{t}" for t in ("push_events", "pull_request_events")}
    for table, path in paths.items():
        ensure_fact_table(spark, table, path)
    progress = f"{tmp_path}/seq/progress"
    replay_hours(spark, docs, paths, hours[:3], progress)     # stops after three hours
    report = replay_hours(spark, docs, paths, hours, progress)  # resumes
    rows = sorted(tuple(r) for r in report.collect())
    assert [r[0] for r in rows] == hours
    assert [r[2] for r in rows] == ["loaded"] * 3 + ["failed"] + ["loaded"] * 2
    assert [r[3] for r in rows] == [2, 3, 4, 4, 4, 4]
    assert [r[4] for r in rows] == [0, 0, 0, 0, 1, 2]
    one_pass = {}
    for table in paths:
        path = f"{tmp_path}/one/{table}"
        ensure_fact_table(spark, table, path)
        load_hours(spark, docs, table, path, f"{tmp_path}/one", hours)
        one_pass[table] = rows_of(spark, path, table)
        assert rows_of(spark, paths[table], table) == one_pass[table]


def test_taking_over_facts_with_a_null_key_fails(spark, tmp_path):
    # Made-up stored facts with a NULL actor.
    stored = spark.createDataFrame(
        [(dt.datetime(2015, 1, 1), None, "org/a", "main", 1)],
        "created_at timestamp_ntz, actor string, repo string, ref string, commit_count int")
    with pytest.raises(Exception, match="NULL in actor"):
        ensure_fact_table(spark, "push_events", f"{tmp_path}/push_events", stored)

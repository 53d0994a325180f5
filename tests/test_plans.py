"""Physical plans: pushed filters, pruned columns, partition pruning, no Python evaluation."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os

import pytest

from eventide.plans import activity, documents, facts, quality
from eventide.plans.loads import ensure_fact_table
from eventide.plans.marts import facts_on_days, user_activity
from eventide.schemas import TABLE_SCHEMAS
from eventide.sources import read_event_docs, read_table
from eventide.sources.tables import read_parquet


def plan_of(frame) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        frame.explain(mode="formatted")
    return buffer.getvalue()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_push_extraction_pushes_the_type_filter_and_prunes_nested_fields(spark, folder):
    plan = plan_of(facts.push_facts(read_event_docs(spark, folder)))
    assert "EqualTo(type,PushEvent)" in plan
    assert "actor:struct<login:string>" in plan
    assert "org" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_hour_load_pushes_the_text_range(spark, folder):
    docs = read_event_docs(spark, folder)
    from eventide.functions import text_in_interval
    from pyspark.sql import functions as F
    batch = docs.where(text_in_interval(F.col("created_at"), "2015-01-06T14:00:00Z",
                                        "2015-01-06T15:00:00Z"))
    plan = plan_of(batch)
    assert "GreaterThanOrEqual(created_at,2015-01-06T14:00:00Z)" in plan
    assert "LessThan(created_at,2015-01-06T15:00:00Z)" in plan


def test_day_refresh_prunes_fact_partitions(spark, folder, tmp_path):
    path = f"{tmp_path}/push_events"
    ensure_fact_table(spark, "push_events", path, read_table(spark, folder, "dwh_push_events"))
    pushes = read_parquet(spark, path, TABLE_SCHEMAS["push_events"])
    day = dt.date(2015, 1, 6)
    plan = plan_of(user_activity(facts_on_days(pushes, day, day),
                                 facts_on_days(pushes.limit(0), day, day)))
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert "2015-01-06" in plan


def test_day_refresh_prunes_hour_partitions(spark, folder, tmp_path):
    path = f"{tmp_path}/push_events"
    ensure_fact_table(spark, "push_events", path, read_table(spark, folder, "dwh_push_events"),
                      granularity="hour")
    from eventide.plans.loads import read_facts
    pushes = read_facts(spark, path, "push_events")
    day = dt.date(2015, 1, 6)
    plan = plan_of(user_activity(facts_on_days(pushes, day, day),
                                 facts_on_days(pushes.limit(0), day, day)))
    assert "PartitionFilters: [isnotnull(event_hour" in plan
    assert "2015-01-06T00" in plan and "2015-01-06T23" in plan


def test_daily_top_lists_limit_groups_before_the_shuffle(spark, folder):
    assert "WindowGroupLimit" in plan_of(activity.daily_top_actors(spark, folder))


@pytest.mark.parametrize("query", [
    facts.push_events_extract, facts.flatten_event_documents, documents.event_counts_by_hour,
    documents.late_event_detection, activity.actor_activity_summary,
    activity.pull_request_close_times, quality.push_upsert_changes,
    
])
def test_no_python_evaluation(spark, folder, query):
    plan = plan_of(query(spark, folder))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scattered_day_refresh_reads_only_those_days(spark, folder, tmp_path):
    path = f"{tmp_path}/push_events"
    ensure_fact_table(spark, "push_events", path, read_table(spark, folder, "dwh_push_events"))
    pushes = read_parquet(spark, path, TABLE_SCHEMAS["push_events"])
    days = [dt.date(2015, 1, 2), dt.date(2015, 1, 9)]
    plan = plan_of(facts_on_days(pushes, days[0], days[1], days))
    partition_filters = [line for line in plan.splitlines() if "PartitionFilters" in line][0]
    assert "2015-01-02" in partition_filters and "2015-01-09" in partition_filters
    assert " IN " in partition_filters.upper() or "INSET" in partition_filters.upper()

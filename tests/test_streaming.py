"""Streaming loads: resume after a stop, equal to batch, replay-safe quarantine."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventide.plans.facts import pull_request_facts, push_facts, quarantined
from eventide.plans.loads import ensure_fact_table, read_facts
from eventide.plans.marts import ensure_mart, user_activity
from eventide.schemas import (
    PUSH_FACT_COLUMNS,
    TABLE_SCHEMAS,
    USER_ACTIVITY_COLUMNS,
)
from eventide.sources.tables import read_parquet
from eventide.streaming.events import EventBatchLoader, document_stream
from eventide.streaming.runner import run_available
from tests.eventdocs import doc, docs_frame, golden_docs


@pytest.mark.parametrize("granularity", ["day", "hour"])
def test_stream_resumes_after_stop_and_equals_batch(spark, tmp_path, granularity):
    # Made-up documents, plus a broken one and a later redelivery of seq 1's key.
    rows = golden_docs() + [
        doc(12, "PushEvent", "2015-01-01T08:00:00Z", None, "org/a", "refs/heads/m", 1),
        doc(13, "PushEvent", "2015-01-01T00:00:00Z", "ann", "org/a", "refs/heads/late", 9),
    ]
    docs = docs_frame(spark, rows)
    inbox = f"{tmp_path}/inbox"
    folder = str(tmp_path)
    facts = {t: f"{folder}/{t}" for t in ("push_events", "pull_request_events")}
    for table, path in facts.items():
        ensure_fact_table(spark, table, path, granularity=granularity)
    marts = {"user_activity": f"{folder}/user_activity"}
    ensure_mart(spark, "user_activity", marts["user_activity"])
    loader = EventBatchLoader(facts, marts, f"{folder}/quarantine")
    checkpoint = f"{folder}/checkpoint"

    # Files arrive in seq order; the stream stops after the first two.
    for part, (lo, hi) in enumerate([(1, 5), (6, 9), (10, 13)]):
        (docs.where(F.col("seq").between(lo, hi)).coalesce(1)
         .write.mode("overwrite").parquet(f"{inbox}/part={part}"))
        if part == 1:
            run_available(document_stream(spark, inbox, max_files_per_trigger=1), checkpoint,
                          loader)
    run_available(document_stream(spark, inbox, max_files_per_trigger=1), checkpoint, loader)

    stored = read_facts(spark, facts["push_events"], "push_events")
    expected = push_facts(docs)
    assert sorted(stored.select(*PUSH_FACT_COLUMNS).collect()) == sorted(expected.collect())
    assert (dt.datetime(2015, 1, 1), "ann", "org/a", "late", 9) in [
        tuple(r) for r in stored.select(*PUSH_FACT_COLUMNS).collect()]
    mart = read_parquet(spark, marts["user_activity"], TABLE_SCHEMAS["user_activity"])
    want = user_activity(expected, pull_request_facts(docs))
    assert sorted(mart.select(*USER_ACTIVITY_COLUMNS).collect()) == sorted(want.collect())
    parked = read_parquet(spark, f"{folder}/quarantine").select("seq", "reason").collect()
    assert sorted(tuple(r) for r in parked) == [(12, "missing_actor")]


def test_replaying_a_batch_writes_quarantine_once(spark, tmp_path):
    # Made-up broken documents; the same batch id is applied twice, as after a crash.
    rows = [doc(1, "PushEvent", "2015-01-01T00:00:00Z", None, "org/a"),
            doc(2, "PullRequestEvent", "2015-01-01T00:00:00Z", "ann", None)]
    batch = docs_frame(spark, rows)
    loader = EventBatchLoader({}, {}, f"{tmp_path}/quarantine")
    loader(batch, 0)
    loader(batch, 0)
    parked = read_parquet(spark, f"{tmp_path}/quarantine").select("seq", "id", "type", "reason")
    assert sorted(tuple(r) for r in parked.collect()) == sorted(
        tuple(r) for r in quarantined(batch).collect())


def test_hourly_counts_across_batches_with_redelivery_and_replay(spark, tmp_path):
    from eventide.sources.tables import ensure_table, read_parquet
    from eventide.streaming.events import (
        HOURLY_COUNT_SCHEMA,
        SEEN_ID_SCHEMA,
        HourlyCountLoader,
    )

    # Made-up documents: id 1000+seq, a redelivery of seq 1's id in a later file,
    # exact copies, and a late document for an hour already counted.
    rows = golden_docs() + [
        doc(12, "PushEvent", "2015-01-01T00:00:00Z", "ann", "org/a", doc_id="1001"),
        doc(13, "PushEvent", "2015-01-01T00:10:00Z", "eve", "org/a", doc_id="1013"),
        doc(13, "PushEvent", "2015-01-01T00:10:00Z", "eve", "org/a", doc_id="1013"),
    ]
    docs = docs_frame(spark, rows)
    inbox = f"{tmp_path}/inbox"
    loader = HourlyCountLoader(f"{tmp_path}/seen", f"{tmp_path}/counts")
    ensure_table(spark, loader.seen, SEEN_ID_SCHEMA, "_day")
    ensure_table(spark, loader.counts, HOURLY_COUNT_SCHEMA, "_day")
    checkpoint = f"{tmp_path}/checkpoint"
    for part, (lo, hi) in enumerate([(1, 6), (7, 11), (12, 13)]):
        (docs.where(F.col("seq").between(lo, hi)).coalesce(1)
         .write.mode("overwrite").parquet(f"{inbox}/part={part}"))
        if part == 1:
            run_available(document_stream(spark, inbox, max_files_per_trigger=1), checkpoint,
                          loader)
    run_available(document_stream(spark, inbox, max_files_per_trigger=1), checkpoint, loader)
    loader(docs.where(F.col("seq") >= 12), 2)  # the last batch again, as after a crash

    got = {(r[0], r[1]): r[2] for r in read_parquet(spark, loader.counts, HOURLY_COUNT_SCHEMA)
           .select("window_start", "type", "events").collect()}
    want = {}
    for r in docs.where(F.col("created_at").isNotNull()).select(
            F.substring("created_at", 1, 13).alias("h"), "type", "id").distinct().collect():
        key = (dt.datetime.fromisoformat(r["h"] + ":00:00"), r["type"])
        want[key] = want.get(key, 0) + 1
    assert got == want
    assert got[(dt.datetime(2015, 1, 1, 0), "PushEvent")] == 4

"""Erasing a user: what goes, what stays, second runs and stops."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventide.plans import erasure
from eventide.plans.archive import ARCHIVE_SCHEMA
from eventide.schemas import PULL_REQUEST_FACT_SCHEMA, PUSH_FACT_SCHEMA, USER_ACTIVITY_SCHEMA
from eventide.sources.tables import read_parquet
from tests.eventdocs import doc, docs_frame, write_tables


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    """Made-up events: ann's own, one with a commit by ann among others', and rows without people or dates."""
    shared = list(doc(3, "PushEvent", "2015-01-01T05:00:00Z", "bob", "org/a", "main", 3))
    payload = list(shared[7])
    payload[3] = [payload[3][0], ("sha-ann", ("Ann", "ANN@mail.test"), "msg", False), None]
    shared[7] = tuple(payload)
    rows = [doc(1, "PushEvent", "2015-01-01T00:00:00Z", "Ann", "org/a", "main", 1),
            doc(2, "PushEvent", None, "ann", "org/a", "main", 1), tuple(shared), tuple(shared),
            doc(4, "WatchEvent", "2015-01-02T00:00:00Z", None, None, payload=False),
            doc(5, "PushEvent", "2015-01-03T00:00:00Z", "ann", "org/b", "main", 2),
            doc(6, "PushEvent", "2015-01-01T00:00:00Z", "annabel", "org/a", "main", None)]
    pushes = spark.sql("select timestamp_ntz'2015-01-01 00:00:00' created_at, explode(array('ANN', 'bob')) actor, "
                       "'org/a' repo, 'main' ref, 1 commit_count")
    marts = spark.sql("select date'2015-01-01' event_date, explode(array('ann', 'ann', 'bob')) actor, 1 push_count, 0 pr_count, "
                      "1 total_commits, timestamp_ntz'2015-01-01 00:00:00' last_activity")
    return write_tables(str(tmp_path_factory.mktemp("erasure")), event_docs=docs_frame(spark, rows),
                        dwh_push_events=spark.createDataFrame(pushes.collect(), PUSH_FACT_SCHEMA),
                        dwh_pull_request_events=spark.createDataFrame([], PULL_REQUEST_FACT_SCHEMA),
                        dm_user_activity=spark.createDataFrame(marts.collect(), USER_ACTIVITY_SCHEMA))


def report(spark, small, target):
    found = erasure.user_erasure(spark, small, "aNN", "ann@mail.test", target=target).collect()
    return {r["table_name"]: tuple(r)[1:] for r in found}


WANTED = {"event_docs": (3, 2, 4), "push_events": (1, 0, 1), "pull_request_events": (0, 0, 0), "user_activity": (2, 0, 1)}


def test_user_is_gone_and_all_else_is_whole(spark, small, tmp_path):
    assert report(spark, small, str(tmp_path)) == WANTED
    left = read_parquet(spark, f"{tmp_path}/event_documents", ARCHIVE_SCHEMA).drop("event_date")
    before = spark.read.schema(left.schema).parquet(f"{small}/event_docs.parquet")
    untouched = before.where("seq in (4, 6)")
    assert left.where("seq in (4, 6)").exceptAll(untouched).count() == 0 == untouched.exceptAll(left).count()
    assert sorted(r[0] for r in left.select("seq").collect()) == [3, 3, 4, 6]
    was, now = (frame.where("seq = 3").first().asDict(recursive=True) for frame in (before, left))
    assert was["payload"]["commits"][1]["author"]["name"] == "Ann"
    was["payload"]["commits"][1]["author"] = {"name": None, "email": None}
    assert was == now
    for table in ("push_events", "user_activity"):
        assert {r[0] for r in spark.read.parquet(f"{tmp_path}/{table}").select(F.lower("actor")).collect()} == {"bob"}
    assert report(spark, small, str(tmp_path)) == {t: (0, 0, n[2]) for t, n in WANTED.items()}


def test_stopped_erasure_is_finished_with_the_same_report(spark, small, tmp_path, monkeypatch):
    publish = erasure.rewrite_partitions

    def stopped(session, rows, path, *rest):
        if path.endswith("push_events"):
            raise RuntimeError("stopped")
        publish(session, rows, path, *rest)

    with monkeypatch.context() as patch:
        patch.setattr(erasure, "rewrite_partitions", stopped)
        with pytest.raises(RuntimeError):
            report(spark, small, str(tmp_path))
    assert report(spark, small, str(tmp_path)) == WANTED

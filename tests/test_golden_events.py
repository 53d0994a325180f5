"""Loads and marts over hand-made documents with known results."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventide.plans.facts import pull_request_facts, push_facts, quarantined
from eventide.plans.marts import facts_on_days, repository_stats, user_activity
from tests.eventdocs import doc, docs_frame, golden_docs

DAY = dt.date(2015, 1, 1)


def at(hms: str, day: str = "2015-01-01") -> dt.datetime:
    return dt.datetime.fromisoformat(f"{day} {hms}")


@pytest.fixture(scope="module")
def docs(spark):
    return docs_frame(spark, golden_docs())


@pytest.fixture(scope="module")
def day_facts(docs):
    return (facts_on_days(push_facts(docs), DAY, DAY),
            facts_on_days(pull_request_facts(docs), DAY, DAY))


def test_push_facts_keep_highest_seq_clean_refs_and_count_commits(day_facts):
    pushes, _ = day_facts
    rows = sorted(tuple(r) for r in pushes.collect())
    assert rows == [
        (at("00:00:00"), "ann", "org/a", "dev", 3),
        (at("00:59:59"), "bob", "org/a", "refs/tags/v1", 0),
        (at("01:00:00"), "ann", "org/b", "", 0),
        (at("02:00:00"), "ann", "org/a", "x/y", 1),
    ]


def test_pull_request_facts_keep_every_action(day_facts):
    _, prs = day_facts
    assert sorted(r["action"] for r in prs.collect()) == ["closed", "opened", "opened",
                                                         "reopened"]


def test_user_activity_keeps_nulls_for_absent_kinds(day_facts):
    rows = {r["actor"]: r for r in user_activity(*day_facts).collect()}
    assert set(rows) == {"ann", "bob", "cat"}
    assert tuple(rows["ann"])[2:] == (3, 1, 4, at("04:00:00"))
    assert tuple(rows["bob"])[2:] == (1, None, 0, at("00:59:59"))
    assert tuple(rows["cat"])[2:] == (None, 3, None, at("23:59:59"))
    assert all(r["event_date"] == DAY for r in rows.values())


def test_repository_stats_counts_pushers_and_highest_pr_numbers(day_facts):
    rows = {r["repo"]: r.asDict() for r in repository_stats(*day_facts).collect()}
    a, b, c = rows["org/a"], rows["org/b"], rows["org/c"]
    assert (a["total_pushes"], a["total_commits"], a["last_push"]) == (3, 4, at("02:00:00"))
    assert a["unique_contributors"] == 2
    assert (a["total_pr_opened"], a["last_pr_opened_number"], a["last_pr_opened_at"]) == (
        2, 9, at("04:00:00"))
    assert a["total_pr_closed"] is None and a["last_pr_closed_number"] is None
    assert (b["total_pushes"], b["total_commits"], b["unique_contributors"]) == (1, 0, 1)
    assert b["total_pr_opened"] is None
    assert c["total_pushes"] is None and c["unique_contributors"] is None
    assert (c["total_pr_closed"], c["last_pr_closed_number"], c["last_pr_closed_at"]) == (
        1, 3, at("05:00:00"))
    assert c["total_pr_opened"] is None


def test_marts_agree_on_pushes_and_commits(day_facts):
    users = user_activity(*day_facts).agg(F.sum("push_count"), F.sum("total_commits")).first()
    repos = repository_stats(*day_facts).agg(F.sum("total_pushes"),
                                             F.sum("total_commits")).first()
    assert tuple(users) == tuple(repos) == (4, 4)


def test_event_time_drops_suffix_without_shifting(spark):
    # Made-up documents: same instant written three ways, plus a null payload.
    rows = [
        doc(1, "PushEvent", "2015-01-05T13:04:59Z", "ann", "org/a", "refs/heads/a", 1),
        doc(2, "PushEvent", "2015-01-05T13:05:00.000Z", "ann", "org/a", "refs/heads/b", 2),
        doc(3, "PushEvent", "2015-01-05T13:06:00+00:00", "ann", "org/a", payload=False),
    ]
    facts = sorted(tuple(r) for r in push_facts(docs_frame(spark, rows)).collect())
    assert facts == [
        (dt.datetime(2015, 1, 5, 13, 4, 59), "ann", "org/a", "a", 1),
        (dt.datetime(2015, 1, 5, 13, 5), "ann", "org/a", "b", 2),
        (dt.datetime(2015, 1, 5, 13, 6), "ann", "org/a", "", 0),
    ]


def test_broken_documents_are_skipped_and_quarantined(spark):
    # Made-up documents with a missing actor, a missing login and a missing repo name.
    rows = golden_docs() + [
        doc(20, "PushEvent", "2015-01-01T07:00:00Z", None, "org/a", "refs/heads/m", 1),
        doc(21, "PullRequestEvent", "2015-01-01T07:00:00Z", "ann", None, action="opened",
            number=1),
        doc(22, "WatchEvent", "2015-01-01T07:00:00Z", None, None),
    ]
    docs = docs_frame(spark, rows)
    assert push_facts(docs).count() == 5
    assert sorted((r["seq"], r["reason"]) for r in quarantined(docs).collect()) == [
        (20, "missing_actor"), (21, "missing_repo")]

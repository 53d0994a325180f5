"""Random documents: extraction and marts equal brute-force Python, whatever the partitioning."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventide.plans.facts import pull_request_facts, push_facts
from eventide.plans.marts import repository_stats, user_activity
from tests.eventdocs import doc, docs_frame

# Made-up documents drawn from small pools so keys collide often.
TIMES = ["2015-01-01T00:00:00", "2015-01-01T00:00:01", "2015-01-01T23:59:59",
         "2015-01-02T00:00:00"]
SUFFIXES = ["Z", ".000Z", "+00:00"]
documents = st.lists(
    st.tuples(
        st.sampled_from(["PushEvent", "PullRequestEvent", "WatchEvent"]),
        st.sampled_from(TIMES), st.sampled_from(SUFFIXES),
        st.sampled_from(["ann", "bob", None]), st.sampled_from(["org/a", "org/b", None]),
        st.sampled_from([None, "refs/heads/x", "refs/heads/a/refs/heads/b", "refs/tags/t"]),
        st.sampled_from([None, 0, 1, 3]),
        st.sampled_from(["opened", "closed", "reopened", None]),
        st.sampled_from([None, 1, 2]),
    ),
    max_size=25,
)


def build(rows):
    return [doc(seq + 1, t, ts + sfx, actor, repo, ref, commits, action, number)
            for seq, (t, ts, sfx, actor, repo, ref, commits, action, number) in enumerate(rows)]


def expected_facts(rows):
    pushes, prs = {}, {}
    for seq, (t, ts, _, actor, repo, ref, commits, action, number) in enumerate(rows, start=1):
        if actor is None or repo is None:
            continue
        key = (dt.datetime.fromisoformat(ts), actor, repo)
        if t == "PushEvent":
            value = ((ref or "").replace("refs/heads/", ""), commits or 0)
            if key not in pushes or seq > pushes[key][0]:
                pushes[key] = (seq, value)
        elif t == "PullRequestEvent":
            if key not in prs or seq > prs[key][0]:
                prs[key] = (seq, (number, action))
    return ({k + v for k, (_, v) in pushes.items()}, {k + v for k, (_, v) in prs.items()})


def expected_users(pushes, prs):
    acc = defaultdict(lambda: [None, None, None, None])
    for created, actor, _, _, commits in pushes:
        row = acc[(created.date(), actor)]
        row[0] = (row[0] or 0) + 1
        row[2] = (row[2] or 0) + commits
        row[3] = max(filter(None, [row[3], created]))
    for created, actor, _, _, _ in prs:
        row = acc[(created.date(), actor)]
        row[1] = (row[1] or 0) + 1
        row[3] = max(filter(None, [row[3], created]))
    return {k + tuple(v) for k, v in acc.items()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(documents, st.sampled_from([1, 3]))
def test_facts_and_user_mart_match_brute_force(spark, rows, partitions):
    docs = docs_frame(spark, build(rows)).repartition(partitions)
    pushes, prs = push_facts(docs), pull_request_facts(docs)
    want_pushes, want_prs = expected_facts(rows)
    assert {tuple(r) for r in pushes.collect()} == want_pushes
    assert {tuple(r) for r in prs.collect()} == want_prs
    assert {tuple(r) for r in user_activity(pushes, prs).collect()} == expected_users(
        want_pushes, want_prs)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(documents)
def test_both_marts_count_the_same_pushes_and_commits(spark, rows):
    docs = docs_frame(spark, build(rows))
    pushes, prs = push_facts(docs), pull_request_facts(docs)
    users = user_activity(pushes, prs).groupBy().sum("push_count", "total_commits").first()
    repos = repository_stats(pushes, prs).groupBy().sum("total_pushes", "total_commits").first()
    assert tuple(users) == tuple(repos)

"""Estimates stay within their stated error against exact brute-force answers."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from eventide.plans import activity, documents
from eventide.plans.facts import push_facts
from eventide.sources import read_event_docs, read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_daily_active_actors_within_five_percent(spark, folder):
    docs = read_event_docs(spark, folder).where(
        F.col("created_at").isNotNull() & F.col("actor.login").isNotNull())
    exact = {r[0]: r[1] for r in docs.groupBy(
        F.substring("created_at", 1, 10).cast("date")).agg(
        F.count_distinct("actor.login")).collect()}
    estimate = {r[0]: r[1] for r in documents.approx_daily_active_actors(spark, folder).collect()}
    assert set(estimate) == set(exact)
    for day, n in exact.items():
        assert abs(estimate[day] - n) <= math.ceil(0.05 * n)


def test_unique_contributors_within_ten_percent_and_exact_when_small(spark, folder):
    pushes = push_facts(read_event_docs(spark, folder))
    exact = {(r[0], r[1]): r[2] for r in pushes.groupBy(
        F.to_date("created_at"), "repo").agg(F.count_distinct("actor")).collect()}
    estimate = {(r[0], r[1]): r[2]
                for r in activity.approx_unique_contributors(spark, folder).collect()}
    assert set(estimate) == set(exact)
    for key, n in exact.items():
        if n <= 10:
            assert estimate[key] == n
        assert abs(estimate[key] - n) <= math.ceil(0.10 * n)


def test_top_actors_hold_every_heavy_login_and_no_light_one(spark, folder):
    docs = read_event_docs(spark, folder).where(F.col("actor.login").isNotNull())
    total = docs.count()
    exact = {r[0]: r[1] for r in docs.groupBy("actor.login").count().collect()}
    listed = {r[0]: r[1] for r in documents.approx_top_actors(spark, folder).collect()}
    for login, n in exact.items():
        if n >= 0.02 * total:
            assert login in listed
        if n < 0.01 * total:
            assert login not in listed
    for login, n in listed.items():
        assert abs(n - exact[login]) <= 0.001 * total


def test_span_contributors_from_daily_sketches_within_ten_percent(spark, folder):
    pushes = push_facts(read_event_docs(spark, folder))
    exact = {r[0]: (r[1], r[2], r[3]) for r in pushes.groupBy("repo").agg(
        F.min(F.to_date("created_at")), F.max(F.to_date("created_at")),
        F.count_distinct("actor")).collect()}
    estimate = {r[0]: tuple(r)[1:] for r in
                activity.repository_contributors_over_span(spark, folder).collect()}
    assert set(estimate) == set(exact)
    for repo, (first, last, n) in exact.items():
        assert estimate[repo][:2] == (first, last)
        assert abs(estimate[repo][2] - n) <= math.ceil(0.10 * n)


def test_stored_daily_sketches_answer_any_span(spark, data_root, tmp_path):
    import datetime as dt

    from eventide.plans.marts import days_between

    folder = os.path.join(data_root, "sf0.01")
    pushes = push_facts(read_event_docs(spark, folder))
    days = days_between(dt.date(2015, 1, 1), dt.date(2015, 1, 28))
    path = str(tmp_path / "sketches")
    activity.publish_contributor_sketches(spark, pushes, path, days)
    first, last = dt.date(2015, 1, 5), dt.date(2015, 1, 18)
    estimate = {r[0]: r[1] for r in
                activity.contributors_from_sketches(spark, path, first, last).collect()}
    window = pushes.where(F.to_date("created_at").between(F.lit(first), F.lit(last)))
    exact = {r[0]: r[1] for r in window.groupBy("repo").agg(F.count_distinct("actor")).collect()}
    assert set(estimate) == set(exact)
    for repo, n in exact.items():
        assert abs(estimate[repo] - n) <= math.ceil(0.10 * n)

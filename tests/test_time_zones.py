"""Results do not depend on the session time zone (all event times are wall-clock)."""

from __future__ import annotations

import collections
import os

import pytest

from eventide.plans import loads, marts
from eventide.plans.facts import push_events_extract


@pytest.mark.parametrize("query", [
    push_events_extract, marts.user_activity_daily_refresh, loads.catchup_after_stop,
    
    loads.push_events_backfill,
])
def test_same_rows_in_another_session_zone(spark, data_root, query):
    folder = os.path.join(data_root, "sf0.001")
    baseline = collections.Counter(tuple(r) for r in query(spark, folder).collect())
    original = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        shifted = collections.Counter(tuple(r) for r in query(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert shifted == baseline

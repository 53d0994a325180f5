"""Each query against its DuckDB statement, on the sf0.01 tables and on the odd-row tables."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import importlib
import os

import duckdb
import pytest

TABLES = ["event_docs", "dwh_push_events", "dwh_pull_request_events", "dm_user_activity",
          "dm_repository_stats", "sensor_readings", "task_runs"]

STREAM_CASES = [
    ("eventide.streaming.events", "streaming_push_events_upsert",
     "STREAMING_PUSH_EVENTS_UPSERT_SQL"),
    ("eventide.streaming.events", "streaming_pull_request_events_upsert",
     "STREAMING_PULL_REQUEST_EVENTS_UPSERT_SQL"),
    ("eventide.streaming.events", "streaming_hourly_event_counts",
     "STREAMING_HOURLY_EVENT_COUNTS_SQL"),
    ("eventide.streaming.sensors", "streaming_room_daily_temperatures",
     "ROOM_DAILY_TEMPERATURES_SQL"),
    ("eventide.streaming.sensors", "incremental_temperature_band", "INCREMENTAL_TEMPERATURE_BAND_SQL"),
    ("eventide.streaming.events", "streaming_user_activity_refresh",
     "STREAMING_USER_ACTIVITY_REFRESH_SQL"),
    ("eventide.streaming.events", "streaming_repository_stats_refresh",
     "STREAMING_REPOSITORY_STATS_REFRESH_SQL"),
    ("eventide.streaming.events", "incremental_event_load", "INCREMENTAL_EVENT_LOAD_SQL"),
]


def _normalise(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def _rows(rows):
    return collections.Counter(tuple(_normalise(v) for v in row) for row in rows)


def _duck(tables_dir: str):
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM "
                    f"read_parquet('{tables_dir}/{table}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, _duck(folder)


def _check(spark, tables, module_name, function, statement):
    folder, con = tables
    module = importlib.import_module(module_name)
    got = _rows(getattr(module, function)(spark, folder).collect())
    want = _rows(con.execute(getattr(module, statement)).fetchall())
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])


@pytest.mark.parametrize("module,function,statement", STREAM_CASES,
                         ids=[case[1] for case in STREAM_CASES])
def test_stream_final_state_matches_statement(spark, tables, module, function, statement):
    _check(spark, tables, module, function, statement)

"""Builders for small, hand-made event documents and sensor readings.

All logins, repos and readings here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from eventide.schemas import EVENT_DOC_SCHEMA, SENSOR_READING_SCHEMA

MISSING = object()


def doc(seq: int, type_: str, created_at: str | None, actor: str | None, repo: str | None,
        ref=None, commits: int | None = None, action=None, number=None,
        doc_id: str | None = None, payload=True) -> tuple:
    """One document as a row of the declared nested schema."""
    commit_list = None if commits is None else [
        (f"sha{seq}_{i}", ("someone", "someone@example.test"), "msg", True)
        for i in range(commits)
    ]
    payload_row = (ref, None, commits, commit_list, action, number, None) if payload else None
    return (
        doc_id or str(1000 + seq),
        seq,
        dt.datetime(2015, 1, 1) + dt.timedelta(minutes=seq),
        type_,
        created_at,
        None if actor is None else (1, actor, None),
        None if repo is None else (2, repo, None),
        payload_row,
        True,
        None,
    )


def docs_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, EVENT_DOC_SCHEMA)


def golden_docs() -> list[tuple]:
    """Eleven documents around 2015-01-01 that exercise each load and mart rule."""
    day = "2015-01-01T"
    return [
        doc(1, "PushEvent", day + "00:00:00Z", "ann", "org/a", "refs/heads/main", 2),
        doc(2, "PushEvent", day + "00:00:00Z", "ann", "org/a", "refs/heads/dev", 3),
        doc(3, "PushEvent", day + "00:59:59Z", "bob", "org/a", "refs/tags/v1", None),
        doc(4, "PushEvent", day + "01:00:00Z", "ann", "org/b", None, 0),
        doc(5, "PushEvent", day + "02:00:00Z", "ann", "org/a", "refs/heads/x/refs/heads/y", 1),
        doc(6, "PullRequestEvent", day + "03:00:00Z", "cat", "org/a", action="opened", number=9),
        doc(7, "PullRequestEvent", day + "04:00:00Z", "ann", "org/a", action="opened", number=7),
        doc(8, "PullRequestEvent", day + "05:00:00Z", "cat", "org/c", action="closed", number=3),
        doc(9, "PullRequestEvent", day + "23:59:59Z", "cat", "org/c", action="reopened",
            number=3),
        doc(10, "WatchEvent", day + "06:00:00Z", "dan", "org/a", action="started"),
        doc(11, "PushEvent", "2015-01-02T00:00:00Z", "bob", "org/a", "refs/heads/main", 4),
    ]


def golden_readings() -> list[tuple]:
    """Twenty-two readings whose band, cleaned rows and extreme days are known."""
    rows = [
        ("01-12-2018 09:30", 10, "In"), ("01-12-2018 10:00", 20, "In"),
        ("01-12-2018 11:00", 25, "In"), ("02-12-2018 09:30", 21, "In"),
        ("03-12-2018", 22, "In"), ("04-12-2018 09:30", 23, "In"),
        ("05-12-2018 09:30", 24, "In"), ("06-12-2018 09:30", 24, "In"),
        ("07-12-2018 09:30", 40, "In"), ("8-1-2019 09:30", 30, "In"),
        ("09-01-2019 09:30", 50, "In"), ("10-01-2019 09:30", 30, "in"),
        ("11-01-2019 09:30", None, "In"),
    ] + [("12-01-2019 09:30", t, "Out") for t in range(31, 40)]
    return [(f"r{i:02d}", "room-1", noted, temp, placement)
            for i, (noted, temp, placement) in enumerate(rows)]


def readings_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SENSOR_READING_SCHEMA)


def write_tables(folder: str, **frames: DataFrame) -> str:
    """Write frames as ``<name>.parquet`` tables in ``folder``; returns the folder."""
    for name, frame in frames.items():
        frame.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder

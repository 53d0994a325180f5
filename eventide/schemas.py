"""Declared schemas of the inputs and of every table the jobs write."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Nested event documents. ``payload`` is the union of the push and pull-request
# shapes; fields a document lacks read as NULL.
EVENT_DOC_SCHEMA = StructType([
    StructField("id", StringType()),
    StructField("seq", LongType()),
    StructField("ingested_at", TimestampNTZType()),
    StructField("type", StringType()),
    StructField("created_at", StringType()),
    StructField("actor", StructType([
        StructField("id", LongType()),
        StructField("login", StringType()),
        StructField("url", StringType()),
    ])),
    StructField("repo", StructType([
        StructField("id", LongType()),
        StructField("name", StringType()),
        StructField("url", StringType()),
    ])),
    StructField("payload", StructType([
        StructField("ref", StringType()),
        StructField("head", StringType()),
        StructField("size", IntegerType()),
        StructField("commits", ArrayType(StructType([
            StructField("sha", StringType()),
            StructField("author", StructType([
                StructField("name", StringType()),
                StructField("email", StringType()),
            ])),
            StructField("message", StringType()),
            StructField("distinct", BooleanType()),
        ]))),
        StructField("action", StringType()),
        StructField("number", IntegerType()),
        StructField("pull_request", StructType([
            StructField("title", StringType()),
            StructField("body", StringType()),
            StructField("merged", BooleanType()),
            StructField("additions", IntegerType()),
        ])),
    ])),
    StructField("public", BooleanType()),
    StructField("org", StructType([
        StructField("id", LongType()),
        StructField("login", StringType()),
    ])),
])

SENSOR_READING_SCHEMA = "id string, room_id string, noted_date string, temp int, out_in string"

TASK_RUN_SCHEMA = (
    "attempt_id bigint, dag_id string, task_id string, run_id string, "
    "data_interval_start timestamp_ntz, data_interval_end timestamp_ntz, try_number int, "
    "state string, start_date timestamp_ntz, end_date timestamp_ntz"
)

# Fact tables: one row per (created_at, actor, repo).
FACT_KEY = ["created_at", "actor", "repo"]
PUSH_FACT_SCHEMA = "created_at timestamp_ntz, actor string, repo string, ref string, commit_count int"
PULL_REQUEST_FACT_SCHEMA = (
    "created_at timestamp_ntz, actor string, repo string, pr_number int, action string"
)
PUSH_FACT_COLUMNS = ["created_at", "actor", "repo", "ref", "commit_count"]
PULL_REQUEST_FACT_COLUMNS = ["created_at", "actor", "repo", "pr_number", "action"]

# Daily marts: one partition per event_date.
USER_ACTIVITY_KEY = ["event_date", "actor"]
USER_ACTIVITY_SCHEMA = (
    "event_date date, actor string, push_count int, pr_count int, total_commits int, "
    "last_activity timestamp_ntz"
)
USER_ACTIVITY_COLUMNS = [
    "event_date", "actor", "push_count", "pr_count", "total_commits", "last_activity",
]
REPOSITORY_STATS_KEY = ["event_date", "repo"]
REPOSITORY_STATS_SCHEMA = (
    "event_date date, repo string, total_pushes int, total_commits int, last_push timestamp_ntz, "
    "unique_contributors int, total_pr_opened int, last_pr_opened_number int, "
    "last_pr_opened_at timestamp_ntz, total_pr_closed int, last_pr_closed_number int, "
    "last_pr_closed_at timestamp_ntz"
)
REPOSITORY_STATS_COLUMNS = [
    "event_date", "repo", "total_pushes", "total_commits", "last_push", "unique_contributors",
    "total_pr_opened", "last_pr_opened_number", "last_pr_opened_at",
    "total_pr_closed", "last_pr_closed_number", "last_pr_closed_at",
]

QUARANTINE_SCHEMA = "seq bigint, id string, type string, reason string"
QUARANTINE_COLUMNS = ["seq", "id", "type", "reason"]

# Fact tables are partitioned by the day (``event_date``) or, for large
# tables, the hour (``event_hour``, 'YYYY-MM-DDTHH') of ``created_at``. A key
# never changes hour, so with hour partitions an hourly load rewrites one or
# two hours instead of a whole day; a day is then read as 24 partitions.
FACT_PARTITION_TYPES = {"event_date": "date", "event_hour": "string"}
FACT_GRANULARITY = {"day": "event_date", "hour": "event_hour"}


def fact_table_schema(table: str, partition: str = "event_date") -> str:
    """Stored layout of a fact table with the given partition column."""
    base = PUSH_FACT_SCHEMA if table == "push_events" else PULL_REQUEST_FACT_SCHEMA
    return f"{base}, {partition} {FACT_PARTITION_TYPES[partition]}"


# Stored layout of the managed tables, partition column included (day-partitioned facts).
TABLE_SCHEMAS = {
    "push_events": fact_table_schema("push_events"),
    "pull_request_events": fact_table_schema("pull_request_events"),
    "user_activity": USER_ACTIVITY_SCHEMA,
    "repository_stats": REPOSITORY_STATS_SCHEMA,
}

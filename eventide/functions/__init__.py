"""Column expressions used across the jobs (all JVM-side, no Python UDFs)."""

from eventide.functions.columns import (
    clean_ref,
    commit_count,
    day_first_date,
    event_time,
    format_time,
    hour_bucket_of_text,
    hour_of_text,
    iso_text,
    lower_ascii,
    monday_of,
    ntz,
    text_in_interval,
    to_int,
)

__all__ = [
    "clean_ref",
    "commit_count",
    "day_first_date",
    "event_time",
    "format_time",
    "hour_bucket_of_text",
    "hour_of_text",
    "iso_text",
    "lower_ascii",
    "monday_of",
    "ntz",
    "text_in_interval",
    "to_int",
]

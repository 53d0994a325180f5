"""Incremental loads driven by Structured Streaming.

State that must survive late data lives in the tables, not in the stream:
each micro-batch upserts facts by key and rebuilds every mart day it touched
from the facts as they then stand, so no watermark is needed and a late
document is never dropped. ``foreachBatch`` may replay the last batch after a
failure; every write it makes is idempotent for the same batch.
"""

from eventide.streaming.events import (
    incremental_event_load,
    streaming_bad_document_quarantine,
    streaming_hourly_event_counts,
    streaming_pull_request_events_upsert,
    streaming_push_events_upsert,
    streaming_repository_stats_refresh,
    streaming_user_activity_refresh,
)
from eventide.streaming.sensors import streaming_room_daily_temperatures

__all__ = [
    "incremental_event_load",
    "streaming_bad_document_quarantine",
    "streaming_hourly_event_counts",
    "streaming_pull_request_events_upsert",
    "streaming_push_events_upsert",
    "streaming_repository_stats_refresh",
    "streaming_room_daily_temperatures",
    "streaming_user_activity_refresh",
]

"""From nested event documents to keyed push and pull-request facts.

A push or pull-request document becomes one fact row keyed by
``(created_at, actor, repo)``. The key is lossy: distinct events in the same
second by the same actor on the same repo collapse, and the row with the
highest arrival ``seq`` wins, taken whole. Documents lacking an actor login
or a repo name cannot become facts; extraction skips them, hourly loads fail
their hour on them, and the quarantine job sets them aside with a reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import clean_ref, commit_count, event_time, text_in_interval
from eventide.operators import latest_per_key
from eventide.schemas import (
    FACT_KEY,
    PULL_REQUEST_FACT_COLUMNS,
    PUSH_FACT_COLUMNS,
    QUARANTINE_COLUMNS,
)
from eventide.session import run_folder
from eventide.sources import read_event_docs
from eventide.sources.tables import read_published, replace_table

PUSH_EVENT = "PushEvent"
PULL_REQUEST_EVENT = "PullRequestEvent"
FACT_TYPES = (PUSH_EVENT, PULL_REQUEST_EVENT)
# Reasons for setting a document aside that also fail its hourly load.
MISSING_REASONS = ("missing_actor", "missing_repo")


def is_broken() -> Column:
    """A document without an actor login or a repo name cannot become a fact."""
    return (
        F.col("actor").isNull() | F.col("actor.login").isNull()
        | F.col("repo").isNull() | F.col("repo.name").isNull()
    )


def quarantine_reason() -> Column:
    """Why a document was set aside, NULL for a good one."""
    return (
        F.when(F.col("actor").isNull() | F.col("actor.login").isNull(), F.lit("missing_actor"))
        .when(F.col("repo").isNull() | F.col("repo.name").isNull(), F.lit("missing_repo"))
    )


def event_fields(docs: DataFrame, *extra: Column) -> DataFrame:
    """The few document fields that facts and quarantine use, flat, with ``extra`` columns.

    ``reason`` is NULL unless the document cannot become a fact. Selecting these before a
    stream starts or an observation is attached keeps the scan off all other fields.
    """
    return docs.select(
        "seq", "id", "type", "created_at", quarantine_reason().alias("reason"),
        F.col("actor.login").alias("actor"),
        F.col("repo.name").alias("repo"),
        clean_ref(F.col("payload.ref")).alias("ref"),
        commit_count(F.col("payload.commits.distinct")).alias("commit_count"),
        F.col("payload.number").alias("pr_number"),
        F.col("payload.action").alias("action"),
        *extra,
    )


def fact_rows(fields: DataFrame, event_type: str, columns: Sequence[str]) -> DataFrame:
    """Fact-shaped rows of one event type with their ``seq``, before collapsing keys.

    Broken documents and those without a readable time are left out.
    """
    return (
        fields.where((F.col("type") == event_type) & F.col("reason").isNull())
        .withColumn("created_at", event_time(F.col("created_at")))
        .where(F.col("created_at").isNotNull())
        .select(*columns, "seq")
    )


def push_rows(docs: DataFrame) -> DataFrame:
    """Push documents as fact-shaped rows with their ``seq``, before collapsing keys."""
    return fact_rows(event_fields(docs), PUSH_EVENT, PUSH_FACT_COLUMNS)


def pull_request_rows(docs: DataFrame) -> DataFrame:
    """Pull-request documents as fact-shaped rows with their ``seq``."""
    return fact_rows(event_fields(docs), PULL_REQUEST_EVENT, PULL_REQUEST_FACT_COLUMNS)


def push_facts(docs: DataFrame) -> DataFrame:
    """One push fact per key, from the highest-``seq`` document."""
    return latest_per_key(push_rows(docs), FACT_KEY, ["seq"], PUSH_FACT_COLUMNS[3:]).select(
        *PUSH_FACT_COLUMNS)


def pull_request_facts(docs: DataFrame) -> DataFrame:
    """One pull-request fact per key, from the highest-``seq`` document."""
    return latest_per_key(
        pull_request_rows(docs), FACT_KEY, ["seq"], PULL_REQUEST_FACT_COLUMNS[3:]
    ).select(*PULL_REQUEST_FACT_COLUMNS)


def push_events(docs: DataFrame, start: str, end: str) -> DataFrame:
    """Push facts of the documents whose ``created_at`` text lies in ``[start, end)``."""
    return push_facts(docs.where(text_in_interval(F.col("created_at"), start, end)))


def pull_request_events(docs: DataFrame, start: str, end: str) -> DataFrame:
    """Pull-request facts of the documents whose ``created_at`` text lies in ``[start, end)``."""
    return pull_request_facts(docs.where(text_in_interval(F.col("created_at"), start, end)))


def quarantined(docs: DataFrame) -> DataFrame:
    """Push and pull-request documents that cannot become facts, with the reason.

    ``docs`` are raw documents or their ``event_fields``.
    """
    fields = docs if "reason" in docs.columns else event_fields(docs)
    unreadable = F.col("created_at").isNotNull() & event_time(F.col("created_at")).isNull()
    return (
        fields.where(F.col("type").isin(*FACT_TYPES))
        .select("seq", "id", "type",
                F.coalesce("reason", F.when(unreadable, "unreadable_time")).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def flatten(docs: DataFrame) -> DataFrame:
    """Every document as one flat row of the fields loads and analyses use."""
    return docs.select(
        "seq", "id", "type", "created_at",
        F.col("actor.id").alias("actor_id"),
        F.col("actor.login").alias("actor_login"),
        F.col("repo.id").alias("repo_id"),
        F.col("repo.name").alias("repo_name"),
        F.col("payload.ref").alias("ref"),
        F.array_size(F.col("payload.commits.distinct")).alias("commit_count"),
        F.col("payload.action").alias("action"),
        F.col("payload.number").alias("pr_number"),
    )


def push_events_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All push documents as deduplicated push facts; nothing is written."""
    return push_facts(read_event_docs(spark, tables_dir))


def pull_request_events_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pull-request documents as deduplicated facts; nothing is written."""
    return pull_request_facts(read_event_docs(spark, tables_dir))


def flatten_event_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw document flattened, all types, repeated rows kept."""
    return flatten(read_event_docs(spark, tables_dir))


def bad_document_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the documents that cannot become facts to a quarantine table; return those lacking an actor or repo."""
    target = f"{run_folder(spark, 'quarantine')}/quarantine"
    replace_table(quarantined(read_event_docs(spark, tables_dir)), target)
    return read_published(spark, target, QUARANTINE_COLUMNS).where(F.col("reason").isin(*MISSING_REASONS))


# What the extraction returns, stated in DuckDB SQL over the raw table.
PUSH_EVENTS_EXTRACT_SQL = """
WITH pushes AS (
  SELECT CAST(substr(created_at, 1, 19) AS TIMESTAMP) AS created_at,
         actor.login AS actor, repo.name AS repo,
         replace(coalesce(payload.ref, ''), 'refs/heads/', '') AS ref,
         CAST(coalesce(len(payload.commits), 0) AS INTEGER) AS commit_count,
         seq
  FROM event_docs
  WHERE type = 'PushEvent' AND created_at IS NOT NULL
    AND actor.login IS NOT NULL AND repo.name IS NOT NULL
)
SELECT created_at, actor, repo, ref, commit_count
FROM pushes
QUALIFY row_number() OVER (PARTITION BY created_at, actor, repo
                           ORDER BY seq DESC, ref DESC, commit_count DESC) = 1
"""

PULL_REQUEST_EVENTS_EXTRACT_SQL = """
WITH prs AS (
  SELECT CAST(substr(created_at, 1, 19) AS TIMESTAMP) AS created_at,
         actor.login AS actor, repo.name AS repo,
         payload.number AS pr_number, payload.action AS action, seq
  FROM event_docs
  WHERE type = 'PullRequestEvent' AND created_at IS NOT NULL
    AND actor.login IS NOT NULL AND repo.name IS NOT NULL
)
SELECT created_at, actor, repo, pr_number, action
FROM prs
QUALIFY row_number() OVER (PARTITION BY created_at, actor, repo
                           ORDER BY seq DESC, pr_number DESC NULLS LAST,
                                    action DESC NULLS LAST) = 1
"""

FLATTEN_EVENT_DOCUMENTS_SQL = """
SELECT seq, id, type, created_at,
       actor.id AS actor_id, actor.login AS actor_login,
       repo.id AS repo_id, repo.name AS repo_name,
       payload.ref AS ref, CAST(len(payload.commits) AS INTEGER) AS commit_count,
       payload.action AS action, payload.number AS pr_number
FROM event_docs
"""

BAD_DOCUMENT_QUARANTINE_SQL = """
SELECT seq, id, type,
       CASE WHEN actor IS NULL OR actor.login IS NULL THEN 'missing_actor'
            ELSE 'missing_repo' END AS reason
FROM event_docs
WHERE type IN ('PushEvent', 'PullRequestEvent')
  AND (actor IS NULL OR actor.login IS NULL OR repo IS NULL OR repo.name IS NULL)
"""

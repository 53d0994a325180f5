"""Erasure of one user from the stored events, facts and activity mart.

A first pass over the few columns that can name the user counts, for each partition, the rows to delete
and to blank. Only partitions that have any are then rewritten. The counts are journalled
before a table is changed, so a run that was stopped is finished by the next one with the same report.
"""

from __future__ import annotations

import hashlib
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import union_padded
from eventide.plans.archive import ARCHIVE_SCHEMA
from eventide.plans.documents import event_day
from eventide.plans.loads import fact_partition, read_facts, start_fact_tables
from eventide.plans.marts import ensure_mart
from eventide.schemas import TABLE_SCHEMAS
from eventide.session import job_folder
from eventide.sources import read_event_docs, read_table
from eventide.sources.tables import (
    build_once,
    ensure_table,
    finish_publishing,
    in_partitions,
    open_journal,
    read_parquet,
    rewrite_partitions,
)

LOGIN, EMAIL = "amber-otter-rs", "amber-otter-rs@users.example.test"


def _is(column: Column, value: str) -> Column:
    """Whether ``column`` equals ``value`` but for the case of A to Z; false for NULL."""
    lowered = F.translate(column, string.ascii_uppercase, string.ascii_lowercase)
    wanted = value.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
    return F.coalesce(lowered == F.lit(wanted), F.lit(False))


def blank_author(payload: Column, email: str) -> Column:
    """``payload`` with a NULL author name and e-mail in the commits by ``email``; all else stays."""
    nothing = F.lit(None).cast("string")

    def blanked(commit: Column) -> Column:
        author = commit["author"].withField("name", nothing).withField("email", nothing)
        return F.when(_is(commit["author"]["email"], email), commit.withField("author", author)).otherwise(commit)

    return F.when(payload.isNotNull(), payload.withField("commits", F.transform(payload["commits"], blanked)))


def erase(spark: SparkSession, table: DataFrame, path: str, partition_by: str, journal: str, theirs: Column,
          mentioned: Column | None = None, blanks: dict[str, Column] | None = None) -> DataFrame:
    """Delete the rows that are ``theirs`` and apply ``blanks`` to the others that are ``mentioned``.

    ``table`` reads the table at ``path``. Returns one row: ``rows_deleted``, ``rows_changed`` and ``rows_left``.
    """
    finish_publishing(spark, path, table.schema, partition_by)
    changed = ~theirs & mentioned if mentioned is not None else F.lit(False)
    counts = build_once(spark, journal, lambda: table.groupBy(partition_by).agg(
        F.count_if(theirs).alias("rows_deleted"), F.count_if(changed).alias("rows_changed"),
        F.count_if(~theirs).alias("rows_left")))
    touched = [r[0] for r in counts.where("rows_deleted + rows_changed > 0").select(partition_by).collect()]
    if touched:
        rest = table.where(in_partitions(partition_by, touched) & ~theirs).withColumns(blanks or {})
        rewrite_partitions(spark, rest, path, partition_by, touched)
    return counts.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("rows_deleted", "rows_changed", "rows_left")])


def user_erasure(spark: SparkSession, tables_dir: str, login: str = LOGIN, email: str = EMAIL,
                 target: str | None = None) -> DataFrame:
    """Delete the events, facts and activity of ``login``, blank ``email`` in other people's pushes, and report per table.

    Repository names and totals stay. With a ``target`` folder the tables last there, documents
    as ``event_documents``; a second run finds nothing. Its journals hold counts only, under a hash of the request.
    """
    folder = job_folder(spark, "user_erasure", target)
    request = hashlib.sha256(f"{login}\n{email}".encode()).hexdigest()[:16]
    journal = open_journal(spark, f"{folder}/erasures/{request}")
    docs, mart = f"{folder}/event_documents", f"{folder}/user_activity"
    ensure_table(spark, docs, ARCHIVE_SCHEMA, "event_date",
                 read_event_docs(spark, tables_dir).withColumn("event_date", event_day(F.col("created_at"))))
    facts = start_fact_tables(spark, tables_dir, folder, ["push_events", "pull_request_events"])
    ensure_mart(spark, "user_activity", mart, read_table(spark, tables_dir, "dm_user_activity"))

    by_them = F.coalesce(F.exists("payload.commits.author.email", lambda found: _is(found, email)), F.lit(False))
    reports = {"event_docs": erase(
        spark, read_parquet(spark, docs, ARCHIVE_SCHEMA), docs, "event_date", f"{journal}/event_docs",
        _is(F.col("actor.login"), login), by_them, {"payload": blank_author(F.col("payload"), email)})}
    for table, path in facts.items():
        reports[table] = erase(spark, read_facts(spark, path, table), path, fact_partition(spark, path),
                               f"{journal}/{table}", _is(F.col("actor"), login))
    reports["user_activity"] = erase(spark, read_parquet(spark, mart, TABLE_SCHEMAS["user_activity"]), mart, "event_date",
                                     f"{journal}/user_activity", _is(F.col("actor"), login))
    return build_once(spark, f"{journal}/report", lambda: union_padded(*[
        counts.select(F.lit(table).alias("table_name"), "rows_deleted", "rows_changed", "rows_left")
        for table, counts in reports.items()]))


def _user_erasure_sql() -> str:
    def same(column: str, value: str) -> str:
        return f"coalesce(translate({column}, '{string.ascii_uppercase}', '{string.ascii_lowercase}') = '{value}', false)"

    by_them = f"len(list_filter(payload.commits, lambda c: {same('c.author.email', EMAIL)})) > 0"
    return " UNION ALL ".join(f"""
SELECT '{name}' AS table_name, count(*) FILTER (WHERE {same(actor, LOGIN)}) AS rows_deleted,
       count(*) FILTER (WHERE NOT {same(actor, LOGIN)} AND {changed}) AS rows_changed,
       count(*) FILTER (WHERE NOT {same(actor, LOGIN)}) AS rows_left
FROM {table}""" for name, table, actor, changed in (
        ("event_docs", "event_docs", "actor.login", by_them), ("push_events", "dwh_push_events", "actor", "false"),
        ("pull_request_events", "dwh_pull_request_events", "actor", "false"),
        ("user_activity", "dm_user_activity", "actor", "false")))


USER_ERASURE_SQL = _user_erasure_sql()

"""A lasting archive of event documents, partitioned by the day of the event.

Loads that scan the whole collection for one day can read the archive instead: it holds each
document once, whole, in the folder of its date. A later delivery of a document replaces the
earlier one wherever that lies, also when the two name different dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from eventide.plans.documents import event_day
from eventide.schemas import EVENT_DOC_SCHEMA
from eventide.session import job_folder
from eventide.sources import read_event_docs
from eventide.sources.tables import ensure_table, read_published, upsert_by_key

ARCHIVE_SCHEMA = StructType([*EVENT_DOC_SCHEMA, StructField("event_date", DateType())])


def archive_documents(spark: SparkSession, docs: DataFrame, path: str) -> None:
    """Add ``docs`` to the archive at ``path``: of each id the document with the highest ``seq`` stays."""
    ensure_table(spark, path, ARCHIVE_SCHEMA, "event_date")
    upsert_by_key(spark, docs.withColumn("event_date", event_day(F.col("created_at"))), path, ["id"],
                  EVENT_DOC_SCHEMA.fieldNames(), "event_date", newer_by="seq", keys_move=True)


def event_document_archive(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Archive every document, those without a date too; return what the archive holds.

    With a ``target`` folder the archive lasts there as ``event_documents``, and another run adds to it.
    """
    path = f"{job_folder(spark, 'document_archive', target)}/event_documents"
    archive_documents(spark, read_event_docs(spark, tables_dir), path)
    return read_published(spark, path, ["event_date", "id", "seq", "type", "created_at"], ARCHIVE_SCHEMA)


EVENT_DOCUMENT_ARCHIVE_SQL = """
SELECT TRY_CAST(substr(created_at, 1, 10) AS DATE) AS event_date, id, seq, type, created_at
FROM event_docs QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
"""

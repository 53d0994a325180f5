"""Batch and streaming readers.

Documents are always read with a declared nested schema, so Parquet scans
prune to the nested leaves a job uses and filters on the raw text reach the
scan as pushed filters. Relational inputs can come from Parquet, a catalog
table or JDBC; document collections from Parquet, JSON or any Spark source
that takes a schema.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventide.schemas import EVENT_DOC_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: StructType | str | None = None) -> DataFrame:
    """A Parquet table from a folder of tables, optionally with a declared schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_event_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw event documents, read with the declared nested schema."""
    return read_table(spark, tables_dir, "event_docs", EVENT_DOC_SCHEMA)


def scan_documents(spark: SparkSession, fmt: str, options: Mapping[str, str],
                   schema: StructType | str = EVENT_DOC_SCHEMA) -> DataFrame:
    """A collection of nested documents from any schema-taking source (parquet, json, ...)."""
    return spark.read.format(fmt).options(**dict(options)).schema(schema).load()


def scan_table(spark: SparkSession, fmt: str, options: Mapping[str, str]) -> DataFrame:
    """A relational table: ``fmt`` is ``table`` (catalog name), ``jdbc`` or a file format.

    For JDBC, pass ``partitionColumn``/``lowerBound``/``upperBound``/
    ``numPartitions`` in ``options`` so the read is split across executors.
    """
    opts = dict(options)
    if fmt == "table":
        return spark.table(opts["name"])
    return spark.read.format(fmt).options(**opts).load()


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType | str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A named Parquet table as a stream, whether it is one file or a folder of part files."""
    # written as a pattern: a plain path must be a folder for a stream
    return stream_files(spark, f"{tables_dir.rstrip('/')}/{name}.parque[t]", schema,
                        max_files_per_trigger=max_files_per_trigger)


def stream_files(spark: SparkSession, folder: str, schema: StructType | str,
                 file_glob: str | None = None, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Files of ``folder`` as a stream; new files are picked up as they land.

    ``file_glob`` restricts the stream to matching file names, so one table
    among several in a folder can be streamed.
    """
    reader = spark.readStream.format(fmt).schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)

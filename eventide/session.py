"""Session and shared-folder helpers.

Jobs that write tables need a folder every executor can reach. On a cluster
that is the folder named by ``spark.checkpoint.dir``; the helpers read it from
the session and only fall back to a private temporary folder when Spark runs
in local mode and nothing is configured.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Text is sent to Python in batches of about this size.
BATCH_BYTES = 4 << 20


def build_session(master: str = "local[*]", app_name: str = "eventide",
                  shuffle_partitions: int = 8) -> SparkSession:
    """Session with the settings the jobs are tuned for (AQE on, UI off)."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for staging, lineage cuts and stream checkpoints.

    Reads ``spark.checkpoint.dir``. When it is unset and Spark runs locally, a
    fresh temporary folder is made and registered as the checkpoint folder; on
    a cluster an unset value is an error, since a machine-local folder would
    not be visible to executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    folder = tempfile.mkdtemp(prefix="eventide-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def job_folder(spark: SparkSession, job: str, target: str | None = None) -> str:
    """Where a job keeps its tables: the lasting folder ``target``, or a new run folder."""
    return target.rstrip("/") if target else run_folder(spark, job)


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared folder."""
    return f"{shared_folder(spark)}/eventide/{job}-{uuid.uuid4().hex[:12]}"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs run inside send rows to Python by ``BATCH_BYTES``: by number of rows alone, long texts fill a task's memory."""
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(setting, before)

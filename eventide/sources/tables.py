"""Table writers for Parquet folders partitioned by date.

Parquet has no MERGE, key constraints or transactions, so the guarantees are
built from Spark's file commit protocol:

* ``upsert_by_key`` rewrites only the partitions a batch touches. If these hold rows, the merged
  partitions are first written whole to a folder beside the table and published
  from there. If a run stops while publishing, the next upsert publishes them
  again before it starts, so no stored row is lost.
* ``swap_partition`` moves a finished partition folder into the table without a Spark job. If a run stops
  between its two moves, the next upsert or replay moves the new folder in.
* ``replace_partitions`` publishes staged partitions with dynamic partition
  overwrite, so a failed write leaves the old partitions readable, and clears
  requested partitions that came out empty with a static partition overwrite.

One writer per table is assumed; two concurrent writers of the same day
would overwrite each other.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.operators import latest_per_key

#: Marks a folder of merged partitions as published.
PUBLISHED = "_PUBLISHED"
#: Beside merged partitions, the list of partitions that they replace.
REPLACED = "_replaced"
#: About so many rows of one partition are merged by a task, which writes them as one file.
ROWS_PER_FILE = 250_000


def _hadoop_path(spark: SparkSession, path: str):
    """The Hadoop path and file system of ``path``, or ``None`` without a JVM gateway."""
    jvm = getattr(spark.sparkContext, "_jvm", None)
    if jvm is None:
        return None
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def partition_columns(spark: SparkSession, path: str) -> list[str]:
    """Names of the top-level partition folders (``name=value``) of the table at ``path``."""
    located = _hadoop_path(spark, path)
    if located is None:
        return []
    hadoop_path, fs = located
    if not fs.exists(hadoop_path):
        return []
    names = {status.getPath().getName().split("=", 1)[0]
             for status in fs.listStatus(hadoop_path)
             if status.isDirectory() and "=" in status.getPath().getName()}
    return sorted(names)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists at ``path`` (it may hold no rows)."""
    located = _hadoop_path(spark, path)
    if located is not None:
        hadoop_path, fs = located
        return bool(fs.exists(hadoop_path))
    try:
        spark.read.parquet(path).schema
    except AnalysisException as error:
        return error.getCondition() != "PATH_NOT_FOUND"
    return True


def read_parquet(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """A Parquet table; with ``schema`` it also reads a table that holds no rows yet."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def read_published(spark: SparkSession, path: str, columns: Sequence[str],
                   schema: StructType | str | None = None) -> DataFrame:
    """A published table, with its columns in the declared order."""
    return read_parquet(spark, path, schema).select(*columns)


def ensure_table(spark: SparkSession, path: str, schema: str, partition_by: str | None = None,
                 seed: DataFrame | None = None) -> bool:
    """Create the table at ``path`` if it is missing; returns whether it was created.

    A new table starts with the rows of ``seed`` when given (the table a job
    takes over), otherwise empty.
    """
    if table_exists(spark, path):
        return False
    rows = seed if seed is not None else spark.createDataFrame([], schema)
    if partition_by:
        rows = clustered(rows, partition_by)
    writer = rows.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return True


def clustered(df: DataFrame, partition_by: str) -> DataFrame:
    """Rows grouped by partition value before a partitioned write.

    The rebalance hint shuffles on the partition column and lets adaptive
    execution merge small partitions and split oversized ones, so each day
    gets a few well-sized files instead of one file per task and day, and a
    very large day is still written by many tasks.
    """
    return df.hint("rebalance", partition_by)


def write_partitioned(df: DataFrame, path: str, columns: Sequence[str], by: str,
                      mode: str = "append") -> None:
    """Write by column name (never by position) into a table partitioned by ``by``.

    ``overwrite`` replaces only the partitions that ``df`` has rows of.
    """
    (df.select(*columns).write.mode(mode).option("partitionOverwriteMode", "dynamic")
     .partitionBy(by).parquet(path))


def replace_table(df: DataFrame, path: str) -> None:
    """Replace a whole table with the result of a query."""
    df.write.mode("overwrite").parquet(path)


def write_sorted(df: DataFrame, path: str, order_by: Sequence[str], files: int | None = None) -> None:
    """Write files that, read in file-name and row order, give rows in ``order_by`` order.

    Range partitioning assigns contiguous ranges of the order to numbered
    files (``part-00000`` first), and each file is sorted within itself.
    """
    parts = df.repartitionByRange(files, *order_by) if files else df.repartitionByRange(*order_by)
    parts.sortWithinPartitions(*order_by).write.mode("overwrite").parquet(path)


def build_once(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The journal entry at ``path``, built and written unless an earlier run finished it."""
    if not table_exists(spark, f"{path}/_SUCCESS"):
        rows = build()
        rows.write.mode("overwrite").parquet(path)
        return read_parquet(spark, path, rows.schema)
    return spark.read.parquet(path)


def open_journal(spark: SparkSession, folder: str) -> str:
    """The first numbered journal of ``folder`` that has no finished ``report`` yet."""
    number = 0
    while table_exists(spark, f"{folder}/{number:06d}/report/_SUCCESS"):
        number += 1
    return f"{folder}/{number:06d}"


def enforce_contract(df: DataFrame, not_null: Sequence[str], unique: Sequence[str] | None = None,
                     table: str = "table") -> DataFrame:
    """Fail the job on a NULL in ``not_null`` or a repeated ``unique`` key.

    NULL checks are evaluated inline with ``raise_error`` so no extra pass is
    made; the uniqueness check is a grouped count and runs as its own job.
    """
    checked = df
    for column in not_null:
        checked = checked.withColumn(
            column,
            F.when(F.col(column).isNull(),
                   F.raise_error(F.lit(f"{table}: NULL in {column}"))).otherwise(F.col(column)),
        )
    if unique:
        repeated = df.groupBy(*unique).count().where("count > 1").limit(1).collect()
        if repeated:
            raise ValueError(f"{table}: key {list(unique)} held by several rows: {repeated[0]}")
    return checked


def _staging_path(path: str) -> str:
    return f"{path.rstrip('/')}_staging/{uuid.uuid4().hex[:12]}"


def _remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this process created (best effort)."""
    try:
        located = _hadoop_path(spark, path)
        if located is not None:
            hadoop_path, fs = located
            fs.delete(hadoop_path, True)
    except Exception:
        # Staging folders are unique per write; one left behind is harmless.
        pass


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write one small file, such as a line of a progress table, where Spark can read it."""
    hadoop_path, fs = _hadoop_path(spark, path)
    out = fs.create(hadoop_path, True)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def _partition_literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, dt.datetime):
        return f"TIMESTAMP_NTZ'{value.isoformat(sep=' ')}'"
    if isinstance(value, dt.date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, (int, float)):
        return repr(value)
    return "'" + str(value).replace("'", "''") + "'"


def _stage(df: DataFrame, path: str, partition_by: str,
           partitioned: bool = True) -> tuple[int, list]:
    """Write ``df`` to ``path``; its row count and ``partition_by`` values come as a by-product.

    The values are gathered by an observation on the write itself, so no
    extra job scans the staged rows; they are partition values (days), a
    bounded list.
    """
    metrics = Observation(f"stage_{uuid.uuid4().hex[:8]}")
    measures = [F.count(F.lit(1)).alias("rows"), F.collect_set(partition_by).alias("parts"),
                F.count_if(F.col(partition_by).isNull()).alias("without")]
    observed = df.observe(metrics, *measures)
    if partitioned:
        observed = clustered(observed, partition_by)
    writer = observed.write.mode("overwrite")
    if partitioned:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    result = metrics.get
    parts = sorted(result.get("parts", []))
    return int(result["rows"]), parts + [None] * bool(result["without"])


def in_partitions(partition_by: str, values: Iterable) -> Column:
    """Rows of the given partitions; ``None`` names the one without a value."""
    found = F.col(partition_by).isin(*[F.lit(v) for v in values if v is not None])
    return found | F.col(partition_by).isNull() if None in values else found


def _publish(rows: DataFrame, path: str, partition_by: str) -> None:
    write_partitioned(rows, path, rows.columns, partition_by, "overwrite")


def _mark_published(spark: SparkSession, pending: str) -> None:
    hadoop_path, fs = _hadoop_path(spark, f"{pending}/{PUBLISHED}")
    fs.create(hadoop_path, True).close()


def _move(fs, source, target) -> None:
    if not fs.rename(source, target):
        raise OSError(f"could not move {source} to {target}")


def swaps_folder(path: str) -> str:
    """A new folder beside the table at ``path`` for partitions to be moved in by ``swap_partition``."""
    return f"{path.rstrip('/')}_swaps/{uuid.uuid4().hex[:12]}"


def swap_partition(spark: SparkSession, swaps: str, step: str, partition: str, path: str) -> None:
    """Move ``versions/step/partition`` of the folder ``swaps`` into the table at ``path``.

    The partition's earlier folder moves to ``replaced/step`` in ``swaps``. A version that has been moved
    in already is left alone, so a swap may be repeated.
    """
    to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    version = to_path(f"{swaps}/versions/{step}/{partition}")
    fs = version.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(version):
        return
    current = to_path(f"{path.rstrip('/')}/{partition}")
    if fs.exists(current):
        aside = to_path(f"{swaps}/replaced/{step}")
        fs.mkdirs(aside)
        _move(fs, current, to_path(aside, partition))
    _move(fs, version, current)


def close_swaps(spark: SparkSession, swaps: str) -> None:
    """Mark all swaps of a folder as done and remove what was staged for them; replaced partitions stay."""
    _mark_published(spark, swaps)
    _remove_own_folder(spark, f"{swaps}/batch")
    _remove_own_folder(spark, f"{swaps}/versions")


def finish_swaps(spark: SparkSession, path: str) -> None:
    """Move in the partition whose earlier folder a stopped run had only moved out."""
    folder, fs = _hadoop_path(spark, f"{path.rstrip('/')}_swaps")
    if not fs.exists(folder):
        return
    for run in fs.listStatus(folder):
        swaps = run.getPath().toString()
        if table_exists(spark, f"{swaps}/{PUBLISHED}"):
            continue
        replaced, _ = _hadoop_path(spark, f"{swaps}/replaced/*/*")
        for old in fs.globStatus(replaced) or []:
            swap_partition(spark, swaps, old.getPath().getParent().getName(), old.getPath().getName(), path)
        _mark_published(spark, swaps)


def finish_publishing(spark: SparkSession, path: str, schema: StructType, partition_by: str) -> int:
    """Publish merged partitions that a stopped run left written but not fully published.

    Returns how many such folders there were. They are marked, not removed.
    """
    finish_swaps(spark, path)
    hadoop_path, fs = _hadoop_path(spark, f"{path.rstrip('/')}_pending")
    if not fs.exists(hadoop_path):
        return 0
    found = sorted((status.getModificationTime(), status.getPath().toString())
                   for status in fs.listStatus(hadoop_path))
    unfinished = [folder for _, folder in found if table_exists(spark, f"{folder}/_SUCCESS")
                  and not table_exists(spark, f"{folder}/{PUBLISHED}")]
    for pending in unfinished:
        _publish_merged(spark, pending, path, schema, partition_by)
    return len(unfinished)


def _publish_merged(spark: SparkSession, pending: str, path: str, schema: StructType, partition_by: str) -> None:
    """Move merged partitions in, and empty those that lost all their rows to another partition."""
    merged = read_parquet(spark, pending, schema)
    _publish(merged, path, partition_by)
    if table_exists(spark, f"{pending}/{REPLACED}"):
        present = {r[0] for r in merged.select(partition_by).distinct().collect()}
        replaced = [r[0] for r in spark.read.parquet(f"{pending}/{REPLACED}").collect()]
        _clear_partitions(spark, merged, path, merged.columns, partition_by, [v for v in replaced if v not in present])
    _mark_published(spark, pending)


def rewrite_partitions(spark: SparkSession, rows: DataFrame, path: str, partition_by: str, values: Sequence) -> None:
    """Put ``rows``, derived from the partitions ``values`` of the table at ``path``, in their place.

    The rows are written whole beside the table first, so a stop while publishing loses none:
    ``finish_publishing`` completes it. Partitions left without rows are emptied.
    """
    pending = f"{path.rstrip('/')}_pending/{uuid.uuid4().hex[:12]}"
    spark.createDataFrame([(value,) for value in values], StructType([rows.schema[partition_by]])) \
        .write.parquet(f"{pending}/{REPLACED}")
    write_partitioned(clustered(rows, partition_by), pending, rows.columns, partition_by)
    _publish_merged(spark, pending, path, rows.schema, partition_by)
    _remove_own_folder(spark, pending)


def replace_partitions(spark: SparkSession, df: DataFrame, path: str, columns: Sequence[str],
                       partition_by: str, dates: Iterable | None = None) -> list:
    """Publish ``df`` in place of its partitions of the table at ``path``.

    Rows are staged apart from the published table, then moved in with
    dynamic partition overwrite: readers see the old partition until the
    swap, and a failed write leaves it intact. Requested ``dates`` with no
    rows are cleared, so an empty day still removes its old rows. Partitions
    not named stay untouched. Returns the partition values that got rows.
    """
    staging = _staging_path(path)
    try:
        rows = df.select(*columns)
        _, present = _stage(rows, staging, partition_by)
        staged = read_parquet(spark, staging, rows.schema)
        if present:
            write_partitioned(staged, path, columns, partition_by, "overwrite")
        missing = set(dates or []) - set(present)
        empty = [r[0] for r in read_parquet(spark, path, rows.schema)
                 .where(in_partitions(partition_by, missing))
                 .select(partition_by).distinct().collect()] if missing else []
        if empty:
            _clear_partitions(spark, staged, path, columns, partition_by, empty)
        return present
    finally:
        _remove_own_folder(spark, staging)


def _clear_partitions(spark: SparkSession, like: DataFrame, path: str, columns: Sequence[str],
                      partition_by: str, values: Sequence) -> None:
    """Empty the named partitions with a static partition overwrite from no rows."""
    if not values:
        return
    view = f"eventide_target_{uuid.uuid4().hex[:12]}"
    source = f"eventide_empty_{uuid.uuid4().hex[:12]}"
    data_columns = [c for c in columns if c != partition_by]
    like.select(*data_columns).limit(0).createOrReplaceTempView(source)
    quoted = path.replace("'", "\\'")
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in like.schema.fields)
    spark.sql(f"CREATE TEMPORARY VIEW {view} ({ddl}) USING parquet "
              f"OPTIONS (path '{quoted}')")
    try:
        select_list = ", ".join(f"`{c}`" for c in data_columns)
        for value in values:
            spark.sql(
                f"INSERT OVERWRITE TABLE {view} PARTITION (`{partition_by}` = "
                f"{_partition_literal(value)}) SELECT {select_list} FROM {source}"
            )
    finally:
        spark.catalog.dropTempView(view)
        spark.catalog.dropTempView(source)


def _latest_across_partitions(both: DataFrame, keys: Sequence[str], columns: Sequence[str], partition_by: str) -> DataFrame:
    """The latest row of each key (by ``_newer``, then ``_batch``), whose rows may lie in several partitions.

    Across partitions only keys, order and partition are compared, and each partition that a key leaves gets a mark.
    Whole rows are shuffled once, to the task that writes them, and meet the marks there.
    """
    held = both.groupBy(*keys).agg(F.max(F.struct("_newer", "_batch", partition_by))[partition_by].alias("_latest"),
                                   F.collect_set(F.struct(partition_by)).alias("_held")).where(F.size("_held") > 1)
    marks = held.select(*keys, "_latest", F.explode("_held").alias("_held")).select(
        *keys, "_latest", F.col(f"_held.{partition_by}").alias(partition_by), F.lit(1).alias("_left")) \
        .where(~F.col(partition_by).eqNullSafe(F.col("_latest"))).drop("_latest")
    largest = both.groupBy(partition_by).count().agg(F.max("count")).first()[0] or 1
    files = F.lit(-(-largest // ROWS_PER_FILE))
    dealt = both.withColumn("_left", F.lit(0)).unionByName(marks, allowMissingColumns=True) \
        .withColumn("_file", F.pmod(F.xxhash64(*keys), files)).repartition(partition_by, "_file")
    values = ["_left", "_newer", "_batch", *[c for c in columns if c not in keys]]
    return latest_per_key(dealt, [partition_by, "_file", *keys], [], values).where("_left = 0").select(*columns, partition_by)


def upsert_by_key(spark: SparkSession, batch: DataFrame, path: str, keys: Sequence[str],
                  columns: Sequence[str], partition_by: str,
                  abort_if: Callable[[], bool] | None = None,
                  newer_by: str | None = None, keys_move: bool = False) -> tuple[int, list]:
    """Insert new keys and overwrite every column of existing ones; never delete.

    ``batch`` must hold the partition column and one row per key, or any number with ``newer_by``. It is
    staged first (cutting its lineage and yielding the touched partitions as
    a by-product); only those partitions are then read (partition pruning),
    merged and rewritten. NULL keys and partition values count as values. With ``newer_by``, a stored row
    that is greater in that column stays. With ``keys_move`` the stored row of a key may lie in another
    partition than its new one; the keys of the whole table are then read, and partitions that lose a row are
    rewritten too. Returns the number of batch rows written and the
    partition values touched (``None`` last). ``abort_if`` is asked once the batch is staged
    (for example about metrics observed while staging); when it answers true
    nothing is written and ``(0, [])`` is returned.
    """
    staging = _staging_path(path)
    pending = f"{path.rstrip('/')}_pending/{uuid.uuid4().hex[:12]}"
    rows = batch.select(*columns, partition_by)
    finish_publishing(spark, path, rows.schema, partition_by)
    try:
        written, touched = _stage(rows, staging, partition_by, partitioned=False)
        if not written or (abort_if is not None and abort_if()):
            return 0, []
        staged = read_parquet(spark, staging, rows.schema).withColumn("_batch", F.lit(1))
        if keys_move:
            held = read_parquet(spark, path, rows.schema).join(staged.select(*keys), keys, "left_semi")
            touched = sorted({*touched, *[r[0] for r in held.select(partition_by).distinct().collect()]},
                             key=lambda value: (value is None, value))
        stored = read_parquet(spark, path, rows.schema).where(in_partitions(partition_by, touched)) \
            .withColumn("_batch", F.lit(0))
        new = stored.isEmpty()
        both = (staged if new else stored.unionByName(staged)) \
            .withColumn("_newer", F.col(newer_by) if newer_by else F.lit(0))
        if keys_move:
            merged = _latest_across_partitions(both, keys, columns, partition_by)
        else:
            values = [c for c in (*columns, partition_by) if c not in keys]
            merged = clustered(latest_per_key(both, keys, ["_newer", "_batch"], values).select(*columns, partition_by),
                               partition_by)
        if new:  # no stored row can be lost
            _publish(merged, path, partition_by)
            return written, touched
        if keys_move:
            spark.createDataFrame([(value,) for value in touched], StructType([rows.schema[partition_by]])) \
                .write.parquet(f"{pending}/{REPLACED}")
        write_partitioned(merged, pending, rows.columns, partition_by)
        _publish_merged(spark, pending, path, rows.schema, partition_by)
        _remove_own_folder(spark, pending)
        return written, touched
    finally:
        _remove_own_folder(spark, staging)

"""Temperatures kept current from readings read as a stream: per room and day, and the band of all readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions import day_first_date
from eventide.plans.sensors import HIGH_PCT, LOW_PCT
from eventide.schemas import SENSOR_READING_SCHEMA
from eventide.session import job_folder
from eventide.sources import stream_table
from eventide.sources.tables import ensure_table, read_parquet, read_published
from eventide.streaming.events import FILES_PER_BATCH, KeyedMerge
from eventide.streaming.runner import run_available

ROOM_DAY_COLUMNS = ["room_id", "noted_date_dt", "readings", "min_temp", "max_temp"]


def room_daily_temperatures_stream(readings: DataFrame) -> DataFrame:
    """Readings, lowest and highest temperature per room and day, updated as readings arrive."""
    return (
        readings.groupBy("room_id", day_first_date(F.col("noted_date")).alias("noted_date_dt"))
        .agg(F.count(F.lit(1)).alias("readings"),
             F.min("temp").alias("min_temp"), F.max("temp").alias("max_temp"))
        .withColumn("_month", F.trunc("noted_date_dt", "month"))
    )


def streaming_room_daily_temperatures(spark: SparkSession, tables_dir: str,
                                      target: str | None = None) -> DataFrame:
    """Maintain per-room daily counts and extremes from sensor readings read as a stream."""
    folder = job_folder(spark, "stream_room_days", target)
    table = f"{folder}/room_daily_temperatures"
    ensure_table(spark, table, "room_id string, noted_date_dt date, readings bigint, "
                                "min_temp int, max_temp int, _month date", "_month")
    stream = stream_table(spark, tables_dir, "sensor_readings", SENSOR_READING_SCHEMA, FILES_PER_BATCH)
    run_available(room_daily_temperatures_stream(stream), f"{folder}/checkpoint",
                  KeyedMerge(table, ["room_id", "noted_date_dt"], ROOM_DAY_COLUMNS, "_month"),
                  output_mode="update")
    return read_published(spark, table, ROOM_DAY_COLUMNS)


HISTOGRAM_SCHEMA = "noted_date_dt date, temp int, readings bigint, _month date"


def band_by_day(histogram: DataFrame, low: int = LOW_PCT, high: int = HIGH_PCT) -> DataFrame:
    """The discrete percentile band of all readings up to each day, from readings per day and temperature.

    Each temperature's running count is carried to the days until it changes, which gives one row per day and
    temperature so far; each day then finds its two positions alone.
    """
    days = histogram.groupBy("noted_date_dt").agg(F.sum("readings").alias("readings"))
    in_order = Window.orderBy("noted_date_dt")  # over one row per day
    numbered = days.select("*", F.row_number().over(in_order).alias("_day"), F.sum("readings").over(in_order).alias("n"))
    by_temp = Window.partitionBy("temp").orderBy("_day")
    until = F.coalesce(F.lead("_day").over(by_temp), F.col("_days") + 1) - 1
    running = histogram.withColumnRenamed("readings", "_count").join(
        F.broadcast(numbered.select("noted_date_dt", "_day", F.count(F.lit(1)).over(Window.partitionBy()).alias("_days"))),
        "noted_date_dt").select("temp", F.sum("_count").over(by_temp).alias("_so_far"),
                                F.sequence("_day", until.cast("int")).alias("_held"))
    below = Window.partitionBy("_day").orderBy("temp")
    reached = running.select("temp", "_so_far", F.explode("_held").alias("_day")).select(
        "_day", "temp", F.sum("_so_far").over(below).alias("_reached"))

    def at(percent: int) -> Column:
        return F.min(F.when(F.col("_reached") >= F.expr(f"({percent} * n + 99) div 100"), F.col("temp")))

    return reached.join(F.broadcast(numbered), "_day").groupBy("noted_date_dt", "readings", "n").agg(
        at(low).alias("lo"), at(high).alias("hi"))


def incremental_temperature_band(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Keep exact counts per day and temperature from the stream of readings; return the band up to each day.

    The counts give the exact band of any span of days, and a late reading changes only its own day's.
    """
    folder = job_folder(spark, "stream_temperature_band", target)
    table = f"{folder}/daily_temperature_counts"
    ensure_table(spark, table, HISTOGRAM_SCHEMA, "_month")
    counts = (
        stream_table(spark, tables_dir, "sensor_readings", SENSOR_READING_SCHEMA, FILES_PER_BATCH)
        .select(day_first_date(F.col("noted_date")).alias("noted_date_dt"), "temp").dropna()
        .groupBy("noted_date_dt", "temp").agg(F.count(F.lit(1)).alias("readings"))
        .withColumn("_month", F.trunc("noted_date_dt", "month"))
    )
    run_available(counts, f"{folder}/checkpoint",
                  KeyedMerge(table, ["noted_date_dt", "temp"], ["noted_date_dt", "temp", "readings"], "_month"),
                  output_mode="update")
    return band_by_day(read_parquet(spark, table, HISTOGRAM_SCHEMA).drop("_month"))


INCREMENTAL_TEMPERATURE_BAND_SQL = """
WITH r AS (
  SELECT make_date(CAST(regexp_extract(noted_date, '^(\\d{1,2})-(\\d{1,2})-(\\d{4})', 3) AS INTEGER),
                   CAST(regexp_extract(noted_date, '^(\\d{1,2})-(\\d{1,2})-(\\d{4})', 2) AS INTEGER),
                   CAST(regexp_extract(noted_date, '^(\\d{1,2})-(\\d{1,2})-(\\d{4})', 1) AS INTEGER)) AS d, temp
  FROM sensor_readings WHERE temp IS NOT NULL
), days AS (SELECT d, count(*) AS readings FROM r GROUP BY d),
upto AS (
  SELECT days.d, days.readings, r.temp, count(*) OVER (PARTITION BY days.d) AS n,
         row_number() OVER (PARTITION BY days.d ORDER BY r.temp) AS k
  FROM days JOIN r ON r.d <= days.d
)
SELECT d AS noted_date_dt, any_value(readings) AS readings, any_value(n) AS n,
       max(temp) FILTER (WHERE k = (5 * n + 99) // 100) AS lo, max(temp) FILTER (WHERE k = (95 * n + 99) // 100) AS hi
FROM upto GROUP BY d
"""

ROOM_DAILY_TEMPERATURES_SQL = """
SELECT room_id,
       make_date(CAST(regexp_extract(noted_date, '^(\\d{1,2})-(\\d{1,2})-(\\d{4})', 3) AS INTEGER),
                 CAST(regexp_extract(noted_date, '^(\\d{1,2})-(\\d{1,2})-(\\d{4})', 2) AS INTEGER),
                 CAST(regexp_extract(noted_date, '^(\\d{1,2})-(\\d{1,2})-(\\d{4})', 1) AS INTEGER))
         AS noted_date_dt,
       count(*) AS readings, min(temp) AS min_temp, max(temp) AS max_temp
FROM sensor_readings GROUP BY ALL
"""

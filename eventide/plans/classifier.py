"""Telling indoor from outdoor sensors by temperature and time of reading.

Readings whose placement is exactly ``In`` or ``Out`` train a random-forest
classifier on the temperature, the hour of day and the month of the
reading; readings whose placement label is anything else (another case, extra
spaces, missing) are then labelled by the model. Training and scoring are
Spark ML pipelines, so both run distributed over the whole table; the forest's
trees are grown together, one pass over the data per tree level.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import day_first_date
from eventide.sources import read_table

PLACEMENTS = ("In", "Out")
TIME_PATTERN = r"^\s*\d{1,2}-\d{1,2}-\d{4}\s+(\d{1,2}):(\d{2})"
FEATURES = ["temp_f", "hour_f", "month_f"]


def placement_features(readings: DataFrame) -> DataFrame:
    """Numeric features: temperature, hour of day (NULL without a time) and month."""
    hour = F.regexp_extract(F.col("noted_date"), TIME_PATTERN, 1)
    return readings.select(
        "*",
        F.col("temp").cast("double").alias("temp_f"),
        F.when(hour != "", hour.cast("double")).alias("hour_f"),
        F.month(day_first_date(F.col("noted_date"))).cast("double").alias("month_f"),
        F.when(F.col("out_in") == "In", 1.0).when(F.col("out_in") == "Out", 0.0).alias("label"),
    )


def train_placement_model(labelled: DataFrame, seed: int = 7) -> PipelineModel:
    """Fit the classifier on readings labelled exactly ``In`` (1) or ``Out`` (0)."""
    imputer = Imputer(inputCols=FEATURES, outputCols=[f"{c}_i" for c in FEATURES],
                      strategy="median")
    assembler = VectorAssembler(inputCols=[f"{c}_i" for c in FEATURES], outputCol="features")
    trees = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=30,
                                   maxDepth=6, seed=seed)
    fitted = Pipeline(stages=[imputer, assembler, trees]).fit(labelled)
    # A copied model carries no training summary; the summary keeps a reference
    # to the session, which cannot be shipped to executors once the session
    # has tracked observed metrics.
    return PipelineModel(stages=[*fitted.stages[:-1], fitted.stages[-1].copy()])


def predict_placement(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``predicted_placement`` and the model's probability of ``In``."""
    scored = model.transform(rows)
    return scored.withColumn(
        "predicted_placement",
        F.when(F.col("prediction") == 1.0, F.lit("In")).otherwise(F.lit("Out")),
    ).withColumn("in_probability", vector_to_array("probability")[1])


def sensor_placement_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with a missing or misspelled placement, labelled In or Out by the model."""
    features = placement_features(read_table(spark, tables_dir, "sensor_readings"))
    labelled = features.where(F.col("label").isNotNull() & F.col("temp").isNotNull())
    model = train_placement_model(labelled)
    unlabelled = features.where(F.col("label").isNull())
    return predict_placement(model, unlabelled).select(
        "id", "room_id", "noted_date", "temp", "out_in", "predicted_placement",
        "in_probability")

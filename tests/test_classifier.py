"""The placement classifier beats always guessing the commonest placement on held-out rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from eventide.plans.classifier import (
    placement_features,
    predict_placement,
    sensor_placement_classifier,
    train_placement_model,
)
from eventide.sources import read_table


def test_held_out_accuracy_beats_majority(spark, data_root):
    features = placement_features(
        read_table(spark, os.path.join(data_root, "sf0.01"), "sensor_readings"))
    labelled = features.where(F.col("label").isNotNull() & F.col("temp").isNotNull())
    train, held_out = labelled.randomSplit([0.8, 0.2], seed=11)
    scored = predict_placement(train_placement_model(train), held_out)
    accuracy = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    share_in = held_out.agg(F.avg("label")).first()[0]
    assert accuracy >= max(share_in, 1 - share_in) + 0.05


def test_labels_every_misspelled_placement(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    out = sensor_placement_classifier(spark, folder)
    raw = read_table(spark, folder, "sensor_readings")
    assert out.count() == raw.where(~F.col("out_in").isin("In", "Out")).count()
    assert {r[0] for r in out.select("predicted_placement").distinct().collect()} <= {"In", "Out"}


def test_scoring_works_after_observed_metrics_in_the_session(spark, data_root, tmp_path):
    from pyspark.sql import Observation

    folder = os.path.join(data_root, "sf0.001")
    metrics = Observation("rows_written")
    read_table(spark, folder, "sensor_readings").observe(
        metrics, F.count(F.lit(1)).alias("rows")).write.parquet(str(tmp_path / "copy"))
    assert metrics.get["rows"] > 0
    sensor_placement_classifier(spark, folder).write.format("noop").mode("overwrite").save()

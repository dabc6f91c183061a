"""Model jobs: held-out accuracy of the sport classifier and the heart-rate fit on made-up samples."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import functions as F

from stridelake.operators.versions import current_versions
from stridelake.plans import models
from tests.conftest import data_dir


def test_sport_classifier_generalises(spark):
    root = data_dir("sf0.1")
    acts = spark.read.parquet(os.path.join(root, "activities.parquet"))
    types = spark.read.parquet(os.path.join(root, "sport_types.parquet"))
    cv = current_versions(acts, ["sport_type", *models.FEATURE_COLUMNS])
    feats = models.activity_features(cv).join(types.select("sport_type", "category"), "sport_type")
    train, test = feats.randomSplit([0.7, 0.3], seed=3)
    model, labels = models.train_category_model(train)
    scored = model.transform(test)
    acc = scored.select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert acc >= 0.8, acc


def test_heart_rate_fit_recovers_coefficients(spark):
    rows = []
    for i in range(40):
        v = [1.0 + 0.1 * ((k * 7 + i) % 30) for k in range(50)]
        g = [((k * 3 + i) % 11) - 5.0 for k in range(50)]
        h = [int(round(100 + 8 * a + 1.5 * b)) for a, b in zip(v, g)]
        rows.append((f"1/streams/{i}_streams.json", {"data": h}, {"data": v}, {"data": g}))
    streams = spark.createDataFrame(rows, "file_path string, heartrate struct<data: array<bigint>>, "
                                          "velocity_smooth struct<data: array<double>>, "
                                          "grade_smooth struct<data: array<double>>")
    acts = spark.createDataFrame([(i, 7, "2024-01-05T10:00:00Z", datetime(2025, 1, 1)) for i in range(40)],
                                 "id bigint, athlete_id bigint, start_date string, fetched_at timestamp")
    out = models.heart_rate_model_of(streams, acts).collect()
    assert len(out) == 1
    r = out[0]
    assert abs(r.per_speed - 8) < 0.1 and abs(r.per_grade - 1.5) < 0.1 and abs(r.mean_residual_bpm) < 0.5

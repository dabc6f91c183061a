"""Learned models over activities and sensor samples.

* ``sport_category_classifier``: a Spark ML random forest predicting the sport
  category from measurements (never the sport type, name or description);
  trained on the activities whose sport type matches the reference list and
  saved for scoring later loads.
* ``heart_rate_model``: per-athlete least squares of heart rate on speed and
  grade.  Samples are reduced to sufficient statistics (sums of products)
  with one partial aggregation per athlete, so a very active athlete costs
  no more than a group-by; the tiny normal equations are solved per athlete
  afterwards.  Monthly mean residuals show fitness changes (a falling
  residual means a lower heart rate at the same effort).
* ``anomalous_activity_detection``: z-scores against each athlete's own norms
  per sport category for speed, distance, the moving/elapsed ratio and the
  clock offset, combined into one score with the reasons that drove it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.functions.paths import series_id
from stridelake.functions.timefn import iso_instant, utc_date
from stridelake.operators.versions import current_versions
from stridelake.session import work_dir
from stridelake.sources.tables import read_table

FEATURE_COLUMNS = ["distance", "moving_time", "elapsed_time", "total_elevation_gain", "average_speed", "max_speed",
                   "has_heartrate", "average_heartrate", "max_heartrate", "trainer", "commute", "manual", "private",
                   "start_latlng", "gear_id", "device_name"]


def activity_features(cv: DataFrame) -> DataFrame:
    """Numeric feature columns (nulls as -1) from an activity's measurements."""
    def num(c):
        return F.coalesce(F.col(c).cast("double"), F.lit(-1.0))

    speed = F.when(F.col("moving_time") > 0, F.col("distance") / F.col("moving_time"))
    climb = F.when(F.col("distance") > 0, F.col("total_elevation_gain") / F.col("distance") * 1000)
    return cv.select(
        "*",
        num("distance").alias("f_distance"), num("moving_time").alias("f_moving"),
        num("elapsed_time").alias("f_elapsed"), num("total_elevation_gain").alias("f_climb"),
        num("average_speed").alias("f_avg_speed"), F.coalesce(speed, F.lit(-1.0)).alias("f_speed"),
        num("max_speed").alias("f_max_speed"), F.coalesce(climb, F.lit(-1.0)).alias("f_climb_per_km"),
        num("average_heartrate").alias("f_avg_hr"), num("max_heartrate").alias("f_max_hr"),
        num("has_heartrate").alias("f_has_hr"), num("trainer").alias("f_trainer"),
        num("commute").alias("f_commute"), num("manual").alias("f_manual"), num("private").alias("f_private"),
        (F.coalesce(F.size("start_latlng"), F.lit(0)) == 2).cast("double").alias("f_gps"),
        F.coalesce(F.col("gear_id").startswith("b"), F.lit(False)).cast("double").alias("f_bike_gear"),
        F.coalesce(F.col("gear_id").startswith("g"), F.lit(False)).cast("double").alias("f_shoe_gear"),
        F.coalesce(F.col("device_name") == "Zwift", F.lit(False)).cast("double").alias("f_virtual_device"))


FEATURES = ["f_distance", "f_moving", "f_elapsed", "f_climb", "f_avg_speed", "f_speed", "f_max_speed",
            "f_climb_per_km", "f_avg_hr", "f_max_hr", "f_has_hr", "f_trainer", "f_commute", "f_manual", "f_private",
            "f_gps", "f_bike_gear", "f_shoe_gear", "f_virtual_device"]


def train_category_model(labelled: DataFrame, seed: int = 42):
    indexer = StringIndexer(inputCol="category", outputCol="label", handleInvalid="skip")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=30, maxDepth=10,
                                    maxBins=32, seed=seed)
    model = Pipeline(stages=[indexer, assembler, forest]).fit(labelled)
    labels = model.stages[0].labels
    return model, labels


def sport_category_classifier_of(activities: DataFrame, sport_types: DataFrame,
                                 model_path: str | None = None) -> DataFrame:
    """Predicted sport category of every current activity version."""
    cv = current_versions(activities, ["sport_type", *FEATURE_COLUMNS])
    feats = activity_features(cv).join(sport_types.select("sport_type", "category"), "sport_type", "left")
    model, labels = train_category_model(feats.where(F.col("category").isNotNull()))
    if model_path:
        model.write().overwrite().save(model_path)
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels)
    scored = to_label.transform(model.stages[2].transform(model.stages[1].transform(feats)))
    return scored.select("id", "predicted_category")


def sport_category_classifier(spark: SparkSession, root: str) -> DataFrame:
    return sport_category_classifier_of(read_table(spark, root, "activities"), read_table(spark, root, "sport_types"),
                                        f"{work_dir(spark, 'models')}/sport_category")


# --- heart-rate response ------------------------------------------------------------

HR_TERMS = ["1", "v", "g"]


def _solve(pdf: pd.DataFrame) -> pd.DataFrame:
    out = []
    for row in pdf.itertuples(index=False):
        xtx = np.array([[row.n, row.sv, row.sg], [row.sv, row.svv, row.svg], [row.sg, row.svg, row.sgg]], dtype=float)
        xty = np.array([row.sh, row.svh, row.sgh], dtype=float)
        coef, *_ = np.linalg.lstsq(xtx, xty, rcond=None)
        out.append((row.athlete_id, *coef))
    return pd.DataFrame(out, columns=["athlete_id", "intercept", "per_speed", "per_grade"])


def heart_rate_samples(streams: DataFrame, activities: DataFrame) -> DataFrame:
    owners = current_versions(activities, ["athlete_id", "start_date"]).select(
        F.col("id").alias("_id"), "athlete_id", F.trunc(utc_date(iso_instant("start_date")), "month").alias("month"))
    h, v, g = "heartrate.data", "velocity_smooth.data", "grade_smooth.data"
    samples = (streams.where(F.col("heartrate").isNotNull() & F.col("velocity_smooth").isNotNull())
               .select(series_id("file_path").alias("_id"), F.inline(F.expr(
                   f"transform(sequence(0, greatest(least(size({h}), size({v})) - 1, 0)), k -> named_struct("
                   f"'h', CAST(get({h}, k) AS DOUBLE), 'v', get({v}, k), 'g', coalesce(get({g}, k), 0D)))"))))
    return (samples.join(owners, "_id").where((F.col("h") > 0) & F.col("v").isNotNull()
                                              & F.col("athlete_id").isNotNull()).drop("_id"))


def heart_rate_model_of(streams: DataFrame, activities: DataFrame) -> DataFrame:
    """Per athlete and month: fitted hr = a + b*speed + c*grade, samples and mean residual."""
    samples = heart_rate_samples(streams, activities)
    stats = samples.groupBy("athlete_id").agg(
        F.count("*").cast("double").alias("n"), F.sum("v").alias("sv"), F.sum("g").alias("sg"),
        F.sum(F.col("v") * F.col("v")).alias("svv"), F.sum(F.col("v") * F.col("g")).alias("svg"),
        F.sum(F.col("g") * F.col("g")).alias("sgg"), F.sum("h").alias("sh"),
        F.sum(F.col("v") * F.col("h")).alias("svh"), F.sum(F.col("g") * F.col("h")).alias("sgh"))
    coef = stats.groupBy("athlete_id").applyInPandas(
        _solve, "athlete_id bigint, intercept double, per_speed double, per_grade double")
    predicted = F.col("intercept") + F.col("per_speed") * F.col("v") + F.col("per_grade") * F.col("g")
    return (samples.join(coef, "athlete_id")
            .groupBy("athlete_id", "month", "intercept", "per_speed", "per_grade")
            .agg(F.count("*").alias("n_samples"), F.avg(F.col("h") - predicted).alias("mean_residual_bpm")))


def heart_rate_model(spark: SparkSession, root: str) -> DataFrame:
    return heart_rate_model_of(read_table(spark, root, "activity_streams"), read_table(spark, root, "activities"))


# --- anomalies ---------------------------------------------------------------------

ANOMALY_Z = 3.0


def anomalous_activity_detection_of(activities: DataFrame, sport_types: DataFrame) -> DataFrame:
    """Activities unusual for their athlete and sport category, with a score and reasons."""
    cv = current_versions(activities, ["athlete_id", "sport_type", "distance", "moving_time", "elapsed_time",
                                       "start_date", "start_date_local", "utc_offset"])
    local = F.try_to_timestamp(F.regexp_replace(F.col("start_date_local"), "Z$", ""))
    base = (cv.where(F.col("athlete_id").isNotNull())
            .join(sport_types.select("sport_type", "category"), "sport_type", "left")
            .withColumn("category", F.coalesce("category", F.lit("Unknown")))
            .withColumn("speed", F.when(F.col("moving_time") > 0, F.col("distance") / F.col("moving_time")))
            .withColumn("log_distance", F.when(F.col("distance") > 0, F.log1p("distance")))
            .withColumn("stop_ratio", F.when(F.col("elapsed_time") > 0,
                                             F.col("moving_time") / F.col("elapsed_time")))
            .withColumn("clock_error_s", F.abs(F.unix_timestamp(local) - F.unix_timestamp(iso_instant("start_date"))
                                               - F.col("utc_offset"))))
    measures = ["speed", "log_distance", "stop_ratio"]
    norms = base.groupBy("athlete_id", "category").agg(
        F.count("*").alias("n_group"),
        *[F.avg(m).alias(f"{m}_mean") for m in measures], *[F.stddev(m).alias(f"{m}_sd") for m in measures])
    z = {m: F.when(F.col(f"{m}_sd") > 0, F.abs(F.col(m) - F.col(f"{m}_mean")) / F.col(f"{m}_sd")) for m in measures}
    scored = base.join(norms, ["athlete_id", "category"])
    reasons = F.array(
        F.when(z["speed"] > ANOMALY_Z, F.lit("speed_unusual_for_sport")),
        F.when(z["log_distance"] > ANOMALY_Z, F.lit("distance_unusual")),
        F.when((z["stop_ratio"] > ANOMALY_Z) & (F.col("stop_ratio") < F.col("stop_ratio_mean")),
               F.lit("forgotten_stop")),
        F.when(F.col("clock_error_s") > 900, F.lit("device_clock")))
    return (scored.select("id", "athlete_id", "sport_type", "category",
                          F.greatest(*[F.coalesce(z[m], F.lit(0.0)) for m in measures],
                                     F.when(F.col("clock_error_s") > 900, F.lit(ANOMALY_Z)).otherwise(0.0)
                                     ).alias("score"),
                          F.filter(reasons, lambda r: r.isNotNull()).alias("reasons"))
            .withColumn("is_anomalous", F.size("reasons") > 0))


def anomalous_activity_detection(spark: SparkSession, root: str) -> DataFrame:
    return anomalous_activity_detection_of(read_table(spark, root, "activities"),
                                           read_table(spark, root, "sport_types"))

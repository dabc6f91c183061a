"""Approximate aggregates within their rank tolerance, and route matching on made-up tracks."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from stridelake.operators.versions import current_versions
from stridelake.plans import activity_reports as ar
from stridelake.plans import routes
from stridelake.plans import series_reports as sr
from tests.conftest import data_dir


def _rank_ok(values, estimate, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    slack = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
    return any(abs(r - target) <= slack for r in ranks)


def test_pace_percentiles_within_rank_tolerance(spark):
    acts = spark.read.parquet(os.path.join(data_dir("sf0.1"), "activities.parquet"))
    cv = current_versions(acts, ["sport_type", "distance", "moving_time"])
    speeds = {}
    for r in (cv.where("sport_type IS NOT NULL AND distance > 0 AND moving_time > 0")
              .select("sport_type", (F.col("distance") / F.col("moving_time")).alias("v")).collect()):
        speeds.setdefault(r.sport_type, []).append(r.v)
    got = ar.pace_percentiles_approx_of(acts).collect()
    assert {r.sport_type for r in got} == set(speeds)
    for r in got:
        assert r.n == len(speeds[r.sport_type])
        assert _rank_ok(speeds[r.sport_type], r.p50, 0.5) and _rank_ok(speeds[r.sport_type], r.p90, 0.9)


def test_max_hr_percentile_within_rank_tolerance(spark):
    root = data_dir("sf0.1")
    streams = spark.read.parquet(os.path.join(root, "activity_streams.parquet"))
    acts = spark.read.parquet(os.path.join(root, "activities.parquet"))
    owned = sr.series_athletes(streams.select("file_path", "heartrate"), acts).where("athlete_id IS NOT NULL")
    readings = {}
    for r in owned.select("athlete_id", F.explode("heartrate.data").alias("h")).where("h > 0").collect():
        readings.setdefault(r.athlete_id, []).append(r.h)
    got = sr.max_hr_percentile_approx_of(streams, acts).collect()
    assert {r.athlete_id for r in got} == set(readings)
    for r in got:
        assert r.n_readings == len(readings[r.athlete_id]) and _rank_ok(readings[r.athlete_id], r.p95, 0.95)


def test_distinct_athletes_within_five_percent(spark):
    acts = spark.read.parquet(os.path.join(data_dir("sf0.1"), "activities.parquet"))
    cv = current_versions(acts, ["athlete_id", "start_date"])
    from stridelake.functions.timefn import iso_instant

    exact = {r.day: (r.n, r.a) for r in cv.withColumn("ts", iso_instant("start_date")).where("ts IS NOT NULL")
             .groupBy(F.to_date("ts").alias("day")).agg(F.count("*").alias("n"), F.count_distinct("athlete_id").alias("a"))
             .collect()}
    got = {r.day: (r.n_activities, r.approx_athletes) for r in ar.distinct_athletes_daily_approx_of(acts).collect()}
    assert set(got) == set(exact)
    for day, (n, est) in got.items():
        assert n == exact[day][0] and abs(est - exact[day][1]) <= max(1, round(0.05 * exact[day][1]))


def test_route_matching_ignores_direction_and_sampling(spark):
    # Made-up tracks: a loop, the same loop reversed and sampled twice as densely, and an unrelated line.
    loop = [[45.0 + 0.01 * math.sin(t / 20), 7.0 + 0.01 * math.cos(t / 20)] for t in range(126)]
    dense = [[(a[0] + b[0]) / 2, (a[1] + b[1]) / 2] for a, b in zip(loop, loop[1:])]
    reversed_dense = [p for pair in zip(loop[::-1], dense[::-1] + [loop[0]]) for p in pair]
    line = [[46.0 + 0.0005 * t, 8.0] for t in range(120)]
    rows = [("a", {"data": loop}), ("b", {"data": reversed_dense}), ("c", {"data": line})]
    df = spark.createDataFrame(rows, "file_path string, latlng struct<data: array<array<double>>>")
    pairs = {(r.file_a, r.file_b): r.jaccard for r in routes.route_similarity_of(df).collect()}
    assert set(pairs) == {("a", "b")} and pairs[("a", "b")] > 0.9

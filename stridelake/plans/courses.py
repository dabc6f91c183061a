"""GPS tracks on maps and on shared courses: lines with few points, and the fastest times over each course."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridelake.functions.geo import EARTH_RADIUS_M
from stridelake.sources.tables import read_table

DEGREE_M = 111_195  # one degree of latitude
REACH_M = 30  # how near a track must come to each point of a course
CELL_M = 100


def _is_point(p: Column) -> Column:
    return F.coalesce((F.size(p) == 2) & F.get(p, F.lit(0)).isNotNull() & F.get(p, F.lit(1)).isNotNull(), F.lit(False))


# --- simplification ---------------------------------------------------------------------

def kept_points(latlng: np.ndarray, tolerance_m: float) -> np.ndarray:
    """Positions of the points to keep so that every other lies within the tolerance of the line."""
    x = latlng[:, 1] * np.cos(np.radians(latlng[0, 0])) * DEGREE_M
    y = latlng[:, 0] * DEGREE_M
    keep = np.zeros(len(x), bool)
    keep[[0, -1]] = True
    todo = [(0, len(x) - 1)]
    while todo:
        a, b = todo.pop()
        if b - a < 2:
            continue
        dx, dy, length = x[b] - x[a], y[b] - y[a], (x[b] - x[a]) ** 2 + (y[b] - y[a]) ** 2
        px, py = x[a + 1:b] - x[a], y[a + 1:b] - y[a]
        along = np.clip((px * dx + py * dy) / length, 0, 1) if length else np.zeros(len(px))
        off = np.hypot(px - along * dx, py - along * dy)
        far = int(off.argmax())
        if off[far] > tolerance_m:
            keep[a + 1 + far] = True
            todo += [(a, a + 1 + far), (a + 1 + far, b)]
    return np.flatnonzero(keep)


def track_simplification_of(streams: DataFrame, tolerance_m: float = 10) -> DataFrame:
    """Every GPS track as the few points that draw it, at most ``tolerance_m`` off; samples without a position are left out."""
    def kept(tracks: pd.Series) -> pd.Series:
        return tracks.map(lambda t: kept_points(np.stack(t), tolerance_m).tolist())

    tracks = (streams.select("file_path", F.filter("latlng.data", _is_point).alias("points")).where(F.size("points") > 0)
              .withColumn("kept", F.pandas_udf(kept, "array<int>")("points")))
    return tracks.select("file_path", F.size("points").cast("bigint").alias("n_points"),
                         F.transform("kept", lambda k: F.get("points", k)).alias("line"))


def track_simplification(spark: SparkSession, root: str) -> DataFrame:
    return track_simplification_of(read_table(spark, root, "activity_streams"))


# --- courses ------------------------------------------------------------------------------

def _cells(p: Column, reach_m: float) -> Column:
    """Cubes of space, CELL_M wide, within ``reach_m`` of a [lat, lng]: near the poles and the date line as elsewhere."""
    lat, lng = F.radians(F.get(p, F.lit(0))), F.radians(F.get(p, F.lit(1)))
    axes = [F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat)]
    spans = [F.array_distinct(F.array(*[F.floor((v * EARTH_RADIUS_M + r) / CELL_M) for r in (-reach_m, reach_m)])) for v in axes]
    return F.flatten(F.transform(spans[0], lambda a: F.flatten(F.transform(spans[1], lambda b: F.transform(
        spans[2], lambda c: F.struct(a.alias("x"), b.alias("y"), c.alias("z")))))))


def fastest_passage(times: np.ndarray, track: np.ndarray, course: np.ndarray) -> int | None:
    """The fewest seconds in which a track passes all points of a course in order; None if it doesn't."""
    track, course = np.radians(track), np.radians(course)
    started = times.astype(float)  # for each sample, the latest start of a passage that has come so far by then
    for k, (lat, lng) in enumerate(course):
        h = np.sin((track[:, 0] - lat) / 2) ** 2 + np.cos(track[:, 0]) * np.cos(lat) * np.sin((track[:, 1] - lng) / 2) ** 2
        near = 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(h, 1))) <= REACH_M
        started = np.where(near, started if k == 0 else np.maximum.accumulate(started), -np.inf)
    took = times - started
    return int(took.min()) if np.isfinite(took.min()) else None


def segment_leaderboard_of(segments: DataFrame, tracks: DataFrame) -> DataFrame:
    """Athletes ranked by their fastest time over each course.

    A track meets a course where it comes near the course's first and last point; only these pairs are compared sample by sample.
    """
    courses = segments.where((F.size("latlng") > 0) & F.forall("latlng", _is_point)).select("segment_id", F.col("latlng").alias("course"))
    samples = F.filter(F.arrays_zip("time", "latlng"), lambda s: s["time"].isNotNull() & _is_point(s["latlng"]))
    tracks = tracks.select("track_id", "athlete_id", "started_at", samples.alias("samples")).where(F.size("samples") > 0)
    visited = tracks.select("track_id", F.explode(F.array_distinct(F.flatten(
        F.transform("samples", lambda s: _cells(s["latlng"], 0))))).alias("cell"))
    ends = courses.select("segment_id", F.posexplode(F.array(F.get("course", F.lit(0)), F.element_at("course", -1))).alias("end", "point"))
    met = (visited.join(ends.select("segment_id", "end", F.explode(_cells(F.col("point"), REACH_M)).alias("cell")), "cell")
           .groupBy("track_id", "segment_id").agg(F.count_distinct("end").alias("ends")).where("ends = 2").drop("ends"))

    # latitudes and longitudes go apart: as lists of pairs, each sample would be an array of its own in Python
    def passages(times: pd.Series, lat: pd.Series, lng: pd.Series, course_lat: pd.Series, course_lng: pd.Series) -> pd.Series:
        return pd.Series([fastest_passage(t, np.column_stack([y, x]), np.column_stack([b, a]))
                          for t, y, x, b, a in zip(times, lat, lng, course_lat, course_lng)], dtype="Int64")

    def axis(points: str, k: int) -> Column:
        return F.transform(points, lambda p: F.get(p, F.lit(k)))

    best = F.pandas_udf(passages, "bigint")("samples.time", axis("samples.latlng", 0), axis("samples.latlng", 1),
                                            axis("course", 0), axis("course", 1))
    efforts = met.join(tracks, "track_id").join(courses, "segment_id").withColumn("best_s", best).where("best_s is not null")
    order = Window.partitionBy("segment_id").orderBy("best_s")
    return (efforts.groupBy("segment_id", "athlete_id")
            .agg(F.min(F.struct("best_s", "started_at", "track_id")).alias("b"), F.count("*").alias("n_tracks"))
            .select("segment_id", "athlete_id", "b.best_s", "b.track_id", "n_tracks")
            .withColumn("place", F.rank().over(order).cast("bigint"))
            .select("segment_id", "athlete_id", "place", "best_s", "track_id", "n_tracks"))


def segment_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return segment_leaderboard_of(read_table(spark, root, "segments"), read_table(spark, root, "segment_tracks"))

"""Athletes with the most alike training mix, exactly, without comparing all pairs.

Each athlete is a vector of distance per sport category; similarity is the
cosine, i.e. the dot product of unit vectors.  Athletes with the same unit
vector ("direction") are interchangeable except for their ids, so a
direction only ever offers its six smallest ids as candidates (five answers
plus the asking athlete itself).

Space is divided into boxes that hold about equally many directions.  Each
direction is first compared with those in its own box, then with the boxes
that may hold one at least as alike as the worst found so far.  Directions
from which the box borders are taken are bounded in number; they decide how
even the boxes are, not what is found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridelake.operators.versions import current_versions
from stridelake.session import checkpoint_root
from stridelake.sources.tables import read_table

# The sport categories of the reference list, in alphabetical order.
CATEGORIES = ["Fitness", "Foot", "Ride", "Run", "Water", "Winter"]
TOP_K = 5
BOX = 500  # directions that are compared all with all
BORDERS_FROM = 100_000  # directions by which space is divided


def training_vectors(activities: DataFrame, sport_types: DataFrame) -> DataFrame:
    """athlete_id and the unit vector ``u`` of its distance per category (zero vectors left out)."""
    cv = current_versions(activities, ["athlete_id", "sport_type", "distance"]).where(F.col("athlete_id").isNotNull())
    sums = (cv.join(sport_types.select("sport_type", "category"), "sport_type")
            .groupBy("athlete_id").pivot("category", CATEGORIES).agg(F.sum("distance")).fillna(0.0, CATEGORIES))
    norm = F.sqrt(sum(F.col(c) * F.col(c) for c in CATEGORIES))
    return (sums.withColumn("norm", norm).where(F.col("norm") > 0)
            .select("athlete_id", F.array(*[F.col(c) / F.col("norm") for c in CATEGORIES]).alias("u")))


def borders(points: np.ndarray, depth: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Halve the points ``depth`` times: for each level, the axis and the value at which each part is cut."""
    parts, levels = [points], []
    for _ in range(depth):
        cuts, halves = [], []
        for part in parts:
            axis, cut = 0, np.inf
            if len(part) and np.ptp(part, axis=0).max() > 0:
                axis = int(np.ptp(part, axis=0).argmax())
                values = np.sort(part[:, axis])
                cut = min(values[len(values) // 2], values[values < values[-1]][-1])
            cuts.append((axis, cut))
            halves += [part[part[:, axis] <= cut], part[part[:, axis] > cut]]
        axes, values = zip(*cuts)
        levels.append((np.array(axes), np.array(values)))
        parts = halves
    return levels


def box_of(points: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    box = np.zeros(len(points), np.int64)
    for axes, values in levels:
        box = 2 * box + (points[np.arange(len(points)), axes[box]] > values[box])
    return box


def most_alike(queries: pd.DataFrame, others: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` of ``others`` (``cid``, ``u``) most alike to each query (``d``, ``u``); ties go to the smaller id."""
    others = others.sort_values("cid")
    points, ids = np.stack(others["u"]), others["cid"].to_numpy()
    found = []
    for start in range(0, len(queries), 256):
        block = queries.iloc[start:start + 256]
        asked = np.stack(block["u"])
        sim = np.zeros((len(asked), len(points)))
        for axis in range(points.shape[1]):
            sim += asked[:, axis, None] * points[:, axis]
        worst = np.partition(sim, -k, axis=1)[:, -k, None] if len(points) > k else -np.inf
        row, other = np.nonzero(sim >= worst)
        order = np.lexsort((other, -sim[row, other], row))
        row, other = row[order], other[order]
        best = np.arange(len(row)) - np.searchsorted(row, row) < k
        row, other = row[best], other[best]
        found.append(pd.DataFrame({"d": block["d"].to_numpy()[row], "cid": ids[other], "sim": sim[row, other]}))
    return pd.concat(found)


def similar_athletes_of(activities: DataFrame, sport_types: DataFrame, k: int = TOP_K) -> DataFrame:
    checkpoint_root(activities.sparkSession)
    members = training_vectors(activities, sport_types).checkpoint()
    by_dir = Window.partitionBy("u").orderBy("athlete_id")
    candidates = (members.withColumn("r", F.row_number().over(by_dir)).where(F.col("r") <= k + 1)
                  .select("u", F.col("athlete_id").alias("cid"), "r").checkpoint())
    directions = candidates.where("r = 1").select("u", F.col("cid").alias("d"))  # named by their smallest id
    n = directions.count()
    if not n:
        return members.selectExpr("athlete_id", "0 rank", "athlete_id other_id", "0D similarity")
    some = directions.orderBy(F.xxhash64("u")).limit(BORDERS_FROM).select("u").toPandas()["u"]
    levels = borders(np.stack(some), max(0, math.ceil(math.log2(n / BOX))))
    box = F.pandas_udf(lambda u: pd.Series(box_of(np.stack(u), levels) if len(u) else [], dtype="int64"), "bigint")
    placed = candidates.withColumn("box", box("u")).checkpoint()

    def within(group: pd.DataFrame) -> pd.DataFrame:
        return most_alike(group[group["r"] == 1].rename(columns={"cid": "d"}), group, k + 1) if (group["r"] == 1).any() else none

    def across(asking: pd.DataFrame, group: pd.DataFrame) -> pd.DataFrame:
        return most_alike(asking, group, k + 1) if len(asking) and len(group) else none

    none = pd.DataFrame({"d": [], "cid": [], "sim": []})
    answer = "d bigint, cid bigint, sim double"
    near = placed.groupBy("box").applyInPandas(within, answer).checkpoint()
    axes = range(len(CATEGORIES))
    bounds = placed.groupBy("box").agg(*[f(F.get("u", F.lit(i))) for f in (F.min, F.max) for i in axes]).toPandas().to_numpy()
    boxes, low, high = bounds[:, 0].astype(np.int64), bounds[:, 1:1 + len(axes)], bounds[:, 1 + len(axes):]

    def reached(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), 1000):
                part = frame.iloc[start:start + 1000]
                u = np.stack(part["u"])
                apart = sum(np.maximum(0, np.maximum(low[:, i] - u[:, i, None], u[:, i, None] - high[:, i])) ** 2 for i in axes)
                # unit vectors at distance x have the cosine 1 - x^2 / 2; the rest allows for rounding
                row, other = np.nonzero((1 - apart / 2 + 1e-9 >= part["worst"].to_numpy()[:, None])
                                        & (boxes != part["box"].to_numpy()[:, None]))
                yield pd.DataFrame({"d": part["d"].to_numpy()[row], "u": part["u"].to_numpy()[row], "box": boxes[other]})

    worst = near.groupBy("d").agg(F.when(F.count("*") > k, F.min("sim")).otherwise(-2.0).alias("worst"))
    asking = (placed.where("r = 1").select(F.col("cid").alias("d"), "u", "box").join(worst, "d")
              .mapInPandas(reached, "d bigint, u array<double>, box bigint"))
    far = asking.groupBy("box").cogroup(placed.groupBy("box")).applyInPandas(across, answer)
    best = (near.union(far).withColumn("r", F.row_number().over(Window.partitionBy("d").orderBy(F.desc("sim"), "cid")))
            .where(F.col("r") <= k + 1).join(directions, "d").select("u", "cid", "sim"))
    ranked = (members.join(best, "u").where(F.col("cid") != F.col("athlete_id"))
              .withColumn("rank", F.row_number().over(Window.partitionBy("athlete_id")
                                                      .orderBy(F.desc("sim"), F.asc("cid"))))
              .where(F.col("rank") <= k))
    return ranked.select("athlete_id", F.col("rank").cast("int"), F.col("cid").alias("other_id"),
                         F.col("sim").alias("similarity"))


def similar_athletes(spark: SparkSession, root: str) -> DataFrame:
    return similar_athletes_of(read_table(spark, root, "activities"), read_table(spark, root, "sport_types"))


# Reference SQL (DuckDB): the same ranking over all pairs of athletes.
SIMILAR_ATHLETES_SQL = """
WITH cv AS (SELECT * FROM activities WHERE id IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1),
v AS (SELECT c.athlete_id, s.category, sum(c.distance) AS d
      FROM cv c JOIN sport_types s ON c.sport_type = s.sport_type WHERE c.athlete_id IS NOT NULL GROUP BY ALL),
vec AS (SELECT athlete_id, [coalesce(sum(d) FILTER (WHERE category = 'Fitness'), 0),
                           coalesce(sum(d) FILTER (WHERE category = 'Foot'), 0),
                           coalesce(sum(d) FILTER (WHERE category = 'Ride'), 0),
                           coalesce(sum(d) FILTER (WHERE category = 'Run'), 0),
                           coalesce(sum(d) FILTER (WHERE category = 'Water'), 0),
                           coalesce(sum(d) FILTER (WHERE category = 'Winter'), 0)] AS x FROM v GROUP BY athlete_id),
u AS (SELECT athlete_id, list_transform(x, lambda e: e / sqrt(list_sum(list_transform(x, lambda y: y * y)))) AS u
      FROM vec WHERE list_sum(list_transform(x, lambda y: y * y)) > 0),
pairs AS (SELECT a.athlete_id, b.athlete_id AS other_id,
                 list_sum(list_transform(range(1, 7), lambda i: a.u[i] * b.u[i])) AS similarity
          FROM u a JOIN u b ON a.athlete_id <> b.athlete_id)
SELECT athlete_id, CAST(rank AS INTEGER) AS rank, other_id, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY similarity DESC, other_id) AS rank FROM pairs)
WHERE rank <= 5
"""

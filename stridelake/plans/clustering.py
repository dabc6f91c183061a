"""Home areas: k-means of each athlete's activity start points.

Lloyd's algorithm runs for all athletes at once as Spark jobs.  Each round
joins the points to their athlete's k centres (k rows per athlete, so the
centre table stays small whatever the data), picks the nearest centre, and
moves centres with a grouped mean that combines partially before the
shuffle; a very active athlete therefore never lands in one task.  Athletes
converge independently (a converged athlete keeps its assignment, hence its
centres), so rounds continue until no assignment changes anywhere.  The
centres are checkpointed every round, so an assignment is always a short
plan over the checkpointed points and centres.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridelake.operators.versions import current_versions
from stridelake.session import checkpoint_root
from stridelake.sources.tables import read_table

K = 3
MIN_POINTS = 8


def start_points(activities: DataFrame) -> DataFrame:
    cv = current_versions(activities, ["athlete_id", "start_latlng"])
    p = F.col("start_latlng")
    return (cv.where(F.col("athlete_id").isNotNull() & (F.size(p) == 2) & p[0].isNotNull() & p[1].isNotNull())
            .select("athlete_id", "id", p[0].alias("lat"), p[1].alias("lng")))


def initial_centres(points: DataFrame, k: int = K) -> DataFrame:
    """The first k distinct points of each athlete in id order."""
    firsts = points.groupBy("athlete_id", "lat", "lng").agg(F.min("id").alias("first_id"))
    w = Window.partitionBy("athlete_id").orderBy("first_id")
    return (firsts.withColumn("cluster", F.row_number().over(w)).where(F.col("cluster") <= k)
            .select("athlete_id", (F.col("cluster") - 1).cast("int").alias("cluster"), F.col("lat").alias("clat"), F.col("lng").alias("clng")))


def assign(points: DataFrame, centres: DataFrame) -> DataFrame:
    """Nearest centre of every point (squared degrees; ties to the lower cluster)."""
    d2 = F.pow(F.col("lat") - F.col("clat"), 2) + F.pow(F.col("lng") - F.col("clng"), 2)
    return (points.join(centres, "athlete_id")
            .groupBy("athlete_id", "id", "lat", "lng")
            .agg(F.min_by("cluster", F.struct(d2.alias("d2"), F.col("cluster").alias("c"))).alias("cluster")))


def move(assigned: DataFrame, centres: DataFrame) -> DataFrame:
    means = assigned.groupBy("athlete_id", "cluster").agg(F.avg("lat").alias("mlat"), F.avg("lng").alias("mlng"))
    return (centres.join(means, ["athlete_id", "cluster"], "left")
            .select("athlete_id", "cluster", F.coalesce("mlat", "clat").alias("clat"),
                    F.coalesce("mlng", "clng").alias("clng")))


def start_point_clusters_of(activities: DataFrame, k: int = K, min_points: int = MIN_POINTS) -> DataFrame:
    spark = activities.sparkSession
    checkpoint_root(spark)
    points = start_points(activities)
    eligible = (points.groupBy("athlete_id")
                .agg(F.count("*").alias("n"), F.count_distinct("lat", "lng").alias("nd"))
                .where((F.col("n") >= min_points) & (F.col("nd") >= k)).select("athlete_id"))
    points = points.join(eligible, "athlete_id", "left_semi").checkpoint()
    centres = initial_centres(points, k).checkpoint()
    previous = None
    while True:
        assigned = assign(points, centres)
        centres = move(assigned, centres).checkpoint()
        if previous is not None:
            changed = (assigned.alias("a").join(previous.alias("p"), ["athlete_id", "id"])
                       .where(F.col("a.cluster") != F.col("p.cluster")).limit(1).count())
            if changed == 0:
                break
        previous = assigned
    sizes = assigned.groupBy("athlete_id", "cluster").agg(F.count("*").alias("n_points"))
    return (centres.join(sizes, ["athlete_id", "cluster"])
            .select("athlete_id", "cluster", F.col("clat").alias("center_lat"), F.col("clng").alias("center_lng"),
                    "n_points"))


def start_point_clusters(spark: SparkSession, root: str) -> DataFrame:
    return start_point_clusters_of(read_table(spark, root, "activities"))

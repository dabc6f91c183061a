"""Tracks that follow the same route, whatever the direction or sampling.

A track is reduced to the set of map cells (about 110 m on a side) its GPS
points fall in, so direction and sampling rate no longer matter; two tracks
follow the same route when the Jaccard similarity of their cell sets is
high.  Spark ML's MinHash LSH proposes candidate pairs by colliding hash
bands (similar sets collide with high probability, dissimilar ones rarely),
and each candidate's exact Jaccard distance is then computed, so the job
never compares all pairs of tracks.
"""

from __future__ import annotations

from pyspark.ml.feature import MinHashLSH
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.operators.series import valid_points_sql
from stridelake.sources.tables import read_table

CELL_DEGREES = 0.001
HASH_DIMENSION = 1 << 24
MAX_JACCARD_DISTANCE = 0.4


@F.udf(VectorUDT())
def _cell_vector(cells):
    idx = sorted(set(cells))
    return SparseVector(HASH_DIMENSION, idx, [1.0] * len(idx))


def track_cells(streams: DataFrame) -> DataFrame:
    """file_path and the distinct hashed cells its valid GPS points visit."""
    cell = (f"transform({valid_points_sql('latlng.data')}, p -> "
            f"pmod(xxhash64(CAST(floor(p[0] / {CELL_DEGREES}) AS BIGINT), "
            f"CAST(floor(p[1] / {CELL_DEGREES}) AS BIGINT)), {HASH_DIMENSION}))")
    return (streams.where(F.col("latlng").isNotNull())
            .select("file_path", F.array_distinct(F.expr(cell)).cast("array<int>").alias("cells"))
            .where(F.size("cells") > 0))


def route_similarity_of(streams: DataFrame, max_distance: float = MAX_JACCARD_DISTANCE,
                        tables: int = 8, seed: int = 7) -> DataFrame:
    """Pairs (file_a < file_b) of tracks whose cell sets have Jaccard similarity >= 1 - max_distance."""
    tracks = track_cells(streams).withColumn("features", _cell_vector("cells"))
    model = MinHashLSH(inputCol="features", outputCol="hashes", numHashTables=tables, seed=seed).fit(tracks)
    pairs = model.approxSimilarityJoin(tracks, tracks, max_distance, distCol="jaccard_distance")
    return (pairs.where(F.col("datasetA.file_path") < F.col("datasetB.file_path"))
            .select(F.col("datasetA.file_path").alias("file_a"), F.col("datasetB.file_path").alias("file_b"),
                    (1 - F.col("jaccard_distance")).alias("jaccard"),
                    F.size("datasetA.cells").alias("cells_a"), F.size("datasetB.cells").alias("cells_b")))


def route_similarity(spark: SparkSession, root: str) -> DataFrame:
    return route_similarity_of(read_table(spark, root, "activity_streams"))

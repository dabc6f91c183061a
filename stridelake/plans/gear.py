"""Replacement alerts for worn shoes and bikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridelake.functions.timefn import iso_instant
from stridelake.operators.versions import current_versions
from stridelake.sources.tables import read_table

SHOES_LIMIT_M = 500_000.0
BIKE_LIMIT_M = 2_000_000.0


def gear_wear_alerts_of(activities: DataFrame, shoes_m: float = SHOES_LIMIT_M, bike_m: float = BIKE_LIMIT_M) -> DataFrame:
    """Gear ridden or run beyond its limit, with the activity that passed it.

    The running distance is a window over one piece of gear, which a gear's lifetime bounds.
    """
    kind = F.when(F.col("gear_id").startswith("b"), "bike").when(F.col("gear_id").startswith("g"), "shoes")
    uses = (current_versions(activities, ["gear_id", "athlete_id", "start_date", "distance"])
            .select("id", "gear_id", "athlete_id", iso_instant("start_date").alias("start_ts"), kind.alias("kind"),
                    F.coalesce("distance", F.lit(0.0)).alias("distance")).where("kind is not null"))
    order = F.struct(F.col("start_ts").isNull(), "start_ts", "id")
    so_far = Window.partitionBy("gear_id").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    passed = F.sum("distance").over(so_far) > F.when(F.col("kind") == "bike", bike_m).otherwise(shoes_m)
    return (uses.withColumn("passed", passed).groupBy("gear_id", "kind")
            .agg(F.min_by(F.struct("id", "start_ts", "athlete_id"), F.when(F.col("passed"), order)).alias("at"),
                 F.min("start_ts").alias("first_used"), F.sum("distance").alias("distance_m"))
            .where("at is not null")
            .select("gear_id", "kind", "at.athlete_id", "first_used", F.col("at.id").alias("passed_id"),
                    F.col("at.start_ts").alias("passed_at"), "distance_m"))


def gear_wear_alerts(spark: SparkSession, root: str) -> DataFrame:
    return gear_wear_alerts_of(read_table(spark, root, "activities"))


GEAR_WEAR_ALERTS_SQL = """
WITH v AS (SELECT DISTINCT id, gear_id, athlete_id, start_date, distance, fetched_at FROM activities WHERE id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1),
u AS (SELECT id, gear_id, athlete_id, coalesce(distance, 0) AS distance,
             CASE WHEN regexp_full_match(start_date, '.*T.*(Z|[+-][0-9]{2}:?[0-9]{2})')
                  THEN timezone('UTC', TRY_CAST(start_date AS TIMESTAMPTZ)) END AS start_ts,
             CASE left(gear_id, 1) WHEN 'b' THEN 'bike' WHEN 'g' THEN 'shoes' END AS kind
      FROM v WHERE left(gear_id, 1) IN ('b', 'g')),
r AS (SELECT *, sum(distance) OVER w AS run, row_number() OVER w AS n FROM u
      WINDOW w AS (PARTITION BY gear_id ORDER BY start_ts NULLS LAST, id ROWS UNBOUNDED PRECEDING)),
t AS (SELECT gear_id, min(start_ts) AS first_used, sum(distance) AS distance_m FROM u GROUP BY 1)
SELECT gear_id, kind, athlete_id, first_used, id AS passed_id, start_ts AS passed_at, distance_m
FROM r JOIN t USING (gear_id) WHERE run > CASE kind WHEN 'bike' THEN 2000000 ELSE 500000 END
QUALIFY row_number() OVER (PARTITION BY gear_id ORDER BY n) = 1
"""

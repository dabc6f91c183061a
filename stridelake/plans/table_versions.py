"""The activity table as it was after each of the last load days."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.functions.timefn import utc_date
from stridelake.sinks.tables import keep_versions, labelled_versions, name_for, publish_version
from stridelake.sources.tables import read_table

KEPT = 7
DAY = "yyyyMMdd"


def with_loads(table: DataFrame | None, loads: DataFrame) -> DataFrame:
    """The activity table after one day's loads: the newest load of each id, and the day that first had the id."""
    rows = loads.where("id is not null").withColumn("first_load_day", F.col("load_day"))
    if table is not None:
        rows = table.unionByName(rows)
    columns = [c for c in rows.columns if c not in ("id", "first_load_day")]
    newest = F.max_by(F.struct(*columns), "fetched_at").alias("newest")
    return rows.groupBy("id").agg(newest, F.min("first_load_day").alias("first_load_day")).select("id", "newest.*", "first_load_day")


def publish_load_days(activities: DataFrame, name: str, kept: int = KEPT) -> dict[str, DataFrame]:
    """Publish ``silver.<name>`` after every load day not published yet; the versions that can be read, by day.

    Each is a table of its own, ``silver.<name>_at_<day>``.  Running it again on the same loads changes nothing.
    """
    spark = activities.sparkSession
    loads = activities.withColumn("load_day", utc_date("fetched_at"))
    done = labelled_versions(spark, "silver", name)
    last = max(done, default="")
    table = done.get(last)
    label = F.date_format("load_day", DAY)
    for row in loads.select(label.alias("day")).where(F.col("day") > last).distinct().orderBy("day").collect():
        table = publish_version(with_loads(table, loads.where(label == row.day)), "silver", name, row.day)
        keep_versions(spark, "silver", name, kept)
    return labelled_versions(spark, "silver", name)


def activity_table_versions(spark: SparkSession, root: str) -> DataFrame:
    """What each readable version holds: activities, those new on its day, and their distance."""
    versions = publish_load_days(read_table(spark, root, "activities"), name_for(root, "activity_by_day"))
    rows = [table.agg(F.to_date(F.lit(day), DAY).alias("load_day"), F.count("*").alias("n_activities"),
                      F.count_if(F.date_format("first_load_day", DAY) == day).alias("n_new"),
                      F.round(F.sum(F.coalesce("distance", F.lit(0.0))), 3).alias("distance_m")) for day, table in versions.items()]
    none = spark.createDataFrame([], "load_day date, n_activities bigint, n_new bigint, distance_m double")
    return reduce(DataFrame.union, rows, none)


ACTIVITY_TABLE_VERSIONS_SQL = """
WITH l AS (SELECT DISTINCT id, fetched_at, distance, CAST(timezone('UTC', fetched_at) AS DATE) AS day FROM activities),
d AS (SELECT DISTINCT day FROM l ORDER BY day DESC LIMIT 7),
v AS (SELECT d.day, l.id, min(l.day) AS first_day, arg_max(coalesce(distance, 0), fetched_at) AS metres
      FROM d JOIN l ON l.day <= d.day GROUP BY d.day, l.id)
SELECT day AS load_day, count(*) AS n_activities, count(*) FILTER (WHERE first_day = day) AS n_new, round(sum(metres), 3) AS distance_m
FROM v GROUP BY day
"""

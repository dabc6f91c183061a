"""Per-athlete and per-sport reports over the current activity versions.

All reports start from ``current_versions``: one aggregation keyed by the
activity id, which spreads evenly even when one athlete owns a large share of
the activities.  Later groupings are by athlete or sport and combine
partially before their shuffle; per-athlete windows only run after the data
has been reduced to one row per athlete and day, so their groups are bounded
by the calendar, not by the number of loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridelake.functions.timefn import iso_instant, local_date, local_hour, utc_date
from stridelake.operators.versions import current_versions
from stridelake.sources.tables import read_table


def _cv(spark: SparkSession, root: str, cols: list[str]) -> DataFrame:
    return current_versions(read_table(spark, root, "activities"), cols)


# --- totals ---------------------------------------------------------------

def athlete_totals_of(activities: DataFrame) -> DataFrame:
    """Count, distance, moving time, climbing, first and last start per athlete."""
    cv = current_versions(activities, ["athlete_id", "distance", "moving_time", "total_elevation_gain", "start_date"])
    return (cv.where(F.col("athlete_id").isNotNull())
            .withColumn("start_ts", iso_instant("start_date"))
            .groupBy("athlete_id")
            .agg(F.count("*").alias("n_activities"),
                 F.sum("distance").cast("double").alias("distance_m"),
                 F.sum("moving_time").cast("bigint").alias("moving_s"),
                 F.sum("total_elevation_gain").cast("double").alias("elevation_m"),
                 F.min("start_ts").alias("first_start"),
                 F.max("start_ts").alias("last_start")))


def athlete_totals(spark: SparkSession, root: str) -> DataFrame:
    return athlete_totals_of(read_table(spark, root, "activities"))


def commute_share_of(activities: DataFrame) -> DataFrame:
    """Share of activities and distance that were commutes, per athlete."""
    cv = current_versions(activities, ["athlete_id", "commute", "distance"])
    is_commute = F.coalesce(F.col("commute"), F.lit(False))
    return (cv.where(F.col("athlete_id").isNotNull())
            .groupBy("athlete_id")
            .agg(F.count("*").alias("n_activities"),
                 F.count(F.when(is_commute, 1)).alias("n_commute"),
                 F.coalesce(F.sum(F.when(is_commute, F.col("distance"))), F.lit(0.0)).alias("commute_m"))
            .select("athlete_id", "n_activities", "n_commute",
                    (F.col("n_commute") / F.col("n_activities")).alias("commute_share"), "commute_m"))


def commute_share(spark: SparkSession, root: str) -> DataFrame:
    return commute_share_of(read_table(spark, root, "activities"))


def gear_mileage_of(activities: DataFrame) -> DataFrame:
    """Distance, uses and last use of every gear id, for wear tracking."""
    cv = current_versions(activities, ["gear_id", "distance", "start_date"])
    return (cv.where(F.col("gear_id").isNotNull())
            .groupBy("gear_id")
            .agg(F.count("*").alias("n_activities"),
                 F.sum("distance").cast("double").alias("distance_m"),
                 F.max(iso_instant("start_date")).alias("last_used")))


def gear_mileage(spark: SparkSession, root: str) -> DataFrame:
    return gear_mileage_of(read_table(spark, root, "activities"))


def start_hour_profile_of(activities: DataFrame) -> DataFrame:
    """Activities per athlete and local start hour."""
    cv = current_versions(activities, ["athlete_id", "start_date_local"])
    return (cv.select("athlete_id", local_hour("start_date_local").alias("hour"))
            .where(F.col("athlete_id").isNotNull() & F.col("hour").isNotNull())
            .groupBy("athlete_id", "hour").agg(F.count("*").alias("n_activities")))


def start_hour_profile(spark: SparkSession, root: str) -> DataFrame:
    return start_hour_profile_of(read_table(spark, root, "activities"))


# --- calendar summaries ---------------------------------------------------

def monthly_sport_summary_of(activities: DataFrame) -> DataFrame:
    """Volume per UTC calendar month and sport type (as written) across athletes."""
    cv = current_versions(activities, ["athlete_id", "sport_type", "distance", "start_date"])
    return (cv.withColumn("start_ts", iso_instant("start_date"))
            .where(F.col("start_ts").isNotNull())
            .withColumn("month", F.trunc(utc_date("start_ts"), "month"))
            .groupBy("month", "sport_type")
            .agg(F.count("*").alias("n_activities"),
                 F.count_distinct("athlete_id").alias("n_athletes"),
                 F.sum("distance").cast("double").alias("distance_m")))


def monthly_sport_summary(spark: SparkSession, root: str) -> DataFrame:
    return monthly_sport_summary_of(read_table(spark, root, "activities"))


def weekly_volume_of(activities: DataFrame, sport_types: DataFrame) -> DataFrame:
    """Weekly (Monday-based, local calendar) volume per athlete and sport category."""
    cv = current_versions(activities, ["athlete_id", "sport_type", "distance", "moving_time", "start_date_local"])
    cats = sport_types.select("sport_type", "category")
    return (cv.withColumn("local_date", local_date("start_date_local"))
            .where(F.col("athlete_id").isNotNull() & F.col("local_date").isNotNull())
            .join(cats, "sport_type", "left")
            .select("athlete_id", F.date_trunc("week", "local_date").cast("date").alias("week_start"),
                    F.coalesce("category", F.lit("Unknown")).alias("category"), "distance", "moving_time")
            .groupBy("athlete_id", "week_start", "category")
            .agg(F.count("*").alias("n_activities"),
                 F.sum("distance").cast("double").alias("distance_m"),
                 F.sum("moving_time").cast("bigint").alias("moving_s")))


def weekly_volume(spark: SparkSession, root: str) -> DataFrame:
    return weekly_volume_of(read_table(spark, root, "activities"), read_table(spark, root, "sport_types"))


def year_in_review_of(activities: DataFrame) -> DataFrame:
    """Per athlete and UTC year: volume, favourite sport and longest activity."""
    cv = current_versions(activities, ["athlete_id", "sport_type", "distance", "moving_time", "start_date"])
    base = (cv.withColumn("start_ts", iso_instant("start_date"))
            .where(F.col("athlete_id").isNotNull() & F.col("start_ts").isNotNull())
            .withColumn("year", F.year(utc_date("start_ts"))))
    key = ["athlete_id", "year"]
    totals = base.groupBy(*key).agg(
        F.count("*").alias("n_activities"),
        F.sum("distance").cast("double").alias("distance_m"),
        F.sum("moving_time").cast("bigint").alias("moving_s"),
        F.min_by("id", F.when(F.col("distance").isNotNull(),
                              F.struct((-F.col("distance")).alias("d"), F.col("id").alias("i")))).alias("longest_id"))
    sports = (base.where(F.col("sport_type").isNotNull())
              .groupBy(*key, "sport_type").agg(F.count("*").alias("n"))
              .groupBy(*key).agg(F.min_by("sport_type", F.struct((-F.col("n")).alias("n"),
                                                                  F.col("sport_type").alias("s"))).alias("top_sport")))
    return (totals.join(sports, key, "left")
            .select("athlete_id", "year", "n_activities", "distance_m", "moving_s", "top_sport", "longest_id"))


def year_in_review(spark: SparkSession, root: str) -> DataFrame:
    return year_in_review_of(read_table(spark, root, "activities"))


# --- rankings -------------------------------------------------------------

def longest_activities_of(activities: DataFrame, k: int = 3) -> DataFrame:
    """Each athlete's ``k`` longest activities by distance (ties by id)."""
    cv = current_versions(activities, ["athlete_id", "distance", "name"])
    w = Window.partitionBy("athlete_id").orderBy(F.desc("distance"), F.asc("id"))
    return (cv.where(F.col("athlete_id").isNotNull() & F.col("distance").isNotNull())
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("athlete_id", F.col("rank").cast("int"), "id", "distance", "name"))


def longest_activities(spark: SparkSession, root: str) -> DataFrame:
    return longest_activities_of(read_table(spark, root, "activities"))


def sport_leaderboard_of(activities: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` athletes by total distance in each sport type (as written)."""
    cv = current_versions(activities, ["athlete_id", "sport_type", "distance"])
    totals = (cv.where(F.col("athlete_id").isNotNull() & F.col("sport_type").isNotNull())
              .groupBy("sport_type", "athlete_id").agg(F.sum("distance").cast("double").alias("total_m")))
    w = Window.partitionBy("sport_type").orderBy(F.desc_nulls_last("total_m"), F.asc("athlete_id"))
    return (totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("sport_type", F.col("rank").cast("int"), "athlete_id", "total_m"))


def sport_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return sport_leaderboard_of(read_table(spark, root, "activities"))


def speed_outlier_activities_of(activities: DataFrame, sport_types: DataFrame) -> DataFrame:
    """Activities whose top speed exceeds the plausible maximum of their sport type."""
    cv = current_versions(activities, ["athlete_id", "sport_type", "max_speed"])
    limits = sport_types.select("sport_type", "max_speed_mps").where(F.col("max_speed_mps").isNotNull())
    return (cv.where(F.col("max_speed").isNotNull())
            .join(limits, "sport_type")
            .where(F.col("max_speed") > F.col("max_speed_mps"))
            .select("id", "athlete_id", "sport_type", "max_speed", "max_speed_mps",
                    (F.col("max_speed") / F.col("max_speed_mps")).alias("ratio")))


def speed_outlier_activities(spark: SparkSession, root: str) -> DataFrame:
    return speed_outlier_activities_of(read_table(spark, root, "activities"), read_table(spark, root, "sport_types"))


# --- approximate aggregates -------------------------------------------------

def distinct_athletes_daily_approx_of(activities: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Activities and an HyperLogLog++ estimate of distinct athletes per UTC start day."""
    cv = current_versions(activities, ["athlete_id", "start_date"])
    return (cv.withColumn("start_ts", iso_instant("start_date"))
            .where(F.col("start_ts").isNotNull())
            .groupBy(utc_date("start_ts").alias("day"))
            .agg(F.count("*").alias("n_activities"),
                 F.approx_count_distinct("athlete_id", rsd).alias("approx_athletes")))


def distinct_athletes_daily_approx(spark: SparkSession, root: str) -> DataFrame:
    return distinct_athletes_daily_approx_of(read_table(spark, root, "activities"))


def pace_percentiles_approx_of(activities: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of average speed per sport type."""
    cv = current_versions(activities, ["sport_type", "distance", "moving_time"])
    q = F.percentile_approx("speed", [0.5, 0.9], accuracy)
    return (cv.where(F.col("sport_type").isNotNull() & (F.col("distance") > 0) & (F.col("moving_time") > 0))
            .withColumn("speed", F.col("distance") / F.col("moving_time"))
            .groupBy("sport_type").agg(F.count("*").alias("n"), q.alias("q"))
            .select("sport_type", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def pace_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return pace_percentiles_approx_of(read_table(spark, root, "activities"))


# --- day-by-day training load -------------------------------------------------

def _daily(activities: DataFrame) -> DataFrame:
    cv = current_versions(activities, ["athlete_id", "moving_time", "start_date_local"])
    return (cv.withColumn("local_date", local_date("start_date_local"))
            .where(F.col("athlete_id").isNotNull() & F.col("local_date").isNotNull())
            .groupBy("athlete_id", "local_date")
            .agg(F.sum("moving_time").cast("bigint").alias("day_s")))


def rolling_training_load_of(activities: DataFrame) -> DataFrame:
    """7- and 28-day rolling training time and acute-to-chronic ratio per active day."""
    daily = _daily(activities).withColumn("_d", F.unix_date("local_date"))
    w = Window.partitionBy("athlete_id").orderBy("_d")
    return (daily
            .withColumn("load_7d", F.sum("day_s").over(w.rangeBetween(-6, 0)).cast("bigint"))
            .withColumn("load_28d", F.sum("day_s").over(w.rangeBetween(-27, 0)).cast("bigint"))
            .withColumn("acwr", F.when(F.col("load_28d") != 0, F.col("load_7d") / (F.col("load_28d") / 4.0)))
            .select("athlete_id", "local_date", "day_s", "load_7d", "load_28d", "acwr"))


def rolling_training_load(spark: SparkSession, root: str) -> DataFrame:
    return rolling_training_load_of(read_table(spark, root, "activities"))


FITNESS_DAYS = 42
FATIGUE_DAYS = 7


def _fitness_fatigue_group(pdf):
    import numpy as np
    import pandas as pd

    pdf = pdf.sort_values("day")
    load = pdf["load_h"].to_numpy(dtype="float64")
    fit = np.empty_like(load)
    fat = np.empty_like(load)
    form = np.empty_like(load)
    f = g = 0.0
    for i, x in enumerate(load):
        form[i] = f - g
        f = f + (x - f) / FITNESS_DAYS
        g = g + (x - g) / FATIGUE_DAYS
        fit[i], fat[i] = f, g
    return pd.DataFrame({"athlete_id": pdf["athlete_id"].to_numpy(), "day": pdf["day"].to_numpy(),
                         "load_h": load, "fitness": fit, "fatigue": fat, "form": form})


def fitness_fatigue_of(activities: DataFrame) -> DataFrame:
    """Fitness (42-day), fatigue (7-day) and form per athlete and calendar day.

    Loads are first reduced to one row per athlete and day and every day of
    the athlete's active span is generated, so each group handed to the
    recurrence holds at most one row per calendar day of that athlete.
    """
    daily = _daily(activities).select("athlete_id", "local_date",
                                      (F.coalesce(F.col("day_s"), F.lit(0)) / 3600.0).alias("load_h"))
    spans = daily.groupBy("athlete_id").agg(F.min("local_date").alias("a"), F.max("local_date").alias("b"))
    days = spans.select("athlete_id", F.explode(F.sequence("a", "b")).alias("day"))
    full = (days.join(daily.withColumnRenamed("local_date", "day"), ["athlete_id", "day"], "left")
            .select("athlete_id", "day", F.coalesce("load_h", F.lit(0.0)).alias("load_h")))
    return full.groupBy("athlete_id").applyInPandas(
        _fitness_fatigue_group,
        "athlete_id bigint, day date, load_h double, fitness double, fatigue double, form double")


def fitness_fatigue(spark: SparkSession, root: str) -> DataFrame:
    return fitness_fatigue_of(read_table(spark, root, "activities"))


def activity_streaks_of(activities: DataFrame) -> DataFrame:
    """Longest run of consecutive active local days per athlete (earliest on ties)."""
    days = (current_versions(activities, ["athlete_id", "start_date_local"])
            .select("athlete_id", local_date("start_date_local").alias("d"))
            .where(F.col("athlete_id").isNotNull() & F.col("d").isNotNull()).distinct())
    w = Window.partitionBy("athlete_id").orderBy("d")
    islands = (days.withColumn("grp", F.date_sub("d", F.row_number().over(w).cast("int")))
               .groupBy("athlete_id", "grp")
               .agg(F.min("d").alias("s"), F.max("d").alias("e"), F.count("*").alias("n")))
    best = islands.groupBy("athlete_id").agg(
        F.min_by(F.struct("n", "s", "e"), F.struct((-F.col("n")).alias("k"), F.col("s").alias("s"))).alias("b"))
    return best.select("athlete_id", F.col("b.n").cast("int").alias("streak_days"),
                       F.col("b.s").alias("streak_start"), F.col("b.e").alias("streak_end"))


def activity_streaks(spark: SparkSession, root: str) -> DataFrame:
    return activity_streaks_of(read_table(spark, root, "activities"))


# --- spatial and temporal pairs ---------------------------------------------

def frequent_routes_of(activities: DataFrame, min_count: int = 3, cell_scale: float = 1000.0) -> DataFrame:
    """Start/end grid-cell pairs an athlete repeated at least ``min_count`` times in one sport."""
    cv = current_versions(activities, ["athlete_id", "sport_type", "start_latlng", "end_latlng"])

    def ok(c):
        return (F.size(c) == 2) & c[0].isNotNull() & c[1].isNotNull()

    def cell(c, i):
        return F.floor(c[i] * cell_scale).cast("bigint")

    return (cv.where(F.col("athlete_id").isNotNull() & F.col("sport_type").isNotNull()
                     & ok(F.col("start_latlng")) & ok(F.col("end_latlng")))
            .select("id", "athlete_id", "sport_type",
                    cell(F.col("start_latlng"), 0).alias("start_lat_cell"),
                    cell(F.col("start_latlng"), 1).alias("start_lng_cell"),
                    cell(F.col("end_latlng"), 0).alias("end_lat_cell"),
                    cell(F.col("end_latlng"), 1).alias("end_lng_cell"))
            .groupBy("athlete_id", "sport_type", "start_lat_cell", "start_lng_cell", "end_lat_cell", "end_lng_cell")
            .agg(F.count("*").alias("n_activities"), F.array_sort(F.collect_list("id")).alias("ids"))
            .where(F.col("n_activities") >= min_count))


def frequent_routes(spark: SparkSession, root: str) -> DataFrame:
    return frequent_routes_of(read_table(spark, root, "activities"))


OVERLAP_BUCKET_S = 86400


def overlapping_activities_of(activities: DataFrame, bucket_s: int = OVERLAP_BUCKET_S) -> DataFrame:
    """Pairs of one athlete's activities whose [start, start + elapsed) spans overlap.

    Interval join without comparing every pair of an athlete.  Buckets come
    in levels (``bucket_s`` times 2^level); each span is placed at the
    smallest level where it touches at most two buckets, and every start is
    listed once per level in use.  A pair is emitted only from the span
    listing of the activity that started first and the start listing of the
    other, in the bucket holding the later start, so each overlapping pair
    appears exactly once and rows grow with the number of activities and
    levels, never with span lengths.
    """
    cv = current_versions(activities, ["athlete_id", "start_date", "elapsed_time"])
    spans = (cv.withColumn("st", iso_instant("start_date"))
             .where(F.col("athlete_id").isNotNull() & F.col("st").isNotNull() & F.col("elapsed_time").isNotNull())
             .select("id", "athlete_id", F.unix_micros("st").alias("s"),
                     (F.unix_micros("st") + F.col("elapsed_time") * 1_000_000).alias("e")))
    b = bucket_s * 1_000_000
    length = F.greatest(F.col("e") - F.col("s"), F.lit(1))
    spans = spans.withColumn("level", F.greatest(F.lit(0), F.ceil(F.log2(length / F.lit(float(b))))).cast("int"))
    levels = sorted(r[0] for r in spans.select("level").distinct().collect())
    size = F.lit(b) * F.pow(F.lit(2), F.col("level")).cast("bigint")
    first = F.floor(F.col("s") / size)
    covered = spans.withColumn("bucket", F.explode(F.sequence(first, F.greatest(first, F.floor((F.col("e") - 1) / size)))))
    starts = (spans.drop("level").withColumn("level", F.explode(F.array(*[F.lit(v) for v in levels] or [F.lit(0)])))
              .withColumn("bucket", F.floor(F.col("s") / size)))
    a, o = covered.alias("a"), starts.alias("o")
    later_start = (F.col("o.s") > F.col("a.s")) | ((F.col("o.s") == F.col("a.s")) & (F.col("o.id") > F.col("a.id")))
    on = ((F.col("a.athlete_id") == F.col("o.athlete_id")) & (F.col("a.level") == F.col("o.level"))
          & (F.col("a.bucket") == F.col("o.bucket")))
    pairs = (a.join(o, on).where((F.col("a.id") != F.col("o.id")) & later_start & (F.col("o.s") < F.least("a.e", "o.e")))
             .select(F.col("a.athlete_id").alias("athlete_id"),
                     F.least("a.id", "o.id").alias("id_a"), F.greatest("a.id", "o.id").alias("id_b"),
                     F.floor((F.least("a.e", "o.e") - F.col("o.s")) / 1_000_000).cast("bigint").alias("overlap_s")))
    return pairs


def overlapping_activities(spark: SparkSession, root: str) -> DataFrame:
    return overlapping_activities_of(read_table(spark, root, "activities"))


# --- reference SQL (DuckDB) for the reports above -------------------------------------
# Each statement runs over views named after the tables and states the report's rows.

CURRENT_VERSIONS_SQL = ("(SELECT * FROM activities WHERE id IS NOT NULL "
                        "QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1)")
START_TS_SQL = (r"CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
                r"(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})') THEN timezone('UTC', try_cast(start_date AS TIMESTAMPTZ)) END")

ATHLETE_TOTALS_SQL = f"""
SELECT athlete_id, count(*) AS n_activities, sum(distance) AS distance_m, CAST(sum(moving_time) AS BIGINT) AS moving_s,
       sum(total_elevation_gain) AS elevation_m, min({START_TS_SQL}) AS first_start, max({START_TS_SQL}) AS last_start
FROM {CURRENT_VERSIONS_SQL} WHERE athlete_id IS NOT NULL GROUP BY athlete_id
"""

COMMUTE_SHARE_SQL = f"""
SELECT athlete_id, count(*) AS n_activities, count(*) FILTER (WHERE commute) AS n_commute,
       count(*) FILTER (WHERE commute) / count(*) AS commute_share,
       coalesce(sum(distance) FILTER (WHERE commute), 0) AS commute_m
FROM {CURRENT_VERSIONS_SQL} WHERE athlete_id IS NOT NULL GROUP BY athlete_id
"""

GEAR_MILEAGE_SQL = f"""
SELECT gear_id, count(*) AS n_activities, sum(distance) AS distance_m, max({START_TS_SQL}) AS last_used
FROM {CURRENT_VERSIONS_SQL} WHERE gear_id IS NOT NULL GROUP BY gear_id
"""

START_HOUR_PROFILE_SQL = f"""
SELECT athlete_id, CAST(substr(start_date_local, 12, 2) AS INTEGER) AS hour, count(*) AS n_activities
FROM {CURRENT_VERSIONS_SQL}
WHERE athlete_id IS NOT NULL AND regexp_full_match(substr(start_date_local, 12, 2), '([01][0-9]|2[0-3])')
GROUP BY ALL
"""

MONTHLY_SPORT_SUMMARY_SQL = f"""
SELECT CAST(date_trunc('month', {START_TS_SQL}) AS DATE) AS month, sport_type, count(*) AS n_activities,
       count(DISTINCT athlete_id) AS n_athletes, sum(distance) AS distance_m
FROM {CURRENT_VERSIONS_SQL} WHERE {START_TS_SQL} IS NOT NULL GROUP BY ALL
"""

LONGEST_ACTIVITIES_SQL = f"""
SELECT athlete_id, CAST(rank AS INTEGER) AS rank, id, distance, name FROM (
  SELECT athlete_id, id, distance, name,
         row_number() OVER (PARTITION BY athlete_id ORDER BY distance DESC, id ASC) AS rank
  FROM {CURRENT_VERSIONS_SQL} WHERE athlete_id IS NOT NULL AND distance IS NOT NULL) WHERE rank <= 3
"""

SPORT_LEADERBOARD_SQL = f"""
SELECT sport_type, CAST(rank AS INTEGER) AS rank, athlete_id, total_m FROM (
  SELECT sport_type, athlete_id, total_m,
         row_number() OVER (PARTITION BY sport_type ORDER BY total_m DESC NULLS LAST, athlete_id ASC) AS rank
  FROM (SELECT sport_type, athlete_id, sum(distance) AS total_m FROM {CURRENT_VERSIONS_SQL}
        WHERE athlete_id IS NOT NULL AND sport_type IS NOT NULL GROUP BY ALL)) WHERE rank <= 10
"""

SPEED_OUTLIER_ACTIVITIES_SQL = f"""
SELECT a.id, a.athlete_id, a.sport_type, a.max_speed, s.max_speed_mps, a.max_speed / s.max_speed_mps AS ratio
FROM {CURRENT_VERSIONS_SQL} a JOIN sport_types s ON a.sport_type = s.sport_type
WHERE a.max_speed IS NOT NULL AND s.max_speed_mps IS NOT NULL AND a.max_speed > s.max_speed_mps
"""

ROLLING_TRAINING_LOAD_SQL = f"""
WITH days AS (
  SELECT athlete_id, try_strptime(substr(start_date_local, 1, 10), '%Y-%m-%d')::DATE AS local_date,
         CAST(sum(moving_time) AS BIGINT) AS day_s
  FROM {CURRENT_VERSIONS_SQL}
  WHERE athlete_id IS NOT NULL AND try_strptime(substr(start_date_local, 1, 10), '%Y-%m-%d') IS NOT NULL
  GROUP BY ALL)
SELECT athlete_id, local_date, day_s,
       CAST(sum(day_s) OVER (PARTITION BY athlete_id ORDER BY local_date
            RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS load_7d,
       CAST(sum(day_s) OVER (PARTITION BY athlete_id ORDER BY local_date
            RANGE BETWEEN INTERVAL 27 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS load_28d,
       CASE WHEN load_28d <> 0 THEN load_7d / (load_28d / 4.0) END AS acwr
FROM days
"""

LOCAL_DATE_SQL = "try_strptime(substr(start_date_local, 1, 10), '%Y-%m-%d')::DATE"

WEEKLY_VOLUME_SQL = f"""
SELECT a.athlete_id, CAST(date_trunc('week', {LOCAL_DATE_SQL}) AS DATE) AS week_start,
       coalesce(s.category, 'Unknown') AS category, count(*) AS n_activities, sum(a.distance) AS distance_m,
       CAST(sum(a.moving_time) AS BIGINT) AS moving_s
FROM {CURRENT_VERSIONS_SQL} a LEFT JOIN sport_types s ON a.sport_type = s.sport_type
WHERE a.athlete_id IS NOT NULL AND {LOCAL_DATE_SQL} IS NOT NULL GROUP BY ALL
"""

YEAR_IN_REVIEW_SQL = f"""
WITH b AS (SELECT *, {START_TS_SQL} AS ts FROM {CURRENT_VERSIONS_SQL}),
c AS (SELECT *, CAST(year(ts) AS INTEGER) AS year FROM b WHERE athlete_id IS NOT NULL AND ts IS NOT NULL),
sports AS (SELECT athlete_id, year, sport_type, count(*) AS n FROM c WHERE sport_type IS NOT NULL GROUP BY ALL),
top AS (SELECT athlete_id, year, sport_type AS top_sport FROM sports
        QUALIFY row_number() OVER (PARTITION BY athlete_id, year ORDER BY n DESC, sport_type) = 1),
longest AS (SELECT athlete_id, year, id AS longest_id FROM c WHERE distance IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY athlete_id, year ORDER BY distance DESC, id) = 1),
tot AS (SELECT athlete_id, year, count(*) AS n_activities, sum(distance) AS distance_m,
               CAST(sum(moving_time) AS BIGINT) AS moving_s FROM c GROUP BY ALL)
SELECT tot.athlete_id, tot.year, n_activities, distance_m, moving_s, top_sport, longest_id
FROM tot LEFT JOIN top USING (athlete_id, year) LEFT JOIN longest USING (athlete_id, year)
"""

ACTIVITY_STREAKS_SQL = f"""
WITH d AS (SELECT DISTINCT athlete_id, {LOCAL_DATE_SQL} AS day FROM {CURRENT_VERSIONS_SQL}
           WHERE athlete_id IS NOT NULL AND {LOCAL_DATE_SQL} IS NOT NULL),
g AS (SELECT athlete_id, day, day - CAST(row_number() OVER (PARTITION BY athlete_id ORDER BY day) AS INTEGER) AS grp FROM d),
s AS (SELECT athlete_id, min(day) AS streak_start, max(day) AS streak_end, count(*) AS n FROM g GROUP BY athlete_id, grp)
SELECT athlete_id, CAST(n AS INTEGER) AS streak_days, streak_start, streak_end FROM s
QUALIFY row_number() OVER (PARTITION BY athlete_id ORDER BY n DESC, streak_start) = 1
"""

OVERLAPPING_ACTIVITIES_SQL = f"""
WITH s AS (SELECT id, athlete_id, {START_TS_SQL} AS st, {START_TS_SQL} + to_seconds(elapsed_time) AS en
           FROM {CURRENT_VERSIONS_SQL} WHERE athlete_id IS NOT NULL AND elapsed_time IS NOT NULL)
SELECT a.athlete_id, a.id AS id_a, b.id AS id_b,
       CAST(floor(epoch_us(least(a.en, b.en) - greatest(a.st, b.st)) / 1000000) AS BIGINT) AS overlap_s
FROM s a JOIN s b ON a.athlete_id = b.athlete_id AND a.id < b.id
WHERE a.st IS NOT NULL AND b.st IS NOT NULL AND greatest(a.st, b.st) < least(a.en, b.en)
"""

FREQUENT_ROUTES_SQL = f"""
SELECT athlete_id, sport_type, CAST(floor(start_latlng[1] * 1000) AS BIGINT) AS start_lat_cell,
       CAST(floor(start_latlng[2] * 1000) AS BIGINT) AS start_lng_cell,
       CAST(floor(end_latlng[1] * 1000) AS BIGINT) AS end_lat_cell, CAST(floor(end_latlng[2] * 1000) AS BIGINT) AS end_lng_cell,
       count(*) AS n_activities, list_sort(list(id)) AS ids
FROM {CURRENT_VERSIONS_SQL}
WHERE athlete_id IS NOT NULL AND sport_type IS NOT NULL
  AND len(start_latlng) = 2 AND start_latlng[1] IS NOT NULL AND start_latlng[2] IS NOT NULL
  AND len(end_latlng) = 2 AND end_latlng[1] IS NOT NULL AND end_latlng[2] IS NOT NULL
GROUP BY ALL HAVING count(*) >= 3
"""

FITNESS_FATIGUE_SQL = f"""
WITH RECURSIVE days AS (
  SELECT athlete_id, {LOCAL_DATE_SQL} AS day, CAST(coalesce(sum(moving_time), 0) AS DOUBLE) / 3600 AS load_h
  FROM {CURRENT_VERSIONS_SQL} WHERE athlete_id IS NOT NULL AND {LOCAL_DATE_SQL} IS NOT NULL GROUP BY ALL),
span AS (SELECT athlete_id, min(day) AS a, max(day) AS b FROM days GROUP BY athlete_id),
cal AS (SELECT s.athlete_id, CAST(d AS DATE) AS day, coalesce(x.load_h, CAST(0 AS DOUBLE)) AS load_h,
               row_number() OVER (PARTITION BY s.athlete_id ORDER BY d) AS n
        FROM span s, LATERAL (SELECT unnest(generate_series(s.a, s.b, INTERVAL 1 DAY)) AS d) g
        LEFT JOIN days x ON x.athlete_id = s.athlete_id AND x.day = CAST(g.d AS DATE)),
ff(athlete_id, n, day, load_h, fitness, fatigue, form) AS (
  SELECT athlete_id, n, day, load_h, load_h / 42, load_h / 7, CAST(0 AS DOUBLE) FROM cal WHERE n = 1
  UNION ALL
  SELECT c.athlete_id, c.n, c.day, c.load_h, f.fitness + (c.load_h - f.fitness) / 42,
         f.fatigue + (c.load_h - f.fatigue) / 7, f.fitness - f.fatigue
  FROM ff f JOIN cal c ON c.athlete_id = f.athlete_id AND c.n = f.n + 1)
SELECT athlete_id, day, load_h, fitness, fatigue, form FROM ff
"""

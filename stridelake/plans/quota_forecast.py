"""When a download run will have used up its daily read quota, at the pace seen so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridelake.functions import quota
from stridelake.functions.timefn import utc_date
from stridelake.sources.tables import read_table

WINDOW_S = 900


def quota_forecast_of(log: DataFrame) -> DataFrame:
    """Per run and 15-minute window: daily requests left, and the window in which they run out.

    The pace is that of the run's attempts on that UTC day up to the window's end, idle windows included.
    ``hit_window`` is null when the quota lasts until it starts anew at midnight.
    """
    start = F.timestamp_seconds(F.floor(F.unix_seconds("requested_at") / WINDOW_S) * WINDOW_S)
    left = F.when(F.col("limit_15min").isNotNull() & F.col("usage_15min").isNotNull(), F.col("remaining_day"))
    report = F.when(left.isNotNull(), F.struct("requested_at", "response_id", left.alias("left")))
    windows = (quota.with_remaining(log.where("requested_at is not null")
                                    .select("response_id", "run_id", "requested_at", "headers").dropDuplicates(["response_id"]))
               .groupBy("run_id", start.alias("window_start")).agg(F.count("*").alias("n"), F.max(report).alias("report")))
    # a day has at most 96 windows, so these groups stay small
    so_far = (Window.partitionBy("run_id", utc_date("window_start")).orderBy("window_start")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    paced = windows.select(
        "run_id", "window_start", F.sum("n").over(so_far).alias("a"), F.max("report").over(so_far)["left"].alias("remaining_day"),
        (F.floor((F.unix_seconds("window_start") - F.unix_seconds(F.min("window_start").over(so_far))) / WINDOW_S) + 1).alias("w"))
    # more than a day's worth of requests left is never used up before midnight; the test also keeps the product small
    lasts = F.when(F.col("remaining_day") <= 96 * F.col("a"),
                   F.expr("(greatest(remaining_day, 0) * w + a - 1) div a"))
    hit = F.timestamp_seconds(F.unix_seconds("window_start") + lasts * WINDOW_S)
    return paced.select("run_id", "window_start", "remaining_day",
                        F.when(utc_date(hit) == utc_date("window_start"), hit).alias("hit_window"))


def quota_forecast(spark: SparkSession, root: str) -> DataFrame:
    return quota_forecast_of(read_table(spark, root, "api_responses"))


QUOTA_FORECAST_SQL = r"""
WITH r AS (
  SELECT DISTINCT ON (response_id) response_id, run_id, timezone('UTC', requested_at) AS moment,
         headers['x-readratelimit-limit'] AS l, headers['x-readratelimit-usage'] AS u
  FROM api_responses WHERE requested_at IS NOT NULL),
p AS (
  SELECT *, time_bucket(INTERVAL 15 minutes, moment, TIMESTAMP '1970-01-01') AS win,
         CASE WHEN regexp_full_match(l, '-?[0-9]+,-?[0-9]+') AND regexp_full_match(u, '-?[0-9]+,-?[0-9]+')
              THEN CAST(split_part(l, ',', 2) AS BIGINT) - CAST(split_part(u, ',', 2) AS BIGINT) END AS rem
  FROM r),
w AS (
  SELECT o.run_id, o.win, count(*) AS a, date_diff('minute', min(i.win), o.win) // 15 + 1 AS n,
         arg_max(i.rem, (i.moment, i.response_id)) FILTER (i.rem IS NOT NULL) AS rem
  FROM (SELECT DISTINCT run_id, win FROM p) o
  JOIN p i ON i.run_id = o.run_id AND i.win <= o.win AND CAST(i.win AS DATE) = CAST(o.win AS DATE)
  GROUP BY o.run_id, o.win),
h AS (SELECT *, win + INTERVAL 15 minutes * LEAST(100, CAST(ceil(greatest(rem, 0) * n / a) AS BIGINT)) AS hit FROM w)
SELECT run_id, win AS window_start, rem AS remaining_day,
       CASE WHEN CAST(hit AS DATE) = CAST(win AS DATE) THEN hit END AS hit_window
FROM h
"""

"""Health of each download run, for operators watching ingestion.

One row per run of the response log: how many accounts it served and how
many profiles landed, how many requests it made and retried, how many ended
in failure, and how many listed records, detail documents and series it
landed, with its first and last request time.  Everything is aggregated per
run from per-request and per-account facts, each a partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.operators.versions import final_attempts
from stridelake.plans.ingest import account_ingest_run_of, replay
from stridelake.sources.tables import read_table


def run_health_report_of(log: DataFrame) -> DataFrame:
    requests = (final_attempts(log, body=False).groupBy("run_id")
                .agg(F.count("*").alias("n_requests"),
                     F.sum(F.col("attempts") - 1).cast("bigint").alias("n_retries"),
                     F.count(F.when(~F.col("status").between(200, 299), 1)).alias("n_failed_final"),
                     F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")))
    landed = (account_ingest_run_of(log, replay(log))
              .groupBy("run_id")
              .agg(F.count_distinct("account_id").alias("n_accounts"),
                   *[F.sum(F.when(F.col("dataset") == d, F.col("n")).otherwise(0)).cast("bigint").alias(alias)
                     for d, alias in (("athlete", "n_profiles"), ("activities", "n_records"),
                                      ("activity", "n_details"), ("streams", "n_series"))]))
    return (requests.join(landed, "run_id", "left")
            .select("run_id", F.coalesce("n_accounts", F.lit(0)).cast("bigint").alias("n_accounts"),
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("n_profiles", "n_records", "n_details", "n_series")],
                    "n_requests", "n_retries", "n_failed_final", "first_at", "last_at",
                    (F.unix_timestamp("last_at") - F.unix_timestamp("first_at")).cast("bigint").alias("duration_s")))


def run_health_report(spark: SparkSession, root: str) -> DataFrame:
    return run_health_report_of(read_table(spark, root, "api_responses"))

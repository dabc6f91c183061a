"""Current versions of re-loaded documents and replay of the API response log.

Activities are loaded again whenever they are refetched, so a table holds
several versions per id; the one with the greatest ``fetched_at`` is current.
The response log holds every HTTP attempt, sometimes logged twice; a request
is identified by (run, account, endpoint, params) and answered by its final
attempt.  All of these are single aggregations keyed by a high-cardinality
id, so they combine map-side and spread evenly whatever the athlete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REQUEST_KEY = ["run_id", "account_id", "endpoint", "params_text"]


def current_versions(activities: DataFrame, columns: list[str]) -> DataFrame:
    """One row per activity id holding ``columns`` of its latest load.

    Rows equal in id and fetched_at are copies, so taking any of the tied rows
    is exact.
    """
    keep = [c for c in columns if c not in ("id",)]
    if "fetched_at" not in keep:
        keep = ["fetched_at", *keep]
    latest = F.max_by(F.struct(*[F.col(c) for c in keep]), F.col("fetched_at")).alias("v")
    return (activities.where(F.col("id").isNotNull())
            .groupBy("id").agg(latest)
            .select("id", *[F.col(f"v.{c}").alias(c) for c in keep]))


def params_text(params: Column) -> Column:
    """Canonical text of a parameter map: 'k=v' sorted by key, joined by '&'; '' for null."""
    pairs = F.transform(F.array_sort(F.map_entries(params)),
                        lambda e: F.concat(e["key"], F.lit("="), F.coalesce(e["value"], F.lit(""))))
    return F.coalesce(F.array_join(pairs, "&"), F.lit(""))


def distinct_responses(log: DataFrame) -> DataFrame:
    """The log with each response_id once (repeated log rows are identical copies)."""
    return log.dropDuplicates(["response_id"])


def final_attempts(log: DataFrame, endpoint_filter: Column | None = None, body: bool = True) -> DataFrame:
    """One row per request: its final attempt plus attempt statistics.

    Columns: the request key, params, the final attempt's status, body,
    requested_at and response_id, and ``attempts`` (distinct attempt
    numbers), ``n_throttled`` (distinct 429 responses), ``first_at``,
    ``last_at`` over all attempts.  Without ``body`` the bodies are not read.  Logged copies of a response are identical,
    so one aggregation both removes them and picks the final attempt.
    """
    resp = log if endpoint_filter is None else log.where(endpoint_filter)
    if not body:
        resp = resp.withColumn("body", F.lit(None).cast("string"))
    resp = resp.withColumn("params_text", params_text(F.col("params")))
    last = F.max_by(F.struct("attempt", "status", "body", "requested_at", "response_id", "params"),
                    F.struct("attempt", "requested_at", "response_id")).alias("f")
    return (resp.groupBy(*REQUEST_KEY)
            .agg(last,
                 F.count_distinct("attempt").alias("attempts"),
                 F.count_distinct(F.when(F.col("status") == 429, F.col("response_id"))).alias("n_throttled"),
                 F.min("requested_at").alias("first_at"),
                 F.max("requested_at").alias("last_at"))
            .select(*REQUEST_KEY, F.col("f.params").alias("params"), F.col("f.attempt").alias("final_attempt"),
                    F.col("f.status").alias("status"), F.col("f.body").alias("body"),
                    F.col("f.requested_at").alias("requested_at"), F.col("f.response_id").alias("response_id"),
                    "attempts", "n_throttled", "first_at", "last_at"))

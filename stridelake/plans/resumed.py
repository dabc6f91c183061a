"""Proof that a stopped and resumed download lost nothing of what the original run landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.functions import jsonfn
from stridelake.operators.listing import LISTING_ENDPOINT
from stridelake.sinks.tables import publish_table
from stridelake.sources.tables import read_table

KEY = ["original_run_id", "account_id", "dataset"]
DATASETS = ("athlete", "activities", "activity", "streams")


def landed_items(log: DataFrame) -> DataFrame:
    """(``original_run_id``, ``account_id``, ``dataset``, ``item``): documents by endpoint, listed records by id."""
    endpoint = F.col("endpoint")
    dataset = (F.when(endpoint == "/athlete", "athlete").when(endpoint.rlike("^/activities/[0-9]+$"), "activity")
               .when(endpoint.rlike("^/activities/[0-9]+/streams$"), "streams"))
    good = log.where("status = 200")
    documents = (good.where(dataset.isNotNull() & jsonfn.is_object("body"))
                 .select(*KEY[:2], dataset.alias("dataset"), endpoint.alias("item")))
    records = (good.where((endpoint == LISTING_ENDPOINT) & jsonfn.is_array("body"))
               .select(*KEY[:2], F.explode(jsonfn.elements("body")).alias("record"))
               .select(*KEY[:2], F.lit("activities").alias("dataset"),
                       jsonfn.fields("record", "id bigint")["id"].cast("string").alias("item")))
    return documents.union(records.where("item is not null"))


def compared_items(original: DataFrame, resumed: DataFrame) -> DataFrame:
    """Every item landed by either download, with ``in_original`` and ``in_resumed``."""
    repeated = resumed.select("original_run_id").distinct()
    first = original.withColumn("original_run_id", F.col("run_id")).join(repeated, "original_run_id", "left_semi")
    both = (landed_items(first).withColumn("resumed", F.lit(False))
            .union(landed_items(resumed).withColumn("resumed", F.lit(True))))
    return both.groupBy(*KEY, "item").agg(F.bool_or(~F.col("resumed")).alias("in_original"), F.bool_or("resumed").alias("in_resumed"))


def resumed_run_counts_of(original: DataFrame, resumed: DataFrame, items: DataFrame) -> DataFrame:
    """Items of both downloads per account and dataset, and how many only one of them landed."""
    runs = resumed.select("original_run_id", "account_id").distinct()
    accounts = (original.select(F.col("run_id").alias("original_run_id"), "account_id").distinct()
                .join(runs.select("original_run_id").distinct(), "original_run_id", "left_semi").union(runs).distinct())
    count = lambda condition: F.count(F.when(condition, 1))
    a, b = F.col("in_original"), F.col("in_resumed")
    counts = items.groupBy(*KEY).agg(count(a).alias("n_original"), count(b).alias("n_resumed"),
                                     count(a & ~b).alias("n_lost"), count(b & ~a).alias("n_extra"))
    return (accounts.withColumn("dataset", F.explode(F.array(*map(F.lit, DATASETS)))).join(counts, KEY, "left")
            .fillna(0, ["n_original", "n_resumed", "n_lost", "n_extra"]))


def resumed_run_counts(spark: SparkSession, root: str) -> DataFrame:
    """Compare both logs; what the resumed download lost is published as a table to fetch again."""
    original, resumed = (read_table(spark, root, t) for t in ("api_responses", "resumed_responses"))
    items = publish_table(compared_items(original, resumed), "raw", "compared_items")
    publish_table(items.where("in_original and not in_resumed").select(*KEY, "item"), "raw", "lost_items")
    return resumed_run_counts_of(original, resumed, items)


RESUMED_RUN_COUNTS_SQL = """
WITH logs AS (
  SELECT run_id AS o, account_id, endpoint, status, body, 0 AS r FROM api_responses
  WHERE run_id IN (SELECT original_run_id FROM resumed_responses)
  UNION ALL SELECT original_run_id, account_id, endpoint, status, body, 1 FROM resumed_responses),
good AS (SELECT * FROM logs WHERE status = 200 AND json_valid(body)),
items AS (
  SELECT o, account_id, r, endpoint AS item,
         CASE WHEN endpoint = '/athlete' THEN 'athlete' WHEN endpoint LIKE '%/streams' THEN 'streams' ELSE 'activity' END AS dataset
  FROM good WHERE json_type(body) = 'OBJECT' AND regexp_full_match(endpoint, '/athlete|/activities/[0-9]+(/streams)?')
  UNION ALL
  SELECT o, account_id, r, CAST(TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) AS VARCHAR), 'activities'
  FROM (SELECT o, account_id, r, unnest(CAST(body AS JSON[])) AS e FROM good
        WHERE endpoint = '/athlete/activities' AND json_type(body) = 'ARRAY')),
one AS (SELECT o, account_id, dataset, item, min(r) = 0 AS a, max(r) = 1 AS b FROM items WHERE item IS NOT NULL GROUP BY ALL)
SELECT k.o AS original_run_id, k.account_id, d.dataset, count(*) FILTER (a) AS n_original, count(*) FILTER (b) AS n_resumed,
       count(*) FILTER (a AND NOT b) AS n_lost, count(*) FILTER (b AND NOT a) AS n_extra
FROM (SELECT DISTINCT o, account_id FROM logs) k
CROSS JOIN (VALUES ('athlete'), ('activities'), ('activity'), ('streams')) d(dataset)
LEFT JOIN one USING (o, account_id, dataset) GROUP BY ALL
"""

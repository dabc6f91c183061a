"""Keep the activity table up to date: what the next download has to fetch, and what later syncs brought."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.functions import jsonfn
from stridelake.operators.listing import RUN_KEY, walk_listing
from stridelake.operators.versions import current_versions, final_attempts
from stridelake.plans.ingest import DETAIL_PATTERN, LISTING_WALK_SQL
from stridelake.sinks.tables import name_for, publish_table, published
from stridelake.sources.tables import read_table

COMPARED = ["name", "sport_type", "distance"]
SYNCED = ["athlete_id", "name", "start_date", "distance"]


def incremental_sync_plan_of(log: DataFrame, activities: DataFrame) -> DataFrame:
    """Per account and activity id: 'new', 'changed' or 'gone' since the activities were loaded.

    Only an account's newest complete listing counts.  What was loaded after it is neither changed nor gone.
    """
    walk = walk_listing(log)
    newest = (walk.accounts.where("complete and account_id is not null").groupBy("account_id")
              .agg(F.max(F.struct("listed_at", "run_id")).alias("l")).select("account_id", "l.*"))
    listed = (walk.records.where("id is not null").join(newest, RUN_KEY).groupBy("account_id", "id")
              .agg(F.min_by(F.struct(*COMPARED), "ordinal").alias("listed"), F.first("listed_at").alias("listed_at")))
    current = current_versions(activities, ["athlete_id", *COMPARED])
    loaded = current.select("id", "fetched_at", F.struct(*COMPARED).alias("loaded"))
    differs = reduce(Column.__or__, [~F.col(f"listed.{c}").eqNullSafe(F.col(f"loaded.{c}")) for c in COMPARED])
    action = (F.when(F.col("loaded").isNull(), "new")
              .when((F.col("fetched_at") < F.col("listed_at")) & differs, "changed"))
    fetch = listed.join(loaded, "id", "left").select("account_id", "id", action.alias("action")).where("action is not null")
    gone = (current.select("id", "fetched_at", F.col("athlete_id").alias("account_id")).join(newest, "account_id")
            .where("fetched_at < listed_at").join(listed.select("account_id", "id"), ["account_id", "id"], "left_anti")
            .select("account_id", "id", F.lit("gone").alias("action")))
    return fetch.union(gone)


def incremental_sync_plan(spark: SparkSession, root: str) -> DataFrame:
    return incremental_sync_plan_of(read_table(spark, root, "api_responses"), read_table(spark, root, "activities"))


def apply_syncs(table: DataFrame, log: DataFrame) -> DataFrame:
    """The activity table after the syncs in ``log``: new activities added, edited ones replaced, vanished ones marked.

    ``table`` has a row per load with id, the synced columns, ``loaded_at``, ``response_id`` (-1 where no sync brought it),
    ``is_deleted`` and ``checked_at``, the time of the listing that told so.  The newest load of an id wins whole and an
    account's newest complete listing tells what is gone, so applying a sync again, or its rest after a stop, changes nothing.
    """
    answers = (final_attempts(log, F.col("endpoint").rlike(DETAIL_PATTERN)).where((F.col("status") == 200) & jsonfn.is_object("body"))
               .select(F.regexp_extract("endpoint", DETAIL_PATTERN, 1).try_cast("bigint").alias("id"),
                       jsonfn.fields("body", "id bigint, athlete struct<id: bigint>, name string, start_date string, distance double").alias("a"),
                       F.col("requested_at").alias("loaded_at"), "response_id")
               .where("a.id = id").select("id", F.col("a.athlete.id").alias("athlete_id"), "a.name", "a.start_date", "a.distance",
                                          "loaded_at", "response_id", F.lit(False).alias("is_deleted"), F.lit(None).cast("timestamp").alias("checked_at")))
    newest = (table.unionByName(answers).groupBy("id")
              .agg(F.max_by(F.struct(*SYNCED, "loaded_at", "response_id", "is_deleted", "checked_at"), F.struct("loaded_at", "response_id", "checked_at")).alias("v"))
              .select("id", "v.*"))
    walk = walk_listing(log)
    listed = (walk.accounts.where("complete").groupBy(F.col("account_id").alias("athlete_id"))
              .agg(F.max(F.struct("listed_at", "run_id")).alias("l")).select("athlete_id", "l.*"))
    present = (walk.records.where("id is not null").select("run_id", F.col("account_id").alias("athlete_id"), "id").distinct()
               .withColumn("is_listed", F.lit(True)))
    known = newest.join(listed, "athlete_id", "left").join(present, ["run_id", "athlete_id", "id"], "left")
    told = F.col("listed_at") > F.greatest("loaded_at", "checked_at")
    return (known.withColumn("is_deleted", F.when(told, F.col("is_listed").isNull()).otherwise(F.col("is_deleted")))
            .withColumn("checked_at", F.when(told, F.col("listed_at")).otherwise(F.col("checked_at"))).select(table.columns))


def incremental_sync(spark: SparkSession, root: str) -> DataFrame:
    """Apply all later syncs to the loaded activities and publish the table; deleted activities stay, marked."""
    name = name_for(root, "activity_synced")
    loads = (read_table(spark, root, "activities").where("id is not null")
             .select("id", *SYNCED, F.col("fetched_at").alias("loaded_at"), F.lit(-1).cast("bigint").alias("response_id"),
                     F.lit(False).alias("is_deleted"), F.lit(None).cast("timestamp").alias("checked_at")))
    known = published(spark, "silver", name)
    table = loads if known is None else known.unionByName(loads)
    return publish_table(apply_syncs(table, read_table(spark, root, "sync_responses")), "silver", name).drop("response_id", "checked_at")


INCREMENTAL_SYNC_SQL = LISTING_WALK_SQL.replace("api_responses", "sync_responses") + """,
done AS (
  SELECT e.account_id, e.run_id, p1.requested_at AS listed_at
  FROM ends e JOIN pg last ON last.run_id = e.run_id AND last.account_id = e.account_id AND last.page = e.end_page
  JOIN pg p1 ON p1.run_id = e.run_id AND p1.account_id = e.account_id AND p1.page = 1
  WHERE last.status = 200 AND last.n = 0
  QUALIFY row_number() OVER (PARTITION BY e.account_id ORDER BY p1.requested_at DESC, e.run_id DESC) = 1),
answers AS (
  SELECT CAST(regexp_extract(endpoint, '[0-9]+') AS BIGINT) AS id, response_id, requested_at, status,
         CASE WHEN json_valid(body) THEN body::JSON END AS doc
  FROM (SELECT DISTINCT ON (response_id) * FROM sync_responses) WHERE regexp_full_match(endpoint, '/activities/[0-9]+')
  QUALIFY row_number() OVER (PARTITION BY run_id, account_id, endpoint ORDER BY attempt DESC) = 1),
versions AS (
  SELECT id, athlete_id, name, start_date, distance, fetched_at AS loaded_at, -1 AS response_id FROM activities WHERE id IS NOT NULL
  UNION ALL
  SELECT id, CAST(doc ->> '$.athlete.id' AS BIGINT), doc ->> '$.name', doc ->> '$.start_date', CAST(doc ->> '$.distance' AS DOUBLE),
         requested_at, response_id
  FROM answers WHERE status = 200 AND json_type(doc) = 'OBJECT' AND doc ->> '$.id' = id::VARCHAR AND json_type(doc, '$.id') <> 'VARCHAR'),
cur AS (SELECT DISTINCT ON (id) * FROM (SELECT * FROM versions ORDER BY loaded_at DESC, response_id DESC))
SELECT c.id, c.athlete_id, c.name, c.start_date, c.distance, c.loaded_at,
       coalesce(d.listed_at > c.loaded_at, false) AND NOT EXISTS (
         SELECT 1 FROM records r WHERE r.run_id = d.run_id AND r.account_id = d.account_id AND r.id = c.id) AS is_deleted
FROM cur c LEFT JOIN done d ON d.account_id = c.athlete_id
"""

INCREMENTAL_SYNC_PLAN_SQL = LISTING_WALK_SQL + """,
done AS (
  SELECT e.account_id, e.run_id, p1.requested_at AS listed_at
  FROM ends e JOIN pg last ON last.run_id = e.run_id AND last.account_id = e.account_id AND last.page = e.end_page
  JOIN pg p1 ON p1.run_id = e.run_id AND p1.account_id = e.account_id AND p1.page = 1
  WHERE last.status = 200 AND last.n = 0
  QUALIFY row_number() OVER (PARTITION BY e.account_id ORDER BY p1.requested_at DESC, e.run_id DESC) = 1),
listed AS (
  SELECT r.account_id, r.id, d.listed_at, r.sport_type, json_extract_string(c.rec, '$.name') AS name,
         CAST(json_extract_string(c.rec, '$.distance') AS DOUBLE) AS distance
  FROM records r JOIN recs c USING (run_id, account_id, page, pos) JOIN done d USING (run_id, account_id)
  WHERE r.id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY r.account_id, r.id ORDER BY r.ordinal) = 1),
cur AS (SELECT DISTINCT ON (id) * FROM (SELECT * FROM activities WHERE id IS NOT NULL ORDER BY fetched_at DESC))
SELECT l.account_id, l.id, CASE WHEN c.id IS NULL THEN 'new' ELSE 'changed' END AS action
FROM listed l LEFT JOIN cur c ON c.id = l.id
WHERE c.id IS NULL OR (c.fetched_at < l.listed_at AND (c.name, c.sport_type, c.distance) IS DISTINCT FROM (l.name, l.sport_type, l.distance))
UNION ALL
SELECT d.account_id, c.id, 'gone' FROM cur c JOIN done d ON d.account_id = c.athlete_id AND c.fetched_at < d.listed_at
WHERE NOT EXISTS (SELECT 1 FROM listed l WHERE l.account_id = d.account_id AND l.id = c.id)
"""

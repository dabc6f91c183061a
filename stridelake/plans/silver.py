"""Silver tables, sinks and the flagship report.

Silver tables hold one typed, current row per entity.  They are published
with ``publish_table`` (new version, then switch), merged by key with
``merge_activity_versions`` (idempotent, order-free), and the landing sinks
here show the write-then-reread paths the pipeline relies on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.functions.paths import series_id
from stridelake.functions.timefn import iso_instant, local_date
from stridelake.operators.series import CHANNEL_TYPES
from stridelake.operators.versions import current_versions
from stridelake.session import work_dir
from stridelake.sinks.landing import land_jsonl, land_keyed, read_keyed
from stridelake.sinks.tables import name_for, publish_table, published
from stridelake.sources.tables import read_table

# Text form of instants in landed JSON: microseconds and an explicit offset, so a reread is exact.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
UNICODE_TRIM = r"(?U)^\s+|\s+$"


def _activities(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "activities")


def _all_current(activities: DataFrame) -> DataFrame:
    return current_versions(activities, [c for c in activities.columns if c != "id"])


# --- flagship ----------------------------------------------------------------------

def sample_counts_of(activities: DataFrame, streams: DataFrame) -> DataFrame:
    """Activities, series files and samples per athlete, series joined through the file-name id."""
    cv = current_versions(activities, ["athlete_id"]).where(F.col("athlete_id").isNotNull())
    series = streams.select(series_id("file_path").alias("id"),
                            F.coalesce(F.size("time.data"), F.lit(0)).cast("bigint").alias("n"))
    per = (series.join(cv, "id").groupBy("athlete_id")
           .agg(F.count("*").alias("n_series"), F.sum("n").cast("bigint").alias("n_samples")))
    return (cv.groupBy("athlete_id").agg(F.count("*").alias("n_activities"))
            .join(per, "athlete_id", "left")
            .select("athlete_id", "n_activities", F.coalesce("n_series", F.lit(0)).cast("bigint").alias("n_series"),
                    F.coalesce("n_samples", F.lit(0)).cast("bigint").alias("n_samples")))


def athlete_activity_sample_counts(spark: SparkSession, root: str) -> DataFrame:
    """Land activities and series, reload and publish them as bronze tables, then count per athlete."""
    base = work_dir(spark, "sample_counts")
    activities = _activities(spark, root)
    streams = read_table(spark, root, "activity_streams")
    land_jsonl(activities, f"{base}/landing/activities")
    land_jsonl(streams, f"{base}/landing/streams")
    reader = spark.read.option("timestampFormat", JSON_TIMESTAMP_FORMAT)
    bronze_activity = publish_table(reader.schema(activities.schema).json(f"{base}/landing/activities"),
                                    "bronze", "activity_load")
    bronze_stream = publish_table(reader.schema(streams.schema).json(f"{base}/landing/streams")
                                  .withColumn("id", F.regexp_extract("file_path", r"([0-9]+)_streams\.json$", 1)),
                                  "bronze", "stream_load")
    return sample_counts_of(bronze_activity, bronze_stream)


# --- typed silver tables ---------------------------------------------------------

def activity_silver_of(activities: DataFrame, sport_types: DataFrame) -> DataFrame:
    """One current, typed row per activity with its sport category."""
    cv = current_versions(activities, ["athlete_id", "sport_type", "start_date", "start_date_local",
                                       "elapsed_time", "moving_time", "distance"])
    return (cv.join(sport_types.select("sport_type", "category"), "sport_type", "left")
            .select("id", "athlete_id", "sport_type", "category", iso_instant("start_date").alias("start_ts"),
                    local_date("start_date_local").alias("local_date"), "elapsed_time", "moving_time", "distance"))


def activity_silver(spark: SparkSession, root: str) -> DataFrame:
    out = activity_silver_of(_activities(spark, root), read_table(spark, root, "sport_types"))
    return publish_table(out, "silver", "activity")


def _clean_text(col: str):
    trimmed = F.regexp_replace(F.col(col), UNICODE_TRIM, "")
    return F.when(trimmed != "", trimmed)


def athlete_silver_of(athletes: DataFrame) -> DataFrame:
    """Trimmed names, one spelling per country (most frequent, then smallest), unknowns as null."""
    base = athletes.select("athlete_id", _clean_text("firstname").alias("firstname"),
                           _clean_text("lastname").alias("lastname"), _clean_text("country").alias("country"),
                           F.when(F.col("sex").isin("M", "F"), F.col("sex")).alias("sex"),
                           F.when(F.col("weight") != 0, F.col("weight")).alias("weight"), "premium")
    spellings = (base.where(F.col("country").isNotNull())
                 .groupBy(F.lower("country").alias("ckey"), "country").agg(F.count("*").alias("n"))
                 .groupBy("ckey").agg(F.min_by("country", F.struct((-F.col("n")).alias("n"),
                                                                   F.col("country").alias("c"))).alias("canonical")))
    return (base.withColumn("ckey", F.lower("country")).join(spellings, "ckey", "left")
            .select("athlete_id", "firstname", "lastname", F.col("canonical").alias("country"), "sex", "weight",
                    "premium"))


def athlete_silver(spark: SparkSession, root: str) -> DataFrame:
    out = athlete_silver_of(read_table(spark, root, "athletes"))
    return publish_table(out, "silver", "athlete")


# --- merge by key ----------------------------------------------------------------------

UPSERT_COLUMNS = ["athlete_id", "name", "sport_type", "commute"]


def merge_activity_versions(existing: DataFrame | None, loads: DataFrame) -> DataFrame:
    """Merge activity loads into the silver state keyed by id; the newest fetched_at wins whole.

    State columns: id, the upserted columns, fetched_at, first_fetched_at and
    ``versions`` (distinct fetched_at seen, bounded by the refetches of one
    id).  The merge is a single aggregation per id, so applying the same loads
    twice or in any split gives the same state.
    """
    incoming = loads.select("id", *UPSERT_COLUMNS, "fetched_at",
                            F.col("fetched_at").alias("first_fetched_at"),
                            F.array("fetched_at").alias("versions")).where(F.col("id").isNotNull())
    rows = incoming if existing is None else existing.select(*incoming.columns).unionByName(incoming)
    latest = F.max_by(F.struct(*UPSERT_COLUMNS, "fetched_at"), "fetched_at").alias("c")
    return (rows.groupBy("id")
            .agg(latest, F.min("first_fetched_at").alias("first_fetched_at"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("versions")))).alias("versions"))
            .select("id", *[F.col(f"c.{c}").alias(c) for c in UPSERT_COLUMNS], F.col("c.fetched_at").alias("fetched_at"),
                    "first_fetched_at", "versions"))


def upsert_view(state: DataFrame) -> DataFrame:
    return state.select("id", *UPSERT_COLUMNS, "fetched_at", "first_fetched_at",
                        F.size("versions").cast("bigint").alias("n_versions"))


def activity_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge every loaded activity document into the silver activity state kept for this data root."""
    name = name_for(root, "activity_state")
    state = merge_activity_versions(published(spark, "silver", name), _activities(spark, root))
    return upsert_view(publish_table(state, "silver", name))


# --- sinks ----------------------------------------------------------------------------

def json_landing_sink(spark: SparkSession, root: str) -> DataFrame:
    """Land current activity versions as JSON Lines (nulls kept), read them back, and return them."""
    cv = _all_current(_activities(spark, root))
    path = f"{work_dir(spark, 'json_landing_sink')}/activities"
    land_jsonl(cv, path)
    back = spark.read.schema(cv.schema).option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(path)
    return back.select("id", "athlete_id", "name", "description", "distance", "start_latlng", "fetched_at")


def json_keyed_sink(spark: SparkSession, root: str) -> DataFrame:
    """Write one '{id}_activity.json' file per current version, then read the files back."""
    cv = _all_current(_activities(spark, root))
    base = work_dir(spark, "json_keyed_sink")
    docs = cv.select(F.format_string("activity/%d_activity.json", "id").alias("relative_path"),
                     F.to_json(F.struct(*cv.columns), {"timestampFormat": JSON_TIMESTAMP_FORMAT, "ignoreNullFields": "false"}).alias("content"))
    land_keyed(docs, base, "relative_path", "content")
    document = F.from_json("content", cv.schema, {"timestampFormat": JSON_TIMESTAMP_FORMAT})
    return (read_keyed(docs, base, "relative_path").withColumn("d", document)
            .select(F.regexp_extract("relative_path", r"([^/]+)$", 1).alias("file_name"), "d.id", "d.fetched_at", "d.name"))


def table_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """Publish all loads, then replace them by current versions with a new column; return the result."""
    activities = _activities(spark, root)
    publish_table(activities.select("id", "athlete_id", "fetched_at"), "silver", "activity_load")
    counts = activities.groupBy("id").agg(F.count_distinct("fetched_at").alias("n_versions"))
    second = current_versions(activities, ["athlete_id"]).join(counts, "id")
    return publish_table(second.select("id", "athlete_id", "fetched_at", "n_versions"), "silver", "activity_load")


def request_table_of(activities: DataFrame) -> DataFrame:
    """Detail and series request (endpoint, parameters, target file) of every known activity."""
    owners = (activities.where(F.col("athlete_id").isNotNull() & F.col("id").isNotNull())
              .groupBy("id").agg(F.max_by("athlete_id", "fetched_at").alias("athlete_id")))
    keys = ",".join(CHANNEL_TYPES)
    reqs = F.array(
        F.struct(F.lit("activity").alias("dataset"), F.format_string("/activities/%d", "id").alias("endpoint"),
                 F.lit(None).cast("string").alias("keys"), F.lit(None).cast("string").alias("key_by_type"),
                 F.format_string("%d/activity/%d_activity.json", "athlete_id", "id").alias("target")),
        F.struct(F.lit("streams").alias("dataset"), F.format_string("/activities/%d/streams", "id").alias("endpoint"),
                 F.lit(keys).alias("keys"), F.lit("true").alias("key_by_type"),
                 F.format_string("%d/streams/%d_streams.json", "athlete_id", "id").alias("target")))
    return owners.select("id", "athlete_id", F.inline(reqs)).select(
        "id", "dataset", "athlete_id", "endpoint", "keys", "key_by_type", "target")


def request_table(spark: SparkSession, root: str) -> DataFrame:
    return request_table_of(_activities(spark, root))


# --- reference SQL (DuckDB) ---------------------------------------------------------

REQUEST_TABLE_SQL = """
WITH owners AS (
  SELECT id, arg_max(athlete_id, fetched_at) AS athlete_id FROM activities
  WHERE athlete_id IS NOT NULL AND id IS NOT NULL GROUP BY id)
SELECT id, 'activity' AS dataset, athlete_id, '/activities/' || id AS endpoint, NULL::VARCHAR AS keys,
       NULL::VARCHAR AS key_by_type, athlete_id || '/activity/' || id || '_activity.json' AS target FROM owners
UNION ALL
SELECT id, 'streams', athlete_id, '/activities/' || id || '/streams',
       'time,distance,latlng,altitude,heartrate,cadence,moving,velocity_smooth,grade_smooth', 'true',
       athlete_id || '/streams/' || id || '_streams.json' FROM owners
"""

ATHLETE_ACTIVITY_SAMPLE_COUNTS_SQL = """
WITH cv AS (SELECT * FROM activities WHERE id IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1),
s AS (SELECT TRY_CAST(NULLIF(regexp_extract(file_path, '([0-9]+)_streams\\.json$', 1), '') AS BIGINT) AS id,
             coalesce(len("time".data), 0) AS n FROM activity_streams)
SELECT cv.athlete_id, count(DISTINCT cv.id) AS n_activities, count(s.id) AS n_series,
       CAST(coalesce(sum(s.n), 0) AS BIGINT) AS n_samples
FROM cv LEFT JOIN s ON s.id = cv.id WHERE cv.athlete_id IS NOT NULL GROUP BY cv.athlete_id
"""

_CV_SQL = ("(SELECT * FROM activities WHERE id IS NOT NULL "
           "QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1)")

ACTIVITY_UPSERT_SQL = f"""
SELECT c.id, c.athlete_id, c.name, c.sport_type, c.commute, timezone('UTC', c.fetched_at) AS fetched_at,
       timezone('UTC', v.first_fetched_at) AS first_fetched_at, v.n_versions
FROM {_CV_SQL} c JOIN (SELECT id, min(fetched_at) AS first_fetched_at, count(DISTINCT fetched_at) AS n_versions
                       FROM activities WHERE id IS NOT NULL GROUP BY id) v USING (id)
"""

ACTIVITY_UPSERT_STREAM_SQL = f"""
SELECT c.id, c.athlete_id, c.name, c.commute, timezone('UTC', c.fetched_at) AS fetched_at, v.n_versions
FROM {_CV_SQL} c JOIN (SELECT id, count(DISTINCT fetched_at) AS n_versions FROM activities GROUP BY id) v USING (id)
"""

HOURLY_LOAD_STREAM_SQL = """
WITH d AS (SELECT DISTINCT id, fetched_at FROM activities WHERE id IS NOT NULL),
f AS (SELECT id, min(fetched_at) AS first_at FROM d GROUP BY id),
docs AS (SELECT date_trunc('hour', timezone('UTC', fetched_at)) AS hour_start, count(*) AS n_docs FROM d GROUP BY 1),
new AS (SELECT date_trunc('hour', timezone('UTC', first_at)) AS hour_start, count(*) AS n_new_ids FROM f GROUP BY 1)
SELECT hour_start, CAST(n_docs AS BIGINT) AS n_docs, CAST(coalesce(n_new_ids, 0) AS BIGINT) AS n_new_ids
FROM docs LEFT JOIN new USING (hour_start)
"""

ACTIVITY_SILVER_SQL = rf"""
SELECT c.id, c.athlete_id, c.sport_type, s.category,
       CASE WHEN regexp_full_match(c.start_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]+)?(Z|[+-][0-9]{{2}}:?[0-9]{{2}})')
            THEN timezone('UTC', TRY_CAST(c.start_date AS TIMESTAMPTZ)) END AS start_ts,
       try_strptime(substr(c.start_date_local, 1, 10), '%Y-%m-%d')::DATE AS local_date,
       c.elapsed_time, c.moving_time, c.distance
FROM {_CV_SQL} c LEFT JOIN sport_types s ON c.sport_type = s.sport_type
"""

JSON_LANDING_SINK_SQL = f"""
SELECT id, athlete_id, name, description, distance, start_latlng, timezone('UTC', fetched_at) AS fetched_at FROM {_CV_SQL}
"""

TABLE_OVERWRITE_SQL = f"""
SELECT c.id, c.athlete_id, timezone('UTC', c.fetched_at) AS fetched_at, v.n_versions
FROM {_CV_SQL} c JOIN (SELECT id, count(DISTINCT fetched_at) AS n_versions FROM activities GROUP BY id) v USING (id)
"""

JSON_KEYED_SINK_SQL = f"""
SELECT id || '_activity.json' AS file_name, id, timezone('UTC', fetched_at) AS fetched_at, name FROM {_CV_SQL}
"""

_TRIM_SQL = "NULLIF(regexp_replace({c}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g'), '')"

ATHLETE_SILVER_SQL = f"""
WITH b AS (SELECT athlete_id, {_TRIM_SQL.format(c='firstname')} AS firstname, {_TRIM_SQL.format(c='lastname')} AS lastname,
                  {_TRIM_SQL.format(c='country')} AS country, CASE WHEN sex IN ('M', 'F') THEN sex END AS sex,
                  CASE WHEN weight <> 0 THEN weight END AS weight, premium FROM athletes),
s AS (SELECT lower(country) AS k, country, count(*) AS n FROM b WHERE country IS NOT NULL GROUP BY ALL),
c AS (SELECT k, country AS canonical FROM s QUALIFY row_number() OVER (PARTITION BY k ORDER BY n DESC, country) = 1)
SELECT b.athlete_id, b.firstname, b.lastname, c.canonical AS country, b.sex, b.weight, b.premium
FROM b LEFT JOIN c ON lower(b.country) = c.k
"""


def deleted_activity_apply(spark: SparkSession, root: str) -> DataFrame:
    """The silver activity table with activities the API now reports gone marked as deleted.

    Rows are kept (a deletion upstream is a fact about the activity, not a
    reason to lose its history); ``deleted`` and ``deleted_at`` come from the
    latest detail answer per activity.  The result is published as a table.
    """
    from stridelake.plans.api_log import deleted_activity_detection_of, mark_deleted

    activities = _activities(spark, root)
    loaded = activities.groupBy("id").agg(F.max("fetched_at").alias("fetched_at"))
    silver = activity_silver_of(activities, read_table(spark, root, "sport_types")).join(loaded, "id")
    gone = deleted_activity_detection_of(read_table(spark, root, "api_responses"))
    return publish_table(mark_deleted(silver, gone), "silver", "activity_marked")

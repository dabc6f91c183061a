"""The download, replayed from the response log and landed.

A download run fetches, for every account in parallel, its profile, the
paged activity listing (pages of one account in order, stopping at the first
empty page), the id work list, and then the detail document and sensor
series of each distinct listed id once.  Here the recorded API answers play
the part of the API: a request is answered by its final logged attempt, and
the fetch of a work list is a join of the work list with those answers.
Only 2xx bodies are landed; failures stay visible in the response table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.functions import jsonfn
from stridelake.functions.timefn import iso_instant
from stridelake.operators.listing import LISTING_ENDPOINT, RUN_KEY, ListingWalk, response_bodies, walk_listing, worklists
from stridelake.plans.api_log import response_table
from stridelake.session import work_dir
from stridelake.sinks.landing import land_jsonl, land_keyed
from stridelake.sinks.tables import name_for, publish_table, published
from stridelake.sources.tables import read_table

PROFILE_ENDPOINT = "/athlete"
DETAIL_PATTERN = r"^/activities/([0-9]+)$"
SERIES_PATTERN = r"^/activities/([0-9]+)/streams$"
# The nine sensor channels requested for every activity, in request order.
CHANNELS = ["time", "distance", "latlng", "altitude", "heartrate", "cadence", "moving", "velocity_smooth",
            "grade_smooth"]
DETAIL_FIELDS = "id bigint, sport_type string, distance double"
PROFILE_FIELDS = "id bigint, firstname string, lastname string, country string, updated_at string"


@dataclass
class Replay:
    log: DataFrame
    walk: ListingWalk
    worklist: DataFrame     # run_id, account_id, id (distinct)

    def answers(self, pattern: str, **facts: Column) -> DataFrame:
        return per_id_answers(self.log, pattern, **facts)


def replay(log: DataFrame) -> Replay:
    walk = walk_listing(log)
    return Replay(log=log, walk=walk, worklist=worklists(walk))


def per_id_answers(log: DataFrame, pattern: str, **facts: Column) -> DataFrame:
    """Final answer per (run, account, id) of the per-id endpoint matching ``pattern``.

    Returns status, response_id, ``ok`` (200 with a JSON-object body) and the
    named ``facts``, all computed from the body before the aggregation so
    that bodies never travel through it; ``with_bodies`` adds them back for
    the rows that need them.
    """
    ok = F.coalesce((F.col("status") == 200) & jsonfn.is_object("body"), F.lit(False))
    rows = (log.where(F.col("endpoint").rlike(pattern))
            .select(*RUN_KEY, F.regexp_extract("endpoint", pattern, 1).try_cast("bigint").alias("id"),
                    "attempt", "requested_at", "response_id", "status", ok.alias("ok"),
                    *[c.alias(n) for n, c in facts.items()]))
    keep = ["status", "response_id", "ok", *facts]
    return (rows.groupBy(*RUN_KEY, "id")
            .agg(F.max_by(F.struct(*keep), F.struct("attempt", "requested_at", "response_id")).alias("a"))
            .select(*RUN_KEY, "id", *[F.col(f"a.{c}").alias(c) for c in keep]))


def with_bodies(log: DataFrame, rows: DataFrame) -> DataFrame:
    """Add the response body to rows carrying a response_id."""
    return response_bodies(log, rows)


def profile_answers(log: DataFrame, **facts: Column) -> DataFrame:
    """Final answer of each (run, account) profile request, with facts taken from its body."""
    ok = F.coalesce((F.col("status") == 200) & jsonfn.is_object("body"), F.lit(False))
    rows = (log.where(F.col("endpoint") == PROFILE_ENDPOINT)
            .select(*RUN_KEY, "attempt", "requested_at", "response_id", "status", ok.alias("ok"),
                    *[c.alias(n) for n, c in facts.items()]))
    keep = ["status", "response_id", "ok", *facts]
    return (rows.groupBy(*RUN_KEY)
            .agg(F.max_by(F.struct(*keep), F.struct("attempt", "requested_at", "response_id")).alias("a"))
            .select(*RUN_KEY, *[F.col(f"a.{c}").alias(c) for c in keep]))


def _landed():
    return F.coalesce(F.col("ok"), F.lit(False))


# --- profile ----------------------------------------------------------------

def profile_fetch_of(log: DataFrame) -> DataFrame:
    """Outcome of every (run, account) profile request and the fields of landed profiles."""
    prof = profile_answers(log, f=jsonfn.fields("body", PROFILE_FIELDS))
    landed = F.col("ok") & F.col("f.id").isNotNull()
    return prof.select(
        *RUN_KEY, "status", landed.alias("landed"),
        F.when(landed, F.col("f.id")).alias("athlete_id"),
        F.when(landed, F.col("f.firstname")).alias("firstname"),
        F.when(landed, F.col("f.lastname")).alias("lastname"),
        F.when(landed, F.col("f.country")).alias("country"),
        F.when(landed, iso_instant(F.col("f.updated_at"))).alias("updated_at"),
        "response_id")


def profile_fetch(spark: SparkSession, root: str) -> DataFrame:
    log = response_table(spark, root)
    out = profile_fetch_of(log).cache()
    land_jsonl(with_bodies(log, out.where("landed")).select(*RUN_KEY, "body"),
               f"{work_dir(spark, 'profile_fetch')}/athlete")
    return out.drop("response_id")


# --- listing ------------------------------------------------------------------

def activity_listing_fetch_of(log: DataFrame, walk: ListingWalk | None = None) -> DataFrame:
    """Pages, records and completeness of every (run, account) listing walk."""
    walk = walk or walk_listing(log)
    n_records = walk.pages.groupBy(*RUN_KEY).agg(F.sum("n").alias("n_records"))
    return (walk.accounts.join(n_records, RUN_KEY, "left")
            .select(*RUN_KEY, "n_pages", F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"),
                    "complete", "per_page"))


def activity_listing_fetch(spark: SparkSession, root: str) -> DataFrame:
    return activity_listing_fetch_of(read_table(spark, root, "api_responses"))


def listing_records_of(log: DataFrame, walk: ListingWalk | None = None) -> DataFrame:
    """Records of the pages before each walk's ending page, in the order received."""
    walk = walk or walk_listing(log)
    return walk.records.select(*RUN_KEY, "page", "pos", "ordinal", "id", "sport_type", "start_date", "record")


def land_listings(log: DataFrame, walk: ListingWalk, folder: str) -> None:
    """Land one activities document per account and run: the elements of its pages in order, as they were received."""
    pages = F.array_sort(F.collect_list(F.struct("page", "body")))
    listings = response_bodies(log.where(F.col("endpoint") == LISTING_ENDPOINT), walk.pages).groupBy(*RUN_KEY).agg(pages.alias("pages"))
    land_keyed(walk.accounts.join(listings, RUN_KEY, "left").select(
        F.format_string("%d/%d/activities.json", *RUN_KEY).alias("path"),
        F.coalesce(jsonfn.joined_arrays(F.col("pages.body")), F.lit("[]")).alias("content")), folder, "path", "content")


def listing_records(spark: SparkSession, root: str) -> DataFrame:
    log = read_table(spark, root, "api_responses")
    walk = walk_listing(log)
    land_listings(log, walk, work_dir(spark, "listing_records"))
    return listing_records_of(log, walk).drop("record")


def activity_worklist_of(log: DataFrame, walk: ListingWalk | None = None) -> tuple[DataFrame, DataFrame]:
    """(work list, records without an integer id) of every walk, in listing order."""
    walk = walk or walk_listing(log)
    recs = walk.records
    return (recs.where(F.col("id").isNotNull()).select(*RUN_KEY, "ordinal", "id"),
            recs.where(F.col("id").isNull()).select(*RUN_KEY, "page", "pos", "ordinal", "record"))


def land_worklists(walk: ListingWalk, ids: DataFrame, folder: str) -> None:
    """Land one id list per account and run, in listing order; an empty one where nothing was listed."""
    listed = ids.groupBy(*RUN_KEY).agg(F.array_sort(F.collect_list(F.struct("ordinal", "id"))).alias("ids"))
    land_keyed(walk.accounts.join(listed, RUN_KEY, "left").select(
        F.format_string("%d/%d/ids.json", *RUN_KEY).alias("path"),
        F.coalesce(F.to_json("ids.id"), F.lit("[]")).alias("content")), folder, "path", "content")


def activity_worklist(spark: SparkSession, root: str) -> DataFrame:
    log = read_table(spark, root, "api_responses")
    walk = walk_listing(log)
    ids, errors = activity_worklist_of(log, walk)
    base = work_dir(spark, "activity_worklist")
    land_worklists(walk, ids, f"{base}/ids")
    land_jsonl(errors, f"{base}/errors")
    return ids


def duplicate_listing_records_of(log: DataFrame, walk: ListingWalk | None = None) -> DataFrame:
    """Ids a listing returned more than once within one run, with the pages holding them."""
    walk = walk or walk_listing(log)
    return (walk.records.where(F.col("id").isNotNull())
            .groupBy(*RUN_KEY, "id")
            .agg(F.count("*").alias("n_copies"), F.array_sort(F.collect_set("page")).alias("pages"))
            .where(F.col("n_copies") > 1))


def duplicate_listing_records(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_listing_records_of(read_table(spark, root, "api_responses"))


# --- per-id fetches -------------------------------------------------------------

def activity_detail_fetch_of(log: DataFrame, rp: Replay | None = None) -> DataFrame:
    """Detail request outcome of every distinct listed id, with fields of landed documents."""
    rp = rp or replay(log)
    answers = rp.answers(DETAIL_PATTERN, d=jsonfn.fields("body", "sport_type string, distance double"),
                         at=F.col("requested_at"))
    out = rp.worklist.join(answers, [*RUN_KEY, "id"], "left")
    landed = _landed()
    return out.select(*RUN_KEY, "id", "status", landed.alias("landed"),
                      F.format_string("%d_activity.json", "id").alias("target_file"),
                      F.when(landed, F.col("d.sport_type")).alias("sport_type"),
                      F.when(landed, F.col("d.distance")).alias("distance"),
                      "response_id", "at")


def land_newest(log: DataFrame, fetched: DataFrame, dataset: str, folder: str) -> None:
    """Land one file per account and id: the newest answer, whichever run received it."""
    newest = (fetched.where("landed").groupBy("account_id", "target_file")
              .agg(F.max_by("response_id", F.struct("at", "response_id")).alias("response_id")))
    # a response that was logged several times is written as often, with the same text
    documents = newest.join(log.select("response_id", "body"), "response_id").withColumn(
        "relative_path", F.format_string(f"%d/{dataset}/%s", "account_id", "target_file"))
    land_keyed(documents, folder, "relative_path", "body")


def activity_detail_fetch(spark: SparkSession, root: str) -> DataFrame:
    log = read_table(spark, root, "api_responses")
    out = activity_detail_fetch_of(log).cache()
    land_newest(log.where(F.col("endpoint").rlike(DETAIL_PATTERN)), out, "activity", work_dir(spark, "activity_detail_fetch"))
    return out.drop("response_id", "at")


def activity_stream_fetch_of(log: DataFrame, rp: Replay | None = None) -> DataFrame:
    """Series request outcome of every distinct listed id: channels and sample count when landed."""
    rp = rp or replay(log)
    n_time = jsonfn.array_length(F.get_json_object("body", "$.time.data")).cast("bigint")
    answers = rp.answers(SERIES_PATTERN, channels=F.array_sort(F.json_object_keys("body")), n_time=n_time,
                         at=F.col("requested_at"))
    out = rp.worklist.join(answers, [*RUN_KEY, "id"], "left")
    landed = _landed()
    return out.select(*RUN_KEY, "id", "status", landed.alias("landed"),
                      F.format_string("%d_streams.json", "id").alias("target_file"),
                      F.when(landed, F.col("channels")).alias("channels"),
                      F.when(landed, F.col("n_time")).alias("n_samples"),
                      "response_id", "at")


def activity_stream_fetch(spark: SparkSession, root: str) -> DataFrame:
    log = read_table(spark, root, "api_responses")
    out = activity_stream_fetch_of(log).cache()
    land_newest(log.where(F.col("endpoint").rlike(SERIES_PATTERN)), out, "streams", work_dir(spark, "activity_stream_fetch"))
    return out.drop("response_id", "at")


# --- whole run ------------------------------------------------------------------

INGEST_DATASETS = ["athlete", "activities", "ids", "activity", "streams"]


def account_ingest_run_of(log: DataFrame, rp: Replay | None = None) -> DataFrame:
    """Landed document counts per run, account and dataset of a whole download."""
    rp = rp or replay(log)
    prof = profile_answers(rp.log).select(*RUN_KEY, "ok")
    recs = rp.walk.records.groupBy(*RUN_KEY).agg(F.count("*").alias("n_records"))
    det = (rp.worklist.join(rp.answers(DETAIL_PATTERN), [*RUN_KEY, "id"])
           .where(_landed()).groupBy(*RUN_KEY).agg(F.count("*").alias("n_activity")))
    ser = (rp.worklist.join(rp.answers(SERIES_PATTERN), [*RUN_KEY, "id"])
           .where(_landed()).groupBy(*RUN_KEY).agg(F.count("*").alias("n_streams")))
    wide = (prof.join(recs, RUN_KEY, "left").join(det, RUN_KEY, "left").join(ser, RUN_KEY, "left"))

    def n(c):
        return F.when(F.col("ok"), F.coalesce(F.col(c), F.lit(0))).otherwise(F.lit(0)).cast("bigint")

    counts = F.array(
        F.struct(F.lit("athlete").alias("dataset"), F.col("ok").cast("bigint").alias("n")),
        F.struct(F.lit("activities").alias("dataset"), n("n_records").alias("n")),
        F.struct(F.lit("ids").alias("dataset"), n("n_records").alias("n")),
        F.struct(F.lit("activity").alias("dataset"), n("n_activity").alias("n")),
        F.struct(F.lit("streams").alias("dataset"), n("n_streams").alias("n")))
    return wide.select(*RUN_KEY, F.inline(counts))


def account_ingest_run(spark: SparkSession, root: str) -> DataFrame:
    """Replay the whole download, land every dataset, and count what landed.

    The answers are written to the response table once; every step reads it,
    and the counts are taken from what landed.
    """
    log = response_table(spark, root)
    base = work_dir(spark, "account_ingest_run")
    rp = replay(log)
    profiles = profile_answers(log).where("ok")
    ok_accounts = profiles.select(*RUN_KEY)
    land_jsonl(with_bodies(log, profiles).select(*RUN_KEY, "body"), f"{base}/athlete")
    records = rp.walk.records.join(ok_accounts, RUN_KEY, "left_semi")
    land_jsonl(records.select(*RUN_KEY, "ordinal", "record"), f"{base}/activities", order=[*RUN_KEY, "ordinal"])
    land_jsonl(records.where(F.col("id").isNotNull()).select(*RUN_KEY, "ordinal", "id"), f"{base}/ids",
               order=[*RUN_KEY, "ordinal"])
    for name, fetched in (("activity", activity_detail_fetch_of(log, rp)),
                          ("streams", activity_stream_fetch_of(log, rp))):
        landed = fetched.where("landed").join(ok_accounts, RUN_KEY, "left_semi")
        land_jsonl(with_bodies(log, landed).select(*RUN_KEY, "id", "body"), f"{base}/{name}")
    return landed_counts(spark, base, profile_answers(log).select(*RUN_KEY))


LANDED_SCHEMAS = {
    "athlete": "run_id bigint, account_id bigint, body string",
    "activities": "run_id bigint, account_id bigint, ordinal bigint, record string",
    "activity": "run_id bigint, account_id bigint, id bigint, body string",
    "streams": "run_id bigint, account_id bigint, id bigint, body string",
}


def landed_counts(spark: SparkSession, base: str, accounts: DataFrame) -> DataFrame:
    """Counts per run, account and dataset of what a download landed under ``base``.

    ``accounts`` lists the (run, account) pairs that were attempted; those
    whose profile did not land report zero for every dataset.
    """
    def read(name: str) -> DataFrame:
        return spark.read.schema(LANDED_SCHEMAS[name]).json(f"{base}/{name}")

    def count(name: str, distinct_ids: bool) -> DataFrame:
        agg = F.count_distinct("id") if distinct_ids else F.count("*")
        return read(name).groupBy(*RUN_KEY).agg(agg.alias(f"n_{name}"))

    wide = accounts.join(read("athlete").select(*RUN_KEY).distinct().withColumn("ok", F.lit(True)), RUN_KEY, "left")
    for name, distinct_ids in (("activities", False), ("activity", True), ("streams", True)):
        wide = wide.join(count(name, distinct_ids), RUN_KEY, "left")

    def n(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    counts = F.array(
        F.struct(F.lit("athlete").alias("dataset"), F.col("ok").isNotNull().cast("bigint").alias("n")),
        F.struct(F.lit("activities").alias("dataset"), n("n_activities").alias("n")),
        F.struct(F.lit("ids").alias("dataset"), n("n_activities").alias("n")),
        F.struct(F.lit("activity").alias("dataset"), n("n_activity").alias("n")),
        F.struct(F.lit("streams").alias("dataset"), n("n_streams").alias("n")))
    return wide.select(*RUN_KEY, F.inline(counts))


def ingest_resume_of(log: DataFrame, rp: Replay | None = None) -> DataFrame:
    """Detail and series requests of the work lists that are still pending, with why."""
    rp = rp or replay(log)
    parts = []
    for dataset, pattern in (("activity", DETAIL_PATTERN), ("streams", SERIES_PATTERN)):
        s = F.col("status")
        reason = (F.when(s.isNull(), "never_requested").when(s == 429, "throttled")
                  .when(s.between(500, 599), "server_error")
                  .when((s == 200) & ~F.col("ok"), "bad_body"))
        parts.append(rp.worklist.join(rp.answers(pattern), [*RUN_KEY, "id"], "left")
                     .select(*RUN_KEY, "id", F.lit(dataset).alias("dataset"), reason.alias("reason")))
    return parts[0].unionByName(parts[1]).where(F.col("reason").isNotNull())


def ingest_resume(spark: SparkSession, root: str) -> DataFrame:
    return ingest_resume_of(read_table(spark, root, "api_responses"))


def ingest_counts_of(log: DataFrame, athletes: DataFrame, walk: ListingWalk | None = None) -> DataFrame:
    """Listed records and distinct ids per (run, account); zero rows for accounts never listed."""
    walk = walk or walk_listing(log)
    per = (walk.accounts.select(*RUN_KEY)
           .join(walk.records.groupBy(*RUN_KEY).agg(F.count("*").alias("n_records"),
                                                    F.count_distinct("id").alias("n_ids")), RUN_KEY, "left")
           .select("account_id", "run_id", F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"),
                   F.coalesce("n_ids", F.lit(0)).cast("bigint").alias("n_ids")))
    never = (athletes.select(F.col("athlete_id").alias("account_id")).distinct()
             .join(walk.accounts.select("account_id"), "account_id", "left_anti")
             .select("account_id", F.lit(None).cast("bigint").alias("run_id"),
                     F.lit(0).cast("bigint").alias("n_records"), F.lit(0).cast("bigint").alias("n_ids")))
    return per.unionByName(never)


def ingest_counts(spark: SparkSession, root: str) -> DataFrame:
    return ingest_counts_of(read_table(spark, root, "api_responses"), read_table(spark, root, "athletes"))


def summary_detail_reconcile_of(log: DataFrame, rp: Replay | None = None) -> DataFrame:
    """Listed activities checked against their detail documents: ok, mismatch or missing."""
    rp = rp or replay(log)
    summary = (rp.walk.records.where(F.col("id").isNotNull())
               .groupBy(*RUN_KEY, "id")
               .agg(F.min_by(F.struct("sport_type", "distance"), "ordinal").alias("s")))
    det = rp.answers(DETAIL_PATTERN, d=jsonfn.fields("body", DETAIL_FIELDS))
    both = summary.join(det, [*RUN_KEY, "id"], "left")
    differs = ~(F.col("s.sport_type").eqNullSafe(F.col("d.sport_type"))
                & F.col("s.distance").eqNullSafe(F.col("d.distance")))
    state = F.when(~_landed(), "missing").when(differs, "mismatch").otherwise("ok")
    return both.select(*RUN_KEY, "id", state.alias("state"))


def summary_detail_reconcile(spark: SparkSession, root: str) -> DataFrame:
    return summary_detail_reconcile_of(read_table(spark, root, "api_responses"))


def profile_versions(log: DataFrame) -> DataFrame:
    """Profile versions seen in the log: (account_id, updated_at) with first sighting and its city, weight."""
    answers = (log.where((F.col("endpoint") == PROFILE_ENDPOINT) & (F.col("status") == 200))
               .withColumn("f", jsonfn.fields("body", "id bigint, updated_at string, city string, weight double"))
               .where(jsonfn.is_object("body") & F.col("f.id").isNotNull() & F.col("f.updated_at").isNotNull())
               .select("account_id", F.col("f.updated_at").alias("updated_at"), "requested_at", "response_id",
                       F.col("f.city").alias("city"), F.col("f.weight").alias("weight")))
    return merge_profile_versions(None, answers)


def merge_profile_versions(history: DataFrame | None, sightings: DataFrame) -> DataFrame:
    """Merge sightings (account_id, updated_at, requested_at, response_id, city, weight) into versions.

    A version keeps its earliest sighting; merging the same sightings again,
    or in any order, gives the same versions (logged copies included).
    """
    rows = sightings if history is None else history.select(*sightings.columns).unionByName(sightings)
    first = F.min_by(F.struct("requested_at", "response_id", "city", "weight"),
                     F.struct("requested_at", "response_id")).alias("s")
    return (rows.groupBy("account_id", "updated_at").agg(first)
            .select("account_id", "updated_at", "s.requested_at", "s.response_id", "s.city", "s.weight"))


def profile_history(versions: DataFrame) -> DataFrame:
    """Validity intervals of profile versions: valid_from, valid_to (next version's start), is_current."""
    from pyspark.sql import Window

    w = Window.partitionBy("account_id").orderBy("requested_at", "updated_at")
    return (versions.withColumn("valid_to", F.lead("requested_at").over(w))
            .select("account_id", "updated_at", F.col("requested_at").alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current"), "city", "weight"))


def athlete_profile_history_of(log: DataFrame) -> DataFrame:
    """Validity history (valid_from, valid_to, is_current) of each account's profile versions."""
    return profile_history(profile_versions(log))


def athlete_profile_history(spark: SparkSession, root: str) -> DataFrame:
    """Merge the log's profile versions into the history kept for this data root; return its validity view."""
    name = name_for(root, "athlete_profile_versions")
    seen = profile_versions(read_table(spark, root, "api_responses"))
    history = published(spark, "silver", name)
    return profile_history(publish_table(merge_profile_versions(history, seen) if history else seen, "silver", name))


# --- quota-capped dispatch ----------------------------------------------------------

def quota_budget_plan_of(log: DataFrame) -> DataFrame:
    """Pending requests of every run split into those sent now and those that wait.

    The budget of a run is what its latest answer with readable quota headers reports as left of the
    shared read quota (the smaller of the 15-minute and daily remainders, at
    least 0).  Pending requests are sent in work-list order (account, id,
    dataset) up to the budget.  The greatest budget of any run is at most the
    15-minute limit, so the ranking is a top-k with a small bound: Spark keeps only the first k
    rows of every task before the shuffle.
    """
    from pyspark.sql import Window

    from stridelake.functions import quota

    pending = ingest_resume_of(log)
    latest = (quota.with_remaining(log.select("response_id", "run_id", "requested_at", "headers"))
              .where(F.col("remaining_15min").isNotNull() & F.col("remaining_day").isNotNull())
              .groupBy("run_id")
              .agg(F.max_by(F.struct("remaining_15min", "remaining_day"),
                            F.struct("requested_at", "response_id")).alias("q"))
              .select("run_id", F.greatest(F.lit(0), F.least("q.remaining_15min", "q.remaining_day")).alias("budget")))
    cap = latest.agg(F.max("budget")).first()[0] or 0
    w = Window.partitionBy("run_id").orderBy("account_id", "id", "dataset")
    ranked = pending.withColumn("send_rank", F.row_number().over(w))
    first = ranked.where(F.col("send_rank") <= int(cap)).join(latest, "run_id", "left")
    sent = first.where(F.col("send_rank") <= F.coalesce("budget", F.lit(0)))
    keys = [*RUN_KEY, "id", "dataset"]
    waiting = pending.join(sent.select(*keys), keys, "left_anti")
    return (sent.select(*keys, "reason", F.lit("send").alias("decision"), F.col("send_rank").cast("bigint"))
            .unionByName(waiting.select(*keys, "reason", F.lit("wait").alias("decision"),
                                        F.lit(None).cast("bigint").alias("send_rank"))))


def quota_budget_plan(spark: SparkSession, root: str) -> DataFrame:
    return quota_budget_plan_of(read_table(spark, root, "api_responses"))


# --- reference SQL (DuckDB) ----------------------------------------------------------
# The listing walk as a recursive query: page 1, then page p + 1 while page p was a
# non-empty JSON array answered with 200.  The last page reached is the ending page.

LISTING_WALK_SQL = """
WITH RECURSIVE lp AS (
  SELECT run_id, account_id, TRY_CAST(params['page'] AS INTEGER) AS page,
         TRY_CAST(params['per_page'] AS INTEGER) AS per_page, status, body, attempt, requested_at, response_id
  FROM api_responses WHERE endpoint = '/athlete/activities'),
pg AS (
  SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN CAST(json_array_length(body) AS BIGINT) END AS n
  FROM lp WHERE page IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run_id, account_id, page
                             ORDER BY attempt DESC, requested_at DESC, response_id DESC) = 1),
accts AS (SELECT DISTINCT run_id, account_id FROM lp),
walk(run_id, account_id, page) AS (
  SELECT run_id, account_id, 1 FROM accts
  UNION ALL
  SELECT w.run_id, w.account_id, w.page + 1 FROM walk w
  JOIN pg ON pg.run_id = w.run_id AND pg.account_id = w.account_id AND pg.page = w.page
  WHERE pg.status = 200 AND pg.n > 0),
ends AS (SELECT run_id, account_id, max(page) AS end_page FROM walk GROUP BY ALL),
used AS (SELECT pg.* FROM pg JOIN ends e USING (run_id, account_id) WHERE pg.page >= 1 AND pg.page < e.end_page),
recs AS (
  SELECT u.run_id, u.account_id, u.page, CAST(r.i - 1 AS INTEGER) AS pos, json_extract(u.body, '$[' || (r.i - 1) || ']') AS rec
  FROM used u, LATERAL (SELECT unnest(range(1, u.n + 1)) AS i) r),
records AS (
  SELECT run_id, account_id, page, pos,
         row_number() OVER (PARTITION BY run_id, account_id ORDER BY page, pos) AS ordinal,
         CASE WHEN json_type(rec, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$.id') AS BIGINT) END AS id,
         json_extract_string(rec, '$.sport_type') AS sport_type, json_extract_string(rec, '$.start_date') AS start_date
  FROM recs)
"""

ACTIVITY_LISTING_FETCH_SQL = LISTING_WALK_SQL + """
SELECT e.run_id, e.account_id, CAST(e.end_page - 1 AS BIGINT) AS n_pages,
       CAST(coalesce((SELECT sum(n) FROM used u WHERE u.run_id = e.run_id AND u.account_id = e.account_id), 0) AS BIGINT)
         AS n_records,
       coalesce((SELECT bool_or(status = 200 AND n = 0) FROM pg WHERE pg.run_id = e.run_id
                 AND pg.account_id = e.account_id AND pg.page = e.end_page), false) AS complete,
       (SELECT max(per_page) FROM pg WHERE pg.run_id = e.run_id AND pg.account_id = e.account_id AND pg.page = 1)
         AS per_page
FROM ends e
"""

LISTING_RECORDS_SQL = LISTING_WALK_SQL + """
SELECT run_id, account_id, page, pos, CAST(ordinal AS BIGINT) AS ordinal, id, sport_type, start_date FROM records
"""

ACTIVITY_WORKLIST_SQL = LISTING_WALK_SQL + """
SELECT run_id, account_id, CAST(ordinal AS BIGINT) AS ordinal, id FROM records WHERE id IS NOT NULL
"""

INGEST_COUNTS_SQL = LISTING_WALK_SQL + """
SELECT e.account_id, e.run_id, CAST(count(r.pos) AS BIGINT) AS n_records, CAST(count(DISTINCT r.id) AS BIGINT) AS n_ids
FROM ends e LEFT JOIN records r USING (run_id, account_id) GROUP BY e.account_id, e.run_id
UNION ALL
SELECT athlete_id, NULL, 0, 0 FROM (SELECT DISTINCT athlete_id FROM athletes)
WHERE athlete_id NOT IN (SELECT account_id FROM accts)
"""

PROFILE_FETCH_SQL = r"""
WITH fin AS (
  SELECT * FROM api_responses WHERE endpoint = '/athlete'
  QUALIFY row_number() OVER (PARTITION BY run_id, account_id ORDER BY attempt DESC, requested_at DESC, response_id DESC) = 1),
v AS (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM fin),
p AS (
  SELECT *, coalesce(status = 200 AND json_type(body) = 'OBJECT'
                     AND json_type(body, '$.id') IN ('BIGINT', 'UBIGINT'), false) AS landed FROM v)
SELECT run_id, account_id, status, landed,
       CASE WHEN landed THEN TRY_CAST(json_extract_string(body, '$.id') AS BIGINT) END AS athlete_id,
       CASE WHEN landed THEN json_extract_string(body, '$.firstname') END AS firstname,
       CASE WHEN landed THEN json_extract_string(body, '$.lastname') END AS lastname,
       CASE WHEN landed THEN json_extract_string(body, '$.country') END AS country,
       CASE WHEN landed AND regexp_full_match(json_extract_string(body, '$.updated_at'),
            '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})')
            THEN timezone('UTC', TRY_CAST(json_extract_string(body, '$.updated_at') AS TIMESTAMPTZ)) END AS updated_at
FROM p
"""

ATHLETE_PROFILE_HISTORY_SQL = """
WITH a AS (
  SELECT account_id, requested_at, response_id, json_extract_string(b, '$.updated_at') AS updated_at,
         json_extract_string(b, '$.city') AS city,
         CASE WHEN json_type(b, '$.weight') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(b, '$.weight') AS DOUBLE) END
           AS weight
  FROM (SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS b
        FROM api_responses WHERE endpoint = '/athlete' AND status = 200)
  WHERE json_type(b, '$.id') IN ('BIGINT', 'UBIGINT') AND json_type(b, '$.updated_at') = 'VARCHAR'),
v AS (SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY account_id, updated_at ORDER BY requested_at, response_id) = 1)
SELECT account_id, updated_at, timezone('UTC', requested_at) AS valid_from,
       timezone('UTC', lead(requested_at) OVER (PARTITION BY account_id ORDER BY requested_at, updated_at)) AS valid_to,
       valid_to IS NULL AS is_current, city, weight
FROM v
"""

_PER_ID_SQL = """
, answers AS (
  SELECT run_id, account_id, CAST(regexp_extract(endpoint, '^/activities/([0-9]+)', 1) AS BIGINT) AS id,
         endpoint LIKE '%/streams' AS is_series, status,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS doc
  FROM api_responses WHERE regexp_full_match(endpoint, '/activities/[0-9]+(/streams)?')
  QUALIFY row_number() OVER (PARTITION BY run_id, account_id, endpoint ORDER BY attempt DESC, requested_at DESC,
                                                                              response_id DESC) = 1),
work AS (SELECT DISTINCT run_id, account_id, id FROM records WHERE id IS NOT NULL)
"""

DUPLICATE_LISTING_RECORDS_SQL = LISTING_WALK_SQL + """
SELECT run_id, account_id, id, count(*) AS n_copies, list_sort(list_distinct(list(page))) AS pages
FROM records WHERE id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

ACTIVITY_DETAIL_FETCH_SQL = LISTING_WALK_SQL + _PER_ID_SQL + """
SELECT w.run_id, w.account_id, w.id, a.status, coalesce(a.status = 200 AND a.doc IS NOT NULL, false) AS landed,
       w.id || '_activity.json' AS target_file,
       CASE WHEN a.status = 200 AND a.doc IS NOT NULL THEN json_extract_string(a.doc, '$.sport_type') END AS sport_type,
       CASE WHEN a.status = 200 AND json_type(a.doc, '$.distance') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(json_extract(a.doc, '$.distance') AS DOUBLE) END AS distance
FROM work w LEFT JOIN answers a ON a.run_id = w.run_id AND a.account_id = w.account_id AND a.id = w.id AND NOT a.is_series
"""

ACTIVITY_STREAM_FETCH_SQL = LISTING_WALK_SQL + _PER_ID_SQL + """
SELECT w.run_id, w.account_id, w.id, a.status, coalesce(a.status = 200 AND a.doc IS NOT NULL, false) AS landed,
       w.id || '_streams.json' AS target_file,
       CASE WHEN a.status = 200 AND a.doc IS NOT NULL THEN list_sort(json_keys(a.doc)) END AS channels,
       CASE WHEN a.status = 200 AND json_type(a.doc, '$.time.data') = 'ARRAY'
            THEN CAST(json_array_length(a.doc, '$.time.data') AS BIGINT) END AS n_samples
FROM work w LEFT JOIN answers a ON a.run_id = w.run_id AND a.account_id = w.account_id AND a.id = w.id AND a.is_series
"""

INGEST_RESUME_SQL = LISTING_WALK_SQL + _PER_ID_SQL + """
SELECT * FROM (
  SELECT w.run_id, w.account_id, w.id, d.dataset,
         CASE WHEN a.status IS NULL THEN 'never_requested' WHEN a.status = 429 THEN 'throttled'
              WHEN a.status BETWEEN 500 AND 599 THEN 'server_error' WHEN a.status = 200 AND a.doc IS NULL THEN 'bad_body'
         END AS reason
  FROM work w CROSS JOIN (VALUES ('activity', false), ('streams', true)) d(dataset, series)
  LEFT JOIN answers a ON a.run_id = w.run_id AND a.account_id = w.account_id AND a.id = w.id AND a.is_series = d.series)
WHERE reason IS NOT NULL
"""

SUMMARY_DETAIL_RECONCILE_SQL = LISTING_WALK_SQL + _PER_ID_SQL + """
, summ AS (SELECT run_id, account_id, id, arg_min(sport_type, ordinal) AS s_sport,
                  arg_min(CASE WHEN json_type(rec, '$.distance') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                               THEN CAST(json_extract(rec, '$.distance') AS DOUBLE) END, ordinal) AS s_distance
           FROM (SELECT r.*, x.rec FROM records r JOIN (
                   SELECT run_id, account_id, page, pos, rec FROM recs) x USING (run_id, account_id, page, pos))
           WHERE id IS NOT NULL GROUP BY ALL)
SELECT s.run_id, s.account_id, s.id,
       CASE WHEN NOT coalesce(a.status = 200 AND a.doc IS NOT NULL, false) THEN 'missing'
            WHEN s.s_sport IS DISTINCT FROM json_extract_string(a.doc, '$.sport_type')
              OR s.s_distance IS DISTINCT FROM (CASE WHEN json_type(a.doc, '$.distance') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                                                     THEN CAST(json_extract(a.doc, '$.distance') AS DOUBLE) END)
              THEN 'mismatch' ELSE 'ok' END AS state
FROM summ s LEFT JOIN answers a ON a.run_id = s.run_id AND a.account_id = s.account_id AND a.id = s.id AND NOT a.is_series
"""

ACCOUNT_INGEST_RUN_SQL = LISTING_WALK_SQL + _PER_ID_SQL + """
, prof AS (
  SELECT run_id, account_id,
         coalesce(status = 200 AND json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT',
                  false) AS ok
  FROM api_responses WHERE endpoint = '/athlete'
  QUALIFY row_number() OVER (PARTITION BY run_id, account_id ORDER BY attempt DESC, requested_at DESC, response_id DESC) = 1),
n AS (
  SELECT p.run_id, p.account_id, p.ok,
         (SELECT count(*) FROM records r WHERE r.run_id = p.run_id AND r.account_id = p.account_id) AS n_records,
         (SELECT count(*) FROM work w JOIN answers a ON a.run_id = w.run_id AND a.account_id = w.account_id
            AND a.id = w.id AND NOT a.is_series AND a.status = 200 AND a.doc IS NOT NULL
          WHERE w.run_id = p.run_id AND w.account_id = p.account_id) AS n_activity,
         (SELECT count(*) FROM work w JOIN answers a ON a.run_id = w.run_id AND a.account_id = w.account_id
            AND a.id = w.id AND a.is_series AND a.status = 200 AND a.doc IS NOT NULL
          WHERE w.run_id = p.run_id AND w.account_id = p.account_id) AS n_streams
  FROM prof p)
SELECT run_id, account_id, d.dataset,
       CAST(CASE WHEN d.dataset = 'athlete' THEN CASE WHEN ok THEN 1 ELSE 0 END
                 WHEN NOT ok THEN 0
                 WHEN d.dataset IN ('activities', 'ids') THEN n_records
                 WHEN d.dataset = 'activity' THEN n_activity ELSE n_streams END AS BIGINT) AS n
FROM n CROSS JOIN (VALUES ('athlete'), ('activities'), ('ids'), ('activity'), ('streams')) d(dataset)
"""

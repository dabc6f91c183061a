"""The activity-listing walk replayed from the response log.

A client pages through '/athlete/activities' with page = 1, 2, ... and stops
at the first page that is missing, failed, not a JSON array, or empty.  Only
pages before that ending page contribute records; a run that ends on an empty
array is complete, any other ending leaves the account incomplete.

The walk is computed set-wise: the ending page of every (run, account) is the
smaller of its first bad page and its first missing page number, both found
with aggregations and an anti-join over page numbers, so a very active
account never forms a single ordered group.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.functions import jsonfn
from stridelake.operators.prefix import exclusive_prefix_sum
from stridelake.session import checkpoint_root

LISTING_ENDPOINT = "/athlete/activities"
RUN_KEY = ["run_id", "account_id"]

# Fields of a listed activity summary read by the jobs.
SUMMARY_FIELDS = "id bigint, name string, sport_type string, start_date string, distance double"


@dataclass
class ListingWalk:
    accounts: DataFrame   # run_id, account_id, end_page, complete, n_pages, per_page, listed_at (of page 1)
    pages: DataFrame      # run_id, account_id, page, n, response_id, offset  (pages before the end)
    records: DataFrame    # run_id, account_id, page, pos, ordinal, record (JSON text), fields


def listing_pages(log: DataFrame) -> DataFrame:
    """Final answer of every numbered listing page: run, account, page, status, n, per_page, response_id.

    A page number identifies the listing request of a run and account, so the
    final attempt is taken per page in one aggregation straight from the log
    (logged copies are identical and fall away).  Only small facts travel
    through the aggregation: the element count is taken from the body before
    it, and bodies are fetched later for the pages that are actually used.
    """
    pages = (log.where(F.col("endpoint") == LISTING_ENDPOINT)
             .select(*RUN_KEY,
                     F.try_element_at("params", F.lit("page")).try_cast("int").alias("page"),
                     F.try_element_at("params", F.lit("per_page")).try_cast("int").alias("per_page"),
                     "attempt", "requested_at", "response_id", "status",
                     jsonfn.array_length("body").alias("n")))
    return (pages.groupBy(*RUN_KEY, "page")
            .agg(F.max_by(F.struct("status", "n", "per_page", "response_id", "requested_at"),
                          F.struct("attempt", "requested_at", "response_id")).alias("p"))
            .select(*RUN_KEY, "page", "p.status", "p.n", "p.per_page", "p.response_id", "p.requested_at"))


def response_bodies(log: DataFrame, chosen: DataFrame) -> DataFrame:
    """``chosen`` (with a response_id column) plus the body of that response, once per response."""
    bodies = log.select("response_id", "body").join(chosen.select("response_id").distinct(), "response_id",
                                                    "left_semi")
    return chosen.join(bodies.dropDuplicates(["response_id"]), "response_id", "left")


def walk_listing(log: DataFrame, pages: DataFrame | None = None) -> ListingWalk:
    """Replay the listing walk of every (run, account) found in ``log``.

    The page table (one small row per listing page) is checkpointed once,
    because the walk reads it several times.
    """
    checkpoint_root(log.sparkSession)
    pages = (pages if pages is not None else listing_pages(log)).checkpoint()
    meta = pages.select(*RUN_KEY, "page", "per_page", "requested_at",
                        ((F.col("status") == 200) & F.coalesce(F.col("n") > 0, F.lit(False))).alias("ok"),
                        F.coalesce((F.col("status") == 200) & (F.col("n") == 0), F.lit(False)).alias("empty"))
    numbered = meta.where(F.col("page") >= 1)
    summary = meta.groupBy(*RUN_KEY).agg(
        F.min(F.when((F.col("page") >= 1) & ~F.col("ok"), F.col("page"))).alias("first_bad"),
        F.max(F.when(F.col("page") == 1, F.col("per_page"))).alias("per_page"),
        F.max(F.when(F.col("page") == 1, F.col("requested_at"))).alias("listed_at"))
    candidates = (numbered.select(*RUN_KEY, (F.col("page") + 1).alias("page"))
                  .unionByName(summary.select(*RUN_KEY, F.lit(1).alias("page"))))
    first_missing = (candidates.join(numbered.select(*RUN_KEY, "page"), [*RUN_KEY, "page"], "left_anti")
                     .groupBy(*RUN_KEY).agg(F.min("page").alias("first_missing")))
    ends = (summary.join(first_missing, RUN_KEY, "left")
            .withColumn("end_page", F.least("first_bad", "first_missing")))
    end_empty = (numbered.where("empty").select(*RUN_KEY, F.col("page").alias("end_page"))
                 .withColumn("complete", F.lit(True)))
    acc = (ends.join(end_empty, [*RUN_KEY, "end_page"], "left")
           .select(*RUN_KEY, "end_page", F.coalesce("complete", F.lit(False)).alias("complete"),
                   (F.col("end_page") - 1).cast("bigint").alias("n_pages"), "per_page", "listed_at"))
    before = (pages.join(ends.select(*RUN_KEY, "end_page"), RUN_KEY)
              .where((F.col("page") >= 1) & (F.col("page") < F.col("end_page")))
              .select(*RUN_KEY, "page", "n", "response_id"))
    before = exclusive_prefix_sum(before, RUN_KEY, "page", "n", "offset")
    records = (response_bodies(log.where(F.col("endpoint") == LISTING_ENDPOINT), before)
               .select(*RUN_KEY, "page", "offset", F.posexplode(jsonfn.elements("body")).alias("pos", "record"))
               .withColumn("ordinal", (F.col("offset") + F.col("pos") + 1).cast("bigint"))
               .withColumn("f", jsonfn.fields("record", SUMMARY_FIELDS))
               .select(*RUN_KEY, F.col("page").cast("int").alias("page"), F.col("pos").cast("int").alias("pos"),
                       "ordinal", "record", "f.*"))
    return ListingWalk(accounts=acc, pages=before, records=records)


def worklists(walk: ListingWalk) -> DataFrame:
    """Distinct integer activity ids listed per (run, account)."""
    return walk.records.where(F.col("id").isNotNull()).select(*RUN_KEY, "id").distinct()

"""Interleave sources block by block in the proportion of their target weights.

Pfair scheduling: with weight w, the i-th block of a source may not start before
slot floor((i-1)/w) and must be placed before slot ceil(i/w); giving each slot to
the earliest deadline among the blocks already released keeps every source less
than one block away from its share at any point of the stream.

Weights are whole shares, so the schedule repeats after as many slots as there
are shares.  One such frame is scheduled for each set of sources that still have
blocks; all documents then find their slot by joins.  When a source ends, the
others go on in proportion to their own shares.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from stridelake.llm.storage import written

BLOCK_ROWS = 100
FRAME = 1000
GROUP_ROWS = 20_000


def target_shares(sizes: DataFrame, exponent: float = 0.5, frame: int = FRAME) -> DataFrame:
    """Add ``share``: weights that grow as a power of the source's ``n_rows``, in about ``frame`` whole parts."""
    total = sizes.agg(F.sum(F.pow("n_rows", F.lit(exponent)))).first()[0] or 1.0
    return sizes.withColumn("share", F.greatest(F.lit(1), F.round(F.pow("n_rows", F.lit(exponent)) * frame / total)).cast("int"))


def frame_order(live: Column) -> Column:
    """Slots of one frame as (source number, which of its blocks), for ``live`` sources with a ``share`` each."""
    slots = F.aggregate(live, F.lit(0), lambda total, source: total + source["share"])
    start = F.struct(F.transform(live, lambda _: F.lit(0)).alias("placed"),
                     F.array().cast("array<struct<source:int,nth:int>>").alias("order"))

    def place(state: Column, slot: Column) -> Column:
        def due(source: Column, i: Column) -> Column:
            done = F.get(state["placed"], i)
            released = F.floor(done * slots / source["share"]) <= slot
            return F.when(released & (done < source["share"]),
                          F.struct(F.ceil((done + 1) * slots / source["share"]).alias("deadline"), i.alias("source")))

        def give(chosen: Column, one: Column) -> Column:
            return F.struct(F.transform(state["placed"], lambda n, i: F.when(i == one, n + 1).otherwise(n)).alias("placed"),
                            F.concat(state["order"], F.array(F.struct(one.alias("source"),
                                                                      F.get(state["placed"], one).alias("nth")))).alias("order"))

        first = F.array_min(F.transform(live, due))["source"]
        return give(state, first)

    return F.aggregate(F.sequence(F.lit(0), slots - 1), start, place, lambda state: state["order"])


def block_slots(sources: DataFrame, block_rows: int) -> DataFrame:
    """(``source_key``, ``nth``, ``until``, ``slot``, ``frame_slots``, ``from``, ``base``): the places in each kind of frame.

    ``sources`` has one row per source, few enough for one row to list them all.
    """
    blocks = F.ceil(F.col("n_rows") / block_rows)
    ends = sources.withColumn("frames", F.ceil(blocks / F.col("share")).cast("bigint"))
    listed = F.sort_array(F.collect_list(F.struct("source_key", "share", "frames")))
    kinds = (ends.agg(listed.alias("all"))
             .select("all", F.explode(F.array_sort(F.array_distinct(F.transform("all", lambda s: s["frames"])))).alias("until"))
             .withColumn("live", F.filter("all", lambda s: s["frames"] >= F.col("until")))
             .withColumn("order", frame_order(F.col("live"))))
    by_end = Window.orderBy("until")
    timed = (kinds.withColumn("from", F.coalesce(F.lag("until").over(by_end), F.lit(0)))
             .withColumn("frame_slots", F.size("order").cast("bigint"))
             .withColumn("base", F.sum((F.col("until") - F.col("from")) * F.col("frame_slots")).over(by_end)
                         - (F.col("until") - F.col("from")) * F.col("frame_slots")))
    return (timed.select("live", "until", "from", "frame_slots", "base", F.posexplode("order").alias("slot", "place"))
            .select(F.get("live", F.col("place.source"))["source_key"].alias("source_key"), F.col("place.nth").alias("nth"),
                    "until", "slot", "frame_slots", "from", "base"))


def mixed(docs: DataFrame, shares: dict[str, int] | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """All documents with their place in the mix: ``mix_slot`` (of the block) and ``mix_place`` (inside the block).

    ``shares`` gives whole target weights by source; a source it lacks counts 1.  Without it weights follow the square
    root of the sources' sizes.  A null source is a source of its own; which documents share a block follows a
    hash of id and text, so repeated rows lie together.  Columns of the input named like a result are replaced.
    """
    names = [c for c in docs.columns if c.lower() not in ("mix_slot", "mix_place")]
    rows = docs.select(F.struct(*names).alias("row"), F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key"),
                       F.xxhash64("doc_id", "text").alias("draw"))
    total = docs.count()
    groups = max(1, math.ceil(total / GROUP_ROWS))
    rows = rows.withColumn("part", F.pmod("draw", F.lit(groups)))
    parts = written(rows.groupBy("source_key", "part").agg(F.count("*").alias("n_part")), "parts")
    sizes = parts.groupBy("source_key").agg(F.sum("n_part").alias("n_rows"))
    if shares is None:
        sources = target_shares(sizes)
    else:
        given = F.create_map(*[F.lit(x) for k, v in shares.items() for x in ("=" + k, v)]) if shares else F.lit(None)
        sources = sizes.withColumn("share", F.coalesce(given[F.col("source_key")] if shares else F.lit(None), F.lit(1)).cast("int"))
    sources = written(sources, "sources")
    places = written(block_slots(sources, block_rows), "places")

    # every part of a source covers a run of its blocks: list their slots beside the part
    before = Window.partitionBy("source_key").orderBy("part")
    ends = places.groupBy("source_key").agg(F.array_sort(F.collect_set("until")).alias("ends"))
    runs = (parts.withColumn("first", F.sum("n_part").over(before) - F.col("n_part"))
            .join(sources.select("source_key", "share"), "source_key").join(ends, "source_key")
            .select("source_key", "part", "first", "share", "ends", F.explode(F.sequence(
                F.floor(F.col("first") / block_rows), F.floor((F.col("first") + F.col("n_part") - 1) / block_rows))).alias("block"))
            .withColumn("frame", F.floor(F.col("block") / F.col("share")))
            .withColumn("nth", (F.col("block") % F.col("share")).cast("int"))
            .withColumn("until", F.array_min(F.filter("ends", lambda end: end > F.col("frame"))))
            .join(places, ["source_key", "nth", "until"])
            .withColumn("at", F.col("base") + (F.col("frame") - F.col("from")) * F.col("frame_slots") + F.col("slot"))
            .groupBy("source_key", "part").agg(F.first("first").alias("first"),
                                               F.map_from_entries(F.collect_list(F.struct("block", "at"))).alias("slots")))
    inside = Window.partitionBy("source_key", "part").orderBy("draw")
    rank = F.col("first") + F.row_number().over(inside) - 1
    return (rows.join(written(runs, "runs"), ["source_key", "part"]).withColumn("rank", rank)
            .select("row.*", F.col("slots")[F.floor(F.col("rank") / block_rows)].alias("mix_slot"),
                    (F.col("rank") % block_rows).cast("int").alias("mix_place")))


def in_mixed_order(docs: DataFrame, shares: dict[str, int] | None = None) -> DataFrame:
    """The documents sorted into the mixed stream, ready to be written as training shards."""
    return mixed(docs, shares).orderBy("mix_slot", "mix_place")


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document in a stream that mixes all sources to square-root weights."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return mixed(docs).select("doc_id", "source", "mix_slot", "mix_place")

"""Near-duplicate groups by SimHash fingerprints, compared bit plane by bit plane.

Each text becomes a 64-bit fingerprint, the majority vote of its shingle
hashes.  Equal fingerprints collapse to one row first.  Two fingerprints within
the radius must agree in at least one of ``radius + 1`` bit blocks, so rows meet
only where a block prefix is equal.  The prefix gets longer as the table grows,
which keeps meeting places near ``CHUNK`` rows; a place that still overflows (many
near copies) is cut into chunks, and each pair of chunks becomes a task of its own.

At a meeting place the fingerprints are stored vertically, one packed row of
lanes per bit.  The distances of 64 lanes grow together in carry-save counters,
and words whose lanes have all left the radius are abandoned.  Only links to the
smallest fingerprint of each local group leave the task, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.llm.components import component_labels
from stridelake.llm.storage import written

CHUNK = 4096
BITS = 64
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes | None, shingle: int = 3, seed: int = 42) -> int:
    """Signed 64-bit SimHash of UTF-8 text; 0 for null or wordless text."""
    words = (text or b"").lower().split()  # of bytes, both treat ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(e + 1 for e in ends[:-1])]
    last = ends[shingle - 1:] or ends[-1:]
    hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], seed) for s, e in zip(starts, last)], dtype=">u8")
    votes = np.zeros(BITS, dtype=np.int64)
    for part in range(0, len(hashes), 8192):
        rows = hashes[part:part + 8192].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(rows, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes)).view(">i8")[0])


def simhash(text: Column, shingle: int = 3, seed: int = 42) -> Column:
    """The fingerprint of a string column as a bigint."""
    @F.pandas_udf("bigint")
    def of(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series([fingerprint(t, shingle, seed) for t in texts], dtype="int64")
    return of(text.cast("binary"))


def bit_planes(values: np.ndarray) -> np.ndarray:
    """64 rows of packed lanes: bit j of row p is bit p of value j; the last word is padded with zeros."""
    lanes = np.zeros((-(-len(values) // 64) * 64, 8), dtype=np.uint8)
    lanes[:len(values)] = values.astype(">i8").view(np.uint8).reshape(-1, 8)
    packed = np.packbits(np.unpackbits(lanes, axis=1).T, axis=1, bitorder="little")
    return np.ascontiguousarray(packed).view(np.uint64)


def within_radius(values: np.ndarray, radius: int) -> np.ndarray:
    """Packed matrix of who lies within ``radius`` bits of whom; row i, lane j."""
    n = len(values)
    planes = bit_planes(values)
    flips = np.where(np.unpackbits(values.astype(">i8").view(np.uint8).reshape(-1, 8), axis=1).T == 1, ALL, np.uint64(0))
    counters = max(1, radius.bit_length())
    start = (1 << counters) - 1 - radius  # the counters overflow exactly when the radius is passed
    near = np.zeros((n, planes.shape[1]), dtype=np.uint64)
    for first in range(0, n, 256):
        rows = np.arange(first, min(n, first + 256))
        query, word = (x.ravel() for x in np.meshgrid(rows, np.arange(planes.shape[1]), indexing="ij"))
        sums = [np.full(len(query), ALL if start >> k & 1 else 0, dtype=np.uint64) for k in range(counters)]
        gone = np.zeros(len(query), dtype=np.uint64)
        for bit in range(BITS):
            carry = planes[bit][word] ^ flips[bit][query]
            for k in range(counters):
                sums[k], carry = sums[k] ^ carry, sums[k] & carry
            gone |= carry
            if bit % 8 == 7 and bit >= 15:
                live = np.flatnonzero(gone != ALL)
                if len(live) < 0.7 * len(gone):
                    query, word, gone = query[live], word[live], gone[live]
                    sums = [s[live] for s in sums]
        near[query, word] = ~gone
    if n % 64:
        near[:, -1] &= np.uint64((1 << n % 64) - 1)
    return near


def local_links(values: np.ndarray, radius: int) -> np.ndarray:
    """For each distinct value, the smallest value that links within the radius reach from it."""
    values = np.sort(values)
    near = within_radius(values, radius)
    reached = values.copy()
    open_lanes = np.unpackbits(near.view(np.uint8), axis=1, bitorder="little", count=len(values)).sum(axis=1) > 1
    for i in np.flatnonzero(open_lanes):
        if not open_lanes[i]:
            continue
        group, new = np.zeros(near.shape[1], dtype=np.uint64), np.array([i])
        while len(new):
            grown = group | np.bitwise_or.reduce(near[new], axis=0)
            new = np.flatnonzero(np.unpackbits((grown & ~group).view(np.uint8), bitorder="little", count=len(values)))
            group = grown
        members = np.flatnonzero(np.unpackbits(group.view(np.uint8), bitorder="little", count=len(values)))
        reached[members], open_lanes[members] = values[i], False
    return np.stack([values, reached])


def links(prints: DataFrame, radius: int, chunk: int = CHUNK) -> DataFrame:
    """Links (``a``, ``b``) that connect the distinct fingerprints ``fp`` exactly as all pairs within the radius do."""
    blocks, width = radius + 1, BITS // (radius + 1)
    prefix = min(width, max(0, math.ceil(math.log2(max(1, prints.count()) / chunk))))
    places = F.array(*[F.struct(F.lit(i).alias("block"), F.shiftrightunsigned("fp", BITS - i * width - prefix)
                                .bitwiseAND((1 << prefix) - 1).alias("key")) for i in range(blocks)])
    meeting = prints.select("fp", F.inline(places))
    # at most (radius + 1) * 2^16 rows, and only those that overflow
    sizes = (meeting.groupBy("block", "key").count().where(F.col("count") > 2 * chunk)
             .select("block", "key", F.ceil(F.col("count") / chunk).cast("int").alias("chunks")))
    own = F.pmod(F.xxhash64("fp"), F.col("chunks")).cast("int")
    other = F.explode(F.when(F.col("chunks").isNull(), F.array(F.lit(0)))
                      .otherwise(F.filter(F.sequence(F.lit(0), F.col("chunks") - 1), lambda c: c != own)))
    dealt = (meeting.join(F.broadcast(sizes), ["block", "key"], "left")
             .select("fp", "block", "key", F.coalesce(own, F.lit(0)).alias("own"), other.alias("other")))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        value, least = local_links(group["fp"].to_numpy(), radius)
        return pd.DataFrame({"a": value, "b": least})[value != least]

    return (dealt.groupBy("block", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
            .applyInPandas(compare, "a bigint, b bigint"))


def near_duplicates(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Class (``label``) and smallest reachable ``doc_id`` (``component_id``) of each ``fp`` in (``doc_id``, ``fp``).

    Null ids link like any other row but are never a component's id.
    """
    distinct = written(prints.groupBy("fp").agg(F.min("doc_id").alias("least_id")), "fingerprints")
    labels = component_labels(links(distinct, radius))
    labelled = written(distinct.join(labels.withColumnRenamed("node", "fp"), "fp", "left")
                       .withColumn("label", F.coalesce("label", "fp")), "labels")
    ids = written(labelled.groupBy("label").agg(F.min("least_id").alias("component_id")), "components")
    return written(labelled.join(ids, "label").select("fp", "label", "component_id"), "classes")


def simhash_classes(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, its ``fingerprint`` in hex and the ``component_id`` of its near copies.

    Null, empty and wordless texts have fingerprint zero and link like any other; repeated rows stay repeated;
    other columns are ignored; an empty table gives an empty result.
    """
    prints = written(docs.select("doc_id", simhash(F.col("text"), shingle).alias("fp")), "prints")
    return (prints.join(near_duplicates(prints, radius), "fp")
            .select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"))


def keep_one_per_class(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """The documents, all columns kept, with one row left of each near-duplicate class.

    The row with the smallest ``doc_id`` stays, or any row of a class that has no ids.
    """
    rows = docs.select(F.struct("*").alias("row"), "doc_id", simhash(F.col("text"), shingle).alias("fp"))
    prints = written(rows.select("doc_id", "fp"), "prints")
    identity = F.concat_ws(":", "fp", "doc_id").alias("identity")
    kept = (prints.join(near_duplicates(prints, radius), "fp").groupBy("label")
            .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "fp")).alias("first"))
            .select("first.*").select(identity))
    return (rows.select("row", identity).join(written(kept, "kept"), "identity", "left_semi")
            .dropDuplicates(["identity"]).select("row.*"))


def simhash_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class of every document: 3-word shingles, at most 3 differing bits."""
    return simhash_classes(spark.read.parquet(f"{root}/documents.parquet"))

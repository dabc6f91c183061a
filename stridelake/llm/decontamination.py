"""Find benchmark passages inside documents, small edits included.

By the q-gram lemma, a passage of m characters found with at most k edits shares
at least m - q + 1 - k*q of its q-grams with that region, all on neighbouring
diagonals (text position minus passage position).  A document is first scanned
for stretches dense in benchmark q-grams; only there are q-grams counted per
passage in overlapping diagonal bands, and only bands that reach the bound are
aligned.  Neither filter can lose a passage within its edit budget.

Upper and lower case of a letter count as the same, in every script, and every blank as a space.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Q = 12
EDIT_SHARE = 0.05
BLOCK_CHARS = 4_000_000
TILE = 64
SLOTS = 22  # bits of the q-gram presence table
CASED = 0x1F000  # no letter from here on has a case
FOUND = "array<struct<item_id:bigint,start:int,end:int,edits:int,shared:int>>"


def plain(char: str) -> str:
    """What stands for all cases of a letter, or for all blanks; several characters where capitals need them (ß, SS)."""
    return " " if char in "\t\n\v\f\r" else char.upper().casefold().replace("i\u0307", "i")


PLAIN = np.tile(np.arange(0x110000, dtype=np.uint32), (3, 1))  # first, second and third character of the plain form
WIDTH = np.ones(0x110000, dtype=np.int8)
for code in range(CASED):
    form = plain(chr(code))
    PLAIN[:len(form), code] = [ord(c) for c in form]
    WIDTH[code] = len(form)


def code_points(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Normalised UTF-8 text as code points, and for each the place of its character in the original."""
    codes = np.frombuffer(text.decode("utf-8", "replace").encode("utf-32-le"), dtype=np.uint32)
    places, widths = np.arange(len(codes)), WIDTH[codes]
    if widths.max(initial=1) == 1:
        return PLAIN[0][codes], places
    places = np.repeat(places, widths)
    part = np.arange(len(places)) - (np.cumsum(widths) - widths)[places]
    return PLAIN[part, codes[places]], places


def gram_hashes(codes: np.ndarray) -> np.ndarray:
    """A 32-bit hash of every q-gram: those of its first, middle and last third combined."""
    thirds = _rolled(codes, 1, Q // 3)
    hashes = _rolled(thirds, Q // 3, 3)
    return hashes ^ (hashes >> np.uint32(15))


def _rolled(values: np.ndarray, step: int, count: int) -> np.ndarray:
    """Polynomial of ``count`` values that lie ``step`` apart, for every start."""
    n = max(0, len(values) - step * (count - 1))
    total = values[:n].copy()
    for k in range(1, count):
        total *= np.uint32(0x9E3779B1 + 2 * step)
        total += values[k * step:k * step + n]
    return total


def band_distance(item: np.ndarray, text: np.ndarray, first: int, width: int, budget: int) -> tuple[int, int]:
    """Fewest edits, and the text end, of ``item`` aligned inside ``width`` diagonals from ``first``; or budget + 1."""
    padded = np.full(len(item) + width, 0xFFFFFFFF, dtype=np.uint32)
    low, high = max(0, first), min(len(text), first + len(padded))
    padded[low - first:high - first] = text[low:high]
    steps = np.arange(width)
    cost = np.zeros(width, dtype=np.int64)
    for i, char in enumerate(item):
        aligned = cost + (padded[i:i + width] != char)
        np.minimum(aligned[:-1], cost[1:] + 1, out=aligned[:-1])
        cost = np.minimum.accumulate(aligned - steps) + steps
        if cost.min() > budget:
            return budget + 1, 0
    best = int(cost.argmin())
    return int(cost[best]), first + len(item) + best


class PassageIndex:
    """Q-grams of a block of passages, given as (id, UTF-8 text); shorter than q characters means never found."""

    def __init__(self, passages: list[tuple[int, bytes]]) -> None:
        self.items = [(i, c) for i, c in ((i, code_points(t)[0]) for i, t in passages) if len(c) >= Q]
        sizes = np.array([len(c) for _, c in self.items], dtype=np.int64)
        # the budget never exceeds what the lemma can still tell from chance
        self.edits = np.minimum((EDIT_SHARE * sizes).astype(np.int64), (sizes - Q) // Q)
        self.bound = sizes - Q + 1 - self.edits * Q
        hashes = [gram_hashes(c) for _, c in self.items] or [np.zeros(0, np.uint32)]
        owner = np.repeat(np.arange(len(self.items)), [len(h) for h in hashes][:len(self.items)])
        place = np.concatenate([np.arange(len(h)) for h in hashes])
        grams = np.concatenate(hashes)
        order = np.argsort(grams, kind="stable")
        self.grams, self.owner, self.place = grams[order], owner[order], place[order]
        self.present = np.zeros(1 << SLOTS, dtype=bool)
        self.present[self.grams >> np.uint32(32 - SLOTS)] = True
        tiles = -(-(sizes + self.edits) // TILE) + 1
        self.dense = int((-(-self.bound // tiles)).min()) if len(sizes) else 0

    def find(self, text: bytes | None) -> list[dict]:
        """Passages found in a text, with code-point positions and the edits between them."""
        if not text or not self.items:
            return []
        codes, places = code_points(text)
        hashes = gram_hashes(codes)
        if not len(hashes):
            return []
        hit = self.present[hashes >> np.uint32(32 - SLOTS)]
        if np.add.reduceat(hit, np.arange(0, len(hit), TILE), dtype=np.int64).max() < self.dense:
            return []
        at = np.flatnonzero(hit)
        low, high = (np.searchsorted(self.grams, hashes[at], side) for side in ("left", "right"))
        counts = high - low
        posting = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        owner, diagonal = self.owner[posting], np.repeat(at, counts) - self.place[posting]
        band = diagonal // (self.edits[owner] + 1)
        key = np.concatenate([owner * (1 << 40) + band, owner * (1 << 40) + band - 1])
        bands, shared = np.unique(key + (1 << 39), return_counts=True)
        owner, band = bands >> 40, (bands & ((1 << 40) - 1)) - (1 << 39)
        kept = shared >= self.bound[owner]
        found: list[dict] = []
        for i, b, n in zip(owner[kept].tolist(), band[kept].tolist(), shared[kept].tolist()):
            item_id, item = self.items[i]
            budget = int(self.edits[i])
            edits, end = band_distance(item, codes, b * (budget + 1), 2 * (budget + 1), budget)
            if edits > budget:
                continue
            one = {"item_id": item_id, "start": max(0, end - len(item)), "end": end, "edits": edits, "shared": n}
            last = found[-1] if found else None
            if last and last["item_id"] == item_id and end - last["end"] <= 2 * (budget + 1):  # overlapping bands
                found[-1] = min(last, one, key=lambda x: x["edits"])
            else:
                found.append(one)
        return [one | {"start": int(places[one["start"]]), "end": int(places[min(one["end"], len(places)) - 1]) + 1} for one in found]


def passage_finders(benchmark: DataFrame) -> list:
    """Functions from a text column to its matches, one for each bounded block of benchmark passages.

    Null passages and those shorter than q characters are never found; repeated rows count once.
    """
    blocks: list[list] = [[]]
    size = 0
    passages = benchmark.select("item_id", F.col("text").cast("binary").alias("text")).where("text is not null").distinct()
    for item_id, text in passages.toLocalIterator():
        size += len(text)
        if size > BLOCK_CHARS and blocks[-1]:
            blocks.append([])
            size = len(text)
        blocks[-1].append((item_id, bytes(text)))
    return [_finder(block) for block in blocks]


def _finder(passages: list):
    @F.pandas_udf(FOUND)
    def find(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = PassageIndex(passages)
        for texts in parts:
            yield pd.Series([index.find(t) for t in texts], dtype=object)
    return lambda text: find(text.cast("binary"))


def contaminated_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per benchmark passage found in a document: ``doc_id``, ``item_id``, code-point span, edits, shared q-grams.

    Clean, empty and null texts give no row; repeated documents are each reported; other columns are ignored.
    """
    return reduce(DataFrame.union, [docs.select("doc_id", F.inline(find(F.col("text")))) for find in passage_finders(benchmark)])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark passage is found, all columns kept."""
    clean: Column = reduce(Column.__and__, [F.size(find(docs["text"])) == 0 for find in passage_finders(benchmark)])
    return docs.where(clean)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark passage found in the documents."""
    return contaminated_passages(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))

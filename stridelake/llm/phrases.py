"""Fixed phrases of each language: word sequences that occur together more often than their parts suggest.

Every block of texts is turned into windows of up to four words.  Sorted, they form a weighted acyclic
automaton: windows with an equal beginning share its states, and a state's weight is the number of windows
through it, which is the count of the n-gram that leads there.  The automata are cut into ranges by the hash
of each n-gram, so that no common word or pair gathers in one task, and the pieces of one range are united by
adding weights.  What is frequent enough is small; joins then look up the parts of each phrase.

No phrase is more frequent than its words and pairs.  A first round therefore adds up short checksums of these and
tells each block which of its own may be frequent; the automata only follow those.
"""

from __future__ import annotations

import math
import pickle
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridelake.llm.storage import written

LONGEST = 4  # words of a phrase
BLOCK_BYTES = 3 << 20  # text that one automaton is built from
RANGE_BYTES = 8 << 20  # text behind the n-grams that one task unites
# Few blocks to a row group, since whole groups are held in memory when blocks are written and read.
BLOCK_FILES = {"parquet.block.size": str(8 << 20), "parquet.page.size.row.check.min": "1", "parquet.page.size.row.check.max": "4"}
PIECE_ENDS, BLANKS = b".,;:!?\n\x0b\x0c\r", b" \t"

_KIND = np.zeros(256, np.uint8)
_KIND[list(BLANKS)], _KIND[list(PIECE_ENDS)] = 1, 2
_PIECE_END = re.compile(b"[" + re.escape(PIECE_ENDS) + b"]")


def coded_words(text: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of a text; of every word in order its number among them, from 1, and its piece."""
    kind = _KIND[np.frombuffer(text, np.uint8)]
    inside = np.zeros(len(kind) + 2, bool)
    inside[1:-1] = kind == 0
    edges = np.flatnonzero(inside[1:] != inside[:-1]).astype(np.int32)
    if not len(edges):
        return pa.array([], pa.binary()), np.zeros(0, np.int32), np.zeros(0, np.int64)
    # the edges delimit words and what lies between them, in turn
    spans = pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(text)])
    coded = spans.dictionary_encode()
    return (coded.dictionary, coded.indices.to_numpy()[::2] + 1,
            np.searchsorted(np.flatnonzero(kind == 2), edges[::2]))


def _sorted_rows(labels: list[np.ndarray]) -> np.ndarray:
    first, second = (a.astype(np.int64) << 32 | b for a, b in (labels[:2], labels[2:]))
    return np.lexsort((second, first))


def _runs(rows: list[np.ndarray]) -> np.ndarray:
    """Where a new value begins in sorted columns."""
    new = np.ones(len(rows[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in rows])
    return np.flatnonzero(new)


def count_automaton(codes: np.ndarray, linked: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """N-grams over linked words, as LONGEST columns of word numbers padded with 0, and their counts.

    ``linked`` tells of every word but the last whether a phrase may go on to the next.
    """
    window, go_on = [codes], np.ones(len(codes), bool)
    for k in range(1, LONGEST):
        following = np.zeros_like(codes)
        go_on = go_on[:-1] & linked[k - 1:]
        following[:-k] = np.where(go_on, codes[k:], 0)
        window.append(following)
    order = _sorted_rows(window)
    window = [column[order] for column in window]
    states, weights = [], []
    for depth in range(1, LONGEST + 1):
        at = _runs(window[:depth])
        weight, real = np.diff(at, append=len(codes)), window[depth - 1][at] != 0
        at = at[real]
        states.append([c[at] if k < depth else np.zeros(len(at), np.int32) for k, c in enumerate(window)])
        weights.append(weight[real])
    return [np.concatenate(c) for c in zip(*states)], np.concatenate(weights)


def _small(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


class Block:
    """A text's words, and its distinct words and pairs by the range of their hash."""

    def __init__(self, text: bytes, ranges: int) -> None:
        self.words, self.codes, piece = coded_words(text)
        self.digests = np.array([0, *map(xxhash.xxh64_intdigest, self.words.to_pylist())], np.uint64)
        self.ranges = ranges
        n = len(self.codes)
        self.linked = piece[1:] == piece[:-1]  # words of one piece
        keys = np.zeros(n + len(self.linked), np.int64)  # all words, then all pairs
        keys[:n] = self.codes
        keys[n:] = self.codes[:-1]
        keys[n:] <<= 32
        keys[n:] |= self.codes[1:]
        keys[n:] *= self.linked
        keys, place, counts = np.unique(keys, return_inverse=True, return_counts=True)
        self.place = place.astype(np.int32)
        mixed = self.mixed([keys >> 32, keys & 0xFFFFFFFF])
        home = self.home(mixed)
        self.order = np.argsort(home, kind="stable")
        self.checks, self.counts = mixed.astype(np.uint32)[self.order], counts[self.order]
        self.starts = np.searchsorted(home[self.order], np.arange(ranges + 1))

    def mixed(self, labels: list[np.ndarray]) -> np.ndarray:
        mixed = np.zeros(len(labels[0]), np.uint64)
        for column in labels:
            mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + self.digests[column]
        return mixed

    def home(self, mixed: np.ndarray) -> np.ndarray:
        return _small((mixed >> np.uint64(32)) % np.uint64(self.ranges))

    def tallies(self) -> Iterator[tuple[int, bytes, bytes]]:
        """(range, checksums, counts) of all distinct words and pairs."""
        for k, (a, b) in enumerate(zip(self.starts, self.starts[1:])):
            if a < b:
                yield k, self.checks[a:b].tobytes(), zstandard.compress(self.counts[a:b].astype(np.uint32).tobytes(), 1)

    def cut(self, answers: dict[int, bytes]) -> Iterator[tuple[int, bytes]]:
        """The automaton in pieces: (range, packed words, n-grams and counts).  ``answers`` mark what may be frequent."""
        often = np.zeros(len(self.order), bool)
        for k, bits in answers.items():
            a, b = self.starts[k:k + 2]
            often[self.order[a:b]] = np.unpackbits(np.frombuffer(bits, np.uint8), count=b - a)
        often = often[self.place]
        n = len(self.codes)
        labels, weights = count_automaton(self.codes, often[n:] & self.linked)
        keep = (labels[1] != 0) | np.isin(labels[0], self.codes[often[:n]])
        labels, weights = [c[keep] for c in labels], weights[keep]
        home = self.home(self.mixed(labels))
        order = np.argsort(home, kind="stable")
        labels, weights, home = [c[order] for c in labels], weights[order], home[order]
        starts = np.flatnonzero(np.diff(home.astype(np.int64), prepend=-1))
        for a, b in zip(starts, [*starts[1:], len(home)]):
            used = np.zeros(len(self.words) + 1, bool)
            for column in labels:
                used[column[a:b]] = True
            used[0] = False
            renumbered = np.cumsum(used) * used
            own = b"\n".join(self.words.filter(pa.array(used[1:])).to_pylist())  # no word holds a line end
            yield int(home[a]), zstandard.compress(pickle.dumps(
                (own, [_small(renumbered[column[a:b]]) for column in labels], _small(weights[a:b]))), 1)


def frequent_bits(blocks: list[int], checks: list[bytes], counts: list[bytes], min_count: int) -> Iterator[tuple[int, bytes]]:
    """For each block of a range, a bit per checksum: whether it is frequent over all blocks."""
    lengths = [len(c) // 4 for c in checks]
    _, place = np.unique(np.frombuffer(b"".join(checks), np.uint32), return_inverse=True)
    weight = np.frombuffer(b"".join(map(zstandard.decompress, counts)), np.uint32)
    often = np.bincount(place, weights=weight)[place] >= min_count
    for block, bits in zip(blocks, np.split(often, np.cumsum(lengths)[:-1])):
        yield block, np.packbits(bits).tobytes()


def unite(parts: list[bytes], min_count: int) -> Iterator[tuple[int, bytes, int]]:
    """(size, phrase, count) of the n-grams of a range that occur often enough."""
    words, labels, weights, known = [], [], [], 0
    for part in parts:
        own, columns, counts = pickle.loads(zstandard.decompress(part))
        words.append(pa.array(own.split(b"\n"), pa.binary()))
        labels.append([np.where(c > 0, c.astype(np.int32) + known, 0) for c in columns])
        weights.append(counts.astype(np.int64))
        known += len(words[-1])
    if not words:
        return
    coded = pa.chunked_array(words).combine_chunks().dictionary_encode()
    same = np.append(np.int32(0), coded.indices.to_numpy() + 1)
    columns, weight = [same[np.concatenate(c)] for c in zip(*labels)], np.concatenate(weights)
    order = _sorted_rows(columns)
    columns = [c[order] for c in columns]
    at = _runs(columns)
    total = np.add.reduceat(weight[order], at)
    often = total >= min_count
    text = coded.dictionary
    for n, *row in zip(total[often].tolist(), *(c[at[often]].tolist() for c in columns)):
        phrase = [text[code - 1].as_py() for code in row if code]
        yield len(phrase), b" ".join(phrase), n


def _cut_text(text: bytes) -> Iterator[bytes]:
    """A long text in parts; they end where a piece ends, so no phrase is cut."""
    start = 0
    while len(text) - start > BLOCK_BYTES and (end := _PIECE_END.search(text, start + BLOCK_BYTES)):
        yield text[start:end.end()]
        start = end.end()
    yield text[start:]


def text_blocks(docs: DataFrame) -> DataFrame:
    """The texts of each language in lower case, packed into numbered blocks: compressed, with their ``size`` in bytes."""
    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, list[bytes]] = {}
        filled: dict[str, int] = {}

        def block(lang: str) -> pd.DataFrame:
            filled.pop(lang)
            text = b"\n".join(held.pop(lang)).lower()
            return pd.DataFrame({"lang": [lang], "text": [zstandard.compress(text, 1)], "size": [len(text)]})

        for frame in frames:
            for lang, text in zip(frame["lang"], frame["text"]):
                for part in _cut_text(text):
                    held.setdefault(lang, []).append(part)
                    filled[lang] = filled.get(lang, 0) + len(part)
                    if filled[lang] >= BLOCK_BYTES:
                        yield block(lang)
        for lang in list(held):
            yield block(lang)

    texts = docs.where("text is not null").select(F.coalesce("lang", F.lit("und")).alias("lang"),
                                                  F.col("text").cast("binary").alias("text"))
    packed = texts.mapInPandas(pack, "lang string, text binary, size long")
    return written(packed.withColumn("block", F.monotonically_increasing_id()), "texts", BLOCK_FILES)


def frequent_ngrams(docs: DataFrame, min_count: int) -> DataFrame:
    """(``lang``, ``size``, ``phrase``, ``n``) of all n-grams up to LONGEST words that occur ``min_count`` times or more.

    Rows of size 0 add up to the number of words of a language.
    """
    blocks = text_blocks(docs)
    ranges = max(1, math.ceil((blocks.agg(F.sum("size")).first()[0] or 0) / RANGE_BYTES))

    def tally(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, text, block in frame.itertuples(index=False):
                rows = [(lang, block, *row) for row in Block(zstandard.decompress(text), ranges).tallies()]
                yield pd.DataFrame(rows, columns=["lang", "block", "range", "checks", "counts"])

    def answer(group: pd.DataFrame) -> pd.DataFrame:
        bits = frequent_bits(group["block"].tolist(), group["checks"].tolist(), group["counts"].tolist(), min_count)
        return pd.DataFrame(list(bits), columns=["block", "bits"]).assign(range=group["range"].iloc[0])

    def automata(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, text, answers in frame.itertuples(index=False):
                block = Block(zstandard.decompress(text), ranges)
                rows = [(lang, 0, b"", len(block.codes))]
                rows += [(lang, *piece, 0) for piece in block.cut({a["range"]: a["bits"] for a in answers})]
                yield pd.DataFrame(rows, columns=["lang", "range", "part", "words"])

    def united(group: pd.DataFrame) -> pd.DataFrame:
        rows = [(0, b"", group["words"].sum()), *unite([p for p in group["part"] if p], min_count)]
        return pd.DataFrame(rows, columns=["size", "phrase", "n"]).assign(lang=group["lang"].iloc[0])

    answers = (blocks.select("lang", "text", "block").mapInPandas(tally, "lang string, block long, range long, checks binary, counts binary")
               .groupBy("lang", "range").applyInPandas(answer, "block long, bits binary, range long")
               .groupBy("block").agg(F.collect_list(F.struct("range", "bits")).alias("answers")))
    return (blocks.join(answers, "block").select("lang", "text", "answers")
            .mapInPandas(automata, "lang string, range long, part binary, words long").groupBy("lang", "range")
            .applyInPandas(united, "lang string, size int, phrase binary, n bigint")
            .withColumn("phrase", F.col("phrase").cast("string")))


def collocations(docs: DataFrame, min_count: int = 30, absorbed_percent: int = 80, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of two to four words of each language, by how much their weakest cut binds.

    ``a`` is the count of the phrase, ``l`` and ``r`` those of the two parts at that cut, ``n`` the words of the
    language and ``score`` two million times a / (l + r), rounded down.  A phrase goes if it occurs mostly inside a
    longer one: in ``absorbed_percent`` of its places or more.

    Null and empty texts have no words, a null language is ``und``, repeated rows count each time, ties rank by count
    and then by phrase; other columns are ignored, and an empty table gives no rows.
    """
    grams = written(frequent_ngrams(docs, min_count), "ngrams")
    counts = grams.where("size > 0").select("lang", "phrase", "n")
    found = grams.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))

    def part(first, length):
        return F.array_join(F.slice("words", first, length), " ")

    k = F.col("k")
    cuts = (found.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .select("lang", "phrase", "a", "k", part(F.lit(1), k).alias("left"), part(k + 1, F.col("size") - k).alias("right"))
            .join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
            .join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
            .withColumn("score", F.expr("cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r)")))
    weakest = (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
               .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    inner = (found.where("size > 2").withColumn("k", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
             .withColumn("first", F.explode(F.sequence(F.lit(1), F.col("size") - k + 1)))
             .groupBy("lang", part(F.col("first"), k).alias("phrase")).agg(F.max("a").alias("longer")))
    total = grams.where("size = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (weakest.join(inner, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < absorbed_percent * F.col("a")))
            .withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= best)
            .join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The most tightly bound phrases of each language in ``documents``."""
    return collocations(spark.read.parquet(f"{root}/documents.parquet"))

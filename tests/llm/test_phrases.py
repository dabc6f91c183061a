"""Phrases against a plain count of every n-gram."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow.parquet as pq

from stridelake.llm import phrases
from stridelake.llm.phrases import collocations
from tests.llm.conftest import documents


def plain_collocations(docs, min_count, best):
    counts, words = {}, Counter()
    for lang, text in docs:
        lang = lang or "und"
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            row = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(row)
            for n in range(1, 5):
                counts.setdefault(lang, Counter()).update(tuple(row[i:i + n]) for i in range(len(row) - n + 1))
    out = []
    for lang, f in counts.items():
        found = [p for p in f if len(p) > 1 and f[p] >= min_count]
        kept = []
        for p in found:
            inside = any(len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q))) and 100 * f[q] >= 80 * f[p]
                         for q in found)
            if not inside:
                score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                kept.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, text, left, right) in enumerate(sorted(kept)[:best], 1):
            out.append((lang, rank, text.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


def test_phrases_equal_a_plain_count(spark, monkeypatch):
    rng = random.Random(5)
    vocabulary = ["New", "york", "É", "été", "a", "b\x00", "of", "the", "日本", "x y"]
    texts = ["".join(rng.choice(vocabulary) + rng.choice([" ", " ", "  ", "\t", ", ", ".\n", "; "]) for _ in range(rng.randrange(60)))
             for _ in range(150)] + [None, "", " .,", "of the " * 300]
    rows = [(i, t, rng.choice(["en", "fr", None]), 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:5], "doc_id bigint, text string, lang string, n int").repartition(3)
    monkeypatch.setattr(phrases, "RANGE_BYTES", 5000)
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 2000)
    got = collocations(docs, min_count=5, best=40).collect()
    assert sorted(map(tuple, got)) == plain_collocations([(r[2], r[1]) for r in rows + rows[:5]], 5, 40)
    assert len(got) > 60


def test_long_texts_are_cut_between_pieces_only(monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 10)
    text = b"one two three four five, six seven eight nine. ten"
    blocks = list(phrases._cut_text(text))
    assert b"".join(blocks) == text and all(b[-1:] in b".," for b in blocks[:-1]) and len(blocks) == 3


def test_few_blocks_are_held_at_once(spark):
    words = random.Random(3)
    texts = [" ".join(f"{words.getrandbits(64):x}" for _ in range(250_000)) for _ in range(5)]  # made-up words, 4 MB a text
    blocks = phrases.text_blocks(documents(spark, texts).withColumnRenamed("source", "lang").coalesce(1))
    groups = [pq.ParquetFile(f.removeprefix("file://")).metadata for f in blocks.inputFiles()]
    held = [g.row_group(k).total_byte_size for g in groups for k in range(g.num_row_groups)]
    assert blocks.count() == 5 and len(held) > 1 and max(held) < 16 << 20


def test_tables_without_phrases(spark, no_documents):
    assert collocations(no_documents.withColumnRenamed("source", "lang")).count() == 0
    assert collocations(documents(spark, [None, "", "..", "one two"]).withColumnRenamed("source", "lang")).count() == 0

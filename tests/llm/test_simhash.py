from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from stridelake.llm.components import component_labels
from stridelake.llm.simhash import fingerprint, keep_one_per_class, links, simhash_classes, within_radius
from tests.llm.conftest import documents


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text).split()
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_values(seed, n=150):
    random.seed(seed)
    values = [random.getrandbits(64) for _ in range(n)]
    values += [v ^ 1 << random.randrange(64) ^ 1 << random.randrange(64) for v in random.choices(values, k=n)]
    return np.unique(np.array(values, dtype=np.uint64).view(np.int64))


def classes(values, radius):
    """Smallest value reachable from each, by comparing all pairs."""
    least = {int(v): int(v) for v in values}
    pairs = [(int(a), int(b)) for a in values for b in values if 0 < ((int(a) ^ int(b)) & 2**64 - 1).bit_count() <= radius]
    while any(least[a] != least[b] for a, b in pairs):
        for a, b in pairs:
            least[a] = least[b] = min(least[a], least[b])
    return least


@pytest.mark.parametrize("text", ["", "One", "one TWO", "a b c", "É a b É a b c", "x " * 500 + "y"])
def test_fingerprint_is_the_majority_of_shingle_hashes(text):
    assert fingerprint(text.encode()) & 2**64 - 1 == plain_fingerprint(text)


@pytest.mark.parametrize("radius", [0, 1, 3, 5])
def test_bit_sliced_distances(radius):
    values = near_values(radius)
    near = np.unpackbits(within_radius(values, radius).view(np.uint8), axis=1, bitorder="little", count=len(values))
    assert near.tolist() == [[((int(a) ^ int(b)) & 2**64 - 1).bit_count() <= radius for b in values] for a in values]


@pytest.mark.parametrize("chunk", [4096, 20])
def test_links_join_what_all_pairs_join(spark, chunk):
    values = near_values(9)
    edges = links(spark.createDataFrame([(int(v),) for v in values], "fp bigint"), 3, chunk)
    found = {r.node: r.label for r in component_labels(edges).collect()}
    assert {int(v): found.get(int(v), int(v)) for v in values} == classes(values, 3)


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(50)] + [(7, 7), (None, 3)]
    found = {r.node: r.label for r in component_labels(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(50)}


def test_one_document_of_each_class_stays(spark, odd_documents, no_documents):
    docs = documents(spark, ["the same text told again", "The  same text told again", "something else altogether here"])
    assert {r.doc_id: r.component_id for r in simhash_classes(docs).collect()} == {0: 0, 1: 0, 2: 2}
    assert sorted(r.doc_id for r in keep_one_per_class(docs).collect()) == [0, 2]
    kept = keep_one_per_class(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted(r.doc_id if r.doc_id is not None else -1 for r in kept.collect()) == [-1, 0, 3, 4, 5]
    assert simhash_classes(odd_documents).count() == odd_documents.count()
    assert simhash_classes(no_documents).count() == 0

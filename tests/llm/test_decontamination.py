from __future__ import annotations

import random

from stridelake.llm import decontamination
from stridelake.llm.decontamination import PassageIndex, contaminated_passages, drop_contaminated
from tests.llm.conftest import documents


def letters(n, seed):
    random.seed(seed)
    return "".join(random.choice("abcdefgh ") for _ in range(n))


def edited(text, edits, seed):
    random.seed(seed)
    chars = list(text)
    for _ in range(edits):
        at = random.randrange(len(chars))
        random.choice([lambda: chars.__setitem__(at, "z"), lambda: chars.insert(at, "y"), lambda: chars.pop(at)])()
    return "".join(chars)


def test_every_passage_within_the_edit_budget_is_found():
    passage = letters(200, 1)
    index = PassageIndex([(7, passage.encode())])
    for seed in range(150):
        around = letters(seed, seed)
        found = index.find((around + edited(passage, seed % 11, seed) + around).encode())
        assert [f["item_id"] for f in found] == [7]
        assert found[0]["edits"] <= seed % 11


def test_accented_passages_in_capitals_are_found_without_edits():
    for passage in ("où élève et forêt été à noël, señor añejo", "große straße, größer über öl", "λόγος και ήλιος", "ещё один день"):
        for one, other in ((passage, passage.upper()), (passage.upper(), passage)):
            found = PassageIndex([(7, one.encode())]).find(("Weiß " + other + " ß").encode())
            assert [(f["item_id"], f["start"], f["end"], f["edits"]) for f in found] == [(7, 5, 5 + len(other), 0)]


def test_other_text_and_distant_copies_are_left_alone():
    passage = letters(200, 1)
    index = PassageIndex([(7, passage.encode()), (8, b"short")])
    assert not index.find(letters(5000, 2).encode())
    assert not index.find((passage[:60] + letters(100, 3)).encode())
    assert not index.find(edited(passage, 60, 4).encode())
    assert not index.find(None)


def test_documents_with_passages_go(spark, odd_documents, no_documents, monkeypatch):
    passage, other = letters(90, 5), letters(120, 6)
    benchmark = spark.createDataFrame([(1, passage), (2, None), (3, ""), (4, other), (4, other)], "item_id bigint, text string")
    docs = documents(spark, [letters(300, 8), "É " + passage.upper(), passage + " \n" + passage, other]).union(odd_documents)
    for size in (decontamination.BLOCK_CHARS, 100):  # all passages together, and in blocks
        monkeypatch.setattr(decontamination, "BLOCK_CHARS", size)
        found = sorted((r.doc_id, r.item_id, r.start) for r in contaminated_passages(docs, benchmark).collect())
        assert found == [(1, 1, 2), (2, 1, 0), (2, 1, 92), (3, 4, 0)]
        kept = drop_contaminated(docs, benchmark)
        assert kept.columns == docs.columns
        assert kept.count() == docs.count() - 3
    assert drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()
    assert contaminated_passages(no_documents, benchmark).count() == 0

"""Licence scan, toxicity and token counts."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from stridelake.llm.licenses import evaluate, licence_scan, scan
from stridelake.llm.tokens import PieceCounter, token_counts
from stridelake.llm.toxicity import GRAMMAR, ToxicPatterns, toxicity_scores
from tests.llm.conftest import documents

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.mark.parametrize("expression, labels, restriction", [
    ("mit", {"mit"}, 1), ("gpl-3.0 or mit and apache-2.0", {"gpl", "mit", "apache"}, 1),
    ("(gpl-3.0 or mit) and mpl-2.0", {"gpl", "mit", "mpl"}, 2), ("gpl-2.0-only with classpath-exception-2.0", {"gpl"}, 2),
    ("mit and", {"mit"}, 1)])
def test_licence_expressions(expression, labels, restriction):
    assert evaluate(expression)[:2] == (labels, restriction)


def test_licence_phrases_and_tags():
    found = scan("É MIT,License x mit license\nSPDX-License-Identifier: (ISC OR GPL-3.0)\n".encode())
    assert found[:6] == (14, 2, 1, 4, "mit", "gpl,isc,mit") and 0 < found[6] <= 1
    assert scan(b"(SPDX-License-Identifier: (MIT")[4:] == ("", "", 0.0, None, "")
    assert scan(None)[:6] == (0, 0, None, None, "", "")


def test_long_texts_of_tags_and_insults():
    """Both scans take time in proportion to the text; a tag's expression ends with its line."""
    tags = b"SPDX-License-Identifier: MIT OR ISC; " * 100_000
    found = scan(tags + b"\nSPDX-License-Identifier: GPL-3.0\nor Apache-2.0")
    assert found[5] == "gpl,isc,mit" and found[8].count("mit or isc") == 100_000
    assert len(ToxicPatterns({"idiot": 4.0}).clauses("you idiot. " * 200_000)) == 200_000


def test_context_weighs_insults():
    patterns = ToxicPatterns({"idiot": 4.0})
    plain, addressed, negated, reported = (sum(patterns.clauses(t)) for t in (
        "an idiot", "you idiot", "not an idiot", "he said idiot"))
    assert negated < plain < addressed and reported < addressed
    assert not patterns.clauses("no such word, villaidiot")
    assert len({state for state, _ in GRAMMAR}) == 16


def test_toxicity_is_learnt_from_labels(spark, odd_documents, no_documents):
    random.seed(2)
    words = [a + b + c for a in "bdfgklmn" for b in "aeiou" for c in "rstnlm"]
    texts = [" ".join(random.choices(words, k=40) + ["zorgish", "zorgo"] * (i % 5 == 0)) for i in range(600)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)] + [(None, 1), (3, None)], "doc_id bigint, toxic int")
    rows = toxicity_scores(docs, labels).where("held_out").collect()
    assert len(rows) > 90
    assert sum(r.predicted == (r.doc_id % 5 == 0) for r in rows) / len(rows) > 0.95
    assert toxicity_scores(odd_documents, labels).count() == odd_documents.count()
    assert toxicity_scores(no_documents, labels).count() == 0


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no tokenizer file")
def test_token_counts_equal_the_library(spark, odd_documents, no_documents):
    texts = ["a<|endoftext|>b <|endoftext|>", "  x\n\n y  ", "日本語 текст ١٢٣ …“q”'s I'll", "\x1c\x1d a b ", "don't''s 12ab"]
    library = Tokenizer.from_file(TOKENIZER)
    want = [len(library.encode(t, add_special_tokens=False)) for t in texts]
    assert PieceCounter(TOKENIZER).count(texts) == want
    counted = {r.doc_id: r for r in token_counts(documents(spark, texts), TOKENIZER, limit=6).collect()}
    assert [(r.n_tokens, r.over_limit) for _, r in sorted(counted.items())] == [(n, n > 6) for n in want]
    assert token_counts(odd_documents, TOKENIZER).count() == odd_documents.count()
    assert token_counts(no_documents, TOKENIZER).count() == 0

from __future__ import annotations

import random
import re
from collections import Counter

from stridelake.llm.quality import keep_passing, mask, passes, quality_ledger, rule_ablation
from tests.llm.conftest import documents


def measured(text):
    """Plain counts: words, their characters, symbols, repeated lines, words in repeated windows."""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(covered))


def test_measurements_equal_plain_counts(spark, odd_documents):
    random.seed(5)
    texts = ["".join(random.choice(["a ", "b ", "é\n", "c d ", "# ", "\n", "a b a "]) for _ in range(n)) for n in range(60)]
    docs = documents(spark, texts).union(odd_documents)
    for r in quality_ledger(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measured(r.row.text)


def test_policy_keeps_clean_text_and_drops_junk(spark, no_documents):
    clean = " ".join(f"word{i}" for i in range(80))
    docs = documents(spark, [clean, "too short", "again and again " * 40, clean.replace(" ", " ### ")])
    kept = keep_passing(docs)
    assert kept.columns == docs.columns
    assert [r.doc_id for r in kept.collect()] == [0]
    assert keep_passing(no_documents).count() == 0


def test_ablation_counts_what_each_rule_costs(spark):
    clean = " ".join(f"word{i}" for i in range(80))
    ledger = quality_ledger(documents(spark, [clean, "short", "a a a a", clean.replace(" ", " ### ")]))
    found = {r.rule: (r.failing, r.only_this, r.kept_without) for r in rule_ablation(ledger, 2).collect()}
    bits = [r.fail_bits for r in ledger.collect()]
    for rule, (failing, alone, kept) in found.items():
        bit = mask((rule,))
        assert (failing, alone) == (sum(b & bit > 0 for b in bits), bits.count(bit))
        assert kept == sum(b & ~bit == 0 for b in bits)
    assert ledger.where(passes(2)).count() == 1

"""All credentials here are made up for the tests."""

from __future__ import annotations

import random
import string

from stridelake.llm.secrets import Automaton, joined, known_spans, redact_secrets, secret_digest, spans
from tests.llm.conftest import documents

ACCESS = "AKIA" + "0ABCDEFGHIJKLMNO"


def sample_keys(n, seed, length=24):
    random.seed(seed)
    return ["k1-" + "".join(random.choice("GHJKLM234567") for _ in range(length)) for _ in range(n)]


def test_known_forms():
    text = f'é Api_Key: "abcdef" secret: token: abcdefgh {ACCESS} ' + "0f" * 12
    assert joined(known_spans(text)) == "assign:2:18,access:44:64,hex:65:89"
    assert not known_spans("password = short AKIA123 0f0f tokens")


def test_automaton_generalises_the_format():
    automaton = Automaton(sample_keys(400, 1))
    assert len(automaton.kept) < 40
    assert all(automaton.gain(key) > 1 for key in sample_keys(50, 2))
    assert automaton.gain("the-quick-brown-fox-jumps1") < 1


def test_learnt_formats_find_unlabelled_credentials():
    key = sample_keys(1, 3)[0]
    automata = [Automaton(sample_keys(400, 1))]
    assert joined(spans(f"see {key} there", automata)) == f"format:4:{4 + len(key)}"
    assert not spans("an extraordinarily-long-word-with-1-digit and 4929963689861572", automata)


def test_random_keys_are_found_beside_labelled_ones(spark):
    random.seed(5)
    words = "the report of chapter twelve lists every long walk in 2023 with its guide and what they saw on their way home".split()
    for chars, length, prefix in ((string.ascii_letters + string.digits, 32, ""), (string.ascii_uppercase + string.digits, 32, ""),
                                  (string.ascii_letters + string.digits, 36, "ghx_")):
        keys = [prefix + "".join(random.choices(chars, k=length)) for _ in range(240)]
        texts = [" ".join(random.choices(words, k=30)) + " walks/2023/11/a-long-way-home" for _ in keys]
        docs = documents(spark, [f"{t} {'token=' if i < 200 else ''}{key}" for i, (t, key) in enumerate(zip(texts, keys))])
        rows = redact_secrets(docs).orderBy("doc_id").collect()
        masked = [r.text == f"{t} {'token=' if i < 200 else ''}[SECRET]" for i, (r, t) in enumerate(zip(rows, texts))]
        assert all(masked[:200]) and sum(masked[200:]) >= 38


def test_texts_are_masked(spark, odd_documents, no_documents):
    docs = documents(spark, [f"token = '{ACCESS}' end", "nothing here"]).union(odd_documents)
    clean = redact_secrets(docs)
    assert clean.columns == docs.columns
    rows = clean.collect()
    assert rows[0].text == "token = '[SECRET]' end" and rows[0].n_chars == len(rows[0].text)
    assert sorted(map(str, (r.text for r in rows[1:]))) == sorted(map(str, (r.text for r in docs.where("doc_id != 0 or text is null or text not like 'token%'").collect())))
    assert secret_digest(docs).count() == docs.count()
    assert secret_digest(no_documents).count() == 0

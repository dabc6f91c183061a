"""Find licence notices and identifier expressions in texts.

An Aho-Corasick automaton finds notice phrases as runs of words, and a second one
finds identifier tags.  The expression behind a tag, such as
``MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)``, goes through a
shunting-yard parser: OR leaves the choice of the least restrictive side, AND
binds to the most restrictive, WITH relaxes the licence it follows by one step.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Notice phrases as lower-case words, the label each stands for.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
MORE_PHRASES = {
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "creative commons attribution": "cc-by",
    "licensed under cc by": "cc-by",
    "licensed under cc by sa": "cc-by-sa",
    "licensed under cc by nc": "cc-by-nc",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "all rights reserved": "proprietary",
}
TAGS = ("spdx-license-identifier:", "license-expression:")
# Identifier prefixes, longest first where one begins another: label, and restriction from 0 (free) to 4 (closed).
IDENTIFIERS = {
    "mit": ("mit", 1), "apache": ("apache", 1), "bsd": ("bsd", 1), "isc": ("isc", 1), "cc0": ("cc0", 0),
    "unlicense": ("unlicense", 0), "mpl": ("mpl", 2), "lgpl": ("lgpl", 2), "agpl": ("agpl", 4), "gpl": ("gpl", 3),
    "cc-by-nc": ("cc-by-nc", 3), "cc-by-sa": ("cc-by-sa", 2), "cc-by": ("cc-by", 1),
}
UNKNOWN = 4
PRECEDENCE = {"or": 1, "and": 2, "with": 3}
TOKEN = re.compile(r"[ \t]*([()]|[a-z0-9][a-z0-9.+-]*)")
WORDS = bytes(i + 32 if 65 <= i <= 90 else i if 48 <= i <= 57 or 97 <= i <= 122 or i > 127 else 32 for i in range(256))
# What each kind of evidence leaves to doubt.
PHRASE_DOUBT, TAG_DOUBT = 0.3, 0.05


def identifier(name: str) -> tuple[str, int]:
    """Label and restriction of a licence identifier; an unknown one labels itself and counts as closed."""
    return next((IDENTIFIERS[p] for p in sorted(IDENTIFIERS, key=len, reverse=True)
                 if name == p or name.startswith(p + "-")), (name, UNKNOWN))


def evaluate(text: str, start: int = 0, stop: int | None = None) -> tuple[set[str], int, int] | None:
    """(labels, restriction, end) of the longest valid expression that begins at ``start`` of ``text``, in lower case."""
    output: list[tuple[set[str], int]] = []
    waiting: list[str] = []
    best, at, operand = None, start, True
    stop = len(text) if stop is None else stop

    def apply(values: list, operator: str) -> None:
        (right, strict), (left, first) = values.pop(), values.pop()
        values.append((left, max(0, first - 1)) if operator == "with" else
                      (left | right, (min if operator == "or" else max)(first, strict)))

    while m := TOKEN.match(text, at, stop):
        token = m[1]
        if operand and token == "(":
            waiting.append(token)
        elif operand and token not in PRECEDENCE and token != ")":
            label, strict = identifier(token.rstrip("."))
            output.append((set() if waiting[-1:] == ["with"] else {label}, strict))
            operand = False
        elif not operand and token == ")" and "(" in waiting:
            while (top := waiting.pop()) != "(":
                apply(output, top)
        elif not operand and token in PRECEDENCE:
            while waiting and waiting[-1] != "(" and PRECEDENCE[waiting[-1]] >= PRECEDENCE[token]:
                apply(output, waiting.pop())
            waiting.append(token)
            operand = True
        else:
            break
        at = m.end()
        if not operand and "(" not in waiting:
            values = list(output)
            for top in reversed(waiting):
                apply(values, top)
            best = (*values[0], at)
    return best


@cache
def _automata() -> tuple[ahocorasick.Automaton, ahocorasick.Automaton]:
    phrases, tags = ahocorasick.Automaton(), ahocorasick.Automaton()
    for phrase, label in (BASE_PHRASES | MORE_PHRASES).items():
        phrases.add_word(f" {phrase} ", (phrase, label))
    for tag in TAGS:
        tags.add_word(tag, tag)
    phrases.make_automaton()
    tags.make_automaton()
    return phrases, tags


def scan(text: bytes | None) -> tuple:
    """Word count, base phrase places with first and last word, base labels, labels, score, restriction, expressions."""
    phrases, tags = _automata()
    data = text or b""
    words = data.translate(WORDS).split()
    plain = " " + b" ".join(words).decode("latin-1") + " "  # one character per byte
    places, base, more, doubt = [], set(), {}, 1.0
    seen, index = 0, 0
    for end, (phrase, label) in phrases.iter(plain):
        start = end - len(phrase) - 1
        doubt *= PHRASE_DOUBT
        if phrase not in BASE_PHRASES:
            more[start] = label  # of phrases that begin together, the longest ends last
        else:
            index += plain.count(" ", seen, start) if start >= seen else -plain.count(" ", start, seen)
            seen = start
            places.append(index)
            base.add(label)
    labels = base | set(more.values())
    expressions, strict = [], None
    if b":" in data:
        lower, line_end = data.lower().decode("latin-1"), -1
        for end, _ in tags.iter(lower):
            if line_end < end:
                line_end = lower.find("\n", end)
                line_end = len(lower) if line_end < 0 else line_end
            if found := evaluate(lower, end + 1, line_end):
                labels |= found[0]
                strict = max(found[1], strict or 0)
                doubt *= TAG_DOUBT
                expressions.append(lower[end + 1:found[2]].strip())
    return (len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)),
            ",".join(sorted(labels)), 1.0 - doubt, strict, ", ".join(expressions))


SCANNED = ("n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, "
           "score double, restriction int, expressions string")


def licence_scan(docs: DataFrame) -> DataFrame:
    """Per document: licence phrases by word position, their labels, and what tagged expressions evaluate to.

    ``score`` is the confidence that the text states a licence.  Null and empty texts have no words and score 0;
    repeated rows are each reported; other columns are ignored.
    """
    @F.pandas_udf(SCANNED)
    def scanned(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in SCANNED.split(", ")]
        for texts in parts:
            yield pd.DataFrame([scan(t) for t in texts], columns=names, dtype=object)

    return docs.select("doc_id", scanned(F.col("text").cast("binary")).alias("found")).select("doc_id", "found.*")


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of every document."""
    return licence_scan(spark.read.parquet(f"{root}/documents.parquet"))

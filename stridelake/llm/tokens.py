"""Count the tokens of texts without tokenizing any of them as a whole.

A byte-level BPE tokenizer splits text into pre-tokens and merges inside each one
only, so a text's token count is the sum over its pre-tokens.  Every task counts
the pieces of each distinct pre-token once and joins these counts to the
pre-token frequencies of its documents; no token id is ever kept.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KNOWN = 1_000_000  # pre-tokens whose piece counts a task remembers
TOP = 0x530  # below this code point the character classes are the same in every Unicode version in use


def _span(category: str) -> str:
    """The characters of a Unicode category below TOP, for use inside a pattern's brackets."""
    return "".join(re.escape(chr(c)) for c in range(TOP) if unicodedata.category(chr(c))[0] == category)


@cache
def _fast_split() -> tuple[re.Pattern, re.Pattern]:
    """The usual byte-level BPE split for common characters, and a test for others."""
    blank, letter, digit = r"\t-\r \x85\xa0", _span("L"), _span("N")
    return (re.compile(rf"'(?:[stmd]|re|ve|ll)| ?[{letter}]+| ?[{digit}]+| ?[^{blank}{letter}{digit}]+"
                       rf"|[{blank}]+(?![^{blank}])|[{blank}]+"), re.compile(f"[^\\x00-{chr(TOP - 1)}]"))


class PieceCounter:
    """Token counts by the tokenizer of a ``tokenizers`` file whose pre-tokenizer is byte-level without prefix space."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special)) or "(?!)")
        self.pieces: dict[str, int] = {}

    def pre_tokens(self, text: str) -> list[str]:
        split, rare = _fast_split()
        if rare.search(text):
            return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        return split.findall(text)

    def count(self, texts: list[str]) -> list[int]:
        """Tokens per text; a special token written out in a text counts as one, as the library does by default."""
        special, tallies = [], []
        for text in texts:
            parts = self.special.split(text)
            special.append(len(parts) - 1)
            tallies.append(Counter(chain.from_iterable(map(self.pre_tokens, parts))))
        if len(self.pieces) > KNOWN:
            self.pieces.clear()
        new = list(set().union(*tallies).difference(self.pieces))
        for at in range(0, len(new), 10_000):
            part = new[at:at + 10_000]
            encoded = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            self.pieces.update(zip(part, map(len, encoded)))
        known = self.pieces
        return [extra + sum(known[p] * n for p, n in tally.items()) for extra, tally in zip(special, tallies)]


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """Per document: UTF-8 bytes, tokens, and whether the tokens exceed ``limit``.

    ``tokenizer`` is a file that every executor can read.  Null and empty texts have no tokens; repeated rows are
    each counted; other columns are ignored.
    """
    @F.pandas_udf("bigint")
    def counted(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = PieceCounter(tokenizer)
        for texts in parts:
            known = texts.fillna("").tolist()
            yield pd.Series(list(chain.from_iterable(counter.count(known[i:i + 500]) for i in range(0, len(known), 500))),
                            dtype="int64")

    text = F.coalesce("text", F.lit(""))
    return (docs.select("doc_id", F.octet_length(text).cast("bigint").alias("n_bytes"), counted(text).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_tokens(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Token count of every document; the default tokenizer lies in the folder named by TOKENIZER_DIR."""
    return token_counts(spark.read.parquet(f"{root}/documents.parquet"),
                        tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

"""Document quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger stores the measurements
and one bit per failed rule, so a policy is a mask: changing policy, comparing
versions or asking what each rule costs never reads a text again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLANK = r"[\x20\x09-\x0D]"

# Rule name and when a document with measurements m fails it; the order fixes the bits.
RULES: dict[str, Callable[[Column], Column]] = {
    "few_words": lambda m: m["n_words"] < 50,
    "repeated_words": lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"],
    "repeated_lines": lambda m: 100 * m["n_dup_lines"] > 50 * m["n_lines"],
    "symbols": lambda m: 10 * m["n_symbols"] > m["n_words"],
    "word_length": lambda m: (m["n_words"] > 0) & ~m["word_chars"].between(2 * m["n_words"], 25 * m["n_words"]),
}
BASE = ("few_words", "repeated_words")
# Rules that each version of the policy enforces.
POLICIES = {1: BASE, 2: tuple(RULES)}


def mask(rules: tuple[str, ...]) -> int:
    """The bits of some rules."""
    return sum(1 << i for i, name in enumerate(RULES) if name in rules)


def passes(policy: int) -> Column:
    """Whether a ledger row passes a version of the policy."""
    return F.col("fail_bits").bitwiseAND(mask(POLICIES[policy])) == 0


def quality_ledger(docs: DataFrame) -> DataFrame:
    """Per document: the whole ``row``, its measurements and ``fail_bits``.

    A null text has no words and fails ``few_words``.  Repeated rows get equal entries.  The input's own columns
    stay inside ``row``, where their names cannot clash with the measurements.
    """
    measured = _bound(F.coalesce("text", F.lit("")), _measurements)
    entry = _bound(measured, lambda m: F.struct(m.alias("m"), reduce(Column.bitwiseOR, [
        F.when(fails(m), F.lit(1 << i)).otherwise(0) for i, fails in enumerate(RULES.values())]).alias("fail_bits")))
    return docs.select(F.struct("*").alias("row"), entry.alias("entry")).select("row", "entry.m.*", "entry.fail_bits")


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, wherever the optimizer moves the expression."""
    return F.transform(F.array(value), body)[0]


def _measurements(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    of_lines = _bound(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct")))
    of_words = _bound(F.array_remove(F.split(text, BLANK + "+"), ""), lambda words: F.struct(
        F.size(words).alias("n"), F.length(F.array_join(words, "")).alias("chars"),
        F.when(F.size(words) >= 3, _repeated_words(words)).otherwise(0).alias("repeated")))
    return _bound(F.struct(of_words.alias("words"), of_lines.alias("lines")), lambda x: F.struct(*[
        value.cast("bigint").alias(name) for name, value in {
            "n_words": x["words"]["n"], "word_chars": x["words"]["chars"], "n_repeat_words": x["words"]["repeated"],
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_lines": x["lines"]["all"], "n_dup_lines": x["lines"]["all"] - x["lines"]["distinct"]}.items()]))


def _repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs twice or more."""
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3),
                          lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    return _bound(windows, lambda hashes: F.when(F.size(hashes) == F.size(F.array_distinct(hashes)), 0).otherwise(
        _bound(F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))), _covered)))


def _covered(ordered: Column) -> Column:
    """Words covered by windows that share their hash; (hash, position) sorted, equal hashes are neighbours."""
    pairs = F.zip_with(ordered, F.slice(ordered, 2, F.size(ordered)), lambda one, two: F.when(
        one["hash"] == two["hash"], F.array(*[x["at"] + k for x in (one, two) for k in range(3)])))
    return F.size(F.array_distinct(F.flatten(F.filter(pairs, lambda pair: pair.isNotNull()))))


def rule_ablation(ledger: DataFrame, policy: int) -> DataFrame:
    """Per rule of a policy: documents failing it, failing only it, and kept were it dropped."""
    enforced = mask(POLICIES[policy])
    patterns = ledger.groupBy(F.col("fail_bits").bitwiseAND(enforced).alias("bits")).count()
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << i).alias("bit"))
                      for i, name in enumerate(RULES) if name in POLICIES[policy]])
    hit = F.col("bits").bitwiseAND(F.col("bit")) != 0
    return (patterns.select("bits", "count", F.inline(rules)).groupBy("rule")
            .agg(F.coalesce(F.sum(F.when(hit, F.col("count"))), F.lit(0)).alias("failing"),
                 F.coalesce(F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count"))), F.lit(0)).alias("only_this"),
                 F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.bitwise_not("bit")) == 0, F.col("count"))), F.lit(0))
                 .alias("kept_without")))


def keep_passing(docs: DataFrame, policy: int = 2) -> DataFrame:
    """The documents that pass a version of the policy, all columns kept."""
    return quality_ledger(docs).where(passes(policy)).select("row.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measurements, failure bits and verdict of the current policy for every document."""
    base = F.col("fail_bits").bitwiseAND(mask(BASE)) != 0
    return quality_ledger(spark.read.parquet(f"{root}/documents.parquet")).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base.alias("base_failed"),
        (passes(1) & passes(2)).alias("kept"), "n_lines", "fail_bits")

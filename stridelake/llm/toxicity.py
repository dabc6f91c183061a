"""Score texts for toxicity by a weighted pattern grammar over clauses.

Words first become symbols: insult, threat, target, negation or reported speech.
The insult lexicon is learnt: word beginnings that labelled toxic documents hold
far more often than clean ones, so it covers inflected forms and any language.
Three transducers, composed into one machine, then read each clause and weigh its
insults and threats by context: less under negation or in reported speech, more
when somebody is addressed.  A logistic curve turns a document's clauses into a score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER = "ITYNR."
# English, German, French and Spanish words of each symbol.
LEXICON = {
    THREAT: "kill hurt destroy beat burn töten schlagen vernichten tuer frapper détruire matar golpear destruir",
    TARGET: "you your yours yourself he she they them du dich dein ihr euch tu toi vous votre tú usted vosotros",
    NEGATION: "not no never none without nicht kein keine nie pas jamais aucun nunca ningún sin",
    REPORT: "said says wrote called quoted claimed sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}
SYMBOLS = {word: symbol for symbol, words in LEXICON.items() for word in words.split()}
THREAT_WEIGHT = 2.0
STEMS = range(3, 8)  # lengths of the word beginnings that are learnt
TRAIN_ROWS = 8000  # labelled documents that the lexicon and the curve are fitted on
LEXICON_SIZE = 2000
REPEATS = 5  # times a beginning counts in one document
LEAST_EVIDENCE = 14.0  # toxic documents times log-odds that a beginning must reach
WORD = re.compile(r"[^\W_]+")
CLAUSE = re.compile(r"[^.!?;:\n]+")

# (state, symbol) -> (next state, factor on the symbol's weight); anything else keeps the state and the weight.
Machine = dict[tuple, tuple]
NEGATED: Machine = ({(s, NEGATION): (3, 1.0) for s in range(4)} | {(s, OTHER): (s - 1, 1.0) for s in (1, 2, 3)}
                    | {(s, x): (s - 1, 0.3) for s in (1, 2, 3) for x in (INSULT, THREAT)})
REPORTED: Machine = {(0, REPORT): (1, 1.0)} | {(1, x): (1, 0.5) for x in (INSULT, THREAT)}
ADDRESSED: Machine = {(0, TARGET): (1, 1.0), (0, THREAT): (0, 0.25)} | {(1, x): (1, 1.5) for x in (INSULT, THREAT)}


def compose(*machines: Machine) -> Machine:
    """One machine that runs all at once: states are tuples, factors multiply."""
    start = (0,) * len(machines)
    arcs, border = {}, [start]
    while border:
        state = border.pop()
        for symbol in (INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER):
            steps = [m.get((s, symbol), (s, 1.0)) for m, s in zip(machines, state)]
            after = tuple(s for s, _ in steps)
            if (state, symbol) not in arcs:
                arcs[state, symbol] = after, math.prod(f for _, f in steps)
                border.append(after)
    return arcs


GRAMMAR = compose(NEGATED, REPORTED, ADDRESSED)


class ToxicPatterns:
    """Finds and weighs toxic clauses with a learnt lexicon of word beginnings."""

    def __init__(self, stems: dict[str, float]) -> None:
        self.stems = stems
        self.triggers = ahocorasick.Automaton()
        for word in [*stems, *LEXICON[THREAT].split()]:
            self.triggers.add_word(word, len(word))
        self.triggers.make_automaton()

    def symbol(self, word: str) -> tuple[str, float]:
        weight = max((self.stems.get(word[:n], 0.0) for n in STEMS), default=0.0)
        if weight:
            return INSULT, weight
        symbol = SYMBOLS.get(word, OTHER)
        return symbol, THREAT_WEIGHT if symbol == THREAT else 0.0

    def clauses(self, text: str) -> list[float]:
        """The weight of every clause that matches the grammar."""
        text = text.lower()
        starts = [at for end, size in self.triggers.iter(text)
                  if not (at := end - size + 1) or not text[at - 1].isalnum()]
        weights, at = [], 0
        for m in CLAUSE.finditer(text) if starts else ():
            while at < len(starts) and starts[at] < m.start():
                at += 1
            if at < len(starts) and starts[at] < m.end():
                state, total = (0, 0, 0), 0.0
                for word in WORD.findall(m[0]):
                    symbol, weight = self.symbol(word)
                    state, factor = GRAMMAR[state, symbol]
                    total += weight * factor
                if total:
                    weights.append(total)
        return weights

    def features(self, text: str | None) -> tuple[float, float, float]:
        """Inputs of the score: a constant, the clauses' summed weight and that weight per word, on log scales."""
        total = sum(self.clauses(text or ""))
        return 1.0, math.log1p(total), math.log1p(1000 * total / (len(text or "") + 100))


def learn_stems(labelled: DataFrame) -> dict[str, float]:
    """Weights of word beginnings typical of toxic documents, from (``text``, ``toxic``)."""
    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found, uses = Counter(), (Counter(), Counter())
            for text, toxic in zip(part["text"], part["toxic"]):
                words = Counter(WORD.findall((text or "").lower()))
                stems = Counter()
                for word, n in words.items():
                    stems.update({word[:k]: n for k in STEMS if len(word) >= k})
                uses[toxic].update({stem: min(n, REPEATS) for stem, n in stems.items()})
                found.update(stems.keys() if toxic else ())
            stems = list(uses[0] | uses[1])
            yield pd.DataFrame({"stem": pd.Series(stems, dtype=object), "docs": [found[s] for s in stems],
                                "toxic": [uses[1][s] for s in stems], "clean": [uses[0][s] for s in stems]})

    sizes = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    odds = (F.log((F.col("toxic") + 0.5) / (sizes.get(1, 0) + 1)) - F.log((F.col("clean") + 0.5) / (sizes.get(0, 0) + 1)))
    found = (labelled.mapInPandas(count, "stem string, docs bigint, toxic bigint, clean bigint")
             .groupBy("stem").agg(*[F.sum(c).alias(c) for c in ("docs", "toxic", "clean")])
             .select("stem", odds.alias("weight"), (odds * F.col("docs")).alias("evidence"))
             .where((F.col("weight") > 2) & (F.col("evidence") >= LEAST_EVIDENCE))
             .orderBy(F.desc("evidence"), "stem").limit(LEXICON_SIZE))
    return {r.stem: r.weight for r in found.collect()}


def fit_curve(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton steps; all zero inputs give the share of toxic rows."""
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1])
        weights += np.linalg.solve(curve, x.T @ (y - p) - ridge * weights)
    return weights


def held_out(doc_id: str = "doc_id"):
    """The quarter of documents whose labels are never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Per document: ``held_out``, ``score`` from 0 to 1 and ``predicted`` (1 from ``threshold`` on).

    Only the text enters a score.  Null and empty texts get the score of a text without toxic clauses; without
    usable labels every score is that of an untrained curve on an empty lexicon.  Other columns are ignored.
    """
    chosen = (labels.where(~held_out() & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAIN_ROWS))
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").persist()
    try:
        stems = learn_stems(labelled)

        @F.pandas_udf("array<double>")
        def measured(texts: pd.Series) -> pd.Series:
            patterns = ToxicPatterns(stems)
            return pd.Series([list(patterns.features(t)) for t in texts], dtype=object)

        sample = labelled.select(measured("text").alias("x"), "toxic").collect()
    finally:
        labelled.unpersist()
    x = np.array([r.x for r in sample]).reshape(-1, 3)
    curve = fit_curve(x, np.array([r.toxic for r in sample], dtype=float)) if len(sample) else np.array([-3.0, 1.0, 0.0])

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        patterns = ToxicPatterns(stems)
        for texts in parts:
            sums = np.array([patterns.features(t) for t in texts]).reshape(-1, 3) @ curve
            yield pd.Series(1 / (1 + np.exp(-np.clip(sums, -30, 30))))

    return (docs.select("doc_id", held_out().alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document."""
    return toxicity_scores(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))

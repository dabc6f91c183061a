"""Find credentials in texts: by known forms, and by formats learnt from those.

Values caught by the known forms are labelled credentials.  Each form's values
build a prefix tree whose statistically compatible states are merged into a
probabilistic automaton.  Every other long mixed token is a candidate, scored by
how much likelier an automaton makes it than a model of the ordinary text around.
Credentials held out from learning tell which score to ask for.
"""

from __future__ import annotations

import hashlib
import math
import re
import statistics
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HEX, TOKEN = (bytes(49 if re.match(chars, chr(i)) and i < 128 else 32 for i in range(256))
              for chars in ("[0-9a-f]", "[A-Za-z0-9+/_=-]"))
# Known forms in the order in which spans at one place are listed; the value's group and its least length.
FORMS = {
    "assign": (re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 1, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
LEARNT = "format"
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
MIXED = re.compile(r"[0-9].*[A-Za-z]|[A-Za-z].*[0-9]")
ALPHABET = 66
TRAIN_VALUES = 2000  # labelled values that one automaton learns from
TRAIN_LENGTH = 256  # longer values are not learnt from
HELD_OUT = 5  # one in so many labelled values sets the threshold instead of being learnt from
DEVIATIONS = 3  # by which a credential may score below the mean of the held-out values
LEAST_GAIN = 1.0  # nats per character where too few values were held out
LEAST_ODDS = 10.0  # nats over a whole token; ordinary ones reach n nats with a chance of at most exp(-n)
ROUNDS = 10  # at most, of taking credentials out of the ordinary tokens
RANDOM_SHARE = 0.1  # of the characters in ordinary text
FOUND = "array<struct<kind:string,start:int,end:int,value_start:int>>"
END = ""


def has_run(text: str, chars: bytes, length: int) -> bool:
    """Whether ``length`` characters of a class, given as a byte table, stand together; far cheaper than a pattern."""
    return b"1" * length in text.encode().translate(chars)


def known_spans(text: str) -> list[tuple[str, int, int, int]]:
    """(kind, start, end, start of the value) of every known form."""
    possible = {"assign": "=" in text or ":" in text, "access": "AKIA" in text, "hex": has_run(text, HEX, 24)}
    return [(kind, m.start(), m.end(), m.start(group)) for kind, (form, group, least) in FORMS.items() if possible[kind]
            for m in form.finditer(text) if m.end(group) - m.start(group) >= least]


class OrdinaryText:
    """How likely each character follows the one before it in sample texts; without samples, all are equally likely.

    Each pair counts once less than seen, so that a random token among the samples does not vouch for itself.
    """

    def __init__(self, samples: Iterable[str] = ()) -> None:
        words = [f" {word}" for text in samples for word in re.findall("[A-Za-z0-9+/_=-]+", text)]
        pairs = Counter(pair for word in words for pair in zip(word, word[1:]))
        before = Counter(char for word in words for char in word[:-1])
        kinds = Counter(char for char, _ in pairs)
        self.likely = {pair: (1 - RANDOM_SHARE) * (n - 1) / before[pair[0]] for pair, n in pairs.items()}
        self.rare = {char: (RANDOM_SHARE + (1 - RANDOM_SHARE) * kinds[char] / n) / ALPHABET for char, n in before.items()}

    def log_likelihood(self, text: str) -> float:
        return sum(math.log(self.likely.get(pair, 0) + self.rare.get(pair[0], 1 / ALPHABET)) for pair in zip(f" {text}", text))


class Automaton:
    """A probabilistic automaton merged from the prefix tree of sample strings.

    Two states are compatible while their next-character and ending frequencies differ by no more than a Hoeffding
    bound at confidence ``alpha``, and so do those of the states that follow.
    """

    def __init__(self, samples: list[str], alpha: float = 0.01) -> None:
        self.ordinary, self.least = OrdinaryText(), LEAST_GAIN
        self.slack = math.sqrt(0.5 * math.log(2 / alpha))
        self.counts: list[dict[str, int]] = [defaultdict(int)]
        self.next: list[dict[str, int]] = [{}]
        for text in samples:
            state = 0
            for char in text:
                self.counts[state][char] += 1
                if char not in self.next[state]:
                    self.next[state][char] = len(self.next)
                    self.next.append({})
                    self.counts.append(defaultdict(int))
                state = self.next[state][char]
            self.counts[state][END] += 1
        self._merge()
        self.total = {s: sum(self.counts[s].values()) for s in self.kept}
        self.usual = {s: self.next[s][max(self.next[s], key=self.counts[s].__getitem__)] for s in self.kept if self.next[s]}

    def _merge(self) -> None:
        """Keep states in breadth-first order; fold each new one into the first kept state it is compatible with."""
        self.kept = [0]
        border = [(0, char) for char in sorted(self.next[0])]
        while border:
            parent, char = border.pop(0)
            state = self.next[parent][char]
            if state in self.kept:
                continue
            match = next((k for k in self.kept if self._compatible(k, state)), None)
            if match is None:
                self.kept.append(state)
                border += [(state, c) for c in sorted(self.next[state])]
            else:
                self.next[parent][char] = match
                self._fold(match, state)
                border += [(k, c) for k in self.kept for c in sorted(self.next[k])
                           if self.next[k][c] not in self.kept and (k, c) not in border]

    def _compatible(self, a: int, b: int) -> bool:
        pairs, seen = [(a, b)], set()
        while pairs:
            a, b = pairs.pop()
            if a == b or (a, b) in seen:
                continue
            seen.add((a, b))
            one, two = self.counts[a], self.counts[b]
            n, m = sum(one.values()), sum(two.values())
            bound = self.slack * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if any(abs(one.get(c, 0) / n - two.get(c, 0) / m) > bound for c in {*one, *two}):
                return False
            pairs += [(self.next[a][c], self.next[b][c]) for c in self.next[b] if c in self.next[a]]
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add the tree below ``state`` to ``into``."""
        work = [(into, state)]
        while work:
            into, state = work.pop()
            for char, n in self.counts[state].items():
                self.counts[into][char] += n
            for char, child in self.next[state].items():
                if char in self.next[into]:
                    work.append((self.next[into][char], child))
                else:
                    self.next[into][char] = child

    def gain(self, text: str) -> float:
        """Log-likelihood per character over that in ordinary text; minus infinity for text that goes on after the last state.

        A character new to a state is as rare as one more sample could make it, and leads where most others lead.
        """
        state, total = 0, 0.0
        for char in text:
            if state not in self.usual:
                return -math.inf
            total += math.log((self.counts[state].get(char, 0) + 1 / ALPHABET) / (self.total[state] + 1))
            state = self.next[state].get(char, self.usual[state])
        return (total - self.ordinary.log_likelihood(text)) / max(1, len(text))

    def accepts(self, text: str) -> bool:
        return self.gain(text) >= max(self.least, LEAST_ODDS / len(text))

    def compare(self, ordinary: OrdinaryText, held_out: list[str]) -> None:
        """Score against ``ordinary`` from now on, with a threshold that nearly all of ``held_out`` reach."""
        self.ordinary = ordinary
        gains = [g for g in map(self.gain, held_out) if g > -math.inf]
        self.least = statistics.fmean(gains) - DEVIATIONS * statistics.pstdev(gains) if len(gains) > 1 else LEAST_GAIN


def learnt_formats(labelled: list[list[str]], passages: list[str], tokens: list[str]) -> list[Automaton]:
    """An automaton for each list of labelled values, compared with ordinary passages and long tokens.

    Some of the tokens can be credentials that no known form has caught; those accepted are taken out step by step.
    """
    automata = [Automaton([v for i, v in enumerate(values, 1) if i % HELD_OUT]) for values in labelled]
    held_out = [[v for v in values[HELD_OUT - 1::HELD_OUT] if CANDIDATE.fullmatch(v) and MIXED.search(v)] for values in labelled]
    for _ in range(ROUNDS):
        ordinary = OrdinaryText(passages + tokens)
        for automaton, held in zip(automata, held_out):
            automaton.compare(ordinary, held)
        rest = [t for t in tokens if not (MIXED.search(t) and any(a.accepts(t) for a in automata))]
        if len(rest) == len(tokens):
            break
        tokens = rest
    return automata


def spans(text: str, automata: list[Automaton]) -> list[tuple[str, int, int, int]]:
    """Known spans and, outside them, candidates that some learnt format makes likely; by start, then kind."""
    known = known_spans(text)
    found = list(known)
    for m in CANDIDATE.finditer(text) if automata and has_run(text, TOKEN, 16) else ():
        start, end = m.span()
        if (MIXED.search(m[0]) and all(end <= a or b <= start for _, a, b, _ in known)
                and any(a.accepts(m[0]) for a in automata)):
            found.append((LEARNT, start, end, start))
    order = [*FORMS, LEARNT]
    return sorted(found, key=lambda s: (s[1], order.index(s[0])))


def joined(found: list[tuple[str, int, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end, _ in found)


def ordinary_samples(text: str, known: list[tuple[str, int, int, int]]) -> list[tuple[str, str]]:
    """A passage of short words and, if there is one, a long token of a text without its known credentials, picked by hash."""
    rest = redacted(text, known, " ")
    tokens = CANDIDATE.findall(rest) if has_run(rest, TOKEN, 16) else []
    words = CANDIDATE.sub(" ", rest) if tokens else rest
    at = zlib.crc32(text.encode()) % max(1, len(words) - TRAIN_LENGTH)
    token = min((t for t in tokens if len(t) <= TRAIN_LENGTH), key=lambda t: zlib.crc32(t.encode()), default=None)
    return [("passage", words[at:at + TRAIN_LENGTH]), *([("token", token)] if token else [])]


def learn_formats(docs: DataFrame) -> list[Automaton]:
    """One automaton per known form that occurs, from at most ``TRAIN_VALUES`` distinct values picked by hash."""
    def samples(text: str) -> list[dict]:
        known = known_spans(text)
        values = [(k, text[v:e].strip("\"'")) for k, _, e, v in known if e - v <= TRAIN_LENGTH]
        return [{"kind": k, "value": v} for k, v in values + ordinary_samples(text, known)]

    def lowest(count: int) -> int:
        """The hash up to which about twice the wanted values lie, so that each task sends the driver only a few."""
        return min(2**63 - 1, 2**65 * TRAIN_VALUES // max(1, count) - 2**63)

    order = F.xxhash64("value")

    @F.pandas_udf("array<struct<kind:string,value:string>>")
    def labelled(texts: pd.Series) -> pd.Series:
        return pd.Series([samples(t or "") for t in texts], dtype=object)

    values = docs.select(F.inline(labelled("text"))).groupBy("kind", "value").count().drop("count").persist()
    try:
        counts = {r.kind: r.n for r in values.groupBy("kind").agg(F.count("*").alias("n")).collect()}
        picked = {kind: [r.value for r in values.where((F.col("kind") == kind) & (order <= lowest(counts.get(kind, 0))))
                         .orderBy(order).limit(TRAIN_VALUES).collect()] for kind in (*FORMS, "passage", "token")}
    finally:
        values.unpersist()
    return learnt_formats([picked[kind] for kind in FORMS if picked[kind]], picked["passage"], picked["token"])


def secret_digest(docs: DataFrame) -> DataFrame:
    """Per document: how many secrets of each known form, a digest of their places, and all ``spans`` as text.

    Positions are code points, ends exclusive.  Null and empty texts have none; repeated rows are each reported;
    other columns are ignored.
    """
    automata = learn_formats(docs)

    @F.pandas_udf("n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string")
    def digest(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in parts:
            rows = []
            for text in texts:
                found = spans(text or "", automata)
                known = [s for s in found if s[0] in FORMS]
                rows.append([*(sum(s[0] == kind for s in known) for kind in FORMS),
                             hashlib.sha256(joined(known).encode()).hexdigest(), joined(found)])
            yield pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"], dtype=object)

    return docs.select("doc_id", digest("text").alias("found")).select("doc_id", "found.*")


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """The documents with every secret value in ``text`` replaced by ``mark`` and ``n_chars`` counted anew."""
    automata = learn_formats(docs)

    @F.pandas_udf("string")
    def clean(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series([None if t is None else redacted(t, spans(t, automata), mark) for t in texts], dtype=object)

    text: Column = clean("text")
    changed = docs.withColumn("text", text)
    return changed.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else changed


def redacted(text: str, found: list[tuple[str, int, int, int]], mark: str) -> str:
    """``text`` with the values of possibly overlapping spans replaced."""
    parts, at = [], 0
    for _, _, end, value in sorted(found, key=lambda s: s[3]):
        if value >= at:
            parts += [text[at:value], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document."""
    return secret_digest(spark.read.parquet(f"{root}/documents.parquet"))

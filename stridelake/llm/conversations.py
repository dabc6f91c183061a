"""Repair the structure of chat conversations at the least cost.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an assistant
turn.  The repair grammar is in Chomsky normal form: a nonterminal ``(p, q)`` covers the edits that lead from
state p to state q, and is either one edited turn or ``(p, r)`` followed by ``(r, q)``.  Every span of turns has
one cell per nonterminal with its cheapest edits, closed under insertions; neighbouring spans are combined
into longer ones until a span covers the conversation.  Spans are combined in Spark groups of bounded size, so
a very long conversation spreads over many tasks.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from itertools import product

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.llm.storage import written

BLANKS = " \t\n\x0b\x0c\r"
# State -> role initial of the next turn -> new state: B nothing yet, S after system, U after user, A after assistant.
NEXT = {"B": {"s": "S", "u": "U"}, "S": {"u": "U"}, "U": {"a": "A"}, "A": {"u": "U"}}
COMPLETE = ("B", "A")
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1  # keeping a turn is free
SPANS = (9, 20, 63)  # binary digits of the turn's number that the three combining steps leave out

Cells = dict[str, tuple[int, str]]


def combined(left: Cells, right: Cells) -> Cells:
    """Cheapest edits of two neighbouring spans together; equal costs go to the smaller edit initials."""
    out: Cells = {}
    for (a, (cost, edits)), (b, (more, further)) in product(left.items(), right.items()):
        if a[1] == b[0]:
            new = (cost + more, edits + further)
            if a[0] + b[1] not in out or new < out[a[0] + b[1]]:
                out[a[0] + b[1]] = new
    return out


def _insertions() -> Cells:
    """What inserted turns alone can do."""
    one = {s + s: (0, "") for s in NEXT} | {s + t: (INSERT, "I") for s, to in NEXT.items() for r, t in to.items() if r in "ua"}
    return combined(one, one)


def turn_cells(initial: str, fault: str) -> Cells:
    """Edits of one turn by role initial and fault (``b`` blank, ``d`` duplicate, ``t`` truncated, ``-`` none)."""
    edits: Cells = {s + s: (DELETE, "D") for s in NEXT}
    if fault in "-t":
        extra = TRUNCATED * (fault == "t")
        for state, to in NEXT.items():
            for role, new in to.items():
                if role == initial:
                    edits[state + new] = (extra, "K")
                elif role in "ua":
                    edits[state + new] = min((REROLE + extra, "R"), edits.get(state + new, (DELETE + REROLE, "")))
    return combined(combined(_insertions(), edits), _insertions())


# A span as text: role initials of its first and last turn, illegal neighbours inside it, and its cells.
LEAVES = {i + f: json.dumps([i, i, 0, turn_cells(i, f)]) for i in "sua?" for f in "bdt-"}


def joined_spans(spans: list[str]) -> str:
    """Neighbouring spans, in order, as one: pairs of neighbours are combined, then pairs of these, and so on."""
    row = [json.loads(LEAVES.get(s, s)) for s in spans]
    while len(row) > 1:
        pairs = [[a[0], b[1], a[2] + b[2] + (a[1] + b[0] not in ("su", "ua", "au")), combined(a[3], b[3])]
                 for a, b in zip(row[::2], row[1::2])]
        row = pairs + row[len(pairs) * 2:]
    return json.dumps(row[0])


def _joined(groups: pd.Series) -> pd.Series:
    return groups.map(joined_spans)


def _cheapest(spans: pd.Series) -> pd.DataFrame:
    rows = []
    for _, _, illegal, cells in map(json.loads, spans):
        rows.append((illegal, *min(tuple(cells["B" + s]) for s in COMPLETE if "B" + s in cells)))
    return pd.DataFrame(rows, columns=["illegal", "cost", "audit"])


def numbered_turns(turns: DataFrame) -> DataFrame:
    """Turns with a number ``seq`` that rises within each conversation, written once, and their first ``fault``."""
    rows = (turns.where("conv_id is not null")
            .select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
            .repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(64)))
            .sortWithinPartitions("conv_id", "turn", "role", "text").withColumn("seq", F.monotonically_increasing_id()))
    rows = written(rows, "turns")
    said = F.rtrim("text", F.lit(BLANKS))
    first = (rows.groupBy("conv_id", "role", F.sha2("text", 256).alias("digest")).agg(F.min("seq").alias("seq"))
             .select("seq", F.lit(True).alias("first")))
    return rows.join(first, "seq", "left").withColumn(
        "fault", F.when(said == "", "b").when(F.col("first").isNull(), "d")
        .when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "t").otherwise("-")).drop("first")


def repair_plans(numbered: DataFrame) -> DataFrame:
    """Per conversation: ``illegal`` neighbours, and ``cost`` and ``audit`` of its cheapest repair.

    The audit has an initial for each edit in order: Keep, Rerole, Delete, Insert.
    """
    join = F.pandas_udf(_joined, "string")
    cheapest = F.pandas_udf(_cheapest, "illegal long, cost long, audit string")
    initial = F.left("role", F.lit(1))
    spans = numbered.select("conv_id", "seq", F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("?"), "fault").alias("span"))
    for digits in SPANS:
        spans = (spans.groupBy("conv_id", F.shiftright("seq", digits).alias("block"))
                 .agg(F.min("seq").alias("seq"), F.array_sort(F.collect_list(F.struct("seq", "span"))).alias("spans"))
                 .select("conv_id", "seq", join("spans.span").alias("span")))
    return spans.select("conv_id", cheapest("span").alias("plan")).select("conv_id", "plan.*")


def repaired_turns(numbered: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: (``conv_id``, ``position``, ``edit``, ``role``, ``text``).

    A conversation's rows lie together and in order.  Its edits come first, then its turns stream past them.
    """
    script = plans.select("conv_id", F.lit(-1).cast("bigint").alias("seq"), F.lit("").alias("role"), F.col("audit").alias("text"))
    rows = script.union(numbered.select("conv_id", "seq", "role", "text")).repartition("conv_id").sortWithinPartitions("conv_id", "seq")

    def apply(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, edits, at, said, last = None, "", 0, 0, ""
        for frame in frames:
            out = []

            def say(edit: str, role: str, text: str) -> None:
                nonlocal said, last
                out.append((conv, said, edit, role, text))
                said, last = said + 1, role

            def insert() -> None:
                nonlocal at
                while edits[at:at + 1] == "I":
                    say("I", "assistant" if last[:1] == "u" else "user", "")
                    at += 1

            for conv_id, seq, role, text in frame.itertuples(index=False):
                if seq < 0:
                    conv, edits, at, said, last = conv_id, text, 0, 0, ""
                else:
                    edit, at = edits[at], at + 1
                    if edit == "K":
                        say(edit, role, text)
                    elif edit == "R":
                        say(edit, "assistant" if last[:1] == "u" else "user", text)
                insert()
            yield pd.DataFrame(out, columns=["conv_id", "position", "edit", "role", "text"])

    kind = dict(numbered.dtypes)["conv_id"]
    return rows.mapInPandas(apply, f"conv_id {kind}, position long, edit string, role string, text string")


def _digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines; rows of a conversation must lie together and in order."""
    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, state = None, None
        for frame in frames:
            done = []
            for conv_id, position, role, text in frame.itertuples(index=False):
                if position == 0:
                    if state:
                        done.append((conv, state.hexdigest()))
                    conv, state = conv_id, hashlib.sha256()
                state.update(f"{chr(10) if position else ''}{role}:{text}".encode())
            yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"])
        if state:
            yield pd.DataFrame([(conv, state.hexdigest())], columns=["conv_id", "repaired_sha256"])

    kind = dict(repaired.dtypes)["conv_id"]
    return repaired.select("conv_id", "position", "role", "text").mapInPandas(digest, f"conv_id {kind}, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation, its cheapest repair and a digest of the result.

    ``turns`` holds conv_id, turn, role and text; ``conversations`` the ``conv_id`` of every row to return, also of those
    without turns.  Turns are taken by number, nulls first, ties by role and text.  Null roles and texts count as one
    blank, repeated rows as duplicates; turns without a conversation are left out, other columns ignored.  An empty
    conversation needs no repair.
    """
    numbered = written(numbered_turns(turns), "numbered")
    plans = written(repair_plans(numbered), "plans")

    def count(fault: str):
        return F.count_if(F.col("fault") == fault)

    faults = numbered.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1).alias("reach"), count("b").alias("blank"),
        count("d").alias("duplicate"), count("t").alias("truncated"))
    present = numbered.select("conv_id", "turn").distinct().groupBy("conv_id").agg(F.count("turn").alias("present"))
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    ids = conversations.where("conv_id is not null").select("conv_id").distinct()
    for table in (faults, present, plans, _digests(repaired_turns(numbered, plans))):
        ids = ids.join(table, "conv_id", "left")
    return (ids.withColumn("gaps", F.col("reach") - F.col("present"))
            .select("conv_id", *[F.coalesce(F.col(c).cast("bigint"), F.lit(0)).alias(c) for c in numbers],
                    F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256")))

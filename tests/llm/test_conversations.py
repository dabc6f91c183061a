"""Conversation repair against a search through all edits.  The turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

from stridelake.llm.conversations import joined_spans, repair_report

ROLES = {"u": "user", "a": "assistant", "s": "system"}


def cheapest_by_search(rows):
    """(cost, audit, repaired rows) of the best edits; at most two insertions between two turns."""
    gaps = [g for n in range(3) for g in product("ua", repeat=n)]
    options = []
    for role, text, fault in rows:
        own = [(3, "D", None)]
        if fault in "-t":
            extra = int(fault == "t")
            own += [(extra, "K", (role, text))] + [(2 + extra, "R", (ROLES[r], text)) for r in "ua"]
        options.append(own)
    best = None
    for edits in product(*options):
        for inserted in product(gaps, repeat=len(rows) + 1):
            cost, audit, said = 2 * sum(map(len, inserted)), "", []
            for k, gap in enumerate(inserted):
                audit += "I" * len(gap)
                said += [(ROLES[r], "") for r in gap]
                if k < len(rows):
                    cost, audit = cost + edits[k][0], audit + edits[k][1]
                    said += [edits[k][2]] if edits[k][2] else []
            if (best is None or (cost, audit) < best[:2]) and re.fullmatch("(s?(ua)+)?", "".join(r[:1] for r, _ in said)):
                best = (cost, audit, said)
    return best


def faults_of(rows):
    seen, out = set(), []
    for role, text in rows:
        said = text.strip(" \t\n\x0b\x0c\r")
        out.append((role, text, "b" if not said else "d" if (role, text) in seen else "-" if said[-1] in ".!?" else "t"))
        seen.add((role, text))
    return out


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(3)
    turns, want = [], {}
    for conv in range(60):
        rows = sorted(((rng.choice([None, 0, 1, 2, 5]), rng.choice(["user", "assistant", "system", "tool", " "]),
                        rng.choice(["Yes.", "No! \n", "cut off", "", "\t"])) for _ in range(rng.randrange(1, 4))),
                      key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        turns += [(conv, t, None if r == " " else r, x, "extra") for t, r, x in rows]
        marked = faults_of([r[1:] for r in rows])
        cost, audit, said = cheapest_by_search(marked)
        numbers = {t for t, _, _ in rows if t is not None}
        initials = "".join(r[0] for r, _, _ in marked)
        want[conv] = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                      *(sum(f == k for *_, f in marked) for k in "bdt"),
                      sum(initials[i:i + 2] not in ("su", "ua", "au") for i in range(len(initials) - 1)), cost, audit,
                      hashlib.sha256("\n".join(f"{r}:{x}" for r, x in said).encode()).hexdigest())
    rng.shuffle(turns)
    frame = spark.createDataFrame(turns + [(None, 1, "user", "Lost.", "")], "conv_id long, turn long, role string, text string, seq string")
    ids = spark.createDataFrame([(i,) for i in [*range(61), 3]], "conv_id long")
    got = {r[0]: tuple(r)[1:] for r in repair_report(frame, ids).collect()}
    assert got == want | {60: (0,) * 6 + ("", hashlib.sha256().hexdigest())}


def test_long_conversations_are_combined_from_blocks(spark):
    """Two thousand turns, one of them missing; the same result as in one span."""
    turns = [(7, k, "user" if k % 2 == 0 else "assistant", f"Turn {k}.") for k in range(2000) if k != 1001]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(5)
    row = repair_report(frame, frame).first()
    assert (row.gaps, row.cost, row.illegal) == (1, 2, 1)
    assert row.audit == "K" * 1001 + "I" + "K" * 998
    whole = joined_spans([t[2][0] + "-" for t in turns])
    assert row.audit in whole


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_report(none, none).count() == 0

"""Exact top-5 similar athletes against all-pairs cosine on small made-up data."""

from __future__ import annotations

import math
import random
from datetime import datetime

import numpy as np
import pytest

from stridelake.plans import similarity
from stridelake.plans.similarity import CATEGORIES, borders, box_of, similar_athletes_of

SPORTS = {"Run": "Run", "Ride": "Ride", "Swim": "Water", "Walk": "Foot", "Yoga": "Fitness", "NordicSki": "Winter"}


def test_crowded_directions_are_divided_evenly():
    crowd = 0.4 + np.random.default_rng(1).random((20_000, 6)) / 1000  # made up for the test: all within a thousandth
    crowd[:5000, 1:] = 0.4
    sizes = np.bincount(box_of(crowd, borders(crowd[::7], 5)), minlength=32)
    assert sizes.sum() == 20_000 and sizes.max() < 2000  # equal values stay together


@pytest.mark.parametrize("box", [500, 3])
def test_matches_all_pairs(spark, monkeypatch, box):
    monkeypatch.setattr(similarity, "BOX", box)
    rnd = random.Random(3)
    rows, i = [], 0
    for athlete in range(1, 41):
        kinds = rnd.sample(list(SPORTS), rnd.choice([1, 1, 2, 3]))
        for _ in range(rnd.randint(1, 4)):
            i += 1
            rows.append((i, athlete, rnd.choice(kinds), float(rnd.choice([1000, 2000, 5000])), datetime(2025, 1, 1)))
    rows.append((9999, 41, "Unknown sport", 10.0, datetime(2025, 1, 1)))
    acts = spark.createDataFrame(rows, "id bigint, athlete_id bigint, sport_type string, distance double, "
                                       "fetched_at timestamp")
    types = spark.createDataFrame([(s, c) for s, c in SPORTS.items()], "sport_type string, category string")
    vec = {}
    for _, a, s, d, _ in rows:
        if s in SPORTS:
            vec.setdefault(a, [0.0] * len(CATEGORIES))[CATEGORIES.index(SPORTS[s])] += d
    want = {}
    for a, va in vec.items():
        sims = []
        for b, vb in vec.items():
            if a != b:
                sims.append((-sum(x * y for x, y in zip(va, vb)) / (math.hypot(*va) * math.hypot(*vb)), b))
        want[a] = [b for _, b in sorted(sims, key=lambda t: (round(t[0], 9), t[1]))[:5]]
    got = {}
    for r in similar_athletes_of(acts, types).collect():
        got.setdefault(r.athlete_id, {})[r.rank] = r.other_id
    assert set(got) == set(want)
    for a in want:
        assert [got[a][r] for r in sorted(got[a])] == want[a], a

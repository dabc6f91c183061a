"""k-means of start points against a plain single-machine run of the same rules."""

from __future__ import annotations

import random
from datetime import datetime

from stridelake.plans.clustering import start_point_clusters_of


def lloyd(points, k=3):
    pts = sorted(points)
    centres = []
    for _, p in pts:
        if p not in centres:
            centres.append(p)
        if len(centres) == k:
            break
    assignment = None
    while True:
        new = []
        for _, p in pts:
            d = [((p[0] - c[0]) ** 2 + (p[1] - c[1]) ** 2, j) for j, c in enumerate(centres)]
            new.append(min(d)[1])
        for j in range(k):
            mine = [p for (_, p), a in zip(pts, new) if a == j]
            if mine:
                centres[j] = (sum(x for x, _ in mine) / len(mine), sum(y for _, y in mine) / len(mine))
        if new == assignment:
            break
        assignment = new
    return {j: (centres[j], assignment.count(j)) for j in range(k) if assignment.count(j)}


def test_matches_plain_lloyd(spark):
    rnd = random.Random(7)
    rows, per = [], {}
    i = 0
    for athlete in (1, 2, 3):
        n = {1: 30, 2: 9, 3: 5}[athlete]
        for _ in range(n):
            i += 1
            c = rnd.choice([(45.0, 7.0), (45.2, 7.3), (44.9, 6.8)])
            p = [round(c[0] + rnd.uniform(-0.02, 0.02), 4), round(c[1] + rnd.uniform(-0.02, 0.02), 4)]
            rows.append((i, athlete, p, datetime(2025, 1, 1)))
            per.setdefault(athlete, []).append((i, tuple(p)))
    rows.append((999, 1, [1.0], datetime(2025, 1, 1)))
    df = spark.createDataFrame(rows, "id bigint, athlete_id bigint, start_latlng array<double>, fetched_at timestamp")
    got = {}
    for r in start_point_clusters_of(df).collect():
        got.setdefault(r.athlete_id, {})[r.cluster] = ((r.center_lat, r.center_lng), r.n_points)
    assert set(got) == {1, 2}
    for athlete in (1, 2):
        want = lloyd(per[athlete])
        assert set(got[athlete]) == set(want)
        for j, ((lat, lng), n) in want.items():
            (glat, glng), gn = got[athlete][j]
            assert gn == n and abs(glat - lat) < 1e-9 and abs(glng - lng) < 1e-9

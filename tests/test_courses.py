"""Simplified tracks and course times against plain versions.  The tracks are made up for the test."""

from __future__ import annotations

import math
import random
from datetime import datetime

from stridelake.plans.courses import segment_leaderboard_of, track_simplification_of


def _off(p, a, b):
    (px, py), (ax, ay), (bx, by) = p, a, b
    length = (bx - ax) ** 2 + (by - ay) ** 2
    t = max(0, min(1, ((px - ax) * (bx - ax) + (py - ay) * (by - ay)) / length)) if length else 0
    return math.hypot(px - ax - t * (bx - ax), py - ay - t * (by - ay))


def _plain_line(points):
    """Positions kept by the rule, one recursion per gap."""
    flat = [(lng * math.cos(math.radians(points[0][0])) * 111_195, lat * 111_195) for lat, lng in points]

    def between(a, b):
        if b - a < 2:
            return []
        off = [_off(flat[k], flat[a], flat[b]) for k in range(a + 1, b)]
        far = off.index(max(off)) + a + 1
        return [*between(a, far), far, *between(far, b)] if max(off) > 10 else []

    return sorted({0, *between(0, len(points) - 1), len(points) - 1})


def test_lines_keep_the_points_that_matter(spark):
    rng = random.Random(1)
    tracks = {"one": [[60.0, 5.0]], "twice": [[60.0, 5.0]] * 2, "loop": [[60.0, 5.0], [60.01, 5.0], [60.0, 5.0]]}
    for k in range(30):
        lat, lng, points = 47 + k, 8.0, []
        for _ in range(rng.randrange(2, 80)):
            lat, lng = lat + rng.gauss(0, 1e-4), lng + abs(rng.gauss(0, 2e-4))
            points += [[lat, lng]] * rng.choice([1, 1, 2])
        tracks[f"t{k}"] = points
    rows = [(name, {"data": points + [None, [1.0], [None, 2.0]]}) for name, points in tracks.items()]
    rows += [("none", None), ("empty", {"data": []}), ("null", {"data": None})]
    out = track_simplification_of(spark.createDataFrame(rows, "file_path string, latlng struct<data: array<array<double>>>")).collect()
    assert {r.file_path: (r.n_points, r.line) for r in out} == {
        name: (len(points), [points[k] for k in _plain_line(points)]) for name, points in tracks.items()}


def _metres(a, b):
    (la, oa), (lb, ob) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((oa - ob) / 2) ** 2
    return 2 * 6_371_008.8 * math.asin(math.sqrt(h))


def _plain_best(times, track, course):
    """All passages from every start, each going on at the earliest sample."""
    best = None
    samples = [(t, p) for t, p in zip(times or [], track or []) if t is not None and p and None not in p]
    for start, (t0, p0) in enumerate(samples):
        at = start
        for k, point in enumerate(course):
            at = next((i for i in range(start if k == 0 else at, len(samples)) if _metres(samples[i][1], point) <= 30), None)
            if at is None or k == 0 and at != start:
                break
        else:
            best = min(filter(lambda s: s is not None, (best, samples[at][0] - t0)))
    return best


def test_leaderboard_equals_trying_all_starts(spark):
    rng = random.Random(2)
    courses = {k: [[lat + 5e-4 * i, lng] for i in range(8)] for k, (lat, lng) in enumerate([(47.0, 8.0), (47.002, 8.0), (-17.0, 179.99999), (89.999, 10.0)])}
    tracks = []
    for n in range(80):
        course = courses[rng.choice(list(courses))]
        line = course * rng.choice([1, 1, 2])
        line = rng.choice([line, line, line[::-1], line[:5]])
        points = [[p[0] + rng.gauss(0, 6e-5), (p[1] + rng.gauss(0, 6e-5) + 180) % 360 - 180] for p in line for _ in range(2)]
        times, now = [], 0
        for _ in points:
            now += rng.randrange(1, 9)
            times.append(now)
        tracks.append((n, n % 7, datetime(2025, 1, 1 + n % 3), times[:rng.choice([99, 14])], rng.choice([points] * 9 + [None])))
    segments = [(k, c) for k, c in courses.items()] + [(8, []), (9, [[47.0, None]])]
    want = {}
    for segment, course in courses.items():
        efforts = {}
        for track, athlete, at, times, points in tracks:
            if (took := _plain_best(times, points, course)) is not None:
                efforts.setdefault(athlete, []).append((took, at, track))
        for athlete, own in efforts.items():
            place = 1 + sum(min(o)[0] < min(own)[0] for o in efforts.values())
            want[segment, athlete] = (place, min(own)[0], min(own)[2], len(own))
    got = segment_leaderboard_of(spark.createDataFrame(segments, "segment_id long, latlng array<array<double>>"),
                                 spark.createDataFrame(tracks, "track_id long, athlete_id long, started_at timestamp, time array<long>, latlng array<array<double>>"))
    assert {(r[0], r[1]): tuple(r)[2:] for r in got.collect()} == want
    assert len(want) > 12

"""Series metrics and file-name keys against brute-force computations."""

from __future__ import annotations

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from stridelake.functions.paths import series_id, series_id_text
from stridelake.plans import series_reports as sr

SERIES_SCHEMA = ("file_path string, time struct<data: array<bigint>>, distance struct<data: array<double>>, "
                 "heartrate struct<data: array<bigint>>")


def brute_best(t, d, effort):
    best = None
    for j in range(len(t)):
        for i in range(j):
            if d[j] - d[i] >= effort:
                c = t[j] - t[i]
                best = c if best is None or c < best else best
    return best


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.integers(-5, 50), st.integers(0, 300)), min_size=0, max_size=40),
       st.booleans(), st.sampled_from([10, 100, 400]))
def test_best_effort_matches_brute_force(steps, monotone, effort):
    t = np.cumsum([s[0] for s in steps]).astype("float64")
    inc = [s[1] for s in steps]
    d = np.cumsum(inc).astype("float64") if monotone else np.array(inc, dtype="float64")
    got = sr.best_effort_seconds(t, d, effort)
    want = brute_best(list(t), list(d), effort)
    assert got == (None if want is None else int(want))


def test_km_splits_and_gaps(spark):
    rows = [("a/streams/1_streams.json", {"data": [0, 100, 200, 300, 400]}, {"data": [0.0, 900.0, 2500.0, 2400.0, 3100.0]},
             None),
            ("b/streams/2_streams.json", {"data": [5, 6]}, {"data": [10.0]}, {"data": [0, 0, 120, 0]}),
            ("c/streams/x.json", None, {"data": [1.0]}, None)]
    df = spark.createDataFrame(rows, SERIES_SCHEMA)
    splits = sorted((r.file_path, r.split, r.split_s) for r in sr.km_splits_of(df).collect())
    assert splits == [("a/streams/1_streams.json", 1, 200), ("a/streams/1_streams.json", 2, 0),
                      ("a/streams/1_streams.json", 3, 200)]
    gaps = sorted((r.file_path, r.pos, r.gap_s) for r in sr.stream_gap_report_of(df).collect())
    assert gaps == [("a/streams/1_streams.json", k, 100) for k in range(1, 5)]
    drop = {r.file_path: (r.n, r.n_zero, r.longest_zero_run) for r in sr.hr_dropout_report_of(df).collect()}
    assert drop == {"b/streams/2_streams.json": (4, 3, 2)}


def test_series_ids_from_file_names(spark):
    paths = ["1/streams/007_streams.json", "1/streams/a12_streams.json", "x_STREAMS.json", "notes.json",
             "9/streams/99999999999999999999_streams.json", "2/streams/5_streams.json.tmp"]
    df = spark.createDataFrame([(p,) for p in paths], "file_path string")
    got = {r.file_path: (r.t, r.i) for r in df.select("file_path", series_id_text("file_path").alias("t"),
                                                        series_id("file_path").alias("i")).collect()}
    assert got["1/streams/007_streams.json"] == ("007", 7)
    assert got["1/streams/a12_streams.json"] == ("12", 12)
    assert got["x_STREAMS.json"] == ("", None)
    assert got["notes.json"] == ("", None)
    assert got["9/streams/99999999999999999999_streams.json"][1] is None
    assert got["2/streams/5_streams.json.tmp"] == ("", None)


def test_gps_length_matches_haversine(spark):
    pts = [[45.0, 7.0], [45.01, 7.0], None, [45.01, 7.01], [1.0]]
    df = spark.createDataFrame([("f", {"data": pts}, {"data": [0.0, 2000.0]})],
                               "file_path string, latlng struct<data: array<array<double>>>, "
                               "distance struct<data: array<double>>")
    r = sr.gps_track_length_of(df).collect()[0]

    def hav(a, b):
        p1, p2 = math.radians(a[0]), math.radians(b[0])
        dp, dl = p2 - p1, math.radians(b[1] - a[1])
        h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
        return 2 * 6371008.8 * math.asin(min(1.0, math.sqrt(h)))

    want = hav(pts[0], pts[1]) + hav(pts[1], pts[3])
    assert abs(r.length_m - want) < 1e-6
    assert r.reported_m == 2000.0 and abs(r.ratio - want / 2000.0) < 1e-12

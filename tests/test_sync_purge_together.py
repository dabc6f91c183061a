"""Sync plan, purge and shared trainings on small rows."""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta

from stridelake.plans.purge import LOGS, purge
from stridelake.plans.sync import incremental_sync_plan_of
from stridelake.plans.together import trained_together
from stridelake.sinks.tables import published

T0 = datetime(2025, 1, 1)
LOG = ("response_id bigint, run_id bigint, account_id bigint, endpoint string, params map<string,string>, attempt int, "
       "requested_at timestamp, status int, headers map<string,string>, body string")


def test_sync_plan_tells_new_changed_and_gone(spark):
    listed = [{"id": 1, "name": "a"}, {"id": 2, "name": "new name"}, {"id": 3, "name": "c"}, {"id": 3, "name": "repeated"}]
    pages = [json.dumps(listed), "[]"]
    log = [(i, 1, 7, "/athlete/activities", {"page": str(i + 1)}, 1, T0, 200, None, body) for i, body in enumerate(pages)]
    log.append((9, 2, 7, "/athlete/activities", {"page": "1"}, 1, T0 + timedelta(days=1), 500, None, None))  # incomplete
    old, late = T0 - timedelta(days=1), T0 + timedelta(days=1)
    loaded = [(1, 7, "a", old), (2, 7, "b", old), (4, 7, "d", old), (5, 7, "e", late), (6, 8, "other athlete", old)]
    activities = spark.createDataFrame([(i, a, n, None, None, t) for i, a, n, t in loaded],
                                       "id bigint, athlete_id bigint, name string, sport_type string, distance double, fetched_at timestamp")
    got = {tuple(r) for r in incremental_sync_plan_of(spark.createDataFrame(log, LOG), activities).collect()}
    assert got == {(7, 2, "changed"), (7, 3, "new"), (7, 4, "gone")}


def test_purge_removes_every_trace_and_nothing_else(spark):
    log = spark.createDataFrame([(1, 1, 7, "/athlete", None, 1, T0, 200, None, "{}"), (2, 1, 7, "/athlete", None, 1, T0 + timedelta(1), 401, None, None),
                                 (3, 1, 8, "/athlete", None, 1, T0, 401, None, None), (4, 1, 8, "/athlete", None, 2, T0 + timedelta(1), 200, None, "{}")], LOG)
    tables = {
        "athletes": spark.createDataFrame([(7,), (7,), (8,), (None,)], "athlete_id bigint"),
        **{name: log for name in LOGS},
        "activities": spark.createDataFrame([(1, 7), (1, None), (None, 7), (2, 8), (None, None)], "id bigint, athlete_id bigint"),
        "activity_streams": spark.createDataFrame([("7/streams/1_streams.json",), ("77/streams/2_streams.json",), ("7",)], "file_path string"),
        "landed_files": spark.createDataFrame([("8/athlete.json",), (None,)], "path string"),
    }
    got = {r.table_name: r.n_removed for r in purge(tables).collect() if r.account_id == 7}
    assert got == {"athletes": 2, "api_responses": 2, "resumed_responses": 2, "activities": 3, "activity_streams": 1, "landed_files": 0}
    left = {name: published(spark, "purged", name) for name in tables}
    assert {name: table.count() for name, table in left.items()} == {
        "athletes": 2, "api_responses": 2, "resumed_responses": 2, "activities": 2, "activity_streams": 2, "landed_files": 2}
    assert purge(left).where("n_removed > 0").isEmpty()


def test_shared_trainings_match_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(12):
        lat, lng = rnd.choice([(0.0, 179.9999), (59.0, 10.0), (-33.0, 151.0)])
        shift = rnd.uniform(0, 0.0006)
        times = list(range(0, 1500, 20))
        points = [None if rnd.random() < 0.1 else [lat + shift, lng + t * 1e-6] for t in times]
        rows.append((f"f{i:02d}", i % 5, T0 + timedelta(seconds=rnd.randint(0, 300)), times, points))
    rows.append(rows[0])  # a repeated row changes nothing

    def positions(row):
        found = {}
        for t, p in zip(row[3], row[4]):
            if p:
                found.setdefault((row[2] + timedelta(seconds=t)).replace(second=0), p)
        return found

    def apart(p, q):
        a, b, c, d = map(math.radians, (*p, *q))
        return 2 * 6371008.8 * math.asin(math.sqrt(math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2))

    want = set()
    for a in rows:
        for b in rows:
            if a[0] < b[0] and a[1] != b[1]:
                one, two = positions(a), positions(b)
                met = [m for m in one if m in two and apart(one[m], two[m]) <= 50]
                if len(met) >= 10:
                    want.add((a[0], b[0], len(met), min(met)))
    tracks = spark.createDataFrame(rows, "file_path string, athlete_id bigint, start_ts timestamp, time array<bigint>, latlng array<array<double>>")
    assert {tuple(r) for r in trained_together(tracks).collect()} == want and want


def test_syncs_applied_one_by_one_give_the_same_table(spark):
    """Also when one of them is applied twice."""
    from stridelake.plans.sync import SYNCED, apply_syncs
    from tests.conftest import data_dir

    log = spark.read.parquet(f"{data_dir('sf0.1')}/sync_responses.parquet")
    loads = (spark.read.parquet(f"{data_dir('sf0.1')}/activities.parquet").where("id is not null")
             .selectExpr("id", *SYNCED, "fetched_at as loaded_at", "-1L as response_id", "false as is_deleted", "cast(null as timestamp) as checked_at"))
    whole = sorted(map(repr, apply_syncs(loads, log).collect()))
    table, runs = loads, sorted(r.run_id for r in log.select("run_id").distinct().collect())
    for run in [*runs[:2], runs[0], *runs[1:]]:
        table = spark.createDataFrame(apply_syncs(table, log.where(f"run_id = {run}")).collect(), table.schema)
    rows = table.collect()
    assert len(runs) == 3 and sum(r.is_deleted for r in rows) > 3
    assert sorted(map(repr, rows)) == whole

"""Table publication, keyed landing, key merges and streaming restarts."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from stridelake.plans import activity_reports as ar
from stridelake.plans.silver import merge_activity_versions, upsert_view
from stridelake.sinks.landing import StagedFiles, land_keyed, read_keyed
from stridelake.sinks.tables import publish_table, table_name
from stridelake.streaming.jobs import (hourly_loads, quota_windows, read_series_table, start_activity_upsert, start_hourly_loads,
                                       start_incremental_series_load, start_quota_monitor, upserted_activities)
from stridelake.streaming.sink import run_available

ACT_SCHEMA = ("id bigint, athlete_id bigint, name string, sport_type string, commute boolean, "
              "start_date string, elapsed_time bigint, fetched_at timestamp")
T0 = datetime(2025, 1, 1)


def _acts(spark):
    rows = [
        (1, 10, "a", "Run", False, "2024-01-01T10:00:00Z", 3600, T0),
        (1, 10, "a2", "Run", True, "2024-01-01T10:00:00Z", 3600, T0 + timedelta(hours=2)),
        (1, 10, "a2", "Run", True, "2024-01-01T10:00:00Z", 3600, T0 + timedelta(hours=2)),
        (2, 10, None, "Ride", None, "2024-01-01T10:30:00.000+00:00", 600, T0 + timedelta(hours=1)),
        (3, 10, "c", "Ride", False, "2024-01-01T12:00:00Z", 60, T0),
        (4, 11, "d", "Walk", False, "2024-01-01T10:00:00Z", 100, T0 + timedelta(minutes=30)),
        (5, 10, "e", "Walk", False, "2024-01-01T09:00:00Z", 0, T0),
        (6, None, "f", "Walk", False, "bad date", 100, T0),
    ]
    return spark.createDataFrame(rows, ACT_SCHEMA)


def test_overlapping_pairs_match_brute_force(spark):
    df = _acts(spark)
    got = sorted(tuple(r) for r in ar.overlapping_activities_of(df).collect())
    assert got == [(10, 1, 2, 600)]


def test_publish_keeps_old_table_when_write_fails(spark):
    publish_table(spark.range(3).withColumn("v", F.lit("x")), "bronze", "t")
    bad = spark.range(3).withColumn("v", F.when(F.col("id") == 2, F.raise_error(F.lit("boom"))).otherwise("y"))
    with pytest.raises(Exception):
        publish_table(bad, "bronze", "t")
    by_name = f"SELECT * FROM {table_name('bronze', 't')}"
    assert sorted(r.id for r in spark.sql(by_name).collect()) == [0, 1, 2]
    publish_table(spark.range(2).withColumn("v", F.lit("z")).withColumn("extra", F.lit(1)), "bronze", "t")
    assert spark.sql(by_name).columns == ["id", "v", "extra"] and spark.sql(by_name).count() == 2


def test_second_upsert_merges_with_the_first(spark, scratch_dir):
    from stridelake.plans.silver import activity_upsert

    root = tempfile.mkdtemp(dir=scratch_dir)
    df = _acts(spark)
    df.where("id < 3").write.parquet(f"{root}/activities.parquet")
    assert {r.id for r in activity_upsert(spark, root).collect()} == {1, 2}
    df.where("id > 1").write.mode("overwrite").parquet(f"{root}/activities.parquet")
    got = sorted(tuple(r) for r in activity_upsert(spark, root).collect())
    assert got == sorted(tuple(r) for r in upsert_view(merge_activity_versions(None, df)).collect())


def test_keyed_sink_replaces_only_its_own_files(spark, scratch_dir):
    root = tempfile.mkdtemp(dir=scratch_dir)
    docs = spark.createDataFrame([("activity/1_activity.json", "one"), ("activity/2_activity.json", "two")],
                                 "relative_path string, content string")
    land_keyed(docs, root, "relative_path", "content")
    land_keyed(docs.where("relative_path like '%2_%'").withColumn("content", F.lit("TWO")), root,
               "relative_path", "content")
    with open(os.path.join(root, "activity/1_activity.json")) as fh:
        assert fh.read() == "one"
    with open(os.path.join(root, "activity/2_activity.json")) as fh:
        assert fh.read() == "TWO"
    assert sorted(os.listdir(os.path.join(root, "activity"))) == ["1_activity.json", "2_activity.json"]


def test_merge_is_idempotent_and_split_free(spark):
    df = _acts(spark)
    whole = upsert_view(merge_activity_versions(None, df))
    part = merge_activity_versions(None, df.where("fetched_at > '2025-01-01 00:30:00'"))
    part = merge_activity_versions(part, df.where("fetched_at <= '2025-01-01 00:30:00'"))
    again = upsert_view(merge_activity_versions(part, df))
    key = sorted(tuple(r) for r in whole.collect())
    assert key == sorted(tuple(r) for r in again.collect())
    one = {r.id: r for r in whole.collect()}[1]
    assert (one.name, one.commute, one.n_versions) == ("a2", True, 2)


def _stage_batches(spark, df, folder, n):
    for k in range(n):
        df.where(F.col("id") % n == k).coalesce(1).write.mode("append").parquet(folder)


def _run_twice(spark, scratch_dir, df, start):
    """Stream ``df`` in several batches, stop, add every row again and restart from the checkpoint."""
    src, folder = (tempfile.mkdtemp(dir=scratch_dir) for _ in range(2))
    _stage_batches(spark, df, src, 3)
    for _ in range(2):
        run_available(start(spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(src), folder))
        df.coalesce(1).write.mode("append").parquet(src)
    return folder


def test_streaming_upsert_survives_restart(spark, scratch_dir):
    df = _acts(spark)
    folder = _run_twice(spark, scratch_dir, df, start_activity_upsert)
    got = sorted(tuple(r) for r in upserted_activities(spark, folder).collect())
    assert got == sorted(tuple(r) for r in upsert_view(merge_activity_versions(None, df)).collect())


def test_hourly_loads_count_documents_and_first_loads_over_a_restart(spark, scratch_dir):
    folder = _run_twice(spark, scratch_dir, _acts(spark), start_hourly_loads)
    got = {r.hour_start: (r.n_docs, r.n_new_ids) for r in hourly_loads(spark, folder).collect()}
    assert got == {T0: (5, 5), T0 + timedelta(hours=1): (1, 1), T0 + timedelta(hours=2): (1, 0)}


def test_overlaps_with_long_spans_against_brute_force(spark):
    import random

    rnd = random.Random(11)
    rows = []
    for i in range(1, 160):
        start = T0 + timedelta(seconds=rnd.randint(0, 40 * 86400))
        elapsed = rnd.choice([0, 60, 3600, 7200, 90000, 10 * 86400, 400 * 86400])
        rows.append((i, rnd.choice([1, 2]), "x", "Run", False, start.strftime("%Y-%m-%dT%H:%M:%SZ"), elapsed, T0))
    df = spark.createDataFrame(rows, ACT_SCHEMA)
    got = sorted(tuple(r) for r in ar.overlapping_activities_of(df).collect())
    want = []
    for x in rows:
        for y in rows:
            if x[0] < y[0] and x[1] == y[1]:
                sx = datetime.strptime(x[5], "%Y-%m-%dT%H:%M:%SZ")
                sy = datetime.strptime(y[5], "%Y-%m-%dT%H:%M:%SZ")
                ov = (min(sx + timedelta(seconds=x[6]), sy + timedelta(seconds=y[6])) - max(sx, sy)).total_seconds()
                if ov > 0:
                    want.append((x[1], x[0], y[0], int(ov)))
    assert got == sorted(want)


def test_profile_history_merge_is_order_free(spark):
    from stridelake.plans.ingest import merge_profile_versions, profile_history

    cols = "account_id bigint, updated_at string, requested_at timestamp, response_id bigint, city string, weight double"
    s1 = spark.createDataFrame([(1, "v1", T0, 1, "A", 60.0), (1, "v2", T0 + timedelta(days=1), 2, "B", 61.0)], cols)
    s2 = spark.createDataFrame([(1, "v1", T0 + timedelta(days=2), 3, "C", 62.0), (1, "v3", T0 + timedelta(days=3), 4,
                                                                                   None, None)], cols)
    one = profile_history(merge_profile_versions(merge_profile_versions(None, s1), s2))
    other = profile_history(merge_profile_versions(merge_profile_versions(None, s2), s1.unionByName(s1)))
    rows = sorted(tuple(r) for r in one.collect())
    assert rows == sorted(tuple(r) for r in other.collect())
    assert [(r[1], r[4], r[5]) for r in rows] == [("v1", False, "A"), ("v2", False, "B"), ("v3", True, None)]


def test_quota_monitor_counts_copies_once_across_batches_and_restarts(spark, scratch_dir):
    schema = "response_id bigint, run_id bigint, requested_at timestamp, status int"
    rows = [(i, 1, T0 + timedelta(minutes=7 * i), 429 if i % 4 == 0 else 200) for i in range(1, 13)]
    src = tempfile.mkdtemp(dir=scratch_dir)
    folder = tempfile.mkdtemp(dir=scratch_dir)
    first, second = rows[:8], rows[5:] + rows[:2]
    spark.createDataFrame(first, schema).coalesce(1).write.mode("append").parquet(src)

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
        run_available(start_quota_monitor(stream, folder))

    run()
    spark.createDataFrame(second, schema).coalesce(1).write.mode("append").parquet(src)
    run()
    got = sorted(tuple(r) for r in quota_windows(spark, folder).collect())
    want = {}
    for rid, run_id, at, status in rows:
        start = at.replace(minute=at.minute - at.minute % 15, second=0, microsecond=0)
        n, t = want.get((run_id, start), (0, 0))
        want[(run_id, start)] = (n + 1, t + (status == 429))
    assert got == sorted((k[0], k[1], v[0], v[1]) for k, v in want.items())


def test_failed_keyed_landing_leaves_all_old_files(spark, scratch_dir):
    root = tempfile.mkdtemp(dir=scratch_dir)
    rows = spark.range(40).select(F.format_string("d/%d.json", "id").alias("p"), F.lit("old").alias("c"))
    land_keyed(rows, f"file://{root}", "p", "c", partitions=4)
    broken = rows.withColumn("c", F.when(F.col("p") == "d/7.json", F.raise_error(F.lit("no answer"))).otherwise("new"))
    with pytest.raises(Exception, match="no answer"):
        land_keyed(broken, root, "p", "c", partitions=4)
    assert os.listdir(root) == ["d"] and len(os.listdir(f"{root}/d")) == 40
    assert {open(f"{root}/d/{k}.json").read() for k in range(40)} == {"old"}
    land_keyed(rows.limit(0), root, "p", "c")
    assert os.listdir(root) == ["d"]


def test_named_files_are_read_by_few_tasks(spark, scratch_dir):
    root = tempfile.mkdtemp(dir=scratch_dir)
    rows = spark.range(300).select(F.format_string("a/%d é.json", "id").alias("p"), F.format_string("text\n%d", "id").alias("c"))
    land_keyed(rows, root, "p", "c")
    back = read_keyed(rows.where("p not like 'a/1%'"), root, "p")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.where("p not like 'a/1%'").collect()))
    assert back.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism


def test_staged_files_need_no_folder_per_target(scratch_dir):
    staged = tempfile.mkdtemp(dir=scratch_dir)
    part = StagedFiles(staged).write(iter([(f"{k}/activity/{k}.json", "{}") for k in range(50)]))
    assert os.listdir(staged) == [part.name]
    assert not any(entry.is_dir() for entry in os.scandir(f"{staged}/{part.name}"))


def test_series_load_takes_each_arriving_file_once(spark, scratch_dir):
    landing, folder = tempfile.mkdtemp(dir=scratch_dir), tempfile.mkdtemp(dir=scratch_dir)

    def land(name, text='{"time": {"data": [0, 1]}}', days_old=0):
        os.makedirs(os.path.dirname(f"{landing}/{name}"), exist_ok=True)
        with open(f"{landing}/{name}", "w") as out:
            out.write(text)
        at = T0.timestamp() - days_old * 86_400
        os.utime(f"{landing}/{name}", (at, at))

    def load():
        run_available(start_incremental_series_load(spark, landing, folder, max_files=20))
        return sorted(map(tuple, read_series_table(spark, folder).collect()))

    first = [f"{k}/streams/{k}_streams.json" for k in range(60)]
    for name in [*first, "_hidden.json", "1/.part.json", "_staged/a.json", "1/notes.txt"]:
        land(name)
    want = [(name, name.split("/")[0], 2) for name in first]
    assert load() == sorted(want)
    land("1/streams/a b+c%20é_streams.json", "{}", days_old=30)  # arrives late, with an old time
    land("deep/er/and/deeper/7_streams.json", "no document")
    want += [("1/streams/a b+c%20é_streams.json", "", None), ("deep/er/and/deeper/7_streams.json", "7", None)]
    assert load() == sorted(want)
    assert load() == sorted(want)

"""Published versions: what can be read, what goes, and when."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

from stridelake.plans.table_versions import publish_load_days
from stridelake.sinks import tables
from stridelake.sinks.tables import labelled_versions, publish_table, published


def _loads(spark, days):
    rows = [(k % 3, f"day {d}", float(k), datetime(2025, 1, 1) + timedelta(days=d, hours=k)) for d in days for k in range(d % 2 + 2)]
    return spark.createDataFrame(rows + rows[:1], "id bigint, name string, distance double, fetched_at timestamp")


def _files(table):
    return {f.removeprefix("file:") for f in table.inputFiles()}


def test_last_versions_stay_as_they_were(spark):
    versions = publish_load_days(_loads(spark, range(4)), "versions_test", kept=2)
    assert list(versions) == ["20250103", "20250104"]
    old, files = {tuple(r) for r in versions["20250104"].collect()}, _files(versions["20250103"])
    again = publish_load_days(_loads(spark, range(4)), "versions_test", kept=2)
    assert {day: _files(v) for day, v in again.items()} == {day: _files(v) for day, v in versions.items()}
    versions = publish_load_days(_loads(spark, range(6)), "versions_test", kept=3)
    assert list(versions) == ["20250104", "20250105", "20250106"]
    assert {tuple(r) for r in versions["20250104"].collect()} == old
    assert not any(map(os.path.exists, files))
    latest = published(spark, "silver", "versions_test")
    assert {tuple(r) for r in latest.collect()} == {tuple(r) for r in versions["20250106"].collect()}
    assert labelled_versions(spark, "silver", "no_such") == {}


def test_replaced_versions_go_when_no_reader_is_left(spark, monkeypatch):
    first = publish_table(spark.range(1), "silver", "replaced")
    second = publish_table(spark.range(2), "silver", "replaced")
    assert (first.count(), second.count()) == (1, 2)
    gone = _files(first)
    monkeypatch.setattr(tables, "READERS_S", -60)
    assert publish_table(spark.range(3), "silver", "replaced").count() == 3
    assert published(spark, "silver", "replaced").count() == 3
    assert not any(map(os.path.exists, gone))

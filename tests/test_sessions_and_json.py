"""Jobs in sessions of any time zone, tables made of part files, and what counts as JSON."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from stridelake.functions import jsonfn
from stridelake.streaming import jobs
from tests.conftest import data_dir


@pytest.mark.parametrize("text, kind", [
    ('{"a": 1}', "object"), (' {"a": [1]}\n', "object"), ("[1, 2]", "array"), ("5", "value"), ('"x"', "value"),
    ('{"a": 1} trailing', None), ('{"a":1}{"b":2}', None), ("{'a': 1}", None), ('{"a":1,"a":2}', None), ("1,2", None),
    ("1] x", None), ("1} x", None), ("", None), ("  ", None), (None, None)])
def test_one_strict_definition_of_json(spark, text, kind):
    row = spark.createDataFrame([(text,)], "t string").select(
        jsonfn.is_json("t"), jsonfn.is_object("t"), jsonfn.is_array("t")).first()
    assert tuple(row) == (kind is not None, kind == "object", kind == "array")


@pytest.mark.parametrize("table, job", [
    ("api_responses", jobs.quota_monitor_stream), ("activities", jobs.activity_upsert_stream),
    ("activities", jobs.hourly_load_stream), ("activity_streams", jobs.series_minute_stream)])
def test_streams_read_tables_of_several_files(spark, tmp_path, table, job):
    spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet").repartition(3).write.parquet(str(tmp_path / f"{table}.parquet"))
    one, several = (sorted(map(repr, job(spark, root).select(F.struct("*")).collect())) for root in (data_dir("sf0.001"), str(tmp_path)))
    assert one == several and one


def test_long_texts_are_judged_as_strictly(spark, monkeypatch):
    texts = {"{}": True, " [1] ": True, '"a"': True, "null": True, "  ": False, "{} x": False, "1,2": False, "1] [2": False,
             '1,"w":2': False, "{'a':1}": False, "[1": False, "1} x": False}
    rows = spark.createDataFrame(list(texts.items()), "t string, want boolean")
    for longest in (jsonfn.VARIANT_BYTES, -1):
        monkeypatch.setattr(jsonfn, "VARIANT_BYTES", longest)
        assert rows.where(jsonfn.is_json("t") != F.col("want")).collect() == []

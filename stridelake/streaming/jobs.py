"""Streaming jobs: quota monitor, activity upsert, hourly loads, series minutes, series loads.

Each ``start_*`` function takes a streaming DataFrame (or a landing root)
and a folder for its table and checkpoint, and returns the started query;
each ``(spark, root)`` function streams a table of ``root`` through it with
an available-now trigger and returns the resulting table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.operators.series import CHANNEL_TYPES, positions
from stridelake.plans.bronze import parsed_series
from stridelake.plans.silver import UPSERT_COLUMNS, merge_activity_versions, upsert_view
from stridelake.session import work_dir
from stridelake.sinks.landing import read_keyed
from stridelake.sources.landing import list_files
from stridelake.sources.tables import table_path
from stridelake.streaming.sink import append_once, appended, run_available

QUOTA_WINDOW = "15 minutes"


def _stream_table(spark: SparkSession, root: str, name: str, max_files: int = 100) -> DataFrame:
    """Stream a table that is a folder of part files, or a single file beside other tables."""
    path = table_path(root, name)
    table = spark.read.parquet(path)
    stream = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", max_files)
    if any(file.endswith(f"/{name}.parquet") for file in table.inputFiles()):
        return stream.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return stream.parquet(path)


# --- quota monitor ---------------------------------------------------------------

def start_quota_monitor(log_stream: DataFrame, folder: str):
    """Append every attempt once, with its run, 15-minute window and whether it was throttled."""
    attempts = log_stream.select("response_id", "run_id", F.window("requested_at", QUOTA_WINDOW).start.alias("window_start"),
                                 F.coalesce(F.col("status") == 429, F.lit(False)).alias("throttled"))
    return append_once(attempts, folder, ["response_id"])


def quota_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts and throttled answers per run and 15-minute window."""
    attempts = appended(spark, folder, "response_id bigint, run_id bigint, window_start timestamp, throttled boolean")
    return (attempts.groupBy("run_id", "window_start")
            .agg(F.count("*").alias("n_attempts"), F.count_if("throttled").alias("n_throttled")))


def quota_monitor_stream(spark: SparkSession, root: str) -> DataFrame:
    folder = work_dir(spark, "quota_monitor_stream")
    run_available(start_quota_monitor(_stream_table(spark, root, "api_responses"), folder))
    return quota_windows(spark, folder)


# --- activity upsert -------------------------------------------------------------

LOAD_SCHEMA = ("id bigint, athlete_id bigint, name string, sport_type string, commute boolean, fetched_at timestamp")


def start_activity_upsert(activity_stream: DataFrame, folder: str):
    """Append every load of an activity once; the newest wins when the table is read."""
    loads = activity_stream.where(F.col("id").isNotNull()).select("id", *UPSERT_COLUMNS, "fetched_at")
    return append_once(loads, folder, ["id", "fetched_at"])


def upserted_activities(spark: SparkSession, folder: str) -> DataFrame:
    """One row per activity: its newest load and how many there were."""
    return upsert_view(merge_activity_versions(None, appended(spark, folder, LOAD_SCHEMA)))


def activity_upsert_stream(spark: SparkSession, root: str) -> DataFrame:
    folder = work_dir(spark, "activity_upsert_stream")
    run_available(start_activity_upsert(_stream_table(spark, root, "activities"), folder))
    return upserted_activities(spark, folder).select("id", "athlete_id", "name", "commute", "fetched_at", "n_versions")


# --- hourly loads ----------------------------------------------------------------

def start_hourly_loads(activity_stream: DataFrame, folder: str):
    """Append the id and load time of every activity document once."""
    return append_once(activity_stream.where("id is not null and fetched_at is not null").select("id", "fetched_at"), folder,
                       ["id", "fetched_at"])


def hourly_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Documents loaded, and ids loaded for the first time, per UTC hour."""
    loads = appended(spark, folder, "id bigint, fetched_at timestamp")
    first = loads.groupBy("id").agg(F.min("fetched_at").alias("fetched_at"))
    rows = loads.select("fetched_at", F.lit(1).alias("doc"), F.lit(0).alias("new")).union(
        first.select("fetched_at", F.lit(0), F.lit(1)))
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("fetched_at") / 3600) * 3600)
    return rows.groupBy(hour.alias("hour_start")).agg(F.sum("doc").alias("n_docs"), F.sum("new").alias("n_new_ids"))


def hourly_load_stream(spark: SparkSession, root: str) -> DataFrame:
    folder = work_dir(spark, "hourly_load_stream")
    run_available(start_hourly_loads(_stream_table(spark, root, "activities"), folder))
    return hourly_loads(spark, folder)


# --- series minutes --------------------------------------------------------------

def series_minutes_of(streams: DataFrame) -> DataFrame:
    """Per file and minute of the time channel: samples, mean heart rate (> 0), top speed."""
    t, h, v = "time.data", "heartrate.data", "velocity_smooth.data"
    samples = (streams.where(F.col("time").isNotNull())
               .select("file_path", F.inline(F.expr(
                   f"transform({positions(0, f'size({t}) - 1')}, k -> named_struct("
                   f"'minute', CAST(floor(get({t}, k) / 60) AS BIGINT), "
                   f"'hr', IF(get({h}, k) > 0, get({h}, k), NULL), 'v', get({v}, k)))"))))
    return (samples.groupBy("file_path", "minute")
            .agg(F.count("*").alias("n_samples"), F.avg("hr").alias("avg_hr"), F.max("v").alias("max_velocity")))


def _append_batch(folder: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        series_minutes_of(batch).write.mode("overwrite").parquet(os.path.join(folder, f"batch={batch_id}"))
    return write


def start_series_minutes(series_stream: DataFrame, folder: str):
    """Minute summaries of each arriving series; a replayed batch rewrites only its own folder."""
    writer = (series_stream.writeStream.outputMode("append").option("checkpointLocation", f"{folder}/checkpoint")
              .foreachBatch(_append_batch(f"{folder}/table")))
    return writer


def series_minute_stream(spark: SparkSession, root: str) -> DataFrame:
    folder = work_dir(spark, "series_minute_stream")
    run_available(start_series_minutes(_stream_table(spark, root, "activity_streams"), folder))
    return spark.read.parquet(f"{folder}/table").drop("batch")


# --- incremental series load -------------------------------------------------------

ARRIVAL = "file_path string"


def note_arrivals(spark: SparkSession, landing_root: str, arrivals: str, per_file: int) -> None:
    """Append the names of series files that are not in the table ``arrivals`` yet, at most ``per_file`` to a part file."""
    names = list_files(spark, landing_root).where("endswith(path, '.json')").withColumnRenamed("path", "file_path")
    spark.createDataFrame([], ARRIVAL).write.mode("append").parquet(arrivals)
    new = names.join(spark.read.schema(ARRIVAL).parquet(arrivals), "file_path", "left_anti")
    new.write.mode("append").option("maxRecordsPerFile", per_file).parquet(arrivals)


def start_incremental_series_load(spark: SparkSession, landing_root: str, folder: str, max_files: int = 100_000):
    """Append newly landed series files to the bronze stream table (file sink, exactly once).

    Files that landed since the last call are noted in a table first, and the stream follows that table, at most
    ``max_files`` names a batch.  So its checkpoint and the driver keep no list of files, and a file counts as new
    whatever its modification time.
    """
    tasks = spark.sparkContext.defaultParallelism
    note_arrivals(spark, landing_root, f"{folder}/arrivals", max(max_files // tasks, 1))
    arrivals = spark.readStream.schema(ARRIVAL).option("maxFilesPerTrigger", min(tasks, max_files)).parquet(f"{folder}/arrivals")
    texts = read_keyed(arrivals, landing_root, "file_path").toDF("file_path", "value")
    return append_once(parsed_series(texts).drop("channels"), folder)


def read_series_table(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/table").select("file_path", "id", "n_time")

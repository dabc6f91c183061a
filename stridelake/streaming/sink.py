"""Spark's own file sink for streams whose table is merged when it is read.

The sink commits each micro-batch once, whatever restarts happen, so rows are
only ever appended.  Jobs drop repeated rows before the sink and combine what
is left when reading, which needs no order of arrival and rewrites nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def append_once(rows: DataFrame, folder: str, key: list[str] | None = None):
    """A stream writer appending ``rows`` to the table in ``folder``, each ``key`` once over all batches.

    No row is ever too late, so the keys seen are kept for good, on disk rather than on the heap.
    """
    if key:
        rows.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
        rows = rows.dropDuplicates(key)
    return (rows.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", f"{folder}/checkpoint").option("path", f"{folder}/table"))


def appended(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The committed rows of the table in ``folder``."""
    return spark.read.schema(schema).parquet(f"{folder}/table")


def run_available(stream_writer, timeout_s: float | None = None):
    """Process everything available now, then stop (restartable from the checkpoint)."""
    query = stream_writer.trigger(availableNow=True).start()
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
    return query

"""Bring the bronze tables up to date with a landing area that changed.

A manifest holds path, size and modification time of every loaded file.  Comparing it with a listing tells which files
are new, changed or gone; only new and changed ones are read and parsed.  Each table that is affected gets a new version:
the old rows but for those files, and the new rows.  The manifest moves last, so a load that fails leaves readable
tables, and the next one does its work again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, NumericType, StructType

from stridelake.functions.paths import dataset
from stridelake.plans.bronze import infer_document_schema, parse_documents, with_series_id
from stridelake.session import work_dir
from stridelake.sinks.landing import file_system
from stridelake.sinks.tables import publish_table, published

TABLES = {"athlete": "athlete", "activities": "activity_summary", "activity": "activity", "streams": "stream"}
MANIFEST = "path string, table_name string, modified_at timestamp, n_bytes bigint, n_rows bigint"


def listed_files(spark: SparkSession, root: str) -> DataFrame:
    """(``path``, ``table_name``, ``modified_at``, ``n_bytes``) of the data files under a landing root; none is read."""
    found = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json").load(root))
    path = F.substring(F.regexp_replace("path", "^file:/*", "/"), len(root.rstrip("/")) + 2, 1 << 30)
    name = dataset("path")
    for source, table in TABLES.items():
        name = F.when(dataset("path") == source, table).otherwise(name)
    return (found.select(path.alias("path"), F.col("modificationTime").alias("modified_at"), F.col("length").alias("n_bytes"))
            .withColumn("table_name", name).where(F.col("table_name").isin(*TABLES.values())))


def read_files(files: DataFrame, root: str) -> DataFrame:
    """(``table_name``, ``_source``, ``value``): the whole text of each listed ``path``, read where the row is."""
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = file_system(root)
        for frame in frames:
            for table, path in zip(frame["table_name"], frame["path"]):
                with store.open_input_stream(f"{base}/{path}") as file:
                    yield pd.DataFrame({"table_name": [table], "_source": [path], "value": [file.read().decode("utf-8", "replace")]})
    return (files.select("table_name", "path").repartition(files.sparkSession.sparkContext.defaultParallelism, "path")
            .mapInPandas(read, "table_name string, _source string, value string"))


def _fit(a: DataType, b: DataType) -> bool:
    """Whether Spark unites two column types without losing anything."""
    if isinstance(a, StructType) and isinstance(b, StructType):
        return all(_fit(f.dataType, b[f.name].dataType) for f in a.fields if f.name in b.names)
    return a == b or isinstance(a, NumericType) and isinstance(b, NumericType)


def united(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of both; a column that only one has is null in the other, columns of different kinds become text."""
    def text(df: DataFrame, name: str) -> Column:
        column = F.col(f"`{name}`")
        return F.to_json(column) if isinstance(df.schema[name].dataType, (StructType, ArrayType)) else column.cast("string")

    clash = [f.name for f in old.schema.fields if f.name in new.columns and not _fit(f.dataType, new.schema[f.name].dataType)]
    old, new = (df.withColumns({c: text(df, c) for c in clash}) if clash else df for df in (old, new))
    return old.unionByName(new, allowMissingColumns=True)


def update_bronze(spark: SparkSession, landing_root: str, name: str) -> DataFrame:
    """Refresh the tables ``bronze.<name>_<table>``; per data file, what happened to it and the rows it has now.

    ``name`` stands for the landing area, wherever its files lie at the time.
    """
    before = published(spark, "bronze", f"{name}_manifest")
    before = spark.createDataFrame([], MANIFEST) if before is None else before
    old = before.select("path", *[F.col(c).alias(f"old_{c}") for c in ("table_name", "modified_at", "n_bytes", "n_rows")])
    same = (F.col("modified_at") == F.col("old_modified_at")) & (F.col("n_bytes") == F.col("old_n_bytes"))
    action = (F.when(F.col("old_table_name").isNull(), "new").when(F.col("table_name").isNull(), "gone")
              .when(same, "kept").otherwise("changed"))
    path = f"{work_dir(spark, 'bronze_update')}/"
    listed_files(spark, landing_root).join(old, "path", "full").withColumn("action", action).write.parquet(f"{path}files")
    files = spark.read.parquet(f"{path}files")
    read_files(files.where("action in ('new', 'changed')"), landing_root).write.parquet(f"{path}texts")
    texts = spark.read.schema("table_name string, _source string, value string").parquet(f"{path}texts")

    loaded = spark.createDataFrame([], "path string, rows bigint")
    stale = files.where("action != 'kept'").select(F.coalesce("table_name", "old_table_name").alias("table_name"), F.col("path").alias("_source"))
    affected = {r.table_name for r in stale.select("table_name").distinct().collect()}
    for table in TABLES.values():
        current = published(spark, "bronze", f"{name}_{table}")
        if current is not None and table not in affected:
            continue
        own = texts.where(F.col("table_name") == table).select("_source", "value")
        rows = parse_documents(own, infer_document_schema(own), explode=table == "activity_summary")
        if table == "stream":
            rows = with_series_id(rows)
        if current is not None:
            gone = stale.where(F.col("table_name") == table).select("_source")
            rows = united(current.join(gone, "_source", "left_anti"), rows)
        version = publish_table(rows, "bronze", f"{name}_{table}")
        loaded = loaded.union(version.join(own.select("_source"), "_source", "left_semi").groupBy("_source").count())

    n_rows = F.when(F.col("action") == "gone", 0).when(F.col("action") == "kept", F.col("old_n_rows")).otherwise(F.coalesce("rows", F.lit(0)))
    report = files.join(loaded, "path", "left").withColumn("n_rows", n_rows.cast("bigint"))
    done = publish_table(report.select("path", F.coalesce("table_name", "old_table_name").alias("table_name"), "action", "n_rows",
                                       "modified_at", "n_bytes"), "bronze", f"{name}_refresh")
    publish_table(done.where("action != 'gone'").select("path", "table_name", "modified_at", "n_bytes", "n_rows"), "bronze", f"{name}_manifest")
    return done.select("path", "table_name", "action", "n_rows")


BRONZE_UPDATE_SQL = r"""
WITH f AS (SELECT path, content, modified_at, false AS now FROM landed_files UNION ALL SELECT *, true FROM relanded_files),
d AS (SELECT path, now, modified_at, strlen(content) AS n_bytes,
             CASE WHEN regexp_full_match(path, '[^/]*/athlete\.json') THEN 'athlete'
                  WHEN regexp_full_match(path, '[^/]*/activities\.json') THEN 'activity_summary'
                  WHEN regexp_full_match(path, '[^/]*/activity/[^/_.][^/]*\.json') THEN 'activity'
                  WHEN regexp_full_match(path, '[^/]*/streams/[^/_.][^/]*\.json') THEN 'stream' END AS table_name,
             CASE WHEN path LIKE '%/activities.json' AND json_valid(content) AND json_type(CASE WHEN json_valid(content) THEN content END) = 'ARRAY'
                  THEN json_array_length(CASE WHEN json_valid(content) THEN content END) ELSE 1 END AS n_rows
      FROM (SELECT path, modified_at, now, content FROM f))
SELECT path, table_name,
       CASE WHEN o.path IS NULL THEN 'new' WHEN n.path IS NULL THEN 'gone'
            WHEN o.modified_at = n.modified_at AND o.n_bytes = n.n_bytes THEN 'kept' ELSE 'changed' END AS action,
       CAST(CASE WHEN n.path IS NULL THEN 0 WHEN o.modified_at = n.modified_at AND o.n_bytes = n.n_bytes THEN o.n_rows
                 ELSE n.n_rows END AS BIGINT) AS n_rows
FROM (FROM d WHERE NOT now) o FULL JOIN (FROM d WHERE now) n USING (path, table_name)
WHERE table_name IS NOT NULL
"""

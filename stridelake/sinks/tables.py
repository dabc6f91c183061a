"""Publishing tables by whole replacement, under a name that later queries can use.

Every publication writes a complete new version as a catalog table; only after
that write succeeded does the view ``<layer schema>.<name>`` move to it.  A
failed write leaves the previous version readable, and a new schema simply
comes with the new version.  Replaced versions go a week later, when no running
query reads them any more.

A version may also be published under a label, to be queried as it was for as
long as ``keep_versions`` lets it.
"""

from __future__ import annotations

import re
import time
import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession

PREFIX = "stridelake"
READERS_S = 7 * 86_400  # for so long a query may go on reading a version that was replaced
VERSION = "_v([0-9]{10})_[0-9a-f]{12}"  # what follows a table's name in those of its versions: when it was published


def table_name(layer: str, name: str) -> str:
    """The full name under which table ``name`` of a layer (bronze, silver, gold, ...) is published."""
    return f"`{PREFIX}_{layer}`.`{name}`"


def publish_table(df: DataFrame, layer: str, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Replace table ``name`` of ``layer`` by ``df`` and return the published version."""
    spark = df.sparkSession
    ensure_layers(spark, PREFIX, (layer,))
    version = f"{name}_v{int(time.time())}_{uuid.uuid4().hex[:12]}"
    df.write.format("parquet").partitionBy(*partition_by).saveAsTable(table_name(layer, version))
    _show(spark, layer, name, version)
    for old, published_at in _versions(spark, layer, name):
        if old != version and published_at < time.time() - READERS_S:
            spark.sql(f"DROP TABLE IF EXISTS {table_name(layer, old)}")
    return spark.table(table_name(layer, version))


def _show(spark: SparkSession, layer: str, name: str, version: str) -> None:
    spark.sql(f"CREATE OR REPLACE VIEW {table_name(layer, name)} AS SELECT * FROM {table_name(layer, version)}")


def _names(spark: SparkSession, layer: str, pattern: str) -> list[re.Match]:
    """Tables and views of a layer whose whole name matches."""
    rows = spark.sql(f"SHOW TABLES IN `{PREFIX}_{layer}`").collect()
    return sorted(filter(None, (re.fullmatch(pattern, r.tableName) for r in rows)), key=lambda m: m[0])


def _versions(spark: SparkSession, layer: str, name: str) -> list[tuple[str, int]]:
    """The versions of a table, oldest first, and when they were published."""
    return [(m[0], int(m[1])) for m in _names(spark, layer, re.escape(name.lower()) + VERSION)]


def publish_version(df: DataFrame, layer: str, name: str, label: str) -> DataFrame:
    """Publish ``df`` as ``<name>_at_<label>``, and let ``<name>`` show it too.  Labels rise from version to version."""
    spark = df.sparkSession
    table = publish_table(df, layer, f"{name}_at_{label}")
    _show(spark, layer, name, _versions(spark, layer, f"{name}_at_{label}")[-1][0])
    return table


def labelled_versions(spark: SparkSession, layer: str, name: str) -> dict[str, DataFrame]:
    """The versions of ``name`` that can be read, by label, oldest first."""
    ensure_layers(spark, PREFIX, (layer,))
    found = _names(spark, layer, re.escape(name.lower()) + "_at_([0-9a-z]+)")
    return {m[1]: spark.table(table_name(layer, m[0])) for m in found}


def keep_versions(spark: SparkSession, layer: str, name: str, keep: int) -> list[str]:
    """Drop all labelled versions but the last ``keep`` (at least the current one), with their files; the dropped labels."""
    old = list(labelled_versions(spark, layer, name))[:-max(keep, 1)]
    for label in old:
        spark.sql(f"DROP VIEW {table_name(layer, f'{name}_at_{label}')}")
        for version, _ in _versions(spark, layer, f"{name}_at_{label}"):
            spark.sql(f"DROP TABLE {table_name(layer, version)}")
    return old


def published(spark: SparkSession, layer: str, name: str) -> DataFrame | None:
    """The current version of a published table, or None before its first publication."""
    full = table_name(layer, name)
    return spark.table(full) if spark.catalog.tableExists(full) else None


def name_for(root: str, name: str) -> str:
    """A table name of its own for each data root, for tables that are merged into and not replaced."""
    return f"{name}_{zlib.crc32(root.rstrip('/').encode()):08x}"


def ensure_layers(spark: SparkSession, prefix: str = PREFIX, layers=("raw", "bronze", "silver", "gold")) -> list[str]:
    """Create the layer schemas if missing; running it again changes nothing."""
    names = [f"{prefix}_{layer}" for layer in layers]
    for name in names:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{name}`")
    return names

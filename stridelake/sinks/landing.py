"""Landing datasets as JSON Lines and as one file per key.

``land_jsonl`` replaces a whole dataset: every column is written, nulls as
explicit nulls, so a reread gives back the same rows.  ``land_keyed`` keeps
the file-per-id layout of the landing area.  A Spark data source stages the
new files first; only when all of them are there do tasks move each into
place, so a failed job leaves every old file, a reader sees the old or the new
document, never half of one, and files of other ids are left alone.  It works
on any file system that Arrow opens by URI (local, S3, GCS, HDFS).
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage


def land_jsonl(df: DataFrame, path: str, order: list[str] | None = None) -> None:
    """Replace the dataset at ``path`` with ``df`` as JSON Lines, nulls kept.

    With ``order`` the rows are range-partitioned by it, so every file holds a
    contiguous, sorted slice and a very large key still spreads over files.
    """
    out = df
    if order:
        out = df.repartitionByRange(*order).sortWithinPartitions(*order)
    (out.write.mode("overwrite").option("ignoreNullFields", "false")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path))


def land_text(df: DataFrame, column: str, path: str) -> None:
    """Replace the dataset at ``path`` with the raw text of ``column``, one line per row."""
    df.select(F.col(column).alias("value")).write.mode("overwrite").text(path)


def file_system(uri: str) -> tuple[FileSystem, str]:
    """The file system of a folder and the folder's path on it."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


@dataclass
class StagedPart(WriterCommitMessage):
    """The folder in which a task staged its files."""
    name: str


class StagedFiles(DataSourceWriter):
    """Writes (relative_path, content) rows as files of a new folder; its file ``parts`` appears when all are there.

    A task numbers its files in one folder and lists where they belong beside them: target folders are made only once
    their files arrive.
    """

    def __init__(self, folder: str) -> None:
        self.folder = folder

    def write(self, iterator: Iterator[Row]) -> StagedPart:
        files, folder = file_system(self.folder)
        part, targets = uuid.uuid4().hex, []
        files.create_dir(f"{folder}/{part}")
        for relative_path, content in iterator:
            with files.open_output_stream(f"{folder}/{part}/{len(targets)}") as out:
                out.write(content.encode())
            targets.append(relative_path)
        with files.open_output_stream(f"{folder}/{part}/targets") as out:
            out.write(json.dumps(targets).encode())
        return StagedPart(part)

    def commit(self, messages: list[StagedPart | None]) -> None:
        files, folder = file_system(self.folder)
        files.create_dir(folder)
        with files.open_output_stream(f"{folder}/parts") as out:
            out.write("\n".join(m.name for m in messages if m).encode())

    def abort(self, messages: list[StagedPart | None]) -> None:
        """Nothing was moved yet; the caller drops the staged files."""


class KeyedFiles(DataSource):
    """Spark's name for the writer above: ``df.write.format("keyed_files").save(folder)``."""

    @classmethod
    def name(cls) -> str:
        return "keyed_files"

    def schema(self) -> str:
        return "relative_path string, content string"

    def writer(self, schema, overwrite: bool) -> StagedFiles:
        return StagedFiles(self.options["path"])


def _move_parts(staged: str, root: str):
    def move(parts: Iterator[Row]) -> None:
        files, source = file_system(staged)
        _, target = file_system(root)
        for part in parts:
            with files.open_input_stream(f"{source}/{part.name}/targets") as listed:
                targets = json.loads(listed.read())
            for number, relative_path in enumerate(targets):
                old, new = f"{source}/{part.name}/{number}", f"{target}/{relative_path}"
                try:
                    files.move(old, new)
                except FileNotFoundError:
                    if files.get_file_info(old).type == FileType.NotFound:
                        continue  # an earlier attempt of this task moved it
                    files.create_dir(new.rpartition("/")[0])
                    files.move(old, new)
    return move


def land_keyed(df: DataFrame, root: str, relative_path: str, content: str, partitions: int | None = None) -> None:
    """Write each row's ``content`` to ``root/relative_path``, replacing that file only.

    Rows are hash-partitioned by target path, so one path is written by one task.  Rows without a path or content are
    left out.
    """
    spark = df.sparkSession
    spark.dataSource.register(KeyedFiles)
    data = df.select(F.col(relative_path).alias("relative_path"), F.col(content).alias("content")).dropna()
    # many small files: their number counts, not their size, by which Spark would merge partitions
    data = data.repartition(partitions or spark.sparkContext.defaultParallelism, "relative_path")
    staged = f"{root.rstrip('/')}/_staged-{uuid.uuid4().hex}"
    files, folder = file_system(staged)
    try:
        data.write.format("keyed_files").mode("append").save(staged)
        with files.open_input_stream(f"{folder}/parts") as names:
            parts = [(name,) for name in names.read().decode().split()]
        if parts:
            spark.createDataFrame(parts, "name string").repartition(len(parts)).foreachPartition(_move_parts(staged, root))
    finally:
        if files.get_file_info(folder).type != FileType.NotFound:
            files.delete_dir(folder)


def read_keyed(df: DataFrame, root: str, relative_path: str) -> DataFrame:
    """(``relative_path``, ``content``) of the files that the rows name: no folder is listed, and a task reads many files."""
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, folder = file_system(root)
        for frame in frames:
            for start in range(0, len(frame), 500):
                names, texts = frame["relative_path"].iloc[start:start + 500], []
                for name in names:
                    with files.open_input_stream(f"{folder}/{name}") as file:
                        texts.append(file.read().decode(errors="replace"))
                yield pd.DataFrame({"relative_path": names, "content": texts})

    paths = df.select(F.col(relative_path).alias("relative_path")).dropna()
    return (paths.repartition(df.sparkSession.sparkContext.defaultParallelism, "relative_path")
            .mapInPandas(read, "relative_path string, content string"))

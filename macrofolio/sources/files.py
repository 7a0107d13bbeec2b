"""Utilities for small metadata files on any file system that Spark is configured to access."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.functions import array, array_min, count, regexp_replace
from pyspark.sql.types import StructType

from macrofolio.operators.frames import create_literal_df

Record = dict[str, Any]


def _get_jvm_class(spark: SparkSession, name: str):
    """Look up a JVM class in a single Py4J call instead of one call per package."""
    return getattr(spark._jvm, name)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, which is independent of the working directory."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def find_files_possibly_missing_columns(
    spark: SparkSession, location: str, file_format: str, schema: StructType
) -> Iterator[str]:
    """Find the files that may lack a column of ``schema`` and need a footer check to confirm.

    A scan rules out files with at least one non-null value in every column. The scan is skipped
    for a single file, where it is not worth the cost.
    """
    # A file that cannot be read with this schema yields no rows, so it remains a candidate.
    df = spark.read.load(location, file_format, schema, ignoreCorruptFiles=True)
    # Fetch the paths as one string, since Py4J would transfer an array element by element.
    join_strings = _get_jvm_class(spark, "org.apache.hadoop.util.StringUtils").join
    paths = join_strings("\r\n", df._jdf.inputFiles()).splitlines()
    if len(paths) <= 1:
        return map(unquote, paths)

    # Normalize URIs: Spark reports the same file as both "file:///name" and "file:/name".
    file_col = regexp_replace("file_path", "^([^/]+:)///", "$1/").alias("file")
    all_files_df = create_literal_df(spark, zip(paths), "file_path string").select(
        file_col
    )
    verified_files_df = (
        df.select("_metadata.file_path", *schema.names)
        .groupBy(file_col)
        .agg(array_min(array(*map(count, schema.names))).alias("fewest"))
        .filter("fewest > 0")
    )
    unverified_files = all_files_df.join(verified_files_df, "file", "anti").collect()
    return map(unquote, sorted(row.file for row in unverified_files))


def column_names(spark: SparkSession, file_path: str, file_format: str) -> list[str]:
    """Return a file's column names. Parquet footers are read directly to avoid a Spark job."""
    if file_format != "parquet":
        return spark.read.load(file_path, file_format).columns
    reader = _get_jvm_class(spark, "org.apache.parquet.hadoop.ParquetFileReader")
    footer = reader.readFooter(
        spark._jsc.hadoopConfiguration(), _resolve_hadoop_path(spark, file_path)[1]
    )
    schema = footer.getFileMetaData().getSchema()
    return [schema.getFieldName(index) for index in range(schema.getFieldCount())]


def list_subfolders(spark: SparkSession, location: str) -> list[str]:
    """Return the names of a folder's immediate subfolders."""
    file_system, path = _resolve_hadoop_path(spark, location)
    entries = file_system.listStatus(path)
    return [entry.getPath().getName() for entry in entries if entry.isDirectory()]


class UniqueFolder:
    """A randomly named folder that no other writer uses, so it is safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._file_system, self._path = _resolve_hadoop_path(spark, self.path)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._file_system.delete(self._path, True)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique folder path to write to, and delete the folder on exit."""
    folder = UniqueFolder(spark, parent, "macrofolio")
    try:
        yield folder.path
    finally:
        folder.remove()


@contextmanager
def new_file(spark: SparkSession, location: str) -> Iterator[Callable[[bytes], None]]:
    """Create a file that must not exist yet, and yield a function that appends bytes to it."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.create(path, False)
    try:
        yield stream.write
    finally:
        stream.close()


class Journal:
    """An append-only commit log: a folder of JSON records numbered from 1. The latest is current.

    Each record is written to a hidden temporary file and then renamed, so commits are atomic.
    Records are never modified or deleted. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._file_system, self._root = _resolve_hadoop_path(spark, folder)

    def __len__(self) -> int:
        # Streams add a record per micro-batch, so use exponential search instead of listing files.
        low, high = 0, 1
        while self._has(high):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._has(mid) else (low, mid)
        return low

    def latest(self) -> Record | None:
        """Return the latest record, or None if the journal is empty."""
        version = len(self)
        if not version:
            return None
        stream = self._file_system.open(self._path(version))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def add(self, record: Record) -> None:
        """Commit a new record atomically."""
        temp_path = self._root.suffix(f"/.draft-{uuid.uuid4().hex}")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        target_path = self._path(len(self) + 1)
        if not self._file_system.rename(temp_path, target_path):
            raise OSError(
                f"could not commit {target_path}: is another job writing there?"
            )

    def _path(self, version: int):
        return self._root.suffix(f"/{version:08d}.json")

    def _has(self, version: int) -> bool:
        return self._file_system.exists(self._path(version))

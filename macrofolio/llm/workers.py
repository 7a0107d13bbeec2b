"""Run vectorized code in Python workers on size-limited chunks."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

import macrofolio
from macrofolio.llm.arrays import lengths_to_offsets
from macrofolio.sources.files import new_file
from macrofolio.sources.scratch import new_scratch_path

CHUNK_BYTES = 1 << 20
LARGE_CHUNK_BYTES = 4 << 20
"""Chunk size for work done once per distinct word in a chunk. Usually holds a whole batch."""
CHUNK_ROWS = 4096

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARCHIVE = "macrofolio-tasks.zip"
_ship_package_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the workers and cap the Arrow batch size unless already configured.

    By default, a batch of long texts uses tens of megabytes in both the JVM and the worker.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, LARGE_CHUNK_BYTES * 7 // 8)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Make the package importable on the executors, unless it was submitted as an archive."""
    package_dir = Path(macrofolio.__file__).parent
    sc = spark.sparkContext
    with _ship_package_lock:
        if not package_dir.is_dir() or any(
            name.endswith(_ARCHIVE) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for path in package_dir.rglob("*.py"):
                archive.writestr(
                    path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
                )
        archive_path = f"{new_scratch_path(spark)}/{_ARCHIVE}"
        with new_file(spark, archive_path) as write:
            write(buffer.getvalue())
        sc.addPyFile(archive_path)


def sanitize_text(column: str = "text") -> Column:
    """Prepare a text column for workers: replace invalid UTF-8 and turn nulls into ``""``."""
    return coalesce(make_valid_utf8(column), lit("")).alias("text")


def iter_chunk_slices(
    column: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield row slices that split a string, binary or numeric list array into chunks.

    A value larger than ``max_bytes`` gets its own chunk.
    """
    if pa.types.is_list(column.type):
        offsets = (
            lengths_to_offsets(column.value_lengths().to_numpy())
            * column.type.value_type.byte_width
        )
    else:
        offsets = lengths_to_offsets(pc.binary_length(column).to_numpy())
    start = 0
    while start < len(column):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + CHUNK_ROWS)
        yield slice(start, stop)
        start = stop


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's rows in chunks, sized by :func:`iter_chunk_slices` on ``column``."""
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch[column], max_bytes):
            yield batch[chunk_slice]


def chunked_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    max_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` once per chunk.

    Chunks are sized by :func:`iter_chunk_slices` on the first input column.
    """

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for chunk_slice in iter_chunk_slices(columns[0], max_bytes):
                yield func(*(column[chunk_slice] for column in columns))

    prepare_workers(spark)
    return arrow_udf(apply, return_type)


def histogram(
    df: DataFrame, encode: Callable[[pa.Array], np.ndarray], num_bins: int
) -> np.ndarray:
    """Count the integer codes that ``encode`` produces from a single-column DataFrame.

    Codes must be less than ``num_bins``. Counts are pre-aggregated per partition, and at most
    ``num_bins`` totals are collected to the driver.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_bins, np.int64)
        for chunk in iter_chunks(batches, "value"):
            counts += np.bincount(encode(chunk["value"]), minlength=num_bins)
        seen_codes = np.flatnonzero(counts)
        yield pa.record_batch({"code": seen_codes, "count": counts[seen_codes]})

    prepare_workers(df.sparkSession)
    partial_counts = df.toDF("value").mapInArrow(
        count_partition, "code long, count long"
    )
    code_counts = (
        partial_counts.groupBy("code").agg(F.sum("count").alias("count")).toArrow()
    )
    totals = np.zeros(num_bins, np.int64)
    totals[code_counts["code"].to_numpy()] = code_counts["count"].to_numpy()
    return totals

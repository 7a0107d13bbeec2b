"""A large string lookup table for workers, backed by memory-mapped files.

Entries are sorted by the 64-bit xxHash digest of their key, which is stored alongside the key and
value. Spark does the sorting, and each task writes its range partition as an uncompressed Arrow
stream. All workers on a host share one copy through the page cache, and only the pages accessed
by a lookup are read.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, shiftright, xxhash64
from xxhash import xxh64_intdigest

from macrofolio.errors import InvalidInputError
from macrofolio.llm.workers import prepare_workers
from macrofolio.sources.scratch import checkpoint, new_scratch_path

_SPARK_HASH_SEED = 42
# Per-entry overhead: the digest plus the key and value offsets.
_FIXED_BYTES = 16


@dataclass(frozen=True)
class DigestArray:
    """Handle that tasks use to locate and query the lookup files."""

    files: tuple[str, ...]
    digest_bits: int

    @classmethod
    def build(
        cls,
        entries: DataFrame,
        max_bytes: int,
        digest_bits: int = 64,
        file_bytes: int = 32 << 20,
    ) -> DigestArray:
        """Write ``key``/``value`` rows to files and distribute them to all executors.

        Keys must be unique. Each task holds at most about ``file_bytes`` of entries. Because every
        executor stores a full copy on disk, input larger than ``max_bytes`` is rejected before any
        lookup file is written.
        """
        spark = entries.sparkSession
        digest = shiftright(xxhash64("key"), 64 - digest_bits).alias("digest")
        entries = checkpoint(entries.select(digest, "key", "value"))
        entry_bytes = octet_length("key") + octet_length("value") + _FIXED_BYTES
        total_bytes = entries.agg(F.sum(entry_bytes)).first()[0]
        if not total_bytes:
            return cls((), digest_bits)
        if total_bytes > max_bytes:
            raise InvalidInputError(
                f"the entries take {total_bytes} bytes, more than {max_bytes}"
            )

        prepare_workers(spark)
        output_dir = new_scratch_path(spark)
        partitioned = entries.repartitionByRange(
            math.ceil(total_bytes / file_bytes), "digest"
        )
        streams = partitioned.sortWithinPartitions("digest").mapInArrow(
            _serialize_partition, "content binary"
        )
        # The text sink writes bytes unchanged and commits them safely on any file system. The
        # newline it appends comes after the Arrow end-of-stream marker.
        streams.select(col("content").cast("string")).write.text(
            output_dir, compression="none"
        )
        paths = spark.read.text(output_dir).inputFiles()
        for path in paths:
            spark.sparkContext.addFile(path)
        return cls(tuple(path.rpartition("/")[2] for path in paths), digest_bits)

    def get(self, keys: list[str]) -> pa.Array:
        """Return each key's value, or null if missing. Compares keys to resolve hash collisions."""
        if not self.files:
            return pa.nulls(len(keys), pa.string())
        hashes = (xxh64_intdigest(key.encode(), _SPARK_HASH_SEED) for key in keys)
        digests = np.fromiter(hashes, np.uint64, len(keys)).view(np.int64) >> (
            64 - self.digest_bits
        )
        order = np.argsort(digests)
        digests, query_keys = digests[order], pa.array(keys, pa.string()).take(order)
        starts = [0, *np.searchsorted(digests, list(self._ranges)[1:]).tolist()]
        values = [
            _lookup_values(entries, digests[start:stop], query_keys[start:stop])
            for entries, start, stop in zip(
                self._ranges.values(), starts, [*starts[1:], len(keys)]
            )
        ]
        return pa.concat_arrays(values).take(np.argsort(order))

    @cached_property
    def _ranges(self) -> dict[int, pa.RecordBatch]:
        """Each file's zero-copy, memory-mapped batch, keyed and sorted by its minimum digest."""
        buffers = (
            pa.memory_map(SparkFiles.get(name)).read_buffer() for name in self.files
        )
        batches = [
            pa.ipc.open_stream(buffer).read_next_batch() for buffer in buffers if buffer
        ]
        return dict(
            sorted((entries["digest"][0].as_py(), entries) for entries in batches)
        )


def _serialize_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize a partition to a single binary value: an Arrow stream with contiguous columns."""
    if batches := list(batches):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batches[0].schema) as stream:
            stream.write_batch(pa.concat_batches(batches))
        yield pa.record_batch({"content": [sink.getvalue().to_pybytes()]})


def _lookup_values(
    entries: pa.RecordBatch, query_digests: np.ndarray, keys: pa.Array
) -> pa.Array:
    digests = entries["digest"].to_numpy()
    match_indices = np.full(len(keys), -1)
    positions = np.searchsorted(digests, query_digests)
    pending = np.arange(len(keys))
    # Keys with colliding digests are adjacent, so probe them sequentially.
    while len(pending):
        pending = pending[positions[pending] < len(digests)]
        pending = pending[digests[positions[pending]] == query_digests[pending]]
        keys_equal = pc.equal(
            entries["key"].take(positions[pending]), keys.take(pending)
        )
        is_match = keys_equal.to_numpy(zero_copy_only=False)
        match_indices[pending[is_match]] = positions[pending[is_match]]
        pending = pending[~is_match]
        positions[pending] += 1
    return (
        entries["value"]
        .take(pa.array(match_indices, mask=match_indices < 0))
        .cast(pa.string())
    )

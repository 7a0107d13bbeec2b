"""Prefix filtering: prune documents that cannot match and find the rarest shingles of the rest.

Under a global shingle ordering, two matching sets must share a shingle among the first few of
each, called their prefixes (Chaudhuri, Ganti and Kaushik, 2006). Shingles are ordered by ascending
corpus frequency. Those unique to one set can be omitted, which leaves most prefixes empty.

Every shingle is counted, so shuffle size matters. Each shingle is shuffled as 32 bits, packed with
the others from its chunk that map to the same bucket. Hash collisions within a bucket can only
produce false-positive candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline, pmod

from macrofolio import settings
from macrofolio.llm.arrays import (
    search_sorted,
    from_binary,
    concat_ranges,
    row_sums,
    find_runs,
    take_rows,
    to_binary,
    to_lists,
)
from macrofolio.llm.jaccard.shingles import Similarity, fingerprints
from macrofolio.llm.workers import LARGE_CHUNK_BYTES, iter_chunks

_MIN_BUCKETS = 64
_MAX_FREQUENT_SHINGLES = 1 << 20
_CHUNK_FREQUENCY_THRESHOLD = 3

# One row packs several sets' values for a bucket, along with each set's key and value count.
_PACKED_BUCKET_SCHEMA = "bucket int, set_keys binary, counts binary, values binary"

# Tokens sort shingles rarest first, by packing: bit length of the count, bucket, 32-bit hash.
_RARITY_SHIFT = 56
_MOST_FREQUENT_RANK = 127 << _RARITY_SHIFT


def summarize_shingle_sets(texts_df: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each ``node`` with the ``size``, ``set_key`` and ``set_check`` of its shingle set.

    The first row of each chunk also lists that chunk's frequent shingles in ``repeated``.
    """
    schema = (
        f"node {texts_df.schema['node'].dataType.simpleString()}, size long, set_key long, "
        "set_check long, repeated array<long>, repeats array<long>"
    )
    return texts_df.mapInArrow(partial(_summarize_partition, similarity), schema)


def find_prefixes(
    texts_df: DataFrame,
    summaries_df: DataFrame,
    sets_df: DataFrame,
    similarity: Similarity,
) -> DataFrame:
    """Return ``node``, ``size``, ``shared`` and ``prefix`` for each distinct set that may match.

    ``shared`` is an upper bound on a set's shingle overlap with any other set.
    """
    spark = texts_df.sparkSession
    total_shingles = summaries_df.agg(F.sum("size")).first()[0] or 0
    buckets = max(
        _MIN_BUCKETS, math.ceil(total_shingles / (8 * settings.rows_per_task(spark)))
    )
    common = spark.sparkContext.broadcast(
        _find_frequent_shingles(summaries_df, total_shingles)
    )

    def choose_bucket_prefixes(
        packed_table: pa.Table, bucket_sets: pa.Table
    ) -> pa.Table:
        return _choose_prefixes(packed_table, bucket_sets, similarity)

    packed_df = texts_df.select("text").mapInArrow(
        partial(_partition_shingles, similarity, common, buckets), _PACKED_BUCKET_SCHEMA
    )
    # Hash partitioning would give some tasks several buckets and others none.
    by_bucket = packed_df.repartitionById(buckets, "bucket").groupBy("bucket")
    tokens_df = by_bucket.applyInArrow(
        lambda table: _count_bucket_shingles(table, buckets), _PACKED_BUCKET_SCHEMA
    )
    set_bucket = pmod("set_key", buckets).cast("int").alias("bucket")
    bucketed_sets_df = sets_df.select("node", "size", "set_key", set_bucket)
    node_type = texts_df.schema["node"].dataType.simpleString()
    schema = f"node {node_type}, size long, shared long, prefix array<long>"
    return (
        tokens_df.groupBy("bucket")
        .cogroup(bucketed_sets_df.groupBy("bucket"))
        .applyInArrow(choose_bucket_prefixes, schema)
    )


def _summarize_partition(
    similarity: Similarity, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text", LARGE_CHUNK_BYTES):
        shingles, sizes = similarity.shingle(chunk["text"])
        set_keys, set_checks = fingerprints(shingles, sizes)
        first_indices = np.unique(set_keys, return_index=True)[1]
        sorted_shingles = np.sort(take_rows(shingles, sizes, first_indices)[0])
        starts, counts = find_runs(sorted_shingles)
        is_frequent = counts >= _CHUNK_FREQUENCY_THRESHOLD
        list_lengths = np.where(np.arange(len(sizes)) == 0, is_frequent.sum(), 0)
        yield pa.record_batch(
            {
                "node": chunk["node"],
                "size": sizes,
                "set_key": set_keys,
                "set_check": set_checks,
                "repeated": to_lists(
                    sorted_shingles[starts[is_frequent]].view(np.int64), list_lengths
                ),
                "repeats": to_lists(counts[is_frequent], list_lengths),
            }
        )


def _find_frequent_shingles(
    summaries_df: DataFrame, total_shingles: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingles that would skew their bucket, sorted, and their frequency ranks.

    Each accounts for more than 1/2^20 of all shingles, so there are fewer than 2^20 of them.
    """
    frequent_table = (
        summaries_df.select(inline(arrays_zip("repeated", "repeats")))
        .groupBy("repeated")
        .agg(F.sum("repeats").alias("repeats"))
        .filter(col("repeats") > total_shingles / _MAX_FREQUENT_SHINGLES)
        .toArrow()
    )
    shingles = frequent_table["repeated"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    frequency_order = np.argsort(
        _bit_length(frequent_table["repeats"].to_numpy()[order]), kind="stable"
    )
    return shingles[order], np.argsort(frequency_order).astype(np.uint32)


def _partition_shingles(
    similarity: Similarity,
    common: Broadcast,
    buckets: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Partition shingles into hash buckets for counting.

    Frequent shingles need no counting, so their ranks go to a negative bucket chosen by set key.
    """
    common_shingles, common_ranks = common.value
    for chunk in iter_chunks(batches, "text", LARGE_CHUNK_BYTES):
        shingles, sizes = similarity.shingle(chunk["text"])
        set_keys, first_indices = np.unique(
            fingerprints(shingles, sizes)[0], return_index=True
        )
        shingles, sizes = take_rows(shingles, sizes, first_indices)
        set_keys = np.repeat(set_keys, sizes)
        values = shingles.astype(np.uint32)
        bucket_ids = ((shingles >> 32) * buckets >> 32).view(np.int64)
        positions, is_common = search_sorted(common_shingles, shingles)
        values[is_common] = common_ranks[positions[is_common]]
        bucket_ids[is_common] = -1 - set_keys[is_common] % buckets
        yield _pack(bucket_ids, set_keys, values)


def _count_bucket_shingles(packed_table: pa.Table, buckets: int) -> pa.Table:
    """Count one bucket's shingles and emit tokens for the shared ones, rebucketed by set key."""
    set_keys, values = _unpack(packed_table, np.uint32, once_per_set=True)
    bucket_id = packed_table["bucket"][0].as_py()
    if bucket_id < 0:
        tokens = _MOST_FREQUENT_RANK | values.astype(np.int64)
    else:
        sorted_entries = np.sort(
            values.astype(np.uint64) << 32 | np.arange(len(values), dtype=np.uint64)
        )
        starts, counts = find_runs((sorted_entries >> 32).astype(np.uint32))
        starts = starts[counts > 1]
        counts = counts[counts > 1]
        log_counts = np.zeros(len(values), np.int8)
        positions = sorted_entries[concat_ranges(starts, counts)].astype(np.uint32)
        log_counts[positions] = np.repeat(_bit_length(counts), counts)
        set_keys, values, log_counts = (
            column[log_counts > 0] for column in (set_keys, values, log_counts)
        )
        tokens = log_counts.astype(np.int64) << _RARITY_SHIFT | bucket_id << 32 | values
    return pa.Table.from_batches([_pack(set_keys % buckets, set_keys, tokens)])


def _choose_prefixes(
    packed_table: pa.Table, bucket_sets: pa.Table, similarity: Similarity
) -> pa.Table:
    if not len(packed_table):
        return pa.table({})
    set_keys, tokens = _unpack(packed_table, np.int64)
    order = np.argsort(set_keys, kind="stable")
    set_keys, tokens = set_keys[order], tokens[order]
    lookup_keys = bucket_sets["set_key"].to_numpy()
    starts, stops = (
        np.searchsorted(set_keys, lookup_keys, side) for side in ("left", "right")
    )
    # Unshared shingles sort first, so they already account for part of the prefix.
    lengths = (
        stops - starts - similarity.least_overlap(bucket_sets["size"].to_numpy()) + 1
    )
    candidate_rows = np.flatnonzero(lengths > 0)
    starts = starts[candidate_rows]
    stops = stops[candidate_rows]
    lengths = lengths[candidate_rows]
    for start, stop in zip(starts.tolist(), stops.tolist()):
        tokens[start:stop].sort()
    candidates = (
        bucket_sets.select(["node", "size"])
        .take(candidate_rows)
        .append_column("shared", [stops - starts])
    )
    return candidates.append_column(
        "prefix", to_lists(tokens[concat_ranges(starts, lengths)], lengths)
    )


def _pack(
    bucket_ids: np.ndarray, set_keys: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Pack values into one row per bucket. Each set's values are contiguous in input and output."""
    min_dtype = np.min_scalar_type(-1 - np.abs(bucket_ids).max(initial=0))
    order = np.argsort(bucket_ids.astype(min_dtype), kind="stable")
    bucket_ids = bucket_ids[order]
    set_keys = set_keys[order]
    set_starts, counts = find_runs(bucket_ids, set_keys)
    bucket_starts, sets_per_bucket = find_runs(bucket_ids[set_starts])
    return pa.record_batch(
        {
            "bucket": bucket_ids[set_starts[bucket_starts]].astype(np.int32),
            "set_keys": to_binary(set_keys[set_starts], sets_per_bucket),
            "counts": to_binary(counts.astype(np.int32), sets_per_bucket),
            "values": to_binary(values[order], row_sums(counts, sets_per_bucket)),
        }
    )


def _unpack(
    packed_table: pa.Table, dtype: type, once_per_set: bool = False
) -> tuple[np.ndarray, ...]:
    """Unpack into parallel set key and value arrays. ``once_per_set`` drops duplicate sets."""
    set_keys = from_binary(packed_table["set_keys"], np.int64)[0]
    counts = from_binary(packed_table["counts"], np.int32)[0]
    values = from_binary(packed_table["values"], dtype)[0]
    if once_per_set:
        set_keys, first_indices = np.unique(set_keys, return_index=True)
        values, counts = take_rows(values, counts, first_indices)
    return np.repeat(set_keys, counts), values


def _bit_length(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts)[1]

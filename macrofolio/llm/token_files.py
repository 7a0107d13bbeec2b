"""Write and read a compressed, tokenized corpus.

Token ids are encoded with a single Huffman code built from their corpus-wide frequencies. A store
is a folder of three Parquet tables, so it works on any file system and is committed by Spark:

``code``
    ``id`` and ``bits``, the length of its canonical code.
``records``
    One row per document, sorted by ``doc_id`` within and across files: ``shard``, ``offset``
    (its token offset within the shard), ``n_tokens``, the encoded ``payload``, and
    ``checkpoints``, the bit offsets at which its blocks can be decoded independently.
``shards``
    ``shard``, ``base`` (its global token offset) and ``block_ids``. This table is written last,
    so a store without it is incomplete.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, spark_partition_id, substring

from macrofolio.llm.arrays import (
    from_binary,
    from_lists,
    lengths_to_offsets,
    to_binary,
    to_lists,
)
from macrofolio.llm.huffman import HuffmanCode, code_lengths
from macrofolio.llm.tokenizing import LibraryEncoder
from macrofolio.llm.workers import (
    LARGE_CHUNK_BYTES,
    histogram,
    chunked_udf,
    sanitize_text,
)
from macrofolio.operators.frames import create_literal_df
from macrofolio.sources.scratch import scratch_table


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    max_bits: int = 18,
    block_ids: int = 256,
) -> None:
    """Tokenize each ``text`` in full, append ``eos_id``, and write a store to a new ``folder``.

    A null or empty text is stored as just the EOS token. Rows with a null ``doc_id`` sort last,
    and rows with duplicate ids are all stored, ordered by their encoded bytes. Other columns are
    ignored, and empty input produces an empty store. Only compressed token ids are shuffled.
    """
    spark = docs.sparkSession
    encoder = LibraryEncoder(tokenizer_path)
    id_type = encoder.id_type
    if not 0 <= eos_id < encoder.id_limit:
        raise ValueError(f"the tokenizer has no id {eos_id}")
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def tokenize(texts: pa.Array) -> pa.Array:
        ids, counts = broadcast_encoder.value.encode(texts)
        return to_binary(
            np.insert(ids, lengths_to_offsets(counts)[1:], eos_id), counts + 1
        )

    # Tokenization is the most expensive step, so materialize it for both counting and encoding.
    tokenize_udf = chunked_udf(spark, tokenize, "binary", LARGE_CHUNK_BYTES)
    with scratch_table(
        docs.select("doc_id", tokenize_udf(sanitize_text()).alias("ids"))
    ) as tokenized:
        counts = histogram(
            tokenized.select("ids"),
            lambda ids: from_binary(ids, id_type)[0],
            encoder.id_limit,
        )
        code = HuffmanCode(code_lengths(counts, max_bits), block_ids)
        lengths = create_literal_df(
            spark, enumerate(code.lengths.tolist()), "id int, bits int"
        )
        lengths.coalesce(1).write.parquet(f"{folder}/code")
        _build_records(tokenized, code, id_type).write.parquet(
            f"{folder}/records", compression="none"
        )

    # There is one row per file, so the window is small and the table is safe to broadcast.
    records = spark.read.parquet(f"{folder}/records")
    sizes = records.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    base = F.sum("size").over(Window.partitionBy(lit(0)).orderBy("shard")) - col("size")
    shards = sizes.select(
        "shard", base.alias("base"), lit(block_ids).alias("block_ids")
    )
    shards.write.parquet(f"{folder}/shards")


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    The ids are packed as little-endian unsigned 32-bit integers, the format data loaders expect.
    Filters on ``doc_id`` are pushed down to the files, so only matching records are decoded.
    """
    shards = spark.read.parquet(f"{folder}/shards")
    lengths = (
        spark.read.parquet(f"{folder}/code").toArrow().sort_by("id")["bits"].to_numpy()
    )
    code = HuffmanCode(
        lengths.astype(np.int64), shards.agg(F.max("block_ids")).first()[0] or 1
    )

    def decode(
        payloads: pa.Array, checkpoints: pa.Array, n_tokens: pa.Array
    ) -> pa.Array:
        counts = n_tokens.to_numpy()
        ids = code.decode(
            from_binary(payloads, np.uint8), from_lists(checkpoints)[0], counts
        )
        return to_binary(ids.astype("<u4", copy=False), counts)

    ids = chunked_udf(spark, decode, "binary")("payload", "checkpoints", "n_tokens")
    records = spark.read.parquet(f"{folder}/records").join(broadcast(shards), "shard")
    start = col("base") + col("offset")
    return records.select("doc_id", start.alias("start"), "n_tokens", ids.alias("ids"))


def _build_records(
    tokenized: DataFrame, code: HuffmanCode, id_type: np.dtype
) -> DataFrame:
    schema = "n_tokens long, payload binary, checkpoints array<long>"
    encode_udf = chunked_udf(
        tokenized.sparkSession, partial(_encode, code, id_type), schema
    )
    by_doc_id = col("doc_id").asc_nulls_last()
    sorted_df = (
        tokenized.select("doc_id", encode_udf("ids").alias("coded"))
        .select("doc_id", "coded.*")
        # The second partition key lets a heavily duplicated doc_id span several shards.
        .repartitionByRange(by_doc_id, substring("payload", 1, 16))
        .sortWithinPartitions(by_doc_id, "payload", "n_tokens")
        .withColumn("shard", spark_partition_id())
    )
    return sorted_df.mapInArrow(
        _add_offsets, f"{sorted_df.schema.toDDL()}, offset long"
    )


def _encode(code: HuffmanCode, id_type: np.dtype, packed: pa.Array) -> pa.Array:
    ids, counts = from_binary(packed, id_type)
    payloads, checkpoints = code.encode(ids, counts)
    columns = [pa.array(counts), to_binary(*payloads), to_lists(*checkpoints)]
    return pa.StructArray.from_arrays(columns, ["n_tokens", "payload", "checkpoints"])


def _add_offsets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        offsets = total + lengths_to_offsets(batch["n_tokens"].to_numpy())
        total = offsets[-1]
        yield batch.append_column("offset", pa.array(offsets[:-1]))

"""Write streams to warehouse tables with exactly-once semantics.

Spark checkpoints the files each micro-batch read, and every table records its last committed
batch ID. A batch replayed after a restart is therefore skipped by the tables that have already
committed it. No stream sets a watermark, so arbitrarily late rows are still processed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.types import StructType

from macrofolio.settings import shuffle_partitions
from macrofolio.sources import files
from macrofolio.sources.readers import Source, stream_table
from macrofolio.sources.schemas import Table
from macrofolio.sources.scratch import cached
from macrofolio.sources.warehouse import Warehouse

# State is never evicted, so use RocksDB to keep it on disk rather than on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_BEFORE_FIRST_BATCH = -1


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a file stream.

    Without an ``interval``, the stream processes the available files and stops, which suits
    scheduled jobs. With one, such as ``"5 minutes"``, it polls for new files until stopped.
    """

    files_per_batch: int = 10_000
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


class StreamJob:
    """A named streaming job whose checkpoint is stored alongside its output tables."""

    def __init__(
        self,
        name: str,
        spark: SparkSession,
        source: Source,
        output: str | None,
        trigger: TriggerConfig,
    ):
        self.warehouse = Warehouse(spark, output)
        self._progress = f"{self.warehouse.root}/_streams/{name}"
        self._spark = spark
        self._source = source
        self._pace = trigger

    def read(self, table: Table) -> DataFrame:
        """Read an input table as a streaming DataFrame."""
        return stream_table(
            self._spark, self._source, table, self._pace.files_per_batch
        )

    def run(
        self,
        rows: DataFrame,
        table_schemas: Mapping[str, StructType | str],
        write_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> None:
        """Run the query, calling ``write_batch`` to write each micro-batch to the given tables."""
        for name, schema in table_schemas.items():
            self._open_table(name, schema)

        def write_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
            if any(
                self.warehouse.version(name).batch_id < batch_id
                for name in table_schemas
            ):
                write_batch(batch_df, batch_id)
            else:
                # Already committed, but the batch must still run to update the state store.
                batch_df.write.format("noop").mode("append").save()

        interval = self._pace.interval
        writer = (
            rows.writeStream.outputMode(mode)
            .foreachBatch(write_if_uncommitted)
            .option("checkpointLocation", self._progress)
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
        )
        with _default_settings(self._spark, _STATE_SETTINGS):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def append_all(
        self,
        rows: DataFrame,
        split_by_table: Callable[[DataFrame], Mapping[str, DataFrame]],
    ) -> None:
        """Split each micro-batch with ``split_by_table`` and append each part to its table."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                for name, df in split_by_table(batch_df).items():
                    self.warehouse.append(name, df, batch_id)

        self.run(
            rows,
            {name: df.schema for name, df in split_by_table(rows).items()},
            write_batch,
        )

    def keep_snapshot(
        self,
        name: str,
        agg_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Apply ``transform`` to a small streaming aggregate and overwrite the table each batch."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.warehouse.write(name, transform(batch_df), batch_id)

        self.run(agg_df, {name: transform(agg_df).schema}, write_batch, mode="complete")
        return self.warehouse.read(name)

    def bucket(self, keys: Sequence[str]) -> Column:
        """Return the hash bucket expression that partitions a large table by ``keys``.

        As with Spark's state store, the shuffle partition count is fixed on the stream's first run.
        """
        layout = files.Journal(self._spark, f"{self._progress}-layout")
        if not len(layout):
            layout.add({"buckets": shuffle_partitions(self._spark)})
        return pmod(xxhash64(*keys), layout.latest()["buckets"])

    def merge(
        self, name: str, updates: DataFrame, keys: Sequence[str], batch_id: int
    ) -> None:
        """Upsert ``updates`` by key, rewriting only the affected buckets."""
        bucket = self.bucket(keys)
        affected_buckets = get_affected_buckets(updates, bucket)
        target = self.warehouse.read(name, affected_buckets)
        merged = target.join(updates, list(keys), "left_anti").unionByName(
            updates[target.columns]
        )
        self.warehouse.replace_partitions(
            name, merged, bucket, affected_buckets, batch_id
        )

    def _open_table(self, name: str, schema: StructType | str) -> None:
        if not self.warehouse.exists(name):
            self.warehouse.create(name, schema, _BEFORE_FIRST_BATCH)
        last_batch_id = self.warehouse.version(name).batch_id
        if last_batch_id is None:
            raise ValueError(
                f"{name} in {self.warehouse.root} was written by a batch job;"
                " a stream would double its rows and needs an output of its own"
            )
        if last_batch_id != _BEFORE_FIRST_BATCH and not files.exists(
            self._spark, self._progress
        ):
            raise ValueError(
                f"{name} holds batches, but {self._progress} is gone;"
                " restore it or start again in a new output"
            )


def get_affected_buckets(rows: DataFrame, bucket: Column) -> list[int]:
    """Collect the distinct bucket IDs in ``rows``; the fixed bucket count bounds the result."""
    return [bucket_id for (bucket_id,) in rows.select(bucket).distinct().collect()]


def deduplicate_stream(records: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate a stream on ``id_column``, no matter how late a duplicate arrives.

    Streaming deduplication has no map-side combine, unlike aggregation, so all duplicates of a
    record would be shuffled to one task. Deduplicate each Arrow batch first to limit that skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[id_column].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return records.mapInArrow(deduplicate_batches, records.schema).dropDuplicates(
        [id_column]
    )


@contextmanager
def _default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset configs; a query keeps the values it started with."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

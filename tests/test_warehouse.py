"""Test that warehouse writes are atomic and each micro-batch is applied exactly once."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, floor, raise_error

from macrofolio.operators.frames import create_literal_df
from macrofolio.sources.files import Journal
from macrofolio.sources.warehouse import Warehouse
from tests.support import assert_rows_equal, failing_writes, plan_of

SCHEMA = "key string, value int"


@pytest.fixture
def warehouse(spark, output):
    return Warehouse(spark, output)


@pytest.fixture
def table(spark):
    return lambda *rows: create_literal_df(spark, rows, SCHEMA)


def test_journal_returns_latest_record(spark, output):
    assert Journal(spark, output).latest() is None
    for number in range(1, 12):
        Journal(spark, output).add({"number": number})
        assert Journal(spark, output).latest() == {"number": number}


def test_overwriting_table_from_itself_preserves_previous_snapshot(warehouse, table):
    original_df = warehouse.write("t", table(("a", 1)))
    warehouse.write("t", original_df.withColumn("value", col("value") + 1))
    assert_rows_equal(warehouse.read("t"), [("a", 2)])
    assert_rows_equal(original_df, [("a", 1)])


def test_task_failure_during_write_leaves_table_unchanged(warehouse, table):
    warehouse.write("t", table(("a", 1)))
    with pytest.raises(PySparkException, match="made-up failure"):
        warehouse.write(
            "t", table(("b", 2)).filter(raise_error("made-up failure").isNull())
        )
    assert_rows_equal(warehouse.read("t"), [("a", 1)])


def test_read_ignores_uncommitted_files(warehouse, table):
    warehouse.write("t", table(("a", 1)))
    with failing_writes("t"), pytest.raises(OSError):
        warehouse.append("t", table(("a", 2)))
    warehouse.append("t", table(("b", 3)))
    assert_rows_equal(warehouse.read("t"), [("a", 1), ("b", 3)])


def test_replace_partitions_writes_plain_parquet_and_refreshes_view(
    spark, warehouse, table
):
    partition_expr = floor(col("value") / 10)
    warehouse.create("t", SCHEMA)
    warehouse.publish("t", "parts")
    assert spark.table("parts.t").isEmpty()
    warehouse.replace_partitions(
        "t", table(("a", 1), ("b", 12), ("c", 23)), partition_expr, [0, 1, 2]
    )
    unchanged_files = warehouse.read("t", [0]).inputFiles()
    warehouse.replace_partitions(
        "t", table((None, 14), ("e", 35)), partition_expr, [1, 2, 3]
    )

    expected = [("a", 1), (None, 14), ("e", 35)]
    assert_rows_equal(warehouse.read("t"), expected)
    assert_rows_equal(spark.read.parquet(*warehouse.folders("t")), expected)
    assert_rows_equal(spark.newSession().table("parts.t"), expected)
    assert warehouse.read("t", [0]).inputFiles() == unchanged_files
    assert "Join" not in plan_of(warehouse.read("t"))


def test_compaction_merges_folders_and_preserves_batch_id(warehouse, table):
    warehouse.create("t", SCHEMA)
    for batch_id in range(3):
        warehouse.append("t", table(("a", batch_id)), batch_id)
    warehouse.compact("t")
    warehouse.append("t", table(("a", 2)), 2)
    assert len(warehouse.folders("t")) == 1
    assert_rows_equal(warehouse.read("t"), [("a", batch_id) for batch_id in range(3)])


def test_replayed_batch_is_skipped(warehouse, table):
    warehouse.create("t", SCHEMA)
    assert warehouse.read("t").isEmpty()
    for batch_id in (0, 1, 1):
        warehouse.append("t", table(("a", batch_id)), batch_id)
    assert_rows_equal(warehouse.read("t"), [("a", 0), ("a", 1)])


def test_replace_partitions_rejects_unpartitioned_table(warehouse, table):
    warehouse.write("t", table(("a", 1)))
    with pytest.raises(ValueError, match="not written by partition"):
        warehouse.replace_partitions("t", table(("a", 1)), col("value"), [1])


def test_missing_table_error_includes_table_name(warehouse):
    with pytest.raises(FileNotFoundError, match="no table t "):
        warehouse.read("t")

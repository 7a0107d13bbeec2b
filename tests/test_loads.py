"""Tests for incremental loads: appends are idempotent and catalog marts expose only the latest build."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from macrofolio.models.marts import MARTS, RISK_MART
from macrofolio.plans.build import build_all_models
from macrofolio.plans.gates import attempt_build
from macrofolio.plans.landing import (
    DOCUMENT_QUARANTINE,
    LINE_QUARANTINE,
    land_flat_exports,
)
from macrofolio.plans.loads import append_and_republish, append_feeds, republish_marts
from macrofolio.sources.catalog import get_table_type
from macrofolio.sources.warehouse import Warehouse
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    failing_writes,
    make_project,
    collect_sorted_rows,
    make_series,
)
from tests.test_plans import FEEDS, make_document

HISTORY = {
    "raw_projects": [make_project()] * 2,
    "raw_cpi": make_series("XAA", 2020, [200]),
}
# The feed duplicates the stored CPI observation, so the year has two rows, each counting all three projects.
EXTENDED_MART = [("Alfónia", "XAA", "2020", 10.0, 200.0, 3, 207.0, 69.0, 2, 5.2)] * 2


def get_table_location(spark, table: str) -> str:
    return (
        spark.sql(f"DESCRIBE EXTENDED {table}")
        .filter("col_name = 'Location'")
        .first()[1]
    )


def test_load_publishes_one_version_per_mart_and_is_idempotent(
    spark, source_of, output
):
    source = source_of(**HISTORY, **FEEDS)
    warehouse = Warehouse(spark, output)
    assert_rows_equal(
        append_and_republish(spark, source, output, database="loads"), EXTENDED_MART
    )
    for name in MARTS:
        assert get_table_type(spark, "loads", name) == "EXTERNAL"
        assert len(list(Path(output, name).glob("data-*"))) == 1
        assert_rows_equal(
            spark.read.parquet(get_table_location(spark, f"loads.{name}")),
            warehouse.read(name),
        )

    assert_rows_equal(
        append_and_republish(spark, source, output, database="loads"), EXTENDED_MART
    )
    assert_rows_equal(
        warehouse.read(DOCUMENT_QUARANTINE), FEEDS["project_documents"][-1:]
    )
    assert_rows_equal(warehouse.read(LINE_QUARANTINE), FEEDS["indicator_lines"][-1:])


def test_append_and_rebuild_run_independently_on_existing_tables(
    spark, source_of, tmp_path
):
    output = str(tmp_path / "it's stored")
    source = source_of(**HISTORY, **FEEDS)
    land_flat_exports(spark, source, output)
    build_all_models(spark, [output, source], output, database="stepwise")
    assert (
        collect_sorted_rows(append_feeds(spark, source, output), "appended_rows")
        == [(1,)] * 5
    )
    republish_marts(spark, source, output, database="stepwise")
    assert_rows_equal(spark.newSession().table(f"stepwise.{RISK_MART}"), EXTENDED_MART)

    overlapping_source = source_of(
        project_documents=[make_document(1, "P1"), make_document(9, "P1")]
    )
    append_counts_df = append_feeds(spark, overlapping_source, output).filter(
        "appended_rows > 0"
    )
    assert_rows_equal(append_counts_df, [("raw_projects", 1)])
    build_all_models(spark, [output, source], output, database="stepwise")
    assert (
        collect_sorted_rows(spark.table(f"stepwise.{RISK_MART}"), "total_projects_bid")
        == [(4,)] * 2
    )


def test_rerun_completes_partially_failed_append(spark, source_of, output):
    source = source_of(**FEEDS)
    with failing_writes("raw_cpi"), pytest.raises(OSError):
        append_feeds(spark, source, output, retry_delay=0)
    assert_rows_equal(
        append_feeds(spark, source, output).filter("appended_rows > 0"),
        [("raw_cpi", 1)],
    )
    assert Warehouse(spark, output).read("raw_unemployment").count() == 1


def test_cleanup_deletes_only_superseded_versions_from_current_run(spark, output):
    Warehouse(spark, output).write("t", spark.range(1))
    previous_dirs = Warehouse(spark, output).folders("t")
    warehouse = Warehouse(spark, output)
    for size in (2, 3):
        warehouse.write("t", spark.range(size))
    assert len(warehouse.superseded("t")) == 2
    warehouse.discard_own_superseded()
    assert (
        warehouse.superseded("t") == previous_dirs and warehouse.read("t").count() == 3
    )


def test_publish_does_not_overwrite_managed_table(spark, output):
    spark.sql("CREATE DATABASE occupied")
    spark.range(5).write.saveAsTable("occupied.t")
    warehouse = Warehouse(spark, output)
    warehouse.write("t", spark.range(1))
    with pytest.raises(ValueError, match="managed table"):
        warehouse.publish_table("t", "occupied")
    assert warehouse.write("t", spark.range(2)).count() == 2
    assert spark.table("occupied.t").count() == 5


def test_rejected_build_reports_reason_and_preserves_marts(spark, source_of, output):
    source = source_of(**HISTORY)
    status_df = attempt_build(spark, source, output, audit=True)
    assert_rows_equal(status_df, [("failed_audit", None, None, None, None)])
    assert_rows_equal(
        attempt_build(spark, source, output), [("published", None, 1, 1, 2)]
    )
    renamed_table = make_arrow_table("raw_cpi", []).rename_columns({"value": "amount"})
    pq.write_table(renamed_table, Path(source, "raw_cpi.parquet"))
    status_df = attempt_build(spark, source, output, audit=True)
    assert_rows_equal(status_df, [("bad_schema", "raw_cpi.value", 1, 1, 2)])

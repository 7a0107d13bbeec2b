"""Test that streaming results match batch results regardless of arrival order or failures."""

from __future__ import annotations

import re
from datetime import timedelta
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from macrofolio.jobs import JOBS
from macrofolio.models.staging import stg_cpi
from macrofolio.sources.warehouse import Warehouse
from macrofolio.streaming import marts, monitors, staging
from macrofolio.streaming.runner import TriggerConfig
from tests.messy import generate_messy_tables
from tests.support import (
    DEFAULT_LOADED_AT,
    MEMBERS,
    assert_matches_spec,
    assert_rows_equal,
    append_source_file,
    failing_writes,
    plan_of,
    make_observation,
    make_series,
)

# Maps each streaming job to the last table it writes in a micro-batch.
LAST_WRITTEN_TABLES = {
    "stream_land_and_stage_projects": staging.UNREADABLE_DOCUMENTS,
    "stream_stage_indicators": "stg_unemployment",
    "stream_latest_indicators": marts.UNREADABLE_LINES,
    "stream_fact_indicators": "fact_financial_indicators",
    "stream_project_totals": marts.PROJECT_TOTALS,
    "stream_audit_by_day": "audit_by_day",
    "stream_duplicate_ids": "duplicate_ids",
    "stream_sync_sessions": "sync_sessions_30_minutes",
}


@pytest.fixture
def inbox(tmp_path):
    """Create a source with one directory per table, all empty except the country mapping."""
    source = str(tmp_path / "inbox")
    append_source_file(source, "country_mapping", MEMBERS)
    for name in generate_messy_tables():
        append_source_file(source, name, [])
    return source


@pytest.mark.parametrize("job", LAST_WRITTEN_TABLES)
def test_recovers_from_mid_batch_failure_without_data_loss_or_duplicates(
    spark, inbox, output, job
):
    def append_half(offset: int) -> None:
        for name, rows in generate_messy_tables().items():
            append_source_file(inbox, name, rows[offset::2])

    append_half(0)
    JOBS[job](spark, inbox, output)
    append_half(1)
    with failing_writes(LAST_WRITTEN_TABLES[job]), pytest.raises(
        StreamingQueryException
    ):
        JOBS[job](spark, inbox, output)
    result_df = JOBS[job](spark, inbox, output)
    assert_matches_spec(result_df, inbox, job)
    assert not re.search("Join|Window|Aggregate", plan_of(result_df))


def test_partial_fact_row_is_updated_when_matching_indicator_arrives(
    spark, inbox, output
):
    measures = ["unemployment_rate", "cpi_value"]
    append_source_file(inbox, "raw_cpi", [make_observation("XAA", 2020, 100)])
    assert_rows_equal(
        marts.stream_fact_indicators(spark, inbox, output)[measures], [(None, 100.0)]
    )
    append_source_file(inbox, "raw_unemployment", [make_observation("AA", 2020, 5)])
    append_source_file(
        inbox,
        "raw_unemployment",
        [make_observation("AA", 2020, "a batch of nothing but junk")],
    )
    facts_df = marts.stream_fact_indicators(
        spark, inbox, output, TriggerConfig(files_per_batch=1)
    )
    assert_rows_equal(facts_df[measures], [(5.0, 100.0)])
    folders = Warehouse(spark, output).folders("fact_financial_indicators")
    assert_rows_equal(spark.read.parquet(*folders), facts_df)


def test_small_batch_with_wide_year_range_reads_only_affected_buckets(
    spark, inbox, output
):
    append_source_file(inbox, "raw_cpi", make_series("XAA", 1925, [100] * 100))
    marts.stream_fact_indicators(spark, inbox, output, database="live")
    append_source_file(
        inbox,
        "raw_unemployment",
        [make_observation("XAA", year, 5) for year in (1925, 2024)],
    )
    with mock.patch.object(
        Warehouse, "read", autospec=True, side_effect=Warehouse.read
    ) as read_spy:
        facts_df = marts.stream_fact_indicators(spark, inbox, output)
    buckets_per_read = [
        call.args[2]
        for call in read_spy.call_args_list
        if call.args[1] == marts.FACT_INPUTS
    ]
    assert buckets_per_read and all(len(buckets) <= 2 for buckets in buckets_per_read)
    assert len(Warehouse(spark, output).folders(marts.FACT_INPUTS)) == 8
    assert (facts_df.count(), facts_df.dropna().count()) == (100, 2)
    assert_rows_equal(
        spark.newSession().table("live.fact_financial_indicators"), facts_df
    )


def test_late_lines_do_not_overwrite_newer_values_or_duplicate_quarantined_rows(
    spark, inbox, output
):
    # A synthetic truncated line is included in both files.
    malformed_line = (9, "cpi", "Lugar,", DEFAULT_LOADED_AT)
    earlier_loaded_at = DEFAULT_LOADED_AT - timedelta(days=400)
    append_source_file(
        inbox,
        "indicator_lines",
        [
            (1, "cpi", "Lugar,XAA,2020,,1", DEFAULT_LOADED_AT),
            malformed_line,
            malformed_line,
        ],
    )
    append_source_file(
        inbox,
        "indicator_lines",
        [(2, "cpi", "Lugar,XAA,2020,,2", earlier_loaded_at), malformed_line],
    )
    latest_df = marts.stream_latest_indicators(
        spark, inbox, output, TriggerConfig(files_per_batch=1)
    )
    assert_rows_equal(latest_df, [("cpi", "XAA", 2020, 1.0, DEFAULT_LOADED_AT)])
    assert_rows_equal(
        Warehouse(spark, output).read(marts.UNREADABLE_LINES), [malformed_line]
    )


def test_late_row_merges_two_sessions(spark, inbox, output):
    def ingest_and_get_session_sizes(*minutes: int) -> list[int]:
        timestamps = [
            DEFAULT_LOADED_AT + timedelta(minutes=minute) for minute in minutes
        ]
        append_source_file(
            inbox,
            "raw_cpi",
            [make_observation("XAA", 2020, 1, loaded=ts) for ts in timestamps],
        )
        monitors.stream_sync_sessions(spark, inbox, output)
        sessions_df = (
            Warehouse(spark, output)
            .read("sync_sessions_30_minutes")
            .orderBy("started_at")
        )
        return [session.row_count for session in sessions_df.collect()]

    assert ingest_and_get_session_sizes(0, 60, 91) == [1, 1, 1]
    assert ingest_and_get_session_sizes(30) == [3, 1]


def test_stream_rejects_table_written_by_batch_job(spark, inbox, output):
    stg_cpi(spark, inbox, output)
    with pytest.raises(ValueError, match="output of its own"):
        staging.stream_stage_indicators(spark, inbox, output)


def test_stream_rejects_table_with_missing_checkpoint(spark, inbox, output):
    Warehouse(spark, output).create(
        marts.PROJECT_TOTALS, "country_code string", batch_id=7
    )
    with pytest.raises(ValueError, match="is gone"):
        marts.stream_project_totals(spark, inbox, output)

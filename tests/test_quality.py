"""Tests for data quality audits, profiling and repairs. Malformed names and labels are synthetic."""

from __future__ import annotations

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from macrofolio.quality import audit, drift, parsing, profile, repairs
from macrofolio.specs import spec_sql
from tests.support import (
    DEFAULT_LOADED_AT,
    assert_rows_equal,
    append_source_file,
    group_by_key,
    make_project,
    make_observation,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture(scope="module")
def varied_source(tmp_path_factory):
    """Create a multi-file source with more distinct codes than a sketch can hold.

    Some codes have counts close to the frequent-value threshold.
    """
    source = str(tmp_path_factory.mktemp("varied"))
    borderline_codes = [
        f"B{count}" for count in range(10, 100, 5) for _ in range(count)
    ]
    for part in range(3):
        codes = [*borderline_codes, *(f"X{part}-{i}" for i in range(30_000))]
        append_source_file(
            source, "raw_cpi", [make_observation(code, 2020, None) for code in codes]
        )
    append_source_file(source, "raw_unemployment", [make_observation("", None, None)])
    append_source_file(source, "raw_projects", [make_project()])
    return source


@pytest.fixture(params=["medium_source", "messy_source", "varied_source"])
def any_source(request):
    return request.getfixturevalue(request.param)


def value_counts(source: str) -> dict[tuple, dict]:
    """Return exact value counts, including nulls, keyed by raw table and column."""
    result = run_sql(
        source, f"SELECT *, count(*) FROM ({spec_sql('raw_cells')}) GROUP BY ALL"
    )
    return {
        column: dict(counts)
        for column, counts in group_by_key(result.fetchall(), 2).items()
    }


def test_audit_compares_strings_exactly_and_raises_when_enforced(spark, source_of):
    valid_rows = [
        make_project("p1"),
        make_project("P1"),
        make_project("P1 "),
        make_project("", cntry_cd="NULL"),
    ]
    assert (
        audit.audit_sources(
            spark, source_of(raw_projects=valid_rows), enforce=True
        ).count()
        == 5
    )

    invalid_source = source_of(
        raw_projects=[*valid_rows, *[make_project("P1"), make_project(None)] * 2]
    )
    with pytest.raises(audit.AuditFailedError) as exc_info:
        audit.audit_sources(spark, invalid_source, enforce=True)
    failures = {check.test: check.failures for check in exc_info.value.failed}
    assert failures == {"unique": 1, "not_null": 2}


def test_audit_reports_missing_columns_and_type_changes(spark, source_of):
    source = source_of()
    drifted_data = {
        "country_name": ["Lugar"],
        "iso": ["iso"],
        "period": [" NA"],
        "value": [1.5],
    }
    pq.write_table(pa.table(drifted_data), f"{source}/raw_cpi.parquet")
    assert_rows_equal(
        drift.audit_column_types(spark, source)
        .filter("source = 'raw_cpi'")
        .drop("source"),
        [
            ("country_name", True, 0, 0, 0, 0, 1, 5),
            ("iso", True, 0, 0, 1, 0, 0, 3),
            ("period", True, 0, 1, 0, 0, 0, 3),
            ("date", False, 1, 0, 0, 0, 0, None),
            ("value", False, 0, 0, 0, 1, 0, 3),
        ],
    )
    with pytest.raises(
        drift.SchemaDriftError, match="date is missing.*value is double.*_at is missing"
    ):
        drift.audit_column_types(spark, source, enforce=True)


def test_schema_audit_treats_quoted_number_as_string_and_uses_last_duplicate_key(
    spark, source_of
):
    body = '{"sts_cd": "a", "sts_cd": 12, "oper_num": "12", "x": {"oper_nm": "{"}}'
    report_df = drift.audit_document_schema(
        spark, source_of(project_documents=[(1, body, DEFAULT_LOADED_AT)] * 2)
    )
    assert_rows_equal(
        report_df.filter("json_type != 'missing'").drop("first_seen"),
        [
            ("sts_cd", "number", 1, "wrong_type"),
            ("oper_num", "string", 1, "ok"),
            ("x", "object", 1, "unexpected_field"),
        ],
    )


def test_label_drift_audit_detects_changed_status_spelling(spark, source_of):
    baseline_rows = [make_project(loaded=datetime(2025, 3, day)) for day in (3, 9, 10)]
    drifted_row = make_project(loaded=datetime(2025, 3, 17), publc_sts_nm="EN CURSO")
    report_df = drift.audit_label_drift(
        spark, source_of(raw_projects=[*baseline_rows, drifted_row])
    )
    assert_rows_equal(
        report_df.filter("drift > 0.5"),
        [("publc_sts_nm", date(2025, 3, 17), 1, 1, 0.75)],
    )


def test_distinct_estimates_are_within_five_percent(spark, any_source):
    exact_counts = value_counts(any_source)
    estimates = collect_sorted_rows(profile.approx_distinct_profile(spark, any_source))
    assert len(estimates) == len(exact_counts) == 25
    for table, column, non_null_rows, estimate in estimates:
        counts = [
            count
            for value, count in exact_counts[table, column].items()
            if value is not None
        ]
        assert non_null_rows == sum(counts)
        assert abs(estimate - len(counts)) <= max(2, 0.05 * len(counts))


def test_duplicate_rows_do_not_change_distinct_estimates(spark, source_of):
    rows = [make_observation(f"X{i}", "", None) for i in range(20_000)]

    def estimate_distinct_counts(raw_cpi: list[tuple]) -> dict[str, int]:
        profile_df = profile.approx_distinct_profile(spark, source_of(raw_cpi=raw_cpi))
        return dict(
            collect_sorted_rows(
                profile_df.filter("source = 'raw_cpi'"),
                "column_name",
                "approx_distinct",
            )
        )

    baseline = estimate_distinct_counts(rows)
    assert estimate_distinct_counts(rows[::-1] * 2) == baseline
    assert (baseline["period"], baseline["value"]) == (1, 0)


def test_all_frequent_values_are_found_with_counts_within_tolerance(spark, any_source):
    estimates_by_column = group_by_key(
        collect_sorted_rows(profile.approx_frequent_values(spark, any_source)), 2
    )
    for column, counts in value_counts(any_source).items():
        total, estimates = sum(counts.values()), dict(
            estimates_by_column.get(column, [])
        )
        assert {v for v, count in counts.items() if count > 0.002 * total} - {
            None
        } <= set(estimates)
        for value, estimate in estimates.items():
            assert counts[value] >= 0.001 * total >= abs(estimate - counts[value])


def test_profiling_handles_empty_tables(spark, source_of):
    source = source_of()
    assert profile.approx_frequent_values(spark, source).isEmpty()
    profile_df = profile.approx_distinct_profile(spark, source)
    assert (
        collect_sorted_rows(profile_df, "non_null_rows", "approx_distinct")
        == [(0, 0)] * 25
    )


def test_ambiguous_country_code_resolves_to_one_member(spark, source_of):
    source = source_of(
        country_mapping=[
            ("ZZ", "XAA", "Standard"),
            ("xaa", "XB", "Later"),
            ("XAA", "XC", "Won"),
        ],
        raw_cpi=[make_observation(" xaa", 2020, 1), make_observation("xb", 2020, 1)],
        raw_projects=[make_project(cntry_cd="xb")],
    )
    assert_rows_equal(
        parsing.harmonize_country_codes(spark, source),
        [
            ("raw_cpi", " xaa", "XC", "Won", "bid_code", 1),
            ("raw_cpi", "xb", "XB", "Later", "iso3_code", 1),
            ("raw_projects", "xb", "XB", None, "none", 1),
        ],
    )


def test_name_matching_compares_code_points_ignoring_case_and_accents(spark, source_of):
    expected = [
        (" ALFO\u0301NIA", "XAA", 0),
        ("Betalia🌍🌍", "XBB", 2),
        ("Beta", None, None),
    ]
    rows = [make_project(cntry_cd="ZZ", cntry_nm=name) for name, _, _ in expected]
    matches_df = repairs.match_country_names(spark, source_of(raw_projects=rows))
    assert_rows_equal(
        matches_df.select("country_name", "suggested_code", "distance"), expected
    )


def test_labels_map_to_most_frequent_spelling(spark, source_of):
    labels = ["Vías y luz", "Vías y luz", " VIAS  Y LUZ", "Vías", None]
    rows = [make_project(f"P{i}", sector_nm=label) for i, label in enumerate(labels)]
    mapping_df = repairs.harmonize_project_labels(spark, source_of(raw_projects=rows))
    assert_rows_equal(
        mapping_df.filter("column_name = 'sector'").drop("column_name"),
        [
            ("Vías y luz", 2, "Vías y luz"),
            (" VIAS  Y LUZ", 1, "Vías y luz"),
            ("Vías", 1, "Vías"),
        ],
    )

"""Tests for column expressions on edge-case inputs. The malformed strings are synthetic."""

from __future__ import annotations

import math
import sys
import unicodedata
from datetime import date, datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from macrofolio.functions import dates, economics, kernels, numbers, statistics, text
from macrofolio.operators.frames import create_literal_df
from tests.support import assert_rows_equal, configured

NAN, INF = math.nan, math.inf
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(request, spark):
    """Yield a helper that asserts a column function maps each input to its expected output."""

    def assert_cases(function, cases: dict, input_type: str = "string") -> None:
        input_df = create_literal_df(
            spark, enumerate(cases), f"number int, given {input_type}"
        )
        actual_df = input_df.repartition(1).select("number", function(F.col("given")))
        assert_rows_equal(actual_df, enumerate(cases.values()))

    with configured(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_cases


def test_space_separators_match_unicode_zs_category():
    characters = map(chr, range(sys.maxunicode + 1))
    assert set(text.SPACE_SEPARATORS) == {
        c for c in characters if unicodedata.category(c) == "Zs"
    }


def test_normalize_trims_unicode_spaces_but_not_tabs(check):
    cases = {
        " aa ": "AA",
        "\u00a0 aa\u3000": "AA",
        "\taa\n": "\tAA\n",
        " ñ b ": "Ñ B",
        "  ": "",
    }
    check(text.normalize, cases | {None: None})
    check(lambda col: text.normalize(text.normalize(col)), cases)


def test_normalizes_to_is_consistent_with_normalize(check):
    check(
        lambda col: text.normalizes_to(col, ["ISO", "A.B"]),
        {
            "\u3000iso ": True,
            "ıſo": True,
            "İSO": False,
            "\tISO": False,
            "AxB": False,
            None: None,
        },
    )


def test_parse_number(check):
    valid = {
        "1.": 1.0,
        ".5": 0.5,
        "\t-2E+03\n": -2000.0,
        "+inf": INF,
        "-NaN": NAN,
        "1e999": INF,
    }
    invalid = (
        "",
        ".",
        "NA",
        "1.5d",
        "1f",
        "0x1p3",
        "1_000",
        "1,5",
        "1 2",
        "\u00a01",
        "٣",
        None,
    )
    check(numbers.parse_number, valid | dict.fromkeys(invalid))


def test_parse_grouped_amount(check):
    valid = {
        "1,234,567.89": 1234567.89,
        "US$ 1.234.567,89": 1234567.89,
        "-1,234": -1234.0,
    }
    invalid = (
        "1,234,56",
        "1.234,567",
        "1234,567.8",
        "US$US$1",
        "1,234.567.890",
        "",
        None,
    )
    check(numbers.parse_grouped_amount, valid | dict.fromkeys(invalid))


def test_round_half_away_uses_binary_float_value(check):
    cases = {
        1.005: 1.0,
        0.285: 0.28,
        0.125: 0.13,
        -0.125: -0.13,
        1e18: 1e18,
        INF: INF,
        NAN: NAN,
    }
    check(lambda col: numbers.round_half_away(col, 2), cases, "double")


def test_parse_year_first(check):
    valid = {
        " 2020-1-5\n": datetime(2020, 1, 5),
        "2020/01/15": datetime(2020, 1, 15),
        "2020-01-15 7:05": datetime(2020, 1, 15, 7, 5),
        "2020-01-15T07:05:09.1234567Z": datetime(2020, 1, 15, 7, 5, 9, 123456),
        "2020-01-15 07:05-03:00": datetime(2020, 1, 15, 7, 5),
    }
    invalid = (
        *(
            "2020",
            "2020-01",
            "01/15/2020",
            "2021-02-29",
            "2020-01/15",
            "2020-01-15Z",
            "now",
            "",
        ),
        *("2020-01-15 x", "2020-01-15 25:00", "2020-01-15 07", "0000-00-00", None),
    )
    check(dates.parse_year_first, valid | dict.fromkeys(invalid))


def test_parse_month_first_12h(check):
    valid = {
        "12/31/2020 12:00:00 AM": datetime(2020, 12, 31),
        "12/31/2020 12:30:00 PM": datetime(2020, 12, 31, 12, 30),
        "1/2/2020 1:2:3 pm": datetime(2020, 1, 2, 13, 2, 3),
    }
    invalid = (
        "12/31/2020",
        "12/31/2020 13:00:00 PM",
        "02/30/2020 01:00:00 AM",
        "a\n/",
        None,
    )
    check(dates.parse_month_first_12h, valid | dict.fromkeys(invalid))


def test_parse_month_first_24h_ignores_pm_suffix(check):
    valid = {
        "12/31/2020 01:30:00 PM": datetime(2020, 12, 31, 1, 30),
        "1/31/2020 13:30:00 PM": datetime(2020, 1, 31, 13, 30),
    }
    invalid = ("1/31/2020 1:30:00 PM", "12/31/2020", "2020-01-01", "")
    check(dates.parse_month_first_24h, valid | dict.fromkeys(invalid))


def test_parse_year_last(check):
    expected = date(2020, 3, 4)
    valid = dict.fromkeys(
        ["3/4/2020", "03/04/2020 01:00:00 PM", " 04.03.2020"], expected
    )
    check(
        dates.parse_year_last,
        valid | dict.fromkeys(["13/01/2020", "2020-03-04", "3/2020"]),
    )


def test_timestamp_in_session_time_zone_dst_gap_is_preserved(spark, check):
    with configured(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        check(
            dates.parse_month_first_12h,
            {"3/14/2021 2:30:00 AM": datetime(2021, 3, 14, 2, 30)},
        )


def test_percent_change_requires_positive_base(check):
    cases = {100.0: 10.0, 0.0: None, -5.0: None, None: None, NAN: NAN}
    check(
        lambda previous: economics.percent_change(lit(110.0), previous), cases, "double"
    )


def test_simple_risk_index_treats_null_as_zero(check):
    cases = {200.0: 5.2, None: 4.0, NAN: NAN}
    check(lambda cpi: economics.simple_risk_index(lit(10.0), cpi), cases, "double")


def test_array_median(check):
    cases = {(): None, (1.0,): 1.0, (1.0, 2.0): 1.5, (1.0, 2.0, 9.0): 2.0}
    check(statistics.array_median, cases, "array<double>")


@deterministic_settings
@given(
    st.lists(st.floats(0, 100), min_size=1, max_size=30),
    st.sampled_from([0.0, 6.25, 100.0]),
)
def test_hodrick_prescott_banded_solver_matches_dense_solution(values, smoothing):
    identity = np.eye(len(values))
    second_difference = np.diff(identity, 2, axis=0)
    expected = np.linalg.solve(
        identity + smoothing * second_difference.T @ second_difference, values
    )
    assert np.allclose(
        kernels.hodrick_prescott(np.array([values]), smoothing)[0], expected
    )


@deterministic_settings
@given(
    st.lists(st.tuples(st.integers(0, 4), st.floats(-50, 50)), min_size=2, max_size=12)
)
def test_theil_sen_slope_is_median_of_pairwise_slopes(points):
    slopes = [(y - v) / (x - u) for x, y in points for u, v in points if x > u]
    x, y = np.array(points, dtype=float).T
    slope, _ = kernels.theil_sen(x[None], y[None])[0]
    assert np.isclose(slope, np.median(slopes) if slopes else NAN, equal_nan=True)

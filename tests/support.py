"""Test helpers for building small input tables and comparing results against SQL specs."""

from __future__ import annotations

import io
import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from macrofolio.sources.files import Journal
from macrofolio.sources.schemas import INPUTS
from macrofolio.specs import spec_sql

Rows = DataFrame | Iterable[Sequence]

# All countries, projects and figures in the tests are synthetic.
MEMBERS = [
    ("AA", "XAA", "Alfónia"),
    ("BB", "XBB", "Betalia"),
    ("CC", "XCC", "Gamora del Sur"),
]
DEFAULT_LOADED_AT = datetime(2025, 3, 1)


def make_project(
    oper_num: str | None = "P1",
    loaded: datetime = DEFAULT_LOADED_AT,
    **overrides: str | None,
) -> tuple:
    """Build a raw project row from valid defaults and the given field overrides."""
    defaults = {
        "oper_num": oper_num,
        "oper_nm": f"Obra {oper_num}",
        "apprvl_dt": "2020-06-15",
        "sign_dt": "2020-07-15",
        "cntry_cd": "AA",
        "cntry_nm": "Alfónia",
        "publc_sts_nm": "Implementación",
        "sector_nm": "Agua",
        "subsector_nm": "Pozos",
        "opertyp_nm": "Préstamo",
        "orig_apprvd_useq_amnt": "80",
        "totl_cost_orig": "100",
        "loc_cntrprt": "20",
        "envmntl_clssfctn_cd": "B",
        "sts_cd": "IM",
    }
    assert overrides.keys() <= defaults.keys()
    return (*(defaults | overrides).values(), loaded)


def make_observation(
    code: str | None,
    period: object,
    value: object,
    date: str | None = None,
    name: str | None = "Lugar",
    loaded: datetime = DEFAULT_LOADED_AT,
) -> tuple:
    """Build a raw CPI or unemployment row."""
    period, value = (None if field is None else str(field) for field in (period, value))
    return (name, code, period, date, value, loaded)


def make_series(
    code: str, first_year: int, values: Iterable[float | None]
) -> list[tuple]:
    """Build raw annual observations starting at ``first_year``; a None value skips that year."""
    yearly_values = enumerate(values, first_year)
    return [
        make_observation(code, year, value)
        for year, value in yearly_values
        if value is not None
    ]


def make_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = to_arrow_schema(INPUTS[name].schema)
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_source(source_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables. The country mapping defaults to ``MEMBERS``, the rest to empty."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in (
        dict.fromkeys(INPUTS, ()) | {"country_mapping": MEMBERS} | tables
    ).items():
        pq.write_table(make_arrow_table(name, rows), source_dir / f"{name}.parquet")
    return str(source_dir)


def append_source_file(source: str, name: str, rows: Iterable[Sequence]) -> None:
    """Append a part file to a table directory to simulate an incremental sync."""
    table_dir = Path(source, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def plan_of(result: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        result.explain(mode)
    return buffer.getvalue()


def run_sql(source: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run SQL in an in-process DuckDB with the source tables registered as views."""
    connection = duckdb.connect()
    for path in Path(source).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection.sql(sql)


def run_spec(source: str, name: str) -> duckdb.DuckDBPyRelation:
    return run_sql(source, spec_sql(name))


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float columns first so that rounding errors cannot reorder rows."""
    exact_keys = [repr(value) for value in row if not isinstance(value, float)]
    floats = [value for value in row if isinstance(value, float)]
    rounded_keys = [
        (1, 0) if math.isnan(value) else (0, float(f"{value:.8g}")) for value in floats
    ]
    return exact_keys, [value is None for value in row], rounded_keys


def collect_sorted_rows(result: Rows, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, optionally selecting DataFrame columns."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).collect()
    return sorted(map(tuple, result), key=_sort_key)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def assert_rows_equal(got: Rows, wanted: Rows) -> None:
    """Assert that rows match as multisets, with a float tolerance to allow for summation order."""
    got = collect_sorted_rows(got)
    wanted = collect_sorted_rows(wanted)
    for left, right in zip(got, wanted):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(got) == len(wanted), f"{len(got)} rows, not {len(wanted)}"


def assert_matches_spec(result: DataFrame, source: str, name: str) -> None:
    expected = run_spec(source, name)
    assert result.columns == expected.columns
    assert_rows_equal(result, expected.fetchall())


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Override Spark session settings and restore the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def failing_writes(table: str, times: float = math.inf) -> Iterator[None]:
    """Simulate a crash by failing a table's journal commits after its data files are written."""
    original_add, attempts = Journal.add, count(1)

    def add_or_fail(journal: Journal, record: dict) -> None:
        is_target_write = f"/{table}/" in journal.folder and record.get("folders")
        if is_target_write and next(attempts) <= times:
            raise OSError(f"made-up outage while writing {table}")
        original_add(journal, record)

    with mock.patch.object(Journal, "add", add_or_fail):
        yield


def assert_quantiles(estimates: Mapping[float, float], values: Iterable[float]) -> None:
    """Assert that each estimate occurs in ``values`` with a rank error within 0.5% plus one."""
    sorted_values = sorted(values)
    for quantile, estimate in estimates.items():
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        tolerance = 0.005 * len(sorted_values) + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= quantile * len(sorted_values)
            <= max_rank + tolerance
        )


def group_by_key(rows: Iterable[Sequence], key_width: int = 1) -> dict:
    """Group rows by their first ``key_width`` columns, collecting the other columns as tuples."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[0] if key_width == 1 else tuple(row[:key_width])].append(
            tuple(row[key_width:])
        )
    return dict(groups)

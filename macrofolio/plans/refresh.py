"""Incrementally refresh the stored risk mart without reprocessing the full raw history.

The mart's inputs (indicator readings and project sums for member countries) are stored alongside
it, partitioned by load date. A refresh counts the raw rows per load date, reading only the
timestamp column, and rebuilds each partition whose count has changed. It then recomputes only the
affected country-years from the stored inputs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from macrofolio.models import marts
from macrofolio.models.countries import CountryLookup
from macrofolio.models.marts import COUNTRY_YEAR, DEFAULT_LOAD_DATE, RISK_MART
from macrofolio.models.staging import stage_projects
from macrofolio.operators.frames import union_all
from macrofolio.operators.joins import LookupTable
from macrofolio.sources.files import Journal
from macrofolio.sources.readers import RawRows, Source, read_raw
from macrofolio.sources.schemas import LOAD_TIMESTAMP_COLUMN, RAW_PROJECTS
from macrofolio.sources.warehouse import Warehouse
from macrofolio.steps import run_concurrently

DEFAULT_CUTOFF = "2025-11-24"

DAILY_OBSERVATIONS_TABLE = "risk_readings_by_day"
DAILY_PROJECT_SUMS_TABLE = "risk_project_sums_by_day"

RiskInputs = dict[str, DataFrame]
LoadCounts = dict[str, dict[str, int]]


def _load_date(timestamp_column: str) -> Column:
    return coalesce(
        col(timestamp_column).cast("date"), lit(DEFAULT_LOAD_DATE).cast("date")
    )


def _count_rows_by_load_date(raw_tables: RawRows) -> LoadCounts:
    """Count rows per raw table and load date. The number of dates bounds the collected result."""
    load_dates_df = union_all(
        df.select(
            _load_date(LOAD_TIMESTAMP_COLUMN).cast("string"), lit(table.name)
        ).toDF("day", "table")
        for table, df in raw_tables.items()
    )
    load_counts = defaultdict(dict)
    for day, table, count in load_dates_df.groupBy("day", "table").count().collect():
        load_counts[day][table] = count
    return dict(load_counts)


def _build_risk_inputs(
    raw_tables: RawRows, load_dates: Sequence[str], countries: CountryLookup
) -> RiskInputs:
    """Build the mart inputs for the given load dates. Scans skip data before the earliest date."""
    load_timestamp = col(LOAD_TIMESTAMP_COLUMN)
    min_timestamp = lit(min(load_dates, default=None)).cast("timestamp_ntz")
    in_load_dates = (
        _load_date(LOAD_TIMESTAMP_COLUMN).cast("string").isin(list(load_dates))
    )
    predicate = (
        (load_timestamp >= min_timestamp) | load_timestamp.isNull()
    ) & in_load_dates
    filtered_tables = {table: df.filter(predicate) for table, df in raw_tables.items()}
    load_day = _load_date("loaded_at").alias("load_day")
    sums_df = marts.project_sums(
        stage_projects(filtered_tables[RAW_PROJECTS], countries), load_day
    )
    return {
        DAILY_OBSERVATIONS_TABLE: marts.member_readings(
            filtered_tables, countries
        ).select("*", load_day),
        DAILY_PROJECT_SUMS_TABLE: countries.only_members(sums_df),
    }


def _store(inputs: RiskInputs, load_dates: Sequence[str], warehouse: Warehouse) -> None:
    writes = [
        partial(warehouse.replace_partitions, name, df, col("load_day"), load_dates)
        for name, df in inputs.items()
    ]
    run_concurrently(warehouse.spark, *writes)


def _read_risk_inputs(
    warehouse: Warehouse, load_dates: Sequence[str] | None = None
) -> RiskInputs:
    return {
        name: warehouse.read(name, load_dates)
        for name in (DAILY_OBSERVATIONS_TABLE, DAILY_PROJECT_SUMS_TABLE)
    }


def _build_risk_mart(inputs: RiskInputs, countries: CountryLookup) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in marts.PROJECT_SUMS]
    sums_df = inputs[DAILY_PROJECT_SUMS_TABLE].groupBy(*COUNTRY_YEAR).agg(*sum_exprs)
    totals = LookupTable(marts.sums_to_totals(sums_df), COUNTRY_YEAR)
    return marts.country_risk(
        marts.build_facts_from_inputs(inputs[DAILY_OBSERVATIONS_TABLE]),
        totals,
        countries,
    )


def _affected_country_years(input_dfs: Iterable[DataFrame]) -> LookupTable:
    """Return a lookup of the distinct country-years in the inputs, flagged as ``refreshed``."""
    keys_df = union_all(df.select(*COUNTRY_YEAR) for df in input_dfs).distinct()
    return LookupTable(keys_df.withColumn("refreshed", lit(True)), COUNTRY_YEAR)


def _flag_refreshed_rows(mart_df: DataFrame, affected_keys: LookupTable) -> DataFrame:
    return (
        affected_keys.attach(mart_df)
        .select(*mart_df.columns, "refreshed")
        .fillna(False, ["refreshed"])
    )


def refresh_risk_mart(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
    database: str | None = None,
) -> DataFrame:
    """Update the stored risk mart with raw rows that have arrived since the last refresh.

    The raw tables are append-only, so the result matches a full rebuild, even for late-arriving
    rows with old timestamps. Nothing is written if there are no new rows. The first refresh of an
    output starts by building the mart from rows loaded before ``cutoff``.

    Returns the full mart. A row is ``refreshed`` if its country-year has data loaded on or after
    the cutoff, or was recomputed in this run. If ``database`` is given, the mart is published there
    as a view.
    """
    raw_tables = read_raw(spark, source)
    countries = CountryLookup.read(spark, source)
    warehouse = Warehouse(spark, output)
    journal = Journal(spark, f"{warehouse.root}/_refreshes")
    cutoff = date.fromisoformat(cutoff).isoformat()
    load_counts = _count_rows_by_load_date(raw_tables)
    recent_dates = [day for day in load_counts if day >= cutoff]

    def commit(mart_df: DataFrame, processed_counts: LoadCounts) -> None:
        warehouse.write(RISK_MART, mart_df)
        journal.add(
            {"loads": processed_counts, "mart": warehouse.version(RISK_MART).folders}
        )

    if not len(journal):
        initial_counts = {
            day: counts for day, counts in load_counts.items() if day < cutoff
        }
        initial_inputs = _build_risk_inputs(raw_tables, list(initial_counts), countries)
        for name, df in initial_inputs.items():
            warehouse.create(name, df.schema)
        _store(initial_inputs, list(initial_counts), warehouse)
        commit(
            _build_risk_mart(_read_risk_inputs(warehouse), countries), initial_counts
        )

    last_refresh = journal.latest()
    changed_dates = [
        day
        for day in load_counts | last_refresh["loads"]
        if load_counts.get(day) != last_refresh["loads"].get(day)
    ]
    previous_inputs = _read_risk_inputs(warehouse, changed_dates)
    if changed_dates:
        _store(
            _build_risk_inputs(raw_tables, changed_dates, countries),
            changed_dates,
            warehouse,
        )
    # If another job has rewritten the mart since the last refresh, trust it only up to the cutoff.
    dates_to_refresh = (
        changed_dates
        if last_refresh["mart"] == warehouse.version(RISK_MART).folders
        else changed_dates + recent_dates
    )
    if dates_to_refresh:
        affected_keys = _affected_country_years(
            [
                *previous_inputs.values(),
                *_read_risk_inputs(warehouse, dates_to_refresh).values(),
            ]
        )
        affected_inputs = {
            name: affected_keys.restrict(df)
            for name, df in _read_risk_inputs(warehouse).items()
        }
        unchanged_df = (
            _flag_refreshed_rows(warehouse.read(RISK_MART), affected_keys)
            .filter("NOT refreshed")
            .drop("refreshed")
        )
        commit(
            unchanged_df.unionByName(_build_risk_mart(affected_inputs, countries)),
            load_counts,
        )

    warehouse.publish(RISK_MART, database)
    refreshed_keys = _affected_country_years(
        _read_risk_inputs(warehouse, changed_dates + recent_dates).values()
    )
    return _flag_refreshed_rows(warehouse.read(RISK_MART), refreshed_keys)

"""Job registry. Each job takes a SparkSession and its data locations and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from macrofolio.learning.economies import approx_peer_economies, economy_clusters
from macrofolio.learning.forecast import forecast_inflation
from macrofolio.learning.projects import predict_cancellation, predict_project_cost
from macrofolio.learning.regressions import (
    inflation_unemployment_fit,
    unemployment_investment_regression,
)
from macrofolio.learning.sectors import fill_missing_sector
from macrofolio.learning.surges import investment_causal_effect
from macrofolio.models.countries import dim_countries
from macrofolio.models.current import current_projects, latest_indicators
from macrofolio.models.history import (
    indicator_revisions,
    indicator_vintages,
    project_status_history,
    status_transitions,
)
from macrofolio.models.marts import (
    fact_financial_indicators,
    mart_annual_inflation,
    mart_country_financial_risk,
    project_totals,
)
from macrofolio.models.panel import country_year_panel
from macrofolio.models.staging import stg_cpi, stg_projects, stg_unemployment
from macrofolio.plans.build import build_all_models, prepare_analysis_tables
from macrofolio.plans.gates import gated_rebuild, quarantine_and_build
from macrofolio.plans.landing import land_flat_exports, land_indicators, land_projects
from macrofolio.plans.loads import append_and_republish, append_feeds, republish_marts
from macrofolio.plans.merges import (
    inflation_restatements,
    upsert_indicators,
    upsert_projects,
)
from macrofolio.plans.publishing import publish_mart_catalog, refresh_mart_catalog
from macrofolio.plans.refresh import refresh_risk_mart
from macrofolio.plans.runs import resume_run_after_stop, run_end_to_end
from macrofolio.portfolio.duplicates import duplicate_project_groups
from macrofolio.portfolio.exposure import (
    active_exposure_by_risk,
    current_country_risk,
    investment_risk_correlation,
    investment_vs_volatility,
    projects_with_indicators,
)
from macrofolio.portfolio.investment import (
    approx_cost_quantiles,
    investment_cube,
    investment_growth,
    sector_concentration,
    top_projects,
)
from macrofolio.portfolio.terms import financing_mix, signature_delay
from macrofolio.quality.audit import audit_duplicate_ids, audit_null_rows, audit_sources
from macrofolio.quality.drift import (
    audit_column_types,
    audit_document_schema,
    audit_label_drift,
)
from macrofolio.quality.parsing import (
    harmonize_country_codes,
    parse_dates,
    parse_numbers,
)
from macrofolio.quality.profile import approx_distinct_profile, approx_frequent_values
from macrofolio.quality.reconciliation import (
    country_coverage,
    fact_key_fanout,
    investment_reconciliation,
)
from macrofolio.quality.rejects import staging_rejects, strict_date_failures
from macrofolio.quality.repairs import (
    harmonize_project_labels,
    match_country_names,
    recover_grouped_amounts,
    recover_project_dates,
)
from macrofolio.series.gaps import indicator_spikes, interpolate_series, series_gaps
from macrofolio.series.prices import (
    high_inflation_episodes,
    rebase_cpi,
    splice_cpi_base_changes,
)
from macrofolio.series.risk import (
    approx_indicator_bands,
    risk_ranking,
    rolling_volatility,
)
from macrofolio.series.subannual import (
    annual_mean_unemployment,
    check_annual_prices,
    monthly_inflation,
    seasonally_adjust_cpi,
)
from macrofolio.series.unemployment import unemployment_trend, unemployment_year_effects
from macrofolio.streaming.marts import (
    stream_fact_indicators,
    stream_latest_indicators,
    stream_project_totals,
)
from macrofolio.streaming.monitors import (
    stream_audit_by_day,
    stream_duplicate_ids,
    stream_sync_sessions,
)
from macrofolio.streaming.staging import (
    stream_land_and_stage_projects,
    stream_stage_indicators,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        run_end_to_end,
        land_projects,
        land_indicators,
        land_flat_exports,
        append_and_republish,
        append_feeds,
        republish_marts,
        build_all_models,
        prepare_analysis_tables,
        publish_mart_catalog,
        gated_rebuild,
        quarantine_and_build,
        resume_run_after_stop,
        upsert_projects,
        upsert_indicators,
        refresh_risk_mart,
        inflation_restatements,
        refresh_mart_catalog,
        stg_projects,
        stg_cpi,
        stg_unemployment,
        dim_countries,
        fact_financial_indicators,
        mart_annual_inflation,
        project_totals,
        mart_country_financial_risk,
        current_projects,
        latest_indicators,
        project_status_history,
        indicator_vintages,
        status_transitions,
        indicator_revisions,
        country_year_panel,
        audit_sources,
        parse_numbers,
        parse_dates,
        harmonize_country_codes,
        audit_duplicate_ids,
        audit_null_rows,
        audit_column_types,
        audit_document_schema,
        audit_label_drift,
        staging_rejects,
        strict_date_failures,
        fact_key_fanout,
        investment_reconciliation,
        recover_grouped_amounts,
        match_country_names,
        recover_project_dates,
        harmonize_project_labels,
        country_coverage,
        approx_distinct_profile,
        approx_frequent_values,
        series_gaps,
        indicator_spikes,
        splice_cpi_base_changes,
        rebase_cpi,
        monthly_inflation,
        seasonally_adjust_cpi,
        annual_mean_unemployment,
        check_annual_prices,
        interpolate_series,
        rolling_volatility,
        high_inflation_episodes,
        risk_ranking,
        unemployment_trend,
        approx_indicator_bands,
        unemployment_year_effects,
        projects_with_indicators,
        investment_risk_correlation,
        investment_vs_volatility,
        current_country_risk,
        investment_cube,
        investment_growth,
        top_projects,
        sector_concentration,
        financing_mix,
        signature_delay,
        active_exposure_by_risk,
        approx_cost_quantiles,
        duplicate_project_groups,
        approx_peer_economies,
        economy_clusters,
        forecast_inflation,
        inflation_unemployment_fit,
        unemployment_investment_regression,
        predict_project_cost,
        predict_cancellation,
        fill_missing_sector,
        investment_causal_effect,
        stream_land_and_stage_projects,
        stream_stage_indicators,
        stream_latest_indicators,
        stream_fact_indicators,
        stream_project_totals,
        stream_audit_by_day,
        stream_duplicate_ids,
        stream_sync_sessions,
    )
}

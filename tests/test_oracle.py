"""Every job with a SQL statement of its result agrees with DuckDB."""

from __future__ import annotations

import os

import pytest

from pricelake.plans import checks, daily_run, ingest, models, quality, reports, transform, versions
from tests.conftest import as_bag, duckdb_rows

JOBS = {
    transform: [
        "bar_date_parse", "enriched_bars", "daily_return", "base_close", "relative_return",
        "moving_averages", "price_fact", "basket_fact", "ticker_universe", "bars_preview",
        "index_return", "basket_vs_index", "sector_row_counts", "sub_industry_row_counts",
        "distinct_sectors", "distinct_sub_industries", "group_cardinality", "sector_daily",
        "sub_industry_daily", "ticker_yearly", "basket_yearly", "sector_yearly",
        "sub_industry_yearly",
    ],
    reports: [
        "weekday_returns", "monthly_returns", "top_sub_industries", "sector_distribution",
        "basket_comparison", "basket_trend", "basket_return_correlation",
        "split_adjusted_closes", "ticker_drawdowns", "split_adjusted_moving_averages",
        "sector_relative_strength", "dividend_yield_yearly", "trend_crossovers",
        "yearly_risk_return", "portfolio_backtest",
    ],
    versions: ["month_end_versions", "price_versions"],
    models: [
        "dim_date", "dim_stock", "calendar_fact", "price_fact_clustered",
        "basket_fact_clustered", "ticker_yearly_clustered", "warehouse_publish",
        "star_schema_build",
    ],
    quality: [
        "bar_validation", "delivery_quality_report", "slice_revision_diff", "late_bar_arrivals",
        "duplicate_bar_keys", "trading_day_gaps", "member_coverage", "fetch_grid_gaps",
        "backfill_grid", "history_extract",
    ],
    checks: ["warehouse_checks"],
    ingest: [
        "current_bars", "one_ticker_history", "constituents_csv_roundtrip",
        "lake_roundtrip_ticker_from_path", "format_sink_roundtrip", "lake_slice_replace",
        "price_history_backfill", "targeted_backfill", "trusted_bars", "period_bars",
    ],
}
CASES = [(module, name) for module, names in JOBS.items() for name in names]

STREAM_CASES = [
    ("slice_refresh_stream", ingest.CURRENT_BARS_SQL),
    ("daily_lake_ledger", daily_run.DAILY_LAKE_LEDGER_SQL),
    ("incremental_price_fact", transform.PRICE_FACT_SQL),
    ("fetch_monitor_stream", daily_run.FETCH_MONITOR_STREAM_SQL),
    ("end_to_end_refresh", models.END_TO_END_REFRESH_SQL),
]


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_sql(spark, data_dir, module, name, scale):
    source = os.path.join(data_dir, scale)
    got = getattr(module, name)(spark, source).collect()
    expected = duckdb_rows(source, getattr(module, name.upper() + "_SQL"))
    assert as_bag(got) == as_bag(expected)


@pytest.mark.parametrize("name,sql", STREAM_CASES, ids=[n for n, _ in STREAM_CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stream_job_final_state_matches_sql(spark, data_dir, name, sql, scale):
    source = os.path.join(data_dir, scale)
    got = getattr(daily_run, name)(spark, source).collect()
    assert as_bag(got) == as_bag(duckdb_rows(source, sql))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_tickers_per_sector_within_five_percent(spark, data_dir, scale):
    source = os.path.join(data_dir, scale)
    exact = {r.sector: r.n_companies for r in reports.sector_distribution(spark, source).collect()}
    approx = {r.sector: r.approx_tickers for r in reports.approx_group_cardinality(spark, source).collect()}
    assert set(approx) == set(exact)
    for sector, n in exact.items():
        assert abs(approx[sector] - n) <= 0.05 * n

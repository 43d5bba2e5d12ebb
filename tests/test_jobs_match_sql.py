"""Every job that has a DuckDB statement returns the same rows as it, on the
scale-0.01 tables and on the small tables with nulls, repeats and odd rows."""

from __future__ import annotations

import pytest

from marketlake.plans import dashboard, documents, history, lake, nightly, statistics, studies
from marketlake.streaming import jobs as streams

from conftest import assert_same_rows, duck_rows, folder, spark_rows

CASES = {
    "typed_series_scan": (documents.typed_series_scan, documents.TYPED_SERIES_SCAN_SQL),
    "latest_per_series": (documents.latest_per_series, documents.LATEST_PER_SERIES_SQL),
    "newest_rows_per_series": (documents.newest_rows_per_series, documents.NEWEST_ROWS_PER_SERIES_SQL),
    "row_positions": (documents.row_positions, documents.ROW_POSITIONS_SQL),
    "trailing_year_observations": (documents.trailing_year_observations,
                                   documents.TRAILING_YEAR_OBSERVATIONS_SQL),
    "daily_latest": (documents.daily_latest, documents.DAILY_LATEST_SQL),
    "linear_fill_series": (documents.linear_fill_series, documents.LINEAR_FILL_SERIES_SQL),
    "day_text": (documents.day_text, documents.DAY_TEXT_SQL),
    "quote_projection": (dashboard.quote_projection, dashboard.QUOTE_PROJECTION_SQL),
    "snapshot_as_of": (dashboard.snapshot_as_of, dashboard.SNAPSHOT_AS_OF_SQL),
    "catalogue_coverage": (dashboard.catalogue_coverage, dashboard.CATALOGUE_COVERAGE_SQL),
    "series_coverage": (dashboard.series_coverage, dashboard.SERIES_COVERAGE_SQL),
    "section_headers": (dashboard.section_headers, dashboard.SECTION_HEADERS_SQL),
    "series_summary": (statistics.series_summary, statistics.SERIES_SUMMARY_SQL),
    "catalogue_correlation": (statistics.catalogue_correlation, statistics.CATALOGUE_CORRELATION_SQL),
    "all_pairs_correlation": (statistics.all_pairs_correlation, statistics.ALL_PAIRS_CORRELATION_SQL),
    "latest_as_of_each_day": (statistics.latest_as_of_each_day, statistics.LATEST_AS_OF_EACH_DAY_SQL),
    "currency_wide_view": (statistics.currency_wide_view, statistics.CURRENCY_WIDE_VIEW_SQL),
    "stock_wide_view": (statistics.stock_wide_view, statistics.STOCK_WIDE_VIEW_SQL),
    "grains_wide_view": (statistics.grains_wide_view, statistics.GRAINS_WIDE_VIEW_SQL),
    "commodities_wide_view": (statistics.commodities_wide_view, statistics.COMMODITIES_WIDE_VIEW_SQL),
    "commodities_index_wide_view": (statistics.commodities_index_wide_view,
                                    statistics.COMMODITIES_INDEX_WIDE_VIEW_SQL),
    "interest_rate_wide_view": (statistics.interest_rate_wide_view, statistics.INTEREST_RATE_WIDE_VIEW_SQL),
    "observation_upsert": (lake.observation_upsert, documents.DAILY_LATEST_SQL),
    "daily_latest_stream": (streams.daily_latest_stream, documents.DAILY_LATEST_SQL),
    "dedup_stream": (streams.dedup_stream, streams.DEDUP_STREAM_SQL),
    "latest_per_series_stream": (streams.latest_per_series_stream, streams.LATEST_PER_SERIES_STREAM_SQL),
    "observation_validation": (lake.observation_validation, lake.OBSERVATION_VALIDATION_SQL),
    "validation_stream": (streams.validation_stream, lake.OBSERVATION_VALIDATION_SQL),
    "observation_load": (lake.observation_load, lake.OBSERVATION_LOAD_SQL),
    "won_prices": (history.won_prices, history.WON_PRICES_SQL),
    "collection_gaps": (history.collection_gaps, history.COLLECTION_GAPS_SQL),
    "monthly_bars": (history.monthly_bars, history.MONTHLY_BARS_SQL),
    "risk_report": (history.risk_report, history.RISK_REPORT_SQL),
    "nightly_load": (nightly.nightly_load, nightly.NIGHTLY_LOAD_SQL),
    "trailing_window": (studies.trailing_window, studies.TRAILING_WINDOW_SQL),
    "date_alignment": (studies.date_alignment, studies.DATE_ALIGNMENT_SQL),
    "recent_merge": (studies.recent_merge, studies.RECENT_MERGE_SQL),
}

# Correlations come from different summation orders in the two engines.
TOLERANCE = {"catalogue_correlation": 1e-7, "all_pairs_correlation": 1e-7, "series_summary": 1e-9}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, tables):
    job, sql = CASES[name]
    path = folder(tables)
    got = spark_rows(job(spark, path))
    expected = duck_rows(path, sql)
    tol = TOLERANCE.get(name, 1e-9)
    assert_same_rows(got, expected, rel=tol, abs_tol=tol)

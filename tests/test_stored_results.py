"""Results read back from what was stored, and matrices in square form."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from marketlake.operators import snapshot
from marketlake.plans import dashboard, statistics, studies

from conftest import assert_same_rows, duck_rows, folder, spark_rows
from helpers import catalogue


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_dashboard_from_the_stored_snapshot_equals_the_dashboard(spark, tables):
    stored = dashboard.dashboard_from_snapshot(spark, folder(tables))
    direct = dashboard.dashboard_table(spark, folder(tables))
    assert stored.dtypes == direct.dtypes
    assert spark_rows(stored) == spark_rows(direct)


def test_snapshot_lists_become_quotes(spark):
    # A made-up document: an unknown key, a null and an empty list, an element without values, and one element too many.
    text = ('{"other": 1, "jpyList": null, "eurList": [], "cnyList": [{"rate": null}], '
            '"goldList": [{"close": 5e-324, "date": "2024-01-02T03:04:05.678+00:00"}, {"close": 2.0}], '
            '"usdList": [ {"unit_name": " 원 Won", "rate": 7} ]}')
    documents = spark.createDataFrame([(text,)], "json string")
    got = snapshot.quotes_from_json(documents, snapshot.catalogue_entries(catalogue(spark)))
    rows = {r.series: r for r in got.withColumn("millis", got.date.cast("double")).collect()}
    assert set(rows) == {"usd", "cny", "gold"}
    assert (rows["usd"].rate, rows["usd"].unit_name) == (7.0, " 원 Won")
    assert rows["cny"].rate is None
    assert (rows["gold"].close, rows["gold"].millis) == (5e-324, 1704164645.678)


def test_square_heatmap_holds_the_correlations_of_both_studies(spark):
    tables = folder("sf0.01")
    rows = statistics.heatmap_square(spark, tables).collect()
    series = ["usd", "jpy", "eur", "cny", "gold", "silver", "copper", "crude_oil", "brent_oil"]
    assert sorted((r.study, r.row_no, r.series) for r in rows) == sorted(
        [("year", k, s) for k, s in enumerate(series[:7])] + [("recent", k, s) for k, s in enumerate(series)])
    got = {(r.study, r.series, c): r[c] for r in rows for c in series}
    cells = statistics.year_study_from_observations(spark, tables).collect()
    assert_same_rows([(r.series_a, r.series_b, got["year", r.series_a, r.series_b]) for r in cells],
                     [(r.series_a, r.series_b, r.corr) for r in cells])
    assert all(got["year", s, oil] is None for s in series[:7] for oil in series[7:])
    fx = pd.DataFrame(duck_rows(tables, statistics.CURRENCY_WIDE_VIEW_SQL)).set_index(0).sort_index()[-30:]
    commodities = pd.DataFrame(duck_rows(tables, statistics.COMMODITIES_WIDE_VIEW_SQL)).set_index(0).sort_index()[-30:]
    both = pd.concat([fx, commodities], axis=1, join="inner").astype(float)
    both.columns = series
    expected = both.corr(min_periods=2).to_numpy()
    actual = np.array([[got["recent", a, b] for b in series] for a in series], dtype=float)
    np.testing.assert_allclose(actual, expected, rtol=1e-9, atol=1e-9)


def test_stored_summary_equals_the_computed_one(spark, tmp_path):
    stored = studies.report_roundtrip(spark, folder("sf0.01"), str(tmp_path / "report"))
    assert_same_rows(spark_rows(stored), spark_rows(studies.year_summary(spark, folder("sf0.01"))))


def test_histograms_count_every_value_of_the_filled_year(spark):
    frame = studies.year_frame(spark, folder("sf0.01")).toPandas()
    bins = studies.histograms(spark, folder("sf0.01")).toPandas()
    assert len(bins)
    for series, rows in bins.groupby("series"):
        counts, edges = np.histogram(frame[series].dropna(), bins="auto")
        rows = rows.sort_values("bin")
        assert rows["n"].tolist() == counts.tolist()
        np.testing.assert_allclose([*rows["lo"], rows["hi"].iloc[-1]], edges)

"""The snapshot, dashboard, quartiles, tails and chart datasets against
brute-force versions built from DuckDB rows and plain Python."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from marketlake.plans import dashboard, statistics, studies

from conftest import duck, folder
from test_brute_force import daily_values, pandas_year_study
from test_text import browser_number, fixed_two

QUOTES = """
WITH latest AS (
    SELECT lower(collection) AS series, *,
           row_number() OVER (PARTITION BY lower(collection) ORDER BY date DESC NULLS LAST, _id DESC) AS rn
    FROM observations)
SELECT c.series_no, c.series, c.category, c.shape, c.label, c.snapshot_field,
       l.series IS NOT NULL AS present, strftime(timezone('UTC', l.date), '%Y-%m-%d') AS day,
       l.open, l.high, l.low, l.close, l.volume, l.rate, l.unit_name, timezone('UTC', l.date) AS ts
FROM catalogue AS c LEFT JOIN latest AS l ON l.series = c.series AND l.rn = 1
ORDER BY c.series_no
"""


def _quotes(tables):
    return duck(folder(tables)).execute(QUOTES).df().replace({np.nan: None}).to_dict("records")


def _none(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


def expected_dashboard(quotes):
    rows = []
    sections = []
    for q in quotes:
        if q["category"] not in sections:
            sections.append(q["category"])
    for section in sections:
        members = [q for q in quotes if q["category"] == section]
        shown = members if section in ("grains", "commodities") else [q for q in members if q["present"]]
        if not shown:
            rows.append((section, None, None, None, False, "", None, None, None, None, None, None, None))
        for q in shown:
            bar, shape = q["shape"] in ("ohlcv", "ohlc"), q["shape"]
            rows.append((
                section, q["series_no"], q["series"], q["label"], bool(q["present"]), q["day"] or "",
                *[fixed_two(_none(q[c])) if bar else None for c in ("close", "open", "high", "low")],
                browser_number(_none(q["rate"])) if shape in ("fx", "policy") else None,
                browser_number(_none(q["volume"])) if shape == "ohlcv" else None,
                q["unit_name"] if shape == "fx" else None))
    return rows


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_dashboard_table_matches_brute_force(spark, tables):
    got = [tuple(r) for r in dashboard.dashboard_table(spark, folder(tables)).collect()]
    want = expected_dashboard(_quotes(tables))
    assert sorted(got, key=str) == sorted(want, key=str)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_snapshot_lists_hold_the_latest_quote(spark, tables):
    record = dashboard.latest_snapshot(spark, folder(tables)).collect()[0].asDict(recursive=True)
    for q in _quotes(tables):
        items = record[q["snapshot_field"]]
        if not q["present"]:
            assert items == []
            continue
        (item,) = items
        assert item["date"] == (None if q["ts"] is None else q["ts"].to_pydatetime())
        value_fields = {"ohlcv": ("close", "open", "high", "low", "volume"), "ohlc": ("close", "open", "high", "low"),
                        "fx": ("rate",), "policy": ("rate",)}[q["shape"]]
        for f in value_fields:
            assert item[f] == _none(q[f]), (q["series"], f)
        if q["shape"] == "fx":
            assert item["unit_name"] == q["unit_name"]
        if q["shape"] == "ohlc":
            assert item["volume"] is None


def test_approx_quartiles_job_within_rank_error(spark):
    vals = daily_values("sf0.01").dropna(subset=["value"])
    got = {r.series: r for r in statistics.approx_series_quartiles(spark, folder("sf0.01")).collect()}
    assert set(got) == set(vals["series"])
    for series, grp in vals.groupby("series"):
        s = np.sort(grp["value"].to_numpy())
        n = len(s)
        assert got[series]["count"] == n
        for p, q in ((0.25, got[series].q25), (0.5, got[series].q50), (0.75, got[series].q75)):
            ranks = np.nonzero(s == q)[0]
            assert len(ranks) and np.min(np.abs(ranks - p * (n - 1))) <= max(1, 0.01 * n), (series, p)


def test_table_tails_match_brute_force(spark):
    con = duck(folder("odd"))
    got = {}
    for r in studies.table_tails(spark, folder("odd")).collect():
        got.setdefault(r.table, []).append((r.pos, r.date, r.series, r.value))
    for table in studies.TAIL_TABLES:
        cols = [c for c in con.execute(f"SELECT * FROM {table}_daily LIMIT 0").df().columns if c != "date"]
        order = ", ".join(f"{c} DESC NULLS LAST" for c in cols)
        tail = con.execute(f"SELECT date, {', '.join(cols)} FROM {table}_daily "
                           f"ORDER BY date DESC NULLS FIRST, {order} LIMIT 5").fetchall()

        def oldest_first(row):
            date, *values = row  # undated rows come last
            return (date is None, str(date)), tuple((v is not None, v or 0) for v in values)

        want = [(pos, row[0], c, row[1 + i]) for pos, row in enumerate(sorted(tail, key=oldest_first))
                for i, c in enumerate(cols)]
        assert sorted(got[table], key=str) == sorted(want, key=str), table


def test_chart_datasets_match_the_filled_frame(spark):
    con = duck(folder("sf0.01"))
    fx = con.execute("SELECT date, usd, jpy, eur, cny FROM exchange_daily").df()
    metals = con.execute("SELECT date, gold, silver, copper FROM commodities_daily").df()
    for f in (fx, metals):
        f["date"] = pd.to_datetime(f["date"])
    cols = ["usd", "jpy", "eur", "cny", "gold", "silver", "copper"]
    filled = pandas_year_study(fx, metals, cols)
    lines = studies.line_series(spark, folder("sf0.01"))
    year_lines = lines.where("chart IN ('currency_rates', 'metal_prices')").collect()
    assert len(year_lines) == len(filled) * 7
    got_sums = {}
    for r in year_lines:
        if r.value is not None:
            got_sums[r.series] = got_sums.get(r.series, 0.0) + r.value
    for c in cols:
        assert math.isclose(got_sums.get(c, 0.0), filled[c].sum(skipna=True), rel_tol=1e-12)
    pairs = studies.scatter_pairs(spark, folder("sf0.01")).groupBy("series_x", "series_y").count().collect()
    for r in pairs:
        both = filled[[r.series_x, r.series_y]].dropna()
        assert r["count"] == len(both)
    cells = studies.heatmap_cells(spark, folder("sf0.01")).collect()
    assert len(cells) == 49 + 81
    for r in cells:
        assert r.label == fixed_two(r.corr)

"""Jobs without a SQL statement, checked against brute-force pandas/NumPy
versions of the same computation on the scale-0.01 and odd tables."""

from __future__ import annotations

import json
import math
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
import pytest

from marketlake.plans import dashboard, documents, statistics, studies

from conftest import duck, folder
from test_text import browser_number

DAILY_VALUES = """
WITH latest AS (
    SELECT lower(collection) AS series, CAST(timezone('UTC', date) AS DATE) AS day, close, rate,
           row_number() OVER (PARTITION BY lower(collection), CAST(timezone('UTC', date) AS DATE)
                              ORDER BY date DESC, _id DESC) AS rn
    FROM observations WHERE date IS NOT NULL)
SELECT l.series, l.day, CASE WHEN i.shape IN ('ohlcv', 'ohlc') THEN l.close ELSE l.rate END AS value
FROM latest AS l LEFT JOIN instruments AS i ON lower(i.collection) = l.series WHERE l.rn = 1
"""


def daily_values(tables: str) -> pd.DataFrame:
    df = duck(folder(tables)).execute(DAILY_VALUES).df()
    df["value"] = df["value"].astype(float)
    return df


def pandas_year_study(fx: pd.DataFrame, metals: pd.DataFrame, cols) -> pd.DataFrame:
    """The one-year study as a pandas script does it."""
    fx = fx.dropna(subset=["date"])
    anchor = fx["date"].max()
    recent = fx[fx["date"] >= anchor - pd.Timedelta(days=365)]
    joined = recent.merge(metals.dropna(subset=["date"]), on="date", how="inner")
    joined = joined.sort_values(["date", *cols], na_position="last").reset_index(drop=True)
    return joined[cols].astype(float).interpolate(method="linear")


def corr_dict(df):
    return {(r.series_a, r.series_b): r.corr for r in df.collect()}


def assert_corr_equal(got, want: pd.DataFrame, tol=1e-9):
    for a in want.columns:
        for b in want.columns:
            w = want.loc[a, b]
            g = got[(a, b)]
            if w is None or (isinstance(w, float) and math.isnan(w)):
                assert g is None, (a, b, g)
            else:
                assert g is not None and math.isclose(g, w, rel_tol=tol, abs_tol=tol), (a, b, g, w)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_year_study_from_documents_matches_pandas(spark, tables):
    vals = daily_values(tables)
    wide = vals.pivot_table(index="day", columns="series", values="value", aggfunc="first", dropna=False)
    wide = wide.reset_index().rename(columns={"day": "date"})
    wide["date"] = pd.to_datetime(wide["date"])
    present = vals.groupby("series")["day"].unique()
    fx_days = set().union(*[set(present.get(s, [])) for s in ("usd", "jpy", "eur", "cny")])
    cm_days = set().union(*[set(present.get(s, [])) for s in ("gold", "silver", "copper", "crude_oil",
                                                                "brent_oil")])
    fx = wide[wide["date"].isin(list(fx_days))][["date", "usd", "jpy", "eur", "cny"]]
    metals = wide[wide["date"].isin(list(cm_days))][["date", "gold", "silver", "copper"]]
    cols = ["usd", "jpy", "eur", "cny", "gold", "silver", "copper"]
    filled = pandas_year_study(fx, metals, cols)
    got = corr_dict(statistics.year_study_from_observations(spark, folder(tables)))
    assert len(got) == 49
    assert_corr_equal(got, filled.corr(), tol=1e-8)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_year_study_of_wide_tables_matches_pandas(spark, tables):
    con = duck(folder(tables))
    fx = con.execute("SELECT date, usd, jpy, eur, cny FROM exchange_daily").df()
    metals = con.execute("SELECT date, gold, silver, copper FROM commodities_daily").df()
    for f in (fx, metals):
        f["date"] = pd.to_datetime(f["date"])
    cols = ["usd", "jpy", "eur", "cny", "gold", "silver", "copper"]
    filled = pandas_year_study(fx, metals, cols)
    assert_corr_equal(corr_dict(studies.year_correlation(spark, folder(tables))), filled.corr(), tol=1e-8)
    summary = {r.series: r for r in studies.year_summary(spark, folder(tables)).collect()}
    desc = filled.describe()
    for c in cols:
        s = summary[c]
        assert s["count"] == desc.loc["count", c]
        for stat, col in (("mean", "mean"), ("std", "std"), ("min", "min"), ("25%", "q25"), ("50%", "q50"),
                          ("75%", "q75"), ("max", "max")):
            w, g = desc.loc[stat, c], s[col]
            assert (g is None and math.isnan(w)) or math.isclose(g, w, rel_tol=1e-9, abs_tol=1e-9), (c, stat)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_recent_study_matches_pandas(spark, tables):
    con = duck(folder(tables))
    fx = con.execute("SELECT date, usd, jpy, eur, cny FROM exchange_daily "
                     "ORDER BY date DESC NULLS FIRST, usd DESC NULLS LAST, jpy DESC NULLS LAST, "
                     "eur DESC NULLS LAST, cny DESC NULLS LAST LIMIT 30").df()
    cm = con.execute("SELECT date, gold, silver, copper, crude_oil, brent_oil FROM commodities_daily "
                     "ORDER BY date DESC NULLS FIRST, gold DESC NULLS LAST, silver DESC NULLS LAST, "
                     "copper DESC NULLS LAST, crude_oil DESC NULLS LAST, brent_oil DESC NULLS LAST "
                     "LIMIT 30").df()
    merged = pd.merge(fx, cm, on="date", how="inner")
    cols = ["usd", "jpy", "eur", "cny", "gold", "silver", "copper", "crude_oil", "brent_oil"]
    assert studies.recent_merge(spark, folder(tables)).count() == len(merged)
    want = merged[cols].astype(float).corr()
    assert_corr_equal(corr_dict(studies.recent_correlation(spark, folder(tables))), want, tol=1e-8)


def test_histograms_job_matches_numpy(spark):
    vals = daily_values("sf0.01").dropna(subset=["value"])
    got = {}
    for r in statistics.series_histograms(spark, folder("sf0.01")).collect():
        got.setdefault(r.series, []).append((r.bin, r.n, r.lo, r.hi))
    for series, grp in vals.groupby("series"):
        counts, edges = np.histogram(grp["value"].to_numpy(), bins="auto")
        bins = sorted(got[series])
        assert [b[1] for b in bins] == list(counts), series
        np.testing.assert_allclose([b[2] for b in bins], edges[:-1], rtol=1e-12)


def test_approx_distinct_days_within_five_percent(spark):
    exact = duck(folder("sf0.01")).execute(
        "SELECT lower(collection) AS s, count(*) AS n, count(DISTINCT CAST(timezone('UTC', date) AS DATE)) AS d "
        "FROM observations GROUP BY 1 HAVING count(date) > 0").fetchall()
    got = {r.series: r for r in dashboard.approx_distinct_days(spark, folder("sf0.01")).collect()}
    assert set(got) == {s for s, _, _ in exact}
    for s, n, d in exact:
        assert got[s].documents == n
        assert abs(got[s].days - d) <= 0.05 * d


def test_text_jobs_match_exact_versions(spark):
    con = duck(folder("odd"))
    rows = con.execute("SELECT DISTINCT collection, _id, rate, volume, open, close FROM observations").fetchall()
    ref = {(c, i): (browser_number(r), browser_number(v)) for c, i, r, v, _, _ in rows}
    for r in documents.number_text(spark, folder("odd")).collect():
        assert (r.rate_text, r.volume_text) == ref[(r.collection, r._id)], r

    def fixed(x):
        if x is None or math.isnan(x):
            return None
        q = Decimal(abs(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        return ("-" if x < 0 else "") + f"{q:.2f}"

    prices = {(c, i): (fixed(o), fixed(cl)) for c, i, _, _, o, cl in rows}
    for r in documents.price_text(spark, folder("odd")).collect():
        assert (r.open_text, r.close_text) == prices[(r.collection, r._id)], r


def test_snapshot_json_round_trips(spark):
    record = dashboard.latest_snapshot(spark, folder("odd")).collect()[0].asDict(recursive=True)
    doc = json.loads(dashboard.snapshot_json(spark, folder("odd")).collect()[0].json)
    assert list(doc) == list(record)
    for field, items in record.items():
        assert len(doc[field]) == len(items)
        for parsed, item in zip(doc[field], items):
            assert list(parsed) == list(item)
            for k, v in item.items():
                if k in ("date", "created_at"):
                    assert (v is None and parsed[k] is None) or parsed[k] == v.strftime("%Y-%m-%dT%H:%M:%S.000+00:00")
                else:
                    assert parsed[k] == v, (field, k)

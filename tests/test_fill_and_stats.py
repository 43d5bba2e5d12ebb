"""Gap filling, correlation, summaries and histograms against pandas and NumPy."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal, getcontext

import numpy as np
import pandas as pd

from marketlake.operators import fill

DATES = [dt.date(2024, 1, d) for d in (1, 2, 3, 8, 9, 10, 15)]
G1 = {
    "a": [None, 10, None, None, 40, 20, None],
    "b": [1, 2, 4, None, 3, 8, 6],
    "c": [5, 5, 5, 5, 5, 5, 5],
    "e": [None, None, None, None, None, 7, None],
}


def g1_frame(spark):
    rows = [(DATES[i], *[None if G1[c][i] is None else float(G1[c][i]) for c in "abce"]) for i in range(7)]
    return spark.createDataFrame(rows, "date date, a double, b double, c double, e double")


def test_fill_by_position_ignores_calendar_gaps(spark):
    df = fill.series_positions(g1_frame(spark), "date")
    out = fill.linear_fill(df, ["a", "b", "e"], "pos").orderBy("pos").collect()
    assert [r.a for r in out] == [None, 10, 20, 30, 40, 20, 20]
    assert [r.b for r in out] == [1, 2, 4, 3.5, 3, 8, 6]
    assert [r.e for r in out] == [None] * 5 + [7, 7]


def test_fill_matches_pandas_on_random_series(spark):
    rng = np.random.default_rng(3)
    n = 400
    vals = rng.normal(100, 10, size=(n, 3))
    vals[rng.random((n, 3)) < 0.4] = np.nan
    pdf = pd.DataFrame(vals, columns=["x", "y", "z"])
    pdf["pos"] = np.arange(n)
    rows = [(int(p), *[None if math.isnan(v) else float(v) for v in r]) for p, r in zip(pdf.pos, vals)]
    df = spark.createDataFrame(rows, "pos bigint, x double, y double, z double")
    got = fill.linear_fill(df, ["x", "y", "z"], "pos").orderBy("pos").toPandas()
    want = pdf[["x", "y", "z"]].interpolate(method="linear")
    np.testing.assert_allclose(got[["x", "y", "z"]].to_numpy(dtype=float), want.to_numpy(), rtol=1e-12,
                               equal_nan=True)


def exact_corr(xs, ys):
    getcontext().prec = 60
    a, b = [Decimal(x) for x in xs], [Decimal(y) for y in ys]
    ma, mb = sum(a) / len(a), sum(b) / len(b)
    cov = sum((x - ma) * (y - mb) for x, y in zip(a, b))
    return float(cov / (sum((x - ma) ** 2 for x in a) * sum((y - mb) ** 2 for y in b)).sqrt())

"""Whole-history operators on small made-up series: each rule with the rows that it is about."""

from __future__ import annotations

import datetime as dt
import math
import statistics

import numpy as np
from pyspark.sql import functions as F

from marketlake.operators import fill, history
from marketlake.plans import documents, nightly
from marketlake.sources.documents import of_series

from conftest import folder
from helpers import catalogue, instruments, observations, ts


def day(n: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(n)


def values(spark, series: dict[str, dict[int, float | None]]):
    rows = [(name, day(n), v) for name, points in series.items() for n, v in points.items()]
    return spark.createDataFrame(rows, "series string, day date, value double")


def test_values_in_force_are_never_later_ones(spark):
    rates = values(spark, {"usd": {2: 1300.0, 3: None, 6: 1310.0, 20: 1400.0}})
    got = {r.day: r.value for r in history.in_force(rates, F.lit(day(9))).collect()}
    assert got == {day(n): 1300.0 if n < 6 else 1310.0 for n in range(2, 10)}


def test_prices_in_won(spark):
    closes = spark.createDataFrame([("a", day(0), "USD", 2.0), ("a", day(1), "USD", 2.0), ("a", day(2), "USD", None), ("b", day(1), "KRW", 5.0),
                                    ("c", day(1), "usd", 5.0), ("d", day(1), None, 5.0)], "series string, day date, quote_currency string, close double")
    got = {(r.series, r.day): (r.usd_rate, r.close_krw) for r in history.won_prices(closes, values(spark, {"usd": {1: 1300.0, 2: 1300.0}})).collect()}
    assert got == {("a", day(0)): (None, None), ("a", day(1)): (1300.0, 2600.0), ("a", day(2)): (1300.0, None),
                   ("b", day(1)): (None, 5.0), ("c", day(1)): (None, None), ("d", day(1)): (None, None)}


def test_gaps_span_days_without_a_market(spark):
    seen = {"a": [0, 1, 2, 3, 5, 6, 7], "b": [0, 1, 2, 3, 5, 6, 7], "c": [0, 1, 2, 3, 5, 6, 7], "d": [0, 4, 7], "late": [6, 7], "alone": [1, 9]}
    rows = [("x" if name != "alone" else "y", name, day(n)) for name, days in seen.items() for n in days] * 2
    got = history.collection_gaps(spark.createDataFrame(rows, "market string, series string, day date")).collect()
    # Only d was seen on day 4, so that isn't a market day and doesn't break d's gap.
    assert [(r.series, r.first_day, r.last_day, r.missing_days) for r in got] == [("d", day(1), day(6), 5)]


def test_gap_after_a_first_day_without_a_market(spark):
    rows = [("x", name, day(n)) for name, days in {"a": [0, 2, 3], "b": [0, 2, 3], "c": [0, 2, 3], "d": [1, 3]}.items() for n in days]
    got = history.collection_gaps(spark.createDataFrame(rows, "market string, series string, day date")).collect()
    assert [(r.series, r.first_day, r.last_day, r.missing_days) for r in got] == [("d", day(2), day(2), 1)]


def test_risk_figures(spark):
    series = {"one": [5.0], "two": [5.0, 4.0], "up": [1.0, 2.0, 2.0, 3.0], "tied": [10.0, 5.0, 10.0, 5.0, 20.0, 10.0, 30.0],
              "odd": [None, 0.0, 10.0, -3.0, math.nan, 12.0, 6.0, 9.0], "none": [None, -1.0]}
    got = {r.series: r for r in history.risk_figures(values(spark, {k: dict(enumerate(v)) for k, v in series.items()})).collect()}
    assert set(got) == set(series) - {"none"}
    for name, row in got.items():
        points = [(n, v) for n, v in enumerate(series[name]) if v is not None and v > 0]
        v = [x for _, x in points]
        changes = [b / a - 1 for a, b in zip(v, v[1:])]
        losses = [1 - x / max(v[:k + 1]) for k, x in enumerate(v)]
        assert (row.days, row.total_return, row.max_drawdown) == (len(v), v[-1] / v[0] - 1, max(losses))
        assert row.volatility is None if len(changes) < 2 else math.isclose(row.volatility, statistics.stdev(changes))
        assert row.trough_day == (day(points[losses.index(max(losses))][0]) if max(losses) else None)


def test_monthly_bars_take_the_first_and_last_value_there_is(spark):
    def bar(n, d, h, open_, close):
        return {"collection": "GOLD", "_id": f"g{n}", "date": ts(2024, 1, d, h), "open": open_, "high": 9.0 + n, "low": 10.0 + n, "close": close, "volume": 1.0}
    docs = [bar(1, 1, 0, 7.0, 7.5), bar(2, 1, 5, None, 8.0), bar(3, 2, 0, 3.0, 4.0), bar(4, 3, 0, 5.0, math.nan), bar(4, 3, 0, 5.0, math.nan),
            *[{"collection": "USD", "_id": i, "date": ts(2024, 2, 1, h), "rate": r, "volume": 3.0} for i, h, r in [("a", 1, None), ("b", 1, 2.0), ("b", 1, 2.0), ("c", 1, 3.0), ("d", 4, None)]]]
    table = observations(spark, docs).join(instruments(spark).select("collection", "shape"), "collection")
    got = {r.series: tuple(r)[1:] for r in history.monthly_bars(table).collect()}
    assert got == {"gold": (dt.date(2024, 1, 1), 3.0, 13.0, 12.0, 4.0, 3.0, 3), "usd": (dt.date(2024, 2, 1), 2.0, 3.0, 2.0, 3.0, None, 4)}


def test_loading_again_changes_nothing(spark, tmp_path):
    first = [{"collection": "GOLD", "_id": "a", "date": ts(2024, 1, 1), "close": 1.0, "high": 2.0, "low": 1.0},
             {"collection": "USD", "_id": "u", "date": ts(2024, 1, 1), "rate": 1300.0}]
    # A correction that fails a check leaves the earlier document in force; one that passes takes its place.
    failing = {"collection": "GOLD", "_id": "b", "date": ts(2024, 1, 1, 5), "close": 3.0, "high": 1.0, "low": 2.0}
    passing = {"collection": "USD", "_id": "v", "date": ts(2024, 1, 1, 5), "rate": 1301.0}

    def load(docs):
        cells = nightly.load_documents(spark, observations(spark, docs), instruments(spark), catalogue(spark), str(tmp_path / "daily"))
        files = sorted(str(p) for p in tmp_path.rglob("*.parquet") if p.is_file())
        return {(r.category, r.series): r.value for r in cells.collect() if r.value is not None}, files

    before = load([*first, failing])
    assert before[0] == {("commodities", "gold"): 1.0, ("exchange", "usd"): 1300.0}
    assert load([*first, failing]) == before
    after = load([*first, failing, passing])
    assert after[0] == {("commodities", "gold"): 1.0, ("exchange", "usd"): 1301.0} and len(after[1]) > len(before[1])
    quarantine = spark.read.parquet(str(tmp_path / "daily/quarantine")).collect()
    assert [tuple(r) for r in quarantine] == [("GOLD", "b", "high_below_low")]


def test_filling_takes_more_tasks_for_more_series(spark, tmp_path):
    docs = [{"collection": f"S{n}", "_id": "a", "date": ts(2024, 1, 1), "close": 1.0} for n in range(3000)]
    observations(spark, docs).write.parquet(str(tmp_path / "observations.parquet"))
    instruments(spark).write.parquet(str(tmp_path / "instruments.parquet"))
    tasks = documents.linear_fill_series(spark, str(tmp_path)).groupBy(F.spark_partition_id()).count().collect()
    assert sum(t["count"] for t in tasks) == 3000 and max(t["count"] for t in tasks) < 2 * fill.SERIES_PER_TASK


def test_series_are_filtered_in_the_scan(spark):
    table = spark.read.parquet(f"{folder('sf0.01')}/observations.parquet")
    found = of_series(table, ["usd", "gold", "nowhere"])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "In(collection, [GOLD,USD])" in plan
    assert found.count() == table.where(F.lower("collection").isin("usd", "gold")).count()
    assert of_series(table, ["nowhere"]).count() == 0

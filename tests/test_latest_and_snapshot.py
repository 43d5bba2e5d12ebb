"""Latest-document rules, row positions, the snapshot record and the dashboard."""

from __future__ import annotations

import json

from pyspark.sql import functions as F
from pyspark.sql import Window

from marketlake.operators import dashboard as board
from marketlake.operators import ranking, snapshot

from helpers import catalogue, observations, ts


def _quotes(spark, docs):
    cat = catalogue(spark)
    latest = snapshot.latest_documents(observations(spark, docs))
    return cat, snapshot.quote_projection(latest, cat)


def test_latest_keeps_newest_row_even_with_null_close(spark):
    docs = [
        {"collection": "GOLD", "_id": "g1", "date": ts(2024, 1, 1), "close": 10.0},
        {"collection": "GOLD", "_id": "g2", "date": ts(2024, 1, 2), "close": None},
        {"collection": "GOLD", "_id": "g0", "date": None, "close": 99.0},
        {"collection": "USD", "_id": "a", "date": ts(2024, 1, 1), "rate": 1.0},
        {"collection": "USD", "_id": "b", "date": ts(2024, 1, 1), "rate": 2.0},
        {"collection": "VIX", "_id": "v", "date": None, "close": 3.0},
        {"collection": "VIX", "_id": "v", "date": None, "close": 3.0},
    ]
    got = {r.series: r for r in snapshot.latest_documents(observations(spark, docs)).collect()}
    assert got["gold"]._id == "g2" and got["gold"].close is None
    assert got["usd"]._id == "b"
    assert got["vix"]._id == "v" and got["vix"].date is None
    assert len(got) == 3


def test_positions_match_row_number_with_a_hot_key(spark):
    # One made-up series holds most rows, so the global sort splits it over tasks.
    rows = [("hot", f"{i:06d}", ts(2020, 1, 1 + i % 28, i % 24)) for i in range(3000)]
    rows += [("cold", f"{i:06d}", ts(2021, 1, 1 + i % 28) if i % 7 else None) for i in range(200)]
    df = spark.createDataFrame(rows, "series string, _id string, date timestamp").repartition(6)
    got = ranking.positions(df, ["series"], ranking.chronological())
    w = Window.partitionBy("series").orderBy(F.col("date").asc_nulls_last(), F.col("_id").asc())
    want = df.withColumn("pos", F.row_number().over(w) - 1)
    assert sorted(map(tuple, got.select("series", "_id", "pos").collect())) == \
        sorted(map(tuple, want.select("series", "_id", "pos").collect()))


def test_top_n_counts_copies_once(spark):
    rows = [("s", "a", ts(2024, 1, 1)), ("s", "a", ts(2024, 1, 1)), ("s", "b", ts(2024, 1, 2)),
            ("s", "c", None), ("s", "d", ts(2023, 1, 1))]
    df = spark.createDataFrame(rows, "series string, _id string, date timestamp")
    got = ranking.top_n_per_key(df, ["series"], ranking.undated_first(), 3).orderBy("rank").collect()
    assert [(r["rank"], r._id) for r in got] == [(1, "c"), (2, "b"), (3, "a")]


def test_empty_snapshot_has_every_list_empty(spark):
    cat, quotes = _quotes(spark, [])
    rec = snapshot.snapshot_record(quotes, snapshot.catalogue_entries(cat)).collect()
    assert len(rec) == 1 and len(rec[0]) == 23 and all(v == [] for v in rec[0])


def test_snapshot_of_one_index_row(spark):
    docs = [{"collection": "DXY", "_id": "x", "date": ts(2025, 1, 2), "open": 1.0, "high": 2.0, "low": 0.5,
             "close": 1.5, "volume": 77.0}]
    cat, quotes = _quotes(spark, docs)
    rec = snapshot.snapshot_record(quotes, snapshot.catalogue_entries(cat))
    assert rec.columns[:5] == ["riceList", "wheatList", "cornList", "coffeeList", "sugarList"]
    assert rec.columns[-5:] == ["sp500List", "dowJonesList", "nasdaqList", "kospiList", "kosdaqList"]
    row = rec.collect()[0].asDict(recursive=True)
    assert row["dxyList"] == [{"date": ts(2025, 1, 2), "close": 1.5, "open": 1.0, "high": 2.0, "low": 0.5,
                               "volume": None, "price": None, "created_at": None}]
    assert "price" not in rec.schema["sp500List"].dataType.elementType.names
    doc = json.loads(snapshot.snapshot_json(rec).collect()[0].json)
    assert list(doc)[:2] == ["riceList", "wheatList"]
    assert doc["dxyList"][0]["date"] == "2025-01-02T00:00:00.000+00:00"
    assert doc["dxyList"][0]["volume"] is None and doc["usdList"] == []


def test_dashboard_sections_and_headers(spark):
    docs = [
        {"collection": "JPY", "_id": "j", "date": ts(2025, 1, 2), "rate": 9.5, "unit_name": "B"},
        {"collection": "EUR", "_id": "e", "date": ts(2025, 1, 5), "rate": 1450.25, "unit_name": "A"},
        {"collection": "CNY", "_id": "c", "date": ts(2025, 1, 5), "rate": 190.0, "unit_name": "B"},
    ]
    cat, quotes = _quotes(spark, docs)
    table = board.dashboard_table(cat, quotes).collect()
    fx = [r for r in table if r.section == "exchange"]
    assert [(r.series, r.label, r.day, r.rate_text, r.unit_name) for r in fx] == [
        ("jpy", "JPY", "2025-01-02", "9.5", "B"), ("eur", "EUR", "2025-01-05", "1450.25", "A"),
        ("cny", "CNY", "2025-01-05", "190", "B")]
    grains = [r for r in table if r.section == "grains"]
    assert len(grains) == 5 and not any(r.present for r in grains) and all(r.close_text is None for r in grains)
    stock = [r for r in table if r.section == "stock"]
    assert len(stock) == 1 and stock[0].series is None and stock[0].present is False
    heads = {r.section: r for r in board.section_headers(cat, quotes).collect()}
    assert heads["exchange"].section_date == "2025-01-02" and heads["exchange"].units == "B, A"
    assert heads["stock"].has_data is False and heads["stock"].section_date is None
    assert heads["interest_rate"].section_date is None and heads["grains"].units is None

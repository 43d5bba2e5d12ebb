"""Builders of small document and catalogue tables for tests (all rows made up)."""

from __future__ import annotations

import datetime as dt

from marketlake.schemas import OBSERVATION_SCHEMA

FIELDS = [f.name for f in OBSERVATION_SCHEMA.fields]

CATALOGUE_ROWS = [
    (0, "usd", "exchange", "fx", "usdList", "USD"), (1, "jpy", "exchange", "fx", "jpyList", "JPY"),
    (2, "eur", "exchange", "fx", "eurList", "EUR"), (3, "cny", "exchange", "fx", "cnyList", "CNY"),
    (4, "sp500", "stock", "ohlcv", "sp500List", "S&P500"),
    (5, "dow_jones", "stock", "ohlcv", "dowJonesList", "Dow Jones"),
    (6, "nasdaq", "stock", "ohlcv", "nasdaqList", "NASDAQ"),
    (7, "kospi", "stock", "ohlcv", "kospiList", "KOSPI"), (8, "kosdaq", "stock", "ohlcv", "kosdaqList", "KOSDAQ"),
    (9, "rice", "grains", "ohlcv", "riceList", "Rice"), (10, "wheat", "grains", "ohlcv", "wheatList", "Wheat"),
    (11, "corn", "grains", "ohlcv", "cornList", "Corn"), (12, "coffee", "grains", "ohlcv", "coffeeList", "Coffee"),
    (13, "sugar", "grains", "ohlcv", "sugarList", "Sugar"), (14, "gold", "commodities", "ohlcv", "goldList", "Gold"),
    (15, "silver", "commodities", "ohlcv", "silverList", "Silver"),
    (16, "copper", "commodities", "ohlcv", "copperList", "Copper"),
    (17, "crude_oil", "commodities", "ohlcv", "crudeOilList", "Crude Oil"),
    (18, "brent_oil", "commodities", "ohlcv", "brentOilList", "Brent Oil"),
    (19, "dxy", "commodities_index", "ohlc", "dxyList", "DXY"), (20, "vix", "commodities_index", "ohlc", "vixList", "VIX"),
    (21, "kor_base_rate", "interest_rate", "policy", "korBaseRateList", "KR rate"),
    (22, "us_fed_rate", "interest_rate", "policy", "usFedRateList", "US rate"),
]


def observations(spark, docs: list[dict]):
    """A document table from dicts; missing fields are NULL."""
    rows = [tuple(d.get(f) for f in FIELDS) for d in docs]
    return spark.createDataFrame(rows, OBSERVATION_SCHEMA)


def catalogue(spark):
    return spark.createDataFrame(CATALOGUE_ROWS, "series_no bigint, series string, category string, shape string, "
                                                 "snapshot_field string, label string")


def instruments(spark, rows=None):
    rows = rows or [(r[1].upper(), r[2], r[3]) for r in CATALOGUE_ROWS]
    return spark.createDataFrame(rows, "collection string, category string, shape string")


def ts(y, m, d, h=0, mi=0):
    return dt.datetime(y, m, d, h, mi)

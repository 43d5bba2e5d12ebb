"""Record shapes of the market documents and of the served snapshot.

A collection stores one document per observation. Its *shape* says which
fields carry data; everything else is null. The snapshot served to the
dashboard projects each document to a per-shape record whose layout is fixed
by the response format.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Stored fields kept by each shape, in addition to the id and date.
SHAPE_FIELDS: dict[str, tuple[str, ...]] = {
    "ohlcv": ("open", "high", "low", "close", "volume"),
    "ohlc": ("open", "high", "low", "close"),
    "fx": ("rate", "unit_name"),
    "policy": ("rate", "type", "country", "source", "series_id"),
}

# The one number that represents a series on a day: the bar close or the rate.

BAR_SHAPES = ("ohlcv", "ohlc")
RATE_SHAPES = ("fx", "policy")

DOUBLE_FIELDS = ("open", "high", "low", "close", "volume", "rate")
STRING_FIELDS = ("unit_name", "type", "country", "source", "series_id")
DOCUMENT_FIELDS = ("open", "high", "low", "close", "volume", "rate",
                   "unit_name", "type", "country", "source", "series_id")

OBSERVATION_SCHEMA = T.StructType(
    [T.StructField("collection", T.StringType()),
     T.StructField("_id", T.StringType()),
     T.StructField("date", T.TimestampType())]
    + [T.StructField(f, T.DoubleType()) for f in ("open", "high", "low", "close", "volume", "rate")]
    + [T.StructField(f, T.StringType()) for f in STRING_FIELDS]
)

# Served record layouts of the snapshot, field by field. "price", "currency_code"
# and "created_at" are part of the response format but are never filled.
_TS, _DBL, _STR = T.TimestampType(), T.DoubleType(), T.StringType()
SERVED_LAYOUT: dict[str, tuple[tuple[str, T.DataType], ...]] = {
    "ohlcv": (("date", _TS), ("close", _DBL), ("open", _DBL), ("high", _DBL), ("low", _DBL),
              ("volume", _DBL), ("price", _DBL), ("created_at", _TS)),
    "ohlc": (("date", _TS), ("close", _DBL), ("open", _DBL), ("high", _DBL), ("low", _DBL),
             ("volume", _DBL), ("price", _DBL), ("created_at", _TS)),
    "fx": (("date", _TS), ("rate", _DBL), ("currency_code", _STR), ("unit_name", _STR),
           ("created_at", _TS)),
    "policy": (("date", _TS), ("rate", _DBL), ("created_at", _TS)),
}

# Fields of the served record that are copied from the document, per shape.
SERVED_FILLED: dict[str, frozenset[str]] = {
    "ohlcv": frozenset({"date", "close", "open", "high", "low", "volume"}),
    "ohlc": frozenset({"date", "close", "open", "high", "low"}),
    "fx": frozenset({"date", "rate", "unit_name"}),
    "policy": frozenset({"date", "rate"}),
}

# Series whose served record has no "price" field (the S&P 500 record).
SERIES_WITHOUT_PRICE = frozenset({"sp500"})

# Order of the categories in the snapshot record: grains, commodities,
# commodity indices, currencies, policy rates, stocks.
SNAPSHOT_CATEGORY_ORDER = ("grains", "commodities", "commodities_index", "exchange",
                           "interest_rate", "stock")

# Dashboard sections that list every series, showing a dash for a missing one;
# the other sections list only series with data.
SECTIONS_KEEPING_MISSING = frozenset({"grains", "commodities"})
# Sections without a header date: each row shows its own date.
SECTIONS_WITHOUT_DATE = frozenset({"interest_rate"})
# Sections whose header lists the quote units of their series.
SECTIONS_WITH_UNITS = frozenset({"exchange"})

"""Shape validation of documents: pass clean ones on, quarantine failing ones.

The checks, in order, and the first failing one is the reason:

* ``unknown_collection``  the collection has no registry row
* ``no_date``             the document has no date
* ``nan_value``           a field of the shape is NaN
* ``non_positive_price``  a bar price or fx rate at most 0, or a policy rate below 0
* ``high_below_low``      high and low both present and high < low

NULL values alone and fields outside the shape are not errors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.schemas import SHAPE_FIELDS

NUMERIC_SHAPE_FIELDS = {
    "ohlcv": ("open", "high", "low", "close", "volume"),
    "ohlc": ("open", "high", "low", "close"),
    "fx": ("rate",),
    "policy": ("rate",),
}


def _any(conds: list[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | F.coalesce(c, F.lit(False))
    return out


def failure_reason(shape: str | Column = "shape") -> Column:
    """The first failing check of a document with its collection's ``shape``, or NULL."""
    s = F.col(shape) if isinstance(shape, str) else shape
    nan_checks = [(s == sh) & _any([F.isnan(F.col(f)) for f in fields])
                  for sh, fields in NUMERIC_SHAPE_FIELDS.items()]
    prices = SHAPE_FIELDS["ohlc"]
    non_positive = [
        s.isin("ohlcv", "ohlc") & _any([F.col(f) <= 0 for f in prices]),
        (s == "fx") & F.coalesce(F.col("rate") <= 0, F.lit(False)),
        (s == "policy") & F.coalesce(F.col("rate") < 0, F.lit(False)),
    ]
    high_low = s.isin("ohlcv", "ohlc") & F.coalesce(F.col("high") < F.col("low"), F.lit(False))
    return (F.when(s.isNull(), F.lit("unknown_collection"))
            .when(F.col("date").isNull(), F.lit("no_date"))
            .when(_any(nan_checks), F.lit("nan_value"))
            .when(_any(non_positive), F.lit("non_positive_price"))
            .when(high_low, F.lit("high_below_low")))


def validate(documents: DataFrame, instruments: DataFrame) -> DataFrame:
    """Every document with its collection's ``shape`` and a ``reason`` (NULL when clean)."""
    registry = instruments.select("collection", "shape")
    checked = documents.join(registry, "collection", "left")
    return checked.withColumn("reason", failure_reason("shape"))

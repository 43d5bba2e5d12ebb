"""Column expressions for missing values, UTC days and per-shape values.

All expressions are built-in Spark functions, so they stay inside whole-stage
code generation and never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.schemas import BAR_SHAPES, RATE_SHAPES

MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """The value, with NaN turned into NULL."""
    return F.nanvl(col(c), F.lit(None).cast(T.DoubleType()))


def utc_day(ts: str | Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone is."""
    days = F.floor(F.unix_micros(col(ts)) / F.lit(float(MICROS_PER_DAY))).cast(T.IntegerType())
    return F.date_from_unix_date(days)


def series_key(collection: str | Column = "collection") -> Column:
    """Series key of a collection: its name in lower case."""
    return F.lower(col(collection))


def shape_value(shape: str | Column = "shape", close: str | Column = "close",
                rate: str | Column = "rate") -> Column:
    """The daily value of a document: the close for bars, the rate for rates."""
    s = col(shape)
    return (F.when(s.isin(*BAR_SHAPES), nan_to_null(close))
            .when(s.isin(*RATE_SHAPES), nan_to_null(rate)))

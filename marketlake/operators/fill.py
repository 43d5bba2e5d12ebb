"""Linear gap filling by row position.

Rows are treated as equally spaced, whatever the calendar distance between
them. An interior NULL becomes ``(hi - lo) / (hi_pos - lo_pos) * (pos - lo_pos) + lo``
from the nearest non-NULL rows before and after; trailing NULLs take the last
known value and leading NULLs stay NULL. No rows are added or removed.

The previous and next known values come from two running windows, one
ascending and one descending: a frame reaching to the end of the partition
would be quadratic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


SERIES_PER_TASK = 128


def spread_series(df: DataFrame, keys: int, key: str = "series") -> DataFrame:
    """``df`` with every series whole in one task and about SERIES_PER_TASK of the ``keys``
    series in each, so that what a task sorts doesn't grow with their number."""
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-keys // SERIES_PER_TASK)), key)


def fill_expression(value: str, pos: str, partition: Sequence[str]) -> Column:
    """The filled value of column ``value`` at row position ``pos`` within ``partition``."""
    forward = Window.partitionBy(*partition).orderBy(F.col(pos).asc()).rowsBetween(
        Window.unboundedPreceding, 0)
    backward = Window.partitionBy(*partition).orderBy(F.col(pos).desc()).rowsBetween(
        Window.unboundedPreceding, 0)
    known = F.when(F.col(value).isNotNull(), F.struct(F.col(pos).alias("p"), F.col(value).alias("v")))
    prev = F.last(known, ignorenulls=True).over(forward)
    nxt = F.last(known, ignorenulls=True).over(backward)
    lo, lo_pos = prev.getField("v"), prev.getField("p")
    hi, hi_pos = nxt.getField("v"), nxt.getField("p")
    interp = (hi - lo) / (hi_pos - lo_pos).cast("double") * (F.col(pos) - lo_pos).cast("double") + lo
    return (F.when(F.col(value).isNotNull(), F.col(value))
            .when(prev.isNull(), F.lit(None).cast("double"))
            .when(nxt.isNull(), lo)
            .otherwise(interp))


def linear_fill(df: DataFrame, columns: Sequence[str], pos: str,
                partition: Sequence[str] = ()) -> DataFrame:
    """Fill each of ``columns`` by position ``pos``, separately per ``partition``.

    With no partition the frame is one ordered sequence; use that only for
    bounded frames such as a one-year study, since it runs on one task.
    """
    filled = {c: fill_expression(c, pos, partition) for c in columns}
    # One projection: the window expressions of all columns share two window
    # specifications, so Spark evaluates them in two window operators.
    return df.select(*[filled[c].alias(c) if c in filled else F.col(c) for c in df.columns])


def series_positions(df: DataFrame, order, partition: Sequence[str] = (), pos: str = "pos") -> DataFrame:
    """Number rows from 0 in ``order`` (a column name or a list of them, NULLs
    last) within ``partition``: the row positions used for filling."""
    names = [order] if isinstance(order, str) else list(order)
    w = Window.partitionBy(*partition).orderBy(*[F.col(c).asc_nulls_last() for c in names])
    return df.withColumn(pos, F.row_number().over(w) - 1)

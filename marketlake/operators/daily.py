"""Daily reduction of documents: one document, and one value, per series and UTC day.

The latest document of a day wins (greatest instant, ties to the greatest id).
Groups are (series, day), so a series polled all day spreads over many groups,
and the partial window limit keeps one row per group in every task before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.values import nan_to_null, series_key, shape_value, utc_day
from marketlake.operators.ranking import latest_first, latest_per_key
from marketlake.schemas import DOUBLE_FIELDS


def daily_latest(observations: DataFrame, columns=("_id", "date", "open", "high", "low", "close",
                                                   "volume", "rate", "unit_name")) -> DataFrame:
    """One row per series and UTC day with a dated document: that day's latest document.

    Values as stored, NaN turned into NULL. Extra columns of ``observations``
    (such as ``shape``) are carried along when listed in ``columns``.
    """
    dated = (observations.where(F.col("date").isNotNull())
             .select(series_key().alias("series"), utc_day("date").alias("day"), *columns))
    latest = latest_per_key(dated, ["series", "day"], latest_first())
    return latest.select("series", "day", *[nan_to_null(c).alias(c) if c in DOUBLE_FIELDS else F.col(c)
                                            for c in columns])


def daily_values(observations: DataFrame, instruments: DataFrame) -> DataFrame:
    """``(series, day, value)``: the close (bars) or rate (rates) of each day's latest
    document; a collection without a registry row has NULL values."""
    latest = daily_latest(observations, columns=("_id", "date", "close", "rate"))
    registry = instruments.select(series_key().alias("series"), "shape")
    return (latest.join(registry, "series", "left")
            .select("series", "day", shape_value("shape", "close", "rate").alias("value")))


def carried_forward(values: DataFrame, last_day=None) -> DataFrame:
    """For every series and calendar day from its first day to ``last_day`` (by
    default the greatest day of all series): the latest day at or before it that
    has a row, and that row's value (NULL kept).

    Each series spans at most one row per calendar day, so the window per
    series is bounded by the length of the calendar, not by the data.
    """
    if last_day is None:
        last_day = values.select(F.max("day")).scalar()
    spans = values.groupBy("series").agg(F.min("day").alias("_first"))
    calendar = spans.select("series", F.explode(F.sequence(F.col("_first"), last_day)).alias("day"))
    marked = values.select("series", "day", F.struct(F.col("day").alias("source_day"),
                                                     F.col("value")).alias("_obs"))
    joined = calendar.join(marked, ["series", "day"], "left")
    w = Window.partitionBy("series").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    filled = joined.withColumn("_src", F.last("_obs", ignorenulls=True).over(w))
    return filled.select("series", "day", F.col("_src.source_day").alias("source_day"),
                         F.col("_src.value").alias("value"))

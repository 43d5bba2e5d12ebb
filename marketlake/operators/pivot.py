"""Long-to-wide and wide-to-long reshaping of daily series.

The wide view has one row per day and one column per series; the column list
comes from the catalogue, so the aggregation is a fixed set of conditional
maxima (one value per series and day exists at most) and needs no pivot value
discovery pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def long_to_wide(values: DataFrame, series: Sequence[str], key: str = "series", day: str = "day",
                 value: str = "value", date_name: str = "date") -> DataFrame:
    """One row per day on which any of ``series`` has a row; one column per series.

    ``values`` must hold at most one row per (series, day). A series without a
    row that day, or with a NULL value, gives NULL.
    """
    names = list(series)
    subset = values.where(F.col(key).isin(*names))
    cells = [F.max(F.when(F.col(key) == s, F.col(value))).alias(s) for s in names]
    return subset.groupBy(F.col(day).alias(date_name)).agg(*cells)

"""Operators over the whole history of series: values in force on later days, gaps in
collection, monthly bars and risk figures.

Where a series is put in order, it has been reduced to one row a day before, so what a task
sorts is bounded by the calendar and not by the number of documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.values import nan_to_null, series_key, utc_day
from marketlake.operators.ranking import latest_first, latest_per_key
from marketlake.schemas import BAR_SHAPES, RATE_SHAPES


def in_force(values: DataFrame, last_day: Column) -> DataFrame:
    """``(series, day, value)`` for every calendar day up to ``last_day``: the latest value that
    isn't NULL on or before that day. Joining on the day then gives each row the value known at
    its time, never a later one."""
    known = values.where(F.col("value").isNotNull() & (F.col("day") <= last_day))
    until = F.coalesce(F.date_sub(F.lead("day").over(Window.partitionBy("series").orderBy("day")), 1), last_day)
    return known.select("series", "day", "value", until.alias("until")).select(
        "series", F.explode(F.sequence("day", "until")).alias("day"), "value")


def collection_gaps(observed: DataFrame) -> DataFrame:
    """Runs of market days on which an active series wasn't observed: ``(series, first_day,
    last_day, missing_days)``.

    ``observed`` has series, day and ``market``, which names the group of series that trade
    together; rows may repeat. A day is a market day of the group when at least half of its
    series then active, from their first to their last observed day, are observed on it.

    Series are never compared with each other: every day of a group counts its series, and a
    running number of market days tells how many lie between two observations.
    """
    days = observed.select("market", "series", "day").distinct()
    life = days.groupBy("market", "series").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    # The number of active series changes by one when a series begins, and on the day after its last.
    changes = life.select("market", F.explode(F.array(
        F.struct(F.col("first").alias("day"), F.lit(1).alias("change")),
        F.struct(F.date_add("last", 1).alias("day"), F.lit(-1).alias("change")))).alias("c")).select("market", "c.day", "c.change", F.lit(0).alias("seen"))
    by_day = (days.select("market", "day", F.lit(0).alias("change"), F.lit(1).alias("seen")).union(changes)
              .groupBy("market", "day").agg(F.sum("change").alias("change"), F.sum("seen").alias("seen")))
    so_far = Window.partitionBy("market").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    by_day = by_day.withColumn("active", F.sum("change").over(so_far))
    by_day = by_day.withColumn("open", ((F.col("seen") > 0) & (2 * F.col("seen") >= F.col("active"))).cast("long"))
    calendar = by_day.select("market", "day", "open", F.sum("open").over(so_far).alias("number"))

    # Between two observed market days of a series all market days are missing. Its first and
    # last day bound its life even if they aren't market days.
    placed = days.join(calendar, ["market", "day"]).join(life, ["market", "series"])
    placed = placed.where((F.col("open") == 1) | F.col("day").isin(F.col("first"), F.col("last")))
    before = F.lag("number").over(Window.partitionBy("market", "series").orderBy("day"))
    gaps = placed.select("market", "series", (before + 1).alias("from"), (F.col("number") - F.col("open")).alias("to")).where(F.col("to") >= F.col("from"))
    market_days = calendar.where("open = 1").select("market", "day", "number")
    return (gaps.join(market_days.select("market", F.col("day").alias("first_day"), F.col("number").alias("from")), ["market", "from"])
            .join(market_days.select("market", F.col("day").alias("last_day"), F.col("number").alias("to")), ["market", "to"])
            .select("series", "first_day", "last_day", (F.col("to") - F.col("from") + 1).alias("missing_days")))


def monthly_bars(documents: DataFrame) -> DataFrame:
    """Open, high, low, close, volume and number of documents of every series and UTC month.

    ``documents`` has the stored fields and ``shape``. Of bars the latest document of each day
    counts; of rates every different document does, its rate standing for all four prices.
    Open is the month's first and close its last value that isn't NULL, by date and id.
    """
    rates = F.col("shape").isin(*RATE_SHAPES)
    prices = [F.when(rates, nan_to_null("rate")).otherwise(nan_to_null(c)).alias(c) for c in ("open", "high", "low", "close")]
    dated = documents.where(F.col("date").isNotNull()).select(
        series_key().alias("series"), utc_day("date").alias("day"), F.when(rates, F.col("_id")).alias("one_of_many"), "date", "_id",
        *prices, F.when(F.col("shape") == "ohlcv", nan_to_null("volume")).alias("volume"))
    counted = latest_per_key(dated, ["series", "day", "one_of_many"], latest_first())

    def place(value: str) -> Column:
        return F.when(F.col(value).isNotNull(), F.struct("date", "_id"))

    return counted.groupBy("series", F.trunc("day", "month").alias("month")).agg(
        F.min_by("open", place("open")).alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", place("close")).alias("close"), F.sum("volume").alias("volume"), F.count("*").alias("documents"))


def risk_figures(values: DataFrame) -> DataFrame:
    """Days, total return, volatility and worst drawdown of every series' positive daily values.

    ``volatility`` is the sample deviation of the returns from one value to the next, NULL for
    fewer than two returns. ``max_drawdown`` is the greatest loss since the highest value so far,
    and ``trough_day`` the first day on which it is reached, NULL if the series never falls.
    """
    by_day = Window.partitionBy("series").orderBy("day")
    value = F.col("value")
    moves = values.where((value > 0) & ~F.isnan(value)).select(
        "series", "day", "value", (value / F.lag("value").over(by_day) - 1).alias("change"),
        (1 - value / F.max("value").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))).alias("loss"))
    worst = F.max(F.struct("loss", (-F.unix_date("day")).alias("earlier")))
    figures = moves.groupBy("series").agg(
        F.count("*").alias("days"), (F.max_by("value", "day") / F.min_by("value", "day") - 1).alias("total_return"),
        F.stddev_samp("change").alias("volatility"), worst.alias("worst"))
    return figures.select("series", "days", "total_return", "volatility", F.col("worst.loss").alias("max_drawdown"),
                          F.when(F.col("worst.loss") > 0, F.date_from_unix_date(-F.col("worst.earlier"))).alias("trough_day"))


def won_prices(closes: DataFrame, dollar: DataFrame) -> DataFrame:
    """Closing prices in won. ``closes`` has series, day, quote_currency and close; ``dollar`` has
    the won per dollar in force on each day. Other currencies than KRW and USD give NULL."""
    rate = F.when(F.col("quote_currency") == "USD", F.col("value"))
    priced = closes.join(dollar.select("day", "value"), "day", "left").withColumn("usd_rate", rate)
    won = F.when(F.col("quote_currency") == "KRW", F.col("close")).when(F.col("quote_currency") == "USD", F.col("close") * F.col("usd_rate"))
    return priced.select("series", "day", "quote_currency", "close", "usd_rate", won.alias("close_krw"))


def bar_closes(daily: DataFrame, instruments: DataFrame) -> DataFrame:
    """The close and quote currency of every bar series and day; ``daily`` has series, day and value."""
    registry = instruments.where(F.col("shape").isin(*BAR_SHAPES)).select(series_key().alias("series"), "quote_currency")
    return daily.join(registry, "series").select("series", "day", "quote_currency", F.col("value").alias("close"))

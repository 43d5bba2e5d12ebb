"""Jobs over the document table: scans, latest values, positions and windows.

Every job takes a session and the folder holding the tables
(``observations``, ``instruments``, ``catalogue``) and returns a DataFrame.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.text import day_text as day_text_expr
from marketlake.functions.text import with_number_text
from marketlake.functions.text import two_decimal_text
from marketlake.functions.values import nan_to_null, series_key
from marketlake.operators import daily, fill, ranking
from marketlake.operators.snapshot import latest_documents
from marketlake.sources import documents as docs
from marketlake.sources.tables import read_instruments, read_observations

NEWEST_ROWS = 30
TRAILING_DAYS = 365


def typed_series_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a registered collection read through its shape."""
    return docs.typed_series_scan(read_observations(spark, folder), read_instruments(spark, folder))


def latest_per_series(spark: SparkSession, folder: str) -> DataFrame:
    """The latest document of every series, all stored fields, NaN as NULL."""
    return latest_documents(read_observations(spark, folder))


def newest_rows_per_series(spark: SparkSession, folder: str, n: int = NEWEST_ROWS) -> DataFrame:
    """The ``n`` newest distinct documents per series, undated first, ranked 1..n."""
    obs = read_observations(spark, folder).select(series_key().alias("series"), "_id", "date", "close", "rate")
    top = ranking.top_n_per_key(obs, ["series"], ranking.undated_first(), n)
    return top.select("series", F.col("rank").cast("int").alias("rank"), "_id", "date",
                      nan_to_null("close").alias("close"), nan_to_null("rate").alias("rate"))


def row_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct document numbered from 0 per series in chronological order."""
    obs = docs.distinct_documents(read_observations(spark, folder).select("collection", "_id", "date"))
    obs = obs.select(series_key().alias("series"), "_id", "date")
    numbered = ranking.positions(obs, ["series"], ranking.chronological())
    return numbered.select("series", "_id", F.col("pos").cast("bigint").alias("pos"), "date")


def trailing_observations(observations: DataFrame, days: int = TRAILING_DAYS, anchor=None) -> DataFrame:
    """Distinct dated documents within ``days`` x 24 hours of ``anchor``.

    By default the anchor is the newest date of the whole table. It is computed
    first, reading the date column only, so that the bound reaches the Parquet
    scan as a literal filter and row groups outside the window are skipped; a
    scalar subquery would filter only after the scan. An empty table gives an
    empty result.
    """
    if anchor is None:
        # Microseconds since the epoch: no time zone takes part in the round trip.
        newest = observations.agg(F.max(F.unix_micros("date")).alias("m")).first()["m"]
        if newest is None:
            return docs.distinct_documents(observations.where(F.lit(False)))
        bound = F.timestamp_micros(F.lit(newest - days * 86_400_000_000))
    else:
        bound = F.lit(anchor - timedelta(days=days))
    kept = observations.where(F.col("date") >= bound)
    return docs.distinct_documents(kept)


def trailing_year_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of all series dated within 365 days of the newest document date."""
    obs = read_observations(spark, folder).select("collection", "_id", "date", "close", "rate")
    kept = trailing_observations(obs)
    return kept.select(series_key().alias("series"), "_id", "date", nan_to_null("close").alias("close"),
                       nan_to_null("rate").alias("rate"))


def daily_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Each series reduced to its latest document per UTC day."""
    return daily.daily_latest(read_observations(spark, folder))


def daily_values(spark: SparkSession, folder: str) -> DataFrame:
    return daily.daily_values(read_observations(spark, folder), read_instruments(spark, folder))


def linear_fill_series(spark: SparkSession, folder: str) -> DataFrame:
    """Per series, daily values filled by linear interpolation over its own days.

    A series has at most one row per calendar day, so the window per series is
    bounded by the calendar length.
    """
    keys = read_observations(spark, folder).select("collection").distinct().count()
    values = fill.spread_series(daily_values(spark, folder), keys)
    positioned = fill.series_positions(values, "day", ["series"])
    filled = fill.linear_fill(positioned, ["value"], "pos", ["series"])
    return filled.select("series", "day", "value")


def _distinct_texts(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    obs = read_observations(spark, folder).select("collection", "_id", *columns)
    return docs.distinct_documents(obs)


def price_text(spark: SparkSession, folder: str) -> DataFrame:
    """Two-decimal text of open, high, low and close of every bar document."""
    obs = read_observations(spark, folder).select("collection", "_id", "open", "high", "low", "close")
    bars = read_instruments(spark, folder).where(F.col("shape").isin("ohlcv", "ohlc")).select("collection")
    obs = docs.distinct_documents(obs.join(bars, "collection", "left_semi"))
    return obs.select("collection", "_id", *[two_decimal_text(c).alias(f"{c}_text")
                                              for c in ("open", "high", "low", "close")])


def day_text(spark: SparkSession, folder: str) -> DataFrame:
    """UTC display day of every distinct document ('' when undated)."""
    obs = _distinct_texts(spark, folder, ["date"])
    return obs.select("collection", "_id", day_text_expr("date").alias("day_text"))


def number_text(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded display text of every distinct document's rate and volume."""
    obs = _distinct_texts(spark, folder, ["rate", "volume"])
    texts = with_number_text(obs, {"rate_text": "rate", "volume_text": "volume"})
    return texts.select("collection", "_id", "rate_text", "volume_text")


# DuckDB statements of what the jobs above return, over the tables registered
# as views under their names; the tests compare each job with its statement.

LATEST_PER_SERIES_SQL = """
SELECT series, _id, date,
       CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
       CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
       CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
       CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
       CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
       CASE WHEN isnan(rate) THEN NULL ELSE rate END AS rate,
       unit_name, type, country, source, series_id
FROM (SELECT lower(collection) AS series, *,
             row_number() OVER (PARTITION BY lower(collection)
                                ORDER BY date DESC NULLS LAST, _id DESC) AS rn
      FROM observations) AS t
WHERE rn = 1
"""

NEWEST_ROWS_PER_SERIES_SQL = """
WITH docs AS (SELECT DISTINCT lower(collection) AS series, collection, _id, date, close, rate
              FROM observations),
ranked AS (SELECT *, row_number() OVER (PARTITION BY series
                                        ORDER BY date DESC NULLS FIRST, _id DESC) AS rank
           FROM docs)
SELECT series, CAST(rank AS INTEGER) AS rank, _id, date,
       CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
       CASE WHEN isnan(rate) THEN NULL ELSE rate END AS rate
FROM ranked WHERE rank <= 30
"""

ROW_POSITIONS_SQL = """
WITH docs AS (SELECT DISTINCT lower(collection) AS series, collection, _id, date FROM observations)
SELECT series, _id,
       CAST(row_number() OVER (PARTITION BY series ORDER BY date ASC NULLS LAST, _id ASC) - 1 AS BIGINT) AS pos,
       date
FROM docs
"""

TRAILING_YEAR_OBSERVATIONS_SQL = """
SELECT DISTINCT lower(collection) AS series, _id, date,
       CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
       CASE WHEN isnan(rate) THEN NULL ELSE rate END AS rate
FROM observations
WHERE date >= (SELECT max(date) FROM observations) - INTERVAL '8760 hours'
"""

DAILY_LATEST_SQL = """
SELECT series, day, _id, date,
       CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
       CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
       CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
       CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
       CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
       CASE WHEN isnan(rate) THEN NULL ELSE rate END AS rate,
       unit_name
FROM (SELECT lower(collection) AS series, CAST(timezone('UTC', date) AS DATE) AS day, *,
             row_number() OVER (PARTITION BY lower(collection), CAST(timezone('UTC', date) AS DATE)
                                ORDER BY date DESC, _id DESC) AS rn
      FROM observations WHERE date IS NOT NULL) AS t
WHERE rn = 1
"""

LINEAR_FILL_SERIES_SQL = """
WITH latest AS (
    SELECT lower(collection) AS series, CAST(timezone('UTC', date) AS DATE) AS day, close, rate,
           row_number() OVER (PARTITION BY lower(collection), CAST(timezone('UTC', date) AS DATE)
                              ORDER BY date DESC, _id DESC) AS rn
    FROM observations WHERE date IS NOT NULL),
vals AS (
    SELECT l.series, l.day,
           CASE WHEN i.shape IN ('ohlcv', 'ohlc') THEN (CASE WHEN isnan(l.close) THEN NULL ELSE l.close END)
                WHEN i.shape IN ('fx', 'policy') THEN (CASE WHEN isnan(l.rate) THEN NULL ELSE l.rate END)
           END AS value
    FROM latest AS l LEFT JOIN instruments AS i ON lower(i.collection) = l.series
    WHERE l.rn = 1),
pos AS (SELECT *, row_number() OVER (PARTITION BY series ORDER BY day) - 1 AS pos FROM vals),
ends AS (
    SELECT *,
           last_value(CASE WHEN value IS NOT NULL THEN pos END IGNORE NULLS)
               OVER (PARTITION BY series ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS lo_pos,
           last_value(value IGNORE NULLS)
               OVER (PARTITION BY series ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS lo,
           last_value(CASE WHEN value IS NOT NULL THEN pos END IGNORE NULLS)
               OVER (PARTITION BY series ORDER BY pos DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hi_pos,
           last_value(value IGNORE NULLS)
               OVER (PARTITION BY series ORDER BY pos DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hi
    FROM pos)
SELECT series, day,
       CASE WHEN value IS NOT NULL THEN value
            WHEN lo IS NULL THEN NULL
            WHEN hi IS NULL THEN lo
            ELSE (hi - lo) / CAST(hi_pos - lo_pos AS DOUBLE) * CAST(pos - lo_pos AS DOUBLE) + lo END AS value
FROM ends
"""

DAY_TEXT_SQL = """
SELECT DISTINCT collection, _id, coalesce(strftime(timezone('UTC', date), '%Y-%m-%d'), '') AS day_text
FROM observations
"""

TYPED_SERIES_SCAN_SQL = """
SELECT lower(o.collection) AS series, o._id AS id, o.date,
       CASE WHEN i.shape IN ('ohlcv', 'ohlc') AND NOT isnan(o.open) THEN o.open END AS open,
       CASE WHEN i.shape IN ('ohlcv', 'ohlc') AND NOT isnan(o.high) THEN o.high END AS high,
       CASE WHEN i.shape IN ('ohlcv', 'ohlc') AND NOT isnan(o.low) THEN o.low END AS low,
       CASE WHEN i.shape IN ('ohlcv', 'ohlc') AND NOT isnan(o.close) THEN o.close END AS close,
       CASE WHEN i.shape = 'ohlcv' AND NOT isnan(o.volume) THEN o.volume END AS volume,
       CASE WHEN i.shape IN ('fx', 'policy') AND NOT isnan(o.rate) THEN o.rate END AS rate,
       CASE WHEN i.shape = 'fx' THEN o.unit_name END AS unit_name,
       CASE WHEN i.shape = 'policy' THEN o.type END AS type,
       CASE WHEN i.shape = 'policy' THEN o.country END AS country,
       CASE WHEN i.shape = 'policy' THEN o.source END AS source,
       CASE WHEN i.shape = 'policy' THEN o.series_id END AS series_id
FROM observations AS o JOIN instruments AS i ON i.collection = o.collection
"""

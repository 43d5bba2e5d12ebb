"""Jobs over the whole history of the document table: prices in won, gaps in collection,
monthly bars and risk figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.values import series_key, utc_day
from marketlake.operators import daily, history
from marketlake.plans.statistics import _DAILY_VALUES, values_of
from marketlake.schemas import BAR_SHAPES
from marketlake.sources.documents import of_series
from marketlake.sources.tables import read_instruments, read_observations

DOLLAR = "usd"


def won_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Daily closes of all bar series in Korean won, at the dollar rate known on each day."""
    observations, instruments = read_observations(spark, folder), read_instruments(spark, folder)
    rates = daily.daily_values(of_series(observations, [DOLLAR]), instruments)
    dollar = history.in_force(rates, observations.select(F.max(utc_day("date"))).scalar())
    return history.won_prices(history.bar_closes(daily.daily_values(observations, instruments), instruments), dollar)


def collection_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of market days that were missed while a traded series was collected. Series with the
    same category and quote currency share a market; policy rates have none."""
    market = F.struct("category", F.coalesce("quote_currency", F.lit("")).alias("currency"), F.col("quote_currency").isNull().alias("unknown"))
    traded = read_instruments(spark, folder).where(F.col("shape").isin(*BAR_SHAPES, "fx")).select("collection", market.alias("market"))
    observed = read_observations(spark, folder).where(F.col("date").isNotNull()).select("collection", utc_day("date").alias("day")).distinct()
    return history.collection_gaps(observed.join(traded, "collection").select("market", series_key().alias("series"), "day"))


def monthly_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly open, high, low, close and volume of every registered series."""
    shapes = read_instruments(spark, folder).select("collection", "shape")
    return history.monthly_bars(read_observations(spark, folder).join(shapes, "collection"))


def risk_report(spark: SparkSession, folder: str) -> DataFrame:
    """Total return, volatility and worst drawdown of every series but the policy rates."""
    policies = read_instruments(spark, folder).where("shape = 'policy'").select(series_key().alias("series"))
    return history.risk_figures(values_of(spark, folder).join(policies, "series", "left_anti"))


# DuckDB statements of what the jobs above return, over the tables registered
# as views under their names; the tests compare each job with its statement.

WON_PRICES_SQL = "WITH " + _DAILY_VALUES + """,
rates AS (SELECT day, value FROM vals WHERE series = 'usd' AND value IS NOT NULL),
closes AS (SELECT v.series, v.day, i.quote_currency, v.value AS close
           FROM vals AS v JOIN instruments AS i ON lower(i.collection) = v.series WHERE i.shape IN ('ohlcv', 'ohlc')),
priced AS (SELECT c.*, CASE WHEN c.quote_currency = 'USD' THEN r.value END AS usd_rate
           FROM closes AS c ASOF LEFT JOIN rates AS r ON r.day <= c.day)
SELECT series, day, quote_currency, close, usd_rate,
       CASE quote_currency WHEN 'KRW' THEN close WHEN 'USD' THEN close * usd_rate END AS close_krw
FROM priced
"""

COLLECTION_GAPS_SQL = """
WITH seen AS (
    SELECT DISTINCT lower(o.collection) AS series, i.category, i.quote_currency, CAST(timezone('UTC', o.date) AS DATE) AS day
    FROM observations AS o JOIN instruments AS i ON i.collection = o.collection
    WHERE o.date IS NOT NULL AND i.shape IN ('ohlcv', 'ohlc', 'fx')),
life AS (SELECT series, category, quote_currency, min(day) AS first, max(day) AS last FROM seen GROUP BY ALL),
active AS (SELECT d.category, d.quote_currency, d.day, count(*) AS series
           FROM (SELECT DISTINCT category, quote_currency, day FROM seen) AS d JOIN life AS l
             ON l.category = d.category AND l.quote_currency IS NOT DISTINCT FROM d.quote_currency AND d.day BETWEEN l.first AND l.last
           GROUP BY ALL),
market AS (SELECT a.category, a.quote_currency, a.day, row_number() OVER (PARTITION BY a.category, a.quote_currency ORDER BY a.day) AS number
           FROM active AS a
           WHERE 2 * (SELECT count(*) FROM seen AS s WHERE s.category = a.category AND s.day = a.day
                        AND s.quote_currency IS NOT DISTINCT FROM a.quote_currency) >= a.series),
missing AS (SELECT l.series, m.day, m.number - row_number() OVER (PARTITION BY l.series ORDER BY m.number) AS island
            FROM life AS l JOIN market AS m ON m.category = l.category AND m.quote_currency IS NOT DISTINCT FROM l.quote_currency
                                           AND m.day BETWEEN l.first AND l.last
            WHERE NOT EXISTS (SELECT 1 FROM seen AS s WHERE s.series = l.series AND s.day = m.day))
SELECT series, min(day) AS first_day, max(day) AS last_day, count(*) AS missing_days FROM missing GROUP BY series, island
"""

MONTHLY_BARS_SQL = """
WITH docs AS (
    SELECT DISTINCT lower(o.collection) AS series, i.shape, o._id, o.date, CAST(timezone('UTC', o.date) AS DATE) AS day,
           CASE WHEN i.shape IN ('fx', 'policy') THEN o.rate ELSE o.open END AS open,
           CASE WHEN i.shape IN ('fx', 'policy') THEN o.rate ELSE o.high END AS high,
           CASE WHEN i.shape IN ('fx', 'policy') THEN o.rate ELSE o.low END AS low,
           CASE WHEN i.shape IN ('fx', 'policy') THEN o.rate ELSE o.close END AS close,
           CASE WHEN i.shape = 'ohlcv' THEN o.volume END AS volume
    FROM observations AS o JOIN instruments AS i ON i.collection = o.collection WHERE o.date IS NOT NULL),
counted AS (SELECT * FROM docs
            QUALIFY shape IN ('fx', 'policy') OR row_number() OVER (PARTITION BY series, day ORDER BY date DESC, _id DESC) = 1)
SELECT series, CAST(date_trunc('month', day) AS DATE) AS month,
       first(open ORDER BY date, _id) FILTER (WHERE NOT isnan(open)) AS open, max(high) FILTER (WHERE NOT isnan(high)) AS high,
       min(low) FILTER (WHERE NOT isnan(low)) AS low, last(close ORDER BY date, _id) FILTER (WHERE NOT isnan(close)) AS close,
       sum(volume) FILTER (WHERE NOT isnan(volume)) AS volume, count(*) AS documents
FROM counted GROUP BY 1, 2
"""

RISK_REPORT_SQL = "WITH " + _DAILY_VALUES + """,
v AS (SELECT v.series, v.day, v.value FROM vals AS v JOIN instruments AS i ON lower(i.collection) = v.series
      WHERE i.shape <> 'policy' AND v.value > 0),
moves AS (SELECT *, value / lag(value) OVER w - 1 AS change, 1 - value / max(value) OVER w AS loss FROM v WINDOW w AS (PARTITION BY series ORDER BY day)),
worst AS (SELECT series, max(loss) AS loss FROM moves GROUP BY series)
SELECT m.series, count(*) AS days, last(m.value ORDER BY m.day) / first(m.value ORDER BY m.day) - 1 AS total_return,
       stddev_samp(m.change) AS volatility, any_value(w.loss) AS max_drawdown, min(m.day) FILTER (WHERE m.loss = w.loss AND w.loss > 0) AS trough_day
FROM moves AS m JOIN worst AS w ON w.series = m.series GROUP BY m.series
"""

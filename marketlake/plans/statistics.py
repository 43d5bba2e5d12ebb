"""Statistics jobs over daily values of the document table: wide views,
correlations, summaries, quartiles, histograms and the one-year study."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import daily, fill, pivot, stats
from marketlake.session import new_work_dir, reliable_checkpoint
from marketlake.sources.documents import of_series
from marketlake.sources.sinks import write_report
from marketlake.sources.tables import read_catalogue, read_instruments, read_observations

STUDY_CURRENCIES = ("usd", "jpy", "eur", "cny")
STUDY_METALS = ("gold", "silver", "copper")
STUDY_OILS = ("crude_oil", "brent_oil")
STUDY_DAYS = 365
RECENT_DAYS = 30


def catalogue_series(catalogue: DataFrame, category: str | None = None) -> list[str]:
    """Series keys of the catalogue (optionally of one category) in dashboard order."""
    cat = catalogue if category is None else catalogue.where(F.col("category") == category)
    return [r["series"] for r in cat.orderBy("series_no").select("series").collect()]


def values_of(spark: SparkSession, folder: str) -> DataFrame:
    return daily.daily_values(read_observations(spark, folder), read_instruments(spark, folder))


def catalogue_values(spark: SparkSession, folder: str) -> tuple[DataFrame, list[str]]:
    """Daily values of the catalogue series; shapes come from the registry."""
    series = catalogue_series(read_catalogue(spark, folder))
    obs = of_series(read_observations(spark, folder), series)
    values = daily.daily_values(obs, read_instruments(spark, folder))
    return values, series


def wide_view(spark: SparkSession, folder: str, category: str) -> DataFrame:
    """Daily wide table of one catalogue category built from the documents."""
    cat = read_catalogue(spark, folder)
    series = catalogue_series(cat, category)
    obs = of_series(read_observations(spark, folder), series)
    values = daily.daily_values(obs, cat.select(F.upper("series").alias("collection"), "shape"))
    return pivot.long_to_wide(values, series)


def _written_view(spark: SparkSession, folder: str, category: str, output: str | None) -> DataFrame:
    view = wide_view(spark, folder, category)
    return write_report(view, output or new_work_dir(spark, f"{category}_wide_view"))


def currency_wide_view(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Currencies of the document table as a wide daily table, written and read back."""
    return _written_view(spark, folder, "exchange", output)


def stock_wide_view(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Stock indices of the document table as a wide daily table, written and read back."""
    return _written_view(spark, folder, "stock", output)


def grains_wide_view(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Grains of the document table as a wide daily table, written and read back."""
    return _written_view(spark, folder, "grains", output)


def commodities_wide_view(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Commodities of the document table as a wide daily table, written and read back."""
    return _written_view(spark, folder, "commodities", output)


def commodities_index_wide_view(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Commodity indices of the document table as a wide daily table, written and read back."""
    return _written_view(spark, folder, "commodities_index", output)


def interest_rate_wide_view(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Policy rates of the document table as a wide daily table, written and read back."""
    return _written_view(spark, folder, "interest_rate", output)


def catalogue_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every ordered pair of dashboard series over shared days."""
    values, series = catalogue_values(spark, folder)
    return stats.correlation_grid(values, series)


def all_pairs_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation and shared-day count of every pair of series."""
    instruments = read_instruments(spark, folder)
    # A series has values only if its collection is registered, so the registry bounds their number.
    return stats.all_pairs_correlation(daily.daily_values(read_observations(spark, folder), instruments), keys=instruments.count())


def series_summary(spark: SparkSession, folder: str) -> DataFrame:
    """count, mean, deviation, min, quartiles and max of every series' daily values."""
    return stats.summary(values_of(spark, folder))


def approx_series_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact count and approximate quartiles of every series' daily values."""
    return stats.approx_quartiles(values_of(spark, folder))


def series_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of every series' daily values with automatic equal-width bins."""
    return stats.histogram_bins(reliable_checkpoint(values_of(spark, folder)))


def latest_as_of_each_day(spark: SparkSession, folder: str) -> DataFrame:
    """For every dashboard series and calendar day, the latest daily value known."""
    values, _ = catalogue_values(spark, folder)
    return daily.carried_forward(reliable_checkpoint(values))


def study_frame(left: DataFrame, right: DataFrame, columns, days: int = STUDY_DAYS) -> DataFrame:
    """The one-year study frame: the left table's last ``days`` (anchored on its own
    newest date, inclusive), inner-joined on date with the right table, numbered
    from 0 in date order and gap-filled by position."""
    anchor = left.select(F.max("date")).scalar()
    recent = left.where(F.col("date") >= F.date_sub(anchor, days))
    joined = recent.join(right, "date", "inner")
    # Repeated dates are ordered by their values so that positions are stable.
    positioned = fill.series_positions(joined, ["date", *columns])
    # The frame spans at most days + 1 dates; it is materialised once because
    # every statistic and chart of the study reads it.
    return reliable_checkpoint(fill.linear_fill(positioned, list(columns), "pos"))


def study_views(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The currency and commodity views, with one row per day, each materialised once for the studies."""
    return (reliable_checkpoint(wide_view(spark, folder, "exchange")),
            reliable_checkpoint(wide_view(spark, folder, "commodities")))


def year_correlation_of(fx: DataFrame, commodities: DataFrame) -> DataFrame:
    cols = [*STUDY_CURRENCIES, *STUDY_METALS]
    frame = study_frame(fx.select("date", *STUDY_CURRENCIES), commodities.select("date", *STUDY_METALS), cols)
    return stats.correlation_matrix(frame, cols)


def year_study_from_observations(spark: SparkSession, folder: str) -> DataFrame:
    """One-year currency and metal correlation from daily values of the documents."""
    return year_correlation_of(*study_views(spark, folder))


def heatmap_square(spark: SparkSession, folder: str) -> DataFrame:
    """Correlations of the one-year and the 30-day study as square matrices, one row and one column per series."""
    fx, commodities = study_views(spark, folder)
    series = [*STUDY_CURRENCIES, *STUDY_METALS, *STUDY_OILS]
    newest = [view.orderBy(F.desc("date")).limit(RECENT_DAYS) for view in (fx, commodities)]
    recent = stats.correlation_matrix(newest[0].join(newest[1], "date"), series)
    cells = (year_correlation_of(fx, commodities).withColumn("study", F.lit("year"))
             .unionByName(recent.withColumn("study", F.lit("recent"))))
    return stats.square_matrix(cells, series, "study")


# DuckDB statements of what the jobs above return, over the tables registered
# as views under their names; the tests compare each job with its statement.
# Each starts from the daily value of a series: the close (bars) or rate
# (rates) of its latest document of the UTC day.

_DAILY_VALUES = """
latest AS (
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
    WHERE l.rn = 1)
"""

SERIES_SUMMARY_SQL = "WITH " + _DAILY_VALUES + """
SELECT series, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       max(value) AS max
FROM vals GROUP BY series
"""

CATALOGUE_CORRELATION_SQL = "WITH " + _DAILY_VALUES + """,
pairs AS (
    SELECT a.series AS series_a, b.series AS series_b, corr(b.value, a.value) AS c
    FROM vals AS a JOIN vals AS b ON a.day = b.day
    WHERE a.value IS NOT NULL AND b.value IS NOT NULL
    GROUP BY 1, 2)
SELECT ca.series AS series_a, cb.series AS series_b,
       CASE WHEN isnan(p.c) THEN NULL ELSE p.c END AS corr
FROM catalogue AS ca CROSS JOIN catalogue AS cb
LEFT JOIN pairs AS p ON p.series_a = ca.series AND p.series_b = cb.series
"""

ALL_PAIRS_CORRELATION_SQL = "WITH " + _DAILY_VALUES + """
SELECT a.series AS series_a, b.series AS series_b, count(*) AS pairs,
       CASE WHEN count(*) < 2 OR isnan(corr(b.value, a.value)) THEN NULL ELSE corr(b.value, a.value) END AS corr
FROM vals AS a JOIN vals AS b ON a.day = b.day AND a.series < b.series
WHERE a.value IS NOT NULL AND b.value IS NOT NULL
GROUP BY 1, 2
"""

LATEST_AS_OF_EACH_DAY_SQL = "WITH " + _DAILY_VALUES + """,
cat AS (SELECT v.* FROM vals AS v JOIN catalogue AS c ON c.series = v.series),
spans AS (SELECT series, min(day) AS first_day FROM cat GROUP BY 1),
days AS (SELECT s.series, CAST(d.day AS DATE) AS day
         FROM spans AS s,
              LATERAL (SELECT unnest(generate_series(s.first_day, (SELECT max(day) FROM cat), INTERVAL 1 DAY))
                       AS day) AS d)
SELECT d.series, d.day, c.day AS source_day, c.value
FROM days AS d ASOF LEFT JOIN cat AS c ON c.series = d.series AND c.day <= d.day
"""


def wide_view_sql(columns: list[str]) -> str:
    """DuckDB statement of a wide view over the given catalogue series."""
    quoted = ", ".join(f"'{c}'" for c in columns)
    cells = ", ".join(f"max(value) FILTER (WHERE series = '{c}') AS {c}" for c in columns)
    return ("WITH " + _DAILY_VALUES.replace("LEFT JOIN instruments AS i ON lower(i.collection) = l.series",
                                            "LEFT JOIN catalogue AS i ON i.series = l.series")
            + f"SELECT day AS date, {cells} FROM vals WHERE series IN ({quoted}) GROUP BY day")


CURRENCY_WIDE_VIEW_SQL = wide_view_sql(["usd", "jpy", "eur", "cny"])
STOCK_WIDE_VIEW_SQL = wide_view_sql(["sp500", "dow_jones", "nasdaq", "kospi", "kosdaq"])
GRAINS_WIDE_VIEW_SQL = wide_view_sql(["rice", "wheat", "corn", "coffee", "sugar"])
COMMODITIES_WIDE_VIEW_SQL = wide_view_sql(["gold", "silver", "copper", "crude_oil", "brent_oil"])
COMMODITIES_INDEX_WIDE_VIEW_SQL = wide_view_sql(["dxy", "vix"])
INTEREST_RATE_WIDE_VIEW_SQL = wide_view_sql(["kor_base_rate", "us_fed_rate"])

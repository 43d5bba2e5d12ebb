"""Studies over the wide daily tables: one-year and 30-row correlation studies,
table tails, their statistics and chart datasets.

The one-year study keeps the currency table's last 365 days (anchored on its
own newest date), joins the metal prices on date, fills gaps by position and
correlates and summarises the seven series. The 30-row study cuts the
currency and commodity tables to their 30 newest rows first and then joins
them, NULL dates matching each other. Chart datasets are the tables behind
the line charts, scatter matrix, histograms and heatmaps.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.text import two_decimal_text
from marketlake.operators import stats
from marketlake.plans.statistics import STUDY_CURRENCIES, STUDY_METALS, study_frame
from marketlake.session import new_work_dir, reliable_checkpoint
from marketlake.sources.sinks import write_report
from marketlake.sources.tables import read_wide

RECENT_ROWS = 30
TAIL_ROWS = 5
RECENT_CURRENCIES = ("usd", "jpy", "eur", "cny")
RECENT_COMMODITIES = ("gold", "silver", "copper", "crude_oil", "brent_oil")
TAIL_TABLES = ("commodities", "commodities_index", "grains", "exchange", "interest_rate", "stock")


def value_columns(df: DataFrame, date: str = "date") -> list[str]:
    return [c for c in df.columns if c != date]


def newest_first(df: DataFrame, date: str = "date"):
    """Newest date first with NULL dates first, as a descending SQL sort does;
    repeated dates are ordered by their values."""
    return [F.col(date).desc_nulls_first(), *[F.col(c).desc_nulls_last() for c in value_columns(df, date)]]


def newest_rows(df: DataFrame, n: int, date: str = "date") -> DataFrame:
    """The ``n`` newest rows of a wide table (a top-k, planned as TakeOrderedAndProject)."""
    return df.orderBy(*newest_first(df, date)).limit(n)


def trailing_window_frame(table: DataFrame, days: int = 365) -> DataFrame:
    """Rows of ``table`` dated within ``days`` of its newest date, inclusive."""
    anchor = table.select(F.max("date")).scalar()
    return table.where(F.col("date") >= F.date_sub(anchor, days))


def trailing_window(spark: SparkSession, folder: str) -> DataFrame:
    """Currency rows of the last 365 days of the currency table."""
    fx = read_wide(spark, folder, "exchange").select("date", *STUDY_CURRENCIES)
    return trailing_window_frame(fx)


def date_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Currency and commodity rows aligned on date (inner join; NULL dates never match)."""
    fx = read_wide(spark, folder, "exchange").select("date", *RECENT_CURRENCIES)
    cm = read_wide(spark, folder, "commodities").select("date", *RECENT_COMMODITIES)
    return fx.join(cm, "date", "inner")


def year_frame(spark: SparkSession, folder: str) -> DataFrame:
    """The filled one-year frame: pos, date and the seven study series."""
    fx = read_wide(spark, folder, "exchange").select("date", *STUDY_CURRENCIES)
    metals = read_wide(spark, folder, "commodities").select("date", *STUDY_METALS)
    frame = study_frame(fx, metals, [*STUDY_CURRENCIES, *STUDY_METALS])
    return frame.select("pos", "date", *STUDY_CURRENCIES, *STUDY_METALS)


def linear_fill(spark: SparkSession, folder: str) -> DataFrame:
    """The one-year frame with gaps filled by position."""
    return year_frame(spark, folder)


def year_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of the seven series over the filled one-year frame (49 rows)."""
    return stats.correlation_matrix(year_frame(spark, folder), [*STUDY_CURRENCIES, *STUDY_METALS])


def year_summary(spark: SparkSession, folder: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of each series of the filled frame."""
    cols = [*STUDY_CURRENCIES, *STUDY_METALS]
    long = year_frame(spark, folder).unpivot(["pos"], cols, "series", "value")
    return stats.summary(long)


def recent_sides(spark: SparkSession, folder: str, n: int = RECENT_ROWS) -> tuple[DataFrame, DataFrame]:
    fx = newest_rows(read_wide(spark, folder, "exchange").select("date", *RECENT_CURRENCIES), n)
    cm = newest_rows(read_wide(spark, folder, "commodities").select("date", *RECENT_COMMODITIES), n)
    return fx, cm


def recent_merge_frames(fx: DataFrame, cm: DataFrame) -> DataFrame:
    """Inner join of two cut tables on date, NULL dates matching each other."""
    joined = fx.alias("a").join(cm.alias("b"), F.col("a.date").eqNullSafe(F.col("b.date")), "inner")
    return joined.select(F.col("a.date").alias("date"), *[F.col(f"a.{c}") for c in value_columns(fx)],
                         *[F.col(f"b.{c}") for c in value_columns(cm)])


def recent_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The 30 newest currency and commodity rows, each cut first, joined on date."""
    return recent_merge_frames(*recent_sides(spark, folder))


def recent_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of the nine series over the 30-row merge, no filling (81 rows)."""
    return stats.correlation_matrix(recent_merge(spark, folder), [*RECENT_CURRENCIES, *RECENT_COMMODITIES])


def _line(frame: DataFrame, chart: str, cols) -> DataFrame:
    long = frame.unpivot(["date"], list(cols), "series", "value")
    return long.select(F.lit(chart).alias("chart"), "series", "date", "value")


def line_series(spark: SparkSession, folder: str) -> DataFrame:
    """(chart, series, date, value) of the four line charts, NULL values included."""
    year = year_frame(spark, folder)
    fx, cm = recent_sides(spark, folder)
    return (_line(year, "currency_rates", STUDY_CURRENCIES)
            .unionByName(_line(year, "metal_prices", STUDY_METALS))
            .unionByName(_line(fx, "currencies_recent", RECENT_CURRENCIES))
            .unionByName(_line(cm, "commodities_recent", RECENT_COMMODITIES)))


def scatter_pairs_frame(frame: DataFrame, cols) -> DataFrame:
    """(series_x, series_y, date, x, y) for every ordered pair of the chart's
    columns in each row, pairs with a NULL dropped; the column set is fixed, so
    each row yields a fixed number of points and nothing is shuffled."""
    points = [F.struct(F.lit(x).alias("series_x"), F.lit(y).alias("series_y"), F.col("date"),
                       F.col(x).alias("x"), F.col(y).alias("y"))
              for x in cols for y in cols if x != y]
    exploded = frame.select(F.inline(F.array(*points)))
    return exploded.where(F.col("x").isNotNull() & F.col("y").isNotNull())


def scatter_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Points of the one-year scatter matrix."""
    return scatter_pairs_frame(year_frame(spark, folder), [*STUDY_CURRENCIES, *STUDY_METALS])


def histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Histograms on the diagonal of the one-year scatter matrix (automatic bins)."""
    cols = [*STUDY_CURRENCIES, *STUDY_METALS]
    long = year_frame(spark, folder).unpivot(["pos"], cols, "series", "value")
    return stats.histogram_bins(long)


def heatmap_cells(spark: SparkSession, folder: str) -> DataFrame:
    """(study, series_a, series_b, corr, label) of both heatmaps; label has two decimals."""
    year = year_correlation(spark, folder).withColumn("study", F.lit("year"))
    recent = recent_correlation(spark, folder).withColumn("study", F.lit("recent"))
    cells = year.unionByName(recent)
    return cells.select("study", "series_a", "series_b", "corr", two_decimal_text("corr").alias("label"))


def tail_of(df: DataFrame, table: str, n: int = TAIL_ROWS) -> DataFrame:
    """The ``n`` newest rows of one wide table in long form, oldest first."""
    tail = newest_rows(df, n)
    # The window spans the n rows of the tail only.
    oldest_first = [F.col("date").asc_nulls_last(), *[F.col(c).asc_nulls_first() for c in value_columns(df)]]
    pos = F.row_number().over(Window.orderBy(*oldest_first)) - 1
    return (tail.withColumn("pos", pos)
            .unpivot(["pos", "date"], value_columns(df), "series", "value")
            .select(F.lit(table).alias("table"), F.col("pos").cast("int").alias("pos"), "date", "series",
                    F.col("value").cast("double").alias("value"), F.lit(None).cast("string").alias("error")))


def table_tails_of(spark: SparkSession, folder: str, tables=TAIL_TABLES, n: int = TAIL_ROWS) -> DataFrame:
    """Tails of several wide tables; a table that fails gives one error row and
    the others go on. Each tail is materialised inside the guard, so read errors
    are caught too."""
    parts = []
    for table in tables:
        try:
            parts.append(reliable_checkpoint(tail_of(read_wide(spark, folder, table), table, n)))
        except PySparkException as err:
            msg = str(err).splitlines()[0] if str(err) else type(err).__name__
            parts.append(spark.createDataFrame(
                [(table, None, None, None, None, msg)],
                "table string, pos int, date date, series string, value double, error string"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_tails(spark: SparkSession, folder: str) -> DataFrame:
    """The five newest rows of each of the six wide tables, oldest first, long form."""
    return table_tails_of(spark, folder)


def report_roundtrip(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The one-year summary stored as a Parquet and a CSV report; returns the CSV read back."""
    root = output or new_work_dir(spark, "report")
    summary = year_summary(spark, folder)
    write_report(summary, f"{root}/summary_parquet")
    return write_report(summary, f"{root}/summary_csv", fmt="csv")



# DuckDB statements of what the jobs above return, over the tables registered
# as views under their names; the tests compare each job with its statement.

TRAILING_WINDOW_SQL = """
SELECT date, usd, jpy, eur, cny FROM exchange_daily
WHERE date >= (SELECT max(date) FROM exchange_daily) - INTERVAL 365 DAY
"""

DATE_ALIGNMENT_SQL = """
SELECT e.date, e.usd, e.jpy, e.eur, e.cny, c.gold, c.silver, c.copper, c.crude_oil, c.brent_oil
FROM exchange_daily AS e JOIN commodities_daily AS c ON e.date = c.date
"""

RECENT_MERGE_SQL = """
WITH fx AS (SELECT date, usd, jpy, eur, cny FROM exchange_daily
            ORDER BY date DESC NULLS FIRST, usd DESC NULLS LAST, jpy DESC NULLS LAST, eur DESC NULLS LAST,
                     cny DESC NULLS LAST
            LIMIT 30),
cm AS (SELECT date, gold, silver, copper, crude_oil, brent_oil FROM commodities_daily
       ORDER BY date DESC NULLS FIRST, gold DESC NULLS LAST, silver DESC NULLS LAST, copper DESC NULLS LAST,
                crude_oil DESC NULLS LAST, brent_oil DESC NULLS LAST
       LIMIT 30)
SELECT fx.date, fx.usd, fx.jpy, fx.eur, fx.cny, cm.gold, cm.silver, cm.copper, cm.crude_oil, cm.brent_oil
FROM fx JOIN cm ON fx.date IS NOT DISTINCT FROM cm.date
"""

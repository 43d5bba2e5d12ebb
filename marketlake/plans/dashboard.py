"""Dashboard jobs: latest snapshot, its JSON document, the dashboard table,
section headers, flat quotes, historical snapshots and catalogue coverage."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.values import nan_to_null, series_key
from marketlake.operators import coverage, snapshot
from marketlake.operators import dashboard as board
from marketlake.plans import lake
from marketlake.session import new_work_dir, reliable_checkpoint
from marketlake.sources.documents import of_series
from marketlake.sources.sinks import write_json_document
from marketlake.sources.tables import read_catalogue, read_instruments, read_observations

DEFAULT_AS_OF = datetime(2024, 6, 30, tzinfo=timezone.utc)


def dashboard_quotes(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The catalogue and the flat latest quote of each catalogue series."""
    cat = read_catalogue(spark, folder)
    return cat, quotes_for(read_observations(spark, folder), cat)


def quotes_for(observations: DataFrame, catalogue: DataFrame) -> DataFrame:
    series = [r["series"] for r in catalogue.select("series").collect()]
    latest = snapshot.latest_documents(of_series(observations, series))
    # One row per catalogue series; materialised because every section reads it.
    return reliable_checkpoint(snapshot.quote_projection(latest, catalogue))


def quote_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Latest document of each dashboard series reduced to its served fields."""
    return dashboard_quotes(spark, folder)[1]


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """One record with a zero-or-one list of the latest served quote per series."""
    cat, quotes = dashboard_quotes(spark, folder)
    return snapshot.snapshot_record(quotes, snapshot.catalogue_entries(cat))


def snapshot_document(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot.snapshot_json(latest_snapshot(spark, folder))


def snapshot_json(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The snapshot as one JSON document, written to ``output`` and read back."""
    doc = snapshot_document(spark, folder)
    path = output or new_work_dir(spark, "snapshot_json")
    return write_json_document(doc, path)


def dashboard_table(spark: SparkSession, folder: str) -> DataFrame:
    """The six-section dashboard table."""
    cat, quotes = dashboard_quotes(spark, folder)
    return board.dashboard_table(cat, quotes)


def dashboard_from_snapshot(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The dashboard table built from the snapshot document that is stored first."""
    cat = read_catalogue(spark, folder)
    stored = snapshot_json(spark, folder, output)
    return board.dashboard_table(cat, snapshot.quotes_from_json(stored, snapshot.catalogue_entries(cat)))


def snapshot_from_lake(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The latest snapshot built from the partitioned document table, which is written first."""
    cat = read_catalogue(spark, folder)
    entries = snapshot.catalogue_entries(cat)
    series = [e["series"] for e in entries]
    registered = read_instruments(spark, folder).where(series_key().isin(*series)).select("category").distinct()
    path = output or new_work_dir(spark, "snapshot_from_lake")
    lake.observation_load(spark, folder, path)
    latest = lake.latest_from_lake(spark, path, series, [r["category"] for r in registered.collect() if r["category"] is not None])
    return snapshot.snapshot_record(snapshot.quote_projection(latest.drop("category", "shape"), cat), entries)


def section_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Header date, unit list and data flag of each dashboard section."""
    cat, quotes = dashboard_quotes(spark, folder)
    return board.section_headers(cat, quotes)


def snapshot_as_of(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The dashboard series' latest documents as they stood at ``as_of``."""
    cat = read_catalogue(spark, folder)
    series = [r["series"] for r in cat.select("series").collect()]
    latest = snapshot.latest_as_of(read_observations(spark, folder), as_of, series)
    out = cat.select("series_no", "series").join(latest, "series")
    return out.select(F.col("series_no").cast("bigint").alias("series_no"), "series", "_id", "date",
                      nan_to_null("close").alias("close"), nan_to_null("rate").alias("rate"))


def catalogue_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Presence, document counts and newest date of every dashboard series."""
    return coverage.catalogue_coverage(read_observations(spark, folder), read_catalogue(spark, folder))


def series_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, documents, repeats, undated documents, span and days of every series."""
    return coverage.series_coverage(read_observations(spark, folder))


def approx_distinct_days(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and approximate distinct UTC days per series."""
    return coverage.approx_distinct_days(read_observations(spark, folder))


# DuckDB statements of what the jobs above return, over the tables registered
# as views under their names; the tests compare each job with its statement.

QUOTE_PROJECTION_SQL = """
WITH latest AS (
    SELECT lower(collection) AS series, *,
           row_number() OVER (PARTITION BY lower(collection) ORDER BY date DESC NULLS LAST, _id DESC) AS rn
    FROM observations)
SELECT c.series_no, c.series, c.shape, l.date,
       CASE WHEN c.shape IN ('ohlcv', 'ohlc') AND NOT isnan(l.close) THEN l.close END AS close,
       CASE WHEN c.shape IN ('ohlcv', 'ohlc') AND NOT isnan(l.open) THEN l.open END AS open,
       CASE WHEN c.shape IN ('ohlcv', 'ohlc') AND NOT isnan(l.high) THEN l.high END AS high,
       CASE WHEN c.shape IN ('ohlcv', 'ohlc') AND NOT isnan(l.low) THEN l.low END AS low,
       CASE WHEN c.shape = 'ohlcv' AND NOT isnan(l.volume) THEN l.volume END AS volume,
       CASE WHEN c.shape IN ('fx', 'policy') AND NOT isnan(l.rate) THEN l.rate END AS rate,
       CASE WHEN c.shape = 'fx' THEN l.unit_name END AS unit_name
FROM catalogue AS c JOIN latest AS l ON l.series = c.series AND l.rn = 1
"""

SNAPSHOT_AS_OF_SQL = """
WITH latest AS (
    SELECT lower(collection) AS series, _id, date, close, rate,
           row_number() OVER (PARTITION BY lower(collection) ORDER BY date DESC, _id DESC) AS rn
    FROM observations
    WHERE date IS NOT NULL AND date <= TIMESTAMPTZ '2024-06-30 00:00:00+00')
SELECT c.series_no, c.series, l._id, l.date,
       CASE WHEN isnan(l.close) THEN NULL ELSE l.close END AS close,
       CASE WHEN isnan(l.rate) THEN NULL ELSE l.rate END AS rate
FROM catalogue AS c JOIN latest AS l ON l.series = c.series AND l.rn = 1
"""

CATALOGUE_COVERAGE_SQL = """
WITH docs AS (SELECT lower(collection) AS series, collection, _id, max(date) AS date
              FROM observations GROUP BY 1, 2, 3),
per AS (SELECT series, count(*) AS documents, count(date) AS dated_documents, max(date) AS newest_date
        FROM docs GROUP BY 1)
SELECT c.series_no, c.series, coalesce(p.documents, 0) AS documents,
       coalesce(p.dated_documents, 0) AS dated_documents, p.newest_date,
       coalesce(p.documents, 0) > 0 AS present
FROM catalogue AS c LEFT JOIN per AS p ON p.series = c.series
"""

SERIES_COVERAGE_SQL = """
WITH docs AS (SELECT collection, _id, count(*) AS copies, max(date) AS date
              FROM observations GROUP BY 1, 2)
SELECT lower(collection) AS series, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS documents,
       count(*) FILTER (WHERE date IS NULL) AS undated, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT CAST(timezone('UTC', date) AS DATE)) AS days
FROM docs GROUP BY 1
"""

SECTION_HEADERS_SQL = """
WITH latest AS (
    SELECT lower(collection) AS series, date, unit_name,
           row_number() OVER (PARTITION BY lower(collection) ORDER BY date DESC NULLS LAST, _id DESC) AS rn
    FROM observations),
rows AS (
    SELECT c.series_no, c.category AS section, c.shape, l.series IS NOT NULL AS present, l.date,
           CASE WHEN c.shape = 'fx' THEN l.unit_name END AS unit_name,
           min(c.series_no) OVER (PARTITION BY c.category) AS section_no
    FROM catalogue AS c LEFT JOIN latest AS l ON l.series = c.series AND l.rn = 1),
units AS (
    SELECT section, string_agg(unit_name, ', ' ORDER BY first_no) AS units
    FROM (SELECT section, unit_name, min(series_no) AS first_no FROM rows
          WHERE present AND unit_name IS NOT NULL AND unit_name <> '' GROUP BY 1, 2) AS u
    GROUP BY 1)
SELECT r.section,
       CASE WHEN r.section = 'interest_rate' THEN NULL
            ELSE strftime(timezone('UTC', arg_min(r.date, r.series_no) FILTER (WHERE r.date IS NOT NULL)),
                          '%Y-%m-%d') END AS section_date,
       CASE WHEN r.section = 'exchange' THEN coalesce(any_value(u.units), '') END AS units,
       bool_or(r.present) AS has_data
FROM rows AS r LEFT JOIN units AS u ON u.section = r.section
GROUP BY r.section
"""

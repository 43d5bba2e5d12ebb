"""Lake jobs: the partitioned document table, the keyed daily table and
validation into clean and quarantine tables.

The daily table is keyed by (series, day). A merge appends the latest document
of each key in its batch, and of all rows of a key the latest document holds. The
result is a maximum, so it doesn't depend on the order of batches, and merging one
again changes nothing. Nothing is overwritten or removed; to drop the rows that
no longer hold, write ``read_daily_table`` to a new path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.values import series_key, utc_day
from marketlake.operators import daily, validation
from marketlake.operators.ranking import latest_first, latest_per_key
from marketlake.schemas import DOCUMENT_FIELDS, OBSERVATION_SCHEMA
from marketlake.session import new_work_dir, reliable_checkpoint
from marketlake.sources import documents as docs
from marketlake.sources.sinks import write_partitioned
from marketlake.sources.tables import read_instruments, read_observations, read_stored

DAILY_COLUMNS = ("series", "day", "_id", "date", "open", "high", "low", "close", "volume", "rate",
                 "unit_name")
LOAD_COLUMNS = ("series", "category", "shape", "_id", "date", "day", "year", *DOCUMENT_FIELDS)


def lake_documents(observations: DataFrame, instruments: DataFrame) -> DataFrame:
    """Distinct documents typed by shape, with category, shape, day and year.

    A collection without a registry row keeps every field and has NULL
    category and shape.
    """
    distinct = docs.distinct_documents(observations)
    typed = docs.with_shapes(distinct, instruments, "left")
    shape = F.col("shape")
    return typed.select(
        series_key().alias("series"), "category", "shape", "_id", "date",
        utc_day("date").alias("day"), F.year(utc_day("date")).alias("year"),
        *[docs.shape_projection(f, shape, keep_unknown=True) for f in DOCUMENT_FIELDS])


def observation_load(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Load documents into a lake table partitioned by category and year."""
    table = lake_documents(read_observations(spark, folder), read_instruments(spark, folder))
    path = output or new_work_dir(spark, "observation_load")
    return write_partitioned(table, path, ("category", "year"), ("series", "date")).select(*LOAD_COLUMNS)


def merge_daily_batch(table: str, batch: DataFrame) -> None:
    """Merge a batch of raw documents into the daily table at ``table``."""
    rows = daily.daily_latest(batch).select(*DAILY_COLUMNS)
    # Files hold ranges of days, so that readers of some days skip the others.
    rows.repartitionByRange("day", "series").write.mode("append").parquet(table)


def read_daily_table(spark: SparkSession, table: str) -> DataFrame:
    """The document that holds for each series and day, or no rows before the first merge."""
    schema = daily.daily_latest(spark.createDataFrame([], OBSERVATION_SCHEMA)).select(*DAILY_COLUMNS).schema
    return latest_per_key(read_stored(spark, table, schema), ["series", "day"], latest_first())


def observation_upsert(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The documents merged as one arriving batch into the daily table at ``output``, by default a new one."""
    table = output or new_work_dir(spark, "observation_upsert")
    merge_daily_batch(table, read_observations(spark, folder))
    return read_daily_table(spark, table)


def validated_documents(observations: DataFrame, instruments: DataFrame) -> DataFrame:
    """Distinct documents with the first failing check as ``reason`` (NULL when clean)."""
    return validation.validate(docs.distinct_documents(observations), instruments)


def write_validated(checked: DataFrame, path: str, batch_id: int = 0) -> DataFrame:
    """Append validated documents to the table at ``path`` in one pass: the passing ones as
    outcome ``clean``, the failing ones with their reason as ``quarantine``. Returns the
    quarantine of all batches.

    If ``batch_id`` was written before, in whole or in part, only its missing documents are added.
    """
    spark = checked.sparkSession
    written = read_stored(spark, f"{path}/batch={batch_id}", OBSERVATION_SCHEMA).select(
        F.col("collection").alias("held_collection"), F.col("_id").alias("held_id"))
    if not written.isEmpty():
        checked = checked.join(written, F.col("collection").eqNullSafe(F.col("held_collection"))
                               & F.col("_id").eqNullSafe(F.col("held_id")), "left_anti")
    outcome = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    out = checked.drop("shape").withColumns({"batch": F.lit(batch_id), "outcome": outcome})
    out.write.mode("append").partitionBy("batch", "outcome").parquet(path)
    return quarantine_of(spark, path)


def _outcome(spark: SparkSession, path: str, outcome: str) -> DataFrame:
    schema = f"{OBSERVATION_SCHEMA.toDDL()}, reason string, batch bigint, outcome string"
    return read_stored(spark, path, schema).where(F.col("outcome") == outcome)


def quarantine_of(spark: SparkSession, path: str) -> DataFrame:
    """Failing documents with their reason, from every batch."""
    return _outcome(spark, path, "quarantine").select("collection", "_id", "reason")


def clean_of(spark: SparkSession, path: str) -> DataFrame:
    """Passing documents with their stored fields, from every batch."""
    return _outcome(spark, path, "clean").select(*OBSERVATION_SCHEMA.fieldNames())


def observation_validation(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Validate every distinct document; write clean and quarantine tables."""
    root = output or new_work_dir(spark, "observation_validation")
    checked = validated_documents(read_observations(spark, folder), read_instruments(spark, folder))
    return write_validated(checked, root)


def read_lake(spark: SparkSession, path: str) -> DataFrame:
    """The partitioned document table at ``path``; its schema is stated, as the table may be empty."""
    schema = f"series string, category string, shape string, day date, year int, {OBSERVATION_SCHEMA.toDDL()}"
    return spark.read.schema(schema).parquet(path).select(*LOAD_COLUMNS)


def latest_from_lake(spark: SparkSession, path: str, series: list[str] | None = None,
                     categories: list[str] | None = None) -> DataFrame:
    """Latest document per series from the partitioned document table at ``path``.

    A first pass reads only the series names and finds each series' newest year; then the
    documents are read from the partitions of those years alone. ``categories`` names the
    partitions that can hold ``series``; unregistered documents, which have no category, are
    always looked at. A series without any dated document gives its greatest id.
    """
    table = read_lake(spark, path)
    if categories is not None:
        table = table.where(F.col("category").isin(*categories) | F.col("category").isNull())
    if series is not None:
        table = table.where(F.col("series").isin(*series))
    newest = reliable_checkpoint(table.groupBy(F.col("series").alias("newest_of")).agg(F.max("year").alias("newest_year")))
    years = {r["newest_year"] for r in newest.select("newest_year").distinct().collect()}
    held = F.col("year").isin(*sorted(years - {None}))
    if None in years:
        held = held | F.col("year").isNull()
    rows = table.where(held).join(newest, (F.col("series") == F.col("newest_of"))
                                  & F.col("year").eqNullSafe(F.col("newest_year")), "left_semi")
    return latest_per_key(rows, ["series"], latest_first())


# DuckDB statements of what the jobs above return, over the tables registered
# as views under their names; the tests compare each job with its statement.

OBSERVATION_VALIDATION_SQL = """
WITH docs AS (SELECT DISTINCT o.*, i.shape
              FROM observations AS o LEFT JOIN instruments AS i ON i.collection = o.collection),
checked AS (
    SELECT collection, _id,
           CASE WHEN shape IS NULL THEN 'unknown_collection'
                WHEN date IS NULL THEN 'no_date'
                WHEN (shape IN ('ohlcv', 'ohlc') AND (coalesce(isnan(open), false) OR coalesce(isnan(high), false)
                                                      OR coalesce(isnan(low), false) OR coalesce(isnan(close), false)))
                     OR (shape = 'ohlcv' AND coalesce(isnan(volume), false))
                     OR (shape IN ('fx', 'policy') AND coalesce(isnan(rate), false)) THEN 'nan_value'
                WHEN (shape IN ('ohlcv', 'ohlc') AND (coalesce(open <= 0, false) OR coalesce(high <= 0, false)
                                                      OR coalesce(low <= 0, false) OR coalesce(close <= 0, false)))
                     OR (shape = 'fx' AND coalesce(rate <= 0, false))
                     OR (shape = 'policy' AND coalesce(rate < 0, false)) THEN 'non_positive_price'
                WHEN shape IN ('ohlcv', 'ohlc') AND coalesce(high < low, false) THEN 'high_below_low'
           END AS reason
    FROM docs)
SELECT collection, _id, reason FROM checked WHERE reason IS NOT NULL
"""

OBSERVATION_LOAD_SQL = """
WITH docs AS (SELECT DISTINCT o.*, i.category, i.shape
              FROM observations AS o LEFT JOIN instruments AS i ON i.collection = o.collection)
SELECT lower(collection) AS series, category, shape, _id, date,
       CAST(timezone('UTC', date) AS DATE) AS day, CAST(year(timezone('UTC', date)) AS INTEGER) AS year,
       CASE WHEN (shape IN ('ohlcv', 'ohlc') OR shape IS NULL) AND NOT isnan(open) THEN open END AS open,
       CASE WHEN (shape IN ('ohlcv', 'ohlc') OR shape IS NULL) AND NOT isnan(high) THEN high END AS high,
       CASE WHEN (shape IN ('ohlcv', 'ohlc') OR shape IS NULL) AND NOT isnan(low) THEN low END AS low,
       CASE WHEN (shape IN ('ohlcv', 'ohlc') OR shape IS NULL) AND NOT isnan(close) THEN close END AS close,
       CASE WHEN (shape = 'ohlcv' OR shape IS NULL) AND NOT isnan(volume) THEN volume END AS volume,
       CASE WHEN (shape IN ('fx', 'policy') OR shape IS NULL) AND NOT isnan(rate) THEN rate END AS rate,
       CASE WHEN shape = 'fx' OR shape IS NULL THEN unit_name END AS unit_name,
       CASE WHEN shape = 'policy' OR shape IS NULL THEN type END AS type,
       CASE WHEN shape = 'policy' OR shape IS NULL THEN country END AS country,
       CASE WHEN shape = 'policy' OR shape IS NULL THEN source END AS source,
       CASE WHEN shape = 'policy' OR shape IS NULL THEN series_id END AS series_id
FROM docs
"""

"""Readers for the tables of a market data folder.

A folder holds one Parquet dataset per table, named ``<table>.parquet``:
``observations`` (one document per observation), ``instruments`` (the registry of
collections), ``catalogue`` (the dashboard series) and the wide daily tables
``<category>_daily``. Relational sources are read through JDBC, partitioned on
the date column so that every executor fetches its own slice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake.schemas import OBSERVATION_SCHEMA

WIDE_CATEGORIES = ("exchange", "stock", "grains", "commodities", "commodities_index",
                   "interest_rate")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_stored(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The rows of a table that a job appends to, none if it doesn't exist yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def normalise_observations(df: DataFrame) -> DataFrame:
    """Give a document frame the standard columns: ``_id`` (also accepted as ``id``)
    and every stored field, missing ones as NULL, with the standard types."""
    if "_id" not in df.columns and "id" in df.columns:
        df = df.withColumnRenamed("id", "_id")
    cols = []
    for field in OBSERVATION_SCHEMA.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_observations(spark: SparkSession, folder: str) -> DataFrame:
    return normalise_observations(read_table(spark, folder, "observations"))


def read_instruments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "instruments")


def read_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "catalogue")


def read_wide(spark: SparkSession, folder: str, category: str) -> DataFrame:
    """One wide daily table: ``date`` plus one double column per series."""
    return read_table(spark, folder, f"{category}_daily")


def read_jdbc_table(spark: SparkSession, url: str, table: str, *, date_column: str = "date",
                    lower_bound: str | None = None, upper_bound: str | None = None,
                    num_partitions: int = 8, properties: dict | None = None,
                    newest: int | None = None) -> DataFrame:
    """Read a relational table, split into ``num_partitions`` ranges of ``date_column``.

    With bounds given, each partition reads its own date range in parallel; without
    them the table is read by a single task, which suits only small tables. With
    ``newest``, only the table's ``newest`` rows by date are read, the sort and limit
    running in the database.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if newest is not None:
        # The database runs the sort and limit: only the newest rows travel.
        reader = reader.option("dbtable", f"(SELECT * FROM {table} ORDER BY {date_column} DESC LIMIT "
                                          f"{int(newest)}) AS newest_rows")
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if lower_bound is not None and upper_bound is not None:
        reader = (reader.option("partitionColumn", date_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", str(num_partitions)))
    return reader.load()

"""The nightly load: raw documents into the wide daily table of each category, failing
documents into a quarantine table.

The tables only grow. A load appends the days whose row is new or has changed, and of several
rows of a day the one of the latest load holds. So loading the same documents again appends
nothing, and a load that broke off is completed by the next one. Loads run one at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.values import shape_value
from marketlake.operators import daily, pivot
from marketlake.plans.lake import OBSERVATION_VALIDATION_SQL, validated_documents
from marketlake.session import new_work_dir, reliable_checkpoint
from marketlake.sources.tables import read_catalogue, read_instruments, read_observations, read_stored


def wide_table(spark: SparkSession, path: str, series: list[str]) -> DataFrame:
    """The wide daily table at ``path``: ``date`` and a column for each series."""
    columns = ", ".join(f"`{s}` double" for s in series)
    rows = read_stored(spark, path, f"date date, {columns}, load bigint")
    latest = rows.groupBy("date").agg(F.max_by(F.struct(*series), "load").alias("row"))
    return latest.select("date", "row.*")


def append_changes(spark: SparkSession, path: str, new: DataFrame, series: list[str]) -> None:
    """Append the days of ``new`` whose row differs from that in force."""
    columns = ", ".join(f"`{s}` double" for s in series)
    last = read_stored(spark, path, f"date date, {columns}, load bigint").agg(F.max("load")).first()[0]
    # One row a day at most; it is materialised since it is compared, counted and written.
    changed = reliable_checkpoint(new.select("date", *series).exceptAll(wide_table(spark, path, series)))
    if not changed.isEmpty():
        changed.withColumn("load", F.lit((last or 0) + 1).cast("long")).coalesce(1).write.mode("append").parquet(path)


def load_documents(spark: SparkSession, observations: DataFrame, instruments: DataFrame, catalogue: DataFrame, path: str) -> DataFrame:
    """Load ``observations`` into the tables below ``path``, one for each category of the
    catalogue and ``quarantine``, and return the cells of the daily tables as stored:
    category, day, series and value.

    A failing document loads nothing, so the latest passing document of a day is in force.
    """
    checked = reliable_checkpoint(validated_documents(observations, instruments))
    failing = checked.where("reason IS NOT NULL").select("collection", "_id", "reason")
    known = read_stored(spark, f"{path}/quarantine", "collection string, _id string, reason string")
    fresh = reliable_checkpoint(failing.join(known, ["collection", "_id", "reason"], "left_anti"))
    if not fresh.isEmpty():
        fresh.write.mode("append").parquet(f"{path}/quarantine")

    latest = daily.daily_latest(checked.where("reason IS NULL"), columns=("_id", "date", "close", "rate"))
    values = reliable_checkpoint(latest.join(catalogue.select("series", "shape"), "series").select("series", "day", shape_value().alias("value")))
    cells = None
    for category, series in category_series(catalogue).items():
        table = f"{path}/{category}_daily"
        append_changes(spark, table, pivot.long_to_wide(values, series), series)
        part = wide_table(spark, table, series).unpivot(["date"], series, "series", "value")
        part = part.select(F.lit(category).alias("category"), F.col("date").alias("day"), "series", "value")
        cells = part if cells is None else cells.union(part)
    return cells


def category_series(catalogue: DataFrame) -> dict[str, list[str]]:
    """The series of each category in dashboard order."""
    found: dict[str, list[str]] = {}
    for row in catalogue.orderBy("series_no").select("category", "series").collect():
        found.setdefault(row["category"], []).append(row["series"])
    return found


def nightly_load(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Load the folder's documents into the wide daily tables and return their cells."""
    return load_documents(spark, read_observations(spark, folder), read_instruments(spark, folder), read_catalogue(spark, folder),
                          output or new_work_dir(spark, "nightly_load"))


# DuckDB statement of what the job returns, over the tables registered as views under their names.
NIGHTLY_LOAD_SQL = "WITH failing AS (" + OBSERVATION_VALIDATION_SQL + """),
latest AS (
    SELECT c.category, c.series, CAST(timezone('UTC', o.date) AS DATE) AS day, CASE WHEN c.shape IN ('ohlcv', 'ohlc') THEN o.close ELSE o.rate END AS value
    FROM observations AS o JOIN catalogue AS c ON c.series = lower(o.collection)
    WHERE NOT EXISTS (SELECT 1 FROM failing AS f WHERE f.collection = o.collection AND f._id = o._id)
    QUALIFY row_number() OVER (PARTITION BY c.series, day ORDER BY o.date DESC, o._id DESC) = 1)
SELECT d.category, d.day, c.series, l.value
FROM (SELECT DISTINCT category, day FROM latest) AS d JOIN catalogue AS c ON c.category = d.category
LEFT JOIN latest AS l ON l.series = c.series AND l.day = d.day
"""

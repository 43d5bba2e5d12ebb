"""Coverage profiles of the document table: counts, repeats, spans and days.

All counts are plain aggregations with map-side partial aggregation. Distinct
documents are counted after a de-duplication on (collection, _id) that also
combines copies map-side, so a hot series is split by document id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.values import series_key, utc_day


def series_coverage(observations: DataFrame) -> DataFrame:
    """rows, documents, undated, first_date, last_date and days per series."""
    per_doc = (observations.groupBy("collection", "_id")
               .agg(F.count(F.lit(1)).alias("_copies"), F.max("date").alias("date")))
    per_doc = per_doc.withColumn("series", series_key()).withColumn("_day", utc_day("date"))
    return per_doc.groupBy("series").agg(
        F.sum("_copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("documents"),
        F.sum(F.when(F.col("date").isNull(), 1).otherwise(0)).cast("bigint").alias("undated"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("_day").alias("days"),
    )


def catalogue_coverage(observations: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per catalogue series: documents, dated documents, newest date and presence."""
    docs = (observations.select(series_key().alias("series"), "collection", "_id", "date")
            .join(catalogue.select("series"), "series", "left_semi")
            .groupBy("series", "collection", "_id").agg(F.max("date").alias("date")))
    per_series = docs.groupBy("series").agg(
        F.count(F.lit(1)).alias("documents"), F.count("date").alias("dated_documents"),
        F.max("date").alias("newest_date"))
    out = catalogue.select("series_no", "series").join(per_series, "series", "left")
    return out.select(
        F.col("series_no").cast("bigint").alias("series_no"), "series",
        F.coalesce("documents", F.lit(0)).cast("bigint").alias("documents"),
        F.coalesce("dated_documents", F.lit(0)).cast("bigint").alias("dated_documents"),
        "newest_date", (F.coalesce("documents", F.lit(0)) > 0).alias("present"))


def approx_distinct_days(observations: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows as stored and an estimate of distinct UTC days per series.

    HyperLogLog++ sketches are merged map-side; with ``rsd`` = 1% the
    estimate stays well within 5% of the exact count.
    """
    df = observations.select(series_key().alias("series"), utc_day("date").alias("_day"), "date")
    agg = df.groupBy("series").agg(F.count(F.lit(1)).alias("documents"),
                                   F.count("date").alias("_dated"),
                                   F.approx_count_distinct("_day", rsd).alias("days"))
    return agg.where(F.col("_dated") > 0).select("series", "documents", F.col("days").cast("bigint"))

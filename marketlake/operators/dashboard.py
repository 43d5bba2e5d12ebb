"""The six-section dashboard table and its section headers.

Sections follow the catalogue's categories in dashboard order. Labels come
from the catalogue by series key (never by position in a list), days are the
UTC day text, prices are two-decimal text and rates and volumes are written
unrounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.text import day_text, two_decimal_text, with_number_text
from marketlake.schemas import (BAR_SHAPES, RATE_SHAPES, SECTIONS_KEEPING_MISSING,
                                SECTIONS_WITH_UNITS, SECTIONS_WITHOUT_DATE)


def _with_presence(catalogue: DataFrame, quotes: DataFrame) -> DataFrame:
    # Both inputs hold at most one row per dashboard series, so the quotes are
    # broadcast and the catalogue kept in one partition: the join, windows and
    # sorts below then need no shuffle.
    cat = catalogue.select("series_no", "series", F.col("category").alias("section"), "shape",
                           "label").coalesce(1)
    q = F.broadcast(quotes.drop("series_no", "shape").withColumn("_present", F.lit(True)))
    rows = cat.join(q, "series", "left").withColumn("present", F.coalesce("_present", F.lit(False)))
    order = Window.partitionBy("section")
    return rows.withColumn("section_no", F.min("series_no").over(order)).drop("_present")


def dashboard_table(catalogue: DataFrame, quotes: DataFrame) -> DataFrame:
    """One row per displayed series, with day and formatted values.

    Sections that keep missing series list every catalogue series; the others
    list present series only, or one "no data" row when none is present.
    """
    rows = _with_presence(catalogue, quotes)
    section_has = Window.partitionBy("section")
    rows = rows.withColumn("_any", F.max(F.col("present").cast("int")).over(section_has) > 0)
    keep_all = F.col("section").isin(*sorted(SECTIONS_KEEPING_MISSING))
    shown = rows.where(keep_all | F.col("present"))
    empty = (rows.where(~keep_all & ~F.col("_any"))
             .groupBy("section").agg(F.min("section_no").alias("section_no"))
             .select("section", "section_no",
                     F.lit(None).cast("bigint").alias("series_no"), F.lit(None).cast("string").alias("series"),
                     F.lit(None).cast("string").alias("label"), F.lit(False).alias("present"),
                     F.lit(None).cast("string").alias("shape"),
                     *[F.lit(None).cast(t).alias(c) for c, t in
                       (("date", "timestamp"), ("close", "double"), ("open", "double"), ("high", "double"),
                        ("low", "double"), ("volume", "double"), ("rate", "double"),
                        ("unit_name", "string"))]))
    cols = ["section", "section_no", "series_no", "series", "label", "present", "shape", "date", "close",
            "open", "high", "low", "volume", "rate", "unit_name"]
    both = shown.select(*cols).unionByName(empty.select(*cols))
    both = with_number_text(both, {"_rate_text": "rate", "_volume_text": "volume"})
    shape = F.col("shape")
    bar = shape.isin(*BAR_SHAPES)
    return both.select(
        "section", F.col("series_no").cast("bigint").alias("series_no"), "series", "label", "present",
        day_text("date").alias("day"),
        *[F.when(bar, two_decimal_text(c)).alias(f"{c}_text") for c in ("close", "open", "high", "low")],
        F.when(shape.isin(*RATE_SHAPES), F.col("_rate_text")).alias("rate_text"),
        F.when(shape == "ohlcv", F.col("_volume_text")).alias("volume_text"),
        F.when(shape == "fx", F.col("unit_name")).alias("unit_name"),
        F.col("section_no").alias("_section_no"),
    ).orderBy("_section_no", F.col("series_no").asc_nulls_last()).drop("_section_no")


def section_headers(catalogue: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per section: the day of its first dated series, the unit list, and whether it has data."""
    rows = _with_presence(catalogue, quotes)
    dated = F.when(F.col("date").isNotNull(), F.struct("series_no", "date"))
    unit_ok = F.col("present") & F.col("unit_name").isNotNull() & (F.col("unit_name") != "")
    units = F.collect_list(F.when(unit_ok, F.struct("series_no", "unit_name")))
    agg = rows.groupBy("section").agg(
        F.min("section_no").alias("_section_no"), F.min(dated).alias("_first"), units.alias("_units"),
        F.max(F.col("present").cast("int")).alias("_any"))
    unit_text = F.array_join(F.array_distinct(F.transform(F.array_sort("_units"), lambda s: s["unit_name"])),
                             ", ")
    return agg.select(
        "section",
        F.when(F.col("section").isin(*sorted(SECTIONS_WITHOUT_DATE)), F.lit(None).cast(T.StringType()))
        .otherwise(F.when(F.col("_first").isNotNull(), day_text(F.col("_first.date")))).alias("section_date"),
        F.when(F.col("section").isin(*sorted(SECTIONS_WITH_UNITS)), unit_text).alias("units"),
        (F.col("_any") > 0).alias("has_data"),
        "_section_no",
    ).orderBy("_section_no").drop("_section_no")

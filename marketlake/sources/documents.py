"""Typed reading of series documents.

A collection is read through its shape: fields outside the shape become NULL,
NaN becomes NULL and the collection name gives the series key. The registry of
collections (``instruments``) supplies the shape; it has one row per collection,
so Spark's size check decides whether it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.values import nan_to_null, series_key
from marketlake.schemas import DOUBLE_FIELDS, DOCUMENT_FIELDS, SHAPE_FIELDS


def shape_projection(field: str, shape: Column, keep_unknown: bool = False) -> Column:
    """The field if ``shape`` keeps it, else NULL; NaN turned into NULL."""
    shapes = [s for s, fields in SHAPE_FIELDS.items() if field in fields]
    value = nan_to_null(field) if field in DOUBLE_FIELDS else F.col(field)
    keep = shape.isin(*shapes)
    if keep_unknown:
        keep = keep | shape.isNull()
    return F.when(keep, value).alias(field)


def with_shapes(observations: DataFrame, instruments: DataFrame, how: str = "inner") -> DataFrame:
    """Attach ``shape`` and ``category`` of each document's collection."""
    registry = instruments.select("collection", "shape", "category")
    return observations.join(registry, "collection", how)


def typed_series_scan(observations: DataFrame, instruments: DataFrame) -> DataFrame:
    """Every document of a registered collection, typed by its shape.

    Repeated documents are kept; collections without a registry row are not read.
    """
    docs = with_shapes(observations, instruments, "inner")
    shape = F.col("shape")
    return docs.select(
        series_key().alias("series"),
        F.col("_id").alias("id"),
        F.col("date"),
        *[shape_projection(f, shape) for f in DOCUMENT_FIELDS],
    )


def distinct_documents(observations: DataFrame) -> DataFrame:
    """One row per document: copies of a document are equal in every column, so plain
    distinct rows are distinct documents. That aggregates by hash, without sorting, and
    combines copies map-side first, so a hot group of copies never reaches one task whole."""
    return observations.distinct()


def of_series(observations: DataFrame, series: list[str]) -> DataFrame:
    """The documents of some series. How their collections are spelled is looked up first, in
    the ``collection`` column alone; the documents are then filtered on that column as stored,
    so the scan skips what can't hold them."""
    spelled = observations.select("collection").distinct().where(series_key().isin(*series)).collect()
    return observations.where(F.col("collection").isin(*sorted(r["collection"] for r in spelled)))

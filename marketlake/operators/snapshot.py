"""Latest-value snapshot of the dashboard series.

Each series is reduced to its latest document (greatest instant, undated
documents ranked lowest, ties to the greatest id), projected to the fields its
shape serves, and folded into one record with a zero-or-one list per series.

The catalogue is a small dimension table (one row per dashboard series); its
rows are read on the driver to lay out the record's columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.values import nan_to_null, series_key
from marketlake.operators.ranking import latest_first, latest_per_key
from marketlake.schemas import (DOCUMENT_FIELDS, DOUBLE_FIELDS, SERIES_WITHOUT_PRICE, SERVED_FILLED,
                                SERVED_LAYOUT, SNAPSHOT_CATEGORY_ORDER)

QUOTE_COLUMNS = ("date", "close", "open", "high", "low", "volume", "rate", "unit_name")

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSxxx",
    "timeZone": "UTC",
}


def catalogue_entries(catalogue: DataFrame) -> list[Row]:
    """Catalogue rows in dashboard order."""
    return catalogue.orderBy("series_no").collect()


def snapshot_order(entries: list[Row]) -> list[Row]:
    """Catalogue rows in the order of the snapshot record's fields."""
    rank = {c: i for i, c in enumerate(SNAPSHOT_CATEGORY_ORDER)}
    return sorted(entries, key=lambda e: (rank.get(e["category"], len(rank)), e["series_no"]))


def latest_documents(observations: DataFrame, series: list[str] | None = None) -> DataFrame:
    """Latest document per series with all stored fields, NaN turned into NULL."""
    docs = observations.withColumn("series", series_key())
    if series is not None:
        docs = docs.where(F.col("series").isin(*series))
    latest = latest_per_key(docs, ["series"], latest_first())
    return latest.select("series", "_id", "date",
                         *[nan_to_null(c).alias(c) if c in DOUBLE_FIELDS else F.col(c)
                           for c in DOCUMENT_FIELDS])


def running_latest(observations: DataFrame, series: list[str]) -> DataFrame:
    """``latest_documents`` as an aggregate, which a stream can keep up to date."""
    fields = [nan_to_null(c).alias(c) if c in DOUBLE_FIELDS else F.col(c) for c in DOCUMENT_FIELDS]
    docs = observations.withColumn("series", series_key()).where(F.col("series").isin(*series))
    latest = docs.groupBy("series").agg(F.max_by(F.struct("_id", "date", *fields), F.struct("date", "_id")).alias("doc"))
    return latest.select("series", "doc.*")


def latest_as_of(observations: DataFrame, as_of, series: list[str] | None = None) -> DataFrame:
    """Latest dated document per series among those dated at or before ``as_of``."""
    dated = observations.where(F.col("date").isNotNull() & (F.col("date") <= F.lit(as_of)))
    return latest_documents(dated, series)


def quote_projection(latest: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Latest document of each catalogue series reduced to its served fields, flat."""
    cat = catalogue.select("series_no", "series", "shape")
    joined = cat.join(latest, "series", "inner")
    shape = F.col("shape")
    cols = [F.col("date")]
    for name in QUOTE_COLUMNS[1:]:
        shapes = [s for s, filled in SERVED_FILLED.items() if name in filled]
        value = nan_to_null(name) if name in DOUBLE_FIELDS else F.col(name)
        cols.append(F.when(shape.isin(*shapes), value).alias(name))
    return joined.select("series_no", "series", "shape", *cols)


def served_struct(shape: str, series: str) -> Column:
    """Served record of one series, built from quote columns."""
    fields = []
    for name, dtype in SERVED_LAYOUT[shape]:
        if name == "price" and series in SERIES_WITHOUT_PRICE:
            continue
        if name in SERVED_FILLED[shape]:
            fields.append(F.col(name).cast(dtype).alias(name))
        else:
            fields.append(F.lit(None).cast(dtype).alias(name))
    return F.struct(*fields)


def snapshot_record(quotes: DataFrame, entries: list[Row]) -> DataFrame:
    """One row with a zero-or-one list per catalogue series, in snapshot field order.

    ``quotes`` holds at most one row per series, so this global aggregation
    runs over one row per dashboard series.
    """
    cols = [F.collect_list(F.when(F.col("series") == e["series"], served_struct(e["shape"], e["series"])))
            .alias(e["snapshot_field"]) for e in snapshot_order(entries)]
    return quotes.agg(*cols)


def snapshot_json(record: DataFrame) -> DataFrame:
    """The snapshot record as one JSON document: nulls written, UTC timestamps."""
    return record.select(F.to_json(F.struct(*record.columns), JSON_OPTIONS).alias("json"))


def quotes_from_json(documents: DataFrame, entries: list[Row]) -> DataFrame:
    """The quotes in a stored snapshot document (column ``json``), one row per present series.

    A series is present if its list has an element; further elements, unknown keys and
    fields that the series' shape doesn't serve are ignored.
    """
    types = {name: dtype for layout in SERVED_LAYOUT.values() for name, dtype in layout}
    quote = T.StructType([T.StructField(name, types[name]) for name in QUOTE_COLUMNS])
    schema = T.StructType([T.StructField(e["snapshot_field"], T.ArrayType(quote)) for e in entries])
    record = documents.select(F.from_json("json", schema, JSON_OPTIONS).alias("record"))
    lists = F.array(*[F.struct(F.lit(e["series_no"]).alias("series_no"), F.lit(e["series"]).alias("series"),
                               F.lit(e["shape"]).alias("shape"), F.col("record")[e["snapshot_field"]].alias("quotes"))
                      for e in entries])
    first = F.get("quotes", F.lit(0))
    return (record.select(F.inline(lists)).where(F.size("quotes") > 0)
            .select("series_no", "series", "shape", *[first[name].alias(name) for name in QUOTE_COLUMNS]))

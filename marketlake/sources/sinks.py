"""Writers for result tables: Parquet and CSV reports, JSON documents and the
partitioned lake table. Each writer returns the table as read back, so a job's
result is what was stored. Writers refuse an existing path unless the caller
asks to overwrite it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T


def write_report(df: DataFrame, path: str, fmt: str = "parquet", partition_by=(),
                 mode: str = "errorifexists") -> DataFrame:
    """Store a result table as Parquet (default) or CSV with a header and read it back.

    By default an existing path is an error; pass ``mode="overwrite"`` to replace it.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", "true").csv(path)
        return df.sparkSession.read.schema(df.schema).option("header", "true").csv(path)
    writer.format(fmt).save(path)
    return df.sparkSession.read.format(fmt).load(path)


def write_json_document(doc: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write a one-column text DataFrame of JSON documents, one per line, and read it back."""
    doc.coalesce(1).write.mode(mode).text(path)
    back = doc.sparkSession.read.schema(T.StructType([T.StructField("value", T.StringType())])).text(path)
    return back.withColumnRenamed("value", doc.columns[0])


def write_partitioned(df: DataFrame, path: str, partition_by=("category", "year"),
                      cluster_by=(), mode: str = "errorifexists") -> DataFrame:
    """Write a lake table partitioned by ``partition_by`` and read it back.

    Rows are range-partitioned on the partition columns and then ``cluster_by``,
    so a large partition value is split over many tasks, every task writes few
    files, and each file is sorted for min/max pruning on ``cluster_by``.
    """
    keys = [*partition_by, *cluster_by]
    clustered = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    clustered.write.mode(mode).partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)

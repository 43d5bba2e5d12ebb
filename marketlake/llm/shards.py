"""Contiguous shards of near-equal byte size over a whole corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.session import reliable_checkpoint

ROW_OVERHEAD = 8


def balanced_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut the documents, in the order of their ids, into ``shards`` contiguous
    pieces whose total sizes differ by at most one document.

    Returns one row per input row: the id, ``size`` (UTF-8 bytes of the text plus
    eight for its frame), ``text_crc32``, ``shard`` and ``slot``, the gapless
    position within the shard. A null text counts as empty, a null id sorts first,
    and rows with equal ids are ordered by checksum and size. Other columns are
    ignored. A shard may stay empty when there are fewer documents than shards.

    Only these few numbers per document are shuffled, never the texts: once into
    ranges of the id, then by range for the running sums. The totals of the ranges
    give each range its offset, so no task sees more than one range. The last sort
    key spreads repeated rows of one id over several ranges.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    sizes = docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + F.lit(ROW_OVERHEAD)).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"), F.rand(7).alias("tie"))
    order = ["id", "text_crc32", "size", "tie"]
    ranged = reliable_checkpoint(sizes.repartitionByRange(*order).withColumn("range", F.spark_partition_id()))

    # One row per range: few enough for a single window.
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
               .select("range", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                       F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
                       F.sum("bytes").over(Window.partitionBy()).alias("total")))
    so_far = Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (ranged.withColumns({"bytes_to": F.sum("size").over(so_far), "row": F.row_number().over(so_far)})
              .join(offsets, "range"))
    # A document belongs to the shard that holds its middle byte.
    middle = 2 * (F.col("bytes_before") + F.col("bytes_to")) - F.col("size")
    placed = placed.select(F.col("id"), "size", "text_crc32", (F.col("rows_before") + F.col("row") - 1).alias("row"),
                           F.floor(middle * F.lit(shards) / (2 * F.col("total"))).cast("int").alias("shard"))
    firsts = placed.groupBy("shard").agg(F.min("row").alias("first_row"))
    return placed.join(firsts, "shard").select(F.col("id").alias(id_col), "size", "text_crc32", "shard",
                                               (F.col("row") - F.col("first_row")).alias("slot"))

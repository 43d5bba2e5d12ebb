"""Ranking operators: latest row per key, newest N per key, row positions.

Latest and newest-N use ``row_number`` with a limit filter, which
Spark plans as a partial ``WindowGroupLimit`` before the shuffle: each task keeps
at most N rows per key, so a key holding a large share of the data never reaches
one task whole.

Row positions number every row of a key in order. A window partitioned by the
key would put a hot key on one task, so positions are computed the way a
distributed ``zipWithIndex`` works: a global range sort (which splits a hot key
over many tasks), per-task counts per key, running offsets over the (small)
count table and a join back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.session import reliable_checkpoint


def latest_first(date: str = "date", doc_id: str = "_id") -> list[Column]:
    """Newest first: dated rows by date descending, undated rows last, then id descending."""
    return [F.col(date).desc_nulls_last(), F.col(doc_id).desc()]


def undated_first(date: str = "date", doc_id: str = "_id") -> list[Column]:
    """Newest first with undated rows first, as a descending SQL sort puts NULLs."""
    return [F.col(date).desc_nulls_first(), F.col(doc_id).desc()]


def chronological(date: str = "date", doc_id: str = "_id") -> list[Column]:
    """Oldest first, undated rows last, then id ascending."""
    return [F.col(date).asc_nulls_last(), F.col(doc_id).asc()]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row per key in ``order``; rows equal in the order keys are copies."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def top_n_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                  rank_col: str = "rank") -> DataFrame:
    """The first ``n`` distinct rows per key, ranked 1..n in ``order``.

    Copies are dropped before the ranking, so a row repeated many times doesn't fill the cut
    of every task with itself.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.distinct().withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def newest_rows(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The newest ``n`` rows of a whole table (``ORDER BY ... LIMIT n``)."""
    return df.orderBy(*order).limit(n)


def positions(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
              pos_col: str = "pos") -> DataFrame:
    """Number the rows of each key from 0 in ``order``, without gaps.

    ``order`` must be a total order within a key. The sorted frame is
    checkpointed so that the per-task counts and the numbered rows come from
    the same partitioning, also when tasks are re-run.
    """
    ordered = df.orderBy(*[F.col(k).asc() for k in keys], *order)
    ordered = ordered.withColumn("_part", F.spark_partition_id()).withColumn(
        "_row", F.monotonically_increasing_id())
    ordered = reliable_checkpoint(ordered)
    counts = ordered.groupBy("_part", *keys).agg(F.min("_row").alias("_first"),
                                                 F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(running), F.lit(0)))
    # One row per (task, key) run of the sorted data; Spark broadcasts them if they are few.
    numbered = ordered.join(offsets.select("_part", *keys, "_first", "_offset"), ["_part", *keys])
    return numbered.withColumn(pos_col, F.col("_offset") + F.col("_row") - F.col("_first")).drop(
        "_part", "_row", "_first", "_offset")

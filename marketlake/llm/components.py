"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.session import new_work_dir


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest node reachable from each linked node: columns ``node`` and ``root``,
    one row for every node that isn't itself the smallest of its component.

    Alternates two steps until nothing changes: every node sends its larger neighbours
    to its smallest one, then its smaller neighbours. Each step is an aggregation to the
    minimum and a join, so no task ever holds all neighbours of a node. The rounds grow
    with the logarithm of the longest path. Each round is written to the shared work
    folder, which cuts the lineage and tells Spark the size of what it joins next.
    Null ends and links of a node to itself are ignored.
    """
    spark = links.sparkSession
    work = new_work_dir(spark, "components")

    def written(edges: DataFrame, name: str) -> DataFrame:
        edges.distinct().write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())

    # node > root on every edge
    edges = written(links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")), "start")
    before, step = state(edges), 0
    while before[0]:
        both = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = (both.where("root > node").join(lowest, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
                 .union(edges.groupBy("node").agg(F.min("root").alias("root"))))
        edges = written(large, f"large-{step}")
        lowest = edges.groupBy("node").agg(F.min("root").alias("low"))
        small = (edges.join(lowest, "node").where("root > low").select(F.col("root").alias("node"), F.col("low").alias("root"))
                 .union(lowest.select("node", F.col("low").alias("root"))))
        edges = written(small, f"small-{step}")
        after, step = state(edges), step + 1
        if after == before:
            break
        before = after
    return edges

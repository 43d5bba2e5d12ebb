"""Near duplicates by SimHash: fingerprints of word shingles linked within a bit distance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.components import connected_components
from marketlake.session import new_work_dir

SEED = 42
BITS = 64


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text: a bit is set when it is set in over half of the
    hashes of its word shingles, repeats included. A text shorter than one shingle counts
    as one; a text without words, or null, has fingerprint zero."""
    words = (text or "").encode().lower().split()  # on bytes, both touch ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    spans = zip(starts[:n].tolist(), ends[min(shingle, len(words)) - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(BITS, dtype=np.int64)
    block: list[int] = []
    for start, end in spans:
        block.append(digest(joined[start:end], SEED))
        if len(block) == 65536:
            ones += bit_counts(block)
            block = []
    if block:
        ones += bit_counts(block)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def bit_counts(hashes: list[int]) -> np.ndarray:
    rows = np.array(hashes, dtype=np.uint64).view(np.uint8).reshape(-1, 8)
    return np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """The fingerprint of each text as a signed 64-bit number."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], dtype=np.uint64).view(np.int64))

    return simhash(text)


class DistanceTrees:
    """BK-trees over fingerprints, one for each run of equal ``groups`` values.

    A child hangs below its parent at their Hamming distance, one child for each
    distance. All trees grow together, a level at a time: every fingerprint compares
    itself with the node it has reached; the first at a free distance becomes the child
    there, the others go down to it. ``edges`` are numbered parent * 65 + distance.
    """

    def __init__(self, groups: np.ndarray, prints: np.ndarray):
        n = len(prints)
        self.prints = prints
        first = np.concatenate(([True], groups[1:] != groups[:-1]))
        self.root = np.flatnonzero(first)[np.cumsum(first) - 1]
        self.largest = int(np.bincount(self.root).max()) if n else 0
        edges, children = [], []
        waiting, at = np.flatnonzero(~first), self.root[~first]
        while len(waiting):
            edge = at * (BITS + 1) + np.bitwise_count(prints[waiting] ^ prints[at])
            slots, new, which = np.unique(edge, return_index=True, return_inverse=True)
            edges.append(slots)
            children.append(waiting[new])
            at = waiting[new][which]
            rest = np.ones(len(waiting), dtype=bool)
            rest[new] = False
            waiting, at = waiting[rest], at[rest]
        self.edges = np.concatenate(edges) if edges else np.empty(0, dtype=np.int64)
        children = np.concatenate(children) if children else np.empty(0, dtype=np.int64)
        order = np.argsort(self.edges)
        self.edges, self.children = self.edges[order], children[order]

    def within(self, queries: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query, node) of one tree at most ``radius`` apart, level by level. Below a
        node at distance d only the edges from d - radius to d + radius can lead to more."""
        node = self.root[queries]
        while len(queries):
            d = np.bitwise_count(self.prints[queries] ^ self.prints[node]).astype(np.int64)
            near = d <= radius
            yield queries[near], node[near]
            low = np.searchsorted(self.edges, node * (BITS + 1) + np.maximum(d - radius, 0))
            high = np.searchsorted(self.edges, node * (BITS + 1) + np.minimum(d + radius, BITS), side="right")
            count = high - low
            queries = np.repeat(queries, count)
            offset = np.arange(len(queries)) - np.repeat(np.cumsum(count) - count, count)
            node = self.children[np.repeat(low, count) + offset]


def united(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the classes of each pair; a class is labelled by its lowest row."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        parent = np.arange(len(labels))
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        labels = parent[labels]


def links_within(groups: np.ndarray, prints: np.ndarray, radius: int, block: int = 4_000_000) -> np.ndarray:
    """For every row the first row of its class, where rows of one group are joined when
    they, or a chain of rows between them, are at most ``radius`` bits apart."""
    trees = DistanceTrees(groups, prints)
    labels = np.arange(len(prints))
    # A search visits at most the whole tree: blocks of queries are cut so that their visits stay bounded.
    visits = np.cumsum(np.bincount(trees.root, minlength=len(prints))[trees.root])
    cuts = np.searchsorted(visits, np.arange(block, visits[-1] + block, block), side="right")
    start = 0
    for end in np.unique(np.append(cuts, len(prints))):
        for a, b in trees.within(np.arange(start, end), radius):
            labels = united(labels, a, b)
        start = end
    return labels


def equal_bit_masks(radius: int) -> list[int]:
    """Masks such that two fingerprints at most ``radius`` bits apart agree on one of them.

    Of radius + 1 blocks one must be equal; the rest is cut into radius + 1 blocks again,
    and one of those must be equal too. For a radius of 3 this gives 16 masks of 28 bits.
    """
    masks = []
    for first in np.array_split(np.arange(BITS), radius + 1):
        rest = np.setdiff1d(np.arange(BITS), first)
        for second in np.array_split(rest, radius + 1):
            masks.append(sum(1 << int(bit) for bit in (*first, *second)))
    return masks


def linked_fingerprints(prints: DataFrame, radius: int = 3, bucket_rows: int = 20_000) -> DataFrame:
    """Links (a, b) between different fingerprints whose components are those of all pairs
    at most ``radius`` bits apart. ``prints`` has one column, ``fingerprint``, without repeats.

    Fingerprints that agree on one of ``equal_bit_masks`` share a bucket; each bucket gets
    BK-trees, in which all its members search. A bucket of over ``bucket_rows`` members is cut
    into parts, and every two parts meet in a cell of their own, so that no task holds a
    whole large bucket and no pair is lost. A class is returned as links to its first member.
    """
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in equal_bit_masks(radius)]
    masks = F.array(*[F.lit(m).cast("long") for m in signed])
    keyed = (prints.select("fingerprint", F.explode(masks).alias("mask"))
             .select("fingerprint", F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("bucket")))
    shared = (keyed.groupBy("bucket").count().where("count > 1")
              .select("bucket", F.ceil(F.col("count") / bucket_rows).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("fingerprint"), "parts").cast("int")
    cells = (keyed.join(shared, "bucket").withColumn("own", own)
             .select("fingerprint", "bucket", "own", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
             .select("fingerprint", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("cell")))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cell, prints = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)

        def links(cell: np.ndarray, prints: np.ndarray) -> pd.DataFrame:
            first = links_within(cell, prints.view(np.uint64), radius)
            joined = first != np.arange(len(first))
            return pd.DataFrame({"a": prints[joined], "b": prints[first[joined]]})

        for batch in batches:  # sorted by cell; the last cell of a batch may go on in the next
            cell = np.concatenate((cell, batch["cell"].to_numpy()))
            prints = np.concatenate((prints, batch["fingerprint"].to_numpy()))
            whole = int(np.searchsorted(cell, cell[-1])) if len(cell) else 0
            if whole:
                yield links(cell[:whole], prints[:whole])
                cell, prints = cell[whole:], prints[whole:]
        if len(cell):
            yield links(cell, prints)

    return cells.repartition("cell").sortWithinPartitions("cell").mapInPandas(search, "a long, b long")


def duplicate_groups(docs: DataFrame, radius: int = 3, id_col: str = "doc_id", print_col: str = "fingerprint") -> DataFrame:
    """The rows with two more columns: ``group``, a number shared by all rows whose
    fingerprints are linked, directly or through others, within ``radius`` bits, and
    ``component_id``, the smallest id in that group (null if all its ids are null).

    Equal fingerprints are one node of the graph, so copies cost nothing. ``docs`` is
    written once to the shared work folder and read from there. Rows without a
    fingerprint share one group. Columns named ``group`` or ``component_id`` are replaced.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "near-duplicates")
    docs.drop("group", "component_id").write.parquet(f"{work}/documents")
    docs = spark.read.parquet(f"{work}/documents")
    nodes = docs.groupBy(F.col(print_col).alias("fingerprint")).agg(F.min(id_col).alias("smallest"))
    nodes.write.parquet(f"{work}/fingerprints")
    nodes = spark.read.parquet(f"{work}/fingerprints")
    roots = connected_components(linked_fingerprints(nodes.where("fingerprint is not null").select("fingerprint"), radius))
    grouped = (nodes.join(roots, nodes["fingerprint"] == roots["node"], "left")
               .select("fingerprint", "smallest", F.coalesce("root", "fingerprint").alias("group")))
    smallest = grouped.groupBy(F.col("group").alias("of")).agg(F.min("smallest").alias("component_id"))
    (grouped.join(smallest, F.col("group").eqNullSafe(F.col("of"))).select(F.col("fingerprint").alias("node"), "group", "component_id")
     .write.parquet(f"{work}/groups"))
    groups = spark.read.parquet(f"{work}/groups")
    return docs.join(groups, docs[print_col].eqNullSafe(groups["node"]), "left").drop("node")

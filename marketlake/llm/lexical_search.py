"""Ranked lexical search: the best documents for each of a set of query texts."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.llm.ragged import spans
from marketlake.session import new_work_dir

# Every byte that isn't part of a term becomes a space, and A-Z become lower case.
# Terms are made of digits, letters and all characters beyond ASCII.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
SCALE = 1_000_000_000
BLOCK_ROWS = 10_000
FIRST_LOOK = 32


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERM_BYTES).split()


def term_weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class BestDocuments:
    """The highest-scoring documents of each query over the blocks seen so far.

    In a block, each term's documents are a bitmap. Joining a query's bitmaps gives every
    document the mask of the terms that it holds, and documents with the same mask form a
    group. No member can score more than the sum of the mask's greatest term scores, so the
    groups are looked at from the highest such bound down, until the bound falls below the
    last of the best documents found.
    """

    def __init__(self, queries: list[dict[int, int]], weights: np.ndarray, documents: int, total: int, top: int):
        self.documents, self.total, self.top = documents, total, top
        self.queries = []
        for query in queries:
            terms = np.array(sorted(query), dtype=np.int64)
            self.queries.append((terms, weights[terms] * np.array([query[t] for t in terms.tolist()], dtype=np.int64)))
        self.weights = np.zeros(len(weights), dtype=np.int64)
        self.best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in queries]

    def add(self, ids: np.ndarray, lengths: np.ndarray, starts: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> None:
        """A block of documents; ``starts`` says where each one's terms and counts begin."""
        sizes = np.diff(starts)
        norm = np.array([25 + 75 * n * self.documents // self.total for n in lengths.tolist()], dtype=np.int64)
        impact = SCALE * counts // (1000 * counts + 8 * np.repeat(norm, sizes))
        order = np.argsort(terms, kind="stable")
        holders = np.repeat(np.arange(len(ids)), sizes)[order]
        ends = np.searchsorted(terms[order], np.arange(len(self.weights) + 1))
        greatest = np.zeros(len(self.weights), dtype=np.int64)
        np.maximum.at(greatest, terms, impact)
        for k, (query, weights) in enumerate(self.queries):
            bitmap = np.zeros((len(ids), 1 + len(query) // 8), dtype=np.uint8)
            for j, term in enumerate(query.tolist()):
                bitmap[holders[ends[term]:ends[term + 1]], j >> 3] |= 1 << (j & 7)
            found = np.flatnonzero(bitmap.any(axis=1))
            if not len(found):
                continue
            masks, group = self.groups(bitmap[found])
            bounds = np.unpackbits(masks, axis=1, bitorder="little")[:, :len(query)].astype(np.int64) @ (weights * greatest[query])
            by_bound = np.argsort(-bounds[group], kind="stable")
            found, bounds = found[by_bound], bounds[group][by_bound]
            self.weights[query] = weights
            first, look = 0, FIRST_LOOK
            while first < len(found) and bounds[first] >= self.least(k):
                last = np.searchsorted(-bounds, -bounds[min(first + look, len(found)) - 1], side="right")  # to the end of a group
                some = found[first:last]
                at = spans(starts[some], sizes[some])
                scores = np.add.reduceat(self.weights[terms[at]] * impact[at], np.cumsum(sizes[some]) - sizes[some])
                self.keep(k, ids[some], scores)
                first, look = last, 2 * look
            self.weights[query] = 0

    @staticmethod
    def groups(bitmap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The different rows of a bitmap, and which of them each row is."""
        whole = np.zeros((len(bitmap), -(-bitmap.shape[1] // 8) * 8), dtype=np.uint8)
        whole[:, :bitmap.shape[1]] = bitmap
        words = whole.view(np.uint64)
        keys = words[:, 0] if words.shape[1] == 1 else np.ascontiguousarray(words).view([("", np.uint64)] * words.shape[1])[:, 0]
        _, first, group = np.unique(keys, return_index=True, return_inverse=True)
        return bitmap[first], group

    def least(self, k: int) -> int:
        """The score that a document needs to be among the best of a query."""
        scores = self.best[k][1]
        return int(scores[-1]) if len(scores) == self.top else 1

    def keep(self, k: int, ids: np.ndarray, scores: np.ndarray) -> None:
        enough = scores >= self.least(k)
        ids, scores = np.concatenate([self.best[k][0], ids[enough]]), np.concatenate([self.best[k][1], scores[enough]])
        order = np.lexsort((ids, -scores))[:self.top]
        self.best[k] = ids[order], scores[order]


def counted_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Columns id, ``n`` (terms of the text), ``terms`` and ``counts`` (those in the vocabulary) of documents with any term."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            ids, rows = [], []
            for doc_id, text in zip(batch.column("id"), batch.column("text")):
                found = terms_of(text.as_py())
                if found:
                    counts = Counter(found)
                    held = counts.keys() & known.keys()
                    ids.append(doc_id.as_py())
                    rows.append((len(found), [known[t] for t in held], [counts[t] for t in held]))
            n, terms, counts = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(n, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                                              pa.array(counts, pa.list_(pa.int64()))], ["id", "n", "terms", "counts"])

    return docs.mapInArrow(count, "id long, n long, terms array<int>, counts array<long>")


def best_documents(docs: DataFrame, queries: DataFrame, top: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   query_id_col: str = "item_id", query_text_col: str = "text", block_bytes: int = 1 << 20) -> DataFrame:
    """The ``top`` documents with the highest scores above zero for each query: the query's
    id, ``rank`` from 1, the document's id and ``score``. Equal scores go by ascending id.

    A term adds its weight, which falls with the number of documents that hold it, times a
    value that rises with its count in the document and falls with the document's length, for
    each time that the query has it. Texts are compared by lower-case terms; a null text has
    none. Document ids are integers; documents without one are counted but never returned.
    Every row of the queries is ranked on its own, also when ids repeat or are null. Queries
    without a matching document give no row. Other columns are ignored.

    Queries are worked off in blocks of about ``block_bytes`` of text, which go to all tasks.
    For each block the documents are read once and only their counts of the block's terms
    are kept; then every task returns its best documents. Texts are never shuffled.
    """
    spark, work = docs.sparkSession, new_work_dir(docs.sparkSession, "lexical-search")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    queries = queries.select(F.col(query_id_col).alias("query_id"), F.col(query_text_col).alias("query_text"))
    id_field = T.StructField("query_id", queries.schema["query_id"].dataType)
    blocks = 1 + (queries.agg(F.sum(F.octet_length("query_text"))).first()[0] or 0) // block_bytes
    results = spark.createDataFrame([], T.StructType([id_field]).add("rank", "integer").add("id", "long").add("score", "long"))
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("query_id", "query_text"), F.lit(blocks)) == block).collect()
        counted = [Counter(terms_of(row["query_text"])) for row in rows]
        vocabulary = {term: k for k, term in enumerate(sorted(set().union(*counted)))}
        counted_terms(docs, vocabulary).write.parquet(f"{work}/{block}")
        table = spark.read.parquet(f"{work}/{block}")
        size = table.agg(F.count("*").alias("documents"), F.sum("n").alias("total")).first()
        holding = dict(table.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # a row for each term of the block
        if not holding:
            continue
        weights = np.array([term_weight(size["documents"], holding.get(k, 0)) for k in range(len(vocabulary))], dtype=np.int64)
        found = _best_of_tasks(table, [{vocabulary[t]: n for t, n in q.items()} for q in counted], weights, size["documents"], size["total"], top)
        ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))).where(F.col("rank") <= top)
        names = spark.createDataFrame([(k, row["query_id"]) for k, row in enumerate(rows)], T.StructType([T.StructField("query", T.IntegerType()), id_field]))
        results = results.union(ranked.join(names, "query").select("query_id", "rank", "id", "score"))
    return results.toDF(query_id_col, "rank", id_col, "score")


def _best_of_tasks(table: DataFrame, queries: list[dict[int, int]], weights: np.ndarray, documents: int, total: int, top: int) -> DataFrame:
    """The best documents that each task finds for each query: query, id and score."""
    shared = table.sparkSession.sparkContext.broadcast((queries, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestDocuments(*shared.value, documents, total, top)
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                ids, n, terms, counts = batch.slice(start, BLOCK_ROWS).columns
                starts = terms.offsets.to_numpy().astype(np.int64)
                best.add(ids.to_numpy(), n.to_numpy(), starts - starts[0], terms.flatten().to_numpy().astype(np.int64), counts.flatten().to_numpy())
        sizes = [len(ids) for ids, _ in best.best]
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)),
                                          *(pa.array(np.concatenate([row[k] for row in best.best])) for k in (0, 1))], ["query", "id", "score"])

    return table.where("id IS NOT NULL").mapInArrow(search, "query int, id long, score long")

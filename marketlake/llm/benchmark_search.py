"""Passages of benchmark items in documents, found by a multi-pattern search."""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.session import reliable_checkpoint

WINDOW = 10
FACTOR = 1_000_003  # a prime that spreads the pairs of word numbers over the shift table
# Every byte that isn't part of a word becomes a space, and A-Z become lower case.
# Words are made of digits, letters and all characters beyond ASCII.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


class PatternSearch:
    """Wu-Manber search for all windows of one length in texts of numbered words.

    The search looks at the last block (two words) of the current position. The shift
    table tells how far the next possible occurrence can be: a block that no window has
    lets it skip almost a whole window. A shift of zero leads to the windows that end with
    this block and start with the first block here, and those are compared word by word.

    ``words`` holds the numbers of all words (from 1 up) and ``starts`` where the windows start
    in it. Blocks that share a place in the shift table only make shifts shorter. For each window
    the tables take some 30 bytes.
    """

    def __init__(self, words: np.ndarray, starts: np.ndarray, length: int):
        self.length, self.block = length, min(2, length)
        self.skip = length - self.block + 1
        self.mask = (1 << max(10, len(starts).bit_length() + 2)) - 1
        shift = np.full(self.mask + 1, self.skip, np.uint8 if self.skip < 256 else np.uint32)
        for step in range(self.skip - 1, -1, -1):  # the shortest shift of a block is set last
            end = starts + length - step
            shift[self.code(words[end - self.block], words[end - 1]) & self.mask] = step
        self.shift = array("B" if self.skip < 256 else "I", shift.tobytes())
        last = starts + length
        keys = self.key(self.code(words[starts], words[starts + self.block - 1]), self.code(words[last - self.block], words[last - 1]))
        order = np.argsort(keys, kind="stable")
        self.keys, self.starts = array("q", keys[order].tobytes()), array("q", starts[order].astype(np.int64).tobytes())

    @staticmethod
    def code(first, last):
        """A number for a block, from its first and last word; the same for arrays and for single words."""
        return (first * FACTOR + last) & 0x7FFFFFFF

    @staticmethod
    def key(first_block, last_block):
        return last_block << 31 | first_block

    def find(self, text: list[int], words: array) -> Iterator[tuple[int, list[int]]]:
        """Start of every occurrence in ``text``, in order, and where its windows start in ``words``."""
        length, block, shift, mask, code, keys = self.length, self.block, self.shift, self.mask, self.code, self.keys
        known: dict[tuple[int, ...], list[int]] = {}  # passages that a text repeats are compared once
        end = length
        while end <= len(text):
            last = code(text[end - block], text[end - 1])
            step = shift[last & mask]
            if step:
                end += step
                continue
            start = end - length
            key = self.key(code(text[start], text[start + block - 1]), last)
            at = bisect_left(keys, key)
            if at < len(keys) and keys[at] == key:
                here = tuple(text[start:end])
                if here not in known:
                    same = array("q", here)
                    known[here] = [k for k in self.starts[at:bisect_right(keys, key, at)] if words[k:k + length] == same]
                if known[here]:
                    yield start, known[here]
            end += 1


class ItemSearch:
    """The windows of benchmark items. Words are numbered, and a window is a position in the
    items' joined words, so the memory needed is a small multiple of the items' text."""

    def __init__(self, items: Iterable[tuple[str, str | None]], window: int = WINDOW):
        self.numbers: dict[bytes, int] = {}
        self.words, self.names, self.ends = array("q"), [], array("q")
        windows: dict[int, list[np.ndarray]] = {}
        for item, text in items:
            own = words_of(text)
            if not own:
                continue
            first, length = len(self.words), min(window, len(own))
            self.words.extend(self.numbers.setdefault(w, len(self.numbers) + 1) for w in own)
            self.names.append(item)
            self.ends.append(len(self.words))
            windows.setdefault(length, []).append(np.arange(first, len(self.words) - length + 1))
        words = np.frombuffer(self.words, np.int64) if self.words else None
        self.searches = [PatternSearch(words, np.concatenate(starts), length) for length, starts in windows.items()]

    def scan(self, text: str | None) -> tuple[int, list[dict], list[str]]:
        """Number of words, the hit stretches (start, end) by word, and the items found."""
        numbers = self.numbers
        words = [numbers.get(w, 0) for w in words_of(text)]
        found: list[tuple[int, int]] = []
        places: set[int] = set()
        for search in self.searches:
            for start, same in search.find(words, self.words):
                found.append((start, start + search.length))
                places.update(same)
        stretches: list[dict] = []
        for start, end in sorted(found):
            if stretches and start <= stretches[-1]["end"]:
                stretches[-1]["end"] = max(end, stretches[-1]["end"])
            else:
                stretches.append({"start": start, "end": end})
        return len(words), stretches, sorted({self.names[bisect_right(self.ends, k)] for k in places})


def passages_of(search: ItemSearch, spark: SparkSession):
    """A column function that scans texts for the windows of ``search``, which is broadcast."""
    shared = spark.sparkContext.broadcast(search)

    def scan(batches):
        found = shared.value
        for texts in batches:
            yield pd.DataFrame([found.scan(t) for t in texts], columns=["n_words", "stretches", "items"])

    scan.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(scan, "n_words long, stretches array<struct<start:int,end:int>>, items array<string>")


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = 16 << 20,
                       text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
                       out: str = "passages") -> DataFrame:
    """The documents with the struct column ``out`` (replaced if present): ``n_words``,
    ``n_hit`` (words inside an occurrence of any ``window`` consecutive words of an item),
    ``stretches`` (those words as an array of (start, end) for each part of the benchmark) and
    ``items`` (sorted ids, as text, of the items with occurring windows).

    An item of fewer words is one window; items and documents without words, or null, have
    none. A null item id counts as the empty text, and items that share an id are one item.

    The documents aren't shuffled. Only a part of the benchmark, about ``block_bytes`` of text,
    is in memory at a time. Each further part is another pass over the documents, which are
    written to the checkpoint folder in between.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.coalesce(F.col(item_id_col).cast("string"), F.lit("")).alias("item"), F.col(item_text_col).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // block_bytes
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part)
        found = F.array(passages_of(ItemSearch(rows.toLocalIterator(), window), spark)(F.col(text_col)))
        if part:
            docs = reliable_checkpoint(docs)
            found = F.concat(F.col(out), found)
        docs = docs.withColumn(out, found)
    return docs.withColumn(out, F.struct(
        F.get(out, F.lit(0))["n_words"].alias("n_words"),
        covered_words(F.flatten(F.transform(out, lambda r: r["stretches"]))).alias("n_hit"),
        F.flatten(F.transform(out, lambda r: r["stretches"])).alias("stretches"),
        F.array_sort(F.array_distinct(F.flatten(F.transform(out, lambda r: r["items"])))).alias("items")))


def covered_words(stretches):
    """Words inside at least one stretch; stretches of different parts may overlap."""
    walked = F.aggregate(F.sort_array(stretches), F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words")),
                         lambda acc, s: F.struct(F.greatest(acc["end"], s["end"]).alias("end"),
                                                 (acc["words"] + F.greatest(F.lit(0), s["end"] - F.greatest(acc["end"], s["start"]))).alias("words")))
    return walked["words"]

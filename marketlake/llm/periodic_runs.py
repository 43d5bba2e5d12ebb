"""Periodic runs: stretches of a text that repeat the same words over and over."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.llm.ragged import spans

WORDS_AT_ONCE = 400_000  # of several texts; a longer text is searched on its own


class SuffixOrder:
    """Enhanced suffix array of the word sequences of some texts, sorted by prefix doubling.

    ``words`` numbers the words so that texts share no number. Suffixes whose common prefix
    fewer than ``least`` suffixes have are left in one class: no period that repeats so often
    starts there. ``place`` gives the position of each suffix's class in the order (-1: alone
    from the first word), ``starts`` the positions where classes begin, and ``common`` the
    number of words that a class shares with the one before it. Between classes that no set
    of ``least`` suffixes holds together, ``common`` may be too high.
    """

    def __init__(self, words: np.ndarray, ends: np.ndarray, least: int):
        n = len(words)
        order = np.argsort(words, kind="stable")
        place = self.classes(words[order])
        place_of = np.empty(n, dtype=np.int64)
        place_of[order] = place
        self.levels, width = [place_of], 1
        active = order[self.large(place, least)]
        self.suffixes = active  # in their final order at the end, by class
        while len(active):
            old = self.levels[-1]
            after = active + width
            key = np.where(after < ends[active], old[np.minimum(after, n - 1)] + 1, 0)
            base = old[active]
            by = np.lexsort((key, base))
            active, key, base = active[by], key[by], base[by]
            # The members of a class fill the places from its own on.
            first = np.flatnonzero(np.concatenate([[True], base[1:] != base[:-1]]))
            offset = np.arange(len(active)) - np.repeat(first, np.diff(np.append(first, len(active))))
            new = np.concatenate([[True], (base[1:] != base[:-1]) | (key[1:] != key[:-1])])
            place = (base + offset)[np.maximum.accumulate(np.where(new, np.arange(len(active)), 0))]
            level = old.copy()
            level[active] = place
            self.levels.append(level)
            width *= 2
            active = active[self.large(place, least)]
        final = self.levels[-1][self.suffixes]
        by = np.argsort(final, kind="stable")
        self.suffixes, final = self.suffixes[by], final[by]
        self.starts = np.flatnonzero(np.concatenate([[True], final[1:] != final[:-1]])) if len(final) else np.empty(0, np.int64)
        sizes = np.diff(np.append(self.starts, len(final)))
        self.place = np.full(n, -1, dtype=np.int64)
        self.place[self.suffixes] = np.repeat(self.starts, sizes)
        self.common = self.common_words(self.suffixes[self.starts], ends)

    @staticmethod
    def classes(values: np.ndarray) -> np.ndarray:
        """The position at which each run of equal values begins."""
        new = np.concatenate([[True], values[1:] != values[:-1]])[:len(values)]
        return np.maximum.accumulate(np.where(new, np.arange(len(values)), 0)) if len(values) else np.empty(0, np.int64)

    @staticmethod
    def large(place: np.ndarray, least: int) -> np.ndarray:
        """Which members of sorted classes belong to one of at least ``least``."""
        first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]])) if len(place) else np.empty(0, np.int64)
        sizes = np.diff(np.append(first, len(place)))
        return np.repeat(sizes >= least, sizes)

    def common_words(self, suffixes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Words that each suffix shares with the one before it in the list, found from the longest prefixes down."""
        shared = np.zeros(len(suffixes), dtype=np.int64)
        a, b = suffixes[:-1].copy(), suffixes[1:].copy()
        for k in range(len(self.levels) - 1, -1, -1):
            inside = np.flatnonzero((a < ends[suffixes[:-1]]) & (b < ends[suffixes[1:]]))
            same = inside[self.levels[k][a[inside]] == self.levels[k][b[inside]]]
            a[same] += 1 << k
            b[same] += 1 << k
            shared[1:][same] += 1 << k
        return shared

    def borders(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each class border with common words: the border, the nearest one before it with
        no more common words, and the nearest one after it with fewer. They bound two
        neighbouring parts of the interval of suffixes that share these words."""
        common = self.common
        at = np.flatnonzero(common > 0)
        zero = np.flatnonzero(common == 0)
        longest = int(np.diff(np.append(zero, len(common))).max(initial=1))
        tables = [common]  # the least common words of 2**k borders from each one on
        while 2 << len(tables) - 1 <= longest:
            half, last = 1 << len(tables) - 1, tables[-1]
            tables.append(np.minimum(last, np.append(last[half:], np.zeros(half, dtype=last.dtype))[:len(last)]))
        left, right = at.copy(), at + 1
        for k in range(len(tables) - 1, -1, -1):
            back = left - (1 << k)
            move = (back >= 0) & (tables[k][np.maximum(back, 0)] > common[at])
            left = np.where(move, back, left)
            inside = np.minimum(right, len(common) - 1)
            right = np.where((right < len(common)) & (tables[k][inside] >= common[at]), right + (1 << k), right)
        return at, left - 1, right


def periodic_stretches(words: np.ndarray, ends: np.ndarray, min_repeats: int, min_length: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, in no order. ``ends`` has the end of each word's text.

    A square, two equal stretches of p words side by side, whose next word breaks the period is
    found once: both stretches start suffixes that share just p words, so they lie in
    different parts of the interval of that depth. The suffixes of the smaller part look p words
    ahead and back for a partner in the other part. Each such square closes a run; turning it
    to the left word by word, as long as the period holds, leads through all squares of the run.
    """
    order = SuffixOrder(words, ends, min_repeats)
    if not len(order.starts):
        return []
    at, left, right = order.borders()
    edges = np.append(order.starts, len(order.suffixes))
    low, middle, high, depth = edges[left], edges[at], edges[right], order.common[at]
    first = middle - low <= high - middle
    start, size = np.where(first, low, middle), np.where(first, middle - low, high - middle)
    other_low, other_high = np.where(first, middle, low), np.where(first, high, middle)
    squares = []
    for some in np.array_split(np.arange(len(at)), 1 + int(size.sum()) // (4 * WORDS_AT_ONCE)):
        members = order.suffixes[spans(start[some], size[some])]
        border = np.repeat(some, size[some])
        for back in (False, True):
            partner = members - depth[border] if back else members + depth[border]
            # Words of another text never share a place with these.
            known = (partner >= 0) & (partner < len(words))
            place = np.where(known, order.place[np.where(known, partner, 0)], -1)
            hit = np.flatnonzero((place >= other_low[border]) & (place < other_high[border]))
            squares.append(np.stack([np.minimum(members, partner)[hit], depth[border][hit]]))
    begin, period = np.concatenate(squares, axis=1)
    # A run of so many repeats has as many equal stretches before its end.
    for k in range(1, min_repeats - 1):
        earlier = begin - k * period
        same = (earlier >= 0) & (order.place[np.maximum(earlier, 0)] >= 0) & (words[np.maximum(earlier, 0)] == words[begin])
        begin, period = begin[same], period[same]
    return merged_squares(words, begin, period, min_repeats, min_length)


def merged_squares(words: np.ndarray, begin: np.ndarray, period: np.ndarray, min_repeats: int, min_length: int) -> list[tuple[int, int, int]]:
    """Runs of the squares that close them. Squares with a multiple of a run's period close the same run."""
    runs, last_end, lengths = [], -1, []
    for k in np.lexsort((period, begin + 2 * period)).tolist():
        square, p = int(begin[k]), int(period[k])
        end = square + 2 * p
        if end != last_end:
            last_end, lengths = end, []
        if any(min_repeats * p <= length for length in lengths):
            continue
        start = square - turned_left(words, square, p)
        if end - start >= min_repeats * p:
            lengths.append(end - start)
            if end - start >= min_length:
                runs.append((start, end - start, p))
    return runs


def turned_left(words: np.ndarray, square: int, period: int) -> int:
    """How many words before a square keep its period."""
    done, step = 0, 16
    while done < square:
        step = min(2 * step, square - done)
        here = slice(square - done - step, square - done)
        differ = np.flatnonzero(words[here] != words[here.start + period:here.stop + period])
        if len(differ):
            return done + step - 1 - int(differ[-1])
        done += step
    return done


def runs_of_texts(texts: list[list[bytes]], min_repeats: int, min_length: int) -> list[list[tuple[int, int, int]]]:
    """The runs of each word list, by start and period."""
    sizes = np.array([len(words) for words in texts], dtype=np.int64)
    ends = np.cumsum(sizes)
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if not sizes.sum():
        return found
    coded = pa.array([w for words in texts for w in words], pa.large_binary()).dictionary_encode()
    numbers = coded.indices.to_numpy().astype(np.int64) + np.repeat(np.arange(len(texts)), sizes) * len(coded.dictionary)
    for start, length, period in periodic_stretches(numbers, np.repeat(ends, sizes), min_repeats, min_length):
        text = int(np.searchsorted(ends, start, side="right"))
        found[text].append((start - int(ends[text] - sizes[text]), length, period))
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in found]


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by single spaces, each run cut down to its first period."""
    if runs:
        kept = np.ones(len(words), dtype=bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[k] for k in np.flatnonzero(kept).tolist()]
    return b" ".join(words).decode()


def periodic_runs(text: Column, min_repeats: int = 4, min_length: int = 6) -> Column:
    """Struct of ``n_words``, ``runs`` and ``collapsed`` of a text.

    Words are stretches without ASCII white space, numbered from 0. A run is a stretch of
    words that repeats its smallest period ``min_repeats`` times or more (at least 2; the last
    repeat may be longer by a part), has ``min_length`` words or more, and can't be extended.
    ``runs`` has each one's start, length and period in words, by start, then period.
    ``collapsed`` is the text's words joined by single spaces, without those that any run holds
    after its first period. A null text, like an empty one, has no words.

    Texts are searched whole, several at a time; memory is bounded by the longest text.
    """
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            pending: list[list[bytes]] = []
            size = 0
            for value in batch:
                pending.append((value.as_py() or "").encode().split())
                size += len(pending[-1])
                if size >= WORDS_AT_ONCE:
                    yield result(pending)
                    pending, size = [], 0
            if pending:
                yield result(pending)

    def result(texts: list[list[bytes]]) -> pa.Array:
        runs = runs_of_texts(texts, min_repeats, min_length)
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        rows = [[dict(zip(("start", "length", "period"), run)) for run in found] for found in runs]
        return pa.StructArray.from_arrays([pa.array(map(len, texts), pa.int64()), pa.array(rows, kind), pa.array(map(collapsed, texts, runs), pa.string())],
                                          ["n_words", "runs", "collapsed"])

    search.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(search, "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")(text)

"""Licence statements in texts, recognised by the word bigrams they share with licence wordings."""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.llm.benchmark_search import words_of
from marketlake.llm.licence_texts import TEMPLATES

SENTENCE_END = re.compile(r"(?<=[.!?])\s+")


class LicenceIndex:
    """Compares passages with templates by the Dice coefficient of their sets of word bigrams."""

    def __init__(self, templates: dict[str, list[str]], threshold: float):
        self.threshold = threshold
        self.names, self.sizes = [], []
        self.having: dict[tuple[bytes, bytes], list[int]] = {}
        for name, texts in templates.items():
            for text in texts:
                words = words_of(text)
                pairs = set(zip(words, words[1:]))
                for pair in pairs:
                    self.having.setdefault(pair, []).append(len(self.names))
                self.names.append(name)
                self.sizes.append(len(pairs))
        # A coefficient of t needs sets whose sizes differ by the factor (2 - t) / t at most.
        self.factor = (2 - threshold) / threshold
        self.most = max(self.sizes) * self.factor

    def best(self, pairs: set[tuple[bytes, bytes]]) -> tuple[str, float] | None:
        """The template closest to a passage, if it is close enough; ties go to the first name."""
        size, shared = len(pairs), Counter()
        for pair in pairs & self.having.keys():
            shared.update(self.having[pair])
        scores = [(-2 * n / (size + self.sizes[k]), self.names[k]) for k, n in shared.items()
                  if size <= self.sizes[k] * self.factor and self.sizes[k] <= size * self.factor]
        if scores and -min(scores)[0] >= self.threshold:
            return min(scores)[1], -min(scores)[0]
        return None

    def scan(self, text: str | None) -> list[dict]:
        """The licences stated in a text, each with its best score, by name."""
        hits, paragraphs = [], []
        for paragraph in (text or "").split("\n\n"):
            passages, lines = [], []
            for line in paragraph.split("\n"):
                sentences = [words_of(s) for s in SENTENCE_END.split(line)]
                lines.append([w for s in sentences for w in s])
                passages += sentences
                if len(sentences) > 1:
                    passages.append(lines[-1])
            words = [w for line in lines for w in line]
            if len(lines) > 1:
                passages.append(words)
            if words:
                hits += [(score, name, len(paragraphs), len(paragraphs)) for name, score in self.matches(passages)]
                paragraphs.append(words)
        found: dict[str, float] = {}
        runs = self.runs(paragraphs)
        for score, name, _, _ in without_overlaps(hits + runs) if runs else hits:
            found[name] = max(score, found.get(name, 0))
        return [{"licence": name, "score": score} for name, score in sorted(found.items())]

    def matches(self, passages: list[list[bytes]]) -> Iterator[tuple[str, float]]:
        for words in passages:
            # Repeated pairs count once, so a passage that is too long by words may still fit.
            pairs = set(zip(words, words[1:]))
            if len(pairs) <= self.most and (hit := self.best(pairs)):
                yield hit

    def runs(self, paragraphs: list[list[bytes]]) -> list[tuple[float, str, int, int]]:
        """Runs of two or more adjacent paragraphs close to a template: (score, name, first, last).

        A run shares no more pairs with a template than the whole text does, so only the
        templates of which the text has enough pairs are compared with its runs.
        """
        if len(paragraphs) < 2:
            return []
        # Each paragraph's pairs with the one that leads to it from the paragraph before.
        inner = [set(zip(words, words[1:])) for words in paragraphs]
        joints = [(a[-1], b[0]) for a, b in zip(paragraphs, paragraphs[1:])]
        shared = Counter()
        for pair in set(joints).union(*inner) & self.having.keys():
            shared.update(self.having[pair])
        near = {k for k, n in shared.items() if n * self.factor >= self.sizes[k] - 1e-6}
        if not near:
            return []
        most, hits = max(self.sizes[k] for k in near) * self.factor, []
        nearest = NextNew(inner, joints)
        for first in range(len(paragraphs) - 1):
            pairs, shared, last = set(), Counter(), first
            while last < len(paragraphs):
                new = inner[last] - pairs
                if last > first and joints[last - 1] not in pairs:
                    new.add(joints[last - 1])
                pairs |= new
                if len(pairs) > most:
                    break
                for pair in new & self.having.keys():
                    shared.update(self.having[pair])
                # Paragraphs up to the next new pair leave the score as it is.
                end = nearest.after(last, first)
                if end - 1 > first and pairs:
                    score, name = min((-2 * shared[k] / (len(pairs) + self.sizes[k]), self.names[k]) for k in near)
                    if -score >= self.threshold:
                        hits += [(-score, name, first, to) for to in {max(last, first + 1), end - 1}]
                last = end
        return hits


class NextNew:
    """Tells which paragraph next brings a pair of words that a run of paragraphs doesn't have yet."""

    def __init__(self, inner: list[set], joints: list[tuple]):
        # For each paragraph, the earliest of the places where its pairs stood last. A paragraph's own
        # pairs have even places; the pair that leads to it, which a run starting there lacks, an odd one.
        seen: dict[tuple, int] = {}
        oldest = []
        for k, pairs in enumerate(inner):
            here = pairs | {joints[k - 1]} if k else pairs
            oldest.append(min((seen.get(pair, -1) for pair in here), default=2 * k))
            if k:
                seen[joints[k - 1]] = 2 * k - 1
            seen.update(dict.fromkeys(pairs, 2 * k))
        self.least = [oldest]  # of 1, 2, 4, ... paragraphs from each one on
        while 2 << len(self.least) - 1 <= len(oldest):
            half, row = 1 << len(self.least) - 1, self.least[-1]
            self.least.append([min(row[i], row[i + half]) if i + half < len(row) else row[i] for i in range(len(row))])

    def after(self, last: int, first: int) -> int:
        """The first paragraph behind ``last`` with a pair that isn't in ``first`` to ``last``; the number of paragraphs if none has."""
        at, level = last + 1, 0
        while at < len(self.least[0]):
            if self.least[level][at] >= 2 * first:
                at += 1 << level
                level = min(level + 1, len(self.least) - 1)
            elif level:
                level -= 1
            else:
                return at
        return len(self.least[0])


def without_overlaps(hits: list[tuple[float, str, int, int]]) -> list[tuple[float, str, int, int]]:
    """The best hits: a run of paragraphs and what overlaps it are one statement, of which the
    closest match counts. Passages of one paragraph may state several licences."""
    kept: list[tuple[float, str, int, int]] = []
    taken: list[tuple[int, int]] = []  # paragraphs of the kept hits, in order
    for hit in sorted(hits, key=lambda h: (-h[0], h[2] - h[3], h[1])):
        _, _, first, last = hit
        k = bisect_right(taken, (last, math.inf))  # those from here on begin behind the hit
        if k and taken[k - 1] == (first, last) and first == last:
            kept.append(hit)
        elif not k or taken[k - 1][1] < first:
            taken.insert(k, (first, last))
            kept.append(hit)
    return kept


def licence_statements(text: Column, threshold: float = 0.8, templates: dict[str, list[str]] | None = None) -> Column:
    """Licences stated in each text: an array of (licence, score), one entry for each licence.

    Every sentence, line, paragraph and run of adjacent paragraphs is compared as a whole, whatever surrounds it. Case
    and punctuation don't count. Null and empty texts state none. ``templates`` maps a name to
    its wordings and defaults to common licences.
    """
    wordings = templates or TEMPLATES

    def scan(texts: pd.Series) -> pd.Series:
        index = LicenceIndex(wordings, threshold)
        return pd.Series([index.scan(t) for t in texts])

    scan.__annotations__ = {"texts": pd.Series, "return": pd.Series}
    return F.pandas_udf(scan, "array<struct<licence:string,score:double>>")(text)

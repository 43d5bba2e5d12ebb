"""Language prediction: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 14
ORDERS = (1, 2, 3)
BLOCK = 1 << 18
UNKNOWN = "und"


def letter_codes() -> np.ndarray:
    """For every code point its lower case if it is a letter, else zero."""
    codes = np.zeros(0x110000, dtype=np.uint32)
    for c in map(chr, range(0x110000)):
        if c.isalpha():
            low = c.lower()
            codes[ord(c)] = ord(low) if len(low) == 1 else ord(c)
    return codes


def ngram_buckets(text: str | None, letters_by_code: np.ndarray) -> Iterator[np.ndarray]:
    """Buckets of all n-grams that have a letter, in blocks; whatever isn't a letter is a word
    border. ``letters_by_code`` is the table of ``letter_codes``."""
    points = np.frombuffer(f" {text or ''} ".encode("utf-32-le"), dtype=np.uint32)
    for start in range(0, len(points), BLOCK):
        codes = letters_by_code[points[start:start + BLOCK + max(ORDERS) - 1]]
        for order in ORDERS:
            n = min(BLOCK, len(codes) - order + 1)
            if n <= 0:
                continue
            mixed, letters = np.full(n, order, dtype=np.uint32), np.zeros(n, dtype=np.uint32)
            for k in range(order):
                part = codes[k:k + n]
                mixed = (mixed ^ part) * np.uint32(0x9E3779B1)
                mixed ^= mixed >> np.uint32(15)
                letters |= part
            yield mixed[letters > 0] % BUCKETS


class LanguageModel:
    """Log probabilities of the n-gram buckets for each language, and of the languages."""

    def __init__(self, languages: list[str], priors: np.ndarray, weights: np.ndarray, codes: np.ndarray):
        # weights: buckets x languages; codes: the table of letter_codes
        self.languages, self.priors, self.weights, self.codes = languages, priors, weights, codes

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and zero for a text without letters."""
        total, seen = self.priors.copy(), False
        for buckets in ngram_buckets(text, self.codes):
            if len(buckets):
                seen = True
                total += np.bincount(buckets, minlength=BUCKETS) @ self.weights if len(buckets) > BUCKETS else self.weights[buckets].sum(axis=0)
        if not seen or not self.languages:
            return UNKNOWN, 0.0
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())

    def has_letters(self, text: str | None) -> bool:
        return any(len(buckets) for buckets in ngram_buckets(text, self.codes))


def fit(labelled: DataFrame, rows_per_language: int = 10_000, smoothing: float = 0.5, text_col: str = "text",
        lang_col: str = "lang") -> LanguageModel:
    """Fit the model on labelled texts.

    At most about ``rows_per_language`` texts of each language are used: those whose text
    hashes into the share that gives this number. Rows without a label or text are left out.
    With no rows left the model predicts ``und`` for everything. The tasks return
    counts, so the texts stay where they are; the driver receives one number for each
    language and bucket.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros(0), np.zeros((BUCKETS, 0)), letter_codes())
    languages = sorted(sizes)
    share = F.element_at(F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, rows_per_language / sizes[lang]))]), F.col("lang"))
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)

    codes = labelled.sparkSession.sparkContext.broadcast(letter_codes())

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                mine = counts.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64))
                for buckets in ngram_buckets(text, codes.value):
                    mine += np.bincount(buckets, minlength=BUCKETS)
        for lang, mine in counts.items():
            used = np.flatnonzero(mine)
            yield pd.DataFrame({"lang": lang, "bucket": used, "n": mine[used]})

    found = sample.mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full((BUCKETS, len(languages)), smoothing)
    np.add.at(counts, (found["bucket"].to_numpy(dtype=np.int64), np.searchsorted(languages, found["lang"].to_numpy(dtype=str))), found["n"].to_numpy(dtype=float))
    priors = np.log(np.array([sizes[lang] for lang in languages], dtype=float) / sum(sizes.values()))
    return LanguageModel(languages, priors, np.log(counts / counts.sum(axis=0)), codes.value)


def predicted_language(model: LanguageModel, docs: DataFrame, text: Column) -> Column:
    """Struct (lang, score, letters) of each text's prediction, with the model broadcast to the tasks of ``docs``.
    ``letters`` tells whether the text has any: ``und`` may also mean that the model knows no language."""
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.priors, model.weights, model.codes))

    def predict(texts: pd.Series) -> pd.DataFrame:
        here = LanguageModel(*shared.value)
        found = pd.DataFrame([here.predict(t) for t in texts], columns=["lang", "score"])
        return found.assign(letters=[lang != UNKNOWN or here.has_letters(t) for lang, t in zip(found["lang"], texts)])

    predict.__annotations__ = {"texts": pd.Series, "return": pd.DataFrame}
    # Declared so that a filter on the prediction doesn't make Spark predict twice.
    return F.pandas_udf(predict, "lang string, score double, letters boolean").asNondeterministic()(text)

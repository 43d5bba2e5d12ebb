"""Periodic runs, token records and lexical search against brute-force versions on small made-up texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlake.llm import jobs, lexical_search, periodic_runs, token_records

from .helpers import documents, texts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}
ODD_SPACES = ["  ", " a", "a ", "a  b", "a\n b", "a \nb", "a \n b", "it's 's  'll ", "\x1c a \x1cb", "a　 b 　c", "日本 語", " " * 50, "ab" * 500 + " c " + "d" * 100]


def runs_by_force(words, repeats, shortest):
    """Every stretch of every period that can't be extended, but for multiples of a smaller period."""
    found = []
    for p in range(1, len(words) // repeats + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            run = words[i:j + p]
            if j > i and len(run) >= max(shortest, repeats * p) and not any(run[q:] == run[:-q] for q in range(1, p)):
                found.append((i, len(run), p))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_those_found_by_force():
    rng = random.Random(3)
    for _ in range(600):
        some = []
        for _ in range(rng.randint(1, 5)):
            words = [b"%d" % rng.randrange(rng.randint(1, 3)) for _ in range(rng.randint(0, 40))]
            if words and rng.random() < 0.5:
                start, period = rng.randrange(len(words)), rng.randint(1, 6)
                words[start:] = [words[start + i % min(period, len(words) - start)] for i in range(len(words) - start)]
            some.append(words)
        repeats, shortest = rng.choice([2, 3, 4]), rng.choice([2, 6])
        assert periodic_runs.runs_of_texts(some, repeats, shortest) == [runs_by_force(w, repeats, shortest) for w in some]


@pytest.mark.parametrize("period", [1, 3, 20_000])
def test_long_repetition_is_one_run(period):
    assert periodic_runs.runs_of_texts([[b"%d" % (i % period) for i in range(100_000)]], 4, 6) == [[(0, 100_000, period)]]


def test_repetition_report(spark):
    rows = texts(40) + ["a b c " * 9 + "d", "x x x x x", "x x x x x x", "a b a b a b a b c c c c c c c c", "one a a a a a a\n\na a"]
    got = {r.doc_id: tuple(r)[1:] for r in jobs.repetition_report(documents(spark, rows)).collect()}
    for k, text in enumerate(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = runs_by_force(words, 4, 6)
        best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2])) if runs else (None,) * 3
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in ("".join(f"{s},{n},{p}\n" for s, n, p in runs), " ".join(w for i, w in enumerate(words) if i not in dropped))]
        assert got[k] == (len(runs), *best, 1000 * best[1] // best[2] if runs else None, *digests), text


def test_checksums_are_crc_32c():
    assert token_records.crc32c([b"123456789", b"", b"a"]).tolist() == [0xE3069283, 0, 0xC1D04330]
    rng = random.Random(1)
    payloads = [rng.randbytes(n) for n in (0, 3, 4, 255, 256, 257, 5000)]
    for payload, crc in zip(payloads, token_records.crc32c(payloads).tolist()):
        state = 0xFFFFFFFF
        for b in payload:
            state = int(token_records.BYTE[(state ^ b) & 255]) ^ state >> 8
        assert crc == state ^ 0xFFFFFFFF


def test_damaged_records_are_found():
    data = bytearray(token_records.framed([b"abcdef", b"xyz"]))
    places = np.array([0, 22]), np.array([6, 3])
    assert token_records.unframed(bytes(data), *places) == [b"abcdef", b"xyz"]
    for k in range(len(data)):
        broken = data.copy()
        broken[k] ^= 1
        with pytest.raises(ValueError):
            token_records.unframed(bytes(broken), *places)


def definition() -> str:
    with open(jobs.vocabulary(jobs.BYTE_TOKENIZER, None), encoding="utf-8") as file:
        return file.read()


def test_word_encoder_gives_the_ids_of_the_library():
    rows = texts(30) + ODD_SPACES
    library, encoder = Tokenizer.from_str(definition()), token_records.WordEncoder(definition(), 7)
    for _ in range(2):  # with new and with known words
        for text, ids in zip(rows, encoder.encode(pa.array(rows))):
            assert np.frombuffer(ids, "<u2").tolist() == [*library.encode(text or "", add_special_tokens=False).ids, 7], text


def test_the_tokenizer_gets_few_texts_at_once():
    encoder, sizes = token_records.WordEncoder(definition(), 7), []
    library = encoder.tokenizer

    class Counting:
        def encode_batch(self, some, **options):
            sizes.append(sum(map(len, some)))
            return library.encode_batch(some, **options)

    encoder.tokenizer = Counting()
    text = " ".join(f"word{k}" for k in range(300_000))
    ids = np.frombuffer(encoder.encode(pa.array([text]))[0], "<u2")
    assert ids.tolist() == [*library.encode(text, add_special_tokens=False).ids, 7]
    assert max(sizes) <= 1.1 * token_records.AT_ONCE < sum(sizes)


def test_token_records(spark, tmp_path):
    rows = texts(40) + ODD_SPACES
    docs = documents(spark, rows)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    library, want, before = Tokenizer.from_str(definition()), {}, 0
    for k, text in enumerate(rows):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, jobs.END_ID])
        want[k] = before, len(ids), zlib.crc32(ids.astype("<u4").tobytes())
        before += len(ids)
    got = jobs.token_record_index(spark, str(tmp_path), str(tmp_path / "records")).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == want and len(got) == len(want)
    # Any part of the index can be read in any order.
    index = spark.read.parquet(str(tmp_path / "records/index"))
    some = token_records.read_token_records(index.where("doc_id % 7 = 0").orderBy(F.rand(1))).collect()
    assert {r.doc_id: len(r.ids) for r in some} == {k: n for k, (_, n, _) in want.items() if k % 7 == 0}


def test_token_records_of_odd_tables(spark, tmp_path):
    odd = spark.createDataFrame([(None, "a"), (3, None), (3, "b b"), (3, "b b")], "file long, part string")
    index = token_records.write_token_records(odd.selectExpr("file AS key", "part AS body", "1 AS id"), str(tmp_path / "a"), definition(), 0, "key", "body")
    got = token_records.with_global_start(token_records.read_token_records(index)).orderBy("start").collect()
    assert [r.key for r in got] == [None, 3, 3, 3] and sorted(len(r.ids) for r in got) == [1, 2, 3, 3]
    empty = token_records.write_token_records(odd.selectExpr("file AS key", "part AS body").limit(0), str(tmp_path / "b"), definition(), 0, "key", "body")
    assert token_records.with_global_start(token_records.read_token_records(empty)).count() == 0


def best_by_force(rows, queries, top=10):
    counts = {k: Counter(TERM.findall((t or "").translate(LOWER))) for k, t in rows}
    counts = {k: c for k, c in counts.items() if c}
    holding, length = Counter(t for c in counts.values() for t in c), {k: c.total() for k, c in counts.items()}
    found = []
    for name, query in queries:
        scores = []
        for k, c in counts.items():
            norm = 25 + 75 * length[k] * len(counts) // sum(length.values())
            score = sum(n * math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * norm))
                        for t, n in Counter(TERM.findall((query or "").translate(LOWER))).items() if t in c)
            if score > 0 and k is not None:
                scores.append((-score, k))
        found += [(name, rank, k, -score) for rank, (score, k) in enumerate(sorted(scores)[:top], 1)]
    return sorted(found, key=str)


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_best_documents(spark, block_bytes):
    rows = list(enumerate(texts(60)))
    queries = [("a", "the River runs"), ("a", "stone's mill"), (None, "GRAIN grain price 日本"), ("none", "zzz"), ("null", None), ("long", " ".join(f"w{k}" for k in range(90)) + " the of a"),
               ("copy", rows[40][1])]
    docs = documents(spark, [t for _, t in rows]).withColumnRenamed("source", "score")
    got = lexical_search.best_documents(docs, spark.createDataFrame(queries, "item_id string, text string"), block_bytes=block_bytes).collect()
    assert sorted(map(tuple, got), key=str) == best_by_force(rows, queries)


def test_best_documents_of_odd_tables(spark):
    docs = spark.createDataFrame([(None, "mill"), (2, "mill"), (1, "mill"), (5, ""), (6, None)], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "Mill"), (2, "river")], "item_id long, text string")
    got = lexical_search.best_documents(docs, queries).orderBy("rank").collect()
    assert [(r.item_id, r.rank, r.doc_id) for r in got] == [(1, 1, 1), (1, 2, 2)]
    assert lexical_search.best_documents(docs.limit(0), queries).count() == 0
    assert lexical_search.best_documents(docs, queries.limit(0)).count() == 0


def test_masks_of_many_terms_keep_the_best():
    """Documents in several blocks, with more terms than one machine word has bits."""
    rng = np.random.default_rng(5)
    terms, docs = 100, 4000
    held = [np.unique(rng.integers(0, terms, rng.integers(0, 60))) for _ in range(docs)]
    lengths = np.array([len(h) + 5 for h in held])
    counts = [rng.integers(1, 4, len(h)) for h in held]
    weights = rng.integers(0, 9000, terms)
    queries = [{int(t): int(rng.integers(1, 3)) for t in rng.choice(terms, size, replace=False)} for size in (1, 5, 70, 100)]
    best = lexical_search.BestDocuments(queries, weights, docs, int(lengths.sum()), 10)
    for part in np.array_split(np.arange(docs), 3):
        starts = np.concatenate([[0], np.cumsum([len(held[k]) for k in part])])
        best.add(part, lengths[part], starts, np.concatenate([held[k] for k in part]), np.concatenate([counts[k] for k in part]))
    for query, (ids, scores) in zip(queries, best.best):
        norm = 25 + 75 * lengths * docs // lengths.sum()
        want = sorted((-sum(int(weights[t]) * query[t] * (10**9 * int(c) // (1000 * int(c) + 8 * int(norm[k]))) for t, c in zip(held[k].tolist(), counts[k]) if t in query), k) for k in range(docs))
        assert [(-s, k) for k, s in zip(ids.tolist(), scores.tolist())] == [row for row in want if row[0] < 0][:10]

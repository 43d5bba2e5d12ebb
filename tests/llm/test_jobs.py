"""The corpus jobs over a small folder of made-up tables, compared with plain versions of what they return."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import pytest

from marketlake.llm import jobs

from .helpers import texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}
PASSAGE = "twelve words of a made up benchmark item stand here in order"


@pytest.fixture(scope="module")
def rows():
    return texts(40) + [f"before {PASSAGE} after", PASSAGE.upper(), " ".join(PASSAGE.split()[1:11]), " ".join(PASSAGE.split()[:9]), "two words, or two words!"]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    docs = [(k, t, (None, "en", "de")[k % 3], f"host{k % 2}", len(t or "")) for k, t in enumerate(rows)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{path}/documents.parquet")
    items = [(10, PASSAGE), (9, PASSAGE), (2, "Two words"), (3, None), (4, " . ")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def by_id(frame):
    got = frame.collect()
    found = {r.doc_id: r for r in got}
    assert len(found) == len(got)
    return found


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_document_quality(spark, folder, rows):
    got = by_id(jobs.document_quality(spark, folder))
    assert len(got) == len(rows)
    for k, text in enumerate(rows):
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        row = got[k]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed), text
        assert not (failed and row.kept)


def test_near_duplicate_groups(spark, folder, rows):
    got = by_id(jobs.near_duplicate_groups(spark, folder))
    assert len(got) == len(rows) and all(re.fullmatch("[0-9a-f]{16}", r.fingerprint) for r in got.values())
    for a in got:  # links are closed: whatever lies within three bits has the same group
        for b in range(a):
            if (int(got[a].fingerprint, 16) ^ int(got[b].fingerprint, 16)).bit_count() <= 3:
                assert got[a].component_id == got[b].component_id <= b
    assert all(got[r.component_id].component_id == r.component_id for r in got.values())


def test_benchmark_contamination(spark, folder, rows):
    items = {"10": PASSAGE, "9": PASSAGE, "2": "two words"}
    got = by_id(jobs.benchmark_contamination(spark, folder))
    assert len(got) == len(rows) and sum(r.contaminated for r in got.values()) >= 4
    for k, text in enumerate(rows):
        words, hit, found = TERM.findall((text or "").translate(LOWER)), set(), set()
        for item, passage in items.items():
            parts = TERM.findall(passage)
            windows = [parts[i:i + 10] for i in range(max(1, len(parts) - 9))]
            for window in windows:
                for i in range(len(words)):
                    if words[i:i + len(window)] == window:
                        hit |= set(range(i, i + len(window)))
                        found.add(item)
        assert tuple(got[k])[1:] == (len(words), len(hit), len(found), sha(",".join(sorted(found))), bool(hit)), text


def test_document_languages(spark, folder, rows):
    got = by_id(jobs.document_languages(spark, folder))
    for k, text in enumerate(rows):
        assert got[k].held_out == (zlib.crc32(str(k).encode()) % 5 == 0) and 0 <= got[k].score <= 1
        assert got[k].lang_pred in (("en", "de") if any(c.isalpha() for c in text or "") else ("und",))


def passes_luhn(digits: str) -> bool:
    return sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(reversed(digits))) % 10 == 0


def test_personal_data_report(spark, folder, rows):
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and passes_luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    got = by_id(jobs.personal_data_report(spark, folder))
    for k, text in enumerate(rows):
        spans = {kind: [m.span() for m in re.finditer(pattern, text or "") if holds(m[0])] for kind, (pattern, holds) in kinds.items()}
        listed = [f"{kind}:{start}:{end}" for kind, found in spans.items() for start, end in found]
        row = got[k]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [len(found) for found in spans.values()], text
        assert row.base_sha256 == sha(",".join(listed)) and set(listed) <= set(row.spans.split(",")) | {""}, text


def test_corpus_shards(spark, folder, rows):
    got = by_id(jobs.corpus_shards(spark, folder))
    shards: dict[int, list] = {}
    for k, text in enumerate(rows):
        data = (text or "").encode()
        assert (got[k].size, got[k].text_crc32, got[k].law, got[k].grown_shard) == (len(data) + 8, zlib.crc32(data), "bytes", None)
        shards.setdefault(got[k].shard, []).append((got[k].slot, k))
    assert set(shards) <= set(range(jobs.SHARDS))
    assert all([slot for slot, _ in sorted(held)] == list(range(len(held))) for held in shards.values())
    in_order = [k for shard in sorted(shards) for _, k in sorted(shards[shard])]
    assert in_order == sorted(in_order)


def test_token_counts_pieces_and_licences(spark, folder, rows):
    counts = by_id(jobs.masked_token_counts(spark, folder))
    counter = jobs.token_edits.TokenCounter(jobs.token_edits.read_ranks(jobs.vocabulary(jobs.BYTE_RANKS, None)))
    assert all(counts[k].n_tokens == len(counter.encoding.encode_ordinary(t or "")) for k, t in enumerate(rows))
    assert all(r.n_tokens_masked == r.n_tokens for r in counts.values() if not r.n_edits)
    assert all(r.round_trip and r.n_ids == len(r.ids) for r in by_id(jobs.document_pieces(spark, folder)).values())
    assert all((r.n_licences, r.licences, r.best_score) == (0, "", None) for r in by_id(jobs.document_licences(spark, folder)).values())

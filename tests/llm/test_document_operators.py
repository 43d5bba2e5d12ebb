"""The operators on single documents against plain Python versions of their definitions."""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F

from marketlake.llm import languages, licences, line_frequency, personal_data, pieces, shards, token_edits
from marketlake.llm.benchmark_search import ItemSearch, benchmark_passages, words_of
from tests.llm.helpers import ODD_TEXTS, documents, texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_vocabulary = pytest.mark.skipif(not TOKENIZERS, reason="needs the folder of vocabularies in TOKENIZER_DIR")


def plain_quality(text):
    words = WORD.findall(text or "")
    windows = defaultdict(list)
    for k in range(len(words) - 7):
        windows[tuple(words[k:k + 8])].append(k)
    repeated = {k + j for starts in windows.values() if len(starts) > 1 for k in starts for j in range(8)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_statistics_match_a_plain_count(spark):
    rows = texts() + ["# a | b <c>", "l1 w\nl1 w\n l1 w", "w " * 300, "q w e r t y u i o p " * 3 + "z " + "q w e r t y u i"]
    got = line_frequency.line_quality(documents(spark, rows)).collect()
    assert len(got) == len(rows)
    for row in got:
        want = plain_quality(rows[row.doc_id])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want, rows[row.doc_id]
        assert row.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (row.kept and row.base_failed)


def test_lines_repeated_on_a_host_are_removed(spark):
    own = [" ".join(chr(97 + k) + chr(97 + j) * 3 for j in range(26)) for k in range(12)]
    footer = "Home  About 7 Contact " * 5
    rows = [(k, f"{own[k]}\n{footer.upper() if k % 2 else footer}", "a") for k in range(6)]
    rows += [(10 + k, f"{footer}\nshort {k}", "a") for k in range(6)]  # little but the footer
    rows += [(20, f"{own[7]}\n{footer}", "b"), (21, " ".join(own), None)] + [(30 + k, own[8], "a") for k in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r for r in line_frequency.line_quality(docs, max_documents=5, max_repeated_percent=100).collect()}
    assert all(got[k].kept and got[k].boilerplate_chars == len(footer) for k in range(6))
    assert not any(got[10 + k].kept for k in range(6))
    assert [got[k].clean_text for k in range(6)] == own[:6]
    assert [got[10 + k].clean_text for k in range(6)] == [""] * 6  # digits don't tell the short lines apart
    assert got[20].clean_text == f"{own[7]}\n{footer}"
    assert got[20].boilerplate_chars == 0  # the footer is rare on this host
    assert all(got[k].kept for k in (20, 21, *range(30, 36)))  # copies of one text count once


def test_boilerplate_is_a_share_of_the_host(spark):
    footer = "Home About Contact"
    own = [" ".join(f"{chr(97 + k % 26)}{chr(97 + k // 26)}{chr(97 + j)}" for j in range(25)) for k in range(400)]

    def removed(n, every):
        """Documents that lose the footer, on a host of n where every so many have it."""
        rows = [(k, own[k] + (f"\n{footer}" if k % every == 0 else ""), "a") for k in range(n)]
        docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
        return line_frequency.line_quality(docs).where("boilerplate_chars > 0").count()

    assert [removed(n, 5) for n in (40, 400)] == [8, 80]
    assert [removed(n, 40) for n in (40, 400)] == [0, 0]
    assert removed(6, 1) == 6  # a small host whose texts all have it


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    def found(kind, pattern, check):
        return [(kind, m.start(), m.end()) for m in re.finditer(pattern, text or "") if check(m[0], re.sub("[^0-9]", "", m[0]))]

    return (found("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True)
            + found("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, d: all(int(p) <= 255 for p in m.split(".")))
            + found("card", r"[0-9]([\x20-]?[0-9])+", lambda m, d: 16 <= len(d) <= 19 and luhn(d))
            + found("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, d: 8 <= len(d) <= 15))


def test_personal_data_matches_plain_patterns(spark):
    rows = texts() + [" ".join(x or "" for x in ODD_TEXTS) + " 日本 🙂 a.b@c.de 🙂 1.1.1.1"]
    got = documents(spark, rows).select("doc_id", personal_data.personal_spans(F.col("text")).alias("s")).collect()
    for row in got:
        basic = [(s.kind, s.start, s.end) for s in row.s if s.kind in personal_data.ALWAYS_KEPT]
        assert basic == plain_spans(rows[row.doc_id]), rows[row.doc_id]


def test_checksums_and_context_decide_on_further_kinds(spark):
    def kinds(text):
        return [text[s.start:s.end] for s in spark.createDataFrame([(text,)], "text string").select(personal_data.personal_spans(F.col("text")).alias("s")).first().s
                if s.kind not in personal_data.ALWAYS_KEPT]

    # Well-known example numbers, no real accounts.
    assert kinds("DE89 3704 0044 0532 0130 00, GB82WEST12345698765432, DE88370400440532013000") == ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"]
    assert kinds("my card 378282246310005") == ["378282246310005"]
    assert kinds("part no. 378282246310005") == []
    assert kinds("378282246310005 (Amex)") == ["378282246310005"]
    for behind in (" BANK", " 2024-05-01", " 15 May", "", " BE68 5390 0754 7034"):
        assert kinds(f"AT61 1904 3002 3457 3201{behind}")[0] == "AT61 1904 3002 3457 3201"
    assert kinds("BE68 5390 0754 7034 15 May, AT61 1904 3002 3457 3201 BE68 5390 0754 7034") == [
        "BE68 5390 0754 7034", "AT61 1904 3002 3457 3201", "BE68 5390 0754 7034"]


def test_masking_hides_every_span(spark):
    rows = texts()
    got = documents(spark, rows).withColumn("s", personal_data.personal_spans(F.col("text"))).withColumn("m", personal_data.masked(F.col("text"), F.col("s"))).collect()
    for row in got:
        text = row.text
        hidden = {k for s in row.s for k in range(s.start, s.end)}
        if not hidden:
            assert row.m == text
            continue
        visible = re.sub(r"<[A-Z_]+>", "\0", row.m)
        assert re.sub("\0+", "\0", visible) == re.sub("\0+", "\0", "".join("\0" if k in hidden else c for k, c in enumerate(text)))


def plain_passages(text, items, window=10):
    words, hit, found = words_of(text), set(), set()
    for item, item_text in items:
        own = words_of(item_text)
        for k in range(max(1, len(own) - window + 1) if own else 0):
            part = own[k:k + window]
            for at in range(len(words) - len(part) + 1):
                if words[at:at + len(part)] == part:
                    hit |= set(range(at, at + len(part)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_benchmark_passages_match_a_plain_search(spark, block_bytes):
    rows = texts()
    items = [(k, t) for k, t in enumerate(texts(seed=2)[20:60])] + [(100, rows[40]), (101, (rows[45] or "")[:90]), (7, "mill of the"), (102, None), (103, "!?")]
    rows += ["start " + rows[40].upper() + " end", rows[41] + " " + rows[40][20:300] + " " + rows[45]]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = benchmark_passages(documents(spark, rows), benchmark, block_bytes=block_bytes).collect()
    for row in got:
        assert (row.passages.n_words, row.passages.n_hit, row.passages["items"]) == plain_passages(rows[row.doc_id], items), rows[row.doc_id]


def test_words_are_digits_letters_and_all_beyond_ascii():
    text = "".join(map(chr, range(0x250))) + "Straße É_x-Y"
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    assert [w.decode() for w in words_of(text)] == re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def test_pattern_search_finds_overlapping_occurrences():
    text = " ".join("abababcabab")
    search = ItemSearch([("x", "a b a b"), ("y", "b a b c"), ("z", "c c c c"), ("x2", "A B, A b")], window=4)
    words = [search.numbers.get(w, 0) for w in words_of(text)]
    found = [(start, len(same)) for start, same in search.searches[0].find(words, search.words)]
    assert found == [(0, 2), (2, 2), (3, 1), (7, 2)]
    assert search.scan(text) == (11, [{"start": 0, "end": 11}], ["x", "x2", "y"])


def test_windows_of_any_length_are_found():
    items = [("long", " ".join(f"w{k}" for k in range(700))), ("one", "solo"), ("none", "..."), ("two", "w1 w2")]
    search = ItemSearch(items, window=600)
    assert search.scan("x " + items[0][1] + " solo")[2] == ["long", "one", "two"]
    assert search.scan(" ".join(f"w{k}" for k in range(1, 600))) == (599, [{"start": 0, "end": 2}], ["two"])


def test_shards_are_contiguous_and_balanced(spark):
    rows = texts(300)
    docs = documents(spark, rows)
    docs = docs.union(docs.limit(5)).union(spark.createDataFrame([(None, "x", None)] * 3, docs.schema))
    placed = shards.balanced_shards(docs, 7).collect()
    assert len(placed) == docs.count()
    for row in placed:
        text = "x" if row.doc_id is None else rows[row.doc_id] or ""
        assert (row.size, row.text_crc32) == (len(text.encode()) + 8, zlib.crc32(text.encode()))
    ordered = sorted(placed, key=lambda r: (r.shard, r.slot))
    ids = [-1 if r.doc_id is None else r.doc_id for r in ordered]
    assert ids == sorted(ids)
    sizes, slots = defaultdict(int), defaultdict(list)
    for row in ordered:
        sizes[row.shard] += row["size"]
        slots[row.shard].append(row.slot)
    assert sorted(sizes) == list(range(7))
    assert all(s == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r["size"] for r in placed)


def test_languages_of_held_out_texts(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("text is not null and lang is not null")
    model = languages.fit(docs.where("doc_id % 3 > 0"), rows_per_language=50)
    held = docs.where("doc_id % 3 = 0")
    right = held.where(languages.predicted_language(model, held, F.col("text"))["lang"] == F.col("lang")).count()
    assert right >= 0.97 * held.count()


def test_languages_of_odd_texts(spark):
    docs = documents(spark, texts())
    labelled = spark.createDataFrame([("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "fr"), ("mot", None)], "text string, lang string")
    model = languages.fit(labelled)
    assert model.languages == ["de", "en"]
    for row in docs.withColumn("p", languages.predicted_language(model, docs, F.col("text"))).collect():
        letters = any(c.isalpha() for c in row.text or "")
        assert (row.p.lang in ("de", "en")) == letters and (row.p.lang == "und") != letters
        assert 0 <= row.p.score <= 1
    nothing = languages.fit(labelled.limit(0))
    assert nothing.predict("the") == ("und", 0.0)
    codes = languages.letter_codes()
    long = "der Hund " * 60_000
    assert sum(map(len, languages.ngram_buckets(long, codes))) == sum(
        sum(any(c.isalpha() for c in f" {long} "[k:k + n]) for k in range(len(long) + 3 - n)) for n in (1, 2, 3))


@needs_vocabulary
def test_pieces_equal_those_of_the_library(spark):
    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = texts() + [" " * 40, "the" * 4000, "世界" * 500, "▁ x", "a" * 41 + " " * 20 + "<s>", "x  y   z    "]
    docs = documents(spark, rows).select("text", pieces.encoded_pieces(spark, F.col("text"), path).alias("p")).select("text", "p.*")
    for row in docs.withColumn("back", pieces.decoded_text(spark, F.col("ids"), path)).collect():
        assert row["ids"] == library.encode(row.text or ""), row.text
        assert row.back == (row.text or "").replace("▁", " ")
        assert row.exact == ("▁" not in (row.text or ""))


@needs_vocabulary
def test_streamed_pieces_of_long_words():
    import random
    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    library, encoder, rng = sentencepiece.SentencePieceProcessor(model_file=path), pieces.PieceEncoder(pieces.read_model(path)), random.Random(1)
    for _ in range(300):
        word = "".join(rng.choice("etaoinshrdlu"[:rng.randint(1, 12)]) for _ in range(rng.randint(1, 400)))
        assert encoder.encode(word).tolist() == library.encode(word), word
    stream = encoder.stream("abcdefghij" * 1000)
    assert next(stream)  # pieces come before the end of the text


@needs_vocabulary
def test_search_remembers_what_ends_and_follows(monkeypatch):
    class Counted(dict):
        tries = 0

        def get(self, *key):
            self.tries += 1
            return super().get(*key)

    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    library, encoder = sentencepiece.SentencePieceProcessor(model_file=path), pieces.PieceEncoder(pieces.read_model(path))
    encoder.own = Counted(encoder.own)
    text = "internationalisation ontionheretion 世界世界世界世界世界世界 ∆∆∆∆∆∆∆∆∆∆"
    want = library.encode(text)
    assert encoder.encode(text).tolist() == want
    tries = encoder.own.tries
    assert encoder.encode(text).tolist() == want and 0 < tries == encoder.own.tries
    monkeypatch.setattr(pieces, "MEMORY", 20)  # emptied tables give the same ids
    for word in text.split() * 2:
        assert encoder.encode(word).tolist() == library.encode(word)


@needs_vocabulary
def test_edited_token_trees_equal_new_ones(spark):
    import random
    counter = token_edits.TokenCounter(token_edits.read_ranks(os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")))
    rng = random.Random(3)
    base = [t for t in texts(seed=4) if t is not None] + ["word  two \n " * 900, " " * 5000, "x" * 5000 + " y"]
    for k in range(300):
        text = rng.choice(base) * rng.choice((1, 1, 4))
        tree = counter.tree(text)
        for _ in range(rng.randint(1, 6)):
            start = rng.randint(0, len(text))
            end = min(len(text), start + rng.choice((0, 1, 3, 50, 3000)))
            new = rng.choice(("", " ", "x", "  ", "\n", "'s", " new words here", "long " * 600))
            want = text[:start] + new + text[end:]
            text, tree = counter.edit(text, tree, [(start, end, new)])
            assert text == want
            assert (tree.chars[1], tree.tokens[1]) == (len(text), len(counter.encoding.encode_ordinary(text)))
            assert all(tree.tokens[n] == tree.tokens[2 * n] + tree.tokens[2 * n + 1] for n in range(1, tree.leaves))


@needs_vocabulary
def test_edits_of_a_table(spark):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")
    long = "some words " * 2000
    rows = [(long, [(5, 10, "thing"), (3, 7, "X"), (21_999, 99_999, "!")]), (None, None), ("", [(0, 5, "new")]), ("abc", []), ("abc", [(1, 2, None)])]
    docs = spark.createDataFrame(rows, "text string, edits array<struct<start:int,end:int,text:string>>")
    text = F.coalesce("text", F.lit(""))
    got = docs.select(token_edits.edited_text(spark, text, token_edits.token_tree(spark, text, path), F.col("edits"), path).alias("e")).select("e.*").collect()
    assert [r.text for r in got] == ["somXthing" + long[10:21_999] + "!", "", "new", "abc", "ac"]
    encoding = token_edits.TokenCounter(token_edits.read_ranks(path)).encoding
    assert [r.n_tokens for r in got] == [len(encoding.encode_ordinary(r.text)) for r in got]
    assert got[0].chars_encoded < 6 * token_edits.LEAF_CHARS and got[0].n_tokens_before == len(encoding.encode_ordinary(long))


def test_licences_are_found_whatever_surrounds_them(spark):
    rows = ["Some words. Released under the MIT License. More words.", "licensed under the apache license version 2.0", "Licensed under CC BY-NC 4.0.\nA text.",
            "the licence of the river", None, "", licences.TEMPLATES["MIT"][-1].replace("\n", " ").replace("Software", "Program"), "word " * 5000,
            "This work is licensed under the GNU General Public License, version 3.\n\nReleased under the MIT License."]
    got = {r.doc_id: [x.licence for x in r.found] for r in documents(spark, rows).select("doc_id", licences.licence_statements(F.col("text")).alias("found")).collect()}
    assert [got[k] for k in range(len(rows))] == [["MIT"], ["Apache-2.0"], ["CC-BY-NC-4.0"], [], [], [], ["MIT"], [], ["GPL-3.0", "MIT"]]


MIT_AS_PUBLISHED = """MIT License

Copyright (c) 2020 A. Author

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""
GNU_NOTICE_AS_PUBLISHED = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details."""


def test_licences_of_several_paragraphs():
    index = licences.LicenceIndex(licences.TEMPLATES, 0.8)

    def names(text):
        return [x["licence"] for x in index.scan(f"A text of its own.\n\n{text}\n\nMore about the river and the mill.")]

    assert names(MIT_AS_PUBLISHED) == ["MIT"]
    assert names(GNU_NOTICE_AS_PUBLISHED) == ["GPL-3.0"]
    assert names(GNU_NOTICE_AS_PUBLISHED.replace("GNU General", "GNU Affero General")) == ["AGPL-3.0"]
    assert names(f"{MIT_AS_PUBLISHED}\n\nLicensed under CC BY 4.0.") == ["CC-BY-4.0", "MIT"]
    assert names("This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.") == ["CC-BY-ND-4.0"]
    for name in ("Apache-2.0", "GPL-2.0", "GPL-3.0", "AGPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"):
        assert names(licences.TEMPLATES[name][-1]) == [name]


def test_size_bounds_lose_no_licence():
    index = licences.LicenceIndex(licences.TEMPLATES, 0.6)

    def plain(words):
        pairs = set(zip(words, words[1:]))
        scores = []
        for name, wordings in licences.TEMPLATES.items():
            for wording in wordings:
                own = words_of(wording)
                own = set(zip(own, own[1:]))
                scores.append((-2 * len(pairs & own) / max(1, len(pairs) + len(own)), name))
        return (min(scores)[1], -min(scores)[0]) if -min(scores)[0] >= 0.6 else None

    for wordings in licences.TEMPLATES.values():
        for wording in wordings:
            words = words_of(wording)
            for part in (words, words[2:], words[: len(words) // 2], words + words[:5] + [b"x", b"y"]):
                assert index.best(set(zip(part, part[1:]))) == plain(part)

"""Near duplicates, components, tool calls and the whole pipeline."""

from __future__ import annotations

import json
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from marketlake.llm import near_duplicates, tool_calls
from marketlake.llm.components import connected_components
from tests.llm.helpers import ODD_TEXTS, documents, texts


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_near_duplicates_match_all_pairs(spark):
    rows = texts(120)
    prints = [plain_fingerprint(t) for t in rows]
    links = [(a, b) for a in range(len(rows)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 3]
    want = plain_components(range(len(rows)), links)
    docs = documents(spark, rows).withColumn("fingerprint", near_duplicates.fingerprints(F.col("text")))
    for row in near_duplicates.duplicate_groups(docs).collect():
        assert row.fingerprint % (1 << 64) == prints[row.doc_id]
        assert row.component_id == want[row.doc_id]


@pytest.mark.parametrize("bucket_rows", [20_000, 15])
def test_linked_fingerprints_lose_no_component(spark, bucket_rows):
    rng = random.Random(9)
    prints = {rng.getrandbits(64) for _ in range(150)} | {0, (1 << 64) - 1, 1 << 63}
    for base in list(prints)[:40]:
        for _ in range(12):
            base ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4)))
            prints.add(base)
    prints = sorted(prints)
    links = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 3]
    want = Counter(plain_components(prints, links).values())
    signed = np.array(prints, dtype=np.uint64).view(np.int64).tolist()
    found = near_duplicates.linked_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), 3, bucket_rows).collect()
    assert all(((a - b) and ((a ^ b) % (1 << 64))) for a, b in found)
    got = Counter(plain_components(signed, found).values())
    assert sorted(got.values()) == sorted(want.values())


def test_trees_find_all_neighbours():
    rng = np.random.default_rng(4)
    prints = np.unique(rng.integers(0, 1 << 12, 700, dtype=np.uint64))
    rng.shuffle(prints)
    groups = np.sort(rng.integers(0, 5, len(prints)))
    trees = near_duplicates.DistanceTrees(groups, prints)
    found = {(int(a), int(b)) for qs, ns in trees.within(np.arange(len(prints)), 2) for a, b in zip(qs, ns)}
    want = {(a, b) for a in range(len(prints)) for b in range(len(prints)) if groups[a] == groups[b] and int(prints[a] ^ prints[b]).bit_count() <= 2}
    assert found == want


def test_groups_of_rows_without_ids_or_fingerprints(spark):
    rows = [(None, 5, "x"), (3, 5, "y"), (3, 5, "y"), (9, None, "z"), (8, None, "z"), (None, 1 << 40, "w"), (1, 0, "v")]
    docs = spark.createDataFrame(rows, "doc_id long, fingerprint long, group string")
    got = Counter((r.doc_id, r.fingerprint, r.component_id) for r in near_duplicates.duplicate_groups(docs, radius=1).collect())
    assert got == Counter([(None, 5, 3), (3, 5, 3), (3, 5, 3), (9, None, 8), (8, None, 8), (None, 1 << 40, 1), (1, 0, 1)])
    assert near_duplicates.duplicate_groups(docs.limit(0)).count() == 0


def test_components_of_chains_stars_and_random_graphs(spark):
    rng = random.Random(2)
    chain = [(k, k + 1) for k in range(100, 160)]
    shuffled = rng.sample(range(200, 260), 60)
    links = chain + list(zip(shuffled, shuffled[1:])) + [(999, k) for k in range(300, 340)] + [(400, k) for k in range(401, 440)]
    links += [(rng.randint(500, 600), rng.randint(500, 600)) for _ in range(70)] + [(1, 1), (2, 3), (2, 3), (3, 2)]
    nodes = {n for link in links for n in link}
    want = {n: r for n, r in plain_components(nodes, links).items() if n != r}
    got = connected_components(spark.createDataFrame([*links, (None, 4)], "a long, b long")).collect()
    assert {r.node: r.root for r in got} == want and len(got) == len(want)


# Made-up tools and calls.
TOOLS = {"add": {"type": "object", "required": ["x"], "additionalProperties": False,
                 "properties": {"x": {"type": "number"}, "y": {"type": "integer"}, "tags": {"type": "array", "items": {"enum": ["a", "b"]}}}}}


def test_tool_calls_are_linked_and_ordered(spark):
    def ref(call):
        return {"$result": call}

    calls = [(1, 1, "a", "add", {"y": 2, "x": 1}), (1, 3, "b", "add", {"x": ref("c")}), (1, 5, "c", "add", {"x": ref("a")}), (1, 7, "d", "add", {"x": ref("e")}),
             (1, 9, "e", "add", {"x": ref("d")}), (1, 11, "f", "add", {"x": ref("e")}), (2, 1, "a", "add", {"x": "no", "z": 1}), (2, 3, "b", "none", {}),
             (2, 5, "g", "add", {"x": ref("gone")}), (None, 1, "a", "add", {"x": 1}), (3, 1, None, "add", {"x": 1})]
    calls = [(*c[:4], json.dumps(c[4], indent=1)) for c in calls] + [(4, 1, "a", "add", "{"), (4, 2, "b", "add", None), (1, 1, "a", "add", '{"x": 1, "y": 2}'), (4, 4, "n", "add", '{"x": NaN}')]
    results = [(1, 2, "a", "é"), (1, 3, "a", "later"), (1, 4, "b", "2"), (2, 2, "a", None), (1, 6, "c", "3"), (None, 2, "a", "x"), (9, 9, "q", "no call")]
    frame = tool_calls.linked_tool_calls(spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string"),
                                         spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string"), TOOLS)
    rows = frame.collect()
    got = {(r.conv_id, r.call_id): r for r in rows}
    assert len(got) == 14 and len(rows) == 15  # the call that is there twice keeps both rows
    assert [got[1, c].step for c in "abcdef"] == [0, 2, 1, None, None, None]
    assert [got[1, c].status for c in "abcdef"] == ["ok", "ok", "ok", "circular", "circular", "circular"]
    assert got[1, "a"].record == '{"arguments":{"x":1,"y":2},"id":"a","name":"add","result":"é"}'
    assert got[2, "a"].errors == ["$.x: not of type number", "$.z: unknown"] and got[2, "b"].errors == ["unknown tool none"]
    assert got[2, "g"].status == "no result" and got[2, "g"].step == 0
    assert got[4, "a"].errors == got[4, "b"].errors == got[4, "n"].errors == ["$: not JSON"]
    assert got[None, "a"].status == got[3, None].status == "no result"


def test_schema_checks():
    schema = TOOLS["add"]
    assert tool_calls.schema_errors({"x": 1.5, "y": 2.0, "tags": ["a"]}, schema) == []
    assert tool_calls.schema_errors({"x": True, "y": 1.5, "tags": ["c"]}, schema) == [
        "$.x: not of type number", "$.y: not of type integer", "$.tags[0]: not one of the allowed values"]
    assert tool_calls.schema_errors([], schema) == ["$: not of type object"]


def test_documents_without_known_languages_are_kept(spark):
    import corpus_pipeline

    docs = spark.createDataFrame([(1, "the river", None), (2, "42 !", None), (3, None, None), (4, "日本", None)], "doc_id long, text string, lang string")
    assert sorted(map(tuple, corpus_pipeline.with_language(spark, docs, "").collect())) == [(1, "the river", "und"), (4, "日本", "und")]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of vocabularies in TOKENIZER_DIR")
def test_pipeline_keeps_clean_documents(spark, tmp_path):
    import corpus_pipeline

    rng = random.Random(6)

    def invented(n):
        return " ".join("".join(rng.choice("abdeilmnorst") for _ in range(rng.randint(2, 8))) for _ in range(n))

    clean = [invented(60) for _ in range(20)]
    leaked = invented(30)
    # The personal data is invented.
    rows = clean + [clean[0], clean[1] + " x", invented(40) + " " + leaked, "Mail " + invented(30) + " me@mail.example.com"] + ODD_TEXTS
    docs = spark.createDataFrame([(k, t, rng.choice(("en", "de", None)), "s", len(t or ""), "extra", k, 1) for k, t in enumerate(rows)],
                                 "doc_id long, text string, lang string, source string, n_chars long, row string, fingerprint long, spans int")
    folder = str(tmp_path / "tables")
    docs.union(docs.limit(3)).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, leaked), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    frame = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, frame, folder).write.parquet(f"{folder}/{name}")
        frame = spark.read.parquet(f"{folder}/{name}")
        assert frame.columns == docs.columns
        assert stage(spark, docs.limit(0), folder).count() == 0
    left = {r.doc_id: r.text for r in frame.collect()}
    assert set(range(20)) <= set(left) and not {20, 22} & set(left)
    assert left[23].endswith("<EMAIL>") and all(left[k] == clean[k] for k in range(20))
    final = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in final.collect()} == set(left)

"""Corpus operators on input that is odd or very long: no crash, no lost row, and time in proportion to the length."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from marketlake.llm import jobs, licences, personal_data, token_edits, tool_calls
from marketlake.llm.licence_texts import TEMPLATES

# Made-up tools and calls.
TOOLS = {"add": {"type": "object", "properties": {"x": {"type": ["number", "null"]}, "s": {"type": "string"}, "odd": {"type": "decimal"}}}}
CALLS = "conv_id long, turn long, call_id string, name string, arguments string"
RESULTS = "conv_id long, turn long, call_id string, content string"


@pytest.mark.parametrize(("arguments", "written", "errors"), [
    ('{"x": null}', '{"x":null}', []),
    ('{"x": "1"}', '{"x":"1"}', ["$.x: not of type number or null"]),
    ('{"odd": 1}', '{"odd":1}', ["$.odd: schema has unknown type decimal"]),
    (r'{"s": "\ud800 \ud83d\ude00"}', r'{"s":"\ud800 ' + "\U0001f600" + '"}', []),
    ('{"x": 1.0}', '{"x":1}', []), ('{"x": 1e2}', '{"x":100}', []), ('{"x": 1.5}', '{"x":1.5}', []),
    ('{"x": 1e400}', json.dumps('{"x": 1e400}'), ["$: not JSON"]), ('{"x": Infinity}', json.dumps('{"x": Infinity}'), ["$: not JSON"]),
    ("[" * 100_000, json.dumps("[" * 100_000), ["$: not JSON"]),
])
def test_odd_arguments(arguments, written, errors):
    record, found = tool_calls.call_record("a", "add", arguments, "r", TOOLS)
    assert record == f'{{"arguments":{written},"id":"a","name":"add","result":"r"}}' and found == errors
    record.encode()
    assert json.loads(record)["id"] == "a"


def test_calls_that_use_an_id_again(spark):
    calls = [(1, 1, "a", "add", '{"x": 1}'), (1, 5, "a", "add", '{"x": {"$result": "a"}}'), (1, 9, "a", "add", '{"x": 3}'), (1, 3, "b", "add", '{"x": {"$result": "b"}}')]
    results = [(1, 2, "a", "one"), (1, 4, "a", "one again"), (1, 5, "a", "two"), (1, 0, "b", "early")]
    found = tool_calls.linked_tool_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, RESULTS), TOOLS).orderBy("turn").collect()
    assert [(r.turn, json.loads(r.record)["result"], r.status) for r in found] == [(1, "one", "ok"), (3, "early", "circular"), (5, "two", "ok"), (9, None, "no result")]


def test_runs_of_paragraphs_equal_those_of_every_length():
    rng = random.Random(8)
    templates = {"one": ["a b c d e f g h"], "two": ["b c d x y z a b"], "three": ["c d e f"]}
    index = licences.LicenceIndex(templates, 0.6)
    for _ in range(300):
        paragraphs = [[rng.choice([b"a", b"b", b"c", b"d", b"e", b"f"]) for _ in range(rng.randint(1, 4))] for _ in range(rng.randint(2, 9))]
        best = {}
        for first in range(len(paragraphs)):
            for last in range(first + 1, len(paragraphs)):
                words = [w for p in paragraphs[first:last + 1] for w in p]
                if hit := index.best(set(zip(words, words[1:]))):
                    best[first, last] = hit[1]
        found = {(first, last): score for score, _, first, last in index.runs(paragraphs)}
        assert all(best.get(place) == pytest.approx(score) for place, score in found.items())
        # Every run has one with the same start and score that lies within it.
        assert all(any(f == first and at <= last and s == pytest.approx(score) for (f, at), s in found.items()) for (first, last), score in best.items())


def test_licence_before_many_equal_paragraphs():
    index = licences.LicenceIndex(TEMPLATES, 0.8)
    text = "Licensed under the MIT License." + "\n\nsome words again" * 40_000
    assert index.scan(text) == index.scan(text[:200]) != []


def test_many_edits_of_a_long_text():
    rng = random.Random(4)
    counter = token_edits.TokenCounter(token_edits.read_ranks(jobs.vocabulary(jobs.BYTE_RANKS, None)))
    for size, every in ((300, 7), (3000, 900), (2_000_000, 60)):
        text = "".join(rng.choice("abcdefgh    \n") for _ in range(size))
        edits = [(at, min(size, at + rng.randint(0, 5)), rng.choice(["", "<X>", " new words ", "y" * 9])) for at in range(0, size, every)]
        edited, tree = counter.edit(text, counter.tree(text), edits)
        plain, reached = [], 0
        for start, end, new in edits:
            plain += [text[reached:start], new]
            reached = end
        assert edited == "".join([*plain, text[reached:]])
        assert (tree.chars[1], tree.tokens[1]) == (len(edited), len(counter.encoding.encode_ordinary(edited)))


def test_card_among_many_numbers(spark):
    # An invented card number that passes the checksum.
    text = "".join(f"{k} x " for k in range(60_000)) + "card 4111111111111111. " + "7 y " * 1000
    spans = spark.createDataFrame([(text,)], "text string").select(personal_data.personal_spans(F.col("text")).alias("s")).first().s
    assert [(s.kind, text[s.start:s.end]) for s in spans] == [("card", "4111111111111111")]

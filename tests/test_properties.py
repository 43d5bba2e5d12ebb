"""Property tests: ranking operators against brute-force Python on random rows
with repeated keys, copies and undated rows."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketlake.operators import ranking

ROW = st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 30).map(lambda i: f"id{i:02d}"),
                st.one_of(st.none(), st.integers(0, 5).map(lambda d: dt.datetime(2024, 1, 1 + d))))


def _docs(rows):
    """One date per (series, id): a document's copies are equal."""
    seen = {}
    for s, i, d in rows:
        seen.setdefault((s, i), d)
    return [(s, i, d) for (s, i), d in seen.items()]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=60))
def test_positions_count_from_zero_in_order(spark, rows):
    docs = _docs(rows)
    df = spark.createDataFrame(docs, "series string, _id string, date timestamp").repartition(3)
    got = {(r.series, r._id): r.pos for r in ranking.positions(df, ["series"], ranking.chronological()).collect()}
    want = {}
    for s in {d[0] for d in docs}:
        ordered = sorted((d for d in docs if d[0] == s), key=lambda d: (d[2] is None, d[2] or dt.datetime.min, d[1]))
        want.update({(s, d[1]): p for p, d in enumerate(ordered)})
    assert got == want


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=60), st.integers(1, 5))
def test_top_n_ranks_distinct_documents(spark, rows, n):
    docs = _docs(rows)
    copies = docs + docs[: len(docs) // 2]
    df = spark.createDataFrame(copies, "series string, _id string, date timestamp")
    got = sorted((r.series, r["rank"], r._id) for r in
                 ranking.top_n_per_key(df, ["series"], ranking.undated_first(), n).collect())
    want = []
    for s in {d[0] for d in docs}:
        # Undated documents first, then newest first; ties by id descending.
        mine = [d for d in docs if d[0] == s]
        undated = sorted((d for d in mine if d[2] is None), key=lambda d: d[1], reverse=True)
        dated = sorted((d for d in mine if d[2] is not None), key=lambda d: (d[2], d[1]), reverse=True)
        want += [(s, r + 1, d[1]) for r, d in enumerate(undated + dated)][:n]
    assert got == sorted(want)

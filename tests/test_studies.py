"""Wide-table studies: trailing window, joins, 30-row merge and table tails."""

from __future__ import annotations

import datetime as dt

from marketlake.plans import studies
from marketlake.plans.statistics import study_frame

from conftest import folder


def d(m, day, y=2024):
    return dt.date(y, m, day)


def test_trailing_window_anchors_on_the_left_table(spark):
    left = spark.createDataFrame([(dt.date(2023, 12, 31), 1.0), (d(1, 1), 2.0), (d(6, 1), 3.0), (d(12, 31), 4.0)],
                                 "date date, x double")
    right = spark.createDataFrame([(dt.date(2023, 12, 31), 1.0), (d(1, 1), 2.0), (d(6, 1), 3.0)],
                                  "date date, y double")
    frame = study_frame(left, right, ["x", "y"]).orderBy("pos").collect()
    assert [r.date for r in frame] == [d(1, 1), d(6, 1)]
    assert [r.pos for r in frame] == [0, 1]


def test_date_join_multiplies_repeats_and_never_matches_nulls(spark):
    left = spark.createDataFrame([(d(1, 1), 1.0), (d(1, 1), 2.0), (None, 3.0)], "date date, x double")
    right = spark.createDataFrame([(d(1, 1), 5.0), (d(1, 1), 6.0), (None, 7.0)], "date date, y double")
    assert left.join(right, "date", "inner").count() == 4


def test_recent_merge_cuts_each_side_first_and_matches_null_dates(spark):
    left = spark.createDataFrame([(d(1, i), float(i)) for i in range(1, 5)] + [(None, 0.0)], "date date, x double")
    right = spark.createDataFrame([(d(1, i), float(i)) for i in range(1, 4)] + [(None, 0.0)], "date date, y double")
    a, b = studies.newest_rows(left, 3), studies.newest_rows(right, 3)
    assert [r.date for r in a.collect()] == [None, d(1, 4), d(1, 3)]
    assert [r.date for r in b.collect()] == [None, d(1, 3), d(1, 2)]
    got = sorted(studies.recent_merge_frames(a, b).collect(), key=lambda r: (r.date is not None, r.date))
    assert [r.date for r in got] == [None, d(1, 3)]


def test_table_tails_isolate_a_failing_table(spark):
    out = studies.table_tails_of(spark, folder("sf0.001"), tables=("exchange", "no_such_table"), n=5)
    rows = out.collect()
    errors = [r for r in rows if r.error is not None]
    assert len(errors) == 1 and errors[0].table == "no_such_table"
    tail = [r for r in rows if r.table == "exchange"]
    assert sorted({r.pos for r in tail}) == [0, 1, 2, 3, 4]
    assert len(tail) == 5 * 4

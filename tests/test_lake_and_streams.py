"""Lake tables and streams: merges are idempotent, restarts lose or double
nothing, and streamed results equal the batch jobs."""

from __future__ import annotations

import os
import re
import shutil
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlake.operators import daily, validation
from marketlake.operators.snapshot import latest_documents
from marketlake.plans import dashboard, lake
from marketlake.sources.sinks import write_partitioned
from marketlake.sources.tables import read_catalogue, read_instruments, read_observations
from marketlake.streaming import jobs

from conftest import assert_same_rows, folder, spark_rows
from helpers import instruments, observations, ts


def _new_dir():
    return tempfile.mkdtemp(prefix="marketlake-t-")


def test_upsert_keeps_latest_per_day_and_ignores_replays(spark):
    first = [{"collection": "GOLD", "_id": "a", "date": ts(2024, 1, 1, 9), "close": 1.0},
             {"collection": "GOLD", "_id": "b", "date": ts(2024, 1, 2), "close": 2.0}]
    second = [{"collection": "GOLD", "_id": "c", "date": ts(2024, 1, 1, 18), "close": float("nan")},
              {"collection": "GOLD", "_id": "a", "date": ts(2024, 1, 1, 9), "close": 1.0},
              {"collection": "GOLD", "_id": "z", "date": None, "close": 5.0}]
    want = [("2024-01-01", "c", None), ("2024-01-02", "b", 2.0)]
    b1, b2 = observations(spark, first), observations(spark, second)
    for batches in ([b1, b2], [b2, b1], [b1, b2, b1, b2, b2]):  # in order, late, and merged again
        table = os.path.join(_new_dir(), "daily")
        assert lake.read_daily_table(spark, table).collect() == []
        for batch in batches:
            lake.merge_daily_batch(table, batch)
        out = lake.read_daily_table(spark, table)
        assert sorted((r.day.isoformat(), r._id, r.close) for r in out.collect()) == want


def test_a_day_of_the_daily_table_is_looked_up_in_the_scan(spark):
    table = os.path.join(_new_dir(), "daily")
    lake.merge_daily_batch(table, observations(spark, [{"collection": "GOLD", "_id": "a", "date": ts(2024, 1, 1), "close": 1.0}]))
    one = lake.read_daily_table(spark, table).where("day = DATE'2024-01-01'")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(day,2024-01-01)" in re.search(r"PushedFilters: \[(.*?)\]", plan).group(1)
    assert one.count() == 1


def test_validation_reasons_in_order(spark):
    docs = [
        {"collection": "NOPE", "_id": "u", "date": None},
        {"collection": "GOLD", "_id": "d", "date": None, "close": float("nan")},
        {"collection": "GOLD", "_id": "n", "date": ts(2024, 1, 1), "close": float("nan"), "high": 0.0},
        {"collection": "GOLD", "_id": "p", "date": ts(2024, 1, 1), "close": 0.0, "high": 1.0, "low": 2.0},
        {"collection": "GOLD", "_id": "h", "date": ts(2024, 1, 1), "close": 1.0, "high": 1.0, "low": 2.0},
        {"collection": "GOLD", "_id": "ok", "date": ts(2024, 1, 1), "close": None, "rate": -5.0},
        {"collection": "USD", "_id": "fx0", "date": ts(2024, 1, 1), "rate": 0.0},
        {"collection": "US_FED_RATE", "_id": "r0", "date": ts(2024, 1, 1), "rate": 0.0},
        {"collection": "US_FED_RATE", "_id": "r1", "date": ts(2024, 1, 1), "rate": -0.25},
    ]
    checked = validation.validate(observations(spark, docs), instruments(spark))
    got = {r._id: r.reason for r in checked.collect()}
    assert got == {"u": "unknown_collection", "d": "no_date", "n": "nan_value", "p": "non_positive_price",
                   "h": "high_below_low", "ok": None, "fx0": "non_positive_price", "r0": None,
                   "r1": "non_positive_price"}


def test_load_writes_partitions_by_category_and_year(spark):
    path = os.path.join(_new_dir(), "lake")
    out = lake.observation_load(spark, folder("odd"), path)
    assert out.count() == read_observations(spark, folder("odd")).dropDuplicates(["collection", "_id"]).count()
    parts = sorted(p for p in os.listdir(path) if p.startswith("category="))
    assert "category=exchange" in parts
    years = os.listdir(os.path.join(path, "category=exchange"))
    assert all(y.startswith("year=") for y in years)


def _split_source(spark, tables, pieces=4):
    """The observations of a folder written as several files, in file order."""
    src = os.path.join(_new_dir(), "incoming")
    obs = read_observations(spark, folder(tables)).withColumn("_n", F.monotonically_increasing_id())
    obs = obs.withColumn("_part", F.ntile(pieces).over(Window.orderBy("_n")))
    for p in range(1, pieces + 1):
        obs.where(F.col("_part") == p).drop("_n", "_part").coalesce(1).write.parquet(os.path.join(src, f"b{p}"))
    return src


def _arrive(src, names):
    """A stream folder holding only the given pieces so far (files are copied, never moved)."""
    dst = os.path.join(os.path.dirname(src), "stream")
    os.makedirs(dst, exist_ok=True)
    for name in names:
        piece = os.path.join(src, name)
        for f in os.listdir(piece):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(piece, f), os.path.join(dst, f"{name}-{f}"))
    return dst


def test_streams_survive_a_restart_and_equal_the_batch_jobs(spark):
    src = _split_source(spark, "odd")
    root = _new_dir()
    ck = {n: os.path.join(root, n, "checkpoint") for n in ("dedup", "daily", "latest", "valid")}
    out = {n: os.path.join(root, n, "out") for n in ck}
    reg = read_instruments(spark, folder("odd"))
    stream_dir = _arrive(src, ["b1", "b2"])
    jobs.dedup_stream_job(spark, stream_dir, out["dedup"], ck["dedup"])
    jobs.daily_latest_stream_job(spark, stream_dir, out["daily"], ck["daily"])
    jobs.latest_per_series_stream_job(spark, stream_dir, out["latest"], ck["latest"])
    jobs.validation_stream_job(spark, stream_dir, reg, out["valid"], ck["valid"])
    # The jobs stop, more files arrive, and the jobs restart from their checkpoints.
    _arrive(src, ["b3", "b4"])
    dedup = jobs.dedup_stream_job(spark, stream_dir, out["dedup"], ck["dedup"])
    day = jobs.daily_latest_stream_job(spark, stream_dir, out["daily"], ck["daily"])
    latest = jobs.latest_per_series_stream_job(spark, stream_dir, out["latest"], ck["latest"])
    quarantine = jobs.validation_stream_job(spark, stream_dir, reg, out["valid"], ck["valid"])

    obs = read_observations(spark, folder("odd"))
    distinct = obs.dropDuplicates(["collection", "_id"])
    assert dedup.count() == distinct.count()
    assert dedup.select("collection", "_id").distinct().count() == distinct.count()
    assert_same_rows(spark_rows(day), spark_rows(daily.daily_latest(obs)))
    want_latest = latest_documents(obs).select("series", "_id", "date", "close", "rate", "unit_name")
    assert_same_rows(spark_rows(latest), spark_rows(want_latest))
    want_q = lake.validated_documents(obs, reg).where(F.col("reason").isNotNull()).select("collection", "_id",
                                                                                           "reason")
    assert_same_rows(spark_rows(quarantine), spark_rows(want_q))


def test_snapshot_and_dashboard_streams_resume_and_equal_the_batch_jobs(spark):
    src = _split_source(spark, "odd", pieces=3)
    stream_dir = _arrive(src, ["b1", "b2"])
    cat = read_catalogue(spark, folder("odd"))
    snap_root, board_root = _new_dir(), _new_dir()
    jobs.snapshot_stream_job(spark, stream_dir, cat, snap_root)
    jobs.dashboard_stream_job(spark, stream_dir, cat, board_root)
    # The jobs stop, the last file arrives, and both resume from their checkpoints.
    _arrive(src, ["b3"])
    snap = jobs.snapshot_stream_job(spark, stream_dir, cat, snap_root)
    board = jobs.dashboard_stream_job(spark, stream_dir, cat, board_root)
    assert snap.collect() == dashboard.latest_snapshot(spark, folder("odd")).collect()
    assert_same_rows(spark_rows(board), spark_rows(dashboard.dashboard_table(spark, folder("odd"))))


def test_validation_splits_every_document_into_clean_or_quarantine(spark):
    root = os.path.join(_new_dir(), "validated")
    quarantine = lake.observation_validation(spark, folder("odd"), root)
    clean = lake.clean_of(spark, root)
    distinct = read_observations(spark, folder("odd")).dropDuplicates(["collection", "_id"])
    assert clean.count() + quarantine.count() == distinct.count()
    keys = clean.select("collection", "_id").union(quarantine.select("collection", "_id"))
    assert keys.distinct().count() == distinct.count()
    assert clean.where(F.col("date").isNull()).count() == 0


def test_a_batch_validated_again_adds_only_what_is_missing(spark):
    root = os.path.join(_new_dir(), "validated")
    docs = observations(spark, [{"collection": "GOLD", "_id": "a", "date": ts(2024, 1, 1), "close": 1.0},
                                {"collection": "GOLD", "_id": None, "date": None}, {"collection": None, "_id": "c"}])
    checked = validation.validate(docs, instruments(spark))
    lake.write_validated(checked.where("_id IS NULL"), root, 7)  # an attempt that wrote only some of its files
    for _ in range(2):
        assert lake.write_validated(checked, root, 7).count() == 2
        assert lake.clean_of(spark, root).count() == 1
    assert lake.write_validated(checked, root, 8).count() == 4


def test_the_newest_batch_is_published_once(spark):
    path = os.path.join(_new_dir(), "published")
    rows = [spark.createDataFrame([(n, [n])], "x int, xs array<int>") for n in range(3)]
    assert jobs.published(rows[0], path).collect() == rows[0].collect()
    for batch_id, result in [(0, rows[1]), (10, rows[2]), (10, rows[2]), (9, rows[1])]:
        jobs.publish(result, path, batch_id)
    os.makedirs(f"{path}/_temporary/0")  # what a writer that died leaves behind
    assert jobs.published(rows[0], path).collect() == rows[2].collect()


def test_latest_from_the_lake_equals_latest_from_the_documents(spark):
    path = os.path.join(_new_dir(), "lake")
    lake.observation_load(spark, folder("odd"), path)
    # The lake keeps only the fields of each shape, so the documents are compared by id.
    got = lake.latest_from_lake(spark, path).select("series", "_id", "date")
    want = latest_documents(read_observations(spark, folder("odd"))).select("series", "_id", "date")
    assert_same_rows(spark_rows(got), spark_rows(want))
    few = lake.latest_from_lake(spark, path, ["usd", "gold", "no_such_series"])
    assert sorted(r.series for r in few.collect()) == ["gold", "usd"]


def test_latest_from_the_lake_reads_the_newest_years_only(spark):
    path = os.path.join(_new_dir(), "lake")
    docs = [{"collection": "GOLD", "_id": "old", "date": ts(2020, 5, 1), "close": 1.0},
            {"collection": "GOLD", "_id": "new", "date": ts(2023, 5, 1), "close": 2.0},
            {"collection": "GOLD", "_id": "zz", "date": None, "close": 3.0},
            {"collection": "USD", "_id": "early", "date": ts(2021, 5, 1), "rate": 4.0},
            {"collection": "RICE", "_id": "a", "date": None}, {"collection": "RICE", "_id": "b", "date": None},
            {"collection": "NOPE", "_id": "u", "date": ts(2022, 5, 1)}]
    table = lake.lake_documents(observations(spark, docs), instruments(spark))
    write_partitioned(table, path, ("category", "year"), ("series", "date"))
    latest = lake.latest_from_lake(spark, path)
    assert {r.series: r._id for r in latest.collect()} == {"gold": "new", "usd": "early", "rice": "b", "nope": "u"}
    gold = lake.latest_from_lake(spark, path, ["gold"], ["commodities"])
    plan = gold._jdf.queryExecution().executedPlan().toString()
    filters = re.search(r"PartitionFilters: \[(.*?)\], PushedFilters", plan).group(1)
    assert "category" in filters and "2023" in filters and "2020" not in filters
    assert [r._id for r in gold.collect()] == ["new"]


def test_lake_without_documents_has_no_latest_ones(spark):
    path = os.path.join(_new_dir(), "lake")
    table = lake.lake_documents(observations(spark, []), instruments(spark))
    write_partitioned(table, path, ("category", "year"), ("series", "date"))
    assert lake.latest_from_lake(spark, path).collect() == []


def test_snapshot_from_the_lake_equals_the_latest_snapshot(spark):
    for tables in ("odd", "sf0.001"):
        got = dashboard.snapshot_from_lake(spark, folder(tables))
        want = dashboard.latest_snapshot(spark, folder(tables))
        assert got.schema == want.schema
        assert got.collect() == want.collect()

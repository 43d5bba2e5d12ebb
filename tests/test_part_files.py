"""Streams over a table of several part files, and empty tables."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from conftest import assert_same_rows, folder, spark_rows

from marketlake.plans import dashboard, documents, lake
from marketlake.schemas import OBSERVATION_SCHEMA
from marketlake.streaming import jobs


@pytest.fixture(scope="module")
def parted(spark, tmp_path_factory):
    """The odd tables with the observations as a folder of five part files."""
    out = str(tmp_path_factory.mktemp("parted"))
    for name in os.listdir(folder("odd")):
        if name != "observations.parquet":
            os.symlink(os.path.join(folder("odd"), name), os.path.join(out, name))
    spark.read.parquet(folder("odd") + "/observations.parquet").repartition(5).write.parquet(f"{out}/observations.parquet")
    return out


@pytest.mark.parametrize("stream, batch", [
    (jobs.daily_latest_stream, documents.daily_latest), (jobs.snapshot_stream, dashboard.latest_snapshot),
    (jobs.dashboard_stream, dashboard.dashboard_table), (jobs.validation_stream, lake.observation_validation)], ids=lambda f: f.__name__)
def test_streams_read_every_part_file(spark, parted, stream, batch):
    want = spark_rows(batch(spark, parted))
    assert want
    assert_same_rows(spark_rows(stream(spark, parted)), want)


def test_dedup_and_latest_streams_read_every_part_file(spark, parted):
    table = spark.read.parquet(f"{parted}/observations.parquet")
    assert jobs.dedup_stream(spark, parted).count() == table.select("collection", "_id").distinct().count()
    assert jobs.latest_per_series_stream(spark, parted).count() == documents.latest_per_series(spark, parted).count()


def test_an_empty_table_has_no_failing_documents(spark, tmp_path):
    empty = str(tmp_path)
    spark.createDataFrame([], OBSERVATION_SCHEMA).write.parquet(f"{empty}/observations.parquet")
    os.symlink(folder("odd") + "/instruments.parquet", f"{empty}/instruments.parquet")
    assert lake.observation_validation(spark, empty).count() == 0
    assert jobs.validation_stream(spark, empty).count() == 0


def test_without_documents_snapshot_and_dashboard_streams_equal_the_batch_jobs(spark, tmp_path):
    empty = str(tmp_path)
    spark.createDataFrame([], OBSERVATION_SCHEMA).write.parquet(f"{empty}/observations.parquet")
    os.symlink(folder("odd") + "/catalogue.parquet", f"{empty}/catalogue.parquet")
    assert jobs.snapshot_stream(spark, empty).collect() == dashboard.latest_snapshot(spark, empty).collect()
    assert_same_rows(spark_rows(jobs.dashboard_stream(spark, empty)), spark_rows(dashboard.dashboard_table(spark, empty)))


def test_the_streaming_module_imports_on_its_own():
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-c", "from marketlake.streaming import jobs"], cwd=root, check=True)

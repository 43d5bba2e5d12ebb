"""Shared fixtures: one local Spark session and helpers to compare a job with
a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest

from marketlake.session import local_session

TABLES = ("observations", "instruments", "catalogue", "exchange_daily", "stock_daily", "grains_daily",
          "commodities_daily", "commodities_index_daily", "interest_rate_daily")


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def folder(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="marketlake-tests-")
    session = local_session("marketlake-tests", cores=4, shuffle_partitions=4, checkpoint_dir=work)
    session.sparkContext.setCheckpointDir(work)
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")  # tests look for filters in whole plans
    yield session
    session.stop()


def duck(table_folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the folder's tables registered as views, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(table_folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _key(row):
    return tuple((x is None, str(x) if not isinstance(x, float) else f"{x:.6g}") for x in row)


def assert_same_rows(got, expected, rel=1e-9, abs_tol=1e-9):
    """Compare two lists of tuples as multisets, floats within a tolerance."""
    g = sorted([tuple(_norm(v) for v in r) for r in got], key=_key)
    e = sorted([tuple(_norm(v) for v in r) for r in expected], key=_key)
    assert len(g) == len(e), f"{len(g)} rows against {len(e)}"
    for rg, re_ in zip(g, e):
        assert len(rg) == len(re_)
        for a, b in zip(rg, re_):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None or a is b, (rg, re_)
                if a is not None:
                    assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol), (rg, re_)
            else:
                assert a == b, (rg, re_)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(table_folder: str, sql: str):
    return duck(table_folder).execute(sql).fetchall()

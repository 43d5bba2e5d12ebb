"""Physical plans: no cartesian products, no row-at-a-time Python UDFs, and
document scans read only the columns a job needs."""

from __future__ import annotations

import pytest

from marketlake.plans import dashboard, documents, statistics, studies

from conftest import folder

JOBS = [documents.typed_series_scan, documents.latest_per_series, documents.newest_rows_per_series,
        documents.trailing_year_observations, documents.daily_latest, documents.linear_fill_series,
        documents.price_text, documents.day_text, documents.number_text, dashboard.quote_projection,
        dashboard.latest_snapshot, dashboard.dashboard_table, dashboard.section_headers,
        dashboard.snapshot_as_of, dashboard.catalogue_coverage, dashboard.series_coverage,
        dashboard.approx_distinct_days, statistics.catalogue_correlation, statistics.all_pairs_correlation,
        statistics.series_summary, statistics.approx_series_quartiles, statistics.series_histograms,
        statistics.latest_as_of_each_day, statistics.year_study_from_observations, studies.trailing_window,
        studies.date_alignment, studies.recent_merge, studies.year_correlation, studies.recent_correlation,
        studies.line_series, studies.scatter_pairs, studies.histograms, studies.heatmap_cells]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_has_no_cartesian_product_or_row_udf(spark, job):
    plan = plan_text(job(spark, folder("sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, bad


def test_scans_are_pruned_and_filters_pushed(spark):
    plan = plan_text(documents.trailing_year_observations(spark, folder("sf0.001")))
    assert "GreaterThanOrEqual(date," in plan
    assert "ReadSchema: struct<collection:string,_id:string,date:timestamp,close:double,rate:double>" in plan
    plan = plan_text(documents.day_text(spark, folder("sf0.001")))
    assert "ReadSchema: struct<collection:string,_id:string,date:timestamp>" in plan


def test_latest_rows_are_cut_before_the_shuffle(spark):
    plan = plan_text(documents.latest_per_series(spark, folder("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_python_tasks_do_not_need_this_package_installed(tmp_path):
    """Python workers start without the package on their path (only the driver
    has it); the per-task correlation code must still run."""
    import os
    import subprocess
    import sys

    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    script = (
        "import sys; sys.path.insert(0, %r)\n"
        "from marketlake.session import local_session\n"
        "from marketlake.plans import statistics\n"
        "spark = local_session(cores=2, shuffle_partitions=2, checkpoint_dir=%r)\n"
        "print(statistics.all_pairs_correlation(spark, %r).count())\n"
    ) % (repo, str(tmp_path / "work"), folder("sf0.001"))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env, capture_output=True,
                          text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert int(done.stdout.strip().splitlines()[-1]) > 0

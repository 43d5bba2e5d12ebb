"""Run one job from the command line and store its result.

    python -m marketlake JOB FOLDER OUTPUT [--format parquet|csv|json] [--overwrite]
    spark-submit --py-files marketlake.zip marketlake/__main__.py JOB FOLDER OUTPUT

FOLDER holds the tables; OUTPUT receives the job's result. Without
``--overwrite`` an existing OUTPUT is an error. The session is taken from
``spark-submit`` when there is one, else a local session is started.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from pyspark.sql import SparkSession

from marketlake.plans import dashboard, documents, history, lake, nightly, statistics, studies
from marketlake.session import local_session
from marketlake.streaming import jobs as streams


def find_job(name: str):
    """The job function of this name. A dotted name gives its module below the package, such as ``llm.jobs.corpus_shards``."""
    module, _, function = name.rpartition(".")
    places = [importlib.import_module(f"marketlake.{module}")] if module else [dashboard, documents, history, lake, nightly, statistics, studies, streams]
    for place in places:
        job = getattr(place, function, None)
        if inspect.isfunction(job) and list(inspect.signature(job).parameters)[:2] == ["spark", "folder"]:
            return job
    raise argparse.ArgumentTypeError(f"no job named {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="marketlake", description="Run a market analytics job.")
    parser.add_argument("job", type=find_job, help="name of a job function")
    parser.add_argument("folder", help="folder holding <table>.parquet datasets")
    parser.add_argument("output", help="where the result is written")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv", "json"))
    parser.add_argument("--overwrite", action="store_true", help="replace an existing output")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or local_session()
    result = args.job(spark, args.folder)
    writer = result.write.mode("overwrite" if args.overwrite else "errorifexists")
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())

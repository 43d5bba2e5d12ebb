"""The command-line runner writes a job's result and refuses to overwrite."""

from __future__ import annotations

import os
import tempfile

import pytest

from marketlake.__main__ import main

from conftest import folder


def test_runner_writes_the_result_once(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "coverage")
    assert main(["catalogue_coverage", folder("sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() == 23
    with pytest.raises(Exception):
        main(["catalogue_coverage", folder("sf0.001"), out])
    assert main(["catalogue_coverage", folder("sf0.001"), out, "--overwrite", "--format", "json"]) == 0
    assert spark.read.json(out).count() == 23

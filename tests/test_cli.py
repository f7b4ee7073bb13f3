"""The command line runs named jobs and writes their results."""

import os
import tempfile

from playmart.__main__ import main
from playmart.jobs import JOBS
from tests.helpers import data_dir


def test_registry_holds_callables():
    assert len(JOBS) >= 70
    assert all(callable(f) for f in JOBS.values())


def test_cli_writes_a_job_result(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-", dir="/tmp"), "plays_per_day")
    assert main(["plays_per_day", data_dir("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() == JOBS["plays_per_day"](spark, data_dir("sf0.001")).count()


def test_cli_passes_parameters(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-", dir="/tmp"), "top")
    assert main(["top_played_songs", data_dir("sf0.001"), "--param", "k=3", "--output", out]) == 0
    assert spark.read.parquet(out).count() == 3

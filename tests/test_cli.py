"""The command-line runner."""

import contextlib
import io

from conftest import SF
from firmlens.__main__ import jobs, main
from firmlens.session import work_dir


def test_lists_jobs():
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        assert main(["--list"]) == 0
    names = buf.getvalue().split()
    assert "top_weighted" in names and names == sorted(jobs())


def test_runs_a_job_to_parquet(spark):
    out = work_dir(spark, "cli-test")
    assert main(["most_reviewed", SF, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 10

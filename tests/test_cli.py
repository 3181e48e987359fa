"""The command-line runner lists the jobs and runs one by name."""

from __future__ import annotations

import tempfile

from farebox.__main__ import main


def test_run_publishes_a_job_result(spark, sf_small, capsys):
    out = tempfile.mkdtemp(prefix="farebox-cli-")
    assert main(["run", "top_cabin_type", "--data", sf_small, "--out", out]) == 0
    path = capsys.readouterr().out.strip().splitlines()[0]
    assert spark.read.parquet(path).count() == 1
    assert main(["run", "no_such_job", "--data", sf_small]) == 2

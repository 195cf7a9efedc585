"""The command-line runner lists the jobs and writes a job's result."""

import os
import tempfile

from rivulet.__main__ import main
from rivulet.jobs import JOBS
from tests.helpers import tables_dir


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    printed = capsys.readouterr().out
    assert all(name in printed for name in JOBS)


def test_run_writes_the_result(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "top")
    assert main(["run", "top_words", "--tables", tables_dir("sf0.01"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 20

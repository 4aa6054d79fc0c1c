"""The command line runs a job, writes its result and reports a failed build."""

from __future__ import annotations

import os
import tempfile

from martkit.__main__ import main
from tests.conftest import data_dir


def test_cli_writes_result_and_exit_status(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "top")
    assert main(["top_skills_per_month", data_dir("sf0.001"), "--show", "0", "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    # The skills mart refuses posting dates that are missing, so the build fails.
    assert main(["full_warehouse_build", data_dir("sf0.001"), "--show", "0"]) == 1

"""The command-line runner."""

import tempfile

from starmetrics.__main__ import main
from starmetrics.jobs import available_jobs


def test_jobs_are_listed_and_run(spark, odd, capsys):
    jobs = available_jobs()
    for name in ["star_summary", "time_all_items", "info_columns", "build_star", "refresh_derived"]:
        assert name in jobs
    assert "sort_key_of" not in jobs and "load_model" not in jobs
    assert main(["list"]) == 0
    assert "hierarchy_rollup" in capsys.readouterr().out
    out = tempfile.mkdtemp(prefix="starmetrics-cli-") + "/summary"
    assert main(["run", "measure_sales", "--root", odd, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 3

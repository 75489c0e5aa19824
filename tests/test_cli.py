import os
import tempfile

from trendspark.__main__ import job_names, main


def test_every_job_is_listed():
    names = job_names()
    assert "crossover_summary" in names and "daily_signal_refresh" in names and "bar_upsert" in names
    assert len(names) >= 70


def test_writes_a_job_result(spark, data_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "events")
    assert main(["crossover_summary", os.path.join(data_dir, "sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0

"""The command line lists the jobs and writes a job's result."""

from __future__ import annotations

from skylark.__main__ import jobs, main


def test_runs_a_job(spark, small_tables, tmp_path):
    out = str(tmp_path / "out")
    assert main(["word_count", small_tables, out]) == 0
    assert spark.read.parquet(out).columns == ["word", "count"]

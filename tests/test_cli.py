"""The command line lists every job and runs one end to end."""

from __future__ import annotations

from pharmaflow import cli


def test_lists_jobs(capsys):
    assert cli.main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "opioid_rates" in names and "refill_cycles" in names and len(names) == len(cli.jobs())


def test_runs_a_job(spark, sf001, tmp_path):
    out = str(tmp_path / "rates")
    assert cli.main(["opioid_rates", sf001, out]) == 0
    rows = spark.read.parquet(out).collect()
    assert sorted(r.rate for r in rows) == ["cms", "dual_both", "dual_either", "va_only"]

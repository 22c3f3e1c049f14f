"""The command-line entry point."""

from __future__ import annotations

import pytest

from hourfold.__main__ import job_names, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "service_stats" in listed and listed == job_names()


def test_runs_a_job_to_parquet(spark, sf001, scratch):
    out = f"{scratch}/uptime"
    assert main(["uptime", sf001, "--as-of", "1780305630", "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["network", "service", "period", "uptime"]
    assert written.count() == spark.read.parquet(f"{sf001}/host_map.parquet").select("network", "service").distinct().count() * 4


def test_rejects_options_a_job_does_not_take(sf001):
    with pytest.raises(SystemExit):
        main(["key_catalog", sf001, "--as-of", "1"])

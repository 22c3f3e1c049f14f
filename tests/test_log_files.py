"""Importing log files from a folder.

The log lines below are made up for the test.
"""

from __future__ import annotations

from pathlib import Path

from hourfold.plans.jobs import import_lines
from hourfold.sources.logs import read_log_files
from hourfold.sources.store import read_raw

LINES = [
    'rpc.main.test - [28/Feb/2026:06:41:00 +0000] "GET /" 200 0 0.100',
    'rpc.main.test - [28/Feb/2026:06:41:00 +0000] "GET /" 503 0 0.200',
    "",
    'unknown.test - [28/Feb/2026:06:41:00 +0000] "GET /" 200 0 0.100',
    'rpc.main.test - [bad] "GET /" 200 0 0.100',
]


def test_files_import_like_a_line_table(spark, scratch):
    folder = Path(scratch) / "logs"
    folder.mkdir()
    (folder / "access.log-1").write_text("\n".join(LINES[:3]) + "\n")
    (folder / "access.log-2").write_text("\n".join(LINES[3:]) + "\n")
    lines = read_log_files(spark, str(folder))
    assert sorted(r.segment for r in lines.select("segment").distinct().collect()) == ["access.log-1", "access.log-2"]
    hosts = spark.createDataFrame([("rpc.main.test", "mainnet", "rpc")], "host string, network string, service string")
    counts = import_lines(lines, hosts, f"{scratch}/raw")
    assert (counts["total_lines"], counts["imported"], counts["skipped"]) == (5, 2, 2)
    events = read_raw(spark, f"{scratch}/raw").collect()
    assert sorted((e.ts, e.status) for e in events) == [(1772260860, 200), (1772260860, 503)]

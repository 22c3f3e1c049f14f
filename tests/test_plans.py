"""Plan shape: pushed-down time filters, a broadcast host join, a single
pass of the line pattern and no Python evaluation."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from hourfold.plans import jobs


def _explained(df) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain(extended=True)
    return text.getvalue()


def _physical(df) -> str:
    return _explained(df).split("== Physical Plan ==")[1]


def _optimized(df) -> str:
    return _explained(df).split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]


def test_import_broadcasts_the_host_map_and_parses_once(spark, sf001):
    from hourfold.operators import ingest
    from hourfold.sources.tables import TrafficTables

    tables = TrafficTables(spark, sf001)
    df = ingest.import_events(tables.access_lines(), tables.host_map())
    plan = _physical(df)
    assert "BroadcastHashJoin" in plan or "BroadcastNestedLoopJoin" in plan
    assert _optimized(df).count("regexp_replace") == 2  # the line and its time text


def test_compiled_import_is_small_enough_to_be_optimised(spark, sf001):
    """The JVM interprets methods above 8,000 bytes, which makes an import several times slower."""
    from hourfold.operators import ingest
    from hourfold.sources.tables import TrafficTables

    tables = TrafficTables(spark, sf001)
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # shows the code before the plan runs
    try:
        text = io.StringIO()
        with contextlib.redirect_stdout(text):
            ingest.import_events(tables.access_lines(), tables.host_map()).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", text.getvalue())]
    assert sizes and max(sizes) < 8000


def test_report_time_bounds_reach_the_scans(spark, sf001):
    df = jobs.service_stats_job(spark, sf001)
    plan = _physical(df)
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts," in plan
    assert "GreaterThanOrEqual(hour_ts," in plan


@pytest.mark.parametrize(
    "name",
    ["service_stats", "traffic_chart", "network_overview", "compaction_replay", "log_parse", "segment_summary", "status_board"],
)
def test_no_python_evaluation(spark, sf001, name):
    plan = _physical(getattr(jobs, f"{name}_job")(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan

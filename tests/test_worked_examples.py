"""Operators on a few literal rows with results worked out by hand."""

from __future__ import annotations

import pytest

from hourfold.model import HOURLY_SCHEMA, RAW_SCHEMA, Period, load_periods, select_keys
from hourfold.operators import ingest, rollup, stats
from hourfold.plans.jobs import import_into, replay_into

NOW = 1_772_240_400  # 2026-02-28 01:00 UTC
DAILY = [Period("daily", 86_400, 24)]


@pytest.fixture()
def raw(spark):
    rows = [
        ("n", "a", NOW, 200, 0.2),
        ("n", "a", NOW, 200, 0.2),
        ("n", "a", NOW - 59, 500, 0.4),
        ("n", "a", NOW - 60, None, None),
        ("n", "a", NOW - 61, 200, 0.8),
        ("n", "b", NOW - 7200, 200, None),
    ]
    return spark.createDataFrame(rows, RAW_SCHEMA)


@pytest.fixture()
def hourly(spark):
    rows = [
        ("n", "a", NOW - 3600, 100, 5, 0.1, 0.5),
        ("n", "a", NOW - 7200, 300, 0, 0.3, 0.0),
        ("n", "b", NOW - 864_000, 7, 1, 0.5, 0.1),
    ]
    return spark.createDataFrame(rows, HOURLY_SCHEMA)


@pytest.fixture()
def keys(spark):
    return spark.createDataFrame([("n", "a"), ("n", "b"), ("m", "c")], "network string, service string")


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_minute_counts(raw):
    found = _rows(rollup.minute_counts(raw), "service", "minute_ts", "request_count")
    assert found == [("a", NOW - 120, 1), ("a", NOW - 60, 2), ("a", NOW, 2), ("b", NOW - 7200, 1)]


def test_all_time_total(raw, hourly, keys):
    found = stats.all_time_total(raw, hourly, keys)
    assert _rows(found, "service", found.columns[-1]) == [("a", 405), ("b", 8), ("c", 0)]


def test_peak_merge_only_raises(raw, hourly):
    found = _rows(rollup.peak_merge(hourly, raw, NOW), "service", "hour_ts", "peak_rps")
    assert found == [
        ("a", NOW - 7200, 0.0),
        ("a", NOW - 3600, 0.5),
        ("b", NOW - 864_000, 0.1),
        ("b", NOW - 7200, 1 / 60),
    ]


def test_late_arrivals_know_whether_their_hour_is_stored(raw, hourly):
    found = _rows(rollup.late_arrivals(raw, hourly, NOW - 60), "service", "hour_ts", "late_events", "stored")
    assert found == [("a", NOW - 3600, 1, True), ("b", NOW - 7200, 1, False)]
    assert rollup.late_arrivals(raw, hourly, NOW - 90_000).count() == 0


def test_replay_keeps_each_remainder(spark, raw, hourly, scratch):
    cutoffs = [NOW - 60, NOW]
    replay_into(raw, hourly, cutoffs, f"{scratch}/replay")
    kept = spark.read.parquet(f"{scratch}/replay")
    for step, cutoff in enumerate(cutoffs, start=1):
        assert _rows(kept.where(f"step > {step}"), *raw.columns) == _rows(raw.where(f"ts >= {cutoff}"), *raw.columns)


def test_import_reports_its_counts(spark, scratch):
    # The log lines are made up for the test.
    good = 'h.test - [28/Feb/2026:00:00:05 +0000] "POST / HTTP/1.1" 200 10 0.050'
    lines = [("s", n, v) for n, v in enumerate([good, good, "", "nonsense", good.replace("h.test", "x.test")])]
    hosts = spark.createDataFrame([("h.test", "n", "a")], "host string, network string, service string")
    rows = import_into(spark.createDataFrame(lines, "segment string, line_no long, value string"), hosts, f"{scratch}/import")
    assert _rows(rows, "service", "ts") == [("a", NOW - 3595)] * 2
    report = spark.read.json(f"{scratch}/import/report").first().asDict()
    assert report == {"total_lines": 5, "imported": 2, "skipped": 2}


def test_hosts_match_exactly(spark):
    hosts = spark.createDataFrame([("h.test", "n", "a")], "host string, network string, service string")
    parsed = spark.createDataFrame([("h.test",), ("H.test",), ("h.test.",), (None,)], "host string")
    assert _rows(ingest.enrich_hosts(parsed, hosts), "host", "network", "service") == [("h.test", "n", "a")]


def test_any_number_of_periods(spark):
    rows = [(f"p{k}", 3600 * (k + 1), 1) for k in range(65)]
    assert len(load_periods(spark.createDataFrame(rows, "period string, period_seconds long, points int"))) == 65


def test_a_service_its_network_lacks_gives_no_keys(keys):
    assert select_keys(keys, "m", "a").count() == 0
    with pytest.raises(ValueError, match="unknown service"):
        select_keys(keys, "m", "nothing")


def test_current_rate_and_latency(raw, hourly, keys):
    current = stats.current_rate(raw, keys, NOW)
    latency = stats.period_latency(raw, hourly, keys, DAILY, NOW)
    assert {r.service: r[-1] for r in current.collect()} == {"a": 0.07, "b": 0.0, "c": 0.0}
    assert {r.service: tuple(r)[3:] for r in latency.collect()} == {"a": (0.2, 0.4), "b": (None, None), "c": (None, None)}

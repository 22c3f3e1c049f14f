"""Repairing stored hours from the logs, and forecasting; all rows are made up for the test."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from hourfold.model import HOURLY_SCHEMA, RAW_SCHEMA
from hourfold.operators.forecast import traffic_forecast
from hourfold.plans.repair import repair_into, repaired_hours
from hourfold.sources.store import TierStore

H = 1772236800  # 2026-02-28 00:00 UTC
HOUR = 3600


def _line(at, host="rpc.main.test", status=200):
    moment = datetime.datetime.fromtimestamp(H + at, datetime.UTC)
    return f'{host} - [{moment:%d/%b/%Y:%H:%M:%S} +0000] "GET / HTTP/1.1" {status} 10 0.500'


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_repair_rebuilds_covered_hours_only(spark, scratch):
    hosts = spark.createDataFrame([("rpc.main.test", "main", "rpc")], "host string, network string, service string")
    # Opened half a second after 00:00, so hour 0 is not whole; compacted up to 03:10, so hour 3 is not either.
    first = [_line(10), _line(HOUR), _line(HOUR + 59, status=502), _line(HOUR + 60), _line(3 * HOUR + 5)]
    files = {"a.log": first, "a.log.1": first, "b.log": [_line(2 * HOUR, host="gone.test")]}
    lines = spark.createDataFrame([(name, n, line) for name, held in files.items() for n, line in enumerate(held)], "segment string, line_no long, value string")
    windows = spark.createDataFrame([("a.log", H + 0.5, H + 9 * HOUR + 0.0), ("b.log", H + 9.0, H + 4.0 * HOUR)], "segment string, o double, r double")
    segments = windows.select("segment", F.timestamp_seconds("o").alias("opened_at"), F.timestamp_seconds("r").alias("rotated_at"))
    hourly = [
        ("main", "rpc", H - 30 * 86400, 8, 0, 0.1, 0.1), ("main", "rpc", H, 7, 1, 0.1, 0.1), ("main", "rpc", H + HOUR, 6, 2, 0.1, 0.1),
        ("main", "rpc", H + 2 * HOUR, 5, 0, None, 0.1), ("old", "rpc", H + HOUR, 4, 0, 0.1, 0.1),
    ]
    raw = [("main", "rpc", H + HOUR + 9, 200, 0.1), ("main", "rpc", H + HOUR + 9, 200, 0.1), ("main", "rpc", H + 3 * HOUR, 200, 0.1), ("old", "rpc", H + HOUR, 200, 0.1)]
    store = TierStore(spark, f"{scratch}/store")
    assert store.publish(1, spark.createDataFrame(raw, RAW_SCHEMA), spark.createDataFrame(hourly, HOURLY_SCHEMA))

    anew = ("main", "rpc", H + HOUR, 3, 1, 0.5, 2 / 60)
    kept = [hourly[0], hourly[1], hourly[4]]
    for removed in (2, 0):  # repairing again finds no raw rows and changes neither tier
        version = repair_into(store, lines, segments, hosts, H + 3 * HOUR + 600)
        assert _rows(store.read()[0]) == raw[2:]
        assert _rows(repaired_hours(store, version)) == sorted([*[(*row, False, 0) for row in kept], (*anew, True, removed)])
    untouched = "2026-01-29"
    assert store.day_folders(version)[untouched] == store.day_folders(1)[untouched]


def test_repair_without_log_files_changes_nothing(spark, scratch):
    store = TierStore(spark, f"{scratch}/store")
    hourly = [("main", "rpc", H, 7, 1, 0.1, 0.1)]
    store.publish(1, spark.createDataFrame([], RAW_SCHEMA), spark.createDataFrame(hourly, HOURLY_SCHEMA))
    lines = spark.createDataFrame([], "segment string, line_no long, value string")
    segments = spark.createDataFrame([], "segment string, opened_at timestamp, rotated_at timestamp")
    hosts = spark.createDataFrame([("h", "main", "rpc")], "host string, network string, service string")
    assert _rows(repaired_hours(store, repair_into(store, lines, segments, hosts, H))) == [(*hourly[0], False, 0)]


def test_forecast_is_the_usual_traffic_of_the_hour(spark):
    week = 7 * 24
    steady = [("n", "steady", H + h * HOUR, 10 + h % 24, 0, 0.1, 0.1) for h in range(-5 * week, 0)]
    # Twice the traffic in the last week: only the later forecast may know it.
    grown = [("n", "grown", H + h * HOUR, 20 if h >= -week else 10, 0, 0.1, 0.1) for h in range(-5 * week, 0)]
    young = [("n", "young", H - 3 * HOUR, 6, 0, 0.1, 0.1)]
    raw = [("n", "young", H - HOUR, 200, 0.1)] * 3 + [("n", "steady", H + 5, 200, 0.1)] * 99
    keys = spark.createDataFrame([("n", s) for s in ("steady", "grown", "young", "never")], "network string, service string")
    found = traffic_forecast(spark.createDataFrame(raw, RAW_SCHEMA), spark.createDataFrame(steady + grown + young, HOURLY_SCHEMA), keys, H + 700)
    rows = {(r.service, (r.hour_ts - H) // HOUR): (r.is_test, r.actual, r.forecast) for r in found.collect()}
    assert len(rows) == 4 * 2 * week == found.count()
    for h in range(-week, week):
        past = h < 0
        assert rows["steady", h] == (past, 10 + h % 24 if past else None, 10 + h % 24)
        assert rows["grown", h] == (past, 20 if past else None, 10 if past else 15)
        assert rows["never", h] == (past, 0 if past else None, 0)
    assert rows["young", -1] == (True, 3, 0) and rows["young", -2] == (True, 0, 0)
    assert [rows["young", h][2] for h in (0, 21, 22, 23)] == [pytest.approx(3), 6, 0, 3]

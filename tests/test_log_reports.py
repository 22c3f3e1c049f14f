"""Reports on clients, connections, gaps and log files, worked out by hand.

All log lines and client addresses are made up for the test.
"""

from __future__ import annotations

import datetime
import random

from pyspark.sql import functions as F

from hourfold.model import HOURLY_SCHEMA, RAW_SCHEMA, Period
from hourfold.operators import clients, concurrency, health, reconcile, segments
from hourfold.operators.ingest import import_events

H = 1772236800  # 2026-02-28 00:00 UTC
HOSTS = [("rpc.main.test", "mainnet", "rpc"), ("alias.main.test", "mainnet", "rpc"), ("ws.main.test", "mainnet", "wss"), ("ws2.main.test", "mainnet", "wss")]


def _hosts(spark):
    return spark.createDataFrame(HOSTS, "host string, network string, service string")


def _line(at, host="rpc.main.test", client="192.0.2.1", request="GET / HTTP/1.1", status=200, took="0.050"):
    moment = datetime.datetime.fromtimestamp(H + at, datetime.UTC)
    return f'{host} {client} [{moment:%d/%b/%Y:%H:%M:%S} +0000] "{request}" {status} 10 {took}'


def _lines(spark, files):
    rows = [(name, n, line) for name, lines in files.items() for n, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "segment string, line_no long, value string")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_most_connections_open_at_once(spark):
    lines = [
        _line(3610, "ws.main.test", took="20.9"),  # open from 00:59:50 to 01:00:10
        _line(3605, "ws2.main.test", took="5"),  # from 01:00:00 to 01:00:05
        _line(3605, "ws.main.test", took="."),  # only in second 01:00:05
        _line(4 * 3600, "ws.main.test", took="10800"),  # from 01:00:00 on, closed in the fourth hour
        _line(3700, "rpc.main.test", took="100"),
    ]
    found = concurrency.peak_connections(import_events(_lines(spark, {"a": lines}), _hosts(spark)))
    assert _rows(found) == [("mainnet", H + 3600, 3, 4, H + 3605), ("mainnet", H + 4 * 3600, 1, 1, H + 4 * 3600)]


def test_silent_hours_between_traffic(spark):
    hourly = [("n", "s", H, 5, 0, 0.1, 0.1), ("n", "s", H + 3600, 0, 0, 0.0, 0.0), ("n", "s", H + 3 * 3600, 1, 0, 0.1, 0.1), ("n", "gone", H, 1, 0, 0.1, 0.1), ("n", "gone", H + 9 * 3600, 1, 0, 0.1, 0.1), ("n", "t", H, 1, 0, 0.1, 0.1)]
    raw = [("n", "s", H + 4 * 3600 + 5, 200, 0.1), ("n", "s", H + 6 * 3600, 200, 0.1), ("n", "t", H + 3600 + 5, 200, 0.1)]
    keys = spark.createDataFrame([("n", "s"), ("n", "t")], "network string, service string")
    gaps = health.traffic_gaps(spark.createDataFrame(raw, RAW_SCHEMA), spark.createDataFrame(hourly, HOURLY_SCHEMA), keys)
    assert _rows(gaps) == [("n", "s", H + 3600, 2), ("n", "s", H + 5 * 3600, 1)]


def test_copied_and_late_log_files(spark):
    one = [_line(5), "", _line(9), "broken"]
    files = {
        "b.log.1": one, "b.log": one, "c.log": one[:3], "a.log": [one[2], "", one[0], "broken"],
        "d.log": [*one[:3], "Broken"], "z.log": one, "late.log": [_line(5), _line(8, "ws.main.test"), _line(3 * 3600)],
    }
    lines = _lines(spark, files).repartition(7)
    assert _rows(segments.duplicate_segments(lines, _hosts(spark))) == [("b.log.1", "b.log", 4, 2), ("z.log", "b.log", 4, 2)]

    arrivals = [("b.log", H + 7199), ("c.log", H + 7200), ("a.log", None), ("late.log", H + 4 * 3600), ("empty.log", H)]
    known = spark.createDataFrame(arrivals, "segment string, at long").select("segment", F.timestamp_seconds("at").alias("arrived_at"))
    assert sorted(map(tuple, segments.late_segment_impact(lines, known, _hosts(spark)).collect())) == [
        ("a.log", 2, None, None, None), ("b.log", 2, 0, 0, None), ("c.log", 2, 2, 1, H), ("empty.log", 0, 0, 0, None), ("late.log", 3, 2, 2, H),
    ]


def test_files_whose_fingerprints_collide_are_told_apart(spark, monkeypatch):
    monkeypatch.setattr(segments.F, "xxhash64", lambda *columns: F.lit(1).cast("long"))
    lines = _lines(spark, {"a": ["1"], "b": ["2"], "c": ["2"], "d": ["1"], "e": ["3"]})
    assert _rows(segments.copied_segments(lines)) == [("c", "b", 1), ("d", "a", 1)]


def test_response_times_rank_right(spark):
    rng = random.Random(1)
    times = [round(rng.expovariate(2), 3) for _ in range(30_000)]
    rows = [("n", "s", H + 5, 200, t) for t in times] + [("n", "s", H + 5, 200, None), ("n", "s", H - 1, 200, None), ("n", "s", H + 86400, 200, 0.7)]
    events = spark.createDataFrame(rows, RAW_SCHEMA).repartition(9)
    before, busy, after = _rows(health.latency_quantiles(events))
    assert before == ("n", "s", datetime.date(2026, 2, 27), 0, None, None, None, None)
    assert after == ("n", "s", datetime.date(2026, 3, 1), 1, 0.7, 0.7, 0.7, 0.7)
    assert busy[3] == 30_000 and busy[7] == max(times)
    for share, value in zip([0.5, 0.95, 0.99], busy[4:7]):
        assert value in times
        assert sum(t <= value for t in times) >= (share - 0.001) * len(times)
        assert sum(t < value for t in times) <= (share + 0.001) * len(times)


def test_busiest_and_active_clients(spark):
    day = 86400
    visits = {"192.0.2.1": [0, 0, day, 9 * day], "192.0.2.01": [0, 6 * day], "2001:db8::1": [7 * day, 7 * day + 5], "-": [3 * day]}
    lines = [_line(at, client=client, host=HOSTS[k % 2][0], status=500 if at == 0 else 200) for client, times in visits.items() for k, at in enumerate(times)]
    stored = _lines(spark, {"a": lines})
    top = [tuple(r)[2:] for r in clients.top_clients(stored, _hosts(spark), 2).orderBy("rank").collect()]
    assert top == [(1, "192.0.2.1", 4, 2), (2, "192.0.2.01", 2, 1)]
    active = [tuple(r)[3:] for r in clients.active_clients(stored, _hosts(spark)).orderBy("day").collect()]
    assert active == [(2, 2, 2), (1, 2, 0), (0, 2, 0), (0, 2, 0), (0, 2, 0), (0, 2, 0), (1, 2, 0), (1, 3, 1), (0, 2, 0), (1, 3, 0)]


def test_requests_by_route(spark):
    requests = {
        "GET /v1/epochs/17?x=/9 HTTP/1.1": "/v1/epochs/{id}", "GET /v1/epochs/18 HTTP/2.0": "/v1/epochs/{id}", "GET /1/2/3a/ HTTP/1.1": "/{id}/{id}/3a/",
        "get / HTTP/1.1": None, "GET  / HTTP/1.1": None, "GET /": None, "": None, "POST ?q HTTP/": "", "GET /a b HTTP/1.1": None,
    }
    lines = [_line(5, request=request, status=404 if "17" in request else 200, took="." if "18" in request else "0.5") for request in requests]
    found = {(r.method, r.route): tuple(r)[4:] for r in clients.route_stats(_lines(spark, {"a": lines}), _hosts(spark)).collect()}
    assert found == {
        ("GET", "/v1/epochs/{id}"): (2, 1, 0, 0.5, 0.5), ("GET", "/{id}/{id}/3a/"): (1, 0, 0, 0.5, 0.5),
        ("POST", ""): (1, 0, 0, 0.5, 0.5), ("-", "-"): (5, 0, 0, 2.5, 0.5),
    }


def test_hours_that_differ_from_the_logs(spark):
    events = spark.createDataFrame([("n", "s", H + k * 3600, 200, 0.1) for k in (0, 0, 1, 3)], RAW_SCHEMA)
    raw = spark.createDataFrame([("n", "s", H + 3 * 3600 + 3599, 200, 0.1), ("n", "s", H + 4 * 3600, 200, 0.1), ("n", "lost", H + 3600, 500, 0.1)], RAW_SCHEMA)
    hourly = [("n", "s", H - 3600, 9, 0, 0.1, 0.1), ("n", "s", H, 2, 0, 0.1, 0.1), ("n", "s", H + 3600, 2, 0, 0.1, 0.1)]
    found = reconcile.store_reconcile(events, raw, spark.createDataFrame(hourly, HOURLY_SCHEMA))
    assert _rows(found) == [("n", "lost", H + 3600, 0, 1), ("n", "s", H + 3600, 1, 2)]
    nothing = reconcile.store_reconcile(events.limit(0), raw, spark.createDataFrame(hourly, HOURLY_SCHEMA))
    assert nothing.count() == 0


def test_bad_hours_against_the_budget(spark):
    hourly = [("n", "s", H, 20, 1, 0.1, 0.1), ("n", "s", H + 3600, 20, 2, 0.1, 0.1), ("n", "s", H + 7200, 0, 0, 0.0, 0.0)]
    raw = [("n", "s", H + 3 * 3600, 500, 0.1), ("n", "s", H + 3 * 3600, None, 0.1)]
    keys = spark.createDataFrame([("n", "s"), ("n", "idle")], "network string, service string")
    periods = [Period("short", 7200, 2), Period("year", 31536000, 12)]
    found = health.error_budget(spark.createDataFrame(raw, RAW_SCHEMA), spark.createDataFrame(hourly, HOURLY_SCHEMA), keys, periods, H + 3 * 3600)
    assert {(r.service, r.period): (r.measured_hours, r.bad_hours, r.availability, round(r.budget_hours, 6), r.exhausted) for r in found.collect()} == {
        ("s", "short"): (2, 2, 0.0, 0.002, True), ("s", "year"): (3, 2, 1 / 3, 8.76, False),
        ("idle", "short"): (0, 0, None, 0.002, False), ("idle", "year"): (0, 0, None, 8.76, False),
    }

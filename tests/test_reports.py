"""Stats, overview and chart at the period and window boundaries.

Keys and traffic below are made up for the test.
"""

from __future__ import annotations

import calendar

from hourfold.model import DEFAULT_PERIODS, HOURLY_SCHEMA, RAW_SCHEMA
from hourfold.operators import chart, rollup, stats

T = 1772281830  # 2026-02-28 12:30:30, a Saturday
C = 1772278110  # 11:28:30

KEYS = [
    ("mainnet", "rpc"),
    ("mainnet", "wss"),
    ("mainnet", "validator_api"),
    ("testnet", "rpc"),
    ("testnet", "wss"),
    ("testnet", "validator_api"),
]


def _t(text: str) -> int:
    date, clock = text.split(" ")
    y, m, d = (int(x) for x in date.split("-"))
    hh, mm, ss = (int(x) for x in clock.split(":"))
    return calendar.timegm((y, m, d, hh, mm, ss))


# (key, time, copies, status, response_time)
TRAFFIC = [
    ("mainnet/rpc", "2025-01-15 08:00:00", 7, 200, 0.1),
    ("mainnet/rpc", "2026-02-27 12:45:00", 2, 200, 0.1),
    ("mainnet/rpc", "2026-02-27 13:00:00", 3, 499, 0.2),
    ("mainnet/rpc", "2026-02-28 09:10:05", 4, 500, 0.5),
    ("mainnet/rpc", "2026-02-28 09:11:00", 2, 200, 0.2),
    ("mainnet/rpc", "2026-02-28 11:28:29", 6, 200, 0.1),
    ("mainnet/rpc", "2026-02-28 11:28:30", 9, 200, 0.3),
    ("mainnet/rpc", "2026-02-28 11:30:30", 1, 503, 1.0),
    ("mainnet/rpc", "2026-02-28 12:29:29", 1, 200, 0.1),
    ("mainnet/rpc", "2026-02-28 12:29:30", 2, 200, 0.1),
    ("mainnet/rpc", "2026-02-28 12:30:30", 1, 200, 0.1),
    ("mainnet/rpc", "2026-02-28 12:30:31", 1, 200, 0.1),
    ("mainnet/wss", "2026-02-28 03:00:00", 1, 101, 3600.0),
    ("mainnet/wss", "2026-02-28 05:00:00", 1, 101, None),
    ("testnet/rpc", "2026-02-28 12:00:00", 1, 200, 0.1),
]


def _tiers(spark):
    rows = []
    for key, when, copies, status, rt in TRAFFIC:
        network, service = key.split("/")
        rows += [(network, service, _t(when), status, rt)] * copies
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    empty = spark.createDataFrame([], HOURLY_SCHEMA)
    return rollup.compact(raw, empty, C)


def test_overview_after_one_compaction(spark):
    raw, hourly = _tiers(spark)
    keys = spark.createDataFrame(KEYS, "network string, service string")
    result = stats.network_overview(raw, hourly, keys, list(DEFAULT_PERIODS), T)
    got = {(r.network, r.service, r.period): tuple(r)[3:] for r in result.collect()}
    assert len(got) == 24
    assert got[("mainnet", "rpc", "daily")] == (30, 5, 0.0003, 0.07, 0.1, "100.00%", 39)
    assert got[("mainnet", "rpc", "weekly")] == (32, 5, 0.0001, 0.07, 0.1, "100.00%", 39)
    assert got[("mainnet", "rpc", "monthly")] == (32, 5, 0.0, 0.07, 0.1, "100.00%", 39)
    assert got[("mainnet", "rpc", "total")] == (32, 5, 0.0, 0.07, 0.1, "100.00%", 39)
    assert got[("mainnet", "wss", "daily")] == (2, 0, 0.0, 0.0, 0.02, "66.67%", 2)
    assert got[("testnet", "rpc", "daily")] == (1, 0, 0.0, 0.0, 0.02, "100.00%", 1)
    for key in [("mainnet", "validator_api"), ("testnet", "wss"), ("testnet", "validator_api")]:
        assert got[key + ("daily",)] == (0, 0, 0.0, 0.0, 0.0, "N/A", 0)


def test_chart_for_all_periods(spark):
    raw, hourly = _tiers(spark)
    keys = spark.createDataFrame(KEYS[:1], "network string, service string")
    result = chart.traffic_chart(raw, hourly, keys, list(DEFAULT_PERIODS), T).collect()
    by_period = {}
    for r in result:
        by_period.setdefault(r.period, {})[r.bucket_index] = (r.bucket_start, r.time, r.total_requests)
    assert {p: len(v) for p, v in by_period.items()} == {"daily": 24, "weekly": 7, "monthly": 30, "total": 12}
    assert by_period["daily"][0][:2] == (_t("2026-02-27 13:00:00"), "13:00")
    nonzero = {p: {i: (v[1], v[2]) for i, v in b.items() if v[2]} for p, b in by_period.items()}
    assert nonzero["daily"] == {0: ("13:00", 3), 20: ("09:00", 6), 22: ("11:00", 7), 23: ("12:00", 4)}
    assert by_period["weekly"][0][0] == _t("2026-02-21 13:00:00")
    assert nonzero["weekly"] == {5: ("Thu", 2), 6: ("Fri", 20)}
    assert by_period["monthly"][0][0] == _t("2026-01-29 13:00:00")
    assert nonzero["monthly"] == {28: ("Feb 26", 2), 29: ("Feb 27", 20)}
    assert by_period["total"][0][0] == _t("2025-02-28 13:00:00")
    assert nonzero["total"] == {11: ("Jan 26", 22)}


def test_unknown_names_are_rejected(spark):
    raw, hourly = _tiers(spark)
    keys = spark.createDataFrame(KEYS, "network string, service string")
    for scope in ({"network": "devnet"}, {"service": "grpc"}, {"period": "yearly"}, {"network": "constructor"}):
        try:
            stats.service_stats(raw, hourly, keys, list(DEFAULT_PERIODS), T, **scope)
        except ValueError:
            continue
        raise AssertionError(f"accepted {scope}")
    one = stats.service_stats(raw, hourly, keys, list(DEFAULT_PERIODS), T, network="testnet", period="daily")
    assert one.count() == 3


def test_json_documents_carry_the_report_rows(spark):
    import json

    from hourfold.plans import reports

    raw, hourly = _tiers(spark)
    keys = spark.createDataFrame(KEYS, "network string, service string")
    periods = list(DEFAULT_PERIODS)
    report = stats.service_stats(raw, hourly, keys, periods, T)
    charts = chart.traffic_chart(raw, hourly, keys, periods, T)
    overview = stats.network_overview(raw, hourly, keys, periods, T)
    docs = reports.report_documents(report, charts, overview).collect()
    kinds = [d.kind for d in docs]
    assert kinds.count("stats") == 24 and kinds.count("chart") == 24 and kinds.count("overview") == 8
    by_key = {(d.kind, d.network, d.service, d.period): json.loads(d.doc) for d in docs}
    first = by_key[("stats", "mainnet", "rpc", "daily")]
    assert first == {
        "network": "mainnet", "service": "rpc", "period": "daily", "totalRequests": 30, "totalErrors": 5,
        "avgReqPerSec": 0.0003, "currentReqPerSec": 0.07, "peakReqPerSec": 0.1, "uptime": "100.00%",
    }
    daily = by_key[("chart", "mainnet", "rpc", "daily")]["data"]
    assert len(daily) == 24 and daily[0] == {"time": "13:00", "totalRequests": 3} and daily[-1]["totalRequests"] == 4
    services = by_key[("overview", "mainnet", None, "daily")]["services"]
    assert list(services) == ["rpc", "wss", "validator_api"]
    assert services["wss"] == {
        "stats": {"totalRequests": 2, "totalErrors": 0, "avgReqPerSec": 0.0, "currentReqPerSec": 0.0,
                  "peakReqPerSec": 0.02, "uptime": "66.67%"},
        "totalAllTime": 2,
    }

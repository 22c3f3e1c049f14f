"""Log lines: grammar, time text, outcomes and import counts.

Host names, addresses and requests below are made up for the test.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from hourfold.operators import ingest

HOSTS = [
    ("rpc.main.test", "mainnet", "rpc"),
    ("ws.main.test", "mainnet", "wss"),
    ("ws2.main.test", "mainnet", "wss"),
    ("api.main.test", "mainnet", "validator_api"),
    ("api2.main.test", "mainnet", "validator_api"),
    ("rpc.dev.test", "testnet", "rpc"),
    ("ws.dev.test", "testnet", "wss"),
    ("ws2.dev.test", "testnet", "wss"),
    ("api.dev.test", "testnet", "validator_api"),
]

LINE_1 = 'rpc.main.test 192.0.2.1 [28/Feb/2026:09:41:00 +0300] "POST / HTTP/2.0" 200 512 0.042'

# (line, outcome, ts, status, response_time)
CASES = [
    (LINE_1, "imported", 1772260860, 200, 0.042),
    (LINE_1, "imported", 1772260860, 200, 0.042),
    ('ws2.main.test 2001:db8::1 [1/Mar/2026:1:2:3 -0530] "GET / HTTP/1.1" 101 0 3600.000', "imported", 1772346723, 101, 3600.0),
    ('api.dev.test - [28/Feb/2026:09:41:00  +0300 x] "" 503 0 1.2.3 extra', "imported", 1772260860, 503, 1.2),
    ('rpc.dev.test - [28/Feb/2026:06:41:00 +0000] "GET /" 499 0 .', "imported", 1772260860, 499, None),
    ('RPC.main.test - [28/Feb/2026:06:41:00 +0000] "GET /" 200 0 0.1', "unknown_host", None, None, None),
    ('constructor - [28/Feb/2026:06:41:00 +0000] "GET /" 200 0 0.1', "unknown_host", None, None, None),
    ('rpc.main.test - [28/Feb/2026:06:41:00 +0000] "GET /" 200 - 0.1', "malformed", None, None, None),
    ('rpc.main.test - [28/Feb/2026:06:41:00 +0000] "GET /a"b" 200 0 0.1', "malformed", None, None, None),
    ('rpc.main.test - [yesterday] "GET /" 200 0 0.1', "bad_time", None, None, None),
    ('rpc.main.test - [28/Foo/2026:06:41:00 +0000] "GET /" 200 0 0.1', "bad_time", None, None, None),
    (" " + LINE_1, "malformed", None, None, None),
    ("", "blank", None, None, None),
    ("\t", "blank", None, None, None),
    ('rpc.main.test - [31/Feb/2026:06:41:00 +0000] "GET /" 200 0 0.1', "bad_time", None, None, None),
    ('rpc.main.test - [28/feb/2026:24:00:00 +0000] "GET /" 200 0 0.1', "bad_time", None, None, None),
    ('rpc.main.test - [28/MAY/2026:06:41:00 +0000] "GET /" 200 0 .5', "imported", 1779950460, 200, 0.5),
    ('rpc.main.test\t-\t[2026-05-30T10:00:00Z]\t"GET /"\t200\t0\t0.1', "bad_time", None, None, None),
]


def _lines(spark):
    rows = [("seg", i + 1, case[0]) for i, case in enumerate(CASES)]
    return spark.createDataFrame(rows, "segment string, line_no long, value string")


def _hosts(spark):
    return spark.createDataFrame(HOSTS, "host string, network string, service string")


def test_every_line_gets_its_outcome(spark):
    audited = ingest.audit_lines(_lines(spark), _hosts(spark)).orderBy("line_no").collect()
    assert [r.outcome for r in audited] == [c[1] for c in CASES]
    for row, case in zip(audited, CASES):
        assert (row.ts, row.status, row.response_time) == case[2:]
        if case[1] in ("imported", "bad_time"):
            assert row.network is not None
        else:
            assert row.network is None


def test_import_summary_counts_blank_lines_only_as_read(spark):
    summary = ingest.import_summary(ingest.audit_lines(_lines(spark), _hosts(spark))).first()
    outcomes = [c[1] for c in CASES]
    assert summary.total_lines == len(CASES)
    assert summary.imported == outcomes.count("imported")
    assert summary.skipped == len(CASES) - outcomes.count("imported") - outcomes.count("blank")


def test_import_counts_in_key_order(spark):
    counts = ingest.import_counts(ingest.audit_lines(_lines(spark), _hosts(spark))).collect()
    assert [(r.key, r.records) for r in counts] == [
        ("mainnet/rpc", 3),
        ("mainnet/wss", 1),
        ("testnet/rpc", 1),
        ("testnet/validator_api", 1),
    ]


def test_parse_keeps_grammar_lines_and_events_match_audit(spark):
    parsed = ingest.parse_lines(_lines(spark))
    fits = [c for c in CASES if c[1] not in ("blank", "malformed")]
    assert parsed.count() == len(fits)
    events = ingest.import_events(_lines(spark), _hosts(spark))
    assert events.count() == sum(1 for c in CASES if c[1] == "imported")
    assert events.filter(F.col("ts").isNull()).count() == 0


def test_unknown_hosts_are_listed_as_written(spark):
    unknown = {r.host: r for r in ingest.unknown_hosts(_lines(spark), _hosts(spark)).collect()}
    assert set(unknown) == {"RPC.main.test", "constructor"}
    assert unknown["constructor"].lines == 1
    assert unknown["constructor"].first_ts == 1772260860


def test_current_rate_series_counts_both_ends(spark):
    events = spark.createDataFrame(
        [("n", "s", 120), ("n", "s", 121), ("n", "s", 179), ("n", "s", 180)],
        "network string, service string, ts long",
    )
    rows = {r.minute_ts: r.current_req_per_sec for r in ingest.current_rate_series(events).collect()}
    # 120 counts at 120 and 180; 121 and 179 at 180; 180 at 180 and 240.
    assert rows == {120: 0.02, 180: 0.07, 240: 0.02}

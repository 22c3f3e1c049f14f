"""The incident list of a log stream; all log lines are made up for the test."""

from __future__ import annotations

import random

from hourfold.streaming.incidents import IncidentStore, day_incidents, joined_incidents, read_incidents
from hourfold.streaming.minutes import MINUTE_COUNTS_SCHEMA, minute_counts_batch

MIDNIGHT = 1772323200  # 2026-03-01 00:00 UTC


def _line(minute, status=500):
    day, clock = ("28/Feb", 1440 + minute) if minute < 0 else ("01/Mar", minute)
    return f'rpc.main.test - [{day}/2026:{clock // 60:02}:{clock % 60:02}:30 +0000] "POST / HTTP/1.1" {status} 10 0.050'


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_late_lines_join_split_and_remove_incidents(spark, scratch):
    hosts = spark.createDataFrame([("rpc.main.test", "main", "rpc")], "host string, network string, service string")
    process = minute_counts_batch(IncidentStore(spark, scratch), hosts)

    def after(batch, lines):
        frame = spark.createDataFrame([(line,) for line in lines], "value string")
        process(frame, batch)
        version = IncidentStore(spark, scratch).latest()
        process(frame, batch)  # a replayed batch changes nothing
        assert IncidentStore(spark, scratch).latest() == version
        return [(start - MIDNIGHT, end - MIDNIGHT, *rest) for _, _, start, end, *rest in _rows(read_incidents(spark, scratch))]

    assert _rows(read_incidents(spark, scratch)) == []
    # Two errors before midnight and two after, six minutes apart: too few each.
    assert after(0, [_line(-3), _line(-3), _line(3), _line(3), _line(-2, 200), _line(2, 200)]) == []
    # A bad minute between joins them, over midnight and with the good requests inside.
    assert after(1, [_line(0)]) == [(-180, 240, 3, 7, 5)]
    # Nineteen good requests leave 5% errors in that minute, which is not bad, and the incident falls apart.
    assert after(2, [_line(0, 200)] * 19) == []
    assert after(3, [_line(0), _line(4), _line(10)]) == [(-180, 300, 4, 28, 7)]


def test_incidents_equal_a_plain_pass_over_all_minutes(spark):
    rng = random.Random(4)
    minutes = {m: (n := rng.choice([1, 19, 20, 21, 40]), min(n, rng.choice([0, 0, 0, 0, 1, 2]))) for m in range(-1500, 1500) if rng.random() < 0.6}
    expected, run = [], []
    for m in [*sorted(m for m, (n, e) in minutes.items() if e * 20 > n), 10**9]:
        if run and m - run[-1] > 5:
            inside = [minutes[k] for k in range(run[0], run[-1] + 1) if k in minutes]
            if sum(e for _, e in inside) >= 3:
                expected.append(("n", "s", MIDNIGHT + run[0] * 60, MIDNIGHT + run[-1] * 60 + 60, len(run), sum(n for n, _ in inside), sum(e for _, e in inside)))
            run = []
        run.append(m)
    rows = [("n", "s", MIDNIGHT + m * 60, n, e) for m, (n, e) in minutes.items()]
    found = joined_incidents(day_incidents(spark.createDataFrame(rows, MINUTE_COUNTS_SCHEMA)))
    assert len(expected) > 20 and _rows(found) == expected

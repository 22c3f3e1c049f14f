"""Hourly rollups: merge rule, compaction invariants and replayed slicing."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from hourfold.model import HOURLY_COLUMNS, HOURLY_SCHEMA, RAW_SCHEMA
from hourfold.operators import rollup

H = 1772276400  # an hour start


def _hourly(spark, rows):
    return spark.createDataFrame(rows, HOURLY_SCHEMA)


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def _tuples(df):
    return sorted(tuple(r) for r in df.select(*HOURLY_COLUMNS).collect())


def test_merge_cases(spark):
    stored = _hourly(
        spark,
        [
            ("a", "both", H, 30, 2, 0.25, 0.2),
            ("a", "untouched", H, 6, 0, 0.5, 0.1),
            ("a", "null_mean", H, 6, 0, None, 0.1),
            ("a", "split", H, 6, 0, 0.5, 0.1),
        ],
    )
    delta = _hourly(
        spark,
        [
            ("a", "both", H, 10, 1, 0.75, 0.1),
            ("a", "new", H, 6, 0, 0.5, 0.1),
            ("a", "null_mean", H, 12, 0, 0.5, 0.2),
            ("a", "split", H, 9, 0, 0.5, 0.15),
        ],
    )
    merged = {r.service: tuple(r)[3:] for r in rollup.merge_rollups(stored, delta).collect()}
    assert merged == {
        "both": (40, 3, 0.375, 0.2),
        "new": (6, 0, 0.5, 0.1),
        "untouched": (6, 0, 0.5, 0.1),
        "null_mean": (18, 0, None, 0.2),
        "split": (15, 0, 0.5, 0.15),
    }


def test_peak_backfill_is_idempotent(spark):
    rows = _hourly(spark, [("a", "b", H, 7200, 0, 0.5, 0.0), ("a", "c", H, 0, 0, 0.0, 0.0), ("a", "d", H, 60, 0, 0.5, 0.5)])
    once = rollup.peak_backfill(rows)
    assert {r.service: r.peak_rps for r in once.collect()} == {"b": 2.0, "c": 0.0, "d": 0.5}
    assert _tuples(rollup.peak_backfill(once)) == _tuples(once)


def _random_raw(spark, seed=3, n=3000):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        key = rng.choice(["rpc", "wss", "validator_api"])
        ts = H - 4 * 3600 + int(rng.triangular(0, 6 * 3600, 5 * 3600))
        status = rng.choice([200, 200, 200, 499, 500, 503, None])
        rt = rng.choice([None, round(rng.random(), 3)])
        rows.append(("mainnet", key, ts, status, rt))
    rows += rows[:50]  # identical rows are separate requests
    return _raw(spark, rows)


def test_compaction_keeps_totals_and_is_idempotent(spark):
    raw = _random_raw(spark)
    stored = _hourly(spark, [("mainnet", "rpc", H - 4 * 3600, 10, 1, 0.2, 0.05)])
    cutoff = H - 1234
    new_raw, hourly = rollup.compact(raw, stored, cutoff)
    total_before = raw.count() + 10
    total_after = new_raw.count() + hourly.agg(F.sum("request_count")).first()[0]
    assert total_before == total_after
    again_raw, again_hourly = rollup.compact(new_raw, hourly, cutoff)
    assert _tuples(again_hourly) == _tuples(hourly)
    assert again_raw.count() == new_raw.count()


def test_replay_equals_repeated_compaction(spark):
    raw = _random_raw(spark, seed=11)
    stored = _hourly(spark, [("mainnet", "wss", H - 3600, 5, 0, None, 0.0)])
    base = H - 3 * 3600 + 17
    cutoffs = [base + 300 * k for k in range(1, 13)]
    _, replayed = rollup.compaction_replay(raw, stored, cutoffs)
    step_raw, step_hourly = raw, stored
    for cutoff in cutoffs:
        step_raw, step_hourly = rollup.compact(step_raw, step_hourly, cutoff)
    got, want = _tuples(replayed), _tuples(step_hourly)
    assert [g[:5] for g in got] == [w[:5] for w in want]
    for g, w in zip(got, want):
        assert (g[5] is None) == (w[5] is None)
        if g[5] is not None:
            assert abs(g[5] - w[5]) < 1e-12
        assert g[6] == w[6]
    _, single = rollup.compact(raw, stored, cutoffs[-1])
    one_pass = {r[:3]: r for r in _tuples(single)}
    for row in got:
        assert row[3] == one_pass[row[:3]][3]
        assert row[6] <= one_pass[row[:3]][6]


def test_late_arrivals_flag_stored_hours(spark):
    raw = _raw(spark, [("n", "s", H + 10, 200, 0.1), ("n", "s", H + 20, 200, 0.1), ("n", "s", H - 100, 500, None), ("n", "s", H + 7200, 200, 0.1)])
    stored = _hourly(spark, [("n", "s", H, 3, 0, 0.1, 0.05)])
    rows = {r.hour_ts: (r.late_events, r.stored) for r in rollup.late_arrivals(raw, stored, H + 3600).collect()}
    assert rows == {H: (2, True), H - 3600: (1, False)}


def test_replay_job_equals_twelve_compactions_of_the_store(spark, sf001):
    from hourfold.plans import jobs
    from hourfold.sources.tables import TrafficTables

    tables = TrafficTables(spark, sf001)
    replayed = _tuples(jobs.compaction_replay_job(spark, sf001))
    step_raw, step_hourly = tables.raw(), tables.hourly()
    for k in range(1, 13):
        step_raw, step_hourly = rollup.compact(step_raw, step_hourly, jobs.STORE_CUTOFF + 300 * k)
    stepped = _tuples(step_hourly)
    assert [r[:5] for r in replayed] == [r[:5] for r in stepped]
    for a, b in zip(replayed, stepped):
        assert (a[5] is None) == (b[5] is None) and (a[5] is None or abs(a[5] - b[5]) <= 1e-9 * max(1.0, abs(b[5])))
        assert a[6] == b[6]

"""Ingest lag quantiles against exact ranks, on the stored segment list."""

from __future__ import annotations

import math

from hourfold.plans import jobs
from hourfold.sources.tables import TrafficTables


def test_lag_quantiles_are_observed_lags_within_one_percent_of_rank(spark, sf001):
    result = {r.server: r for r in jobs.segment_lag_job(spark, sf001).collect()}
    segments = TrafficTables(spark, sf001).log_segments().toPandas()
    for server, rows in segments.groupby("server"):
        got = result[server]
        lags = sorted(((rows.arrived_at - rows.rotated_at).dt.total_seconds()).dropna().tolist())
        assert got.segments == len(rows)
        assert got.unknown == int(rows.arrived_at.isna().sum())
        if not lags:
            assert got.lag_p50 is None and got.lag_max is None
            continue
        assert math.isclose(got.lag_max, lags[-1], abs_tol=1e-6)
        for q, value in ((0.5, got.lag_p50), (0.95, got.lag_p95)):
            exact_rank = max(1, math.ceil(q * len(lags)))
            ranks = [i + 1 for i, lag in enumerate(lags) if math.isclose(lag, value, abs_tol=1e-6)]
            assert ranks, (server, q, value)
            assert min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * len(lags))

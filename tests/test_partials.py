"""A raw tier kept as per-second partials gives the same answers as rows."""

from __future__ import annotations

import pytest

from compare import differences, rows_of
from hourfold.model import load_periods
from hourfold.operators import chart, health, rollup, stats
from hourfold.operators.tiers import second_partials
from hourfold.plans.jobs import STORE_AS_OF, STORE_CUTOFF
from hourfold.sources.tables import TrafficTables


def _reports(raw, hourly, keys, periods):
    return {
        "service_stats": stats.service_stats(raw, hourly, keys, periods, STORE_AS_OF),
        "network_overview": stats.network_overview(raw, hourly, keys, periods, STORE_AS_OF),
        "period_latency": stats.period_latency(raw, hourly, keys, periods, STORE_AS_OF),
        "current_rate": stats.current_rate(raw, keys, STORE_AS_OF),
        "all_time_total": stats.all_time_total(raw, hourly, keys),
        "traffic_chart": chart.traffic_chart(raw, hourly, keys, periods, STORE_AS_OF),
        "compact": rollup.compact(raw, hourly, STORE_CUTOFF)[1],
        "minute_counts": rollup.minute_counts(raw),
        "late_arrivals": rollup.late_arrivals(raw, hourly, STORE_CUTOFF),
        "latency_trend": health.latency_trend(raw, hourly, keys, periods[0], STORE_AS_OF),
    }


@pytest.mark.parametrize("name", ["service_stats", "network_overview", "period_latency", "current_rate",
                                  "all_time_total", "traffic_chart", "compact", "minute_counts",
                                  "late_arrivals", "latency_trend"])
def test_partials_answer_like_rows(spark, sf001, name):
    tables = TrafficTables(spark, sf001)
    raw, hourly, keys = tables.raw(), tables.hourly(), tables.keys()
    periods = load_periods(tables.periods())
    from_rows = _reports(raw, hourly, keys, periods)[name]
    from_partials = _reports(second_partials(raw), hourly, keys, periods)[name]
    columns = from_rows.columns
    assert from_partials.columns == columns
    assert differences(rows_of(from_partials.toPandas(), columns), rows_of(from_rows.toPandas(), columns)) == []

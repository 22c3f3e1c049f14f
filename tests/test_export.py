"""The JSON export job returns exactly the documents it wrote."""

from __future__ import annotations

import json

from hourfold.model import load_periods
from hourfold.operators import chart, stats
from hourfold.plans import jobs, reports
from hourfold.sources.tables import TrafficTables


def _normal(rows):
    return sorted((r.kind, r.network, r.service, r.period, json.dumps(json.loads(r.doc))) for r in rows)


def test_exported_documents_read_back(spark, sf001):
    written = jobs.report_export_job(spark, sf001)
    assert written.columns == ["kind", "network", "service", "period", "doc"]
    t = TrafficTables(spark, sf001)
    raw, hourly, keys, periods = t.raw(), t.hourly(), t.keys(), load_periods(t.periods())
    computed = reports.report_documents(
        stats.service_stats(raw, hourly, keys, periods, jobs.STORE_AS_OF),
        chart.traffic_chart(raw, hourly, keys, periods, jobs.STORE_AS_OF),
        stats.network_overview(raw, hourly, keys, periods, jobs.STORE_AS_OF),
    )
    assert _normal(written.collect()) == _normal(computed.collect())

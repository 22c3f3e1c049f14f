"""Reference SQL (DuckDB) of the chart queries."""

from hourfold.operators.sql_fragments import STORED_CTE, chart_select

TRAFFIC_CHART_SQL = f"""WITH {STORED_CTE}, {chart_select("request_log", "stored", "{as_of}")}"""

BUCKET_TOTALS_SQL = f"""WITH {STORED_CTE}, {chart_select("request_log", "stored", "{as_of}", gap_fill=False)}"""

CHART_SPINE_SQL = f"""WITH c AS ({TRAFFIC_CHART_SQL}),
w AS (
  SELECT period, CASE WHEN period_seconds <= 86400 THEN 3600
    ELSE greatest(3600, (period_seconds // points) - ((period_seconds // points) % 3600)) END AS width
  FROM periods
)
SELECT c.network, c.service, c.period, c.bucket_index, c.bucket_start, c.bucket_start + w.width AS bucket_end, c.time
FROM c JOIN w USING (period)"""

"""Reference SQL (DuckDB) of the rollup queries."""

from hourfold.operators.sql_fragments import STORED_CTE, hour_rollup_ctes, merge_ctes

MINUTE_COUNTS_SQL = """
SELECT network, service, ts - (ts % 60) AS minute_ts, CAST(count(*) AS BIGINT) AS request_count
FROM request_log GROUP BY ALL"""

HOURLY_ROLLUP_SQL = f"""WITH {hour_rollup_ctes("request_log", "{cutoff}")}
SELECT network, service, hour_ts, request_count, error_count, avg_response_time FROM delta"""

HOURLY_PEAK_SQL = f"""WITH {hour_rollup_ctes("request_log", "{cutoff}")}
SELECT network, service, hour_ts, peak_rps FROM delta"""

RAW_RETENTION_SQL = """
SELECT network, service, ts, status, response_time FROM request_log WHERE ts >= {cutoff}"""

REQUEST_APPEND_SQL = """
SELECT network, service, ts, status, response_time FROM request_log"""

ROLLUP_UPGRADE_SQL = f"""WITH {STORED_CTE}
SELECT * FROM stored"""

PEAK_BACKFILL_SQL = f"""WITH {STORED_CTE}
SELECT network, service, hour_ts, request_count, error_count, avg_response_time,
  CASE WHEN peak_rps = 0 AND request_count > 0 THEN request_count / CAST(3600 AS DOUBLE) ELSE peak_rps END AS peak_rps
FROM stored"""

COMPACT_SQL = f"""WITH {STORED_CTE}, {hour_rollup_ctes("request_log", "{cutoff}")}, {merge_ctes("stored", "delta")}
SELECT network, service, hour_ts, request_count, error_count, avg_response_time, peak_rps FROM merged"""

ROLLUP_MERGE_SQL = f"""WITH {STORED_CTE}, {hour_rollup_ctes("request_log", "{cutoff}")}, {merge_ctes("stored", "delta")}
SELECT network, service, hour_ts, request_count, error_count, avg_response_time FROM merged"""

PEAK_MERGE_SQL = f"""WITH {STORED_CTE}, {hour_rollup_ctes("request_log", "{cutoff}")}
SELECT network, service, hour_ts, max(peak_rps) AS peak_rps FROM (
  SELECT network, service, hour_ts, peak_rps FROM stored
  UNION ALL SELECT network, service, hour_ts, peak_rps FROM delta
) GROUP BY ALL"""

LATE_ARRIVALS_SQL = f"""WITH {STORED_CTE},
late AS (
  SELECT network, service, ts - (ts % 3600) AS hour_ts, CAST(count(*) AS BIGINT) AS late_events
  FROM request_log WHERE ts < {{cutoff}} GROUP BY ALL
)
SELECT l.network, l.service, l.hour_ts, l.late_events,
  EXISTS (SELECT 1 FROM stored s WHERE s.network = l.network AND s.service = l.service AND s.hour_ts = l.hour_ts) AS stored
FROM late l"""

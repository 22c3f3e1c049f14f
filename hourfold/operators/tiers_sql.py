"""Reference SQL (DuckDB) of the tier queries."""

TIER_UNION_SQL = """
SELECT network, service, 'raw' AS tier, ts AS t, CAST(1 AS BIGINT) AS requests,
  CAST(CASE WHEN status >= 500 THEN 1 ELSE 0 END AS BIGINT) AS errors, response_time AS rt,
  CAST(NULL AS DOUBLE) AS peak_rps
FROM request_log
UNION ALL
SELECT network, service, 'hourly', hour_ts, request_count, error_count, avg_response_time, peak_rps FROM hourly_stats
UNION ALL
SELECT network, service, 'hourly', hour_ts, request_count, error_count, avg_response_time, CAST(0 AS DOUBLE)
FROM rollup_legacy"""

PERIOD_SLICE_SQL = f"""WITH u AS ({TIER_UNION_SQL})
SELECT p.period, u.tier, u.network, u.service, u.t, u.requests, u.errors
FROM u JOIN periods p ON u.t >= {{as_of}} - p.period_seconds"""

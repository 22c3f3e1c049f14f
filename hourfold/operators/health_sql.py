"""Reference SQL (DuckDB) of the health reports."""

from hourfold.operators.sql_fragments import AUDIT_CTES, EVENTS_CTE, STORED_CTE
from hourfold.operators.stats_sql import SERVICE_STATS_SQL

STALE_KEYS_SQL = f"""WITH {STORED_CTE},
keys AS (SELECT DISTINCT network, service FROM host_map),
r AS (SELECT network, service, max(ts) AS last_raw FROM request_log WHERE ts <= {{as_of}} GROUP BY ALL),
h AS (
  SELECT network, service, max(least(hour_ts + 3599, {{as_of}})) AS last_hourly
  FROM stored WHERE request_count > 0 AND hour_ts <= {{as_of}} GROUP BY ALL
)
SELECT k.network, k.service, greatest(r.last_raw, h.last_hourly) AS last_seen,
  {{as_of}} - greatest(r.last_raw, h.last_hourly) AS idle_seconds,
  coalesce({{as_of}} - greatest(r.last_raw, h.last_hourly) > 86400, true) AS stale
FROM keys k LEFT JOIN r USING (network, service) LEFT JOIN h USING (network, service)"""

LATENCY_TREND_SQL = f"""WITH {STORED_CTE},
keys AS (SELECT DISTINCT network, service FROM host_map),
parts AS (
  SELECT network, service, hour_ts, request_count AS requests, avg_response_time * request_count AS rt_sum,
    CASE WHEN avg_response_time IS NOT NULL THEN request_count ELSE 0 END AS rt_n
  FROM stored WHERE hour_ts >= {{as_of}} - 86400
  UNION ALL
  SELECT network, service, ts - (ts % 3600), 1, response_time, CASE WHEN response_time IS NOT NULL THEN 1 ELSE 0 END
  FROM request_log WHERE ts >= {{as_of}} - 86400
)
SELECT p.network, p.service, 'daily' AS period, p.hour_ts, CAST(sum(p.requests) AS BIGINT) AS requests,
  CASE WHEN sum(p.rt_n) > 0 THEN sum(p.rt_sum) / sum(p.rt_n) END AS avg_response_time
FROM parts p SEMI JOIN keys k ON k.network = p.network AND k.service = p.service
GROUP BY p.network, p.service, p.hour_ts"""

STATUS_MIX_SQL = f"""WITH {AUDIT_CTES}, {EVENTS_CTE}
SELECT network, service, ts - (ts % 86400) AS day_ts,
  CASE WHEN status IS NULL THEN 'none' WHEN status BETWEEN 100 AND 599 THEN CAST(status // 100 AS VARCHAR) || 'xx'
       ELSE 'other' END AS status_class,
  CAST(count(*) AS BIGINT) AS requests
FROM events GROUP BY ALL"""

TRAFFIC_GAPS_SQL = f"""WITH {STORED_CTE},
keys AS (SELECT DISTINCT network, service FROM host_map),
busy AS (
  SELECT network, service, hour_ts FROM stored WHERE request_count > 0
  UNION
  SELECT network, service, ts - (ts % 3600) FROM request_log
),
following AS (SELECT *, lead(hour_ts) OVER (PARTITION BY network, service ORDER BY hour_ts) AS next_ts FROM busy)
SELECT f.network, f.service, f.hour_ts + 3600 AS gap_start, CAST((f.next_ts - f.hour_ts) // 3600 - 1 AS BIGINT) AS silent_hours
FROM following f JOIN keys k ON k.network = f.network AND k.service = f.service WHERE f.next_ts > f.hour_ts + 3600"""

ERROR_BUDGET_SQL = f"""WITH {STORED_CTE},
keys AS (SELECT DISTINCT network, service FROM host_map),
hours AS (
  SELECT network, service, hour_ts, sum(n) AS n, sum(e) AS e FROM (
    SELECT network, service, hour_ts, request_count AS n, error_count AS e FROM stored
    UNION ALL SELECT network, service, ts - (ts % 3600), 1, CASE WHEN status >= 500 THEN 1 ELSE 0 END FROM request_log
  ) GROUP BY ALL HAVING sum(n) > 0
),
counted AS (
  SELECT k.network, k.service, p.period, p.period_seconds,
    count(h.n) AS measured, count(CASE WHEN h.e * 20 > h.n THEN 1 END) AS bad
  FROM keys k CROSS JOIN periods p LEFT JOIN hours h
    ON h.network = k.network AND h.service = k.service AND h.hour_ts >= {{as_of}} - p.period_seconds
  GROUP BY ALL
),
s AS ({SERVICE_STATS_SQL})
SELECT c.network, c.service, c.period, measured AS measured_hours, bad AS bad_hours,
  CASE WHEN measured > 0 THEN (measured - bad) / CAST(measured AS DOUBLE) END AS availability,
  0.001 * period_seconds / 3600 AS budget_hours, bad > 0.001 * period_seconds / 3600 AS exhausted, s.uptime
FROM counted c JOIN s ON s.network = c.network AND s.service = c.service AND s.period = c.period"""

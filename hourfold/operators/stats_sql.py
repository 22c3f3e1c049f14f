"""Reference SQL (DuckDB) of the period reports."""

from hourfold.operators.sql_fragments import STORED_CTE, stats_select

SERVICE_STATS_SQL = f"""WITH {STORED_CTE}, {stats_select("request_log", "stored", "{as_of}")}"""

NETWORK_OVERVIEW_SQL = f"""WITH {STORED_CTE}, {stats_select("request_log", "stored", "{as_of}", extra_all_time=True)}"""

PERIOD_TOTALS_SQL = f"""WITH s AS ({SERVICE_STATS_SQL})
SELECT network, service, period, total_requests, total_errors FROM s"""

AVG_RATE_SQL = f"""WITH s AS ({SERVICE_STATS_SQL})
SELECT network, service, period, avg_req_per_sec FROM s"""

PEAK_RATE_SQL = f"""WITH s AS ({SERVICE_STATS_SQL})
SELECT network, service, period, peak_req_per_sec FROM s"""

UPTIME_SQL = f"""WITH s AS ({SERVICE_STATS_SQL})
SELECT network, service, period, uptime FROM s"""

CURRENT_RATE_SQL = f"""WITH s AS ({SERVICE_STATS_SQL})
SELECT DISTINCT network, service, current_req_per_sec FROM s"""

ALL_TIME_TOTAL_SQL = f"""WITH {STORED_CTE},
keys AS (SELECT DISTINCT network, service FROM host_map),
r AS (SELECT network, service, count(*) AS n FROM request_log GROUP BY ALL),
h AS (SELECT network, service, sum(request_count) AS n FROM stored GROUP BY ALL)
SELECT k.network, k.service, CAST(coalesce(r.n, 0) + coalesce(h.n, 0) AS BIGINT) AS total_all_time
FROM keys k LEFT JOIN r USING (network, service) LEFT JOIN h USING (network, service)"""

PERIOD_LATENCY_SQL = f"""WITH {STORED_CTE},
keys AS (SELECT DISTINCT network, service FROM host_map),
kp AS (SELECT k.network, k.service, p.period, p.period_seconds AS p FROM keys k CROSS JOIN periods p),
h AS (
  SELECT kp.network, kp.service, kp.period, avg(s.avg_response_time) AS hourly_avg_rt
  FROM kp JOIN stored s ON s.network = kp.network AND s.service = kp.service AND s.hour_ts >= {{as_of}} - kp.p
  GROUP BY ALL
),
r AS (
  SELECT kp.network, kp.service, kp.period, avg(r.response_time) AS raw_avg_rt
  FROM kp JOIN request_log r ON r.network = kp.network AND r.service = kp.service AND r.ts >= {{as_of}} - kp.p
  GROUP BY ALL
)
SELECT kp.network, kp.service, kp.period, h.hourly_avg_rt, r.raw_avg_rt
FROM kp LEFT JOIN h USING (network, service, period) LEFT JOIN r USING (network, service, period)"""

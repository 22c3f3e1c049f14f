"""Reference SQL (DuckDB) of the reports on clients, connections and log files."""

from hourfold.operators.sql_fragments import AUDIT_CTES, EVENTS_CTE, STORED_CTE

# Imported events with their line's file, client and request.
LINES_CTE = r"""
requests AS (
  SELECT a.segment, h_network AS network, h_service AS service, event_ts AS ts, status, response_time,
    regexp_extract(l.value, '^\S+\s+(\S+)', 1) AS client,
    regexp_extract(l.value, '^\S+\s+\S+\s+\[[^\]]+\]\s+"([^"]*)"', 1) AS request
  FROM audit a JOIN access_lines l ON l.segment = a.segment AND l.line_no = a.line_no WHERE outcome = 'imported'
)"""

TOP_CLIENTS_SQL = f"""WITH {AUDIT_CTES}, {LINES_CTE},
counted AS (
  SELECT network, service, client, count(*) AS requests, count(CASE WHEN status >= 500 THEN 1 END) AS errors
  FROM requests WHERE client <> '-' GROUP BY ALL
)
SELECT network, service, CAST(row_number() OVER (PARTITION BY network, service ORDER BY requests DESC, client) AS INTEGER) AS rank,
  client, requests, errors
FROM counted QUALIFY rank <= 10"""

ACTIVE_CLIENTS_SQL = f"""WITH {AUDIT_CTES}, {LINES_CTE},
visits AS (SELECT DISTINCT network, service, client, ts // 86400 AS day FROM requests WHERE client <> '-'),
ends AS (SELECT network, service, min(day) AS first, max(day) AS last FROM visits GROUP BY ALL),
days AS (SELECT network, service, unnest(range(first, last + 1)) AS day FROM ends),
firsts AS (SELECT network, service, client, min(day) AS day FROM visits GROUP BY ALL)
SELECT d.network, d.service, CAST(DATE '1970-01-01' + CAST(d.day AS INTEGER) AS DATE) AS day,
  count(DISTINCT CASE WHEN v.day = d.day THEN v.client END) AS active, count(DISTINCT v.client) AS active_7d,
  (SELECT count(*) FROM firsts f WHERE f.network = d.network AND f.service = d.service AND f.day = d.day) AS new_clients
FROM days d LEFT JOIN visits v ON v.network = d.network AND v.service = d.service AND v.day BETWEEN d.day - 6 AND d.day
GROUP BY d.network, d.service, d.day"""

ROUTE_STATS_SQL = rf"""WITH {AUDIT_CTES}, {LINES_CTE},
parts AS (SELECT *, string_split(request, ' ') AS p FROM requests),
routed AS (
  SELECT *, len(p) = 3 AND p[2] <> '' AND regexp_full_match(p[1], '[A-Z]+') AND starts_with(p[3], 'HTTP/') AS fits FROM parts
),
named AS (
  SELECT network, service, status, response_time, CASE WHEN fits THEN p[1] ELSE '-' END AS method,
    CASE WHEN fits THEN array_to_string(list_transform(string_split(string_split(p[2], '?')[1], '/'),
      lambda x: CASE WHEN regexp_full_match(x, '[0-9]+') THEN '{{id}}' ELSE x END), '/') ELSE '-' END AS route
  FROM routed
)
SELECT network, service, method, route, count(*) AS requests,
  count(CASE WHEN status BETWEEN 400 AND 499 THEN 1 END) AS client_errors, count(CASE WHEN status >= 500 THEN 1 END) AS errors,
  coalesce(sum(response_time), 0) AS total_seconds, avg(response_time) AS avg_response_time
FROM named GROUP BY ALL"""

WSS_CONCURRENCY_SQL = f"""WITH {AUDIT_CTES}, {EVENTS_CTE},
open AS (SELECT network, ts, ts - CAST(floor(coalesce(response_time, 0)) AS BIGINT) AS since FROM events WHERE service = 'wss'),
closings AS (SELECT network, ts - (ts % 3600) AS hour_ts, count(*) AS closed FROM open GROUP BY ALL),
moments AS (SELECT network, hour_ts, hour_ts AS at FROM closings UNION SELECT network, since - (since % 3600), since FROM open),
counted AS (
  SELECT m.network, m.hour_ts, m.at, count(*) AS n
  FROM moments m JOIN open o ON o.network = m.network AND m.at BETWEEN o.since AND o.ts GROUP BY ALL
)
SELECT c.network, c.hour_ts, c.closed, max(n) AS peak_open, arg_max(m.at, n * 100000 - (m.at - m.hour_ts)) AS peak_ts
FROM closings c JOIN counted m ON m.network = c.network AND m.hour_ts = c.hour_ts GROUP BY ALL"""

# Every file with the smallest name among files that hold the same lines.
NAMED_CTE = """
whole AS (SELECT segment, count(*) AS total_lines, list(value ORDER BY line_no) AS lines, list(line_no ORDER BY line_no) AS numbers FROM access_lines GROUP BY ALL),
named AS (SELECT *, min(segment) OVER (PARTITION BY lines, numbers) AS copy_of FROM whole)"""

DUPLICATE_SEGMENTS_SQL = f"""WITH {AUDIT_CTES}, {NAMED_CTE},
imported AS (SELECT segment, count(CASE WHEN outcome = 'imported' THEN 1 END) AS n FROM audit GROUP BY ALL)
SELECT segment, copy_of, total_lines, n AS extra_requests FROM named JOIN imported USING (segment) WHERE segment <> copy_of"""

LATE_SEGMENT_IMPACT_SQL = f"""WITH {AUDIT_CTES}, {LINES_CTE},
hours AS (SELECT segment, network, service, ts - (ts % 3600) AS hour_ts FROM requests),
judged AS (
  SELECT s.segment, s.arrived_at, h.network, h.service, h.hour_ts, h.hour_ts + 7200 <= epoch(s.arrived_at) AS late
  FROM log_segments s LEFT JOIN hours h ON h.segment = s.segment
)
SELECT segment, count(hour_ts) AS imported_lines,
  CASE WHEN arrived_at IS NOT NULL THEN count(CASE WHEN late THEN 1 END) END AS late_lines,
  CASE WHEN arrived_at IS NOT NULL THEN count(DISTINCT CASE WHEN late THEN (network, service, hour_ts) END) END AS merged_hours,
  min(CASE WHEN late THEN hour_ts END) AS oldest_hour_ts
FROM judged GROUP BY segment, arrived_at"""

STORE_RECONCILE_SQL = f"""WITH {AUDIT_CTES}, {EVENTS_CTE}, {STORED_CTE},
logged AS (SELECT network, service, ts - (ts % 3600) AS hour_ts, count(*) AS n FROM events GROUP BY ALL),
kept AS (
  SELECT network, service, hour_ts, sum(n) AS n FROM (
    SELECT network, service, hour_ts, request_count AS n FROM stored
    UNION ALL SELECT network, service, ts - (ts % 3600), 1 FROM request_log
  ) WHERE hour_ts BETWEEN (SELECT min(hour_ts) FROM logged) AND (SELECT max(hour_ts) FROM logged) GROUP BY ALL
)
SELECT network, service, hour_ts, CAST(coalesce(l.n, 0) AS BIGINT) AS logged_requests, CAST(coalesce(k.n, 0) AS BIGINT) AS stored_requests
FROM logged l FULL JOIN kept k USING (network, service, hour_ts) WHERE coalesce(l.n, 0) <> coalesce(k.n, 0)"""

STORE_REPAIR_SQL = f"""WITH {AUDIT_CTES}, {LINES_CTE}, {NAMED_CTE}, {STORED_CTE},
bounds AS (
  SELECT CAST(ceil(epoch(min(opened_at)) / 3600) * 3600 AS BIGINT) AS since,
    CAST(floor(least(epoch(max(rotated_at)), {{cutoff}}) / 3600) * 3600 AS BIGINT) AS until FROM log_segments
),
minutes AS (
  SELECT network, service, ts // 60 AS minute, count(*) AS n, count(CASE WHEN status >= 500 THEN 1 END) AS e,
    sum(response_time) AS rt, count(response_time) AS timed
  FROM requests, bounds
  WHERE ts >= since AND ts < until AND segment NOT IN (SELECT segment FROM named WHERE segment <> copy_of) GROUP BY ALL
),
anew AS (
  SELECT network, service, minute // 60 * 3600 AS hour_ts, CAST(sum(n) AS BIGINT) AS request_count, CAST(sum(e) AS BIGINT) AS error_count,
    sum(rt) / nullif(sum(timed), 0) AS avg_response_time, max(n) / 60 AS peak_rps
  FROM minutes GROUP BY ALL
),
gone AS (SELECT network, service, ts - (ts % 3600) AS hour_ts, count(*) AS n FROM request_log GROUP BY ALL)
SELECT a.*, true AS rebuilt, coalesce(g.n, 0) AS raw_removed FROM anew a LEFT JOIN gone g USING (network, service, hour_ts)
UNION ALL
SELECT s.*, false, 0 FROM stored s, bounds
WHERE coalesce(s.hour_ts < since OR s.hour_ts >= until, true)
  OR NOT EXISTS (SELECT 1 FROM host_map h WHERE h.network = s.network AND h.service = s.service)"""

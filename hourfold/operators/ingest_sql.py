"""Reference SQL (DuckDB) of the import queries."""

from hourfold.operators.sql_fragments import AUDIT_CTES, EVENTS_CTE, rate

LOG_PARSE_SQL = f"""WITH {AUDIT_CTES}
SELECT segment, line_no, host, time_text, status, response_time FROM audit WHERE fits"""

LOG_EVENT_TIME_SQL = f"""WITH {AUDIT_CTES}
SELECT segment, line_no, time_text, event_ts AS ts FROM audit WHERE fits"""

LOG_LINE_AUDIT_SQL = f"""WITH {AUDIT_CTES}
SELECT segment, line_no, outcome,
  CASE WHEN outcome IN ('bad_time', 'imported') THEN h_network END AS network,
  CASE WHEN outcome IN ('bad_time', 'imported') THEN h_service END AS service,
  CASE WHEN outcome = 'imported' THEN event_ts END AS ts
FROM audit"""

HOST_ENRICH_SQL = f"""WITH {AUDIT_CTES}
SELECT segment, line_no, host, h_network AS network, h_service AS service
FROM audit WHERE fits AND h_network IS NOT NULL"""

IMPORT_SUMMARY_SQL = f"""WITH {AUDIT_CTES}
SELECT CAST(count(*) AS BIGINT) AS total_lines,
  CAST(count(CASE WHEN outcome = 'imported' THEN 1 END) AS BIGINT) AS imported,
  CAST(count(CASE WHEN outcome IN ('malformed', 'unknown_host', 'bad_time') THEN 1 END) AS BIGINT) AS skipped
FROM audit"""

IMPORT_COUNTS_SQL = f"""WITH {AUDIT_CTES}
SELECT h_network || '/' || h_service AS key, CAST(count(*) AS BIGINT) AS records
FROM audit WHERE outcome = 'imported' GROUP BY 1 ORDER BY 1"""

UNKNOWN_HOSTS_SQL = f"""WITH {AUDIT_CTES}
SELECT host, CAST(count(*) AS BIGINT) AS lines, min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM audit WHERE fits AND h_network IS NULL GROUP BY host"""

SEGMENT_SUMMARY_SQL = f"""WITH {AUDIT_CTES},
per AS (
  SELECT a.segment, count(*) AS total_lines,
    count(CASE WHEN outcome = 'imported' THEN 1 END) AS imported,
    count(CASE WHEN outcome IN ('malformed', 'unknown_host', 'bad_time') THEN 1 END) AS skipped,
    count(CASE WHEN outcome = 'blank' THEN 1 END) AS blank,
    min(CASE WHEN outcome = 'imported' THEN event_ts END) AS min_ts,
    max(CASE WHEN outcome = 'imported' THEN event_ts END) AS max_ts,
    count(CASE WHEN outcome = 'imported' AND event_ts < CAST(floor(epoch(s.opened_at)) AS BIGINT) THEN 1 END) AS late_lines
  FROM audit a LEFT JOIN log_segments s ON s.segment = a.segment
  GROUP BY a.segment
)
SELECT s.segment,
  CAST(coalesce(total_lines, 0) AS BIGINT) AS total_lines, CAST(coalesce(imported, 0) AS BIGINT) AS imported,
  CAST(coalesce(skipped, 0) AS BIGINT) AS skipped, CAST(coalesce(blank, 0) AS BIGINT) AS blank,
  min_ts, max_ts, CAST(coalesce(late_lines, 0) AS BIGINT) AS late_lines
FROM log_segments s LEFT JOIN per USING (segment)"""

LOG_IMPORT_SQL = f"""WITH {AUDIT_CTES}, {EVENTS_CTE}
SELECT network, service, ts, status, response_time FROM events"""

CURRENT_RATE_SERIES_SQL = f"""WITH {AUDIT_CTES}, {EVENTS_CTE},
boundaries AS (
  SELECT network, service, ts + ((60 - ts % 60) % 60) AS minute_ts FROM events
  UNION ALL
  SELECT network, service, ts + 60 FROM events WHERE ts % 60 = 0
)
SELECT network, service, minute_ts, {rate("count(*) / CAST(60 AS DOUBLE)")} AS current_req_per_sec
FROM boundaries GROUP BY network, service, minute_ts"""

"""Reference SQL (DuckDB) of the end-to-end jobs: tiers built from log lines."""

from hourfold.operators.sql_fragments import AUDIT_CTES, EVENTS_CTE, chart_select, hour_rollup_ctes, stats_select

# Both tiers as a backfill builds them from access_lines at {cutoff}:
# ``built`` (hourly) and ``log_raw`` (raw).
_BACKFILL_CTES = f"""{AUDIT_CTES}, {EVENTS_CTE}, {hour_rollup_ctes("events", "{cutoff}", "built")},
log_raw AS (SELECT * FROM events WHERE ts >= {{cutoff}})"""

IMPORT_BACKFILL_SQL = f"""WITH {_BACKFILL_CTES}
SELECT network, service, hour_ts, request_count, error_count, avg_response_time, peak_rps FROM built"""

LOG_SERVICE_STATS_SQL = f"""WITH {_BACKFILL_CTES}, {stats_select("log_raw", "built", "{as_of}")}"""

LOG_TRAFFIC_CHART_SQL = f"""WITH {_BACKFILL_CTES}, {chart_select("log_raw", "built", "{as_of}")}"""

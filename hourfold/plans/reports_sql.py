"""Reference SQL (DuckDB) of the status board."""

from hourfold.operators.sql_fragments import STORED_CTE, fixed, stats_select


def _trimmed(x: str) -> str:
    units = f"CAST(round({fixed(x, 3)} * 1000) AS BIGINT)"
    return (
        f"(CASE WHEN {units} % 1000 = 0 THEN format('{{:,}}', {units} // 1000) "
        f"ELSE format('{{:,}}', {units} // 1000) || '.' || rtrim(lpad(CAST({units} % 1000 AS VARCHAR), 3, '0'), '0') END)"
    )


def _compact(x: str) -> str:
    def scaled(divisor: str, suffix: str) -> str:
        return f"printf('%.2f', {fixed(f'{x} / CAST({divisor} AS DOUBLE)', 2)}) || '{suffix}'"

    return f"""(CASE WHEN {x} IS NULL THEN NULL
  WHEN {x} >= 1e9 THEN {scaled('1000000000', 'B')}
  WHEN {x} >= 1e6 THEN {scaled('1000000', 'M')}
  WHEN {x} >= 1e3 THEN {scaled('1000', 'K')}
  ELSE {_trimmed(x)} END)"""


STATUS_BOARD_SQL = f"""WITH st AS (WITH {STORED_CTE}, {stats_select("request_log", "stored", "{as_of}")}),
ep AS (SELECT DISTINCT network, service, url, label FROM endpoints)
SELECT st.network, st.service, st.period, ep.url, ep.label,
  CASE st.period WHEN 'daily' THEN 'Last 24 Hours' WHEN 'weekly' THEN 'Last 7 Days'
    WHEN 'monthly' THEN 'Last 30 Days' WHEN 'total' THEN 'All Time' END AS title,
  format('{{:,}}', st.total_requests) AS total_requests_text,
  {_compact("st.avg_req_per_sec")} AS avg_text,
  {_compact("st.current_req_per_sec")} AS current_text,
  {_compact("st.peak_req_per_sec")} AS peak_text,
  st.uptime AS uptime_text
FROM st LEFT JOIN ep USING (network, service)"""

"""DuckDB SQL fragments shared by the reference SQL of the queries.

The reference SQL states what each query returns in another engine, as a
check on the Spark plans.  It is written the plain way: joins per period,
per-bucket range conditions, one scan per figure.
"""

from __future__ import annotations

# The line grammar as an RE2 pattern; groups: host, client, time, request,
# status, bytes, response time.
GRAMMAR_RE = r'^(\S+)\s+(\S+)\s+\[([^\]]+)\]\s+"([^"]*)"\s+(\d+)\s+(\d+)\s+([\d.]+)'
# Time text: day, month, year, hour, minute, second, sign, offset hh, mm.
TIME_RE = r"(\d+)/(\w+)/(\d+):(\d+):(\d+):(\d+)\s+([+-])(\d\d)(\d\d)"
# What a real time has: a year of four digits, other numbers of at most two.
TIME_DIGITS_RE = r"^\d\d?/\w+/\d{4}:\d\d?:\d\d?:\d\d?\s"
DECIMAL_PREFIX_RE = r"^(\d+\.?\d*|\.\d+)"


def fixed(x: str, digits: int) -> str:
    """SQL for ``x`` rounded half up on its exact binary value."""
    s = f"CAST({10 ** digits} AS DOUBLE)"
    v = f"CAST(({x}) AS DOUBLE)"
    p = f"({v} * {s})"
    c = f"({v} * CAST(134217729 AS DOUBLE))"
    hi = f"({c} - ({c} - {v}))"
    err = f"(({hi} * {s} - {p}) + ({v} - {hi}) * {s})"
    frac = f"({p} - floor({p}))"
    return f"((floor({p}) + CASE WHEN {frac} > 0.5 OR ({frac} = 0.5 AND {err} >= 0) THEN 1 ELSE 0 END) / {s})"


def rate(x: str) -> str:
    v = f"CAST(({x}) AS DOUBLE)"
    return f"(CASE WHEN {v} = 0 THEN CAST(0 AS DOUBLE) WHEN {v} < 0.01 THEN {fixed(v, 4)} ELSE {fixed(v, 2)} END)"


# Every access line with its outcome, host key and event time.  The CTE
# chain ends in ``audit``.
AUDIT_CTES = rf"""
lines AS (
  SELECT segment, line_no, value,
         coalesce(regexp_matches(value, '^\s*$'), true) AS blank,
         coalesce(regexp_matches(value, '{GRAMMAR_RE}'), false) AS fits
  FROM access_lines
),
fields AS (
  SELECT *,
    CASE WHEN fits THEN regexp_extract(value, '{GRAMMAR_RE}', 1) END AS host,
    CASE WHEN fits THEN regexp_extract(value, '{GRAMMAR_RE}', 3) END AS time_text,
    CASE WHEN fits THEN TRY_CAST(regexp_extract(value, '{GRAMMAR_RE}', 5) AS INTEGER) END AS status,
    CASE WHEN fits THEN TRY_CAST(NULLIF(regexp_extract(regexp_extract(value, '{GRAMMAR_RE}', 7),
         '{DECIMAL_PREFIX_RE}', 1), '') AS DOUBLE) END AS response_time
  FROM lines
),
time_parts AS (
  SELECT *,
    TRY_CAST(regexp_extract(time_text, '{TIME_RE}', 1) AS BIGINT) AS t_day,
    CASE lower(regexp_extract(time_text, '{TIME_RE}', 2))
      WHEN 'jan' THEN 1 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'apr' THEN 4
      WHEN 'may' THEN 5 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'aug' THEN 8
      WHEN 'sep' THEN 9 WHEN 'oct' THEN 10 WHEN 'nov' THEN 11 WHEN 'dec' THEN 12 END AS t_month,
    TRY_CAST(regexp_extract(time_text, '{TIME_RE}', 3) AS BIGINT) AS t_year,
    TRY_CAST(regexp_extract(time_text, '{TIME_RE}', 4) AS BIGINT) AS t_hour,
    TRY_CAST(regexp_extract(time_text, '{TIME_RE}', 5) AS BIGINT) AS t_minute,
    TRY_CAST(regexp_extract(time_text, '{TIME_RE}', 6) AS BIGINT) AS t_second,
    regexp_extract(time_text, '{TIME_RE}', 7) AS t_sign,
    TRY_CAST(regexp_extract(time_text, '{TIME_RE}', 8) AS BIGINT) AS t_oh,
    TRY_CAST(regexp_extract(time_text, '{TIME_RE}', 9) AS BIGINT) AS t_om
  FROM fields
),
timed AS (
  SELECT *,
    CASE WHEN regexp_matches(regexp_extract(time_text, '{TIME_RE}'), '{TIME_DIGITS_RE}')
              AND t_month IS NOT NULL AND t_day BETWEEN 1 AND 31
              AND t_hour < 24 AND t_minute < 60 AND t_second < 60 AND t_oh < 24 AND t_om < 60
         THEN CAST(epoch(try_strptime(printf('%04d-%02d-%02d', t_year, t_month, t_day), '%Y-%m-%d')) AS BIGINT)
              + t_hour * 3600 + t_minute * 60 + t_second
              - (CASE WHEN t_sign = '-' THEN -1 ELSE 1 END) * (t_oh * 3600 + t_om * 60)
    END AS ts
  FROM time_parts
),
audit AS (
  SELECT t.segment, t.line_no, t.blank, t.fits, t.host, t.time_text, t.status, t.response_time, t.ts AS event_ts,
         h.network AS h_network, h.service AS h_service,
         CASE WHEN t.blank THEN 'blank'
              WHEN NOT t.fits THEN 'malformed'
              WHEN h.host IS NULL THEN 'unknown_host'
              WHEN t.ts IS NULL THEN 'bad_time'
              ELSE 'imported' END AS outcome
  FROM timed t LEFT JOIN host_map h ON t.host = h.host
)"""

# Imported request events of all access lines (needs AUDIT_CTES).
EVENTS_CTE = """
events AS (
  SELECT h_network AS network, h_service AS service, event_ts AS ts, status, response_time
  FROM audit WHERE outcome = 'imported'
)"""

# The stored hourly tier: current rollups and legacy ones with peak 0.
STORED_CTE = """
stored AS (
  SELECT network, service, hour_ts, request_count, error_count, avg_response_time, peak_rps FROM hourly_stats
  UNION ALL
  SELECT network, service, hour_ts, request_count, error_count, avg_response_time, CAST(0 AS DOUBLE) FROM rollup_legacy
)"""


def hour_rollup_ctes(raw: str, cutoff: str, name: str = "delta") -> str:
    """CTE ``name``: rollup rows of raw rows with ts < cutoff (with peaks)."""
    return f"""
{name}_rows AS (SELECT * FROM {raw} WHERE ts < {cutoff}),
{name}_minutes AS (
  SELECT network, service, ts - (ts % 60) AS minute_ts, count(*) AS c FROM {name}_rows GROUP BY ALL
),
{name}_peaks AS (
  SELECT network, service, minute_ts - (minute_ts % 3600) AS hour_ts, max(c) / CAST(60 AS DOUBLE) AS peak_rps
  FROM {name}_minutes GROUP BY ALL
),
{name}_counts AS (
  SELECT network, service, ts - (ts % 3600) AS hour_ts, CAST(count(*) AS BIGINT) AS request_count,
         CAST(count(CASE WHEN status >= 500 THEN 1 END) AS BIGINT) AS error_count,
         avg(response_time) AS avg_response_time
  FROM {name}_rows GROUP BY ALL
),
{name} AS (
  SELECT c.*, p.peak_rps FROM {name}_counts c JOIN {name}_peaks p USING (network, service, hour_ts)
)"""


def merge_ctes(stored: str, delta: str, name: str = "merged") -> str:
    """CTE ``name``: ``delta`` rollups upserted into ``stored`` ones."""
    return f"""
{name} AS (
  SELECT coalesce(s.network, d.network) AS network, coalesce(s.service, d.service) AS service,
         coalesce(s.hour_ts, d.hour_ts) AS hour_ts,
         CASE WHEN s.hour_ts IS NULL THEN d.request_count WHEN d.hour_ts IS NULL THEN s.request_count
              ELSE s.request_count + d.request_count END AS request_count,
         CASE WHEN s.hour_ts IS NULL THEN d.error_count WHEN d.hour_ts IS NULL THEN s.error_count
              ELSE s.error_count + d.error_count END AS error_count,
         CASE WHEN s.hour_ts IS NULL THEN d.avg_response_time WHEN d.hour_ts IS NULL THEN s.avg_response_time
              ELSE (s.avg_response_time * s.request_count + d.avg_response_time * d.request_count)
                   / CAST(s.request_count + d.request_count AS DOUBLE) END AS avg_response_time,
         CASE WHEN s.hour_ts IS NULL THEN d.peak_rps WHEN d.hour_ts IS NULL THEN s.peak_rps
              ELSE greatest(coalesce(s.peak_rps, 0), d.peak_rps) END AS peak_rps
  FROM {stored} s FULL OUTER JOIN {delta} d
    ON s.network = d.network AND s.service = d.service AND s.hour_ts = d.hour_ts
)"""


def stats_select(raw: str, hourly: str, as_of: str, extra_all_time: bool = False) -> str:
    """CTEs and SELECT of per key x period stats over tiers ``raw`` and
    ``hourly`` (the latter with peak_rps), for the keys of host_map."""
    peak = "CASE WHEN coalesce(peak_rps, 0) = 0 AND request_count > 0 THEN request_count / CAST(3600 AS DOUBLE) ELSE peak_rps END"
    current = rate("coalesce(cur.cn, 0) / CAST(60 AS DOUBLE)")
    total = "(coalesce(hp.hn, 0) + coalesce(rp.rn, 0))"
    hours = "least(greatest(1, floor(kp.p / 3600)), coalesce(hp.rec, 0) + 1)"
    live = "(CASE WHEN coalesce(lv.ln, 0) > 0 THEN 1 ELSE 0 END)"
    all_time = ""
    all_time_cte = ""
    if extra_all_time:
        all_time_cte = f""",
at_raw AS (SELECT network, service, count(*) AS n FROM {raw} GROUP BY ALL),
at_hourly AS (SELECT network, service, sum(request_count) AS n FROM {hourly} GROUP BY ALL)"""
        all_time = ", CAST(coalesce(ar.n, 0) + coalesce(ah.n, 0) AS BIGINT) AS total_all_time"
    joins = ""
    if extra_all_time:
        joins = """
LEFT JOIN at_raw ar ON ar.network = kp.network AND ar.service = kp.service
LEFT JOIN at_hourly ah ON ah.network = kp.network AND ah.service = kp.service"""
    return f"""
keys AS (SELECT DISTINCT network, service FROM host_map),
kp AS (SELECT k.network, k.service, p.period, p.period_seconds AS p FROM keys k CROSS JOIN periods p),
hq AS (SELECT network, service, hour_ts, request_count, error_count, {peak} AS peak FROM {hourly}),
hp AS (
  SELECT kp.network, kp.service, kp.period, sum(h.request_count) AS hn, sum(h.error_count) AS he,
         max(h.peak) AS hpk, count(h.hour_ts) AS rec, count(CASE WHEN h.request_count > 0 THEN 1 END) AS up
  FROM kp JOIN hq h ON h.network = kp.network AND h.service = kp.service AND h.hour_ts >= {as_of} - kp.p
  GROUP BY ALL
),
rp AS (
  SELECT kp.network, kp.service, kp.period, count(*) AS rn, count(CASE WHEN r.status >= 500 THEN 1 END) AS re
  FROM kp JOIN {raw} r ON r.network = kp.network AND r.service = kp.service AND r.ts >= {as_of} - kp.p
  GROUP BY ALL
),
mp AS (
  SELECT network, service, period, max(c) AS mc FROM (
    SELECT kp.network, kp.service, kp.period, r.ts - (r.ts % 60) AS minute_ts, count(*) AS c
    FROM kp JOIN {raw} r ON r.network = kp.network AND r.service = kp.service
      AND r.ts >= greatest({as_of} - kp.p, {as_of} - 3600)
    GROUP BY ALL) GROUP BY ALL
),
cur AS (SELECT network, service, count(*) AS cn FROM {raw} WHERE ts >= {as_of} - 60 GROUP BY ALL),
lv AS (SELECT network, service, count(*) AS ln FROM {raw} WHERE ts >= {as_of} - 3600 GROUP BY ALL){all_time_cte}
SELECT kp.network, kp.service, kp.period,
  CAST({total} AS BIGINT) AS total_requests,
  CAST(coalesce(hp.he, 0) + coalesce(rp.re, 0) AS BIGINT) AS total_errors,
  CASE WHEN kp.p > 0 THEN {rate(f"{total} / CAST(kp.p AS DOUBLE)")} ELSE CAST(0 AS DOUBLE) END AS avg_req_per_sec,
  {current} AS current_req_per_sec,
  {rate(f"greatest(coalesce(hp.hpk, 0), coalesce(mp.mc, 0) / CAST(60 AS DOUBLE), {current}, 0)")} AS peak_req_per_sec,
  CASE WHEN coalesce(hp.rec, 0) = 0 AND {live} = 0 THEN 'N/A'
       ELSE printf('%.2f%%', {fixed(f"((coalesce(hp.up, 0) + {live}) / CAST({hours} AS DOUBLE)) * 100", 2)}) END AS uptime{all_time}
FROM kp
LEFT JOIN hp ON hp.network = kp.network AND hp.service = kp.service AND hp.period = kp.period
LEFT JOIN rp ON rp.network = kp.network AND rp.service = kp.service AND rp.period = kp.period
LEFT JOIN mp ON mp.network = kp.network AND mp.service = kp.service AND mp.period = kp.period
LEFT JOIN cur ON cur.network = kp.network AND cur.service = kp.service
LEFT JOIN lv ON lv.network = kp.network AND lv.service = kp.service{joins}"""


def chart_select(raw: str, hourly: str, as_of: str, gap_fill: bool = True) -> str:
    """CTEs and SELECT of the traffic chart (or, without ``gap_fill``, the
    bucket totals) for the keys of host_map."""
    width = "CASE WHEN p.period_seconds <= 86400 THEN 3600 ELSE greatest(3600, (p.period_seconds // p.points) - ((p.period_seconds // p.points) % 3600)) END"
    label = f"""CASE WHEN b.p <= 86400 THEN strftime(make_timestamp(b.bucket_start * 1000000), '%H:%M')
         WHEN b.p <= 604800 THEN strftime(make_timestamp(b.bucket_start * 1000000), '%a')
         WHEN b.p <= 2592000 THEN strftime(make_timestamp(b.bucket_start * 1000000), '%b ') || CAST(day(make_timestamp(b.bucket_start * 1000000)) AS VARCHAR)
         ELSE strftime(make_timestamp(b.bucket_start * 1000000), '%b %y') END"""
    body = f"""
keys AS (SELECT DISTINCT network, service FROM host_map),
layout AS (
  SELECT period, period_seconds AS p, points AS n, {width} AS w,
         ({as_of} - ({as_of} % 3600)) + 3600 - points * ({width}) AS origin
  FROM periods p
),
b AS (
  SELECT k.network, k.service, l.period, l.p, CAST(i AS INTEGER) AS bucket_index,
         l.origin + i * l.w AS bucket_start, l.origin + (i + 1) * l.w AS bucket_end
  FROM keys k CROSS JOIN layout l CROSS JOIN range(0, l.n) t(i)
),
hsum AS (
  SELECT b.network, b.service, b.period, b.bucket_index, sum(h.request_count) AS n
  FROM b JOIN {hourly} h ON h.network = b.network AND h.service = b.service
    AND h.hour_ts >= b.bucket_start AND h.hour_ts < b.bucket_end
  GROUP BY ALL
),
rsum AS (
  SELECT b.network, b.service, b.period, b.bucket_index, count(*) AS n
  FROM b JOIN {raw} r ON r.network = b.network AND r.service = b.service
    AND r.ts >= b.bucket_start AND r.ts < b.bucket_end AND r.ts >= {as_of} - 3600 AND r.ts <= {as_of}
  GROUP BY ALL
)"""
    if gap_fill:
        return body + f"""
SELECT b.network, b.service, b.period, b.bucket_index, b.bucket_start, {label} AS time,
  CAST(coalesce(hsum.n, 0) + coalesce(rsum.n, 0) AS BIGINT) AS total_requests
FROM b
LEFT JOIN hsum USING (network, service, period, bucket_index)
LEFT JOIN rsum USING (network, service, period, bucket_index)"""
    return body + """
SELECT b.network, b.service, b.period, b.bucket_index,
  CAST(coalesce(hsum.n, 0) + coalesce(rsum.n, 0) AS BIGINT) AS total_requests
FROM b
LEFT JOIN hsum USING (network, service, period, bucket_index)
LEFT JOIN rsum USING (network, service, period, bucket_index)
WHERE hsum.n IS NOT NULL OR rsum.n IS NOT NULL"""

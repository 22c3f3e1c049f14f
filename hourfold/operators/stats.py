"""Period reports over both tiers: totals, rates, uptime and latency.

Every report has one row per key of the key domain and look-back period,
idle keys included.  Periods are a small configuration, so each becomes a
literal bound in one conditional aggregate: the raw tier and the hourly tier
are each read once, with the widest bound pushed into the scan, and reduced
map-side to a row per key before any shuffle.  The per-key figures are then
joined to the key domain and unfolded into one row per period.

Time rules (``T`` is the query time ``as_of``, ``P`` a period length):

* a period holds hourly rows with ``hour_ts >= T - P`` and raw rows with
  ``ts >= T - P``; there is no upper bound, so future rows count, and an
  hour starting before ``T - P`` is outside even though it overlaps;
* "current" counts raw rows with ``ts >= T - 60`` (61 seconds) over 60;
* the live hour is any raw row with ``ts >= T - 3600``.

Uptime is activity, not availability: silent hours have no row and so never
count as down, and an hour of errors only is up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourfold.functions.numbers import fixed, rate
from hourfold.functions.timefmt import minute_of
from hourfold.model import (
    CURRENT_WINDOW,
    HOUR,
    KEY,
    LIVE_WINDOW,
    MINUTE,
    Period,
    select_keys,
    select_periods,
)
from hourfold.operators.rollup import peak_backfill
from hourfold.operators.tiers import weighted_raw

STATS_COLUMNS = [
    "total_requests",
    "total_errors",
    "avg_req_per_sec",
    "current_req_per_sec",
    "peak_req_per_sec",
    "uptime",
]


def _since(as_of: int, period: Period) -> int:
    return as_of - period.seconds


def raw_facts(raw: DataFrame, periods: list[Period], as_of: int, all_time: bool = False) -> DataFrame:
    """Per key: raw counts of every period plus the live figures.

    Columns ``n_i, e_i, rt_sum_i, rt_n_i`` (period ``i``), ``m_i`` (busiest
    minute since ``max(T - P, T - 3600)``), ``cur``, ``live`` and, with
    ``all_time``, ``n_all``.
    """
    ts = F.col("ts")
    bounds = [_since(as_of, p) for p in periods] + [as_of - CURRENT_WINDOW, as_of - LIVE_WINDOW]
    rows = raw if all_time else raw.filter(ts >= F.lit(min(bounds)))
    rows = weighted_raw(rows)

    def weight(condition: Column, column: str = "requests") -> Column:
        return F.sum(F.when(condition, F.col(column)))

    per_minute = []
    for i, p in enumerate(periods):
        inside = ts >= F.lit(_since(as_of, p))
        recent = ts >= F.lit(max(_since(as_of, p), as_of - LIVE_WINDOW))
        per_minute += [
            weight(inside).alias(f"n_{i}"),
            weight(inside, "errors").alias(f"e_{i}"),
            weight(inside, "rt_sum").alias(f"rt_sum_{i}"),
            weight(inside, "rt_n").alias(f"rt_n_{i}"),
            weight(recent).alias(f"m_{i}"),
        ]
    per_minute += [
        weight(ts >= F.lit(as_of - CURRENT_WINDOW)).alias("cur"),
        weight(ts >= F.lit(as_of - LIVE_WINDOW)).alias("live"),
        F.sum("requests").alias("n_all"),
    ]
    minutes = rows.groupBy(*KEY, minute_of(ts).alias("minute_ts")).agg(*per_minute)
    per_key = []
    for i in range(len(periods)):
        per_key += [
            F.sum(f"n_{i}").alias(f"n_{i}"),
            F.sum(f"e_{i}").alias(f"e_{i}"),
            F.sum(f"rt_sum_{i}").alias(f"rt_sum_{i}"),
            F.sum(f"rt_n_{i}").alias(f"rt_n_{i}"),
            F.max(f"m_{i}").alias(f"m_{i}"),
        ]
    per_key += [F.sum("cur").alias("cur"), F.sum("live").alias("live")]
    if all_time:
        per_key.append(F.sum("n_all").alias("n_all"))
    return minutes.groupBy(*KEY).agg(*per_key)


def hourly_facts(hourly: DataFrame, periods: list[Period], as_of: int, all_time: bool = False) -> DataFrame:
    """Per key: hourly sums, peaks, recorded and active hours of every period.

    Peaks of rows without a recorded one count as ``request_count / 3600``.
    """
    hour_ts = F.col("hour_ts")
    rows = peak_backfill(hourly)
    if not all_time:
        rows = rows.filter(hour_ts >= F.lit(min(_since(as_of, p) for p in periods)))
    aggs = []
    for i, p in enumerate(periods):
        inside = hour_ts >= F.lit(_since(as_of, p))
        aggs += [
            F.sum(F.when(inside, F.col("request_count"))).alias(f"hn_{i}"),
            F.sum(F.when(inside, F.col("error_count"))).alias(f"he_{i}"),
            F.max(F.when(inside, F.col("peak_rps"))).alias(f"hp_{i}"),
            F.count_if(inside).alias(f"rec_{i}"),
            F.count_if(inside & (F.col("request_count") > 0)).alias(f"up_{i}"),
            F.sum(F.when(inside, F.col("avg_response_time"))).alias(f"hrt_sum_{i}"),
            F.count(F.when(inside, F.col("avg_response_time"))).alias(f"hrt_n_{i}"),
        ]
    if all_time:
        aggs.append(F.sum("request_count").alias("hn_all"))
    return rows.groupBy(*KEY).agg(*aggs)


def period_measures(
    raw: DataFrame,
    hourly: DataFrame,
    keys: DataFrame,
    periods: list[Period],
    as_of: int,
    all_time: bool = False,
) -> DataFrame:
    """One row per key and period with the unrounded measures of both tiers.

    Columns: ``network, service, period, period_seconds, hourly_requests,
    hourly_errors, raw_requests, raw_errors, hourly_peak, minute_peak,
    current_count, live_count, recorded_hours, active_hours, hourly_rt_sum,
    hourly_rt_n, raw_rt_sum, raw_rt_n`` and, with ``all_time``,
    ``total_all_time``.
    """
    spine = keys.select(*KEY)
    facts = spine.join(raw_facts(raw, periods, as_of, all_time), on=KEY, how="left").join(
        hourly_facts(hourly, periods, as_of, all_time), on=KEY, how="left"
    )
    zero = F.lit(0).cast("long")

    def z(name: str) -> Column:
        return F.coalesce(F.col(name), zero)

    per_period = F.array(
        *[
            F.struct(
                F.lit(p.name).alias("period"),
                F.lit(p.seconds).cast("long").alias("period_seconds"),
                z(f"hn_{i}").alias("hourly_requests"),
                z(f"he_{i}").alias("hourly_errors"),
                z(f"n_{i}").alias("raw_requests"),
                z(f"e_{i}").alias("raw_errors"),
                F.col(f"hp_{i}").alias("hourly_peak"),
                z(f"m_{i}").alias("minute_peak"),
                z(f"rec_{i}").alias("recorded_hours"),
                z(f"up_{i}").alias("active_hours"),
                F.col(f"hrt_sum_{i}").alias("hourly_rt_sum"),
                z(f"hrt_n_{i}").alias("hourly_rt_n"),
                F.col(f"rt_sum_{i}").alias("raw_rt_sum"),
                z(f"rt_n_{i}").alias("raw_rt_n"),
            )
            for i, p in enumerate(periods)
        ]
    )
    extra = [(z("hn_all") + z("n_all")).alias("total_all_time")] if all_time else []
    return facts.select(
        *KEY,
        z("cur").alias("current_count"),
        z("live").alias("live_count"),
        *extra,
        F.explode(per_period).alias("p"),
    ).select(*KEY, "p.*", "current_count", "live_count", *(["total_all_time"] if all_time else []))


def _total_requests() -> Column:
    return F.col("hourly_requests") + F.col("raw_requests")


def with_stats(measures: DataFrame) -> DataFrame:
    """Add the report figures to :func:`period_measures` rows.

    Rounding repeats its argument many times, so every rounded figure is
    computed from a column of the previous projection rather than from a
    nested expression: the plan stays small and each value is computed once.
    """
    seconds = F.col("period_seconds")
    recorded = F.col("recorded_hours")
    live = F.when(F.col("live_count") > 0, F.lit(1)).otherwise(F.lit(0))
    hours = F.greatest(F.lit(1).cast("long"), F.floor(seconds / F.lit(HOUR)))
    inputs = measures.select(
        "*",
        _total_requests().alias("total_requests"),
        (F.col("hourly_errors") + F.col("raw_errors")).alias("total_errors"),
        F.when(seconds > 0, _total_requests() / seconds).alias("_avg_x"),
        (F.col("current_count") / F.lit(CURRENT_WINDOW)).alias("_current_x"),
        F.when((recorded == 0) & (live == 0), F.lit(None).cast("double"))
        .otherwise((F.col("active_hours") + live) / F.least(hours, recorded + F.lit(1)) * F.lit(100))
        .alias("_uptime_x"),
    )
    rated = inputs.select(
        "*",
        F.coalesce(rate(F.col("_avg_x")), F.lit(0.0)).alias("avg_req_per_sec"),
        rate(F.col("_current_x")).alias("current_req_per_sec"),
        F.when(
            F.col("_uptime_x").isNotNull(), F.format_string("%.2f%%", fixed(F.col("_uptime_x"), 2))
        ).alias("_uptime_text"),
    )
    peaked = rated.select(
        "*",
        F.greatest(
            F.coalesce(F.col("hourly_peak"), F.lit(0.0)),
            F.col("minute_peak") / F.lit(MINUTE),
            F.col("current_req_per_sec"),
            F.lit(0.0),
        ).alias("_peak_x"),
    )
    return peaked.select(
        "*",
        rate(F.col("_peak_x")).alias("peak_req_per_sec"),
        F.coalesce(F.col("_uptime_text"), F.lit("N/A")).alias("uptime"),
    ).drop("_avg_x", "_current_x", "_uptime_x", "_uptime_text", "_peak_x")


def _scope(keys: DataFrame, periods: list[Period], network, service, period):
    return select_keys(keys, network, service), select_periods(periods, period)


def period_totals(raw, hourly, keys, periods, as_of):
    """Requests and errors per key and period across both tiers."""
    m = period_measures(raw, hourly, keys, periods, as_of)
    return m.select(
        *KEY,
        "period",
        _total_requests().alias("total_requests"),
        (F.col("hourly_errors") + F.col("raw_errors")).alias("total_errors"),
    )


def avg_rate(raw, hourly, keys, periods, as_of):
    """Requests per second over each whole period, however little holds data."""
    m = with_stats(period_measures(raw, hourly, keys, periods, as_of))
    return m.select(*KEY, "period", "avg_req_per_sec")


def current_rate(raw: DataFrame, keys: DataFrame, as_of: int) -> DataFrame:
    """Requests per second in the minute before ``as_of`` (61 s, no upper bound)."""
    counts = (
        weighted_raw(raw)
        .filter(F.col("ts") >= F.lit(as_of - CURRENT_WINDOW))
        .groupBy(*KEY)
        .agg(F.sum("requests").alias("current_count"))
    )
    joined = keys.select(*KEY).join(counts, on=KEY, how="left")
    return joined.select(
        *KEY, rate(F.coalesce(F.col("current_count"), F.lit(0)) / F.lit(CURRENT_WINDOW)).alias("current_req_per_sec")
    )


def peak_rate(raw, hourly, keys, periods, as_of):
    """Largest of the period's stored hourly peaks, the busiest recent minute
    and the current rate, in requests per second."""
    m = with_stats(period_measures(raw, hourly, keys, periods, as_of))
    return m.select(*KEY, "period", "peak_req_per_sec")


def uptime(raw, hourly, keys, periods, as_of):
    """Share of recorded hours with traffic, counting the live hour; ``N/A``
    without data."""
    m = with_stats(period_measures(raw, hourly, keys, periods, as_of))
    return m.select(*KEY, "period", "uptime")


def period_latency(raw, hourly, keys, periods, as_of):
    """Mean response time per key and period in each tier: the unweighted
    mean of hourly means and the mean of raw response times."""
    m = period_measures(raw, hourly, keys, periods, as_of)
    return m.select(
        *KEY,
        "period",
        F.when(F.col("hourly_rt_n") > 0, F.col("hourly_rt_sum") / F.col("hourly_rt_n")).alias("hourly_avg_rt"),
        F.when(F.col("raw_rt_n") > 0, F.col("raw_rt_sum") / F.col("raw_rt_n")).alias("raw_avg_rt"),
    )


def all_time_total(raw: DataFrame, hourly: DataFrame, keys: DataFrame) -> DataFrame:
    """Requests per key in both tiers with no time bound; 0 for idle keys."""
    raw_n = weighted_raw(raw).groupBy(*KEY).agg(F.sum("requests").alias("raw_n"))
    hourly_n = hourly.groupBy(*KEY).agg(F.sum("request_count").alias("hourly_n"))
    joined = keys.select(*KEY).join(raw_n, on=KEY, how="left").join(hourly_n, on=KEY, how="left")
    zero = F.lit(0).cast("long")
    return joined.select(
        *KEY,
        (F.coalesce(F.col("raw_n"), zero) + F.coalesce(F.col("hourly_n"), zero)).alias("total_all_time"),
    )


def service_stats(
    raw: DataFrame,
    hourly: DataFrame,
    keys: DataFrame,
    periods: list[Period],
    as_of: int,
    network: str | None = None,
    service: str | None = None,
    period: str | None = None,
) -> DataFrame:
    """Per key and period: request and error totals, average, current and
    peak request rates, and activity-based uptime, all at one ``as_of``.

    ``network``, ``service`` and ``period`` narrow the result; an unknown
    name raises ``ValueError``.
    """
    keys, periods = _scope(keys, periods, network, service, period)
    m = with_stats(period_measures(raw, hourly, keys, periods, as_of))
    return m.select(*KEY, "period", *STATS_COLUMNS)


def network_overview(
    raw: DataFrame,
    hourly: DataFrame,
    keys: DataFrame,
    periods: list[Period],
    as_of: int,
    network: str | None = None,
    period: str | None = None,
) -> DataFrame:
    """Stats of every service of a network, idle ones included, with each
    service's all-time request total.  One ``as_of`` serves all rows."""
    keys, periods = _scope(keys, periods, network, None, period)
    m = with_stats(period_measures(raw, hourly, keys, periods, as_of, all_time=True))
    return m.select(*KEY, "period", *STATS_COLUMNS, "total_all_time")

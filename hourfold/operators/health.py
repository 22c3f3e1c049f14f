"""Service health reports beyond the dashboard figures.

* ``stale_keys``: when each key last had traffic, to find retired hosts and
  idle services;
* ``latency_trend``: request count and mean response time per key and hour
  of a look-back period, from both tiers;
* ``status_mix``: imported requests per key, UTC day and status class, to
  see client errors (4xx) that the error count, 5xx only, leaves out;
* ``traffic_gaps``: silent hours between hours with traffic;
* ``latency_quantiles``: median and tail response times per key and day;
* ``error_budget``: hours with too many errors against a 99.9% target.

Each is one aggregation per tier, reduced map-side before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourfold.functions.timefmt import hour_of, int_div
from hourfold.model import DAY, HOUR, KEY, Period
from hourfold.operators import stats
from hourfold.operators.tiers import tier_counts, weighted_raw

# A key without traffic for longer than this is stale.
STALE_AFTER = DAY
QUANTILE_ERROR = 0.001
BAD_HOUR_SHARE = 0.05
BUDGET_SHARE = 0.001  # of the time may be bad at an availability of 99.9%


def stale_keys(raw: DataFrame, hourly: DataFrame, keys: DataFrame, as_of: int, stale_after: int = STALE_AFTER) -> DataFrame:
    """Per key of the key domain: the last second with traffic at or before
    ``as_of`` (an hourly row counts as the last second of its hour), the
    idle time since, and whether that exceeds ``stale_after``.  Keys never
    seen have null times and are stale."""
    last_raw = (
        raw.filter(F.col("ts") <= F.lit(as_of)).groupBy(*KEY).agg(F.max("ts").alias("last_raw"))
    )
    last_hour = (
        hourly.filter((F.col("request_count") > 0) & (F.col("hour_ts") <= F.lit(as_of)))
        .groupBy(*KEY)
        .agg(F.max(F.least(F.col("hour_ts") + F.lit(HOUR - 1), F.lit(as_of))).alias("last_hourly"))
    )
    joined = keys.select(*KEY).join(last_raw, on=KEY, how="left").join(last_hour, on=KEY, how="left")
    last_seen = F.greatest(F.col("last_raw"), F.col("last_hourly"))
    idle = F.lit(as_of) - last_seen
    return joined.select(
        *KEY,
        last_seen.alias("last_seen"),
        idle.alias("idle_seconds"),
        F.coalesce(idle > F.lit(stale_after), F.lit(True)).alias("stale"),
    )


def latency_trend(raw: DataFrame, hourly: DataFrame, keys: DataFrame, period: Period, as_of: int) -> DataFrame:
    """Per key and hour with traffic since ``as_of - P`` (no upper bound):
    requests of both tiers and their mean response time.

    An hourly row's mean weighs by its request count, as compaction merges
    it; a raw request weighs one if its response time is known.
    """
    since = as_of - period.seconds
    hourly_part = hourly.filter(F.col("hour_ts") >= F.lit(since)).select(
        *KEY,
        F.col("hour_ts"),
        F.col("request_count").alias("requests"),
        (F.col("avg_response_time") * F.col("request_count")).alias("rt_sum"),
        F.when(F.col("avg_response_time").isNotNull(), F.col("request_count")).otherwise(F.lit(0)).alias("rt_n"),
    )
    raw_part = weighted_raw(raw.filter(F.col("ts") >= F.lit(since))).select(
        *KEY, hour_of(F.col("ts")).alias("hour_ts"), "requests", "rt_sum", "rt_n"
    )
    totals = (
        hourly_part.unionByName(raw_part)
        .groupBy(*KEY, "hour_ts")
        .agg(F.sum("requests").alias("requests"), F.sum("rt_sum").alias("rt_sum"), F.sum("rt_n").alias("rt_n"))
    )
    return totals.join(keys.select(*KEY), on=KEY, how="left_semi").select(
        *KEY,
        F.lit(period.name).alias("period"),
        "hour_ts",
        "requests",
        F.when(F.col("rt_n") > 0, F.col("rt_sum") / F.col("rt_n")).alias("avg_response_time"),
    )


def status_class(status: F.Column) -> F.Column:
    """``1xx`` ... ``5xx`` by the first digit of a status in 100..599, else ``other``;
    ``none`` when unknown."""
    return (
        F.when(status.isNull(), F.lit("none"))
        .when(status.between(100, 599), F.concat(int_div(status, 100).cast("string"), F.lit("xx")))
        .otherwise(F.lit("other"))
    )


def status_mix(events: DataFrame) -> DataFrame:
    """Requests per key, UTC day (epoch second of its start) and status class."""
    return events.groupBy(
        *KEY,
        (F.col("ts") - F.pmod(F.col("ts"), F.lit(DAY))).alias("day_ts"),
        status_class(F.col("status")).alias("status_class"),
    ).agg(F.count(F.lit(1)).alias("requests"))


def traffic_gaps(raw: DataFrame, hourly: DataFrame, keys: DataFrame) -> DataFrame:
    """Silent stretches of each key between two hours with traffic: first silent hour and number of hours.

    Stored hours without requests are silent too.  A key has one row per
    hour with traffic here, however many requests it had.
    """
    busy = hourly.filter(F.col("request_count") > 0).select(*KEY, "hour_ts")
    live = raw.select(*KEY, hour_of(F.col("ts")).alias("hour_ts"))
    hours = busy.unionByName(live).join(keys.select(*KEY), on=KEY, how="left_semi").distinct()
    before = F.lag("hour_ts").over(Window.partitionBy(*KEY).orderBy("hour_ts"))
    return hours.withColumn("before", before).filter(F.col("hour_ts") > F.col("before") + HOUR).select(
        *KEY, (F.col("before") + HOUR).alias("gap_start"), (int_div(F.col("hour_ts") - F.col("before"), HOUR) - 1).alias("silent_hours")
    )


def latency_quantiles(events: DataFrame) -> DataFrame:
    """Median, 95th and 99th percentile and maximum of the response times per key and UTC day.

    Every task sums up its response times in a small summary, and summaries
    merge, so a busy key's times never meet in one place.  Each quantile is
    an observed time whose rank is right within ``QUANTILE_ERROR``.
    """
    found = F.percentile_approx("response_time", [0.5, 0.95, 0.99], F.lit(round(2 / QUANTILE_ERROR)))
    days = events.groupBy(*KEY, F.date_from_unix_date(int_div(F.col("ts"), DAY).cast("int")).alias("day")).agg(
        F.count("response_time").alias("timed_requests"), found.alias("q"), F.max("response_time").alias("max_rt")
    )
    return days.select(*KEY, "day", "timed_requests", *[F.col("q")[k].alias(name) for k, name in enumerate(["p50", "p95", "p99"])], "max_rt")


def error_budget(raw: DataFrame, hourly: DataFrame, keys: DataFrame, periods: list[Period], as_of: int) -> DataFrame:
    """Hours with too many errors per key and look-back, against the budget of the availability target.

    An hour is bad when more than ``BAD_HOUR_SHARE`` of its requests failed;
    silent hours count neither way.  The activity-based uptime stands beside
    it.
    """
    hours = tier_counts(raw, hourly.filter(F.col("hour_ts") >= as_of - max(p.seconds for p in periods))).select(
        *KEY, "hour_ts",
        (F.col("hourly_requests") + F.col("raw_requests")).alias("requests"),
        (F.col("hourly_errors") + F.col("raw_errors")).alias("errors"),
    )
    bad = F.col("errors") * round(1 / BAD_HOUR_SHARE) > F.col("requests")
    measured = [(F.col("hour_ts") >= as_of - p.seconds) & (F.col("requests") > 0) for p in periods]
    counts = hours.groupBy(*KEY).agg(
        F.array(*[F.struct(F.count_if(m).alias("measured"), F.count_if(m & bad).alias("bad")) for m in measured]).alias("counts")
    )
    named = F.array(*[F.struct(F.lit(p.name).alias("period"), F.lit(BUDGET_SHARE * p.seconds / HOUR).alias("budget_hours")) for p in periods])
    spine = keys.select(*KEY).join(counts, on=KEY, how="left").select(*KEY, "counts", F.posexplode(named).alias("place", "of"))
    own = F.get("counts", F.col("place"))
    filled = spine.select(
        *KEY, "of.period", "of.budget_hours",
        F.coalesce(own["measured"], F.lit(0)).alias("measured_hours"), F.coalesce(own["bad"], F.lit(0)).alias("bad_hours"),
    )
    share = F.when(F.col("measured_hours") > 0, (F.col("measured_hours") - F.col("bad_hours")) / F.col("measured_hours"))
    return filled.join(stats.uptime(raw, hourly, keys, periods, as_of), [*KEY, "period"]).select(
        *KEY, "period", "measured_hours", "bad_hours", share.alias("availability"), "budget_hours",
        (F.col("bad_hours") > F.col("budget_hours")).alias("exhausted"), "uptime",
    )

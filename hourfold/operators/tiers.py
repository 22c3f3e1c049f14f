"""Both tiers as one weighted series, and look-back slices of it.

Raw requests reach the aggregating operators as *weighted rows*
``network, service, ts, requests, errors, rt_sum, rt_n``: a request row
weighs one, and a raw tier kept as per-second partials (the streaming
store does this) is already in that form.  Times are whole seconds, so
per-second partials change no answer while bounding the raw tier by time
instead of by traffic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourfold.model import ERROR_STATUS, HOUR, KEY, Period

WEIGHTED_COLUMNS = [*KEY, "ts", "requests", "errors", "rt_sum", "rt_n"]


def is_weighted(raw: DataFrame) -> bool:
    return "requests" in raw.columns


def weighted_raw(raw: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Raw requests as weighted rows (unchanged if they already are), with
    the ``keep`` columns carried along."""
    if is_weighted(raw):
        return raw.select(*keep, *WEIGHTED_COLUMNS)
    return raw.select(
        *keep,
        *KEY,
        "ts",
        F.lit(1).cast("long").alias("requests"),
        F.when(F.col("status") >= ERROR_STATUS, F.lit(1)).otherwise(F.lit(0)).cast("long").alias("errors"),
        F.col("response_time").alias("rt_sum"),
        F.when(F.col("response_time").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("rt_n"),
    )


def second_partials(raw: DataFrame) -> DataFrame:
    """Raw requests summed per key and second: the compact raw tier."""
    return (
        weighted_raw(raw)
        .groupBy(*KEY, "ts")
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("errors").alias("errors"),
            F.sum("rt_sum").alias("rt_sum"),
            F.sum("rt_n").alias("rt_n"),
        )
    )


def tier_union(raw: DataFrame, hourly: DataFrame) -> DataFrame:
    """One row per raw request and per hourly row, never deduplicated.

    A raw request weighs ``requests = 1`` and ``errors = 1`` if its status is
    an error; an hourly row carries its counts.  Summing ``requests`` gives
    every request exactly once, because each is in exactly one tier.
    """
    raw_rows = raw.select(
        *KEY,
        F.lit("raw").alias("tier"),
        F.col("ts").alias("t"),
        F.lit(1).cast("long").alias("requests"),
        F.when(F.col("status") >= ERROR_STATUS, F.lit(1)).otherwise(F.lit(0)).cast("long").alias("errors"),
        F.col("response_time").alias("rt"),
        F.lit(None).cast("double").alias("peak_rps"),
    )
    hourly_rows = hourly.select(
        *KEY,
        F.lit("hourly").alias("tier"),
        F.col("hour_ts").alias("t"),
        F.col("request_count").alias("requests"),
        F.col("error_count").alias("errors"),
        F.col("avg_response_time").alias("rt"),
        F.col("peak_rps"),
    )
    return raw_rows.unionByName(hourly_rows)


def tier_counts(raw: DataFrame, hourly: DataFrame) -> DataFrame:
    """Requests and errors per key and hour, apart for the tier that holds them."""
    is_raw = F.col("tier") == "raw"
    hour = F.col("t") - F.pmod(F.col("t"), F.lit(HOUR))
    zero = F.lit(0).cast("long")
    return tier_union(raw, hourly).groupBy(*KEY, hour.alias("hour_ts")).agg(
        F.sum(F.when(is_raw, zero).otherwise(F.col("requests"))).alias("hourly_requests"),
        F.sum(F.when(is_raw, zero).otherwise(F.col("errors"))).alias("hourly_errors"),
        F.sum(F.when(is_raw, F.col("requests")).otherwise(zero)).alias("raw_requests"),
        F.sum(F.when(is_raw, F.col("errors")).otherwise(zero)).alias("raw_errors"),
    )


def period_slice(raw: DataFrame, hourly: DataFrame, periods: list[Period], as_of: int) -> DataFrame:
    """Rows of both tiers inside each look-back: ``t >= as_of - P``.

    The lower bound is inclusive and there is no upper bound.  A row is
    repeated once for every period that holds it.
    """
    union = tier_union(raw, hourly)
    first = min(as_of - p.seconds for p in periods)
    t = F.col("t")
    holding = F.filter(
        F.array(*[F.struct(F.lit(p.name).alias("period"), F.lit(as_of - p.seconds).alias("since")) for p in periods]),
        lambda x: t >= x["since"],
    )
    exploded = union.filter(t >= F.lit(first)).select(F.explode(holding).alias("slice"), "*")
    return exploded.select(F.col("slice.period").alias("period"), "tier", *KEY, "t", "requests", "errors")

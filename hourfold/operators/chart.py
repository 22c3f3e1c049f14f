"""Traffic charts: request counts over fixed, hour-aligned buckets.

A period of length ``P`` is drawn as ``N`` adjacent buckets of width ``W``
(one hour up to a day, else ``P / N`` rounded down to whole hours) ending
at the hour boundary after the query time ``T``.  Buckets of one width are
arithmetic, so the range join of rows to buckets is a division:
``bucket_index = floor((t - origin) / W)``.  Rows are tagged with their
bucket of every period in the same pass, reduced map-side, and shuffled
once as partial counts.

Counted rows: hourly rows whose ``hour_ts`` is in the bucket, and raw rows
in the bucket with ``T - 3600 <= ts <= T``; older raw rows wait for the next
compaction and future ones are not drawn.  Empty buckets are 0.  Labels
depend only on the bucket start and may repeat, so ``bucket_index``, not
the label, identifies a bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourfold.functions.timefmt import bucket_label
from hourfold.model import KEY, LIVE_WINDOW, Period, select_keys, select_periods
from hourfold.operators.tiers import weighted_raw

CHART_KEY = KEY + ["period", "bucket_index"]


def _layouts(periods: list[Period], as_of: int):
    return [(p, p.bucket_width, p.chart_origin(as_of)) for p in periods]


def chart_spine(keys: DataFrame, periods: list[Period], as_of: int) -> DataFrame:
    """Exactly ``N`` labelled buckets per key and period."""
    layout = F.array(
        *[
            F.struct(
                F.lit(p.name).alias("period"),
                F.lit(p.seconds).cast("long").alias("period_seconds"),
                F.lit(p.points).alias("points"),
                F.lit(width).cast("long").alias("width"),
                F.lit(origin).cast("long").alias("origin"),
            )
            for p, width, origin in _layouts(periods, as_of)
        ]
    )
    per_period = keys.select(*KEY, F.explode(layout).alias("l")).select(*KEY, "l.*")
    buckets = per_period.select(
        *KEY,
        "period",
        "period_seconds",
        "width",
        "origin",
        F.explode(F.sequence(F.lit(0), F.col("points") - 1)).alias("bucket_index"),
    )
    start = F.col("origin") + F.col("bucket_index") * F.col("width")
    return buckets.select(
        *KEY,
        "period",
        F.col("bucket_index").cast("int").alias("bucket_index"),
        start.alias("bucket_start"),
        (start + F.col("width")).alias("bucket_end"),
        bucket_label(start, F.col("period_seconds")).alias("time"),
    )


def bucket_totals(raw: DataFrame, hourly: DataFrame, keys: DataFrame, periods: list[Period], as_of: int) -> DataFrame:
    """Requests per key, period and bucket that has counted rows."""
    layouts = _layouts(periods, as_of)
    first = min(origin for _, _, origin in layouts)
    hourly_rows = hourly.filter(F.col("hour_ts") >= F.lit(first)).select(
        *KEY, F.col("hour_ts").alias("t"), F.col("request_count").alias("requests")
    )
    raw_rows = weighted_raw(
        raw.filter((F.col("ts") >= F.lit(max(first, as_of - LIVE_WINDOW))) & (F.col("ts") <= F.lit(as_of)))
    ).select(*KEY, F.col("ts").alias("t"), "requests")
    rows = hourly_rows.unionByName(raw_rows)
    t = F.col("t")
    tags = F.array(
        *[
            F.struct(
                F.lit(p.name).alias("period"),
                F.floor((t - F.lit(origin)) / F.lit(width)).alias("bucket_index"),
                F.lit(p.points).cast("long").alias("points"),
            )
            for p, width, origin in layouts
        ]
    )
    in_range = F.filter(tags, lambda x: (x["bucket_index"] >= 0) & (x["bucket_index"] < x["points"]))
    totals = (
        rows.select(*KEY, "requests", F.explode(in_range).alias("b"))
        .groupBy(*KEY, F.col("b.period").alias("period"), F.col("b.bucket_index").cast("int").alias("bucket_index"))
        .agg(F.sum("requests").alias("total_requests"))
    )
    return totals.join(keys.select(*KEY), on=KEY, how="left_semi")


def traffic_chart(
    raw: DataFrame,
    hourly: DataFrame,
    keys: DataFrame,
    periods: list[Period],
    as_of: int,
    network: str | None = None,
    service: str | None = None,
    period: str | None = None,
) -> DataFrame:
    """Gap-filled, labelled request counts: exactly ``N`` rows per key and period.

    ``network``, ``service`` and ``period`` narrow the result; an unknown
    name raises ``ValueError``.
    """
    keys = select_keys(keys, network, service)
    periods = select_periods(periods, period)
    spine = chart_spine(keys, periods, as_of)
    totals = bucket_totals(raw, hourly, keys, periods, as_of)
    return spine.join(totals, on=CHART_KEY, how="left").select(
        *CHART_KEY,
        "bucket_start",
        "time",
        F.coalesce(F.col("total_requests"), F.lit(0).cast("long")).alias("total_requests"),
    )

"""Stored tiers against the access logs they were made from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourfold.functions.timefmt import hour_of
from hourfold.model import HOUR, KEY
from hourfold.operators.tiers import tier_counts
from hourfold.session import written


def store_reconcile(events: DataFrame, raw: DataFrame, hourly: DataFrame) -> DataFrame:
    """Hours of each key whose stored number of requests is not what the logs hold.

    Only hours from the first to the last logged one of all keys are
    compared, and only those are read.  Both sides are counted per hour
    first and then added up side by side, so a side may lack the hour.
    """
    hour_ts = hour_of(F.col("ts")).alias("hour_ts")
    logged = written(events.groupBy(*KEY, hour_ts).agg(F.count("*").alias("logged")), "logged-hours")
    first, last = logged.agg(F.min("hour_ts"), F.max("hour_ts")).first()
    if first is None:
        first, last = 0, -HOUR
    kept = tier_counts(
        raw.filter(F.col("ts").between(first, last + HOUR - 1)), hourly.filter(F.col("hour_ts").between(first, last))
    )
    zero = F.lit(0).cast("long")
    sides = logged.select(*KEY, "hour_ts", "logged", zero.alias("stored")).unionByName(
        kept.select(*KEY, "hour_ts", zero.alias("logged"), (F.col("hourly_requests") + F.col("raw_requests")).alias("stored"))
    )
    totals = sides.groupBy(*KEY, "hour_ts").agg(F.sum("logged").alias("logged_requests"), F.sum("stored").alias("stored_requests"))
    return totals.filter(F.col("logged_requests") != F.col("stored_requests"))

"""Connections open at the same time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourfold.functions.timefmt import hour_of


def peak_connections(events: DataFrame, service: str = "wss") -> DataFrame:
    """Most connections of ``service`` open in one second, per network and hour in which one closed.

    A connection is logged when it closes: it was open from ``ts`` less its
    whole seconds of response time to ``ts``.  Openings and closings are
    added up per second.  Sums per hour give what each hour begins with, so
    connections carry over from any earlier hour while every hour is swept
    on its own.
    """
    lasted = F.floor(F.coalesce("response_time", F.lit(0.0)))
    ts = F.col("ts")

    def change(at: Column, opened: int, closed: int) -> Column:
        return F.struct(at.alias("at"), F.lit(opened).alias("opened"), F.lit(closed).alias("closed"))

    # The third change puts every hour's own first second, and its number of closings, among the rows.
    changes = events.where(F.col("service") == service).select(
        "network", F.inline(F.array(change(ts - lasted, 1, 0), change(ts + 1, -1, 0), change(hour_of(ts), 0, 1)))
    )
    seconds = changes.groupBy("network", "at").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    seconds = seconds.withColumn("hour_ts", hour_of(F.col("at")))
    earlier = Window.partitionBy("network").orderBy("hour_ts").rowsBetween(Window.unboundedPreceding, -1)
    hours = seconds.groupBy("network", "hour_ts").agg(F.sum("opened").alias("net"), F.sum("closed").alias("closed"))
    hours = hours.select("network", "hour_ts", "closed", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("carried"))
    so_far = Window.partitionBy("network", "hour_ts").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    swept = seconds.select("network", "hour_ts", "at", F.sum("opened").over(so_far).alias("open"))
    peaks = swept.groupBy("network", "hour_ts").agg(F.max(F.struct("open", (-F.col("at")).alias("earliest"))).alias("peak"))
    return hours.where("closed > 0").join(peaks, ["network", "hour_ts"]).select(
        "network", "hour_ts", "closed", (F.col("carried") + F.col("peak.open")).alias("peak_open"), (-F.col("peak.earliest")).alias("peak_ts")
    )

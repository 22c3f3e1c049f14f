"""Expected requests per hour of the coming week, for capacity planning.

Traffic follows the hour of the day far more than the day of the week, and
single hours vary widely.  The forecast of an hour is therefore the mean of
the same hour of the day over the last two weeks, or since the key's first
traffic in them.  The same method, told to forget the last week, gives a
forecast that can be held against what then happened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourfold.functions.timefmt import int_div
from hourfold.model import DAY, HOUR, KEY
from hourfold.operators.tiers import tier_counts

WEEK = 7 * DAY
LEARNED = 2 * WEEK


def traffic_forecast(raw: DataFrame, hourly: DataFrame, keys: DataFrame, as_of: int) -> DataFrame:
    """Forecast of each key's hours in the week before and the week from the hour of ``as_of``.

    ``is_test`` marks the past week, whose forecast knows only hours before
    it and stands beside the ``actual`` requests.  Only the weeks needed are
    read.  A key has one row per hour here, however much traffic it had, and
    at most 24 sums per forecast.
    """
    now = as_of - as_of % HOUR
    first = now - WEEK - LEARNED
    counts = tier_counts(raw.filter(F.col("ts").between(first, now - 1)), hourly.filter(F.col("hour_ts").between(first, now - HOUR)))
    hours = counts.select(*KEY, "hour_ts", (F.col("hourly_requests") + F.col("raw_requests")).alias("requests")).filter("requests > 0")

    starts = F.array(F.lit(now - WEEK).cast("long"), F.lit(now).cast("long"))
    learned = F.filter(starts, lambda start: (F.col("hour_ts") < start) & (F.col("hour_ts") >= start - LEARNED))
    sums = hours.select("*", F.explode(learned).alias("start")).groupBy(*KEY, "start", F.pmod("hour_ts", F.lit(DAY)).alias("clock")).agg(
        F.sum("requests").alias("requests"), F.min("hour_ts").alias("since")
    )
    profiles = sums.groupBy(*KEY, "start").agg(
        F.map_from_entries(F.collect_list(F.struct("clock", "requests"))).alias("by_clock"),
        F.sum("requests").alias("total"),
        F.min("since").alias("since"),
    )

    spine = keys.select(*KEY, F.explode(starts).alias("start")).join(profiles, [*KEY, "start"], "left")
    spine = spine.select("*", F.explode(F.sequence("start", F.col("start") + (WEEK - HOUR), F.lit(HOUR).cast("long"))).alias("hour_ts"))
    clock = F.pmod("hour_ts", F.lit(DAY))
    # The last such hour before the forecast starts, and how many there were since the first traffic.
    latest = F.col("start") - DAY + F.pmod(F.col("hour_ts") - F.col("start"), F.lit(DAY))
    days = int_div(latest - F.col("since"), DAY) + 1
    usual = F.coalesce(F.try_element_at("by_clock", clock), F.lit(0)) / days
    over_all = F.col("total") * HOUR / (F.col("start") - F.col("since"))  # a key younger than a day lacks some hours
    expected = F.when(days > 0, usual).otherwise(over_all)
    is_test = F.col("start") < now
    return spine.join(hours, [*KEY, "hour_ts"], "left").select(
        *KEY,
        "hour_ts",
        is_test.alias("is_test"),
        F.when(is_test, F.coalesce("requests", F.lit(0))).alias("actual"),
        F.coalesce(expected, F.lit(0.0)).alias("forecast"),
    )

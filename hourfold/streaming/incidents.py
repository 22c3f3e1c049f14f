"""Continuous incident list: stretches in which a service failed too often.

A clock minute is bad if more than 5% of its requests failed; bad minutes
that start at most five minutes apart belong to one incident.  The stream
keeps minute counts and, beside them, the incidents of every UTC day.  A
batch counts the minutes of the days it touches anew and replaces those
days' incidents, so late lines can begin, extend, join, split or remove
them.  Readers see counts and incidents of the same version.

An incident that lasts past midnight is kept as one part per day.  Each part
knows the requests of its day before and after it, which is all that joining
the parts needs: no batch has to look further back than its own days.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourfold.model import KEY, MINUTE
from hourfold.sources.store import utc_date
from hourfold.streaming.minutes import MinuteStore, start_minute_counts

BAD_MINUTE_SHARE = 0.05
JOINED_SECONDS = 300
LEAST_ERRORS = 3

_COUNTS = ["bad_minutes", "requests", "errors", "requests_before", "errors_before", "requests_after", "errors_after"]
PART_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in KEY]
    + [T.StructField("date", T.DateType())]
    + [T.StructField(name, T.LongType()) for name in ["start_ts", "last_ts", *_COUNTS]]
)


def _opens(start: Column, last: str, window) -> Column:
    """Whether what starts at ``start`` is too far from the one before it to belong to the same incident."""
    return F.coalesce(start - F.lag(last).over(window) > JOINED_SECONDS, F.lit(True))


def day_incidents(minutes: DataFrame) -> DataFrame:
    """Incidents within each UTC day of complete minute counts; a key has at most 1,440 minutes a day."""
    day = Window.partitionBy(*KEY, "date")
    so_far = day.orderBy("minute_ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = minutes.withColumn("date", utc_date(F.col("minute_ts"))).select(
        *KEY, "date", "minute_ts", "request_count", "error_count",
        *[F.sum(f"{name}_count").over(so_far).alias(f"{name}s_so_far") for name in ("request", "error")],
        *[F.sum(f"{name}_count").over(day).alias(f"{name}s_of_day") for name in ("request", "error")],
    )
    bad = counted.filter(F.col("error_count") * round(1 / BAD_MINUTE_SHARE) > F.col("request_count"))
    in_order = day.orderBy("minute_ts")
    opened = bad.withColumn("opens", _opens(F.col("minute_ts"), "minute_ts", in_order).cast("int"))
    numbered = opened.withColumn("number", F.sum("opens").over(in_order))

    def figures(name: str) -> list[Column]:
        before, through = F.min(F.col(f"{name}s_so_far") - F.col(f"{name}_count")), F.max(f"{name}s_so_far")
        return [(through - before).alias(f"{name}s"), before.alias(f"{name}s_before"), (F.max(f"{name}s_of_day") - through).alias(f"{name}s_after")]

    parts = numbered.groupBy(*KEY, "date", "number").agg(
        F.min("minute_ts").alias("start_ts"), F.max("minute_ts").alias("last_ts"), F.count("*").alias("bad_minutes"),
        *figures("request"), *figures("error"),
    )
    return parts.select(*PART_SCHEMA.names)


def joined_incidents(parts: DataFrame) -> DataFrame:
    """Whole incidents from those of single days, without the ones of fewer than ``LEAST_ERRORS`` errors."""
    in_order = Window.partitionBy(*KEY).orderBy("start_ts")
    opens = _opens(F.col("start_ts"), "last_ts", in_order)

    def with_gap(name: str) -> Column:
        between = F.lag(f"{name}_after").over(in_order) + F.col(f"{name}_before")
        return (F.col(name) + F.when(F.col("opens"), 0).otherwise(between)).alias(name)

    opened = parts.withColumn("opens", opens).select(*KEY, "start_ts", "last_ts", "bad_minutes", "opens", with_gap("requests"), with_gap("errors"))
    numbered = opened.withColumn("number", F.sum(F.col("opens").cast("int")).over(in_order))
    whole = numbered.groupBy(*KEY, "number").agg(
        F.min("start_ts").alias("start_ts"),
        (F.max("last_ts") + MINUTE).alias("end_ts"),
        *[F.sum(name).alias(name) for name in ("bad_minutes", "requests", "errors")],
    )
    return whole.drop("number").filter(F.col("errors") >= LEAST_ERRORS)


class IncidentStore(MinuteStore):
    """Minute counts and the incidents of each day, always of one version."""

    def day_parts(self, version: int | None) -> DataFrame:
        if version is None:
            return self.spark.createDataFrame([], PART_SCHEMA)
        return self.read_table(version, "incidents", PART_SCHEMA)

    def derived(self, previous: int | None, days: list[str], minutes: DataFrame) -> dict[str, DataFrame]:
        kept = self.day_parts(previous).filter(~F.col("date").cast("string").isin(days))
        return {"incidents": kept.unionByName(day_incidents(minutes))}


def read_incidents(spark: SparkSession, store_root: str) -> DataFrame:
    """The incidents of the latest version (none before the first batch)."""
    store = IncidentStore(spark, store_root)
    return joined_incidents(store.day_parts(store.latest()))


# Takes the arguments of ``start_minute_counts``.
start_incidents = partial(start_minute_counts, store_type=IncidentStore)

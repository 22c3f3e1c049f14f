"""Data model: tier schemas, look-back periods and argument checks.

The store has two tiers of request data, keyed by ``(network, service)``:

* the raw tier holds one row per request that has not been compacted yet;
* the hourly tier holds one mergeable rollup row per key and hour.

Every request is in exactly one tier, so period queries may add the tiers
together.  All times are whole epoch seconds (``long``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

KEY = ["network", "service"]

MINUTE = 60
HOUR = 3600
DAY = 86400

# Trailing windows of the live figures: "current" counts the last minute,
# the live hour decides uptime and the recent minute peak.
CURRENT_WINDOW = 60
LIVE_WINDOW = 3600

# A status at or above this value is an error; 4xx and null are not.
ERROR_STATUS = 500

LINE_SCHEMA = T.StructType(
    [
        T.StructField("segment", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

RAW_SCHEMA = T.StructType(
    [
        T.StructField("network", T.StringType()),
        T.StructField("service", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("response_time", T.DoubleType()),
    ]
)

HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("network", T.StringType()),
        T.StructField("service", T.StringType()),
        T.StructField("hour_ts", T.LongType()),
        T.StructField("request_count", T.LongType()),
        T.StructField("error_count", T.LongType()),
        T.StructField("avg_response_time", T.DoubleType()),
        T.StructField("peak_rps", T.DoubleType()),
    ]
)

HOURLY_COLUMNS = [f.name for f in HOURLY_SCHEMA.fields]
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

HOST_MAP_SCHEMA = T.StructType(
    [
        T.StructField("host", T.StringType()),
        T.StructField("network", T.StringType()),
        T.StructField("service", T.StringType()),
    ]
)

ENDPOINT_SCHEMA = T.StructType(
    [
        T.StructField("network", T.StringType()),
        T.StructField("service", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("ordinal", T.IntegerType()),
    ]
)

PERIOD_SCHEMA = T.StructType(
    [
        T.StructField("period", T.StringType()),
        T.StructField("period_seconds", T.LongType()),
        T.StructField("points", T.IntegerType()),
    ]
)

SEGMENT_SCHEMA = T.StructType(
    [
        T.StructField("segment", T.StringType()),
        T.StructField("server", T.StringType()),
        T.StructField("opened_at", T.TimestampType()),
        T.StructField("rotated_at", T.TimestampType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

# Display titles of the named look-back periods.
PERIOD_TITLES = {
    "daily": "Last 24 Hours",
    "weekly": "Last 7 Days",
    "monthly": "Last 30 Days",
    "total": "All Time",
}

# Periods are configuration, not data: a handful of named look-backs.  They
# are read to the driver once per query and become literals in the plan, so
# that every period is answered by one pass over the tiers.


@dataclass(frozen=True)
class Period:
    """A named look-back of ``seconds`` drawn as ``points`` chart buckets."""

    name: str
    seconds: int
    points: int

    @property
    def bucket_width(self) -> int:
        """Chart bucket width: one hour up to a day, else whole hours."""
        if self.seconds <= DAY:
            return HOUR
        per_point = self.seconds // self.points
        return max(HOUR, per_point - per_point % HOUR)

    def chart_origin(self, as_of: int) -> int:
        """Start of the first bucket; the last bucket ends at the next hour."""
        return as_of - as_of % HOUR + HOUR - self.points * self.bucket_width


DEFAULT_PERIODS = (
    Period("daily", 86400, 24),
    Period("weekly", 604800, 7),
    Period("monthly", 2592000, 30),
    Period("total", 31536000, 12),
)


def load_periods(periods: DataFrame | list[Period] | tuple[Period, ...]) -> list[Period]:
    """Read a periods table (``period, period_seconds, points``) to the driver.

    The table is configuration and does not grow with the traffic.
    """
    if isinstance(periods, (list, tuple)):
        return list(periods)
    rows = periods.select("period", "period_seconds", "points").dropna().dropDuplicates(["period"]).collect()
    return sorted(
        (Period(r["period"], int(r["period_seconds"]), int(r["points"])) for r in rows),
        key=lambda p: (p.seconds, p.name),
    )


def select_periods(periods: list[Period], period: str | None) -> list[Period]:
    """Keep one named period, or all when ``period`` is None."""
    if period is None:
        return periods
    chosen = [p for p in periods if p.name == period]
    if not chosen:
        raise ValueError(f"unknown period: {period!r}")
    return chosen


def select_keys(keys: DataFrame, network: str | None = None, service: str | None = None) -> DataFrame:
    """Restrict the key domain to one network and/or service.

    A name that no key has is an error, as it would be for a caller asking
    for an unknown network.  A known service that the network does not run
    gives no keys.
    """
    from pyspark.sql import functions as F

    chosen = keys
    for column, value in (("network", network), ("service", service)):
        if value is None:
            continue
        if not isinstance(value, str) or keys.filter(F.col(column) == value).isEmpty():
            raise ValueError(f"unknown {column}: {value!r}")
        chosen = chosen.filter(F.col(column) == value)
    return chosen

"""Configuration and freshness reports: key catalog and ingest lag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourfold.functions.timefmt import epoch_seconds_exact
from hourfold.model import KEY

# percentile_approx accuracy: the rank error is at most 1 / accuracy of the
# number of values, well inside one percent.
QUANTILE_ACCURACY = 10_000


def key_catalog(host_map: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Per key of the host map: how many host names feed it and its public
    endpoint (null where none is configured)."""
    hosts = host_map.groupBy(*KEY).agg(F.count(F.lit(1)).alias("hosts"))
    endpoint = endpoints.select(*KEY, "url", "label", "ordinal").dropDuplicates(KEY)
    return hosts.join(endpoint, on=KEY, how="left").select(*KEY, "hosts", "url", "label", "ordinal")


def segment_lag(segments: DataFrame) -> DataFrame:
    """Per web server: how long closed log files took to reach the input folder.

    ``lag = arrived_at - rotated_at`` in seconds; files of unknown arrival
    are counted and have no lag.  The quantiles come from a mergeable sketch,
    so a busy server never lands in one task whole.
    """
    lag = epoch_seconds_exact(F.col("arrived_at")) - epoch_seconds_exact(F.col("rotated_at"))
    return (
        segments.select("server", F.col("arrived_at").isNull().alias("unknown"), lag.alias("lag"))
        .groupBy("server")
        .agg(
            F.count(F.lit(1)).alias("segments"),
            F.count_if(F.col("unknown")).alias("unknown"),
            F.percentile_approx("lag", 0.5, QUANTILE_ACCURACY).alias("lag_p50"),
            F.percentile_approx("lag", 0.95, QUANTILE_ACCURACY).alias("lag_p95"),
            F.max("lag").alias("lag_max"),
        )
    )

"""Presentation reports: the dashboard's status board and JSON documents.

Both start from the relational results of ``service_stats``,
``traffic_chart`` and ``network_overview`` and only reshape them.  Nested
values are built per key (a chart holds ``N`` points, an overview the few
services of one network), so no group grows with traffic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourfold.functions.numbers import full_number, with_compact_number
from hourfold.model import KEY, PERIOD_TITLES

# Display order of the services of a network.
SERVICE_ORDER = ["rpc", "wss", "validator_api"]

# Response field names of the stats figures, in response order.
STATS_FIELDS = [
    ("total_requests", "totalRequests"),
    ("total_errors", "totalErrors"),
    ("avg_req_per_sec", "avgReqPerSec"),
    ("current_req_per_sec", "currentReqPerSec"),
    ("peak_req_per_sec", "peakReqPerSec"),
    ("uptime", "uptime"),
]


def _period_title(period: Column) -> Column:
    titles = F.create_map(*[F.lit(x) for pair in PERIOD_TITLES.items() for x in pair])
    return F.try_element_at(titles, period)


def status_board(stats: DataFrame, endpoints: DataFrame) -> DataFrame:
    """One row per stats row with the key's endpoint, the period title and
    the figures as display text (English, UTC, whatever the session)."""
    endpoint = endpoints.select(*KEY, "url", "label").dropDuplicates(KEY)
    joined = stats.join(endpoint, on=KEY, how="left")
    for source, target in (
        ("avg_req_per_sec", "avg_text"),
        ("current_req_per_sec", "current_text"),
        ("peak_req_per_sec", "peak_text"),
    ):
        joined = with_compact_number(joined, source, target)
    return joined.select(
        *KEY,
        "period",
        "url",
        "label",
        _period_title(F.col("period")).alias("title"),
        full_number(F.col("total_requests")).alias("total_requests_text"),
        "avg_text",
        "current_text",
        "peak_text",
        F.col("uptime").alias("uptime_text"),
    )


def _stats_struct() -> Column:
    return F.struct(*[F.col(column).alias(field) for column, field in STATS_FIELDS])


def stats_documents(stats: DataFrame) -> DataFrame:
    doc = F.struct(*KEY, "period", *[F.col(c).alias(f) for c, f in STATS_FIELDS])
    return stats.select(F.lit("stats").alias("kind"), *KEY, "period", F.to_json(doc).alias("doc"))


def chart_documents(chart: DataFrame) -> DataFrame:
    points = F.array_sort(F.collect_list(F.struct("bucket_index", "time", "total_requests")))
    grouped = chart.groupBy(*KEY, "period").agg(points.alias("points"))
    data = F.transform("points", lambda p: F.struct(p["time"].alias("time"), p["total_requests"].alias("totalRequests")))
    doc = F.struct(*KEY, "period", data.alias("data"))
    return grouped.select(F.lit("chart").alias("kind"), *KEY, "period", F.to_json(doc).alias("doc"))


def overview_documents(overview: DataFrame) -> DataFrame:
    order = F.array_position(F.array(*[F.lit(s) for s in SERVICE_ORDER]), F.col("service"))
    rank = F.when(order > 0, order).otherwise(F.lit(len(SERVICE_ORDER) + 1))
    member = F.struct(
        rank.alias("rank"),
        F.col("service").alias("service"),
        F.struct(_stats_struct().alias("stats"), F.col("total_all_time").alias("totalAllTime")).alias("value"),
    )
    grouped = overview.groupBy("network", "period").agg(F.array_sort(F.collect_list(member)).alias("members"))
    services = F.map_from_entries(F.transform("members", lambda m: F.struct(m["service"], m["value"])))
    doc = F.struct("network", "period", services.alias("services"))
    return grouped.select(
        F.lit("overview").alias("kind"),
        "network",
        F.lit(None).cast("string").alias("service"),
        "period",
        F.to_json(doc).alias("doc"),
    )


def report_documents(stats: DataFrame, chart: DataFrame, overview: DataFrame) -> DataFrame:
    """Stats, chart and overview results as JSON documents, one per key (or
    network) and period, shaped like the collector's responses."""
    return (
        stats_documents(stats)
        .unionByName(chart_documents(chart))
        .unionByName(overview_documents(overview))
    )


def write_documents(documents: DataFrame, path: str) -> None:
    """Write documents as JSON lines, one folder per kind (``kind=stats`` ...)."""
    documents.select("kind", "doc").write.partitionBy("kind").text(path)


def read_documents(spark, path: str) -> DataFrame:
    """Documents written by :func:`write_documents`, with their keys."""
    lines = spark.read.schema("value string, kind string").text(path)
    return lines.select(
        "kind",
        F.get_json_object("value", "$.network").alias("network"),
        F.get_json_object("value", "$.service").alias("service"),
        F.get_json_object("value", "$.period").alias("period"),
        F.col("value").alias("doc"),
    )

"""Readers for the stored tables, each under an explicit schema.

A traffic store is a folder of Parquet tables: ``access_lines``,
``log_segments``, ``host_map``, ``endpoints``, ``periods``, ``request_log``
(raw tier), ``hourly_stats`` (hourly tier) and ``rollup_legacy`` (hourly
rows written before peaks were kept).  Nothing is inferred; a column a file
lacks reads as null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourfold.model import (
    ENDPOINT_SCHEMA,
    HOST_MAP_SCHEMA,
    HOURLY_COLUMNS,
    HOURLY_SCHEMA,
    KEY,
    LINE_SCHEMA,
    PERIOD_SCHEMA,
    RAW_SCHEMA,
    SEGMENT_SCHEMA,
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_hourly_tier(spark: SparkSession, *paths: str) -> DataFrame:
    """Read hourly rollups from one or more file sets under one schema.

    Rollups written before peaks were kept have no ``peak_rps`` column; it
    reads as null and becomes 0.0.  No row is dropped, merged or
    deduplicated.
    """
    return (
        spark.read.schema(HOURLY_SCHEMA)
        .parquet(*paths)
        .withColumn("peak_rps", F.coalesce(F.col("peak_rps"), F.lit(0.0)))
        .select(*HOURLY_COLUMNS)
    )


@dataclass(frozen=True)
class TrafficTables:
    """The tables of one traffic store, read lazily under fixed schemas."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def access_lines(self) -> DataFrame:
        return read_table(self.spark, self.path("access_lines"), LINE_SCHEMA)

    def log_segments(self) -> DataFrame:
        return read_table(self.spark, self.path("log_segments"), SEGMENT_SCHEMA)

    def host_map(self) -> DataFrame:
        return read_table(self.spark, self.path("host_map"), HOST_MAP_SCHEMA)

    def endpoints(self) -> DataFrame:
        """Endpoint rows, one per key (copies of a key's row are dropped)."""
        return read_table(self.spark, self.path("endpoints"), ENDPOINT_SCHEMA).dropDuplicates(KEY)

    def periods(self) -> DataFrame:
        return read_table(self.spark, self.path("periods"), PERIOD_SCHEMA)

    def raw(self) -> DataFrame:
        """The raw tier: one row per request not yet compacted."""
        return read_table(self.spark, self.path("request_log"), RAW_SCHEMA)

    def hourly(self) -> DataFrame:
        """The stored hourly tier: current rollups and legacy ones (peak 0.0)."""
        return read_hourly_tier(self.spark, self.path("hourly_stats"), self.path("rollup_legacy"))

    def keys(self) -> DataFrame:
        """The key domain of every report: distinct keys of the host map."""
        return self.host_map().select(*KEY).dropna().distinct()

"""Continuous minute counts: requests and errors per key and clock minute.

Each micro-batch aggregates its own events per minute (map-side first, so a
busy key is never one task), then upserts the changed minutes into the
output table: the batch's partial counts are added to the stored ones and
the table is published as the next version.  The table is kept in
UTC-day folders and a batch rewrites only the days it touches.  Late lines
update their own minute whenever they arrive; nothing is dropped for
lateness, and there is no streaming state to grow: the table is the state.
A version names the stream and batch it adds, so a replayed batch does nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hourfold.functions.timefmt import minute_of
from hourfold.model import ERROR_STATUS, KEY
from hourfold.operators.ingest import import_events
from hourfold.sources.store import SnapshotStore, utc_date
from hourfold.streaming.source import log_segment_stream, stream_id, trigger_options

MINUTE_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("network", T.StringType()),
        T.StructField("service", T.StringType()),
        T.StructField("minute_ts", T.LongType()),
        T.StructField("request_count", T.LongType()),
        T.StructField("error_count", T.LongType()),
    ]
)
MINUTE_KEY = KEY + ["minute_ts"]


class MinuteStore(SnapshotStore):
    """Versions of the minute-count table, kept in UTC-day folders."""

    day_table = "minutes"
    day_schema = MINUTE_COUNTS_SCHEMA
    day_time_column = "minute_ts"

    def derived(self, previous: int | None, days: list[str], minutes: DataFrame) -> dict[str, DataFrame]:
        """Further tables of the next version, from the complete ``minutes`` of the ``days`` it changes."""
        return {}


def minute_partials(events: DataFrame) -> DataFrame:
    """Requests and errors per key and minute of a batch of events."""
    return events.groupBy(*KEY, minute_of(F.col("ts")).alias("minute_ts")).agg(
        F.count(F.lit(1)).alias("request_count"),
        F.count_if(F.col("status") >= ERROR_STATUS).alias("error_count"),
    )


def upsert_minutes(stored: DataFrame, partials: DataFrame) -> DataFrame:
    """Stored minute counts with a batch's partial counts added."""
    return (
        stored.select(*MINUTE_COUNTS_SCHEMA.names)
        .unionByName(partials.select(*MINUTE_COUNTS_SCHEMA.names))
        .groupBy(*MINUTE_KEY)
        .agg(F.sum("request_count").alias("request_count"), F.sum("error_count").alias("error_count"))
    )


def read_minute_counts(spark: SparkSession, table_root: str) -> DataFrame:
    """The latest committed minute counts (empty before the first batch)."""
    store = MinuteStore(spark, table_root)
    return store.read_day_table(store.latest())


def add_minutes(store: MinuteStore, partials: DataFrame, batch: tuple[str, int]) -> bool:
    """Publish the latest counts with those of a batch added; False if another writer was first."""
    previous = store.latest()
    version = (previous or 0) + 1
    store.start_attempt(version)
    days = [str(r["date"]) for r in partials.select(utc_date(F.col("minute_ts")).alias("date")).distinct().collect()]
    merged = upsert_minutes(store.read_day_table(previous, days), partials)
    folders = store.write_days(version, merged, previous, days)
    changed = store.read_days({day: folders[day] for day in days})
    tables = {name: store.write(version, name, table) for name, table in store.derived(previous, days, changed).items()}
    return store.commit(version, None, tables, folders, batch)


def minute_counts_batch(store: MinuteStore, host_map: DataFrame) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function that adds a batch of lines to ``store``."""

    def process(lines: DataFrame, batch_id: int) -> None:
        stream = stream_id(lines.sparkSession)
        if store.has_batch(stream, batch_id):
            return
        partials = minute_partials(import_events(lines, host_map)).persist()
        try:
            # Another writer may publish in the meantime; then its version is updated instead.
            while not store.has_batch(stream, batch_id) and not add_minutes(store, partials, (stream, batch_id)):
                pass
        finally:
            partials.unpersist()

    return process


def start_minute_counts(
    spark: SparkSession,
    folder: str,
    host_map: DataFrame,
    table_root: str,
    checkpoint: str,
    trigger_seconds: float | None = 5,
    max_files_per_trigger: int | None = None,
    store_type: type[MinuteStore] = MinuteStore,
) -> StreamingQuery:
    """Start maintaining per-minute counts of the segments in ``folder``, and what ``store_type`` derives from them."""
    lines = log_segment_stream(spark, folder, max_files_per_trigger)
    return (
        lines.writeStream.foreachBatch(minute_counts_batch(store_type(spark, table_root), host_map))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(trigger_seconds))
        .start()
    )

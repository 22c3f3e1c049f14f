"""Continuous ingest: new log segments appended to the raw tier.

Lines are classified, matched and timed exactly as a batch import does.
The Parquet file sink commits each micro-batch in its own metadata log, so
a batch replayed after a failure appends nothing twice, and readers of the
table (``spark.read.parquet``) see only committed batches.  The per-batch
line counts (read, imported, skipped and each outcome) are reported as the
observed metrics ``line_outcomes`` of the query's progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hourfold.operators.ingest import import_events
from hourfold.sources.store import RAW_PARTITIONS, with_event_date
from hourfold.streaming.source import log_segment_stream, trigger_options

INGEST_TRIGGER_SECONDS = 5


def start_ingest(
    spark: SparkSession,
    folder: str,
    host_map: DataFrame,
    raw_path: str,
    checkpoint: str,
    trigger_seconds: float | None = INGEST_TRIGGER_SECONDS,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start appending imported events of new segments in ``folder`` to the
    raw tier table at ``raw_path`` (partitioned by UTC day).

    A log file covers few days, so every task writes its own files: dealing
    the rows out by day would leave a batch to as many tasks as it has days.
    """
    lines = log_segment_stream(spark, folder, max_files_per_trigger)
    events = with_event_date(import_events(lines, host_map))
    return (
        events.writeStream.format("parquet")
        .option("path", raw_path)
        .option("checkpointLocation", checkpoint)
        .partitionBy(*RAW_PARTITIONS)
        .outputMode("append")
        .trigger(**trigger_options(trigger_seconds))
        .start()
    )

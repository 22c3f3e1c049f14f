"""Log segments as a stream of closed files.

Web servers rotate their access logs; each closed segment is moved, whole
and atomically, into one input folder.  Spark's file source reads every
file name exactly once and records which it has read in the query's
checkpoint, so a stopped query resumes with the files that arrived since.
A file that is still being written must not be placed in the folder: bytes
appended to a file already read are never seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def log_segment_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming ``segment, value``: one row per line of each new file.

    The schema is the text source's fixed one; nothing is inferred.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).select(F.col("_metadata.file_name").alias("segment"), "value")


def stream_id(spark: SparkSession) -> str:
    """Identity of the stream whose batch is being processed.

    Spark keeps it in the checkpoint, so it outlives restarts, and a new
    checkpoint has a new one.  Outside a stream it is ``batch``.
    """
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"


def trigger_options(seconds: float | None) -> dict:
    """Keyword arguments of ``DataStreamWriter.trigger``.

    ``None`` processes what has arrived and stops (a repeatable catch-up
    run); a number polls the folder every that many seconds.
    """
    if seconds is None:
        return {"availableNow": True}
    return {"processingTime": f"{seconds} seconds"}

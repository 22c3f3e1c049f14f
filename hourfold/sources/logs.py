"""Access-log files as a table of lines.

Log files are read as text under the text source's fixed schema (one
``value`` string per line, nothing inferred); each line keeps the name of
its file as ``segment``.  The result feeds the same import operators as a
stored line table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_log_files(spark: SparkSession, *paths: str) -> DataFrame:
    """``segment, value``: every line of the log files under ``paths``."""
    return spark.read.text(list(paths)).select(F.col("_metadata.file_name").alias("segment"), "value")

"""Log files as a whole: copies shipped twice, and files that come late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourfold.functions.timefmt import epoch_seconds, hour_of
from hourfold.model import HOUR, KEY, LIVE_WINDOW
from hourfold.operators.ingest import IMPORTED, audit_lines, imported_lines
from hourfold.session import bounded_broadcast, written


def copied_segments(lines: DataFrame) -> DataFrame:
    """Files that hold the same lines under the same numbers as another: ``segment``, ``copy_of``, ``total_lines``.

    ``copy_of`` is the smallest name of such files.  Sums of line hashes,
    whatever the order of the rows, tell which files may be equal; only
    those are then compared line by line.
    """
    line = F.xxhash64("line_no", "value")
    prints = lines.groupBy("segment").agg(
        F.count("*").alias("total_lines"), F.sum(line.cast("decimal(38,0)")).alias("total"), F.bit_xor(F.xxhash64("value", "line_no")).alias("mixed")
    )
    alike = ["total_lines", "total", "mixed"]
    left = written(prints, "fingerprints")
    found = None
    while True:
        firsts = left.groupBy(*alike).agg(F.min("segment").alias("copy_of"), F.count("*").alias("files")).where("files > 1")
        pairs = left.join(firsts, alike).where("segment > copy_of").select("segment", "copy_of", "total_lines")
        if pairs.isEmpty():
            break
        ours = lines.join(bounded_broadcast(pairs), "segment").select("segment", "copy_of", "total_lines", "line_no", "value")
        theirs = lines.select(F.col("segment").alias("copy_of"), "line_no", "value")
        theirs = theirs.join(bounded_broadcast(pairs.select("copy_of").distinct()), "copy_of", "left_semi")
        equal = ours.join(theirs, ["copy_of", "line_no", "value"]).groupBy("segment", "copy_of", "total_lines").count()
        equal = written(equal.where(F.col("count") == F.col("total_lines")).drop("count"), "copies")
        found = equal if found is None else found.union(equal)
        # Files that only hash alike are compared among themselves once more.
        settled = equal.select("segment").union(firsts.select("copy_of"))
        left = written(left.join(firsts.select(*alike), alike, "left_semi").join(settled, "segment", "left_anti"), "fingerprints")
    return pairs if found is None else found


def duplicate_segments(lines: DataFrame, host_map: DataFrame) -> DataFrame:
    """Each copy of a file with the requests that importing it too adds to every total."""
    copies = written(copied_segments(lines), "copied-segments")
    again = audit_lines(lines.join(bounded_broadcast(copies.select("segment")), "segment", "left_semi"), host_map)
    extra = again.groupBy("segment").agg(F.count_if(F.col("outcome") == IMPORTED).alias("extra_requests"))
    return copies.join(extra, "segment").select("segment", "copy_of", "total_lines", "extra_requests")


def late_segment_impact(lines: DataFrame, segments: DataFrame, host_map: DataFrame) -> DataFrame:
    """Per file: imported lines, and those whose hour had been compacted when the file arrived.

    Compaction runs ``LIVE_WINDOW`` behind the clock, so an hour has been
    folded once it ended that long ago.  ``merged_hours`` are the hourly rows
    that the late lines change.  Figures about late lines are null for files
    whose arrival is unknown.
    """
    hours = imported_lines(lines, host_map).groupBy("segment", *KEY, hour_of(F.col("ts")).alias("hour_ts")).agg(F.count("*").alias("n"))
    arrivals = segments.groupBy("segment").agg(epoch_seconds(F.max("arrived_at")).alias("arrived"))
    late = F.col("hour_ts") + HOUR + LIVE_WINDOW <= F.col("arrived")
    counts = hours.join(bounded_broadcast(arrivals), "segment").groupBy("segment").agg(
        F.sum("n").alias("imported_lines"),
        F.sum(F.when(late, F.col("n")).otherwise(0)).alias("late_lines"),
        F.count_if(late).alias("merged_hours"),
        F.min(F.when(late, F.col("hour_ts"))).alias("oldest_hour_ts"),
    )
    known = F.col("arrived").isNotNull()
    return arrivals.join(counts, "segment", "left").select(
        "segment",
        F.coalesce("imported_lines", F.lit(0)).alias("imported_lines"),
        F.when(known, F.coalesce("late_lines", F.lit(0))).alias("late_lines"),
        F.when(known, F.coalesce("merged_hours", F.lit(0))).alias("merged_hours"),
        "oldest_hour_ts",
    )

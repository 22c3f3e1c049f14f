"""Numbering the rows of groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourfold.llm.tables import stored
from hourfold.session import bounded_broadcast

# monotonically_increasing_id counts rows in the lower bits and partitions above them.
_ROW_BITS = 33


def numbered(rows: DataFrame, group: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """Add ``name``: the row's number from 0 within its ``group``, in ``order``.

    Rows are dealt into ranges, numbered within each range, and moved up by
    what earlier ranges hold of their group.  So no group, however large,
    is sorted by one task.  Nulls form a group of their own.
    """
    ranges = rows.repartitionByRange(*[F.col(c) for c in group], *order).sortWithinPartitions(*group, *order)
    placed = stored(ranges.withColumn("_place", F.monotonically_increasing_id()), "ranges")
    part = F.shiftright("_place", _ROW_BITS)
    own = placed.groupBy(*group, part.alias("_part")).agg(F.min("_place").alias("_first"), F.count("*").alias("_size"))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = own.select(
        *[F.col(c).alias(f"_{c}") for c in group],
        "_part",
        (F.coalesce(F.sum("_size").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
    )
    starts = bounded_broadcast(stored(starts, "range-starts"))
    same = part == F.col("_part")
    for column in group:
        same = same & placed[column].eqNullSafe(F.col(f"_{column}"))
    return placed.join(starts, same).select(*rows.columns, (F.col("_place") + F.col("_shift")).alias(name))

"""A history and the traffic after it in one store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hourfold.plans.jobs import backfill
from hourfold.sources.store import KEPT_SECONDS, TierStore
from hourfold.streaming.compact import COMPACT_TRIGGER_SECONDS, start_compaction, wall_clock


def import_then_follow(
    history: DataFrame,
    cutoff: int,
    folder: str,
    host_map: DataFrame,
    store_root: str,
    checkpoint: str,
    clock: Callable[[int], int] = wall_clock,
    trigger_seconds: float | None = COMPACT_TRIGGER_SECONDS,
    keep_seconds: float = KEPT_SECONDS,
) -> StreamingQuery:
    """Import ``history`` into an empty store, then keep following ``folder`` on that store.

    ``history`` holds lines (``value``) of log files that never appear in
    ``folder``; their requests before ``cutoff`` are compacted at once.  A
    store that already holds data is only followed, so after a stop at any
    moment the same call goes on: an import that did not end left nothing,
    one that did is not repeated, and the checkpoint knows the files read.
    """
    spark = history.sparkSession
    if TierStore(spark, store_root).latest() is None:
        backfill(spark, history, host_map, cutoff, store_root, keep_seconds)
    return start_compaction(
        spark, folder, host_map, store_root, checkpoint, clock, trigger_seconds=trigger_seconds, keep_seconds=keep_seconds
    )

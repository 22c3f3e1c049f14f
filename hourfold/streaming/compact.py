"""Continuous compaction: both tiers kept current as segments stream in.

After every micro-batch the new events join the raw tier and everything
older than an hour before the batch clock is folded into hourly rollups.
Late events, however old, are merged into their own hour; no watermark ever
drops them (a watermark would).  Each batch publishes both tiers, and
optionally the stats of every service and period, as the next version of a
:class:`~hourfold.sources.store.TierStore`; readers take the latest
committed version only.  The store may hold an imported history or other
streams' batches already.  A version names the stream and batch it adds, so
a batch that is replayed after a failure does nothing.

The clock is the wall clock in production; a replay passes the time at
which its files arrived.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hourfold.model import LIVE_WINDOW, Period
from hourfold.operators.ingest import import_events
from hourfold.operators.stats import service_stats
from hourfold.plans.compaction import compact_into
from hourfold.sources.store import KEPT_SECONDS, TierStore
from hourfold.streaming.source import log_segment_stream, stream_id, trigger_options

COMPACT_TRIGGER_SECONDS = 300


def wall_clock(batch_id: int) -> int:
    return int(time.time())


def compaction_batch(
    store: TierStore,
    host_map: DataFrame,
    clock: Callable[[int], int],
    keys: DataFrame | None = None,
    periods: list[Period] | None = None,
) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function of a compaction stream."""

    def process(lines: DataFrame, batch_id: int) -> None:
        stream = stream_id(lines.sparkSession)
        if store.has_batch(stream, batch_id):
            return  # without parsing its lines again
        now = clock(batch_id)
        derive = None
        if keys is not None and periods:
            # Stats are computed from the tiers as written, before commit.
            def derive(raw_written: DataFrame, hourly_written: DataFrame) -> dict[str, DataFrame]:
                return {"stats": service_stats(raw_written, hourly_written, keys, periods, now)}

        events = import_events(lines, host_map).persist()
        try:
            compact_into(store, now - LIVE_WINDOW, events, derive, (stream, batch_id))
        finally:
            events.unpersist()

    return process


def start_compaction(
    spark: SparkSession,
    folder: str,
    host_map: DataFrame,
    store_root: str,
    checkpoint: str,
    clock: Callable[[int], int] = wall_clock,
    keys: DataFrame | None = None,
    periods: list[Period] | None = None,
    trigger_seconds: float | None = COMPACT_TRIGGER_SECONDS,
    max_files_per_trigger: int | None = None,
    keep_seconds: float = KEPT_SECONDS,
) -> StreamingQuery:
    """Start keeping a tier store current from the segments in ``folder``.

    With ``keys`` and ``periods``, each version also holds a ``stats``
    table: the service stats at the batch clock, for live dashboards.
    Replaced data stays readable for ``keep_seconds``.
    """
    store = TierStore(spark, store_root, keep_seconds)
    lines = log_segment_stream(spark, folder, max_files_per_trigger)
    return (
        lines.writeStream.foreachBatch(compaction_batch(store, host_map, clock, keys, periods))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(trigger_seconds))
        .start()
    )

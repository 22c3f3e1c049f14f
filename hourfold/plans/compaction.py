"""Compacting a tier store in place, beside any other writers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourfold.operators.rollup import before, hour_partials, merge_rollups, raw_retention
from hourfold.sources.store import TierStore, hour_date


def compact_into(
    store: TierStore,
    cutoff: int,
    events: DataFrame | None = None,
    derive: Callable[[DataFrame, DataFrame], dict[str, DataFrame]] | None = None,
    batch: tuple[str, int] | None = None,
) -> int:
    """Compact the latest version of ``store`` at ``cutoff``; return the version that holds the result.

    ``events``, if any, join its raw tier first.  Only the days whose hourly
    rows change are read, merged and written; every other day stays in the
    folder of the version that wrote it.  If another writer publishes in the
    meantime, its version is compacted instead, so neither's data is lost.
    """
    while True:
        latest = store.latest()
        if batch and store.has_batch(*batch):
            return latest
        if _publish_compacted(store, latest, cutoff, events, derive, batch):
            return (latest or 0) + 1


def _publish_compacted(
    store: TierStore,
    previous: int | None,
    cutoff: int,
    events: DataFrame | None,
    derive: Callable[[DataFrame, DataFrame], dict[str, DataFrame]] | None,
    batch: tuple[str, int] | None,
) -> bool:
    version = (previous or 0) + 1
    raw = store.read_raw(previous)
    if events is not None:
        raw = raw.unionByName(events.select(*raw.columns))
    delta = hour_partials(before(raw, cutoff)).persist()
    try:
        days = [str(r["date"]) for r in delta.select(hour_date(F.col("hour_ts")).alias("date")).distinct().collect()]
        merged = merge_rollups(store.read_hourly(previous, days), delta)
        return store.publish(version, raw_retention(raw, cutoff), merged, derive, previous, days, batch)
    finally:
        delta.unpersist()

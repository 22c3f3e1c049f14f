"""Mending a tier store from the access logs it was made from."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourfold.functions.timefmt import hour_of
from hourfold.model import DAY, HOUR, HOURLY_COLUMNS, KEY
from hourfold.operators.ingest import import_events
from hourfold.operators.rollup import hour_partials
from hourfold.operators.segments import copied_segments
from hourfold.session import bounded_broadcast, written
from hourfold.sources.store import TierStore


def covered_hours(segments: DataFrame, cutoff: int) -> tuple[int, int]:
    """First hour that the log files cover whole, and the end of the last one that is also compacted."""
    opened, rotated = segments.agg(F.min(F.unix_micros("opened_at")), F.max(F.unix_micros("rotated_at"))).first()
    if opened is None or rotated is None:
        return 0, 0
    first = -(-opened // (HOUR * 1_000_000)) * HOUR
    return first, max(first, min(rotated // 1_000_000, cutoff) // HOUR * HOUR)


def repair_into(store: TierStore, lines: DataFrame, segments: DataFrame, host_map: DataFrame, cutoff: int) -> int:
    """Rebuild the hours that the logs cover; return the version that holds the result.

    Every hour of a known key between the first log file's opening and
    ``cutoff`` is made anew from the log, without files shipped twice, and
    its stored hourly and raw rows go.  All other rows stay.  Both tiers are
    published together, with a table ``repairs`` that names the rebuilt
    hours and the raw rows each replaced.  Days outside the logs are neither
    read nor written.  If another writer publishes in the meantime, its
    version is repaired instead.
    """
    first, end = covered_hours(segments, cutoff)

    def covers(time: str) -> Column:
        return F.coalesce((F.col(time) >= first) & (F.col(time) < end), F.lit(False))

    copies = bounded_broadcast(copied_segments(lines).select("segment"))
    events = import_events(lines.join(copies, "segment", "left_anti"), host_map)
    rebuilt = written(hour_partials(events.filter(covers("ts"))), "rebuilt-hours")
    known = bounded_broadcast(host_map.select(*KEY).dropna().distinct().withColumn("known", F.lit(True)))
    days = [str(datetime.date(1970, 1, 1) + datetime.timedelta(days=d)) for d in range(first // DAY, -(-end // DAY))] if end > first else []

    def split(rows: DataFrame, time: str) -> tuple[DataFrame, DataFrame]:
        marked = rows.join(known, KEY, "left").withColumn("goes", F.col("known").isNotNull() & covers(time))
        return marked.filter("NOT goes").select(*rows.columns), marked.filter("goes").select(*rows.columns)

    while True:
        latest = store.latest()
        raw, gone = split(store.read_raw(latest), "ts")
        kept = split(store.read_hourly(latest, days), "hour_ts")[0]
        removed = gone.groupBy(*KEY, hour_of(F.col("ts")).alias("hour_ts")).agg(F.count("*").alias("removed"))
        repairs = rebuilt.join(removed, [*KEY, "hour_ts"], "left").select(*KEY, "hour_ts", F.coalesce("removed", F.lit(0)).alias("raw_removed"))
        hourly = kept.select(*HOURLY_COLUMNS).unionByName(rebuilt.select(*HOURLY_COLUMNS))
        version = (latest or 0) + 1
        if store.publish(version, raw, hourly, lambda *tiers: {"repairs": repairs}, latest, days):
            return version


def repaired_hours(store: TierStore, version: int) -> DataFrame:
    """The hourly tier of a repaired version; ``rebuilt`` tells the hours made from the log."""
    repairs = store.spark.read.parquet(store.table_path(version, "repairs"))
    return store.read_hourly(version).join(repairs, [*KEY, "hour_ts"], "left").select(
        *HOURLY_COLUMNS, F.col("raw_removed").isNotNull().alias("rebuilt"), F.coalesce("raw_removed", F.lit(0)).alias("raw_removed")
    )

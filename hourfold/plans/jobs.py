"""Batch jobs over a traffic store: a folder of Parquet tables.

Each job takes ``(spark, root)`` and returns a DataFrame; jobs that build or
move tiers first write their tables under the session's shared folder
(``spark.checkpoint.dir``) and return what they wrote, read back.

A store describes traffic at one moment: the query time ``as_of`` of its
reports and the ``cutoff`` of its last compaction (``as_of - 3840``: the
collector compacts events older than an hour every five minutes).  Every
job takes both as keyword arguments; the defaults are the moment the bundled
store was captured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hourfold.model import HOURLY_SCHEMA, KEY, RAW_COLUMNS, load_periods, select_periods
from hourfold.operators import catalog, chart, clients, concurrency, forecast, health, ingest, reconcile, rollup, segments, stats, tiers
from hourfold.plans import reports
from hourfold.plans.compaction import compact_into
from hourfold.plans.repair import repair_into, repaired_hours
from hourfold.session import new_work_path
from hourfold.sources.store import KEPT_SECONDS, TierStore, append_raw, read_raw
from hourfold.sources.tables import TrafficTables

STORE_AS_OF = 1780305630
STORE_CUTOFF = STORE_AS_OF - 3840

# The collector compacts every five minutes; a replay covers one hour of it.
COMPACTION_INTERVAL = 300
REPLAY_STEPS = 12


def _tables(spark: SparkSession, root: str) -> TrafficTables:
    return TrafficTables(spark, root)


# --- tiers and slices -------------------------------------------------------


def rollup_upgrade_job(spark: SparkSession, root: str) -> DataFrame:
    """Current and legacy hourly rollups under one schema (legacy peak 0.0)."""
    return _tables(spark, root).hourly()


def tier_union_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return tiers.tier_union(t.raw(), t.hourly())


def period_slice_job(spark: SparkSession, root: str, as_of: int = STORE_AS_OF) -> DataFrame:
    t = _tables(spark, root)
    return tiers.period_slice(t.raw(), t.hourly(), load_periods(t.periods()), as_of)


# --- period reports ---------------------------------------------------------


def _report_inputs(spark: SparkSession, root: str):
    t = _tables(spark, root)
    return t.raw(), t.hourly(), t.keys(), load_periods(t.periods())


def period_totals_job(spark: SparkSession, root: str, as_of: int = STORE_AS_OF) -> DataFrame:
    return stats.period_totals(*_report_inputs(spark, root), as_of)


def period_latency_job(spark: SparkSession, root: str, as_of: int = STORE_AS_OF) -> DataFrame:
    return stats.period_latency(*_report_inputs(spark, root), as_of)


def avg_rate_job(spark: SparkSession, root: str, as_of: int = STORE_AS_OF) -> DataFrame:
    return stats.avg_rate(*_report_inputs(spark, root), as_of)


def current_rate_job(spark: SparkSession, root: str, as_of: int = STORE_AS_OF) -> DataFrame:
    t = _tables(spark, root)
    return stats.current_rate(t.raw(), t.keys(), as_of)


def peak_rate_job(spark: SparkSession, root: str, as_of: int = STORE_AS_OF) -> DataFrame:
    return stats.peak_rate(*_report_inputs(spark, root), as_of)


def uptime_job(spark: SparkSession, root: str, as_of: int = STORE_AS_OF) -> DataFrame:
    return stats.uptime(*_report_inputs(spark, root), as_of)


def all_time_total_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return stats.all_time_total(t.raw(), t.hourly(), t.keys())


def service_stats_job(spark: SparkSession, root: str, as_of: int = STORE_AS_OF, **scope) -> DataFrame:
    """Flagship report: totals, rates and uptime per key and period."""
    return stats.service_stats(*_report_inputs(spark, root), as_of, **scope)


def network_overview_job(spark: SparkSession, root: str, as_of: int = STORE_AS_OF, **scope) -> DataFrame:
    return stats.network_overview(*_report_inputs(spark, root), as_of, **scope)


def chart_spine_job(spark: SparkSession, root: str, as_of: int = STORE_AS_OF) -> DataFrame:
    t = _tables(spark, root)
    return chart.chart_spine(t.keys(), load_periods(t.periods()), as_of)


def bucket_totals_job(spark: SparkSession, root: str, as_of: int = STORE_AS_OF) -> DataFrame:
    return chart.bucket_totals(*_report_inputs(spark, root), as_of)


def traffic_chart_job(spark: SparkSession, root: str, as_of: int = STORE_AS_OF, **scope) -> DataFrame:
    return chart.traffic_chart(*_report_inputs(spark, root), as_of, **scope)


def status_board_job(spark: SparkSession, root: str, as_of: int = STORE_AS_OF) -> DataFrame:
    t = _tables(spark, root)
    report = stats.service_stats(t.raw(), t.hourly(), t.keys(), load_periods(t.periods()), as_of)
    return reports.status_board(report, t.endpoints())


def report_export_job(spark: SparkSession, root: str, as_of: int = STORE_AS_OF) -> DataFrame:
    """Write stats, chart and overview documents as JSON lines and return them.

    The overview holds the stats of every key and period too, so it is
    computed once, written, and read for both kinds of document.
    """
    raw, hourly, keys, periods = _report_inputs(spark, root)
    path = new_work_path(spark, "report_export")
    computed = stats.network_overview(raw, hourly, keys, periods, as_of)
    computed.write.parquet(f"{path}/figures")
    overview = spark.read.schema(computed.schema).parquet(f"{path}/figures")
    chart_rows = chart.traffic_chart(raw, hourly, keys, periods, as_of)
    reports.write_documents(reports.report_documents(overview, chart_rows, overview), f"{path}/documents")
    return reports.read_documents(spark, f"{path}/documents")


# --- rollups ----------------------------------------------------------------


def minute_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return rollup.minute_counts(_tables(spark, root).raw())


def hourly_peak_job(spark: SparkSession, root: str, cutoff: int = STORE_CUTOFF) -> DataFrame:
    return rollup.hourly_peak(_tables(spark, root).raw(), cutoff)


def hourly_rollup_job(spark: SparkSession, root: str, cutoff: int = STORE_CUTOFF) -> DataFrame:
    return rollup.hourly_rollup(_tables(spark, root).raw(), cutoff)


def peak_backfill_job(spark: SparkSession, root: str) -> DataFrame:
    return rollup.peak_backfill(_tables(spark, root).hourly())


def rollup_merge_job(spark: SparkSession, root: str, cutoff: int = STORE_CUTOFF) -> DataFrame:
    t = _tables(spark, root)
    return rollup.rollup_merge(t.hourly(), t.raw(), cutoff)


def peak_merge_job(spark: SparkSession, root: str, cutoff: int = STORE_CUTOFF) -> DataFrame:
    t = _tables(spark, root)
    return rollup.peak_merge(t.hourly(), t.raw(), cutoff)


def late_arrivals_job(spark: SparkSession, root: str, cutoff: int = STORE_CUTOFF) -> DataFrame:
    t = _tables(spark, root)
    return rollup.late_arrivals(t.raw(), t.hourly(), cutoff)


def raw_retention_job(spark: SparkSession, root: str, cutoff: int = STORE_CUTOFF) -> DataFrame:
    """Write the raw tier kept after a compaction as a new table; return it."""
    path = new_work_path(spark, "raw_retention")
    append_raw(rollup.raw_retention(_tables(spark, root).raw(), cutoff), path)
    return read_raw(spark, path)


def compact_job(spark: SparkSession, root: str, cutoff: int = STORE_CUTOFF) -> DataFrame:
    """Compact the store at ``cutoff``, publish both tiers as one snapshot
    and return the new hourly tier.

    The snapshot begins with the stored tables as they are; only the days
    that change are written.
    """
    t = _tables(spark, root)
    store = TierStore(spark, new_work_path(spark, "compact"))
    store.adopt(t.path("request_log"), t.path("hourly_stats"), t.path("rollup_legacy"))
    return store.read_hourly(compact_into(store, cutoff))


def compaction_replay_job(
    spark: SparkSession, root: str, cutoff: int = STORE_CUTOFF, steps: int = REPLAY_STEPS
) -> DataFrame:
    """The hourly tier after an hour of five-minute compactions after ``cutoff``.

    What each step left raw is written beside it: see :func:`replay_into`.
    """
    t = _tables(spark, root)
    cutoffs = [cutoff + COMPACTION_INTERVAL * k for k in range(1, steps + 1)]
    return replay_into(t.raw(), t.hourly(), cutoffs, new_work_path(spark, "replay"))


def replay_into(raw: DataFrame, hourly: DataFrame, cutoffs: list[int], path: str) -> DataFrame:
    """Replay compactions and return the hourly tier after the last.

    ``path`` gets every raw row that outlived the first step once, with the
    ``step`` that folded it, or one more than the last; the remainder of
    step ``k`` is the rows with ``step > k``.
    """
    step = F.coalesce(rollup.slice_step(F.col("ts"), cutoffs), F.lit(len(cutoffs) + 1))
    raw.withColumn("step", step).where("step > 1").hint("rebalance", "step").write.partitionBy("step").parquet(path)
    return rollup.compaction_replay(raw, hourly, cutoffs)[1]


# --- import -----------------------------------------------------------------


def log_parse_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest.parse_lines(_tables(spark, root).access_lines())


def log_event_time_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest.event_times(_tables(spark, root).access_lines())


def host_enrich_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    parsed = ingest.parse_lines(t.access_lines()).select("segment", "line_no", "host")
    return ingest.enrich_hosts(parsed, t.host_map()).select("segment", "line_no", "host", *KEY)


def _audit(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return ingest.audit_lines(t.access_lines(), t.host_map())


def log_line_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Every line's outcome, written once as a table partitioned by outcome.

    Skipped lines keep their text, so the ``outcome=malformed``,
    ``outcome=unknown_host`` and ``outcome=bad_time`` folders are the
    quarantine; the result is read back from the table, so lines are parsed
    only once.
    """
    t = _tables(spark, root)
    audited = ingest.audit_lines(t.access_lines(), t.host_map(), keep_value=True)
    skipped = F.col("outcome").isin(*ingest.SKIPPED)
    path = new_work_path(spark, "line_audit")
    audited.select(
        "segment", "line_no", *KEY, "ts", F.when(skipped, F.col("value")).alias("value"), "outcome"
    ).write.partitionBy("outcome").parquet(path)
    schema = "segment string, line_no long, network string, service string, ts long, value string, outcome string"
    return spark.read.schema(schema).parquet(path).select("segment", "line_no", "outcome", *KEY, "ts")


def import_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest.import_summary(_audit(spark, root))


def import_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest.import_counts(_audit(spark, root))


def unknown_hosts_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return ingest.unknown_hosts(t.access_lines(), t.host_map())


def segment_summary_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return ingest.segment_summary(_audit(spark, root), t.log_segments())


def current_rate_series_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return ingest.current_rate_series(ingest.import_events(t.access_lines(), t.host_map()))


def import_lines(lines: DataFrame, host_map: DataFrame, path: str) -> dict:
    """Append the imported log lines to the raw tier table at ``path``.

    Classifies every line once and returns the import's line counts,
    ``total_lines``, ``imported`` and ``skipped``, observed during the same
    write (blank lines count only as read).
    """
    audited = ingest.audit_lines(lines, host_map)
    observation = Observation("import")
    outcome = F.col("outcome")
    observed = audited.observe(
        observation,
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(outcome == ingest.IMPORTED).alias("imported"),
        F.count_if(outcome.isin(*ingest.SKIPPED)).alias("skipped"),
    )
    append_raw(observed.filter(outcome == ingest.IMPORTED).select(*RAW_COLUMNS), path)
    return observation.get


def log_import_job(spark: SparkSession, root: str) -> DataFrame:
    """Import every access-log line into a new raw tier table; return its rows."""
    t = _tables(spark, root)
    return import_into(t.access_lines(), t.host_map(), new_work_path(spark, "import"))


def import_into(lines: DataFrame, host_map: DataFrame, path: str) -> DataFrame:
    """Import lines into ``path``/raw, and write their counts to ``path``/report as JSON."""
    spark = lines.sparkSession
    counts = import_lines(lines, host_map, f"{path}/raw")
    report = spark.range(1).select(*(F.lit(counts[name]).cast("long").alias(name) for name in ("total_lines", "imported", "skipped")))
    report.write.json(f"{path}/report")
    return read_raw(spark, f"{path}/raw")


def request_append_job(spark: SparkSession, root: str) -> DataFrame:
    """Append the stored raw rows as one batch to an empty raw tier table."""
    path = new_work_path(spark, "request_append")
    append_raw(_tables(spark, root).raw(), path)
    return read_raw(spark, path)


def backfill(
    spark: SparkSession,
    lines: DataFrame,
    host_map: DataFrame,
    cutoff: int,
    store_root: str | None = None,
    keep_seconds: float = KEPT_SECONDS,
) -> TierStore:
    """Build both tiers from historical log lines in one batch job.

    Lines are imported once into a raw table; events before ``cutoff`` are
    then folded into hourly rollups and the rest stay raw, so every event
    is in exactly one tier.  Both tiers are published together as the first
    version of an empty store, which a compaction stream can then continue.
    """
    events_path = new_work_path(spark, "imported")
    import_lines(lines, host_map, events_path)
    empty = spark.createDataFrame([], HOURLY_SCHEMA)
    raw, hourly = rollup.compact(read_raw(spark, events_path), empty, cutoff)
    store = TierStore(spark, store_root or new_work_path(spark, "backfill"), keep_seconds)
    if not store.publish(1, raw, hourly):
        raise ValueError(f"the store already holds data: {store.root}")
    return store


def import_backfill_job(spark: SparkSession, root: str, cutoff: int = STORE_CUTOFF) -> DataFrame:
    t = _tables(spark, root)
    return backfill(spark, t.access_lines(), t.host_map(), cutoff).read()[1]


def log_service_stats_job(
    spark: SparkSession, root: str, as_of: int = STORE_AS_OF, cutoff: int = STORE_CUTOFF
) -> DataFrame:
    """From log lines to stats: backfill both tiers, then report on them."""
    t = _tables(spark, root)
    raw, hourly = backfill(spark, t.access_lines(), t.host_map(), cutoff).read()
    return stats.service_stats(raw, hourly, t.keys(), load_periods(t.periods()), as_of)


def log_traffic_chart_job(
    spark: SparkSession, root: str, as_of: int = STORE_AS_OF, cutoff: int = STORE_CUTOFF
) -> DataFrame:
    """From log lines to charts: backfill both tiers, then chart them."""
    t = _tables(spark, root)
    raw, hourly = backfill(spark, t.access_lines(), t.host_map(), cutoff).read()
    return chart.traffic_chart(raw, hourly, t.keys(), load_periods(t.periods()), as_of)


# --- health -----------------------------------------------------------------


def stale_keys_job(spark: SparkSession, root: str, as_of: int = STORE_AS_OF) -> DataFrame:
    t = _tables(spark, root)
    return health.stale_keys(t.raw(), t.hourly(), t.keys(), as_of)


def latency_trend_job(spark: SparkSession, root: str, as_of: int = STORE_AS_OF, period: str = "daily") -> DataFrame:
    raw, hourly, keys, periods = _report_inputs(spark, root)
    return health.latency_trend(raw, hourly, keys, select_periods(periods, period)[0], as_of)


def status_mix_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return health.status_mix(ingest.import_events(t.access_lines(), t.host_map()))


def traffic_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return health.traffic_gaps(t.raw(), t.hourly(), t.keys())


def latency_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return health.latency_quantiles(ingest.import_events(t.access_lines(), t.host_map()))


def error_budget_job(spark: SparkSession, root: str, as_of: int = STORE_AS_OF) -> DataFrame:
    return health.error_budget(*_report_inputs(spark, root), as_of)


def traffic_forecast_job(spark: SparkSession, root: str, as_of: int = STORE_AS_OF) -> DataFrame:
    t = _tables(spark, root)
    return forecast.traffic_forecast(t.raw(), t.hourly(), t.keys(), as_of)


# --- clients, connections and log files -------------------------------------------


def top_clients_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return clients.top_clients(t.access_lines(), t.host_map())


def active_clients_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return clients.active_clients(t.access_lines(), t.host_map())


def route_stats_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return clients.route_stats(t.access_lines(), t.host_map())


def wss_concurrency_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return concurrency.peak_connections(ingest.import_events(t.access_lines(), t.host_map()))


def duplicate_segments_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return segments.duplicate_segments(t.access_lines(), t.host_map())


def late_segment_impact_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return segments.late_segment_impact(t.access_lines(), t.log_segments(), t.host_map())


def store_reconcile_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return reconcile.store_reconcile(ingest.import_events(t.access_lines(), t.host_map()), t.raw(), t.hourly())


def store_repair_job(spark: SparkSession, root: str, cutoff: int = STORE_CUTOFF) -> DataFrame:
    """Rebuild the stored hours that the logs cover and return the repaired hourly tier.

    The repaired store is a new one that begins with the stored tables.
    """
    t = _tables(spark, root)
    store = TierStore(spark, new_work_path(spark, "repair"))
    store.adopt(t.path("request_log"), t.path("hourly_stats"), t.path("rollup_legacy"))
    return repaired_hours(store, repair_into(store, t.access_lines(), t.log_segments(), t.host_map(), cutoff))


# --- catalog ----------------------------------------------------------------


def key_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return catalog.key_catalog(t.host_map(), t.endpoints())


def segment_lag_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog.segment_lag(_tables(spark, root).log_segments())


"""From access-log lines to typed request events.

Every operator here is a narrow, per-line transformation plus at most one
join with the host map, so import runs without a shuffle: the host map is a
small dimension that is broadcast once its row count is checked.

Outcomes of a line, tested in this order:

``blank``
    empty or only whitespace;
``malformed``
    does not fit the line grammar;
``unknown_host``
    the host is not, exactly and case-sensitively, a host of the host map;
``bad_time``
    the time text does not give a real instant;
``imported``
    everything else: one request event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourfold.functions.logline import (
    BLANK_PATTERN,
    fits_grammar,
    line_fields,
    parse_response_time,
    parse_status,
    with_event_time,
)
from hourfold.functions.numbers import rate
from hourfold.functions.timefmt import epoch_seconds
from hourfold.model import KEY, RAW_COLUMNS
from hourfold.session import bounded_broadcast, spread

BLANK = "blank"
MALFORMED = "malformed"
UNKNOWN_HOST = "unknown_host"
BAD_TIME = "bad_time"
IMPORTED = "imported"
SKIPPED = (MALFORMED, UNKNOWN_HOST, BAD_TIME)


def _host_lookup(host_map: DataFrame) -> DataFrame:
    hosts = host_map.select("host", *KEY).dropna(subset=["host"])
    return bounded_broadcast(hosts)


def split_lines(lines: DataFrame, keep_value: bool = False) -> DataFrame:
    """Every line with its grammar fields.

    Adds ``blank`` and ``fits`` flags, and ``host``, ``time_text``,
    ``status``, ``response_time`` for lines that fit (null otherwise).
    The grammar pattern runs once per line.  The line text itself is kept
    only with ``keep_value``.
    """
    fields = line_fields(F.col("value"))
    captured = spread(lines).withColumn("_fields", fields)
    fits = fits_grammar(F.col("_fields"))
    passthrough = [c for c in lines.columns if keep_value or c != "value"]
    return captured.select(
        *passthrough,
        F.when(fits, F.lit(False)).otherwise(F.coalesce(F.col("value").rlike(BLANK_PATTERN), F.lit(True))).alias("blank"),
        F.coalesce(fits, F.lit(False)).alias("fits"),
        F.when(fits, F.element_at("_fields", 4)).alias("host"),
        F.when(fits, F.element_at("_fields", 1)).alias("time_text"),
        F.when(fits, parse_status(F.element_at("_fields", 2))).alias("status"),
        F.when(fits, parse_response_time(F.element_at("_fields", 3))).alias("response_time"),
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Lines that fit the grammar: ``host, time_text, status, response_time``.

    Hosts and times are not checked here; identical lines stay separate.
    """
    passthrough = [c for c in lines.columns if c != "value"]
    split = split_lines(lines).observe(
        "parsed_lines",
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("fits")).alias("well_formed"),
    )
    return split.filter(F.col("fits")).select(*passthrough, "host", "time_text", "status", "response_time")


def event_times(lines: DataFrame) -> DataFrame:
    """Lines that fit the grammar with their time text and epoch ``ts``."""
    passthrough = [c for c in lines.columns if c != "value"]
    return with_event_time(parse_lines(lines).select(*passthrough, "time_text"))


def enrich_hosts(parsed: DataFrame, host_map: DataFrame) -> DataFrame:
    """Attach ``network, service`` by exact host match; unknown hosts drop out."""
    return parsed.join(_host_lookup(host_map), on="host", how="inner")


def audit_lines(lines: DataFrame, host_map: DataFrame, keep_value: bool = False) -> DataFrame:
    """Every line with its ``outcome``; ``network, service`` for known hosts
    with a time, and ``ts, status, response_time`` for imported lines.

    With ``keep_value`` the line text is carried along, so skipped lines can
    be quarantined without joining back to the log table.
    """
    split = split_lines(lines, keep_value).join(_host_lookup(host_map), on="host", how="left")
    with_ts = with_event_time(split)
    outcome = (
        F.when(F.col("blank"), F.lit(BLANK))
        .when(~F.col("fits"), F.lit(MALFORMED))
        .when(F.col("network").isNull(), F.lit(UNKNOWN_HOST))
        .when(F.col("ts").isNull(), F.lit(BAD_TIME))
        .otherwise(F.lit(IMPORTED))
    )
    passthrough = [c for c in lines.columns if keep_value or c != "value"]
    audited = with_ts.withColumn("outcome", outcome)
    imported = F.col("outcome") == IMPORTED
    timed = F.col("outcome").isin(BAD_TIME, IMPORTED)
    # The outcome counts are published as observed metrics.  Observing also
    # keeps later filters on the outcome above this point, so the optimizer
    # does not copy the parse expressions into them.
    audited = audited.observe(
        "line_outcomes",
        *[F.count_if(F.col("outcome") == name).alias(name) for name in (BLANK, *SKIPPED, IMPORTED)],
    )
    return audited.select(
        *passthrough,
        "outcome",
        F.when(timed, F.col("network")).alias("network"),
        F.when(timed, F.col("service")).alias("service"),
        "host",
        F.when(imported, F.col("ts")).alias("ts"),
        F.when(imported, F.col("status")).alias("status"),
        F.when(imported, F.col("response_time")).alias("response_time"),
    )


def import_events(lines: DataFrame, host_map: DataFrame) -> DataFrame:
    """Typed request events of every imported line, identical lines kept."""
    audited = audit_lines(lines, host_map)
    return audited.filter(F.col("outcome") == IMPORTED).select(*RAW_COLUMNS)


def imported_lines(lines: DataFrame, host_map: DataFrame, **more: Column) -> DataFrame:
    """Request events with the other columns of their lines, and ``more`` columns read from the line's ``value``."""
    audited = audit_lines(lines, host_map, keep_value=bool(more)).filter(F.col("outcome") == IMPORTED)
    others = [c for c in lines.columns if c not in ("value", *RAW_COLUMNS)]
    return audited.select(*others, *RAW_COLUMNS, *[column.alias(name) for name, column in more.items()])


def import_summary(audited: DataFrame) -> DataFrame:
    """Lines read, imported and skipped; blank lines count only as read."""
    return audited.agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(F.col("outcome") == IMPORTED).alias("imported"),
        F.count_if(F.col("outcome").isin(*SKIPPED)).alias("skipped"),
    )


def import_counts(audited: DataFrame) -> DataFrame:
    """Imported lines per ``network/service`` key, in key order."""
    imported = audited.filter(F.col("outcome") == IMPORTED)
    return (
        imported.groupBy(F.concat_ws("/", *KEY).alias("key"))
        .agg(F.count(F.lit(1)).alias("records"))
        .orderBy("key")
    )


def unknown_hosts(lines: DataFrame, host_map: DataFrame) -> DataFrame:
    """Hosts of well-formed lines that the host map does not know.

    One row per host text as written, with its line count and the first and
    last readable time among its lines.
    """
    parsed = parse_lines(lines).select("host", "time_text")
    unknown = with_event_time(parsed.join(_host_lookup(host_map), on="host", how="left_anti"))
    return unknown.groupBy("host").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def segment_summary(audited: DataFrame, segments: DataFrame) -> DataFrame:
    """Per log file: lines read, imported, skipped and blank, the imported
    time range and imported lines older than the file's opening time."""
    opened = bounded_broadcast(
        segments.select("segment", epoch_seconds(F.col("opened_at")).alias("opened_ts"))
    )
    per_line = audited.join(opened, on="segment", how="left")
    imported = F.col("outcome") == IMPORTED
    counts = per_line.groupBy("segment").agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(imported).alias("imported"),
        F.count_if(F.col("outcome").isin(*SKIPPED)).alias("skipped"),
        F.count_if(F.col("outcome") == BLANK).alias("blank"),
        F.min(F.when(imported, F.col("ts"))).alias("min_ts"),
        F.max(F.when(imported, F.col("ts"))).alias("max_ts"),
        F.count_if(imported & (F.col("ts") < F.col("opened_ts"))).alias("late_lines"),
    )
    zero = F.lit(0).cast("long")
    return segments.select("segment").join(counts, on="segment", how="left").select(
        "segment",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("total_lines", "imported", "skipped", "blank")],
        "min_ts",
        "max_ts",
        F.coalesce(F.col("late_lines"), zero).alias("late_lines"),
    )


def current_rate_series(events: DataFrame) -> DataFrame:
    """Per key and minute boundary ``m``: events with ``m - 60 <= ts <= m``.

    Each event lands on the boundary at or after it, and an event exactly on
    a boundary also on the next one; the count is the "current" figure a
    dashboard would have shown at ``m``.  Only boundaries with events appear.
    """
    ts = F.col("ts")
    on_boundary = F.pmod(ts, F.lit(60)) == 0
    boundaries = F.when(on_boundary, F.array(ts, ts + F.lit(60))).otherwise(
        F.array(ts + F.pmod(-ts, F.lit(60)))
    )
    counts = (
        events.select(*KEY, F.explode(boundaries).alias("minute_ts"))
        .groupBy(*KEY, "minute_ts")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counts.select(*KEY, "minute_ts", rate(F.col("n") / F.lit(60)).alias("current_req_per_sec"))


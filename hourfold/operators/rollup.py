"""Hourly rollups: folding raw requests into mergeable hourly rows.

A rollup row ``(request_count, error_count, avg_response_time, peak_rps)``
per key and hour is a partial aggregate that later slices merge into:
counts add, means combine weighted by request count (null if either side's
mean is null), and the peak, the busiest minute's requests per second, only
ever rises.  All hourly figures come from one minute-level aggregate, so a
compaction reads the raw tier once and shuffles only partials.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourfold.functions.timefmt import hour_of, minute_of
from hourfold.model import DAY, HOUR, HOURLY_COLUMNS, KEY, MINUTE
from hourfold.operators.tiers import weighted_raw

ROLLUP_KEY = KEY + ["hour_ts"]


def minute_counts(raw: DataFrame) -> DataFrame:
    """Requests per key and clock minute; identical rows count separately."""
    return weighted_raw(raw).groupBy(*KEY, minute_of(F.col("ts")).alias("minute_ts")).agg(
        F.sum("requests").alias("request_count")
    )


def _minute_partials(raw: DataFrame, extra: list[str] | None = None) -> DataFrame:
    extra = extra or []
    return weighted_raw(raw, keep=extra).groupBy(*KEY, *extra, minute_of(F.col("ts")).alias("minute_ts")).agg(
        F.sum("requests").alias("n"),
        F.sum("errors").alias("e"),
        F.sum("rt_sum").alias("rt_sum"),
        F.sum("rt_n").alias("rt_n"),
    )


def hour_partials(raw: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Rollup rows of raw events per key and hour (and the ``by`` columns).

    ``peak_rps`` is the largest per-minute count within the hour over 60;
    it derives from the same minute aggregate as the counts.
    """
    by = by or []
    minutes = _minute_partials(raw, by)
    return minutes.groupBy(*KEY, *by, hour_of(F.col("minute_ts")).alias("hour_ts")).agg(
        F.sum("n").alias("request_count"),
        F.sum("e").alias("error_count"),
        F.when(F.sum("rt_n") > 0, F.sum("rt_sum") / F.sum("rt_n")).alias("avg_response_time"),
        (F.max("n") / F.lit(MINUTE)).alias("peak_rps"),
    )


def before(raw: DataFrame, cutoff: int) -> DataFrame:
    return raw.filter(F.col("ts") < F.lit(cutoff))


def hourly_rollup(raw: DataFrame, cutoff: int) -> DataFrame:
    """Count, errors and mean response time per key and hour, over ``ts < cutoff``."""
    return hour_partials(before(raw, cutoff)).select(
        *ROLLUP_KEY, "request_count", "error_count", "avg_response_time"
    )


def hourly_peak(raw: DataFrame, cutoff: int) -> DataFrame:
    """Busiest minute of each hour in requests per second, over ``ts < cutoff``.

    A minute split by the cutoff counts only its part before it.
    """
    return hour_partials(before(raw, cutoff)).select(*ROLLUP_KEY, "peak_rps")


def raw_retention(raw: DataFrame, cutoff: int) -> DataFrame:
    """The raw tier after a compaction at ``cutoff``: rows with ``ts >= cutoff``."""
    return raw.filter(F.col("ts") >= F.lit(cutoff))


def peak_backfill(hourly: DataFrame) -> DataFrame:
    """Give rows without a recorded peak its lower bound ``request_count / 3600``.

    Idempotent: a backfilled peak is no longer 0.
    """
    missing = (F.coalesce(F.col("peak_rps"), F.lit(0.0)) == 0) & (F.col("request_count") > 0)
    return hourly.withColumn(
        "peak_rps",
        F.when(missing, F.col("request_count") / F.lit(HOUR)).otherwise(F.col("peak_rps")),
    )


def _part(df: DataFrame, step: Column) -> DataFrame:
    return df.select(
        *ROLLUP_KEY,
        step.cast("int").alias("step"),
        F.col("request_count").cast("long").alias("n"),
        F.col("error_count").cast("long").alias("e"),
        F.col("avg_response_time").cast("double").alias("a"),
        F.col("peak_rps").cast("double").alias("p"),
    )


def _merge(acc: Column, x: Column) -> Column:
    """Merge rule of two rollup parts, older one first."""
    total = acc["n"] + x["n"]
    mean = F.when(
        total > 0, (acc["a"] * acc["n"] + x["a"] * x["n"]) / total
    ).otherwise(F.lit(None).cast("double"))
    return F.struct(
        x["step"].alias("step"),
        total.alias("n"),
        (acc["e"] + x["e"]).alias("e"),
        mean.alias("a"),
        F.greatest(F.coalesce(acc["p"], F.lit(0.0)), x["p"]).alias("p"),
    )


def fold_parts(parts: DataFrame) -> DataFrame:
    """Merge the parts of each key and hour in ``step`` order.

    A group holds at most one part per step (copies of a stored row are one
    part), so its size is bounded by the number of steps, not by traffic.
    """
    ordered = F.array_sort(F.array_distinct(F.collect_list(F.struct("step", "n", "e", "a", "p"))))
    grouped = parts.groupBy(*ROLLUP_KEY).agg(ordered.alias("parts"))
    folded = F.aggregate(
        F.slice("parts", 2, F.size("parts") - 1),
        F.element_at("parts", 1),
        _merge,
    )
    return grouped.select(*ROLLUP_KEY, folded.alias("r")).select(
        *ROLLUP_KEY,
        F.col("r.n").alias("request_count"),
        F.col("r.e").alias("error_count"),
        F.col("r.a").alias("avg_response_time"),
        F.col("r.p").alias("peak_rps"),
    )


def merge_rollups(stored: DataFrame, delta: DataFrame) -> DataFrame:
    """Upsert ``delta`` rollups into ``stored`` ones.

    A side is detected by its presence, not by its mean: only stored rows
    pass unchanged, only new ones are taken as they are, and both combine by
    the merge rule.  One aggregation; no join of the whole hourly tier.
    """
    union = _part(stored, F.lit(0)).unionByName(_part(delta, F.lit(1)))
    stored_side = F.col("step") == 0
    sides = union.groupBy(*ROLLUP_KEY).agg(
        F.max(F.when(stored_side, F.lit(1))).alias("has0"),
        F.max(F.when(stored_side, F.col("n"))).alias("n0"),
        F.max(F.when(stored_side, F.col("e"))).alias("e0"),
        F.max(F.when(stored_side, F.col("a"))).alias("a0"),
        F.max(F.when(stored_side, F.col("p"))).alias("p0"),
        F.max(F.when(~stored_side, F.lit(1))).alias("has1"),
        F.sum(F.when(~stored_side, F.col("n"))).alias("n1"),
        F.sum(F.when(~stored_side, F.col("e"))).alias("e1"),
        F.max(F.when(~stored_side, F.col("a"))).alias("a1"),
        F.max(F.when(~stored_side, F.col("p"))).alias("p1"),
    )
    both = F.col("has0").isNotNull() & F.col("has1").isNotNull()
    only_new = F.col("has0").isNull()
    total = F.col("n0") + F.col("n1")

    def pick(stored_value: Column, new_value: Column, merged: Column) -> Column:
        return F.when(both, merged).when(only_new, new_value).otherwise(stored_value)

    return sides.select(
        *ROLLUP_KEY,
        pick(F.col("n0"), F.col("n1"), total).alias("request_count"),
        pick(F.col("e0"), F.col("e1"), F.col("e0") + F.col("e1")).alias("error_count"),
        pick(
            F.col("a0"),
            F.col("a1"),
            F.when(total > 0, (F.col("a0") * F.col("n0") + F.col("a1") * F.col("n1")) / total),
        ).alias("avg_response_time"),
        pick(
            F.col("p0"),
            F.col("p1"),
            F.greatest(F.coalesce(F.col("p0"), F.lit(0.0)), F.col("p1")),
        ).alias("peak_rps"),
    )


def touched_days(raw: DataFrame) -> list[int]:
    """UTC days, counted from 1970, that hold raw rows: a few recent ones and those of late rows."""
    days = raw.select(F.floor(F.col("ts") / DAY).alias("day")).distinct().collect()
    return sorted(row["day"] for row in days)


def split_days(stored: DataFrame, days: list[int]) -> tuple[DataFrame, DataFrame]:
    """Stored rollups of the given days, and all others."""
    if not days:
        return stored.limit(0), stored
    hour = F.col("hour_ts")
    chosen = F.floor(hour / DAY).isin(days)
    return stored.filter((hour >= days[0] * DAY) & (hour < (days[-1] + 1) * DAY) & chosen), stored.filter(~chosen)


def _merged(stored: DataFrame, raw: DataFrame) -> DataFrame:
    """``stored`` with the rollups of ``raw``; days without raw rows pass by without a shuffle."""
    old, rest = split_days(stored, touched_days(raw))
    return merge_rollups(old, hour_partials(raw)).select(*HOURLY_COLUMNS).unionByName(rest.select(*HOURLY_COLUMNS))


def rollup_merge(stored: DataFrame, raw: DataFrame, cutoff: int) -> DataFrame:
    """Counts and means of the stored tier after merging raw rows ``ts < cutoff``."""
    return _merged(stored, before(raw, cutoff)).select(*ROLLUP_KEY, "request_count", "error_count", "avg_response_time")


def peak_merge(stored: DataFrame, raw: DataFrame, cutoff: int) -> DataFrame:
    """Stored peaks raised to the busiest minute seen in raw rows ``ts < cutoff``."""
    new = hour_partials(before(raw, cutoff)).select(*ROLLUP_KEY, "peak_rps")
    peaks = stored.select(*ROLLUP_KEY, F.coalesce(F.col("peak_rps"), F.lit(0.0)).alias("peak_rps"))
    old, rest = split_days(peaks, touched_days(before(raw, cutoff)))
    return old.unionByName(new).groupBy(*ROLLUP_KEY).agg(F.max("peak_rps").alias("peak_rps")).unionByName(rest)


def compact(raw: DataFrame, stored: DataFrame, cutoff: int) -> tuple[DataFrame, DataFrame]:
    """Move raw events with ``ts < cutoff`` into the hourly tier.

    Returns ``(raw, hourly)``: the raw rows at or after the cutoff, and every
    stored or new hourly row with the slice merged in.  Request totals are
    preserved, and compacting the result again at the same cutoff changes
    nothing.  Results can be compacted on and on.  A long history is better
    kept in a store, where untouched days stay where they are: see
    :func:`hourfold.plans.compaction.compact_into`.
    """
    merged = merge_rollups(stored, hour_partials(before(raw, cutoff)))
    return raw_retention(raw, cutoff), merged.select(*HOURLY_COLUMNS)


def slice_step(ts: Column, cutoffs: list[int]) -> Column:
    """1-based index of the compaction that folds ``ts``; null if none does."""
    step = F.when(ts < F.lit(cutoffs[0]), F.lit(1))
    for index, cutoff in enumerate(cutoffs[1:], start=2):
        step = step.when(ts < F.lit(cutoff), F.lit(index))
    return step


def compaction_replay(raw: DataFrame, stored: DataFrame, cutoffs: list[int]) -> tuple[DataFrame, DataFrame]:
    """Apply compaction at each of the increasing ``cutoffs`` in turn.

    Step 1 folds rows before the first cutoff, step k those between cutoffs
    k-1 and k.  Peaks and means depend on the slicing, exactly as repeated
    compactions would leave them; counts equal one compaction at the last
    cutoff.  All steps are computed in one pass and merged per key and hour
    in step order.  Returns ``(raw, hourly)`` after the last step.
    """
    if list(cutoffs) != sorted(cutoffs) or not cutoffs:
        raise ValueError("cutoffs must be a non-empty increasing list")
    stepped = raw.withColumn("step", slice_step(F.col("ts"), cutoffs)).filter(F.col("step").isNotNull())
    slices = hour_partials(stepped, by=["step"])
    old, rest = split_days(stored, touched_days(before(raw, cutoffs[-1])))
    parts = _part(old, F.lit(0)).unionByName(_part(slices, F.col("step")))
    return raw_retention(raw, cutoffs[-1]), fold_parts(parts).select(*HOURLY_COLUMNS).unionByName(rest.select(*HOURLY_COLUMNS))


def late_arrivals(raw: DataFrame, stored: DataFrame, cutoff: int) -> DataFrame:
    """Raw rows older than the last compaction's cutoff, per key and hour.

    ``stored`` tells whether the hourly tier already holds that hour, so the
    next compaction merges into it.  One aggregation over the late rows and
    the stored hour keys since the earliest of them; older history is not
    read.
    """
    earliest = before(raw, cutoff).agg(F.min("ts")).first()[0]
    stored = stored.filter(F.col("hour_ts") >= F.lit(cutoff if earliest is None else earliest - earliest % 3600))
    late = weighted_raw(before(raw, cutoff)).select(*KEY, hour_of(F.col("ts")).alias("hour_ts"), F.col("requests").alias("late"))
    hours = stored.select(*ROLLUP_KEY, F.lit(0).alias("late"))
    return (
        late.unionByName(hours)
        .groupBy(*ROLLUP_KEY)
        .agg(F.sum("late").alias("late_events"), F.min("late").alias("first"))
        .filter(F.col("late_events") > 0)
        .select(*ROLLUP_KEY, F.col("late_events").cast("long"), (F.col("first") == 0).alias("stored"))
    )

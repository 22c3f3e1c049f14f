"""Rounding, number text and time labels."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from hourfold.functions import logline
from hourfold.functions.logline import with_event_time
from hourfold.functions.numbers import compact_number, fixed, full_number, percent_text, rate
from hourfold.functions.timefmt import bucket_label, log_time_text


def _one_column(spark, values, expression, kind="double"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, x {kind}")
    return [r[0] for r in df.orderBy("i").select(expression(F.col("x"))).collect()]


def test_rate_rounds_half_up_on_the_binary_value(spark):
    inputs = [0.0, 4 / 86400, 5 / 86400, 0.00999, 0.015, 1 / 60, 0.125, 1.005, 2.675]
    expected = [0.0, 0.0, 0.0001, 0.01, 0.01, 0.02, 0.13, 1.0, 2.67]
    assert _one_column(spark, inputs, rate) == expected


def test_fixed_matches_exact_decimal_rounding(spark):
    rng = random.Random(7)
    values = [rng.uniform(0, 2) for _ in range(3000)]
    values += [k / 1000 + 0.0005 for k in range(0, 2000)]
    values += [k / 200 for k in range(0, 400)]
    for digits in (2, 4):
        got = _one_column(spark, values, lambda c, d=digits: fixed(c, d))
        quantum = Decimal(1).scaleb(-digits)
        want = [float(Decimal(v).quantize(quantum, rounding=ROUND_HALF_UP)) for v in values]
        assert got == want


def test_percent_text(spark):
    assert _one_column(spark, [1.0, 2 / 3, 0.0, 19 / 20], percent_text) == ["100.00%", "66.67%", "0.00%", "95.00%"]


def test_compact_number(spark):
    inputs = [0.0004, 0.07, 999.0, 1000.0, 1005.0, 999999.0, 1234567.0, 1e9, 0.0, 12.5]
    expected = ["0", "0.07", "999", "1.00K", "1.00K", "1000.00K", "1.23M", "1.00B", "0", "12.5"]
    assert _one_column(spark, inputs, compact_number) == expected


def test_full_number(spark):
    assert _one_column(spark, [0, 1234567, 999], full_number, "long") == ["0", "1,234,567", "999"]


def test_bucket_labels_are_utc_english_whatever_the_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Santiago")
    try:
        start = 1772197200  # 2026-02-27 13:00 UTC, a Friday
        rows = spark.createDataFrame(
            [(86400,), (604800,), (2592000,), (31536000,)], "p long"
        ).select(bucket_label(F.lit(start).cast("long"), F.col("p")).alias("label")).collect()
        assert [r.label for r in rows] == ["13:00", "Fri", "Feb 27", "Feb 26"]
        text = spark.range(1).select(log_time_text(F.lit(1772260860).cast("long"))).first()[0]
        assert text == "28/Feb/2026:06:41:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_staged_compact_number_matches_the_expression(spark):
    from hourfold.functions.numbers import with_compact_number

    inputs = [0.0004, 0.07, 999.0, 1000.0, 1005.0, 999999.0, 1234567.0, 1e9, 0.0, 12.5, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(inputs)], "i int, x double")
    staged = [r.t for r in with_compact_number(df, "x", "t").orderBy("i").collect()]
    direct = [r[0] for r in df.orderBy("i").select(compact_number(F.col("x"))).collect()]
    assert staged == direct
    assert staged[-1] is None


def test_log_times_that_exist_and_those_that_do_not(spark):
    """Whatever the session zone; the time texts are made up for the test."""
    texts = {
        "28/Feb/2026:01:01:00 +0000": 1772240460,
        "x 8/fEB/2026:1:1:0   -0330 y": 1770525060,
        "29/Feb/2024:23:59:59 +2359": 1709164859,
        "7/Sep/2025:00:30:00 +0000": 1757205000,  # skipped by the clocks of Santiago
        **dict.fromkeys(
            ["028/Feb/2026:01:01:00 +0000", "28/Feb/026:01:01:00 +0000", "28/Feb/2026:001:01:00 +0000", "29/Feb/2026:01:01:00 +0000",
             "28/Feb/2026:24:01:00 +0000", "28/Feb/2026:01:01:60 +0000", "28/Foo/2026:01:01:00 +0000", "28/Feb/2026:01:01:00 +2400",
             "28/Feb/2026:01:01:00 -0960", "-", ""]
        ),
    }
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Santiago")
    try:
        rows = with_event_time(spark.createDataFrame([(text,) for text in texts], "time_text string")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert {r.time_text: r.ts for r in rows} == texts


def test_usual_log_times_are_read_without_a_search(spark, monkeypatch):
    """The search, which here finds nothing, is only for other texts; the times are made up for the test."""
    monkeypatch.setattr(logline, "_TIME_FIELDS_OUT", "////")
    texts = {"28/Feb/2026:01:01:00 +0000": 1772240460, "28/feb/2026:01:01:00 -0130 y": 1772245860, "at 28/Feb/2026:01:01:00 +0000": None}
    rows = with_event_time(spark.createDataFrame([(text,) for text in texts], "time_text string")).collect()
    assert {r.time_text: r.ts for r in rows} == texts

"""Rounding and number text as column expressions.

Rates are rounded half up on the exact binary value of the double, the way
decimal text is produced from it.  Spark's ``round`` and ``format_number``
round a decimal rendering instead (or ties to even), which changes answers
such as 0.015 (exactly 0.01499999...) or 1.005; hence :func:`fixed`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2**27 + 1: Veltkamp's constant for splitting a double into two halves
# whose products with a small power of ten are exact.
_SPLITTER = 134217729.0


def fixed(x: Column, digits: int) -> Column:
    """``x`` (>= 0) rounded half up on its exact binary value to ``digits``.

    ``p = x * 10**digits`` is rounded; the error of that product is
    recovered exactly (Dekker's two-product), so a fraction that looks like
    one half is resolved by the sign of the error.
    """
    scale = float(10**digits)
    product = x * F.lit(scale)
    spread = x * F.lit(_SPLITTER)
    high = spread - (spread - x)
    error = (high * F.lit(scale) - product) + (x - high) * F.lit(scale)
    whole = F.floor(product)
    fraction = product - whole
    bump = F.when((fraction > 0.5) | ((fraction == 0.5) & (error >= 0)), F.lit(1)).otherwise(F.lit(0))
    return (whole + bump) / F.lit(scale)


def rate(x: Column) -> Column:
    """Requests per second for display: 4 decimals below 0.01, else 2."""
    return (
        F.when(x == 0, F.lit(0.0))
        .when(x < 0.01, fixed(x, 4))
        .otherwise(fixed(x, 2))
    )


def percent_text(share: Column) -> Column:
    """``share`` (0..1) as a percentage with two decimals and ``%``."""
    return F.format_string("%.2f%%", fixed(share * F.lit(100), 2))


def _trimmed_decimal(x: Column, digits: int) -> Column:
    """``x`` rounded to at most ``digits`` decimals, trailing zeros dropped,
    with comma thousands separators in the whole part."""
    return _trimmed_rounded(fixed(x, digits), digits)


def _trimmed_rounded(rounded: Column, digits: int) -> Column:
    scale = 10**digits
    units = F.round(rounded * F.lit(scale)).cast("long")
    whole = F.format_number(F.floor(units / F.lit(scale)), 0)
    part = F.pmod(units, F.lit(scale))
    decimals = F.regexp_replace(F.lpad(part.cast("string"), digits, "0"), "0+$", "")
    return F.when(part == 0, whole).otherwise(F.concat(whole, F.lit("."), decimals))


def compact_number(x: Column) -> Column:
    """Short figure: ``1.23B``, ``4.56M``, ``7.89K``, or up to 3 decimals below 1000."""

    def scaled(divisor: float, suffix: str) -> Column:
        return F.concat(F.format_string("%.2f", fixed(x / F.lit(divisor), 2)), F.lit(suffix))

    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(x >= 1e9, scaled(1e9, "B"))
        .when(x >= 1e6, scaled(1e6, "M"))
        .when(x >= 1e3, scaled(1e3, "K"))
        .otherwise(_trimmed_decimal(x, 3))
    )


def with_compact_number(df: DataFrame, source: str, target: str) -> DataFrame:
    """Add ``target``, :func:`compact_number` of column ``source``.

    The scaled value is projected first and rounded from that column, so
    the rounding expressions stay small however many figures a report
    formats.
    """
    x = F.col(source)
    tmp = f"_{target}"
    divisor = F.when(x >= 1e9, F.lit(1e9)).when(x >= 1e6, F.lit(1e6)).when(x >= 1e3, F.lit(1e3)).otherwise(F.lit(1.0))
    suffix = F.when(x >= 1e9, F.lit("B")).when(x >= 1e6, F.lit("M")).when(x >= 1e3, F.lit("K")).otherwise(F.lit(""))
    scaled = df.select("*", (x / divisor).alias(f"{tmp}_v"), suffix.alias(f"{tmp}_s"))
    value = F.col(f"{tmp}_v")
    rounded = scaled.select("*", fixed(value, 2).alias(f"{tmp}_2"), fixed(value, 3).alias(f"{tmp}_3"))
    text = (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.col(f"{tmp}_s") != "", F.concat(F.format_string("%.2f", F.col(f"{tmp}_2")), F.col(f"{tmp}_s")))
        .otherwise(_trimmed_rounded(F.col(f"{tmp}_3"), 3))
    )
    return rounded.withColumn(target, text).drop(f"{tmp}_v", f"{tmp}_s", f"{tmp}_2", f"{tmp}_3")


def full_number(x: Column) -> Column:
    """Whole number with comma thousands separators: ``1,234,567``."""
    return F.format_number(x, 0)

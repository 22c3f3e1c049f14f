"""Access-log line grammar and time text, as column expressions.

A line reads, from its first character and separated by runs of
whitespace: host, client, ``[time]``, a double-quoted request without a
quote inside, status digits, bytes digits and a response time of digits and
dots; anything after that is ignored.  The time text holds
``d/Mon/yyyy:H:m:s`` followed by whitespace and a ``±hhmm`` offset.

Both patterns are applied once per line: a single ``regexp_replace`` either
rewrites a matching line into its captured fields or, through an empty
alternative, into separators alone.  The fields are then split out, so the
regular expression never runs twice on the same text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourfold.functions.timefmt import HOUR, MINUTE, MONTHS

# The line grammar: host, client, [time], "request", status, bytes, response time.

# Rewrites a line into "time]status]response]host"; a line that does not fit
# becomes "]]]".  Time text, status and response time cannot hold ']', so
# splitting at the first three ']' is exact even if the host holds one.
# What one part matches, the next one never can, so the quantifiers are possessive.
_LINE_FIELDS = (
    r'(?s)^(?:(\S++)\s++\S++\s++\[([^\]]++)\]\s++"[^"]*+"\s++(\d++)\s++\d++\s++([\d.]++).*+|.*+)'
)
_LINE_FIELDS_OUT = "$2]$3]$4]$1"

# Rewrites a time text into "month/year/dTH:m:sZ/±hh/±mm" at its first match;
# text without a match becomes four separators.
_TIME_FIELDS = (
    r"^(?:[\s\S]*?(\d+)/(\w+)/(\d+):(\d+):(\d+):(\d+)\s+([+-])(\d\d)(\d\d)[\s\S]*|[\s\S]*)$"
)
_TIME_FIELDS_OUT = "$2/$3/$1T$4:$5:$6Z/$7$8/$7$9"

# Text that begins as servers write the time: its fields stand at fixed places.
_USUAL_TIME = r"^\d\d/\w{3}/\d{4}:\d\d:\d\d:\d\d [+-]\d{4}"

# Longest prefix of the response text that reads as a decimal number.
_DECIMAL_PREFIX = r"^(\d+\.?\d*|\.\d+)"

# A blank line is empty or holds only whitespace.
BLANK_PATTERN = r"^\s*$"


def line_fields(value: Column) -> Column:
    """Array ``[time_text, status_text, response_text, host]``; all empty
    strings when the line does not fit the grammar."""
    return F.split(F.regexp_replace(value, _LINE_FIELDS, _LINE_FIELDS_OUT), "]", 4)


def fits_grammar(fields: Column) -> Column:
    """True when :func:`line_fields` captured a line (time text is non-empty)."""
    return F.element_at(fields, 1) != ""


def parse_status(status_text: Column) -> Column:
    """Status digits as an integer; null if they overflow."""
    return status_text.try_cast("int")


def parse_response_time(response_text: Column) -> Column:
    """Longest decimal prefix of digits and dots: ``1.2.3`` gives 1.2, ``.5`` 0.5, ``.`` null.

    Only text that is no number as a whole is searched for its prefix.
    """
    prefix = F.regexp_extract(response_text, _DECIMAL_PREFIX, 1)
    return F.coalesce(response_text.try_cast("double"), prefix.try_cast("double"))


def _time_fields(text: Column) -> Column:
    """Array ``[month, year, dTh:m:sZ, ±hh, ±mm]`` of the first time in ``text``."""
    day_and_clock = F.concat(F.substring(text, 1, 2), F.lit("T"), F.substring(text, 13, 8), F.lit("Z"))
    minutes = F.concat(F.substring(text, 22, 1), F.substring(text, 25, 2))
    usual = F.array(F.substring(text, 4, 3), F.substring(text, 8, 4), day_and_clock, F.substring(text, 22, 3), minutes)
    searched = F.split(F.regexp_replace(text, _TIME_FIELDS, _TIME_FIELDS_OUT), "/")
    return F.when(text.rlike(_USUAL_TIME), usual).otherwise(searched)


def with_event_time(df: DataFrame, text: str = "time_text", target: str = "ts") -> DataFrame:
    """Add ``target``: epoch seconds of the access-log time in ``text``, or null.

    The first ``d/Mon/yyyy:H:m:s ±hhmm`` in the text counts; the month is an
    English abbreviation in any letter case.  Null when nothing matches, the
    month is unknown, a number has too many digits or the date, time or
    offset does not exist.  Times as servers write them are cut at fixed
    places, only others are searched with the time pattern.  Spark's own
    timestamp cast checks the date: written out as arithmetic, it made the
    compiled code of an import too large for the JVM to optimise.
    """
    parts = f"_{target}_parts"
    field = [F.element_at(parts, i) for i in range(1, 6)]
    month = F.array_position(F.array(*[F.lit(m.lower()) for m in MONTHS]), F.lower(field[0]))
    local = F.concat_ws("-", field[1], month.cast("string"), field[2]).try_cast("timestamp")
    hours, minutes = field[3].try_cast("int"), field[4].try_cast("int")
    exists = (F.length(field[1]) == 4) & hours.between(-23, 23) & minutes.between(-59, 59)
    ts = F.when(exists, F.unix_seconds(local) - hours * HOUR - minutes * MINUTE)
    return df.withColumn(parts, _time_fields(F.col(text))).withColumn(target, ts).drop(parts)

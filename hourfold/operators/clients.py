"""Who uses a service, and what for: clients and API routes of the logged requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourfold.functions.timefmt import int_div
from hourfold.model import DAY, ERROR_STATUS, KEY
from hourfold.operators.ingest import imported_lines

# A request line: method, target and protocol, with one space between them.
_REQUEST = r"^([A-Z]+) ([^ ]+) HTTP/[^ ]*\z"
_QUOTED = r'^\S+\s+\S+\s+\[[^\]]+\]\s+"([^"]*)"'
NO_CLIENT = "-"
NO_ROUTE = "-"
WEEK_DAYS = 7


def client_of(value: Column) -> Column:
    """The second field of a well-formed line, exactly as written."""
    return F.regexp_extract(value, r"^\S+\s+(\S+)", 1)


def _with_clients(lines: DataFrame, host_map: DataFrame) -> DataFrame:
    return imported_lines(lines, host_map, client=client_of(F.col("value"))).where(F.col("client") != NO_CLIENT)


def top_clients(lines: DataFrame, host_map: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` clients of each key with most requests; ties go to the smaller client text.

    Requests are added up per client first, and every task passes on only
    its own ``count`` busiest clients of a key.
    """
    busiest = Window.partitionBy(*KEY).orderBy(F.col("requests").desc(), "client")
    per_client = _with_clients(lines, host_map).groupBy(*KEY, "client").agg(
        F.count("*").alias("requests"), F.count_if(F.col("status") >= ERROR_STATUS).alias("errors")
    )
    ranked = per_client.withColumn("rank", F.row_number().over(busiest)).where(F.col("rank") <= count)
    return ranked.select(*KEY, "rank", "client", "requests", "errors")


def active_clients(lines: DataFrame, host_map: DataFrame) -> DataFrame:
    """Different clients per key and day, over the week that ends with it, and those seen for the first time.

    Every day from a key's first to its last one with a client has a row.
    No set of clients is gathered: on the days between two visits of a
    client nothing changes, so each visit adds it to the weekly count where
    it was not yet counted, and takes it away a week later unless it has
    come back.  What is left are sums per day.
    """
    day = int_div(F.col("ts"), DAY)
    visits = _with_clients(lines, host_map).select(*KEY, "client", day.alias("day")).distinct()
    own = Window.partitionBy(*KEY, "client").orderBy("day")
    since, until = F.col("day") - F.lag("day").over(own), F.lead("day").over(own) - F.col("day")
    seen = visits.select(*KEY, "day", since.alias("since"), until.alias("until"))
    zero, one = F.lit(0), F.lit(1)
    begins = F.when(F.coalesce(F.col("since") >= WEEK_DAYS, F.lit(True)), one).otherwise(zero)
    ends = F.when(F.coalesce(F.col("until") >= WEEK_DAYS, F.lit(True)), -one).otherwise(zero)
    new = F.when(F.col("since").isNull(), one).otherwise(zero)

    def change(at: Column, active: Column, weekly: Column, first: Column) -> Column:
        return F.struct(at.alias("day"), active.alias("active"), weekly.alias("weekly"), first.alias("new"))

    changes = seen.select(*KEY, F.inline(F.array(
        change(F.col("day"), one, begins, new), change(F.col("day") + WEEK_DAYS, zero, ends, zero)
    )))
    days = changes.groupBy(*KEY, "day").agg(F.sum("active").alias("active"), F.sum("weekly").alias("weekly"), F.sum("new").alias("new_clients"))
    # One row per key and day from here on.
    last = days.where("active > 0").groupBy(*KEY).agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = last.select(*KEY, F.explode(F.sequence("first", "last")).alias("day"))
    running = Window.partitionBy(*KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    filled = calendar.join(days, [*KEY, "day"], "left").fillna(0, ["active", "weekly", "new_clients"])
    return filled.select(
        *KEY, F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "active", F.sum("weekly").over(running).alias("active_7d"), "new_clients"
    )


def route_stats(lines: DataFrame, host_map: DataFrame) -> DataFrame:
    """Requests, errors and response times per key, method and route.

    A route is the request's target without its query, and with ``{id}`` in
    place of path parts that are numbers.  Request lines of another form
    have neither method nor route (``-``).
    """
    request = F.regexp_extract("value", _QUOTED, 1)
    target = F.regexp_extract("request", _REQUEST, 2)
    # A part can end where the next begins, so the slash after it is only looked at.
    path = F.regexp_replace(F.substring_index("target", "?", 1), r"(?<=^|/)[0-9]+(?=/|$)", "{id}")
    fits = F.col("target") != ""
    requests = imported_lines(lines, host_map, request=request).select(
        *KEY, "status", "response_time", target.alias("target"), F.regexp_extract("request", _REQUEST, 1).alias("method")
    )
    routed = requests.select(
        *KEY, "status", "response_time",
        F.when(fits, F.col("method")).otherwise(NO_ROUTE).alias("method"),
        F.when(fits, path).otherwise(NO_ROUTE).alias("route"),
    )
    return routed.groupBy(*KEY, "method", "route").agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("status").between(400, 499)).alias("client_errors"),
        F.count_if(F.col("status") >= ERROR_STATUS).alias("errors"),
        F.coalesce(F.sum("response_time"), F.lit(0.0)).alias("total_seconds"),
        F.avg("response_time").alias("avg_response_time"),
    )

"""hourfold: traffic analytics on web-server access logs, on Spark.

Log lines become typed request events keyed by ``(network, service)``;
older events fold into mergeable hourly rollups; reports answer request and
error totals, average, current and peak request rates, activity-based
uptime and gap-filled charts for every service and look-back period at
once.  Everything is built from DataFrame and Structured Streaming
operations.
"""

from hourfold.model import DEFAULT_PERIODS, KEY, Period, load_periods

__all__ = ["DEFAULT_PERIODS", "KEY", "Period", "load_periods"]

"""Start following a folder of closed log files from the command line.

    python -m hourfold.streaming compact /data/traffic --inbox /logs/inbox --store /data/store --checkpoint /data/checkpoints/compact
    python -m hourfold.streaming compact ... --history /logs/archive

``compact`` keeps both tiers current, and imports ``--history`` first if the
store is empty; ``ingest`` appends to a raw tier table; ``minutes`` keeps
counts per minute, ``incidents`` also the stretches with too many errors.  The job runs until it is stopped, and goes on where it
was when it is started again.  ``--once`` ends it when all files that are
there have been read.
"""

from __future__ import annotations

import argparse
import sys
import time

from pyspark.sql import SparkSession

from hourfold.model import LIVE_WINDOW
from hourfold.sources.logs import read_log_files
from hourfold.sources.tables import TrafficTables
from hourfold.streaming.compact import COMPACT_TRIGGER_SECONDS, start_compaction
from hourfold.streaming.follow import import_then_follow
from hourfold.streaming.incidents import start_incidents
from hourfold.streaming.ingest import INGEST_TRIGGER_SECONDS, start_ingest
from hourfold.streaming.minutes import start_minute_counts


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="hourfold.streaming", description="Follow a folder of closed log files.")
    parser.add_argument("job", choices=["compact", "ingest", "minutes", "incidents"])
    parser.add_argument("root", help="folder holding the host map")
    parser.add_argument("--inbox", required=True, help="folder that closed log files are moved into")
    parser.add_argument("--store", required=True, help="folder of the result")
    parser.add_argument("--checkpoint", required=True, help="folder for the stream's progress")
    parser.add_argument("--history", help="older log files, imported first into an empty store (compact only)")
    parser.add_argument("--every", type=float, help="seconds between two looks into the inbox")
    parser.add_argument("--once", action="store_true", help="read what is there and end")
    args = parser.parse_args(argv)
    if args.history and args.job != "compact":
        parser.error("--history belongs to compact")
    spark = SparkSession.builder.appName(f"hourfold-{args.job}").getOrCreate()
    host_map = TrafficTables(spark, args.root).host_map()
    usual = COMPACT_TRIGGER_SECONDS if args.job == "compact" else INGEST_TRIGGER_SECONDS
    seconds = None if args.once else args.every or usual
    where = (args.inbox, host_map, args.store, args.checkpoint)
    if args.history:
        history = read_log_files(spark, args.history)
        query = import_then_follow(history, int(time.time()) - LIVE_WINDOW, *where, trigger_seconds=seconds)
    else:
        start = {"compact": start_compaction, "ingest": start_ingest, "minutes": start_minute_counts, "incidents": start_incidents}[args.job]
        query = start(spark, *where, trigger_seconds=seconds)
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Streaming compaction: late events, restarts and a replayed batch.

The log lines below are made up for the test.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import functions as F

from hourfold.operators import ingest
from hourfold.operators.tiers import tier_counts
from hourfold.plans.compaction import compact_into
from hourfold.plans.jobs import backfill
from hourfold.session import path_exists
from hourfold.sources.logs import read_log_files
from hourfold.sources.store import TierStore, read_raw
from hourfold.streaming.__main__ import main as streaming_command
from hourfold.streaming.compact import compaction_batch, start_compaction
from hourfold.streaming.follow import import_then_follow
from hourfold.streaming.ingest import start_ingest
from hourfold.streaming.minutes import MinuteStore, add_minutes, minute_partials, read_minute_counts, start_minute_counts
from hourfold.streaming.source import log_segment_stream

DAY = "28/Feb/2026"
BASE = 1772236800  # 2026-02-28 00:00 UTC


def _line(clock: str) -> str:
    return f'rpc.main.test - [{DAY}:{clock} +0000] "POST / HTTP/1.1" 200 10 0.050'


# (clock of the batch, new lines): six requests, then two an hour later,
# then three late ones for the first hour.
BATCHES = [
    (BASE + 10 * 3600 + 1800, [_line("10:05:10")] * 6),
    (BASE + 12 * 3600, [_line("11:59:00")] * 2),
    (BASE + 12 * 3600 + 300, [_line("10:05:20")] * 3),
]


def _hosts(spark):
    return spark.createDataFrame([("rpc.main.test", "mainnet", "rpc")], "host string, network string, service string")


def _drop(inbox: Path, index: int, lines: list[str], scratch: str) -> None:
    staged = Path(scratch) / f"segment-{index}.log"
    staged.write_text("\n".join(lines) + "\n")
    os.rename(staged, inbox / staged.name)


def _hour_ten(store: TierStore):
    raw, hourly = store.read()
    row = hourly.filter(F.col("hour_ts") == BASE + 10 * 3600).collect()
    return raw.count(), (row[0].request_count, row[0].peak_rps) if row else None


def test_compaction_keeps_late_events_across_restarts(spark, scratch):
    inbox = Path(scratch) / "inbox"
    inbox.mkdir()
    root, checkpoint = f"{scratch}/store", f"{scratch}/checkpoint"
    clock = {"now": 0}
    expected = [(6, None), (2, (6, 0.1)), (2, (9, 0.1))]
    for index, (now, lines) in enumerate(BATCHES):
        _drop(inbox, index, lines, scratch)
        clock["now"] = now
        query = start_compaction(
            spark, str(inbox), _hosts(spark), root, checkpoint, clock=lambda b: clock["now"], trigger_seconds=None
        )
        query.awaitTermination()
        assert _hour_ten(TierStore(spark, root)) == expected[index]



def test_streams_continue_an_imported_history(spark, scratch):
    """History, a stream, a second stream and a replayed batch: every request counts once."""
    history = spark.createDataFrame([("old.log", n, line) for n, line in enumerate(BATCHES[0][1])], "segment string, line_no long, value string")
    store = backfill(spark, history, _hosts(spark), BASE + 10 * 3600, f"{scratch}/store")
    kept = store.read()[0]
    assert kept.columns == ["network", "service", "ts", "status", "response_time"] and kept.count() == 6
    for index, (now, lines) in enumerate(BATCHES[1:]):
        inbox = Path(scratch) / f"inbox-{index}"
        inbox.mkdir()
        _drop(inbox, index, lines, scratch)
        for _ in range(2):  # the second start finds nothing new
            start_compaction(
                spark, str(inbox), _hosts(spark), store.root, f"{scratch}/checkpoint-{index}", clock=lambda b: now, trigger_seconds=None
            ).awaitTermination()
    assert _hour_ten(store) == (2, (9, 0.1))

    batch = spark.createDataFrame([("new.log", _line("10:06:00"))], "segment string, value string")
    process = compaction_batch(store, _hosts(spark), lambda b: BASE + 12 * 3600 + 600)
    process(batch, 0)
    version = store.latest()
    process(batch, 0)
    assert store.latest() == version
    assert _hour_ten(store) == (2, (10, 0.1))

    # Compacting the same store again, later and without new lines, empties the raw tier.
    assert compact_into(store, BASE + 14 * 3600)
    assert _hour_ten(store) == (0, (10, 0.1))
    assert store.read()[1].agg(F.sum("request_count")).first()[0] == 12


def test_batches_of_streams_that_publish_at_once_all_count(spark, scratch):
    """A second stream publishes while the first one's batch is under way."""
    root, cutoff = f"{scratch}/store", BASE + 12 * 3600
    first, second = ingest.import_events(spark.createDataFrame([(_line("10:05:10"),)] * 6, "value string"), _hosts(spark)), ingest.import_events(spark.createDataFrame([(_line("10:05:20"),)] * 5, "value string"), _hosts(spark))
    intruded = []

    def intrude(raw, hourly):
        if not intruded:
            intruded.append(compact_into(TierStore(spark, root), cutoff, second, batch=("second", 0)))
        return {}

    version = compact_into(TierStore(spark, root), cutoff, first, intrude, ("first", 0))
    assert intruded == [1] and version == 2
    assert _hour_ten(TierStore(spark, root)) == (0, (11, 0.1))
    assert TierStore(spark, root).has_batch("first", 0) and TierStore(spark, root).has_batch("second", 0)

    counts = f"{scratch}/minutes"
    late, early = MinuteStore(spark, counts), MinuteStore(spark, counts)
    written = late.write_days

    def write_late(*args):
        days = written(*args)
        if early.latest() is None:
            assert add_minutes(early, minute_partials(second), ("second", 0))
        return days

    late.write_days = write_late
    assert not add_minutes(late, minute_partials(first), ("first", 0))
    assert add_minutes(late, minute_partials(first), ("first", 0))
    assert [r.request_count for r in read_minute_counts(spark, counts).collect()] == [11]


def test_history_is_imported_once_and_then_followed(spark, scratch):
    """The same call starts the import, and after stops goes on without it."""
    inbox = Path(scratch) / "inbox"
    inbox.mkdir()
    archive = Path(scratch) / "archive.log"
    archive.write_text("\n".join(BATCHES[0][1]) + "\n")
    root = f"{scratch}/store"
    written = set()
    for index, (now, lines) in enumerate(BATCHES[1:]):
        _drop(inbox, index, lines, scratch)
        for _ in range(2):
            import_then_follow(
                read_log_files(spark, str(archive)), BASE + 11 * 3600, str(inbox), _hosts(spark), root, f"{scratch}/checkpoint",
                clock=lambda b: now, trigger_seconds=None, keep_seconds=0,
            ).awaitTermination()
            store = TierStore(spark, root)
            written.add(store.table_path(store.latest(), "raw"))
    assert _hour_ten(store) == (2, (9, 0.1)) and store.latest() == 3
    assert [path_exists(spark, path) for path in sorted(written)] == [False, True]
    raw, hourly = store.read()
    assert sorted(tuple(r)[2:] for r in tier_counts(raw, hourly).collect()) == [(BASE + 10 * 3600, 9, 0, 0, 0), (BASE + 11 * 3600, 0, 0, 2, 0)]


def test_streams_start_from_the_command_line(spark, scratch):
    inbox, traffic = Path(scratch) / "inbox", f"{scratch}/traffic"
    inbox.mkdir()
    _hosts(spark).write.parquet(f"{traffic}/host_map.parquet")
    archive = Path(scratch) / "archive.log"
    archive.write_text("\n".join(BATCHES[0][1]) + "\n")
    _drop(inbox, 0, BATCHES[1][1], scratch)
    for job, more in (("compact", ["--history", str(archive)]), ("ingest", []), ("minutes", [])):
        places = ["--inbox", str(inbox), "--store", f"{scratch}/{job}", "--checkpoint", f"{scratch}/ck-{job}"]
        assert streaming_command([job, traffic, *places, *more, "--once"]) == 0
    assert TierStore(spark, f"{scratch}/compact").read()[1].agg(F.sum("request_count")).first()[0] == 8
    assert read_raw(spark, f"{scratch}/ingest").count() == 2
    assert read_minute_counts(spark, f"{scratch}/minutes").first().request_count == 2


def test_ingest_and_minute_counts_resume_from_checkpoint(spark, scratch):
    inbox = Path(scratch) / "inbox"
    inbox.mkdir()
    raw_path, minutes = f"{scratch}/raw", f"{scratch}/minutes"
    for index, (_, lines) in enumerate(BATCHES):
        _drop(inbox, index, lines + [""], scratch)
        start_ingest(spark, str(inbox), _hosts(spark), raw_path, f"{scratch}/ck-raw", trigger_seconds=None).awaitTermination()
        start_minute_counts(
            spark, str(inbox), _hosts(spark), minutes, f"{scratch}/ck-min", trigger_seconds=None
        ).awaitTermination()
    raw = spark.read.parquet(raw_path)
    assert raw.count() == 11
    counts = {r.minute_ts - BASE: r.request_count for r in read_minute_counts(spark, minutes).collect()}
    assert counts == {10 * 3600 + 300: 9, 11 * 3600 + 3540: 2}


def test_ingest_writes_a_batch_of_one_day_with_every_task(spark, scratch):
    """Busy days are not left to one task, and networks do not add folders."""
    inbox = Path(scratch) / "inbox"
    inbox.mkdir()
    for index in range(3):
        _drop(inbox, index, [_line("10:05:10"), _line("10:05:11").replace("rpc.main", "rpc.next")] * 2, scratch)
    hosts = _hosts(spark).union(spark.createDataFrame([("rpc.next.test", "nextnet", "rpc")]))
    previous = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.openCostInBytes", "1g")  # a task for each file
    try:
        start_ingest(spark, str(inbox), hosts, f"{scratch}/raw", f"{scratch}/ck", trigger_seconds=None).awaitTermination()
    finally:
        spark.conf.set("spark.sql.files.openCostInBytes", previous)
    days = [path for path in Path(f"{scratch}/raw").iterdir() if "=" in path.name]
    assert [path.name for path in days] == ["date=2026-02-28"]
    assert len(list(days[0].glob("*.parquet"))) == 3
    assert {(r["network"], r["count"]) for r in read_raw(spark, f"{scratch}/raw").groupBy("network").count().collect()} == {("mainnet", 6), ("nextnet", 6)}


def test_segment_stream_names_each_file(spark, scratch):
    inbox = Path(scratch) / "inbox"
    inbox.mkdir()
    _drop(inbox, 0, ["a", "b"], scratch)
    stream = log_segment_stream(spark, str(inbox))
    assert stream.isStreaming and stream.columns == ["segment", "value"]

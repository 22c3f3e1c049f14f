"""Raw-tier appends and versioned tier snapshots."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from hourfold.model import HOURLY_SCHEMA, RAW_SCHEMA
from hourfold.plans.compaction import compact_into
from hourfold.session import path_exists
from hourfold.sources.store import TierStore, append_raw, read_raw

DAY1 = 1772236800  # 2026-02-28 00:00 UTC
DAY2 = DAY1 + 86400


def test_appending_a_batch_twice_doubles_it(spark, scratch):
    rows = [("n", "s", DAY1 + 5, 200, 0.1), ("n", "s", DAY1 + 5, 200, 0.1), ("n", "t", DAY2 + 9, None, None)]
    batch = spark.createDataFrame(rows, RAW_SCHEMA)
    path = f"{scratch}/raw"
    append_raw(batch, path)
    append_raw(batch, path)
    back = read_raw(spark, path)
    assert back.count() == 6
    assert read_raw(spark, path, since=DAY2).count() == 2
    assert back.filter(F.col("status").isNull()).count() == 2


def test_more_networks_do_not_mean_more_folders(spark, scratch):
    rows = [(f"n{i}", "s", day + i, 200, 0.1) for i in range(20) for day in (DAY1, DAY2)]
    append_raw(spark.createDataFrame(rows, RAW_SCHEMA), f"{scratch}/raw")
    folders = sorted(path.name for path in Path(f"{scratch}/raw").iterdir() if path.is_dir())
    assert folders == ["date=2026-02-28", "date=2026-03-01"]
    assert sorted(tuple(r) for r in read_raw(spark, f"{scratch}/raw").collect()) == sorted(rows)


def test_versions_replace_only_changed_days(spark, scratch):
    store = TierStore(spark, f"{scratch}/store")
    assert store.latest() is None
    raw = spark.createDataFrame([("n", "s", DAY2 + 7200, 200, 0.1)], RAW_SCHEMA)
    hourly = spark.createDataFrame(
        [("n", "s", DAY1, 5, 0, 0.1, 0.05), ("n", "s", DAY2, 3, 1, 0.2, 0.02)], HOURLY_SCHEMA
    )
    assert store.publish(1, raw, hourly)
    first = store.day_folders(1)
    assert sorted(first) == ["2026-02-28", "2026-03-01"]

    # An unfinished version is invisible.
    store.write(2, "raw", raw)
    assert store.latest() == 1

    changed = spark.createDataFrame([("n", "s", DAY2, 4, 1, 0.2, 0.03)], HOURLY_SCHEMA)
    empty_raw = spark.createDataFrame([], RAW_SCHEMA)
    assert store.publish(2, empty_raw, changed, base=1, replaced_days=["2026-03-01"])
    second = store.day_folders(2)
    assert second["2026-02-28"] == first["2026-02-28"] and second["2026-03-01"] != first["2026-03-01"]
    raw2, hourly2 = store.read()
    assert raw2.count() == 0
    assert sorted((r.hour_ts, r.request_count) for r in hourly2.collect()) == [(DAY1, 5), (DAY2, 4)]
    # The previous version stays readable, and a committed version is never rewritten.
    assert sorted(r.request_count for r in store.read(1)[1].collect()) == [3, 5]
    assert not store.publish(2, raw, hourly)
    assert store.read()[0].count() == 0

    # Another reader of the same folder finds the same latest version.
    assert TierStore(spark, f"{scratch}/store").latest() == 2


def _publish(store, version, count):
    raw = store.spark.createDataFrame([("n", "s", DAY2 + 7200, 200, 0.1)], RAW_SCHEMA)
    hourly = store.spark.createDataFrame([("n", "s", DAY1, count, 0, 0.1, 0.05)], HOURLY_SCHEMA)
    return store.publish(version, raw, hourly)


def test_replaced_folders_stay_for_a_time_and_then_go(spark, scratch):
    root = f"{scratch}/store"
    for version in range(1, 6):  # each by another object, as after a restart
        assert _publish(TierStore(spark, root), version, version)
    store = TierStore(spark, root)
    for version in range(1, 6):
        kept_raw, kept_hourly = store.read(version)
        assert kept_raw.count() == 1 and kept_hourly.first().request_count == version
    assert _publish(TierStore(spark, root, keep_seconds=0), 6, 6)
    for version in range(1, 6):
        assert not path_exists(spark, store.table_path(version, "raw"))
        assert not path_exists(spark, store.day_folders(version)["2026-02-28"])
    assert store.read()[1].first().request_count == 6


def test_one_of_two_writers_gets_a_version(spark, scratch):
    first, second = (TierStore(spark, f"{scratch}/store") for _ in range(2))
    assert _publish(first, 1, 1)
    # The second writer begins version 2, but the first one finishes it.
    second.start_attempt(2)
    lost = second.write(2, "raw", spark.createDataFrame([], RAW_SCHEMA))
    assert _publish(first, 2, 2)
    assert not second.commit(2, 0, {"raw": lost}, {})
    assert not path_exists(spark, lost)
    for store in (first, second, TierStore(spark, f"{scratch}/store")):
        assert store.latest() == 2 and store.read()[1].first().request_count == 2


def test_compacting_adopted_tables_writes_only_changed_days(spark, scratch):
    columns = ["network", "service", "hour_ts", "request_count", "error_count", "avg_response_time"]
    spark.createDataFrame([("n", "s", DAY1, 5, 0, 0.1, 0.05), ("n", "s", DAY2, 3, 1, 0.2, 0.02)], HOURLY_SCHEMA).write.parquet(f"{scratch}/hourly")
    # Rows from before peaks were kept.
    spark.createDataFrame([("n", "old", DAY1 - 86400, 2, 0, 0.1), ("n", "old", DAY2 + 3600, 1, 0, 0.1)], ", ".join(f"{c} {t}" for c, t in zip(columns, ["string", "string", "long", "long", "long", "double"]))).write.parquet(f"{scratch}/legacy")
    spark.createDataFrame([("n", "s", DAY2 + 10, 500, 0.6), ("n", "s", DAY2 + 7200, 200, 0.1)], RAW_SCHEMA).write.parquet(f"{scratch}/raw")
    store = TierStore(spark, f"{scratch}/store", keep_seconds=0)
    assert store.adopt(f"{scratch}/raw", f"{scratch}/hourly", f"{scratch}/legacy")
    assert store.read()[0].count() == 2 and store.read()[1].count() == 4
    version = compact_into(store, DAY2 + 3600)
    assert sorted(store.day_folders(version)) == ["2026-03-01"]
    expected = {
        ("s", DAY1): (5, 0, 0.1, 0.05), ("s", DAY2): (4, 2, 0.3, 0.02),
        ("old", DAY1 - 86400): (2, 0, 0.1, 0.0), ("old", DAY2 + 3600): (1, 0, 0.1, 0.0),
    }
    found = {(r.service, r.hour_ts): (r.request_count, r.error_count, round(r.avg_response_time, 9), r.peak_rps) for r in store.read()[1].collect()}
    assert found == expected
    assert [r.ts for r in store.read()[0].collect()] == [DAY2 + 7200]
    # The adopted tables are left alone, also by later versions.
    compact_into(store, DAY2 + 8000)
    assert spark.read.parquet(f"{scratch}/hourly").count() == 2 and spark.read.parquet(f"{scratch}/raw").count() == 2
    assert store.read()[0].count() == 0 and store.read()[1].agg(F.sum("request_count")).first()[0] == 13

"""Writing the tiers: the appendable raw tier and versioned tier snapshots.

Parquet folders have no transactions, so moving requests from the raw tier
to the hourly tier is published as a new *version* holding both tiers.
Every write goes to a fresh folder of its own (``v=<version>/a=<attempt>``)
and nothing is ever overwritten.  A version becomes visible only when its
commit is moved to its place, after all its tables are written; the commit
names the folders that hold the version, so readers see both old tiers or
both new ones.

Any number of writers can share a store.  Moving a folder is one atomic
step, so of all attempts at a version exactly one gets the place of its
commit, for good.  A writer that comes second merges its data again, on the
newer version.  (HDFS, local disks and object stores with real folders move
atomically; on others a store takes one writer.)

Streams number their batches from 0 whatever the store holds, so a commit
also names, for every stream, the last batch it contains.  That tells a
replayed batch from a new one.

The hourly tier of a version is a set of UTC-day folders.  A version writes
only the days it changes and its commit lists, for every day, the folder
that holds it; a compaction that touches the last few days therefore never
rewrites months of history.  A store can also begin with existing tables:
they stay as they are, and days that a version changes are no longer read
from them.

Replaced folders stay for ``keep_seconds``, so that a report which began on
an older version can end.  Then the process that wrote them removes them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from typing import ClassVar

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourfold.model import DAY, HOURLY_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from hourfold.session import move_path, path_exists, remove_path
from hourfold.sources.tables import read_hourly_tier

# Days only: folders of each network too would grow in number with networks
# times days, and an import would mostly open small files.
RAW_PARTITIONS = ["date"]

# Data that a newer version replaced stays readable for so long.
KEPT_SECONDS = 3600
_DAY_ENTRY = T.StructType([T.StructField("date", T.StringType()), T.StructField("path", T.StringType())])
_TABLE_ENTRY = T.StructType([T.StructField("name", T.StringType()), T.StructField("path", T.StringType())])
_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("raw_rows", T.LongType()),
        T.StructField("tables", T.ArrayType(_TABLE_ENTRY)),
        T.StructField("day_folders", T.ArrayType(_DAY_ENTRY)),
        T.StructField("batches", T.MapType(T.StringType(), T.LongType())),
        T.StructField("adopted", T.ArrayType(T.StringType())),
        T.StructField("replaced", T.ArrayType(T.StringType())),
    ]
)


def utc_date(t):
    """UTC day of epoch second ``t``: the day folder of a day-partitioned table."""
    return F.date_from_unix_date(F.floor(t / F.lit(DAY)).cast("int"))


hour_date = utc_date


def with_event_date(events: DataFrame) -> DataFrame:
    """Add ``date``, the UTC day of ``ts``, used to partition the raw tier."""
    return events.withColumn("date", F.date_from_unix_date(F.floor(F.col("ts") / F.lit(DAY)).cast("int")))


def clustered_by_partition(events: DataFrame) -> DataFrame:
    """Group rows by their output partition before a partitioned write.

    Without it every task opens a file in every day folder it meets.  The
    rebalance hint lets adaptive execution split a busy day's rows over
    several tasks and merge small ones.
    """
    return with_event_date(events.select(*RAW_COLUMNS)).hint("rebalance", *RAW_PARTITIONS)


def append_raw(events: DataFrame, path: str) -> None:
    """Append typed request events to a raw tier table.

    Rows are never merged or deduplicated: identical rows are separate
    requests.  Files are partitioned by UTC day, and existing files are
    never overwritten.
    """
    (
        clustered_by_partition(events)
        .write.mode("append")
        .partitionBy(*RAW_PARTITIONS)
        .parquet(path)
    )


def read_raw(spark: SparkSession, path: str, since: int | None = None) -> DataFrame:
    """Read a raw tier table written by :func:`append_raw`.

    With ``since``, only rows with ``ts >= since`` are returned; the matching
    day predicate lets Spark skip whole date partitions.
    """
    stored = T.StructType(RAW_SCHEMA.fields + [T.StructField("date", T.DateType())])
    df = spark.read.schema(stored).parquet(path)
    if since is not None:
        first_day = F.date_from_unix_date(F.lit(since // DAY).cast("int"))
        df = df.filter((F.col("date") >= first_day) & (F.col("ts") >= F.lit(since)))
    return df.select(*RAW_COLUMNS)


class SnapshotStore:
    """Versioned snapshots of named tables under ``root``.

    Versions are numbered 1, 2, 3, ... without gaps: a writer publishes
    version ``n + 1`` only on top of version ``n``.  The latest version is therefore found by
    probing commits, a logarithmic number of single-folder reads.  One table
    of a store may be kept in UTC-day folders (``day_table``): a version
    then writes only the days it changes, and its commit row maps every day
    to the folder that holds it.
    """

    day_table: str = ""
    day_schema: T.StructType = T.StructType([])
    day_time_column: str = ""

    # Folders that this process wrote into stores, and since when no latest version uses them.
    _written: ClassVar[dict[str, dict[str, float | None]]] = {}

    def __init__(self, spark: SparkSession, root: str, keep_seconds: float = KEPT_SECONDS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keep_seconds = keep_seconds
        self._attempts: dict[int, str] = {}
        self._commits: dict[int, Row] = {}

    # --- commits ---------------------------------------------------------------

    def _commit_folder(self, version: int) -> str:
        return f"{self.root}/_commits/c={version:010d}"

    def _commit_row(self, version: int) -> Row | None:
        """The commit of ``version``, or None.  It never changes once it is there."""
        if version not in self._commits and self.is_committed(version):
            # Commits that came second lie in folders inside.
            files = f"{self._commit_folder(version)}/part-*"
            self._commits[version] = self.spark.read.schema(_COMMIT_SCHEMA).json(files).first()
        return self._commits.get(version)

    def is_committed(self, version: int) -> bool:
        return version >= 1 and path_exists(self.spark, self._commit_folder(version))

    def latest(self) -> int | None:
        """Highest committed version, or None for an empty store."""
        if not self.is_committed(1):
            return None
        low, high = 1, 2
        while self.is_committed(high):
            low, high = high, high * 2
        while high - low > 1:
            middle = (low + high) // 2
            if self.is_committed(middle):
                low = middle
            else:
                high = middle
        return low

    def has_batch(self, stream: str, batch_id: int) -> bool:
        """Whether the latest version holds this batch of this stream."""
        return self._batches(self.latest()).get(stream, -1) >= batch_id

    def _batches(self, version: int | None) -> dict[str, int]:
        row = self._commit_row(version) if version else None
        return dict(row["batches"] or {}) if row else {}

    def commit(
        self,
        version: int,
        raw_rows: int | None = None,
        tables: dict[str, str] | None = None,
        day_folders: dict[str, str] | None = None,
        batch: tuple[str, int] | None = None,
        adopted: list[str] | None = None,
        replaced: list[str] | None = None,
    ) -> bool:
        """Make ``version`` visible; call after all its tables are written.

        ``batch`` names the stream and batch that the version adds.
        ``adopted`` are tables read beside the day folders, except for the
        ``replaced`` days.  Returns False if another writer was first: then
        nothing changes, and what this attempt wrote is removed.
        """
        table_rows = [{"name": n, "path": p} for n, p in sorted((tables or {}).items())]
        day_rows = None if day_folders is None else [{"date": d, "path": p} for d, p in sorted(day_folders.items())]
        batches = self._batches(version - 1) | (dict([batch]) if batch else {})
        attempt = self._attempt(version)
        row = (version, attempt, raw_rows, table_rows, day_rows, batches, adopted or [], sorted(replaced or []))
        pending = f"{self.root}/_commits/pending/a={attempt}"
        self.spark.createDataFrame([row], schema=_COMMIT_SCHEMA).coalesce(1).write.json(pending)
        move_path(self.spark, pending, self._commit_folder(version))
        if self._commit_row(version)["attempt"] != attempt:
            remove_path(self.spark, self._attempt_folder(version))
            return False
        self._remove_replaced(version)
        return True

    def _remove_replaced(self, latest: int) -> None:
        """Remove what this process wrote and no version has used for ``keep_seconds``."""
        row = self._commit_row(latest)
        used = {entry["path"] for entry in [*(row["tables"] or []), *(row["day_folders"] or [])]}
        written = self._written.setdefault(self.root, {})
        own = self._attempt_folder(latest)
        written.update({path: None for path in used if path.startswith(f"{own}/")})
        now = time.time()
        for path, since in list(written.items()):
            if path in used:
                continue
            written[path] = since = since or now
            if now - since >= self.keep_seconds:
                remove_path(self.spark, path)
                del written[path]

    # --- tables of a version -----------------------------------------------------

    def _attempt(self, version: int) -> str:
        return self._attempts.setdefault(version, uuid.uuid4().hex[:12])

    def start_attempt(self, version: int) -> None:
        """Write the next tables of ``version`` into new folders."""
        self._attempts[version] = uuid.uuid4().hex[:12]

    def _attempt_folder(self, version: int) -> str:
        return f"{self.root}/v={version:010d}/a={self._attempt(version)}"

    def new_path(self, version: int, table: str) -> str:
        """A fresh folder for ``table`` of the version being written."""
        return f"{self._attempt_folder(version)}/{table}"

    def write(self, version: int, table: str, df: DataFrame) -> str:
        """Write one table of an uncommitted version; return its folder."""
        path = self.new_path(version, table)
        df.write.parquet(path)
        return path

    def table_path(self, version: int, table: str) -> str:
        row = self._commit_row(version)
        if row is None:
            raise ValueError(f"version {version} is not committed")
        for entry in row["tables"] or []:
            if entry["name"] == table:
                return entry["path"]
        raise ValueError(f"version {version} has no table {table!r}")

    def read_table(self, version: int, table: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.table_path(version, table))

    # --- the day-partitioned table -----------------------------------------------

    def day_folders(self, version: int | None) -> dict[str, str]:
        """Day (``YYYY-MM-DD``) to the folder that holds it in ``version``."""
        if version is None:
            return {}
        row = self._commit_row(version)
        if row is None:
            raise ValueError(f"version {version} is not committed")
        return {entry["date"]: entry["path"] for entry in (row["day_folders"] or [])}

    def write_days(
        self, version: int, rows: DataFrame, base: int | None = None, replaced_days: list[str] | None = None
    ) -> dict[str, str]:
        """Write ``rows`` of the day table into day folders of ``version``.

        Without ``base`` they are the whole table; with it they hold the
        complete rows of ``replaced_days`` and every other day is kept from
        version ``base``.  Returns the day folders of the new version.
        """
        target = self.new_path(version, self.day_table)
        (
            rows.select(*self.day_schema.names)
            .withColumn("date", utc_date(F.col(self.day_time_column)))
            .hint("rebalance", "date")
            .write.partitionBy("date")
            .parquet(target)
        )
        stored = T.StructType(self.day_schema.fields + [T.StructField("date", T.DateType())])
        written = self.spark.read.schema(stored).parquet(target)
        days = {str(r["date"]): f"{target}/date={r['date']}" for r in written.select("date").distinct().collect()}
        if base is None:
            return days
        replaced = set(replaced_days or [])
        kept = {d: p for d, p in self.day_folders(base).items() if d not in replaced}
        return {**kept, **days}

    def read_days(self, days: dict[str, str]) -> DataFrame:
        if not days:
            return self.spark.createDataFrame([], self.day_schema)
        paths = [p for _, p in sorted(days.items())]
        return self.spark.read.schema(self.day_schema).parquet(*paths).select(*self.day_schema.names)

    def _read_adopted(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self.day_schema).parquet(*paths)

    def read_with_adopted(
        self, folders: dict[str, str], adopted: list[str], replaced: list[str], days: list[str] | None = None
    ) -> DataFrame:
        """Day folders, and the days of adopted tables that no folder replaces."""
        held = self.read_days(folders)
        if not adopted or days == []:
            return held
        date = utc_date(F.col(self.day_time_column)).cast("string")
        rest = self._read_adopted(adopted)
        if replaced:
            rest = rest.filter(~date.isin(replaced))
        if days is not None:
            # The bounds reach the scan, the list of days does not.
            first, last = (F.unix_date(F.lit(day).cast("date")).cast("long") * DAY for day in (min(days), max(days)))
            rest = rest.filter((F.col(self.day_time_column) >= first) & (F.col(self.day_time_column) < last + DAY) & date.isin(days))
        return held.unionByName(rest.select(*self.day_schema.names))

    def adopted(self, version: int | None) -> tuple[list[str], list[str]]:
        """Tables that ``version`` reads beside its day folders, and the days it leaves out of them."""
        row = self._commit_row(version) if version else None
        return (list(row["adopted"] or []), list(row["replaced"] or [])) if row else ([], [])

    def read_day_table(self, version: int | None, days: list[str] | None = None) -> DataFrame:
        """The day table of ``version``, or only its ``days``."""
        held = self.day_folders(version)
        if days is not None:
            wanted = set(days)
            held = {d: p for d, p in held.items() if d in wanted}
        return self.read_with_adopted(held, *self.adopted(version), days)


class TierStore(SnapshotStore):
    """Versioned snapshots of both tiers, plus any tables derived from them.

    The raw tier (an hour or so of requests) is written whole in each
    version, request by request.  The hourly tier is the day table.
    """

    day_table = "hourly"
    day_schema = HOURLY_SCHEMA
    day_time_column = "hour_ts"

    def publish(
        self,
        version: int,
        raw: DataFrame,
        hourly: DataFrame,
        derive: Callable[[DataFrame, DataFrame], dict[str, DataFrame]] | None = None,
        base: int | None = None,
        replaced_days: list[str] | None = None,
        batch: tuple[str, int] | None = None,
    ) -> bool:
        """Write both tiers as ``version`` and commit it.

        Without ``base``, ``hourly`` is the whole hourly tier.  With it,
        ``hourly`` holds the complete rows of ``replaced_days`` only and the
        other days are those of version ``base``.  ``derive`` computes
        further tables of the version from the tiers as written.  Returns
        False, changing nothing, if another writer published the version.
        """
        if self.is_committed(version):
            return False
        self.start_attempt(version)
        raw_path = self.write(version, "raw", raw.select(*RAW_COLUMNS))
        days = self.write_days(version, hourly, base, replaced_days)
        adopted, replaced = self.adopted(base)
        replaced = sorted({*replaced, *(replaced_days or [])}) if adopted else []
        written_raw = self.spark.read.schema(RAW_SCHEMA).parquet(raw_path)
        tables = {"raw": raw_path}
        if derive is not None:
            for name, table in derive(written_raw, self.read_with_adopted(days, adopted, replaced)).items():
                tables[name] = self.write(version, name, table)
        return self.commit(version, written_raw.count(), tables, days, batch, adopted, replaced)

    def adopt(self, raw_path: str, *hourly_paths: str) -> bool:
        """Begin an empty store with existing tables, which stay where and as they are."""
        return not self.is_committed(1) and self.commit(1, None, {"raw": raw_path}, {}, adopted=list(hourly_paths))

    def _read_adopted(self, paths: list[str]) -> DataFrame:
        return read_hourly_tier(self.spark, *paths)

    def read_raw(self, version: int | None) -> DataFrame:
        if version is None:
            return self.spark.createDataFrame([], RAW_SCHEMA)
        return self.read_table(version, "raw", RAW_SCHEMA)

    def read_hourly(self, version: int | None, days: list[str] | None = None) -> DataFrame:
        """The hourly tier of ``version``, or only its ``days``."""
        return self.read_day_table(version, days)

    def read(self, version: int | None = None) -> tuple[DataFrame, DataFrame]:
        """Both tiers of ``version`` (default: the latest committed one)."""
        if version is None:
            version = self.latest()
        return self.read_raw(version), self.read_hourly(version)

"""Session helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimension tables (host map, endpoints, segment list) are broadcast only
# when a count proves them below this many rows; larger ones are joined
# with a shuffle instead.
BROADCAST_ROW_LIMIT = 200_000


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    It is ``spark.checkpoint.dir`` as the cluster sets it.  Only a local
    session without that setting gets a fresh private folder.
    """
    conf = spark.sparkContext.getConf()
    configured = conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="hourfold-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the shared folder for one job's output."""
    return f"{shared_dir(spark)}/hourfold/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back, so that nothing computes it again."""
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, in whatever file system it names."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path)


def move_path(spark: SparkSession, source: str, target: str) -> None:
    """Move folder ``source`` to ``target`` in one step; if ``target`` exists, it lands inside."""
    target_path = spark._jvm.org.apache.hadoop.fs.Path(target)
    files = target_path.getFileSystem(spark._jsc.hadoopConfiguration())
    files.rename(spark._jvm.org.apache.hadoop.fs.Path(source), target_path)


def remove_path(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller wrote itself."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def spread(df: DataFrame) -> DataFrame:
    """Spread a narrow input over every core before per-row heavy work.

    A few large files can arrive as fewer splits than there are cores; then
    the rows are dealt round-robin.  An input that already has enough
    partitions, as any large one has, is returned unchanged: no shuffle.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``limit`` rows.

    The count runs on the dimension alone; a larger table is left to a
    shuffle join so that nothing unbounded is shipped to every executor.
    """
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df

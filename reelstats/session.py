"""Session helpers: the shared working folder and lineage cuts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Rows that a task sorts or groups at a time where the number of partitions follows the data.
TASK_ROWS = 250_000
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a folder every executor can reach (HDFS, S3,
    a shared mount). When the setting is absent and Spark runs in local mode,
    a private folder is created and registered; on a cluster an absent
    setting is an error, because a machine-local folder would lose data when
    an executor is lost.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="reelstats-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/reelstats/{name}/{uuid.uuid4().hex}"


def partitions_for(df: DataFrame) -> int:
    """How many partitions deal the rows of ``df`` out in parts of about ``TASK_ROWS``.

    Adaptive execution merges partitions by their compressed size, but in a task's
    memory ratings take up many times that. An explicit number is left as it is.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // TASK_ROWS))


@contextmanager
def small_tasks(rows: DataFrame) -> Iterator[None]:
    """Jobs that run within the block have tasks of bounded size, however many ``rows`` they work on.

    Streams keep the number of state partitions that they start with. Their state lies in
    RocksDB: Spark's default store holds that of all partitions on the executors' heap at once.
    The session's own settings are back after the block, so it is of no use to a result that
    is computed later.
    """
    conf = rows.sparkSession.conf
    sizes = {"spark.sql.shuffle.partitions": str(partitions_for(rows)), "spark.sql.files.maxPartitionBytes": "16m",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
             "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
             "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true"}
    before = {key: conf.get(key, None) for key in sizes}
    try:
        for key, value in sizes.items():
            conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the reliable checkpoint folder.

    Used by iterative jobs so the plan does not grow with each round and a
    lost executor recomputes from the checkpoint, not from the start.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)

"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Files that a task writing by partition keeps open at most.
OPEN_FILES = 50

# Settings for a large cluster reading tens of terabytes: start with many shuffle partitions and
# let adaptive execution coalesce them towards the advisory size; split skewed partitions of joins;
# read input splits of 256 MB; broadcast only sides Spark has measured below 64 MB; keep streaming
# state in RocksDB so it can exceed executor memory.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def cluster_session(app: str = "wardlens", settings: dict[str, str] | None = None) -> SparkSession:
    """A session for a cluster (master and checkpoint folder come from the submit configuration)."""
    builder = SparkSession.builder.appName(app)
    for key, value in {**CLUSTER_SETTINGS, **(settings or {})}.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    checkpoint_root(session)
    return session


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "wardlens") -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at shared storage; it is read from the
    session.  Only a local session without the setting gets a fresh folder of
    its own (as in tests), which is then registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    root = tempfile.mkdtemp(prefix="wardlens-checkpoints-")
    sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one job run."""
    return f"{checkpoint_root(spark)}/wardlens/{name}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once into a fresh work folder and read back.

    What reads it doesn't compute it again, and Spark knows its size, so a small one is broadcast.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def growing(side: DataFrame) -> DataFrame:
    """A side of a join that grows with the data, so that it is never broadcast.

    Spark would judge it by its compressed files, but a list of ids or keys takes up many times that in the driver.
    """
    return side.hint("merge")


@contextmanager
def unsorted_partitions(spark: SparkSession) -> Iterator[None]:
    """Writes by partition keep a file open for each value instead of sorting all rows first, which spills large inputs to disk.

    A task with more values than ``OPEN_FILES`` sorts the rest of its rows.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(name, before)

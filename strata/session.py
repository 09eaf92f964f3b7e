"""Session helpers: building a session and locating shared scratch storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

CHECKPOINT_CONF = "spark.checkpoint.dir"

_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def build_session(master: str | None = None, app_name: str = "strata", **conf: str) -> SparkSession:
    """A session with adaptive execution on, the UI off and a UTC clock."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Streams keep their state on disk.
        "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        # Checkpoints written by the dense numbering are removed once unreferenced.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The SparkContext's checkpoint directory is set from it when missing, so
    ``DataFrame.checkpoint()`` writes there.  Only a local session without the
    setting gets a fresh temporary folder; a cluster session without it is an
    error, because executors must share the folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        current = sc.getCheckpointDir()
        if current is not None:
            # A directory set earlier in this session: use its parent folder.
            return current.rstrip("/").rsplit("/", 1)[0]
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="strata-checkpoint-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the shared checkpoint folder for one run."""
    path = f"{checkpoint_root(spark)}/strata/{purpose}-{uuid.uuid4().hex}"
    made = _made.get()
    if made is not None:
        made.append(path)
    return path


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the running job made itself."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def move_folder(spark: SparkSession, path: str, target: str) -> None:
    """Move a folder to ``target``, which must not exist yet, without copying its files."""
    jvm = spark.sparkContext._jvm
    old, new = jvm.org.apache.hadoop.fs.Path(path), jvm.org.apache.hadoop.fs.Path(target)
    if not old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(old, new):
        raise OSError(f"could not move {path} to {target}")


def run_together(spark: SparkSession, jobs: Sequence[Callable[[], T]]) -> list[T]:
    """The results of independent jobs that run at the same time.

    While the last tasks of one job run, the others use the free cores.  All jobs end before the first error is raised.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        running = [pool.submit(copy_context().run, inheritable_thread_target(spark)(job)) for job in jobs]
    return [job.result() for job in running]


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Remove the scratch folders made within the block when it ends, also after an error.

    For jobs that have written their results by then: what they read from scratch can not be read later.
    """
    made: list[str] = []
    outer = _made.set(made)
    try:
        yield
    finally:
        _made.reset(outer)
        for path in made:
            remove_folder(spark, path)


def materialize(df: DataFrame, purpose: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` once to shared scratch Parquet, stored by ``partition_by``, and return the written table.

    Cuts the lineage, fixes values that a recomputation could draw differently,
    survives lost executors, and gives Spark the table's real size for its join choice.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

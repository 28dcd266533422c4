"""Session helpers: building a session, the shared checkpoint folder and
fresh output folders below it.

Jobs that cut lineage or write intermediate results use the folder the
cluster names in ``spark.checkpoint.dir``.  Only when a session has no such
folder (a laptop or a test run) is a private temporary folder created.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "sparkworks",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution on and the web UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The checkpoint folder of this session.  Where it names none, a local
    session gets a private one and a cluster is refused."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="sparkworks-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, not yet existing path below the checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/sparkworks/{label}-{uuid.uuid4().hex[:12]}"


def path_exists(path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark can read."""
    sc = SparkSession.active().sparkContext
    place = sc._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(sc._jsc.hadoopConfiguration()).exists(place)


def fresh_name(label: str) -> str:
    """A catalog-safe unique table name."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table below the checkpoint folder and return
    a DataFrame over the written data, cutting its lineage.  Used inside
    iterative jobs so that plans stay small and a lost executor does not
    replay earlier rounds.

    A written table is used rather than ``Dataset.checkpoint``: the write
    runs as one adaptive query, so small results are coalesced into few
    files instead of one per shuffle partition."""
    spark = df.sparkSession
    path = fresh_path(spark, "state")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


class RoundKeeper:
    """Keeps the state of an iterative job between rounds: cached in memory
    (spilling to disk) each round, checkpointed every ``every`` rounds so
    lineage, and the work a lost executor can force to be redone, stay
    bounded."""

    def __init__(self, every: int = 4):
        self.every = max(1, every)
        self.rounds = 0
        self._current: DataFrame | None = None
        self._previous: DataFrame | None = None

    def keep(self, df: DataFrame, force: bool = False, run: bool = True) -> DataFrame:
        """Return ``df`` made durable for the next round.

        With ``run=False`` the caller promises an action on the result
        before the next call (for example its convergence check), which
        fills the cache; the previous round's cache is released only once
        the new state has been computed."""
        self.rounds += 1
        if self._previous is not None:
            self._previous.unpersist()
            self._previous = None
        if force or self.rounds % self.every == 0:
            out = materialize(df)
            cached = None
        else:
            out = df.persist(StorageLevel.MEMORY_AND_DISK)
            cached = out
            if run:
                out.count()
        if run or cached is None:
            if self._current is not None:
                self._current.unpersist()
        else:
            self._previous = self._current
        self._current = cached
        return out

    def release(self) -> None:
        for df in (self._previous, self._current):
            if df is not None:
                df.unpersist()
        self._previous = self._current = None

"""Session helpers: a configured SparkSession, UTC time and a shared checkpoint folder."""

from __future__ import annotations

import math
import os
import tempfile
from collections.abc import Callable, Sequence
from functools import partial
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app: str = "tessera", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job here assumes."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """All timestamps in these jobs are UTC; parsing and bucketing assume it."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a shared file system.  Only a local-mode
    session without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="tessera-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder under the shared checkpoint root for one job's written tables."""
    root = checkpoint_root(spark)
    token = os.urandom(6).hex()
    return f"{root.rstrip('/')}/tessera-{name}-{token}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint (never a local one): survives executor loss."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Rows dealt by key to a set number of tasks, for work that grows faster than its rows.

    Adaptive execution sizes tasks by the bytes that they read, so it would leave such work to a few of them.
    """
    spark = df.sparkSession
    return df.repartition(max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism), *keys)


def in_even_tasks(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Rows dealt by key so that a task holds about ``rows`` of them, if the files behind them give fewer tasks.

    For steps whose rows grow far beyond their stored bytes, by which Spark sizes the tasks that read files.
    """
    tasks = math.ceil(df.count() / rows)
    return df if tasks <= df.rdd.getNumPartitions() else df.repartition(tasks, *keys)


def side_by_side(spark: SparkSession, job: Callable, items: Sequence) -> list:
    """The results of a job for each item, in order; the Spark jobs that they start run at the same time."""
    checkpoint_root(spark)
    own = [inheritable_thread_target(spark)(partial(job, item)) for item in items]
    with ThreadPool(len(own)) as pool:
        return pool.map(lambda run: run(), own)

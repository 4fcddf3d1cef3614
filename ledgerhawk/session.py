"""Session helpers: a sensible local session and lineage cutting."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from uuid import uuid4

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "ledgerhawk", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the library expects.

    On a cluster leave ``master`` unset so that the launcher decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def work_dir(spark: SparkSession, name: str) -> str:
    """A new path for a written table or model: under the cluster's shared
    checkpoint folder, else under the session's warehouse folder."""
    base = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.removeprefix('file:').rstrip('/')}/ledgerhawk/{name}-{uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Cut a long lineage so that a lost executor does not replay it.

    Uses a reliable checkpoint in the cluster's shared checkpoint folder.
    Without one, the frame is persisted to memory and disk: results stay
    the same, only recovery falls back to recomputation.
    """
    spark = df.sparkSession
    if checkpoint_dir(spark):
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def at_once(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Results of independent jobs that run at the same time.

    Model fits are chains of short stages that leave cores idle, so several
    of them together take little longer than the longest.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        return [r.result() for r in [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]]

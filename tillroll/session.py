"""Session settings the jobs are tuned for, and the shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import Column, DataFrame, SparkSession

# Settings that matter for these jobs at any scale: adaptive execution
# re-plans joins and partition counts from runtime sizes, splits skewed
# join partitions (a handful of buyers and one hit track carry a large share
# of all rows), and the UI stays off because nothing here serves pages.
# Streaming state (one row per customer or track for the running aggregates)
# lives in RocksDB on executor disk rather than in executor memory, with
# changelog checkpoints so each micro-batch uploads only what changed.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tillroll",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming progress and lineage cuts go there, never to a folder that only
    one machine sees: without the setting, jobs on a cluster fail loudly.  On a
    local master all tasks run on this machine, so a new folder of its own will do.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        root = tempfile.mkdtemp(prefix="tillroll-checkpoints-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def stored(df: DataFrame) -> DataFrame:
    """The rows computed once and read back from the shared checkpoint folder from then on."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def dealt(df: DataFrame, rows: int, *keys: str | Column, rows_per_task: int = 1_000_000) -> DataFrame:
    """``df``, which has about ``rows`` rows, dealt by ``keys`` to tasks of ``rows_per_task`` rows or fewer.

    The number of tasks grows with the table, not the memory that one of them needs to sort or group its rows.
    """
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // rows_per_task)), *keys)

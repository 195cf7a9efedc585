"""Session helpers: a configured builder and durable working folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "rivulet", **conf: str) -> SparkSession:
    """Return a session with the settings the library's jobs assume.

    Time windows are aligned to the epoch and do not depend on the session
    time zone, but UTC keeps printed timestamps unambiguous. AQE re-plans
    shuffles at run time: it coalesces small partitions towards the advisory
    size and splits skewed join partitions, so ``spark.sql.shuffle.partitions``
    can be set high for large inputs (for example a few times the number of
    cores) without leaving tiny tasks. Streaming state lives in RocksDB with
    changelog checkpoints, so de-duplication state that grows with distinct
    ids stays off the JVM heap and each micro-batch uploads only its changes.
    Any setting can be overridden through ``conf``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.files.maxPartitionBytes": "128m",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, or else the
    context's checkpoint folder (``SparkContext.setCheckpointDir``).

    Stream checkpoints, landed tables and lineage cuts go below it, so they
    survive the loss of any executor. The setting must name storage every
    node can reach; a machine-local folder is only acceptable in local mode.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a shared folder, for example an "
            "object-store or HDFS path, before running jobs that keep state or "
            "write tables"
        )
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str, fresh: bool = True) -> str:
    """A folder below the checkpoint root for one job's state and tables.

    With ``fresh`` a unique run id is appended so separate runs never share
    state; pass ``fresh=False`` to address a stable location that a later run
    resumes from.
    """
    path = "/".join([checkpoint_root(spark), "rivulet", *parts])
    if fresh:
        path = f"{path}/run-{uuid.uuid4().hex[:12]}"
    return path


"""Session helpers: a sane default session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "newslens",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job here assumes.

    UTC session time, AQE with partition coalescing and skew-join splitting,
    the RocksDB state store (stream state such as the set of seen article ids
    lives off-heap and on local disk, checkpointed incrementally), Spark's
    own clean-up of checkpoint files that are no longer referenced, and no
    web UI.  On a cluster ``master`` stays ``None`` so the launcher decides, and
    ``shuffle_partitions`` is best set to two or three times the total cores;
    AQE then coalesces small shuffles.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, models and job state.

    It is the cluster's ``spark.checkpoint.dir``, or else the folder already
    given to ``SparkContext.setCheckpointDir``.  Only a local-mode session
    with neither gets a fresh temporary folder, registered as its
    checkpoint folder so ``DataFrame.checkpoint`` uses it too.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None)
    if root:
        if sc._jsc.sc().getCheckpointDir().isEmpty():
            sc.setCheckpointDir(root)
        return root
    current = sc._jsc.sc().getCheckpointDir()
    if not current.isEmpty():
        return current.get()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) that every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="newslens-"))
    return sc._jsc.sc().getCheckpointDir().get()


def fresh_dir(spark: SparkSession, kind: str) -> str:
    """A new, unused folder under the work folder, for one run of one job."""
    return os.path.join(work_dir(spark), kind, uuid.uuid4().hex)

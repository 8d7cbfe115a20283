"""Session helpers: building a session and locating shared storage.

Jobs never invent machine-local folders. Outputs go under a storage root read from
the session (``spark.vigilqc.storageRoot``, else ``spark.sql.warehouse.dir``), and
lineage is cut with reliable checkpoints in the directory the cluster names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

STORAGE_ROOT_CONF = "spark.vigilqc.storageRoot"


def build_session(app_name: str = "vigilqc", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Adaptive execution stays on: joins against small per-vendor tables become
    broadcast joins only after the runtime size check, and skewed keys (one vendor
    or placeholder patient can hold a third of the rows) are split by AQE.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """Root URI under which jobs write reports, history tables and stream state."""
    root = spark.conf.get(STORAGE_ROOT_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/vigilqc"
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh directory for one run of ``job`` under the storage root."""
    return f"{storage_root(spark)}/runs/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything matches ``path`` (a Hadoop path, which may be a pattern)."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(p))


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting one only when it is unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{storage_root(spark)}/checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target

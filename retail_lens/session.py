"""Session helpers: a local session for development and the shared work folder.

Jobs that materialise tables (prepared lines, quarantine, upserted customer
tables, streaming sinks) write them below ``spark.checkpoint.dir``: on a
cluster that setting names a shared, fault-tolerant folder, so written tables
and RDD checkpoints survive the loss of any executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Session settings the operators are designed for.  Adaptive execution
#: coalesces small shuffles, splits skewed join partitions and turns joins
#: into broadcasts only when the measured runtime size is small.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "retail_lens") -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    Meant for development and tests; on a cluster the launcher owns the
    session and only needs ``RECOMMENDED_CONF`` applied.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    When ``spark.checkpoint.dir`` is unset, a private folder is created only
    for a local-mode session (development and tests); on a cluster the
    setting must name a shared folder, so this raises instead.
    """
    current = work_root(spark, required=False)
    if current:
        spark.sparkContext.setCheckpointDir(current)
        return current
    if not spark.sparkContext.master.startswith("local"):
        work_root(spark, required=True)
    local = tempfile.mkdtemp(prefix="retail-lens-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def work_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value and required:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) before running jobs that write tables")
    return value


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared work folder."""
    root = work_root(spark).rstrip("/")
    spark.sparkContext.setCheckpointDir(root)
    return f"{root}/retail_lens/{job}/{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, job: str, output_dir: str | None) -> str:
    """``output_dir`` when the caller names one, else a fresh folder for this run."""
    return output_dir.rstrip("/") if output_dir else new_run_dir(spark, job)

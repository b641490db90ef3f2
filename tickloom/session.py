"""Session settings and the shared working folder for stored outputs."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall time for timestamp conversions,
# ANSI arithmetic (divisions are written with try_divide), adaptive execution
# for runtime re-planning of joins, partition counts and skewed partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Rows go to Python in batches of this size, however long their texts are.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.ui.enabled": "false",
    # Checkpoint files of the lineage cuts are removed once their data is no
    # longer referenced, so the shared checkpoint folder does not keep growing.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "tickloom", **conf: str) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Apply the runtime-modifiable settings to an existing session."""
    for key in (
        "spark.sql.session.timeZone",
        "spark.sql.ansi.enabled",
        "spark.sql.adaptive.enabled",
        "spark.sql.sources.partitionOverwriteMode",
        "spark.sql.execution.arrow.maxBytesPerBatch",
    ):
        spark.conf.set(key, RECOMMENDED_CONF[key])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, else the
    context's checkpoint directory when one was set.

    On a cluster this must be a shared file system (HDFS, object store): jobs
    cut lineage and keep tables, models, reports and stream state there, so
    that the loss of an executor or a restart loses nothing.  No folder is
    invented when neither is set, since a machine-local default would not
    survive either.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder; "
            "stored tables, models, reports and stream state are kept under it"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def workspace(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder, e.g. ``workspace(s, "models")``."""
    return "/".join([checkpoint_root(spark), "tickloom", *parts])


def source_key(tables_dir: str) -> str:
    """A short stable key for a table folder, to keep stored outputs of
    different sources apart."""
    return hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]


def fresh_run_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder for one run of a job (stream state, staging)."""
    return workspace(spark, *parts, uuid.uuid4().hex)

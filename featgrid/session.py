"""Session helpers: a tuned builder and the shared folders jobs write to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter for the extractor's plans. AQE coalesces the many small
# shuffle partitions of the aggregation stages and splits skewed join
# partitions; forcing the skew split lets it act even when the aggregate after
# the join then needs its own exchange. Streaming state (one row of partial
# aggregates per shopper) lives in RocksDB off the JVM heap, checkpointed as
# changelogs.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.codegen.maxFields": "2000",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "featgrid", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present, because lineage is cut and job
    state is stored there. Only a local session without the setting gets a
    fresh folder of its own, which is then registered with the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running featgrid jobs")
        root = tempfile.mkdtemp(prefix="featgrid-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def output_root(spark: SparkSession) -> str:
    """Where jobs called without an explicit output path write their tables.

    ``spark.featgrid.output.dir`` if set, else a folder beside the checkpoints.
    """
    root = spark.conf.get("spark.featgrid.output.dir", None)
    if root:
        return root
    return os.path.join(checkpoint_root(spark), "featgrid-output")


def job_dir(spark: SparkSession, job: str) -> str:
    """The output folder of one named job under :func:`output_root`."""
    return os.path.join(output_root(spark), job)


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of a job (streams, merges, round trips)."""
    return os.path.join(output_root(spark), job, f"run-{uuid.uuid4().hex[:12]}")

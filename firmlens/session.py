"""Session construction and the shared work folder.

Jobs that write tables, stream checkpoints or cut lineage put their files under
the shared folder named by ``spark.checkpoint.dir``. On a cluster that setting
must point at shared storage; a machine-local temporary folder is only used
when the session runs in local mode and no folder is configured.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # The review tables are few columns wide; 128 MB splits keep tasks short.
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    # Fused stages that parse many text fields generate large methods; above
    # 8000 bytes of bytecode the JVM will not JIT-compile them, so fall back to
    # per-operator code for such stages instead of running them interpreted.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming state (per-firm and per-month totals) lives in RocksDB on local
    # disk with changelog checkpoints, not in executor heap, so it can outgrow memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "firmlens", **conf) -> SparkSession:
    """A SparkSession with the settings the jobs are tuned for; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir). When
    neither is set and the session is local, a fresh temporary folder is
    created and registered; on a cluster an unset folder is an error.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="firmlens-checkpoints-")
    sc.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared checkpoint folder and continue from there.

    Used where a plan would otherwise be recomputed by several consumers
    (running sums read their input twice; a split into two branches reads it
    twice). The reliable checkpoint survives lost executors.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, run-unique folder path under the checkpoint root (not created yet)."""
    return f"{checkpoint_root(spark)}/firmlens/{name}/{uuid.uuid4().hex}"

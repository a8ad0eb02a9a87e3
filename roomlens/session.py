"""Session settings and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings the operators are designed around: adaptive execution re-plans
# joins and shuffle sizes from measured statistics and splits skewed join
# partitions; streaming state lives in RocksDB so per-listing state can
# outgrow executor memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "roomlens",
                  extra: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, if the session names one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    return spark.conf.get("spark.checkpoint.dir", None) or None


def shared_dir(spark: SparkSession) -> str:
    """A folder on shared storage for intermediate and published tables.

    Uses the session's checkpoint folder. When none is set, falls back to the
    session's warehouse folder, which is where the cluster keeps tables, and
    registers a checkpoint folder beneath it.
    """
    found = checkpoint_dir(spark)
    if found:
        return found.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    folder = f"{warehouse}/roomlens-checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's outputs under the shared folder."""
    return f"{shared_dir(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Operators that run Python inside tasks need the package on every
    executor. A zip of it is built in a temporary folder of the driver and
    handed to ``addPyFile``, which copies it to every executor whatever the
    cluster's storage is.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="roomlens-package-"), "roomlens.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    path = os.path.join(root, name)
                    zf.write(path, os.path.join("roomlens", os.path.relpath(path, package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def materialise(df):
    """Write ``df`` to the shared checkpoint folder and return a frame that
    reads it back, cutting the lineage so later plans start from it and a lost
    executor recomputes from the checkpoint, not from the sources."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)

"""Session settings and the shared work folder used by jobs that write."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are planned for: adaptive execution re-plans joins and coalesces
# partitions from runtime sizes and splits skewed join partitions; timestamps without a
# zone are read as they are written.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

# Additional settings for large clusters: shuffles start wide and adaptive execution
# coalesces them to about 256 MB per partition; scans read 512 MB splits; streaming state
# lives in RocksDB; checkpoint files of materialized intermediates are removed once
# unreferenced.
CLUSTER_CONF = {
    **RECOMMENDED_CONF,
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "512m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "quarry") -> SparkSession:
    """A local session with the recommended settings, for scripts and tests."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach. When it is
    unset and the session is local, a fresh folder under the system temp directory is
    created and registered, so tests and scripts can run without configuration.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="quarry-")
        spark.conf.set("spark.checkpoint.dir", path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Writes ``df`` to the shared checkpoint folder now and returns a DataFrame reading
    it back. Several results built from one small intermediate then share a single
    computation of it, and a lost executor does not force recomputing its lineage.
    Set ``spark.cleaner.referenceTracking.cleanCheckpoints`` to remove the files once the
    DataFrame is no longer referenced."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@lru_cache
def _ship(application: str) -> None:
    package = os.path.dirname(os.path.abspath(__file__))
    root, name = os.path.split(package)
    archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="quarry-code-"), name), "zip", root, name)
    SparkContext.getOrCreate().addPyFile(archive)


def ship_library(df: DataFrame) -> None:
    """Sends this package to the executors once per application, so that Python functions
    run on clusters where it is not installed."""
    _ship(df.sparkSession.sparkContext.applicationId)


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, for a job's outputs and intermediate tables."""
    return "/".join([shared_dir(spark), "quarry", *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path below the shared folder."""
    return work_path(spark, *parts, uuid.uuid4().hex)


__all__ = ["RECOMMENDED_CONF", "CLUSTER_CONF", "local_session", "shared_dir", "materialize", "ship_library",
           "work_path", "fresh_path"]

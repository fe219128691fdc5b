"""File-system steps that Spark's DataFrame API does not offer (listing folders,
existence checks, renames, markers), through the Hadoop FileSystem of the session, so
they work on any storage the cluster can read: local disk, HDFS or object stores."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str, dirs: bool | None = None) -> list[str]:
    """Names directly below ``path``: folders only, files only, or both (None)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        if dirs is None or bool(status.isDirectory()) == dirs:
            out.append(status.getPath().getName())
    return sorted(out)


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Moves ``src`` to ``dst``; false when ``dst`` exists or the move fails."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    if fs.exists(d):
        return False
    return bool(fs.rename(s, d))


def touch(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, False).close()


def remove_own(spark: SparkSession, path: str) -> None:
    """Removes a folder this process created in the same run (staging areas only)."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)

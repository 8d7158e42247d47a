"""Numbered versions of a table: folders named v=<n>, complete once Spark has written their _SUCCESS marker."""

from __future__ import annotations

from pyspark.sql import SparkSession


def versions(spark: SparkSession, path: str, complete: bool = True) -> list[int]:
    """Numbers of the complete versions below ``path`` (or of all), in order."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v=") and (not complete or fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))):
            out.append(int(name[2:]))
    return sorted(out)


def latest_version(spark: SparkSession, path: str) -> int:
    """The highest complete version there, 0 if none is."""
    return (versions(spark, path) or [0])[-1]


def next_version(spark: SparkSession, path: str) -> int:
    """First number above every version there, complete or not."""
    return max(versions(spark, path, complete=False), default=0) + 1

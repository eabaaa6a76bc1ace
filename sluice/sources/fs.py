"""Small file-system helpers through Hadoop's FileSystem API, so the same
code works for local paths, HDFS and object stores that Spark can reach.

Only paths and names pass through here; data never does.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def literal(path: str) -> str:
    """A path as a reader's pattern that matches this path only."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str, dirs_only: bool = False) -> list[str]:
    """Names directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        if dirs_only and not st.isDirectory():
            continue
        out.append(st.getPath().getName())
    return sorted(out)


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str, overwrite: bool = True) -> None:
    """Move ``src`` to ``dst``, creating parent folders; an existing ``dst``
    is replaced when ``overwrite``."""
    jvm = spark.sparkContext._jvm
    fs, s = _fs(spark, src)
    d = jvm.org.apache.hadoop.fs.Path(dst)
    if overwrite and fs.exists(d):
        fs.delete(d, False)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def copy(spark: SparkSession, src: str, dst: str) -> None:
    """Copy one file to ``dst``, creating parent folders and replacing an
    existing ``dst``."""
    fs, s = _fs(spark, src)
    to, d = _fs(spark, dst)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    spark.sparkContext._jvm.org.apache.hadoop.fs.FileUtil.copy(fs, s, to, d, False, True, conf)


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created itself (staging, scratch)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()

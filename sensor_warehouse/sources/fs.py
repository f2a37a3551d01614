"""File-system helpers through Hadoop's FileSystem API (works for any scheme)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, uri: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(conf), path


def exists(spark: SparkSession, uri: str) -> bool:
    fs, path = _fs_and_path(spark, uri)
    return bool(fs.exists(path))


def existing(spark: SparkSession, uris: list[str]) -> list[str]:
    """The subset of ``uris`` that exist (one metadata call each, on the driver)."""
    return [u for u in uris if exists(spark, u)]


def total_bytes(spark: SparkSession, files: list[str]) -> int:
    """Size of ``files``, given as URIs (one metadata call each, on the driver)."""
    total = 0
    for name in files:
        fs, path = _fs_and_path(spark, spark.sparkContext._jvm.java.net.URI(name))
        total += fs.getFileStatus(path).getLen()
    return total


def replace(spark: SparkSession, src: str, dst: str) -> None:
    """Put ``src`` in the place of ``dst``; what stood there is kept under a new name."""
    if exists(spark, dst):
        rename(spark, dst, f"{dst}-until-{uuid.uuid4().hex[:12]}")
    rename(spark, src, dst)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Rename ``src`` to ``dst``; atomic on HDFS and local file systems."""
    fs, src_path = _fs_and_path(spark, src)
    _, dst_path = _fs_and_path(spark, dst)
    if fs.exists(dst_path):
        raise FileExistsError(dst)
    if not fs.rename(src_path, dst_path):
        raise OSError(f"could not rename {src} to {dst}")

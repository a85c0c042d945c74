"""Small file-system helpers over Hadoop's FileSystem, so paths may be local,
HDFS or object-store URIs alike."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it does not exist."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [str(s.getPath().getName()) for s in fs.listStatus(p)]


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds at least one visible file (names starting with '.' or '_' are hidden)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return False
    it = fs.listFiles(p, True)
    while it.hasNext():
        name = str(it.next().getPath().getName())
        if not name.startswith((".", "_")):
            return True
    return False


def touch(spark: SparkSession, path: str) -> None:
    fs, p = _fs_and_path(spark, path)
    fs.create(p, True).close()


def folders_like(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern with ``*`` for any name, without scheme and host."""
    fs, p = _fs_and_path(spark, pattern)
    return sorted(str(s.getPath().toUri().getPath()) for s in fs.globStatus(p) or [])


def publish_lines(spark: SparkSession, path: str, lines: list[str]) -> None:
    """Write a small text file that appears whole or not at all; fails if it exists already."""
    fs, p = _fs_and_path(spark, path)
    _, unfinished = _fs_and_path(spark, f"{path}.{uuid.uuid4().hex}")
    out = fs.create(unfinished, False)
    out.write("\n".join(lines).encode())
    out.close()
    if fs.exists(p) or not fs.rename(unfinished, p):
        raise FileExistsError(f"{path} was written by another job")


def read_lines(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs_and_path(spark, path)
    with_text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils
    stream = fs.open(p)
    try:
        return str(with_text.toString(stream, "UTF-8")).splitlines()
    finally:
        stream.close()


def parent_and_name(path: str) -> tuple[str, str]:
    stripped = path.rstrip("/")
    cut = stripped.rfind("/")
    return stripped[:cut] or "/", stripped[cut + 1 :]


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs_and_path(spark, path)
    fs.mkdirs(p)


@contextmanager
def many_folders_a_task(spark: SparkSession) -> Iterator[None]:
    """Let Spark list thousands of small folders in a few tasks for each core, not in one task for each folder."""
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(setting, before)

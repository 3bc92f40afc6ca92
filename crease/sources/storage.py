"""Small files beside the tables, through the file system that Spark uses for them."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    """The file system of a path, and the path as it wants it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def exists(spark: SparkSession, path: str) -> bool:
    fs, found = _open(spark, path)
    return fs.exists(found)


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder; none if it doesn't exist."""
    fs, found = _open(spark, folder)
    return sorted(f.getPath().getName() for f in fs.listStatus(found)) if fs.exists(found) else []


def state_of(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Time of the last change, size and number of files: differs once a table was written again."""
    fs, found = _open(spark, path)
    held = fs.getContentSummary(found)
    return fs.getFileStatus(found).getModificationTime(), held.getLength(), held.getFileCount()


def read_text(spark: SparkSession, path: str) -> str:
    fs, found = _open(spark, path)
    stream = fs.open(found)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_new_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Write a file that must not exist yet; readers see all of it or nothing."""
    fs, part = _open(spark, f"{folder}/.{name}-{uuid.uuid4().hex}")
    stream = fs.create(part, False)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()
    _, whole = _open(spark, f"{folder}/{name}")
    if fs.exists(whole) or not fs.rename(part, whole):
        raise FileExistsError(f"{folder}/{name} was written by another job")

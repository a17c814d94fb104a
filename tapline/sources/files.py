"""Small files on shared storage: listings, markers and short texts.

They go through Hadoop's file system interface, so any storage that Spark
reads works.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _at(spark, path)
    return fs.exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _at(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def names(spark: SparkSession, folder: str) -> list[str]:
    """What a folder holds, by name and sorted, folders with a slash at the
    end; nothing if it does not exist.  Hidden files are left out."""
    fs, p = _at(spark, folder)
    found = [(s.getPath().getName(), s.isDirectory()) for s in fs.listStatus(p)] if fs.exists(p) else []
    return sorted(f"{name}/" if folder else name for name, folder in found if not name.startswith("."))


def size(spark: SparkSession, path: str) -> int:
    """Bytes of a file, or of all files in a folder."""
    fs, p = _at(spark, path)
    return fs.getContentSummary(p).getLength()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new text file that is either there in full or not at all."""
    fs, p = _at(spark, path)
    _, part = _at(spark, f"{path.rsplit('/', 1)[0]}/.{uuid.uuid4().hex}")
    out = fs.create(part, False)
    out.write(bytearray(text.encode()))
    out.close()
    if not fs.rename(part, p):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _at(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()

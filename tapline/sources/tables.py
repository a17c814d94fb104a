"""Reading stored tables with their declared schemas.

A store is a folder holding one Parquet dataset per table, named
``<table>.parquet`` (a file or a folder of part files).  Reads go through
``spark.read.schema(...)`` so filters and column selections reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read stored table ``name`` from ``root`` with its declared schema."""
    schema, _ = TABLES[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


class Store:
    """Lazy accessors for the tables of one store folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)


def scan_pages(pages: DataFrame, thread: str | None = None,
               from_page: int | None = None) -> DataFrame:
    """Stored pages that can hold posts; (name, number, fetched_at) is their key.

    Page 0 is the thread template and null html has nothing to parse.
    Different snapshots of one page all stay: they differ in ``fetched_at``.
    ``thread`` and ``from_page`` narrow the scan to one thread from a page
    on.
    """
    cond = (F.col("number") >= max(1, from_page or 1)) & F.col("html").isNotNull()
    if thread is not None:
        cond = cond & (F.col("name") == thread)
    return pages.where(cond).select("name", "number", "url", "html", "fetched_at")


# DuckDB SQL of the stored pages that can hold posts, each identical row once.
SCAN_PAGES_SQL = """
SELECT DISTINCT name, number, url, html, fetched_at FROM thread_pages
WHERE number >= 1 AND html IS NOT NULL
"""


def latest_snapshots(pages: DataFrame) -> DataFrame:
    """One row per (name, number): the snapshot fetched last.

    The latest time is found on three narrow columns; the pages are then
    joined to it, so their html is never sorted in an aggregation.
    (name, number, fetched_at) is the key of ``pages``.
    """
    key = ["name", "number", "fetched_at"]
    newest = pages.groupBy("name", "number").agg(F.max("fetched_at").alias("fetched_at"))
    return pages.join(newest.select(*key), key, "left_semi")

"""Versioned tables on plain Parquet: whole-version writes and commit markers.

Parquet cannot update rows in place, so a merge computes the new table as
a DataFrame and writes it as a new version of the table.  Every write goes
to a folder of its own, ``<table>/v=<n>/a=<attempt>``, that did not exist
before; nothing is ever overwritten or deleted.  Only after the write
succeeds is the empty marker ``_commits/<table>/<n>-<attempt>`` made; readers
take the highest version with a marker, so they list names and read no log.
A job that dies mid-write leaves an uncommitted folder that readers never
see, and replaying a batch writes the same version again under a new
attempt, so merges are safe to repeat.  Writing the new version also cuts
the lineage of the merge, so iterating batches never grows the plan.

Tables that change a little at a time are kept in layers instead
(:mod:`tapline.sources.layers`).
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tapline.sources import files


class KeyedStore:
    """A folder of versioned tables on shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def folder(self, table: str, version: int, attempt: str) -> str:
        return f"{self.root}/{table}/v={version:012d}/a={attempt}"

    def _committed(self, table: str) -> dict[int, str]:
        """Version -> attempt of the committed versions of ``table``; one
        attempt per version, as replays of a version hold the same rows."""
        tables = files.names(self.spark, f"{self.root}/_commits")
        marks = files.names(self.spark, f"{self.root}/_commits/{table}") if f"{table}/" in tables else []
        found = [re.fullmatch(r"(\d+)-([0-9a-f]+)", m) for m in marks]
        if not all(found) or not all(t.endswith("/") for t in tables):
            raise ValueError(f"{self.root}/_commits holds files that are no commit markers")
        return {int(m[1]): m[2] for m in found}

    def latest_version(self, table: str) -> int | None:
        return max(self._committed(table), default=None)

    def read(self, table: str, version: int | None = None,
             schema: T.StructType | None = None) -> DataFrame | None:
        """The table at ``version`` (default: latest committed), or None."""
        committed = self._committed(table)
        v = max(committed, default=None) if version is None else version
        if v not in committed:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.folder(table, v, committed[v]))

    def write(self, table: str, df: DataFrame, version: int | None = None,
              partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as ``version`` of ``table`` (default: the next one),
        commit it, and return the written table read back (so later steps
        start from the file)."""
        if version is None:
            version = (self.latest_version(table) or 0) + 1
        attempt = uuid.uuid4().hex
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.folder(table, version, attempt))
        files.write_text(self.spark, f"{self.root}/_commits/{table}/{version:012d}-{attempt}", "")
        return self.spark.read.schema(df.schema).parquet(self.folder(table, version, attempt))

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to an append-only table such as the error log."""
        df.write.mode("append").parquet(f"{self.root}/{table}")

    def read_appended(self, table: str, schema: T.StructType) -> DataFrame:
        path = f"{self.root}/{table}"
        if not files.exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)


def upsert_by_key(old: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``new`` replace rows of ``old`` with the same key; other old
    rows stay.  An anti join and a union: one shuffle on the key."""
    return old.join(new.select(*key), key, "left_anti").unionByName(new)

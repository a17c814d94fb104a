"""The thread catalog as exchanged in JSON: one multi-line array of objects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.schemas import CATALOG_JSON


def load_thread_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON array of thread records with the declared schema.

    ``thread_id`` becomes ``id``; keys missing from an object read as null
    and dates are ``yyyy-MM-dd``.
    """
    raw = (spark.read.schema(CATALOG_JSON).option("multiLine", True)
           .option("dateFormat", "yyyy-MM-dd").json(path))
    return raw.select("name", F.col("thread_id").alias("id"), "thread_name_full", "url",
                      "ongoing", "start_date", "end_date", "organizer_id", "organizer")

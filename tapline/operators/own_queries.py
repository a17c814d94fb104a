"""Running members' SQL so that it can only read, and only the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.sources.tables import read_table

# Tables that a member's query may read.
READABLE = ("digest_requests", "forum_threads", "thread_pages", "forum_posts", "post_html", "participants",
            "forum_likes", "forum_users")

# Expressions that call code outside the engine.
OUTSIDE = ("CallMethodViaReflection",)

# Session settings that queries run under as well.
SETTINGS = ("spark.sql.session.timeZone", "spark.sql.shuffle.partitions", "spark.sql.ansi.enabled")


class OwnQueries:
    """A session of its own whose only tables are the readable ones of a store.

    Temporary views made here are not seen by other sessions.
    """

    def __init__(self, spark: SparkSession, root: str, tables: tuple[str, ...] = READABLE):
        self.session = spark.newSession()
        for name in SETTINGS:
            self.session.conf.set(name, spark.conf.get(name))
        self.files: set[str] = set()
        for name in tables:
            table = read_table(self.session, root, name)
            table.createOrReplaceTempView(name)
            self.files.update(table.inputFiles())

    def run(self, sql: str) -> DataFrame:
        """The query's ``thread_name`` and ``id`` columns, with ``at`` growing in its order.

        The text must be one query: it is placed where only a query can
        stand, so statements that change something are syntax errors and
        never run.  Raises ValueError or Spark's own error for a query that
        can't be used.  Errors in the data appear when the result is read.
        """
        text = sql.strip()
        text = text[:-1] if text.endswith(";") else text
        found = self.session.sql(f"SELECT * FROM (\n{text}\n) AS own")
        missing = {"thread_name", "id"} - {c.lower() for c in found.columns}
        if missing:
            raise ValueError(f"the query does not return {', '.join(sorted(missing))}")
        if not set(found.inputFiles()) <= self.files:
            raise ValueError("the query reads something else than the stored tables")
        plan = found._jdf.queryExecution().analyzed().toJSON()
        if any(name in plan for name in OUTSIDE):
            raise ValueError("the query calls code outside the engine")
        return found.select(F.col("thread_name").cast("string").alias("thread_name"), F.col("id").cast("string").try_cast("bigint").alias("id"),
                            F.monotonically_increasing_id().alias("at"))

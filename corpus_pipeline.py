"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept,
and the store folder; its result is written and read back before the next.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm import language, ledger, mixing, packing, simhash
from tapline.llm.batches import stored
from tapline.llm.queries import word_pieces, word_vocabulary


def known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose text has a language; those without a letter have none."""
    return language.in_known_language(docs, language.fit(docs, word_pieces()))


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row of each group of near copies: of those with the smallest id, the first."""
    # Ids may be missing or repeated, so rows are numbered; written, the numbers stay as they are.
    # The document stays in a struct, so no column of it can clash with those used here.
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.monotonically_increasing_id().alias("row"))
    rows = stored(docs.select(F.struct("*").alias("doc"), key.alias("key")), "pipeline")
    groups = simhash.near_duplicates(rows.select("key", "doc.text"), words=4, bits=4, id_col="key")
    first = groups.where("key.row = component_id.row").select(F.col("key.row").alias("first"))
    return rows.join(first, F.col("key.row") == F.col("first"), "left_semi").select("doc.*")


def without_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with secrets replaced by a mark."""
    return ledger.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated towards the target weights of their sources, in random order."""
    return mixing.mix(docs).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token sequences of 4,096 tokens, one row per piece of a document."""
    # Python workers still hold memory from the earlier stages, so fewer words are remembered.
    return packing.pack(docs, word_vocabulary(), cached_words=300_000)


STAGES = [
    ("language", known_languages),
    ("near copies", one_of_each),
    ("secrets", without_secrets),
    ("mix", mixed),
    ("pack", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a store folder."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), "pipeline")
    return STAGES[-1][1](spark, docs, root)

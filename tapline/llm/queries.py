"""The corpus operators over a store folder, with production parameters.

Each function takes the session and a folder of ``<table>.parquet`` and
covers the whole table.  Tokenizer files are read from the folder that the
environment variable TOKENIZER_DIR names, by the Spark driver only.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm import (covertree, language, ledger, maxent, metric_tree, mixing, nearest, packing, pagetext, prefixtree,
                         quality, repeats, simhash)
from tapline.sources.keyed import KeyedStore


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def word_vocabulary() -> str:
    """The public word-piece vocabulary, as JSON text."""
    return (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text()


def word_pieces() -> list[str]:
    """The pieces of the public 32k vocabulary that a word of letters can hold."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=str(Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model"))
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    return [p for p in pieces if p.removeprefix(language.START).isalpha()]


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is in the fold that nothing is learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4,096 tokens."""
    packed = packing.pack(_table(spark, root, "documents"), word_vocabulary())
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def document_secrets(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Secrets per document: counts by kind, and where they lie.

    With ``store``, findings are kept there, and a later run scans only
    contents and rules that are new.
    """
    docs, known = _table(spark, root, "documents"), None
    if store:
        ks, schema = KeyedStore(spark, store), ledger.scan(docs.limit(0)).schema
        ks.append("ledger", ledger.scan(docs, ledger=ks.read_appended("ledger", schema)))
        known = ks.read_appended("ledger", schema)
    found = ledger.find_secrets(docs, ledger=known)
    base = [r.kind for r in (ledger.ASSIGN, ledger.ACCESS, ledger.HEX)]

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    count = [F.size(of(k)).cast("long").alias(f"n_{k}") for k in base]
    return found.select("doc_id", *count, F.sha2(ledger.listing(of(*base)), 256).alias("base_sha256"),
                        ledger.listing(F.col("spans")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint and the smallest id among its near copies."""
    groups = simhash.near_duplicates(_table(spark, root, "documents"), words=4, bits=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         "component_id")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, root, "documents")
    model = language.fit(docs.where(~held_out(3, 1)), word_pieces())
    return language.identify(docs, model).select("doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labels."""
    docs = _table(spark, root, "documents")
    labels = _table(spark, root, "labels").where(~held_out(4, 2)).select("doc_id", "quality")
    model = quality.fit(docs.select("doc_id", "text").join(labels, "doc_id"))
    return quality.score(docs, model).select("doc_id", held_out(4, 2).alias("held_out"), "score",
                                             (F.col("score") >= 0.7).cast("int").alias("predicted"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents repeated so that small sources weigh more, in random order."""
    return mixing.mix(_table(spark, root, "documents")).select("doc_id", "copy", "source", "lang", "n_chars", "text")


def greatest_products(spark: SparkSession, root: str) -> DataFrame:
    """Exact ten greatest inner products for every hundredth vector."""
    return metric_tree.greatest_products(_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """About the ten nearest vectors of every hundredth vector."""
    return nearest.neighbours(_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What stays of each document once all repeated passages of 400 bytes are gone."""
    cut = repeats.remove_repeats(_table(spark, root, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document under a model of four fifths of them."""
    docs = _table(spark, root, "documents")
    model = maxent.fit(docs.where(~held_out(5, 1)))
    return maxent.score(docs, model).select("doc_id", held_out(5, 1).alias("held_out"), "n_tokens", "n_known",
                                            F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score")


def hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """For every fiftieth vector, rows of other labels that score close below rows of its own.

    A seventh of the labels are moved on by one, as noise that mining has to cope with.
    """
    vectors = _table(spark, root, "embeddings")
    noisy = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return covertree.hard_negatives(vectors.withColumn("label", noisy), F.col("vec_id") % 50 == 0)


def conversation_tree(spark: SparkSession, root: str) -> DataFrame:
    """Shared beginnings of all conversations, once their first turns were exchanged."""
    return prefixtree.conversation_tree(_table(spark, root, "conversations"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    texts = pagetext.extract_main_text(_table(spark, root, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))

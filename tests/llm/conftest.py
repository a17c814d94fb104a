import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def vocabulary() -> str:
    return (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text()


@pytest.fixture()
def odd(spark):
    """Made-up documents: null, empty, wordless, repeated and very long texts, and clashing columns."""
    long = " ".join(f"word{i % 977}{i % 31}" for i in range(60_000))
    rows = [(1, None, "a"), (2, "", None), (3, " \n\t ", "b"), (4, "same text here", "a"), (5, "same text here", "b"),
            (5, "same text here", "b"), (6, long, "a"), (7, "!!! 123 ???", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return docs.selectExpr("*", "'x' as length", "1 as copy", "'en' as lang", "2 as word", "3 as score")

"""How much markup the parsing operators hold at once."""

import pyarrow as pa
import pytest

from tapline.operators import parse
from tests.helpers import page, post_li


@pytest.fixture()
def sent_back(spark, monkeypatch):
    """The batches that a parse of the given documents sends back, when Spark hands them over in one."""
    def run(parse_documents, docs: list) -> list[pa.RecordBatch]:
        df = spark.createDataFrame([], "id long, html string")
        monkeypatch.setattr(type(df), "mapInArrow", lambda df, function, schema: function)
        function = parse_documents(df)
        batch = pa.RecordBatch.from_arrays([pa.array(range(len(docs)), pa.int64()), pa.array(docs, pa.string())], ["id", "html"])
        return list(function(iter([batch])))
    return run


LIKERS = '<li class="memberListItem"><a href="members/ann.5/">ann</a></li>'


@pytest.mark.parametrize("parse_documents, doc", [
    (parse.parse_pages, page([post_li(1, 1), post_li(2, 2)])),
    (parse.parse_posts, post_li(1, 1)),
    (parse.parse_like_pages, LIKERS)])
def test_large_batches_are_parsed_a_piece_at_a_time(sent_back, monkeypatch, parse_documents, doc):
    monkeypatch.setattr(parse, "PARSED_BYTES", 3 * len(doc), raising=False)
    docs = [doc] * 7 + [None, doc * 5, "", doc]
    batches = sent_back(parse_documents, docs)
    assert [b.num_rows for b in batches] == [3, 3, 2, 1, 2]
    assert [i for b in batches for i in b["id"].to_pylist()] == list(range(len(docs)))
    assert [v is None for b in batches for v in b.column(1).to_pylist()] == [d is None for d in docs]


def test_an_empty_batch_gives_an_empty_batch(sent_back):
    assert [b.num_rows for b in sent_back(parse.parse_posts, [])] == [0]

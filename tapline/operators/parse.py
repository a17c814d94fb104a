"""Arrow-batched markup parsing on the executors.

These are the only operators that leave native Spark expressions.  Each
maps Arrow record batches through one reader of
:mod:`tapline.functions.markup` with ``mapInArrow``: no shuffle, one pass per
document, and the rows never leave their partition.  Callers select the
columns they need first, because column pruning cannot see through the
Python stage.  Jobs that use a parse result more than once write it to
their keyed store first (see :func:`tapline.plans.jobs.parse_threads_batch`
and :mod:`tapline.streaming.ingest`) rather than parsing again per use.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tapline.functions import markup

# The readers and the batch function travel to the executors by value, so
# Python workers need not have this package on their import path.
cloudpickle.register_pickle_by_value(markup)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_S, _I = T.StringType(), T.IntegerType()

# Bytes of markup that are parsed at once: what a reader finds takes many
# times the memory of the markup itself.
PARSED_BYTES = 1 << 20


def _arr(t: T.DataType) -> T.ArrayType:
    return T.ArrayType(t, True)


def _st(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Where an element starts and ends in its document.
_SPAN = _st(("start", _I), ("end", _I))

POST_TYPE = _st(
    ("author_href", _S), ("author_name", _S), ("panel", _arr(_S)),
    ("number_text", _S), ("time_abbr", _S), ("time_title", _S),
    ("own_text", _S), ("quoted_text", _S),
    ("images", _arr(_st(("src", _S), ("data_url", _S), ("quoted", T.BooleanType()),
                        ("at", _I)))),
    ("embeds", _arr(_st(("src", _S), ("provider", _S), ("quoted", T.BooleanType()),
                        ("at", _I)))),
    ("mentions", _arr(_S)),
    ("quote_links", _arr(_st(("tag", _S), ("href", _S), ("depth", T.IntegerType())))),
    ("thumbs", _arr(_st(("start", _I), ("end", _I), ("href", _S), ("img_src", _S)))),
    ("drop", _arr(_SPAN)),
    ("location_link", _st(("start", _I), ("end", _I), ("text", _S))),
    ("mention_quoted", _arr(T.BooleanType())),
    ("untagged", _arr(_S)),
)

PAGE_TYPE = _st(
    ("canonical", _S), ("nav", _S), ("starter_href", _S), ("starter_name", _S),
    ("start_abbr", _S), ("start_title", _S), ("has_title", T.BooleanType()),
    ("has_list", T.BooleanType()),
    ("posts", _arr(_st(("id_text", _S), ("html", _S), ("number_text", _S)))),
    ("notices", _arr(_SPAN)), ("chrome", _arr(_SPAN)),
    ("list_start", _I), ("list_end", _I),
    ("last_post", _st(("id_text", _S), ("number_text", _S))),
)

LIKES_TYPE = _arr(_st(("member_href", _S), ("time_text", _S)))

PROFILE_TYPE = _st(("canonical", _S), ("username", _S), ("address", _S),
                   ("dds", _arr(_S)))


def _arrow_type(t: T.DataType) -> pa.DataType:
    if isinstance(t, T.StringType):
        return pa.large_string()
    if isinstance(t, T.BooleanType):
        return pa.bool_()
    if isinstance(t, T.IntegerType):
        return pa.int32()
    if isinstance(t, T.ArrayType):
        return pa.list_(_arrow_type(t.elementType))
    if isinstance(t, T.StructType):
        return pa.struct([pa.field(f.name, _arrow_type(f.dataType)) for f in t.fields])
    raise TypeError(t)


def _to_arrow(values: list, t: T.DataType) -> pa.Array:
    """Build an Arrow array from reader output (tuples for structs)."""
    at = _arrow_type(t)
    if isinstance(t, T.StructType):
        mask = pa.array([v is None for v in values], type=pa.bool_())
        children = [_to_arrow([None if v is None else v[i] for v in values], f.dataType)
                    for i, f in enumerate(t.fields)]
        return pa.StructArray.from_arrays(children, fields=list(at), mask=mask)
    if isinstance(t, T.ArrayType):
        offsets, flat, valid = [0], [], []
        for v in values:
            valid.append(v is not None)
            if v:
                flat.extend(v)
            offsets.append(len(flat))
        child = _to_arrow(flat, t.elementType)
        mask = None if all(valid) else pa.array([not x for x in valid], type=pa.bool_())
        return pa.ListArray.from_arrays(pa.array(offsets, type=pa.int32()), child, mask=mask)
    return pa.array(values, type=at)


def _pieces(batch: pa.RecordBatch, column: str, most: int) -> Iterator[pa.RecordBatch]:
    """The batch, cut so that the documents in a piece have ``most`` bytes or
    fewer; a longer document comes alone."""
    start = held = 0
    for row, size in enumerate(pc.binary_length(batch.column(column)).to_pylist()):
        size = size or 0
        if row > start and held + size > most:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += size
    yield batch.slice(start)


def map_markup(df: DataFrame, html_col: str, out_col: str,
               reader: Callable, out_type: T.DataType,
               keep: list[str] | None = None) -> DataFrame:
    """Add ``out_col`` = ``reader(html)`` to the ``keep`` columns of ``df``.

    ``keep`` defaults to every column but the markup; the markup column is
    kept only if listed.  A null document gives a null result.  Documents are
    parsed and sent back about ``PARSED_BYTES`` at a time, so a worker's memory
    does not grow with the batches that Spark hands over.
    """
    keep = [c for c in df.columns if c != html_col] if keep is None else keep
    src = df.select(*dict.fromkeys(keep + [html_col]))
    out_schema = T.StructType(
        [src.schema[c] for c in keep] + [T.StructField(out_col, out_type, True)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in _pieces(batch, html_col, PARSED_BYTES):
                parsed = [reader(d) for d in piece.column(html_col).to_pylist()]
                cols = [piece.column(c) for c in keep] + [_to_arrow(parsed, out_type)]
                yield pa.RecordBatch.from_arrays(cols, names=keep + [out_col])

    return src.mapInArrow(run, out_schema)


def _only(reader: Callable, full: T.StructType,
          fields: Sequence[str] | None) -> tuple[Callable, T.StructType]:
    """``reader`` and its type cut down to ``fields`` (all if None), so only
    those travel back from Python."""
    if fields is None:
        return reader, full
    at = [full.fieldNames().index(f) for f in fields]

    def read(html: str | None) -> tuple | None:
        found = reader(html)
        return None if found is None else tuple(found[i] for i in at)

    return read, T.StructType([full[f] for f in fields])


def parse_posts(df: DataFrame, html_col: str = "html", keep: list[str] | None = None,
                out_col: str = "p", fields: Sequence[str] | None = None) -> DataFrame:
    """Parse post markup into the struct column ``p`` with the ``fields`` of
    ``POST_TYPE`` asked for."""
    return map_markup(df, html_col, out_col, *_only(markup.read_post, POST_TYPE, fields), keep)


def parse_pages(df: DataFrame, html_col: str = "html", keep: list[str] | None = None,
                out_col: str = "pg", fields: Sequence[str] | None = None) -> DataFrame:
    """Parse thread pages into the struct column ``pg`` with the ``fields``
    of ``PAGE_TYPE`` asked for."""
    return map_markup(df, html_col, out_col, *_only(markup.read_page, PAGE_TYPE, fields), keep)


def parse_page_posts(df: DataFrame, fields: Sequence[str], keep: list[str],
                     html_col: str = "html", with_html: bool = True) -> DataFrame:
    """Split pages into posts and read each post in the same pass.

    Adds ``has_list`` and ``posts``, an array of ``(id_text, number_text,
    html, p)`` where ``p`` has the ``fields`` of ``POST_TYPE``; html is null
    without ``with_html``.  Both are null for a null page.
    """
    read_post, post_type = _only(markup.read_post, POST_TYPE, fields)
    has_list, posts = (markup.PAGE_FIELDS.index(f) for f in ("has_list", "posts"))

    def read(html: str | None) -> tuple | None:
        if html is None:
            return None
        found = markup.read_page(html)
        return found[has_list], [(pid, num, li if with_html else None, read_post(li))
                                 for pid, li, num in found[posts]]

    out = _st(("has_list", T.BooleanType()),
              ("posts", _arr(_st(("id_text", _S), ("number_text", _S), ("html", _S), ("p", post_type)))))
    parsed = map_markup(df, html_col, "pg", read, out, keep)
    return parsed.select(*keep, "pg.has_list", "pg.posts")


def parse_page_summaries(df: DataFrame, html_col: str, keep: list[str]) -> DataFrame:
    """Add each page's canonical link, its number of posts, and the id and
    number texts of its last post as the struct ``pg``."""
    canonical, posts, last = (markup.PAGE_FIELDS.index(f) for f in ("canonical", "posts", "last_post"))

    def read(html: str | None) -> tuple | None:
        if html is None:
            return None
        found = markup.read_page(html)
        return found[canonical], len(found[posts]), found[last]

    out = _st(("canonical", _S), ("posts", _I), ("last", _st(("id_text", _S), ("number_text", _S))))
    return map_markup(df, html_col, "pg", read, out, keep)


def parse_like_pages(df: DataFrame, html_col: str = "html",
                     keep: list[str] | None = None, out_col: str = "items") -> DataFrame:
    return map_markup(df, html_col, out_col, markup.read_likes, LIKES_TYPE, keep)


def parse_profiles(df: DataFrame, html_col: str = "html",
                   keep: list[str] | None = None, out_col: str = "pr") -> DataFrame:
    return map_markup(df, html_col, out_col, markup.read_profile, PROFILE_TYPE, keep)

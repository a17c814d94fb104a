"""Moving untyped records into the declared column types.

Every record is kept and every value is judged by itself: one that does not
fit its column is reported and becomes null, and the rest of its record stays.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.schemas import TABLES

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Tables of the untyped store.
OLD_TABLES = ("forum_threads", "forum_users", "participants", "forum_posts", "forum_likes")

# Names that records use for a column.
OTHER_NAMES = {("forum_threads", "thread_id"): "id"}

DIGITS = r"^[+-]?[0-9]+$"
DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
MINUTE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}(:[0-9]{2})?$"


class _Number(str):
    """A number as it was written."""


def _not_json(name: str):
    raise ValueError(name)


def _clean(text: str) -> str:
    """The text with ``?`` for half characters, which JSON can write but no text can hold."""
    return text.encode("utf-8", "replace").decode()


def read_cells(record: str | None) -> list[dict] | None:
    """Keys and values of a JSON object as text, numbers as written; None if
    the text is no JSON object.  Of a repeated key the last value counts."""
    try:
        found = json.loads(record or "", parse_int=_Number, parse_float=_Number, parse_constant=_not_json)
    except (ValueError, RecursionError):
        return None
    if not isinstance(found, dict):
        return None
    cells = []
    for key, value in found.items():
        kind = ("null" if value is None else "number" if isinstance(value, _Number)
                else "text" if isinstance(value, str) else "other")
        old = None if value is None else _clean(value if isinstance(value, str) else json.dumps(value))
        cells.append({"key": _clean(key), "old": old, "kind": kind})
    return cells


def parse_records(records: DataFrame) -> DataFrame:
    """``id``, ``tbl`` and ``record`` with ``cells``, an array of ``(key, old, kind)``; null for no JSON object."""
    cell = pa.list_(pa.struct([("key", pa.string()), ("old", pa.string()), ("kind", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            cells = pa.array([read_cells(r) for r in b["record"].to_pylist()], cell)
            yield pa.RecordBatch.from_arrays([b["id"], b["tbl"], b["record"], cells], names=["id", "tbl", "record", "cells"])

    return records.select("id", "tbl", "record").mapInArrow(
        run, "id long, tbl string, record string, cells array<struct<key:string,old:string,kind:string>>")


def _typed(kind: Column, old: Column, to: Column) -> Column:
    """``old`` as text of type ``to``, null if it does not fit."""
    plain = F.regexp_replace(old, r"(?U)^\s+|\s+$", "")
    scalar = kind.isin("text", "number")
    whole = F.when(plain.rlike(DIGITS), plain)
    time = F.when(plain.rlike(MINUTE), plain).try_cast("timestamp_ntz")
    return F.when(scalar, F.when(to == "string", old)
                  .when(to == "int", whole.try_cast("int").cast("string"))
                  .when(to == "bigint", whole.try_cast("bigint").cast("string"))
                  .when(to == "date", F.when(plain.rlike(DAY), plain).try_cast("date").cast("string"))
                  .when(to == "timestamp_ntz", F.date_format(time, "yyyy-MM-dd HH:mm:ss")))


def type_records(records: DataFrame, tables: tuple[str, ...]) -> DataFrame:
    """Records with ``cells`` as an array of ``(col, old, value, fits)``.

    ``value`` is the typed value as text.  Null fits every column; a key
    that is no column of the table fits nowhere.
    """
    types = [(f"{t}.{c.name}", c.dataType.simpleString()) for t in tables for c in TABLES[t][0]]
    type_of = F.create_map(*[F.lit(x) for pair in types for x in pair])
    replaced = [f"{t}.{col}" for (t, _), col in OTHER_NAMES.items()]
    other = F.create_map(*[F.lit(x) for (t, key), col in OTHER_NAMES.items() for x in (f"{t}.{key}", col)])

    def cell(c: Column) -> Column:
        named = F.try_element_at(other, F.concat("tbl", F.lit("."), c.key))
        name = F.coalesce(named, c.key)
        of = F.concat("tbl", F.lit("."), name)
        # The column's own name is no key where another stands for it.
        to = F.when(named.isNotNull() | ~of.isin(replaced), F.try_element_at(type_of, of))
        value = _typed(c.kind, c.old, to)
        return F.struct(name.alias("col"), c.old.alias("old"), value.alias("value"),
                        (to.isNotNull() & (c.old.isNull() | value.isNotNull())).alias("fits"))

    return parse_records(records).withColumn("cells", F.transform("cells", cell))


def typed_cells(typed: DataFrame) -> DataFrame:
    """One row per record and key; a record that is no JSON object gives one row with the record as ``old``."""
    broken = F.array(F.struct(F.lit(None).cast("string").alias("col"), F.col("record").alias("old"),
                              F.lit(None).cast("string").alias("value"), F.lit(False).alias("fits")))
    return typed.select("id", "tbl", F.explode(F.coalesce("cells", broken)).alias("c")).select("id", "tbl", "c.*")


def typed_table(typed: DataFrame, table: str) -> DataFrame:
    """The records of one table with its declared columns; values that do not fit are null."""
    fit = F.map_from_entries(F.transform(F.filter("cells", lambda c: c.fits), lambda c: F.struct(c.col, c.value)))
    rows = typed.where((F.col("tbl") == table) & F.col("cells").isNotNull()).select(fit.alias("m"))
    return rows.select(*[F.try_element_at("m", F.lit(c.name)).cast(c.dataType).alias(c.name) for c in TABLES[table][0]])

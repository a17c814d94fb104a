"""Bounded slices of Arrow batches, and the folder for intermediate tables."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tapline.session import new_run_dir

SLICE_BYTES = 4 << 20


def slices(batches: Iterator[pa.RecordBatch], text: int = 1,
           most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of a slice hold about ``most`` bytes.

    A text that is longer than that comes alone.  ``text`` is the position
    of the text column.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(
            zero_copy_only=False).astype(np.int64)
        group = (np.cumsum(size) - size) // most
        cuts = np.flatnonzero(np.diff(group)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(a, b - a)


def utf8(column: pa.Array) -> list[bytes]:
    """The texts as UTF-8 bytes; a null text is empty."""
    wide = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [t or b"" for t in column.cast(wide).to_pylist()]


def kept_in_worker(key: tuple, make: Callable[[], object]) -> object:
    """``make()``, or what an earlier task of this Python worker made for ``key``.

    Only the latest object is kept.  Functions sent by value get new globals
    in every task, so it is held by a module of its own.
    """
    shelf = sys.modules.setdefault("_tapline_worker", ModuleType("_tapline_worker"))
    if getattr(shelf, "key", None) != key:
        shelf.value = None  # free the old one first
        shelf.value, shelf.key = make(), key
    return shelf.value


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder of the cluster's shared storage and read it back.

    This cuts lineage: a lost executor costs a reread, not a recomputation,
    and values that depend on how tasks were cut stay as they were written.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

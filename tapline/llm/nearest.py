"""Approximate nearest neighbours by multi-probe p-stable hashing.

Each table hashes a vector to the cells that it falls in along a few random
directions.  A query visits its own bucket and then those reached by moving
one cell along some directions, in the order in which they are expected to
hold near vectors: the closer the query lies to a cell's edge, the likelier
its neighbours lie beyond it.  All rows found in any table are ranked by
their exact distance.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.llm.vectors import Search, best, finite, search

SEED = 7


def probe_order(directions: int, probes: int) -> list[list[int]]:
    """Sets of moves by expected cost, as positions among the moves sorted by distance to the edge.

    Position j and its mirror image are the two moves along one direction,
    which exclude each other.  The expected squared distance of the j-th
    nearest of the 2M edges is that of sorted uniform values.
    """
    m, last = directions, 2 * directions
    cost = [j * (j + 1) / (4 * (m + 1) * (m + 2)) if j <= m else
            1 - (last + 1 - j) / (m + 1) + (last + 1 - j) * (last + 2 - j) / (4 * (m + 1) * (m + 2))
            for j in range(1, last + 1)]
    sets: list[list[int]] = [[]]
    heap = [(cost[0], [0])]
    while heap and len(sets) < probes:
        total, moves = heapq.heappop(heap)
        j = moves[-1]
        if len({min(i, last - 1 - i) for i in moves}) == len(moves):
            sets.append(moves)
        if j + 1 < last:
            heapq.heappush(heap, (total - cost[j] + cost[j + 1], [*moves[:-1], j + 1]))
            heapq.heappush(heap, (total + cost[j + 1], [*moves, j + 1]))
    return sets


def index_search(k: int, tables: int, directions: int, probes: int, width: float) -> Search:
    """A search that hashes a slice's rows into tables and probes them for each query."""
    order = probe_order(directions, probes)

    def find(v: np.ndarray, ids: np.ndarray, asked: np.ndarray, asked_ids: np.ndarray) -> Iterator:
        rng = np.random.default_rng(SEED)
        found: list[list[np.ndarray]] = [[] for _ in asked]
        mix = rng.integers(1, 1 << 62, directions)
        steps = np.zeros((len(order), 2 * directions), np.int64)
        for i, moves in enumerate(order):
            steps[i, moves] = 1
        for _ in range(tables):
            lines = rng.standard_normal((v.shape[1], directions))
            along = v @ lines
            size = np.maximum(width * along.std(0), 1e-300)
            shift = rng.random(directions)
            cells = np.floor(along / size + shift).astype(np.int64) @ mix
            by_cell = np.argsort(cells, kind="stable")
            keys, first = np.unique(cells[by_cell], return_index=True)
            ends = np.append(first[1:], len(cells))
            place = asked @ lines / size + shift
            cell = np.floor(place).astype(np.int64)
            low = place - cell
            # Moves down come first, moves up after them.
            near = np.argsort(np.concatenate([low, 1 - low], axis=1), axis=1)
            change = np.concatenate([-mix, mix])[near]
            probed = (cell @ mix)[:, None] + change @ steps.T
            at = np.minimum(np.searchsorted(keys, probed), len(keys) - 1)
            for q, p in zip(*np.nonzero(keys[at] == probed)):
                found[q].append(by_cell[first[at[q, p]]:ends[at[q, p]]])
        for q, parts in enumerate(found):
            some = np.unique(np.concatenate(parts)) if parts else np.zeros(0, np.int64)
            some = some[ids[some] != asked_ids[q]]
            if len(some) < k:
                some = np.flatnonzero(ids != asked_ids[q])
            apart = np.sqrt(((v[some] - asked[q]) ** 2).sum(1))
            first_k = best(ids[some], apart, k)
            yield q, ids[some][first_k], apart[first_k]

    return find


def neighbours(rows: DataFrame, is_query: Column, k: int = 10, tables: int = 20, directions: int = 10,
               probes: int = 200, width: float = 2.0, id_col: str = "vec_id",
               vector_col: str = "embedding") -> DataFrame:
    """For each query row about the ``k`` nearest other rows by Euclidean distance.

    ``width`` is the size of a cell relative to the spread of the rows along
    a direction.  Where all tables together give fewer than ``k`` rows of a
    slice, the whole slice is ranked.  Ties go to the smaller id.  Vectors
    that are null, empty, zero or hold a null or non-finite component take
    no part.
    """
    vector = F.col(vector_col)
    usable = rows.where(finite(vector) & F.exists(vector, lambda x: x != 0))
    return search(usable, is_query, index_search(k, tables, directions, probes, width), k, "double", F.asc, id_col, vector_col)

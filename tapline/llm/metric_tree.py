"""Exact search for the greatest inner products with a tree of metric pages.

A page holds up to 128 entries around a centre, with a covering radius and
every entry's distance to the centre.  For a query q and an entry x of a page
with centre c, the triangle inequality gives

    <q, x> <= <q, c> + |q| * distance(x, c)

so pages are visited from the highest bound down, and entries whose bound
is below the k-th best score so far are skipped without looking at them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.llm.vectors import best, finite, search

PAGE = 128
#: Bounds are rounded; this share of |q| * (|c| + radius) covers that.
SLACK = 1e-9
#: Doubles hold whole numbers exactly up to here.
EXACT = 2.0 ** 53


@dataclass
class Node:
    """``entries``: child nodes, or row positions in a leaf; both with ``apart``, their distance to ``centre``."""

    centre: np.ndarray
    radius: float
    apart: np.ndarray
    entries: list | np.ndarray
    reach: np.ndarray  # how far each entry's own content extends beyond its centre


def group(points: np.ndarray) -> list[np.ndarray]:
    """Positions of the points by their nearest of some of them, in groups of at most ``PAGE``."""
    if len(points) <= PAGE:
        return [np.arange(len(points))]
    chosen = points[np.linspace(0, len(points) - 1, -(-len(points) // (PAGE // 2))).astype(int)]
    near = ((chosen ** 2).sum(1) - 2 * points @ chosen.T).argmin(1)
    order = np.argsort(near, kind="stable")
    parts = np.split(order, np.flatnonzero(np.diff(near[order])) + 1)
    return [p[i:i + PAGE] for p in parts for i in range(0, len(p), PAGE)]


def build(rows: np.ndarray) -> Node:
    level: list[Node] = []
    for at in group(rows):
        centre = rows[at].mean(0)
        apart = np.linalg.norm(rows[at] - centre, axis=1)
        level.append(Node(centre, apart.max(), apart, at, np.zeros(len(at))))
    while len(level) > 1:
        centres, above = np.stack([n.centre for n in level]), []
        for at in group(centres):
            children, centre = [level[i] for i in at], centres[at].mean(0)
            apart, reach = np.linalg.norm(centres[at] - centre, axis=1), np.array([n.radius for n in children])
            above.append(Node(centre, (apart + reach).max(), apart, children, reach))
        level = above
    return level[0]


def products(rows: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, without rounding."""
    if len(q) * np.abs(rows).max(initial=0) * np.abs(q).max() < EXACT:
        return rows @ q
    exact = [int(x) for x in q]
    return np.array([sum(int(a) * b for a, b in zip(r, exact)) for r in rows], object)


def top(root: Node, rows: np.ndarray, ids: np.ndarray, q: np.ndarray, own, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and negated products of the ``k`` best rows but the query's own."""
    norm = np.linalg.norm(q)
    found_ids, found, worst = ids[:0], np.zeros(0), np.inf
    todo, count = [(-np.inf, 0, root)], 0
    while todo:
        bound, _, page = heapq.heappop(todo)
        if bound > worst:
            break  # every page left is bounded by this one
        at = page.centre @ q
        slack = SLACK * norm * (np.linalg.norm(page.centre) + page.radius)
        bounds = -(at + norm * (page.apart + page.reach)) - slack
        keep = np.flatnonzero(bounds <= worst)
        if isinstance(page.entries, list):
            for i in keep:
                child = page.entries[i]
                low = -(child.centre @ q + norm * child.radius) - slack
                if low <= worst:
                    count += 1
                    heapq.heappush(todo, (low, count, child))
            continue
        keep = page.entries[keep]
        scores = -products(rows[keep], q)
        good = (scores <= worst) & (ids[keep] != own)
        if not good.any():
            continue
        found_ids, found = np.concatenate([found_ids, ids[keep[good]]]), np.concatenate([found, scores[good]])
        first = best(found_ids, found, k)
        found_ids, found = found_ids[first], found[first]
        if len(found) == k:
            worst = float(found[-1])
    return found_ids, found


def greatest_products(rows: DataFrame, is_query: Column, k: int = 10, scale: int = 1024,
                      id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each query row the ``k`` other rows with the greatest inner product.

    Components are scaled and rounded down to whole numbers first, so scores
    are exact; ties go to the smaller id, and scores beyond 64 bits are given
    as the nearest such value.  Vectors that are null, empty or hold a null
    or non-finite component take no part.
    """
    def find(v: np.ndarray, ids: np.ndarray, asked: np.ndarray, asked_ids: np.ndarray) -> Iterator:
        tree = build(v)
        for i, q in enumerate(asked):
            found, scores = top(tree, v, ids, q, asked_ids[i], k)
            most = np.iinfo(np.int64)
            yield i, found, np.array([min(max(-int(s), most.min), most.max) for s in scores], np.int64)

    # Rounded down as doubles: a whole number may be too large for a long.
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    numbers = rows.where(finite(F.col(vector_col))).select(id_col, whole.alias(vector_col))
    return search(numbers, is_query, find, k, "long", F.desc, id_col, vector_col)

"""Vector operators against plain Python, on small random rows."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tapline.llm import covertree, metric_tree, nearest

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_negatives(rows: list[tuple]) -> set[tuple]:
    whole = [(i, np.floor(np.array(v, float) * 256).astype(int), label) for i, v, label in rows
             if label is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    out = set()
    for a, va, la in whole:
        if a % 50:
            continue
        scores = sorted((-int(v @ va), i, label) for i, v, label in whole if i != a and len(v) == len(va))
        for p, pid, _ in [s for s in scores if s[2] == la][:5]:
            fit = [(n, i) for n, i, label in scores if label != la and 50 * -p <= 100 * -n <= 95 * -p]
            out |= {(a, pid, r, i, -p, -n) for r, (n, i) in enumerate(fit[:3], 1)}
    return out


@pytest.mark.parametrize("spread", [0.2, 3.0])
def test_negatives_equal_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(covertree, "SLICE_ROWS", 200)
    monkeypatch.setattr(covertree, "LEAF_ROWS", 8)
    monkeypatch.setattr(covertree, "PIVOTS", 6)
    r = np.random.default_rng(5)
    middles = r.standard_normal((6, 8)) * spread
    rows = [(i, (middles[i % 6] + r.standard_normal(8)).tolist(), int(r.integers(0, 4))) for i in range(900)]
    rows += [(i, rows[7][1], i % 3) for i in range(900, 1100)]  # one vector that is very common
    rows += [(1100, None, 1), (1150, [float("nan")] * 8, 1), (1200, [None] * 8, 1), (1250, [0.0] * 8, 2), (1300, rows[0][1], None),
             (1350, [1.0, 2.0], 1), (1351, [1.0, 2.0], 1), (1352, [1.0, 1.2], 2)]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as cell", "'x' as tree")
    got = [tuple(x) for x in covertree.hard_negatives(df, F.col("vec_id") % 50 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_negatives(rows)


@pytest.mark.parametrize("find", [covertree.hard_negatives, metric_tree.greatest_products, nearest.neighbours])
def test_results_can_be_read_in_part(spark, find):
    r = np.random.default_rng(5)
    rows = [(i, r.random(4).tolist(), i % 3) for i in range(120)]
    found = find(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0)
    assert found.count() == found.select("rank").count() == len(found.collect()) > 0
    assert find(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 50 == 0).count() == 0

"""Conversations, gift chains and sender matching against plain Python, on made-up rows."""

import random
from itertools import permutations

import pytest

from tapline import schemas as T
from tapline.operators import chains
from tapline.operators.matching import best_matching, match_senders
from tapline.plans import jobs
from tapline.sources.keyed import KeyedStore
from tests.helpers import post_li, quote
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("store", ["sf0.01", "odd"])
def test_gift_chains_match_duckdb(spark, data_dir, store):
    root = f"{data_dir}/{store}"
    assert_same(jobs.gift_chains(spark, root), duck(root), chains.GIFT_CHAINS_SQL)


def test_rings_and_long_chains(spark, scratch):
    links = [(i + 1, i) for i in range(40)] + [(101, 105), (102, 101), (103, 102), (104, 103), (105, 104), (201, 202), (202, 201)]
    got = {r["id"]: (r["root"], r["steps"], r["ring"]) for r in
           chains.follow(spark.createDataFrame(links, "id long, parent long"), KeyedStore(spark, scratch)).collect()}
    want = {i: (0, i, False) for i in range(1, 41)} | {100 + i: (101, i - 1, True) for i in range(1, 6)}
    assert got == want | {201: (201, 0, True), 202: (201, 1, True)}


def test_replies_follow_the_first_earlier_quote(spark, scratch):
    nested = quote("a", 3, quote("b", 1, "inner") + "outer")
    bodies = {1: "start", 2: quote("x", 9, "later") + quote("a", 1, "hi") + quote("b", 99, "unknown"), 3: quote("a", 2, "yes"),
              4: nested, 5: "no quote", 9: quote("o", 50, "in another thread")}
    html = [(i, "R", post_li(i, i, body=b)) for i, b in bodies.items()] + [(50, "S", None)]
    posts = spark.createDataFrame([(i, t) for i, t, _ in html] + [(60, "S")], "id long, thread_name string")
    got = {r["id"]: (r["parent_id"], r["root_id"], r["depth"], r["size"]) for r in chains.reply_trees(
        posts, spark.createDataFrame(html, T.POST_HTML), KeyedStore(spark, scratch)).collect()}
    assert got == {1: (None, 1, 0, 4), 2: (1, 1, 1, 4), 3: (2, 1, 2, 4), 4: (3, 1, 3, 4), 5: (None, 5, 0, 1),
                   9: (None, 9, 0, 1), 50: (None, 50, 0, 1), 60: (None, 60, 0, 1)}


def test_matching_reaches_the_greatest_sum(spark):
    r = random.Random(8)
    for _ in range(300):
        people = range(r.randint(1, 5))
        pairs = [(a, b, r.randint(1, 9)) for a in people for b in people if a != b and r.random() < 0.6]
        weight = {(a, b): w for a, b, w in pairs}
        best = max(sum(weight.get(p, 0) for p in zip(people, order)) for order in permutations(people))
        chosen = best_matching(pairs)
        assert len(set(chosen.values())) == len(chosen) and sum(weight[p] for p in chosen.items()) == best
    signs = spark.createDataFrame([("A", 1, 2, 1, 2, 0), ("A", 3, 2, 0, 0, 9), ("B", 1, 2, 1, 0, 0)],
                                  "thread_name string, user_id long, candidate_id long, hints long, quotes long, likes long")
    assert sorted(map(tuple, match_senders(signs).collect())) == [("A", 3, 2, 9), ("B", 1, 2, 1)]
    assert match_senders(signs.limit(0)).count() == 0

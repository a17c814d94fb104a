"""The tree of conversations against plain Python, on small made-up chats."""

import hashlib
import random
import re
import zlib

import pytest

from tapline.llm import prefixtree


def brute_tree(rows: list[tuple]) -> set[tuple]:
    chats = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        chats.setdefault(conv, []).append((role or "", text or ""))
    built = {}
    for c, turns in chats.items():
        h = zlib.crc32(str(c).encode()) % 4
        built[c] = tuple(chats.get(c - c % 20, [])[:h] + turns[h:])
    members = {}
    for c, turns in built.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(c)
    out = set()
    for key, convs in members.items():
        below = [k for k in members if k[:len(key)] == key]
        leaves = [k for k in below if not any(len(m) == len(k) + 1 and m[:len(k)] == k for m in members)]
        words = sum((len(members[k]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", k[-1][1])) for k in below if k)
        ends = ",".join(str(c) for c in sorted(convs) if len(built[c]) == len(key))
        out.add((min(convs), len(key), min(members[key[:-1]]) if key else None, len(convs),
                 sum(len(k) == len(key) + 1 for k in below), len(leaves), words, hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("block", [3, 4096])
def test_tree_equals_brute_force(spark, monkeypatch, block):
    # Made-up chats: few distinct turns, so that many beginnings are shared; one is very long.
    monkeypatch.setattr(prefixtree, "BLOCK", block)
    r = random.Random(2)
    rows = [(c, t, r.choice(["user", None]), r.choice(["a b", "", None, "c d  e"]))
            for c in [*range(0, 60), 400, 999] if c % 7 for t in range(r.randint(1, 6))]
    rows += [(40, t, "user", "a b") for t in range(10, 300)] + [(41, None, "x", "first"), (43, None, None, None)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = [tuple(x) for x in prefixtree.conversation_tree(df.selectExpr("*", "1 as depth", "2 as product")).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_tree(rows)


def test_odd_tables(spark):
    schema = "conv_id long, turn long, role string, text string"
    assert prefixtree.conversation_tree(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, 1, "user", "a"), (3, 1, "user", "a"), (3, 1, "user", "a")]
    got = prefixtree.conversation_tree(spark.createDataFrame(rows, schema)).collect()
    assert {tuple(x) for x in got} == brute_tree(rows[1:])

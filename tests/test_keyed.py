"""Versioned keyed tables: writes never replace earlier files and replays are
harmless."""

import os

from tapline.sources.keyed import KeyedStore


def _files(folder):
    return sorted(os.path.join(d, f) for d, _, fs in os.walk(folder) for f in fs
                  if f.endswith(".parquet"))


def test_versions_and_replays_keep_earlier_files(spark, scratch):
    ks = KeyedStore(spark, f"{scratch}/st")
    one = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    ks.write("t", one, 1)
    before = _files(f"{scratch}/st/t")
    ks.write("t", one, 1)  # a replay of the same version
    after = _files(f"{scratch}/st/t")
    assert set(before) < set(after)
    ks.write("t", one.where("id = 1"), 2)
    assert ks.latest_version("t") == 2
    assert sorted(r["id"] for r in ks.read("t").collect()) == [1]
    assert sorted(r["id"] for r in ks.read("t", version=1).collect()) == [1, 2]
    assert ks.read("missing") is None

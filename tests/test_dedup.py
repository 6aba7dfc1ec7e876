"""Duplicate barcodes: the nine-row case separates the three policies."""

import random

from pyspark.sql import functions as F

from tanaban.operators.dedup import duplicates, first_per_key, mark_repeats, resolve_jans
from tanaban.operators.ordering import with_position

NINE = [(1, "A", 1), (2, "B", 2), (3, "A", 9), (4, "B", 2), (5, "C", 3), (6, "C", 3), (7, "D", 4), (8, "D", 5), (9, "E", 6)]


def _nine(spark):
    return spark.createDataFrame(
        [(s, j, f"name{v}", f"part{v}") for s, j, v in NINE], "seq long, jan string, name string, part_no string"
    )


def test_policies(spark):
    df = _nine(spark)
    kept = {p: sorted(r["seq"] for r in resolve_jans(df, p, ["seq"]).collect()) for p in ("literal", "drop_conflicts", "keep_first")}
    assert kept == {"literal": [1, 5, 9], "drop_conflicts": [2, 5, 9], "keep_first": [1, 2, 5, 7, 9]}


def test_repeats_and_duplicates(spark):
    df = _nine(spark)
    rep = {r["seq"]: r["repeat"] for r in mark_repeats(df, ["jan", "name", "part_no"], ["seq"]).collect()}
    assert [s for s, v in sorted(rep.items()) if v] == [4, 6]
    dup = {r["seq"]: r["n"] for r in duplicates(df, "jan").collect()}
    assert dup == {1: 2, 3: 2, 2: 2, 4: 2, 5: 2, 6: 2, 7: 2, 8: 2}


def test_partitioning_does_not_matter(spark):
    rnd = random.Random(5)
    data = [(i, rnd.choice("ABCDEFG"), rnd.choice("xy"), rnd.choice("pq")) for i in range(300)]
    df = spark.createDataFrame(data, "seq long, jan string, name string, part_no string")
    for p in ("literal", "drop_conflicts", "keep_first"):
        a = sorted(r["seq"] for r in resolve_jans(df, p, ["seq"]).collect())
        b = sorted(r["seq"] for r in resolve_jans(df.repartition(7, "name"), p, ["seq"]).collect())
        assert a == b
        assert len({r["jan"] for r in resolve_jans(df, p, ["seq"]).collect()}) == len(a)


def test_first_per_key_and_positions(spark):
    rnd = random.Random(7)
    data = [(rnd.randint(0, 3), i * 7 % 101, rnd.choice("ab")) for i in range(101)]
    df = spark.createDataFrame(data, "shard int, line_no long, k string")
    firsts = {r["k"]: (r["shard"], r["line_no"]) for r in first_per_key(df, ["k"], ["shard", "line_no"]).collect()}
    assert firsts == {k: min((s, l) for s, l, kk in data if kk == k) for k in "ab"}
    ranked = with_position(df, ["shard", "line_no"], "seq").collect()
    order = sorted((s, l) for s, l, _ in data)
    assert sorted((r["seq"], r["shard"], r["line_no"]) for r in ranked) == [(i, s, l) for i, (s, l) in enumerate(order)]
    grouped = with_position(df, ["line_no"], "pos", groups=["shard"]).collect()
    for r in grouped:
        assert r["pos"] == sum(1 for s, l, _ in data if s == r["shard"] and l < r["line_no"])
    assert df.select(F.count("*")).first()[0] == len(ranked)

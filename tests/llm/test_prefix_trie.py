"""Conversation beginnings against a trie built turn by turn in Python."""

import random
from collections import defaultdict
from hashlib import sha256

from tanaban.llm import prefix_trie as T

SCHEMA = "conv_id long, turn long, role string, text string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute_force(conversations):
    """Rows as tuples from {conv_id: [(role, text), ...]}."""
    members, ends = defaultdict(set), defaultdict(list)
    for c, turns in conversations.items():
        ends[tuple(turns)].append(c)
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(c)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, convs in members.items():
        own = (len(convs) - 1) * len(node[-1][1]) if node else 0
        for d in range(len(node) + 1):
            saved[node[:d]] += own
            leaves[node[:d]] += not children[node]
    return sorted(
        (min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), children[n], leaves[n], saved[n],
         sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest())
        for n, m in members.items()
    )


def found(df):
    rows = [tuple(r[c] for c in COLUMNS) for r in df.collect()]
    return sorted((*r[:2], -1 if r[2] is None else r[2], *r[3:]) for r in rows)


def frame(spark, conversations):
    rows = [(c, i, *turn) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_against_brute_force(spark, monkeypatch):
    """Made-up conversations from few different turns, some over several blocks of columns."""
    monkeypatch.setattr(T, "STRIDE", 2)
    monkeypatch.setattr(T, "ID_RANGE", 7)
    rng = random.Random(3)
    said = [("user", "a"), ("user", "bb"), ("assistant", "a"), ("", ""), ("us", "era"), ("user", "é東\U0001f600")]
    stem = rng.choices(said, k=60)
    conversations = {i: stem[: rng.choice((0, 1, 7, 8, 9, 16, 17, 40, 60))] + rng.choices(said, k=rng.randrange(4)) for i in range(150)}
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert found(T.prefix_trie(frame(spark, conversations), ids)) == brute_force(conversations)


def test_given_conversations(spark, small):
    turns = spark.read.parquet(f"{small}/conversations.parquet")
    conversations = defaultdict(list)
    for r in sorted(turns.collect(), key=lambda r: r["turn"]):
        conversations[r["conv_id"]].append((r["role"] or "", r["text"] or ""))
    assert found(T.prefix_trie(turns)) == brute_force(conversations)


def test_odd_rows(spark):
    """Missing values, repeated turns, extra columns, no turns at all."""
    rows = [(1, None, None, "x"), (1, 0, "user", None), (1, 0, "user", None), (2, None, "", "x"), (2, 5, "user", ""), (-3, None, None, None), (None, 0, "user", "x")]
    turns = spark.createDataFrame([(*r, "q", 1) for r in rows], SCHEMA + ", block string, a int")
    x, nothing = ("", "x"), ("user", "")
    want = {1: [x, nothing, nothing], 2: [x, nothing], -3: [("", "")]}
    assert found(T.prefix_trie(turns)) == brute_force(want)
    none = spark.createDataFrame([], SCHEMA)
    assert T.prefix_trie(none).count() == 0
    assert found(T.prefix_trie(none, spark.createDataFrame([(4,), (4,), (3,)], "conv_id long"))) == brute_force({3: [], 4: []})

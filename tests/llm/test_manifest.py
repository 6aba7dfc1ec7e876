"""Roots and proofs against a tree built row by row in Python."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tanaban.llm import manifest as M


def H(text):
    return sha256(text.encode()).hexdigest()


def build(nodes):
    """The root over `nodes`, and for each node the (left, right) digests on its way up."""
    ways = [[] for _ in nodes]
    members = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, joined = [], []
        for lo in range(0, len(nodes), 3):
            run = nodes[lo : lo + 3]
            for k, leaves in enumerate(members[lo : lo + 3]):
                for leaf in leaves:
                    ways[leaf].append(("".join(run[:k]), "".join(run[k + 1 :])))
            above.append(H("".join(run)))
            joined.append(sum(members[lo : lo + 3], []))
        nodes, members = above, joined
    return nodes[0], ways


def expected(rows):
    """(source, id, leaf) -> (subroot, root, proof); rows must differ."""
    groups = defaultdict(list)
    for source, key, leaf in rows:
        groups[source].append((key is not None, key, leaf))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: build([leaf for *_, leaf in sorted(groups[s])]) for s in names}
    root, tops = build([trees[s][0] for s in names])
    return {
        (s, key, leaf): (trees[s][0], root, way + top)
        for s, top in zip(names, tops)
        for (_, key, leaf), way in zip(sorted(groups[s]), trees[s][1])
    }


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 3, None: 1}, {"a": 729, "": 730, "é": 5, "z": 2}, {"b": 5000, "a": 1, None: 2187, "c": 28}])
def test_roots_and_proofs(spark, sizes):
    rows = [(s, i * 7 % n if n % 7 else i, H(f"{s}{i}")) for s, n in sizes.items() for i in range(n)]
    want = expected(rows)
    found = M.with_proofs(spark.createDataFrame(rows, "source string, doc_id long, leaf string").repartition(5))
    found = found.withColumn("folds", M.fold(F.col("leaf"), F.col("proof")) == F.col("root")).withColumn("digest", M.proof_digest(F.col("proof")))
    got = found.collect()
    assert len(got) == len(rows) == len(want)
    for r in got:
        proof = [tuple(step) for step in r["proof"]]
        assert (r["subroot"], r["root"], proof) == want[r["source"], r["doc_id"], r["leaf"]]
        assert r["folds"] and r["digest"] == H("".join(left + right for left, right in proof))


def test_row_digest(spark):
    row = spark.createDataFrame([(12, None, "é")], "a long, b string, c string").select(M.row_digest(F.col("a"), F.col("b"), F.col("c"))).first()
    assert row[0] == H("2:12-2:é")


def test_odd_rows(spark, odd_docs, no_docs):
    leaf = M.row_digest(*[F.col(c) for c in ("doc_id", "source", "text")])
    got = M.with_proofs(odd_docs.withColumn("leaf", leaf).withColumn("proof", F.lit(1)).withColumnRenamed("kept", "root")).collect()
    assert len(got) == odd_docs.count() and len({r["root"] for r in got}) == 1
    assert {r["score"] for r in got} == {r["score"] for r in odd_docs.collect()}
    assert M.with_proofs(no_docs.withColumn("leaf", leaf)).count() == 0


def test_a_changed_row_fails(spark):
    rows = [(i % 3, i, H(str(i))) for i in range(50)]
    proved = M.with_proofs(spark.createDataFrame(rows, "source int, doc_id long, leaf string"))
    wrong = M.fold(F.sha2(F.col("leaf"), 256), F.col("proof")) == F.col("root")
    assert proved.where(wrong).count() == 0

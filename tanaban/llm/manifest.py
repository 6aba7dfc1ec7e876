"""A Merkle manifest of a dataset: one root digest for all rows, and a proof for each.

Rows are leaves. The leaves of a group (a source, say) are joined three by three into nodes,
level by level, up to the group's own root; the groups' roots are joined likewise into one.
The proof of a row holds the digests to the left and right of its path, so that anyone who has
the row and the root can check it without the rest.

Proofs are made for whole parts of SPAN neighbouring leaves. A part works out all nodes above
its leaves itself. What it lacks are the neighbours on the way from its own root up, the same
for all of its leaves: these coordinates are listed once, fetched in one join, and shared by
the proofs, which the part then writes out one by one. No group has to fit into a task.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType, StructType

from tanaban.llm.rows import without
from tanaban.operators.ordering import with_position
from tanaban.storage import stage

ARITY = 3
PART_LEVELS = 6
SPAN = ARITY**PART_LEVELS
#: The tree over the groups' roots. Groups are named so that a missing one comes first.
TOP, NO_GROUP, GROUP = "", "-", "="
PROOF = "subroot string, root string, proof array<struct<left:string,right:string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row as hex text. A value counts with its length in bytes, so that no two
    rows read the same; a missing one is `-`."""
    text = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]
    return F.sha2(F.concat(*parts), 256)


def _levels(digests: list[str], height: int | None) -> list[list[str]]:
    """`digests` and the nodes above them, `height` levels or up to a single node."""
    from hashlib import sha256

    levels = [digests]
    while len(levels) <= height if height is not None else len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([sha256("".join(below[i : i + ARITY]).encode()).hexdigest() for i in range(0, len(below), ARITY)])
    return levels


@pandas_udf(StringType())
def _part_root(at: pd.Series, digest: pd.Series) -> str:
    """The root of a part. Only a tree that is a single part may be lower than PART_LEVELS."""
    whole_tree = at.max() < SPAN and len(at) < SPAN
    return _levels(digest.iloc[at.argsort()].tolist(), None if whole_tree else PART_LEVELS)[-1][0]


def _nodes_above(parts: DataFrame) -> DataFrame:
    """The roots of parts (tree, at, digest) as `level` 0, and all nodes above them."""
    levels = [parts.withColumn("level", F.lit(0))]
    while True:
        run = F.sort_array(F.collect_list(F.struct("at", "digest")))
        joined = levels[-1].groupBy("tree", F.floor(F.col("at") / ARITY).alias("at")).agg(run.alias("run"))
        # a node that is alone in its tree is the root
        joined = joined.where((F.col("at") > 0) | (F.size("run") > 1))
        digest = F.sha2(F.array_join("run.digest", ""), 256)
        above = stage(joined.select("tree", "at", digest.alias("digest"), F.lit(len(levels)).alias("level")), "manifest_nodes")
        if above.isEmpty():
            return reduce(DataFrame.unionByName, levels)
        levels.append(above)


def _missing_nodes(parts: DataFrame, nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """For each part and step on the way from its root to the top, whether the step lies
    within the group's tree, and the digests to the left and right of the way."""
    heights = nodes.groupBy("tree").agg(F.max("level").alias("height"))
    top_height = heights.where(F.col("tree") == TOP).select("height").scalar()

    def way(tree: Column, at: Column, height: Column) -> Column:
        levels = F.slice(F.sequence(F.lit(0), F.lit(63)), F.lit(1), height)
        return F.transform(levels, lambda level: F.struct(tree.alias("in"), level.alias("level"), F.floor(at / F.pow(F.lit(ARITY), level)).alias("own")))

    steps = F.concat(way(F.col("tree"), F.col("at"), F.col("height")), way(F.lit(TOP), F.col("place"), F.col("top_height")))
    ways = (
        parts.select("tree", "at").join(heights, "tree").join(groups.select("tree", "place"), "tree")
        .withColumn("top_height", top_height)
        .select("tree", F.col("at").alias("part"), F.posexplode(steps).alias("step", "s"))
        .select("tree", "part", "step", "s.*")
    )
    run = F.array(*map(F.lit, range(ARITY)))
    wanted = ways.withColumn("_at", F.explode(F.transform(run, lambda i: F.col("own") - F.col("own") % ARITY + i)))
    found = nodes.select(F.col("tree").alias("in"), "level", F.col("at").alias("_at"), "digest")
    fetched = wanted.where("_at != own").join(found, ["in", "level", "_at"], "left")

    def side(condition: Column) -> Column:
        run = F.sort_array(F.collect_list(F.when(condition & F.col("digest").isNotNull(), F.struct("_at", "digest"))))
        return F.array_join(run["digest"], "")

    return fetched.groupBy("tree", "part", "step").agg(
        F.first(F.col("in") != TOP).alias("in_group"), side(F.col("_at") < F.col("own")).alias("left"), side(F.col("_at") > F.col("own")).alias("right")
    )


def _write_proofs(leaves, missing):
    """The rows of one part with the roots and their proofs (Arrow tables)."""
    from hashlib import sha256

    import pyarrow as pa

    leaves = leaves.sort_by("at")
    steps = sorted(missing.to_pylist(), key=lambda s: s["step"])
    n_in_group = sum(s["in_group"] for s in steps)
    levels = _levels(leaves["digest"].to_pylist(), PART_LEVELS if n_in_group else None)
    roots, shared = [levels[-1][0]], []
    for s in steps:
        shared.append({"left": s["left"], "right": s["right"]})
        roots.append(sha256((s["left"] + roots[-1] + s["right"]).encode()).hexdigest())

    def proof(i: int) -> list[dict[str, str]]:
        own = []
        for nodes in levels[:-1]:
            first = i - i % ARITY
            own.append({"left": "".join(nodes[first:i]), "right": "".join(nodes[i + 1 : first + ARITY])})
            i //= ARITY
        return own + shared

    n = leaves.num_rows
    struct = pa.struct([("left", pa.string()), ("right", pa.string())])
    made = {
        "subroot": pa.array([roots[n_in_group]] * n, pa.string()),
        "root": pa.array([roots[-1]] * n, pa.string()),
        "proof": pa.array(map(proof, range(n)), pa.list_(struct)),
    }
    rows = pa.Table.from_struct_array(leaves["row"])
    for name, column in made.items():
        rows = rows.append_column(name, column)
    return rows


def with_proofs(rows: DataFrame, digest: str = "leaf", group: str = "source", order: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """`rows` with `subroot` (the root of the row's group), `root` and `proof`, from the leaf up.

    Leaves stand in `order` within their group, missing values first, and by digest where that
    leaves a tie; groups stand in the order of their names as bytes, a missing name first. So
    the roots depend on the rows alone. Repeated rows are leaves of their own. Empty tables
    give no rows. The columns named must exist; all others pass through, but for those called
    like a new one, which is replaced."""
    rows = without(rows, StructType.fromDDL(PROOF).names)
    tree = F.coalesce(F.concat(F.lit(GROUP), F.col(group).cast("string")), F.lit(NO_GROUP))
    keys = [F.col(c).alias(f"key{i}") for i, c in enumerate([*order, digest])]
    # the row itself is packed away, so that its columns may have any names
    named = stage(rows.select(tree.alias("tree"), F.col(digest).alias("digest"), *keys, F.struct("*").alias("row")), "manifest_leaves")
    placed = with_position(named, [f"key{i}" for i in range(len(keys))], "at", groups=["tree"])
    leaves = stage(placed.select("tree", F.floor(F.col("at") / SPAN).alias("part"), "at", "digest", "row"), "manifest_leaves")

    roots = leaves.groupBy("tree", F.col("part").alias("at")).agg(_part_root(leaves["at"], "digest").alias("digest"))
    parts = stage(roots, "manifest_parts")
    nodes = _nodes_above(parts)
    groups = stage(with_position(nodes.groupBy("tree").agg(F.max_by("digest", "level").alias("digest")), ["tree"], "place"), "manifest_groups")
    top = _nodes_above(groups.select(F.lit(TOP).alias("tree"), F.col("place").alias("at"), "digest"))
    missing = _missing_nodes(parts, nodes.unionByName(top), groups)

    out = StructType(rows.schema.fields + StructType.fromDDL(PROOF).fields)
    return leaves.groupBy("tree", "part").cogroup(missing.groupBy("tree", "part")).applyInArrow(_write_proofs, out)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and a proof lead to: the dataset's, if the row is in it."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests in a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)

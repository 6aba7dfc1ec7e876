"""The trie of conversation beginnings: which conversations start alike, and how far.

A node is a distinct sequence of first turns. Turns are numbered within their conversation and
dealt to blocks of WIDTH positional columns, one row for each conversation and block. A single
ROLLUP over these columns then aggregates every prefix that ends in any block. It is keyed by
the node at which the blocks before ended, so long conversations need no wider rows.

A node's name is the exclusive or of one 128-bit hash for each of its turns and their places.
So a block's starting node follows from running totals over earlier blocks, without walking
the trie, and a node's parent from the node itself. Sums over subtrees are rolled up the same
way, after each node's own share is handed to its smallest conversation.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tanaban.operators.ordering import with_position
from tanaban.storage import stage

#: Turns in a block of columns.
WIDTH = 8
#: Blocks whose totals are added up first, so that running totals need no long windows.
STRIDE = 1024
#: Conversation ids that are joined to one text at once.
ID_RANGE = 10_000
TURNS = [f"t{i}" for i in range(WIDTH)]
NODE = ["a", "b"]


def _hash(turn: Column, at: Column, seed: int) -> Column:
    """One half of a turn's hash at its place in the conversation; 0 where there is no turn."""
    return F.when(turn.isNotNull(), F.xxhash64(turn, at.cast("long"), F.lit(seed))).otherwise(F.lit(0).cast("long"))


def _xor(columns: list[Column]) -> Column:
    return reduce(Column.bitwiseXOR, columns)


def _running(rows: DataFrame, totals: dict[str, Column], backwards: bool = False) -> DataFrame:
    """`rows` (conv_id, block, ...) with `totals` over the blocks before each row, or after it.
    A long conversation is first summed up by STRIDE blocks."""

    def earlier(by: list[str], at: str):
        order = F.col(at).desc() if backwards else F.col(at)
        return Window.partitionBy(by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)

    rows = rows.withColumn("_stride", F.floor(F.col("block") / STRIDE))
    coarse = rows.groupBy("conv_id", "_stride").agg(*[total.alias(name) for name, total in totals.items()])
    combine = {name: F.bit_xor(name) if name in NODE else F.sum(name) for name in totals}
    before = coarse.select("conv_id", "_stride", *[c.over(earlier(["conv_id"], "_stride")).alias(f"_{n}") for n, c in combine.items()])
    near = rows.select("*", *[c.over(earlier(["conv_id", "_stride"], "block")).alias(f"_near_{n}") for n, c in totals.items()])
    joined = near.join(before, ["conv_id", "_stride"])

    def both(name: str) -> Column:
        x, y = (F.coalesce(F.col(c), F.lit(0)) for c in (f"_{name}", f"_near_{name}"))
        return x.bitwiseXOR(y) if name in NODE else x + y

    names = [c for c in rows.columns if c != "_stride"]
    return joined.select(*names, *[both(n).cast("long").alias(f"{n}_beyond") for n in totals])


def _blocks(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row for each conversation and block: its turns in positional columns, the node that
    it starts from, the node that the conversation is at after it, and the turns up to there."""
    text, role = (F.coalesce(F.col(c), F.lit("")) for c in ("text", "role"))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    turn = F.struct(F.unhex(F.substring(digest, 1, 32)).alias("id"), F.char_length(text).cast("long").alias("length"))
    said = turns.where("conv_id is not null").select("conv_id", "turn", turn.alias("said"))
    placed = with_position(said, ["turn", "said"], "at", groups=["conv_id"]).select("conv_id", "at", "said")
    if conversations is not None:
        nothing = conversations.where("conv_id is not null").select("conv_id", F.lit(0).cast("long").alias("at"), F.lit(None).cast(placed.schema["said"].dataType).alias("said"))
        placed = placed.unionByName(nothing)
    column = F.col("at") % WIDTH
    rows = stage(
        placed.groupBy("conv_id", F.floor(F.col("at") / WIDTH).alias("block")).agg(
            *[F.max(F.when(column == i, F.col("said"))).alias(t) for i, t in enumerate(TURNS)],
            *[F.bit_xor(_hash(F.col("said"), F.col("at"), seed)).alias(n) for seed, n in enumerate(NODE)],
            F.count("said").alias("turns"),
        ),
        "trie_blocks",
    )
    rows = _running(rows, {n: F.bit_xor(n) for n in NODE})
    rows = _running(rows, {"turns": F.sum("turns")}, backwards=True)
    ends = [F.col(n).bitwiseXOR(F.col(f"{n}_beyond")).alias(f"{n}_end") for n in NODE]
    return stage(
        rows.select(
            "conv_id", "block", *TURNS, *[F.col(f"{n}_beyond").alias(n) for n in NODE], *ends,
            (F.col("turns_beyond") == 0).alias("last"), (F.col("block") * WIDTH + F.col("turns") + F.col("turns_beyond")).alias("n_turns"),
        ),
        "trie_blocks",
    )


def _roll_up(rows: DataFrame, *sums: Column) -> DataFrame:
    """Every node once: `depth`, `last_turn`, its name and its parent's, the number of its
    conversations, the smallest of them, the turns of the longest, and `sums`."""
    rolled = rows.rollup("block", *NODE, *TURNS).agg(
        F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"), F.max("n_turns").alias("longest"), *sums, F.grouping_id().alias("_left_out")
    )
    own = WIDTH - F.bit_count("_left_out")  # turns of this block in the prefix
    rolled = rolled.withColumn("own", own).where("own >= 0")
    last = F.get(F.array(*TURNS), F.col("own") - 1)
    depth = F.col("block") * WIDTH + F.col("own")
    # a block's starting node is the last one of the block before
    nodes = rolled.withColumn("last_turn", last).withColumn("depth", depth).where("last_turn is not null or depth = 0")
    first = F.col("block") * WIDTH
    name = {n: F.col(n).bitwiseXOR(_xor([_hash(F.col(t), first + i, seed) for i, t in enumerate(TURNS)])) for seed, n in enumerate(NODE)}
    parent = {f"parent_{n}": name[n].bitwiseXOR(_hash(F.col("last_turn"), F.col("depth") - 1, seed)) for seed, n in enumerate(NODE)}
    rest = [c for c in nodes.columns if c not in ("block", "_left_out", *NODE, *TURNS)]
    return nodes.select(*[c.alias(n) for n, c in {**name, **parent}.items()], *rest)


def _with_shares(rows: DataFrame) -> DataFrame:
    """`rows` with what nodes add to the sums of their subtrees, at the place of their last turn
    in their smallest conversation: s0 to s7 for this block, and totals for later ones."""
    nodes = _roll_up(rows).where("depth > 0")
    saved = (F.col("n_convs") - 1) * F.col("last_turn.length")
    leaf = (F.col("longest") == F.col("depth")).cast("long")  # no conversation goes on from here
    at = F.col("depth") - 1
    shares = nodes.groupBy("conv_id", F.floor(at / WIDTH).alias("block")).agg(
        *[F.sum(F.when(at % WIDTH == i, saved).otherwise(0)).alias(f"s{i}") for i in range(WIDTH)], F.sum(leaf).alias("leaves"), F.sum(saved).alias("saved")
    )
    given = [*[f"s{i}" for i in range(WIDTH)], "leaves", "saved"]
    joined = stage(rows.join(shares, ["conv_id", "block"], "left").fillna(0, given), "trie_shares")
    return _running(joined, {"saved": F.sum("saved"), "leaves": F.sum("leaves")}, backwards=True)


def _ends_digest(rows: DataFrame) -> DataFrame:
    """For each node at which conversations end, the SHA-256 of their ids, ascending and joined
    by commas. Ids are joined by ranges first; the texts then pass through the digest in order,
    so that memory stays small however many conversations end alike."""
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")), ",")
    ends = rows.where("last").select("conv_id", *[F.col(f"{n}_end").alias(n) for n in NODE])
    texts = ends.groupBy(*NODE, F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(ids.alias("ids"))

    def digests(frames):
        from hashlib import sha256

        node, digest = None, None
        for frame in frames:
            done = []
            for a, b, ids in frame.itertuples(index=False):
                if (a, b) != node:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = (a, b), sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
            yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, digest.hexdigest())], columns=[*NODE, "ends_sha256"])

    ordered = texts.repartition(*NODE).sortWithinPartitions(*NODE, "range").select(*NODE, "ids")
    return ordered.mapInPandas(digests, "a long, b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in `turns` (conv_id, turn, role,
    text), the empty one included: `conv_id`, the smallest conversation that starts so; `depth`;
    `parent_conv_id`; the numbers `n_convs`, `n_children` and `n_leaves` (beginnings below that
    nothing follows); `saved_tokens`, the characters that need not be processed again if every
    turn at or below the node is kept for the conversations that share it; and `ends_sha256`, a
    digest of the ids of conversations that end here.

    Turns are ordered by `turn`, missing values first, and by content where that leaves a tie;
    repeated rows are turns of their own. Missing roles and texts count as empty; turns that
    name no conversation are left out. `conversations` (conv_id) adds those that have no turns;
    they end at the root. Without any conversation there is no row. Texts of any length count
    whole. Other columns are ignored."""
    ids = None if conversations is None else conversations.select("conv_id").distinct()
    rows = _with_shares(_blocks(turns, ids))
    # a node's subtree holds the shares from its last turn on, in this block and in later ones
    onward = [F.sum(sum((F.col(f"s{j}") for j in range(i, WIDTH)), F.col("saved_beyond"))).alias(f"from{i}") for i in range(WIDTH)]
    nodes = stage(_roll_up(rows, *onward, F.sum(F.col("leaves") + F.col("leaves_beyond")).alias("n_leaves")), "trie_nodes")
    saved = F.get(F.array(*[f"from{i}" for i in range(WIDTH)]), F.greatest(F.col("own") - 1, F.lit(0)))

    inner = nodes.where("depth > 0")
    children = inner.groupBy(*[F.col(f"parent_{n}").alias(n) for n in NODE]).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(*[F.col(n).alias(f"parent_{n}") for n in NODE], F.col("conv_id").alias("parent_conv_id"), (F.col("depth") + 1).alias("depth"))
    found = nodes.join(parents, [*[f"parent_{n}" for n in NODE], "depth"], "left").join(children, NODE, "left").join(_ends_digest(rows), NODE, "left")
    n_children = F.coalesce("n_children", F.lit(0))
    return found.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", n_children.alias("n_children"),
        # the root is its own leaf if no conversation has a turn
        F.when(n_children == 0, 1).otherwise(F.col("n_leaves")).cast("long").alias("n_leaves"),
        saved.cast("long").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )

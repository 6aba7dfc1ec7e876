"""Near-duplicate documents by SimHash fingerprints, compared exactly.

Documents whose 64-bit fingerprints differ in at most `radius` bits are linked, and linked
documents form a component. All such links are found:

- Only distinct fingerprints are compared, however many copies share one.
- The 64 bits are cut into `radius` + 1 bands. Two fingerprints within the radius agree on
  at least one band, so only fingerprints of one band value need comparing.
- Within a band value, fingerprints of one population count form a tile. Population counts of
  linked fingerprints differ by `radius` at most, so a tile meets only the tiles that near;
  all other pairs of tiles are skipped.
- Tiles meet in numpy, by exclusive-or and bit counts. A tile that grows beyond TILE_ROWS is
  split, and its parts meet pair by pair in tasks of their own, so memory stays bounded.

Each meeting gives only links that span what it connects, never all its pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tanaban.llm.components import connected_components
from tanaban.llm.rows import with_computed, without
from tanaban.sources.tables import read_table
from tanaban.storage import stage

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
TILE_ROWS = 8192
BITS = 64


def _fingerprints(width: int):
    """Starts a task's function from texts to signed 64-bit fingerprints."""

    def start():
        import numpy as np
        from xxhash import xxh64_intdigest

        def one(text: str | None) -> int:
            words = (text or "").encode().lower().split()  # bytes: A-Z and ASCII white space only
            if not words:
                return 0
            grams = map(b" ".join, zip(*(words[i:] for i in range(width)))) if len(words) >= width else [b" ".join(words)]
            n = max(1, len(words) - width + 1)
            hashes = np.fromiter((xxh64_intdigest(g, SEED) for g in grams), "<u8", n)
            ones = np.zeros(BITS, np.int64)
            for lo in range(0, n, 1 << 16):
                bits = np.unpackbits(hashes[lo : lo + (1 << 16)].view(np.uint8), bitorder="little")
                ones += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int64)
            return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])

        return lambda texts: [[one(t) for t in texts]]

    return start


def with_fingerprint(docs: DataFrame, width: int = SHINGLE_WORDS, drop: tuple[str, ...] = ()) -> DataFrame:
    """`docs` with `_fp`, the SimHash of `text` over shingles of `width` words (as bigint)."""
    return with_computed(docs, "_fp long", _fingerprints(width), drop=drop)


def _bands(radius: int) -> list[tuple[int, int]]:
    """(first bit, number of bits) of each band."""
    cuts = [BITS * i // (radius + 1) for i in range(radius + 2)]
    return [(lo, hi - lo) for lo, hi in zip(cuts, cuts[1:])]


def _tiles(fingerprints: DataFrame, radius: int, tile_rows: int) -> DataFrame:
    """A row for each meeting that a fingerprint takes part in: it meets its own tile, and
    those of up to `radius` larger population counts as a visitor."""
    bands = F.array(
        *[
            F.struct(F.lit(i).alias("band"), F.shiftrightunsigned("_fp", lo).bitwiseAND(F.lit((1 << n) - 1)).alias("value"))
            for i, (lo, n) in enumerate(_bands(radius))
        ]
    )
    rows = (
        fingerprints.select("_fp", F.explode(bands).alias("b"))
        .select("_fp", "b.band", "b.value", F.explode(F.sequence(F.bit_count("_fp"), F.bit_count("_fp") + radius)).alias("tile"))
    )
    key = ["band", "value", "tile"]
    large = rows.groupBy(key).count().where(F.col("count") > tile_rows)
    large = stage(large.select(*key, F.ceil(F.col("count") / tile_rows).cast("int").alias("parts")), "large_tiles")
    parts = F.coalesce("parts", F.lit(1))
    own: Column = F.pmod(F.xxhash64("_fp"), parts).cast("int")
    return (
        rows.join(large, key, "left")
        .select("_fp", *key, own.alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
        .select(*key, F.least("own", "other").alias("part"), F.greatest("own", "other").alias("with"), "_fp")
    )


def _spanning_links(radius: int):
    """Links that span what lies within the radius, for rows sorted by meeting."""

    def run(batches):
        import numpy as np
        import pyarrow as pa

        def near(some, rest):
            """Which of `rest` lie within the radius of any of `some`."""
            found = np.zeros(len(rest), bool)
            step = max(1, (1 << 20) // max(1, len(rest)))
            for lo in range(0, len(some), step):
                found |= (np.bitwise_count(some[lo : lo + step, None] ^ rest[None, :]) <= radius).any(axis=0)
            return found

        def links(fps):
            """Each fingerprint once with the first of its group; grows a group from its
            edge, comparing with what no group has yet."""
            out = []
            while len(fps) > 1:
                first, edge, fps = fps[0], fps[:1], fps[1:]
                while len(edge) and len(fps):
                    hit = near(edge, fps)
                    edge, fps = fps[hit], fps[~hit]
                    if len(edge):
                        out.append(np.stack([edge, np.full(len(edge), first)]))
            return out

        def table(found):
            a, b = np.concatenate(found, axis=1).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        kept = None
        for batch in batches:
            rows = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(6)])
            rows = rows if kept is None else np.concatenate([kept, rows], axis=1)
            starts = np.flatnonzero(np.r_[True, (rows[:5, 1:] != rows[:5, :-1]).any(axis=0)]) if rows.shape[1] else np.array([0])
            kept = rows[:, starts[-1] :]  # the last meeting may go on in the next batch
            fps = rows[5].view(np.uint64)
            found = [x for lo, hi in zip(starts, starts[1:]) if hi - lo > 1 for x in links(fps[lo:hi])]
            if found:
                yield table(found)
        if kept is not None and (found := links(kept[5].copy().view(np.uint64))):
            yield table(found)

    return run


def linked_fingerprints(fingerprints: DataFrame, radius: int = RADIUS, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links `a`, `b` between the distinct fingerprints `_fp`: enough to connect all that
    lie within `radius` bits of each other, directly or over others."""
    tiles = _tiles(fingerprints, radius, tile_rows)
    order = tiles.columns
    return tiles.repartition(*order[:5]).sortWithinPartitions(*order).mapInArrow(_spanning_links(radius), "a long, b long")


def with_group(docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """`docs`, which have `_fp`, with `_group`: one fingerprint of their component.

    `docs` is read more than once, so it should be a table rather than a long plan."""
    roots = connected_components(linked_fingerprints(docs.select("_fp").distinct(), radius))
    return docs.join(roots, docs["_fp"] == roots["node"], "left").withColumn("_group", F.coalesce("root", "_fp")).drop("node", "root")


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """`doc_id`, `fingerprint` (16 hexadecimal digits) and `component_id`, the smallest id
    of the document's component, for each row of `docs`.

    Null, empty and blank texts have fingerprint zero and are linked like any other. Rows
    without an id take part; a component without any id has a null `component_id`."""
    prints = stage(with_fingerprint(docs.select("doc_id", "text"), width, drop=("text",)), "fingerprints")
    grouped = with_group(prints.groupBy("_fp").agg(F.min("doc_id").alias("_first")), radius)
    smallest = grouped.groupBy("_group").agg(F.min("_first").alias("component_id"))
    classes = stage(grouped.join(smallest, "_group").select(F.col("_fp").alias("_of"), "component_id"), "fingerprint_classes")
    return prints.join(classes, prints["_fp"] == classes["_of"]).select(
        "doc_id", F.lower(F.lpad(F.hex("_fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """`docs` less all but one row of each component: the one with the smallest id stays,
    of repeated rows the first; rows without an id go before any with one."""
    columns = docs.columns
    rows = without(docs, ["_row", "_fp"]).withColumn("_row", F.monotonically_increasing_id())
    rows = stage(with_fingerprint(rows, width), "fingerprinted")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")
    grouped = with_group(rows.groupBy("_fp").agg(F.min(order).alias("_first")), radius)
    kept = stage(grouped.groupBy("_group").agg(F.min("_first")["_row"].alias("_row")).select("_row"), "kept_rows")
    # hashed rather than sorted: the texts then cross one shuffle without being ordered
    return rows.join(kept.hint("shuffle_hash"), "_row", "left_semi").select([F.col(f"`{c}`") for c in columns])


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of each row of `documents`."""
    return near_duplicates(read_table(spark, folder, "documents"))

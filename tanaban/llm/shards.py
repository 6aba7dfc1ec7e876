"""Sharding by a k-d tree over document metadata, with DataFrame functions only.

All documents start in one node. A node is cut along its widest dimension at the weighted
median (or, for an odd number of shards, at the share its left part needs), until each leaf
holds its target of bytes. All nodes of a level are cut together. A median is found by
narrowing down: bytes are summed in BINS equal bins, and the bin with the median is divided
again, so no node's rows ever meet in one task.

A coordinate consists of the metadata value, then bits of the text's hash, then bits of the
id's hash. Copies of a text stay together unless a cut must divide them to keep sizes equal.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from tanaban.operators.ordering import with_position
from tanaban.sources.tables import read_table
from tanaban.storage import stage

SHARDS = 40
BINS = 4096
#: Bits of a coordinate for each of value, text and id.
PART_BITS = 16
#: Bytes that a record takes besides its text.
RECORD_BYTES = 16


def _hashed(*columns: Column | str) -> Column:
    return F.xxhash64(*columns).bitwiseAND(F.lit((1 << PART_BITS) - 1))


def _coordinate(value: Column) -> Column:
    """`value`, from 0 to 2**PART_BITS - 1, followed by the hashes that break ties."""
    return F.shiftleft(F.shiftleft(value.cast("long"), PART_BITS) + _hashed("text"), PART_BITS) + _hashed(
        F.col("doc_id").cast("string"), F.lit(1)
    )


def _metadata(docs: DataFrame, categories: tuple[str, ...]) -> DataFrame:
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + RECORD_BYTES
    # sizes on a logarithmic scale, of which 2**32 bytes is the end
    scale = F.least(F.log2(size) / 32, F.lit(1.0)) * ((1 << PART_BITS) - 1)
    values = [scale, *(_hashed(F.col(f"`{c}`").cast("string")) for c in categories)]
    return docs.select(
        "doc_id",
        size.alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.array(*map(_coordinate, values)).alias("at"),
        F.lit(0).alias("first"),
    )


def _small_table(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """`rows` as a table in the plan itself. From a list of tuples Spark would make a dataset that
    starts Python workers each time it is read."""
    kinds = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(pa.Table.from_arrays([pa.array(c, k.type) for c, k in zip(zip(*rows), kinds)], schema=kinds))


def _medians(rows: DataFrame, leaves: dict[int, int]) -> dict[int, tuple[int, int, int]]:
    """For each node that is to be cut: its dimension, the last coordinate of the left part
    and the number of leaves there. Nodes are named by their first leaf."""
    spark = rows.sparkSession
    n_dims = len(rows.select("at").first()["at"])
    ends = [f(F.col("at")[d]).alias(f"{name}{d}") for d in range(n_dims) for name, f in (("lo", F.min), ("hi", F.max))]
    seek: dict[int, list] = {}
    for r in rows.groupBy("first").agg(F.sum("size").alias("bytes"), *ends).collect():  # a row for each node
        if leaves[r["first"]] > 1:
            dim = max(range(n_dims), key=lambda d: r[f"hi{d}"] - r[f"lo{d}"])
            left = leaves[r["first"]] // 2
            seek[r["first"]] = [dim, r[f"lo{dim}"], r[f"hi{dim}"], r["bytes"] * left / leaves[r["first"]], left]
    cuts = {}
    while seek:
        nodes = _small_table(
            spark,
            "first int, dim int, lo long, hi long, step long, target double",
            [(k, dim, lo, hi, (hi - lo) // BINS + 1, float(left_bytes)) for k, (dim, lo, hi, left_bytes, _) in seek.items()],
        )
        at = F.element_at("at", F.col("dim") + 1)
        bins = (
            rows.join(F.broadcast(nodes), "first")  # a row for each node, SHARDS at most
            .where(at.between(F.col("lo"), F.col("hi")))
            .groupBy("first", "target", F.floor((at - F.col("lo")) / F.col("step")).alias("bin"))
            .agg(F.sum("size").alias("bytes"))
            .withColumn("upto", F.sum("bytes").over(Window.partitionBy("first").orderBy("bin")))
        )
        found = bins.where("upto >= target").groupBy("first").agg(F.min(F.struct("bin", "bytes", "upto")).alias("b")).collect()
        for r in found:
            dim, lo, hi, target, left = seek.pop(r["first"])
            number, in_bin, upto = r["b"]
            step = (hi - lo) // BINS + 1
            start, rest = lo + number * step, target - (upto - in_bin)
            if step == 1:  # a single coordinate: it goes where it leaves the smaller error
                cuts[r["first"]] = dim, start if 2 * rest >= in_bin else start - 1, left
            else:
                seek[r["first"]] = [dim, start, min(hi, start + step - 1), rest, left]
    return cuts


def shard_by_metadata(docs: DataFrame, shards: int = SHARDS, categories: tuple[str, ...] = ("source", "lang")) -> DataFrame:
    """`doc_id`, `size`, `text_crc32`, `shard` (from 0) and `slot` (gapless from 0 within
    the shard) for each row of `docs`; shards have nearly the same number of bytes.

    Null texts count as empty; null ids and categories are values like any other; repeated
    rows take a slot each. With fewer rows than shards some shards stay empty."""
    rows = stage(_metadata(docs, categories), "shard_metadata")
    leaves = {0: shards}
    while max(leaves.values()) > 1 and not rows.isEmpty():
        cuts = _medians(rows, leaves)
        if not cuts:
            break
        table = _small_table(
            docs.sparkSession,
            "first int, dim int, cut long, right int",
            [(first, dim, cut, first + left) for first, (dim, cut, left) in cuts.items()],
        )
        right = F.element_at("at", F.col("dim") + 1) > F.col("cut")
        rows = stage(
            rows.join(F.broadcast(table), "first", "left")
            .withColumn("first", F.when(right, F.col("right")).otherwise(F.col("first")))
            .drop("dim", "cut", "right"),
            "shard_metadata",
        )
        leaves = {
            node: n
            for first, total in leaves.items()
            for node, n in (((first, cuts[first][2]), (first + cuts[first][2], total - cuts[first][2])) if first in cuts else ((first, 1),))
        }
    placed = rows.select("doc_id", "size", "text_crc32", F.col("first").alias("shard"))
    return with_position(placed, ["doc_id", "text_crc32", "size"], "slot", ["shard"])


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of each row of `documents`."""
    placed = shard_by_metadata(read_table(spark, folder, "documents").select("doc_id", "text", "source", "lang"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )

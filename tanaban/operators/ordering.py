"""Dense 0-based positions in a sort order, computed without a single-task window.

A `row_number()` over an unpartitioned window moves every row into one task. Instead the
rows are range-partitioned on the sort key and sorted within each partition; each row's
position inside its partition comes from `monotonically_increasing_id` (whose low 33 bits
count rows within the partition), and a small table of per-partition counts, one row per
(partition, group), gives each partition's starting offset. That table is bounded by the
number of partitions times the groups a partition spans, so joining it back is cheap.

The sort key must be unique (add tie-breaking columns) so that the numbering does not
depend on shuffle fetch order. The range-partitioned rows are written once as a work
table, so the upstream plan runs once and the numbering survives executor loss.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tanaban.storage import stage

_LOW_BITS = (1 << 33) - 1


def with_position(
    df: DataFrame,
    order: Sequence[str | Column],
    name: str,
    groups: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Add `name`: the 0-based rank of each row by `order` within `groups` (or the table).

    Expressions in `order` are worked out for sorting only: neither moved nor written."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*groups, *order]
    # Written once: the counts and the numbering below then read the same rows, and the
    # (partition, local index) pairs are data, not something recomputed per branch.
    ranged = stage(
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS))),
        "positions",
    )
    gcols = list(groups)
    counts = ranged.groupBy("_pid", *gcols).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_local").alias("_start")
    )
    before = Window.partitionBy(*gcols).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).cast("long")
    ).drop("_cnt")
    offsets = offsets.select("_pid", *[F.col(g).alias(f"_g_{g}") for g in gcols], "_start", "_offset")
    cond = [ranged["_pid"] == offsets["_pid"]] + [ranged[g].eqNullSafe(offsets[f"_g_{g}"]) for g in gcols]
    # one row per (partition, group): bounded by the partition count when groups are few
    small = F.broadcast(offsets) if not gcols else offsets
    joined = ranged.join(small, cond, "inner").drop(offsets["_pid"]).drop(*[f"_g_{g}" for g in gcols])
    return joined.withColumn(
        name, (F.col("_offset") + F.col("_local") - F.col("_start")).cast("long")
    ).drop("_pid", "_local", "_start", "_offset")

"""Duplicate handling: first record per key, repeat marks, and three barcode policies.

"First" always means the lowest value of an explicit order (for spools, (shard,
line_no)); Spark rows have no order of their own.

Scale notes. All-digit-free barcodes normalise to thirteen zeros, so one key can hold a
large share of the rows. Every operator here either aggregates with a map-side partial
step (`groupBy` / `min_by`, which collapses a hot key to one row per map task before the
shuffle) or uses `row_number() == 1`, which Spark plans as a partial `WindowGroupLimit`
below the shuffle. Results are joined back on the key, never collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

POLICIES = ("drop_conflicts", "literal", "keep_first")


def _order_struct(order: Sequence[str]):
    return F.struct(*[F.col(c) for c in order])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the row with the lowest `order` for every key (nulls form one key)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def key_counts(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Attach the number of rows sharing each key (a partial aggregate joined back)."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    return df.join(counts, list(keys), "inner") if keys else df


def duplicates(df: DataFrame, key: str, name: str = "n") -> DataFrame:
    """Rows whose key occurs more than once, with the count in `name`."""
    return key_counts(df, [key], name).where(F.col(name) > 1)


def mark_repeats(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str = "repeat"
) -> DataFrame:
    """`name` is false for the first row of each key combination and true for later ones."""
    first = df.groupBy(*keys).agg(F.min(_order_struct(order)).alias("_first"))
    return (
        df.join(first, [df[k].eqNullSafe(first[k]) for k in keys], "inner")
        .select(df["*"], (_order_struct(order) != F.col("_first")).alias(name))
    )


def resolve_jans(
    df: DataFrame,
    policy: str = "drop_conflicts",
    order: Sequence[str] = ("seq",),
    jan: str = "jan",
    variant: Sequence[str] = ("name", "part_no"),
) -> DataFrame:
    """Leave at most one row per barcode.

    drop_conflicts: keep the first row of a barcode whose rows all agree on `variant`;
        drop every row of a barcode whose rows disagree.
    keep_first: keep the first row of every barcode.
    literal: the legacy whole-table rule. Among barcodes that occur more than once, drop
        every repeat of an earlier (barcode, variant) except the single earliest repeat
        in the table; then, among barcodes still duplicated, drop every row except the
        single earliest such row in the table.
    """
    order = list(order)
    if policy == "keep_first":
        return first_per_key(df, [jan], order)
    if policy == "drop_conflicts":
        return _drop_conflicts(df, order, jan, list(variant))
    if policy == "literal":
        return _literal(df, order, jan, list(variant))
    raise ValueError(f"unknown policy {policy!r}; expected one of {POLICIES}")


def _drop_conflicts(df, order, jan, variant) -> DataFrame:
    cols = df.columns
    v = F.struct(*[F.col(c) for c in variant])
    row = F.struct(*[F.col(c) for c in cols])
    agg = df.groupBy(jan).agg(
        F.min(v).alias("_vmin"),
        F.max(v).alias("_vmax"),
        F.min_by(row, _order_struct(order)).alias("_row"),
    )
    return agg.where(F.col("_vmin") == F.col("_vmax")).select(
        *[F.col("_row")[c].alias(c) for c in cols]
    )


def _literal(df, order, jan, variant) -> DataFrame:
    """The literal rule from one row per barcode.

    A barcode is contested if it has several variants, or if it holds the earliest repeated
    (barcode, variant) row of the table. Uncontested barcodes keep their first row; of all
    contested ones only the single earliest row stays."""
    o = _order_struct(order)
    nth = F.row_number().over(Window.partitionBy(jan, *variant).orderBy(*order))
    two = df.withColumn("_nth", nth).where("_nth <= 2")
    each = two.groupBy(jan).agg(
        F.count_if(F.col("_nth") == 1).alias("_variants"),
        F.min(o).alias("_first"),
        F.min(F.when(F.col("_nth") == 2, o)).alias("_repeat"),
        F.min_by(F.struct(*[F.col(c) for c in df.columns]), o).alias("_row"),
    )
    repeat = F.when(F.col("_repeat").isNotNull(), F.struct("_repeat", F.col(jan).alias("jan"), "_first"))
    found = each.select(
        F.struct(F.min(F.when(F.col("_variants") > 1, F.col("_first"))).alias("several"), F.min(repeat).alias("repeat"))
    ).scalar()
    contested = (F.col("_variants") > 1) | (found["repeat"].isNotNull() & F.col(jan).eqNullSafe(found["repeat"]["jan"]))
    earliest = F.least(found["several"], found["repeat"]["_first"])
    return each.where(~contested | (F.col("_first") == earliest)).select(*[F.col("_row")[c].alias(c) for c in df.columns])


def conflict_report(
    df: DataFrame,
    order: Sequence[str],
    jan: str = "jan",
    variant: Sequence[str] = ("name", "part_no"),
    maker: str = "maker",
) -> DataFrame:
    """Per barcode whose rows carry two or more distinct variants: row and variant
    counts, the earliest row's order columns, and the number of distinct makers."""
    v = F.struct(*[F.col(c) for c in variant])
    agg = df.groupBy(jan).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(v).alias("variants"),
        F.min(_order_struct(order)).alias("_first"),
        F.count_distinct(F.col(maker)).alias("makers"),
    )
    return agg.where(F.col("variants") >= 2).select(
        jan,
        "records",
        "variants",
        *[F.col("_first")[c].alias(f"first_{c}") for c in order],
        "makers",
    )

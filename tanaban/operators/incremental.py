"""What is new since the last run: anti-joins on exact keys, and feed comparisons.

Every membership test is a `left_anti` join against the distinct keys of the other side;
Catalyst broadcasts that side when its measured size is small and otherwise shuffles
both sides on the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_in(df: DataFrame, other: DataFrame, key: str, other_key: str | None = None) -> DataFrame:
    """Rows of `df` whose `key` equals no non-null `other_key` of `other` (exact text)."""
    other_key = other_key or key
    known = other.select(F.col(other_key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    return df.join(known, df[key] == known["_k"], "left_anti")


def pending(work: DataFrame, ledger: DataFrame, keys: Sequence[str] = ("kind", "entry")) -> DataFrame:
    """Work items (distinct) that no ledger row has finished, compared exactly on `keys`."""
    done = ledger.select(*keys).distinct()
    return work.select(*keys).distinct().join(done, list(keys), "left_anti")


def feed_added(new: DataFrame, old: DataFrame, key: str = "part_no") -> DataFrame:
    """Rows of the newer feed whose key the older feed lacks; no deduplication."""
    return not_in(new, old, key)


def feed_changes(both: DataFrame, cols: Sequence[str], tag: str = "feed_date") -> DataFrame:
    """Rows whose value over `cols` occurs exactly once in `both` (nulls equal nulls),
    each with the `tag` it came from."""
    counted = both.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"), F.min(tag).alias(tag))
    return counted.where(F.col("_n") == 1).select(tag, *cols)


def price_changes(new: DataFrame, old: DataFrame, key: str = "jan") -> DataFrame:
    """Products present in both feeds whose list price or cost differs (nulls compare
    equal), with the old and new values side by side."""
    o = old.select(key, F.col("list_price").alias("old_list_price"), F.col("cost_price").alias("old_cost_price"))
    n = new.select(key, "part_no", "maker", F.col("list_price").alias("new_list_price"), F.col("cost_price").alias("new_cost_price"))
    both = n.join(o, key, "inner")
    changed = ~F.col("old_list_price").eqNullSafe(F.col("new_list_price")) | ~F.col("old_cost_price").eqNullSafe(
        F.col("new_cost_price")
    )
    return both.where(changed)


def feed_diff(new: DataFrame, old: DataFrame, cols: Sequence[str], key: str = "jan") -> DataFrame:
    """Per key present in either feed and not identical in both: status added, removed or
    changed, the names of the changed columns (in `cols` order, nulls compare equal),
    and part number and maker (newer value first)."""
    n = new.select(F.col(key).alias("_nk"), *[F.col(c).alias(f"_n_{c}") for c in cols])
    o = old.select(F.col(key).alias("_ok"), *[F.col(c).alias(f"_o_{c}") for c in cols])
    both = n.join(o, n["_nk"] == o["_ok"], "full_outer")
    differs = F.filter(
        F.array(*[F.when(~F.col(f"_n_{c}").eqNullSafe(F.col(f"_o_{c}")), F.lit(c)) for c in cols]),
        lambda x: x.isNotNull(),
    )
    status = (
        F.when(F.col("_ok").isNull(), F.lit("added"))
        .when(F.col("_nk").isNull(), F.lit("removed"))
        .otherwise(F.lit("changed"))
    )
    return (
        both.select(
            F.coalesce("_nk", "_ok").alias(key),
            status.alias("status"),
            F.when(F.col("_ok").isNull() | F.col("_nk").isNull(), F.array().cast("array<string>"))
            .otherwise(differs)
            .alias("changed"),
            F.coalesce("_n_part_no", "_o_part_no").alias("part_no"),
            F.coalesce("_n_maker", "_o_maker").alias("maker"),
        )
        .where((F.col("status") != "changed") | (F.size("changed") > 0))
    )

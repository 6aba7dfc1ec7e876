"""The fewest price bands that cover a maker, each with no more products than a search lists.

Going up from the lowest price, a band takes in prices while it can hold all their products;
no other cut into bands has fewer. Each price therefore points to the one at which the next
band would begin, and the bands are those met by following the pointers from the lowest price.
They are followed for all makers at once, twice as far in each step: after k steps the first
2^k bands of every maker are known, so even a maker of millions of bands takes few steps.

Products are counted per price first. A maker then has at most one row for each yen up to the
ceiling, however many products it has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tanaban.operators.search import PRICE_CEILING
from tanaban.storage import stage


def _pointers(counts: DataFrame, cap: int) -> DataFrame:
    """For each price of a maker its place `at`, the products below it, and the place `next` at
    which the band after the one that begins here starts (null if there is none)."""
    maker = Window.partitionBy("maker")
    below = F.sum("n").over(maker.orderBy("price")) - F.col("n")
    placed = counts.select("maker", "price", below.alias("below"), F.row_number().over(maker.orderBy("price")).alias("at"), F.sum("n").over(maker).alias("total"))
    # the last price below which at most `cap` products more lie does not fit any more itself
    full = F.max("at").over(maker.orderBy("below").rangeBetween(Window.currentRow, cap))
    next_at = F.greatest(full, F.col("at") + 1)
    return placed.withColumn("next", F.when(F.col("total") - F.col("below") > cap, next_at))


def _band_starts(pointers: DataFrame) -> DataFrame:
    """The places (maker, at) met by following the pointers from each maker's first place."""
    found = [pointers.where("at = 1").select("maker", "at")]
    hops = pointers.where("next is not null").select("maker", "at", "next")
    while True:
        so_far = reduce(DataFrame.unionByName, found)
        further = stage(so_far.join(hops, ["maker", "at"]).select("maker", F.col("next").alias("at")), "band_starts")
        if further.isEmpty():
            return so_far
        found.append(further)
        second = hops.select("maker", F.col("at").alias("next"), F.col("next").alias("_after"))
        hops = stage(hops.join(second, ["maker", "next"]).select("maker", "at", F.col("_after").alias("next")), "band_hops")


def fewest_bands(products: DataFrame, cap: int, ceiling: int = PRICE_CEILING) -> DataFrame:
    """The searches (maker, lo, hi, products) that list all `products` (maker, price).

    A maker with at most `cap` products needs one search without a band. The bands of any other
    adjoin each other from 0 to `ceiling`; only a band with a single price can hold more than
    `cap`. Products of such a maker that lie in no band, having no price or one out of range,
    form a row with neither `lo` nor `hi` and `covered` false. A missing maker is empty text."""
    maker = F.coalesce("maker", F.lit("")).alias("maker")
    counts = products.groupBy(maker, F.col("price").cast("long").alias("price")).agg(F.count(F.lit(1)).alias("n"))
    counts = stage(counts.withColumn("all", F.sum("n").over(Window.partitionBy("maker"))), "price_counts")
    no_band = [F.lit(None).cast("long").alias(c) for c in ("lo", "hi")]
    banded = F.coalesce(F.col("price").between(0, ceiling), F.lit(False))
    small = F.col("all") <= cap
    whole = counts.where(small | ~banded).groupBy("maker", small.alias("covered")).agg(F.sum("n").alias("products"))

    pointers = stage(_pointers(counts.where(~small & banded), cap), "price_pointers")
    starts = pointers.join(_band_starts(pointers), ["maker", "at"])
    order = Window.partitionBy("maker").orderBy("price")
    bands = starts.select(
        "maker",
        F.when(F.col("at") == 1, 0).otherwise(F.col("price")).cast("long").alias("lo"),
        F.coalesce(F.lead("price").over(order) - 1, F.lit(ceiling)).cast("long").alias("hi"),
        (F.coalesce(F.lead("below").over(order), F.col("total")) - F.col("below")).alias("products"),
        F.lit(True).alias("covered"),
    )
    return bands.unionByName(whole.select("maker", *no_band, "products", "covered"))

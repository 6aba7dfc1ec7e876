"""Search planning: price bands, facet fan-out and one round of probe refinement.

The catalogue site lists at most a capped number of hits per search, so a maker's
products are reached through ever narrower searches: maker, then price band, then the
first character of the part number, then a kana keyword, then narrower price bands.
Here that plan is computed as set operations over recorded probe outcomes; child probes come
from a join with a small table of facets.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PRICE_CEILING = 10_000_000
FIRST_BAND_TOP = 50
NARROWEST_WIDTH = 10


def price_band_bounds(ceiling: int = PRICE_CEILING, first_top: int = FIRST_BAND_TOP) -> list[tuple[int, int]]:
    """Inclusive yen bands: [0, first_top], then [hi+1, min(hi*m, ceiling)] for m = 2, 3, ..."""
    bands = [(0, first_top)]
    m = 2
    while bands[-1][1] < ceiling:
        hi = bands[-1][1]
        bands.append((hi + 1, min(hi * m, ceiling)))
        m += 1
    return bands


PRICE_BANDS = price_band_bounds()

# Part-number facets: upper-case ASCII letters, then digits.
PART_CHARACTERS = list(string.ascii_uppercase + string.digits)

# Kana keyword facets: hiragana from あ to ん without small or voiced forms. The probe log
# uses these 46; the archaic ゐ and ゑ are left out.
KANA = list("あいうえおかきくけこさしすせそたちつてとなにぬねのはひふへほまみむめもやゆよらりるれろわをん")


def band_of(price: Column, bands=PRICE_BANDS) -> tuple[Column, Column]:
    """(lo, hi) of the band holding `price`; both null for a null price or one above the
    ceiling."""
    lo = hi = None
    for b_lo, b_hi in reversed(bands):
        cond = (price >= b_lo) & (price <= b_hi)
        lo = F.when(cond, F.lit(b_lo).cast("long")).otherwise(lo if lo is not None else F.lit(None).cast("long"))
        hi = F.when(cond, F.lit(b_hi).cast("long")).otherwise(hi if hi is not None else F.lit(None).cast("long"))
    return lo, hi


def split_point(lo: Column, hi: Column) -> Column:
    """Where an over-full band is cut: max(floor(hi / 2), lo + 10)."""
    return F.greatest(F.floor(hi / 2).cast("long"), lo + NARROWEST_WIDTH)


def probe_level(lo: Column, part_char: Column, kana: Column) -> Column:
    return (
        F.when(lo.isNull(), F.lit("maker"))
        .when(part_char.isNull(), F.lit("band"))
        .when(kana.isNull(), F.lit("character"))
        .otherwise(F.lit("kana"))
    )


def _facets(spark: SparkSession) -> DataFrame:
    """What an over-full search is split by at each level: a row for each child (93 in all)."""
    rows = [f"('maker', {lo}L, {hi}L, null, null, null)" for lo, hi in PRICE_BANDS]
    rows += [f"('band', null, null, '{c}', null, null)" for c in PART_CHARACTERS]
    rows += [f"('character', null, null, null, '{k}', null)" for k in KANA]
    rows += [f"('kana', null, null, null, null, {upper})" for upper in ("false", "true")]
    return spark.sql(f"SELECT * FROM VALUES {', '.join(rows)} AS facets(by, _lo, _hi, _part, _kana, _upper)")


def _with_children(searches: DataFrame, by: Column) -> DataFrame:
    """`searches` with the fields of their children: one row for each child if `by` names a
    level, else the search itself."""
    joined = searches.withColumn("by", by).join(F.broadcast(_facets(searches.sparkSession)), "by", "left")
    lo, hi, h = F.col("lo"), F.col("hi"), split_point(F.col("lo"), F.col("hi"))
    band, half = F.col("by") == "maker", F.col("by") == "kana"
    fields = {
        "lo": F.when(band, F.col("_lo")).when(half & F.col("_upper"), h + 1).otherwise(lo),
        "hi": F.when(band, F.col("_hi")).when(half & ~F.col("_upper"), h).otherwise(hi),
        "part_char": F.when(F.col("by") == "band", F.col("_part")).otherwise(F.col("part_char")),
        "kana": F.when(F.col("by") == "character", F.col("_kana")).otherwise(F.col("kana")),
    }
    return joined.select("by", *[fields.get(c, F.col(c)).alias(c) for c in searches.columns])


def next_probes(outcomes: DataFrame, is_result: Column) -> DataFrame:
    """`outcomes` with the `action` that follows from each, and for splits the child searches
    in place of the search.

    ok -> collect (or error when the landed URL is not a result list); empty -> none;
    logged_out or unrecorded -> retry; too_many -> split by the next facet, or, at kana
    level, halve the band (overflow once it is 10 yen wide or less)."""
    level = probe_level(F.col("lo"), F.col("part_char"), F.col("kana"))
    outcome = F.col("outcome")
    narrow = (level == "kana") & F.coalesce(F.col("hi") - F.col("lo") <= NARROWEST_WIDTH, F.lit(True))
    action = (
        F.when(F.col("by").isNotNull(), "split")
        .when(outcome == "ok", F.when(is_result, "collect").otherwise("error"))
        .when(outcome == "empty", "none")
        .when(outcome == "too_many", "overflow")
        .otherwise("retry")
    )
    return _with_children(outcomes, F.when((outcome == "too_many") & ~narrow, level)).withColumn("action", action).drop("by")


def expand_facets(outcomes: DataFrame) -> DataFrame:
    """Children of over-full probes: at band level (a band, no character) one per part
    character (36); at character level (a character, no kana) one per kana (46)."""
    lo, pc, kana = F.col("lo"), F.col("part_char"), F.col("kana")
    by = F.when(lo.isNotNull() & pc.isNull(), "band").when(pc.isNotNull() & kana.isNull(), "character")
    return _with_children(outcomes.where("outcome = 'too_many'"), by).where("by is not null").drop("by")


def refine_band(outcomes: DataFrame) -> DataFrame:
    """Kana-level over-full probes: two halves, or the band itself flagged overflow."""
    lo, hi = F.col("lo"), F.col("hi")
    h = split_point(lo, hi)
    narrow = hi - lo <= NARROWEST_WIDTH
    parts = F.when(
        narrow, F.array(F.struct(lo.alias("lo"), hi.alias("hi"), F.lit(True).alias("overflow")))
    ).otherwise(
        F.array(
            F.struct(lo.alias("lo"), h.alias("hi"), F.lit(False).alias("overflow")),
            F.struct((h + 1).alias("lo"), hi.alias("hi"), F.lit(False).alias("overflow")),
        )
    )
    return outcomes.where(
        (F.col("outcome") == "too_many") & F.col("kana").isNotNull() & lo.isNotNull() & hi.isNotNull()
    ).select("probe_id", F.inline(parts))


def stated_pages(hit_text: Column) -> Column:
    """Page count stated in a hit-count text: its last digit run, commas removed and
    full-width digits read as digits; null when there is none."""
    runs = F.regexp_extract_all(F.replace(hit_text, F.lit(","), F.lit("")), F.lit("(?U)(\\d+)"), 1)
    d = F.translate(F.try_element_at(runs, F.lit(-1)), "０１２３４５６７８９", "0123456789")
    return d.try_cast("int")

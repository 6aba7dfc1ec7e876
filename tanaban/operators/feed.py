"""Record cleaning: raw text records to feed rows, and the feed's filters.

`clean_records` applies every field rule in one projection, so Catalyst collapses it into
a single whole-stage-codegen stage (NFKC of non-ASCII stock text is the only Python step).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tanaban.functions import clean as C
from tanaban.schema import FEED, RAW


def drop_missing_jan(df: DataFrame, jan: str = "jan") -> DataFrame:
    """Drop rows whose raw barcode is null or empty; any other text (a space, なし) stays."""
    return df.where(F.coalesce(F.col(jan), F.lit("")) != "")


def clean_text_columns(df: DataFrame, cols: Sequence[str] = RAW) -> DataFrame:
    """clean_text on every listed column, others untouched."""
    return df.select(*[C.clean_text(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def clean_records(df: DataFrame, origin: str, keep: Sequence[str] = ()) -> DataFrame:
    """Feed columns from raw records (after clean_text). `keep` columns are carried along."""
    t = {c: C.clean_text(c) for c in RAW}
    mto = C.is_made_to_order(t["name"])
    back = C.is_backorder(t["stock"])
    lot = C.is_lot_only(t["order_unit"])
    qty = C.parse_stock(t["stock"])
    return df.select(
        *[F.col(k) for k in keep],
        t["part_no"].alias("part_no"),
        C.normalize_jan(t["jan"]).alias("jan"),
        C.normalize_name(t["name"]).alias("name"),
        C.parse_list_price(t["list_price"]).alias("list_price"),
        C.parse_cost(t["cost_price"]).alias("cost_price"),
        mto.alias("made_to_order"),
        back.alias("backorder"),
        lot.alias("lot_only"),
        C.sellable_stock(qty, back, lot, mto).alias("stock"),
        C.proper_stock(qty, back, mto).alias("proper_stock"),
        C.image_url(t["image_url"], origin).alias("image_url"),
        t["item_url"].alias("item_url"),
        t["maker"].alias("maker"),
        t["order_no"].alias("order_no"),
    )


def dedup_keys(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The cleaned keys duplicate checks compare: barcode, name and part number."""
    return df.select(
        *[F.col(k) for k in keep],
        C.normalize_jan(C.clean_text("jan")).alias("jan"),
        C.normalize_name(C.clean_text("name")).alias("name"),
        C.clean_text("part_no").alias("part_no"),
    )


def keep_positive_margin(df: DataFrame, list_price: str = "list_price", cost_price: str = "cost_price") -> DataFrame:
    """Keep rows whose list price is strictly above a numeric cost."""
    return df.where(C.has_positive_margin(list_price, cost_price))


def drop_zero_cost(df: DataFrame, cost_price: str = "cost_price") -> DataFrame:
    """Drop rows whose cost is numeric and zero."""
    return df.where(~C.is_zero_cost(cost_price))


def to_feed(df: DataFrame) -> DataFrame:
    """The fourteen feed columns in export order."""
    return df.select(*FEED)

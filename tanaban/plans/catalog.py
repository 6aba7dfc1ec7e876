"""The cleaning pipeline: raw records to the published feed.

Order of steps matters and follows the catalogue's rules: records without a barcode go
first, duplicate barcodes are resolved, what stays is cleaned, and only then are rows
without a positive margin removed (filtering earlier would change which rows conflict).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tanaban.operators.dedup import resolve_jans
from tanaban.operators.feed import clean_records, dedup_keys, drop_missing_jan, keep_positive_margin, to_feed
from tanaban.operators.parallel import spread
from tanaban.schema import RAW


def raw_order_columns(df: DataFrame, prefix: str = "_ord") -> tuple[DataFrame, list[str]]:
    """For tables without an order: the eleven raw values (null as empty) as the order,
    so that 'first' means lexicographically smallest raw record."""
    names = [f"{prefix}_{i}" for i in range(len(RAW))]
    out = df.select(*df.columns, *[F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in zip(RAW, names)])
    return out, names


def clean_catalog(
    raw: DataFrame,
    origin: str,
    order: Sequence[str],
    policy: str = "drop_conflicts",
    margin_filter: bool = True,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Raw records (the eleven text fields plus the `order` columns) to feed rows.

    `keep` names order columns to return beside the feed columns (for export order)."""
    records = drop_missing_jan(spread(raw, *order)).withColumn("_raw", F.struct(*RAW))
    # duplicates are judged on three cleaned keys; only the rows that stay are cleaned in full
    kept = resolve_jans(dedup_keys(records, keep=[*order, "_raw"]), policy=policy, order=list(order))
    feed = clean_records(kept.select(*keep, "_raw.*"), origin, keep=keep)
    if margin_filter:
        feed = keep_positive_margin(feed)
    return feed.select(*keep, *to_feed(feed).columns)

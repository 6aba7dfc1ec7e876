"""Checks around a publishing run: what became of each spool line, prices that look wrong,
and barcodes that earlier feeds can restore."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tanaban.functions import clean as C
from tanaban.operators.feed import dedup_keys
from tanaban.operators.spool import spool_rejects
from tanaban.plans.records import SPOOL_ORDER, clean_feed, spool_records, spool_text
from tanaban.sources.tables import read_table
from tanaban.storage import stage

#: From this ratio between two prices of one product on, one of them is suspect.
SUSPECT_RATIO = 5


def line_fates(records: DataFrame) -> DataFrame:
    """For accepted records in spool order, the normalised barcode and what publishing does
    with them: `no_jan`, `conflict`, `repeat`, `no_margin` or `published`."""
    has_jan = F.coalesce("jan", F.lit("")) != ""
    margin = C.has_positive_margin("list_price", "cost_price")
    prices = records.where(has_jan).select(
        *SPOOL_ORDER, C.parse_list_price(C.clean_text("list_price")).alias("list_price"), C.parse_cost(C.clean_text("cost_price")).alias("cost_price"),
        "jan", "name", "part_no",
    )
    keys = stage(dedup_keys(prices.withColumn("_margin", F.coalesce(margin, F.lit(False))), keep=[*SPOOL_ORDER, "_margin"]), "line_keys")
    variant, place = F.struct("name", "part_no"), F.struct(*SPOOL_ORDER)
    per_jan = keys.groupBy("jan").agg((F.min(variant) != F.max(variant)).alias("_conflict"), F.min(place).alias("_first"))
    fate = (
        F.when(F.col("_conflict"), "conflict")
        .when(place != F.col("_first"), "repeat")
        .when(~F.col("_margin"), "no_margin")
        .otherwise("published")
    )
    judged = keys.join(per_jan, "jan").select(*SPOOL_ORDER, "jan", fate.alias("fate"))
    without = records.where(~has_jan).select(*SPOOL_ORDER, F.lit(None).cast("string").alias("jan"), F.lit("no_jan").alias("fate"))
    return judged.unionByName(without)


def publish_audit(spark: SparkSession, tables: str) -> DataFrame:
    """What a publishing run does with every spool line."""
    rejected = spool_rejects(spool_text(spark, tables))
    rejected = rejected.select(*SPOOL_ORDER, F.lit(None).cast("string").alias("jan"), F.lit("rejected").alias("fate"))
    return rejected.unionByName(line_fates(spool_records(spark, tables)))


def _far_apart(new: Column, last: Column) -> Column:
    both = (new > 0) & (last > 0)
    return F.coalesce(both & (F.greatest(new, last) >= SUSPECT_RATIO * F.least(new, last)), F.lit(False))


def price_suspects(feed: DataFrame, earlier: DataFrame) -> DataFrame:
    """Products whose list price or cost is far off the one last published."""
    prices = F.struct(F.col("list_price").alias("last_list_price"), F.col("cost_price").alias("last_cost_price"))
    last = earlier.groupBy("jan").agg(F.max_by(prices, "feed_date").alias("last")).select("jan", "last.*")
    both = feed.select("jan", "list_price", "cost_price").join(last, "jan")
    open_price = (F.col("list_price") == C.OPEN_PRICE) | (F.col("last_list_price") == C.OPEN_PRICE)
    by_list = ~open_price & _far_apart(F.col("list_price"), F.col("last_list_price"))
    by_cost = _far_apart(C.numeric_value("cost_price"), C.numeric_value("last_cost_price"))
    suspect = F.when(by_list & by_cost, "both").when(by_list, "list").when(by_cost, "cost")
    return both.withColumn("suspect", suspect).where("suspect is not null")


def suspect_prices(spark: SparkSession, tables: str) -> DataFrame:
    """Prices of a new feed, before it is published, that were probably split or joined wrongly
    at their commas."""
    return price_suspects(clean_feed(spark, tables), read_table(spark, tables, "prior_feed"))


def recover_jans(records: DataFrame, earlier: DataFrame) -> DataFrame:
    """Barcodes for records without one, by order number, from the latest earlier feed that has
    it. An order number with several barcodes on that date restores none."""
    lost = records.where(~F.coalesce("jan", F.lit("")).rlike("[0-9]") & (F.col("order_no") != ""))
    dated = earlier.where(~F.col("jan").rlike("^0*$")).groupBy("order_no", "feed_date").agg(F.min("jan").alias("jan"), F.max("jan").alias("other"))
    latest = dated.groupBy("order_no").agg(F.max_by(F.struct("jan", "other", "feed_date"), "feed_date").alias("f")).select("order_no", "f.*")
    return lost.drop("jan").join(latest.where("jan = other"), "order_no").select(*SPOOL_ORDER, "order_no", "jan", "feed_date")


def recover_lost_jans(spark: SparkSession, tables: str) -> DataFrame:
    return recover_jans(spool_records(spark, tables), read_table(spark, tables, "prior_feed"))

"""Prices over time: the periods in which a product's prices stayed the same.

A feed's prices hold until the next feed. Building the periods from many feeds and adding one
feed after the other give the same table, so a run only has to add its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PRICES = ["list_price", "cost_price"]
PERIOD = ["jan", "valid_from", "valid_to", *PRICES]


def price_periods(feeds: DataFrame) -> DataFrame:
    """Periods (jan, valid_from, valid_to, prices) from rows (feed_date, jan, prices).

    A period ends, `valid_to` not included, with the first feed that has other prices or lacks
    the barcode; it is null while the period lasts."""
    order = Window.orderBy("feed_date")  # a row for each feed
    dates = feeds.select("feed_date").distinct().select("feed_date", F.row_number().over(order).alias("_no"), F.lead("feed_date").over(order).alias("_next"))
    rows = feeds.select("feed_date", "jan", *PRICES).distinct().join(F.broadcast(dates), "feed_date")
    by_jan = Window.partitionBy("jan").orderBy("_no")
    prices = F.struct(*PRICES)
    goes_on = (F.lag("_no").over(by_jan) == F.col("_no") - 1) & F.lag(prices).over(by_jan).eqNullSafe(prices)
    numbered = rows.withColumn("_starts", (~F.coalesce(goes_on, F.lit(False))).cast("int")).withColumn("_period", F.sum("_starts").over(by_jan))
    each = numbered.groupBy("jan", "_period", *PRICES).agg(F.min("feed_date").alias("valid_from"), F.max_by("_next", "_no").alias("valid_to"))
    return each.select(PERIOD)


def add_feed(periods: DataFrame, feed: DataFrame, date) -> DataFrame:
    """`periods` after a new `feed` (jan, prices) of `date`, which is later than all before."""
    day = F.lit(date).cast("date")
    new = feed.select(F.col("jan").alias("_jan"), *[F.col(c).alias(f"_{c}") for c in PRICES]).distinct()
    lasting = periods.where("valid_to is null")
    both = lasting.join(new, F.col("jan") == F.col("_jan"), "full_outer")
    same = F.coalesce((F.col("jan") == F.col("_jan")) & F.struct(*PRICES).eqNullSafe(F.struct(*[f"_{c}" for c in PRICES])), F.lit(False))
    old = F.struct("jan", "valid_from", F.when(~same, day).alias("valid_to"), *PRICES)
    begun = F.struct(F.col("_jan").alias("jan"), day.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"), *[F.col(f"_{c}").alias(c) for c in PRICES])
    kept = F.array(F.when(F.col("jan").isNotNull(), old), F.when(F.col("_jan").isNotNull() & ~same, begun))
    changed = both.select(F.explode(kept).alias("p")).where("p is not null").select("p.*")
    return periods.where("valid_to is not null").select(PERIOD).unionByName(changed.select(PERIOD))

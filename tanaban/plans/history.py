"""What earlier runs and feeds add up to."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tanaban.functions import clean as C
from tanaban.operators.feed import drop_missing_jan
from tanaban.operators.periods import PERIOD, PRICES, add_feed, price_periods
from tanaban.operators.summaries import estimated_barcodes, save_summaries
from tanaban.plans.records import publish_run, spool_records
from tanaban.sources.journal import Journal
from tanaban.sources.snapshot import read_snapshot
from tanaban.sources.tables import read_table, table_path
from tanaban.storage import new_job_dir

PERIODS = "price_periods"
#: The day that this run's feed counts from.
RUN_DATE = "2026-11-30"


def saved_periods(journal: Journal) -> DataFrame:
    """The price history as last saved."""
    return journal.spark.read.parquet(*journal.parts(PERIODS)).select(PERIOD)


def save_periods(periods: DataFrame, journal: Journal) -> None:
    """Make `periods` the saved history; the one before stays on disk for its readers."""
    part = journal.new_part(PERIODS)
    periods.write.parquet(part)
    journal.commit({PERIODS: part}, replaced=tuple(journal.parts(PERIODS)))


def price_history(spark: SparkSession, tables: str) -> DataFrame:
    """The prices of every product over the earlier feeds and this run's. The history of the
    earlier feeds is saved first; this run then only adds its own feed to it."""
    journal = Journal(spark, new_job_dir(spark, "price_history"))
    earlier = read_table(spark, tables, "prior_feed").where(F.col("feed_date") < F.lit(RUN_DATE).cast("date"))
    save_periods(price_periods(earlier), journal)
    save_periods(add_feed(saved_periods(journal), publish_run(spark, tables).select("jan", *PRICES), RUN_DATE), journal)
    return saved_periods(journal)


def barcodes_over_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Barcodes per maker and price band over the earlier feeds, the snapshot and this run."""
    feeds = read_table(spark, tables, "prior_feed").select(F.col("feed_date").cast("string").alias("run"), "maker", F.col("list_price").alias("price"), "jan")
    raw = {"snapshot": read_snapshot(spark, table_path(tables, "snapshot_items")), "spool": spool_records(spark, tables)}
    price, jan = C.parse_list_price(C.clean_text("list_price")), C.normalize_jan(C.clean_text("jan"))
    runs = [feeds, *(drop_missing_jan(r).select(F.lit(run).alias("run"), "maker", price.alias("price"), jan.alias("jan")) for run, r in raw.items())]
    journal = Journal(spark, new_job_dir(spark, "barcodes_over_runs"))
    save_summaries(reduce(DataFrame.unionByName, runs), journal)
    return estimated_barcodes(journal)

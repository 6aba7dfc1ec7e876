"""Feeds that build on earlier feeds: sending only what changed, and bringing back products
whose barcode an earlier feed confirms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tanaban.operators.feed import clean_records, dedup_keys, drop_missing_jan, keep_positive_margin
from tanaban.plans.catalog import clean_catalog
from tanaban.plans.records import SPOOL_ORDER, spool_records
from tanaban.plans.upkeep import refresh_catalog
from tanaban.schema import FEED, FLAG_WORDS, RAW
from tanaban.site import SITE_ORIGIN
from tanaban.sources.feed_csv import export_feed
from tanaban.sources.journal import Journal
from tanaban.sources.tables import read_table
from tanaban.storage import lasting_job_dir, new_job_dir, stage

#: What a barcode consists of where a product has none.
NO_BARCODE = "0" * 13
PUBLISHED = "feed"
ACTION_HEADER = {"action": "更新区分"}


def latest_feed(prior: DataFrame) -> DataFrame:
    """The newest of the earlier feeds, with flags as booleans."""
    latest = prior.where(F.col("feed_date") == prior.select(F.max("feed_date")).scalar())
    return latest.select([(F.col(c) != "").alias(c) if c in FLAG_WORDS else F.col(c) for c in FEED]).dropDuplicates(["jan"])


def feed_update(new: DataFrame, old: DataFrame) -> DataFrame:
    """What turns the feed `old` into `new`: rows to `add` or `change`, with their new values,
    and barcodes to `remove`, with nothing else. Texts are compared exactly."""
    others = [c for c in FEED if c != "jan"]
    n = new.select(F.col("jan").alias("_jan"), F.struct(*others).alias("new"))
    o = old.select("jan", F.struct(*[F.col(c).cast(new.schema[c].dataType).alias(c) for c in others]).alias("old"))
    both = n.join(o, F.col("_jan") == F.col("jan"), "full_outer")
    action = F.when(F.col("jan").isNull(), "add").when(F.col("_jan").isNull(), "remove").when(~F.col("new").eqNullSafe(F.col("old")), "change")
    values = {"jan": F.coalesce("_jan", "jan")} | {c: F.col("new")[c] for c in others}
    return both.select(action.alias("action"), *[values[c].alias(c) for c in FEED]).where("action is not null")


def publish_update(new: DataFrame, old: DataFrame, root: str) -> DataFrame:
    """Publish the update from `old` to `new` as a dated CSV under `root`, led by the action,
    and keep `new` there as the base of the next update (`last_published`)."""
    journal = Journal(new.sparkSession, root)
    part = journal.new_part(PUBLISHED)
    new.select(FEED).write.option("compression", "zstd").parquet(part)
    kept = new.sparkSession.read.parquet(part)
    update = stage(feed_update(kept, old), "feed_update")
    export_feed(update, root, ["jan"], lead=ACTION_HEADER)
    journal.commit({PUBLISHED: part}, replaced=tuple(journal.parts(PUBLISHED)))
    return update


def last_published(spark: SparkSession, root: str) -> DataFrame | None:
    """The feed that the last update under `root` led to, if there was one."""
    parts = Journal(spark, root).parts(PUBLISHED)
    return spark.read.parquet(*parts) if parts else None


def publish_delta(spark: SparkSession, tables: str) -> DataFrame:
    """The update from the last earlier feed to the whole current catalogue."""
    old = latest_feed(read_table(spark, tables, "prior_feed"))
    return publish_update(refresh_catalog(spark, tables), old, lasting_job_dir(spark, "publish_delta", tables))


def settled_conflicts(records: DataFrame, earlier: DataFrame) -> DataFrame:
    """Feed rows, with their place in the spools, for barcodes whose `records` disagree, where
    the latest of the `earlier` feeds that has the barcode tells which part number it belongs
    to. The records with that part number must agree on the name; the first one counts."""
    rows = drop_missing_jan(records).withColumn("_raw", F.struct(*RAW))
    keys = dedup_keys(rows, keep=[*SPOOL_ORDER, "_raw"]).where(F.col("jan") != NO_BARCODE)
    evidence = earlier.groupBy("jan").agg(F.max_by("part_no", "feed_date").alias("known_part_no"))
    variant, kept = F.struct("name", "part_no"), F.col("part_no") == F.col("known_part_no")
    per_jan = keys.join(evidence, "jan").groupBy("jan").agg(
        (F.min(variant) != F.max(variant)).alias("conflict"),
        F.min(F.when(kept, F.col("name"))).alias("name"),
        F.max(F.when(kept, F.col("name"))).alias("other_name"),
        F.min(F.when(kept, F.struct(*SPOOL_ORDER, "_raw"))).alias("first"),
    )
    first = per_jan.where("conflict and name = other_name").select("first.*").select(*SPOOL_ORDER, "_raw.*")
    return keep_positive_margin(clean_records(first, SITE_ORIGIN, keep=SPOOL_ORDER))


def settle_jan_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Products brought back into the feed, which is published with them."""
    records = stage(spool_records(spark, tables), "spool_records")
    settled = stage(settled_conflicts(records, read_table(spark, tables, "prior_feed")), "settled_conflicts")
    feed = clean_catalog(records, SITE_ORIGIN, SPOOL_ORDER, keep=SPOOL_ORDER)
    export_feed(feed.unionByName(settled), new_job_dir(spark, "settled_feed"), SPOOL_ORDER)
    return settled.select(FEED)

"""Jobs over the record tables: worker spools, the raw snapshot and earlier feeds.

Each job takes the session and the folder holding the tables and returns a DataFrame.
Spool order is (shard, line_no); it defines 'first' everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tanaban.functions import clean as C
from tanaban.operators import buckets as B
from tanaban.operators import dedup
from tanaban.operators.feed import (
    clean_text_columns,
    dedup_keys,
    drop_missing_jan as drop_missing_jan_rows,
    drop_zero_cost as drop_zero_cost_rows,
    keep_positive_margin as keep_positive_margin_rows,
)
from tanaban.operators.incremental import feed_added as added_rows
from tanaban.operators.incremental import feed_changes as changed_rows
from tanaban.operators.incremental import feed_diff
from tanaban.operators.incremental import price_changes as changed_prices
from tanaban.operators.ordering import with_position
from tanaban.operators.spool import parse_lines, parse_records, price_split
from tanaban.operators.spool import spool_rejects as reject_lines
from tanaban.plans.catalog import clean_catalog as clean_catalog_rows
from tanaban.plans.catalog import raw_order_columns
from tanaban.schema import FEED, RAW
from tanaban.site import BUCKET_CAP, PAGE_SIZE, SITE_ORIGIN
from tanaban.sources.feed_csv import export_feed, feed_csv_lines
from tanaban.sources.snapshot import read_snapshot as read_snapshot_table
from tanaban.sources.snapshot import write_snapshot as write_snapshot_run
from tanaban.sources.spool import decode_spool, write_spool
from tanaban.sources.spool import spool_line_bytes as encode_records
from tanaban.sources.tables import read_table, table_path
from tanaban.storage import lasting_job_dir, new_job_dir, own_work_tables, run_id, stage

SPOOL_ORDER = ["shard", "line_no"]


# ---------------------------------------------------------------- spool lines

def spool_text(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded spool lines: (shard, line_no, line)."""
    return decode_spool(read_table(spark, tables, "spool_lines").select("shard", "line_no", "raw"))


def spool_records(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted spool lines as (shard, line_no, eleven raw fields, repaired)."""
    return parse_records(spool_text(spark, tables), keep=SPOOL_ORDER)


def read_spool(spark: SparkSession, tables: str) -> DataFrame:
    return spool_text(spark, tables)


def spool_rejects(spark: SparkSession, tables: str) -> DataFrame:
    return reject_lines(spool_text(spark, tables)).select("shard", "line_no", "line", "reject_reason")


def parse_spool(spark: SparkSession, tables: str) -> DataFrame:
    return spool_records(spark, tables)


def repair_prices(spark: SparkSession, tables: str) -> DataFrame:
    return price_split(spool_text(spark, tables), keep=SPOOL_ORDER)


def merged_records(spark: SparkSession, tables: str) -> DataFrame:
    """All accepted records with seq = 0-based rank of (shard, line_no)."""
    # numbering reads its input twice: decode and parse the lines once before
    return with_position(stage(spool_records(spark, tables), "spool_records"), SPOOL_ORDER, "seq")


def merge_shards(spark: SparkSession, tables: str) -> DataFrame:
    return merged_records(spark, tables).select("seq", "shard", *RAW)


def write_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Write this run's merged raw records as a new snapshot run and read it back."""
    root = new_job_dir(spark, "snapshot")
    write_snapshot_run(merged_records(spark, tables), root, run_id())
    return read_snapshot_table(spark, root, with_seq=True)


def first_per_part_no(spark: SparkSession, tables: str) -> DataFrame:
    first = dedup.first_per_key(spool_records(spark, tables), ["part_no"], SPOOL_ORDER)
    return first.select("part_no", "shard", "line_no", "jan", "name", "maker")


def _spool_keys(spark: SparkSession, tables: str, extra=()) -> DataFrame:
    """Records with a raw barcode, as cleaned (jan, name, part_no) plus order columns."""
    recs = drop_missing_jan_rows(spool_records(spark, tables))
    return dedup_keys(recs, keep=[*SPOOL_ORDER, *extra])


def duplicate_jans(spark: SparkSession, tables: str) -> DataFrame:
    # counted, then joined back: read the decoded keys from a work table in both branches
    return dedup.duplicates(stage(_spool_keys(spark, tables), "spool_keys"), "jan").select(
        "shard", "line_no", "jan", "name", "part_no", "n"
    )


def mark_repeats(spark: SparkSession, tables: str) -> DataFrame:
    keys = stage(_spool_keys(spark, tables), "spool_keys")
    marked = dedup.mark_repeats(keys, ["jan", "name", "part_no"], SPOOL_ORDER)
    return marked.select("shard", "line_no", "jan", "name", "part_no", "repeat")


def _resolved(spark: SparkSession, tables: str, policy: str) -> DataFrame:
    kept = dedup.resolve_jans(_spool_keys(spark, tables), policy=policy, order=SPOOL_ORDER)
    return kept.select("shard", "line_no", "jan", "name", "part_no")


def resolve_jans_drop_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    return _resolved(spark, tables, "drop_conflicts")


def resolve_jans_keep_first(spark: SparkSession, tables: str) -> DataFrame:
    return _resolved(spark, tables, "keep_first")


def resolve_jans_literal(spark: SparkSession, tables: str) -> DataFrame:
    keys = stage(_spool_keys(spark, tables), "spool_keys")
    kept = dedup.resolve_jans(keys, policy="literal", order=SPOOL_ORDER)
    return kept.select("shard", "line_no", "jan", "name", "part_no")


def jan_conflict_report(spark: SparkSession, tables: str) -> DataFrame:
    keys = _spool_keys(spark, tables, extra=["maker"])
    return dedup.conflict_report(keys, SPOOL_ORDER).select(
        "jan", "records", "variants", "first_shard", "first_line_no", "makers"
    )


def _snapshot(spark: SparkSession, tables: str) -> DataFrame:
    return read_snapshot_table(spark, table_path(tables, "snapshot_items"))


def drop_seen_jan(spark: SparkSession, tables: str) -> DataFrame:
    """Records whose raw barcode is not among the snapshot's (exact text)."""
    seen = _snapshot(spark, tables).select("jan").where(F.col("jan").isNotNull()).distinct()
    kept = spool_records(spark, tables).join(seen, "jan", "left_anti")
    return kept.select("shard", "line_no", "jan", "part_no", "name", "maker")


def new_item_fetch_list(spark: SparkSession, tables: str) -> DataFrame:
    """First record per part number, minus part numbers already in the snapshot."""
    first = dedup.first_per_key(spool_records(spark, tables), ["part_no"], SPOOL_ORDER)
    known = _snapshot(spark, tables).select("part_no").where(F.col("part_no").isNotNull()).distinct()
    fresh = first.join(known, first["part_no"].eqNullSafe(known["part_no"]), "left_anti")
    return fresh.select("part_no", "item_url", "maker")


# ---------------------------------------------------------------- snapshot

def read_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    return _snapshot(spark, tables)


def clean_text(spark: SparkSession, tables: str) -> DataFrame:
    return clean_text_columns(_snapshot(spark, tables))


def _cleaned(spark: SparkSession, tables: str) -> DataFrame:
    snap = _snapshot(spark, tables)
    return snap.select(*[F.col(c).alias(f"raw_{c}") for c in RAW], *[C.clean_text(c).alias(c) for c in RAW])


def normalize_jan(spark: SparkSession, tables: str) -> DataFrame:
    return _cleaned(spark, tables).select("raw_jan", C.normalize_jan("jan").alias("jan"))


def normalize_name(spark: SparkSession, tables: str) -> DataFrame:
    return _cleaned(spark, tables).select("raw_name", C.normalize_name("name").alias("name"))


def parse_list_price(spark: SparkSession, tables: str) -> DataFrame:
    return _cleaned(spark, tables).select("raw_list_price", C.parse_list_price("list_price").alias("list_price"))


def parse_cost(spark: SparkSession, tables: str) -> DataFrame:
    return _cleaned(spark, tables).select("raw_cost_price", C.parse_cost("cost_price").alias("cost_price"))


def parse_stock(spark: SparkSession, tables: str) -> DataFrame:
    return _cleaned(spark, tables).select("raw_stock", C.parse_stock("stock").alias("qty"))


def stock_flags(spark: SparkSession, tables: str) -> DataFrame:
    return _cleaned(spark, tables).select(
        F.col("raw_name").alias("name"),
        F.col("raw_stock").alias("stock"),
        F.col("raw_order_unit").alias("order_unit"),
        C.is_made_to_order("name").alias("made_to_order"),
        C.is_backorder("stock").alias("backorder"),
        C.is_lot_only("order_unit").alias("lot_only"),
    )


def stock_levels(spark: SparkSession, tables: str) -> DataFrame:
    t = _cleaned(spark, tables)
    mto = C.is_made_to_order("name")
    back = C.is_backorder("stock")
    lot = C.is_lot_only("order_unit")
    qty = C.parse_stock("stock")
    return t.select(
        F.col("raw_name").alias("name"),
        F.col("raw_stock").alias("stock_text"),
        F.col("raw_order_unit").alias("order_unit"),
        C.sellable_stock(qty, back, lot, mto).alias("stock"),
        C.proper_stock(qty, back, mto).alias("proper_stock"),
    )


def image_urls(spark: SparkSession, tables: str) -> DataFrame:
    return _cleaned(spark, tables).select(
        "raw_image_url", C.image_url("image_url", SITE_ORIGIN).alias("image_url")
    )


def drop_missing_jan(spark: SparkSession, tables: str) -> DataFrame:
    return drop_missing_jan_rows(_snapshot(spark, tables))


def clean_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """The feed from the snapshot; the first row of a barcode is the smallest raw record."""
    snap, order = raw_order_columns(_snapshot(spark, tables))
    return clean_catalog_rows(snap, SITE_ORIGIN, order, policy="drop_conflicts", margin_filter=True)


def spool_line_bytes(spark: SparkSession, tables: str) -> DataFrame:
    """The snapshot's records as spool lines and cp932 bytes, also written as a new run of
    one worker's spool (earlier runs stay as backups), in raw-record order."""
    snap, order = raw_order_columns(_snapshot(spark, tables))
    encoded = stage(encode_records(snap).select(*order, "line", "bytes"), "spool_lines")
    numbered = with_position(encoded, order, "line_no").withColumn("shard", F.lit(0))
    write_spool(numbered, lasting_job_dir(spark, "spool", tables), run_id())
    return encoded.select("line", "bytes")


# ---------------------------------------------------------------- earlier feeds

FEED_DATES = ("2026-09-30", "2026-10-31")


def _prior(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "prior_feed")


def keep_positive_margin(spark: SparkSession, tables: str) -> DataFrame:
    kept = keep_positive_margin_rows(_prior(spark, tables))
    return kept.select("feed_date", "part_no", "jan", "list_price", "cost_price")


def drop_zero_cost(spark: SparkSession, tables: str) -> DataFrame:
    kept = drop_zero_cost_rows(_prior(spark, tables))
    return kept.select("feed_date", "part_no", "jan", "list_price", "cost_price")


def feed_added(spark: SparkSession, tables: str) -> DataFrame:
    prior = _prior(spark, tables)
    old = prior.where(F.col("feed_date") == F.lit(FEED_DATES[0]).cast("date"))
    new = prior.where(F.col("feed_date") == F.lit(FEED_DATES[1]).cast("date"))
    return added_rows(new, old).select(
        "part_no", "jan", "name", "list_price", "cost_price", "stock", "maker", "order_no"
    )


def feed_changes(spark: SparkSession, tables: str) -> DataFrame:
    prior = _prior(spark, tables).where(F.col("feed_date").isin(*[F.lit(d).cast("date") for d in FEED_DATES]))
    return changed_rows(prior, FEED)


def price_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Products in both earlier feeds (same barcode) whose list price or cost changed."""
    prior = _prior(spark, tables)
    old = prior.where(F.col("feed_date") == F.lit(FEED_DATES[0]).cast("date"))
    new = prior.where(F.col("feed_date") == F.lit(FEED_DATES[1]).cast("date"))
    return changed_prices(new, old).select(
        "jan", "part_no", "maker", "old_list_price", "new_list_price", "old_cost_price", "new_cost_price"
    )


def feed_diff_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per barcode between the two earlier feeds: added, removed or changed, and which of
    the other thirteen feed columns changed."""
    prior = _prior(spark, tables)
    old = prior.where(F.col("feed_date") == F.lit(FEED_DATES[0]).cast("date"))
    new = prior.where(F.col("feed_date") == F.lit(FEED_DATES[1]).cast("date"))
    return feed_diff(new, old, [c for c in FEED if c != "jan"])


def reject_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantined spool lines per shard and reason."""
    return (
        reject_lines(spool_text(spark, tables))
        .groupBy("shard", "reject_reason")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def maker_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Per maker: accepted spool records and their distinct barcodes, snapshot rows and
    their distinct barcodes, and rows in the latest earlier feed.

    One aggregation over the three sources tagged and unioned (no joins); barcodes are
    compared in normalised form."""
    jan = C.normalize_jan(C.clean_text("jan"))
    spool = spool_records(spark, tables).select("maker", jan.alias("jan"), F.lit("spool").alias("src"))
    snap = _snapshot(spark, tables).select("maker", jan.alias("jan"), F.lit("snapshot").alias("src"))
    feed = (
        _prior(spark, tables)
        .where(F.col("feed_date") == F.lit(FEED_DATES[1]).cast("date"))
        .select("maker", "jan", F.lit("feed").alias("src"))
    )
    tagged = spool.unionByName(snap).unionByName(feed)

    def rows(src):
        return F.count(F.when(F.col("src") == src, F.lit(1))).alias(f"{src}_rows")

    def jans(src):
        return F.count_distinct(F.when(F.col("src") == src, F.col("jan"))).alias(f"{src}_jans")

    return tagged.groupBy("maker").agg(
        rows("spool"), jans("spool"), rows("snapshot"), jans("snapshot"), rows("feed")
    )


def export_feed_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the latest earlier feed as one dated file; its lines and Shift-JIS bytes."""
    latest = _prior(spark, tables).where(F.col("feed_date") == F.lit(FEED_DATES[1]).cast("date"))
    export_feed(latest, new_job_dir(spark, "export"), ["part_no", "jan"], single_file=True)
    return feed_csv_lines(latest, ["part_no", "jan"])


# ---------------------------------------------------------------- full run

def publish(
    spark: SparkSession,
    spool: DataFrame,
    root: str,
    origin: str = SITE_ORIGIN,
    single_file: bool = False,
    policy: str = "drop_conflicts",
    margin_filter: bool = True,
) -> dict:
    """Full run over decoded spool lines (shard, line_no, line).

    Quarantines rejected lines, writes the merged raw records as a new snapshot run,
    cleans the snapshot as written into the feed and exports the dated Shift-JIS CSV (as
    ordered parts under that name; `single_file=True` writes one file from one task).
    Every line is decoded and parsed once, and work tables are removed at the end. Returns
    the paths written (including the report of barcodes still duplicated in the feed,
    expected empty), the number of `records` and of lines `rejected`, and the feed."""
    rid = run_id()
    counts = Observation()
    rejected = F.col("reject_reason").isNotNull()
    with own_work_tables(spark):
        parsed = parse_lines(spool, keep=SPOOL_ORDER).observe(counts, F.count_if(~rejected).alias("records"), F.count_if(rejected).alias("rejected"))
        parsed = stage(parsed, "spool_records")
        quarantine = f"{root}/rejects/run={rid}"
        parsed.where(rejected).select(*SPOOL_ORDER, "line", "reject_reason").write.parquet(quarantine)
        merged = with_position(parsed.where(~rejected).select(*SPOOL_ORDER, *RAW), SPOOL_ORDER, "seq")
        out = publish_records(merged, root, rid, origin, single_file, policy, margin_filter)
    return {"rejects": quarantine, **counts.get, **out}


def publish_records(
    merged: DataFrame,
    root: str,
    rid: str,
    origin: str = SITE_ORIGIN,
    single_file: bool = False,
    policy: str = "drop_conflicts",
    margin_filter: bool = True,
) -> dict:
    """Raw records, numbered by `seq`, to a new snapshot run, the feed, its CSV and the
    report of barcodes still duplicated."""
    spark = merged.sparkSession
    snap_root = f"{root}/snapshot"
    write_snapshot_run(merged, snap_root, rid)
    snap = read_snapshot_table(spark, snap_root, with_seq=True)
    feed_path = f"{root}/feed/run={rid}"
    clean_catalog_rows(snap, origin, ["seq"], policy=policy, margin_filter=margin_filter, keep=["seq"]).write.option("compression", "zstd").parquet(feed_path)
    feed = spark.read.parquet(feed_path)
    csv_path = export_feed(feed, root, ["seq"], single_file=single_file)
    report = f"{root}/duplicates/run={rid}"
    dedup.duplicates(feed.select("jan", "seq"), "jan").write.parquet(report)
    return {
        "snapshot": snap_root,
        "csv": csv_path,
        "duplicates": report,
        "feed": feed.drop("seq"),
    }


def clean_feed(spark: SparkSession, tables: str) -> DataFrame:
    """The feed that `publish_run` publishes, without writing anything for readers."""
    return clean_catalog_rows(spool_records(spark, tables), SITE_ORIGIN, SPOOL_ORDER)


def publish_run(spark: SparkSession, tables: str) -> DataFrame:
    """Run `publish` over the spool table into a fresh job folder; return the feed."""
    return publish(spark, spool_text(spark, tables), new_job_dir(spark, "publish"))["feed"]


def controller_compatible_feed(spark: SparkSession, tables: str) -> DataFrame:
    """The full run as the two-worker controller publishes it: literal duplicate rule,
    no margin filter; snapshot and CSV are written as in `publish_run`."""
    out = publish(
        spark, spool_text(spark, tables), new_job_dir(spark, "controller"), policy="literal", margin_filter=False
    )
    return out["feed"]


def rebuild_offline(
    spark: SparkSession, spool: DataFrame, root: str, origin: str = SITE_ORIGIN, single_file: bool = False
) -> dict:
    """Stand-alone rebuild of one merged spool: literal duplicate rule and margin filter,
    the CSV exported in input order, and a report of barcodes still duplicated (expected
    empty) written beside it."""
    records = stage(parse_records(spool, keep=SPOOL_ORDER), "spool_records")
    feed = clean_catalog_rows(records, origin, SPOOL_ORDER, policy="literal", margin_filter=True, keep=SPOOL_ORDER)
    feed = stage(feed, "offline_feed")
    csv_path = export_feed(feed, root, SPOOL_ORDER, single_file=single_file)
    report = f"{root}/duplicates"
    dedup.duplicates(feed.select("jan", *SPOOL_ORDER), "jan").write.parquet(report)
    return {"csv": csv_path, "duplicates": report, "feed": feed.drop(*SPOOL_ORDER)}


def rebuild_feed_offline(spark: SparkSession, tables: str) -> DataFrame:
    return rebuild_offline(spark, spool_text(spark, tables), new_job_dir(spark, "offline"))["feed"]


# ---------------------------------------------------------------- search buckets

def _bucket_input(spark: SparkSession, tables: str) -> DataFrame:
    recs = spool_records(spark, tables)
    return recs.select(*SPOOL_ORDER, "maker", "part_no", "name", C.parse_list_price(C.clean_text("list_price")).alias("price"))


def capped_buckets(spark: SparkSession, tables: str) -> DataFrame:
    products = stage(_bucket_input(spark, tables), "bucket_input")
    return B.capped_buckets(products, BUCKET_CAP, SPOOL_ORDER)


def bucket_summary(spark: SparkSession, tables: str) -> DataFrame:
    return B.bucket_summary(capped_buckets(spark, tables)).select(
        "level", "maker", "lo", "hi", "part_char", "kana", "products", "overflow"
    )


def search_plan_cost(spark: SparkSession, tables: str) -> DataFrame:
    """Per maker: how many searches and result pages the capped buckets imply."""
    return B.plan_cost(B.bucket_summary(capped_buckets(spark, tables)), PAGE_SIZE)


def approx_bucket_sizes(spark: SparkSession, tables: str) -> DataFrame:
    recs = drop_missing_jan_rows(spool_records(spark, tables))
    keyed = recs.select(
        "maker",
        C.normalize_jan(C.clean_text("jan")).alias("jan"),
        C.parse_list_price(C.clean_text("list_price")).alias("price"),
    )
    return B.approx_distinct_per_band(keyed, "jan")

"""Runs that build on earlier ones: refreshing the whole catalogue, and finishing a run that
stopped halfway."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tanaban.functions import clean as C
from tanaban.functions.text import decode_line, encode_text
from tanaban.functions.urls import without_page
from tanaban.operators import cards as K
from tanaban.operators.feed import drop_missing_jan
from tanaban.operators.ordering import with_position
from tanaban.operators.spool import parse_records, record_line, spool_rejects
from tanaban.plans.records import SPOOL_ORDER, publish, publish_records, spool_text
from tanaban.schema import RAW
from tanaban.sources.catalog import CATALOG, barcode, bucket_of, lay_over, read_catalog
from tanaban.sources.journal import Journal, finish
from tanaban.sources.snapshot import read_snapshot
from tanaban.sources.spool import SPOOL_ENCODING, write_spool
from tanaban.sources.tables import read_table, table_path
from tanaban.storage import join_path, lasting_job_dir, new_job_dir, run_id, stage


def refresh(spool: DataFrame, snapshot: DataFrame, root: str) -> dict:
    """Lay the records of decoded spool lines over a snapshot and publish the result.

    The new records of a barcode replace all old ones, even if a later step drops them.
    The merged records become a new snapshot run under `root`. Returns the paths written
    and the feed."""
    rid = run_id()
    spool = stage(spool, "spool_text")
    quarantine = join_path(root, "rejects", f"run={rid}")
    spool_rejects(spool).select(*SPOOL_ORDER, "line", "reject_reason").write.parquet(quarantine)

    jan = C.normalize_jan(C.clean_text("jan"))
    new = drop_missing_jan(parse_records(spool, keep=SPOOL_ORDER)).select(*SPOOL_ORDER, *RAW)
    replaced = new.select(jan.alias("_jan")).distinct()
    old = drop_missing_jan(snapshot.select(*RAW)).withColumn("_jan", jan).join(replaced, "_jan", "left_anti").drop("_jan")
    # new records keep their spool order; old ones have none, so their raw values order them
    by_value = [F.coalesce(F.col(c), F.lit("")) for c in RAW]
    records = new.withColumn("_old", F.lit(False)).unionByName(old.withColumn("_old", F.lit(True)), allowMissingColumns=True)
    merged = with_position(records, ["_old", *SPOOL_ORDER, *by_value], "seq")
    return {"rejects": quarantine, **publish_records(merged, root, rid)}


def refresh_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """The full feed from this run's spools over the previous snapshot."""
    snapshot = read_snapshot(spark, table_path(tables, "snapshot_items"))
    return refresh(spool_text(spark, tables), snapshot, new_job_dir(spark, "refresh"))["feed"]


def refresh_buckets(spark: SparkSession, tables: str) -> DataFrame:
    """Keep the raw catalogue current in buckets of barcodes: this run's records replace those
    of the same barcodes, and only the buckets they fall into are rewritten. The first run
    starts from the snapshot. Returns the records and barcodes of each bucket, and whether
    this run rewrote it."""
    journal = Journal(spark, lasting_job_dir(spark, "catalog", tables))
    if not journal.parts(CATALOG):
        lay_over(journal, read_snapshot(spark, table_path(tables, "snapshot_items")))
    rewritten = lay_over(journal, parse_records(spool_text(spark, tables), keep=SPOOL_ORDER))
    records = read_catalog(journal).select(barcode().alias("jan")).withColumn("bucket", bucket_of(F.col("jan")))
    per_jan = records.groupBy("bucket", "jan").agg(F.count(F.lit(1)).alias("n"))
    return per_jan.groupBy("bucket").agg(
        F.sum("n").alias("records"), F.count(F.lit(1)).alias("jans"), F.first(F.col("bucket").isin(rewritten)).alias("rewritten")
    )


def remaining_lines(spool: DataFrame, pages: DataFrame) -> DataFrame:
    """Spool lines (shard, line_no, line) for the orderable cards of `pages` whose barcode
    their shard's `spool` doesn't hold yet, numbered after the shard's last line.

    A line goes through the spool's charset, so it reads as it will when it is read back."""
    known = parse_records(spool, keep=SPOOL_ORDER).select("shard", "jan").distinct()
    cards = K.orderable_records(K.card_fields(K.explode_cards(pages, carry=["shard"]), carry=["shard"]))
    fresh = cards.join(known, ["shard", "jan"], "left_anti")
    written = decode_line(encode_text(record_line(fresh), SPOOL_ENCODING), SPOOL_ENCODING)
    lines = fresh.select("shard", "page_id", "pos", written.alias("line"))
    numbered = with_position(lines, ["page_id", "pos"], "_at", groups=["shard"])
    ends = spool.groupBy("shard").agg((F.max("line_no") + 1).alias("_end"))
    line_no = F.coalesce("_end", F.lit(0)) + F.col("_at")
    return numbered.join(ends, "shard", "left").select("shard", line_no.alias("line_no"), "line")


def resume_run(spool: DataFrame, ledger: DataFrame, pages: DataFrame, root: str) -> dict:
    """Finish a stopped run from its decoded spool lines, its ledger and the saved pages.

    A page is finished if its shard's ledger holds its search, the URL without the page
    number. The cards of all other pages are appended to the spools: the lines found go
    into one run folder, which stays as the backup, and the new ones into the next.
    Searches are then added to the ledger, unless one of their pages was logged out.
    The ledger under `root` then holds the old entries and the new ones, each once.
    Returns the paths written, all spool lines, the added ledger entries and the feed."""
    spark = spool.sparkSession
    spool = stage(spool, "spool_text")
    finished = ledger.where("kind = 'url'").select("shard", "entry").distinct()
    todo = stage(pages.withColumn("entry", without_page(F.col("url"))).join(finished, ["shard", "entry"], "left_anti"), "unfinished_pages")
    added = stage(remaining_lines(spool, todo), "new_lines")
    spools = join_path(root, "spool")
    write_spool(spool, spools, run_id())
    write_spool(added, spools, run_id())

    lost = K.notices(todo).where(K.logged_out(F.col("comment_text"))).select("page_id")
    open_searches = todo.join(lost, "page_id", "left_semi").select("shard", "entry").distinct()
    done = todo.select("shard", "entry").distinct().join(open_searches, ["shard", "entry"], "left_anti")
    done = stage(done.select("shard", F.lit("url").alias("kind"), "entry"), "finished_searches")
    finish(Journal(spark, root), ledger.select("shard", "kind", "entry").unionByName(done))

    lines = spool.select(*SPOOL_ORDER, "line").unionByName(added)
    return {"spool": spools, "lines": lines, "finished": done, **publish(spark, lines, root)}


def resume_interrupted_run(spark: SparkSession, tables: str) -> DataFrame:
    """The feed of a stopped run once its unfinished pages are captured."""
    ledger, pages = (read_table(spark, tables, name) for name in ("ledger_entries", "listing_pages"))
    return resume_run(spool_text(spark, tables), ledger, pages, new_job_dir(spark, "resume"))["feed"]

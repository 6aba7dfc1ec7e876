"""Jobs over saved listing pages: cards, their fields, page facts and capture runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tanaban.functions.urls import with_page as with_page_url
from tanaban.operators import cards as K
from tanaban.operators.dedup import first_per_key
from tanaban.operators.incremental import not_in
from tanaban.operators.ordering import with_position
from tanaban.operators.spool import record_line
from tanaban.schema import RAW
from tanaban.sources.journal import Journal, finish
from tanaban.sources.snapshot import read_snapshot
from tanaban.sources.spool import write_spool
from tanaban.sources.tables import read_table, table_path
from tanaban.storage import join_path, lasting_job_dir, run_id, stage

PAGE_ORDER = ["page_id", "pos"]


def _pages(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "listing_pages")


def _cards(spark: SparkSession, tables: str, carry=(), with_text: bool = False) -> DataFrame:
    cards = K.explode_cards(_pages(spark, tables), carry=carry, with_text=with_text)
    return cards.where(F.col("parse_error").isNull())


def _fields(spark: SparkSession, tables: str, carry=()) -> DataFrame:
    return K.card_fields(K.explode_cards(_pages(spark, tables), carry=carry), carry=carry)


def explode_cards(spark: SparkSession, tables: str) -> DataFrame:
    return _cards(spark, tables, with_text=True).select("page_id", "pos", "card_text")


def card_links(spark: SparkSession, tables: str) -> DataFrame:
    return _cards(spark, tables).select("page_id", "pos", "image_url", "item_url")


def card_blocks(spark: SparkSession, tables: str) -> DataFrame:
    return _cards(spark, tables).select("page_id", "pos", "title_text", "info_text", "data_text", "stock_text")


def card_status(spark: SparkSession, tables: str) -> DataFrame:
    c = _cards(spark, tables)
    return c.select("page_id", "pos", K.card_orderable(F.col("has_button"), F.col("button_text")).alias("orderable"), "button_text")


def split_title(spark: SparkSession, tables: str) -> DataFrame:
    maker, name = K.split_title(F.col("title_text"))
    return _cards(spark, tables).select("page_id", "pos", maker.alias("maker"), name.alias("name"))


def card_fields(spark: SparkSession, tables: str) -> DataFrame:
    return _fields(spark, tables).select("page_id", "pos", *RAW, "reject_reason")


def discontinued_cards(spark: SparkSession, tables: str) -> DataFrame:
    f = _fields(spark, tables).where(~F.col("orderable"))
    return f.select("page_id", "pos", "jan", "part_no", "name", "maker", "order_no", "button_text")


CARRIED_FIELDS = ["jan", "part_no", "name", "list_price", "cost_price", "order_unit", "stock", "maker", "order_no"]


def carry_forward_cards(spark: SparkSession, tables: str) -> DataFrame:
    filled = K.carry_forward(_fields(spark, tables).select("page_id", "pos", *CARRIED_FIELDS), CARRIED_FIELDS)
    return filled.select("page_id", "pos", "jan", "part_no", "name", "list_price", "cost_price", "order_unit", "stock", "maker", "order_no")


def page_counts(spark: SparkSession, tables: str) -> DataFrame:
    return K.page_counts(K.page_facts(_pages(spark, tables)))


def classify_page(spark: SparkSession, tables: str) -> DataFrame:
    return K.classify_page(K.page_facts(_pages(spark, tables)))


def suggested_makers(spark: SparkSession, tables: str) -> DataFrame:
    return K.suggested_makers(_pages(spark, tables))


def distinct_makers(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct suggested maker texts with their first (page_id, pos) and its rank."""
    s = K.suggested_makers(_pages(spark, tables)).where(F.col("maker") != "")
    first = first_per_key(s, ["maker"], PAGE_ORDER)
    return with_position(first, PAGE_ORDER, "ord").select("maker", "page_id", "pos", "ord")


def snapshot_jans(spark: SparkSession, tables: str) -> DataFrame:
    return read_snapshot(spark, table_path(tables, "snapshot_items")).select("jan")


def extract(fields: DataFrame, known_jans: DataFrame) -> DataFrame:
    """Orderable, complete cards whose raw barcode is not already known (exact text)."""
    return not_in(K.orderable_records(fields), known_jans, "jan")


def extract_records(spark: SparkSession, tables: str) -> DataFrame:
    kept = extract(_fields(spark, tables), snapshot_jans(spark, tables))
    return kept.select("page_id", "pos", *RAW)


def worker_lines(cards: DataFrame, known_jans: DataFrame) -> DataFrame:
    """Per shard, the first card of each raw barcode in fetch order, as numbered spool lines."""
    kept = extract(K.card_fields(cards, carry=["shard"]), known_jans)
    first = first_per_key(kept, ["shard", "jan"], PAGE_ORDER)
    lines = first.select("shard", "page_id", "pos", record_line(first).alias("line"))
    numbered = with_position(lines, PAGE_ORDER, "line_no", groups=["shard"])
    return numbered.select("shard", "line_no", "page_id", "pos", "line")


def capture_run(pages: DataFrame, known_jans: DataFrame, root: str, rid: str) -> dict:
    """A capture run: append each shard's new lines to its spool as cp932 (a new run
    folder, so the previous spool stays as the backup) and enter the finished page URLs in the
    ledger under `root`, each once. A logged-out page is not finished: it has to be fetched
    again. Each page is parsed once. Returns the lines and the path of the spool."""
    cards, notices = K.split_notices(stage(K.explode_cards(pages, carry=["shard"], with_notices=True), "worker_pages"))
    lines = stage(worker_lines(cards, known_jans), "worker_lines")
    spool = write_spool(lines, join_path(root, "spool"), rid)
    fetched = notices.where(~K.logged_out(F.col("comment_text"))).select("page_id")
    finished = pages.join(fetched, "page_id", "left_semi").select("shard", F.lit("url").alias("kind"), F.col("url").alias("entry"))
    finish(Journal(pages.sparkSession, root), finished, also={"spool": spool})
    return {"lines": lines, "spool": spool}


def worker_extract_to_spool(spark: SparkSession, tables: str) -> DataFrame:
    out = capture_run(_pages(spark, tables), snapshot_jans(spark, tables), lasting_job_dir(spark, "capture", tables), run_id())
    return out["lines"]


def with_page(spark: SparkSession, tables: str) -> DataFrame:
    return _pages(spark, tables).select("page_id", with_page_url(F.col("url"), F.lit(1)).alias("url"))

"""Jobs over probe outcomes, ledgers and the maker list: what to search and fetch next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tanaban.functions import clean as C
from tanaban.functions import urls as U
from tanaban.operators import search as S
from tanaban.operators.incremental import pending
from tanaban.operators.progress import progress
from tanaban.site import SITE_ORIGIN
from tanaban.sources.journal import Journal, finish
from tanaban.sources.keys import key_list, ledger_keys
from tanaban.sources.snapshot import read_snapshot
from tanaban.sources.tables import read_table, table_path
from tanaban.storage import lasting_job_dir, stage


def _outcomes(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "search_outcomes")


def _ledger(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "ledger_entries")


def _results(outcomes: DataFrame) -> DataFrame:
    """Probes that found a result list."""
    return outcomes.where((F.col("outcome") == "ok") & U.is_result_url(F.col("landed_url")))


def _collected(spark: SparkSession, tables: str) -> DataFrame:
    """Canonical forms of the collected URLs in every worker's ledger."""
    urls = _ledger(spark, tables).where(F.col("kind") == "url").select("entry").distinct()
    return urls.select(U.normalize_url(F.col("entry")).alias("url")).distinct()


def is_result_url(spark: SparkSession, tables: str) -> DataFrame:
    return _outcomes(spark, tables).select("probe_id", U.is_result_url(F.col("landed_url")).alias("is_result"))


def search_url(spark: SparkSession, tables: str) -> DataFrame:
    o = _outcomes(spark, tables)
    url = U.search_url(SITE_ORIGIN, F.col("maker"), F.col("lo"), F.col("hi"), F.col("part_char"), F.col("kana"))
    return o.select("probe_id", url.alias("url"))


def normalize_url(spark: SparkSession, tables: str) -> DataFrame:
    return _outcomes(spark, tables).select("probe_id", U.normalize_url(F.col("landed_url")).alias("url"))


#: Pages that one row expands to at once.
PAGE_BLOCK = 10_000


def expand_pages(spark: SparkSession, tables: str) -> DataFrame:
    r = _results(_outcomes(spark, tables)).withColumn("_pages", S.stated_pages(F.col("hit_text")))
    # the URL is rewritten once per probe; each page only fills in its number
    per_probe = r.where(F.col("_pages") >= 1).select(
        "probe_id", "_pages", U.page_url_parts(F.col("landed_url")).alias("_parts")
    )
    # first blocks of pages, then the pages of each block, so that no row holds a long array
    last = F.col("_pages").cast("long")
    blocks = per_probe.select("probe_id", "_parts", last.alias("_last"), F.explode(F.sequence(F.lit(0), F.floor((last - 1) / PAGE_BLOCK))).alias("_block"))
    first = F.col("_block") * PAGE_BLOCK
    in_block = F.sequence(first + 1, F.least(first + PAGE_BLOCK, F.col("_last")))
    pages = blocks.select("probe_id", "_parts", F.explode(in_block.cast("array<int>")).alias("page"))
    return pages.select("probe_id", "page", U.page_url(F.col("_parts"), F.col("page")).alias("url"))


def expand_facets(spark: SparkSession, tables: str) -> DataFrame:
    return S.expand_facets(_outcomes(spark, tables)).select("probe_id", "maker", "lo", "hi", "part_char", "kana")


def refine_band(spark: SparkSession, tables: str) -> DataFrame:
    return S.refine_band(_outcomes(spark, tables))


def probe_actions(outcomes: DataFrame) -> DataFrame:
    return S.next_probes(outcomes, U.is_result_url(F.col("landed_url"))).select(
        "probe_id", "action", "maker", "lo", "hi", "part_char", "kana"
    )


def next_probes(spark: SparkSession, tables: str) -> DataFrame:
    return probe_actions(_outcomes(spark, tables))


def discover(outcomes: DataFrame, collected: DataFrame, origin: str = SITE_ORIGIN) -> DataFrame:
    """One discovery round: result URLs to collect (minus those already collected, by
    canonical form) and the search URLs of the child probes to try next."""
    base = S.next_probes(outcomes, U.is_result_url(F.col("landed_url")))
    collect = (
        base.where(F.col("action") == "collect")
        .select(F.lit("collect").alias("action"), F.col("landed_url").alias("url"))
        .distinct()
    )
    fresh = collect.withColumn("_canon", U.normalize_url(F.col("url"))).join(
        collected.select(F.col("url").alias("_canon")), "_canon", "left_anti"
    )
    probes = base.where(F.col("action") == "split").select(
        F.lit("probe").alias("action"),
        U.search_url(origin, F.col("maker"), F.col("lo"), F.col("hi"), F.col("part_char"), F.col("kana")).alias("url"),
    )
    return fresh.select("action", "url").unionByName(probes).distinct()


def finished_makers(makers: DataFrame) -> DataFrame:
    """Ledger entries for the finished ones of `makers` (maker, finished)."""
    return makers.where("finished").select(F.lit(None).cast("int").alias("shard"), F.lit("maker").alias("kind"), F.col("maker").alias("entry"))


def save_discovery(outcomes: DataFrame, found: DataFrame, root: str) -> None:
    """Enter a discovery round in the ledger under `root`: each worker's newly collected result
    URLs (`collected`), and the makers whose searches all have an answer, those they were split
    into included (`maker`)."""
    collected = found.where(F.col("action") == "collect").select(F.col("url").alias("entry"))
    per_worker = _results(outcomes).select("shard", F.col("landed_url").alias("entry")).join(collected, "entry").distinct()
    done = progress(outcomes.select("maker").distinct(), outcomes)
    keys = per_worker.select("shard", F.lit("collected").alias("kind"), "entry").unionByName(finished_makers(done))
    finish(Journal(outcomes.sparkSession, root), keys)


def discover_searches(spark: SparkSession, tables: str) -> DataFrame:
    outcomes = _outcomes(spark, tables)
    found = stage(discover(outcomes, _collected(spark, tables)), "discovery")
    save_discovery(outcomes, found, lasting_job_dir(spark, "discovery", tables))
    return found


def unseen_urls(spark: SparkSession, tables: str) -> DataFrame:
    cands = _results(_outcomes(spark, tables)).select("probe_id", U.normalize_url(F.col("landed_url")).alias("url"))
    grouped = cands.groupBy("url").agg(F.min("probe_id").alias("probe_id"), F.count(F.lit(1)).alias("probes"))
    return grouped.join(_collected(spark, tables), "url", "left_anti").select("url", "probe_id", "probes")


def work_list(spark: SparkSession, tables: str) -> DataFrame:
    """Everything a worker must do: every maker, and every result URL found by probes."""
    makers = read_table(spark, tables, "makers").select(F.lit("maker").alias("kind"), F.col("name").alias("entry"))
    urls = _results(_outcomes(spark, tables)).select(F.lit("url").alias("kind"), F.col("landed_url").alias("entry"))
    return makers.unionByName(urls)


def resume_pending(spark: SparkSession, tables: str) -> DataFrame:
    """What is still to do. The workers' ledgers are also merged into a lasting one."""
    ledger = _ledger(spark, tables)
    finish(Journal(spark, lasting_job_dir(spark, "resume_pending", tables)), ledger)
    return pending(work_list(spark, tables), ledger)


def read_ledger(spark: SparkSession, tables: str) -> DataFrame:
    return ledger_keys(_ledger(spark, tables)).select("kind", "entry", "rows", "first_shard")


def read_key_list(spark: SparkSession, tables: str) -> DataFrame:
    return key_list(read_table(spark, tables, "makers"), "name", "maker")


def price_bands(spark: SparkSession, tables: str) -> DataFrame:
    snap = read_snapshot(spark, table_path(tables, "snapshot_items"))
    price = C.parse_list_price(C.clean_text("list_price"))
    lo, hi = S.band_of(price)
    return snap.select("maker", lo.alias("lo"), hi.alias("hi")).groupBy("maker", "lo", "hi").agg(
        F.count(F.lit(1)).alias("products")
    )

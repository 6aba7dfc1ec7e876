"""Runs that build on earlier ones keep what they promise from run to run."""

from tanaban.functions.urls import without_page
from tanaban.plans import records, search, upkeep
from tanaban.schema import RAW
from tanaban.sources.snapshot import read_snapshot
from tanaban.sources.spool import decode_spool, read_spool_files
from tanaban.sources.tables import read_table, table_path
from tanaban.storage import noted_work_tables

from .conftest import rows


def by_jan(feed):
    return {r["jan"]: tuple(r) for r in feed.collect()}


def test_refresh_takes_each_barcode_from_one_side(spark, tables, tmp_path):
    spool = records.spool_text(spark, tables)
    snapshot = read_snapshot(spark, table_path(tables, "snapshot_items"))
    out = upkeep.refresh(spool, snapshot, str(tmp_path / "first"))
    got = by_jan(out["feed"])
    current = {r["jan"] for r in records._spool_keys(spark, tables).select("jan").distinct().collect()}
    new, old = by_jan(records.publish_run(spark, tables)), by_jan(records.clean_catalog(spark, tables))
    assert got == new | {jan: row for jan, row in old.items() if jan not in current}

    again = upkeep.refresh(spool, read_snapshot(spark, out["snapshot"]), str(tmp_path / "second"))
    assert by_jan(again["feed"]) == got


def test_resumed_run_is_complete(spark, tables, tmp_path):
    spool = records.spool_text(spark, tables)
    ledger, pages = (read_table(spark, tables, name) for name in ("ledger_entries", "listing_pages"))
    out = upkeep.resume_run(spool, ledger, pages, str(tmp_path / "first"))
    feed = by_jan(out["feed"])
    assert out["lines"].count() > spool.count()
    back = decode_spool(read_spool_files(spark, out["spool"] + "/*/*"))
    assert rows(back, "shard", "line_no", "line") == rows(out["lines"], "shard", "line_no", "line")

    longer = ledger.select("shard", "kind", "entry").unionByName(out["finished"])
    again = upkeep.resume_run(out["lines"], longer, pages, str(tmp_path / "second"))
    assert by_jan(again["feed"]) == feed

    everything = pages.selectExpr("shard", "'url' as kind", "url").withColumn("entry", without_page(pages["url"]))
    idle = upkeep.resume_run(spool, everything, pages, str(tmp_path / "idle"))
    assert by_jan(idle["feed"]) == by_jan(records.publish_run(spark, tables))


def test_refresh_writes_each_value_once(spark, tables):
    with noted_work_tables() as written:
        upkeep.refresh_catalog(spark, tables)
    numbered = next(path for path in written if "/positions/" in path)
    assert set(spark.read.parquet(numbered).columns) == {*RAW, "shard", "line_no", "_old", "_pid", "_local"}

"""Streams: a stopped and restarted stream gives the batch result, with no row twice."""

import os

from pyspark.sql import functions as F

from tanaban.operators import cards as K
from tanaban.plans.pages import extract
from tanaban.streaming.first_seen import first_seen
from tanaban.operators.spool import spool_rejects
from tests.test_cards import card, page


def _split(df, folder, parts, key):
    """Write `df` as `parts` files, arriving in `key` order."""
    bounds = df.approxQuantile(key, [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for i in range(parts):
        part = df
        if edges[i] is not None:
            part = part.where(F.col(key) > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col(key) <= edges[i + 1])
        part.coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


def _arrive(src, stage, names):
    for n in names:
        for f in os.listdir(os.path.join(stage, n)):
            if f.endswith(".parquet"):
                os.rename(os.path.join(stage, n, f), os.path.join(src, f"{n}-{f}"))


def test_first_seen_in_any_batches(spark, tables, tmp_path):
    pages = spark.read.parquet(f"{tables}/listing_pages.parquet")
    known = spark.read.parquet(f"{tables}/snapshot_items.parquet").select("jan")
    stage, src, out = str(tmp_path / "stage"), str(tmp_path / "src"), str(tmp_path / "out")
    os.makedirs(src)
    _split(pages, stage, 4, "page_id")
    _arrive(src, stage, ["part0"])
    first_seen(spark, src, pages.schema, known, out)
    _arrive(src, stage, ["part1", "part2", "part3"])
    first = first_seen(spark, src, pages.schema, known, out, max_files_per_trigger=1)
    assert first_seen(spark, src, pages.schema, known, out).count() == first.count()  # nothing new
    assert first.count() == first.select("jan").distinct().count()
    want = extract(K.card_fields(K.explode_cards(pages)), known)
    w = want.groupBy("jan").agg(F.min(F.struct("page_id", "pos")).alias("f")).select("f.page_id", "f.pos")
    at_once = first_seen(spark, src, pages.schema, known, str(tmp_path / "once"))
    assert at_once.exceptAll(first).count() == 0 and at_once.count() == first.count()
    assert first.select("page_id", "pos").exceptAll(w).count() == 0 and w.exceptAll(first.select("page_id", "pos")).count() == 0


def test_first_seen_keeps_the_first_of_many_cards(spark, tmp_path):
    """Barcodes on many pages of one batch, and Spark's own state for them: a call into Python for
    each barcode takes longer than reading its page."""
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    known = spark.createDataFrame([("4900000000003",)], "jan string")

    def arrive(pages):
        html = [(i, page("".join(card(n) for n in cards))) for i, cards in pages]
        df = spark.createDataFrame(html, "page_id long, html string")
        df.repartition(4).write.mode("append").parquet(src)
        got = first_seen(spark, src, df.schema, known, out).collect()
        return sorted((r["jan"][-2:], r["page_id"], r["pos"]) for r in got)

    first = [("01", 1, 1), ("02", 1, 0), ("04", 2, 0)]
    assert arrive([(i, [4, 1, 2, 1] if i > 1 else [2, 1, 3, 1]) for i in range(40, 0, -1)]) == first
    assert arrive([(i, [1, 5, 4, 5]) for i in range(60, 40, -1)]) == [*first, ("05", 41, 1)]
    state = spark.read.format("state-metadata").load(f"{out}/first_seen_checkpoint")
    assert {r["operatorName"] for r in state.select("operatorName").collect()} == {"dedupe"}

"""A long capture run in several sessions, each of which goes on from what the last one left."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tanaban.operators import cards as K
from tanaban.operators.dedup import first_per_key
from tanaban.operators.incremental import not_in
from tanaban.operators.ordering import with_position
from tanaban.operators.spool import record_line
from tanaban.plans.pages import snapshot_jans
from tanaban.sources.journal import Journal, finish, finished_keys
from tanaban.sources.spool import write_spool
from tanaban.sources.tables import read_table
from tanaban.storage import join_path, new_job_dir, new_run_name, stage

SPOOL = "spool"
FETCHED = ["fetched_at", "page_id"]


def _unfinished(rows: DataFrame, journal: Journal, key: str, kind: str) -> DataFrame:
    """The first row of each shard's `key`, in the order of fetching, unless it is finished."""
    order = [c for c in (*FETCHED, "pos") if c in rows.columns]
    done = finished_keys(journal, kind).select("shard", F.col("entry").alias(key))
    return first_per_key(rows, ["shard", key], order).join(done, ["shard", key], "left_anti")


def capture_session(pages: DataFrame, known_jans: DataFrame, root: str) -> DataFrame:
    """Capture `pages` (page_id, shard, url, fetched_at, html) into the spools under `root`.

    A page counts as skipped if its shard finished the same URL before, in this session or an
    earlier one. A logged-out page counts as nothing and stays to be done. Of the other pages,
    the orderable cards are captured whose barcode is neither among `known_jans` nor captured by
    the shard before; barcodes are compared as they stand on the cards. Spool lines, finished
    URLs and captured barcodes count together or, if the session is killed, not at all.
    Returns the pages `done` and `skipped` and the cards `captured` of each shard with pages."""
    spark = pages.sparkSession
    journal = Journal(spark, root)
    carry = ["shard", "fetched_at"]
    # each page is parsed once, for its notice and its cards
    found, notices = K.split_notices(stage(K.explode_cards(pages, carry=carry, with_notices=True), "session_pages"))
    lost = notices.where(K.logged_out(F.col("comment_text"))).select("page_id")
    answered = stage(pages.join(lost, "page_id", "left_anti").select("shard", "url", *FETCHED), "answered_pages")
    done = stage(_unfinished(answered, journal, "url", "url"), "done_pages")

    fields = K.card_fields(found, carry=carry).join(done.select("page_id"), "page_id", "left_semi")
    cards = not_in(K.orderable_records(fields), known_jans, "jan")
    lines = cards.select("shard", *FETCHED, "pos", "jan", record_line(cards).alias("line"))
    captured = stage(_unfinished(lines, journal, "jan", "jan"), "captured_cards")

    numbered = with_position(captured.drop("jan"), [*FETCHED, "pos"], "line_no", groups=["shard"])
    spool = write_spool(numbered, join_path(root, SPOOL), new_run_name())
    keys = [df.select("shard", F.lit(kind).alias("kind"), F.col(kind).alias("entry")) for df, kind in ((done, "url"), (captured, "jan"))]
    finish(journal, keys[0].unionByName(keys[1]), also={SPOOL: spool})

    steps = {"pages": pages, "answered": answered, "done": done, "captured": captured}
    counted = [df.select("shard", *[F.lit(int(step == name)).alias(name) for name in steps]) for step, df in steps.items()]
    totals = reduce(DataFrame.unionByName, counted).groupBy("shard").agg(*[F.sum(name).alias(name) for name in steps])
    return totals.select("shard", "done", (F.col("answered") - F.col("done")).alias("skipped"), "captured")


def capture_in_sessions(pages: DataFrame, known_jans: DataFrame, root: str, session: Column) -> DataFrame:
    """One `capture_session` after the other, for each value of `session` in ascending order."""
    pages = pages.withColumn("session", session)
    sessions = [r[0] for r in pages.select("session").distinct().orderBy("session").collect()]  # a row for each stop
    reports = [
        capture_session(pages.where(F.col("session") == s).drop("session"), known_jans, root).select(F.lit(s).alias("session"), "*") for s in sessions
    ]
    return reduce(DataFrame.unionByName, reports) if reports else pages.selectExpr("session", "shard", "0L as done", "0L as skipped", "0L as captured")


def capture_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """A capture run over all saved pages that is stopped every Monday and goes on from there."""
    monday = F.to_date(F.date_trunc("week", "fetched_at"))
    pages = read_table(spark, tables, "listing_pages")
    return capture_in_sessions(pages, snapshot_jans(spark, tables), new_job_dir(spark, "capture_sessions"), monday)

"""The first card of each barcode over all pages that ever arrive.

Which barcodes were seen is keyed state of the stream: it lies in RocksDB beside the tasks that
own the keys, with its changes in the checkpoint folder. A batch therefore touches the state of
its own barcodes only, however many there were before, and a restart finds the state of the
last finished batch.

Spark's `dropDuplicates` keeps that state and lets any row of a new barcode pass. So each batch
is first cut down to the first card of each of its barcodes, many barcodes at a time.

Many cards can share one barcode (an empty one, say). Repeats are dropped before the shuffle
too, so few of them meet in the task that owns the key.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tanaban.operators import cards as K
from tanaban.schema import RAW
from tanaban.storage import exists, join_path
from tanaban.streaming.pages import PAGE_ORDER, arriving_pages, new_records
from tanaban.streaming.sinks import run_available

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Groups that the barcodes of a batch are dealt to; one group at a time is in memory.
GROUPS = 4096


def _first_cards(cards: pa.Table) -> pa.Table:
    """The first card of each key."""
    cards = cards.sort_by([(c, "ascending") for c in PAGE_ORDER])
    places = pa.table({"key": cards["key"], "place": pa.array(range(cards.num_rows), pa.int64())})
    return cards.take(places.group_by("key", use_threads=False).aggregate([("place", "min")])["place_min"])


def _without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for cards in batches:
        yield from _first_cards(pa.Table.from_batches([cards])).to_batches()


@contextmanager
def _setting(spark: SparkSession, name: str, value: str):
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def first_seen(
    spark: SparkSession, source: str, schema, known_jans: DataFrame, out_root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Drain the pages that have arrived under `source` and append only the first card of each
    raw barcode ever seen, unless it is among `known_jans`; cards with a null barcode always
    pass. Pages arrive in `page_id` order. Calling it again with the same `out_root` goes on
    after the last finished batch. Returns all cards passed so far."""
    out = join_path(out_root, "first_seen")
    pages = arriving_pages(spark, source, schema, max_files_per_trigger)
    cards = new_records(K.explode_cards(pages), known_jans)
    # a missing barcode gets a key of its own
    key = F.when(F.col("jan").isNotNull(), F.concat(F.lit("="), "jan")).otherwise(F.concat_ws("-", *PAGE_ORDER))
    keyed = cards.withColumn("key", key)
    few = keyed.mapInArrow(_without_repeats, keyed.schema)
    firsts = few.groupBy(F.pmod(F.xxhash64("key"), F.lit(GROUPS))).applyInArrow(_first_cards, keyed.schema)
    with _setting(spark, STATE_STORE, ROCKSDB):
        query = (
            firsts.dropDuplicates(["key"])
            .select(*PAGE_ORDER, *RAW)
            .writeStream.format("parquet")
            .option("path", out)
            .option("checkpointLocation", join_path(out_root, "first_seen_checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
        run_available(query)
    passed = keyed.schema
    if not exists(spark, out):
        return spark.createDataFrame([], passed).select(*PAGE_ORDER, *RAW)
    return spark.read.schema(passed).parquet(out).select(*PAGE_ORDER, *RAW)

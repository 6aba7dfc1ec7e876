"""Streaming capture of saved listing pages.

`ingest_pages` turns arriving pages into raw product records with the same batch steps
as `plans.pages.extract` (one HTML parse per page, native field logic, anti-join
against known barcodes). Pages whose HTML cannot be parsed go to a quarantine folder
with the reason instead of failing the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tanaban.operators import cards as K
from tanaban.operators.incremental import not_in
from tanaban.schema import RAW
from tanaban.storage import join_path, stream_source_path
from tanaban.streaming.sinks import run_available, write_batch

PAGE_ORDER = ["page_id", "pos"]
#: Bytes of page files in one micro-batch.
BATCH_BYTES = 64 << 30


def arriving_pages(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None) -> DataFrame:
    """The stream of pages that arrive under `source`, in batches of bounded size."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.parquet(stream_source_path(spark, source)).select("page_id", "html")


def new_records(cards: DataFrame, known_jans: DataFrame) -> DataFrame:
    """Orderable, complete cards whose raw barcode is not known."""
    return not_in(K.orderable_records(K.card_fields(cards)), known_jans, "jan").select("page_id", "pos", *RAW)


def ingest_pages(
    spark: SparkSession,
    source: str,
    schema,
    known_jans: DataFrame,
    out_root: str,
    max_files_per_trigger: int | None = None,
) -> dict:
    """Drain the pages that have arrived under `source` into `out_root/records` (and
    broken pages into `out_root/rejects`); the checkpoint is `out_root/checkpoint`.

    Calling it again with the same `out_root` resumes after the last finished batch."""
    records_root = join_path(out_root, "records")
    rejects_root = join_path(out_root, "rejects")
    pages = arriving_pages(spark, source, schema, max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        cards = K.explode_cards(batch).persist()
        try:
            write_batch(new_records(cards, known_jans), records_root, batch_id)
            broken = cards.where(F.col("parse_error").isNotNull()).select(
                "page_id", F.col("parse_error").alias("reject_reason")
            )
            write_batch(broken, rejects_root, batch_id)
        finally:
            cards.unpersist()

    query = (
        pages.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", join_path(out_root, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return {"records": records_root, "rejects": rejects_root}

"""Streaming parse of worker spool files into records and a quarantine of bad lines.

Every line lands in exactly one of the two outputs; both are written per micro-batch,
so a replay after a crash neither loses nor doubles a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tanaban.operators.spool import parse_records, split_lines
from tanaban.sources.spool import decode_spool
from tanaban.storage import join_path, stream_source_path
from tanaban.streaming.sinks import run_available, write_batch

ORDER = ["shard", "line_no"]


def ingest_spool(
    spark: SparkSession, source: str, schema, out_root: str, max_files_per_trigger: int | None = None
) -> dict:
    """Drain arriving spool tables (shard, line_no, raw) into `records` and `rejects`."""
    records_root = join_path(out_root, "records")
    rejects_root = join_path(out_root, "rejects")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(stream_source_path(spark, source)).select("shard", "line_no", "raw")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        lines = decode_spool(batch).persist()
        try:
            write_batch(parse_records(lines, keep=ORDER), records_root, batch_id)
            rejected = split_lines(lines).where(F.col("reject_reason").isNotNull())
            write_batch(rejected.select(*ORDER, "line", "reject_reason"), rejects_root, batch_id)
        finally:
            lines.unpersist()

    query = (
        raw.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", join_path(out_root, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return {"records": records_root, "rejects": rejects_root}

"""How many different barcodes each maker and price band has had, over all runs.

Each run saves a sketch (HyperLogLog) of its barcodes per maker and band. Sketches of many runs
merge into that of all their rows together, so old records are never read again, and a run that
is added twice counts once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tanaban.operators.search import band_of
from tanaban.sources.journal import Journal

SUMMARIES = "barcode_summaries"
GROUP = ["maker", "lo", "hi"]
#: 2**14 registers: a standard error below 1 %, in 16 KB at most.
REGISTERS_LOG2 = 14


def save_summaries(rows: DataFrame, journal: Journal) -> None:
    """Save the sketches of one or more runs: `rows` (run, maker, price, jan). Rows without a
    barcode don't count; a missing maker is empty text; a price in no band has a band of nulls."""
    lo, hi = band_of(F.col("price"))
    counted = rows.where("jan is not null").select("run", F.coalesce("maker", F.lit("")).alias("maker"), lo.alias("lo"), hi.alias("hi"), "jan")
    part = journal.new_part(SUMMARIES)
    counted.groupBy("run", *GROUP).agg(F.hll_sketch_agg("jan", F.lit(REGISTERS_LOG2)).alias("sketch")).write.parquet(part)
    journal.commit({SUMMARIES: part})


def estimated_barcodes(journal: Journal) -> DataFrame:
    """Per maker and band the estimated number `jans` of barcodes in all runs saved so far."""
    parts = journal.parts(SUMMARIES)
    schema = "run string, maker string, lo long, hi long, sketch binary"
    saved = journal.spark.read.schema(schema).parquet(*parts) if parts else journal.spark.createDataFrame([], schema)
    return saved.groupBy(*GROUP).agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("jans"))

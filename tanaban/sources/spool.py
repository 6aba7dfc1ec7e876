"""Worker record files: cp932 lines, unquoted and comma-joined.

Reading keeps the bytes until a vectorised decoder drops undecodable sequences (Spark's
own charset decoding would substitute U+FFFD instead). Writing encodes to cp932 and
hands the bytes to the text writer unchanged, one folder per run, so the previous run's
spool stays in place as the backup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tanaban.functions.text import decode_line, encode_text
from tanaban.operators.ordering import with_position
from tanaban.operators.parallel import spread
from tanaban.operators.spool import record_line
from tanaban.schema import RAW
from tanaban.storage import join_path

SPOOL_ENCODING = "cp932"


def decode_spool(lines: DataFrame, raw: str = "raw", encoding: str = SPOOL_ENCODING) -> DataFrame:
    """Replace the byte column `raw` by the decoded, whitespace-stripped `line`."""
    cols = [c for c in lines.columns if c != raw]
    keys = [c for c in ("shard", "line_no") if c in cols]
    return spread(lines, *keys).select(*cols, decode_line(F.col(raw), encoding).alias("line"))


def read_spool_files(spark: SparkSession, path: str, shard_pattern: str = r"(?:output_|shard=)(\d+)[^/]*(?:/part-[^/]*)?$") -> DataFrame:
    """Read spool files as (shard, line_no, raw).

    `shard` comes from the file's name (`output_<n>`) or, as `write_spool` writes them, its
    folder's (`shard=<n>`). `line_no` is the 0-based line position within a
    shard over all runs, from the file's path, the split offset and the position inside the split."""
    df = spark.read.text(path).select(
        F.regexp_extract(F.col("_metadata.file_path"), shard_pattern, 1).try_cast("int").alias("shard"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").cast("binary").alias("raw"),
    )
    return with_position(df, ["_file", "_block", "_row"], "line_no", groups=["shard"]).select(
        "shard", "line_no", "raw"
    )


def spool_line_bytes(records: DataFrame, encoding: str = SPOOL_ENCODING) -> DataFrame:
    """Each record as its spool line and the encoded bytes (no line end); characters the
    charset cannot map are dropped."""
    keep = [c for c in records.columns if c not in RAW]
    line = record_line(records)
    return records.select(*keep, line.alias("line")).withColumn(
        "bytes", encode_text(F.col("line"), encoding)
    )


def write_spool(
    lines: DataFrame,
    root: str,
    run_id: str,
    line: str = "line",
    order=("shard", "line_no"),
    encoding: str = SPOOL_ENCODING,
) -> str:
    """Write lines as cp932 text files under `root/run=<run_id>/shard=<n>/`, in order.

    Each run is a new folder; earlier runs are left as they are."""
    out = join_path(root, f"run={run_id}")
    (
        lines.select("shard", *[c for c in order if c != "shard"], encode_text(F.col(line), encoding).cast("string").alias("value"))
        .repartitionByRange("shard", *[c for c in order if c != "shard"])
        .sortWithinPartitions(*order)
        .select("shard", "value")
        .write.mode("errorifexists")
        .partitionBy("shard")
        .option("lineSep", "\n")
        .text(out)
    )
    return out


def load_records(spark: SparkSession, path: str | None = None, encoding: str = SPOOL_ENCODING) -> DataFrame:
    """Records from wherever a run keeps them: no path gives an empty table with the raw
    schema; a `.csv` path is a key list (its first column); anything else is spool files,
    parsed into (shard, line_no, eleven raw fields, repaired)."""
    from tanaban.operators.spool import parse_records
    from tanaban.schema import RAW_SCHEMA
    from tanaban.sources.keys import read_key_list

    if path is None:
        return spark.createDataFrame([], RAW_SCHEMA)
    if path.endswith(".csv"):
        return read_key_list(spark, path, name="key", fmt="csv", encoding=encoding)
    return parse_records(decode_spool(read_spool_files(spark, path), encoding=encoding), keep=["shard", "line_no"])

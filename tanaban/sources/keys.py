"""Key lists (makers, collected URLs) and resume ledgers."""

from __future__ import annotations

import csv

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType


def key_list(df: DataFrame, column: str, name: str = "maker") -> DataFrame:
    """One key column, exactly as stored; null and empty keys are dropped."""
    return df.select(F.col(column).alias(name)).where(F.coalesce(F.col(name), F.lit("")) != "")


def first_csv_field(line) -> "F.Column":
    """The first field of a CSV line: a quoted field (quotes doubled inside) or the text
    up to the first comma."""
    raw = F.regexp_extract(line, '^("(?:[^"]|"")*"|[^,]*)', 1)
    quoted = raw.startswith('"')
    inner = F.substring(raw, F.lit(2), F.greatest(F.length(raw) - 2, F.lit(0)))
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(raw)


def read_key_list(
    spark: SparkSession, path: str, name: str = "maker", fmt: str = "parquet", encoding: str = "cp932"
) -> DataFrame:
    """The first column of a key list: a Parquet table, or CSV files with a header line in
    any Python codec (cp932 by default; Spark's CSV reader refuses legacy charsets)."""
    if fmt != "csv":
        df = spark.read.parquet(path)
        return key_list(df, df.columns[0], name)
    from tanaban.functions.text import decode_line
    from tanaban.operators.ordering import with_position

    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").cast("binary").alias("_raw"),
    )
    numbered = with_position(lines, ["_block", "_row"], "_line", groups=["_file"])
    body = numbered.where(F.col("_line") > 0).select(decode_line(F.col("_raw"), encoding, strip=False).alias("_text"))
    return key_list(body.select(first_csv_field(F.col("_text")).alias("_key")), "_key", name)


def _csv_cells(lines: pd.Series) -> pd.Series:
    return lines.map(lambda s: None if s is None else next(csv.reader([s]), []))


_cells = pandas_udf(_csv_cells, ArrayType(StringType()))


def read_ledger_csv(spark: SparkSession, path: str, name: str = "entry", encoding: str = "utf-8") -> DataFrame:
    """A headerless ledger CSV: every cell of every row, as one list of keys.

    Rows have varying numbers of cells (Spark's CSV reader fixes the width from the first
    line), so each line's bytes are decoded in `encoding` (UTF-8, or cp932 for exported
    state) and split into cells by Python's csv module."""
    from tanaban.functions.text import decode_line

    raw = F.col("value").cast("binary")
    lines = spark.read.text(path).select(decode_line(raw, encoding, strip=False).alias("_line"))
    cells = lines.select(F.explode(_cells(F.col("_line"))).alias(name))
    return cells.where(F.coalesce(F.col(name), F.lit("")) != "")


def ledger_keys(ledger: DataFrame) -> DataFrame:
    """Distinct (kind, entry) of a ledger table with the number of rows holding it and
    the smallest shard; null or empty entries are dropped."""
    return (
        ledger.where(F.coalesce(F.col("entry"), F.lit("")) != "")
        .groupBy("kind", "entry")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("shard").alias("first_shard"))
    )


def write_keys(keys: DataFrame, path: str, header: bool = False, partition_by=()) -> None:
    """Save a key list or ledger as CSV (appending), written exactly as given.

    Ledgers have no header, as `read_ledger_csv` expects; key lists have one."""
    writer = keys.write.partitionBy(*partition_by) if partition_by else keys.write
    (
        writer.mode("append")
        .option("header", header)
        .option("emptyValue", "")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )

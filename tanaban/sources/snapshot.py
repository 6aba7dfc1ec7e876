"""The raw snapshot: the previous run's merged records, before cleaning.

Each run writes a new folder `run=<run_id>`. The newest finished run, the last by name that
has Spark's `_SUCCESS` file, is the current one, so jobs still reading the previous snapshot
are never disturbed and a failed or unfinished write never becomes current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from tanaban.schema import RAW_SCHEMA
from tanaban.storage import exists, join_path, list_dirs

SNAPSHOT_SCHEMA = StructType([StructField("seq", LongType(), True), *RAW_SCHEMA.fields])


def write_snapshot(records: DataFrame, root: str, run_id: str) -> str:
    """Write records (seq plus the eleven raw fields) as a new run, which is then current."""
    out = join_path(root, f"run={run_id}")
    records.select(*SNAPSHOT_SCHEMA.fieldNames()).write.mode("errorifexists").option("compression", "zstd").parquet(out)
    return out


def current_snapshot_path(spark: SparkSession, root: str) -> str | None:
    runs = [name for name in list_dirs(spark, root) if name.startswith("run=")]
    for name in reversed(runs):
        if exists(spark, join_path(root, name, "_SUCCESS")):
            return join_path(root, name)
    return root if exists(spark, root) and not runs else None


def read_snapshot(spark: SparkSession, root: str, with_seq: bool = False) -> DataFrame:
    """The current snapshot under `root` (a snapshot folder or a plain Parquet table) with
    the declared all-text schema; empty with that schema when there is none."""
    schema = SNAPSHOT_SCHEMA if with_seq else RAW_SCHEMA
    path = current_snapshot_path(spark, root)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)

"""Saved listing pages: a Parquet table of (page_id, url, html), or a folder of HTML files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_pages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Pages as (page_id, url, html).

    `fmt="html"` reads every file under `path` as one page (UTF-8): the file path is the
    url and page_id is a 64-bit hash of it."""
    if fmt == "html":
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        return files.select(
            F.xxhash64("path").alias("page_id"),
            F.col("path").alias("url"),
            F.col("content").cast("string").alias("html"),
        )
    return spark.read.parquet(path)

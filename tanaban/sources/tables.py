"""Reading the catalogue tables from a folder of Parquet files (`<folder>/<name>.parquet`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tanaban.storage import join_path


def table_path(folder: str, name: str) -> str:
    return join_path(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))

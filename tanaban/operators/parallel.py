"""Dealing rows out before a Python-heavy step.

A table stored as one Parquet row group is read by one task, so a per-row Python step
(HTML parsing, legacy-charset decoding) runs on one core. Large inputs arrive in many splits
and need nothing. For small ones, the session setting `spark.tanaban.partitions` (or the
argument) says how many partitions to deal them out to; without it, plans stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

PARTITIONS_CONF = "spark.tanaban.partitions"


def spread(df: DataFrame, *keys: str, partitions: int | None = None) -> DataFrame:
    """Redistribute `df` to `partitions`, or to as many as the session asks for, if any.

    With `keys` (a unique, cheap key such as page_id) rows are hash-partitioned on them;
    without, round-robin, which Spark makes deterministic by sorting whole rows first, so
    keys are preferred for wide rows such as HTML pages."""
    partitions = partitions or int(df.sparkSession.conf.get(PARTITIONS_CONF, "0"))
    return df.repartition(partitions, *keys) if partitions else df

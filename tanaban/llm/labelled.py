"""Labelled rows to learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tanaban.llm.rows import remainder

#: Labels are learned from ids whose remainder by FOLDS is not HELD_OUT.
FOLDS, HELD_OUT = 3, 1


def training_labels(labels: DataFrame, label: str, most: int) -> DataFrame:
    """`_id` and `label` (0 or 1) of up to `most` training documents, the first by the hash
    of their id. Missing ids and labels are left out; repeated ids count once, with the
    larger label."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & (remainder(F.col("doc_id"), FOLDS) != HELD_OUT))
    each = known.groupBy(F.col("doc_id").alias("_id")).agg(F.max(label).cast("double").alias("label"))
    return each.orderBy(F.xxhash64("_id"), "_id").limit(most)


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """`_id`, `label` and `text` of the documents in `labels`, whose number is bounded."""
    return docs.select("doc_id", "text").join(F.broadcast(labels), F.col("doc_id") == F.col("_id")).select("_id", "label", "text")

"""From raw documents to token ids: filter, clean, deduplicate, decontaminate, encode.

Each stage takes all rows that the one before it kept and returns the columns of
`documents`; the last returns the token ids. `run` writes each stage's rows as a Parquet
table in the session's shared work folder and starts the next stage from it.

A stage's result reads the stage's work tables, so it must be written before the next stage
starts: that one removes them, unless its own input still reads them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tanaban.llm import decontaminate, line_dedup, pieces, quality_rules, simhash
from tanaban.sources.tables import read_table
from tanaban.storage import noted_work_tables, remove_own, stage


#: The columns that stages work on; all others pass through under a neutral name.
USED = ("doc_id", "text", "source")
#: Work tables that stages wrote in this process and that are still on disk.
_left: list[str] = []


def _remove_finished_work(docs: DataFrame) -> None:
    """Delete the work tables of earlier stages that `docs` doesn't read."""
    read = {folder for file in docs.inputFiles() for folder in file.split("/")}
    for path in [p for p in _left if p.rsplit("/", 1)[-1] not in read]:
        remove_own(docs.sparkSession, path)
        _left.remove(path)


def _applied(docs: DataFrame, operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The operator's rows with exactly the columns of `docs`, whatever those are called."""
    _remove_finished_work(docs)
    neutral = [c if c in USED else f"_in{i}" for i, c in enumerate(docs.columns)]
    with noted_work_tables() as written:
        result = operator(docs.toDF(*neutral))
    _left.extend(written)
    return result.select(neutral).toDF(*docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, unchanged."""
    return _applied(docs, lambda d: quality_rules.apply_rules(d).where("kept"))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that their source repeats on many pages."""
    return _applied(docs, line_dedup.drop_boilerplate)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    return _applied(docs, simhash.keep_one_of_each_group)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    benchmark = read_table(spark, folder, "benchmark")
    return _applied(docs, lambda d: decontaminate.find_benchmark(d, benchmark).where("not contaminated"))


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """`doc_id`, `n_tokens`, `ids`, and whether decoding them gives the text again."""
    _remove_finished_work(docs)
    coded = pieces.encode_and_decode(docs.select("doc_id", "text"))
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", same.alias("round_trip"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_boilerplate_lines),
    ("near-duplicate removal", keep_one_near_duplicate),
    ("benchmark decontamination", drop_contaminated),
    ("token encoding", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table `documents` of `folder`."""
    docs = read_table(spark, folder, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, folder), f"pipeline/{name.replace(' ', '_')}")
    _remove_finished_work(docs)
    return docs

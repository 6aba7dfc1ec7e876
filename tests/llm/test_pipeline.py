"""The stages from documents to token ids."""

from pathlib import Path

import corpus_pipeline
from tanaban.storage import work_root


def test_stages_on_documents(spark, small, documents):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    out = corpus_pipeline.run(spark, small)
    kept = {r["doc_id"] for r in out.collect()}
    assert 0.5 * len(documents) < len(kept) < len(documents)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, small).dtypes == docs.dtypes


def test_stages_on_odd_rows(spark, small, odd_docs, no_docs):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_docs, small).count() == 0, name
        got = stage(spark, odd_docs, small)
        assert got.count() <= odd_docs.count()
        if name != corpus_pipeline.STAGES[-1][0]:
            assert got.dtypes == odd_docs.dtypes
            before = {str(r) for r in odd_docs.drop("text").collect()}
            assert {str(r) for r in got.drop("text").collect()} <= before


def test_work_tables_go_with_their_stage(spark, small):
    """Only the results of stages stay on disk; stages can also be chained without writing."""
    before = set(work_tables(spark))
    corpus_pipeline.run(spark, small)
    left = set(work_tables(spark)) - before
    assert {t.split("/")[0] for t in left} == {"pipeline"} and len(left) == len(corpus_pipeline.STAGES)
    docs = spark.read.parquet(f"{small}/documents.parquet")
    for _, apply in corpus_pipeline.STAGES[:3]:
        docs = apply(spark, docs, small)
    assert docs.count() > 0


def work_tables(spark):
    """The work tables below the session's shared folder, as job/run or pipeline/stage/run."""
    root = Path(work_root(spark).removeprefix("file:")) / "staging"
    return [str(p.parent.relative_to(root)) for p in root.rglob("_SUCCESS")]

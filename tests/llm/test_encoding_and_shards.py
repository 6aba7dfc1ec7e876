"""Token ids against the sentencepiece library, shards against their promises."""

import hashlib
import zlib
from collections import Counter, defaultdict

from sentencepiece import SentencePieceProcessor

from tanaban.llm import pieces, shards


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_ids_equal_the_library(spark, small, documents, odd_docs, no_docs):
    library = SentencePieceProcessor(model_file=pieces.default_model())
    texts = {r["doc_id"]: r["text"] for r in documents}
    for r in pieces.document_pieces(spark, small).collect():
        ids = library.encode(texts[r["doc_id"]] or "")
        assert tuple(r)[1:] == (len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids)))
    for r in pieces.encode_and_decode(odd_docs).collect():
        assert r["ids"] == library.encode(r["text"] or "")
        assert r["decoded"] == library.decode(r["ids"])
    assert pieces.encode_and_decode(no_docs).count() == 0


def test_shards_have_equal_bytes(spark, documents):
    rows = [(i, r["text"][: 500 + i % 700], r["source"], r["lang"]) for i in range(20) for r in documents]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    got = shards.shard_by_metadata(docs, shards=7).collect()
    size, slots = Counter(), defaultdict(list)
    for r in got:
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert sorted(size) == list(range(7)) and len(got) == len(rows)
    assert max(size.values()) < 1.02 * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    text = {r[0]: r[1] for r in rows}
    assert {r["text_crc32"] for r in got} == {zlib.crc32(r[1].encode()) for r in rows} and text


def test_shards_of_odd_rows(spark, odd_docs, no_docs):
    got = shards.shard_by_metadata(odd_docs, shards=4).collect()
    assert len(got) == odd_docs.count()
    assert Counter(r["size"] for r in got) == Counter(16 + len((r["text"] or "").encode()) for r in odd_docs.collect())
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
    assert set(slots) <= set(range(4)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shards.shard_by_metadata(no_docs).count() == 0


def test_cuts_stand_in_the_plan(spark):
    cuts = shards._small_table(spark, "first int, cut long, target double", [(0, 2**40, 1.5), (7, 3, 2.0)])
    assert [tuple(r) for r in cuts.collect()] == [(0, 2**40, 1.5), (7, 3, 2.0)]
    assert "LocalTableScan" in cuts._jdf.queryExecution().executedPlan().toString()

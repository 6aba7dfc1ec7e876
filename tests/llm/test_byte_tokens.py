"""Ids of a byte-level vocabulary against the tiktoken library on whole texts."""

import hashlib
import random

import numpy as np

from tanaban.llm import byte_tokens as B


def library():
    with open(B.default_ranks(), "rb") as file:
        return B._encoding(file.read(), B.PATTERN)


def test_ids_equal_the_library(spark, small, documents):
    whole = library()
    texts = {r["doc_id"]: r["text"] or "" for r in documents}
    got = B.document_byte_tokens(spark, small).collect()
    assert len(got) == len(texts)
    for r in got:
        ids = whole.encode_ordinary(texts[r["doc_id"]])
        packed = b"".join(i.to_bytes(4, "little") for i in ids)
        assert tuple(r)[1:] == (len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest())


def test_odd_rows(spark, odd_docs, no_docs):
    whole = library()
    got = B.decode(B.encode(odd_docs)).collect()
    assert len(got) == odd_docs.count()
    for r in got:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert ids == whole.encode_ordinary(r["text"] or "") and r["n_tokens"] == len(ids)
        assert bytes(r["decoded"]) == (r["text"] or "").encode()
    assert B.decode(B.encode(no_docs)).count() == 0


def test_parts_are_encoded_as_the_whole():
    """Random strings of characters that the pattern treats apart, cut as often as possible."""
    whole, single = library(), B._encoding(open(B.default_ranks(), "rb").read(), "(?s).+")
    rng = random.Random(7)
    characters = list("ab'stre 19.,!?\n\t\r") + ["  ", "\u2003", "\u3000", "\xa0", "\x1c", "\x1f", "\x85", "\u200b"]
    characters += ["\xe9", "\u6771", "\u0663", "\U0001f600", "'ll"]
    for _ in range(3000):
        text = "".join(rng.choices(characters, k=rng.randrange(40)))
        parts = list(B.safe_parts(text, length=rng.randrange(1, 9), space=rng.randrange(2, 5)))
        assert "".join(p for p, _ in parts) == text
        ids = [i for part, one in parts for i in (single if one else whole).encode_ordinary(part)]
        assert ids == whole.encode_ordinary(text), text


def test_runs_of_white_space_too_long_for_the_pattern(spark):
    blank = " " * 2_000_000
    rows = [(1, blank), (2, f"word{blank}word"), (3, "\n" * 2_000_000 + "end")]
    for r in B.decode(B.encode(spark.createDataFrame(rows, "doc_id long, text string"))).collect():
        assert bytes(r["decoded"]) == r["text"].encode() and r["n_tokens"] > 0

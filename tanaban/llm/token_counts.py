"""Token counts of the sections of a document, from one encoding of the whole text.

Encoding sections one by one gives other tokens than a model sees. Here each document is
encoded once; the character spans of its tokens are joined with those of its sections. A
token that crosses a boundary belongs to one section by a stated rule, so the counts of the
sections add up to the document's.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tanaban.llm.rows import with_computed
from tanaban.sources.tables import read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Splits text before merging, as published with the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Which section gets a token that crosses a boundary: that of its first character, of its
#: last, or the one with most of its characters (the earlier of equals).
RULES = ("first", "last", "most")


def default_ranks() -> str:
    """The vocabulary in the folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def _counter(ranks_file: bytes, rule: str):
    def start():
        import base64

        import numpy as np
        import tiktoken

        pairs = (line.split() for line in ranks_file.splitlines() if line)
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in pairs}
        encoding = tiktoken.Encoding("sections", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        width = np.zeros(max(ranks.values()) + 1, np.int64)
        width[list(ranks.values())] = [len(piece) for piece in ranks]

        def one(text: str | None):
            if text is None:
                return 0, 0, []
            raw = np.frombuffer(text.encode(), np.uint8)
            char = np.cumsum((raw & 0xC0) != 0x80) - 1  # the character that each byte is part of
            starts = np.r_[0, char[raw == ord("\n")] + 1]
            ends = np.r_[starts[1:], len(text)]
            tokens = np.array(encoding.encode_ordinary(text), np.int64)
            after = np.cumsum(width[tokens])
            first, last = char[after - width[tokens]], char[after - 1]
            lo, hi = (np.searchsorted(starts, at, "right") - 1 for at in (first, last))
            section = (hi if rule == "last" else lo).copy()
            crossing = np.flatnonzero(lo != hi)
            if rule == "most":
                for i in crossing:
                    inside = [min(ends[s], last[i] + 1) - max(starts[s], first[i]) for s in range(lo[i], hi[i] + 1)]
                    section[i] = lo[i] + int(np.argmax(inside))
            counts = np.bincount(section, minlength=len(starts))
            return len(tokens), len(crossing), list(zip(starts.tolist(), ends.tolist(), counts.tolist(), strict=True))

        return lambda texts: list(zip(*map(one, texts), strict=True))

    return start


def attribute_tokens(docs: DataFrame, rule: str = "first", ranks_path: str | None = None) -> DataFrame:
    """`docs` with `n_tokens`, `n_crossing` (tokens that cross a boundary) and `sections`:
    for each line of the text, with its line break, the character span and token count.

    A null text has no sections, an empty one a single section without tokens."""
    if rule not in RULES:
        raise ValueError(f"rule is one of {', '.join(RULES)}")
    ranks_file = Path(ranks_path or default_ranks()).read_bytes()
    sections = "array<struct<start: int, end: int, n_tokens: int>>"
    return with_computed(docs, f"n_tokens long, n_crossing long, sections {sections}", _counter(ranks_file, rule))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """A row for each section of each row of `documents`; one with null section for null texts."""
    counted = attribute_tokens(read_table(spark, folder, "documents").select("doc_id", "text"))
    return counted.select(
        "doc_id", F.col("n_tokens").alias("doc_tokens"), "n_crossing", F.posexplode_outer("sections").alias("section", "s")
    ).select("doc_id", "section", "s.start", "s.end", "s.n_tokens", "doc_tokens", "n_crossing")

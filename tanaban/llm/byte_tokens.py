"""Token ids of a byte-level vocabulary, and the bytes that ids stand for.

The vocabulary is a local file of ranks, which the tiktoken library reads. Its split pattern
works by backtracking, and fails on very long texts or runs of white space. So long texts are
cut first, at places where the pattern always ends a match: where white space follows other
text. A very long run of white space is one match, less its last character if text follows;
it is encoded as such, past the pattern. Either way the ids are those of the whole text.

Ids are packed as little-endian unsigned 32-bit integers, as training loaders map them into
memory. Decoding gives bytes, as an id may stand for a part of a character.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tanaban.llm.rows import with_computed
from tanaban.sources.tables import read_table

#: What the vocabulary's merges were learned within: words, numbers, symbols, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The characters with Unicode's property White_Space, as `\s` means them in the pattern.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Characters from which on a text is cut, and a run of white space goes past the pattern.
LONG_TEXT = 100_000
LONG_SPACE = 10_000


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def safe_parts(text: str, length: int = LONG_TEXT, space: int = LONG_SPACE) -> Iterator[tuple[str, bool]]:
    """`text` in parts that can be encoded apart from each other, and whether a part is a
    single match of the split pattern. Parts have about `length` characters, unless there
    is no white space to cut at."""
    import re

    cut = re.compile(f"(?<=[^{SPACE}])[{SPACE}]")
    run = re.compile(f"[{SPACE}]{{{space},}}")
    start = 0
    while start < len(text):
        found = cut.search(text, start + length)
        end = found.start() if found else len(text)
        for blank in run.finditer(text, start, end):
            last = blank.end() - (blank.end() < end)
            yield text[start : blank.start()], False
            yield text[blank.start() : last], True
            start = last
        yield text[start:end], False
        start = end


def _encoding(ranks: bytes, pattern: str):
    import base64

    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})


def encode(docs: DataFrame, ranks_path: str | None = None, drop: tuple[str, ...] = ()) -> DataFrame:
    """`docs` with `n_tokens` and `ids` (binary, four bytes an id) of the column `text`.

    Null and empty texts have no ids. Texts of any length are encoded whole; repeated rows
    stay, each with its ids, and an empty table stays empty. Columns in `drop` are left out.
    The rank file is read where the job is started and travels with the tasks."""
    ranks = Path(ranks_path or default_ranks()).read_bytes()

    def start():
        import numpy as np

        by_pattern, whole = _encoding(ranks, PATTERN), _encoding(ranks, "(?s).+")

        def packed(text: str | None) -> bytes:
            parts = (
                (whole if single else by_pattern).encode_to_numpy(part, disallowed_special=())
                for part, single in safe_parts(text or "")
            )
            return b"".join(np.asarray(ids, "<u4").tobytes() for ids in parts)

        def code(texts: list[str | None]):
            ids = list(map(packed, texts))
            return [len(i) // 4 for i in ids], ids

        return code

    return with_computed(docs, "n_tokens long, ids binary", start, drop=drop)


def decode(coded: DataFrame, ranks_path: str | None = None, drop: tuple[str, ...] = ()) -> DataFrame:
    """`coded` with `decoded`, the bytes that its column `ids` stands for; null as no ids."""
    ranks = Path(ranks_path or default_ranks()).read_bytes()

    def start():
        import numpy as np

        encoding = _encoding(ranks, PATTERN)

        def code(packed: list[bytes | None]):
            return ([encoding.decode_bytes(np.frombuffer(ids or b"", "<u4").tolist()) for ids in packed],)

        return code

    return with_computed(coded, "decoded binary", start, inputs=["ids"], drop=drop)


def document_byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of the ids of each row of `documents`, and of the decoded bytes."""
    coded = encode(read_table(spark, folder, "documents").select("doc_id", "text"), drop=("text",))
    return decode(coded).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )

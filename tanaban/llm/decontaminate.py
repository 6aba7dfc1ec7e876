"""Finds benchmark questions and answers in documents.

Texts are normalised to lower-case words of ASCII letters, ASCII digits and non-ASCII
characters. Every run of WINDOW consecutive words of a benchmark item (or the whole item,
if it is shorter) is a pattern of one Aho-Corasick automaton, which scans each document
once. Matches are reported as word positions and as character offsets into the original.

The automaton holds MAX_PATTERNS patterns at most. A larger benchmark is searched in
several passes, each with the next block of patterns, so results do not depend on its size.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tanaban.llm.rows import with_computed, without
from tanaban.sources.tables import read_table
from tanaban.storage import stage

WINDOW = 10
MAX_PATTERNS = 20_000

#: ASCII characters that separate words once A-Z are lower case.
SEPARATORS = bytes(c for c in range(128) if not (48 <= c <= 57 or 97 <= c <= 122))
_SPACED = bytes.maketrans(SEPARATORS, b" " * len(SEPARATORS))
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_HITS = "array<struct<first: int, last: int, start: int, end: int, item: string>>"


def words_of(text: str | None) -> list[str]:
    return (text or "").encode().lower().translate(_SPACED).decode().split(" ") if text else []


def _pattern_blocks(benchmark: DataFrame, window: int, most: int) -> Iterator[dict[str, list]]:
    """Blocks of patterns, each with its number of words and the ids of its items."""
    block: dict[str, list] = {}
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        words = [w for w in words_of(row["text"]) if w]
        for i in range(max(1, len(words) - window + 1) if words else 0):
            run = words[i : i + window]
            found = block.setdefault(f" {' '.join(run)} ", [len(run), []])
            if row["item_id"] not in found[1]:
                found[1].append(row["item_id"])
            if len(block) >= most:
                yield block
                block = {}
    yield block


def _scanner(patterns: dict[str, list]):
    def start():
        import re

        import ahocorasick

        automaton = ahocorasick.Automaton()
        for pattern, value in patterns.items():
            automaton.add_word(pattern, value)
        automaton.make_automaton()
        word = re.compile(_WORD)

        def scan(text: str | None) -> tuple[int, list[tuple]]:
            words = (text or "").encode().lower().translate(_SPACED).split()
            if not words or not patterns:
                return len(words), []
            line = b" ".join([b"", *words, b""]).decode()
            spans: list[list] = []
            latest: dict[str | None, list] = {}
            seen, at = 0, 0
            for end, (length, items) in automaton.iter(line):
                seen, at = seen + line.count(" ", at, end), end
                first, last = seen - length, seen - 1
                for item in items:
                    span = latest.get(item)
                    if span and first <= span[1] + 1:
                        span[:2] = min(first, span[0]), max(last, span[1])
                    else:
                        latest[item] = span = [first, last, item]
                        spans.append(span)
            if not spans:
                return len(words), []
            offsets = [m.span() for m in word.finditer(text)]
            return len(words), [(a, b, offsets[a][0], offsets[b][1], item) for a, b, item in spans]

        return lambda texts: list(zip(*map(scan, texts), strict=True))

    return start


def _covered(hits: Column) -> Column:
    """Number of distinct words inside the hits."""
    ordered = F.array_sort(F.transform(hits, lambda h: F.struct(h["first"].alias("first"), h["last"].alias("last"))))
    return F.aggregate(
        ordered,
        F.struct(F.lit(0).alias("n"), F.lit(-1).alias("end")),
        lambda a, h: F.struct(
            (a["n"] + F.greatest(F.lit(0), h["last"] - F.greatest(a["end"], h["first"] - 1))).alias("n"),
            F.greatest(a["end"], h["last"]).alias("end"),
        ),
        lambda a: a["n"].cast("long"),
    )


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, max_patterns: int = MAX_PATTERNS) -> DataFrame:
    """`docs` with `n_words`, `n_hit` (words inside matches), `items` (ids of the items
    found, sorted as strings), `hits` (first and last word, character start and end, item)
    and `contaminated`.

    Null, empty and blank texts have no words and no hits; benchmark rows without words are
    ignored; an item without an id marks words but is not listed; repeated rows on either
    side change nothing. An empty benchmark leaves every document clean."""
    found = without(docs, ["n_words", "n_hit", "items", "hits", "contaminated", "_before"])
    found = found.withColumn("_before", F.array().cast(_HITS))
    for i, patterns in enumerate(_pattern_blocks(benchmark, window, max_patterns)):
        if i:
            if not patterns:
                break
            found = stage(found, "decontaminate")  # one automaton in memory at a time
        found = with_computed(found, f"n_words long, hits {_HITS}", _scanner(patterns))
        found = found.withColumn("_before", F.concat("_before", "hits"))
    found = found.withColumn("hits", F.col("_before")).drop("_before")
    ids = F.array_sort(F.array_distinct(F.filter(F.transform("hits", lambda h: h["item"]), lambda x: x.isNotNull())))
    return found.withColumns({"n_hit": _covered(F.col("hits")), "items": ids, "contaminated": F.size("hits") > 0})


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in each row of `documents`."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_benchmark(docs, read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        F.transform("hits", lambda h: F.struct(h["start"], h["end"], h["item"])).alias("spans"),
    )

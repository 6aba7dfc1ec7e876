"""Quality rules: word statistics of each document and line frequency across a site.

A document is rejected if it is short or repeats itself (the base rules), or if it is
depleted: once the lines that many documents of its site share are taken away, too little
of it is left.

A passage is shared from a fixed number of documents on, however large the site; only short
lines, which documents have in common by chance, must also be on a share of the site. So the
number of shared lines grows with the site, and lines are looked up by a join, not in a list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tanaban.llm.rows import with_computed, without
from tanaban.sources.tables import read_table
from tanaban.storage import stage

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A line is frequent on a site from MIN_DOCS documents on; one of fewer than LONG_LINE words
#: only if more than the share MAX_SHARE of the site's documents have it.
MIN_DOCS, MAX_SHARE, LONG_LINE = 10, 0.1, 10
#: A document with a smaller share of its words outside frequent lines is depleted.
MIN_OWN_SHARE = 0.3

STATS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
#: Hash of the text, and its distinct lines: hash, words, and how often the text has them.
LINES = "_text_key long, _line_keys array<long>, _line_words array<int>, _line_times array<int>"


def _text_stats():
    from collections import Counter

    import numpy as np
    from xxhash import xxh64_intdigest

    window = 3

    def key(raw: bytes) -> int:
        n = xxh64_intdigest(raw)
        return n - (1 << 64) if n >> 63 else n

    def repeated(words: list[bytes]) -> int:
        """Words inside three-word windows that occur at least twice."""
        n = len(words) - window + 1
        if n < 2:
            return 0
        codes: dict[bytes, int] = {}
        code = np.fromiter((codes.setdefault(w, len(codes)) for w in words), np.int64, len(words))
        if len(codes) == len(words):
            return 0
        run = code[:n]
        for i in range(1, window):
            run = np.unique(run, return_inverse=True)[1] * len(codes) + code[i : i + n]
        _, which, times = np.unique(run, return_inverse=True, return_counts=True)
        again = times[which] > 1
        inside = np.zeros(len(words), bool)
        for i in range(window):
            inside[i : i + n] |= again
        return int(inside.sum())

    def one(text: str | None) -> tuple:
        raw = (text or "").encode()
        words = raw.split()  # bytes split at the six ASCII white-space characters only
        chars = len(raw.translate(None, b" \t\n\v\f\r").decode())
        lines = [x for x in raw.split(b"\n") if x.strip()]
        symbols = len(raw) - len(raw.translate(None, b"#*$%&|<>"))
        # lines are compared in lower case with white space collapsed
        folded = Counter(b" ".join(x.split()) for x in raw.decode().lower().encode().split(b"\n"))
        del folded[b""]
        return (
            len(words), chars, symbols, len(lines) - len(set(lines)), repeated(words),
            key(raw), [key(x) for x in folded], [x.count(b" ") + 1 for x in folded], list(folded.values()),
        )

    return lambda texts: list(zip(*map(one, texts), strict=True))


def _shared_words(rows: DataFrame, min_docs: int, max_share: float, long_line: int) -> DataFrame:
    """`_doc_row`, `_shared`: the words that each row has in frequent lines of its `_site`.

    Copies of one text count as one document, and the text with the smallest hash keeps the
    line, so no passage vanishes from a site altogether."""
    each = F.explode(F.arrays_zip("_line_keys", "_line_words", "_line_times")).alias("l")
    lines = rows.select("_doc_row", "_site", "_text_key", each).select(
        "_doc_row", "_site", "_text_key", F.col("l._line_keys").alias("line"), F.col("l._line_words").alias("words"), F.col("l._line_times").alias("times")
    )
    # distinct first, then counted: both steps combine before they shuffle
    counts = (
        lines.select("_site", "_text_key", "line", "words").distinct()
        .groupBy("_site", "line", "words").agg(F.count(F.lit(1)).alias("n"), F.min("_text_key").alias("owner"))
        .where(F.col("n") >= min_docs)
    )
    totals = rows.select("_site", "_text_key").distinct().groupBy(F.col("_site").alias("_of")).agg(F.count(F.lit(1)).alias("total"))
    frequent = stage(
        counts.join(totals, F.col("_site").eqNullSafe(F.col("_of")))
        .where((F.col("words") >= long_line) | (F.col("n") > max_share * F.col("total")))
        .select(F.col("_site").alias("_of"), F.col("line").alias("_line"), "owner"),
        "frequent_lines",
    )
    same = F.col("_site").eqNullSafe(F.col("_of")) & (F.col("line") == F.col("_line")) & (F.col("_text_key") != F.col("owner"))
    return lines.join(frequent, same).groupBy(F.col("_doc_row").alias("_of_row")).agg(F.sum(F.col("words") * F.col("times")).alias("_shared"))


def apply_rules(
    docs: DataFrame,
    site: str = "source",
    min_docs: int = MIN_DOCS,
    max_share: float = MAX_SHARE,
    min_own_share: float = MIN_OWN_SHARE,
    long_line: int = LONG_LINE,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Every row of `docs` with its word statistics, `base_failed` and `kept`.

    Null and empty texts have no words and fail the base rules. Repeated rows each get the
    same verdict. A null site is a site of its own. An empty table gives an empty one.
    Columns in `drop` are read but not returned."""
    internal = ["_doc_row", "_site", "_of_row", "_shared", "n_shared_words"]
    rows = without(docs, internal).withColumns({"_doc_row": F.monotonically_increasing_id(), "_site": F.col(f"`{site}`").cast("string")})
    stats = stage(with_computed(rows, f"{STATS}, {LINES}", _text_stats, drop=drop), "document_lines")
    shared = _shared_words(stats, min_docs, max_share, long_line)
    stats = stats.drop("_site", *[x.split()[0] for x in LINES.split(", ")])
    # the same join at every size, so that the disk it takes is in proportion to the input
    stats = stats.join(shared.hint("shuffle_hash"), F.col("_doc_row") == F.col("_of_row"), "left")
    stats = stats.withColumn("n_shared_words", F.coalesce("_shared", F.lit(0)).cast("long")).drop("_doc_row", "_of_row", "_shared")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    own = F.col("n_words") - F.col("n_shared_words")
    return stats.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (own >= min_own_share * F.col("n_words"))
    )


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict for each row of `documents`."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return apply_rules(docs, drop=["text"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_shared_words"
    )

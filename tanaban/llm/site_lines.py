"""Lines that many documents of one site share, found with DataFrame functions only.

Copies of one text count as one document, so that a mirrored page does not turn its own
content into boilerplate. Of the rows that share a frequent line, one (the owner) keeps it, so
no text vanishes from a site altogether: of the text with the smallest hash, the copy with the
smallest id, and of repeated ids the first row. The documents are written as a work table with
row numbers, as only those tell repeated rows apart whenever the table is read.

The result has one row for each site. Its list is bounded: if a site's documents have L
distinct lines on average, at most L / max_share lines can be in more than a share
`max_share` of them. It is written as a work table, so the optimiser knows its size and
broadcasts it only below the session's threshold; beyond, the join shuffles.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tanaban.llm.rows import without
from tanaban.storage import stage

Normal = Callable[[Column], Column]


def trimmed(line: Column) -> Column:
    """The line without surrounding white space."""
    return F.trim(F.translate(line, "\t\r", "  "))


def frequent_lines(docs: DataFrame, site: str, max_share: float, min_docs: int, normal: Normal) -> DataFrame:
    """`_site`, `_frequent`: array of (line hash, owner's `_page_row`) of the lines that at least
    `min_docs` and more than a share `max_share` of the site's distinct texts contain.

    `docs` has the row number `_page_row` and the text's hash `_page_text`."""
    keys = F.transform(F.filter(F.transform(F.split("text", "\n"), normal), lambda x: x != ""), lambda x: F.xxhash64(x))
    pages = docs.where(F.col("text").isNotNull()).withColumn("_site", F.col(f"`{site}`").cast("string"))
    lines = pages.select(
        "_site",
        "_page_text",
        # the null entry stands for the page itself: its count is the site's total
        F.explode(F.concat(F.array_distinct(keys), F.array(F.lit(None).cast("long")))).alias("_line"),
    )
    # distinct first, then counted: both steps combine before they shuffle, so a line on a
    # third of all pages reaches the last step as one partial count from each task
    counts = stage(
        lines.distinct().groupBy("_site", "_line").agg(F.count(F.lit(1)).alias("n"), F.min("_page_text").alias("_first"))
        .where((F.col("n") >= min_docs) | F.col("_line").isNull()),
        "line_counts",
    )
    totals = counts.where(F.col("_line").isNull()).select(F.col("_site").alias("_of"), F.col("n").alias("total"))
    over = (
        counts.where(F.col("_line").isNotNull()).join(totals, F.col("_site").eqNullSafe(F.col("_of")))
        .where(F.col("n") > max_share * F.col("total"))
        .select("_site", "_line", "_first")
    )
    copies = pages.groupBy(F.col("_site").alias("_of"), "_page_text").agg(F.min(F.struct("doc_id", "_page_row"))["_page_row"].alias("owner"))
    owned = over.join(copies, F.col("_site").eqNullSafe(F.col("_of")) & (F.col("_first") == F.col("_page_text")))
    return stage(
        owned.groupBy("_site").agg(F.collect_list(F.struct(F.col("_line").alias("line"), "owner")).alias("_frequent")),
        "frequent_lines",
    )


def split_by_frequency(
    docs: DataFrame, site: str, max_share: float, min_docs: int, normal: Normal
) -> DataFrame:
    """`docs` with `_own` and `_shared`: arrays of the lines the document keeps and loses.

    Both are null for a null text. Blank lines are always kept."""
    plain = without(docs, ["_site", "_frequent", "_own", "_shared", "_page_row", "_page_text"])
    numbered = stage(plain.withColumns({"_page_row": F.monotonically_increasing_id(), "_page_text": F.xxhash64("text")}), "numbered_pages")
    frequent = frequent_lines(numbered, site, max_share, min_docs, normal)
    joined = numbered.join(frequent, numbered[f"`{site}`"].cast("string").eqNullSafe(frequent["_site"]), "left")

    def lost(line: Column) -> Column:
        key = F.xxhash64(normal(line))
        return F.exists("_frequent", lambda f: (f["line"] == key) & (f["owner"] != F.col("_page_row")))

    lines = F.split("text", "\n")
    known = F.col("_frequent").isNotNull()
    return joined.withColumns(
        {
            "_own": F.when(known, F.filter(lines, lambda x: ~lost(x))).otherwise(lines),
            "_shared": F.when(known, F.filter(lines, lost)).otherwise(F.when(lines.isNotNull(), F.array().cast("array<string>"))),
        }
    ).drop("_site", "_frequent", "_page_row", "_page_text")

"""Line deduplication by site-relative frequency, with DataFrame functions only.

For each line, the share of its site's pages that contain it decides: lines beyond the
boilerplate ratio (menus, notices, footers) are dropped, however large or small the site.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tanaban.llm.rows import without
from tanaban.llm.site_lines import split_by_frequency, trimmed
from tanaban.sources.tables import read_table

#: A line on more than this share of a site's pages is boilerplate. MIN_PAGES only keeps a
#: single page's own lines from counting as such on sites of a few pages.
MAX_RATIO, MIN_PAGES = 0.05, 2


def drop_boilerplate(
    docs: DataFrame, site: str = "source", max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES
) -> DataFrame:
    """`docs` with `text` less its boilerplate lines, and `n_dropped_lines`.

    Copies of one text count as one page, and one row of each site keeps each line, also
    where rows or ids (`doc_id`) repeat. Null texts stay null with 0 dropped lines; blank
    lines stay; a null site is a site of its own; an empty table gives an empty one."""
    split = split_by_frequency(docs, site, max_ratio, min_pages, trimmed)
    split = without(split, ["n_dropped_lines"])
    return split.select(
        *[F.array_join("_own", "\n").alias(c) if c.lower() == "text" else F.col(f"`{c}`") for c in split.columns if c not in ("_own", "_shared")],
        F.greatest(F.size("_shared"), F.lit(0)).cast("long").alias("n_dropped_lines"),
    )


def document_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each row of `documents` with its text less the boilerplate of its source."""
    return drop_boilerplate(read_table(spark, folder, "documents").select("doc_id", "source", "text"))

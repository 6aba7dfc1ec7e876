"""Search URLs: build them from probes, point them at a page, tell result lists from error
pages, and reduce landed URLs to a canonical form for comparison."""

from __future__ import annotations

from urllib.parse import parse_qsl, quote_plus, unquote

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from tanaban.site import SEARCH_PATH

# Substrings of landed URLs that mean an error page or a product detail page.
NOT_RESULT_MARKERS = ["search_error", "tryangle/search_detail"]

SEARCH_MARKER = "filtering_search?"


def is_result_url(url: Column) -> Column:
    """True unless the URL contains an error or detail-page marker (case-sensitive)."""
    ok = F.lit(True)
    for m in NOT_RESULT_MARKERS:
        ok = ok & ~url.contains(m)
    return ok


def without_page(url: Column) -> Column:
    """The URL less its `page=` parameter (key exactly 'page', after '?' or '&') and its '&'."""
    return F.regexp_replace(url, "(?<=[?&])page=[^&]*(&|$)", "")


def page_url_parts(url: Column) -> Column:
    """struct(head, tail) such that head + 'page=<n>&' + tail is the URL of page n.

    Removes an existing `page=` parameter and splits right after 'filtering_search?'. Null when the URL has no
    'filtering_search?'."""
    stripped = without_page(url)
    at = F.instr(stripped, SEARCH_MARKER)
    cut = at + len(SEARCH_MARKER) - 1
    return F.when(
        at > 0,
        F.struct(F.substring(stripped, F.lit(1), cut).alias("head"), F.substr(stripped, cut + 1).alias("tail")),
    )


def page_url(parts: Column, page: Column) -> Column:
    """The URL of result page `page` from `page_url_parts`."""
    return F.concat(parts["head"], F.lit("page="), page.cast("string"), F.lit("&"), parts["tail"])


def with_page(url: Column, page: Column) -> Column:
    """Point a search URL at result page `page` (null without 'filtering_search?')."""
    return page_url(page_url_parts(url), page)


def search_url(origin: str, maker: Column, lo: Column, hi: Column, part_char: Column, kana: Column) -> Column:
    """The site's search URL for a probe; values are inserted as text, unescaped.

    Shapes, by the first missing field: no band (maker only); no character (maker and
    band); no kana (maker, character, band); otherwise the keyword search."""
    base = F.lit(origin + SEARCH_PATH)

    def s(c: Column) -> Column:
        return F.coalesce(c.cast("string"), F.lit(""))

    band = F.concat(F.lit("base_price_over="), s(lo), F.lit("&base_price_under="), s(hi))
    return (
        F.when(lo.isNull(), F.concat(base, F.lit("maker_name="), s(maker)))
        .when(part_char.isNull(), F.concat(base, F.lit("maker_name="), s(maker), F.lit("&"), band))
        .when(
            kana.isNull(),
            F.concat(base, F.lit("maker_name="), s(maker), F.lit("&part_number="), s(part_char), F.lit("&"), band),
        )
        .otherwise(
            F.concat(
                base,
                F.lit("part_number="), s(part_char),
                F.lit("&maker_name="), s(maker),
                F.lit("&haiban=1&"), band,
                F.lit("&keyword="), s(kana),
                F.lit("&keyword_pattern=2"),
            )
        )
    )


def canonical_url(url: str) -> str:
    """Canonical form of one URL (the Python helper behind `normalize_url`).

    Drops the fragment; keeps the first non-blank value of each key, decoded twice
    (the second time escapes only); sorts by key and re-encodes with '+' for spaces.
    The '?' is always written."""
    base, _, query = url.split("#", 1)[0].partition("?")
    first: dict[str, str] = {}
    for key, value in parse_qsl(query, keep_blank_values=False):
        first.setdefault(key, value)
    fields = [
        f"{quote_plus(k, safe='')}={quote_plus(unquote(v), safe='')}" for k, v in sorted(first.items())
    ]
    return base + "?" + "&".join(fields)


@pandas_udf(StringType())
def _canonical_udf(urls: pd.Series) -> pd.Series:
    return urls.map(lambda u: None if u is None else canonical_url(u))


# evaluated once where written (Catalyst must not copy it into pushed-down filters)
_canonical = _canonical_udf.asNondeterministic()


def normalize_url(url: Column) -> Column:
    """Canonical URL, so parameter order, blank parameters and fragments do not matter."""
    return _canonical(url)

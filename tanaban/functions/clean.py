"""Field rules that turn raw record text into feed values.

All rules are native Spark expressions except NFKC (see `text.nfkc`). They are written
for ANSI mode: casts go through `try_cast`-style guards and never throw on bad text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tanaban.functions.text import nfkc

IDEOGRAPHIC_SPACE = "　"

# Unicode whitespace as Python's str.strip sees it: Java's \s under (?U) plus the
# information separators U+001C..U+001F.
_WS = "[\\s\\x1c-\\x1f]"

# List-price texts that stand for an open or missing price (after commas are removed).
OPEN_PRICE_TEXTS = [" ", IDEOGRAPHIC_SPACE, "ー", "-", "－"]
OPEN_PRICE = 999999
UNKNOWN_COST = "-1"
BACKORDER_STOCK = 999

MADE_TO_ORDER_WORD = "受注生産"
BACKORDER_WORD = "取寄品"

# Image paths that the site uses as placeholders, relative to the origin.
PLACEHOLDER_IMAGES = ["/tryangle/shohin/gazo/.jpg", "/tryangle/shohin/gazo/0.jpg"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(_col(c), f"(?U)^{_WS}+|{_WS}+\\z", "")


def first_digits(c) -> Column:
    """First run of ASCII digits, or the empty string."""
    return F.regexp_extract(_col(c), "([0-9]+)", 1)


def digits_to_long(digits: Column) -> Column:
    """Digit text to bigint; empty or out of range gives null instead of an error."""
    return digits.try_cast("long")


def clean_text(c) -> Column:
    """Null becomes empty, LF becomes U+3000, CR is removed."""
    return F.translate(F.coalesce(_col(c), F.lit("")), "\n\r", IDEOGRAPHIC_SPACE)


def normalize_jan(c) -> Column:
    """Drop ASCII and ideographic spaces, take the first digit run, left-pad to 13 digits.

    Longer runs are kept whole (Spark's lpad would cut them)."""
    d = first_digits(F.regexp_replace(_col(c), "[ 　]", ""))
    return F.when(F.length(d) >= 13, d).otherwise(F.lpad(d, 13, "0"))


def normalize_name(c) -> Column:
    """Drop one trailing U+3000, then one trailing space; unify the full-width hyphen;
    strip leading whitespace."""
    s = F.regexp_replace(_col(c), "　\\z", "")
    s = F.regexp_replace(s, " \\z", "")
    s = F.translate(s, "－", "-")
    return F.regexp_replace(s, f"(?U)^{_WS}+", "")


def parse_list_price(c) -> Column:
    """List price as bigint: 999999 for open or missing prices, else the first digit run,
    else null."""
    s = F.regexp_replace(_col(c), ",", "")
    is_open = (
        (s == "")
        | (s == "0")
        | s.contains("OPEN")
        | s.isin(*OPEN_PRICE_TEXTS)
    )
    return F.when(is_open, F.lit(OPEN_PRICE).cast("long")).otherwise(
        digits_to_long(first_digits(s))
    )


def parse_cost(c) -> Column:
    """Cost text without commas; exactly '-' means unknown and becomes '-1'."""
    s = F.regexp_replace(_col(c), ",", "")
    return F.when(s == "-", F.lit(UNKNOWN_COST)).otherwise(s)


def is_made_to_order(name) -> Column:
    return _col(name).contains(MADE_TO_ORDER_WORD)


def is_backorder(stock) -> Column:
    return _col(stock) == BACKORDER_WORD


def is_lot_only(order_unit) -> Column:
    """The first ASCII digit run of the order unit is at least 2 (0 when there is none).

    Compared as text so that arbitrarily long runs never overflow."""
    d = F.regexp_replace(first_digits(order_unit), "^0+", "")
    return (F.length(d) > 1) | ((F.length(d) == 1) & (d >= F.lit("2")))


def parse_stock(stock) -> Column:
    """Quantity: NFKC, then the first ASCII digit run, else 0. Commas are not removed.

    A number beyond bigint is null."""
    digits = F.coalesce(first_digits(nfkc(_col(stock))), F.lit(""))
    return digits_to_long(F.when(digits == "", F.lit("0")).otherwise(digits))


def sellable_stock(qty, backorder, lot_only, made_to_order) -> Column:
    return F.when(
        _col(backorder) | _col(lot_only) | _col(made_to_order), F.lit(0).cast("long")
    ).otherwise(_col(qty))


def proper_stock(qty, backorder, made_to_order) -> Column:
    return (
        F.when(_col(made_to_order), F.lit(0).cast("long"))
        .when(_col(backorder), F.lit(BACKORDER_STOCK).cast("long"))
        .otherwise(_col(qty))
    )


def image_url(c, origin: str, placeholders=PLACEHOLDER_IMAGES) -> Column:
    """Prefix the origin to any non-empty path (even an absolute one); blank malformed
    paths and placeholders."""
    s = _col(c)
    full = F.when(s != "", F.concat(F.lit(origin), s)).otherwise(F.lit(""))
    bad = full.rlike("[ 　\t]")
    for p in placeholders:
        bad = bad | full.contains(origin + p)
    return F.when(bad, F.lit("")).otherwise(full)


_NUMERIC = "^-?[0-9]+(\\.[0-9]+)?\\z"


def numeric_value(text) -> Column:
    """Value of text that is an optional '-', digits and an optional fraction; else null."""
    t = _col(text)
    return F.when(t.rlike(_NUMERIC), t.cast("double"))


def has_positive_margin(list_price, cost_price) -> Column:
    """List price strictly above a numeric cost; null or non-numeric sides give false."""
    cost = numeric_value(cost_price)
    return F.coalesce(_col(list_price).isNotNull() & (_col(list_price) > cost), F.lit(False))


def is_zero_cost(cost_price) -> Column:
    return F.coalesce(numeric_value(cost_price) == 0, F.lit(False))

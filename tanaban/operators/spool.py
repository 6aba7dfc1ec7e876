"""Worker record files ("spools"): split lines into tokens, quarantine what cannot be
parsed, and rebuild the eleven raw fields.

Lines are unquoted and comma-joined, so thousands separators split prices into extra
tokens and commas inside names shift fields. The image path (first token containing
'.jpg') anchors the tail of the record; the price tokens sit between the name and the
order unit and are rejoined by `repair_prices`. Everything here is native array
expressions: no Python runs per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tanaban.schema import RAW

ANCHOR = ".jpg"
MIN_TOKENS = 11


def tokens(line) -> Column:
    """Split on every comma, keeping empty tokens (an empty or null line is one empty token)."""
    c = F.col(line) if isinstance(line, str) else line
    return F.split(F.coalesce(c, F.lit("")), ",", -1)


def anchor_index(line: Column) -> Column:
    """0-based index of the first token containing '.jpg', or -1.

    Tokens never contain commas, so that token is the one holding the first '.jpg' of the
    line, and its index is the number of commas before it (a codegen'd string count
    instead of a lambda over the token array)."""
    at = F.instr(line, ANCHOR)
    before = F.substring(line, F.lit(1), F.greatest(at - 1, F.lit(0)))
    commas = F.length(before) - F.length(F.replace(before, F.lit(","), F.lit("")))
    return F.when(at > 0, commas).otherwise(F.lit(-1))


def reject_reason(toks: Column, anchor: Column) -> Column:
    """Why a line cannot be parsed, or null when it can."""
    n = F.size(toks)
    return (
        F.when(n < MIN_TOKENS, F.lit("short"))
        .when(anchor < 0, F.lit("no_anchor"))
        .when(anchor < 7, F.lit("few_prices"))
        .when(anchor + 3 > n - 1, F.lit("short_tail"))
    )


def _is_group(t: Column) -> Column:
    """A thousands group: the part before the first '.' is exactly three ASCII digits."""
    return t.rlike("^[0-9]{3}(\\.|$)")


def price_tokens(toks: Column, anchor: Column) -> Column:
    """Tokens 3 .. anchor-3: list price, cost and their split thousands groups.

    Total for every line (empty when there is no room), since Catalyst may evaluate it
    before the filter that drops rejected lines."""
    return F.slice(toks, 4, F.greatest(anchor - 5, F.lit(0)))


def repair_prices(p: Column) -> tuple[Column, Column]:
    """Rejoin (list_price, cost_price) from comma-split price tokens.

    The cost starts at the first token j >= 1 that is not a thousands group, is the last
    token, or follows '000'. The list price is the tokens before it; the cost is that
    token plus every later group (later non-group tokens are skipped). The order unit
    is never among these tokens, so it can never be glued onto the cost.
    """
    n = F.size(p)
    # two tokens (the common case) need no repair: list price, then cost
    if_plain = (F.get(p, 0), F.get(p, 1))
    starts = F.filter(
        F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
        lambda k: (~_is_group(F.get(p, k)))
        | (k == n - 1)
        | (F.get(p, k - 1) == "000"),
    )
    j = F.array_min(starts)
    list_price = F.array_join(F.slice(p, 1, j), "")
    later_groups = F.filter(p, lambda t, k: (k > j) & _is_group(t))
    cost_price = F.concat(F.get(p, j), F.array_join(later_groups, ""))
    plain = n == 2
    return (
        F.when(plain, if_plain[0]).otherwise(list_price),
        F.when(plain, if_plain[1]).otherwise(cost_price),
    )


def split_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add `_tok`, `_anchor` and `reject_reason` to a table of decoded lines."""
    text = F.coalesce(F.col(line), F.lit(""))
    return (
        lines.withColumn("_tok", tokens(line))
        .withColumn("_anchor", anchor_index(text))
        .withColumn("reject_reason", reject_reason(F.col("_tok"), F.col("_anchor")))
    )


def spool_rejects(lines: DataFrame, line: str = "line") -> DataFrame:
    """Lines that cannot be parsed, with the reason: short, no_anchor, few_prices, short_tail."""
    return (
        split_lines(lines, line)
        .where(F.col("reject_reason").isNotNull())
        .drop("_tok", "_anchor")
    )


def parse_lines(lines: DataFrame, line: str = "line", keep: tuple = ()) -> DataFrame:
    """All lines in one pass: the eleven raw fields, `repaired` (more than two price tokens) and
    `reject_reason`. Lines with a reason are not records; they keep their text in `line`, which
    is null for the others.

    `keep` names input columns (such as shard and line_no) to carry along."""
    t = F.col("_tok")
    i = F.col("_anchor")
    p = F.col("_prices")
    list_price, cost_price = repair_prices(p)
    fields = {
        "jan": F.get(t, 0),
        "part_no": F.get(t, 1),
        "name": F.get(t, 2),
        "list_price": list_price,
        "cost_price": cost_price,
        "order_unit": F.get(t, i - 2),
        "stock": F.get(t, i - 1),
        "image_url": F.get(t, i),
        "item_url": F.get(t, i + 1),
        "maker": F.get(t, i + 2),
        "order_no": F.get(t, i + 3),
    }
    return (
        split_lines(lines, line)
        .withColumn("_prices", price_tokens(t, i))
        .select(
            *[F.col(k) for k in keep],
            *[fields[c].alias(c) for c in RAW],
            (F.size(p) > 2).alias("repaired"),
            "reject_reason",
            F.when(F.col("reject_reason").isNotNull(), F.col(line)).alias("line"),
        )
    )


def parse_records(lines: DataFrame, line: str = "line", keep: tuple = ()) -> DataFrame:
    """The records among `lines`, without reason and text; see `parse_lines`."""
    return parse_lines(lines, line, keep).where("reject_reason is null").drop("reject_reason", "line")


def price_split(lines: DataFrame, line: str = "line", keep: tuple = ()) -> DataFrame:
    """For accepted lines: the price tokens and the list price and cost rebuilt from them."""
    p = F.col("price_tokens")
    list_price, cost_price = repair_prices(p)
    return (
        split_lines(lines, line)
        .where(F.col("reject_reason").isNull())
        .withColumn("price_tokens", price_tokens(F.col("_tok"), F.col("_anchor")))
        .select(
            *[F.col(k) for k in keep],
            "price_tokens",
            list_price.alias("list_price"),
            cost_price.alias("cost_price"),
            (F.size(p) > 2).alias("repaired"),
        )
    )


def record_line(df: DataFrame, cols=RAW) -> Column:
    """The record as an unquoted comma-joined line; null fields are empty."""
    return F.concat_ws(",", *[F.coalesce(F.col(c), F.lit("")) for c in cols])

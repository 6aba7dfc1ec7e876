"""Listing pages to product cards, card fields and page facts.

The only Python step is the per-page parse (`mapInArrow` over batches of (page_id, html),
one output row per card); pages are never collected. Everything after
it (labelled-value lookup, title split, status, counts) is native Spark.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from tanaban.functions.clean import strip_unicode
from tanaban.functions.html import attr_of, parse, text_of
from tanaban.operators.parallel import spread
from tanaban.schema import RAW

# Page layout: class names of the listing page's elements.
CARD_CLASS = "bl_item-area"
IMAGE_FIGURE_CLASS = "el_item-img"
SPEC_SECTION_CLASS = "bl_item-spec"
TITLE_CLASS = "el_lv02headline-ver03"
INFO_CLASS = "el_info-list"
BOX_CLASS = "bl_item-box"
DATA_CLASS = "bl_item-data"
STOCK_CLASS = "bl_stock-quantity"
CART_BUTTON_CLASS = "cart_add el_cart-add el_box-style el_bg-red"
HIT_COUNT_CLASS = "bl_hit-count"
COMMENT_CLASS = "bl_coment-wrap"
SUGGESTION_CLASS = "el_suggestion-item"

# Words on the page: the add-to-cart label and the title's maker/name separator.
ORDERABLE_TEXT = "カートに入れる"
TITLE_SEPARATOR = "／"

# Block labels, in priority order, and the raw field each one yields.
INFO_LABELS = [("商品コード", "order_no"), ("品番", "part_no"), ("JANコード", "jan")]
DATA_LABELS = [("定価", "list_price"), ("仕切価格", "cost_price"), ("最低出荷単位", "order_unit")]
STOCK_LABELS = [("在庫", "stock")]

# Messages that say what a page is.
LOGGED_OUT_TEXT = "ログアウトしました"
TOO_MANY_TEXT = "該当商品が多すぎるので検索条件を追加してください"
NO_HITS_TEXT = "該当商品がありませんでした"

CARD_FIELDS = [
    StructField("pos", IntegerType()),
    StructField("card_text", StringType()),
    StructField("image_url", StringType()),
    StructField("item_url", StringType()),
    StructField("title_text", StringType()),
    StructField("info_text", StringType()),
    StructField("data_text", StringType()),
    StructField("stock_text", StringType()),
    StructField("has_button", BooleanType()),
    StructField("button_text", StringType()),
    StructField("parse_error", StringType()),
]


def _card_row(pos: int, card, with_text: bool) -> tuple:
    """The values of CARD_FIELDS."""
    figure = card.find(cls=IMAGE_FIGURE_CLASS, tag="figure")
    img = figure.find(tag="img") if figure is not None else None
    section = card.find(tag="section", cls=SPEC_SECTION_CLASS)
    link = section.find(tag="a") if section is not None else None
    title = section.find(tag="h2", cls=TITLE_CLASS) if section is not None else None
    info = section.find(tag="dl", cls=INFO_CLASS) if section is not None else None
    box = card.find(tag="div", cls=BOX_CLASS)
    data = box.find(tag="dl", cls=DATA_CLASS) if box is not None else None
    stock = box.find(tag="dl", cls=STOCK_CLASS) if box is not None else None
    button = card.find(tag="button", class_is=CART_BUTTON_CLASS)
    return (
        pos,
        card.text() if with_text else None,
        attr_of(img, "src"),
        attr_of(link, "href"),
        text_of(title),
        text_of(info),
        text_of(data),
        text_of(stock),
        button is not None,
        text_of(button),
        None,
    )


# Pages whose rows make one output batch. Only one page at a time becomes Python text, so the
# memory of a task depends neither on the pages it reads nor on how many come in one batch.
PAGES_PER_CHUNK = 256
ARROW_TYPES = {IntegerType(): pa.int32(), StringType(): pa.string(), BooleanType(): pa.bool_()}


def page_reader(rows_of: Callable[[str | None], list[tuple]], fields: Sequence[StructField], same: Sequence[str]):
    """A step for `mapInArrow`: the columns `same` of each page, and the `fields` of each row that
    `rows_of` finds in its HTML."""
    names = [*same, *[f.name for f in fields]]
    kinds = [ARROW_TYPES[f.dataType] for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, PAGES_PER_CHUNK):
                chunk = batch.slice(start, PAGES_PER_CHUNK)
                rows, page = [], []
                for i, html in enumerate(chunk.column("html")):
                    found = rows_of(html.as_py())
                    rows += found
                    page += [i] * len(found)
                kept = [chunk.column(c).take(pa.array(page, pa.int32())) for c in same]
                made = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)]
                yield pa.RecordBatch.from_arrays([*kept, *made], names=names)

    return run


def _from_pages(pages: DataFrame, rows_of: Callable[[str | None], list[tuple]], fields: Sequence[StructField], carry: Sequence[str] = ()) -> DataFrame:
    same = ["page_id", *carry]
    src = spread(pages.select(*same, "html"), "page_id")
    return src.mapInArrow(page_reader(rows_of, fields, same), StructType([*[src.schema[c] for c in same], *fields]))


NOTICE = StructField("comment_text", StringType())


def _notice(doc) -> str | None:
    """The first notice line of a page."""
    wrap = doc.find(tag="div", cls=COMMENT_CLASS)
    ul = wrap.find(tag="ul") if wrap is not None else None
    return text_of(ul.find(tag="li")) if ul is not None else None


def explode_cards(
    pages: DataFrame, carry: Sequence[str] = (), with_text: bool = False, no_html: str | None = None, with_notices: bool = False
) -> DataFrame:
    """One row per card (any element with class token bl_item-area), pos = 0-based order
    on the page, with its links, labelled blocks and cart button.

    A page that fails to parse gives one row with null pos and `parse_error` set.
    So does a page without HTML if `no_html` names the error; else it gives none.
    `carry` names page columns to repeat on every card row.

    `with_notices` adds `comment_text`, and for each page that can be read a row with its first
    notice line there and nothing else, so that one parse gives both cards and notices."""

    def failed(reason: str) -> list[tuple]:
        return [(*[None] * (len(CARD_FIELDS) - 1), reason, *[None] * with_notices)]

    def notice(text: str | None) -> tuple:
        return (*[None] * len(CARD_FIELDS), text)

    def cards_of(html: str | None) -> list[tuple]:
        if html is None:
            return failed(no_html) if no_html else [notice(None)] if with_notices else []
        try:
            doc = parse(html)
            cards = [_card_row(i, c, with_text) for i, c in enumerate(doc.find_all(cls=CARD_CLASS))]
            return [*[(*c, None) for c in cards], notice(_notice(doc))] if with_notices else cards
        except Exception as exc:  # a broken page is reported, not fatal
            return failed(f"{type(exc).__name__}: {exc}")

    return _from_pages(pages, cards_of, [*CARD_FIELDS, NOTICE] if with_notices else CARD_FIELDS, carry)


def split_notices(read: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cards of `explode_cards(..., with_notices=True)`, and the notices of its pages."""
    notice = F.col("pos").isNull() & F.col("parse_error").isNull()
    return read.where(~notice).drop(NOTICE.name), read.where(notice).select("page_id", NOTICE.name)


PAGE_FIELDS = [
    StructField("hit_text", StringType()),
    NOTICE,
    StructField("page_text", StringType()),
]


def _page_facts(html: str | None) -> list[tuple]:
    if html is None:
        return [(None, None, None)]
    doc = parse(html)
    hit = doc.find(tag="div", cls=HIT_COUNT_CLASS)
    return [(text_of(hit), _notice(doc), doc.text())]


def page_facts(pages: DataFrame) -> DataFrame:
    """Per page: hit-count text, the first notice line and the whole text content."""
    return _from_pages(pages, _page_facts, PAGE_FIELDS)


def notices(pages: DataFrame) -> DataFrame:
    """Per page: the first notice line."""
    return _from_pages(pages, lambda html: [(None if html is None else _notice(parse(html)),)], [NOTICE])


def _suggestions(html: str | None) -> list[tuple]:
    if html is None or SUGGESTION_CLASS not in html:
        return []
    return [(i, node.text()) for i, node in enumerate(parse(html).find_all(cls=SUGGESTION_CLASS))]


def suggested_makers(pages: DataFrame) -> DataFrame:
    """One row per suggestion-list element: page_id, pos, its text (untrimmed).

    Few pages have such a list; only those are handed to Python."""
    return _from_pages(pages.where(F.col("html").contains(SUGGESTION_CLASS)), _suggestions, [StructField("pos", IntegerType()), StructField("maker", StringType())])


# ------------------------------------------------------------------ native steps

def labelled_values(block: Column, labels: Sequence[str]) -> list[Column]:
    """For each label, the line after the last line whose first matching label it is.

    Lines end at LF; labels earlier in the list win within a line; a matching last line
    yields nothing. Values count as lines too. One search a label, from the last line back."""
    quoted = [re.escape(label) for label in labels]

    def value(r: int) -> Column:
        earlier = f"(?![^\\n]*(?:{'|'.join(quoted[:r])}))" if r else ""
        pattern = rf"(?s)\A(?:.*\n)?(?=[^\n]*{quoted[r]}){earlier}[^\n]*\n([^\n]*)"
        return F.get(F.regexp_extract_all(block, F.lit(pattern), 1), 0)

    return [value(r) for r in range(len(labels))]


def split_title(title: Column) -> tuple[Column, Column]:
    """(maker, name): the stripped title, without LFs, split at the first full-width slash."""
    t = strip_unicode(F.replace(strip_unicode(title), F.lit("\n"), F.lit("")))
    parts = F.split(t, TITLE_SEPARATOR, 2)
    two = F.size(parts) == 2
    return F.when(two, F.get(parts, 0)), F.when(two, F.get(parts, 1))


def card_fields(cards: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """The eleven raw fields of each card, `reject_reason` when one has no source, and the
    card's `orderable` status and `button_text`."""
    info = dict(zip([f for _, f in INFO_LABELS], labelled_values(F.col("info_text"), [l for l, _ in INFO_LABELS])))
    data = dict(zip([f for _, f in DATA_LABELS], labelled_values(F.col("data_text"), [l for l, _ in DATA_LABELS])))
    stock = dict(zip([f for _, f in STOCK_LABELS], labelled_values(F.col("stock_text"), [l for l, _ in STOCK_LABELS])))
    maker, name = split_title(F.col("title_text"))
    fields = {
        **info,
        **stock,
        "list_price": F.replace(data["list_price"], F.lit(","), F.lit("")),
        "cost_price": F.replace(data["cost_price"], F.lit(","), F.lit("")),
        "order_unit": data["order_unit"],
        "name": name,
        "maker": maker,
        "image_url": F.col("image_url"),
        "item_url": F.col("item_url"),
    }
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in RAW])
    return (
        cards.where(F.col("parse_error").isNull())
        .select(
            "page_id",
            *carry,
            "pos",
            *[fields[c].alias(c) for c in RAW],
            card_orderable(F.col("has_button"), F.col("button_text")).alias("orderable"),
            "button_text",
        )
        .withColumn("reject_reason", F.when(missing != "", F.concat(F.lit("missing "), missing)))
    )


def card_orderable(has_button: Column, button_text: Column) -> Column:
    return F.coalesce(has_button & button_text.contains(ORDERABLE_TEXT), F.lit(False))


def orderable_records(fields: DataFrame) -> DataFrame:
    """Cards that can be ordered and have all eleven fields."""
    return fields.where(F.col("orderable") & F.col("reject_reason").isNull())


def carry_forward(fields: DataFrame, cols: Sequence[str], page: str = "page_id", pos: str = "pos") -> DataFrame:
    """A null field takes the latest non-null value of an earlier card on the same page."""
    w = Window.partitionBy(page).orderBy(pos).rowsBetween(Window.unboundedPreceding, 0)
    return fields.select(
        *[F.last(F.col(c), ignorenulls=True).over(w).alias(c) if c in cols else F.col(c) for c in fields.columns]
    )


def page_counts(facts: DataFrame) -> DataFrame:
    """(page_id, hits, pages): first and last digit run of the hit-count text, commas
    removed and full-width digits read as digits; null when there is none."""
    runs = F.regexp_extract_all(F.replace(F.col("hit_text"), F.lit(","), F.lit("")), F.lit("(?U)(\\d+)"), 1)

    def as_long(c: Column) -> Column:
        d = F.translate(c, "０１２３４５６７８９", "0123456789")
        return d.try_cast("long")

    return facts.select(
        "page_id",
        as_long(F.try_element_at(runs, F.lit(1))).alias("hits"),
        as_long(F.try_element_at(runs, F.lit(-1))).alias("pages"),
    )


def logged_out(notice: Column) -> Column:
    return F.coalesce(notice.contains(LOGGED_OUT_TEXT), F.lit(False))


def classify_page(facts: DataFrame) -> DataFrame:
    """(page_id, status): logged_out, too_many, empty or ok, from text only."""
    status = (
        F.when(logged_out(F.col("comment_text")), "logged_out")
        .when(F.coalesce(F.col("page_text").contains(TOO_MANY_TEXT), F.lit(False)), "too_many")
        .when(F.coalesce(F.col("page_text").contains(NO_HITS_TEXT), F.lit(False)), "empty")
        .otherwise("ok")
    )
    return facts.select("page_id", status.alias("status"))

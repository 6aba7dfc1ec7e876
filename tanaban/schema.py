"""Column names, schemas and export headers of the catalogue records."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The eleven raw record fields, in the order worker record files write them.
RAW = [
    "jan",
    "part_no",
    "name",
    "list_price",
    "cost_price",
    "order_unit",
    "stock",
    "image_url",
    "item_url",
    "maker",
    "order_no",
]

# The fourteen published feed columns, in export order.
FEED = [
    "part_no",
    "jan",
    "name",
    "list_price",
    "cost_price",
    "made_to_order",
    "backorder",
    "lot_only",
    "stock",
    "proper_stock",
    "image_url",
    "item_url",
    "maker",
    "order_no",
]

RAW_SCHEMA = StructType([StructField(c, StringType(), True) for c in RAW])

_FEED_TYPES = {
    "list_price": LongType(),
    "made_to_order": BooleanType(),
    "backorder": BooleanType(),
    "lot_only": BooleanType(),
    "stock": LongType(),
    "proper_stock": LongType(),
}
FEED_SCHEMA = StructType(
    [StructField(c, _FEED_TYPES.get(c, StringType()), True) for c in FEED]
)

# Japanese headers of the published CSV, in FEED order.
FEED_HEADERS = [
    "品番",
    "JAN",
    "商品名",
    "税抜き定価",
    "税抜き仕入れ値",
    "受注生産",
    "取寄せ",
    "発注単位",
    "在庫数",
    "プロパー用在庫",
    "画像URL",
    "商品URL",
    "メーカー名",
    "注文番号",
]

# Words the CSV writes for true flags: made to order, backorder, sold in lots.
FLAG_WORDS = {"made_to_order": "受注生産", "backorder": "取寄", "lot_only": "有"}

"""Results that add up over runs, against direct counts."""

from collections import defaultdict

from tanaban.operators.search import PRICE_BANDS
from tanaban.plans import history, records


def band(price):
    return next(((lo, hi) for lo, hi in PRICE_BANDS if price is not None and lo <= price <= hi), (None, None))


def near(found, want):
    assert {k: 1 for k in found} == {k: 1 for k in want}
    assert all(abs(found[k] - len(want[k])) <= 0.05 * len(want[k]) for k in want)


def test_barcodes_over_runs(spark, tables):
    want = defaultdict(set)
    for r in spark.read.parquet(f"{tables}/prior_feed.parquet").collect():
        want[r["maker"] or "", *band(r["list_price"])].add(r["jan"])
    for raw in (records._snapshot(spark, tables), records.spool_records(spark, tables)):
        cleaned = raw.where("jan != ''").select("maker", records.C.normalize_jan(records.C.clean_text("jan")).alias("jan"), records.C.parse_list_price(records.C.clean_text("list_price")).alias("price"))
        for r in cleaned.collect():
            want[r["maker"] or "", *band(r["price"])].add(r["jan"])
    near({tuple(r)[:3]: r["jans"] for r in history.barcodes_over_runs(spark, tables).collect()}, want)

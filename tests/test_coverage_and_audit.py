"""What a crawl still has to do, and checks around publishing, against direct Python versions."""

import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tanaban.functions import clean as C
from tanaban.functions.urls import canonical_url
from tanaban.operators.search import KANA, PART_CHARACTERS, PRICE_BANDS
from tanaban.plans import audit, records, search


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def read(tables, name):
    return pq.read_table(f"{tables}/{name}.parquet").to_pylist()


def children(maker, lo, hi, part, kana):
    if (lo is None) != (hi is None) or (part and lo is None) or (kana and not part):
        return []
    if lo is None:
        return [(maker, a, b, None, None) for a, b in PRICE_BANDS]
    if part is None:
        return [(maker, lo, hi, p, None) for p in PART_CHARACTERS]
    if kana is None:
        return [(maker, lo, hi, part, k) for k in KANA]
    cut = max(hi // 2, lo + 10)
    return [(maker, lo, cut, part, kana), (maker, cut + 1, hi, part, kana)] if hi - lo > 10 else []


def is_result(url):
    return "search_error" not in url and "tryangle/search_detail" not in url


def test_publish_audit(spark, tables):
    got = audit.publish_audit(spark, tables).collect()
    assert len(got) == len(read(tables, "spool_lines"))
    fates = defaultdict(Counter)
    for r in got:
        fates[r["jan"]][r["fate"]] += 1
    assert set(fates.pop(None, {})) <= {"rejected", "no_jan"}
    feed = {r["jan"] for r in records.publish_run(spark, tables).select("jan").collect()}
    assert {j for j, f in fates.items() if f["published"]} == feed
    assert all(set(f) == {"conflict"} or f["published"] + f["no_margin"] == 1 for f in fates.values())


def test_suspect_prices(spark):
    feed = [("1", 1000, "100"), ("2", 999999, "100"), ("3", 500, "-1"), ("4", 100, "20"), ("5", 10, "1")]
    last = [("1", 200, "100", 2), ("1", 1000, "100", 1), ("2", 10, "500.5", 1), ("3", 101, "9", 1), ("4", 500, "4", 1)]
    columns = "jan string, list_price long, cost_price string"
    found = audit.price_suspects(spark.createDataFrame(feed, columns), spark.createDataFrame(last, columns + ", feed_date int"))
    assert {(r["jan"], r["suspect"]) for r in found.collect()} == {("1", "list"), ("2", "cost"), ("4", "both")}


def test_recover_lost_jans(spark, tables):
    dated = defaultdict(lambda: defaultdict(set))
    for r in read(tables, "prior_feed"):
        if (r["jan"] or "").strip("0"):
            dated[r["order_no"]][r["feed_date"]].add(r["jan"])
    want = Counter()
    for r in records.parse_spool(spark, tables).where(F.col("order_no") != "").collect():
        if not any(c in "0123456789" for c in r["jan"] or "") and (days := dated.get(r["order_no"])):
            if len(days[max(days)]) == 1:
                want[r["shard"], r["line_no"], r["order_no"], *days[max(days)], max(days)] += 1
    assert Counter(map(tuple, audit.recover_lost_jans(spark, tables).collect())) == want

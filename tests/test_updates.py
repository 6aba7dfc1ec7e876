"""Updates, price periods and settled conflicts against direct Python versions."""

import datetime
import random
from collections import defaultdict

import pytest

from tanaban.operators.periods import PERIOD, add_feed, price_periods
from tanaban.plans import audit, history, records, updates, upkeep
from tanaban.schema import FEED, FLAG_WORDS
from tanaban.storage import lasting_job_dir

from .conftest import rows


@pytest.fixture(params=["sf0.001", "odd"])
def some_tables(request, data_dir):
    return f"{data_dir}/{request.param}"


def periods_of(feeds, dates):
    """Rows of PERIOD from {date: {jan: prices}}."""
    out = []
    for jan in {j for feed in feeds.values() for j in feed}:
        current = None
        for date in dates:
            prices = feeds.get(date, {}).get(jan)
            if current and prices != current[1]:
                out.append((jan, current[0], date, *current[1]))
                current = None
            if prices and not current:
                current = (date, prices)
        if current:
            out.append((jan, current[0], None, *current[1]))
    return sorted(out, key=str)


def test_periods_grow_feed_by_feed(spark):
    """Made-up feeds in which products come, go and change; the last one is empty."""
    rng = random.Random(2)
    dates = [datetime.date(2026, 1, 1 + 3 * i) for i in range(7)]
    feeds = {d: {f"j{i}": (rng.choice((1, 2, None)), rng.choice("ab")) for i in range(40) if rng.random() < 0.7} for d in dates[:-1]}

    def frame(some):
        data = [(d, jan, *p) for d in some for jan, p in feeds.get(d, {}).items()]
        return spark.createDataFrame(data, "feed_date date, jan string, list_price long, cost_price string")

    def got(df):
        return sorted(map(tuple, df.select(PERIOD).collect()), key=str)

    assert got(price_periods(frame(dates))) == periods_of(feeds, dates[:-1])
    grown = price_periods(frame(dates[:3]))
    for date in dates[3:]:
        grown = add_feed(grown, frame([date]).drop("feed_date"), date)
    assert got(grown) == periods_of(feeds, dates)


def test_price_history(spark, some_tables):
    feeds = defaultdict(dict)
    run = datetime.date.fromisoformat(history.RUN_DATE)
    for r in spark.read.parquet(f"{some_tables}/prior_feed.parquet").collect():
        if r["feed_date"] < run:
            feeds[r["feed_date"]][r["jan"]] = (r["list_price"], r["cost_price"])
    feeds[run] = {r["jan"]: (r["list_price"], r["cost_price"]) for r in records.publish_run(spark, some_tables).collect()}
    assert sorted(map(tuple, history.price_history(spark, some_tables).collect()), key=str) == periods_of(feeds, sorted(feeds))


def test_update_leads_from_feed_to_feed(spark, some_tables):
    prior = spark.read.parquet(f"{some_tables}/prior_feed.parquet").collect()
    last = max(r["feed_date"] for r in prior)
    old = {r["jan"]: tuple(r[c] != "" if c in FLAG_WORDS else r[c] for c in FEED) for r in prior if r["feed_date"] == last}
    new = {r["jan"]: tuple(r[c] for c in FEED) for r in upkeep.refresh_catalog(spark, some_tables).collect()}
    found = updates.publish_delta(spark, some_tables).collect()
    assert len({r["jan"] for r in found}) == len(found)
    laid_over = dict(old)
    for r in found:
        if r["action"] == "remove":
            assert [r[c] for c in FEED if c != "jan"] == [None] * 13 and laid_over.pop(r["jan"])
        else:
            row = tuple(r[c] for c in FEED)
            assert (r["action"] == "add") == (r["jan"] not in old) and old.get(r["jan"]) != row
            laid_over[r["jan"]] = row
    assert laid_over == new
    base = updates.last_published(spark, lasting_job_dir(spark, "publish_delta", some_tables))
    assert updates.feed_update(base, base).count() == 0 and base.count() == len(new)


def test_settled_conflicts(spark, tables):
    conflicts = {r["jan"] for r in audit.publish_audit(spark, tables).where("fate = 'conflict'").collect()} - {updates.NO_BARCODE}
    known = {}
    for r in sorted(spark.read.parquet(f"{tables}/prior_feed.parquet").collect(), key=lambda r: r["feed_date"]):
        known[r["jan"]] = r["part_no"]
    kept = defaultdict(list)
    for r in records._spool_keys(spark, tables).orderBy("shard", "line_no").collect():
        if r["jan"] in conflicts and known.get(r["jan"]) == r["part_no"]:
            kept[r["jan"]].append((r["name"], r["part_no"]))
    settled = {jan: named[0] for jan, named in kept.items() if len(set(named)) == 1}
    found = {r["jan"]: (r["name"], r["part_no"]) for r in updates.settle_jan_conflicts(spark, tables).collect()}
    assert found and found.items() <= settled.items()  # some have no margin
    assert not found.keys() & {r["jan"] for r in records.publish_run(spark, tables).collect()}
    assert rows(records.clean_feed(spark, tables)) == rows(records.publish_run(spark, tables))

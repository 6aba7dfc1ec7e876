"""Jobs over the dirty sf0.01 tables against direct Python versions of their rules."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tanaban.plans import records

GROUP = re.compile(r"[0-9]{3}(\.|$)")


def _is_group(t):
    return GROUP.match(t) is not None


def parse_line(line):
    t = line.split(",")
    i = next((k for k, v in enumerate(t) if ".jpg" in v), -1)
    if len(t) < 11 or i < 7 or i + 3 > len(t) - 1:
        return None
    p = t[3 : i - 2]
    j = next(k for k in range(1, len(p)) if not _is_group(p[k]) or k == len(p) - 1 or p[k - 1] == "000")
    lp = "".join(p[:j])
    cp = p[j] + "".join(x for x in p[j + 1 :] if _is_group(x))
    return (t[0], t[1], t[2], lp, cp, t[i - 2], t[i - 1], t[i], t[i + 1], t[i + 2], t[i + 3], len(p) > 2)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    import os

    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def spool(tables):
    d = pq.read_table(f"{tables}/spool_lines.parquet").to_pydict()
    out = {}
    for shard, line_no, raw in zip(d["shard"], d["line_no"], d["raw"]):
        rec = parse_line(raw.decode("cp932", "ignore").strip())
        if rec:
            out[(shard, line_no)] = rec
    return out


def test_parse_spool(spark, tables, spool):
    got = {(r[0], r[1]): tuple(r[2:]) for r in records.parse_spool(spark, tables).collect()}
    assert got == spool


def _keys(spool):
    def jan(s):
        d = re.search(r"[0-9]+", s.replace(" ", "").replace("　", "").replace("\n", "　").replace("\r", ""))
        d = d.group(0) if d else ""
        return d if len(d) >= 13 else d.rjust(13, "0")

    def name(s):
        s = s.replace("\n", "　").replace("\r", "")
        s = s[:-1] if s.endswith("　") else s
        s = s[:-1] if s.endswith(" ") else s
        return s.replace("－", "-").lstrip()

    return {k: (jan(r[0]), name(r[2]), r[1].replace("\n", "　").replace("\r", "")) for k, r in spool.items() if r[0] != ""}


def _literal(keys):
    """Records that stay under the duplicate rule whose exceptions are for the whole table."""
    in_all = Counter(k[0] for k in keys.values())
    seen, repeats = set(), []
    for k in sorted(keys):
        if in_all[keys[k][0]] > 1:
            if keys[k] in seen:
                repeats.append(k)
            seen.add(keys[k])
    left = [k for k in sorted(keys) if k not in set(repeats[1:])]
    counts = Counter(keys[k][0] for k in left)
    still = [k for k in left if counts[keys[k][0]] > 1]
    return set(left) - set(still[1:])


def test_duplicate_policies(spark, tables, spool):
    keys = _keys(spool)
    order = sorted(keys)
    by_jan = {}
    for k in order:
        by_jan.setdefault(keys[k][0], []).append(k)
    keep_first = {v[0] for v in by_jan.values()}
    drop_conflicts = {v[0] for v in by_jan.values() if len({keys[k][1:] for k in v}) == 1}
    literal = _literal(keys)

    def got(fn):
        return {(r["shard"], r["line_no"]) for r in fn(spark, tables).collect()}

    assert got(records.resolve_jans_keep_first) == keep_first
    assert got(records.resolve_jans_drop_conflicts) == drop_conflicts
    assert got(records.resolve_jans_literal) == literal
    assert len(drop_conflicts - literal) + len(literal - drop_conflicts) <= 4


def _feed_row(r, origin="https://shop.example"):
    import unicodedata

    c = [(v or "").replace("\n", "　").replace("\r", "") for v in r[:11]]
    jan, part_no, name, lp, cp, unit, stock, img, item, maker, order_no = c
    d = re.search(r"[0-9]+", jan.replace(" ", "").replace("　", ""))
    d = d.group(0) if d else ""
    jan = d if len(d) >= 13 else d.rjust(13, "0")
    n = name[:-1] if name.endswith("　") else name
    n = n[:-1] if n.endswith(" ") else n
    n = n.replace("－", "-").lstrip()
    s = lp.replace(",", "")
    if s in ("", "0", " ", "　", "ー", "-", "－") or "OPEN" in s:
        price = 999999
    else:
        m = re.search(r"[0-9]+", s)
        price = int(m.group(0)) if m else None
    cost = cp.replace(",", "")
    cost = "-1" if cost == "-" else cost
    mto, back = "受注生産" in name, stock == "取寄品"
    m = re.search(r"[0-9]+", unit)
    lot = (int(m.group(0)) if m else 0) >= 2
    m = re.search(r"[0-9]+", unicodedata.normalize("NFKC", stock))
    qty = int(m.group(0)) if m else 0
    full = origin + img if img else ""
    if any(ch in full for ch in " 　\t") or origin + "/tryangle/shohin/gazo/.jpg" in full or origin + "/tryangle/shohin/gazo/0.jpg" in full:
        full = ""
    return (part_no, jan, n, price, cost, mto, back, lot, 0 if (back or lot or mto) else qty,
            0 if mto else (999 if back else qty), full, item, maker, order_no)


def test_publish_run_feed(spark, tables, spool):
    rows = {k: _feed_row(v) for k, v in spool.items() if v[0] != ""}
    by_jan = {}
    for k in sorted(rows):
        by_jan.setdefault(rows[k][1], []).append(k)
    want = set()
    for ks in by_jan.values():
        if len({(rows[k][2], rows[k][0]) for k in ks}) == 1:
            r = rows[ks[0]]
            if _has_margin(r):
                want.add(r)
    got = {tuple(r) for r in records.publish_run(spark, tables).collect()}
    assert got == want


def test_clean_catalog_feed(spark, tables):
    d = pq.read_table(f"{tables}/snapshot_items.parquet").to_pylist()
    raw = [tuple(r[c] for c in ("jan", "part_no", "name", "list_price", "cost_price", "order_unit", "stock",
                                 "image_url", "item_url", "maker", "order_no")) for r in d]
    raw = [r for r in raw if (r[0] or "") != ""]
    by_jan = {}
    for r in sorted(raw, key=lambda t: tuple(v or "" for v in t)):
        f = _feed_row(r)
        by_jan.setdefault(f[1], []).append(f)
    want = set()
    for fs in by_jan.values():
        if len({(f[2], f[0]) for f in fs}) == 1:
            f = fs[0]
            if f[3] is not None and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", f[4]) and f[3] > float(f[4]):
                want.add(f)
    got = {tuple(r) for r in records.clean_catalog(spark, tables).collect()}
    assert got == want


def _has_margin(r):
    return r[3] is not None and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", r[4]) and r[3] > float(r[4])


def test_feeds_by_the_whole_table_rule(spark, tables, spool):
    want = {_feed_row(spool[k]) for k in _literal(_keys(spool))}
    assert {tuple(r) for r in records.controller_compatible_feed(spark, tables).collect()} == want
    assert {tuple(r) for r in records.rebuild_feed_offline(spark, tables).collect()} == {r for r in want if _has_margin(r)}


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_merged_records_and_their_snapshot(spark, tables, spool):
    merged = [(seq, k[0], *spool[k][:11]) for seq, k in enumerate(sorted(spool))]
    assert _rows(records.merge_shards(spark, tables)) == sorted(merged, key=repr)
    assert _rows(records.write_snapshot(spark, tables)) == sorted(((m[0], *m[2:]) for m in merged), key=repr)


def test_records_new_since_the_snapshot(spark, tables, spool):
    snapshot = pq.read_table(f"{tables}/snapshot_items.parquet").to_pydict()
    jans, parts = set(snapshot["jan"]) - {None}, set(snapshot["part_no"])
    unseen = [(*k, r[0], r[1], r[2], r[9]) for k, r in spool.items() if r[0] not in jans]
    assert _rows(records.drop_seen_jan(spark, tables)) == sorted(unseen, key=repr)
    first = {}
    for k in sorted(spool):
        first.setdefault(spool[k][1], k)
    want = [(part, *k, spool[k][0], spool[k][2], spool[k][9]) for part, k in first.items()]
    assert _rows(records.first_per_part_no(spark, tables)) == sorted(want, key=repr)
    fetch = [(part, spool[k][8], spool[k][9]) for part, k in first.items() if part not in parts]
    assert _rows(records.new_item_fetch_list(spark, tables)) == sorted(fetch, key=repr)


def test_jan_conflict_report(spark, tables, spool):
    keys, by_jan = _keys(spool), {}
    for k in sorted(keys):
        by_jan.setdefault(keys[k][0], []).append(k)
    want = [
        (jan, len(ks), variants, *ks[0], len({spool[k][9] for k in ks}))
        for jan, ks in by_jan.items()
        if (variants := len({keys[k][1:] for k in ks})) > 1
    ]
    assert want and _rows(records.jan_conflict_report(spark, tables)) == sorted(want, key=repr)


def test_unseen_urls(spark, tables):
    from tanaban.functions.urls import canonical_url
    from tanaban.plans import search

    ledger = pq.read_table(f"{tables}/ledger_entries.parquet").to_pylist()
    collected = {canonical_url(e["entry"]) for e in ledger if e["kind"] == "url" and e["entry"] is not None}
    found = {}
    for r in pq.read_table(f"{tables}/search_outcomes.parquet").to_pylist():
        if _actions(r)[0][0] == "collect":
            found.setdefault(canonical_url(r["landed_url"]), []).append(r["probe_id"])
    want = [(url, min(ids), len(ids)) for url, ids in found.items() if url not in collected]
    assert _rows(search.unseen_urls(spark, tables)) == sorted(want, key=repr)


def test_makers_and_cards_set_apart(spark, tables):
    from tanaban.plans import pages

    first = {}
    for r in sorted(pq.read_table(f"{tables}/listing_pages.parquet", columns=["page_id", "html"]).to_pylist(), key=lambda r: r["page_id"]):
        for pos, found in enumerate(re.findall(r'<(\w+)[^>]*class="el_suggestion-item"[^>]*>(.*?)</\1>', r["html"], re.S)):
            first.setdefault(_text(found[1]).strip(), (r["page_id"], pos))
    first.pop("", None)
    want = [(maker, *at, i) for i, (maker, at) in enumerate(sorted(first.items(), key=lambda f: f[1]))]
    assert want and _rows(pages.distinct_makers(spark, tables)) == sorted(want, key=repr)

    status = {(r["page_id"], r["pos"]): r for r in pages.card_status(spark, tables).collect()}
    fields = pages.card_fields(spark, tables).collect()
    apart = [
        (r["page_id"], r["pos"], r["jan"], r["part_no"], r["name"], r["maker"], r["order_no"], status[r["page_id"], r["pos"]]["button_text"])
        for r in fields
        if not status[r["page_id"], r["pos"]]["orderable"]
    ]
    assert apart and _rows(pages.discontinued_cards(spark, tables)) == sorted(apart, key=repr)


def _text(fragment):
    import html as H

    return H.unescape(re.sub(r"<[^>]*>", "", fragment))


def _labelled(block, labels):
    if block is None:
        return {f: None for _, f in labels}
    lines = block.split("\n")
    out = {f: None for _, f in labels}
    for k, line in enumerate(lines[:-1]):
        for label, field in labels:
            if label in line:
                out[field] = lines[k + 1]
                break
    return out


def test_card_fields(spark, tables):
    from tanaban.plans import pages

    want = {}
    for r in pq.read_table(f"{tables}/listing_pages.parquet", columns=["page_id", "html"]).to_pylist():
        chunks = r["html"].split('<div class="bl_item-area">')[1:]
        for pos, ch in enumerate(chunks):
            def block(pattern):
                m = re.search(pattern, ch, re.S)
                return _text(m.group(1)) if m else None

            info = _labelled(block(r'<dl class="el_info-list">(.*?)</dl>'), [("商品コード", "order_no"), ("品番", "part_no"), ("JANコード", "jan")])
            data = _labelled(block(r'<dl class="bl_item-data">(.*?)</dl>'), [("定価", "list_price"), ("仕切価格", "cost_price"), ("最低出荷単位", "order_unit")])
            stock = _labelled(block(r'<dl class="bl_stock-quantity">(.*?)</dl>'), [("在庫", "stock")])
            title = block(r'<h2 class="el_lv02headline-ver03">(.*?)</h2>')
            maker = name = None
            if title is not None:
                t = title.strip().replace("\n", "").strip()
                if "／" in t:
                    maker, name = t.split("／", 1)
            img = re.search(r'<figure class="el_item-img"><img src="([^"]*)"', ch)
            link = re.search(r'<section class="bl_item-spec">\s*<a href="([^"]*)"', ch)
            fix = lambda v: None if v is None else v.replace(",", "")
            want[(r["page_id"], pos)] = (
                info["jan"], info["part_no"], name, fix(data["list_price"]), fix(data["cost_price"]), data["order_unit"],
                stock["stock"], img and _text(img.group(1)), link and _text(link.group(1)), maker, info["order_no"],
            )
    got = {(r["page_id"], r["pos"]): tuple(r)[2:13] for r in pages.card_fields(spark, tables).collect()}
    assert got == want


BANDS = [(0, 50), (51, 100), (101, 300), (301, 1200), (1201, 6000), (6001, 36000), (36001, 252000),
         (252001, 2016000), (2016001, 10000000)]
CHARS = [chr(c) for c in range(ord("A"), ord("Z") + 1)] + [str(d) for d in range(10)]


def _actions(r):
    from tanaban.operators.search import KANA

    own = (r["maker"], r["lo"], r["hi"], r["part_char"], r["kana"])
    url = r["landed_url"]
    result = "search_error" not in url and "tryangle/search_detail" not in url
    o = r["outcome"]
    if o == "ok":
        return [("collect" if result else "error", *own)]
    if o == "empty":
        return [("none", *own)]
    if o != "too_many":
        return [("retry", *own)]
    m, lo, hi, pc, kana = own
    if lo is None:
        return [("split", m, a, b, pc, kana) for a, b in BANDS]
    if pc is None:
        return [("split", m, lo, hi, c, kana) for c in CHARS]
    if kana is None:
        return [("split", m, lo, hi, pc, k) for k in KANA]
    if hi is None or hi - lo <= 10:
        return [("overflow", *own)]
    h = max(hi // 2, lo + 10)
    return [("split", m, lo, h, pc, kana), ("split", m, h + 1, hi, pc, kana)]


def test_next_probes_and_discovery(spark, tables):
    from tanaban.functions.urls import canonical_url
    from tanaban.plans import search

    outcomes = pq.read_table(f"{tables}/search_outcomes.parquet").to_pylist()
    want = Counter((r["probe_id"], *a) for r in outcomes for a in _actions(r))
    got = Counter(tuple(r) for r in search.next_probes(spark, tables).collect())
    assert got == want

    ledger = pq.read_table(f"{tables}/ledger_entries.parquet").to_pylist()
    collected = {canonical_url(e["entry"]) for e in ledger if e["kind"] == "url" and e["entry"] is not None}
    base = "https://shop.example/tryangle/productsearch/filtering_search?"

    def url(m, lo, hi, pc, k):
        s = lambda v: "" if v is None else str(v)
        if lo is None:
            return f"{base}maker_name={s(m)}"
        if pc is None:
            return f"{base}maker_name={s(m)}&base_price_over={s(lo)}&base_price_under={s(hi)}"
        if k is None:
            return f"{base}maker_name={s(m)}&part_number={s(pc)}&base_price_over={s(lo)}&base_price_under={s(hi)}"
        return (f"{base}part_number={s(pc)}&maker_name={s(m)}&haiban=1&base_price_over={s(lo)}&base_price_under={s(hi)}"
                f"&keyword={s(k)}&keyword_pattern=2")

    disc = set()
    for r in outcomes:
        for a in _actions(r):
            if a[0] == "collect" and canonical_url(r["landed_url"]) not in collected:
                disc.add(("collect", r["landed_url"]))
            if a[0] == "split":
                disc.add(("probe", url(*a[1:])))
    got = [tuple(r) for r in search.discover_searches(spark, tables).collect()]
    assert len(got) == len(set(got)) and set(got) == disc


def test_maker_coverage(spark, tables, spool):
    def norm(j):
        j = (j or "").replace("\n", "　").replace("\r", "")
        m = re.search(r"[0-9]+", j.replace(" ", "").replace("　", ""))
        d = m.group(0) if m else ""
        return d if len(d) >= 13 else d.rjust(13, "0")

    want = {}

    def add(maker, key, jan=None):
        w = want.setdefault(maker, {"spool_rows": 0, "spool_jans": set(), "snapshot_rows": 0, "snapshot_jans": set(), "feed_rows": 0})
        w[key + "_rows"] += 1
        if jan is not None and key + "_jans" in w:
            w[key + "_jans"].add(jan)

    for v in spool.values():
        add(v[9], "spool", norm(v[0]))
    for r in pq.read_table(f"{tables}/snapshot_items.parquet").to_pylist():
        add(r["maker"], "snapshot", norm(r["jan"]))
    import datetime

    for r in pq.read_table(f"{tables}/prior_feed.parquet").to_pylist():
        if r["feed_date"] == datetime.date(2026, 10, 31):
            add(r["maker"], "feed")
    want = {m: (w["spool_rows"], len(w["spool_jans"]), w["snapshot_rows"], len(w["snapshot_jans"]), w["feed_rows"]) for m, w in want.items()}
    got = {r["maker"]: tuple(r)[1:] for r in records.maker_coverage(spark, tables).collect()}
    assert got == want


def test_search_plan_cost(spark, tables, spool):
    import math

    from tanaban.plans.records import bucket_summary, search_plan_cost

    want = {}
    for r in bucket_summary(spark, tables).collect():
        w = want.setdefault(r["maker"], [0, 0, 0, 0])
        w[0] += 1
        w[1] += math.ceil(r["products"] / 20)
        w[2] += r["products"]
        w[3] += int(r["overflow"])
    got = {r["maker"]: list(r)[1:] for r in search_plan_cost(spark, tables).collect()}
    assert got == want
    assert sum(v[2] for v in got.values()) == len(spool)


def test_approx_bucket_sizes_accuracy(spark, tables):
    from pyspark.sql import functions as F

    from tanaban.functions import clean as C
    from tanaban.operators.feed import drop_missing_jan
    from tanaban.operators.search import band_of

    recs = drop_missing_jan(records.spool_records(spark, tables))
    lo, hi = band_of(C.parse_list_price(C.clean_text("list_price")))
    exact = recs.select("maker", lo.alias("lo"), hi.alias("hi"), C.normalize_jan(C.clean_text("jan")).alias("jan")).groupBy(
        "maker", "lo", "hi"
    ).agg(F.count_distinct("jan").alias("exact"))
    est = records.approx_bucket_sizes(spark, tables)
    cond = [exact[k].eqNullSafe(est[k]) for k in ("maker", "lo", "hi")]
    pairs = [(r["exact"], r["jans"]) for r in exact.join(est, cond, "full_outer").collect()]
    assert all(e is not None and j is not None for e, j in pairs)
    good = sum(abs(j - e) <= 0.05 * e for e, j in pairs)
    assert good >= 0.95 * len(pairs)

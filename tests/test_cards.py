"""Listing pages: a hand-traced card, its damaged variants, page facts and a round trip."""

import time
import tracemalloc

import pyarrow as pa

from tanaban.operators import cards as K
from tanaban.plans.pages import capture_run, extract
from tanaban.plans.sessions import capture_session

# A listing-page card made up for the tests, in the site's layout.
CARD = """<div class="bl_item-area">
<figure class="el_item-img"><img src="{img}"></figure>
<section class="bl_item-spec">
<a href="/item/{n}"><h2 class="el_lv02headline-ver03">{title}</h2></a>
<dl class="el_info-list">
<dt>商品コード</dt>
<dd>C{n}</dd>
<dt>品番</dt>
<dd>P-{n}</dd>
{jan}</dl>
</section>
<div class="bl_item-box">
<dl class="bl_item-data">
<dt>定価</dt>
<dd>1,200</dd>
<dt>仕切価格</dt>
<dd>800</dd>
<dt>最低出荷単位</dt>
<dd>1</dd>
</dl>
<dl class="bl_stock-quantity">
<dt>在庫</dt>
<dd>{stock}</dd>
</dl>
</div>
{button}
</div>
"""
BUY = '<button class="cart_add el_cart-add el_box-style el_bg-red">カートに入れる</button>'
GONE = '<button class="cart_add el_cart-add el_box-style el_bg-red">廃番</button>'


def card(n, title="山川文具／ノート A4／青", stock="12", button=BUY, jan=True, img="/img/1.jpg"):
    jan_html = f"<dt>JANコード</dt>\n<dd>49000000000{n:02d}</dd>\n" if jan else ""
    return CARD.format(n=n, title=title, stock=stock, button=button, jan=jan_html, img=img)


def page(body, hits='<div class="bl_hit-count">45件 1/3ページ</div>'):
    return f"<html><body>\n<div class=\"bl_coment-wrap\"><ul><li>ようこそ</li></ul></div>\n{hits}\n{body}</body></html>"


def _pages(spark, htmls):
    return spark.createDataFrame(list(enumerate(htmls)), "page_id long, html string")


def test_traced_card(spark):
    df = _pages(spark, [page(card(1))])
    fields = K.card_fields(K.explode_cards(df)).collect()
    assert len(fields) == 1
    f = fields[0]
    line = ",".join(f[c] for c in ["jan", "part_no", "name", "list_price", "cost_price", "order_unit", "stock", "image_url", "item_url", "maker", "order_no"])
    assert line == "4900000000001,P-1,ノート A4／青,1200,800,1,12,/img/1.jpg,/item/1,山川文具,C1"
    assert f["orderable"] and f["reject_reason"] is None
    counts = K.page_counts(K.page_facts(df)).first()
    assert (counts["hits"], counts["pages"]) == (45, 3)


def test_variants(spark):
    body = "".join([
        card(1),
        card(2, button=""),
        card(3, button=GONE),
        card(4, title="タイトルだけ"),
        card(5, jan=False),
        card(6, stock="在庫あり"),
        card(7, title="  A &amp; B ／ 名\n前 "),
    ])
    df = _pages(spark, [page(body, hits=""), page("", hits='<div class="bl_hit-count">１,２３４件 ２/６２ページ</div>')])
    f = {r["pos"]: r for r in K.card_fields(K.explode_cards(df)).collect()}
    assert [f[i]["orderable"] for i in range(7)] == [True, False, False, True, True, True, True]
    assert f[2]["button_text"] == "廃番" and f[1]["button_text"] is None
    assert f[3]["maker"] is None and f[3]["reject_reason"] is not None
    assert f[4]["jan"] is None and f[4]["reject_reason"] is not None
    assert f[5]["stock"] == ""  # the value is also read as a label line
    assert (f[6]["maker"], f[6]["name"]) == ("A & B ", " 名前")
    counts = {r["page_id"]: (r["hits"], r["pages"]) for r in K.page_counts(K.page_facts(df)).collect()}
    assert counts == {0: (None, None), 1: (1234, 62)}
    kept = extract(K.card_fields(K.explode_cards(df)), df.sparkSession.createDataFrame([("4900000000001",)], "jan string"))
    assert sorted(r["pos"] for r in kept.collect()) == [5, 6]


def test_classify_and_suggestions(spark):
    htmls = [
        page(card(1)),
        page("<p>該当商品が多すぎるので検索条件を追加してください</p>"),
        page("<p>該当商品がありませんでした</p>"),
        '<div class="bl_coment-wrap"><ul><li>ログアウトしました</li></ul></div>',
        '<p title="該当商品がありませんでした">x</p><!-- 該当商品がありませんでした -->',
        '<ul><li class="el_suggestion-item">山本ホーム</li><li class="a el_suggestion-item"> 桜田 </li><li class="el_suggestion-item"></li></ul>',
    ]
    df = _pages(spark, htmls)
    status = {r["page_id"]: r["status"] for r in K.classify_page(K.page_facts(df)).collect()}
    assert status == {0: "ok", 1: "too_many", 2: "empty", 3: "logged_out", 4: "ok", 5: "ok"}
    sugg = sorted(tuple(r) for r in K.suggested_makers(df).collect())
    assert sugg == [(5, 0, "山本ホーム"), (5, 1, " 桜田 "), (5, 2, "")]


def test_unrelated_and_broken_pages_give_no_cards(spark, tables):
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "html")
    assert K.card_fields(K.explode_cards(pages)).count() == 0
    df = _pages(spark, [None, "", "<div class='bl_item-area'><img src=x><img>", "<<<>>>&&&"])
    cards = K.explode_cards(df).collect()
    assert [(r["page_id"], r["pos"]) for r in cards] == [(2, 0)]


def test_carry_forward(spark):
    body = card(1) + card(2, jan=False) + card(3, title="なし")
    f = K.card_fields(K.explode_cards(_pages(spark, [page(body)])))
    filled = {r["pos"]: r for r in K.carry_forward(f, ["jan", "maker", "name"]).collect()}
    assert filled[1]["jan"] == "4900000000001"
    assert filled[2]["maker"] == "山川文具" and filled[2]["jan"] == "4900000000003"


def test_malformed_declarations_are_comments(spark):
    page = '<![foo[ x ]><div class="bl_hit-count">12345678901234567890件 3/4ページ</div>'  # made up
    facts = K.page_facts(spark.createDataFrame([(1, page)], "page_id long, html string"))
    assert tuple(K.page_counts(facts).first()) == (1, None, 4)
    assert K.classify_page(facts).first()["status"] == "ok"


def test_one_page_at_a_time_becomes_text():
    html = page("あ" * 100_000)
    batch = pa.RecordBatch.from_pydict({"page_id": list(range(400)), "html": [html] * 400})
    read = K.page_reader(K._suggestions, [K.CARD_FIELDS[0], K.CARD_FIELDS[1]], ["page_id"])
    tracemalloc.start()
    found = sum(out.num_rows for out in read(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == 0 and peak < 10 * len(html)


def test_long_blocks_take_one_search_a_label(spark):
    block = "品番\nfirst\n" + "x\n" * 30_000 + "品番\nlast\n" + "x\n" * 30_000
    df = spark.createDataFrame([(block,)], "block string")
    began = time.monotonic()
    assert df.select(*K.labelled_values(df["block"], ["商品コード", "品番"])).first()[:] == (None, "last")
    assert time.monotonic() - began < 30


def test_pages_without_html_are_reported_on_request(spark):
    df = _pages(spark, [page(card(1)), None])
    told = K.explode_cards(df, no_html="not UTF-8").where("parse_error is not null")
    assert [(r["page_id"], r["pos"], r["parse_error"]) for r in told.collect()] == [(1, None, "not UTF-8")]
    assert K.explode_cards(df).count() == 1


def test_captures_parse_each_page_once(spark, tmp_path, monkeypatch):
    lost = '<div class="bl_coment-wrap"><ul><li>ログアウトしました</li></ul></div>'
    rows = [(i, 0, f"/{i}", i, html) for i, html in enumerate([page(card(1) + card(2)), page(""), lost])]
    pages = spark.createDataFrame(rows, "page_id long, shard int, url string, fetched_at long, html string")
    known = spark.createDataFrame([], "jan string")
    parses, reader = [], K.page_reader
    monkeypatch.setattr(K, "page_reader", lambda *a: parses.append(a) or reader(*a))
    assert capture_run(pages, known, str(tmp_path / "run"), "1")["lines"].count() == 2 and len(parses) == 1
    assert tuple(capture_session(pages, known, str(tmp_path / "session")).first()) == (0, 2, 0, 2) and len(parses) == 2


def test_only_pages_with_suggestions_go_to_python(spark):
    plan = K.suggested_makers(_pages(spark, ["<p>"]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("MapInArrow") < plan.index("Contains(html")


def test_notices(spark):
    df = _pages(spark, [page(card(1)), "<p>", None])
    assert [tuple(r) for r in K.notices(df).orderBy("page_id").collect()] == [(0, "ようこそ"), (1, None), (2, None)]

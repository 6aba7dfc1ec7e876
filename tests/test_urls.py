"""URL rules: canonical form, page rewrite, result test and search URLs."""

import random
from urllib.parse import parse_qs, unquote, urlencode

from pyspark.sql import functions as F

from tanaban.functions import urls as U

from .conftest import ORIGIN


def _col(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "u string")
    return [r[0] for r in df.select(fn(F.col("u"))).collect()]


def test_canonical_examples(spark):
    got = _col(spark, U.normalize_url, ["/s?b=2&a=1&a=9&e=#top", "/s", "/s?q=%2541&r=x%20y&t=100%", None])
    assert got == ["/s?a=1&b=2", "/s?", "/s?q=A&r=x+y&t=100%25", None]


def _textbook(url):
    base, _, q = url.split("#")[0].partition("?")
    first = {k: unquote(v[0]) for k, v in parse_qs(q).items()}
    return base + "?" + urlencode(sorted(first.items()))


def test_canonical_agrees_with_urllib_and_ignores_order():
    # random URLs made up for the test, with blank, repeated and malformed parameters
    rnd = random.Random(3)
    keys = ["maker_name", "page", "a", "b+c", "%E3%81%82", "k"]
    vals = ["星橋", "1", "", "x y", "%2541", "%", "a+b", "%E3%81"]
    for _ in range(300):
        fields = [f"{rnd.choice(keys)}={rnd.choice(vals)}" for _ in range(rnd.randint(0, 5))] + rnd.choice([[], ["bare"]])
        url = "https://Shop.example/p?" + "&".join(fields) + rnd.choice(["", "#frag"])
        assert U.canonical_url(url) == _textbook(url)
        uniq = {}
        for f in fields:
            uniq.setdefault(f.split("=")[0], f)
        shuffled = list(uniq.values())
        rnd.shuffle(shuffled)
        assert U.canonical_url("https://Shop.example/p?" + "&".join(shuffled)) == U.canonical_url(
            "https://Shop.example/p?" + "&".join(uniq.values())
        )


def test_with_page(spark):
    got = _col(spark, lambda c: U.with_page(c, F.lit(2)), [
        "/filtering_search?page=1&m=x",
        "/filtering_search?m=x&page=1",
        "/filtering_search?per_page=5&m=x",
        "/other?page=1",
    ])
    assert got == ["/filtering_search?page=2&m=x", "/filtering_search?page=2&m=x&", "/filtering_search?page=2&per_page=5&m=x", None]


def test_is_result_and_search_url(spark):
    assert _col(spark, U.is_result_url, ["/a/search_error", "/tryangle/search_detail?x", "/ok"]) == [False, False, True]
    df = spark.createDataFrame(
        [("M", None, None, None, None), ("M", 0, 50, None, None), ("M", 0, 50, "A", None), ("M", 0, 50, "A", "あ")],
        "maker string, lo long, hi long, part_char string, kana string",
    )
    b = ORIGIN + "/tryangle/productsearch/filtering_search?"
    got = [r[0] for r in df.select(U.search_url(ORIGIN, *[F.col(c) for c in df.columns])).collect()]
    assert got == [
        b + "maker_name=M",
        b + "maker_name=M&base_price_over=0&base_price_under=50",
        b + "maker_name=M&part_number=A&base_price_over=0&base_price_under=50",
        b + "part_number=A&maker_name=M&haiban=1&base_price_over=0&base_price_under=50&keyword=あ&keyword_pattern=2",
    ]

"""Search planning: bands, facets and one refinement round."""

from pyspark.sql import functions as F

from tanaban.operators import search as S

SCHEMA = "probe_id long, maker string, lo long, hi long, part_char string, kana string, outcome string, landed_url string"


def test_bands_and_facets():
    assert [hi for _, hi in S.PRICE_BANDS] == [50, 100, 300, 1200, 6000, 36000, 252000, 2016000, 10000000]
    assert len(S.PART_CHARACTERS) == 36 and len(S.KANA) == 46 and len(set(S.KANA)) == 46
    assert S.KANA[:5] == list("あいうえお") and not {"が", "っ", "ゐ", "ゑ"} & set(S.KANA)


def test_next_probes(spark):
    rows = [
        (1, "M", None, None, None, None, "too_many", "/r"),
        (2, "M", 0, 50, None, None, "too_many", "/r"),
        (3, "M", 0, 50, "A", None, "too_many", "/r"),
        (4, "M", 301, 1200, "A", "あ", "too_many", "/r"),
        (5, "M", 301, 311, "A", "あ", "too_many", "/r"),
        (6, "M", None, None, None, None, "ok", "/x/search_error"),
        (7, "M", 0, 50, None, None, "ok", "/r"),
        (8, "M", 0, 50, None, None, "empty", "/r"),
        (9, "M", 0, 50, None, None, "logged_out", "/r"),
        (10, "M", 0, 50, None, None, None, "/r"),
        (11, "M", None, None, "B", None, "too_many", "/r"),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    out = S.next_probes(df, ~F.col("landed_url").contains("search_error")).collect()
    by = {}
    for r in out:
        by.setdefault(r["probe_id"], []).append(r)
    assert len(by[1]) == 9 and {r["action"] for r in by[1]} == {"split"}
    assert len(by[2]) == 36 and len(by[3]) == 46
    assert sorted((r["lo"], r["hi"]) for r in by[4]) == [(301, 600), (601, 1200)]
    assert [r["action"] for r in by[5]] == ["overflow"]
    assert [by[i][0]["action"] for i in (6, 7, 8, 9, 10)] == ["error", "collect", "none", "retry", "retry"]
    refined = sorted(tuple(r) for r in S.refine_band(df).collect())
    assert refined == [(4, 301, 600, False), (4, 601, 1200, False), (5, 301, 311, True)]
    facets = S.expand_facets(df).collect()
    assert len(facets) == 36 + 46 + 46
    assert {r["kana"] for r in facets if r["probe_id"] == 11} == set(S.KANA)
    assert len(by[11]) == 9  # a character without a band is still a maker-level probe here


def test_stated_pages(spark):
    df = spark.createDataFrame([("717件 1/36ページ",), ("１，２３４件 １/６２ページ",), (None,), ("なし",), ("1,200件",)], "t string")
    assert [r[0] for r in df.select(S.stated_pages(F.col("t"))).collect()] == [36, 62, None, None, 1200]

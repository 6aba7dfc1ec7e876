"""Spool lines: price repair, rejection reasons and a render-and-parse round trip."""

from pyspark.sql import functions as F

from tanaban.operators.spool import parse_records, price_split, spool_rejects
from tanaban.schema import RAW


def _lines(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")


CASES = [
    ("1200,800,1", "1200", "800"),
    ("1,200,800,1", "1200", "800"),
    ("12,000,8,400,1", "12000", "8400"),
    ("150,000,120,000,1", "150000", "120000"),
    ("1,500,1,050.50,1", "1500", "1050.50"),
    ("OPEN,-,1", "OPEN", "-"),
    ("150,500,120,000,1", "150500120", "000"),
    ("1,000,000,800,000,1", "1000", "000800000"),
    ("1200,800,100", "1200", "800"),
    (",800,1", "", "800"),
    ("1200,,1", "1200", ""),
]


def test_repair_prices(spark):
    lines = [f"49,P,N,{mid},5,/i/1.jpg,/u,M,C" for mid, _, _ in CASES]
    got = {r["line_no"]: (r["list_price"], r["cost_price"]) for r in price_split(_lines(spark, lines), keep=["line_no"]).collect()}
    assert got == {i: (lp, cp) for i, (_, lp, cp) in enumerate(CASES)}


def test_rejects(spark):
    lines = [
        "JAN,品番,商品名,税抜き定価,税抜き仕入れ値,発注単位,在庫数,画像URL,商品URL,メーカー名,注文番号",
        "a,b,c,d,e,f,g,h.jpg,i,j",
        "a,b,c,d,e,f,g,h,i,j,k",
        "a,b,c,1,2,5,/x.jpg,u,m,o,z",
        "a,b,c,1,2,3,4,1,5,/x.jpg,u,m",
        "",
        "49,P,N,1,2,1,5,/x.jpg,u,m,o",
    ]
    got = {r["line_no"]: r["reject_reason"] for r in spool_rejects(_lines(spark, lines)).collect()}
    assert got == {0: "no_anchor", 1: "short", 2: "no_anchor", 3: "few_prices", 4: "short_tail", 5: "short"}


def test_round_trip(spark):
    # made-up records, rendered as spool lines and parsed back
    recs = [
        ("4900000000001", "P-1", "ノート A4／青", "1200", "800", "1", "12", "/img/1.jpg", "/item/1", "山川文具", "C1"),
        ("", "P-2", "名", "OPEN", "-", "10個", "取寄品", "/img/2.jpg", "/item/2?a=1", "M", "C2"),
        (" 49", "P-3", "A", "", "", "", "", "/img/x.jpg", "", "", ""),
    ]
    lines = [",".join(r) for r in recs]
    parsed = parse_records(_lines(spark, lines), keep=["line_no"]).orderBy("line_no").collect()
    assert [tuple(r[c] for c in RAW) for r in parsed] == recs
    assert [r["repaired"] for r in parsed] == [False, False, False]
    extra = parse_records(_lines(spark, ["49,P,N,1,200,800,1,5,/x.jpg,u,m,o,tail"]), keep=["line_no"]).first()
    assert (extra["list_price"], extra["cost_price"], extra["order_no"], extra["repaired"]) == ("1200", "800", "o", True)


def test_empty_and_odd_lines_never_fail(spark):
    df = _lines(spark, [",,,,,,,,,,", "a" * 3, ".jpg," * 20, None]).withColumn("line", F.col("line"))
    assert parse_records(df).count() == 0
    assert spool_rejects(df).count() == 4


def test_reject_summary_matches_direct_count(spark, tables):
    import pyarrow.parquet as pq

    from tanaban.plans.records import reject_summary

    counts = {}
    for shard, raw in zip(*pq.read_table(f"{tables}/spool_lines.parquet", columns=["shard", "raw"]).to_pydict().values()):
        t = raw.decode("cp932", "ignore").strip().split(",")
        i = next((k for k, v in enumerate(t) if ".jpg" in v), -1)
        reason = (
            "short" if len(t) < 11 else "no_anchor" if i < 0 else "few_prices" if i < 7 else "short_tail" if i + 3 > len(t) - 1 else None
        )
        if reason:
            counts[(shard, reason)] = counts.get((shard, reason), 0) + 1
    got = {(r["shard"], r["reject_reason"]): r["lines"] for r in reject_summary(spark, tables).collect()}
    assert got == counts

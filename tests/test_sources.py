"""Snapshots, spool files and the published CSV: bytes, headers and run folders."""

import glob
import os
from datetime import datetime

import pyarrow as pa
from pyspark.sql import functions as F

from tanaban.schema import FEED, RAW
from tanaban.sources.feed_csv import _pack, _unpack, export_feed, feed_csv_lines
from tanaban.sources.snapshot import read_snapshot, write_snapshot
from tanaban.sources.spool import decode_spool, read_spool_files, spool_line_bytes, write_spool
from tanaban.operators.spool import parse_records


def _feed(spark):
    rows = [
        (2, "P-2", "4900000000002", 'A,"B"', 999999, "-1", False, True, False, 0, 999, "", "/i/2", "M", "C2"),
        (1, "P-1", "4900000000001", "のり①～", 1200, "800", True, False, True, 0, 0, "https://o/1.jpg", "/i/1", "M", "C1"),
    ]
    schema = "seq long, part_no string, jan string, name string, list_price long, cost_price string, made_to_order boolean, " \
             "backorder boolean, lot_only boolean, stock long, proper_stock long, image_url string, item_url string, maker string, order_no string"
    return spark.createDataFrame(rows, schema)


def test_csv_lines_and_bytes(spark):
    lines = {r["line_no"]: r for r in feed_csv_lines(_feed(spark), ["seq"]).collect()}
    assert lines[0]["line"].startswith("品番,JAN,商品名,税抜き定価")
    assert lines[1]["line"] == "P-1,4900000000001,のり①～,1200,800,受注生産,,有,0,0,https://o/1.jpg,/i/1,M,C1"
    assert lines[2]["line"] == 'P-2,4900000000002,"A,""B""",999999,-1,,取寄,,0,999,,/i/2,M,C2'
    assert bytes(lines[1]["bytes"]) == "P-1,4900000000001,のり,1200,800,受注生産,,有,0,0,https://o/1.jpg,/i/1,M,C1\r\n".encode("shift_jis")


def test_export_single_file(spark, tmp_path):
    when = datetime(2026, 11, 30, 1, 2, 3, 456789)
    path = export_feed(_feed(spark), str(tmp_path), ["seq"], when=when, single_file=True)
    assert path.endswith("csv/20261130/010203456789.csv")
    data = open(path, "rb").read()
    text = data.decode("shift_jis")
    assert text.count("\r\n") == 3 and text.endswith("\r\n")
    assert text.splitlines()[1].startswith("P-1,") and text.splitlines()[2].startswith("P-2,")


def test_snapshot_runs(spark, tmp_path):
    root = str(tmp_path / "snap")
    assert read_snapshot(spark, root).count() == 0
    assert read_snapshot(spark, root).columns == RAW
    one = spark.createDataFrame([(0, *["a"] * 11)], ", ".join(["seq long"] + [f"{c} string" for c in RAW]))
    write_snapshot(one, root, "20260101000000000000")
    two = one.union(one.withColumn("seq", F.lit(1).cast("long")))
    write_snapshot(two, root, "20260102000000000000")
    assert read_snapshot(spark, root, with_seq=True).count() == 2
    assert sorted(n for n in os.listdir(root) if not n.startswith(".")) == ["run=20260101000000000000", "run=20260102000000000000"]
    os.mkdir(os.path.join(root, "run=20260103000000000000"))  # a run that has not finished
    assert read_snapshot(spark, root, with_seq=True).count() == 2


def test_spool_bytes_round_trip(spark, tmp_path):
    # made-up records with characters cp932 cannot map
    recs = [("4900000000001", "P-1", "ノート①", "1200", "800", "1", "12", "/img/1.jpg", "/item/1", "山川", "C1"),
            ("49", "P-2", "xéy", "1", "2", "1", "5", "/i.jpg", "/u", None, "C2")]
    df = spark.createDataFrame(recs, ", ".join(f"{c} string" for c in RAW))
    encoded = {r["line"]: bytes(r["bytes"]) for r in spool_line_bytes(df).collect()}
    for line, raw in encoded.items():
        assert raw.decode("cp932") == line.encode("cp932", "ignore").decode("cp932")
    lines = spool_line_bytes(df).select(F.lit(0).alias("shard"), F.monotonically_increasing_id().alias("line_no"), "line")
    out = write_spool(lines, str(tmp_path / "spool"), "r1")
    back = read_spool_files(spark, out)
    assert {r["shard"] for r in back.collect()} == {0}
    parsed = parse_records(decode_spool(back), keep=["line_no"]).orderBy("line_no").collect()
    assert [r["name"] for r in parsed] == ["ノート①", "xy"]
    assert [r["maker"] for r in parsed] == ["山川", ""]


def test_feed_columns():
    assert len(FEED) == 14 and len(RAW) == 11


def test_export_keeps_order_across_partitions(spark, tmp_path):
    base = _feed(spark).limit(1)
    many = base.crossJoin(spark.range(700).withColumnRenamed("id", "k")).select(
        ((F.col("k") * 7919) % 700).alias("seq"), *[F.col(c) for c in FEED]
    ).repartition(5)
    path = export_feed(many.withColumn("part_no", F.concat(F.lit("P"), F.col("seq").cast("string"))), str(tmp_path), ["seq"],
                       when=datetime(2026, 1, 1), single_file=True)
    lines = open(path, "rb").read().decode("shift_jis").split("\r\n")
    assert lines[0].startswith("品番") and lines[-1] == ""
    assert [ln.split(",")[0] for ln in lines[1:-1]] == [f"P{i}" for i in range(700)]


def test_export_parts_concatenate_in_order(spark, tmp_path):
    base = _feed(spark).limit(1)
    many = base.crossJoin(spark.range(500).withColumnRenamed("id", "k")).select(
        ((F.col("k") * 31) % 500).alias("seq"), *[F.col(c) for c in FEED]
    ).withColumn("part_no", F.concat(F.lit("P"), F.col("seq").cast("string"))).repartition(6)
    folder = export_feed(many, str(tmp_path), ["seq"], when=datetime(2026, 1, 2), single_file=False)
    data = b"".join(open(f, "rb").read() for f in sorted(glob.glob(os.path.join(folder, "part-*"))))
    lines = data.decode("shift_jis").split("\r\n")
    assert lines[0].startswith("品番")
    assert [ln.split(",")[0] for ln in lines[1:-1]] == [f"P{i}" for i in range(500)]


def test_csv_lines_ordered_by_feed_columns(spark):
    lines = [r["line"] for r in feed_csv_lines(_feed(spark).drop("seq"), ["part_no", "jan"]).orderBy("line_no").collect()]
    assert [ln.split(",")[0] for ln in lines] == ["品番", "P-1", "P-2"]


def test_load_records_and_pages(spark, tmp_path):
    from tanaban.sources.pages import read_pages
    from tanaban.sources.spool import load_records

    assert load_records(spark).columns == RAW and load_records(spark).count() == 0
    # a made-up spool file of one worker, and a made-up key list
    spool_dir = tmp_path / "spool"
    spool_dir.mkdir()
    (spool_dir / "output_1.txt").write_bytes(
        "JAN,品番\n49,P,名前,1,200,800,1,5,/i.jpg,/u,M,C\n".encode("cp932")
    )
    recs = load_records(spark, str(spool_dir)).collect()
    assert [(r["shard"], r["line_no"], r["list_price"], r["cost_price"]) for r in recs] == [(1, 1, "1200", "800")]
    keys = tmp_path / "makers.csv"
    keys.write_bytes('name\n山本,x\n\n"B,""b"""\n'.encode("cp932"))
    assert sorted(r[0] for r in load_records(spark, str(keys)).collect()) == ['B,"b"', "山本"]
    pages_dir = tmp_path / "pages"
    pages_dir.mkdir()
    (pages_dir / "p1.html").write_text('<div class="bl_item-area">x</div>', encoding="utf-8")
    pages = read_pages(spark, str(pages_dir), fmt="html").collect()
    assert len(pages) == 1 and pages[0]["html"].startswith("<div") and pages[0]["url"].endswith("p1.html")


def test_full_run_writes(spark, tables, tmp_path):
    from tanaban.plans.records import publish, spool_text

    out = publish(spark, spool_text(spark, tables), str(tmp_path / "run"))
    assert spark.read.parquet(out["duplicates"]).count() == 0
    assert spark.read.parquet(out["rejects"]).count() > 0
    parts = sorted(glob.glob(os.path.join(out["csv"], "part-*")))
    text = b"".join(open(p, "rb").read() for p in parts).decode("shift_jis")
    assert text.startswith("品番,JAN") and text.count("\r\n") == out["feed"].count() + 1


def test_ledger_csv(spark, tmp_path):
    from tanaban.sources.keys import read_ledger_csv

    # made-up ledgers: one in UTF-8, one in cp932, with a quoted cell holding a comma
    (tmp_path / "u").mkdir()
    (tmp_path / "u" / "l.csv").write_bytes('山本\r\n"a,b",c\r\nx \r\n\r\n'.encode("utf-8"))
    (tmp_path / "c").mkdir()
    (tmp_path / "c" / "l.csv").write_bytes('山本\n"a,b",c\nx \n\n'.encode("cp932"))
    want = ["a,b", "c", "x ", "山本"]
    assert sorted(r[0] for r in read_ledger_csv(spark, str(tmp_path / "u")).collect()) == want
    assert sorted(r[0] for r in read_ledger_csv(spark, str(tmp_path / "c"), encoding="cp932").collect()) == want


def test_ledgers_and_spools_read_back_over_two_runs(spark, tmp_path):
    from tanaban.sources.keys import read_ledger_csv, write_keys

    # made-up keys and lines of two workers
    for run, first in (("r1", 0), ("r2", 10)):
        keys = [(s, f"https://shop.example/search/?maker=M{first + s}") for s in (0, 1)]
        write_keys(spark.createDataFrame(keys, "shard int, entry string"), str(tmp_path / "ledger"), partition_by=["shard"])
        lines = [(s, i, f"line {first + i} of {s}") for s in (0, 1) for i in range(3)]
        out = write_spool(spark.createDataFrame(lines, "shard int, line_no long, line string"), str(tmp_path / "spool"), run)
        back = decode_spool(read_spool_files(spark, out)).select("shard", "line_no", "line")
        assert sorted(map(tuple, back.collect())) == lines
    got = sorted(r["entry"] for r in read_ledger_csv(spark, str(tmp_path / "ledger")).collect())
    assert got == sorted(f"https://shop.example/search/?maker=M{n}" for n in (0, 1, 10, 11))
    assert sorted(os.listdir(tmp_path / "spool")) == ["run=r1", "run=r2"]


def test_single_file_is_put_in_order_from_packed_lines():
    lines = [f"P-{i},4900000000000,ノート,1200,800".encode("shift_jis") for i in range(10_000)]
    batch = pa.RecordBatch.from_pydict({"part": pa.array([3] * len(lines), pa.int32()), "value": pa.array(lines, pa.binary())})
    packed = list(_pack(iter([batch, batch])))
    assert [p.select(["part", "block"]).to_pylist() for p in packed] == [[{"part": 3, "block": 0}], [{"part": 3, "block": 1}]]
    assert sum(p.nbytes for p in packed) < batch.nbytes / 2
    assert [v for p in _unpack(iter(packed)) for v in p.column("value").to_pylist()] == lines * 2

"""The published feed file: CSV with Japanese headers and flag words, Shift-JIS, CRLF.

Lines are built with native string functions and numbered in input order with the
distributed ranking of `operators.ordering`; only the final charset encoding is Python.
The text writer receives the encoded bytes unchanged. On request the output is one
file at `csv/YYYYMMDD/HHMMSSffffff.csv`; otherwise a folder of ordered parts, the
header leading the first part.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator, Sequence
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tanaban.functions.text import encode_text
from tanaban.operators.ordering import with_position
from tanaban.schema import FEED, FEED_HEADERS, FLAG_WORDS
from tanaban.storage import join_path, list_files, new_job_dir, remove_own, rename

FEED_ENCODING = "shift_jis"


def csv_field(c: Column) -> Column:
    """A CSV field: quoted, with quotes doubled, when it holds a comma, quote or line break."""
    s = F.coalesce(c.cast("string"), F.lit(""))
    return F.when(
        s.rlike('[,"\r\n]'), F.concat(F.lit('"'), F.replace(s, F.lit('"'), F.lit('""')), F.lit('"'))
    ).otherwise(s)


def _line(cols: Sequence[Column]) -> Column:
    return F.concat_ws(",", *[csv_field(c) for c in cols])


def _flag_words(feed: DataFrame) -> list[Column]:
    types = dict(feed.dtypes)
    return [
        F.when(F.col(c), F.lit(FLAG_WORDS[c])).otherwise(F.lit("")) if types.get(c) == "boolean" else F.col(c)
        for c in FEED
    ]


def feed_csv_lines(feed: DataFrame, order: Sequence[str], encoding: str = FEED_ENCODING) -> DataFrame:
    """(line_no, line, bytes): line 0 is the header, line k the k-th feed row by `order`.

    `feed` holds the feed columns (flags as booleans or already as words) and the order
    columns; `bytes` is the line plus CRLF in the target charset, unmappable characters
    dropped."""
    spark = feed.sparkSession
    cols = list(dict.fromkeys([*order, *FEED]))
    ranked = with_position(feed.select(*cols), list(order), "_pos")
    body = ranked.select((F.col("_pos") + 1).alias("line_no"), _line(_flag_words(ranked)).alias("line"))
    header = spark.createDataFrame([(0, ",".join(FEED_HEADERS))], "line_no long, line string")
    return header.unionByName(body).withColumn("bytes", encode_text(F.col("line"), encoding, "\r\n"))


PACKED = "part int, block int, lines binary"


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch of sorted lines as one compressed value, with its place."""
    for block, batch in enumerate(b for b in batches if b.num_rows):
        lines = pa.array([zlib.compress(pickle.dumps(batch.column("value").to_pylist()))], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("part")[:1], pa.array([block], pa.int32()), lines], names=["part", "block", "lines"])


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lines in batch.column("lines"):
            yield pa.RecordBatch.from_arrays([pa.array(pickle.loads(zlib.decompress(lines.as_py())), pa.binary())], names=["value"])


def export_feed(
    feed: DataFrame,
    root: str,
    order: Sequence[str],
    when: datetime | None = None,
    single_file: bool = False,
    encoding: str = FEED_ENCODING,
    lead: dict[str, str] | None = None,
) -> str:
    """Write the feed file under `root`; returns its path.

    `lead` names columns to write before those of the feed, with their headers.

    The lines are written in `line_no` order through the text writer with CRLF ends;
    parts are named in line order.
    With `single_file` the result is exactly `root/csv/YYYYMMDD/HHMMSSffffff.csv`
    (one task writes it, but all sort: it gets packed blocks of lines to put in order); otherwise that name is a folder of ordered parts."""
    spark = feed.sparkSession
    when = when or datetime.now(timezone.utc)
    target = join_path(root, "csv", when.strftime("%Y%m%d"), when.strftime("%H%M%S%f") + ".csv")
    # The header sorts first (_k = 0), rows follow in `order`; writing needs no line numbers.
    lead = lead or {}
    body = feed.select(F.lit(1).alias("_k"), *order, _line([*map(F.col, lead), *_flag_words(feed)]).alias("line"))
    header = feed.sparkSession.createDataFrame([(0, ",".join([*lead.values(), *FEED_HEADERS]))], "_k int, line string")
    lines = body.unionByName(header, allowMissingColumns=True)
    keys = ["_k", *order]
    # a global sort: range partitions in key order, and parts are named by partition
    ordered = lines.orderBy(*keys)
    value = encode_text(F.col("line"), encoding)
    if not single_file:
        ordered.select(value.cast("string").alias("value")).write.mode("errorifexists").option("lineSep", "\r\n").text(target)
        return target
    packed = ordered.select(F.spark_partition_id().alias("part"), value.alias("value")).mapInArrow(_pack, PACKED)
    single = packed.repartition(1).sortWithinPartitions("part", "block").mapInArrow(_unpack, "value binary").select(F.col("value").cast("string"))
    staging = new_job_dir(spark, "feed_staging")
    single.write.option("lineSep", "\r\n").text(staging)
    parts = [f for f in list_files(spark, staging) if f.rsplit("/", 1)[-1].startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    rename(spark, parts[0], target)
    remove_own(spark, staging)
    return target

"""The whole catalogue of raw records in buckets of barcodes, so that a refresh rewrites only
the buckets that it touches.

Barcodes of one maker mostly share their first digits, and these choose the bucket: a run
over a few makers touches few buckets, and a large maker is still spread over many. Each
refresh writes one part with its buckets; of each bucket, the newest part that has it counts.
Buckets that no record falls into keep their files, and earlier states stay readable.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tanaban.functions import clean as C
from tanaban.operators.feed import drop_missing_jan
from tanaban.schema import RAW, RAW_SCHEMA
from tanaban.sources.journal import Journal
from tanaban.storage import join_path, list_dirs, own_work_tables, stage

CATALOG = "catalog"
#: Number of buckets, and the leading digits of a barcode that choose one. Stores that exist
#: already can't be read with other values.
BUCKETS, MAKER_DIGITS = 64, 9


def barcode(jan: str = "jan") -> Column:
    return C.normalize_jan(C.clean_text(jan))


def bucket_of(jan: Column) -> Column:
    """Bucket of a normalised barcode."""
    return F.pmod(F.xxhash64(F.substring(jan, 1, MAKER_DIGITS)), F.lit(BUCKETS)).cast("int")


def bucket_paths(journal: Journal) -> dict[int, str]:
    """Where each bucket's records are."""
    found = {}
    for part in journal.parts(CATALOG):  # oldest first, so that later ones win
        names = [name for name in list_dirs(journal.spark, part) if name.startswith("bucket=")]
        found |= {int(name.removeprefix("bucket=")): join_path(part, name) for name in names}
    return found


def read_catalog(journal: Journal, buckets: Iterable[int] | None = None) -> DataFrame:
    """All raw records, or those of some `buckets`; empty if there are none."""
    paths = bucket_paths(journal)
    wanted = [paths[b] for b in (paths if buckets is None else buckets) if b in paths]
    spark = journal.spark
    return spark.read.schema(RAW_SCHEMA).parquet(*wanted) if wanted else spark.createDataFrame([], RAW_SCHEMA)


def lay_over(journal: Journal, records: DataFrame) -> list[int]:
    """Put raw `records` in the place of all earlier ones with the same normalised barcodes.

    Repeated records are kept; records without a barcode are left out. Returns the buckets
    that were rewritten. A run that is stopped before its commit changes nothing."""
    with own_work_tables(journal.spark):
        new = drop_missing_jan(records.select(*RAW)).withColumn("_jan", barcode())
        new = stage(new.withColumn("bucket", bucket_of(F.col("_jan"))), "catalog_changes")
        touched = sorted(r["bucket"] for r in new.select("bucket").distinct().collect())  # at most BUCKETS
        if not touched:
            return []
        before = read_catalog(journal, touched).withColumn("_jan", barcode())
        kept = before.join(new.select("_jan").distinct(), "_jan", "left_anti").withColumn("bucket", bucket_of(F.col("_jan")))
        part = journal.new_part(CATALOG)
        # rebalancing splits large buckets over several tasks and files
        new.unionByName(kept).drop("_jan").hint("rebalance", "bucket").write.partitionBy("bucket").parquet(part)
    still_read = {path.rsplit("/", 1)[0] for b, path in bucket_paths(journal).items() if b not in touched}
    journal.commit({CATALOG: part}, tuple(p for p in journal.parts(CATALOG) if p not in still_read))
    return touched

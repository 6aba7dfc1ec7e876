"""Where jobs keep their own files, and small file-system steps through Hadoop.

Jobs that must write (snapshots, stream checkpoints, published files) work under the
folder the session names in `spark.checkpoint.dir`, which on a cluster is shared storage.
Only when the session names none (a local run or a test) is a folder set here.
All file operations go through Hadoop's FileSystem, so they work on HDFS or object stores.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from hashlib import sha256

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


_ROOTS: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared folder for job files: the session's `spark.checkpoint.dir`.

    If a local session names none, a folder beside the SQL warehouse is used and registered
    as the context's checkpoint folder (the setting itself cannot change at runtime). On a
    cluster the setting is required."""
    sc = spark.sparkContext
    key = sc.applicationId
    if key not in _ROOTS:
        root = spark.conf.get(CHECKPOINT_CONF, None)
        if not root:
            if sc.master != "local" and not sc.master.startswith("local["):
                raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
            warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
            root = warehouse.rstrip("/") + "-checkpoints"
        if not sc._jsc.sc().getCheckpointDir().isDefined():
            sc.setCheckpointDir(root)
        _ROOTS[key] = root.rstrip("/")
    return _ROOTS[key]


def run_id(now: datetime | None = None) -> str:
    """A sortable run name: UTC date and time to the microsecond."""
    now = now or datetime.now(timezone.utc)
    return now.strftime("%Y%m%d%H%M%S%f")


def new_run_name() -> str:
    """A run name that no other run has, even one of the same microsecond."""
    return f"{run_id()}-{uuid.uuid4().hex[:8]}"


def new_job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job` under the work root."""
    return f"{work_root(spark)}/{job}/{new_run_name()}"


def lasting_job_dir(spark: SparkSession, job: str, tables: str) -> str:
    """The folder in which every run of `job` over the same folder of tables finds what the
    runs before it left."""
    return f"{work_root(spark)}/{job}/{sha256(tables.rstrip('/').encode()).hexdigest()[:16]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of `path` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().toString() for s in fs.listStatus(p) if s.isFile())


def read_text(spark: SparkSession, path: str) -> str:
    """A small text file."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that must not exist yet."""
    fs, p = _fs(spark, path)
    stream = fs.create(p, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def join_path(*parts: str) -> str:
    return "/".join([parts[0].rstrip("/")] + [p.strip("/") for p in parts[1:]])


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created earlier in the same run (never an input path)."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


_NOTED: list[list[str]] = []


@contextmanager
def noted_work_tables() -> Iterator[list[str]]:
    """Lists the work tables that `stage` writes inside the block, so that the job can remove
    them with `remove_own` once nothing reads them any more."""
    _NOTED.append([])
    try:
        yield _NOTED[-1]
    finally:
        _NOTED.pop()


@contextmanager
def own_work_tables(spark: SparkSession) -> Iterator[None]:
    """Removes the work tables written inside the block at its end, whether it fails or not.
    What the block returns must not read them."""
    with noted_work_tables() as written:
        try:
            yield
        finally:
            for path in written:
                remove_own(spark, path)


def stage(df, job: str):
    """Write `df` as a Parquet work table under the work root and return it read back.

    Used where a plan reads the same expensive input several times: later branches read
    columnar files instead of recomputing Python steps, and the written table cuts the
    lineage, so a lost executor never forces a recompute from the raw input."""
    spark = df.sparkSession
    path = new_job_dir(spark, f"staging/{job}")
    for noted in _NOTED:
        noted.append(path)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are; a single file as a
    one-file glob (the source lists folders or globs, not plain files)."""
    if is_file(spark, path):
        return path[:-1] + "[" + path[-1] + "]"
    return path

"""Columns computed from text by Python inside tasks, a few hundred rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Rows handed to Python code at once; keeps the memory of a task small whatever the batch size.
ROWS_AT_ONCE = 256


def without(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """`df` less the columns called `names`, in any case."""
    taken = {n.lower() for n in names}
    return df.select([df[f"`{c}`"] for c in df.columns if c.lower() not in taken])


def with_computed(
    df: DataFrame,
    schema: str,
    start: Callable[[], Callable],
    inputs: Sequence[str] = ("text",),
    drop: Sequence[str] = (),
    rows_at_once: int = ROWS_AT_ONCE,
) -> DataFrame:
    """Add the columns of `schema` (a DDL string), computed from the columns `inputs`.

    `start` runs once in each task and returns a function that takes one Python list per
    input column and returns one sequence per new column. Columns in `drop` are read but
    not returned. Input columns with the name of a new one are replaced."""
    added = StructType.fromDDL(schema)
    gone = {n.lower() for n in drop}
    clash = {f.name.lower() for f in added} - {n.lower() for n in inputs}
    df = without(df, list(clash))
    kept = [i for i, c in enumerate(df.columns) if c.lower() not in gone | {f.name.lower() for f in added}]
    at = [[c.lower() for c in df.columns].index(n.lower()) for n in inputs]
    out = StructType([df.schema[i] for i in kept] + list(added))
    types = to_arrow_schema(added).types
    names = out.names

    def run(batches):
        import pyarrow as pa

        compute = start()
        for batch in batches:
            for lo in range(0, batch.num_rows, rows_at_once):
                part = batch.slice(lo, rows_at_once)
                found = compute(*(part.column(i).to_pylist() for i in at))
                new = [pa.array(v, type=t) for v, t in zip(found, types, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(i) for i in kept] + new, names=names)

    return df.mapInArrow(run, out)


def remainder(doc_id: Column, parts: int) -> Column:
    """crc32 of the id as text, modulo `parts`; a missing id gives 0."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts, F.lit(0))

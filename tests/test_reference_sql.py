"""Each job against its reference SQL, run by DuckDB over the same tables."""

import glob
import os
from collections import Counter

import duckdb
import pytest

from tanaban.plans import pages, records, search
from tanaban.plans.sql import reference_sql

JOBS = {
    name: getattr(mod, name)
    for mod in (records, search, pages)
    for name in reference_sql()
    if getattr(getattr(mod, name, None), "__module__", None) == mod.__name__
}


def _norm(v):
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, float) and v == int(v):
        return int(v)
    return v


def _bag(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _duck(folder, sql):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", sorted(reference_sql()))
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_dir, name, which):
    folder = os.path.join(data_dir, which)
    if not os.path.isdir(folder):
        pytest.skip(f"no {which} tables")
    assert name in JOBS
    got = _bag(JOBS[name](spark, folder).collect())
    want = _bag(_duck(folder, reference_sql()[name]))
    assert got == want, (name, list((got - want).items())[:3], list((want - got).items())[:3])

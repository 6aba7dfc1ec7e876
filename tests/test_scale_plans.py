"""Scale properties: a hot key holding a third of the rows, and partial steps before shuffles."""

import random

from tanaban.operators.dedup import first_per_key, mark_repeats, resolve_jans


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _hot(spark, n=3000):
    rnd = random.Random(11)
    rows = []
    for i in range(n):
        jan = "0000000000000" if i % 3 == 0 else f"49{rnd.randint(0, 400):011d}"
        rows.append((i, jan, rnd.choice("ab"), rnd.choice("pq")))
    return rows, spark.createDataFrame(rows, "seq long, jan string, name string, part_no string")


def test_hot_key_results(spark):
    rows, df = _hot(spark)
    by = {}
    for r in rows:
        by.setdefault(r[1], []).append(r)
    want_first = {v[0][0] for v in by.values()}
    want_clean = {v[0][0] for v in by.values() if len({(x[2], x[3]) for x in v}) == 1}
    assert {r["seq"] for r in resolve_jans(df, "keep_first", ["seq"]).collect()} == want_first
    assert {r["seq"] for r in resolve_jans(df, "drop_conflicts", ["seq"]).collect()} == want_clean
    seen, reps = set(), set()
    for r in rows:
        if r[1:] in seen:
            reps.add(r[0])
        seen.add(r[1:])
    got = {r["seq"] for r in mark_repeats(df, ["jan", "name", "part_no"], ["seq"]).collect() if r["repeat"]}
    assert got == reps


def test_partial_steps_before_shuffles(spark):
    _, df = _hot(spark, 300)
    conflicts = _plan(resolve_jans(df, "drop_conflicts", ["seq"]))
    assert "partial_min_by" in conflicts and "partial_max" in conflicts
    firsts = _plan(first_per_key(df, ["jan"], ["seq"]))
    assert "WindowGroupLimit" in firsts and "Partial" in firsts
    repeats = _plan(mark_repeats(df, ["jan", "name", "part_no"], ["seq"]))
    assert "partial_min" in repeats

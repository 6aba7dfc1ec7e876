"""Price bands against a walk over sorted prices, and against every possible cut."""

import random
from collections import Counter, defaultdict
from functools import cache

import pytest

from tanaban.operators.bands import fewest_bands

TOP = 10_000_000


def greedy(products, cap, top=TOP):
    """Rows (maker, lo, hi, products, covered)."""
    by_maker = defaultdict(Counter)
    for maker, price in products:
        by_maker[maker or ""][price] += 1
    out = []
    for maker, prices in by_maker.items():
        if sum(prices.values()) <= cap:
            out.append((maker, None, None, sum(prices.values()), True))
            continue
        bands = []
        for price in sorted(p for p in prices if p is not None and 0 <= p <= top):
            if bands and bands[-1][1] + prices[price] <= cap:
                bands[-1][1] += prices[price]
            else:
                bands.append([price, prices[price]])
        starts = [0, *(b[0] for b in bands[1:]), top + 1]
        out += [(maker, lo, hi - 1, n, True) for lo, hi, (_, n) in zip(starts, starts[1:], bands)]
        rest = sum(n for p, n in prices.items() if p is None or not 0 <= p <= top)
        out += [(maker, None, None, rest, False)] * (rest > 0)
    return out


def by_text(found):
    return sorted(map(tuple, found), key=str)


@pytest.mark.parametrize("cap", [1, 7, 40])
def test_against_a_walk(spark, cap):
    rng = random.Random(cap)
    products = [(m, rng.choice((None, TOP, TOP + 1, 0, rng.randrange(60), int(1.2 ** rng.randrange(80))))) for m in "aaaaab" for _ in range(120)]
    products += [("hot", 100)] * 300 + [("hot", 99), ("hot", 101), ("few", 5), (None, 3), ("", 4)]
    frame = spark.createDataFrame(products, "maker string, price long")
    assert by_text(fewest_bands(frame, cap).collect()) == by_text(greedy(products, cap))
    assert fewest_bands(frame.where("false"), cap).count() == 0


def test_no_cut_has_fewer_bands(spark):
    rng = random.Random(5)
    cap = 6
    counts = {f"m{k}": [rng.randrange(1, 8) for _ in range(9)] for k in range(30)}
    products = [(m, i) for m, ns in counts.items() for i, n in enumerate(ns) for _ in range(n)]
    found = Counter(r["maker"] for r in fewest_bands(spark.createDataFrame(products, "maker string, price long"), cap).collect())
    for maker, ns in counts.items():

        @cache
        def fewest(start):
            if start == len(ns):
                return 0
            ends = (e for e in range(start + 1, len(ns) + 1) if e == start + 1 or sum(ns[start:e]) <= cap)
            return min(1 + fewest(e) for e in ends)

        assert found[maker] == fewest(0)

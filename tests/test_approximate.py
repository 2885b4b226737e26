"""Approximate answers against brute-force exact answers."""

from collections import Counter, defaultdict

from tradelens.operators import analytics as a
from tradelens.operators.cleaning import typed_transactions
from tradelens.sources.tables import trade_lines


def _typed(spark, d):
    return typed_transactions(trade_lines(spark, d))


def _rank_ok(values, v, target, tol):
    below = sum(1 for x in values if x < v)
    equal = sum(1 for x in values if x == v)
    lo, hi = below + 1, below + equal
    return equal > 0 and lo - tol <= target <= hi + tol


def test_distinct_commodities_within_five_percent(spark, sf001):
    typed = _typed(spark, sf001)
    exact = defaultdict(set)
    for r in typed.select("country", "commodity_code").collect():
        if r[0] is not None and r[1] is not None:
            exact[r[0]].add(r[1])
    got = dict(a.approx_distinct_commodities_by_country(typed).collect())
    assert got.keys() == exact.keys()
    for k, codes in exact.items():
        assert abs(got[k] - len(codes)) <= 0.05 * len(codes)


def test_median_rank_error(spark, sf001):
    typed = _typed(spark, sf001)
    prices = defaultdict(list)
    for y, p in typed.select("year", "price").collect():
        if p is not None:
            prices[y].append(p)
    for r in a.approx_median_price_by_year(typed).collect():
        vals = prices[r["year"]]
        assert r["n"] == len(vals)
        # For small n no integer rank lies within 0.01 n of n/2; allow the
        # neighbouring rank as well.
        assert _rank_ok(vals, r["median_price"], len(vals) / 2, max(0.01 * len(vals), 1.0))


def test_percentiles_rank_error(spark, sf001):
    typed = _typed(spark, sf001)
    prices = defaultdict(list)
    for cat, p in typed.select("category", "price").collect():
        if p is not None and cat is not None:
            prices[cat].append(p)
    for r in a.approx_price_percentiles_by_category(typed).collect():
        vals = prices[r["category"]]
        n = len(vals)
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert _rank_ok(vals, r[col], q * n, max(0.01 * n, 1.0))


def test_frequent_commodities_bounds(spark, sf001):
    typed = _typed(spark, sf001)
    codes = [r[0] for r in typed.select("commodity_code").collect()]
    total = len(codes)
    freq = Counter(c for c in codes if c is not None)
    got = dict(a.frequent_commodities(typed, 0.01).collect())
    for code, f in freq.items():
        if f > 0.011 * total:
            assert code in got
        if f < 0.009 * total:
            assert code not in got
    for code, n in got.items():
        assert abs(n - freq[code]) <= 0.001 * total

import math
import os

import numpy as np
import pytest

from tradelens.operators import indicators as ind
from tradelens.operators.cleaning import typed_transactions
from tradelens.plans import indicators as jobs
from tradelens.sources.tables import trade_lines
from typed_rows import typed_rows


def _sale(category, year, code, price, weight=1.0):
    return {"country": "A", "category": category, "year": year, "commodity_code": code, "price": price, "weight": weight}


def test_price_index_compares_the_same_goods(spark):
    rows = [_sale("x", 2000, "1", 10.0), _sale("x", 2000, "2", 5.0), _sale("x", 2001, "1", 20.0), _sale("x", 2001, "3", 900.0),
            _sale("x", 2002, "1", 60.0, 2.0), _sale("x", 2004, "1", 1.0), _sale("x", 2005, "1", 3.0), _sale("x", 2005, "TOTAL", 7.0)]
    got = ind.price_index_by_category(typed_rows(spark, rows)).orderBy("year").collect()
    assert [(r.year, r.matched, r.base_year) for r in got] == [
        (2000, 0, 2000), (2001, 1, 2000), (2002, 1, 2000), (2004, 0, 2004), (2005, 1, 2004)]
    assert all(math.isclose(r.price_index, p) for r, p in zip(got, [100, 200, 300, 100, 300]))


def _exports(links):
    """Countries that export equal amounts of their categories, which makes each a speciality if others lack it."""
    return [{"country": c, "year": 2000, "category": g, "flow": "Export", "price": 1.0} for c, gs in links.items() for g in gs]


def test_goods_exported_by_the_same_countries(spark):
    rows = typed_rows(spark, _exports({"A": "xy", "B": "xy", "C": "xz", "D": "w"}))
    got = {(r.category_a, r.category_b): (r.together, r.proximity) for r in ind.goods_exported_together(rows).collect()}
    assert got == {("x", "y"): (2, 2 / 3), ("x", "z"): (1, 1 / 3)}


def _plain_complexity(links):
    """Scores from the dense matrix of all links, for one connected group."""
    pairs, goods = sorted({p for p, _ in links}), sorted({g for _, g in links})
    m = np.zeros((len(pairs), len(goods)))
    for p, g in links:
        m[pairs.index(p), goods.index(g)] = 1
    values, vectors = np.linalg.eig((m / m.sum(1, keepdims=True)) @ (m / m.sum(0)).T)
    order = np.argsort(-values.real)
    score = vectors[:, order[1]].real
    score = (score - score.mean()) / score.std()
    return dict(zip(pairs, score * (1 if np.corrcoef(score, m.sum(1))[0, 1] >= 0 else -1))), values.real[order]


def test_complexity_equals_the_dense_solution(spark):
    countries = {"A": "uvwxyz", "B": "vwxyz", "C": "yz", "D": "z", "E": "yz", "F": "uvz", "G": "pq"}
    typed = typed_rows(spark, _exports(countries))
    links = [((r.country, r.year), r.category) for r in ind.specialised(typed).collect()]
    largest = [(p, g) for p, g in links if p[0] != "G"]
    wanted, values = _plain_complexity(largest)
    assert values[1] - values[2] > 1e-6
    scored, categories = ind.economic_complexity(typed)
    got = {(r.country, r.year): r.complexity for r in scored.collect()}
    assert got.keys() == wanted.keys() and all(math.isclose(got[k], v, abs_tol=1e-9) for k, v in wanted.items())
    assert {r.category for r in categories.collect()} == {g for _, g in largest}


def test_complexity_without_differences(spark):
    got, _ = ind.economic_complexity(typed_rows(spark, _exports({"A": "xy", "B": "xy"})))
    assert sorted(map(tuple, got.collect())) == [("A", 2000, 2, None), ("B", 2000, 2, None)]
    assert ind.economic_complexity(typed_rows(spark, []))[0].collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_complexity_solves_its_equations(spark, data_root, folder):
    """Each category's score is the mean of its countries' scores, up to one factor and shift."""
    data_dir = os.path.join(data_root, folder)
    got = {(r.country, r.year): r for r in jobs.economic_complexity(spark, data_dir).collect()}
    held = {}
    for r in ind.specialised(typed_transactions(trade_lines(spark, data_dir))).collect():
        if (r.country, r.year) in got:
            held.setdefault((r.country, r.year), set()).add(r.category)
    assert {k: len(v) for k, v in held.items()} == {k: r.categories for k, r in got.items()}
    score = np.array([got[k].complexity for k in held])
    assert abs(score.mean()) < 1e-9 and abs(score.std() - 1) < 1e-9
    of_category = {}
    for k in held:
        for c in held[k]:
            of_category.setdefault(c, []).append(got[k].complexity)
    back = np.array([np.mean([np.mean(of_category[c]) for c in held[k]]) for k in held])
    slope, shift = np.polyfit(score, back, 1)
    assert 0 < slope < 1 and np.allclose(back, slope * score + shift, atol=1e-8)

import numpy as np
import pytest

from tradelens.llm import hard_negatives
from tradelens.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score string, a string, b string"


def _rows():
    """Vectors of a few labels, some of them close to another label's, with odd rows."""
    rng = np.random.default_rng(5)
    centre = rng.normal(0, 0.4, (4, 8))
    rows = [(i, (centre[(i + (i % 7 == 0)) % 4] + rng.normal(0, 0.15, 8)).tolist(), i % 4) for i in range(240)]
    rows += [(300 + i, rows[9][1], 2) for i in range(6)]  # ties
    rows += [(310, [0.0] * 8, 1), (311, None, 1), (312, [None] * 8, 1), (313, [float("inf")] * 8, 1), (314, rows[3][1], None)]
    rows += [(315, [], 1), (316, [1.0, 2.0], 1), (None, rows[5][1], 1), (317, rows[5][1], 9)]
    return rows


def _brute_force(rows, anchors, positives=5, negatives=3):
    good = [(i, np.floor(256 * np.array(x)).astype(int), y) for i, x, y in rows
            if None not in (i, x, y) and len(x) == 8 and None not in x and np.isfinite(x).all()]
    out = set()
    for anchor, own, label in good:
        if anchor not in anchors:
            continue
        ranked = sorted((-int(own @ x), i, y) for i, x, y in good if i != anchor)
        for minus, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            fits = [r for r in ranked if r[2] != label and 50 * -minus <= 100 * -r[0] <= 95 * -minus]
            out |= {(anchor, positive, k, i, -minus, -s) for k, (s, i, _) in enumerate(fits[:negatives], 1)}
    return out


@pytest.mark.parametrize("block_rows", [8192, 50])
def test_negatives_equal_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    rows = _rows()
    frame = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA).repartition(3)
    anchors = {*range(0, 240, 9), 300, 310, 311, 312, 313, 314, 317}
    found = mine_hard_negatives(frame, frame.where(frame.vec_id.isin(list(anchors)))).collect()
    wanted = _brute_force(rows, anchors)
    assert len(wanted) > 150
    assert len(found) == len(wanted) and {tuple(r) for r in found} == wanted


def test_empty_tables_and_repeated_rows(spark):
    frame = spark.createDataFrame([(*r, "x", "y", "z") for r in _rows()], SCHEMA)
    assert mine_hard_negatives(frame, frame.limit(0)).collect() == []
    assert mine_hard_negatives(frame.limit(0), frame).collect() == []
    one = spark.createDataFrame([(1, [1.0], 0), (1, [1.0], 0), (2, [1.0], 0), (3, [0.9], 1), (3, [0.9], 1)], "vec_id long, embedding array<float>, label int")
    found = mine_hard_negatives(one, one.where("vec_id = 1")).collect()
    assert [(r.positive_id, r.rank, r.negative_id) for r in sorted(found)] == [(2, 1, 3), (2, 2, 3)]


def test_large_components_stay_exact():
    a = np.array([[2.0**40, 1.0]])
    assert hard_negatives.inner_products(a, np.array([[2.0**20, 1.0]])).tolist() == [[2**60 + 1]]

"""Mined negatives against a search of all pairs."""

import numpy as np
import pytest

from logloom.llm import hard_negatives


def brute(rows, anchors):
    out = set()
    for a in anchors:
        _, label, v = rows[a]
        scored = sorted((-int(np.dot(v, w)), i, other) for i, other, w in rows.values() if i != a)
        for p, positive, _ in [x for x in scored if x[2] == label][:5]:
            fits = [(s, i) for s, i, other in scored if other != label and 80 * -p <= 100 * -s <= 100 * -p]
            out |= {(a, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(fits[:5], 1)}
    return out


@pytest.mark.parametrize("spread, leaf, task", [(5, 2000, 20_000), (5, 20, 50), (200, 20, 20_000)])
def test_mine(spark, monkeypatch, spread, leaf, task):
    monkeypatch.setattr(hard_negatives, "LEAF_VECTORS", leaf)
    monkeypatch.setattr(hard_negatives, "TASK_VECTORS", task)
    monkeypatch.setattr(hard_negatives, "SAMPLE", 300)
    rng = np.random.default_rng(spread)
    centres = rng.integers(-100, 100, (12, 6))
    vectors = centres[rng.integers(0, 12, 900)] + rng.integers(-spread, spread, (900, 6))
    vectors[100:300] = vectors[0]  # a very common vector
    rows = {i: (i, int(rng.integers(0, 4)), v.tolist()) for i, v in enumerate(vectors)}
    rows[2000] = (2000, 9, [1] * 6)  # alone with its label
    table = spark.createDataFrame(list(rows.values()), "id long, label long, v array<long>")
    found = [tuple(r) for r in hard_negatives.mine(table, table.where("id % 50 = 0")).collect()]
    assert len(found) == len(set(found))
    assert set(found) == brute(rows, [i for i in rows if i % 50 == 0])


def test_distant_leaves_are_left_out():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(16, 8)) * 1000
    vectors = np.vstack([c + rng.normal(size=(50, 8)) for c in centres])
    square = float((vectors**2).sum(axis=1).max())
    guide = hard_negatives.Guide(8, square, *[np.zeros(0)] * 3)
    raised = guide.raised(vectors)
    guide.tree = hard_negatives.Tree(raised, 16)
    leaf, ranges = guide.tree.file(raised)
    guide.tree.set_ranges([_Range(node, branch, point, lo, hi) for node, branch, least, most in ranges for point, (lo, hi) in enumerate(zip(least, most))])
    scores = vectors[:1] @ vectors.T
    high = np.sort(scores)[:, -1:].ravel()
    row, reached = guide.leaves(vectors[:1], np.sort(scores)[:, -5], high)
    assert set(leaf[scores[0] >= np.sort(scores)[0, -5]]) <= set(reached) and len(reached) <= 4


class _Range:
    def __init__(self, node, branch, point, least, most):
        self.node, self.branch, self.point, self.least, self.most = node, branch, point, least, most


def test_odd_rows(spark):
    table = spark.createDataFrame([(1, 1, [1, 2]), (2, 1, None), (3, None, [1, 2]), (4, 2, [1]), (5, 1, [0, 0])], "id long, label long, v array<long>")
    assert hard_negatives.mine(table.limit(0), table.limit(0)).collect() == []
    found = {tuple(r) for r in hard_negatives.mine(table, table.where("id = 5")).collect()}
    assert found == {(5, 1, 1, 4, 0, 0)}

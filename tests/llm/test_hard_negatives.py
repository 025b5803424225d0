"""Hard negatives against a search of all rows, with made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from milkrun.llm import hard_negatives as H

SCHEMA = "vec_id long, label int, embedding array<float>, row string"


def plain(rows, every):
    rows = [(i, label, np.floor(256 * np.float64(np.float32(v))).astype(int)) for i, label, v, _ in rows]
    out = []
    for a, label, v in rows:
        if a % every:
            continue
        scores = sorted(((-int(v @ w), i, other) for i, other, w in rows if i != a))
        for ps, p, _ in [s for s in scores if s[2] == label][:5]:
            fits = [s for s in scores if s[2] != label and 50 * -ps <= 100 * -s[0] <= 95 * -ps][:3]
            out += [(a, p, rank + 1, n, -ps, -ns) for rank, (ns, n, _) in enumerate(fits)]
    return sorted(out)


def made_vectors(n, size, spread, seed=2):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, size))
    v = centres[rng.integers(0, 12, n)] + spread * rng.normal(size=(n, size))
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    v[-20:] = v[0]  # equal scores
    return v, rng.integers(0, 4, n)


@pytest.mark.parametrize("size, spread, factor", [(6, 0.2, 1), (24, 1.0, 1), (6, 0.3, 300)])
def test_equals_search_of_all_rows(spark, monkeypatch, size, spread, factor):
    monkeypatch.setattr(H, "SAMPLE", 200)
    monkeypatch.setattr(H, "LEAF_ROWS", 40)
    monkeypatch.setattr(H, "CHUNK", 30)
    monkeypatch.setattr(H, "SCORES", 500)
    v, labels = made_vectors(900, size, spread)
    rows = [(i, int(l), (factor * x).tolist(), "") for i, (l, x) in enumerate(zip(labels, v))]
    got = H.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 15 == 0)
    assert sorted(map(tuple, got.collect())) == plain(rows, 15)


def test_tree_leaves_out_branches_but_no_row():
    v, _ = made_vectors(3000, 6, 0.1)
    x = np.floor(256 * v)
    tree = H.SplitTree(x[:800], len(x), 200)
    leaf = tree.leaf_of(x)
    tree.measure(x)
    scores = x[:100] @ x.T
    low = np.sort(scores, axis=1)[:, -60]
    high = np.sort(scores, axis=1)[:, -30]
    may = tree.leaves_with(x[:100], low, high)
    for a, fits in enumerate((scores >= low[:, None]) & (scores <= high[:, None])):
        assert may[a, leaf[fits]].all()
    assert may.mean() < 0.6


def test_odd_rows(spark):
    v, w = [1.0, 0.0], [0.8, 0.1]
    rows = [(0, 1, v, ""), (1, 1, v, ""), (2, 2, w, ""), (2, 2, w, ""), (None, 2, w, ""), (3, None, v, ""), (4, 2, None, ""), (5, 2, [0.9, None], ""),
            (6, 2, [float("nan"), 1.0], ""), (7, 2, [0.7], ""), (50, 3, [], "")]
    got = H.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0)
    low = 256 * 204
    assert sorted(map(tuple, got.collect()), key=str) == [(0, 1, 1, 2, 65536, low), (0, 1, 2, 2, 65536, low), (0, 1, 3, None, 65536, low)]
    assert H.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 50 == 0).collect() == []

"""Near vectors against all cosines computed at once, with made-up vectors."""

import numpy as np
import pytest

from milkrun.llm import near_vectors as N

SCHEMA = "vec_id long, label int, embedding array<float>, row int"


def at_cosine(rng, x, cosine):
    side = rng.normal(size=x.shape)
    side -= (side * x).sum(-1, keepdims=True) * x
    return cosine * x + (1 - cosine**2) ** 0.5 * side / np.linalg.norm(side, axis=-1, keepdims=True)


def unit(x):
    return x / np.linalg.norm(x, axis=-1, keepdims=True)


def brute_force(rows):
    x = unit(np.array([v for _, _, v, _ in rows], np.float32).astype(float))
    labels = np.array([label for _, label, _, _ in rows])
    near = (x @ x.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    component = np.array([r[0] for r in rows])
    while True:
        lower = np.minimum(component, np.where(near, component, 10**9).min(1))
        if (lower == component).all():
            return {r[0]: (int(n), int(c), r[0] == c) for r, n, c in zip(rows, near.sum(1), component)}
        component = lower


def result(frame):
    return {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in frame.collect()}


@pytest.mark.parametrize("block", [8192, 16])
def test_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(N, "BLOCK", block)
    rng = np.random.default_rng(3)
    single = unit(rng.normal(size=(300, 32)))
    copies = at_cosine(rng, single[:40], 0.97)
    chain = at_cosine(rng, copies[:20], 0.96)  # some reach the first vector, some only by the copy
    group = at_cosine(rng, np.repeat(single[50:51], 90, 0), 0.985)
    vectors = np.vstack([single, copies, chain, group, single[:5]]) * rng.uniform(0.01, 100, (455, 1))
    ids = rng.permutation(len(vectors))
    rows = [(int(i), int(i % 7 == 0), v.tolist(), 0) for i, v in zip(ids, vectors)]
    assert result(N.link_near_vectors(spark.createDataFrame(rows, SCHEMA))) == brute_force(rows)


@pytest.mark.parametrize("lattices", [1, 2])
def test_recall_at_the_lowest_cosine(spark, monkeypatch, lattices):
    monkeypatch.setattr(N, "ROWS_PER_LATTICE", 10**9 if lattices == 1 else 2000)
    assert N.lattice_plan(2400)[1] == lattices
    rng = np.random.default_rng(4)
    first = unit(rng.normal(size=(1200, 64)))
    vectors = np.vstack([first, at_cosine(rng, first, 0.932)])
    rows = [(i, 1, v.tolist(), 0) for i, v in enumerate(vectors)]
    found = result(N.link_near_vectors(spark.createDataFrame(rows, SCHEMA)))
    assert sum(found[i + 1200][1] == i for i in range(1200)) >= 0.97 * 1200


def test_odd_rows(spark):
    v = [1.0, 2.0, 3.0]
    rows = [(1, 1, v, 0), (2, 1, v, 0), (2, 1, v, 0), (3, None, v, 0), (4, 1, None, 0), (5, 1, [0.0] * 3, 0), (6, 1, [1.0, None, 3.0], 0),
            (7, 1, [1.0, float("nan"), 3.0], 0), (8, 1, [float("inf"), 2.0, 3.0], 0), (9, 2, v, 0), (10, 1, [], 0), (11, 3, [1.0, 2.0], 0),
            (12, 3, [1.0, 2.0, 0.0], 0), (None, 1, [x * 1e30 for x in v], 0)]
    got = sorted(map(tuple, N.link_near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    alone = [(i, 0, i, True) for i in (3, 4, 5, 6, 7, 8, 9, 10)]
    assert got == sorted([(1, 3, 1, True), (2, 3, 1, False), (2, 3, 1, False), (11, 1, 11, True), (12, 1, 11, False), (None, 3, 1, False)] + alone, key=str)
    assert N.link_near_vectors(spark.createDataFrame([], SCHEMA)).collect() == []

"""Near-duplicate embeddings against brute force, with odd vectors."""

import numpy as np
import pytest

from tabstudy.llm.vector_links import vector_links

SCHEMA = "vec_id long, embedding array<double>, label long"


def _groups(near):
    """The smallest row reachable from each row."""
    group = np.arange(len(near))
    while True:
        lower = np.where(near, group, len(near)).min(1)
        if (lower == group).all():
            return group
        group = lower


def test_links_found_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(120, 12))
    # Groups of two to thirty vectors around a centre; many of their cosines lie close to the limit.
    sizes = [30, 20, *rng.integers(2, 6, 118)]
    vectors = np.concatenate([c + rng.normal(size=(n, 12)) * 0.12 for c, n in zip(centres, sizes)])
    vectors = np.concatenate([vectors, vectors[:15]])
    labels = rng.integers(0, 2, len(vectors))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    rows = [(i, v.tolist(), int(x)) for i, (v, x) in enumerate(zip(vectors, labels))]
    got = {r.vec_id: r for r in vector_links(spark.createDataFrame(rows, SCHEMA), per_cell=4).collect()}
    assert sorted(got) == list(range(len(vectors)))
    want, found = near.sum(1) - 1, np.array([got[i].n_links for i in range(len(vectors))])
    assert (found <= want).all() and found.sum() >= 0.9 * want.sum() > 0
    group = _groups(near)
    roots = np.array([got[i].component_id for i in range(len(vectors))])
    assert (group[roots] == group).all() and (roots == group).mean() >= 0.9
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1e200, 1e200], 1), (2, [2e200, 2e200], 1), (3, [1e-200, 1e-200], 1), (4, [1.0, 0.0], 1),
            (5, [1.0, 0.0, 0.0], 1), (6, [1.0, 0.0], None), (7, [1.0, 0.0], 2), (8, None, 1), (9, [], 1),
            (10, [0.0, 0.0], 1), (11, [nan, 1.0], 1), (12, [inf, 1.0], 1), (13, [None, 1.0], 1), (None, [1.0, 0.0], 1)]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept)
           for r in vector_links(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(rows)
    assert [got[i] for i in (1, 2, 3)] == [(2, 1, True), (2, 1, False), (2, 1, False)]
    assert all(got[i] == (0, i, True) for i in [*range(4, 14), None])


@pytest.mark.parametrize("rows", [[], [(1, None, 1), (2, [0.0], 1)]])
def test_tables_without_usable_vectors(spark, rows):
    got = vector_links(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(tuple(r) for r in got) == [(i, 0, i, True) for i, _, _ in rows]

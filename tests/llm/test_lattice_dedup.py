import itertools

import numpy as np
import pytest

from orderlake.llm import lattice_dedup
from orderlake.llm.lattice_dedup import NEIGHBOURS, nearest_point, near_duplicates


def brute(rows, least):
    """Links and groups by comparing all pairs."""
    sound = {}
    for i, (_, v, label) in enumerate(rows):
        if label is not None and v and None not in v and np.isfinite(v).all() and np.any(v):
            sound[i] = np.float32(v).astype(float) / np.linalg.norm(np.float32(v).astype(float))
    links, root = [0] * len(rows), list(range(len(rows)))
    for i, j in itertools.combinations(sound, 2):
        if rows[i][2] == rows[j][2] and len(sound[i]) == len(sound[j]) and sound[i] @ sound[j] >= least:
            links[i] += 1
            links[j] += 1
            old, new = root[j], root[i]
            root = [new if r == old else r for r in root]
    smallest = {r: min(rows[i][0] for i in range(len(rows)) if root[i] == r) for r in set(root)}
    return sorted((rows[i][0], links[i], smallest[root[i]], rows[i][0] == smallest[root[i]]) for i in range(len(rows)))


def test_nearest_point_is_in_the_lattice_and_closest():
    points = np.random.default_rng(1).normal(size=(2000, 8)) * 3
    found = nearest_point(points)
    assert ((found * 2) % 2 == (found[:, :1] * 2) % 2).all() and (found.sum(1) % 2 == 0).all()
    distance = ((points - found) ** 2).sum(1)
    for step in NEIGHBOURS:
        assert (distance <= ((points - found - step) ** 2).sum(1) + 1e-9).all()


@pytest.mark.parametrize("block", [1000, 7])
def test_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(lattice_dedup, "BLOCK", block)
    rng = np.random.default_rng(2)
    vectors = []
    for size in (40, 3, 1, 1, 12):
        centre = rng.normal(size=64)
        vectors += [(centre + rng.normal(size=64) * 0.08, 1) for _ in range(size)]
    vectors += [(vectors[0][0], 1)] * 5 + [(vectors[0][0], 2), (vectors[1][0], None), (vectors[1][0] * 1000, 1), (vectors[2][0] * 1e-30, 1)]
    rows = [(i, np.float32(v).tolist(), label) for i, (v, label) in enumerate(vectors)]
    odd = [None, [], [0.0] * 64, [None] + [1.0] * 63, [float("nan")] * 64, [float("inf")] + [1.0] * 63, [1.0, 2.0], [2.0, 4.0]]
    rows += [(-i - 1, v, 1) for i, v in enumerate(odd)]
    frame = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<float>, label int, node int")
    assert sorted(tuple(r) for r in near_duplicates(frame).collect()) == brute(rows, 0.98)


def test_recall_at_the_threshold():
    rng = np.random.default_rng(3)
    a, b = rng.normal(size=(2, 5000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b = 0.98 * a + np.sqrt(1 - 0.98 ** 2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    x, y = lattice_dedup.lattice_cells(a), lattice_dedup.lattice_cells(b)
    met = (x[:, :, :1] == y).any((1, 2)) | (y[:, :, :1] == x).any((1, 2))
    assert met.mean() > 0.99


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0

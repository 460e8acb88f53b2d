"""The most similar vectors against a comparison of all pairs, on vectors made up for the tests."""

import numpy as np

from starmart.operators import neighbours as N

SCHEMA = "vec_id long, embedding array<float>"


def exact(vectors, k):
    """Similarity of each vector's k-th neighbour, and of every pair."""
    units = {i: np.array(v, float) / np.linalg.norm(v) for i, v in vectors.items()}
    pairs = {(i, j): float(a @ b) for i, a in units.items() for j, b in units.items() if i != j and len(a) == len(b)}
    last = {}
    for i in units:
        near = sorted((s for (a, _), s in pairs.items() if a == i), reverse=True)
        last[i] = near[:k][-1] if near else None
    return last, pairs


def check(rows, vectors, k):
    """Checks all that must hold for every row; returns the share of rows as good as exact ones."""
    last, pairs = exact(vectors, k)
    found = {}
    for r in rows:
        found.setdefault(r.vec_id, []).append(r)
        assert abs(r.similarity - pairs[r.vec_id, r.neighbour_id]) < 1e-4
    for i, near in found.items():
        near.sort(key=lambda r: r.similarity_rank)
        assert [r.similarity_rank for r in near] == list(range(1, len(near) + 1))
        assert len({r.neighbour_id for r in near}) == len(near) == min(k, sum(a == i for a, _ in pairs))
        assert near == sorted(near, key=lambda r: (-r.similarity, r.neighbour_id))
    assert set(found) == {i for i, s in last.items() if s is not None}
    return np.mean([r.similarity > last[r.vec_id] - 1e-4 for r in rows])


def test_neighbours_in_groups_with_copies_and_large_cells(spark, scratch, monkeypatch):
    monkeypatch.setattr(N, "BLOCK", 16)
    monkeypatch.setattr(N, "CELL", 20)
    rng = np.random.default_rng(3)
    middles = rng.normal(size=(8, 12)) * 3
    vectors = {i: (middles[i % 8] + rng.normal(size=12)).tolist() for i in range(300)}
    vectors |= {1000 + i: (np.array(vectors[0]) * (i + 1)).tolist() for i in range(60)}  # one direction, many lengths
    rows = N.nearest_vectors(spark.createDataFrame(list(vectors.items()), SCHEMA), scratch, 5).collect()
    assert check(rows, vectors, 5) >= 0.9
    index = N.VectorIndex.open(spark, f"{scratch}/length=12")
    assert 1 <= index.probes < len(index.centres)
    assert spark.read.parquet(f"{index.path}/recall").where("used").first().recall >= N.RECALL
    assert sorted(index.neighbours(spark, 5).collect()) == sorted(rows)


def test_vectors_without_direction_take_no_part(spark, scratch):
    good = {1: [1.0, 0.0], 2: [1.0, 1.0], 3: [-1e-30, 0.0], 4: [1.0, 2.0, 3.0], 5: [3.0, 2.0, 1.0], 6: [7.0]}
    bad = [(10, None), (11, []), (12, [0.0, 0.0]), (13, [1.0, None]), (14, [float("nan"), 1.0]), (15, [float("inf"), 1.0])]
    rows = N.nearest_vectors(spark.createDataFrame([*good.items(), *bad], SCHEMA), scratch).collect()
    assert check(rows, good, 10) == 1


def test_no_vectors_give_no_neighbours(spark, scratch):
    assert N.nearest_vectors(spark.createDataFrame([], SCHEMA), scratch).count() == 0

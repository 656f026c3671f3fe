"""Near-duplicate embeddings against all pairs, on made-up vectors."""

import numpy as np
import pytest

from sootline.llm import near_vectors

SCHEMA = "vec_id long, embedding array<float>, vector string"


def brute_force(rows: list[tuple], threshold: float) -> dict[int, tuple]:
    good = {i: np.array(v, "float32").astype(float) for i, v, _ in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    ids, size = sorted(good), max(map(len, good.values()))
    unit = np.array([np.pad(good[i], (0, size - len(good[i]))) / np.linalg.norm(good[i]) for i in ids])
    near = unit @ unit.T >= threshold
    np.fill_diagonal(near, False)
    root = np.arange(len(ids))
    while True:
        least = np.where(near, root[None, :], len(ids)).min(1, initial=len(ids))
        new = np.minimum(root, least)
        if (new == root).all():
            break
        root = new
    out = {i: (0, i, True) for i, _, _ in rows if i is not None}
    return out | {i: (int(near[k].sum()), ids[root[k]], ids[root[k]] == i) for k, i in enumerate(ids)}


@pytest.mark.parametrize("block", [1024, 16])
def test_links_equal_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_vectors, "BLOCK", block)
    pick = np.random.default_rng(3)
    centres = pick.normal(size=(60, 24))
    groups = [c + pick.normal(size=(k, 24)) * 0.12 for c, k in zip(centres, [120, 40, 9] + [2, 1, 3] * 19)]
    vectors = np.vstack([*groups, [centres[0]] * 70, 2 * centres[:1]]).astype("float32").tolist()
    rows = [(i * 7 % 1009, v, "x") for i, v in enumerate(vectors)]
    rows += [(2000, None, None), (2001, [], None), (2002, [0.0] * 24, None), (2003, [1.0, None], None), (2004, [float("nan")] * 24, None), (None, vectors[0], None), (2005, [3.0, 1.0], None), (2006, [3.0, 1.1, 0.0], None)]
    got = near_vectors.near_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    expected = brute_force(rows, 0.95)
    assert len(got) == len(rows) and [tuple(r) for r in got if r.vec_id is None] == [(None, 0, None, False)]
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got if r.vec_id is not None}
    assert found.keys() == expected.keys() and all(found[i][0] <= expected[i][0] for i in found)
    assert sum(n for n, _, _ in found.values()) >= 0.99 * sum(n for n, _, _ in expected.values())
    assert np.mean([found[i][1:] == expected[i][1:] for i in found]) >= 0.99


def test_few_vectors(spark):
    frame = lambda rows: spark.createDataFrame(rows, SCHEMA)
    assert near_vectors.near_vectors(frame([])).count() == 0
    assert [tuple(r) for r in near_vectors.near_vectors(frame([(5, None, None)])).collect()] == [(5, 0, 5, True)]
    same = [(4, [0.5], None), (3, [2.0], None), (3, [2.0], None), (8, [-1.0], None)]
    assert sorted(map(tuple, near_vectors.near_vectors(frame(same)).collect())) == [(3, 2, 3, True), (3, 2, 3, True), (4, 2, 3, False), (8, 0, 8, True)]

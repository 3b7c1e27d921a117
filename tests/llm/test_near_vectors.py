"""Embedding near-duplicates against all pairs in plain numpy; all vectors are made up."""

import numpy as np
import pytest

from tillroll.llm import near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, lead double, block string"


def all_pairs(vectors, threshold):
    """{id: (links, component)} by comparing every vector with every other one."""
    ids = list(vectors)
    rows = np.array([vectors[i] for i in ids])
    rows /= np.linalg.norm(rows, axis=1)[:, None]
    linked = rows @ rows.T >= threshold
    np.fill_diagonal(linked, False)
    component = np.array(ids)
    for _ in ids:
        component = np.minimum(component, np.where(linked, component, 2 ** 40).min(axis=1))
    return {i: (int(n), int(c)) for i, n, c in zip(ids, linked.sum(axis=1), component)}


@pytest.mark.parametrize("block, tile, first", [(8192, 1024, 16), (40, 16, 2)])
def test_links_and_components(spark, monkeypatch, block, tile, first):
    monkeypatch.setattr(near_vectors, "BLOCK", block)
    monkeypatch.setattr(near_vectors, "TILE", tile)
    monkeypatch.setattr(near_vectors, "FIRST", first)
    rng = np.random.default_rng(4)
    rows = list(rng.normal(size=(150, 12)))
    rows += [rows[3], rows[3], 2 * rows[3], -rows[3]]
    rows += [rows[7] + rng.normal(size=12) * 0.12 for _ in range(80)]
    chain = rng.normal(size=12)
    for _ in range(30):  # neighbours are near, the ends are not
        chain = chain + rng.normal(size=12) * 0.25
        rows.append(chain)
    vectors = {i: np.float32(v).astype(float) for i, v in enumerate(rows)}
    odd = [(1000, None), (1001, []), (1002, [0.0] * 12), (1003, [float("nan")] * 12), (1004, [float("inf")] + [1.0] * 11), (1005, [None, 1.0])]
    table = [(i, [float(x) for x in v], 1, 0.5, "x") for i, v in vectors.items()]
    table += [(i, v, None, None, None) for i, v in odd] + [table[0], (None, table[0][1], 1, 0.5, "x")]
    got = near_vectors.near_vectors(spark.createDataFrame(table, SCHEMA)).collect()
    assert len(got) == len(table)
    want = all_pairs(vectors, 0.95) | {i: (0, i) for i, _ in odd}
    assert {r.vec_id: (r.n_links, r.component_id) for r in got if r.vec_id is not None} == want
    assert all(r.kept == (r.component_id == r.vec_id or r.vec_id is None) for r in got)
    assert max(n for n, _ in want.values()) > 50


def test_tables_without_usable_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_vectors.near_vectors(none).count() == 0
    zero = spark.createDataFrame([(1, [0.0, 0.0], 1, 0.0, ""), (2, None, 1, 0.0, "")], SCHEMA)
    assert sorted(map(tuple, near_vectors.near_vectors(zero).collect())) == [(1, 0, 1, True), (2, 0, 2, True)]


def test_shorter_vectors_end_in_zeros(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0], 1, 0.0, ""), (2, [3.0], 1, 0.0, ""), (3, [0.0, 0.0, 2.0], 1, 0.0, "")], SCHEMA)
    assert sorted(map(tuple, near_vectors.near_vectors(table).collect())) == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]

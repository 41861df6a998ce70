"""Similar embeddings and whitening against plain numpy, on small tables with
nulls, repeated rows, ties and clashing column names."""

from __future__ import annotations

import numpy as np
import pytest

from civicflow.llm import similar_vectors, whitening

SCHEMA = "vec_id long, label int, embedding array<float>, cell int, tile string, n_links int"
NAN, INF = float("nan"), float("inf")


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 20))
    out = [(i, i % 3, (centres[i % 12] + rng.normal(size=20) * (0.02 + 0.02 * (i % 7))).tolist()) for i in range(400)]
    out += [(500 + i, 1, out[4][2]) for i in range(30)]  # exact copies
    out += [(600, None, out[0][2]), (601, 0, None), (602, 0, []), (603, 0, [0.0] * 20), (604, 0, [NAN] * 20), (605, 0, [INF] + [1.0] * 19),
            (606, 0, [None] + [1.0] * 19), (607, 0, [1.0, 2.0]), (3, 0, out[3][2]), (None, 0, out[0][2]), (608, 0, [-x for x in out[0][2]])]
    return out


@pytest.fixture(scope="module")
def vectors(spark, rows):
    return spark.createDataFrame([(i, label, v, 1, "x", 5) for i, label, v in rows], SCHEMA)


def _good(v) -> bool:
    return bool(v) and len(v) == 20 and all(x is not None and np.isfinite(x) for x in v)


def test_similar_vectors_equal_all_pairs(vectors, rows, monkeypatch):
    nodes = {i: (label, np.float32(v).astype(float)) for i, label, v in rows if i is not None and label is not None and _good(v) and any(v)}
    links = {i: set() for i in nodes}
    for a, (la, x) in nodes.items():
        for b, (lb, y) in nodes.items():
            if a != b and la == lb and x @ y / np.sqrt(x @ x * (y @ y)) >= 0.98:
                links[a].add(b)
    group = {i: i for i, *_ in rows}
    for _ in nodes:
        for a in nodes:
            group[a] = min([group[a], *(group[b] for b in links[a])])
    want = sorted(((i, len(links.get(i, ())), group[i], i == group[i]) for i, *_ in rows), key=str)
    assert sum(map(len, links.values())) > 1000
    for tile in (2048, 25):  # one tile for each label, and many
        monkeypatch.setattr(similar_vectors, "TILE", tile)
        assert sorted(map(tuple, similar_vectors.similar_vectors(vectors).collect()), key=str) == want


def test_similar_vectors_of_an_empty_table(spark):
    assert similar_vectors.similar_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("size", [1, 2, 5, 48])
def test_components_are_eigenvectors(size):
    rng = np.random.default_rng(size)
    spread = np.repeat([9.0, 4.0, 4.0, 0.5], 12)[:size]  # equal eigenvalues too
    q = np.linalg.qr(rng.normal(size=(size, size)))[0]
    covariance = (q * spread) @ q.T
    values, axes = whitening.components((covariance + covariance.T) / 2, 32)
    assert np.allclose(values, np.sort(spread)[::-1][:32], atol=1e-12)
    assert np.abs(covariance @ axes - axes * values).max() < 1e-12
    assert np.abs(axes.T @ axes - np.eye(len(values))).max() < 1e-12


def test_whitening(vectors, rows):
    used = [(i, np.floor(64 * np.float32(v).astype(float)).astype(int) + 1_000_000) for i, _, v in rows if _good(v)]
    x = np.array([v for _, v in used])
    n, total = len(x), x.sum(0)
    got = whitening.whitened(vectors, 8).toPandas()
    assert len(got) == 8 * n and (got.n == n).all() and got.identity_error.nunique() == 1 and got.identity_error[0] < 1e-9
    deviation = sorted(((n * x - total) ** 2).sum(1).tolist())
    assert sorted(got[got.component == 1].deviation) == deviation
    values = np.sort(np.linalg.eigvalsh(np.cov(x.T, bias=True)))[::-1]
    assert np.allclose(got.groupby("component").explained.first(), values[:8] / values.sum())
    one = got[got.vec_id == 5].sort_values("component").whitened
    other = got[got.vec_id == 77].sort_values("component").whitened
    vectors_of = np.linalg.eigh(np.cov(x.T, bias=True))[1][:, ::-1][:, :8] / np.sqrt(values[:8])
    # The sign of a component is free, so products are compared.
    assert np.allclose(one.values * other.values, ((x[5] - total / n) @ vectors_of) * ((x[77] - total / n) @ vectors_of))


def test_whitening_without_variance(spark):
    alike = spark.createDataFrame([(1, 1, [1.0, 2.0], 1, "", 1), (2, 1, [1.0, 2.0], 1, "", 1)], SCHEMA)
    assert whitening.whitened(alike).count() == 0
    assert whitening.whitened(alike.filter("vec_id = 0")).count() == 0


def test_deviation_is_exact_or_null(spark):
    far = spark.createDataFrame([(1, 1, [3e10, 1.0], 1, "", 1), (2, 1, [-3e10, 2.0], 1, "", 1), (3, 1, [0.0, 4.0], 1, "", 1)], SCHEMA)
    assert {(r.vec_id, r.deviation) for r in whitening.whitened(far).collect()} == {(1, None), (2, None), (3, 320 * 320)}

"""Clusters and whitened components against plain numpy; all vectors are made up for the tests."""

import hashlib

import numpy as np
import pytest

from ballotbox.llm import centroids, whitening

SCHEMA = "vec_id long, embedding array<double>, x string, cluster int, n int"


@pytest.fixture(scope="module")
def table(spark):
    """Vectors in three heaps, with repeated rows, a null id, odd vectors and clashing column names."""
    draw = np.random.default_rng(4)
    vectors = [(draw.standard_normal(64) + 2 * (k % 3)).tolist() for k in range(700)]
    rows = [(k, v, "x", 1, 2) for k, v in enumerate(vectors)] + [(5, vectors[5], "y", 0, 0)] * 40
    rows.append((None, vectors[7], None, None, None))
    rows.append((800, [20_000.0] * 64, None, None, None))
    odd = [None, [], [1.0] * 63, [float("nan")] * 64, [float("inf")] * 64, [None] * 64]
    return spark.createDataFrame(rows + [(900 + k, v, "x", 1, 2) for k, v in enumerate(odd)], SCHEMA)


def kept(table):
    rows = [r for r in table.collect() if r.embedding and len(r.embedding) == 64 and
            all(c is not None and np.isfinite(c) for c in r.embedding)]
    return [r.vec_id for r in rows], np.floor(64 * np.array([r.embedding for r in rows])).astype(np.int64)


def test_clusters_match_plain_search(table):
    ids, x = kept(table)
    drawn = sorted((hashlib.sha256(f"1:{i}".encode()).hexdigest(), k) for k, i in enumerate(ids) if i is not None)
    own = x[[k for _, k in drawn[:16]]]
    for step in range(4):
        distance = ((x[:, None] - own) ** 2).sum(axis=2)
        found = distance.argmin(axis=1)
        if step < 3:
            own = np.array([x[found == k].sum(axis=0) // (found == k).sum() if (found == k).any() else own[k]
                            for k in range(16)])
    least = distance.min(axis=1)
    want = sorted((i or -1, k, d, least[found == k].sum(), least.sum(),
                   hashlib.sha256(",".join(map(str, own[k])).encode()).hexdigest())
                  for i, k, d in zip(ids, found, least))
    assert sorted((r.vec_id or -1, *r[1:]) for r in centroids.cluster(table).collect()) == want


def test_progressive_search_is_exact_for_ties_and_large_numbers():
    x = np.random.default_rng(1).integers(-3, 3, (500, 8))
    for scale in (1, 1 << 26):
        own = np.concatenate([x[:9], x[:3]]) * scale
        distance = ((x[:, None] * scale - own) ** 2).sum(axis=2)
        found, least = centroids.nearest(x * scale, own)
        assert (found == distance.argmin(axis=1)).all() and (least == distance.min(axis=1)).all()


def test_few_and_no_vectors_form_clusters(table):
    few = table.where("vec_id < 3")
    assert [r.distance for r in centroids.cluster(few).collect()] == [0, 0, 0]
    assert centroids.cluster(table.limit(0)).count() == 0


def test_whitened_components_match_a_full_decomposition(table):
    ids, x = kept(table.where("vec_id < 700 or vec_id is null or vec_id >= 900"))
    x += 1_000_000
    fit = np.unique(x, axis=0)
    n, mean = len(fit), fit.mean(axis=0)
    values, vectors = np.linalg.eigh((fit - mean).T @ (fit - mean) / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    want = (x - mean) @ vectors[:, :16] / np.sqrt(values[:16])
    deviation = ((n * x - fit.sum(axis=0)) ** 2).sum(axis=1)
    got = {}
    for r in whitening.whiten(table.where("vec_id < 700 or vec_id is null or vec_id >= 900")).collect():
        got.setdefault(r.vec_id, {})[r.component] = r
        assert r.n == n and r.identity_error < 1e-9
        assert abs(r.explained - values[r.component - 1] / values.sum()) < 1e-12
    signs = np.sign([got[0][k].whitened * want[0, k - 1] for k in range(1, 17)])
    for i, row, d in zip(ids, want * signs, deviation):
        assert np.allclose([got[i][k].whitened for k in range(1, 17)], row, atol=1e-8)
        assert got[i][1].deviation == d
    assert len(got) == len(set(ids))


def test_vectors_without_variance_have_no_components(table):
    assert whitening.whiten(table.where("vec_id = 5")).count() == 0
    assert whitening.whiten(table.limit(0)).count() == 0
    two = whitening.whiten(table.where("vec_id < 2")).collect()
    assert sorted(round(abs(r.whitened), 6) for r in two) == [1.0, 1.0]

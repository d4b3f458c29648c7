import numpy as np
import pytest

from glint.operators import blocked, near_pairs


def _vectors(n, d=64):
    """Random vectors, some with close neighbours, some equal, and one of length 0."""
    rng = np.random.default_rng(5)
    v = rng.normal(size=(n, d)) + 0.2
    near = rng.integers(0, n // 2, n // 4)
    v[n // 2 : n // 2 + n // 4] = v[near] + rng.normal(size=(n // 4, d)) * rng.uniform(0, 0.5, (n // 4, 1))
    v[-9:-1] = v[:8].repeat(2, axis=0)[:8]
    v[-1] = 0
    return v.astype(np.float32).astype(np.float64)


def _pairs(v, threshold):
    norms = np.sqrt((v * v).sum(axis=1))
    scores = v @ v.T / np.maximum(np.outer(norms, norms), 1e-300)
    return {(int(a), int(b)) for a, b in zip(*np.nonzero(np.triu(scores >= threshold, 1)))}


def _table(spark, v):
    rows = [(i, [float(x) for x in r], float(np.sqrt((r * r).sum()))) for i, r in enumerate(v)]
    return spark.createDataFrame(rows, "key long, vec array<float>, norm double")


@pytest.mark.parametrize("threshold", [0.95, 0.9, 0.3])
def test_all_near_pairs_are_found_once(spark, monkeypatch, threshold):
    monkeypatch.setattr(near_pairs, "LEAF_ROWS", 4)
    monkeypatch.setattr(blocked, "BLOCK_ROWS", 50)
    v = _vectors(1200)
    found = near_pairs.pairs_above(_table(spark, v), threshold).collect()
    assert len(found) == len({(r.key_a, r.key_b) for r in found})
    assert {(r.key_a, r.key_b) for r in found} == _pairs(v, threshold)


def test_few_vectors_are_compared():
    v = _vectors(40000)[:20000]
    units = v / np.sqrt((v * v).sum(axis=1))[:, None]
    axes, medians = near_pairs.learn_axes(units)
    points = np.tensordot(units, axes, 1) - medians
    visits = lambda bits: sum(len(near_pairs.reached_cells(points[:, g, :bits], 0.0125)[0]) for g in range(near_pairs.GROUPS)) / len(points) / 2**bits
    # Ever smaller cells are a smaller share of all vectors, although more of them are visited.
    assert visits(4) > 1.5 * visits(7) > 2 * visits(10)

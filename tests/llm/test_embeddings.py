"""Links between embeddings against a comparison of all pairs."""

import numpy as np
import pyarrow as pa

from cohort_analytics.llm.embeddings import similar_vectors


def test_links_and_recall(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(900, 32))
    near = base[rng.integers(0, 900, 600)] + rng.normal(size=(600, 32)) * 0.25
    vectors = np.concatenate([base, near, base[:40], base[:10] * 3]).astype(np.float32).astype(float)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    true = unit @ unit.T >= 0.95
    np.fill_diagonal(true, False)
    odd = [None, [], [0.0] * 32, [None] + [1.0] * 31, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [1.0, 2.0]]
    rows = [(i, v, 0) for i, v in enumerate(vectors.tolist() + odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, code long")
    found = {r.vec_id: r for r in similar_vectors(table).collect()}
    links = np.array([found[i].n_links for i in range(len(vectors))])
    assert (links <= true.sum(axis=1)).all() and links.sum() >= 0.97 * true.sum()
    assert all(found[900 + 600 + i].component_id <= i and not found[1500 + i].kept for i in range(40))
    assert all(found[i].kept == (found[i].component_id == i) for i in found)
    assert all(found[i].n_links == 0 and found[i].kept for i in range(len(vectors), len(rows)))
    assert similar_vectors(table.limit(0)).count() == 0


def test_separate_pairs_just_above_the_threshold(spark):
    """Each of 600 pairs has a cosine of 0.952, among 8,000 vectors without a partner."""
    rng = np.random.default_rng(8)
    left, other = rng.normal(size=(2, 600, 64))
    left /= np.linalg.norm(left, axis=1, keepdims=True)
    other -= (other * left).sum(axis=1, keepdims=True) * left
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    vectors = np.concatenate([left, 0.952 * left + (1 - 0.952 ** 2) ** 0.5 * other, rng.normal(size=(8_000, 64))])
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)}))
    found = similar_vectors(table).orderBy("vec_id").toArrow()["n_links"].to_numpy()
    assert found[:600].sum() >= 0.98 * 600 and (found[:600] == found[600:1_200]).all() and not found[1_200:].any()


def test_every_link_of_a_large_family_is_counted(spark):
    rng = np.random.default_rng(4)
    family = rng.normal(size=64) + rng.normal(size=(4_000, 64)) * 0.18
    vectors = np.concatenate([family, rng.normal(size=(10_000, 64))])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    true = np.concatenate([(unit[a:a + 1_000] @ unit.T >= 0.95).sum(axis=1) - 1 for a in range(0, len(unit), 1_000)])
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)}))
    found = similar_vectors(table).orderBy("vec_id").toArrow()
    assert true[:4_000].mean() > 1_000 and (found["n_links"].to_numpy() == true).all()

"""Contour integration against a full decomposition, and whitening against plain sums."""

import numpy as np
import pytest

from sentiflow.llm import spectrum, whitening


def test_largest_eigenpairs_equal_a_full_decomposition():
    rng = np.random.default_rng(1)
    for trial in range(60):
        size = int(rng.integers(1, 50))
        rank = int(rng.integers(1, size + 1)) if trial % 3 and trial % 5 else size
        data = rng.integers(-50, 50, (200, rank)) @ rng.standard_normal((rank, size))
        matrix = np.cov(data.T, bias=True).reshape(size, size) if trial % 5 else np.eye(size)
        full = np.linalg.eigvalsh(matrix)[::-1]
        shift = float(rng.uniform(0.01, 1.1)) * full[0]
        assert spectrum.count_above(matrix, shift) == (full > shift).sum()
        values, vectors = spectrum.largest(matrix, 4)
        assert len(values) == min(4, rank) and np.allclose(values, full[: len(values)], rtol=1e-11)
        assert np.abs(matrix @ vectors - vectors * values).max() < 1e-11 * full[0]
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    assert spectrum.largest(np.zeros((3, 3)), 2)[1].shape == (3, 0)


def test_whitened_embeddings_equal_plain_sums(spark, tmp_path):
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((300, 6)) * [3, 2, 1.5, 1, 0.5, 0.2] @ rng.standard_normal((6, 6))).astype(np.float32).tolist()
    odd = [None, [], [1.0] * 5, [float("nan")] + [0.0] * 5, [float("inf")] + [0.0] * 5, [None] + [0.0] * 5]
    rows = list(enumerate(vectors + vectors[:40] * 3 + odd)) + [(None, vectors[0])]
    spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, grid string").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitening.whitened_embeddings(spark, str(tmp_path)).toPandas()

    grid = np.floor(np.array(vectors) * 256).astype(np.int64)
    fit = np.unique(grid, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    matrix = np.cov(fit.T, bias=True)
    values, axes = np.linalg.eigh(matrix)
    assert len(got) == 4 * (300 + 120 + 1) and (got.n == n).all() and got.identity_error.max() < 1e-10
    for k in range(1, 5):
        part = got[(got.component == k) & (got.vec_id < 300)].sort_values("vec_id")
        want = (grid - sums / n) @ axes[:, -k] / np.sqrt(values[-k])
        assert np.allclose(part.whitened, want * np.sign(want[0] * part.whitened.iloc[0]), atol=1e-9)
        assert part.explained.iloc[0] == pytest.approx(values[-k] / np.trace(matrix))
        assert part.deviation.tolist() == ((n * grid - sums) ** 2).sum(axis=1).tolist()


def test_empty_and_equal_vectors_have_no_components(spark, tmp_path):
    schema = "vec_id long, embedding array<float>"
    for name, rows in (("none", []), ("equal", [(1, [1.0, 2.0]), (2, [1.0, 2.0])])):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
        assert whitening.whitened_embeddings(spark, f"{tmp_path}/{name}").count() == 0


def test_neighbouring_eigenvalues_are_told_apart():
    rotation = np.linalg.qr(np.random.default_rng(3).standard_normal((64, 64)))[0]
    values = np.concatenate(([6000, 2000], np.linspace(1100, 760, 62)))
    found, vectors = spectrum.largest((rotation * values) @ rotation.T, 4)
    assert np.allclose(found, values[:4], rtol=1e-11) and np.allclose(np.abs((vectors * rotation[:, :4]).sum(axis=0)), 1)

"""Eigenvectors and whitened vectors against numpy's own solver."""

import numpy as np

from tenantlens.llm.whitening import leading_eigenvectors, whitened_vectors


def test_eigenvectors_of_plain_clustered_and_singular_matrices():
    random = np.random.default_rng(0)
    for turn in range(150):
        size = int(random.integers(1, 30))
        turned, _ = np.linalg.qr(random.standard_normal((size, size)))
        values = random.random(size) * 10.0 ** random.integers(-6, 6)
        values[:turn % 4] = values.max()  # some eigenvalues are equal
        values[size - turn % 3:] = 0
        matrix = (turned * values) @ turned.T
        matrix = (matrix + matrix.T) / 2
        count, scale = min(4, size), np.abs(matrix).max() or 1.0
        found, vectors = leading_eigenvectors(matrix, count)
        assert np.allclose(found, np.linalg.eigvalsh(matrix)[::-1][:count], atol=1e-12 * size * scale, rtol=0)
        assert np.allclose(vectors.T @ vectors, np.eye(count), atol=1e-10)
        assert np.allclose(matrix @ vectors, vectors * found, atol=1e-11 * size * scale, rtol=0)


def frame(spark, rows):
    return spark.createDataFrame([(i, v, 5) for i, v in rows], "vec_id bigint, embedding array<float>, n int")


def test_whitened_vectors(spark):
    random = np.random.default_rng(2)
    made = np.round(random.standard_normal((60, 6)) * [4, 3, 2, 1, 1, 0], 3)
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [1.0] * 5]
    rows = [*enumerate(made.tolist()), *((100 + i, v) for i, v in enumerate(odd)), *((200 + i, made[0].tolist()) for i in range(30)), (None, made[1].tolist())]
    found = whitened_vectors(frame(spark, rows).repartition(5)).collect()
    x = np.floor(256 * made.astype(np.float32).astype(float))
    different = np.unique(x, axis=0)
    n, sums = len(different), different.sum(axis=0)
    centred = different - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    expected = (x - sums / n) @ axes[:, :4] / np.sqrt(values[:4])
    assert len(found) == 4 * (60 + 30 + 1) and {r.n for r in found} == {n}
    for k in range(4):
        mine = {r.vec_id: r for r in found if r.component == k + 1}
        got = np.array([mine[i].whitened for i in range(60)])
        assert np.allclose(got * np.sign(got @ expected[:, k]), expected[:, k], atol=1e-9)
        assert all(int(mine[i].deviation) == int(((n * x[i] - sums) ** 2).sum()) for i in range(60))
        assert np.isclose(mine[0].explained, values[k] / values.sum()) and mine[0].identity_error < 1e-9
        assert mine[200].whitened == mine[0].whitened


def test_without_variance_or_vectors_there_are_no_rows(spark):
    assert whitened_vectors(frame(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0
    assert whitened_vectors(frame(spark, [(1, None)])).count() == 0
    assert {r.component for r in whitened_vectors(frame(spark, [(1, [1.0, 2.0]), (2, [3.0, 2.0])])).collect()} == {1}

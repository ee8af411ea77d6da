"""Whitened embeddings against numpy on the whole matrix at once."""

from __future__ import annotations

import numpy as np
import pytest

from prairie.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, x string, weight int"


def _rows(vectors):
    return [(i, None if v is None else [None if c is None else float(c) for c in v], "x", 1) for i, v in enumerate(vectors)]


@pytest.mark.parametrize("count_copies", [True, False])
def test_components_equal_numpys(spark, count_copies):
    pick = np.random.default_rng(4)
    vectors = list(pick.normal(size=(300, 12)) @ pick.normal(size=(12, 12)) / 9)
    vectors += [vectors[0]] * 150 + [vectors[1] + 1e-7]
    odd = [None, [], [None] * 12, [np.nan] * 12, [*vectors[0][:11], np.inf], [1e30] * 12, [0.5] * 3]
    found = whiten(spark.createDataFrame(_rows([*vectors, *odd]), SCHEMA).repartition(4), count_copies=count_copies).toPandas()

    x = np.floor(1024 * np.array(vectors, dtype=np.float32).astype(float)).astype(int) + 100_000
    fit = x if count_copies else np.unique(x, axis=0)
    variances, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    wide = found.pivot(index="vec_id", columns="component", values="whitened")
    assert list(wide.index) == list(range(len(vectors))) and list(wide.columns) == list(range(1, 9))
    for component in range(1, 9):
        expected = (x - fit.mean(axis=0)) @ directions[:, -component] / np.sqrt(variances[-component])
        column = wide[component].to_numpy()
        assert np.allclose(column * np.sign(column @ expected), expected, atol=1e-8)
        explained = found.explained[found.component == component]
        assert np.allclose(explained, variances[-component] / variances.sum(), rtol=1e-9)
    deviation = ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1)
    assert (found.set_index("vec_id").deviation == deviation[found.vec_id]).all()
    assert set(found.n) == {len(fit)} and found.identity_error.max() < 1e-9


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[1.0, 2.0]] * 3])
def test_nothing_to_whiten(spark, vectors):
    assert whiten(spark.createDataFrame(_rows(vectors), SCHEMA)).count() == 0


def test_vectors_in_a_plane_have_two_components(spark):
    pick = np.random.default_rng(5)
    flat = np.round(pick.normal(size=(50, 2)) * 1024) / 1024 @ np.array([[1, 0, 1, 0], [0, 1, 0, 2]])
    found = whiten(spark.createDataFrame(_rows(flat), SCHEMA)).toPandas()
    assert len(found) == 100 and set(found.component) == {1, 2}

"""Tests for whitening and subspace iteration against a full eigendecomposition of the covariance matrix."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from claimloom.llm import subspace
from claimloom.llm.queries import whitened_embeddings
from claimloom.llm.subspace import chebyshev_filter, compute_top_eigenpairs
from claimloom.llm.whitening import explode_components, fit_whitening, whiten
from tests.helpers import make_df

SPECTRA = {
    "flat": np.linspace(66, 58, 64),
    "spiked": np.r_[4e6, 900, np.linspace(66, 58, 198)],
    "decaying": 1 / np.arange(1, 301),
    "steep": 0.6 ** np.arange(100),
    "dead dimensions": np.r_[np.linspace(66, 58, 120), 0, 0, 1e-3],
    "low rank": np.r_[np.arange(10, 0, -1), np.zeros(90)],
    "tied": np.r_[[9] * 5, [5] * 70, [1] * 25],
    "equal": np.full(80, 3.0),
    "none": np.zeros(70),
}


def matrix_with_spectrum(eigenvalues):
    eigenvectors = np.linalg.qr(
        np.random.default_rng(1).standard_normal((len(eigenvalues),) * 2)
    ).Q
    return eigenvectors * eigenvalues @ eigenvectors.T


def vectors(spark, rows):
    return make_df(
        spark, "vec_id long, embedding array<double>", enumerate(rows)
    ).coalesce(2)


def reference_whitening(matrix, k):
    """Return the whitened rows and the explained variance ratios of the top ``k`` components."""
    centred = matrix - matrix.mean(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / len(matrix))
    components = eigenvectors[:, ::-1][:, :k]
    components = components * np.sign(
        components[np.abs(components).argmax(axis=0), range(k)]
    )
    return (
        centred @ components / np.sqrt(eigenvalues[::-1][:k]),
        eigenvalues[::-1][:k] / eigenvalues.sum(),
    )


def test_filter_recurrence_matches_chebyshev_polynomial():
    eigenvalues = np.linspace(0, 12, 25)
    block = np.ones((25, 1))
    filtered = chebyshev_filter(
        lambda x: eigenvalues[:, None] * x, block, eigenvalues[:, None], 7, 6, 4
    )[:, 0]
    expected = np.polynomial.Chebyshev.basis(7, domain=[2, 10])(eigenvalues)
    np.testing.assert_allclose(
        filtered / filtered[-1], expected / expected[-1], atol=1e-12
    )


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_converge_within_tolerance_for_each_spectrum(name):
    spectrum = SPECTRA[name]
    matrix = matrix_with_spectrum(spectrum)
    result = compute_top_eigenpairs(matrix.__matmul__, len(spectrum), 32)
    np.testing.assert_allclose(
        result.values, np.sort(spectrum)[::-1][:32], atol=1e-12 * spectrum[0]
    )
    np.testing.assert_allclose(
        result.vectors.T @ result.vectors, np.eye(32), atol=1e-13
    )
    assert (
        np.linalg.norm(
            matrix @ result.vectors - result.vectors * result.values, axis=0
        ).max()
        <= 2e-13 * spectrum[0]
    )
    assert result.products < 80


def test_chebyshev_filter_converges_faster_than_plain_subspace_iteration(monkeypatch):
    matmul = matrix_with_spectrum(SPECTRA["flat"]).__matmul__
    assert 5 < compute_top_eigenpairs(matmul, 64, 32).products < 25
    monkeypatch.setattr(
        subspace, "chebyshev_filter", lambda matmul, block, product, *args: product
    )
    with pytest.raises(ArithmeticError, match="after 250 products"):
        compute_top_eigenpairs(matmul, 64, 32, max_products=250)


def test_whitening_is_accurate_with_large_mean_and_skips_invalid_vectors(spark):
    matrix = (
        np.random.default_rng(2).standard_normal((200, 20)) * 0.8 ** np.arange(20) + 1e7
    )
    matrix[100:] = matrix[0]
    invalid = [
        None,
        [],
        [1.0] * 19,
        *([value] + [1.0] * 19 for value in (None, np.nan, np.inf, -np.inf, 1e300)),
    ]
    df = vectors(spark, [*matrix.tolist(), *invalid]).withColumns(
        {name: F.lit(name) for name in ("vector", "whitened")}
    )
    model = fit_whitening(df, components=3)
    result = whiten(df, model).toArrow().sort_by("vec_id")
    expected, explained = reference_whitening(matrix, 3)
    assert model.rows == 200 and model.passes > 1 and model.identity_error < 1e-10
    assert result["whitened"].to_pylist()[200:] == [None] * len(invalid) and set(
        result["vector"].to_pylist()
    ) == {"vector"}
    np.testing.assert_allclose(
        result["whitened"].to_pylist()[:200], expected, atol=1e-6
    )
    np.testing.assert_allclose(model.explained, explained, rtol=1e-10)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        ([None, []], [None, None]),
        ([[0.1, 0.7]] * 3, [[]] * 3),
        ([[1.0, 5.0, 0.0], [3.0, 5.0, 0.0], [7.0], [8.0]], [[-1.0], [1.0], None, None]),
    ],
)
def test_drops_zero_variance_components(spark, rows, expected):
    model = fit_whitening(vectors(spark, rows))
    whitened_df = whiten(vectors(spark, rows), model)
    actual = whitened_df.toArrow().sort_by("vec_id")["whitened"].to_pylist()
    assert [vector and np.round(vector, 9).tolist() for vector in actual] == expected
    assert explode_components(whitened_df, model, "vec_id").count() == sum(
        len(vector or ()) for vector in expected
    )


def test_query_matches_full_covariance_whitening(spark, sample):
    matrix = np.array(
        pq.read_table(f"{sample}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    result = (
        whitened_embeddings(spark, sample)
        .toArrow()
        .sort_by([("vec_id", "ascending"), ("component", "ascending")])
    )
    expected, explained = reference_whitening(matrix, 32)
    assert result["component"].to_pylist() == list(range(1, 33)) * len(matrix)
    np.testing.assert_allclose(result["whitened"], expected.ravel(), atol=1e-9)
    np.testing.assert_allclose(
        result["explained"], np.tile(explained, len(matrix)), rtol=1e-12
    )
    assert max(result["identity_error"].to_pylist()) < 1e-12

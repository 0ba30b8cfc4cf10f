from dataclasses import replace

import numpy as np
import pytest

from fridaycast.llm.spectrum import Spectrum
from fridaycast.llm.vector_codes import Codebooks
from fridaycast.llm.whitening import Whitening, fit_whitening_transform
from tests.llm.corpora import make_embeddings_df, to_sorted_tuples, invalid_vectors

SPECTRA = {
    "spread": np.linspace(1, 50, 40),
    "graded": 10.0 ** np.arange(-12, 6),
    "close": 1 + 1e-9 * np.arange(20),
    "hardly apart": 1 + 3e-15 * np.arange(20),
    "repeated": [7, 7, 7, 3, 3, 1, 1, 1, 1, 0.5],
    "singular": [4, 2, *[0] * 30],
    "zero": [0] * 9,
    "indefinite": np.arange(-8, 4),
    "single": [2.5],
}


def make_matrix_with_spectrum(eigenvalues, seed: int = 0) -> np.ndarray:
    eigenvectors = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(eigenvalues),) * 2)
    )[0]
    matrix = (eigenvectors * eigenvalues) @ eigenvectors.T
    return (matrix + matrix.T) / 2


def reference_whitening(
    vectors: np.ndarray, n_components: int
) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Return whitened vectors, explained variance ratios and deviations. All must be invariant to the quantization offset."""
    points = (
        np.floor(vectors.astype(np.float32).astype(float) * 1024).astype(np.int64)
        + 100_000
    )
    centered = points - points.mean(axis=0)
    eigenvalues, components = np.linalg.eigh(centered.T @ centered / len(points))
    variances = eigenvalues[::-1][:n_components]
    components = components[:, ::-1][:, :n_components]
    components *= np.sign(
        components[np.abs(components).argmax(axis=0), np.arange(n_components)]
    )
    deviations = ((len(points) * points.astype(object) - points.sum(axis=0)) ** 2).sum(
        axis=1
    )
    return (
        centered @ components / np.sqrt(variances),
        variances / eigenvalues.sum(),
        deviations.tolist(),
    )


def test_counts_eigenvalues_above_shift():
    spectrum = Spectrum(make_matrix_with_spectrum(np.arange(30)))
    assert [spectrum.count_above(shift - 0.5) for shift in range(31)] == list(
        range(30, -1, -1)
    )
    assert Spectrum(np.array([[0.0, 1.0], [1.0, 0.0]])).count_above(0) == 1


def test_isolate_brackets_one_eigenvalue_and_certifies_rejects_wrong_rank():
    spectrum = Spectrum(make_matrix_with_spectrum(np.arange(30)))
    low, high = spectrum.isolate(3)
    assert 26 < low < 27 < high < 28
    assert [spectrum.certifies(rank, 27) for rank in (2, 3, 4)] == [False, True, False]


@pytest.mark.parametrize("values", SPECTRA.values(), ids=SPECTRA)
def test_leading_eigenpairs_are_accurate_to_working_precision(values):
    n_eigenpairs = min(8, len(values))
    tolerance = 1e-13 * (np.abs(values).max() or 1)
    for matrix in [
        np.diag(np.array(values, float)),
        *(make_matrix_with_spectrum(values, seed) for seed in range(15)),
    ]:
        eigenvalues, eigenvectors = Spectrum(matrix).leading(n_eigenpairs)
        np.testing.assert_allclose(
            eigenvalues, np.sort(values)[::-1][:n_eigenpairs], rtol=0, atol=tolerance
        )
        np.testing.assert_allclose(
            eigenvectors @ matrix,
            eigenvalues[:, None] * eigenvectors,
            rtol=0,
            atol=tolerance,
        )
        np.testing.assert_allclose(
            eigenvectors @ eigenvectors.T, np.eye(n_eigenpairs), rtol=0, atol=1e-13
        )


def test_isolated_eigenvalues_converge_in_few_linear_solves(monkeypatch):
    solve_calls, original_solve = [], np.linalg.solve
    monkeypatch.setattr(
        np.linalg, "solve", lambda *args: solve_calls.append(1) or original_solve(*args)
    )
    Spectrum(make_matrix_with_spectrum(SPECTRA["spread"])).leading(8)
    assert len(solve_calls) <= 8 * 7


@pytest.mark.parametrize("size", [1, 30_000])
def test_whitening_matches_dense_solver_on_edge_case_rows(spark, size):
    vectors = size * (
        np.random.default_rng(3).normal(size=(200, 6))
        @ make_matrix_with_spectrum(np.arange(1, 7) / 9)
        + 2
    )
    vectors[::3] = vectors[0]
    rows = [
        *enumerate(vectors.tolist()),
        (199, vectors[199].tolist()),
        (300, []),
        (301, [0.5]),
        (None, [1.0] * 6),
    ]
    embeddings_df = make_embeddings_df(spark, rows + invalid_vectors())
    whitening = fit_whitening_transform(embeddings_df)
    transformed_df = whitening.transform(embeddings_df)
    actual = transformed_df.toPandas().sort_values("vec_id")

    expected_vectors, expected_ratios, expected_deviations = reference_whitening(
        np.array([v + [0] * (6 - len(v)) for _, v in rows]), 6
    )
    np.testing.assert_allclose(np.vstack(actual.whitened), expected_vectors, atol=1e-10)
    np.testing.assert_allclose(whitening.explained, expected_ratios)
    assert (
        list(actual.deviation) == expected_deviations
        and whitening.identity_error(transformed_df) < 1e-12
    )
    np.testing.assert_array_equal(
        fit_whitening_transform(embeddings_df.repartition(7)).components,
        whitening.components,
    )
    assert (
        whitening.identity_error(
            replace(whitening, variances=whitening.variances / 2).transform(
                embeddings_df
            )
        )
        > 0.99
    )


def test_zero_variance_components_whiten_to_zero(spark):
    embeddings_df = make_embeddings_df(
        spark, [(1, [0.0, 1.0, 0.5]), (2, [1.0, 1.0, 0.5])]
    )
    whitening = fit_whitening_transform(embeddings_df)
    np.testing.assert_allclose(
        [row[1] for row in to_sorted_tuples(whitening.transform(embeddings_df))],
        [[-1, 0, 0], [1, 0, 0]],
    )
    np.testing.assert_allclose(whitening.explained, [1, 0, 0])

    single_row_df = embeddings_df.where("vec_id = 1")
    whitening = fit_whitening_transform(single_row_df)
    assert to_sorted_tuples(whitening.transform(single_row_df)) == [(1, (0, 0, 0), 0)]
    assert whitening.identity_error(whitening.transform(single_row_df)) == 0


def test_reloaded_model_transforms_unseen_vectors_identically(spark, tmp_path):
    train_rows, test_rows = (
        list(enumerate(vectors.tolist()))
        for vectors in np.random.default_rng(4).normal(size=(2, 40, 12))
    )
    whitening = fit_whitening_transform(make_embeddings_df(spark, train_rows))
    test_df = make_embeddings_df(spark, test_rows)
    path = f"{tmp_path}/model.json"
    whitening.save(spark, path)
    assert to_sorted_tuples(
        Whitening.load(spark, path).transform(test_df)
    ) == to_sorted_tuples(whitening.transform(test_df))
    with pytest.raises(ValueError, match="another kind"):
        Codebooks.load(spark, path)


def test_returns_no_rows_without_valid_vectors(spark):
    for rows in ([], invalid_vectors()):
        embeddings_df = make_embeddings_df(spark, rows)
        assert (
            fit_whitening_transform(embeddings_df).transform(embeddings_df).collect()
            == []
        )

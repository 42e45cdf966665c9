import numpy as np
import pytest

from buysignal.llm.queries import whitened_embeddings
from buysignal.llm.subspace import chebyshev_filter, leading_eigenpairs
from buysignal.llm.whitening import ExactMean, fit_whitening, whiten
from tests.llm.support import (
    INVALID_VECTORS,
    assert_preserves_columns,
    embeddings,
    write_embeddings_folder,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

# Each case is a spectrum of 200 eigenvalues and the maximum number of passes the solver may take.
SPECTRA = {
    "falling": (1 / np.arange(1, 201), 20),
    "nearly flat": (np.linspace(1001, 1000, 200), 70),
    "one giant": (np.r_[1e9, np.linspace(2, 1, 199)], 90),
    "rank two": (np.r_[5.0, 3.0, np.zeros(198)], 10),
    "all equal": (np.ones(200), 1),
    "all zero": (np.zeros(200), 1),
    "tie across the block": (np.r_[np.full(60, 2.0), np.linspace(1, 0, 140)], 200),
    "flat above a zero": (np.r_[np.linspace(1000.001, 1000, 199), 0.0], 400),
}


def make_symmetric_matrix(eigenvalues: np.ndarray) -> np.ndarray:
    eigenvectors = np.linalg.qr(
        np.random.default_rng(5).normal(size=(len(eigenvalues), len(eigenvalues)))
    )[0]
    return eigenvectors * eigenvalues @ eigenvectors.T


def test_chebyshev_filter_matches_polynomial():
    eigenvalues = np.linspace(0, 3, 7)
    filtered = chebyshev_filter(
        np.diag(eigenvalues).dot, np.eye(7), np.diag(eigenvalues), 5, 0.0, 2.0
    )
    assert np.allclose(
        np.diag(filtered), np.polynomial.Chebyshev.basis(5)(eigenvalues - 1)
    )


@pytest.mark.parametrize("name", SPECTRA)
def test_leading_eigenpairs_converge_within_max_passes(name):
    (eigenvalues, max_passes), block_widths = SPECTRA[name], []
    matrix = make_symmetric_matrix(eigenvalues)

    def multiply(block: np.ndarray) -> np.ndarray:
        block_widths.append(block.shape[1])
        return matrix @ block

    result = leading_eigenpairs(multiply, len(eigenvalues), 4, 20)
    assert np.abs(result.values - eigenvalues[:4]).max() <= 1e-12 * eigenvalues[0]
    assert (
        np.abs(matrix @ result.vectors - result.vectors * result.values).max()
        <= 1e-12 * eigenvalues[0]
    )
    assert np.allclose(result.vectors.T @ result.vectors, np.eye(4), atol=1e-13)
    assert len(block_widths) <= max_passes
    assert max(block_widths) == 24 or max_passes > 100


def test_query_matches_full_eigendecomposition_of_deduplicated_vectors(spark, tmp_path):
    vectors = [row["embedding"] for row in read_sample_rows("embeddings")]
    vectors += [vectors[0]] * 250
    rows = [
        (vec_id, vector, None)
        for vec_id, vector in enumerate(vectors + INVALID_VECTORS)
    ]
    result = whitened_embeddings(spark, write_embeddings_folder(spark, tmp_path, rows))
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
    table = result.orderBy("vec_id", "component").toArrow()
    actual = {
        name: table[name].to_numpy().reshape(len(vectors), 4)
        for name in table.column_names
    }

    points = np.floor(256 * np.array(vectors)).astype(np.int64)
    unique_points = np.unique(points, axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(unique_points.T, bias=True))
    expected = (
        (points - unique_points.mean(axis=0))
        @ eigenvectors[:, :-5:-1]
        / np.sqrt(eigenvalues[:-5:-1])
    )
    assert (actual["component"] == [1, 2, 3, 4]).all() and (
        actual["n"] == len(unique_points)
    ).all()
    assert (
        actual["deviation"].T
        == ((len(unique_points) * points - unique_points.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert (
        np.abs(
            actual["whitened"] - expected * np.sign(expected[0] * actual["whitened"][0])
        ).max()
        < 1e-9
    )
    assert (actual["whitened"][-250:] == actual["whitened"][0]).all()
    assert np.allclose(
        actual["explained"], eigenvalues[:-5:-1] / eigenvalues.sum(), rtol=1e-12
    )
    assert (
        len(set(actual["identity_error"].flat)) == 1
        and actual["identity_error"].max() < 1e-12
    )


def test_ragged_vectors_with_large_mean_whiten_only_spanned_dimensions(spark):
    vectors = [
        [1e9 + 2, 1.0, 0.0],
        [1e9 - 2, 1.0],
        [1e9 + 2, -1.0],
        [1e9 - 2, -1.0],
        [1e9 - 2, -1.0],
    ]
    df = with_conflicting_columns(
        embeddings(
            spark, vectors + INVALID_VECTORS, [0, 1, 2, None, None, 5, 6, 7, 8, 9]
        )
    )
    whitening = fit_whitening(df)
    assert whitening.mean.count == 4 and whitening.explained == pytest.approx(
        [0.8, 0.2]
    )
    result = whiten(df, whitening)
    assert_preserves_columns(result, replaced=("whitened",))
    whitened = [
        values for _, values in collect_sorted_rows(result, "vec_id", "whitened")
    ]
    assert np.allclose(
        whitened, [[-1, -1], [-1, -1], [1, 1], [-1, 1], [1, -1]], rtol=0, atol=1e-12
    )


def test_deviation_is_exact_within_int64_and_null_on_overflow():
    mean = ExactMean(3_000_000_001, np.array([7]), np.array([5]))
    expected = [25, (3_000_000_001 - 5) ** 2, None, None]
    assert mean.deviations(np.array([[7], [8], [9], [2**40]])).to_pylist() == expected


@pytest.mark.parametrize(
    "vectors",
    [[], INVALID_VECTORS, [[1.0, 2.0]] * 3],
    ids=["empty", "unusable", "one point"],
)
def test_returns_no_components_without_variance(spark, tmp_path, vectors):
    data_dir = write_embeddings_folder(
        spark, tmp_path, [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors)]
    )
    result = whitened_embeddings(spark, data_dir)
    assert len(result.columns) == 7 and result.collect() == []

"""Test spectrum slicing and whitening against a dense eigendecomposition."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from shelfscout.llm import whitening
from shelfscout.llm.spectrum import TridiagonalMatrix, compute_top_eigenpairs
from shelfscout.llm.whitening import fit_whitening, compute_whitening_error, whiten

SPECTRA = {
    "spread": np.linspace(1, 40, 40),
    "graded": 10.0 ** -np.arange(11),
    "equal": np.ones(20),
    "repeated": np.repeat([1.0, 2.0, 5.0], 7),
    "clustered": 1 + np.arange(24) * 1e-13,
    "barely_apart": 1 + np.arange(24) * 3e-15,
    "deficient": np.array([3.0, 2.0, 1.0, *[0.0] * 30]),
    "huge": np.linspace(1, 9, 9) * 1e200,
    "single": np.array([7.0]),
}


def _matrix(spectrum, seed):
    """Build a symmetric matrix with the given eigenvalues. Seed 0 gives a diagonal matrix."""
    noise = np.random.default_rng(seed).standard_normal((len(spectrum),) * 2)
    basis = np.linalg.qr(noise).Q if seed else np.eye(len(spectrum))
    matrix = basis * spectrum @ basis.T
    return (matrix + matrix.T) / 2


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_are_accurate_orthogonal_and_sorted(name):
    spectrum = SPECTRA[name]
    expected = np.sort(spectrum[spectrum > 0])[::-1][:16]
    for seed in range(8):
        matrix = _matrix(spectrum, seed)
        values, vectors = compute_top_eigenpairs(matrix, 16)
        assert values / expected[0] == pytest.approx(expected / expected[0], abs=1e-12)
        assert np.abs(vectors @ vectors.T - np.eye(len(expected))).max() < 1e-13
        assert (
            np.abs(vectors @ matrix - values[:, None] * vectors).max()
            < 1e-12 * expected[0]
        )


@pytest.mark.parametrize(
    "spectrum",
    [1 / np.arange(1, 201), np.repeat([3.0, 1.0], 60)],
    ids=["falling", "two_plateaus"],
)
def test_full_eigendecomposition_of_large_matrix(spectrum):
    matrix = _matrix(spectrum, 1)
    values, vectors = compute_top_eigenpairs(matrix, len(spectrum))
    assert values == pytest.approx(spectrum, abs=1e-12)
    assert np.abs(vectors @ vectors.T - np.eye(len(spectrum))).max() < 1e-13
    assert np.abs(vectors.T * values @ vectors - matrix).max() < 1e-12


def test_inertia_counts_eigenvalues_above_shift():
    spectrum = np.linspace(-1, 1, 31)
    tridiagonal = TridiagonalMatrix(_matrix(spectrum, 1))
    for shift in np.random.default_rng(0).uniform(-1.2, 1.2, 200):
        assert tridiagonal.above(shift) == (spectrum > shift).sum()
    assert TridiagonalMatrix(np.array([[0.0, 1.0], [1.0, 0.0]])).above(0.0) == 1


def _make_vectors_df(spark, vectors):
    df = spark.createDataFrame(
        list(enumerate(vectors)), "vec_id BIGINT, embedding ARRAY<DOUBLE>"
    )
    return df.withColumns(
        {name: lit(name) for name in ("vector", "length", "count", "mean")}
    )


def test_whitening_handles_large_mean_and_invalid_vectors(
    spark, scattered, monkeypatch
):
    monkeypatch.setattr(whitening, "FAN_IN", 2)
    rng = np.random.default_rng(0)
    valid = rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6)) + 1e8
    valid = np.vstack([valid, valid[:50]])
    invalid = [
        None,
        [],
        [1.0, 2.0],
        *([1.0] * 5 + [x] for x in (None, np.nan, np.inf, -np.inf)),
    ]
    df = _make_vectors_df(spark, invalid + valid.tolist())
    model = fit_whitening(df, components=4)

    values, vectors = np.linalg.eigh(np.cov(valid.T, bias=True))
    expected = (valid - valid.mean(axis=0)) @ (vectors / np.sqrt(values))[:, :1:-1]
    whitened_df = whiten(df, model)
    actual = [row.embedding for row in whitened_df.orderBy("vec_id").collect()]
    assert (whitened_df.columns, model.count, actual[:7]) == (
        df.columns,
        350,
        [None] * 7,
    )
    signs = np.sign(actual[7] * expected[0])
    assert actual[7:] * signs == pytest.approx(expected, abs=1e-6)
    assert model.explained == pytest.approx(values[:1:-1] / values.sum())
    assert compute_whitening_error(df, model) < 1e-7
    assert compute_whitening_error(
        _make_vectors_df(spark, (2 * valid).tolist()), model
    ) == pytest.approx(3)


@pytest.mark.parametrize(
    ("vectors", "components"),
    [
        ([], 0),
        ([None, []], 0),
        ([[0.1, 0.7]] * 30, 0),
        ([[0.0, 0.1, 0.0], [1.0, 0.1, 2.0], [2.0, 0.1, 4.0]], 1),
        ([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]], 2),
    ],
)
def test_drops_zero_variance_components(spark, vectors, components):
    df = _make_vectors_df(spark, vectors)
    model = fit_whitening(df)
    assert len(model.explained) == components
    assert compute_whitening_error(df, model) < 1e-12
    sizes = [len(row.embedding or []) for row in whiten(df, model).collect()]
    assert sizes == [components] * len(vectors)


def test_fit_from_saved_batch_moments_matches_full_fit(spark, tmp_path):
    rng = np.random.default_rng(1)
    first = rng.standard_normal((40, 5)) + 1e6
    second = 3 * rng.standard_normal((70, 5)) + 1e6 + 4
    batches = {"first": first.tolist(), "second": [None, *second.tolist()], "empty": []}
    for name, vectors in batches.items():
        whitening.save_moments(
            _make_vectors_df(spark, vectors), str(tmp_path / name), dimensions=5
        )
    paths = [str(tmp_path / name) for name in batches]
    model = whitening.fit_from_saved_moments(spark, paths, components=3)

    values, vectors = np.linalg.eigh(np.cov(np.vstack([first, second]).T, bias=True))
    assert (model.count, model.variances) == (110, pytest.approx(values[:1:-1]))
    assert np.abs(model.components @ vectors[:, :1:-1]) == pytest.approx(
        np.eye(3), abs=1e-7
    )
    assert whitening.fit_from_saved_moments(spark, paths[2:]).count == 0

    whitening.save_moments(
        _make_vectors_df(spark, [[1.0]]), str(tmp_path / "narrow"), dimensions=1
    )
    with pytest.raises(ValueError, match="different lengths"):
        whitening.fit_from_saved_moments(spark, [*paths, str(tmp_path / "narrow")])

"""Compute the leading eigenpairs of a symmetric matrix by spectrum slicing.

By Sylvester's law of inertia, the number of positive pivots in the LDL^T factorization of a shifted
matrix equals the number of eigenvalues above the shift. Bisection on these counts isolates each
target eigenvalue, Rayleigh quotient iteration computes the eigenpair, and two more counts verify
its rank (Parlett, "The symmetric eigenvalue problem", chapters 3 and 4).
"""

from __future__ import annotations

import math

import numpy as np

_EPSILON = float(np.finfo(np.float64).eps)
_MIN_PIVOT = _EPSILON**4

# Each iteration either converges cubically or bisects the bracket, so a few dozen always suffice.
_MAX_ITERATIONS = 200


class TridiagonalMatrix:
    """Householder tridiagonalization of a symmetric matrix with a norm of about 1.

    The reduction is a one-time O(n^3) cost. Each eigenvalue count and inverse iteration step is
    then O(n), and LDL^T gives the correct signs without pivoting.
    """

    def __init__(self, matrix: np.ndarray) -> None:
        submatrix = matrix.copy()
        self.size = len(matrix)
        self._diagonal = [float(submatrix[0, 0])]
        self._beside = []
        self._mirrors = []
        while len(submatrix) > 1:
            reflector = submatrix[1:, 0].copy()
            submatrix = submatrix[1:, 1:]
            signed_norm = math.copysign(np.linalg.norm(reflector), reflector[0])
            if abs(signed_norm) > _EPSILON**2:
                reflector[0] += signed_norm
                reflector /= np.linalg.norm(reflector)
                update = submatrix @ reflector
                update = 2 * (update - (reflector @ update) * reflector)
                submatrix -= np.column_stack([reflector, update]) @ np.vstack(
                    [update, reflector]
                )
                self._mirrors.append(reflector)
            self._diagonal.append(float(submatrix[0, 0]))
            self._beside.append(-signed_norm)

    def above(self, shift: float) -> int:
        """Count the eigenvalues above ``shift``: the positive pivots of T - shift * I = LDL^T."""
        count, pivot = 0, 1.0
        for diag, off_diag in zip(self._diagonal, [0.0, *self._beside], strict=True):
            pivot = diag - shift - off_diag * off_diag / pivot
            if abs(pivot) < _MIN_PIVOT:
                pivot = -_MIN_PIVOT
            count += pivot > 0
        return count

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product in the tridiagonal basis."""
        product = vector * self._diagonal
        product[1:] += vector[:-1] * self._beside
        product[:-1] += vector[1:] * self._beside
        return product

    def solve(self, shift: float, vector: np.ndarray) -> np.ndarray:
        """Solve (T - shift * I) x = vector by Gaussian elimination with partial pivoting."""
        shifted_diag = (diag - shift for diag in self._diagonal)
        # Each row holds three coefficients, starting at the pivot column, and its right-hand side.
        rows = zip(
            [0.0, *self._beside], shifted_diag, [*self._beside, 0.0], vector.tolist()
        )
        reduced_row, upper_rows = next(rows), []
        for row in rows:
            current = (reduced_row[1], reduced_row[2], 0.0, reduced_row[3])
            pivot_row, other_row = (
                (row, current) if abs(row[0]) > abs(current[0]) else (current, row)
            )
            factor = other_row[0] / pivot_row[0] if pivot_row[0] else 0.0
            reduced_row = [a - factor * b for a, b in zip(other_row, pivot_row)]
            upper_rows.append(pivot_row)
        upper_rows.append((reduced_row[1], 0.0, 0.0, reduced_row[3]))
        x_reversed = [0.0, 0.0]
        for pivot, upper1, upper2, rhs in reversed(upper_rows):
            # Clamp tiny pivots: if the shift is exactly an eigenvalue, a nearby shift works too.
            pivot = math.copysign(max(abs(pivot), _EPSILON), pivot)
            x_reversed.append(
                (rhs - upper1 * x_reversed[-1] - upper2 * x_reversed[-2]) / pivot
            )
        return np.array(x_reversed[:1:-1])

    def restored(self, vectors: np.ndarray) -> np.ndarray:
        """Transform row vectors from the tridiagonal basis back to the original basis."""
        vectors = vectors.copy()
        for reflector in reversed(self._mirrors):
            trailing_cols = vectors[:, -len(reflector) :]
            trailing_cols -= np.outer(trailing_cols @ reflector, 2 * reflector)
        return vectors


class _EigenvalueBracket:
    """Bisection interval containing the eigenvalue of rank ``number``, where 1 is the largest."""

    def __init__(self, matrix: TridiagonalMatrix, number: int) -> None:
        self._matrix, self._number = matrix, number
        self.low, self.high = -2.0, 2.0
        self._above_low, self._above_high = matrix.size, 0

    @property
    def middle(self) -> float:
        return (self.low + self.high) / 2

    def halve(self) -> None:
        if (count := self._matrix.above(self.middle)) >= self._number:
            self.low, self._above_low = self.middle, count
        else:
            self.high, self._above_high = self.middle, count

    def isolate(self, tolerance: float) -> None:
        """Bisect until the interval contains one eigenvalue or is no wider than ``tolerance``."""
        while (
            self._above_low - self._above_high > 1 and self.high - self.low > tolerance
        ):
            self.halve()


def _compute_next_eigenpair(
    matrix: TridiagonalMatrix, prev_vectors: np.ndarray, tolerance: float
) -> tuple[float, np.ndarray]:
    """Compute the next eigenpair, given the preceding eigenvectors as rows of ``prev_vectors``."""
    rank = len(prev_vectors) + 1
    bracket = _EigenvalueBracket(matrix, rank)
    bracket.isolate(tolerance / 4)
    vector = np.random.default_rng(rank).standard_normal(matrix.size)
    shift, prev_converged = bracket.middle, False
    for _ in range(_MAX_ITERATIONS):
        vector = matrix.solve(shift, vector)
        # Orthogonalize so that repeated eigenvalues get distinct eigenvectors. The second pass
        # removes rounding errors.
        for _ in range(2):
            vector -= (prev_vectors @ vector) @ prev_vectors
            vector /= np.linalg.norm(vector)
        value = float(vector @ (product := matrix.times(vector)))
        converged = np.linalg.norm(product - value * vector) <= rank * tolerance
        margin = 2 * rank * tolerance
        rank_matches = (
            matrix.above(value + margin) < rank <= matrix.above(value - margin)
        )
        # Run one extra iteration so this vector's error does not propagate to later eigenvectors.
        if prev_converged and converged and rank_matches:
            return value, vector
        prev_converged = converged
        bracket.halve()
        shift = (
            value
            if rank_matches or bracket.low < value <= bracket.high
            else bracket.middle
        )
    raise ArithmeticError(f"Eigenvalue {rank} could not be certified.")


def compute_top_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``k`` eigenvalues, largest first, and their unit eigenvectors as rows.

    Only eigenvalues that are positive beyond rounding error are returned. Repeated eigenvalues get
    orthogonal eigenvectors, and the largest-magnitude entry of each eigenvector is positive.
    """
    if not np.isfinite(matrix).all():
        raise ValueError("The matrix has entries that are not finite.")
    values, vectors = [], np.empty((0, len(matrix)))
    if scale := np.abs(matrix).sum(axis=1).max(initial=0.0):
        tridiagonal = TridiagonalMatrix(matrix / scale)
        tolerance = 8 * len(matrix) * _EPSILON
        for _ in range(min(k, tridiagonal.above(tolerance))):
            value, vector = _compute_next_eigenpair(tridiagonal, vectors, tolerance)
            values.append(value * scale)
            vectors = np.vstack([vectors, vector])
        vectors = tridiagonal.restored(vectors)
        max_indices = np.abs(vectors).argmax(axis=1, keepdims=True)
        vectors *= np.sign(np.take_along_axis(vectors, max_indices, axis=1))
    return np.array(values), vectors

"""Leading eigenpairs of a symmetric matrix by spectrum slicing (Parlett, The Symmetric Eigenvalue Problem).

By Sylvester's law of inertia, the number of positive eigenvalues of a shifted matrix equals the number of positive
pivots in its LDL' factorisation. Bisection on that count isolates an eigenvalue, Rayleigh quotient iteration then
converges to it cubically, and two more counts verify that it is the requested k-th largest eigenvalue.
"""

from itertools import count

import numpy as np

EPSILON = np.finfo(float).eps

# Far more iterations than bisection needs to reach machine precision.
MAX_STEPS = 200


class Spectrum:
    """Eigensolver for a symmetric ``matrix``. Eigenvalues closer than ``resolution`` are indistinguishable."""

    def __init__(self, matrix: np.ndarray):
        self._matrix = matrix
        self._radius = np.abs(matrix).sum(axis=1).max() or 1.0
        self.resolution = 4 * len(matrix) * EPSILON * self._radius
        self._diagonal, self._squares = _tridiagonalize(matrix)

    def count_above(self, shift: float) -> int:
        """Count the eigenvalues greater than ``shift``.

        The shifted matrix is factorised in an orthonormal basis that makes it tridiagonal. In that form the pivot
        signs are stable without pivoting, and counting takes linear time.
        """
        n_positive, pivot = 0, 1.0
        for diag_entry, subdiag_square in zip(self._diagonal, self._squares):
            pivot = (
                diag_entry - shift - subdiag_square / pivot
            ) or -EPSILON * self.resolution
            n_positive += pivot > 0
        return n_positive

    def leading(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``n`` largest eigenvalues in descending order, and their unit eigenvectors as rows.

        Each eigenvector's largest-magnitude entry is positive. The eigenvectors of a repeated eigenvalue form a
        deterministic orthonormal basis of its eigenspace.
        """
        eigenvalues = np.zeros(n)
        eigenvectors = np.zeros((n, len(self._matrix)))
        for index in range(n):
            eigenvalues[index], vector = self._eigenpair(
                index + 1, eigenvectors[:index]
            )
            eigenvectors[index] = vector * np.sign(vector[np.abs(vector).argmax()])
        return eigenvalues, eigenvectors

    def isolate(self, k: int) -> tuple[float, float]:
        """Return an interval containing the ``k``-th largest eigenvalue and no other distinct eigenvalue."""
        low, high = -2 * self._radius, 2 * self._radius
        while (
            self.count_above(low) - self.count_above(high) > 1
            and high - low > EPSILON * self._radius
        ):
            low, high = self._halved(k, low, high)
        return low, high

    def certifies(self, k: int, value: float) -> bool:
        """Return whether the counts on both sides of ``value`` confirm it as the ``k``-th largest eigenvalue."""
        return (
            self.count_above(value + 2 * self.resolution)
            < k
            <= self.count_above(value - 2 * self.resolution)
        )

    def _halved(self, k: int, low: float, high: float) -> tuple[float, float]:
        midpoint = (low + high) / 2
        return (midpoint, high) if self.count_above(midpoint) >= k else (low, midpoint)

    def _eigenpair(
        self, k: int, prev_eigenvectors: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Run Rayleigh quotient iteration, bisecting and restarting whenever the quotient leaves the interval."""
        rng, (low, high) = np.random.default_rng(k), self.isolate(k)
        shift = (low + high) / 2
        vector = rng.normal(size=len(self._matrix))
        prev_converged = False
        for _ in range(MAX_STEPS):
            vector = self._solve(shift, vector)
            for _ in range(2):
                vector -= prev_eigenvectors.T @ (prev_eigenvectors @ vector)
            vector /= np.linalg.norm(vector)
            matvec = self._matrix @ vector
            shift = vector @ matvec

            # Run one more iteration after meeting the tolerance to bring the vector to working precision.
            converged = np.linalg.norm(
                matvec - shift * vector
            ) <= self.resolution and self.certifies(k, shift)
            if converged and prev_converged:
                return shift, vector
            if not (
                converged or low + self.resolution < shift < high - self.resolution
            ):
                low, high = self._halved(k, low, high)
                shift = (low + high) / 2
                vector = rng.normal(size=len(vector))
            prev_converged = converged
        raise ArithmeticError(f"Eigenvalue {k} could not be certified")

    def _solve(self, shift: float, vector: np.ndarray) -> np.ndarray:
        """Run one step of inverse iteration, slightly perturbing the shift if it is exactly an eigenvalue."""
        for attempt in count():
            try:
                shifted = self._matrix - (
                    shift + attempt * EPSILON * self._radius
                ) * np.eye(len(vector))
                solution = np.linalg.solve(shifted / self._radius, vector)
            except np.linalg.LinAlgError:
                continue
            if np.abs(solution).max() < EPSILON**-1.25:
                return solution


def _tridiagonalize(matrix: np.ndarray) -> tuple[list[float], list[float]]:
    """Reduce to tridiagonal form by Householder reflections and return the diagonal and squared subdiagonal.

    The subdiagonal has a leading zero to align it with the diagonal.
    """
    submatrix = matrix
    diagonal = []
    subdiag_squares = [0.0]
    while len(submatrix) > 1:
        diagonal.append(submatrix[0, 0])
        reflector = submatrix[1:, 0].copy()
        submatrix = submatrix[1:, 1:]
        subdiag_squares.append(reflector @ reflector)
        if subdiag_squares[-1] > 0:
            reflector /= np.abs(reflector).max()
            reflector[0] += np.copysign(np.linalg.norm(reflector), reflector[0])
            reflector /= np.linalg.norm(reflector)
            matvec = submatrix @ reflector
            update = 2 * np.outer(reflector, matvec - (reflector @ matvec) * reflector)
            submatrix = submatrix - update - update.T
    return [*diagonal, submatrix[0, 0]], subdiag_squares

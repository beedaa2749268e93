"""Truncated SVD of a tall matrix X, by Golub-Kahan-Lanczos bidiagonalisation.

X is accessed through a single operation, run on Spark: form p = X v - u and return |p|^2 and X^T p.
See Golub and Kahan, "Calculating the Singular Values and Pseudo-Inverse of a Matrix" (1965).

Left vectors have one entry per row, so they are never materialised. As in damped LSQR, delta * I is
stacked under X, which adds delta^2 to every squared singular value and leaves the right vectors
unchanged. A left vector is then (X w, delta * w) for a short coefficient vector w, from which each
task reconstructs its own rows. The augmented matrix is well conditioned regardless of the rank of X,
so the reconstruction loses no precision.
"""

import math
from collections.abc import Callable

import numpy as np

# Takes v and w, and returns |p|^2 and X^T p for p = X v - X w.
type Products = Callable[[np.ndarray, np.ndarray], tuple[float, np.ndarray]]

# Residuals below this fraction of the matrix norm are treated as rounding error.
_TOLERANCE = 1e-14


class Bidiagonalisation:
    """Maintains A V = U B for the augmented matrix A, with U and V orthonormal and `steps` wide.

    B is upper bidiagonal, except for rounding error and one extra entry per step after a restart.
    """

    def __init__(self, products: Products, width: int, damping: float):
        self._products, self._damping = products, damping
        self.steps = 0
        # One row per step: v, the coefficient vector w that represents u, and A^T u.
        self._right, self._left, self._returned = np.zeros((3, width, width))
        self._small = np.zeros((width, width))

    def unexplored(self, vector: np.ndarray | None = None) -> np.ndarray:
        """Return the component of `vector` (by default the latest A^T u) orthogonal to V."""
        vector = self._returned[self.steps - 1] if vector is None else vector
        right_basis = self._right[: self.steps]
        for _ in range(2):
            vector = vector - (right_basis @ vector) @ right_basis
        return vector

    def advance(self, v: np.ndarray) -> None:
        """Run one step: append the unit vector v to V, and A v, orthonormalised against U, to U."""
        left_basis = self._left[: self.steps]
        at_u = self._returned[: self.steps]
        # Only the superdiagonal entry is nonzero, unless there was a restart.
        projections = at_u @ v
        squared_norm, at_p = self._products(v, projections @ left_basis)
        w = v - projections @ left_basis
        squared_norm = squared_norm + self._damping * w @ w
        at_p = at_p + self._damping * w
        # Reorthogonalise against every earlier u to correct for rounding error.
        corrections = left_basis @ at_p
        alpha = math.sqrt(squared_norm - corrections @ corrections)
        self._right[self.steps] = v
        self._left[self.steps] = (w - corrections @ left_basis) / alpha
        self._returned[self.steps] = (at_p - corrections @ at_u) / alpha
        self._small[: self.steps + 1, self.steps] = [
            *(projections + corrections),
            alpha,
        ]
        self.steps += 1

    def triplets(self, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the current top `k` singular values, their right vectors as rows, and residuals."""
        left, values, right = np.linalg.svd(self._small[: self.steps, : self.steps])
        values = values[:k]
        vectors = right[:k] @ self._right[: self.steps]
        errors = left.T[:k] @ self._returned[: self.steps] - values[:, None] * vectors
        return values, vectors, np.linalg.norm(errors, axis=1)

    def largest_since(self, step: int) -> tuple[float, float]:
        """Return the largest singular value found from `step` onwards, and its residual."""
        left, values, _ = np.linalg.svd(
            self._small[step : self.steps, step : self.steps]
        )
        return values[0], abs(left[-1, 0]) * np.linalg.norm(self.unexplored())


def truncated_svd(
    products: Products, width: int, sum_of_squares: float, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `k` squared singular values of X, descending, and their right vectors as rows.

    `sum_of_squares` is the squared Frobenius norm of X and must be positive. A single Lanczos run
    finds only one vector for a repeated singular value, so after convergence the iteration restarts
    in the orthogonal complement of V until a restart finds nothing larger. Takes at most `width` steps.
    """
    damping = sum_of_squares / width
    rng = np.random.default_rng(0)
    tolerance = _TOLERANCE * math.sqrt(sum_of_squares)
    solver = Bidiagonalisation(products, width, damping)
    direction = rng.standard_normal(width)
    restart_step = 0
    while True:
        solver.advance(direction / np.linalg.norm(direction))
        values, vectors, residuals = solver.triplets(k)
        largest, residual = solver.largest_since(restart_step)
        converged = len(values) == k and max(*residuals, residual) <= tolerance
        confirmed = converged and restart_step > 0 and largest <= values[-1] + tolerance
        if confirmed or solver.steps == width:
            return values**2 - damping, vectors
        direction = solver.unexplored()
        if converged or np.linalg.norm(direction) <= tolerance:
            direction = solver.unexplored(rng.standard_normal(width))
            restart_step = solver.steps

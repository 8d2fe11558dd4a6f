"""Poisson likelihood with unit fixed effects, and a Newton solver to maximise it.

For any shared coefficients, the optimal fixed effect makes a unit's expected deaths sum to its
observed deaths. The fixed effects can therefore be profiled out, and each unit's contribution
depends only on its own rows. Tasks aggregate these contributions, so the solver sees only sums
whose size depends on the number of coefficients rather than the data volume.
"""

from collections.abc import Generator
from dataclasses import dataclass

import numpy as np

from aftergale.models.unit_rows import UnitRows

MAX_STEPS = 500
# Cap the step size to avoid overshooting into a region where the likelihood is too flat to recover.
LONGEST_STEP = 3.0
# Convergence requires expected and observed deaths to match within this tolerance in every column.
SCORE_TOLERANCE = 5e-8
# Newton's method has stalled when the step size or predicted gain falls below these tolerances.
STEP_TOLERANCE = 1e-9
GAIN_TOLERANCE = 1e-17
# Armijo condition: a step must achieve this fraction of its predicted gain, up to rounding error.
SUFFICIENT_GAIN = 0.25
ROUNDING_ERROR = 1e-12
# Eigenvalues of the scaled information matrix up to NO_INFORMATION define its null space. A
# coefficient is unidentified if its squared projection onto that space reaches OPEN_SHARE.
NO_INFORMATION = 1e-11
OPEN_SHARE = 1e-9
# Coefficient for a factor level with no deaths; its exponential underflows to exactly 0.
NO_DEATHS = -1000.0


@dataclass(frozen=True)
class Statistics:
    """Likelihood statistics summed over units. Vectors have one entry per coefficient."""

    row_count: float
    log_likelihood: float
    column_sums: np.ndarray
    column_deaths: np.ndarray
    column_weights: np.ndarray
    score: np.ndarray
    information: np.ndarray

    def flatten(self) -> np.ndarray:
        """Concatenate all fields into one vector for element-wise aggregation."""
        return np.concatenate([np.ravel(value) for value in vars(self).values()])

    @classmethod
    def gather(cls, indices: np.ndarray, values: np.ndarray, size: int) -> "Statistics":
        """Rebuild statistics for ``size`` coefficients from the non-zero entries of ``flatten``."""
        flat = np.bincount(indices, values, 2 + (4 + size) * size)
        vectors = flat[2:].reshape(-1, size)
        return cls(*flat[:2], *vectors[:4], vectors[4:])


@dataclass(frozen=True)
class Estimate:
    """Fitted coefficients, their covariance, identifiability flags and final statistics."""

    coefficients: np.ndarray
    covariance: np.ndarray
    determined: np.ndarray
    statistics: Statistics


def unit_statistics(
    rows: UnitRows, covariate_count: int, coefficients: np.ndarray
) -> Statistics:
    """Compute the likelihood statistics for a block of units at the given coefficients.

    Each row holds deaths, log population, the covariates and one coefficient index per factor.
    Rows store only their non-zero entries, so the dense design matrix is never materialised.
    """
    size = len(coefficients)
    deaths = rows.values[:, 0]
    log_population = rows.values[:, 1]
    covariates, levels = np.hsplit(rows.values[:, 2:], [covariate_count])
    indices = np.hstack([np.indices(covariates.shape)[1], levels.astype(int)])
    ones = np.ones_like(levels)
    # Subtract each unit's first row for numerical precision; the fixed effect absorbs the shift.
    entries = np.hstack([covariates - covariates[rows.starts][rows.unit], ones])

    def sum_by_column(weights: np.ndarray) -> np.ndarray:
        return np.bincount(indices.ravel(), weights.ravel(), size)

    predictor = log_population + (entries * coefficients[indices]).sum(axis=1)
    log_share = predictor - rows.log_sums(predictor)[rows.unit]
    unit_deaths = rows.sums(deaths)
    expected = unit_deaths[rows.unit] * np.exp(log_share)

    weighted = entries * expected[:, None]

    def sum_weights_by(group_ids: np.ndarray, n_groups: int) -> np.ndarray:
        bins = group_ids[:, None] * size + indices
        return np.bincount(bins.ravel(), weighted.ravel(), n_groups * size).reshape(
            n_groups, size
        )

    moments = np.zeros((size, size))
    numeric = slice(covariate_count)
    for level in indices[:, covariate_count:].T:
        moments += sum_weights_by(level, size)
    moments[numeric, :] = moments[:, numeric].T
    moments[numeric, numeric] = entries[:, numeric].T @ weighted[:, numeric]
    by_unit = sum_weights_by(rows.unit, len(unit_deaths))
    return Statistics(
        row_count=len(deaths),
        log_likelihood=(deaths * log_share).sum(),
        column_sums=sum_by_column(np.hstack([covariates, ones])),
        column_deaths=sum_by_column(entries * deaths[:, None]),
        column_weights=np.diag(moments),
        score=sum_by_column(entries * (deaths - expected)[:, None]),
        information=moments
        - (by_unit.T / np.where(unit_deaths > 0, unit_deaths, 1)) @ by_unit,
    )


def maximise_likelihood(
    start: Statistics, covariate_count: int
) -> Generator[np.ndarray, Statistics, Estimate]:
    """Run Newton's method with step halving, starting from the statistics at zero coefficients.

    Yields trial coefficients and receives their statistics via ``send``, so several solvers can
    share one pass over the data. If a coefficient diverges to infinity, the information in that
    direction decays until it falls into the null space, and the solver then converges on the
    remaining coefficients.

    The score equations are checked at the returned coefficients. Raises ``ArithmeticError`` if
    they cannot be satisfied.
    """
    current, size = start, len(start.score)
    if not np.isfinite(start.flatten()).all():
        return Estimate(
            np.zeros(size), np.zeros((size, size)), np.zeros(size, bool), start
        )
    is_observed_level = (np.arange(size) >= covariate_count) & (start.column_sums > 0)
    coefficients = np.where(
        is_observed_level & (start.column_deaths == 0), NO_DEATHS, 0.0
    )
    if coefficients.any():
        current = yield coefficients

    prev_predicted_gain = np.inf
    prev_identified = True
    for _ in range(MAX_STEPS):
        covariance, identified = _invert_information(current)
        step = covariance @ current.score
        predicted_gain = current.score @ step
        stalled = np.abs(step).max() < STEP_TOLERANCE or predicted_gain < GAIN_TOLERANCE
        if _meets_score_equations(current, covariate_count):
            # A direction can oscillate across the null space threshold, raising the predicted gain.
            identified &= prev_identified
            if stalled or predicted_gain > prev_predicted_gain:
                return Estimate(coefficients, covariance, identified, current)
            prev_predicted_gain = predicted_gain
            prev_identified = identified
        if stalled:
            step = _step_along_all_directions(current)
        step = step * LONGEST_STEP / max(np.abs(step).max(), LONGEST_STEP)
        trial = yield coefficients + step
        while not _meets_armijo_condition(current, trial, step):
            step = step / 2
            trial = yield coefficients + step
        coefficients, current = coefficients + step, trial
    raise ArithmeticError(f"the Poisson fit did not converge in {MAX_STEPS} steps")


def _meets_armijo_condition(
    current: Statistics, trial: Statistics, step: np.ndarray
) -> bool:
    tolerance = ROUNDING_ERROR * (
        1 + abs(current.log_likelihood) + current.column_weights.sum()
    )
    gain = trial.log_likelihood - current.log_likelihood
    return gain >= SUFFICIENT_GAIN * (current.score @ step) - tolerance


def _meets_score_equations(statistics: Statistics, covariate_count: int) -> bool:
    # Covariate-weighted deaths may cancel out or be 0, so they can't scale the tolerance alone.
    is_covariate = np.arange(len(statistics.score)) < covariate_count
    scale = np.abs(statistics.column_deaths) + is_covariate * (
        statistics.column_weights + 1
    )
    return bool((np.abs(statistics.score) <= SCORE_TOLERANCE * scale).all())


def _decompose_information(
    statistics: Statistics,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the scaled information matrix's eigenvalues, column eigenvectors and scale factors."""
    scale = np.sqrt(statistics.column_weights + 1)
    return (
        *np.linalg.eigh(statistics.information / np.outer(scale, scale)),
        scale[:, None],
    )


def _invert_information(statistics: Statistics) -> tuple[np.ndarray, np.ndarray]:
    """Return a generalised inverse of the information and a mask of identified coefficients."""
    eigenvalues, eigenvectors, scale = _decompose_information(statistics)
    is_informative = eigenvalues > NO_INFORMATION
    basis = eigenvectors[:, is_informative] / scale
    null_space_share = np.square(eigenvectors[:, ~is_informative]).sum(axis=1)
    return (
        basis / eigenvalues[is_informative]
    ) @ basis.T, null_space_share < OPEN_SHARE


def _step_along_all_directions(statistics: Statistics) -> np.ndarray:
    """Compute a Newton step with floored eigenvalues, to ascend even where curvature vanishes."""
    eigenvalues, eigenvectors, scale = _decompose_information(statistics)
    basis = eigenvectors / scale
    return basis @ (statistics.score @ basis / np.maximum(eigenvalues, NO_INFORMATION))


def null_space_basis(statistics: Statistics) -> np.ndarray:
    """Return orthonormal columns spanning the null space of the information matrix."""
    eigenvalues, eigenvectors, scale = _decompose_information(statistics)
    return np.linalg.qr(eigenvectors[:, eigenvalues <= NO_INFORMATION] / scale).Q

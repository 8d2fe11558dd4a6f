"""Tests for the Newton solver on many small, ill-conditioned tables, without Spark."""

import numpy as np
import pytest

from aftergale.models import likelihood
from aftergale.models.likelihood import maximise_likelihood, unit_statistics
from aftergale.models.unit_rows import UnitRows


def fit_periods(rows, num_periods):
    solver = maximise_likelihood(unit_statistics(rows, 0, np.zeros(num_periods)), 0)
    statistics = None
    try:
        while True:
            statistics = unit_statistics(rows, 0, solver.send(statistics))
    except StopIteration as stop:
        return stop.value.coefficients


@pytest.mark.parametrize("seed", range(8))
def test_fit_matches_period_totals_on_sparse_tables_with_extreme_rates(seed):
    rng = np.random.default_rng(seed)
    for _ in range(300):
        num_units, num_periods = rng.integers(2, 14, 2)
        observed_mask = rng.random((num_units, num_periods)) < rng.uniform(0.05, 0.6)
        observed_mask[np.arange(num_units), rng.integers(0, num_periods, num_units)] = (
            True
        )
        unit, period = np.nonzero(observed_mask)
        log_population = rng.uniform(2, 18, len(unit))
        deaths = rng.poisson(1, len(unit)) * rng.choice([1, 10_000], len(unit))
        unit_starts = np.searchsorted(unit, np.arange(num_units))
        rows = UnitRows(
            np.column_stack([deaths, log_population, period]), unit, unit_starts
        )

        predictor = log_population + fit_periods(rows, num_periods)[period]
        fitted_deaths = rows.sums(deaths)[unit] * np.exp(
            predictor - rows.log_sums(predictor)[unit]
        )
        np.testing.assert_allclose(
            np.bincount(period, fitted_deaths), np.bincount(period, deaths), 1e-7
        )


def test_fit_raises_when_score_tolerance_is_not_met(monkeypatch):
    monkeypatch.setattr(likelihood, "SCORE_TOLERANCE", -1.0)
    values = np.array([[3, 0, 0], [5, 0, 1], [2, 1, 0], [9, 1, 1]], dtype=float)
    with pytest.raises(ArithmeticError, match="did not converge"):
        fit_periods(UnitRows(values, np.array([0, 0, 1, 1]), np.array([0, 2])), 2)

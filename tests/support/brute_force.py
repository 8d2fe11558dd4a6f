"""Brute-force reference implementations of the library's distributed algorithms."""

import numpy as np
import pandas as pd


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(previous[j] + 1, row[-1] + 1, previous[j - 1] + (x != y)))
    return row[-1]


def components(edges: list[tuple[str, str]]) -> set[frozenset[str]]:
    component_by_node: dict[str, frozenset[str]] = {}
    for a, b in edges:
        merged = frozenset({a, b}).union(
            component_by_node.get(a, ()), component_by_node.get(b, ())
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def poisson_fit(
    pdf: pd.DataFrame, covariates: list[str], factors: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return covariate coefficients and standard errors from a fit with dummy-encoded factors."""
    for factor in factors:
        pdf = pdf[pdf.groupby(factor)["deaths"].transform("sum") > 0]
    coefficients, fisher_info, _ = _reweighted_least_squares(pdf, covariates, factors)
    std_errors = np.sqrt(np.diag(np.linalg.inv(fisher_info)))
    return coefficients[: len(covariates)], std_errors[: len(covariates)]


def poisson_fitted(
    pdf: pd.DataFrame, covariates: list[str], factors: list[str]
) -> np.ndarray:
    """Return the fitted deaths per row. Every factor level must have a nonzero death count."""
    return _reweighted_least_squares(pdf, covariates, factors)[2]


def _reweighted_least_squares(
    pdf: pd.DataFrame, covariates: list[str], factors: list[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    indicators = [
        pd.get_dummies(pdf[name], drop_first=i > 0) for i, name in enumerate(factors)
    ]
    design = np.hstack([pdf[covariates], *indicators]).astype(float)
    deaths = pdf["deaths"].to_numpy(float)
    offset = np.log(pdf["population"].to_numpy(float))
    predictor = np.log(deaths + 0.5)
    for _ in range(25):
        expected = np.exp(predictor)
        fisher_info = design.T @ (design * expected[:, None])
        weighted_response = expected * (predictor - offset) + deaths - expected
        coefficients = np.linalg.solve(fisher_info, design.T @ weighted_response)
        predictor = design @ coefficients + offset
    return coefficients, fisher_info, np.exp(predictor)

"""Poisson regression of monthly deaths with a population offset and unit fixed effects.

General-purpose regression tools need one indicator column per unit, which does not scale beyond a
few thousand units. Here each Newton step is one pass over the units, and only the aggregated
statistics for the shared coefficients are collected to the driver.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate, batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, get, lit, log, try_divide, when

from aftergale.functions.dates import month_index, month_indexes
from aftergale.models.likelihood import (
    Estimate,
    Statistics,
    maximise_likelihood,
    unit_statistics,
)
from aftergale.models.unit_rows import (
    UnitRows,
    split_into_blocks,
    pack_unit_rows,
    sent_in_blocks,
)
from aftergale.storage.scratch import staged
from aftergale.study import UNIT

# Critical z-value for a two-sided 95% confidence interval.
Z_95 = 1.96
# Number of models whose statistics are held in memory and computed in the same pass.
MODELS_PER_BATCH = 32


class Factor(NamedTuple):
    """A categorical term, defined by each row's zero-based ``level`` and the number of levels."""

    level: Column
    size: int


def season_factor() -> Factor:
    """Return a factor with one level per calendar month."""
    return Factor(col("month") - 1, 12)


def year_factor(years: range) -> Factor:
    """Return a factor with one level per year."""
    return Factor(col("year") - years[0], len(years))


def period_factor(years: range) -> Factor:
    """Return a factor with one level per year-month."""
    months = month_indexes(years)
    return Factor(month_index() - months[0], len(months))


def centred_year(years: range) -> Column:
    """Return the yearly trend covariate, centred on the middle year."""
    return col("year") - years[len(years) // 2]


def level(deaths: Column, weight: Column) -> Column:
    """Return the ratio of total deaths to total weight, or 0 if there are no deaths."""
    return when(deaths == 0, 0.0).otherwise(try_divide(deaths, weight))


@dataclass(frozen=True)
class Design:
    """The model terms shared by all units. Coefficients follow the order of the terms."""

    covariates: Mapping[str, Column]
    factors: Sequence[Factor]

    @property
    def size(self) -> int:
        """The number of coefficients."""
        return len(self.covariates) + sum(factor.size for factor in self.factors)

    def place(self, covariate: str) -> int:
        """Return the index of a covariate's coefficient."""
        return list(self.covariates).index(covariate)

    def level_places(self) -> list[Column]:
        """Return one column per factor with the coefficient index of each row's level."""
        starts = accumulate(
            (factor.size for factor in self.factors), initial=len(self.covariates)
        )
        return [
            (factor.level + start).cast("int")
            for factor, start in zip(self.factors, starts)
        ]

    def predictor(self, coefficients: np.ndarray) -> Column:
        """Return the linear predictor for the given coefficients."""
        slopes = zip(self.covariates.values(), coefficients.tolist())
        terms = [value * slope for value, slope in slopes]
        terms += [get(lit(coefficients), index) for index in self.level_places()]
        return sum(terms, lit(0.0))


@dataclass(frozen=True)
class Fit:
    """A fitted model."""

    design: Design
    estimate: Estimate

    @property
    def row_count(self) -> int:
        """The number of training rows."""
        return round(self.estimate.statistics.row_count)

    def flagged_rows(self, covariate: str) -> int:
        """Return the number of training rows where a binary covariate is 1."""
        return round(self.estimate.statistics.column_sums[self.design.place(covariate)])

    def determines(self, *covariates: str) -> bool:
        """Return whether all given covariates have identified (unique and finite) coefficients."""
        return all(
            self.estimate.determined[self.design.place(name)] for name in covariates
        )

    def ratio(self, covariate: str, z_score: float = 0.0) -> float:
        """Return the rate ratio, with the coefficient shifted by ``z_score`` standard errors."""
        index = self.design.place(covariate)
        std_error = np.sqrt(self.estimate.covariance[index, index])
        return float(np.exp(self.estimate.coefficients[index] + z_score * std_error))

    def relative_rate(self) -> Column:
        """Return each row's death rate relative to its unit's baseline."""
        return exp(self.design.predictor(self.estimate.coefficients))

    def has_seen_levels(self) -> Column:
        """Return whether all of a row's factor levels appear in the training data."""
        seen = lit(True)
        for index in self.design.level_places():
            seen &= get(lit(self.estimate.statistics.column_sums), index) > 0
        return seen


def fit_poisson(panel: DataFrame, design: Design) -> Fit:
    """Fit one model to unit-months with ``deaths`` and a positive ``population``."""
    with staged(_pack_units(panel, design, lit("all"))) as units:
        return _fit_model_batch(units, design).get("all") or empty_fit(design)


def fit_for_prediction(panel: DataFrame, design: Design) -> Fit:
    """Fit a model with ``fit_poisson``, dropping unidentified covariates.

    Their coefficients may be diverging, which would corrupt predictions for new rows. Constant
    covariates are dropped first. The rest are dropped in reverse order, refitting each time,
    because one of two collinear covariates can be retained.
    """
    while True:
        fit = fit_poisson(panel, design)
        unidentified = [name for name in design.covariates if not fit.determines(name)]
        if not unidentified:
            return fit
        weights = fit.estimate.statistics.column_weights
        constant = [name for name in unidentified if not weights[design.place(name)]]
        dropped = constant or unidentified[-1:]
        retained = {
            name: value
            for name, value in design.covariates.items()
            if name not in dropped
        }
        design = replace(design, covariates=retained)


def empty_fit(design: Design) -> Fit:
    """Return the fit for an empty dataset, with no identified coefficients."""
    zeros = np.zeros(design.size)
    empty_statistics = Statistics.gather(np.zeros(1, int), np.zeros(1), design.size)
    return Fit(
        design, Estimate(zeros, np.diag(zeros), zeros.astype(bool), empty_statistics)
    )


def fit_poisson_by(
    panel: DataFrame, design: Design, model: Column
) -> Iterator[tuple[str, Fit]]:
    """Fit a separate model for each value of ``model``, in batches."""
    with staged(_pack_units(panel, design, model)) as units:
        names = (
            row.model for row in units.select("model").distinct().toLocalIterator()
        )
        for batch in batched(names, MODELS_PER_BATCH):
            yield from _fit_model_batch(
                units.where(col("model").isin(*batch)), design
            ).items()


def _pack_units(panel: DataFrame, design: Design, model: Column) -> DataFrame:
    columns = [col("deaths"), log("population"), *design.covariates.values()]
    units = panel.groupBy(model.alias("model"), UNIT)
    return units.agg(
        pack_unit_rows([*columns, *design.level_places()]).alias("rows")
    ).drop(UNIT)


def _fit_model_batch(units: DataFrame, design: Design) -> dict[str, Fit]:
    """Run the solvers for several models in lockstep so they share each pass over the units."""
    solvers = {
        name: maximise_likelihood(start, len(design.covariates))
        for name, start in _evaluate_models(units, design, {}).items()
    }
    fits, statistics = {}, dict.fromkeys(solvers)
    while statistics:
        trials = {}
        for name, model_statistics in statistics.items():
            try:
                trials[name] = solvers[name].send(model_statistics)
            except StopIteration as stop:
                fits[name] = Fit(design, stop.value)
        active_units = units.where(col("model").isin(list(trials)))
        statistics = _evaluate_models(active_units, design, trials) if trials else {}
    return fits


def _evaluate_models(
    units: DataFrame, design: Design, trials: Mapping[str, np.ndarray]
) -> dict[str, Statistics]:
    """Compute each model's statistics at its trial coefficients (zeros by default) in one pass."""
    partition_fn = partial(
        _task_statistics,
        trials=trials,
        covariate_count=len(design.covariates),
        size=design.size,
    )
    partial_sums = units.mapInArrow(
        partition_fn, "model string, slot bigint, value double"
    )
    with sent_in_blocks(units.sparkSession):
        sums = (
            partial_sums.groupBy("model", "slot")
            .agg(F.sum("value").alias("value"))
            .toArrow()
        )
    return {
        name: Statistics.gather(entries["slot"], entries["value"], design.size)
        for name, entries in sums.to_pandas().groupby("model")
    }


def _task_statistics(
    batches: Iterator[pa.RecordBatch],
    trials: Mapping[str, np.ndarray],
    covariate_count: int,
    size: int,
) -> Iterator[pa.RecordBatch]:
    sums = defaultdict(float)
    for batch in batches:
        for name in batch["model"].unique().to_pylist():
            coefficients = trials.get(name, np.zeros(size))
            for block in split_into_blocks(
                batch.filter(pc.equal(batch["model"], name))
            ):
                rows = UnitRows.unpack(block["rows"])
                sums[name] += unit_statistics(
                    rows, covariate_count, coefficients
                ).flatten()
    for name, values in sums.items():
        slots = np.flatnonzero(values)
        yield pa.record_batch(
            {"model": [name] * len(slots), "slot": slots, "value": values[slots]}
        )

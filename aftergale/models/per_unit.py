"""Fit an independent Poisson model for each unit."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, log, when

from aftergale.models.poisson import centred_year
from aftergale.models.unit_rows import UnitRows, split_into_blocks, pack_unit_rows
from aftergale.operators.panels import exposed_within
from aftergale.study import RATE_BASE, STUDY_YEARS, UNIT

# Bisection solves for the log yearly trend to full precision within +/- this range.
_TREND_RANGE = 64.0
_BISECTION_STEPS = 56
_ESTIMATES = ("base_rate", "yearly_trend", "rate_ratio")


def unit_exposure_models(panel: DataFrame, years: range = STUDY_YEARS) -> DataFrame:
    """Estimate each unit's middle-year monthly death rate, yearly trend and exposure rate ratio.

    A unit is fitted only if it has deaths in an exposed month and in unexposed months of two
    different years, which guarantees a unique finite solution. Other units get null estimates.
    """
    exposed = col("exposed")
    has_deaths = col("deaths") > 0
    cells = panel.groupBy(UNIT, "year", exposed_within(1).alias("exposed")).agg(
        count("*").alias("months"),
        F.sum("deaths").alias("deaths"),
        F.sum("population").alias("population"),
    )
    columns = [exposed, centred_year(years), col("deaths"), log("population")]
    fittable = bool_or(has_deaths & exposed) & (count_if(has_deaths & ~exposed) > 1)
    units = cells.groupBy(UNIT).agg(
        F.sum("months").alias("month_count"),
        F.sum(when(exposed, col("months")).otherwise(0)).alias("exposed_months"),
        when(fittable, pack_unit_rows(columns)).alias("cells"),
    )
    estimate_ddl = ", ".join(f"{name} double" for name in _ESTIMATES)
    return units.mapInArrow(
        _fit_batches,
        f"{UNIT} string, month_count bigint, exposed_months bigint, {estimate_ddl}",
    )


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in split_into_blocks(batch):
            fittable = np.array(block["cells"].is_valid())
            estimates = np.zeros((len(_ESTIMATES), block.num_rows))
            if fittable.any():
                estimates[:, fittable] = _fit(
                    UnitRows.unpack(block["cells"].drop_null())
                )
            result = block.drop_columns("cells")
            for name, values in zip(_ESTIMATES, estimates, strict=True):
                result = result.append_column(name, pa.array(values, mask=~fittable))
            yield result


def _fit(rows: UnitRows) -> np.ndarray:
    """Fit all units in a block using vectorised bisection.

    For a given trend, the exposed and unexposed rates have closed-form solutions. The trend must
    make the mean year of expected deaths equal that of observed deaths. The expected mean increases
    monotonically with the trend, so bisection finds the root.
    """
    exposed, year, deaths, log_population = rows.values.T
    group_ids = 2 * rows.unit + exposed.astype(int)
    n_groups = 2 * len(rows.starts)
    log_deaths = np.log(np.bincount(group_ids, deaths, n_groups))

    log_trend = np.zeros(len(rows.starts))
    step = _TREND_RANGE
    for _ in range(_BISECTION_STEPS):
        log_weights = log_population + log_trend[rows.unit] * year
        log_totals = np.full(n_groups, -np.inf)
        np.logaddexp.at(log_totals, group_ids, log_weights)
        log_rates = log_deaths - log_totals
        expected = np.exp(log_weights + log_rates[group_ids])
        step /= 2
        log_trend += step * np.sign(rows.sums((deaths - expected) * year))

    log_unexposed = log_rates[0::2]
    log_exposed = log_rates[1::2]
    return np.exp(
        [log_unexposed + np.log(RATE_BASE), log_trend, log_exposed - log_unexposed]
    )

"""Per-unit residual diagnostics for assessing a Poisson model's confidence intervals."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, try_divide, when

from aftergale.models.likelihood import null_space_basis
from aftergale.models.poisson import Design, Fit, fit_poisson, level
from aftergale.operators.exposure import lagged
from aftergale.storage.scratch import stage
from aftergale.study import UNIT

# Below this dispersion the residuals are rounding error, so their autocorrelation is meaningless.
MIN_DISPERSION = 1e-6

_DRIFT_TOLERANCE = 1e-6


def residual_diagnostics(panel: DataFrame, design: Design) -> DataFrame:
    """Fit a Poisson model and summarize its Pearson residuals per unit.

    A ``dispersion`` well above 1, or a positive ``autocorrelation`` between consecutive calendar
    months, means that the confidence intervals are too narrow. ``max_residual`` is the largest
    unexplained spike. Months whose fitted deaths are 0, or tend to 0, are excluded.
    """
    months_df = stage(panel)
    fit = fit_poisson(months_df, design)
    unit_window = Window.partitionBy(UNIT)
    weight = col("population") * fit.relative_rate()
    fitted_df = months_df.withColumns(
        {
            "fitted": weight
            * level(F.sum("deaths").over(unit_window), F.sum(weight).over(unit_window)),
            "fading": _tends_to_zero(fit),
        }
    )
    residual = col("residual")
    residuals_df = (
        fitted_df.filter((col("fitted") > 0) & ~col("fading"))
        .withColumn("residual", (col("deaths") - col("fitted")) / sqrt("fitted"))
        .withColumn("product", residual * lagged(residual, 1, "calendar"))
    )
    dispersion = avg(residual**2)
    autocorrelation = try_divide(F.sum("product"), F.sum(residual**2))
    return residuals_df.groupBy(UNIT).agg(
        count("*").alias("month_count"),
        dispersion.alias("dispersion"),
        F.max(residual).alias("max_residual"),
        when(dispersion >= MIN_DISPERSION, autocorrelation).alias("autocorrelation"),
    )


def _tends_to_zero(fit: Fit) -> Column:
    """Flag rows whose fitted deaths tend to 0 because coefficients diverge (separation).

    Along the fit's null space, all other rows of a unit shift equally and the unit fixed effect
    absorbs the shift. A random linear combination of the basis vectors reveals the separated rows.
    """
    basis = null_space_basis(fit.estimate.statistics)
    random_weights = np.random.default_rng(0).normal(size=basis.shape[1])
    drift = fit.design.predictor(basis @ random_weights)
    reference_drift = F.max(when(col("deaths") > 0, drift)).over(
        Window.partitionBy(UNIT)
    )
    return (col("deaths") == 0) & (F.abs(drift - reference_drift) > _DRIFT_TOLERANCE)

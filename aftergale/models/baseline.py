"""Baseline expected deaths in the absence of storms."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from aftergale.models.poisson import Design, fit_poisson, level, period_factor
from aftergale.operators.panels import is_unexposed
from aftergale.storage.scratch import stage
from aftergale.study import STUDY_YEARS, UNIT, UNIT_MONTH_KEYS


def two_way_baseline(panel: DataFrame, years: range = STUDY_YEARS) -> DataFrame:
    """Estimate expected deaths as population times unit and year-month fixed effects.

    Over unexposed rows, expected deaths sum to observed deaths in every unit and every period.
    These are the score equations of a Poisson model, which Newton's method solves in a few passes
    even where iterative proportional fitting would need thousands. Expected deaths are null for
    units or periods with no unexposed rows.
    """
    unexposed = col("quiet")
    months_df = stage(
        panel.select(
            *UNIT_MONTH_KEYS, "deaths", "population", is_unexposed().alias("quiet")
        )
    )
    fit = fit_poisson(months_df.filter(unexposed), Design({}, [period_factor(years)]))
    weighted_df = months_df.withColumn(
        "weight", when(fit.has_seen_levels(), col("population") * fit.relative_rate())
    )
    unexposed_deaths, unexposed_weight = (
        F.sum(when(unexposed, col(name))).over(Window.partitionBy(UNIT))
        for name in ("deaths", "weight")
    )
    expected = (level(unexposed_deaths, unexposed_weight) * col("weight")).alias(
        "expected_deaths"
    )
    return weighted_df.select(*UNIT_MONTH_KEYS, "deaths", "quiet", expected)

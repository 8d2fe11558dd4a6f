"""Synthetic unit-month panels with known true effects."""

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from aftergale.operators.panels import PANEL_LAGS, lag_flag, lag_peak

UNIT = "adm2_merge_key"


def make_history(
    num_units: int, years: range, seed: int = 0, storm_chance: float = 0.12
) -> pd.DataFrame:
    """Generate seasonal, trending monthly deaths; storms add 30% at lag 0 and 15% at lag 1."""
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame(
        product(range(num_units), years, range(1, 13)), columns=["n", "year", "month"]
    )
    pdf[UNIT] = "unit " + pdf["n"].astype(str)
    pdf["population"] = (
        rng.uniform(2e4, 2e5, num_units)[pdf["n"]] + 100.0 * pdf["month"]
    )
    pdf = with_storm_exposure(pdf, rng.random(len(pdf)) < storm_chance)
    pdf["calm_deaths"] = (
        pdf["population"]
        * rng.uniform(3e-4, 8e-4, num_units)[pdf["n"]]
        * (1 + 0.1 * np.cos(pdf["month"] * np.pi / 6))
        * 1.01 ** (pdf["year"] - 2014)
    )
    rate_ratio = 1.3 ** pdf[lag_flag(0)] * 1.15 ** pdf[lag_flag(1)]
    pdf["deaths"] = rng.poisson(pdf["calm_deaths"] * rate_ratio)
    return pdf


def with_storm_exposure(pdf: pd.DataFrame, storm_mask) -> pd.DataFrame:
    """Set the wind and lag columns from a boolean mask of storm months."""
    pdf = pdf.assign(peak_knots=np.where(storm_mask, 50.0, 0.0))
    for lag in PANEL_LAGS:
        pdf[lag_peak(lag)] = pdf.groupby(UNIT)["peak_knots"].shift(lag, fill_value=0.0)
        pdf[lag_flag(lag)] = (pdf[lag_peak(lag)] > 0).astype(int)
    return pdf.assign(exposed=pdf[lag_flag(0)] | pdf[lag_flag(1)])


def to_panel_df(spark: SparkSession, pdf: pd.DataFrame) -> DataFrame:
    """Convert to a Spark DataFrame with the ``unit_month_panel`` columns."""
    wind_columns = [*map(lag_peak, PANEL_LAGS), *map(lag_flag, PANEL_LAGS)]
    return spark.createDataFrame(
        pdf[[UNIT, "year", "month", "deaths", "population", *wind_columns]]
    )

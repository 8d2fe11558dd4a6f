"""Test distributed model fits against reference fits, degenerate data and held-out data."""

from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from aftergale.models import (
    baseline,
    bootstrap,
    diagnostics,
    effects,
    forecast,
    hierarchical,
    per_unit,
    poisson,
)
from aftergale.queries import models, panels
from aftergale.queries.shared_sql import DERIVED_TABLES_SQL
from aftergale.sources.schemas import TABLES
from tests.support.brute_force import poisson_fit, poisson_fitted
from tests.support.compare import assert_rows, rows_of, run_sql
from tests.support.histories import UNIT, to_panel_df, make_history, with_storm_exposure
from tests.support.sessions import LARGE_DATA_SETTINGS, settings

LAG_FLAG_COLUMNS = [f"exposed_lag{lag}" for lag in range(4)]
ADJUSTMENT_COLUMNS = [UNIT, "month", "year"]
TEMPERATURES_SCHEMA = f"{UNIT} string, year int, month int, mean_temp_c double"


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def unit_months(folder):
    sql = f"""{DERIVED_TABLES_SQL}
        SELECT *, greatest(exposed_lag0, exposed_lag1) AS exposed, year - 2014 AS trend
        FROM unit_months LEFT JOIN unit_temperatures USING (adm2_merge_key, year, month)"""
    return run_sql(sql, folder).to_pandas()


def compute_rate_ratios_with_ci(rows, covariates):
    coefs, std_errors = poisson_fit(rows, covariates, ADJUSTMENT_COLUMNS)
    return np.exp(
        [coefs, coefs - 1.96 * std_errors, coefs + 1.96 * std_errors]
    ).T.tolist()


def compute_lag_estimates(rows, fitted_rows=None):
    estimates = compute_rate_ratios_with_ci(
        rows if fitted_rows is None else fitted_rows, LAG_FLAG_COLUMNS
    )
    return [
        (lag, int(rows[flag].sum()), *estimates[lag])
        for lag, flag in enumerate(LAG_FLAG_COLUMNS)
    ]


def test_lag_model(spark, folder):
    expected = compute_lag_estimates(unit_months(folder))
    with settings(spark, LARGE_DATA_SETTINGS):
        assert_rows(
            models.distributed_lag_model(spark, folder), expected, tolerance=1e-7
        )


def test_lag_model_ignores_zero_death_and_singleton_levels(spark):
    rows = make_history(5, range(2010, 2014))
    rows.loc[
        (rows["month"] == 2) | (rows["year"] == 2011) | (rows["n"] == 0), "deaths"
    ] = 0
    singletons = make_history(1, range(2019, 2021), storm_chance=0).assign(
        **{UNIT: "apart"}
    )
    singletons = singletons[singletons["month"] == 5]
    all_rows = pd.concat([rows, singletons])
    fitted = effects.distributed_lag_model(to_panel_df(spark, all_rows))
    assert_rows(fitted, compute_lag_estimates(all_rows, rows), tolerance=1e-7)


def test_lag_model_converges_with_extreme_effect_size(spark):
    rows = make_history(3, range(2010, 2014), storm_chance=0.03)
    rows["deaths"] *= 1 + 5000 * rows[LAG_FLAG_COLUMNS[0]]
    fitted = effects.distributed_lag_model(to_panel_df(spark, rows))
    assert_rows(fitted, compute_lag_estimates(rows), tolerance=1e-7)


@pytest.mark.parametrize(
    "spoil",
    [
        lambda rows: with_storm_exposure(rows, rows["month"] < 0),
        lambda rows: with_storm_exposure(rows, rows["month"] == 6),
        lambda rows: rows.assign(
            deaths=rows["deaths"] * (1 - rows[LAG_FLAG_COLUMNS[2]])
        ),
        lambda rows: rows.assign(deaths=rows["deaths"] * rows[LAG_FLAG_COLUMNS[0]]),
    ],
    ids=[
        "no storms",
        "storms every June",
        "no deaths at a lag",
        "deaths only in storms",
    ],
)
def test_lag_model_returns_nulls_when_not_estimable(spark, spoil):
    rows = spoil(make_history(4, range(2010, 2014)))
    expected = [
        (lag, int(rows[flag].sum()), None, None, None)
        for lag, flag in enumerate(LAG_FLAG_COLUMNS)
    ]
    assert_rows(effects.distributed_lag_model(to_panel_df(spark, rows)), expected)


def test_sex_model(spark, small_dir):
    rows = run_sql(panels.SEX_STRATIFIED_PANEL_SQL, small_dir).to_pandas().dropna()
    rows = rows.query(
        "2006 <= year <= 2022 and month <= 12 and deaths >= 0 and population > 0"
    )
    expected = []
    for sex, sex_rows in rows.assign(trend=rows["year"] - 2014).groupby("sex"):
        coefs, _ = poisson_fit(
            sex_rows, ["cyclone_exposure_1month", "trend"], [UNIT, "month"]
        )
        expected.append((sex, len(sex_rows), *np.exp(coefs).tolist()))
    assert_rows(models.sex_exposure_model(spark, small_dir), expected, tolerance=1e-7)


def test_sex_model_fits_one_stratum_when_the_other_is_not_estimable(spark):
    rows = make_history(3, range(2010, 2013)).rename(
        columns={"exposed": "cyclone_exposure_1month"}
    )
    strata = pd.concat(
        [rows.assign(sex="Female"), rows[rows["year"] == 2010].assign(sex="Male")]
    )
    coefs, _ = poisson_fit(
        rows.assign(year=rows["year"] - 2014),
        ["cyclone_exposure_1month", "year"],
        [UNIT, "month"],
    )
    assert_rows(
        effects.sex_exposure_model(spark.createDataFrame(strata)),
        [("Female", 108, *np.exp(coefs).tolist()), ("Male", 36, None, None)],
        tolerance=1e-7,
    )


def test_dose_response(spark, medium_dir):
    sql = f"""{DERIVED_TABLES_SQL}
        SELECT u.*, coalesce(max(e.peak_knots), 0) AS worst
        FROM unit_months u LEFT JOIN wind_echoes e ON e.adm2_merge_key = u.adm2_merge_key
            AND e.period = u.year * 12 + u.month AND e.delay <= 1
        GROUP BY ALL"""
    rows = run_sql(sql, medium_dir).to_pandas()
    grades = pd.get_dummies(
        np.digitize(rows["worst"], effects.WIND_GRADES), drop_first=True
    )
    estimates = compute_rate_ratios_with_ci(rows.join(grades), list(grades))
    expected = zip(effects.WIND_GRADES, grades.sum().tolist(), *zip(*estimates))
    assert_rows(models.wind_dose_response(spark, medium_dir), expected, tolerance=1e-7)


def test_unobserved_wind_grade_has_null_rate_ratio(spark):
    fitted = effects.wind_dose_response(
        to_panel_df(spark, make_history(3, range(2010, 2013)))
    )
    assert_rows(fitted.where("rate_ratio IS NOT NULL").select("from_knots"), [(48,)])


def test_age_model(spark, folder):
    sql = f"""{DERIVED_TABLES_SQL}
        SELECT age_group, adm2_merge_key, year, month, exposed_lag0 | exposed_lag1 AS exposed,
            sum(p.deaths)::BIGINT AS deaths, sum(p.population) AS population
        FROM usable_panel p JOIN unit_months USING (adm2_merge_key, year, month) GROUP BY ALL"""
    expected = [
        (age, len(rows), *compute_rate_ratios_with_ci(rows, ["exposed"])[0])
        for age, rows in run_sql(sql, folder).to_pandas().groupby("age_group")
    ]
    assert_rows(models.age_exposure_model(spark, folder), expected, tolerance=1e-7)


def test_temperature_model(spark, small_dir):
    rows = unit_months(small_dir).dropna()
    unadjusted, _ = poisson_fit(rows, ["exposed"], ADJUSTMENT_COLUMNS)
    adjusted, _ = poisson_fit(rows, ["exposed", "mean_temp_c"], ADJUSTMENT_COLUMNS)
    assert_rows(
        models.temperature_adjusted_model(spark, small_dir),
        [
            ("unadjusted", len(rows), *np.exp(unadjusted).tolist(), None),
            ("adjusted", len(rows), *np.exp(adjusted).tolist()),
        ],
        tolerance=1e-7,
    )


def test_purely_seasonal_temperature_is_not_estimable(spark):
    rows = make_history(3, range(2010, 2013))
    temperatures = rows[[UNIT, "year", "month"]].assign(
        mean_temp_c=rows["month"] / 3 + rows["n"] + 20.1
    )
    unadjusted, adjusted = rows_of(
        effects.temperature_adjusted_model(
            to_panel_df(spark, rows), spark.createDataFrame(temperatures)
        )
    )
    assert unadjusted[2] > 1
    assert adjusted == ("adjusted", 108, None, None)


def test_unit_models(spark, folder):
    expected = []
    for unit, rows in unit_months(folder).assign(level=1).groupby(UNIT):
        nonzero_rows = rows[rows["deaths"] > 0]
        estimates = [None] * 3
        if (
            nonzero_rows["exposed"].any()
            and nonzero_rows.query("exposed == 0")["year"].nunique() > 1
        ):
            coefs, _ = poisson_fit(rows, ["level", "trend", "exposed"], [])
            estimates = (np.exp(coefs) * [1000, 1, 1]).tolist()
        expected.append((unit, len(rows), int(rows["exposed"].sum()), *estimates))
    assert_rows(models.unit_exposure_models(spark, folder), expected, tolerance=1e-8)


def test_unit_models_recover_a_known_effect_across_blocks(spark):
    rows = make_history(600, range(2012, 2016))
    fitted = per_unit.unit_exposure_models(to_panel_df(spark, rows)).toPandas()
    assert len(fitted) == 600
    assert fitted["yearly_trend"].median() == pytest.approx(1.01, abs=0.005)
    assert 1.15 < fitted["rate_ratio"].median() < 1.3


def assert_balanced(fitted):
    unexposed = fitted[fitted["quiet"]]
    for margin in ([UNIT], ["year", "month"]):
        sums = unexposed.groupby(margin)[["deaths", "expected_deaths"]].sum()
        np.testing.assert_allclose(sums["expected_deaths"], sums["deaths"], rtol=1e-8)
    has_unexposed = [
        fitted.groupby(keys)["quiet"].transform("any")
        for keys in ([UNIT], ["year", "month"])
    ]
    assert (
        (fitted["expected_deaths"] >= 0) == (has_unexposed[0] & has_unexposed[1])
    ).all()


def test_baseline_matches_unit_and_period_marginal_totals(spark, folder):
    fitted = models.two_way_baseline(spark, folder).toPandas()
    assert len(fitted) == len(unit_months(folder))
    assert_balanced(fitted)


def test_baseline_converges_with_minimally_overlapping_units(spark):
    rows = make_history(60, range(2006, 2017), storm_chance=0)
    period = (rows["year"] - 2006) * 12 + rows["month"]
    staggered_rows = rows[(period - 2 * rows["n"]).between(1, 3)]
    fitted = baseline.two_way_baseline(to_panel_df(spark, staggered_rows)).toPandas()
    np.testing.assert_allclose(fitted["expected_deaths"], fitted["deaths"], rtol=1e-8)


def test_baseline_extrapolates_to_exposed_months(spark):
    rows = make_history(8, range(2010, 2012), storm_chance=0.05).assign(
        population=1000.0
    )
    baseline_deaths = (rows["n"] * (rows["month"] - 1)).rename("calm")
    rows["deaths"] = baseline_deaths + 100 * rows[LAG_FLAG_COLUMNS].max(axis=1)
    fitted = baseline.two_way_baseline(to_panel_df(spark, rows)).toPandas()
    joined = fitted.merge(rows.join(baseline_deaths), on=[UNIT, "year", "month"])
    np.testing.assert_allclose(joined["expected_deaths"], joined["calm"], rtol=1e-8)


def test_bootstrap_matches_reference_resampling_and_is_deterministic(spark):
    rows = make_history(40, range(2010, 2013))
    panel = to_panel_df(spark, rows)
    estimates = rows_of(bootstrap.rate_ratio_bootstrap(panel))
    draws = np.random.default_rng(1).multinomial(40, [1 / 40] * 40, 20_000)
    for window, unit_count, ratio, log_se, ci_low, ci_high in estimates:
        exposed = rows[LAG_FLAG_COLUMNS[: int(window[0]) + 1]].max(axis=1)
        sums = rows.pivot_table(
            ["deaths", "population"], UNIT, exposed, "sum", fill_value=0
        )
        d0, d1, p0, p1 = (np.vstack([np.ones(40), draws]) @ sums.to_numpy()).T
        point_estimate, *replicates = np.log(d1 / p1 / (d0 / p0))
        assert (unit_count, np.log(ratio)) == (40, pytest.approx(point_estimate))
        assert log_se == pytest.approx(np.std(replicates), rel=0.15)
        expected_ci = np.percentile(replicates, [2.5, 97.5])
        assert np.log([ci_low, ci_high]) == pytest.approx(expected_ci, abs=0.5 * log_se)
    assert_rows(
        bootstrap.rate_ratio_bootstrap(panel.repartition(5)), estimates, tolerance=1e-12
    )


def test_bootstrap_without_exposure_has_no_interval(spark):
    panel = to_panel_df(spark, make_history(3, range(2010, 2011), storm_chance=0))
    expected = [(window, 3, None, None, None, None) for window in ("1month", "3month")]
    assert_rows(bootstrap.rate_ratio_bootstrap(panel), expected)


def compute_error_ratio_to_naive(predicted):
    errors = (
        predicted[["predicted_deaths", "naive_deaths"]]
        .sub(predicted["deaths"], axis=0)
        .abs()
    )
    return errors["predicted_deaths"].sum() / errors["naive_deaths"].sum()


def test_forecast_outperforms_naive_rate_on_held_out_years(spark, medium_dir):
    predicted = models.expected_deaths_forecast(spark, medium_dir).toPandas()
    assert len(predicted) == (unit_months(medium_dir)["year"] >= 2020).sum()
    assert compute_error_ratio_to_naive(predicted) < 0.9


def test_forecast_handles_intermittently_reported_young_stratum(spark):
    rows = make_history(20, range(2014, 2023))
    has_young_stratum = (rows["n"] < 5) & (
        np.random.default_rng(2).random(len(rows)) < 0.5
    )
    rows.loc[has_young_stratum, "population"] *= 2
    predicted = forecast.expected_deaths_forecast(to_panel_df(spark, rows)).toPandas()
    assert compute_error_ratio_to_naive(predicted) < 0.7


def test_forecast_covers_unseen_units_without_target_leakage(spark):
    rows = make_history(4, range(2017, 2022)).query("n > 0 or year >= 2020")
    training = rows.query("year < 2020")
    held_out = rows.query("year >= 2020")
    altered = pd.concat([training, held_out.assign(deaths=0)])
    original_forecast, altered_forecast = (
        forecast.expected_deaths_forecast(to_panel_df(spark, dataset)).drop("deaths")
        for dataset in (rows, altered)
    )
    assert_rows(original_forecast, altered_forecast, tolerance=1e-12)
    assert original_forecast.where(
        "predicted_deaths / naive_deaths BETWEEN 0.5 AND 2"
    ).count() == len(held_out)
    sums = training.groupby(UNIT)[["deaths", "population"]].sum()
    rates = held_out[UNIT].map(sums["deaths"] / sums["population"])
    naive = held_out["population"] * rates.fillna(
        sums["deaths"].sum() / sums["population"].sum()
    )
    expected = (
        held_out[[UNIT, "year", "month"]].assign(naive=naive).itertuples(index=False)
    )
    assert_rows(original_forecast.drop("predicted_deaths"), expected)


def test_forecast_without_training_rows_is_null(spark):
    predicted = forecast.expected_deaths_forecast(
        to_panel_df(spark, make_history(1, range(2020, 2021)))
    )
    assert_rows(
        predicted.select("naive_deaths", "predicted_deaths"), [(None, None)] * 12
    )


def test_forecast_without_any_deaths_is_zero(spark):
    rows = (
        make_history(2, range(2019, 2021))
        .assign(deaths=0)
        .query("n > 0 or year > 2019")
    )
    predicted = forecast.expected_deaths_forecast(to_panel_df(spark, rows))
    assert_rows(predicted.select("naive_deaths", "predicted_deaths"), [(0.0, 0.0)] * 24)


def test_forecast_retains_storm_effect_when_all_storms_are_typhoons(spark):
    rows = make_history(20, range(2016, 2021))
    rows[rows.filter(like="peak_knots").columns] *= 2
    predicted = forecast.expected_deaths_forecast(to_panel_df(spark, rows)).toPandas()
    exposed = predicted.merge(rows.query("exposed_lag0 == 1"))
    assert exposed["predicted_deaths"].sum() == pytest.approx(
        exposed["deaths"].sum(), rel=0.07
    )


def test_hierarchical_model_recovers_regional_effects_from_sparse_cells(spark, table):
    rng = np.random.default_rng(5)
    months = make_history(96, range(2010, 2016))
    region = months["n"] // 8
    months["truth"] = (1.0 + 0.1 * region) * rng.normal(1, 0.05, 96)[months["n"]]
    expected = (
        months["calm_deaths"]
        / 20
        * months["truth"] ** months[LAG_FLAG_COLUMNS].max(axis=1)
    )
    strata = pd.concat(
        months.assign(sex=sex, age_group=age, deaths=rng.poisson(expected))
        for sex, age in product(("Female", "Male"), ("0-14", "65+"))
    )
    geojson_template = '{"type":"Polygon","coordinates":[[[%s,0.5]]]}'
    shapes = [
        (f"S{n}", f"unit {n}", geojson_template % (n // 8 * 10 + n % 8 / 5))
        for n in range(1, 96)
    ]
    inputs = (
        spark.createDataFrame(strata),
        to_panel_df(spark, months),
        table(TEMPERATURES_SCHEMA),
    )
    fitted, without_neighbours = (
        hierarchical.hierarchical_excess_model(
            *inputs, table(TABLES["boundaries"], *boundary_rows)
        )
        .toPandas()
        .join(months.groupby(UNIT)["truth"].first(), on=UNIT)
        for boundary_rows in (shapes, [])
    )

    mae = fitted.eval("abs(rate_ratio - truth)").mean()
    assert mae < fitted.eval("abs(deaths / expected_deaths - truth)").mean() / 3
    assert mae < without_neighbours.eval("abs(rate_ratio - truth)").mean() * 0.8
    assert (
        0.88
        < fitted["truth"].between(fitted["ratio_low"], fitted["ratio_high"]).mean()
        < 0.995
    )
    assert (
        fitted["deaths"].sum()
        == strata["deaths"][strata[LAG_FLAG_COLUMNS].any(axis=1)].sum()
    )
    assert fitted["excess_deaths"].sum() == pytest.approx(
        (fitted["deaths"] - fitted["expected_deaths"]).sum(), rel=0.05
    )


def test_hierarchical_model_intervals_contain_cell_estimates(spark, folder):
    fitted = models.hierarchical_excess_model(spark, folder).toPandas()
    assert len(fitted) > 0
    assert not fitted.duplicated([UNIT, "sex", "age_group", "lag_months"]).any()
    months = unit_months(folder)
    assert (
        fitted["deaths"].sum()
        == months["deaths"][months[LAG_FLAG_COLUMNS].any(axis=1)].sum()
    )
    has_estimate = fitted["expected_deaths"].notna()
    assert fitted.loc[~has_estimate, "expected_deaths":].isna().all(axis=None)
    estimates = fitted[has_estimate]
    assert len(estimates) > 0
    assert np.isfinite(estimates.select_dtypes("number")).all(axis=None)
    assert (
        estimates["excess_deaths"]
        .between(estimates["excess_low"], estimates["excess_high"])
        .all()
    )


def test_fit_for_prediction_drops_diverging_covariate_and_refits(spark):
    rows = make_history(6, range(2010, 2014))
    rows.loc[rows[LAG_FLAG_COLUMNS[3]] == 1, "deaths"] = 0
    fit = poisson.fit_for_prediction(to_panel_df(spark, rows), effects.lag_design())
    assert list(fit.design.covariates) == LAG_FLAG_COLUMNS[:3]
    expected, _ = poisson_fit(rows, LAG_FLAG_COLUMNS[:3], ADJUSTMENT_COLUMNS)
    assert fit.estimate.coefficients[:3] == pytest.approx(expected, abs=1e-6)


def test_diagnostics_skip_gaps_and_months_with_fitted_values_tending_to_zero(spark):
    rows = (
        make_history(5, range(2010, 2014)).sample(frac=0.9, random_state=0).sort_index()
    )
    is_separated = (
        (rows[LAG_FLAG_COLUMNS[3]] == 1) | (rows["n"] == 0) | (rows["month"] == 5)
    )
    rows.loc[is_separated | (rows.index % 17 == 0), "deaths"] = 0
    actual = diagnostics.residual_diagnostics(
        to_panel_df(spark, rows), effects.lag_design()
    )

    fit_rows = rows[~is_separated].set_index(
        rows[~is_separated].eval("year * 12 + month")
    )
    fitted = poisson_fitted(fit_rows, LAG_FLAG_COLUMNS[:3], ADJUSTMENT_COLUMNS)
    expected = []
    for unit, residuals in ((fit_rows["deaths"] - fitted) / np.sqrt(fitted)).groupby(
        fit_rows[UNIT].to_numpy()
    ):
        lag_products = residuals * residuals.set_axis(residuals.index + 1)
        squares = residuals**2
        expected.append(
            (
                unit,
                len(residuals),
                squares.mean(),
                residuals.max(),
                lag_products.sum() / squares.sum(),
            )
        )
    assert_rows(actual, expected, tolerance=1e-5)


def test_fits_all_models_across_multiple_batches(spark, monkeypatch):
    monkeypatch.setattr(poisson, "MODELS_PER_BATCH", 2)
    rows = make_history(3, range(2010, 2014))
    design = poisson.Design(
        {"struck": col(LAG_FLAG_COLUMNS[0])}, [poisson.season_factor()]
    )
    fits = dict(poisson.fit_poisson_by(to_panel_df(spark, rows), design, col(UNIT)))
    for unit, unit_rows in rows.groupby(UNIT):
        [expected], _ = poisson_fit(unit_rows, LAG_FLAG_COLUMNS[:1], ["month"])
        assert np.log(fits[unit].ratio("struck")) == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(
    ("query", "row_count"),
    [
        (models.distributed_lag_model, 4),
        (models.temperature_adjusted_model, 2),
        (models.rate_ratio_bootstrap, 2),
        (models.sex_exposure_model, 0),
        (models.two_way_baseline, 0),
        (models.lag_model_diagnostics, 0),
        (models.hierarchical_excess_model, 0),
    ],
)
def test_models_on_empty_tables(spark, empty_dir, query, row_count):
    assert len(query(spark, empty_dir).collect()) == row_count

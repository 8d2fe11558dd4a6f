"""Excess mortality queries that directly compare post-storm deaths with baseline periods."""

from pyspark.sql import DataFrame, SparkSession

from aftergale.operators import excess, population
from aftergale.plans.context import Study
from aftergale.queries.shared_sql import DERIVED_TABLES_SQL
from aftergale.study import STUDY_YEARS


def exposure_rate_ratios(
    spark: SparkSession, data_dir: str, years: range = STUDY_YEARS
) -> DataFrame:
    """Compare death rates in exposed and unexposed rows of the main panel, by sex and window."""
    study = Study(spark, data_dir, years)
    return excess.exposure_rate_ratios(
        study.deaths, study.gazetteer, study.exposure(), years
    )


EXPOSURE_RATE_RATIOS_SQL = f"""{DERIVED_TABLES_SQL}
SELECT sex, exposure_window,
    sum(deaths * exposed)::BIGINT AS exposed_deaths,
    sum(population * exposed) AS exposed_person_months,
    sum(deaths * (1 - exposed))::BIGINT AS unexposed_deaths,
    sum(population * (1 - exposed)) AS unexposed_person_months,
    (exposed_deaths / nullif(exposed_person_months, 0))
        / nullif(unexposed_deaths / nullif(unexposed_person_months, 0), 0) AS rate_ratio
FROM (
    SELECT sex, deaths, population, unnest(['1month', '3month']) AS exposure_window,
        unnest([cyclone_exposure_1month, cyclone_exposure_3month]) AS exposed
    FROM usable_panel
) GROUP BY sex, exposure_window
"""


def exposure_definition_sensitivity(
    spark: SparkSession, data_dir: str, years: range = STUDY_YEARS
) -> DataFrame:
    """Compute the adjusted rate ratio for each wind threshold and exposure window length."""
    return excess.definition_sensitivity(Study(spark, data_dir, years).unit_months())


EXPOSURE_DEFINITION_SENSITIVITY_SQL = f"""{DERIVED_TABLES_SQL}, judged AS (
    SELECT *, (EXISTS (
        FROM wind_echoes e
        WHERE e.adm2_merge_key = u.adm2_merge_key AND e.period = u.year * 12 + u.month
            AND e.delay <= lag_months AND e.peak_knots >= threshold_knots))::INT AS exposed
    FROM (
        SELECT *, unnest([0, 1, 2, 3]) AS lag_months
        FROM (SELECT *, unnest([34, 64]) AS threshold_knots FROM unit_months)
    ) u
), strata AS (
    SELECT threshold_knots, lag_months, sum(exposed) AS months,
        sum(deaths * exposed) AS d1, sum(deaths * (1 - exposed)) AS d0,
        sum(population * exposed) AS p1, sum(population * (1 - exposed)) AS p0
    FROM judged GROUP BY threshold_knots, lag_months, adm2_merge_key, month
)
SELECT threshold_knots, lag_months, coalesce(sum(months), 0)::BIGINT AS exposed_months,
    coalesce(sum(d1), 0)::BIGINT AS exposed_deaths,
    sum(d1 * p0 / (p1 + p0)) / nullif(sum(d0 * p1 / (p1 + p0)), 0) AS rate_ratio
FROM (
    SELECT *, unnest([0, 1, 2, 3]) AS lag_months FROM (SELECT unnest([34, 64]) AS threshold_knots)
) LEFT JOIN strata USING (threshold_knots, lag_months) GROUP BY ALL
"""


def excess_deaths(
    spark: SparkSession, data_dir: str, years: range = STUDY_YEARS
) -> DataFrame:
    """Compare deaths at monthly lags 0 and 1 with the unit's unexposed seasonal baseline."""
    return excess.excess_deaths(Study(spark, data_dir, years).unit_months())


_EXCESS_ROWS_SQL = """
SELECT adm2_merge_key, year, month, deaths, coalesce(controls, 0) AS control_months,
    population * quiet_rate AS expected_deaths, deaths - expected_deaths AS excess_deaths
FROM unit_months LEFT JOIN (
    SELECT adm2_merge_key, month, count(*) AS controls, sum(deaths) / sum(population) AS quiet_rate
    FROM unit_months WHERE exposed_lag0 + exposed_lag1 + exposed_lag2 + exposed_lag3 = 0
    GROUP BY ALL
) USING (adm2_merge_key, month)
WHERE exposed_lag0 = 1 OR exposed_lag1 = 1
"""

EXCESS_DEATHS_SQL = f"{DERIVED_TABLES_SQL} {_EXCESS_ROWS_SQL}"


def storm_excess_deaths(
    spark: SparkSession, data_dir: str, years: range = STUDY_YEARS
) -> DataFrame:
    """Attribute excess deaths to individual storms without double-counting unit-months."""
    study = Study(spark, data_dir, years)
    return excess.storm_excess_deaths(study.unit_months(), study.exposure())


STORM_EXCESS_DEATHS_SQL = f"""{DERIVED_TABLES_SQL}
SELECT storm_id, count(*) AS unit_months, sum(deaths)::BIGINT AS deaths,
    sum(expected_deaths) AS expected_deaths, sum(excess_deaths) AS excess_deaths
FROM (
    SELECT x.*, e.storm_id
    FROM ({_EXCESS_ROWS_SQL}) x JOIN exposure e ON e.adm2_merge_key = x.adm2_merge_key
        AND (x.year - e.year) * 12 + x.month - e.month IN (0, 1)
    WHERE expected_deaths IS NOT NULL AND vmax_sust_knots >= 34
    QUALIFY 1 = row_number() OVER (
        PARTITION BY x.adm2_merge_key, x.year, x.month
        ORDER BY e.month <> x.month, vmax_sust_knots DESC, date_time_max_wind, storm_id NULLS LAST)
) GROUP BY storm_id
"""


def event_time_profile(
    spark: SparkSession, data_dir: str, years: range = STUDY_YEARS
) -> DataFrame:
    """Compare observed and baseline deaths from three months before exposure to three after."""
    return excess.event_time_profile(Study(spark, data_dir, years).unit_months())


EVENT_TIME_PROFILE_SQL = f"""{DERIVED_TABLES_SQL}, usual AS (
    SELECT *, population * sum(deaths) OVER season / sum(population) OVER season AS usual
    FROM unit_months WINDOW season AS (PARTITION BY adm2_merge_key, month)
)
SELECT CASE WHEN e.peak_knots >= 64 THEN 'Typhoon / Super Typhoon'
            ELSE 'Tropical Storm / Severe Tropical Storm' END AS cyclone_category,
    (u.year - e.year) * 12 + u.month - e.month AS month_offset, count(*) AS pair_count,
    sum(u.deaths)::BIGINT AS deaths, sum(u.usual) AS usual_deaths,
    sum(u.deaths) / nullif(sum(u.usual), 0) AS death_ratio
FROM unit_months e JOIN usual u USING (adm2_merge_key)
WHERE e.exposed_lag0 = 1 AND month_offset BETWEEN -3 AND 3 GROUP BY 1, 2
"""


def population_exposed(
    spark: SparkSession, data_dir: str, years: range = STUDY_YEARS
) -> DataFrame:
    """Count units and their population by year and peak wind category."""
    study = Study(spark, data_dir, years)
    return population.population_exposed(
        study.deaths, study.gazetteer, study.exposure(), years
    )


POPULATION_EXPOSED_SQL = f"""{DERIVED_TABLES_SQL}
SELECT year, coalesce(worst, 'Below Tropical Storm') AS cyclone_category, count(*) AS unit_count,
    sum(people) AS population,
    sum(people) / sum(sum(people)) OVER (PARTITION BY year) AS population_share
FROM (
    SELECT adm2_merge_key, year, sum(population) AS people FROM outcome
    WHERE adm2_merge_key IS NOT NULL AND year BETWEEN 2006 AND 2022 AND month = 7
    GROUP BY ALL HAVING people > 0
) LEFT JOIN (
    SELECT adm2_merge_key, year, arg_max(cyclone_category, vmax_sust) AS worst
    FROM exposure GROUP BY ALL
) USING (adm2_merge_key, year)
GROUP BY 1, 2
"""


def heat_and_wind_mortality(
    spark: SparkSession, data_dir: str, years: range = STUDY_YEARS
) -> DataFrame:
    """Compute death rates by temperature and recent exposure to check for confounding by heat."""
    study = Study(spark, data_dir, years)
    return excess.heat_and_wind_mortality(
        study.unit_months(), study.unit_temperatures()
    )


HEAT_AND_WIND_MORTALITY_SQL = f"""{DERIVED_TABLES_SQL}
SELECT floor(round(mean_temp_c, 6))::INT AS temp_band,
    greatest(exposed_lag0, exposed_lag1) AS exposed, count(*) AS unit_months,
    sum(u.deaths)::BIGINT AS deaths, sum(population) AS person_months,
    sum(u.deaths) / sum(population) * 1000 AS death_rate
FROM unit_months u LEFT JOIN unit_temperatures USING (adm2_merge_key, year, month) GROUP BY 1, 2
"""

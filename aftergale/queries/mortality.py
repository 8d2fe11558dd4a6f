"""Death totals, rates and seasonal patterns, computed directly from the death counts table."""

from pyspark.sql import DataFrame, SparkSession

from aftergale.functions.dates import month_label
from aftergale.functions.rates import rate_per
from aftergale.operators import mortality
from aftergale.operators.ordering import order_categories, sort_rows, top_k_with_ties
from aftergale.plans import figures
from aftergale.plans.context import Results, Study
from aftergale.queries.shared_sql import DERIVED_TABLES_SQL, YEARLY_SUMS_SQL
from aftergale.sources.tables import Tables
from aftergale.study import REPORT_KEYS, STUDY_YEARS


def annual_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual total deaths, mean per row, mid-year population and crude rate per 1,000."""
    return mortality.annual_summary(Tables(spark, data_dir).deaths)


ANNUAL_MORTALITY_SQL = f"""{DERIVED_TABLES_SQL}
SELECT year, total_deaths, mean_monthly_deaths, mid_year_population,
    total_deaths / nullif(mid_year_population, 0) * 1000 AS crude_death_rate
FROM (SELECT year, avg(deaths) AS mean_monthly_deaths, {YEARLY_SUMS_SQL} FROM deaths GROUP BY year)
"""


def year_end_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the annual summary using December population, with rates per 100,000."""
    summary = mortality.annual_summary(
        Tables(spark, data_dir).deaths, ref_month=12, per=100_000
    )
    return summary.withColumnRenamed("mid_year_population", "year_end_population")


YEAR_END_MORTALITY_SQL = f"""{DERIVED_TABLES_SQL}
SELECT year, coalesce(sum(deaths), 0)::BIGINT AS total_deaths, avg(deaths) AS mean_monthly_deaths,
    coalesce(sum(population) FILTER (month = 12), 0) AS year_end_population,
    total_deaths / nullif(year_end_population, 0) * 100000 AS crude_death_rate
FROM deaths GROUP BY year
"""


def july_rate_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute July deaths per 1,000 July population by year and sex."""
    rates = mortality.reference_month_rate(
        Tables(spark, data_dir).deaths, ("year", "sex")
    )
    return sort_rows(rates, "year", "sex")


_JULY_RATE_SQL = """coalesce(sum(d.deaths), 0)::BIGINT AS deaths,
    coalesce(sum(d.population), 0) AS population,
    coalesce(sum(d.deaths), 0) / nullif(sum(d.population), 0) * 1000 AS death_rate
FROM deaths d WHERE month = 7 GROUP BY ALL"""

JULY_RATE_BY_SEX_SQL = f"""{DERIVED_TABLES_SQL}
SELECT year, sex, {_JULY_RATE_SQL} ORDER BY year NULLS LAST, sex NULLS LAST
"""


def july_rate_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute July deaths per 1,000 July population by year and age group."""
    return mortality.reference_month_rate(
        Tables(spark, data_dir).deaths, ("year", "age_group")
    )


JULY_RATE_BY_AGE_SQL = f"{DERIVED_TABLES_SQL} SELECT year, age_group, {_JULY_RATE_SQL}"


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, exact median, standard deviation and sum of deaths by calendar month."""
    profile = mortality.seasonal_profile(Tables(spark, data_dir).deaths).select(
        "month",
        month_label("month").alias("month_label"),
        "avg_deaths",
        "median_deaths",
        "sd_deaths",
        "total_deaths",
    )
    return sort_rows(profile, "month")


SEASONAL_PROFILE_SQL = """
SELECT month,
    CASE WHEN month BETWEEN 1 AND 12 THEN strftime(make_date(2000, month, 1), '%b') END
        AS month_label,
    avg(deaths) AS avg_deaths, median(deaths::DOUBLE) AS median_deaths,
    stddev_samp(deaths) AS sd_deaths, coalesce(sum(deaths), 0)::BIGINT AS total_deaths
FROM death_counts GROUP BY month ORDER BY month NULLS LAST
"""


def regional_seasonal_totals(
    spark: SparkSession, data_dir: str, years: range = STUDY_YEARS
) -> DataFrame:
    """Compute regional seasonal profiles from monthly totals, independent of the input grain."""
    return mortality.regional_seasonal_totals(Tables(spark, data_dir).deaths, years)


REGIONAL_SEASONAL_TOTALS_SQL = """
SELECT region, month, count(*) AS year_count, avg(total) AS avg_deaths,
    median(total) AS median_deaths, stddev_samp(total) AS sd_deaths
FROM (
    SELECT region, year, month, sum(deaths)::DOUBLE AS total FROM death_counts
    WHERE year BETWEEN 2006 AND 2022 AND month BETWEEN 1 AND 12 AND deaths IS NOT NULL GROUP BY ALL
) GROUP BY ALL
"""


def row_death_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each row's death rate per 1,000, or null if its population is zero or missing."""
    rate = rate_per("deaths", "population").alias("death_rate")
    return Tables(spark, data_dir).deaths.select(*REPORT_KEYS, rate)


ROW_DEATH_RATES_SQL = f"""{DERIVED_TABLES_SQL}
SELECT adm2, office_id, year, month, sex, age_group,
    deaths / nullif(population, 0) * 1000 AS death_rate
FROM deaths
"""


def regional_mean_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean row-level death rate per region."""
    return mortality.mean_of_rates(Tables(spark, data_dir).deaths, ["region"])


REGIONAL_MEAN_RATES_SQL = f"""{DERIVED_TABLES_SQL}
SELECT region, favg(deaths / nullif(population, 0) * 1000) AS avg_death_rate
FROM deaths GROUP BY region
"""


def top_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten regions by mean death rate, including ties, with chart positions."""
    return mortality.top_regions(regional_mean_rates(spark, data_dir))


TOP_REGIONS_SQL = f"""
SELECT *,
    row_number() OVER (ORDER BY avg_death_rate NULLS LAST, region NULLS LAST)::INT AS chart_position
FROM (
    SELECT *, rank() OVER (ORDER BY avg_death_rate DESC NULLS LAST)::INT AS rate_rank
    FROM ({REGIONAL_MEAN_RATES_SQL}) QUALIFY rate_rank <= 10
)
"""


def mortality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and write the data points for the five mortality charts."""
    return figures.mortality_report(Study(spark, data_dir), Results(spark, output_dir))


MORTALITY_REPORT_SQL = f"""
SELECT 'july_rate_by_sex' AS figure, year AS period, sex AS label, death_rate AS value
    FROM ({JULY_RATE_BY_SEX_SQL})
UNION ALL SELECT 'deaths_by_year', year, NULL, total_deaths FROM ({ANNUAL_MORTALITY_SQL})
UNION ALL SELECT 'crude_rate_by_year', year, NULL, crude_death_rate FROM ({ANNUAL_MORTALITY_SQL})
UNION ALL SELECT 'mean_deaths_by_month', month, NULL, avg_deaths FROM ({SEASONAL_PROFILE_SQL})
UNION ALL SELECT 'top_regions', NULL, region, avg_death_rate FROM ({TOP_REGIONS_SQL})
"""


def unit_crude_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual deaths per 1,000 mid-year population by area code."""
    return mortality.crude_rate(Tables(spark, data_dir).deaths, ("adm2", "year"))


_CRUDE_RATE_SQL = f"""{YEARLY_SUMS_SQL}, total_deaths / mid_year_population * 1000 AS cdr_1000
FROM deaths GROUP BY 1, 2 HAVING mid_year_population > 0"""

UNIT_CRUDE_RATES_SQL = f"{DERIVED_TABLES_SQL} SELECT adm2, year, {_CRUDE_RATE_SQL}"


def crude_rates_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual deaths per 1,000 mid-year population by sex."""
    return mortality.crude_rate(Tables(spark, data_dir).deaths, ("sex", "year"))


CRUDE_RATES_BY_SEX_SQL = f"{DERIVED_TABLES_SQL} SELECT sex, year, {_CRUDE_RATE_SQL}"


def top_units_by_year(
    spark: SparkSession, data_dir: str, years: range = STUDY_YEARS
) -> DataFrame:
    """Return the top ten area codes by crude death rate for each study year, including ties."""
    return mortality.top_units_by_year(Tables(spark, data_dir).deaths, years)


TOP_UNITS_BY_YEAR_SQL = f"""
SELECT year, * EXCLUDE (year),
    rank() OVER (PARTITION BY year ORDER BY cdr_1000 DESC)::INT AS rate_rank
FROM ({UNIT_CRUDE_RATES_SQL}) WHERE adm2 IS NOT NULL AND year BETWEEN 2006 AND 2022
QUALIFY rate_rank <= 10
"""


def crude_rate_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cube of annual crude death rates: overall, by sex, by region and by both."""
    return mortality.crude_rate_breakdown(Tables(spark, data_dir).deaths)


CRUDE_RATE_BREAKDOWN_SQL = f"""{DERIVED_TABLES_SQL}
SELECT ['year_region_sex', 'year_region', 'year_sex', 'year'][grouping(region, sex) + 1]
        AS breakdown,
    year, region, sex, {YEARLY_SUMS_SQL},
    CASE WHEN mid_year_population > 0 THEN total_deaths / mid_year_population * 1000 END
        AS crude_death_rate
FROM deaths GROUP BY year, CUBE (region, sex)
"""


def standardised_unit_rates(
    spark: SparkSession, data_dir: str, years: range = STUDY_YEARS
) -> DataFrame:
    """Compute annual age- and sex-standardised death rates per area code."""
    return mortality.standardised_rates(Tables(spark, data_dir).deaths, years=years)


STANDARDISED_UNIT_RATES_SQL = f"""{DERIVED_TABLES_SQL}, cells AS (
    SELECT adm2, year, sex, age_group, {YEARLY_SUMS_SQL} FROM deaths
    WHERE year BETWEEN 2006 AND 2022
        AND adm2 IS NOT NULL AND sex IS NOT NULL AND age_group IS NOT NULL
    GROUP BY ALL HAVING mid_year_population > 0
)
SELECT adm2, year, count(*) AS stratum_count,
    sum(total_deaths / mid_year_population * 1000 * weight) / sum(weight) AS standardised_rate
FROM (SELECT *, sum(mid_year_population) OVER (PARTITION BY sex, age_group) AS weight FROM cells)
GROUP BY ALL
"""


def approx_seasonal_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of row-level death rates for each calendar month."""
    return mortality.approx_rate_quantiles(Tables(spark, data_dir).deaths)


def code_death_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum deaths per area code over all years."""
    return mortality.unit_totals(Tables(spark, data_dir).deaths, "adm2")


CODE_DEATH_TOTALS_SQL = """
SELECT adm2, coalesce(sum(deaths), 0)::BIGINT AS total_deaths FROM death_counts GROUP BY adm2
"""


def yearly_region_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort regions by descending crude death rate within each year."""
    rates = mortality.rankable_crude_rate(
        Tables(spark, data_dir).deaths, ("year", "region")
    )
    return sort_rows(rates, "year", "cdr_1000", "region", descending=["cdr_1000"])


YEARLY_REGION_STANDINGS_SQL = f"""{DERIVED_TABLES_SQL}
SELECT year, region, {_CRUDE_RATE_SQL} ORDER BY year NULLS LAST, cdr_1000 DESC, region NULLS LAST
"""


def months_by_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each calendar month a chart position, ordered by mean death count."""
    return order_categories(Tables(spark, data_dir).deaths, "month", "deaths")


MONTHS_BY_MORTALITY_SQL = """
SELECT *, row_number() OVER (ORDER BY deaths NULLS LAST, month NULLS LAST)::INT AS chart_position
FROM (SELECT month, avg(deaths) AS deaths FROM death_counts GROUP BY month)
"""


def largest_death_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten rows by death count, including ties, to check for data entry errors."""
    return top_k_with_ties(
        Tables(spark, data_dir).deaths.select(*REPORT_KEYS, "deaths"), "deaths"
    )


LARGEST_DEATH_REPORTS_SQL = """
SELECT adm2, office_id, year, month, sex, age_group, deaths,
    rank() OVER (ORDER BY deaths DESC NULLS LAST)::INT AS rank
FROM death_counts QUALIFY rank <= 10
"""

"""Queries for unit-level cyclone exposure and storm statistics."""

from pyspark.sql import DataFrame, SparkSession

from aftergale.operators import exposure, storms
from aftergale.operators.exposure import CATEGORY, EXPOSED
from aftergale.operators.tables import fill_missing, literal_table
from aftergale.plans import figures
from aftergale.plans.context import Results, Study
from aftergale.queries.shared_sql import DERIVED_TABLES_SQL
from aftergale.study import CATEGORIES, CATEGORY_LIMITS, STUDY_YEARS, UNIT_MONTH_KEYS


def monthly_exposure(
    spark: SparkSession, data_dir: str, years: range = STUDY_YEARS
) -> DataFrame:
    """Aggregate wind records by unit-month into an exposure flag, peak wind and storm count."""
    return exposure.monthly_exposure(Study(spark, data_dir, years).exposure())


MONTHLY_EXPOSURE_SQL = f"""{DERIVED_TABLES_SQL}
SELECT * EXCLUDE (peak_knots, period) FROM wind_months
"""


def exposure_lags(
    spark: SparkSession, data_dir: str, years: range = STUDY_YEARS
) -> DataFrame:
    """Add lagged exposure from the three previous recorded months to each recorded unit-month."""
    months = monthly_exposure(spark, data_dir, years).select(*UNIT_MONTH_KEYS, EXPOSED)
    return exposure.trailing_exposure(exposure.exposure_lags(months))


EXPOSURE_LAGS_SQL = f"""{DERIVED_TABLES_SQL}
SELECT * EXCLUDE (max_wind_knots, storm_count, peak_knots, period) FROM lagged_months
"""


def trailing_exposure(
    spark: SparkSession, data_dir: str, years: range = STUDY_YEARS
) -> DataFrame:
    """Return monthly exposure with the two trailing-window flags used by the main panel."""
    return exposure.trailing_exposure(monthly_exposure(spark, data_dir, years))


TRAILING_EXPOSURE_SQL = f"""{DERIVED_TABLES_SQL}
SELECT * EXCLUDE (peak_knots, period, cyclone_lag1, cyclone_lag2, cyclone_lag3) FROM lagged_months
"""


def calendar_exposure_lags(
    spark: SparkSession, data_dir: str, years: range = STUDY_YEARS
) -> DataFrame:
    """Return a dense unit-month grid with exposure lags measured in calendar months."""
    study = Study(spark, data_dir, years)
    grid = exposure.exposure_grid(study.exposure(), study.boundaries, years)
    return exposure.trailing_exposure(exposure.exposure_lags(grid))


CALENDAR_EXPOSURE_LAGS_SQL = f"""{DERIVED_TABLES_SQL}
SELECT g.adm2_merge_key,
    ((g.period - 1) // 12)::INT AS year, ((g.period - 1) % 12 + 1)::INT AS month,
    count(*) FILTER (delay = 0)::INT AS cyclone_exposure,
    count(*) FILTER (delay = 1)::INT AS cyclone_lag1,
    count(*) FILTER (delay = 2)::INT AS cyclone_lag2,
    count(*) FILTER (delay = 3)::INT AS cyclone_lag3,
    coalesce(min(delay) <= 1, false)::INT AS cyclone_exposure_1month,
    coalesce(min(delay) <= 3, false)::INT AS cyclone_exposure_3month
FROM (
    SELECT DISTINCT shape_name AS adm2_merge_key,
        unnest(range(2006 * 12 + 1, 2023 * 12 + 1)) AS period
    FROM boundaries WHERE shape_name IS NOT NULL
) g LEFT JOIN (FROM wind_echoes WHERE peak_knots >= 34) USING (adm2_merge_key, period)
GROUP BY g.adm2_merge_key, g.period
"""


def exposure_episodes(
    spark: SparkSession, data_dir: str, years: range = STUDY_YEARS
) -> DataFrame:
    """Group each unit's exposed months into episodes where their three-month windows overlap."""
    return exposure.exposure_episodes(Study(spark, data_dir, years).exposure())


EXPOSURE_EPISODES_SQL = f"""{DERIVED_TABLES_SQL}, spaced AS (
    SELECT *, period - lag(period) OVER (PARTITION BY adm2_merge_key ORDER BY period) AS pause
    FROM wind_months WHERE cyclone_exposure = 1
), numbered AS (
    SELECT *,
        count(*) FILTER (pause > 3) OVER (PARTITION BY adm2_merge_key ORDER BY period) AS episode
    FROM spaced
)
SELECT adm2_merge_key, min(make_date(year, month, 1)) AS first_month,
    max(make_date(year, month, 1)) AS last_month,
    count(*) AS exposed_months, max(peak_knots) AS peak_knots
FROM numbered GROUP BY adm2_merge_key, episode
"""


def storm_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: range = STUDY_YEARS,
) -> DataFrame:
    """Compute and write the record counts used in the storm charts."""
    return figures.storm_report(
        Study(spark, data_dir, years), Results(spark, output_dir)
    )


STORM_REPORT_SQL = f"""{DERIVED_TABLES_SQL}
SELECT 'by_year_category' AS figure, year AS period, cyclone_category, count(*) AS n
    FROM winds GROUP BY ALL
UNION ALL SELECT 'by_year_category_strong', year, cyclone_category, count(*)
    FROM winds WHERE vmax_sust_knots >= 34 GROUP BY ALL
UNION ALL SELECT 'by_category', NULL, cyclone_category, count(*) FROM winds GROUP BY ALL
UNION ALL SELECT 'by_month', month, NULL, count(*) FROM winds GROUP BY ALL
"""


def records_by_month(
    spark: SparkSession, data_dir: str, years: range = STUDY_YEARS
) -> DataFrame:
    """Count wind records by calendar month and category to show storm seasonality."""
    return storms.frequency_table(
        Study(spark, data_dir, years).classified_winds(), "month", CATEGORY
    )


RECORDS_BY_MONTH_SQL = f"""{DERIVED_TABLES_SQL}
SELECT month, cyclone_category, count(*) AS n FROM winds GROUP BY ALL
"""


def strong_records_by_year(
    spark: SparkSession, data_dir: str, years: range = STUDY_YEARS
) -> DataFrame:
    """Count wind records at or above tropical storm strength by year and category."""
    classified = Study(spark, data_dir, years).classified_winds()
    return storms.yearly_category_counts(classified, exclude=CATEGORIES[0])


STRONG_RECORDS_BY_YEAR_SQL = f"""{DERIVED_TABLES_SQL}
SELECT year, cyclone_category, count(*) AS n FROM winds WHERE vmax_sust_knots >= 34 GROUP BY ALL
"""


def category_legend(
    spark: SparkSession, data_dir: str, years: range = STUDY_YEARS
) -> DataFrame:
    """Return every wind category with its lower bound and record count, including zero counts."""
    category_bounds = zip(CATEGORIES, (None, *CATEGORY_LIMITS), strict=True)
    legend = literal_table(spark, category_bounds, f"{CATEGORY} string, from_knots int")
    counts = storms.frequency_table(
        Study(spark, data_dir, years).classified_winds(), CATEGORY
    )
    return fill_missing(legend.join(counts, CATEGORY, "left"), ["n"])


CATEGORY_LEGEND_SQL = f"""{DERIVED_TABLES_SQL}
SELECT cyclone_category, from_knots, count(year) AS n
FROM (VALUES ('Below Tropical Storm', NULL), ('Tropical Storm / Severe Tropical Storm', 34),
    ('Typhoon / Super Typhoon', 64)) legend(cyclone_category, from_knots)
LEFT JOIN winds USING (cyclone_category) GROUP BY ALL
"""


def yearly_storm_counts(
    spark: SparkSession, data_dir: str, years: range = STUDY_YEARS
) -> DataFrame:
    """Count distinct storms, rather than records, by year and strongest category."""
    return storms.yearly_storm_counts(Study(spark, data_dir, years).classified_winds())


YEARLY_STORM_COUNTS_SQL = f"""{DERIVED_TABLES_SQL}
SELECT year, cyclone_category, count(*) AS storm_count, sum(records)::BIGINT AS record_count
FROM (
    SELECT min(year) AS year, count(*) AS records,
        first(cyclone_category ORDER BY vmax_sust DESC NULLS LAST) AS cyclone_category
    FROM winds WHERE storm_id IS NOT NULL GROUP BY storm_id
) GROUP BY ALL
"""


def storm_footprints(
    spark: SparkSession, data_dir: str, years: range = STUDY_YEARS
) -> DataFrame:
    """Summarise each storm's time range, affected unit counts and peak wind location."""
    return storms.storm_footprints(Study(spark, data_dir, years).classified_winds())


STORM_FOOTPRINTS_SQL = f"""{DERIVED_TABLES_SQL}
SELECT storm_id, min(date_time_max_wind) AS first_time, max(date_time_max_wind) AS last_time,
    count(DISTINCT adm2_id) AS units_reached,
    count(DISTINCT adm2_id) FILTER (vmax_sust_knots >= 34) AS units_exposed,
    count(DISTINCT adm2_id) FILTER (vmax_sust_knots >= 64) AS units_typhoon,
    max(vmax_sust_knots) AS peak_knots,
    first(adm2_id ORDER BY vmax_sust_knots DESC, adm2_id NULLS LAST)
        FILTER (vmax_sust IS NOT NULL) AS peak_adm2_id
FROM winds WHERE storm_id IS NOT NULL GROUP BY storm_id
"""


def approx_storm_rollup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: range = STUDY_YEARS,
) -> DataFrame:
    """Write monthly sketches and use them to estimate storm and exposed unit counts at each grain."""
    sketches = storms.monthly_storm_sketches(
        Study(spark, data_dir, years).classified_winds()
    )
    return storms.roll_up_sketches(
        Results(spark, output_dir).store("storm_sketches", sketches)
    )

"""Choropleth map queries: one or more values per boundary, with its geometry."""

from pyspark.sql import DataFrame, SparkSession

from aftergale.operators import adjacency, maps, spatial
from aftergale.operators.lookups import boundary_join
from aftergale.operators.naming import named_totals
from aftergale.operators.temperature import monthly_covariate
from aftergale.plans import figures
from aftergale.plans.context import Results, Study
from aftergale.queries.shared_sql import DERIVED_TABLES_SQL, YEARLY_SUMS_SQL
from aftergale.study import STUDY_YEARS, UNIT


def total_deaths_map(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write total deaths per boundary, joined on unit name before applying aliases."""
    study = Study(spark, data_dir)
    results = Results(spark, output_dir)
    return figures.total_deaths_map(study.boundaries, study.code_totals(), results)


_TOTALS_MAP_SQL = """
SELECT shape_id, shape_name, total_deaths, format('{:,}', total_deaths) AS total_label, geometry
FROM boundaries LEFT JOIN totals ON name IS NOT DISTINCT FROM shape_name
"""

TOTAL_DEATHS_MAP_SQL = f"""{DERIVED_TABLES_SQL}, totals AS (
    SELECT adm2_name AS name, coalesce(sum(deaths), 0)::BIGINT AS total_deaths
    FROM outcome GROUP BY ALL
) {_TOTALS_MAP_SQL}"""


def merge_key_totals_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total deaths per boundary, joined on the merge key so that aliased units match."""
    study = Study(spark, data_dir)
    return maps.totals_map_table(study.boundaries, study.code_totals(), key=UNIT)


_MERGE_KEY_TOTALS_SQL = f"""{DERIVED_TABLES_SQL}, totals AS (
    SELECT adm2_merge_key AS name, coalesce(sum(deaths), 0)::BIGINT AS total_deaths
    FROM outcome GROUP BY ALL
)"""

MERGE_KEY_TOTALS_MAP_SQL = f"{_MERGE_KEY_TOTALS_SQL} {_TOTALS_MAP_SQL}"


def aliased_total_deaths_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join boundaries to death totals on the merge key, with a match status."""
    study = Study(spark, data_dir)
    return maps.reconciled_totals_map(study.boundaries, study.code_totals())


ALIASED_TOTAL_DEATHS_MAP_SQL = f"""{_MERGE_KEY_TOTALS_SQL}
SELECT shape_id, coalesce(shape_name, name) AS adm2_merge_key,
    CASE WHEN shape_id IS NULL THEN 'no_boundary' WHEN total_deaths IS NULL THEN 'no_data'
         ELSE 'mapped' END AS status,
    total_deaths, geometry
FROM boundaries FULL JOIN totals ON name IS NOT DISTINCT FROM shape_name
"""


def crude_rate_map(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the crude death rate per boundary and year."""
    study = Study(spark, data_dir)
    results = Results(spark, output_dir)
    totals = named_totals(study.deaths, study.gazetteer, maps.rate_periods())
    return figures.crude_rate_map(study.boundaries, totals, results)


CRUDE_RATE_MAP_SQL = f"""{DERIVED_TABLES_SQL}
SELECT shape_id, shape_name, year, total_deaths / mid_year_population * 1000 AS cdr_1000,
    CASE WHEN cdr_1000 BETWEEN 0 AND 9 THEN cdr_1000 END AS fill_value, geometry
FROM (SELECT min(shape_id) AS shape_id, shape_name, geometry FROM boundaries GROUP BY ALL)
JOIN (SELECT adm2_merge_key, year, {YEARLY_SUMS_SQL} FROM outcome GROUP BY ALL)
    ON adm2_merge_key IS NOT DISTINCT FROM shape_name
WHERE mid_year_population > 0
"""


def wide_scale_rate_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the annual rate map with a 0-20 colour scale so the highest rates are also shaded."""
    study = Study(spark, data_dir)
    totals = named_totals(study.deaths, study.gazetteer, maps.rate_periods())
    return maps.rate_map_table(study.boundaries, totals, limits=(0, 20))


WIDE_SCALE_RATE_MAP_SQL = f"""
SELECT * REPLACE (CASE WHEN cdr_1000 BETWEEN 0 AND 20 THEN cdr_1000 END AS fill_value)
FROM ({CRUDE_RATE_MAP_SQL})
"""


def exposure_frequency_map(
    spark: SparkSession, data_dir: str, years: range = STUDY_YEARS
) -> DataFrame:
    """Compute cyclone exposure frequency and peak wind speed per boundary."""
    study = Study(spark, data_dir, years)
    return maps.exposure_frequency_map(study.boundaries, study.classified_winds())


EXPOSURE_FREQUENCY_MAP_SQL = f"""{DERIVED_TABLES_SQL}
SELECT shape_id, shape_name, coalesce(exposed_months, 0) AS exposed_months,
    coalesce(typhoon_months, 0) AS typhoon_months,
    coalesce(exposing_storms, 0) AS exposing_storms, peak_knots, geometry
FROM boundaries LEFT JOIN (
    SELECT adm2_id, max(vmax_sust_knots) AS peak_knots,
        count(DISTINCT [year, month]) FILTER (vmax_sust_knots >= 34) AS exposed_months,
        count(DISTINCT [year, month]) FILTER (vmax_sust_knots >= 64) AS typhoon_months,
        count(DISTINCT [storm_id]) FILTER (vmax_sust_knots >= 34) AS exposing_storms
    FROM winds GROUP BY adm2_id
) ON adm2_id = shape_id
"""


def boundary_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join boundaries to the death records' area codes on the merge key."""
    study = Study(spark, data_dir)
    codes = study.code_totals().select(UNIT, "adm2").distinct()
    return boundary_join(study.boundaries, codes, UNIT)


BOUNDARY_CODES_SQL = f"""{DERIVED_TABLES_SQL}
SELECT boundaries.*, adm2
FROM boundaries LEFT JOIN (SELECT DISTINCT adm2_merge_key, adm2 FROM outcome)
    ON adm2_merge_key IS NOT DISTINCT FROM shape_name
"""


def boundary_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the boundary adjacency list, linking each island to its nearest neighbour."""
    return adjacency.boundary_neighbours(Study(spark, data_dir).boundaries)


def death_rate_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spatial clusters of unusually high or low death rates per year (Getis-Ord Gi*)."""
    study = Study(spark, data_dir)
    totals = named_totals(study.deaths, study.gazetteer, maps.rate_periods())
    rates = maps.rate_map_table(study.boundaries, totals).drop("fill_value", "geometry")
    scores = spatial.score_hotspots(
        rates, adjacency.boundary_neighbours(study.boundaries), "cdr_1000"
    )
    return scores.withColumnRenamed("neighbourhood_mean", "neighbourhood_rate")


# SQL can't compute polygon adjacency, so this query and the next read it from a ``links`` table.
HOTSPOTS_FROM_LINKS_SQL = f"""
WITH rates AS (
    SELECT shape_id, shape_name, year, cdr_1000, count(*) OVER yearly AS n,
        avg(cdr_1000) OVER yearly AS m, stddev_pop(cdr_1000) OVER yearly AS s
    FROM ({CRUDE_RATE_MAP_SQL}) WHERE year IS NOT NULL AND isfinite(cdr_1000)
    WINDOW yearly AS (PARTITION BY year)
), members AS (
    SELECT shape_id, neighbour_id FROM links UNION SELECT shape_id, shape_id FROM rates
), neighbourhoods AS (
    SELECT members.shape_id, year, count(*) AS k, avg(cdr_1000) AS neighbourhood_rate
    FROM members JOIN rates ON rates.shape_id = neighbour_id GROUP BY ALL
)
SELECT shape_id, shape_name, year, cdr_1000, k AS neighbourhood_size, neighbourhood_rate,
    CASE WHEN k NOT IN (1, n) AND s >= 1e-6
        THEN (neighbourhood_rate - m) / s * sqrt(k * (n - 1) / (n - k)) END AS hotspot_score,
    CASE WHEN hotspot_score >= 1.96 THEN 'hot' WHEN hotspot_score <= -1.96 THEN 'cold'
         WHEN hotspot_score IS NOT NULL THEN 'neither' END AS status
FROM rates JOIN neighbourhoods USING (shape_id, year)
"""


def temperature_gap_fill(
    spark: SparkSession, data_dir: str, years: range = STUDY_YEARS
) -> DataFrame:
    """Return monthly temperatures per boundary, imputing gaps from the nearest neighbours."""
    study = Study(spark, data_dir, years)
    monthly_temps = monthly_covariate(study.daily_temperature, years)
    neighbours = adjacency.boundary_neighbours(study.boundaries)
    return spatial.fill_temperature_gaps(
        study.boundaries, monthly_temps, neighbours, years
    )


GAP_FILL_FROM_LINKS_SQL = f"""
WITH RECURSIVE steps AS (
    SELECT shape_id AS here, neighbour_id AS there FROM links
    UNION SELECT neighbour_id, shape_id FROM links
), walks AS (
    SELECT shape_id, shape_id AS donor, 0 AS hops FROM boundaries
    UNION SELECT shape_id, there, hops + 1 FROM walks JOIN steps ON here = donor
    WHERE hops < (SELECT count(*) FROM boundaries)
), own AS (
    SELECT shape_id AS donor, year, month, avg(mean_temp_c) AS own_temp_c
    FROM ({DERIVED_TABLES_SQL} FROM named_file_months)
    JOIN boundaries ON shape_name = adm2_merge_key WHERE isfinite(mean_temp_c) GROUP BY ALL
), nearest AS (
    FROM (SELECT shape_id, donor, min(hops) AS hops FROM walks GROUP BY ALL) JOIN own USING (donor)
    QUALIFY hops = min(hops) OVER (PARTITION BY shape_id, year, month)
), grid AS (
    SELECT shape_id, shape_name, (n // 12)::INT AS year, (n % 12 + 1)::INT AS month
    FROM (SELECT shape_id, shape_name, unnest(range(2006 * 12, 2023 * 12)) AS n FROM boundaries)
)
SELECT shape_id, shape_name, year, month,
    avg(own_temp_c) AS mean_temp_c, min(hops) AS hops, count(donor) AS donor_count
FROM grid LEFT JOIN nearest USING (shape_id, year, month) GROUP BY ALL
"""

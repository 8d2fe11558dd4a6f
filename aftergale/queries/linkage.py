"""Queries that audit and improve record linkage across the sources' codes, IDs and names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aftergale.functions.text import strip_prefix
from aftergale.operators import linkage, lookups, naming
from aftergale.operators.graph import resolve_alias_chains
from aftergale.operators.sets import common_keys, exclusive_keys
from aftergale.operators.temperature import series_names
from aftergale.plans.context import Results, Study
from aftergale.queries.shared_sql import DERIVED_TABLES_SQL
from aftergale.study import CODE, NAME, STUDY_YEARS, UNIT

_CODE_TOTALS_SQL = """
SELECT regexp_replace(adm2, '^PH', '') AS code, count(*) AS death_rows,
    coalesce(sum(deaths), 0)::BIGINT AS deaths
FROM death_counts GROUP BY code
"""


def unmatched_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List death-record area codes with no name in the lookup table, and any override for each."""
    study = Study(spark, data_dir)
    area_codes = study.read("area_codes")
    overrides = study.read("name_overrides")
    return naming.unmatched_codes(
        naming.code_totals(study.deaths), area_codes, overrides
    )


UNMATCHED_CODES_SQL = f"""
SELECT DISTINCT code AS correspondence_code, death_rows, manual_name
FROM ({_CODE_TOTALS_SQL})
LEFT JOIN area_codes c ON c.correspondence_code IS NOT DISTINCT FROM code
LEFT JOIN name_overrides o ON o.correspondence_code = code
WHERE c.name IS NULL
"""


def lookup_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate lookup codes and count the extra rows and deaths caused by join fan-out."""
    study = Study(spark, data_dir)
    return naming.lookup_fanout(
        naming.code_totals(study.deaths), study.read("area_codes")
    )


LOOKUP_FANOUT_AUDIT_SQL = f"""
SELECT code AS correspondence_code, count(*) AS listing_count, count(DISTINCT [name]) AS name_count,
    death_rows, death_rows * (count(*) - 1) AS extra_rows, deaths * (count(*) - 1) AS extra_deaths
FROM ({_CODE_TOTALS_SQL}) JOIN area_codes c ON c.correspondence_code IS NOT DISTINCT FROM code
GROUP BY code, death_rows, deaths HAVING count(*) > 1
"""


def name_overlap(
    spark: SparkSession, data_dir: str, years: range = STUDY_YEARS
) -> DataFrame:
    """Label each unit name as present in the death records, the wind records or both."""
    study = Study(spark, data_dir, years)
    return linkage.name_overlap(study.code_totals(), study.exposure())


NAME_OVERLAP_SQL = f"""{DERIVED_TABLES_SQL},
outcome_names AS (SELECT adm2_name FROM outcome),
exposure_names AS (SELECT adm2_name FROM exposure)
SELECT *, 'both' AS side FROM (FROM outcome_names INTERSECT FROM exposure_names)
UNION ALL SELECT *, 'outcome_only' FROM (FROM outcome_names EXCEPT FROM exposure_names)
UNION ALL SELECT *, 'exposure_only' FROM (FROM exposure_names EXCEPT FROM outcome_names)
"""


def boundary_name_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unmatched outcome and boundary names, before and after applying aliases."""
    study = Study(spark, data_dir)
    return linkage.boundary_name_gaps(study.code_totals(), study.boundaries)


BOUNDARY_NAME_GAPS_SQL = f"""{DERIVED_TABLES_SQL}, reported AS (
    SELECT 'before_aliases' AS stage, adm2_name AS name FROM outcome
    UNION SELECT 'after_aliases', adm2_merge_key FROM outcome
), drawn AS (
    SELECT unnest(['before_aliases', 'after_aliases']) AS stage, shape_name AS name FROM boundaries
)
SELECT *, 'outcome_only' AS side FROM (FROM reported EXCEPT FROM drawn)
UNION ALL SELECT *, 'boundary_only' FROM (FROM drawn EXCEPT FROM reported)
"""


def alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest aliases by fuzzy matching unmatched outcome names against boundary names."""
    study = Study(spark, data_dir)
    return linkage.alias_suggestions(study.code_totals(), study.boundaries)


def alias_chain_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each alias transitively to the unit's current name, and detect cycles."""
    return resolve_alias_chains(Study(spark, data_dir).read("name_aliases"))


ALIAS_CHAIN_RESOLUTION_SQL = """
WITH RECURSIVE renamings AS (FROM name_aliases WHERE from_name <> to_name),
walk AS (
    SELECT from_name, from_name AS here, [from_name] AS visited FROM name_aliases
    UNION ALL
    SELECT w.from_name, r.to_name, list_append(visited, r.to_name)
    FROM walk w JOIN renamings r ON r.from_name = w.here WHERE NOT list_contains(visited, r.to_name)
)
SELECT from_name, here AS final_name, (len(visited) - 1)::INT AS hops
FROM name_aliases
LEFT JOIN (FROM walk WHERE here NOT IN (SELECT from_name FROM renamings)) USING (from_name)
"""


def unit_crosswalk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: range = STUDY_YEARS,
) -> DataFrame:
    """Write a crosswalk linking area codes, boundary IDs and temperature IDs by merge key."""
    study = Study(spark, data_dir, years)
    crosswalk = linkage.unit_crosswalk(
        study.code_totals(), study.boundaries, study.daily_temperature, years[0]
    )
    return Results(spark, output_dir).store("unit_crosswalk", crosswalk)


UNIT_CROSSWALK_SQL = f"""{DERIVED_TABLES_SQL}
SELECT *, count(DISTINCT source) OVER (PARTITION BY adm2_merge_key)::INT AS source_count,
    count(*) OVER (PARTITION BY adm2_merge_key, source) AS id_count
FROM (
    SELECT adm2_merge_key, 'outcome' AS source, adm2 AS source_id FROM outcome
    UNION SELECT shape_name, 'boundary', shape_id FROM boundaries
    UNION SELECT name_2, 'temperature', id_2 FROM daily_temperature WHERE file_year = 2006
) WHERE adm2_merge_key IS NOT NULL AND source_id IS NOT NULL
"""


def unit_link_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of codes, IDs and names to reveal renames and false merges."""
    study = Study(spark, data_dir)
    return linkage.unit_link_groups(
        study.deaths, study.gazetteer, study.boundaries, study.daily_temperature
    )


UNIT_LINK_GROUPS_SQL = f"""
WITH RECURSIVE codes AS ({_CODE_TOTALS_SQL}), links AS (
    SELECT 'code:' || code AS a, 'name:' || name AS b
        FROM codes LEFT JOIN area_codes ON correspondence_code = code
    UNION SELECT 'code:' || code, 'name:' || manual_name
        FROM codes JOIN name_overrides ON correspondence_code = code
    UNION SELECT 'shape:' || shape_id, 'name:' || shape_name FROM boundaries
    UNION SELECT 'series:' || id_2, 'name:' || name_2 FROM daily_temperature
    UNION SELECT 'name:' || from_name, 'name:' || to_name FROM name_aliases
), edges AS (
    SELECT a, coalesce(b, a) AS b FROM links WHERE a IS NOT NULL
    UNION SELECT b, a FROM links WHERE a IS NOT NULL AND b IS NOT NULL
), reach(node, other) AS (
    SELECT a, a FROM edges UNION SELECT node, b FROM reach JOIN edges ON a = other
)
SELECT split_part(node, ':', 1) AS kind, substr(node, strpos(node, ':') + 1) AS value,
    min(other) AS group_id, count(DISTINCT other) AS group_size
FROM reach GROUP BY node
"""


def listed_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join death counts to their names in the area code lookup, without overrides."""
    study = Study(spark, data_dir)
    death_counts = study.deaths.select("adm2", "year", "month", "deaths")
    return lookups.code_lookup(death_counts, study.read("area_codes"))


LISTED_NAMES_SQL = """
SELECT adm2, year, month, deaths, name AS adm2_name
FROM death_counts LEFT JOIN area_codes
    ON correspondence_code IS NOT DISTINCT FROM regexp_replace(adm2, '^PH', '')
"""


def patched_code_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the names of each area code in the death records, falling back to overrides."""
    study = Study(spark, data_dir)
    area_codes = study.read("area_codes")
    overrides = study.read("name_overrides")
    codes = (
        study.deaths.select("adm2").distinct().withColumn(CODE, strip_prefix("adm2"))
    )
    return lookups.fill_from_overrides(
        lookups.code_lookup(codes, area_codes), overrides
    )


PATCHED_CODE_NAMES_SQL = """
SELECT adm2, code AS correspondence_code, coalesce(name, manual_name) AS adm2_name
FROM (SELECT DISTINCT adm2, regexp_replace(adm2, '^PH', '') AS code FROM death_counts)
LEFT JOIN area_codes c ON c.correspondence_code IS NOT DISTINCT FROM code
LEFT JOIN name_overrides o ON o.correspondence_code = code
"""


def named_storm_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wind record's storm ID, unit ID, timestamp and boundary name, for all years."""
    study = Study(spark, data_dir)
    wind_records = study.winds.drop("vmax_sust", "received_at")
    return lookups.attach_attributes(
        wind_records, study.boundaries, {"adm2_id": "shape_id"}, {NAME: "shape_name"}
    )


NAMED_STORM_VISITS_SQL = """
SELECT storm_id, adm2_id, date_time_max_wind, shape_name AS adm2_name
FROM storm_winds LEFT JOIN boundaries ON shape_id = adm2_id
"""


def shared_merge_keys(
    spark: SparkSession, data_dir: str, years: range = STUDY_YEARS
) -> DataFrame:
    """Return the merge keys present in both death and wind records after applying aliases."""
    study = Study(spark, data_dir, years)
    return common_keys(study.code_totals(), study.exposure(), UNIT)


SHARED_MERGE_KEYS_SQL = f"""{DERIVED_TABLES_SQL}
SELECT adm2_merge_key FROM outcome INTERSECT SELECT adm2_merge_key FROM exposure
"""


def temperature_name_gaps(
    spark: SparkSession, data_dir: str, years: range = STUDY_YEARS
) -> DataFrame:
    """List names found in the first year's temperature file or the boundaries, but not both."""
    study = Study(spark, data_dir)
    return exclusive_keys(
        series_names(study.daily_temperature, years[0]),
        study.boundaries.select(col("shape_name").alias(UNIT)),
        UNIT,
        ("temperature_only", linkage.BOUNDARY_ONLY),
    )


TEMPERATURE_NAME_GAPS_SQL = """
WITH measured AS (SELECT name_2 AS adm2_merge_key FROM daily_temperature WHERE file_year = 2006),
drawn AS (SELECT shape_name FROM boundaries)
SELECT *, 'temperature_only' AS side FROM (FROM measured EXCEPT FROM drawn)
UNION ALL SELECT *, 'boundary_only' FROM (FROM drawn EXCEPT FROM measured)
"""

"""Common table expressions shared by the SQL versions of several queries, in DuckDB's dialect.

They use the simplest row-level formulation and share no logic with the Spark code.
"""

DERIVED_TABLES_SQL = """
WITH deaths AS (
    SELECT * REPLACE (if(isnan(population), NULL, population) AS population) FROM death_counts
), winds AS (
    SELECT *, vmax_sust * 1.94384e0 AS vmax_sust_knots,
        CASE WHEN vmax_sust_knots >= 64 THEN 'Typhoon / Super Typhoon'
             WHEN vmax_sust_knots >= 34 THEN 'Tropical Storm / Severe Tropical Storm'
             ELSE 'Below Tropical Storm' END AS cyclone_category,
        year(date_time_max_wind)::INT AS year,
        month(date_time_max_wind)::INT AS month,
        day(date_time_max_wind)::INT AS day
    FROM (SELECT * REPLACE (if(isnan(vmax_sust), NULL, vmax_sust) AS vmax_sust) FROM storm_winds)
    WHERE year(date_time_max_wind) BETWEEN 2006 AND 2022
), exposure AS (
    SELECT w.*, b.shape_name AS adm2_name, b.shape_name AS adm2_merge_key
    FROM winds w LEFT JOIN boundaries b ON b.shape_id = w.adm2_id
), outcome AS (
    SELECT d.*, coalesce(c.name, o.manual_name) AS adm2_name,
        coalesce(a.to_name, c.name, o.manual_name) AS adm2_merge_key
    FROM deaths d
    LEFT JOIN area_codes c
        ON c.correspondence_code IS NOT DISTINCT FROM regexp_replace(d.adm2, '^PH', '')
    LEFT JOIN name_overrides o ON o.correspondence_code = regexp_replace(d.adm2, '^PH', '')
    LEFT JOIN name_aliases a ON a.from_name = coalesce(c.name, o.manual_name)
), wind_months AS (
    SELECT adm2_merge_key, year, month,
        max(CASE WHEN vmax_sust_knots >= 34 THEN 1 ELSE 0 END) AS cyclone_exposure,
        CASE WHEN count(vmax_sust_knots) = count(*) THEN max(vmax_sust_knots) END AS max_wind_knots,
        count(DISTINCT [storm_id]) AS storm_count,
        max(vmax_sust_knots) AS peak_knots,
        year * 12 + month AS period
    FROM exposure GROUP BY adm2_merge_key, year, month
), lagged_months AS (
    SELECT *,
        lag(cyclone_exposure, 1, 0) OVER history AS cyclone_lag1,
        lag(cyclone_exposure, 2, 0) OVER history AS cyclone_lag2,
        lag(cyclone_exposure, 3, 0) OVER history AS cyclone_lag3,
        greatest(cyclone_exposure, cyclone_lag1) AS cyclone_exposure_1month,
        greatest(cyclone_exposure_1month, cyclone_lag2, cyclone_lag3) AS cyclone_exposure_3month
    FROM wind_months WINDOW history AS (PARTITION BY adm2_merge_key ORDER BY year, month)
), wind_echoes AS (
    SELECT adm2_merge_key, period + delay AS period, delay, peak_knots
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS delay FROM wind_months)
), panel AS (
    SELECT o.*,
        coalesce(m.cyclone_exposure_1month, 0) AS cyclone_exposure_1month,
        coalesce(m.cyclone_exposure_3month, 0) AS cyclone_exposure_3month,
        coalesce(m.max_wind_knots, 0) AS max_wind_knots,
        coalesce(m.storm_count, 0) AS storm_count
    FROM outcome o LEFT JOIN lagged_months m
        ON m.adm2_merge_key IS NOT DISTINCT FROM o.adm2_merge_key
        AND m.year = o.year AND m.month = o.month
), panel_on_both_bases AS (
    SELECT p.*,
        coalesce(e.delay <= 1, false)::INT AS calendar_1month,
        coalesce(e.delay <= 3, false)::INT AS calendar_3month
    FROM panel p LEFT JOIN (
        SELECT adm2_merge_key, period, min(delay) AS delay
        FROM wind_echoes WHERE peak_knots >= 34 GROUP BY ALL
    ) e ON e.adm2_merge_key IS NOT DISTINCT FROM p.adm2_merge_key
        AND e.period = CASE WHEN p.month BETWEEN 1 AND 12 THEN p.year::BIGINT * 12 + p.month END
), usable_panel AS (
    SELECT * FROM panel
    WHERE adm2_merge_key IS NOT NULL AND year BETWEEN 2006 AND 2022 AND month BETWEEN 1 AND 12
        AND deaths >= 0 AND population > 0 AND isfinite(population)
), unit_months AS (
    SELECT u.*,
        greatest(max(e.peak_knots) FILTER (delay = 0), 0) AS peak_knots,
        count(*) FILTER (e.peak_knots >= 34 AND delay = 0)::INT AS exposed_lag0,
        count(*) FILTER (e.peak_knots >= 34 AND delay = 1)::INT AS exposed_lag1,
        count(*) FILTER (e.peak_knots >= 34 AND delay = 2)::INT AS exposed_lag2,
        count(*) FILTER (e.peak_knots >= 34 AND delay = 3)::INT AS exposed_lag3
    FROM (
        SELECT adm2_merge_key, year, month,
            sum(deaths)::BIGINT AS deaths, sum(population) AS population
        FROM usable_panel GROUP BY ALL
    ) u LEFT JOIN wind_echoes e
        ON e.adm2_merge_key = u.adm2_merge_key AND e.period = u.year * 12 + u.month
    GROUP BY u.adm2_merge_key, u.year, u.month, u.deaths, u.population
), readings AS (
    SELECT id_2, name_2, file_year, if(isnan(t2m), NULL, t2m) AS t2m,
        CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_cast(date AS DATE) END AS day,
        year(day)::INT AS year, month(day)::INT AS month
    FROM daily_temperature
), file_months AS (
    SELECT file_year, id_2, year, month, count(t2m) AS reading_count, avg(t2m) AS mean_temp_c
    FROM readings WHERE file_year BETWEEN 2006 AND 2022 GROUP BY ALL
), named_file_months AS (
    SELECT m.* EXCLUDE (reading_count), n.name_2 AS adm2_merge_key
    FROM file_months m
    LEFT JOIN (SELECT DISTINCT id_2, name_2 FROM daily_temperature WHERE file_year = 2006) n
        ON n.id_2 IS NOT DISTINCT FROM m.id_2
), unit_temperatures AS (
    SELECT adm2_merge_key, year, month, avg(mean_temp_c) AS mean_temp_c
    FROM named_file_months GROUP BY adm2_merge_key, year, month
)"""

YEARLY_SUMS_SQL = """coalesce(sum(deaths), 0)::BIGINT AS total_deaths,
    coalesce(sum(population) FILTER (month = 7), 0) AS mid_year_population"""

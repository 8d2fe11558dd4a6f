"""Population exposure to storms."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from aftergale.functions.dates import in_years
from aftergale.functions.wind import classify_bands
from aftergale.operators.exposure import CATEGORY, KNOTS
from aftergale.operators.naming import Gazetteer, totals_by_unit
from aftergale.study import MID_YEAR_MONTH, STUDY_YEARS, UNIT


def population_exposed(
    deaths: DataFrame,
    gazetteer: Gazetteer,
    exposure: DataFrame,
    years: range = STUDY_YEARS,
) -> DataFrame:
    """Return the unit count, mid-year population and its share by year and peak wind category."""
    mid_year = deaths.filter(in_years("year", years) & (col("month") == MID_YEAR_MONTH))
    unit_populations = totals_by_unit(mid_year, gazetteer, ["year"]).filter(
        col("population") > 0
    )
    peak_winds = exposure.groupBy(UNIT, "year").agg(F.max(KNOTS).alias(KNOTS))
    category_totals = (
        unit_populations.join(peak_winds, [UNIT, "year"], "left")
        .groupBy("year", classify_bands(KNOTS).alias(CATEGORY))
        .agg(count("*").alias("unit_count"), F.sum("population").alias("population"))
    )
    total_population = F.sum("population").over(Window.partitionBy("year"))
    return category_totals.withColumn(
        "population_share", col("population") / total_population
    )

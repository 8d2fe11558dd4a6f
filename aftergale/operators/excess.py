"""Model-free comparisons of post-storm mortality with baseline mortality.

``panel`` is always a ``unit_month_panel``. It has one row per unit and month, so the window
partitions here stay small however skewed the underlying records are.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    floor,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from aftergale.functions.aggregates import total
from aftergale.functions.columns import explode_range, flag
from aftergale.functions.dates import month_index
from aftergale.functions.rates import rate_per, rate_ratio
from aftergale.functions.wind import classify_bands
from aftergale.operators.exposure import (
    CATEGORY,
    KNOTS,
    TIME,
    monthly_exposure,
    window_flag,
    window_label,
)
from aftergale.operators.naming import Gazetteer, named_totals
from aftergale.operators.panels import (
    PANEL_LAGS,
    exposed_within,
    is_unexposed,
    with_exposure_windows,
)
from aftergale.operators.temperature import TEMPERATURE
from aftergale.operators.validation import filter_valid_deaths
from aftergale.study import (
    CATEGORY_LIMITS,
    STORM_KNOTS,
    STUDY_YEARS,
    UNIT,
    UNIT_MONTH_KEYS,
    WINDOW_SPANS,
)

CONTRAST_COLUMNS = (
    "exposed_deaths",
    "exposed_person_months",
    "unexposed_deaths",
    "unexposed_person_months",
)


def window_contrast(span: int, exposed: Column) -> Column:
    """Aggregate exposed and unexposed deaths and person-months into a struct labelled by window."""
    sums = [
        total(measure, condition)
        for condition, measure in product((exposed, ~exposed), ("deaths", "population"))
    ]
    return struct(
        lit(window_label(span)).alias("exposure_window"),
        *(
            value.alias(name)
            for name, value in zip(CONTRAST_COLUMNS, sums, strict=True)
        ),
    )


def exposure_rate_ratios(
    deaths: DataFrame,
    gazetteer: Gazetteer,
    exposure: DataFrame,
    years: range = STUDY_YEARS,
) -> DataFrame:
    """Compute the main panel's crude exposed-to-unexposed death rate ratio by sex and window."""
    totals = named_totals(
        filter_valid_deaths(deaths, years), gazetteer, ("year", "month", "sex")
    )
    flagged = with_exposure_windows(
        totals.filter(isnotnull(UNIT)), monthly_exposure(exposure)
    )
    contrasts = [
        window_contrast(span, col(window_flag(span)) == 1) for span in WINDOW_SPANS
    ]
    return (
        flagged.groupBy("sex")
        .agg(array(*contrasts).alias("contrasts"))
        .select("sex", inline("contrasts"))
        .withColumn("rate_ratio", rate_ratio(*CONTRAST_COLUMNS))
    )


def _seasonal_expectation(is_control: Column) -> Column:
    """Return expected deaths at the rate of control rows for the same unit and calendar month."""
    season_window = Window.partitionBy(UNIT, "month")
    control_deaths, control_population = (
        F.sum(when(is_control, col(measure))).over(season_window)
        for measure in ("deaths", "population")
    )
    return col("population") * control_deaths / control_population


def excess_deaths(panel: DataFrame) -> DataFrame:
    """Compute excess deaths in each exposed month and the next, relative to unexposed months."""
    with_expected = panel.withColumns(
        {
            "control_months": count_if(is_unexposed()).over(
                Window.partitionBy(UNIT, "month")
            ),
            "expected_deaths": _seasonal_expectation(is_unexposed()),
        }
    )
    excess = (col("deaths") - col("expected_deaths")).alias("excess_deaths")
    return with_expected.filter(exposed_within(1)).select(
        *UNIT_MONTH_KEYS, "deaths", "control_months", "expected_deaths", excess
    )


def storm_excess_deaths(panel: DataFrame, exposure: DataFrame) -> DataFrame:
    """Attribute each unit-month of ``excess_deaths`` to one storm and aggregate by storm.

    A storm in the same month takes precedence over one in the previous month. Ties are broken by
    highest wind speed, then earliest time, then smallest id.
    """
    candidates = exposure.filter(col(KNOTS) >= STORM_KNOTS).withColumn(
        "delay", explode_range(0, 1)
    )
    precedence = struct("delay", -col(KNOTS), TIME, isnull("storm_id"), "storm_id")
    selected_storms = candidates.groupBy(
        UNIT, (month_index() + col("delay")).alias("index")
    ).agg(F.min(precedence)["storm_id"].alias("storm_id"))
    estimates = excess_deaths(panel).filter(isnotnull("expected_deaths"))
    attributed = estimates.withColumn("index", month_index()).join(
        selected_storms, [UNIT, "index"]
    )
    return attributed.groupBy("storm_id").agg(
        count("*").alias("unit_months"),
        *(
            F.sum(name).alias(name)
            for name in ("deaths", "expected_deaths", "excess_deaths")
        ),
    )


def event_time_profile(panel: DataFrame, max_offset: int = 3) -> DataFrame:
    """Compare observed and baseline deaths up to ``max_offset`` months either side of exposure."""
    event = struct(
        month_index().alias("event_index"), classify_bands("peak_knots").alias(CATEGORY)
    )
    event_window = (
        Window.partitionBy(UNIT)
        .orderBy(month_index())
        .rangeBetween(-max_offset, max_offset)
    )
    with_events = panel.withColumns(
        {
            "usual_deaths": _seasonal_expectation(lit(True)),
            "events": collect_list(when(exposed_within(0), event)).over(event_window),
        }
    )
    offset = (month_index() - col("event_index")).cast("int").alias("month_offset")
    return (
        with_events.select("year", "month", "deaths", "usual_deaths", inline("events"))
        .groupBy(CATEGORY, offset)
        .agg(
            count("*").alias("pair_count"),
            F.sum("deaths").alias("deaths"),
            F.sum("usual_deaths").alias("usual_deaths"),
        )
        .withColumn("death_ratio", try_divide("deaths", "usual_deaths"))
    )


def definition_sensitivity(
    panel: DataFrame,
    thresholds: Sequence[int] = CATEGORY_LIMITS,
    spans: Sequence[int] = PANEL_LAGS,
) -> DataFrame:
    """Compute the Mantel-Haenszel rate ratio for each exposure definition.

    Rows are stratified by unit and calendar month. Each row has one flag per definition, so all
    definitions are evaluated in a single pass.
    """
    definitions = list(product(thresholds, spans))
    flags = array(*(exposed_within(span, knots) for knots, span in definitions))
    exploded = panel.select("*", posexplode(flags).alias("definition", "exposed"))
    exposed = col("exposed")
    strata = exploded.groupBy("definition", UNIT, "month").agg(
        count_if(exposed).alias("months"),
        total("deaths", exposed).alias("deaths_exposed"),
        total("deaths", ~exposed).alias("deaths_unexposed"),
        (total("population", exposed) / F.sum("population")).alias("share_exposed"),
        (total("population", ~exposed) / F.sum("population")).alias("share_unexposed"),
    )
    ratios = strata.groupBy("definition").agg(
        F.sum("months").alias("exposed_months"),
        F.sum("deaths_exposed").alias("exposed_deaths"),
        try_divide(
            F.sum(col("deaths_exposed") * col("share_unexposed")),
            F.sum(col("deaths_unexposed") * col("share_exposed")),
        ).alias("rate_ratio"),
    )
    definition_params = lit([list(definition) for definition in definitions])[col("id")]
    labels = panel.sparkSession.range(len(definitions), numPartitions=1).select(
        col("id").alias("definition"),
        definition_params[0].alias("threshold_knots"),
        definition_params[1].alias("lag_months"),
    )
    labelled_ratios = labels.join(ratios, "definition", "left").drop("definition")
    return labelled_ratios.fillna(0, ["exposed_months", "exposed_deaths"])


def heat_and_wind_mortality(panel: DataFrame, temperatures: DataFrame) -> DataFrame:
    """Compute death rates by one-degree monthly temperature band and recent exposure.

    Temperatures are rounded before they are floored, so that floating-point error does not put a
    mean of exactly 25 degrees in the band below.
    """
    band = floor(F.round(TEMPERATURE, 6)).try_cast("int").alias("temp_band")
    return (
        panel.join(temperatures, list(UNIT_MONTH_KEYS), "left")
        .groupBy(band, flag(exposed_within(1)).alias("exposed"))
        .agg(
            count("*").alias("unit_months"),
            F.sum("deaths").alias("deaths"),
            F.sum("population").alias("person_months"),
        )
        .withColumn("death_rate", rate_per("deaths", "person_months"))
    )

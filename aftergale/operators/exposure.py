"""Derive each unit's monthly exposure and its lags from wind records.

Lags have two bases. ``"rows"`` counts only months that have a wind record, regardless of gaps, so
a January storm can flag July; this is how the study's main panel is defined.
``"calendar"`` counts calendar months.

Every window here runs over monthly aggregates, so a unit has at most twelve rows per year.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    isnotnull,
    lit,
    when,
)

from aftergale.functions.aggregates import distinct_count, strict_aggregate
from aftergale.functions.columns import (
    ColumnOrName,
    explode_range,
    flag,
    membership_flag,
)
from aftergale.functions.dates import (
    date_parts,
    month_index,
    month_indexes,
    month_parts,
    month_start,
    utc_time,
)
from aftergale.functions.missing import nan_to_null
from aftergale.functions.wind import classify_bands, convert_units
from aftergale.operators.joins import KeyCountsProvider
from aftergale.operators.lookups import attach_attributes
from aftergale.operators.tables import (
    repartition_for_fanout,
    filter_years,
    union_by_name,
)
from aftergale.study import (
    EXPOSED_CATEGORIES,
    LAGS,
    NAME,
    STORM_KNOTS,
    STUDY_YEARS,
    UNIT,
    UNIT_MONTH_KEYS,
    WINDOW_SPANS,
)

LagBasis = Literal["rows", "calendar"]

TIME = "date_time_max_wind"
KNOTS = "vmax_sust_knots"
CATEGORY = "cyclone_category"
EXPOSED = "cyclone_exposure"


def window_label(span: int) -> str:
    """Return the report label for a lookback window of ``span`` months."""
    return f"{span}month"


def window_flag(span: int) -> str:
    """Return the name of the exposure flag column for a lookback window of ``span`` months."""
    return f"{EXPOSED}_{window_label(span)}"


def classify_winds(winds: DataFrame, years: range = STUDY_YEARS) -> DataFrame:
    """Filter records to ``years`` and add wind speed in knots, category and date parts."""
    knots = convert_units("vmax_sust")
    timestamp = utc_time(winds.schema[TIME])
    return filter_years(winds, TIME, years).withColumns(
        {
            TIME: timestamp,
            "vmax_sust": nan_to_null("vmax_sust"),
            KNOTS: knots,
            CATEGORY: classify_bands(knots),
            **date_parts(timestamp),
        }
    )


def clean_exposure(
    winds: DataFrame,
    boundaries: DataFrame,
    years: range = STUDY_YEARS,
    loads: KeyCountsProvider | None = None,
) -> DataFrame:
    """Classify batch or streaming wind records and key them by boundary name."""
    on = {"adm2_id": "shape_id"}
    columns = {NAME: "shape_name"}
    with_names = attach_attributes(
        classify_winds(winds, years), boundaries, on, columns, loads
    )
    return with_names.withColumn(UNIT, col(NAME))


def monthly_exposure(
    exposure: DataFrame,
    keys: Sequence[str] = UNIT_MONTH_KEYS,
    category_col: str = CATEGORY,
    exposed_categories: Sequence[str] = EXPOSED_CATEGORIES,
    intensity_col: str = KNOTS,
    event_id_col: str = "storm_id",
) -> DataFrame:
    """Compute the exposure flag, peak wind speed and storm count for each recorded unit-month.

    The peak is null if any wind speed is missing. The count includes storms of any strength and
    treats a null id as one distinct storm.
    """
    return exposure.groupBy(*keys).agg(
        F.max(membership_flag(category_col, exposed_categories)).alias(EXPOSED),
        strict_aggregate(F.max, intensity_col).alias("max_wind_knots"),
        distinct_count(event_id_col).alias("storm_count"),
    )


def exposed_months(exposure: DataFrame) -> DataFrame:
    """Return unit-months with storm-strength wind and their top known speed as ``peak_knots``."""
    storm_winds = exposure.filter(col(KNOTS) >= STORM_KNOTS)
    return storm_winds.groupBy(*UNIT_MONTH_KEYS).agg(F.max(KNOTS).alias("peak_knots"))


def lookback_window(
    min_lag: int, max_lag: int, basis: LagBasis, unit_col: str = UNIT
) -> WindowSpec:
    """Return a per-unit window covering ``min_lag`` to ``max_lag`` months before each row."""
    unit_window = Window.partitionBy(unit_col).orderBy(month_index())
    if basis == "rows":
        return unit_window.rowsBetween(-max_lag, -min_lag)
    if basis == "calendar":
        return unit_window.rangeBetween(-max_lag, -min_lag)
    raise ValueError(f"basis must be 'rows' or 'calendar', not {basis!r}")


def lagged(
    value: ColumnOrName, lag: int, basis: LagBasis, unit_col: str = UNIT
) -> Column:
    """Return the unit's value from ``lag`` months earlier, or null if there is no such row."""
    return F.max(value).over(lookback_window(lag, lag, basis, unit_col))


def exposure_lags(
    monthly: DataFrame,
    unit_col: str = UNIT,
    exposed_col: str = EXPOSED,
    lags: Sequence[int] = LAGS,
    default: int | None = 0,
    basis: LagBasis = "rows",
) -> DataFrame:
    """Add a lagged exposure flag ``cyclone_lag<n>`` per lag, filling nulls with ``default``."""
    return monthly.withColumns(
        {
            f"cyclone_lag{lag}": coalesce(
                lagged(exposed_col, lag, basis, unit_col), lit(default)
            )
            for lag in lags
        }
    )


def trailing_exposure(
    monthly: DataFrame,
    unit_col: str = UNIT,
    exposed_col: str = EXPOSED,
    spans: Sequence[int] = WINDOW_SPANS,
    basis: LagBasis = "rows",
) -> DataFrame:
    """Add ``cyclone_exposure_<n>month`` per span: 1 if exposed this month or in the previous n."""
    return monthly.withColumns(
        {
            window_flag(span): F.max(exposed_col).over(
                lookback_window(0, span, basis, unit_col)
            )
            for span in spans
        }
    )


def exposure_windows(monthly: DataFrame, basis: LagBasis = "rows") -> DataFrame:
    """Replace the same-month flag of ``monthly_exposure`` with the panel's trailing flags.

    On the calendar basis the months after an exposure get a row even without a wind record.
    """
    if basis == "calendar":
        monthly = _with_post_exposure_months(monthly, max(WINDOW_SPANS))
    measures = [
        name for name in monthly.columns if name not in (*UNIT_MONTH_KEYS, EXPOSED)
    ]
    flagged = trailing_exposure(monthly, basis=basis)
    return flagged.select(*UNIT_MONTH_KEYS, *map(window_flag, WINDOW_SPANS), *measures)


def _with_post_exposure_months(monthly: DataFrame, span: int) -> DataFrame:
    index = month_index()
    expanded = (
        monthly.repartition(UNIT)
        .withColumn("_index", explode_range(index, index + col(EXPOSED) * span))
        .withColumn("_recorded", col("_index") == index)
        .withColumns(month_parts("_index"))
    )
    measures = [
        F.max(when(col("_recorded"), col(name))).alias(name)
        for name in monthly.columns
        if name not in UNIT_MONTH_KEYS
    ]
    return expanded.groupBy(*UNIT_MONTH_KEYS).agg(*measures).fillna(0, [EXPOSED])


def exposure_grid(
    exposure: DataFrame, boundaries: DataFrame, years: range = STUDY_YEARS
) -> DataFrame:
    """Build a dense ``cyclone_exposure`` grid of every named boundary and month in ``years``."""
    storm_months = exposure.filter(col(KNOTS) >= STORM_KNOTS).select(
        UNIT, month_index().alias("index")
    )
    units = (
        union_by_name(storm_months, boundaries.select(col("shape_name").alias(UNIT)))
        .filter(isnotnull(UNIT))
        .groupBy(UNIT)
        .agg(collect_set("index").alias("hits"))
    )
    months = month_indexes(years)
    grid = repartition_for_fanout(units, UNIT).withColumn(
        "index", explode_range(months[0], months[-1])
    )
    exposed = flag(array_contains("hits", col("index")))
    return grid.withColumns({**month_parts("index"), EXPOSED: exposed}).drop(
        "hits", "index"
    )


def exposure_episodes(
    exposure: DataFrame, max_gap: int = max(WINDOW_SPANS)
) -> DataFrame:
    """Group each unit's exposed months into episodes, splitting at gaps over ``max_gap`` months."""
    months = exposed_months(exposure).withColumn("index", month_index())
    unit_window = Window.partitionBy(UNIT).orderBy("index")
    is_new_episode = flag(col("index") - F.lag("index").over(unit_window) > max_gap)
    with_episode_ids = months.withColumn("breaks", is_new_episode).withColumn(
        "episode", F.sum("breaks").over(unit_window)
    )
    episodes = with_episode_ids.groupBy(UNIT, "episode").agg(
        month_start(F.min("index")).alias("first_month"),
        month_start(F.max("index")).alias("last_month"),
        count("*").alias("exposed_months"),
        F.max("peak_knots").alias("peak_knots"),
    )
    return episodes.drop("episode")

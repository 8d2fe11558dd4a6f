"""Build and write the main panel from raw death and wind files in a single job."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, isnotnull, lit, nullif, when

from aftergale.functions.columns import exact_column
from aftergale.operators.exposure import clean_exposure
from aftergale.operators.naming import clean_outcome, named_totals
from aftergale.operators.panels import exposure_outcome_panel
from aftergale.plans import cleaning, merging
from aftergale.plans.context import Results, Study, run_concurrently
from aftergale.plans.ingest import ingest_winds, validate_file_statuses
from aftergale.sources import schemas
from aftergale.sources.cells import cast_text
from aftergale.sources.csv_files import get_csv_statuses
from aftergale.sources.rds import (
    ingest_rds_all_columns,
    expand_extra_columns,
    get_unreadable_columns,
)
from aftergale.study import CODE, NAME


def build_panel_from_files(
    death_files: DataFrame, wind_files: DataFrame, study: Study, results: Results
) -> DataFrame:
    """Overwrite the cleaned deaths, cleaned winds and panel together, using ``study``'s lookups.

    Extra columns in the death files are preserved in the stored output, with lists encoded as JSON;
    those without one value per row are reported. The returned DataFrame replaces them with fixed
    columns: ``provisional``, ``compiled`` and ``further_columns``, which lists each row's non-null
    extra columns. Raises ``InputError`` before changing any result if a source has no readable file.
    """
    decoded = ingest_rds_all_columns(death_files, schemas.DEATH_FILE)
    validate_file_statuses(decoded.statuses, "death", results)
    results.report("unreadable_death_columns", get_unreadable_columns(decoded.statuses))
    deaths, extra_columns = expand_extra_columns(
        decoded, reserved=(*schemas.MERGED_PANEL.names, CODE)
    )
    validate_file_statuses(
        get_csv_statuses(wind_files, schemas.WIND_FILE), "wind", results
    )
    winds = clean_exposure(
        ingest_winds(wind_files, results), study.boundaries, study.years
    )

    with results.together() as staging:
        cleaned = run_concurrently(
            study.spark,
            lambda: staging.store_csv(cleaning.EXPOSURE, winds),
            lambda: staging.store_csv(
                cleaning.OUTCOME, clean_outcome(deaths, study.gazetteer)
            ),
        )
        panel = exposure_outcome_panel(
            *cleaned, loads=lambda: named_totals(deaths, study.gazetteer)
        )
        staging.store_csv(merging.PANEL, panel)
    return _with_fixed_columns(
        results.read_csv(merging.PANEL, panel.schema), extra_columns
    )


def _with_fixed_columns(panel: DataFrame, extra_columns: dict[str, str]) -> DataFrame:
    first_column_by_name = {
        name: exact_column(column) for column, name in reversed(extra_columns.items())
    }
    metadata_columns = [
        cast_text(
            first_column_by_name.get(name, lit(None)).cast("string"), data_type
        ).alias(name)
        for name, data_type in (
            (field.name, field.dataType) for field in schemas.DEATH_FILE_METADATA
        )
    ]
    non_null_names = (
        when(isnotnull(exact_column(column)), name)
        for column, name in extra_columns.items()
    )
    joined_names = concat_ws(",", *non_null_names)
    extra_names = nullif(joined_names, lit("")).alias("further_columns")
    fixed_columns = [name for name in panel.columns if name not in extra_columns]
    name_index = fixed_columns.index(NAME)
    return panel.select(
        *fixed_columns[:name_index],
        *metadata_columns,
        extra_names,
        *fixed_columns[name_index:]
    )

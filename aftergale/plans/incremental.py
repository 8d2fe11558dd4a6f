"""Incrementally updated tables that ingest new deliveries without a full rebuild.

Each delivery rewrites only the year and unit-bucket partitions it can affect, and is committed
atomically with a receipt for its rows. Replaying all deliveries therefore resumes from the first
incomplete one, merges newly arrived rows, and rejects any other change.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnull, struct, to_json, xxhash64

from aftergale.functions.dates import year_start
from aftergale.operators.exposure import EXPOSED, clean_exposure, monthly_exposure
from aftergale.operators.joins import fits_broadcast, join_on_keys
from aftergale.operators.panels import (
    merge_sex_sums,
    sex_panel_from_sums,
    sex_sums,
    with_exposure_windows,
)
from aftergale.operators.tables import union_by_name
from aftergale.operators.temperature import SERIES, monthly_mean, filter_file_years
from aftergale.operators.validation import latest_reports
from aftergale.plans.context import Results, Study, run_concurrently
from aftergale.sources.tables import Tables
from aftergale.storage.deliveries import find_new_records
from aftergale.storage.scratch import stage
from aftergale.storage.versioned import Change, VersionedTable
from aftergale.study import REPORT_KEYS, UNIT, UNIT_MONTH_KEYS

# The input tables are replayed as three deliveries: received before, during and after this year.
CUT_OFF_YEAR = 2022

_CURRENT_DEATHS_SCHEMA = """adm2 string, office_id bigint, year int, month int, sex string,
    age_group string, deaths bigint, population double, received_at timestamp_ntz"""
_FILE_TEMPERATURES_SCHEMA = """file_year int, id_2 string, year int, month int,
    reading_count bigint, mean_temp_c double"""
_RECORDED_MONTHS_SCHEMA = (
    "adm2_merge_key string, year int, month int, cyclone_exposure int"
)
_SEX_SUMS_SCHEMA = """adm2_merge_key string, year int, month int, sex string, cyclone_exposure_1month int,
    deaths bigint, population_sum double, row_count bigint"""


def split_deliveries_at_year(
    records: DataFrame, year: int = CUT_OFF_YEAR
) -> dict[str, DataFrame]:
    """Split records by ``received_at`` into before (including null), during and after ``year``."""
    received_at = col("received_at")
    start = year_start(year)
    end = year_start(year + 1)
    return {
        f"before {year}": records.filter(isnull(received_at) | (received_at < start)),
        f"during {year}": records.filter((received_at >= start) & (received_at < end)),
        f"after {year}": records.filter(received_at >= end),
    }


def upsert_death_reports(
    results: Results, deliveries: Mapping[str, DataFrame]
) -> DataFrame:
    """Upsert named deliveries, keeping the latest report per key, and return the updated table."""
    path = results.path("current_death_counts")
    table = VersionedTable(results.spark, path, _CURRENT_DEATHS_SCHEMA, unit="adm2")
    for name, reports in deliveries.items():
        if new_records := find_new_records(table, name, reports):
            table.merge(
                *new_records.tables, REPORT_KEYS, latest_reports, new_records.change
            )
    return table.read()


def load_temperature_years(
    results: Results, daily: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Overwrite the monthly means for the given file years and return the full table."""
    path = results.path("temperature_by_file")
    table = VersionedTable(
        results.spark, path, _FILE_TEMPERATURES_SCHEMA, year=col("file_year")
    )
    table.replace(
        monthly_mean(filter_file_years(daily, years), ("file_year", SERIES)), years
    )
    return table.read()


class IncrementalSexPanel:
    """The sex-stratified panel, stored with the sums and exposure history needed for merges.

    ``study`` provides the lookups, years and initial records. Raises ``InputError`` if the stored
    panel was built with different lookups, years or ``cut_off``.
    """

    def __init__(self, study: Study, results: Results, cut_off: int = CUT_OFF_YEAR):
        self._study, self._cut_off = study, cut_off
        lookups = study.gazetteer.names, study.boundaries.select(
            "shape_id", "shape_name"
        )
        definition = {
            "study years": f"{study.years[0]}-{study.years[-1]}",
            "cut-off dates": str(cut_off),
            "lookups": " ".join(map(_content_hash, lookups)),
        }
        panel_dir = results.path("refreshed_sex_panel")
        self._months, self._cells = (
            VersionedTable(
                results.spark,
                f"{panel_dir}/{name}",
                schema,
                UNIT,
                definition=definition,
            )
            for name, schema in (
                ("recorded_months", _RECORDED_MONTHS_SCHEMA),
                ("cells", _SEX_SUMS_SCHEMA),
            )
        )

    def merge_input(self) -> None:
        """Merge any unprocessed records from the study's input tables, in arrival order."""
        wind_deliveries = split_deliveries_at_year(self._study.winds, self._cut_off)
        for name, deaths in split_deliveries_at_year(
            self._study.deaths, self._cut_off
        ).items():
            self.merge(name, deaths, wind_deliveries[name])

    def read(self) -> DataFrame:
        """Return the panel for all fully merged deliveries."""
        return sex_panel_from_sums(self._cells.read())

    def merge(self, name: str, deaths: DataFrame, winds: DataFrame) -> None:
        """Merge the unprocessed rows of a delivery of raw death reports and wind records.

        The exposure history is updated first. That step is idempotent and is not visible to panel
        readers until the cells are also committed.
        """
        new_records = find_new_records(self._cells, name, deaths, winds)
        if not new_records:
            return
        deaths, winds = new_records.tables
        gazetteer = self._study.gazetteer
        if not fits_broadcast(gazetteer.names):
            gazetteer = replace(gazetteer, codes=deaths.select("adm2").distinct)
        new_months, new_sums = run_concurrently(
            deaths.sparkSession,
            lambda: self._record_months(winds),
            lambda: stage(sex_sums(deaths, gazetteer)),
        )
        self._merge_cells(new_months, new_sums, new_records.change)

    def _record_months(self, winds: DataFrame) -> DataFrame:
        """Merge the unit-months of new wind records into the exposure history and return them."""
        exposure = clean_exposure(winds, self._study.boundaries, self._study.years)
        new_months = stage(monthly_exposure(exposure).select(*UNIT_MONTH_KEYS, EXPOSED))
        partitions = self._months.partitions_touched_by(new_months)
        grouped = union_by_name(self._months.read(partitions), new_months).groupBy(
            *UNIT_MONTH_KEYS
        )
        self._months.replace(grouped.agg(F.max(EXPOSED).alias(EXPOSED)), partitions)
        return new_months

    def _merge_cells(
        self, new_months: DataFrame, new_sums: DataFrame, change: Change
    ) -> None:
        # A late wind record affects the unit's next recorded month, which may be in any later year.
        partitions = self._cells.partitions_touched_by(new_sums)
        partitions |= self._cells.histories_of(new_months, onwards=True)
        incoming = union_by_name(new_months, new_sums)
        units = stage(incoming.select(UNIT).distinct())
        if fits_broadcast(units):
            units = broadcast(units)
        stored_cells = self._cells.read(partitions)
        stored_months = self._months.read(self._months.histories_of(incoming))
        affected, history = (
            join_on_keys(df, units, [UNIT], "left_semi")
            for df in (stored_cells, stored_months)
        )
        merged = (
            merge_sex_sums(union_by_name(affected, new_sums))
            if partitions
            else new_sums
        )
        recomputed = with_exposure_windows(merged, history)
        unaffected = join_on_keys(stored_cells, units, [UNIT], "left_anti")
        self._cells.replace(union_by_name(unaffected, recomputed), partitions, change)


def apply_delivery(
    study: Study, results: Results, name: str, delivery: Tables
) -> DataFrame:
    """Merge late-arriving records into the current deaths table and the panel; return the panel.

    Both tables are first backfilled with any missing study input records, so neither can end up
    containing only the delivery.
    """
    delivery.require("death_counts", "storm_winds")
    panel = IncrementalSexPanel(study, results)
    label = f"delivery {name}"
    panel.merge_input()
    upsert_death_reports(
        results, split_deliveries_at_year(study.deaths) | {label: delivery.deaths}
    )
    panel.merge(label, delivery.deaths, delivery.winds)
    return panel.read()


def _content_hash(df: DataFrame) -> str:
    """Return a hash of the rows that is independent of row order and file layout."""
    row_hash = xxhash64(to_json(struct(*df.columns)))
    return str(df.agg(F.sum(row_hash.cast("decimal(38, 0)"))).first()[0])

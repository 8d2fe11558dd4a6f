"""Job context: input tables, study years and the output directory."""

import logging
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import replace
from functools import cached_property
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aftergale.operators.exposure import classify_winds, clean_exposure
from aftergale.operators.naming import (
    Gazetteer,
    clean_outcome,
    code_totals,
    with_summary_names,
    named_totals,
)
from aftergale.operators.panels import with_names_and_measurements, unit_month_panel
from aftergale.operators.sizing import estimate_source_bytes
from aftergale.operators.temperature import monthly_covariate, unit_temperatures
from aftergale.sources.csv_tables import create_csv, read_stored_csv
from aftergale.sources.tables import Tables
from aftergale.storage.publishing import (
    Release,
    recover_interrupted_releases,
    publishing,
    releasing,
)
from aftergale.storage.scratch import resolve_output_folder, stage
from aftergale.study import STUDY_YEARS

logger = logging.getLogger(__name__)

Result = TypeVar("Result")

CHECKS = "checks"
# Compressed input of this size expands to roughly 200 MB of CSV.
GZIP_FROM_BYTES = 10 * 1024**2


class Study(Tables):
    """Input tables, plus derived DataFrames that jobs share without writing them as results."""

    def __init__(self, spark: SparkSession, folder: str, years: range = STUDY_YEARS):
        super().__init__(spark, folder)
        self.years = years

    def classified_winds(self) -> DataFrame:
        """Return wind records for the study years with knots, category and date parts."""
        return classify_winds(self.winds, self.years)

    def exposure(self) -> DataFrame:
        """Return the classified wind records with unit names."""
        return clean_exposure(self.winds, self.boundaries, self.years)

    def outcome(self) -> DataFrame:
        """Return all death records with unit names, for jobs that need row-level data."""
        return clean_outcome(
            self.deaths, self.death_gazetteer, lambda: self.death_codes
        )

    def measured_outcome(self, measurements: DataFrame) -> DataFrame:
        """Return ``outcome`` joined to unit-month ``measurements``, using at most one shuffle."""
        return with_names_and_measurements(
            self.deaths, self.death_gazetteer, measurements, lambda: self.death_codes
        )

    @cached_property
    def death_gazetteer(self) -> Gazetteer:
        """The gazetteer scoped to this study's ``deaths``. Use the full one for later records."""
        return replace(self.gazetteer, codes=lambda: self.death_codes)

    @cached_property
    def death_codes(self) -> DataFrame:
        """Death and row counts per code, used to find distinct codes and hot keys in one pass."""
        return stage(code_totals(self.deaths))

    def outcome_loads(self) -> DataFrame:
        """Return the ``outcome`` row counts for each unit."""
        return with_summary_names(self.death_codes, self.death_gazetteer)

    def code_totals(self) -> DataFrame:
        """Return deaths per code with unit names, for jobs that only need totals or names."""
        return named_totals(self.deaths, self.gazetteer)

    def unit_months(self) -> DataFrame:
        """Return the unit-month panel used as input to estimates and models."""
        return unit_month_panel(
            self.deaths, self.death_gazetteer, self.exposure(), self.years
        )

    def unit_temperatures(self) -> DataFrame:
        """Return the mean temperature for each named unit-month."""
        return unit_temperatures(monthly_covariate(self.daily_temperature, self.years))


class Results:
    """A job's output directory. Defaults to a new directory on shared storage."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = resolve_output_folder(spark, folder)

    def path(self, name: str) -> str:
        """Return the output path for a result."""
        return f"{self.folder}/{name}"

    def store(self, name: str, df: DataFrame, by: str | None = None) -> DataFrame:
        """Overwrite a Parquet result, optionally partitioned on ``by``, and read it back."""
        logger.info("writing %s", self.path(name))
        with self._draft(name) as staging_path:
            df.write.parquet(staging_path, partitionBy=by)
        return self.read(name, df.schema)

    def store_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a CSV result and read it back. Data tables with large inputs are gzipped."""
        is_data_table = not name.startswith(f"{CHECKS}/")
        return self.export_csv(
            name,
            df,
            gzip=is_data_table and estimate_source_bytes(df) >= GZIP_FROM_BYTES,
        )

    def export_csv(self, name: str, df: DataFrame, gzip: bool = False) -> DataFrame:
        """Like ``store_csv``, but with explicit compression for tools that need a fixed format."""
        logger.info("writing %s", self.path(name))
        with self._draft(name) as staging_path:
            create_csv(df, staging_path, gzip)
        return self.read_csv(name, df.schema)

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read a previously written Parquet result."""
        return self.spark.read.schema(schema).parquet(self.path(name))

    def read_csv(self, name: str, schema: StructType) -> DataFrame:
        """Read a previously written CSV result."""
        return read_stored_csv(self.spark, self.path(name), schema)

    def report(self, name: str, findings: DataFrame) -> DataFrame:
        """Write a data quality report for manual review. Findings never fail the job."""
        return self.store_csv(f"{CHECKS}/{name}", findings)

    @contextmanager
    def together(self) -> Iterator["Results"]:
        """Stage all writes in the block and publish them only if the whole block succeeds.

        Reads within the block see the staged data. The files are moved on exit, so any DataFrame
        needed afterwards must be read again.
        """
        with releasing(self.spark, self.folder) as release:
            yield _PendingResults(self, release)

    def recover(self) -> list[str]:
        """Finish publishing releases interrupted by killed jobs and return the recovered paths."""
        folders = self.folder, self.path(CHECKS)
        return [
            path
            for folder in folders
            for path in recover_interrupted_releases(self.spark, folder)
        ]

    def _draft(self, name: str) -> AbstractContextManager[str]:
        return publishing(self.spark, self.path(name))


class _PendingResults(Results):
    """A view of the output directory that includes the staged writes of a pending release."""

    def __init__(self, results: Results, release: Release):
        super().__init__(results.spark, results.folder)
        self._release = release

    def path(self, name: str) -> str:
        return self._release.drafts.get(super().path(name), super().path(name))

    def together(self) -> AbstractContextManager[Results]:
        return nullcontext(self)

    def _draft(self, name: str) -> AbstractContextManager[str]:
        return nullcontext(self._release.draft(super().path(name)))


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently so small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

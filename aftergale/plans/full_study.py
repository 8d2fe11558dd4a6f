"""Resumable pipeline that runs the full study, from the input tables to every stored result.

Each job writes a completion marker once its output is complete. The marker records the input
fingerprint, the study years and the output size. Output is reused only if all three still match.
"""

import json
import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from aftergale.operators.tables import literal_table
from aftergale.plans import cleaning, figures, merging
from aftergale.plans.context import Results, Study, run_concurrently
from aftergale.sources.files import fingerprint_files
from aftergale.sources.yearly import require_years
from aftergale.storage import filesystem
from aftergale.storage.scratch import releasing_shuffles

logger = logging.getLogger(__name__)

INPUTS = (*cleaning.INPUTS, "daily_temperature")

Job = Callable[[], DataFrame]


def run_study(study: Study, results: Results) -> DataFrame:
    """Run incomplete or stale jobs and return every job's ``row_count`` and ``location``."""
    study.require(*INPUTS)
    require_years(study.daily_temperature, study.years)
    source = f"{list(study.years)} {fingerprint_files(study.spark, list(map(study.path, INPUTS)))}"

    rows = []
    for jobs in _build_stages(study, results):
        tasks = [
            partial(_finish, results, name, job, source) for name, job in jobs.items()
        ]
        with releasing_shuffles(study.spark):
            row_counts = run_concurrently(study.spark, *tasks)
        rows += [
            (name, n, results.path(name))
            for name, n in zip(jobs, row_counts, strict=True)
        ]
    return literal_table(
        study.spark, rows, "job string, row_count bigint, location string"
    )


def _build_stages(study: Study, results: Results) -> list[dict[str, Job]]:
    """Return each stage's jobs, keyed by result name. Jobs depend only on earlier stages."""

    def build_map_job(
        make_map: Callable[[DataFrame, DataFrame, Results], DataFrame],
    ) -> Job:
        return lambda: make_map(
            study.boundaries, cleaning.read_stored_outcome(results), results
        )

    return [
        {
            cleaning.EXPOSURE: partial(cleaning.clean_exposure, study, results),
            cleaning.OUTCOME: partial(cleaning.clean_outcome, study, results),
            merging.TEMPERATURE: partial(
                merging.monthly_temperature,
                study.daily_temperature,
                results,
                study.years,
            ),
        },
        {
            merging.PANEL: partial(merging.merge_cleaned, results, study.outcome_loads),
            figures.TOTALS_MAP: build_map_job(figures.total_deaths_map),
            figures.RATE_MAP: build_map_job(figures.crude_rate_map),
        },
        {
            merging.SEX_PANEL: partial(merging.collapse_stored, results),
            figures.MORTALITY_REPORT: partial(figures.mortality_report, study, results),
            figures.STORM_REPORT: partial(figures.storm_report, study, results),
        },
    ]


def _finish(results: Results, name: str, job: Job, source: str) -> int:
    """Run a job unless its completion marker is still valid, and return its output row count."""
    spark = results.spark
    marker_path = results.path(f"_receipts/{name}.json")

    def get_current_state() -> dict:
        return {
            "source": source,
            "bytes": filesystem.total_bytes(spark, results.path(name)),
        }

    marker = _read_completion_marker(results, marker_path)
    if marker.get("state") == get_current_state():
        logger.info("%s is up to date", name)
        return marker["row_count"]
    if marker:
        filesystem.write_text(spark, marker_path, "{}")
    marker = {"row_count": job().count(), "state": get_current_state()}
    filesystem.write_text(spark, marker_path, json.dumps(marker))
    return marker["row_count"]


def _read_completion_marker(results: Results, path: str) -> dict:
    """Return a job's completion marker, or an empty dict if it is missing or partially written."""
    if not filesystem.exists(results.spark, path):
        return {}
    try:
        return json.loads(filesystem.read_text(results.spark, path))
    except (json.JSONDecodeError, OSError):
        return {}

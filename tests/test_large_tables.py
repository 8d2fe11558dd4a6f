"""Tests for optimisations that bound disk and memory usage on large tables, using small inputs."""

import csv
import gzip
import re
import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import concat, isnull, lit

from aftergale.models import effects, hierarchical, poisson, unit_rows
from aftergale.operators import joins, sizing
from aftergale.operators.lookups import code_lookup, panel_join
from aftergale.operators.panels import PANEL_LAGS, lag_flag, lag_peak
from aftergale.plans import context, full_study
from aftergale.queries import cleaning, models, mortality, panels, quality, updates
from aftergale.storage.versioned import VersionedTable
from aftergale.study import UNIT_MONTH_KEYS
from tests.support.compare import (
    assert_matches_sql,
    assert_rows,
    run_sql,
    get_reference_sql,
)
from tests.support.sessions import LARGE_DATA_SETTINGS, get_physical_plan, settings

LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "1k"}


@pytest.fixture(autouse=True)
def large_data(spark, monkeypatch):
    monkeypatch.setattr(context, "GZIP_FROM_BYTES", 1)
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def unstored(monkeypatch):
    """Skip CSV writes so jobs return the original DataFrames and their plans can be inspected."""
    monkeypatch.setattr(context.Results, "store_csv", lambda results, name, df: df)


@pytest.fixture
def commit_plans(monkeypatch):
    """Capture the physical plan of every versioned table commit, in order."""
    plans = []
    original_commit = VersionedTable._commit

    def commit_spy(table, df, *args):
        plans.append(get_physical_plan(df))
        original_commit(table, df, *args)

    monkeypatch.setattr(VersionedTable, "_commit", commit_spy)
    return plans


@pytest.fixture
def tasks(spark, odd_dir, monkeypatch):
    """Lower the bytes per task so the deaths table in `odd_dir` fills 20 tasks.

    Return a function that gives a DataFrame's largest partition count when repartitioned by a key.
    """
    source_bytes = sizing.estimate_source_bytes(context.Study(spark, odd_dir).deaths)
    monkeypatch.setattr(sizing, "SOURCE_BYTES_PER_TASK", source_bytes // 20)
    shuffle_pattern = r"hashpartitioning\({}#.*, (\d+)\), REPARTITION_BY_NUM"
    return lambda df, key: max(
        map(int, re.findall(shuffle_pattern.format(key), get_physical_plan(df))),
        default=0,
    )


def get_part_file_suffixes(folder) -> set[str]:
    return {part.suffix for part in Path(folder).glob("part-*")}


def count_plan_nodes_with_input(node_type: str, df, column: str) -> int:
    """Count the physical plan nodes of the given type whose input includes `column`."""
    inputs = re.findall(rf"\(\d+\) {node_type}\nInput.*", get_physical_plan(df))
    return sum(bool(re.search(rf"\b{column}#", columns)) for columns in inputs)


def test_large_panel_and_sources_are_written_as_gzipped_standard_csv(
    spark, odd_dir, results
):
    panel = panels.exposure_outcome_panel(spark, odd_dir, results.folder)
    assert_matches_sql(panel, panels.EXPOSURE_OUTCOME_PANEL_SQL, odd_dir)
    for name in ("clean_exposure", "clean_outcome", "exposure_outcome_panel"):
        assert get_part_file_suffixes(results.path(name)) == {".gz"}
    names = []
    for part in Path(results.path("exposure_outcome_panel")).glob("*.csv.gz"):
        with gzip.open(part, "rt", newline="", encoding="utf-8") as csv_file:
            names += [row["adm2_name"] for row in csv.DictReader(csv_file)]
    assert len(names) == panel.count()
    assert names.count("NA") == panel.filter(isnull("adm2_name")).count() > 0


def test_source_size_estimate_handles_special_characters_in_path(spark, tmp_path):
    folder = tmp_path / "50% of a+b"
    spark.range(100, numPartitions=2).write.parquet(str(folder))
    expected_bytes = sum(part.stat().st_size for part in folder.glob("part-*"))
    assert (
        sizing.estimate_source_bytes(spark.read.parquet(str(folder))) == expected_bytes
    )
    assert sizing.estimate_source_bytes(spark.range(100)) == 0


def test_large_study_compresses_csv_outputs_except_checks(spark, odd_dir, results):
    jobs = {
        row.job: row
        for row in cleaning.study_run(spark, odd_dir, results.folder).collect()
    }
    cleaning_queries = cleaning.clean_exposure, cleaning.clean_outcome
    for query in (
        *cleaning_queries,
        panels.exposure_outcome_panel,
        panels.sex_stratified_panel,
    ):
        assert get_part_file_suffixes(jobs[query.__name__].location) == {".gz"}
        assert jobs[query.__name__].row_count == len(
            run_sql(get_reference_sql(query), odd_dir)
        )
    assert get_part_file_suffixes(results.path("checks/unnamed_codes")) == {".csv"}


def test_study_enables_shuffle_file_cleanup_for_each_job(
    spark, odd_dir, results, monkeypatch
):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    observed_values = []
    monkeypatch.setattr(
        full_study,
        "_finish",
        lambda *args: observed_values.append(spark.conf.get(conf_key)),
    )
    with settings(spark, {conf_key: "false"}):
        cleaning.study_run(spark, odd_dir, results.folder)
        assert (observed_values, spark.conf.get(conf_key)) == (["true"] * 9, "false")


@pytest.mark.parametrize(
    "further",
    [[], [("a", 2010, 1, 5.0)], [("a", None, 1, 6.0)]],
    ids=["regular", "repeated month", "null year"],
)
def test_panel_join_matches_unit_months_without_sorting_records(table, further):
    key_schema = "adm2_merge_key string, year int, month int"
    keys = [
        ("a", 2010, 1),
        ("a", 2009, 13),
        ("a", None, 1),
        ("a", 2010, -1),
        (None, 2010, 1),
    ]
    keys += [
        ("a", 2010, 1),
        ("a", 2011, -1),
        ("a", 2010, None),
        ("b", 2010, 1),
        ("a", 2010, 2),
    ]
    records = table(f"{key_schema}, deaths int", *((*key, 1) for key in keys))
    rows = [
        ("a", 2010, 1, 1.0),
        ("a", 2010, 2, None),
        ("a", 2010, -1, 2.0),
        (None, 2010, 1, 3.0),
    ]
    measurements = table(f"{key_schema}, degrees double", *rows, *further)
    joined = panel_join(records, measurements)
    assert joined.columns == [*records.columns, "degrees"]
    assert count_plan_nodes_with_input("Sort", joined, "deaths") == 0
    assert_rows(joined, joins.join_on_keys(records, measurements, UNIT_MONTH_KEYS))


def test_oversized_lookup_falls_back_to_sort_merge_join(table, monkeypatch):
    monkeypatch.setattr(joins, "HASHED_SHARE_BYTES", 10)
    records = table("key int", (1,), (None,), (3,))
    joined = joins.shuffle_hash_join(
        records, table("key bigint, x int", (1, 5), (None, 6)), ["key"]
    )
    assert "SortMergeJoin" in get_physical_plan(joined)
    assert_rows(joined, [(1, 5), (None, 6), (3, None)])


def test_calendar_panel_shuffles_death_rows_once_without_sorting(
    spark, odd_dir, unstored
):
    panel = panels.calendar_exposure_panel(spark, odd_dir)
    assert [
        count_plan_nodes_with_input(node_type, panel, "deaths")
        for node_type in ("Exchange", "Sort")
    ] == [1, 0]
    assert_matches_sql(panel, panels.CALENDAR_EXPOSURE_PANEL_SQL, odd_dir)


def test_code_lookup_prunes_unused_codes(spark, table):
    code_rows = [(str(code), f"Area {code}") for code in range(500)] + [
        ("7", "Old"),
        (None, "None"),
    ]
    area_codes = table("correspondence_code string, name string", *code_rows)
    records = table("adm2 string, deaths int", ("PH7", 1), (None, 2), ("PHx", 3))
    expected = [
        ("PH7", 1, "Area 7"),
        ("PH7", 1, "Old"),
        (None, 2, "None"),
        ("PHx", 3, None),
    ]
    for conf, expected_shuffles in [
        (LOW_BROADCAST_THRESHOLD_CONF, 0),
        (LARGE_DATA_SETTINGS, 1),
    ]:
        with settings(spark, conf):
            joined = code_lookup(records, area_codes)
            assert (
                count_plan_nodes_with_input("Exchange", joined, "deaths")
                == expected_shuffles
            )
            assert count_plan_nodes_with_input("Sort", joined, "deaths") == 0
            assert_rows(joined, expected)


def test_filter_does_not_recompute_exact_sum_rounding(spark, odd_dir):
    assert (
        get_physical_plan(mortality.top_units_by_year(spark, odd_dir)).count(
            "sequence("
        )
        == 1
    )


def test_unused_area_codes_do_not_force_shuffle_of_death_rows(
    spark, odd_dir, tmp_path, unstored
):
    folder = str(
        shutil.copytree(
            odd_dir, tmp_path / "in", ignore=shutil.ignore_patterns("area_*")
        )
    )
    area_codes = context.Study(spark, odd_dir).read("area_codes")
    unused_codes = spark.range(5000).select(
        concat(lit("x"), "id").alias("correspondence_code")
    )
    area_codes.unionByName(unused_codes, True).write.parquet(
        f"{folder}/area_codes.parquet"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        outcome = cleaning.clean_outcome(spark, folder)
        assert count_plan_nodes_with_input("Exchange", outcome, "deaths") == 0
        assert_matches_sql(outcome, cleaning.CLEAN_OUTCOME_SQL, folder)


def test_report_upsert_uses_one_shuffle_and_one_sort_per_batch(
    spark, odd_dir, commit_plans
):
    current_reports = updates.death_reports_upsert(spark, odd_dir)
    plan_nodes = [
        re.findall(r"\(\d+\) (Exchange|Sort)\n", plan) for plan in commit_plans
    ]
    assert plan_nodes == [["Exchange", "Sort"]] * 3
    assert_matches_sql(current_reports, updates.DEATH_REPORTS_UPSERT_SQL, odd_dir)


@pytest.mark.parametrize(
    "model", [effects.wind_dose_response, effects.distributed_lag_model]
)
def test_arrow_batches_are_limited_to_one_block_of_units(spark, monkeypatch, model):
    block_size = unit_rows.UNITS_PER_BLOCK
    original_task_statistics = poisson._task_statistics

    def task_statistics_with_size_check(batches, **options):
        batches = list(batches)
        if any(batch.num_rows > block_size for batch in batches):
            raise MemoryError("more than one block")
        return original_task_statistics(batches, **options)

    monkeypatch.setattr(poisson, "_task_statistics", task_statistics_with_size_check)
    column_values = {"year": 2010, "month": 1, "deaths": 2, "population": 100.0}
    column_values |= {
        lag_column(lag): 0 for lag_column in (lag_flag, lag_peak) for lag in PANEL_LAGS
    }
    column_values |= {lag_flag(0): 1, lag_peak(0): 40}
    units = spark.range(10 * block_size).toDF("adm2_merge_key")
    panel = units.withColumns(
        {name: lit(value) for name, value in column_values.items()}
    )
    assert model(panel).first().exposed_months == 10 * block_size
    assert (
        int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) > block_size
    )


def test_strata_join_names_and_baseline_without_sorting(
    spark, odd_dir, table, monkeypatch
):
    schema = "adm2_merge_key string, year int, month int, lag_months int, relative_rate double"
    baseline = table(schema, ("Alder", 2010, 7, 0, 1.0))
    monkeypatch.setattr(
        hierarchical,
        "hierarchical_excess_model",
        lambda outcome, *args: hierarchical._cells(outcome, baseline),
    )
    cells = models.hierarchical_excess_model(spark, odd_dir)
    assert count_plan_nodes_with_input("Sort", cells, "population") == 0


def test_sex_model_aggregation_scales_partitions_with_input_size(
    spark, odd_dir, tasks, monkeypatch
):
    monkeypatch.setattr(effects, "sex_exposure_model", lambda panel, years: panel)
    assert tasks(models.sex_exposure_model(spark, odd_dir), "adm2_merge_key") >= 20


def test_sex_panel_matches_reference_with_many_partitions(
    spark, odd_dir, tasks, unstored
):
    panel = panels.sex_stratified_panel(spark, odd_dir)
    assert tasks(panel, "adm2_merge_key") >= 20
    assert_matches_sql(panel, panels.SEX_STRATIFIED_PANEL_SQL, odd_dir)


def test_duplicate_report_detection_uses_one_shuffle(spark, odd_dir, tasks):
    duplicates = quality.duplicate_death_reports(spark, odd_dir)
    assert count_plan_nodes_with_input("Exchange", duplicates, "office_id") == 1
    assert tasks(duplicates, "adm2") >= 20
    assert_matches_sql(duplicates, quality.REPEATED_DEATH_CELLS_SQL, odd_dir)


def test_reports_are_repartitioned_for_input_size_before_sorting(spark, odd_dir, tasks):
    inflation = quality.duplicate_report_inflation(spark, odd_dir)
    assert re.findall(r"\(\d+\) (Exchange|Sort)\n", get_physical_plan(inflation))[
        :2
    ] == ["Exchange", "Sort"]
    assert tasks(inflation, "adm2") >= 20
    assert_matches_sql(inflation, quality.REPEAT_INFLATION_SQL, odd_dir)


def test_age_totals_avoid_sort_and_scale_partitions_with_input_size(
    spark, odd_dir, tasks, monkeypatch
):
    monkeypatch.setattr(effects, "stratum_exposure_model", lambda strata, *args: strata)
    age_totals = models.age_exposure_model(spark, odd_dir)
    assert count_plan_nodes_with_input("Sort", age_totals, "age_group") == 0
    assert tasks(age_totals, "adm2_merge_key") >= 20


def test_panel_refresh_does_not_reaggregate_initial_load(spark, odd_dir, commit_plans):
    panel = updates.panel_late_refresh(spark, odd_dir)
    aggregate_plans = [plan for plan in commit_plans if "population_sum" in plan]
    assert "sum(row_count" not in aggregate_plans[0]
    assert_matches_sql(panel, updates.PANEL_LATE_REFRESH_SQL, odd_dir)

"""Tests that sketch-based estimates are within tolerance of the exact results."""

import math

import pytest
from pyspark.sql.functions import col, desc

from aftergale.operators.profiling import approx_string_cardinality
from aftergale.operators.storms import monthly_storm_sketches, roll_up_sketches
from aftergale.queries import exposure, mortality, quality
from aftergale.queries.shared_sql import DERIVED_TABLES_SQL
from tests.support.compare import assert_rows, rows_of, run_sql


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_string_cardinalities(spark, folder):
    estimates = rows_of(quality.approx_string_cardinality(spark, folder))
    assert len(estimates) == 9
    for name, column, estimate in estimates:
        [(exact,)] = rows_of(
            run_sql(f"SELECT count(DISTINCT [{column}]) FROM {name}", folder)
        )
        assert estimate == pytest.approx(exact, rel=0.03)


def test_high_cardinality_estimate_ignores_duplicates_and_partitioning(spark):
    df = spark.range(200_000, numPartitions=1).select(col("id").cast("string"))
    [(_, estimate)] = rows_of(approx_string_cardinality(df))
    assert estimate == pytest.approx(200_000, rel=0.03)
    for num_partitions in (1, 5):
        duplicated_df = (
            df.union(df).repartition(num_partitions).sortWithinPartitions(desc("id"))
        )
        assert_rows(approx_string_cardinality(duplicated_df), [("id", estimate)])


def test_storm_rollup(spark, folder, results):
    sql = f"""{DERIVED_TABLES_SQL}
        SELECT ['month', 'year', NULL, 'all'][grouping(year, month) + 1], year, month, count(*),
            count(DISTINCT storm_id), count(DISTINCT adm2_id) FILTER (vmax_sust_knots >= 34)
        FROM winds GROUP BY ROLLUP (year, month) HAVING count(*) > 0"""
    exact = {row[:4]: row[4:] for row in rows_of(run_sql(sql, folder))}
    rollup = rows_of(exposure.approx_storm_rollup(spark, folder, results.folder))
    assert_rows([row[:4] for row in rollup], exact)
    for row in rollup:
        assert row[4:] == pytest.approx(exact[row[:4]], rel=0.03)
    assert_rows(
        roll_up_sketches(spark.read.parquet(results.path("storm_sketches"))), rollup
    )


def test_rollup_of_high_cardinality_sketches_preserves_precision(spark):
    winds_df = spark.range(48 * 30_000).selectExpr(
        "id % 4 AS year",
        "id div 4 % 12 AS month",
        "50.0 AS vmax_sust_knots",
        "concat('T', id) AS storm_id",
        "concat('S', id) AS adm2_id",
    )
    for *_, count, storms, units in roll_up_sketches(
        monthly_storm_sketches(winds_df)
    ).collect():
        assert (storms, units) == pytest.approx((count, count), rel=0.025)


def test_rate_quantiles(spark, folder):
    sql = """SELECT month, list_sort(list(deaths / population * 1000)) FROM death_counts
        WHERE month BETWEEN 1 AND 12 AND deaths >= 0 AND population > 0 AND isfinite(population)
        GROUP BY month"""
    rates = dict(rows_of(run_sql(sql, folder)))
    estimates = rows_of(mortality.approx_seasonal_rate_quantiles(spark, folder))
    assert len(estimates) == 5 * len(rates)
    for month, percentile, count, estimate in estimates:
        assert count == len(rates[month])
        lower_rank = max(math.floor((percentile / 100 - 0.002) * count) - 1, 0)
        upper_rank = min(math.ceil((percentile / 100 + 0.002) * count), count - 1)
        assert rates[month][lower_rank] <= estimate <= rates[month][upper_rank]

"""Test that every query with reference SQL returns the same columns and rows as DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest

from aftergale.queries.catalogue import all_queries
from tests.support.compare import assert_matches_sql, get_reference_sql
from tests.support.sessions import LARGE_DATA_SETTINGS

WITH_SQL = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}
ORDERED_QUERIES = {"july_rate_by_sex", "seasonal_profile", "yearly_region_standings"}

# Spark session settings for each dataset, keyed by the fixture that creates it.
SPARK_CONF_BY_DATASET = {
    "small_dir": {},
    "odd_dir": {
        **LARGE_DATA_SETTINGS,
        "spark.sql.session.timeZone": "America/New_York",
    },
    "empty_dir": {},
}
# A year without temperature readings raises an error, which is covered by the job tests.
EXPECTED_ERROR_CASES = {("empty_dir", "monthly_temperature")}
CASES = [
    case
    for case in product(SPARK_CONF_BY_DATASET, WITH_SQL)
    if case not in EXPECTED_ERROR_CASES
]


def compare(spark, name, folder, settings):
    session = spark.newSession()
    query = WITH_SQL[name]
    for key, value in settings.items():
        session.conf.set(key, value)
    assert_matches_sql(
        query(session, folder),
        get_reference_sql(query),
        folder,
        name in ORDERED_QUERIES,
    )


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected cases concurrently, since each is too small to saturate Spark."""
    items = [item for item in request.session.items if item.module is request.module]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (dataset, name): pool.submit(
                compare,
                spark,
                name,
                request.getfixturevalue(dataset),
                SPARK_CONF_BY_DATASET[dataset],
            )
            for dataset, name in (item.callspec.params["case"] for item in items)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql(comparisons, case):
    comparisons[case].result()

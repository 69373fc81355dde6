"""Check each job that has reference SQL against that SQL's result in a second engine.

Jobs run concurrently, which is faster and also verifies that they can share a session.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from streamgauge.jobs import JOBS
from streamgauge.jobs.crosscheck import equivalent_sql, deterministic_columns_sql
from streamgauge.session import conf_overrides
from tests.support.compare import assert_matches_sql

JOBS_WITH_SQL = [
    name
    for name, job in JOBS.items()
    if equivalent_sql(job) or deterministic_columns_sql(job)
]

# Disable automatic broadcast joins so the edge-case tables are joined as large tables would be.
CONF_BY_DATASET = {
    "awkward_data": {"spark.sql.autoBroadcastJoinThreshold": "-1"},
    "empty_data": {},
}


@pytest.fixture(scope="module", params=CONF_BY_DATASET)
def tables(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def comparisons(request, spark, tables):
    """Yield a SQL comparison future for each job selected for this dataset, keyed by job name."""
    data_dir = request.getfixturevalue(tables)
    cases = [
        test.callspec.params
        for test in request.session.items
        if test.path == request.path
    ]
    job_names = [case["name"] for case in cases if case["tables"] == tables]
    original_schema = spark.catalog.currentDatabase()
    with conf_overrides(spark, CONF_BY_DATASET[tables]), ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(assert_matches_sql, JOBS[name], spark, data_dir)
            for name in job_names
        }
        pool.shutdown(cancel_futures=True)
    spark.catalog.setCurrentDatabase(original_schema)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, tables, name):
    result = comparisons[name].result()
    if tables == "awkward_data":
        assert (
            result.num_rows > 0
        ), "these tables should give every job something to find"

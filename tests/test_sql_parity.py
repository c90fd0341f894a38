"""Every job that has a SQL statement returns the same rows as DuckDB over the same tables."""

import pytest

from chainledger import checks, jobs
from compare import assert_same, duck, rows_of_duck, rows_of_spark

# Job functions whose name differs from the statement's.
JOB_OF = {"value_traces": jobs.value_traces_rewards}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", checks.names())
def test_job_matches_statement(spark, sf001, con, name):
    job = JOB_OF.get(name) or getattr(jobs, name)
    assert_same(rows_of_spark(job(spark, sf001)), rows_of_duck(con, checks.statement(name)))

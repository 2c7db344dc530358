"""Tests that every job with reference SQL matches it exactly, without cross joins or row-wise Python UDFs."""

from __future__ import annotations

import re
import time

import pytest

from cohortloom.__main__ import discover_jobs
from cohortloom.jobs import sql
from tests.helpers import assert_same_table, get_plans_since

JOBS = discover_jobs()


@pytest.fixture(scope="module")
def results(spark, data_dir, start_all):
    start_time = time.time()
    yield start_all(lambda name: JOBS[name](spark, data_dir).toArrow())
    # This covers every query of every job, including those that only write a table.
    for plan in get_plans_since(spark, start_time):
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
        ), plan


@pytest.mark.parametrize("name", sorted(sql.names() & JOBS.keys()))
def test_job_matches_reference_sql(results, database, name):
    expected = database.sql(sql.statement(name)).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_table(results[name].result(), expected)

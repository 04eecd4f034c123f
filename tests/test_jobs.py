"""Check that each built-in job with a reference SQL query returns exactly that query's results."""

import hashlib
import json

import pytest

from tarnwell.jobs import discover_jobs, get_expected_sql
from tests.comparison import assert_matches_sql, connect

JOBS = discover_jobs()


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if get_expected_sql(job)]
)
def test_job_matches_expected_sql(spark, data_dir, name):
    job, input_dir = JOBS[name], data_dir(0.01)
    assert_matches_sql(job(spark, input_dir), get_expected_sql(job), input_dir)

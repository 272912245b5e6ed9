"""Every named job with specification SQL returns what the SQL states."""

import pytest

from starloom import jobs, jobs_sql
from tests.support import assert_same, duckdb_for

NAMES = sorted(
    n[: -len("_SQL")].lower()
    for n in dir(jobs_sql)
    if n.endswith("_SQL") and hasattr(jobs, n[: -len("_SQL")].lower())
)


@pytest.fixture(scope="module")
def con(small_dir):
    return duckdb_for(small_dir)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, small_dir, con, name):
    df = getattr(jobs, name)(spark, small_dir)
    assert_same(df, con, getattr(jobs_sql, name.upper() + "_SQL"), name)

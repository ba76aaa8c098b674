"""Every job that has reference SQL returns exactly the rows the SQL states."""

from __future__ import annotations

import pytest

from ledgerlake.operators.reference_sql import reference_sql, reference_sql_names
from ledgerlake.plans import jobs
from tests.frames import compare_with_sql, duckdb_over


def _job(name: str):
    return getattr(jobs, f"{name}_job", None) or getattr(jobs, name)


@pytest.fixture(scope="module")
def con(small_dir):
    return duckdb_over(small_dir)


@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(name, spark, small_dir, con, scratch):
    got, want, diff = compare_with_sql(_job(name)(spark, small_dir), reference_sql(name), con, f"{scratch}/out")
    assert got == want and not diff, f"{got} vs {want} rows; differing: {diff}"


def test_every_reference_sql_has_a_job():
    for name in reference_sql_names():
        assert callable(_job(name)), name

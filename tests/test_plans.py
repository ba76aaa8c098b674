"""Plan shape: the analytics run inside the JVM, push filters to the scan,
and never form a Cartesian product."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest

from ledgerlake.plans import jobs


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize(
    "job",
    [
        jobs.entry_sector_exposure,
        jobs.portfolio_overview_job,
        jobs.top_contributors_job,
        jobs.portfolio_value_history_job,
        jobs.historical_var_job,
        jobs.firmwide_exposure_cube_job,
    ],
)
def test_no_python_udf_or_cartesian(job, spark, small_dir):
    plan = _plan(job(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.latest_prices_job(spark, small_dir))
    assert "ReadSchema: struct<date:date,close:double,ticker:string,ingestion_timestamp:timestamp>" in plan


def test_date_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(jobs.as_of_positions_job(spark, small_dir))
    assert "PushedFilters: [IsNotNull(date), LessThanOrEqual(date,2024-12-31)" in plan

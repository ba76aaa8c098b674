"""Daily totals equal a join of holdings and dates, added up, and no job sends a
row per holding and date over the network.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions.numeric import exact_total, fixed_point_sum
from ledgerlake.operators import daily_totals as totals
from ledgerlake.plans import jobs


@pytest.fixture(scope="module")
def book(spark):
    n = F.col("id")
    held = spark.range(900).select(
        F.when(n % 37 != 0, F.concat(F.lit("P"), (n % 60).cast("string"))).alias("portfolio_id"),
        F.concat(F.lit("T"), F.floor(n / 60).cast("string")).alias("ticker"),
        F.when(n % 11 != 0, (n * 7919 % 1000) / 7 - 40).alias("w"),
        F.when(n % 3 != 0, F.concat(F.lit("S"), (F.floor(n / 60) % 3).cast("string"))).alias("sector"),
    ).dropDuplicates(["portfolio_id", "ticker"])
    values = spark.range(12 * 50).where("id % 13 != 0").select(
        F.concat(F.lit("T"), (n % 12).cast("string")).alias("ticker"),
        F.date_add(F.lit(dt.date(2024, 1, 1)), F.floor(n / 12).cast("int") * 2).alias("date"),
        # Some values are so large that their products take the decimal path.
        F.when(n % 17 != 0, F.when(n % 29 == 0, 3.3e8).otherwise((n * 104729 % 997) / 31)).alias("v"),
    )
    return held.persist(), values.persist()


@pytest.mark.parametrize("cells", [1 << 22, 300])
def test_totals_equal_a_join(spark, book, monkeypatch, cells):
    monkeypatch.setattr(totals, "BLOCK_CELLS", cells)
    held, values = book
    rows = held.join(values, "ticker").withColumn("c", F.col("v") * F.col("w") / 100.0)
    # Rounded as the jobs do: beside values of millions, the last bit of a total is open.
    got = totals.daily_totals(held, values, values, "w", ["v"], totals.PERCENT, divisor=100.0).withColumn("v", F.round("v", 4))
    want = rows.groupBy("portfolio_id", "date").agg(F.count("*").alias("lots"), F.round(fixed_point_sum("c"), 4).alias("v"))
    assert sorted(map(str, got.collect())) == sorted(map(str, want.select(got.columns).collect()))

    got = totals.daily_totals(held, values, values, "w", ["v"], totals.CENTS, part="sector")
    product = exact_total(F.col("v") * F.col("w"))
    want = rows.groupBy("portfolio_id", "sector", "date").agg(F.count("*").alias("lots"), F.round(product, 2).cast("double").alias("v"))
    whole = rows.groupBy("portfolio_id", "date").agg(F.round(F.coalesce(product, F.lit(0)), 2).cast("double").alias("total"))
    want = want.alias("a").join(whole.alias("b"), F.expr("a.portfolio_id <=> b.portfolio_id AND a.date = b.date")).select(
        "a.portfolio_id", "sector", "a.date", "lots", "v", "total"
    )
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_periods_of_one_ticker(spark):
    day = lambda n: dt.date(2024, 1, n)
    held = spark.createDataFrame(
        [("P", "T", 2.0, day(1), day(2)), ("P", "T", 5.0, day(3), day(3)), ("Q", "T", 1.0, day(2), day(9)), ("Q", "U", 1.0, day(1), day(9))],
        "portfolio_id string, ticker string, w double, since date, to date",
    )
    values = spark.createDataFrame([("T", day(n), float(n)) for n in (1, 2, 3, 4)], "ticker string, date date, v double")
    got = totals.daily_totals(held, values, values, "w", ["v"], totals.AMOUNT, period=("since", "to")).collect()
    assert {(r.portfolio_id, r.date.day): r.v for r in got} == {
        ("P", 1): 2.0, ("P", 2): 4.0, ("P", 3): 15.0, ("Q", 2): 2.0, ("Q", 3): 3.0, ("Q", 4): 4.0
    }


@pytest.mark.parametrize(
    "job",
    [
        jobs.performance_preview_job,
        jobs.portfolio_overview_job,
        jobs.historical_var_job,
        jobs.portfolio_value_history_job,
        jobs.sector_exposure_history_job,
        jobs.currency_return_effect_job,
    ],
)
def test_no_row_per_holding_and_date_is_shuffled(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan
    assert not re.search(r"hashpartitioning\(portfolio_id#\d+, date#", plan)


def test_lots_are_valued_once(spark, book):
    """Portfolios and tickers are counted in the rows named for it: reading the
    valued lots before the result is read would raise an error here."""
    held, values = book
    once = held.where(F.expr("raise_error('read too early') IS NULL"))
    totals.daily_totals(once, values, values, "w", ["v"], totals.PERCENT, book=held.select("portfolio_id", "ticker"))
    got = totals.daily_totals(held, values, values, "w", ["v"], totals.PERCENT, book=held)
    want = totals.daily_totals(held, values, values, "w", ["v"], totals.PERCENT)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))

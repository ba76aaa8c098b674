"""Cases in which results were once cut, lost or late."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions.numeric import fixed_point_sum
from ledgerlake.operators.graphs import connected_components
from ledgerlake.operators.performance import historical_var, portfolio_value_history
from ledgerlake.operators.quality import bad_number_count
from ledgerlake.plans.refresh import RefreshOptions, _usable_bars
from ledgerlake.operators.prices import daily_returns
from ledgerlake.sources import storage
from ledgerlake.sources.ingest import read_price_feed_folder
from ledgerlake.sources.inputs import PRICE_BAR_SCHEMA
from ledgerlake.sources.storage import read_table, write_table


def bar(day: int, close: float, adj: float | None = None, ticker: str = "AAAA1") -> tuple:
    date = dt.date(2025, 1, day)
    return (date, close, close, close, close, 10, adj, ticker, dt.datetime(2025, 1, day, 23))


def test_sums_of_many_large_contributions(spark):
    total = spark.range(20_000).select(F.lit(999.25).alias("c")).agg(fixed_point_sum("c")).first()[0]
    assert total == 999.25 * 20_000
    signed = spark.createDataFrame([(-0.5,), (0.125,), (2e15,), (None,)], "c double").agg(fixed_point_sum("c")).first()[0]
    assert signed == 2e15 - 0.375


def test_value_history_keeps_all_digits_of_a_price(spark):
    lots = spark.createDataFrame([("P", "AAAA1", 100_000.0), ("Q", "AAAA1", 1e11)], "portfolio_id string, ticker string, quantity double")
    bars = spark.createDataFrame([bar(2, 187.14999389648438)], PRICE_BAR_SCHEMA)
    values = {r.portfolio_id: r.market_value for r in portfolio_value_history(lots, bars).collect()}
    assert values["P"] == 18714999.39 and values["Q"] > 1.8e13


@pytest.mark.parametrize(("level", "rank"), [(0.95, 50), (0.975, 25), (0.995, 5), (0.999, 1)])
def test_value_at_risk_at_any_level(spark, level, rank):
    daily = spark.range(1, 1001).select(
        F.lit("P").alias("portfolio_id"), F.expr("date_add(date'2020-01-01', int(id))").alias("date"),
        F.col("id").cast("double").alias("portfolio_return_pct"),
    )
    assert historical_var(daily, level).first()["var_95_pct"] == -rank


def test_a_long_chain_is_one_component(spark):
    links = spark.range(300).select(F.col("id").alias("x"), (F.col("id") + 1).alias("y"))
    found = connected_components(links, "x", "y")
    assert found.count() == 301 and found.where("component != 0").count() == 0


def test_strict_mode_sees_bad_numbers_in_rows_without_a_key(spark):
    rows = [(None, "AAAA1", "n/a", "1"), ("P", "AAAA1", "1", "1")]
    lots = spark.createDataFrame(rows, "portfolio_id string, ticker string, quantity string, purchase_price string")
    assert bad_number_count(lots).first()[0] == 1


def test_a_feed_named_by_digits_keeps_its_name(spark, scratch):
    spark.createDataFrame([bar(2, 1.0)], PRICE_BAR_SCHEMA).drop("ticker").write.parquet(f"{scratch}/ticker=0005")
    assert read_price_feed_folder(spark, scratch).first()["ticker"] == "0005"


def test_a_split_is_no_loss_on_adjusted_prices(spark):
    bars = spark.createDataFrame([bar(2, 100.0, 50.0), bar(3, 50.0, 50.0)], PRICE_BAR_SCHEMA)
    last = lambda adjusted: daily_returns(_usable_bars(bars, RefreshOptions(adjusted=adjusted))).orderBy(F.desc("date")).first()
    assert last(False)["daily_return_pct"] == -50 and last(True)["daily_return_pct"] == 0


def stopped(*_args, **_kwargs):
    raise InterruptedError("stopped for the test")


def test_a_stopped_write_leaves_the_last_version(spark, scratch, monkeypatch):
    write_table(spark.range(3), scratch, "gold", "t")
    write_table(spark.range(5), scratch, "gold", "t")
    with monkeypatch.context() as patched:
        patched.setattr(storage, "add_version", stopped)
        with pytest.raises(InterruptedError):
            write_table(spark.range(9), scratch, "gold", "t")
    assert read_table(spark, scratch, "gold", "t").count() == 5
    assert read_table(spark, scratch, "gold", "t", version=1).count() == 3
    assert write_table(read_table(spark, scratch, "gold", "t").where("id > 0"), scratch, "gold", "t") == 4

"""Edge cases of parsing, pricing, rounding and grouping.  Every row here is
made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerlake.functions import parse_number
from ledgerlake.operators import exposure, marts, prices, quality, valuation

BAR = "date date, close double, high double, low double, open double, volume bigint, adj_close double, ticker string, ingestion_timestamp timestamp"
HOLD = "lot_id bigint, portfolio_id string, ticker string, quantity string, purchase_price string, trade_date string, currency string"
D1, D2 = dt.date(2024, 1, 2), dt.date(2024, 1, 3)
T1 = dt.datetime(2024, 1, 4, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2024, 1, 9, tzinfo=dt.timezone.utc)


def test_parse_number_rejects_odd_text(spark):
    texts = [" 68 ", "1,250", "", "n/a", "NaN", None, "-3.5", "2e3", "12.", " \t7\t"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_number("t")).collect()]
    assert got == [68.0, None, None, None, None, None, -3.5, 2000.0, None, 7.0]


def test_latest_price_is_latest_delivery_and_null_stays_null(spark):
    bars = spark.createDataFrame(
        [
            (D1, 10.0, None, None, None, None, None, "AAA", T1),
            (D2, 10.0, None, None, None, None, None, "AAA", T1),
            (D2, 12.0, None, None, None, None, None, "AAA", T2),
            (D1, 5.0, None, None, None, None, None, "BBB", T1),
            (D2, float("nan"), None, None, None, None, None, "BBB", T1),
        ],
        BAR,
    )
    got = {r.ticker: (r.latest_date, r.latest_price) for r in prices.latest_prices(bars).collect()}
    assert got == {"AAA": (D2, 12.0), "BBB": (D2, None)}


def test_zero_previous_close_gives_null_return(spark):
    bars = spark.createDataFrame(
        [(D1, 0.0, None, None, None, None, None, "AAA", T1), (D2, 5.0, None, None, None, None, None, "AAA", T1)], BAR
    )
    assert [r.daily_return_pct for r in prices.daily_returns(bars).orderBy("date").collect()] == [None, None]


def test_rounding_half_away_from_zero_on_shortest_form(spark):
    bars = spark.createDataFrame([(D1, 1.004, None, None, None, None, None, "AAA", T1)], BAR)
    lots = spark.createDataFrame([(1, "P", "AAA", "1", "0.006", None, None)], HOLD)
    r = valuation.portfolio_positions(lots, bars).first()
    assert (r.market_value, r.cost_basis, r.unrealized_pnl) == (1.0, 0.01, 1.0)


def test_three_equal_lots_and_zero_total(spark):
    bars = spark.createDataFrame([(D1, 1.0, None, None, None, None, None, "AAA", T1)], BAR)
    lots = spark.createDataFrame(
        [(1, "P", "AAA", "1", "1", None, None), (2, "P", "AAA", "1", "1", None, None), (3, "P", "AAA", "1", "1", None, None),
         (4, "Z", "AAA", "100", "1", None, None), (5, "Z", "AAA", "-100", "1", None, None)],
        HOLD,
    )
    w = valuation.portfolio_weights(valuation.portfolio_positions(lots, bars))
    got = sorted((r.portfolio_id, r.weight_pct) for r in w.collect())
    assert got == [("P", 33.33), ("P", 33.33), ("P", 33.33), ("Z", None), ("Z", None)]


def test_tickers_match_exactly_and_null_portfolio_groups(spark):
    bars = spark.createDataFrame([(D1, 2.0, None, None, None, None, None, "AAA", T1)], BAR)
    lots = spark.createDataFrame(
        [(1, None, "AAA", "1", "1", None, None), (2, "P", "aaa", "1", "1", None, None), (3, " P", "AAA", "1", "1", None, None)],
        HOLD,
    )
    pos = valuation.portfolio_positions(lots, bars)
    assert sorted(r.lot_id for r in pos.collect()) == [1, 3]
    values = {r.portfolio_id: r.portfolio_value for r in valuation.portfolio_values(pos).collect()}
    assert values == {None: 2.0, " P": 2.0}
    master = spark.createDataFrame([("AAA", "n", None, "US", "USD", "X")], "ticker string, security_name string, sector string, country string, currency string, exchange string")
    sectors = exposure.sector_exposure(valuation.portfolio_weights(pos), master).collect()
    assert [(r.portfolio_id, r.sector) for r in sectors] == [(" P", None)]


def test_dim_security_keeps_first_record_nulls_last(spark):
    master = spark.createDataFrame(
        [("AAA", "Acme", None, "US", "USD", "X"), ("AAA", "Acme", "Tech", "US", "USD", "X"), ("AAA", "Acme", "Energy", "US", "USD", "X")],
        "ticker string, security_name string, sector string, country string, currency string, exchange string",
    )
    assert [r.sector for r in marts.dim_security(master).collect()] == ["Energy"]


def test_master_repeats_double_count_unless_deduplicated(spark):
    bars = spark.createDataFrame([(D1, 1.0, None, None, None, None, None, "AAA", T1)], BAR)
    lots = spark.createDataFrame([(1, "P", "AAA", "100", "1", None, None)], HOLD)
    master = spark.createDataFrame(
        [("AAA", "n", "Tech", "US", "USD", "X")] * 2,
        "ticker string, security_name string, sector string, country string, currency string, exchange string",
    )
    w = valuation.portfolio_weights(valuation.portfolio_positions(lots, bars))
    assert exposure.sector_exposure(w, master).first().sector_market_value == 200.0
    assert exposure.sector_exposure(w, master.distinct()).first().sector_market_value == 100.0


def test_validation_reasons_and_one_survivor_per_copy_set(spark):
    lots = spark.createDataFrame(
        [(1, "P", "AAA", "1", "2", None, None), (1, "P", "AAA", "1", "2", None, None), (1, "P", "AAA", "1", "2", None, None),
         (2, " ", "AAA", "1", "2", None, None), (3, "P", "AAA", "1,250", "2", None, None), (4, "P", "AAA", "1", "n/a", None, None)],
        HOLD,
    )
    reasons = sorted((r.lot_id, r.reason or "") for r in quality.validate_holdings(lots).collect())
    assert reasons == [(1, ""), (1, "duplicate"), (1, "duplicate"), (2, "missing_key"), (3, "bad_quantity"), (4, "bad_price")]


def test_price_validation_keeps_one_good_bar(spark):
    bars = spark.createDataFrame(
        [(D1, 10.0, 9.0, 11.0, 10.0, 1, 10.0, "AAA", T1), (D1, 10.0, 9.0, 11.0, 10.0, 1, 10.0, "AAA", T1),
         (D1, 11.0, 12.0, 10.0, 10.0, 1, 10.0, "AAA", T2), (D2, 0.0, 1.0, 0.0, 0.0, 1, 0.0, "AAA", T1)],
        BAR,
    )
    got = sorted((r.date, r.close, r.reason or "") for r in quality.validate_market_prices(bars).collect())
    assert got == [(D1, 10.0, "duplicate"), (D1, 10.0, "superseded"), (D1, 11.0, ""), (D2, 0.0, "nonpositive_close")]
    ok = quality.validate_market_prices(bars).where(F.col("reason").isNull())
    assert ok.groupBy("ticker", "date").count().where("count > 1").count() == 0

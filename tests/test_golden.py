"""A small book whose expected values were worked out by hand in exact
arithmetic.  All tickers, portfolios and prices are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row

from ledgerlake.operators import exposure, marts, performance, prices, valuation

D1, D2, D3 = dt.date(2023, 12, 29), dt.date(2024, 1, 2), dt.date(2024, 1, 3)
LOADED = dt.datetime(2024, 1, 4, tzinfo=dt.timezone.utc)
BAR = "date date, close double, high double, low double, open double, volume bigint, adj_close double, ticker string, ingestion_timestamp timestamp"


@pytest.fixture(scope="module")
def book(spark):
    closes = {"AAA": [100.0, 110.0, 99.0], "BBB": [50.0, 49.0, 51.0], "CCC": [20.0, None, 25.0]}
    rows = []
    for t, cs in closes.items():
        for d, c in zip((D1, D2, D3), cs):
            if c is not None:
                rows.append((d, c, c, c, c, 1, c, t, LOADED))
    bars = spark.createDataFrame(rows, BAR)
    holdings = spark.createDataFrame(
        [
            (1, "P1", "AAA", "10", "90", None, None),
            (2, "P1", "BBB", "20", "55", None, None),
            (3, "P1", "CCC", "40", "20", None, None),
            (4, "P2", "AAA", "5", "100", None, None),
            (5, "P2", "AAA", "5", "80", None, None),
            (6, "P2", "BBB", "10", "50", None, None),
            (7, "P2", "ZZZ", "7", "10", None, None),
            (8, "P3", "ZZZ", "1", "10", None, None),
        ],
        "lot_id bigint, portfolio_id string, ticker string, quantity string, purchase_price string, trade_date string, currency string",
    )
    master = spark.createDataFrame(
        [("AAA", "A Corp", "Tech", "US", "USD", "X"), ("BBB", "B Corp", "Tech", "DE", "EUR", "Y")],
        "ticker string, security_name string, sector string, country string, currency string, exchange string",
    )
    scores = spark.createDataFrame(
        [("AAA", "80", "vendor_a", "2024-01-01"), ("CCC", "60.5", "vendor_a", "2024-01-01")],
        "ticker string, esg_score string, provider string, rating_date string",
    )
    positions = valuation.portfolio_positions(holdings, bars)
    weights = valuation.portfolio_weights(positions)
    returns = prices.daily_returns(bars)
    return dict(bars=bars, holdings=holdings, master=master, scores=scores, positions=positions, weights=weights, returns=returns)


def test_returns_and_latest_prices(book):
    r = {(x.ticker, x.date): x.daily_return_pct for x in book["returns"].collect()}
    assert r[("AAA", D1)] is None and r[("AAA", D2)] == pytest.approx(10) and r[("AAA", D3)] == pytest.approx(-10)
    assert r[("BBB", D3)] == pytest.approx(200 / 49, abs=1e-9)
    assert r[("CCC", D3)] == pytest.approx(25)
    latest = {x.ticker: x.latest_price for x in prices.latest_prices(book["bars"]).collect()}
    assert latest == {"AAA": 99.0, "BBB": 51.0, "CCC": 25.0}


def test_positions_and_weights(book):
    got = sorted(
        (x.portfolio_id, x.ticker, x.market_value, x.cost_basis, x.unrealized_pnl, x.portfolio_value, x.weight_pct)
        for x in book["weights"].collect()
    )
    assert got == sorted(
        [
            ("P1", "AAA", 990.0, 900.0, 90.0, 3010.0, 32.89),
            ("P1", "BBB", 1020.0, 1100.0, -80.0, 3010.0, 33.89),
            ("P1", "CCC", 1000.0, 800.0, 200.0, 3010.0, 33.22),
            ("P2", "AAA", 495.0, 500.0, -5.0, 1500.0, 33.0),
            ("P2", "AAA", 495.0, 400.0, 95.0, 1500.0, 33.0),
            ("P2", "BBB", 510.0, 500.0, 10.0, 1500.0, 34.0),
        ]
    )


def test_exposure_and_esg(book):
    sector = {(x.portfolio_id, x.sector): (x.sector_market_value, x.sector_weight_pct) for x in exposure.sector_exposure(book["weights"], book["master"]).collect()}
    assert sector == {("P1", "Tech"): (2010.0, 66.78), ("P2", "Tech"): (1500.0, 100.0)}
    country = {(x.portfolio_id, x.country): (x.country_market_value, x.country_weight_pct) for x in exposure.country_exposure(book["weights"], book["master"]).collect()}
    assert country == {("P1", "US"): (990.0, 32.89), ("P1", "DE"): (1020.0, 33.89), ("P2", "US"): (990.0, 66.0), ("P2", "DE"): (510.0, 34.0)}
    esg = {x.portfolio_id: x.portfolio_esg_score for x in exposure.portfolio_esg_score(book["weights"], book["scores"]).collect()}
    assert esg == {"P1": 46.41, "P2": 52.8}


def test_attribution_and_daily_performance(book):
    attribution = performance.performance_attribution(book["returns"], book["weights"])
    assert attribution.count() == 17
    c = {(x.lot_id, x.date): x.contribution_pct for x in attribution.collect()}
    assert c[(1, D2)] == 3.289 and c[(1, D3)] == -3.289 and c[(2, D3)] == 1.3833 and c[(3, D3)] == 8.305
    daily = performance.portfolio_daily_performance(book["returns"], book["weights"])
    d = {(x.portfolio_id, x.date): x.portfolio_return_pct for x in daily.collect()}
    assert d == {("P1", D1): None, ("P1", D2): 2.6112, ("P1", D3): 6.3993, ("P2", D1): None, ("P2", D2): 5.92, ("P2", D3): -5.2122}
    fact = {x.portfolio_id: (x.avg_daily_return_pct, x.best_day_return_pct, x.worst_day_return_pct) for x in marts.fact_portfolio_performance(daily).collect()}
    assert fact == {"P1": (4.5053, 6.3993, 2.6112), "P2": (0.3539, 5.92, -5.2122)}
    dates = sorted(tuple(x) for x in marts.dim_date(daily).collect())
    assert dates == [(D1, 2023, 12, 4, 29, "Friday"), (D2, 2024, 1, 1, 2, "Tuesday"), (D3, 2024, 1, 1, 3, "Wednesday")]


def test_dimensions(book):
    assert sorted(x.portfolio_id for x in marts.dim_portfolio(book["positions"]).collect()) == ["P1", "P2"]
    assert sorted(x.ticker for x in marts.dim_security(book["master"]).collect()) == ["AAA", "BBB"]
    assert marts.performance_preview(performance.portfolio_daily_performance(book["returns"], book["weights"]), 2).collect() == [
        Row(portfolio_id="P1", date=D1, portfolio_return_pct=None),
        Row(portfolio_id="P2", date=D1, portfolio_return_pct=None),
    ]

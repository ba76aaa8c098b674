"""Return statistics, risk measures and sketches checked against
brute-force pandas computations over the small tables."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from ledgerlake.operators import approximate, performance, prices, valuation
from ledgerlake.sources.inputs import read_input


@pytest.fixture(scope="module")
def daily(spark, small_dir):
    bars = read_input(spark, small_dir, "market_prices")
    weights = valuation.portfolio_weights(valuation.portfolio_positions(read_input(spark, small_dir, "holdings"), bars))
    d = performance.portfolio_daily_performance(prices.daily_returns(bars), weights)
    return d.cache()


@pytest.fixture(scope="module")
def daily_pdf(daily):
    return daily.toPandas().sort_values(["portfolio_id", "date"], na_position="first")


@pytest.fixture(scope="module")
def returns(spark, small_dir):
    return prices.daily_returns(read_input(spark, small_dir, "market_prices")).cache()


def _factors(g):
    return (1 + g["portfolio_return_pct"].fillna(0.0) / 100).to_numpy()


def test_cumulative_returns(daily, daily_pdf):
    got = daily.transform(performance.cumulative_portfolio_returns).toPandas().set_index(["portfolio_id", "date"])
    for pid, g in daily_pdf.groupby("portfolio_id", dropna=False):
        want = (np.cumprod(_factors(g)) - 1) * 100
        have = got.loc[[(pid, d) for d in g["date"]], "cumulative_return_pct"].to_numpy()
        np.testing.assert_allclose(have, want, rtol=1e-9, atol=1e-9)


def test_max_drawdown(daily, daily_pdf):
    got = {r.portfolio_id: r for r in performance.max_drawdown(daily).collect()}
    for pid, g in daily_pdf.groupby("portfolio_id", dropna=False):
        pid = None if pd.isna(pid) else pid
        growth = np.cumprod(_factors(g))
        peak = np.maximum(1.0, np.maximum.accumulate(growth))
        dd = growth / peak - 1
        assert got[pid].max_drawdown_pct == pytest.approx(min(0.0, dd.min()) * 100, abs=1e-9)
        if dd.min() < 0:
            assert got[pid].trough_date == list(g["date"])[int(np.argmin(dd))]


def test_volatility_and_var(daily, daily_pdf):
    vol = {r.portfolio_id: r for r in performance.portfolio_return_volatility(daily).collect()}
    var = {r.portfolio_id: r for r in performance.historical_var(daily).collect()}
    approx = {r.portfolio_id: r for r in approximate.approx_portfolio_var(daily).collect()}
    for pid, g in daily_pdf.groupby("portfolio_id", dropna=False):
        pid = None if pd.isna(pid) else pid
        r = g["portfolio_return_pct"].dropna().sort_values().to_numpy()
        assert vol[pid].days == len(r) == var[pid].days
        if len(r) >= 2:
            assert vol[pid].daily_volatility_pct == pytest.approx(np.std(r, ddof=1), rel=1e-9)
        if len(r) >= 20:
            m = math.ceil(0.05 * len(r) - 1e-12)
            assert var[pid].var_95_pct == -r[m - 1]
            assert var[pid].expected_shortfall_95_pct == pytest.approx(-r[:m].mean(), abs=1e-9)
            rank = np.searchsorted(r, -approx[pid].var_95_pct, side="left") + 1
            assert abs(rank - math.ceil(0.05 * len(r))) <= 0.01 * len(r) + 1
        else:
            assert var[pid].var_95_pct is None and pid not in approx


def test_monthly_returns(daily, daily_pdf):
    got = {(r.portfolio_id, r.month): r for r in performance.monthly_portfolio_returns(daily).collect()}
    df = daily_pdf.assign(month=pd.to_datetime(daily_pdf["date"]).dt.strftime("%Y-%m"))
    for (pid, month), g in df.groupby(["portfolio_id", "month"], dropna=False):
        pid = None if pd.isna(pid) else pid
        r = g["portfolio_return_pct"].dropna()
        assert got[(pid, month)].days == len(r)
        if len(r):
            assert got[(pid, month)].monthly_return_pct == pytest.approx((np.prod(1 + r / 100) - 1) * 100, abs=1e-4)


def test_rolling_volatility_and_summary(returns):
    pdf = returns.toPandas().sort_values(["ticker", "date"])
    got = returns.transform(performance.rolling_volatility).toPandas().set_index(["ticker", "date"])["volatility_20d_pct"]
    for t, g in pdf.groupby("ticker"):
        r = g["daily_return_pct"].to_numpy(dtype=float)
        for i, d in enumerate(g["date"]):
            window = r[max(0, i - 19): i + 1]
            want = np.std(window, ddof=1) if len(window) == 20 and not np.isnan(window).any() else None
            have = got[(t, d)]
            if want is None:
                assert pd.isna(have)
            else:
                assert have == pytest.approx(want, rel=1e-9)
    summary = {r.ticker: r for r in performance.ticker_return_summary(returns).collect()}
    for t, g in pdf.groupby("ticker"):
        r = g["daily_return_pct"].dropna()
        assert summary[t].days == len(r)
        assert summary[t].mean_return_pct == pytest.approx(r.mean(), rel=1e-9)


def test_sketches_stay_within_their_bounds(spark, small_dir, returns):
    holdings = read_input(spark, small_dir, "holdings")
    exact = holdings.toPandas().dropna(subset=["ticker"]).groupby("ticker")["portfolio_id"].nunique()
    approx = {r.ticker: r.approx_portfolios for r in approximate.approx_holders_per_ticker(holdings).collect()}
    misses = sum(abs(approx[t] - n) > max(1, 0.05 * n) for t, n in exact.items())
    assert misses <= 0.01 * len(exact)
    pdf = returns.toPandas()
    for r in approximate.approx_return_quantiles(returns).collect():
        values = np.sort(pdf.loc[pdf.ticker == r.ticker, "daily_return_pct"].dropna().to_numpy())
        assert r.n == len(values)
        assert r.p01 <= r.p05 <= r.p50 <= r.p95 <= r.p99
        for q, v in ((0.01, r.p01), (0.05, r.p05), (0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            ranks = np.nonzero(values == v)[0] + 1
            assert ranks.size and np.min(np.abs(ranks - math.ceil(q * len(values)))) <= 0.01 * len(values) + 1

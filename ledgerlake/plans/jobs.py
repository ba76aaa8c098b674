"""Runnable jobs: one function ``(spark, source_dir) -> DataFrame`` per result.

``source_dir`` is a folder holding the raw input tables (see
:mod:`ledgerlake.sources.inputs`); it is treated as the bronze layer.  Jobs
that publish a table (silver or gold) build it, and the tables it reads, into
a fresh run folder under the session's shared checkpoint folder, and return
the stored table read back.  Report-style jobs return a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.dates import utc_date

from ledgerlake.operators import (
    approximate,
    clustering,
    currencies,
    drivers,
    exposure,
    holdings,
    marts,
    performance,
    prices,
    quality,
    realised,
    restatements,
    trades,
    valuation,
)
from ledgerlake.plans.refresh import Refresh, RefreshOptions, full_refresh
from ledgerlake.plans.workspace import new_run_root, shared_folder
from ledgerlake.sources import ingest
from ledgerlake.sources.storage import read_table, write_table
from ledgerlake.sources.inputs import (
    ESG_SCORES,
    FX_RATES,
    HOLDINGS,
    MARKET_PRICES,
    SECURITY_MASTER,
    TRADES,
    read_input,
    read_inputs,
)

VALUATION_DATE = dt.date(2024, 12, 31)
# Reporting date and load time of the daily refresh used by the jobs.
REPORT_DATE = dt.date(2025, 6, 30)
LOAD_TIME = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


# ---------------------------------------------------------------------------
# Helpers
# ---------------------------------------------------------------------------


def _bars(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, MARKET_PRICES)


def _holdings(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, HOLDINGS)


def _master(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, SECURITY_MASTER)


def _scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, ESG_SCORES)


def _trades(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, TRADES)


def _securities(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.dim_security(_master(spark, source_dir))


def stored_table(
    spark: SparkSession, source_dir: str, layer: str, name: str, options: RefreshOptions | None = None
) -> DataFrame:
    """Build ``layer.name`` and the tables it reads from the source folder.

    The tables are written under a fresh run folder; the target is returned
    as stored (read back from storage).
    """
    refresh = Refresh(
        spark,
        read_inputs(spark, source_dir),
        new_run_root(spark, name),
        options or RefreshOptions(),
        bronze_is_raw=True,
    )
    refresh.run([(layer, name)])
    return refresh.read(layer, name)


def _positions(spark: SparkSession, source_dir: str) -> DataFrame:
    return valuation.portfolio_positions(_holdings(spark, source_dir), _bars(spark, source_dir))


def _weights(spark: SparkSession, source_dir: str) -> DataFrame:
    return valuation.portfolio_weights(_positions(spark, source_dir))


def _returns(spark: SparkSession, source_dir: str) -> DataFrame:
    return prices.daily_returns(_bars(spark, source_dir))


def _daily_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return performance.portfolio_daily_performance(
        _returns(spark, source_dir), _weights(spark, source_dir), _holdings(spark, source_dir)
    )


# ---------------------------------------------------------------------------
# Silver tables
# ---------------------------------------------------------------------------


def daily_returns_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver daily_returns: close-to-close return per ticker and date."""
    return stored_table(spark, source_dir, "silver", "daily_returns")


def portfolio_positions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver portfolio_positions: every priced lot at its latest close."""
    return stored_table(spark, source_dir, "silver", "portfolio_positions")


def portfolio_weights_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver portfolio_weights: each lot's share of its portfolio."""
    return stored_table(spark, source_dir, "silver", "portfolio_weights")


def sector_exposure_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver sector_exposure: value and percent per portfolio and sector."""
    return stored_table(spark, source_dir, "silver", "sector_exposure")


def country_exposure_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver country_exposure: value and percent per portfolio and country."""
    return stored_table(spark, source_dir, "silver", "country_exposure")


def portfolio_esg_score_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver portfolio_esg_score: weighted ESG score per portfolio."""
    return stored_table(spark, source_dir, "silver", "portfolio_esg_score")


def performance_attribution_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver performance_attribution: each lot's contribution per date."""
    return stored_table(spark, source_dir, "silver", "performance_attribution")


def portfolio_daily_performance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver portfolio_daily_performance: the back-cast daily return."""
    return stored_table(spark, source_dir, "silver", "portfolio_daily_performance")


# ---------------------------------------------------------------------------
# Gold tables
# ---------------------------------------------------------------------------


def dim_security_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold dim_security: one master record per ticker."""
    return stored_table(spark, source_dir, "gold", "dim_security")


def dim_portfolio_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold dim_portfolio: portfolios with a priced lot."""
    return stored_table(spark, source_dir, "gold", "dim_portfolio")


def dim_date_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold dim_date: observed dates with calendar parts."""
    return stored_table(spark, source_dir, "gold", "dim_date")


def fact_portfolio_daily_performance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold fact_portfolio_daily_performance."""
    return stored_table(spark, source_dir, "gold", "fact_portfolio_daily_performance")


def fact_performance_attribution_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold fact_performance_attribution."""
    return stored_table(spark, source_dir, "gold", "fact_performance_attribution")


def fact_portfolio_performance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold fact_portfolio_performance: mean, best and worst daily return."""
    return stored_table(spark, source_dir, "gold", "fact_portfolio_performance")


# ---------------------------------------------------------------------------
# Reports computed on demand
# ---------------------------------------------------------------------------


def latest_prices_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each ticker's close on its own latest date."""
    return prices.latest_prices(_bars(spark, source_dir))


def portfolio_values_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total market value and lot count per portfolio."""
    return valuation.portfolio_values(_positions(spark, source_dir))


def entry_sector_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sector share of each portfolio straight from the raw tables.

    Latest prices, positions, weights and exposure in one lazy plan; no
    intermediate table is stored.
    """
    return exposure.sector_exposure(_weights(spark, source_dir), _master(spark, source_dir))


def performance_preview_job(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """The earliest n rows of daily portfolio performance."""
    return marts.performance_preview(_daily_performance(spark, source_dir), n)


def as_of_positions_job(
    spark: SparkSession, source_dir: str, valuation_date: dt.date = VALUATION_DATE
) -> DataFrame:
    """Every lot valued at its ticker's last close on or before a past date."""
    return valuation.as_of_positions(_holdings(spark, source_dir), _bars(spark, source_dir), valuation_date)


def exposure_by_attribute_job(spark: SparkSession, source_dir: str, by: Sequence[str] = ("currency", "exchange")) -> DataFrame:
    """Exposure of each portfolio by any security master columns."""
    return exposure.exposure_by_attribute(_weights(spark, source_dir), _master(spark, source_dir), by)


def sector_exposure_deduplicated_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sector exposure after dropping exact repeats of master records."""
    return exposure.sector_exposure(_weights(spark, source_dir), _master(spark, source_dir).distinct())


def portfolio_esg_score_deduplicated_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Portfolio ESG score after dropping exact repeats of score rows."""
    return exposure.portfolio_esg_score(_weights(spark, source_dir), _scores(spark, source_dir).distinct())


def esg_coverage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weight with a readable ESG score, and the score over that weight."""
    return exposure.esg_coverage(_weights(spark, source_dir), _scores(spark, source_dir))


def portfolio_overview_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One summary row per portfolio for a report."""
    weights = _weights(spark, source_dir)
    daily = performance.portfolio_daily_performance(_returns(spark, source_dir), weights, _holdings(spark, source_dir))
    return marts.portfolio_overview(
        _positions(spark, source_dir),
        exposure.portfolio_esg_score(weights, _scores(spark, source_dir)),
        marts.fact_portfolio_performance(daily),
    )


def portfolio_value_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each portfolio's value on every trading date from today's lots."""
    return performance.portfolio_value_history(
        _positions(spark, source_dir), _bars(spark, source_dir), _holdings(spark, source_dir)
    )


def value_based_daily_returns_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily return of each portfolio's valued history."""
    return performance.value_based_daily_returns(portfolio_value_history_job(spark, source_dir))


def sector_exposure_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sector weights of each portfolio on every trading date."""
    return performance.sector_exposure_history(
        _positions(spark, source_dir), _bars(spark, source_dir), marts.dim_security(_master(spark, source_dir))
    )


def cumulative_portfolio_returns_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compounded back-cast return to each date."""
    return performance.cumulative_portfolio_returns(_daily_performance(spark, source_dir))


def monthly_portfolio_returns_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compounded back-cast return per calendar month."""
    return performance.monthly_portfolio_returns(_daily_performance(spark, source_dir))


def max_drawdown_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Largest peak-to-trough fall of each portfolio's back-cast value."""
    return performance.max_drawdown(_daily_performance(spark, source_dir))


def portfolio_return_volatility_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily and annualised volatility of the back-cast return."""
    return performance.portfolio_return_volatility(_daily_performance(spark, source_dir))


def historical_var_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-day 95% historical VaR and expected shortfall per portfolio."""
    return performance.historical_var(_daily_performance(spark, source_dir))


def top_contributors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five best and five worst contributing tickers per portfolio."""
    return performance.top_contributors(_returns(spark, source_dir), _weights(spark, source_dir))


def rolling_volatility_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Twenty-day rolling volatility of each ticker's daily return."""
    return performance.rolling_volatility(_returns(spark, source_dir))


def ticker_return_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per ticker statistics of the daily returns."""
    return performance.ticker_return_summary(_returns(spark, source_dir))


# ---------------------------------------------------------------------------
# Holdings reports
# ---------------------------------------------------------------------------


def ticker_holders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per priced ticker: portfolios, lots, net quantity and value held."""
    return holdings.ticker_holders(_positions(spark, source_dir))


def pnl_by_sector_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unrealised P&L of each portfolio by sector."""
    return holdings.pnl_by_sector(_positions(spark, source_dir), marts.dim_security(_master(spark, source_dir)))


def concentration_index_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Herfindahl concentration and effective number of holdings."""
    return holdings.concentration_index(_weights(spark, source_dir))


def top_holdings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten largest tickers of each portfolio."""
    return holdings.top_holdings(_weights(spark, source_dir), 10)


def firmwide_exposure_cube_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Firm-wide value by sector and country with subtotals."""
    return holdings.firmwide_exposure_cube(
        _positions(spark, source_dir), marts.dim_security(_master(spark, source_dir))
    )


def currency_mismatch_lots_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lots whose currency differs from their security's."""
    return holdings.currency_mismatch_lots(_holdings(spark, source_dir), _master(spark, source_dir))


def reference_data_coverage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Priced lots and value lacking a master record or an ESG score."""
    return holdings.reference_data_coverage(
        _weights(spark, source_dir), _master(spark, source_dir), _scores(spark, source_dir)
    )


# ---------------------------------------------------------------------------
# Data quality
# ---------------------------------------------------------------------------


def validate_holdings_job(spark: SparkSession, source_dir: str, strict: bool = False) -> DataFrame:
    """Typed holdings split into a valid table and a quarantine table.

    Both are stored; the result is every row with its ``reason``.  In strict
    mode the job stops before storing anything if a number is malformed.
    """
    raw = _holdings(spark, source_dir)
    if strict:
        bad = quality.bad_number_count(raw).first()["bad_numbers"]
        if bad:
            raise ValueError(f"{bad} holdings rows have a malformed quantity or price")
    root = new_run_root(spark, "validate_holdings")
    write_table(quality.validate_holdings(raw), root, "silver", "holdings_checked")
    checked = read_table(spark, root, "silver", "holdings_checked")
    write_table(checked.where(checked["reason"].isNull()).drop("reason"), root, "silver", "holdings_typed")
    write_table(checked.where(checked["reason"].isNotNull()), root, "silver", "holdings_quarantine")
    valid = read_table(spark, root, "silver", "holdings_typed")
    quarantined = read_table(spark, root, "silver", "holdings_quarantine")
    return valid.selectExpr("*", "CAST(NULL AS STRING) AS reason").unionByName(quarantined)


def validate_market_prices_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted bars (one per ticker and date) and quarantined bars, stored."""
    root = new_run_root(spark, "validate_market_prices")
    write_table(quality.validate_market_prices(_bars(spark, source_dir)), root, "bronze", "market_prices_checked")
    checked = read_table(spark, root, "bronze", "market_prices_checked")
    write_table(checked.where(checked["reason"].isNull()).drop("reason"), root, "bronze", "market_prices_accepted")
    write_table(checked.where(checked["reason"].isNotNull()), root, "bronze", "market_prices_quarantine")
    accepted = read_table(spark, root, "bronze", "market_prices_accepted")
    quarantined = read_table(spark, root, "bronze", "market_prices_quarantine")
    return accepted.selectExpr("*", "CAST(NULL AS STRING) AS reason").unionByName(quarantined)


def unpriced_lots_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lots that no bar prices, with a likely intended ticker."""
    return quality.unpriced_lots(_holdings(spark, source_dir), _bars(spark, source_dir))


def security_master_conflicts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickers with several master records and their sectors."""
    return quality.security_master_conflicts(_master(spark, source_dir))


def price_corrections_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ticker-dates whose close was corrected by a later delivery."""
    return quality.price_corrections(_bars(spark, source_dir))


def late_price_bars_job(spark: SparkSession, source_dir: str, max_lag_days: int = 3) -> DataFrame:
    """Bars loaded more than three days after their date."""
    return quality.late_price_bars(_bars(spark, source_dir), max_lag_days)


def stale_prices_job(spark: SparkSession, source_dir: str, max_age_days: int = 5) -> DataFrame:
    """Tickers whose last bar before the reporting date is too old."""
    return quality.stale_prices(_bars(spark, source_dir), _holdings(spark, source_dir), REPORT_DATE, max_age_days)


def price_gaps_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of trading days on which a ticker has no bar."""
    return quality.price_gaps(_bars(spark, source_dir))


# ---------------------------------------------------------------------------
# Approximate aggregates
# ---------------------------------------------------------------------------


def approx_holders_per_ticker_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct portfolios per ticker (HyperLogLog++)."""
    return approximate.approx_holders_per_ticker(_holdings(spark, source_dir))


def approx_return_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate percentiles of each ticker's daily return."""
    return approximate.approx_return_quantiles(_returns(spark, source_dir))


def approx_portfolio_var_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate one-day 95% VaR per portfolio."""
    return approximate.approx_portfolio_var(_daily_performance(spark, source_dir))


# ---------------------------------------------------------------------------
# Ingestion and the refresh
# ---------------------------------------------------------------------------


def ingest_market_prices_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze market_prices: a trailing year of bars for all tickers, stamped.

    Also stores the per-ticker row audit of the load beside the table.
    """
    bars = ingest.read_bar_files(spark, f"{source_dir.rstrip('/')}/{MARKET_PRICES}.parquet")
    tickers = bars.select("ticker").distinct()
    loaded = ingest.ingest_market_prices(bars, tickers, REPORT_DATE, 12, LOAD_TIME)
    root = new_run_root(spark, "ingest_market_prices")
    write_table(loaded, root, "bronze", MARKET_PRICES)
    stored = read_table(spark, root, "bronze", MARKET_PRICES)
    write_table(ingest.price_row_counts(stored), root, "bronze", "market_prices_audit")
    return stored


def adjust_prices_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split- and dividend-adjusted bars."""
    return ingest.adjust_prices(_bars(spark, source_dir))


def stamp_ingestion_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bars re-stamped with one load time."""
    return ingest.stamp_ingestion(_bars(spark, source_dir), LOAD_TIME)


def price_row_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load audit: bars delivered per ticker."""
    return ingest.price_row_counts(_bars(spark, source_dir))


def refresh_options() -> RefreshOptions:
    """The refresh parameters used by the jobs: all tickers, a trailing
    year to the reporting date, one load time."""
    return RefreshOptions(as_of=REPORT_DATE, months=12, at=LOAD_TIME)


def full_refresh_job(spark: SparkSession, source_dir: str, dedup: bool = False) -> DataFrame:
    """Rebuild all eighteen tables from the raw inputs into a fresh root."""
    opts = RefreshOptions(as_of=REPORT_DATE, months=12, at=LOAD_TIME, dedup=dedup)
    return full_refresh(spark, read_inputs(spark, source_dir), new_run_root(spark, "full_refresh"), opts)


def adjusted_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily portfolio performance of a refresh on adjusted prices."""
    root = new_run_root(spark, "adjusted_refresh")
    full_refresh(spark, read_inputs(spark, source_dir), root, replace(refresh_options(), adjusted=True))
    return read_table(spark, root, "gold", "fact_portfolio_daily_performance")


def table_version_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest prices as they were known at the end of each month of loads.

    Every month replaces the stored table; all its versions are then read back.
    """
    root, bars = new_run_root(spark, "table_version_history"), _bars(spark, source_dir)
    loaded = F.last_day(utc_date("ingestion_timestamp"))
    months = sorted(r[0] for r in bars.select(loaded).distinct().collect())  # one date per month
    for month in months:
        write_table(prices.latest_prices(bars.where(loaded <= F.lit(month))), root, "gold", "latest_prices")
    versions = [
        read_table(spark, root, "gold", "latest_prices", version=number).select(
            F.lit(number).alias("version"), F.lit(month).alias("loaded_until"), "ticker", "latest_date", "latest_price"
        )
        for number, month in enumerate(months, start=1)
    ]
    return reduce(DataFrame.unionByName, versions)


# ---------------------------------------------------------------------------
# Behaviour groups and estimates
# ---------------------------------------------------------------------------


def ticker_correlation_clusters_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clusters of tickers whose daily returns are correlated above 0.8."""
    shared_folder(spark)
    return clustering.ticker_correlation_clusters(_returns(spark, source_dir), 120, 0.8)


def return_regime_clusters_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Behaviour group of each ticker from return, volatility and drawdown."""
    return clustering.return_regime_clusters(_returns(spark, source_dir))


def esg_score_imputation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reported or estimated ESG score for every held, priced ticker."""
    held = _positions(spark, source_dir).select("ticker")
    return clustering.esg_score_imputation(
        marts.dim_security(_master(spark, source_dir)), _returns(spark, source_dir), _scores(spark, source_dir), held
    )


# ---------------------------------------------------------------------------
# Trade history
# ---------------------------------------------------------------------------


def realised_gains_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Realised profit of every sale, matched to the oldest purchases."""
    return trades.realised_gains(_trades(spark, source_dir))


def holdings_from_trades_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchases with units left, written as a holdings file and read back."""
    lots = trades.open_lots(_trades(spark, source_dir), _securities(spark, source_dir))
    path = f"{new_run_root(spark, 'holdings_from_trades')}/landing/holdings"
    ingest.write_text_csv(lots, path)
    return ingest.read_text_csv(spark, path, lots.schema)


def wash_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales at a loss whose units were bought back within 30 days."""
    return trades.wash_sales(_trades(spark, source_dir))


def realised_portfolio_returns_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily return of what each portfolio really held, bought and sold."""
    return realised.realised_portfolio_returns(_trades(spark, source_dir), _bars(spark, source_dir))


def money_weighted_returns_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the money in each portfolio earned, given when it came and went."""
    return realised.money_weighted_returns(_trades(spark, source_dir), _bars(spark, source_dir))


def value_restatements_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-end values that late or corrected records have changed since."""
    return restatements.value_restatements(_trades(spark, source_dir), _bars(spark, source_dir))


# ---------------------------------------------------------------------------
# Currencies, risk, benchmark and liquidity
# ---------------------------------------------------------------------------

BASE_CURRENCY = "EUR"


def base_currency_valuation_job(spark: SparkSession, source_dir: str, base: str = BASE_CURRENCY) -> DataFrame:
    """Value of each portfolio by currency, in that and in one base currency."""
    return currencies.base_currency_valuation(
        _positions(spark, source_dir), _securities(spark, source_dir), read_input(spark, source_dir, FX_RATES), base
    )


def currency_return_effect_job(spark: SparkSession, source_dir: str, base: str = BASE_CURRENCY) -> DataFrame:
    """Daily return in one base currency, by prices and by exchange rates."""
    return currencies.currency_return_effect(
        _positions(spark, source_dir),
        _returns(spark, source_dir),
        _securities(spark, source_dir),
        read_input(spark, source_dir, FX_RATES),
        base,
    )


def risk_contributions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every ticker's share of its portfolio's volatility."""
    return drivers.risk_contributions(_returns(spark, source_dir), _weights(spark, source_dir))


def benchmark_attribution_job(
    spark: SparkSession, source_dir: str, start: dt.date = VALUATION_DATE, end: dt.date = REPORT_DATE
) -> DataFrame:
    """Each portfolio's result against the whole book, by sector."""
    return drivers.benchmark_attribution(
        _holdings(spark, source_dir), _bars(spark, source_dir), _securities(spark, source_dir), start, end
    )


def liquidity_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How fast each portfolio could be sold if all sold at once."""
    return drivers.liquidity_profile(_positions(spark, source_dir), _bars(spark, source_dir))

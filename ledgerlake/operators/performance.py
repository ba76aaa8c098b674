"""Returns, attribution and portfolio performance.

The daily portfolio series is a *constant-weight back-cast*: today's weights
are applied to every past date of each ticker.  It is not realised
performance; ``portfolio_value_history`` and ``value_based_daily_returns``
give the value-based view of the same lots.

Scale notes.  Attribution is a many-to-many join of lots and dates on ticker
(lots x trading days rows).  Portfolio-level series never materialise it:
weights are first summed per portfolio and ticker, which is exact because
``sum_i(r * w_i) = r * sum_i(w_i)``, and :mod:`ledgerlake.operators.daily_totals`
adds them up over dates without a row per holding and date.  For attribution,
tickers held by a large share of all lots are spread over several tasks by
:mod:`ledgerlake.operators.skew` before the date join.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import exact_sum, round_half_up
from ledgerlake.functions.numeric import fixed_point_sum
from ledgerlake.operators.daily_totals import CENTS, PERCENT, daily_totals
from ledgerlake.operators.prices import clean_close, resolve_bars
from ledgerlake.operators.skew import split_hot_keys_join

QUANTITY_SCALE = 9
ATTRIBUTION_COLUMNS = [
    "lot_id",
    "ticker",
    "date",
    "daily_return_pct",
    "portfolio_id",
    "weight_pct",
    "contribution_pct",
]


def _contribution(r: Column, w: Column) -> Column:
    """A lot's unrounded contribution: ``r * w / 100``."""
    return r * w / F.lit(100.0)


def performance_attribution(returns: DataFrame, weights: DataFrame) -> DataFrame:
    """Silver ``performance_attribution``: one row per lot and ticker date.

    ``contribution_pct = round(daily_return_pct * weight_pct / 100, 4)``.
    Repeated lots give identical rows; NULL on each ticker's first date.
    """
    lots = weights.select("lot_id", "portfolio_id", "ticker", "weight_pct")
    r = returns.select("ticker", "date", "daily_return_pct")
    pairs = split_hot_keys_join(lots, r, "ticker", ["lot_id", "portfolio_id"])
    out = pairs.withColumn(
        "contribution_pct",
        round_half_up(_contribution(F.col("daily_return_pct"), F.col("weight_pct")), 4),
    )
    return out.select(*ATTRIBUTION_COLUMNS)


def holding_weights(weights: DataFrame) -> DataFrame:
    """Weights summed per portfolio and ticker (exact), the lots merged.

    A group whose lots all have NULL weight keeps a NULL weight, so the set
    of (portfolio, ticker) pairs is exactly the set of the lots.
    """
    return weights.groupBy("portfolio_id", "ticker").agg(
        exact_sum("weight_pct").alias("weight_pct")
    )


def portfolio_daily_performance(returns: DataFrame, weights: DataFrame, book: DataFrame | None = None) -> DataFrame:
    """Silver ``portfolio_daily_performance``.

    ``portfolio_return_pct = round(sum(r * w / 100), 4)`` over the lots of the
    portfolio whose ticker has a bar that date; NULL products are skipped and
    weights are not rescaled.  A date whose products are all NULL stays, with
    a NULL return.  It cannot be rebuilt from the rounded attribution rows.
    ``book``, by default ``weights``, is read once more to count portfolios and tickers;
    with weights that aren't stored, the raw lots are quicker.
    """
    r = returns.select("ticker", "date", "daily_return_pct")
    held, counted = holding_weights(weights), weights if book is None else book
    daily = daily_totals(held, r, r, "weight_pct", ["daily_return_pct"], PERCENT, divisor=100.0, book=counted)
    return daily.select("portfolio_id", "date", round_half_up("daily_return_pct", 4).alias("portfolio_return_pct"))


def top_contributors(returns: DataFrame, weights: DataFrame, k: int = 5) -> DataFrame:
    """Per portfolio, the k tickers adding most and the k taking away most."""
    # The sum over dates is the same for every holder of a ticker.
    over_dates = returns.groupBy("ticker").agg(fixed_point_sum("daily_return_pct").alias("_r"))
    held = holding_weights(weights.where(F.col("portfolio_id").isNotNull()))
    per_ticker = (
        held.join(over_dates, "ticker")
        .withColumn("contribution_pct", round_half_up(_contribution(F.col("_r"), F.col("weight_pct")), 4))
        .where(F.col("contribution_pct").isNotNull())
    )
    top_w = Window.partitionBy("portfolio_id").orderBy(F.desc("contribution_pct"), F.asc("ticker"))
    bottom_w = Window.partitionBy("portfolio_id").orderBy(F.asc("contribution_pct"), F.asc("ticker"))
    top = per_ticker.withColumn("rank", F.row_number().over(top_w)).withColumn("side", F.lit("top"))
    bottom = per_ticker.withColumn("rank", F.row_number().over(bottom_w)).withColumn(
        "side", F.lit("bottom")
    )
    cols = ["portfolio_id", "side", "rank", "ticker", "contribution_pct"]
    return top.where(F.col("rank") <= k).select(*cols).unionByName(
        bottom.where(F.col("rank") <= k).select(*cols)
    )


# ---------------------------------------------------------------------------
# Compounding of the daily portfolio series
# ---------------------------------------------------------------------------


def _growth_factor(r: str = "portfolio_return_pct") -> Column:
    """``1 + r / 100``; a NULL return is a factor of 1."""
    return F.lit(1.0) + F.coalesce(F.col(r), F.lit(0.0)) / F.lit(100.0)


def _running(order: str = "date") -> Window:
    return (
        Window.partitionBy("portfolio_id")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def cumulative_portfolio_returns(daily: DataFrame) -> DataFrame:
    """Compounded return from the start of the period to each date (unrounded)."""
    growth = F.product(_growth_factor()).over(_running())
    return daily.select(
        "portfolio_id", "date", ((growth - F.lit(1.0)) * F.lit(100.0)).alias("cumulative_return_pct")
    )


def monthly_portfolio_returns(daily: DataFrame) -> DataFrame:
    """Compounded return per portfolio and calendar month ('YYYY-MM')."""
    r = F.col("portfolio_return_pct")
    factor = F.when(r.isNotNull(), F.lit(1.0) + r / F.lit(100.0))
    g = daily.groupBy("portfolio_id", F.date_format("date", "yyyy-MM").alias("month")).agg(
        F.count(r).alias("days"), F.product(factor).alias("_g")
    )
    monthly = F.when(F.col("days") > 0, (F.col("_g") - F.lit(1.0)) * F.lit(100.0))
    return g.select("portfolio_id", "month", "days", round_half_up(monthly, 4).alias("monthly_return_pct"))


def max_drawdown(daily: DataFrame) -> DataFrame:
    """Largest peak-to-trough fall of the compounded back-cast value.

    The value starts at 1 before the first date.  ``peak_date`` is NULL when
    the peak is that starting value; both dates are NULL without a fall.
    """
    run = _running()
    g = daily.select(
        "portfolio_id", "date", F.product(_growth_factor()).over(run).alias("_g")
    )
    g = g.withColumn("_m", F.max("_g").over(run))
    g = g.withColumn(
        "_peak_date", F.max(F.when(F.col("_g") == F.col("_m"), F.col("date"))).over(run)
    )
    peak = F.greatest(F.lit(1.0), F.col("_m"))
    g = g.withColumn("_dd", F.col("_g") / peak - F.lit(1.0)).withColumn(
        "_peak_date", F.when(F.col("_m") > F.lit(1.0), F.col("_peak_date"))
    )
    worst = g.groupBy("portfolio_id").agg(F.min(F.struct("_dd", "date", "_peak_date")).alias("_w"))
    fell = F.col("_w._dd") < F.lit(0.0)
    return worst.select(
        "portfolio_id",
        (F.least(F.col("_w._dd"), F.lit(0.0)) * F.lit(100.0)).alias("max_drawdown_pct"),
        F.when(fell, F.col("_w._peak_date")).alias("peak_date"),
        F.when(fell, F.col("_w.date")).alias("trough_date"),
    )


def portfolio_return_volatility(daily: DataFrame, periods_per_year: int = 252) -> DataFrame:
    """Sample standard deviation of daily returns, and its annualised value."""
    r = F.col("portfolio_return_pct")
    g = daily.groupBy("portfolio_id").agg(F.count(r).alias("days"), F.stddev_samp(r).alias("_sd"))
    sd = F.when(F.col("days") >= 2, F.col("_sd"))
    return g.select(
        "portfolio_id",
        "days",
        sd.alias("daily_volatility_pct"),
        (sd * F.lit(math.sqrt(periods_per_year))).alias("annualised_volatility_pct"),
    )


def historical_var(daily: DataFrame, level: float = 0.95, min_days: int = 20) -> DataFrame:
    """One-day historical value at risk and expected shortfall per portfolio.

    With ``days`` non-NULL returns sorted ascending and
    ``m = ceil((1 - level) * days)``: VaR is minus the m-th smallest return
    and expected shortfall minus the mean of the m smallest.  Each portfolio
    has one row per date, so its sort is bounded by the length of the period.
    """
    r = F.col("portfolio_return_pct")
    valued = daily.where(r.isNotNull())
    w_all = Window.partitionBy("portfolio_id")
    ranked = valued.select(
        "portfolio_id",
        r.alias("r"),
        F.row_number().over(w_all.orderBy("portfolio_return_pct")).alias("_rank"),
        F.count(F.lit(1)).over(w_all).alias("days"),
    )
    # m in whole numbers, so that a tail of 0.05 of 20 days is exactly 1.
    tail = 1 - Fraction(str(level))
    m = F.expr(f"(days * {tail.numerator}L + {tail.denominator - 1}L) div {tail.denominator}L")
    agg = ranked.where(F.col("_rank") <= m).groupBy("portfolio_id", "days").agg(
        F.max(F.struct("_rank", "r")).alias("_mth"),
        exact_sum("r", 4).alias("_sum"),
        F.count(F.lit(1)).alias("_m"),
    )
    enough = F.col("days") >= min_days
    per_portfolio = agg.select(
        "portfolio_id",
        "days",
        F.when(enough, -F.col("_mth.r")).alias("var_95_pct"),
        F.when(enough, -(F.col("_sum") / F.col("_m"))).alias("expected_shortfall_95_pct"),
    )
    everyone = daily.groupBy("portfolio_id").agg(F.count(r).alias("days"))
    missing = everyone.where(F.col("days") == 0).select(
        "portfolio_id",
        "days",
        F.lit(None).cast("double").alias("var_95_pct"),
        F.lit(None).cast("double").alias("expected_shortfall_95_pct"),
    )
    return per_portfolio.unionByName(missing)


# ---------------------------------------------------------------------------
# Ticker-level return statistics
# ---------------------------------------------------------------------------


def rolling_volatility(returns: DataFrame, window_rows: int = 20) -> DataFrame:
    """Sample standard deviation of the last ``window_rows`` daily returns.

    NULL unless the window holds ``window_rows`` rows, all with a return.
    """
    w = Window.partitionBy("ticker").orderBy("date").rowsBetween(-(window_rows - 1), Window.currentRow)
    r = F.col("daily_return_pct")
    full = (F.count(F.lit(1)).over(w) == window_rows) & (F.count(r).over(w) == window_rows)
    return returns.select(
        "ticker", "date", F.when(full, F.stddev_samp(r).over(w)).alias("volatility_20d_pct")
    )


def ticker_return_summary(returns: DataFrame) -> DataFrame:
    """Per ticker: count, mean, spread and extremes of returns, total change."""
    r = F.col("daily_return_pct")
    close = F.col("close")
    g = returns.groupBy("ticker").agg(
        F.count(r).alias("days"),
        F.try_divide(exact_sum(r, 16), F.count(r).cast("double")).alias("mean_return_pct"),
        F.stddev_samp(r).alias("_sd"),
        F.min(r).alias("min_return_pct"),
        F.max(r).alias("max_return_pct"),
        F.min(F.when(close.isNotNull(), F.struct("date", "close"))).alias("_first"),
        F.max(F.when(close.isNotNull(), F.struct("date", "close"))).alias("_last"),
    )
    total = (F.try_divide(F.col("_last.close"), F.col("_first.close")) - F.lit(1.0)) * F.lit(100.0)
    return g.select(
        "ticker",
        "days",
        "mean_return_pct",
        F.when(F.col("days") >= 2, F.col("_sd")).alias("stddev_return_pct"),
        "min_return_pct",
        "max_return_pct",
        F.col("_first.date").alias("first_date"),
        F.col("_last.date").alias("last_date"),
        total.alias("total_return_pct"),
    )


# ---------------------------------------------------------------------------
# Value history of today's lots
# ---------------------------------------------------------------------------


def market_calendar(bars: DataFrame) -> DataFrame:
    """Distinct trading dates of the bar table, numbered 0, 1, ... in order.

    The calendar has one row per trading day, so it stays tiny (a few
    thousand rows for decades) whatever the number of bars.
    """
    dates = bars.select("date").distinct()
    return dates.withColumn("day_index", F.row_number().over(Window.orderBy("date")) - 1)


def carried_prices(bars: DataFrame) -> DataFrame:
    """Each ticker's last known resolved close on every calendar date.

    One row per ticker and trading date from its first bar on; ``price`` is
    the close of the latest resolved bar dated on or before that date (NULL
    if that bar's close is NULL).  Every bar is expanded over the calendar
    days until the ticker's next bar, so the output size is the dense
    ticker-by-date grid and no range join is needed.
    """
    cal = market_calendar(bars)
    bounded = cal.withColumn("_last_index", F.max("day_index").over(Window.partitionBy()))
    resolved = resolve_bars(bars.repartition("ticker")).select("ticker", "date", "close")
    indexed = resolved.join(F.broadcast(bounded), "date")
    nxt = F.lead("day_index").over(Window.partitionBy("ticker").orderBy("day_index"))
    spans = indexed.withColumn("_until", F.coalesce(nxt - F.lit(1), F.col("_last_index")))
    grid = spans.select(
        "ticker",
        F.explode(F.sequence(F.col("day_index"), F.col("_until"))).alias("day_index"),
        F.col("close").alias("price"),
    )
    return grid.join(F.broadcast(cal), "day_index").select("ticker", "date", "price")


def _held_quantities(positions: DataFrame) -> DataFrame:
    """Exact quantity per portfolio and ticker, with the lot count."""
    return (
        positions.where(F.col("quantity").isNotNull())
        .groupBy("portfolio_id", "ticker")
        .agg(exact_sum("quantity", QUANTITY_SCALE).alias("_q"), F.count(F.lit(1)).alias("_n"))
    )


def _valued_history(held: DataFrame, bars: DataFrame, part: str | None = None, book: DataFrame | None = None) -> DataFrame:
    """Held quantity times carried price per portfolio (and ``part``) and date, in cents.

    Quantities are summed exactly and prices keep all their digits; totals of
    products are exact at 8 places, so they don't depend on the order of rows.
    """
    prices = carried_prices(bars).where(F.col("price").isNotNull())
    return daily_totals(held, prices, bars, "_q", ["price"], CENTS, part=part, lots="_n", book=book)


def portfolio_value_history(positions: DataFrame, bars: DataFrame, book: DataFrame | None = None) -> DataFrame:
    """Each portfolio's market value on every trading date (today's lots).

    ``book``, by default ``positions``, is read once more to count portfolios and tickers.
    """
    return _valued_history(_held_quantities(positions), bars, book=positions if book is None else book).select(
        "portfolio_id", "date", F.col("price").alias("market_value"), F.col("lots").alias("priced_lots")
    )


def sector_exposure_history(positions: DataFrame, bars: DataFrame, securities: DataFrame) -> DataFrame:
    """Per portfolio, date and sector: value and share of the valued history.

    ``securities`` is one record per ticker (the security dimension); lots
    of unknown tickers fall under a NULL sector.  Sectors are attached to the
    holdings before dates are.  The portfolio total of a date is the exact sum
    of its unrounded sector sums.
    """
    held = _held_quantities(positions).join(securities.select("ticker", "sector"), "ticker", "left")
    out = _valued_history(held, bars, "sector").select(
        "portfolio_id",
        "date",
        "sector",
        F.col("price").alias("sector_market_value"),
        F.col("total").alias("portfolio_value"),
    )
    pct = round_half_up(
        F.try_divide(F.col("sector_market_value"), F.col("portfolio_value")) * F.lit(100.0), 2
    )
    return out.withColumn("sector_weight_pct", pct)


def value_based_daily_returns(history: DataFrame) -> DataFrame:
    """Daily return of each portfolio's valued history."""
    prev = F.lag("market_value").over(Window.partitionBy("portfolio_id").orderBy("date"))
    out = history.select("portfolio_id", "date", "market_value", prev.alias("previous_value"))
    ret = (F.try_divide(F.col("market_value"), F.col("previous_value")) - F.lit(1.0)) * F.lit(100.0)
    return out.withColumn("value_return_pct", ret)


__all__ = [
    "clean_close",
    "cumulative_portfolio_returns",
    "historical_var",
    "max_drawdown",
    "monthly_portfolio_returns",
    "performance_attribution",
    "portfolio_daily_performance",
    "portfolio_return_volatility",
    "portfolio_value_history",
    "rolling_volatility",
    "sector_exposure_history",
    "ticker_return_summary",
    "top_contributors",
    "value_based_daily_returns",
]

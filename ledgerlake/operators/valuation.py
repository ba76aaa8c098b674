"""Position valuation: typed lots, market value, weights, portfolio totals.

Lots are never merged: the same portfolio and ticker can appear in many
rows, and each row is valued on its own.  A lot whose ticker has no price bar
(exact text match) drops out of valuation.  All inputs must share one
currency; no conversion is made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import exact_sum, parse_number, percent_of, round_half_up
from ledgerlake.operators.prices import latest_prices, prices_as_of

POSITION_VALUE_COLUMNS = ["latest_price", "market_value", "cost_basis", "unrealized_pnl"]


def typed_holdings(holdings: DataFrame) -> DataFrame:
    """Lot number, quantity and purchase price as numbers; other text is NULL."""
    return holdings.withColumns(
        {
            "lot_id": F.col("lot_id").try_cast("long"),
            "quantity": parse_number("quantity"),
            "purchase_price": parse_number("purchase_price"),
        }
    )


def value_lots(lots: DataFrame, prices: DataFrame) -> DataFrame:
    """Join typed lots to one price per ticker and derive the three values.

    ``prices`` has columns ticker, latest_price.  The join is an inner
    equi-join on ticker; the planner (with adaptive execution) broadcasts the
    price side when its measured size is small and otherwise sort-merges,
    splitting the partitions of heavily held tickers.
    """
    holding_cols = lots.columns
    q, p, pp = F.col("quantity"), F.col("latest_price"), F.col("purchase_price")
    valued = lots.join(prices, "ticker", "inner").withColumns(
        {
            "market_value": round_half_up(q * p, 2),
            "cost_basis": round_half_up(q * pp, 2),
            "unrealized_pnl": round_half_up(q * p - q * pp, 2),
        }
    )
    return valued.select(*holding_cols, *POSITION_VALUE_COLUMNS)


def portfolio_positions(holdings: DataFrame, bars: DataFrame) -> DataFrame:
    """Silver ``portfolio_positions``: every priced lot at its latest close."""
    prices = latest_prices(bars).select("ticker", "latest_price")
    return value_lots(typed_holdings(holdings), prices)


def portfolio_values(positions: DataFrame) -> DataFrame:
    """Per portfolio (NULL id as its own): exact sum of market value, lots."""
    return positions.groupBy("portfolio_id").agg(
        exact_sum("market_value").alias("portfolio_value"),
        F.count(F.lit(1)).alias("lots"),
    )


def attach_portfolio_value(rows: DataFrame, totals: DataFrame) -> DataFrame:
    """Add ``portfolio_value`` to each row, matching NULL ids to NULL ids.

    The totals are one row per portfolio, so this is a many-to-one join that
    the planner may broadcast; unlike a window over the portfolio it never
    needs a whole portfolio in one task.
    """
    t = totals.select(F.col("portfolio_id").alias("_pid"), "portfolio_value")
    joined = rows.join(t, rows["portfolio_id"].eqNullSafe(t["_pid"]), "inner")
    return joined.drop("_pid")


def portfolio_weights(positions: DataFrame) -> DataFrame:
    """Silver ``portfolio_weights``: each lot's share of its portfolio.

    ``weight_pct = round(market_value / portfolio_value * 100, 2)``; weights
    are net, so shorts are negative and others can exceed 100.
    """
    totals = portfolio_values(positions).select("portfolio_id", "portfolio_value")
    with_total = attach_portfolio_value(positions, totals)
    out = with_total.withColumn("weight_pct", percent_of("market_value", "portfolio_value", 2))
    return out.select(*positions.columns, "portfolio_value", "weight_pct")


def as_of_positions(holdings: DataFrame, bars: DataFrame, valuation_date) -> DataFrame:
    """Every lot valued at its ticker's last close on or before a past date."""
    prices = prices_as_of(bars, valuation_date)
    lots = typed_holdings(holdings)
    valued = lots.join(prices, "ticker", "inner").withColumn(
        "market_value", round_half_up(F.col("quantity") * F.col("price"), 2)
    )
    return valued.select(
        "lot_id", "portfolio_id", "ticker", "quantity", "price_date", "price", "market_value"
    )

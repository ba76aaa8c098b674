"""Holdings reports: who holds what, concentration, P&L and exposure cubes.

A portfolio's lots are mostly of different tickers and lie in many files, so
adding them up where they are read would combine hardly any rows, but hold most
of them in memory.  Totals by such keys therefore shuffle the lots first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import exact_sum, round_half_up
from ledgerlake.functions.numeric import PRODUCT_SCALE


def ticker_holders(positions: DataFrame) -> DataFrame:
    """Per priced ticker: distinct portfolios, lots, net quantity, value.

    The distinct count is planned as an aggregate on (ticker, portfolio)
    first, so a ticker held by a large share of all lots is spread over many
    tasks before the final count.
    """
    lots = positions.select("ticker", "portfolio_id", "quantity", "market_value")
    return lots.repartition("ticker", "portfolio_id").groupBy("ticker").agg(
        F.countDistinct("portfolio_id").alias("portfolios"),
        F.count(F.lit(1)).alias("lots"),
        exact_sum("quantity", PRODUCT_SCALE).alias("net_quantity"),
        exact_sum("market_value").alias("market_value"),
    )


def pnl_by_sector(positions: DataFrame, securities: DataFrame) -> DataFrame:
    """Unrealised P&L per portfolio and sector (unknown tickers: NULL sector)."""
    sectors = securities.select("ticker", "sector")
    joined = positions.join(sectors, "ticker", "left").select(
        "portfolio_id", "sector", "cost_basis", "market_value", "unrealized_pnl"
    )
    return joined.repartition("portfolio_id", "sector").groupBy("portfolio_id", "sector").agg(
        F.count(F.lit(1)).alias("lots"),
        exact_sum("cost_basis").alias("cost_basis"),
        exact_sum("market_value").alias("market_value"),
        exact_sum("unrealized_pnl").alias("unrealized_pnl"),
    )


def _ticker_weights(weights: DataFrame) -> DataFrame:
    """Weights and values per portfolio and ticker, lots merged (exact)."""
    kept = weights.where(F.col("portfolio_id").isNotNull() & F.col("weight_pct").isNotNull())
    lots = kept.select("portfolio_id", "ticker", "weight_pct", "market_value")
    return lots.repartition("portfolio_id").groupBy("portfolio_id", "ticker").agg(
        exact_sum("weight_pct").alias("weight_pct"), exact_sum("market_value").alias("market_value")
    )


def concentration_index(weights: DataFrame) -> DataFrame:
    """Herfindahl index of ticker weights and the effective number of holdings."""
    per_ticker = _ticker_weights(weights).withColumn("_w", F.col("weight_pct") / F.lit(100.0))
    g = per_ticker.groupBy("portfolio_id").agg(
        F.count(F.lit(1)).alias("tickers"),
        exact_sum(F.col("_w") * F.col("_w"), PRODUCT_SCALE).alias("hhi"),
        F.max(F.col("_w") * F.lit(100.0)).alias("largest_weight_pct"),
    )
    return g.select(
        "portfolio_id",
        "tickers",
        "hhi",
        F.try_divide(F.lit(1.0), F.when(F.col("hhi") != 0, F.col("hhi"))).alias("effective_holdings"),
        "largest_weight_pct",
    )


def top_holdings(weights: DataFrame, k: int = 10) -> DataFrame:
    """The k largest tickers of each portfolio by weight (ties by ticker)."""
    per_ticker = _ticker_weights(weights)
    order = Window.partitionBy("portfolio_id").orderBy(F.desc("weight_pct"), F.asc("ticker"))
    ranked = per_ticker.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("portfolio_id", "rank", "ticker", "weight_pct", "market_value")


CUBE_LEVELS = {0: "sector_country", 1: "sector", 2: "country", 3: "total"}


def firmwide_exposure_cube(positions: DataFrame, securities: DataFrame) -> DataFrame:
    """Firm-wide value by sector and country, with subtotals and a total.

    A ``cube`` over (sector, country); ``level`` tells a subtotal apart from
    a group whose own value is NULL.  The cube is small (sectors x
    countries), so the share of the grand total is a window over it.
    """
    attrs = securities.select("ticker", "sector", "country")
    joined = positions.join(attrs, "ticker", "left")
    cube = joined.cube("sector", "country").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("lots"),
        exact_sum("market_value").alias("market_value"),
    )
    level = F.create_map(*[x for k, v in CUBE_LEVELS.items() for x in (F.lit(k), F.lit(v))])[F.col("_gid")]
    total = F.max(F.when(F.col("_gid") == 3, F.col("market_value"))).over(Window.partitionBy())
    return cube.select(
        level.alias("level"),
        "sector",
        "country",
        "lots",
        "market_value",
        round_half_up(F.try_divide(F.col("market_value"), total) * F.lit(100.0), 4).alias("share_pct"),
    )


def currency_mismatch_lots(holdings: DataFrame, master: DataFrame) -> DataFrame:
    """Lots whose currency differs from a master record of their ticker.

    NULL differs from any value, two NULLs count as equal; a lot appears
    once per master record of its ticker it disagrees with.
    """
    m = master.where(F.col("ticker").isNotNull()).select(
        F.col("ticker").alias("_t"), F.col("currency").alias("security_currency")
    )
    lots = holdings.where(F.col("ticker").isNotNull())
    joined = lots.join(m, lots["ticker"] == m["_t"], "inner")
    return joined.where(~F.col("currency").eqNullSafe(F.col("security_currency"))).select(
        "lot_id", "portfolio_id", "ticker", F.col("currency").alias("lot_currency"), "security_currency"
    )


def reference_data_coverage(weights: DataFrame, master: DataFrame, scores: DataFrame) -> DataFrame:
    """Per portfolio: priced lots and value without a master record or score.

    The sets of known tickers are distinct-reduced before the join, so a
    ticker with repeated records still matches each lot once.
    """
    in_master = master.select("ticker").distinct().withColumn("_has_master", F.lit(True))
    in_scores = scores.select("ticker").distinct().withColumn("_has_score", F.lit(True))
    lots = weights.select("portfolio_id", "ticker", "market_value")
    flagged = lots.join(in_master, "ticker", "left").join(in_scores, "ticker", "left")
    no_master = F.col("_has_master").isNull()
    no_score = F.col("_has_score").isNull()
    return flagged.groupBy("portfolio_id").agg(
        F.count(F.lit(1)).alias("lots"),
        F.count(F.when(no_master, 1)).alias("lots_without_master"),
        F.count(F.when(no_score, 1)).alias("lots_without_score"),
        F.coalesce(exact_sum(F.when(no_master, F.col("market_value"))), F.lit(0.0)).alias("value_without_master"),
        F.coalesce(exact_sum(F.when(no_score, F.col("market_value"))), F.lit(0.0)).alias("value_without_score"),
    )


__all__ = [
    "concentration_index",
    "currency_mismatch_lots",
    "firmwide_exposure_cube",
    "pnl_by_sector",
    "reference_data_coverage",
    "ticker_holders",
    "top_holdings",
]

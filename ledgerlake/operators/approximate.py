"""Approximate aggregates in bounded memory for very large books.

Each uses a mergeable sketch built by Spark's own aggregates, so memory per
group is fixed however many rows the group has: HyperLogLog++ for distinct
counts and Greenwald-Khanna summaries for quantiles.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILE_LEVELS = (0.01, 0.05, 0.5, 0.95, 0.99)
# Relative accuracy of the quantile sketches: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_holders_per_ticker(holdings: DataFrame) -> DataFrame:
    """Per ticker: exact lot count and approximate distinct portfolios.

    A sketch takes 13 KB, so rows are shuffled by ticker first: otherwise every
    task that reads lots would hold, and send, a sketch of nearly every ticker.
    """
    return (
        holdings.where(F.col("ticker").isNotNull())
        .select("ticker", "portfolio_id")
        .repartition("ticker")
        .groupBy("ticker")
        .agg(
            F.count(F.lit(1)).alias("lots"),
            F.approx_count_distinct("portfolio_id", DISTINCT_RSD).alias("approx_portfolios"),
        )
    )


def _level_name(q: float) -> str:
    return f"p{int(round(q * 100)):02d}"


def approx_return_quantiles(returns: DataFrame) -> DataFrame:
    """Approximate 1/5/50/95/99th percentiles of each ticker's daily return."""
    r = F.col("daily_return_pct")
    g = (
        returns.where(r.isNotNull())
        .groupBy("ticker")
        .agg(
            F.count(r).alias("n"),
            F.percentile_approx(r, list(QUANTILE_LEVELS), QUANTILE_ACCURACY).alias("_q"),
        )
    )
    return g.select(
        "ticker", "n", *[F.col("_q")[i].alias(_level_name(q)) for i, q in enumerate(QUANTILE_LEVELS)]
    )


def approx_portfolio_var(daily: DataFrame, level: float = 0.95, min_days: int = 20) -> DataFrame:
    """Approximate one-day historical VaR per portfolio (sketch quantile)."""
    r = F.col("portfolio_return_pct")
    g = (
        daily.where(r.isNotNull())
        .groupBy("portfolio_id")
        .agg(F.count(r).alias("days"), F.percentile_approx(r, float(1 - Fraction(str(level))), QUANTILE_ACCURACY).alias("_q"))
    )
    return g.where(F.col("days") >= min_days).select("portfolio_id", "days", (-F.col("_q")).alias("var_95_pct"))

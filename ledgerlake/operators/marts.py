"""Gold marts: dimensions, facts and reports over the silver tables.

The star schema uses natural keys (ticker, portfolio_id, date) and keeps no
history: every refresh replaces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import exact_sum, round_half_up

SECURITY_ORDER = ["security_name", "sector", "country", "currency", "exchange"]


def dim_security(master: DataFrame) -> DataFrame:
    """One master record per ticker, held or not.

    Of a ticker's records the first by security_name, sector, country,
    currency, exchange (ascending by code point, NULLs last) is kept, so the
    choice is repeatable.  It is a hash aggregate of ``min(struct(...))``,
    which combines map-side and needs no sort of the master.
    """
    order = [c for c in SECURITY_ORDER if c in master.columns]
    rest = [c for c in master.columns if c != "ticker" and c not in order]
    keyed = []
    for c in order:
        keyed += [F.col(c).isNull().alias(f"_null_{c}"), F.col(c)]
    pick = F.min(F.struct(*keyed, *[F.col(c) for c in rest])).alias("_first")
    kept = master.groupBy("ticker").agg(pick)
    return kept.select("ticker", *[F.col(f"_first.{c}").alias(c) for c in order + rest]).select(
        *master.columns
    )


def dim_portfolio(positions: DataFrame) -> DataFrame:
    """Distinct portfolios with at least one priced lot."""
    return positions.select("portfolio_id").distinct()


def dim_date(daily: DataFrame) -> DataFrame:
    """Observed dates of the daily series with their calendar parts."""
    d = F.col("date")
    return daily.select("date").distinct().select(
        "date",
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.quarter(d).alias("quarter"),
        F.dayofmonth(d).alias("day"),
        F.date_format(d, "EEEE").alias("day_name"),
    )


def fact_portfolio_daily_performance(daily: DataFrame) -> DataFrame:
    """The daily portfolio series published unchanged."""
    return daily.select("portfolio_id", "date", "portfolio_return_pct")


def fact_performance_attribution(attribution: DataFrame) -> DataFrame:
    """Per-lot attribution published unchanged (identical rows kept)."""
    return attribution.select(
        "lot_id", "ticker", "date", "daily_return_pct", "portfolio_id", "weight_pct", "contribution_pct"
    )


def fact_portfolio_performance(daily: DataFrame) -> DataFrame:
    """Per portfolio: arithmetic mean, best and worst daily return (4 places)."""
    r = F.col("portfolio_return_pct")
    g = daily.groupBy("portfolio_id").agg(
        exact_sum(r, 4).alias("_sum"), F.count(r).alias("_n"), F.max(r).alias("_max"), F.min(r).alias("_min")
    )
    mean = F.try_divide(F.col("_sum"), F.col("_n").cast("double"))
    return g.select(
        "portfolio_id",
        round_half_up(mean, 4).alias("avg_daily_return_pct"),
        round_half_up("_max", 4).alias("best_day_return_pct"),
        round_half_up("_min", 4).alias("worst_day_return_pct"),
    )


def performance_preview(daily: DataFrame, n: int = 20) -> DataFrame:
    """The n earliest rows of the daily series, by date then portfolio id.

    Sort plus limit plans as a distributed top-n: each partition keeps its n
    best rows and only those are merged.
    """
    return daily.orderBy(F.asc("date"), F.asc_nulls_first("portfolio_id")).limit(n)


def portfolio_overview(
    positions: DataFrame, esg: DataFrame, performance: DataFrame
) -> DataFrame:
    """One report row per portfolio: value, P&L, ESG score and statistics."""
    base = positions.groupBy("portfolio_id").agg(
        F.count(F.lit(1)).alias("lots"),
        exact_sum("market_value").alias("portfolio_value"),
        exact_sum("cost_basis").alias("cost_basis"),
        exact_sum("unrealized_pnl").alias("unrealized_pnl"),
    )
    e = esg.select(F.col("portfolio_id").alias("_e_pid"), "portfolio_esg_score")
    p = performance.select(
        F.col("portfolio_id").alias("_p_pid"),
        "avg_daily_return_pct",
        "best_day_return_pct",
        "worst_day_return_pct",
    )
    out = base.join(e, base["portfolio_id"].eqNullSafe(e["_e_pid"]), "left").join(
        p, base["portfolio_id"].eqNullSafe(p["_p_pid"]), "left"
    )
    return out.select(
        "portfolio_id",
        "lots",
        "portfolio_value",
        "cost_basis",
        "unrealized_pnl",
        "portfolio_esg_score",
        "avg_daily_return_pct",
        "best_day_return_pct",
        "worst_day_return_pct",
    )

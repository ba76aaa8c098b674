"""Exposure of portfolios to security attributes, and ESG scores.

Exposure joins position weights to the *raw* security master, as the daily
refresh does: a ticker with two master records counts twice, and a ticker
with none adds nothing to the numerator while staying in the portfolio total.
The refresh's ``dedup`` option first drops exact repeats of master and score
records.  Rows with a NULL portfolio id are left out of exposures.

The master and the scores are reference tables (thousands of rows per unit
of scale); the join with them is left to the planner, which broadcasts them
when their measured size allows and sort-merges otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import exact_sum, parse_number, percent_of, round_half_up
from ledgerlake.functions.numeric import PRODUCT_SCALE


def exposure(weights: DataFrame, master: DataFrame, by: str) -> DataFrame:
    """Market value and percent of each portfolio per value of a master column.

    One row per portfolio_id and value of ``by`` (NULL is its own group).
    The portfolio total is carried from ``weights`` rather than recomputed,
    so lots without a master record still count in the denominator.
    """
    value_name = f"{by}_market_value"
    lots = weights.where(F.col("portfolio_id").isNotNull()).select(
        "portfolio_id", "ticker", "market_value", "portfolio_value"
    )
    attrs = master.select("ticker", by)
    grouped = lots.join(attrs, "ticker", "inner").groupBy("portfolio_id", by).agg(
        exact_sum("market_value").alias(value_name),
        F.max("portfolio_value").alias("portfolio_value"),
    )
    return grouped.select(
        "portfolio_id",
        by,
        value_name,
        "portfolio_value",
        percent_of(value_name, "portfolio_value", 2).alias(f"{by}_weight_pct"),
    )


def sector_exposure(weights: DataFrame, master: DataFrame) -> DataFrame:
    """Silver ``sector_exposure``."""
    return exposure(weights, master, "sector")


def country_exposure(weights: DataFrame, master: DataFrame) -> DataFrame:
    """Silver ``country_exposure``."""
    return exposure(weights, master, "country")


def exposure_by_attribute(weights: DataFrame, master: DataFrame, by: Sequence[str]) -> DataFrame:
    """Exposure by several master columns at once, named in ``attribute``.

    Every master record becomes a row per column, so positions are joined and
    added up once, however many columns there are.
    """
    entry = lambda c: F.struct(F.lit(c).alias("attribute"), F.col(c).cast("string").alias("attribute_value"))
    attributes = master.select("ticker", F.inline(F.array(*map(entry, by))))
    lots = weights.where(F.col("portfolio_id").isNotNull()).select(
        "portfolio_id", "ticker", "market_value", "portfolio_value"
    )
    keys = ["attribute", "portfolio_id", "attribute_value"]
    grouped = lots.join(attributes, "ticker").groupBy(*keys).agg(
        exact_sum("market_value").alias("exposure_market_value"), F.max("portfolio_value").alias("portfolio_value")
    )
    share = percent_of("exposure_market_value", "portfolio_value", 2)
    return grouped.select(*keys, "exposure_market_value", "portfolio_value", share.alias("exposure_weight_pct"))


def typed_scores(scores: DataFrame) -> DataFrame:
    """ESG scores with ``esg_score`` read as a number (other text NULL)."""
    return scores.withColumn("esg_score", parse_number("esg_score"))


def portfolio_esg_score(weights: DataFrame, scores: DataFrame) -> DataFrame:
    """Silver ``portfolio_esg_score``: ``round(sum(weight_pct * score) / 100, 2)``.

    Every score row of a ticker counts (two providers both count).  The
    divisor is always 100, so unscored lots count as zero; a portfolio with
    no joined score row has no row.
    """
    s = typed_scores(scores).select("ticker", "esg_score")
    lots = weights.select("portfolio_id", "ticker", "weight_pct")
    total = exact_sum(F.col("weight_pct") * F.col("esg_score"), PRODUCT_SCALE)
    per_portfolio = lots.join(s, "ticker", "inner").groupBy("portfolio_id").agg(total.alias("_s"))
    return per_portfolio.select(
        "portfolio_id", round_half_up(F.col("_s") / F.lit(100.0), 2).alias("portfolio_esg_score")
    )


def esg_coverage(weights: DataFrame, scores: DataFrame) -> DataFrame:
    """Per portfolio: weight carrying a readable score, and the score over it.

    A ticker's score is the mean of its readable score rows.  Lots without a
    readable score are not covered; ``covered_esg_score`` divides by the
    covered weight instead of 100.
    """
    readable = typed_scores(scores).where(F.col("esg_score").isNotNull())
    per_ticker = readable.groupBy("ticker").agg(
        F.try_divide(
            exact_sum("esg_score", PRODUCT_SCALE), F.count("esg_score").cast("double")
        ).alias("_score")
    )
    lots = weights.select("portfolio_id", "ticker", "weight_pct").join(per_ticker, "ticker", "left")
    covered = F.col("_score").isNotNull()
    agg = lots.groupBy("portfolio_id").agg(
        F.coalesce(exact_sum(F.when(covered, F.col("weight_pct"))), F.lit(0.0)).alias("covered_weight_pct"),
        exact_sum(F.when(covered, F.col("weight_pct") * F.col("_score")), PRODUCT_SCALE).alias("_ws"),
    )
    score = F.when(
        F.col("covered_weight_pct") != 0, F.try_divide(F.col("_ws"), F.col("covered_weight_pct"))
    )
    return agg.select("portfolio_id", "covered_weight_pct", round_half_up(score, 2).alias("covered_esg_score"))

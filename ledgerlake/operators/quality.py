"""Data-quality checks on the raw inputs.

Validation keeps every input row and labels it with the first rule it
breaks, so valid and quarantined rows always add up to the input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import nan_to_null, parse_number, trim_space
from ledgerlake.functions.dates import utc_epoch_day
from ledgerlake.functions.numeric import NUMBER_PATTERN
from ledgerlake.operators.performance import market_calendar


def _is_number_text(c: str):
    return trim_space(c).rlike(NUMBER_PATTERN) & F.col(c).isNotNull()


def _blank(c: str):
    return F.col(c).isNull() | (trim_space(c) == "")


def _first_copy_rank(df: DataFrame, within: list[str] | None = None) -> F.Column:
    """1 for one row of each group of identical rows, 2, 3, ... for the rest.

    Identical rows are interchangeable, so which one is kept does not show
    in the result.  ``within`` names a prefix of the columns the caller has
    already clustered by, so the window adds a sort but no shuffle.
    """
    keys = (within or []) + [c for c in df.columns if c not in (within or [])]
    return F.row_number().over(Window.partitionBy(*keys).orderBy(*keys))


def validate_holdings(holdings: DataFrame) -> DataFrame:
    """Typed holdings with a quarantine ``reason`` (NULL for a valid lot).

    Rules, first failure wins: missing_key, bad_quantity, bad_price,
    duplicate (an exact copy; one of each set of copies is not flagged).
    """
    copy_rank = _first_copy_rank(holdings)
    reason = (
        F.when(_blank("portfolio_id") | _blank("ticker"), "missing_key")
        .when(~_is_number_text("quantity"), "bad_quantity")
        .when(~_is_number_text("purchase_price"), "bad_price")
        .when(copy_rank > 1, "duplicate")
    )
    return holdings.select(
        *[
            parse_number(c).alias(c) if c in ("quantity", "purchase_price") else F.col(c)
            for c in holdings.columns
        ],
        reason.alias("reason"),
    )


def bad_number_count(holdings: DataFrame) -> DataFrame:
    """Raw rows with a malformed number, whatever else is wrong with them."""
    bad = ~_is_number_text("quantity") | ~_is_number_text("purchase_price")
    return holdings.agg(F.count_if(bad).alias("bad_numbers"))


def validate_market_prices(bars: DataFrame) -> DataFrame:
    """Every delivered bar with a quarantine ``reason`` (NULL for the good one).

    Rules, first failure wins: duplicate, superseded, missing_close,
    nonpositive_close, high_below_low.  Both windows partition by ticker and
    date, so the bars are shuffled once.
    """
    bars = bars.withColumn("close", nan_to_null("close"))
    per_day = Window.partitionBy("ticker", "date")
    latest_load = F.max("ingestion_timestamp").over(per_day)
    close = F.col("close")
    reason = (
        F.when(_first_copy_rank(bars, ["ticker", "date"]) > 1, "duplicate")
        .when(F.col("ingestion_timestamp") < latest_load, "superseded")
        .when(close.isNull(), "missing_close")
        .when(close <= 0, "nonpositive_close")
        .when(F.col("high") < F.col("low"), "high_below_low")
    )
    return bars.select(*bars.columns, reason.alias("reason"))


def unpriced_lots(holdings: DataFrame, bars: DataFrame) -> DataFrame:
    """Lots no bar prices (exact ticker), with a likely intended ticker."""
    priced = bars.select("ticker").distinct()
    unpriced = holdings.join(priced, "ticker", "left_anti")
    near = priced.select(F.col("ticker").alias("near_match"))
    guess = F.upper(trim_space("ticker"))
    return unpriced.join(near, guess == F.col("near_match"), "left").select(
        "lot_id", "portfolio_id", "ticker", "near_match"
    )


def security_master_conflicts(master: DataFrame) -> DataFrame:
    """Tickers with two or more master records, and their sector texts."""
    keyed = master.where(F.col("ticker").isNotNull())
    counts = keyed.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("records"),
        F.array_sort(F.collect_set("sector")).alias("sectors"),
        F.max(F.col("sector").isNull()).alias("has_null_sector"),
    )
    distinct_counts = keyed.distinct().groupBy("ticker").agg(F.count(F.lit(1)).alias("distinct_records"))
    return (
        counts.where(F.col("records") >= 2)
        .join(distinct_counts, "ticker")
        .select("ticker", "records", "distinct_records", "sectors", "has_null_sector")
    )


def price_corrections(bars: DataFrame) -> DataFrame:
    """Ticker-dates delivered again with a different close.

    NULL and NaN closes count together as one 'missing' value.
    """
    bars = bars.withColumn("close", nan_to_null("close"))
    g = bars.groupBy("ticker", "date").agg(
        F.count(F.lit(1)).alias("deliveries"),
        (F.countDistinct("close") + F.max(F.col("close").isNull().cast("int"))).alias("_values"),
        F.min(F.struct("ingestion_timestamp", "close")).alias("_first"),
        F.max(F.struct("ingestion_timestamp", "close")).alias("_last"),
    )
    return g.where(F.col("_values") >= 2).select(
        "ticker",
        "date",
        "deliveries",
        F.col("_first.close").alias("first_close"),
        F.col("_last.close").alias("final_close"),
        F.col("_first.ingestion_timestamp").alias("first_loaded"),
        F.col("_last.ingestion_timestamp").alias("last_loaded"),
    )


def load_lag_days(date_col: str = "date", loaded_col: str = "ingestion_timestamp") -> F.Column:
    """Calendar days from a trading date to the UTC date of its load.

    Computed from epoch days, so it does not depend on the session time zone.
    """
    return (utc_epoch_day(loaded_col) - F.unix_date(F.col(date_col))).cast("int")


def late_price_bars(bars: DataFrame, max_lag_days: int = 3) -> DataFrame:
    """Bars loaded more than ``max_lag_days`` after their trading date."""
    lagged = bars.select("ticker", "date", "ingestion_timestamp", load_lag_days().alias("lag_days"))
    return lagged.where(F.col("lag_days") > max_lag_days)


def stale_prices(bars: DataFrame, holdings: DataFrame, as_of: dt.date, max_age_days: int = 5) -> DataFrame:
    """Tickers whose last bar on or before ``as_of`` is too old, with lots held."""
    end = F.lit(as_of).cast("date")
    last = bars.where(F.col("date") <= end).groupBy("ticker").agg(F.max("date").alias("last_date"))
    aged = last.withColumn("age_days", F.datediff(end, F.col("last_date"))).where(
        F.col("age_days") > max_age_days
    )
    held = holdings.groupBy("ticker").agg(F.count(F.lit(1)).alias("lots_held"))
    return aged.join(held, "ticker", "left").select(
        "ticker", "last_date", "age_days", F.coalesce(F.col("lots_held"), F.lit(0)).cast("long").alias("lots_held")
    )


def price_gaps(bars: DataFrame) -> DataFrame:
    """Runs of market trading days on which a ticker has no bar.

    The market calendar (distinct dates of all bars) is numbered once; a gap
    between a ticker's consecutive dates is the difference of their numbers.
    """
    cal = market_calendar(bars)
    days = bars.select("ticker", "date").distinct().join(F.broadcast(cal), "date")
    nxt = Window.partitionBy("ticker").orderBy("day_index")
    spans = days.select(
        "ticker",
        F.col("date").alias("gap_start"),
        F.lead("date").over(nxt).alias("gap_end"),
        (F.lead("day_index").over(nxt) - F.col("day_index") - F.lit(1)).cast("int").alias("missing_days"),
    )
    return spans.where(F.col("missing_days") >= 1)

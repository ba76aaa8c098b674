"""Price bars: resolution of repeated deliveries, latest prices, returns.

A bar can be delivered more than once: as an exact copy, or later with a
corrected close and a later ``ingestion_timestamp``.  Every analytic works on
*resolved* bars: per ticker and date the latest-loaded bar counts.  Ties on
the load time (possible only after a load was re-stamped with one time) go to
the highest close, a NULL close losing.  A NaN close counts as NULL.

Tickers are compared exactly: no trimming, no case folding.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import nan_to_null

KEY = ["ticker", "date"]


def clean_close(bars: DataFrame) -> DataFrame:
    """Bars with a NaN close turned into NULL, all else unchanged."""
    return bars.withColumn("close", nan_to_null("close"))


def _resolution_struct(bars: DataFrame, first: list[str]) -> Column:
    """A struct whose maximum picks the latest-loaded bar of a group.

    Fields: ``first`` (the ordering keys), then the load time and the close
    (the tie-break), then every other column so the whole bar is carried.
    """
    order = list(first) + ["ingestion_timestamp", "close"]
    rest = [c for c in bars.columns if c not in order and c not in KEY]
    return F.struct(*[F.col(c) for c in order + rest])


def resolve_bars(bars: DataFrame) -> DataFrame:
    """One bar per ticker and date: the latest-loaded delivery.

    Implemented as a hash aggregate of ``max(struct(load time, close, ...))``,
    which combines map-side.  If the caller has already clustered the bars by
    ticker, the aggregate reuses that partitioning and adds no shuffle.
    """
    bars = clean_close(bars)
    columns = bars.columns
    resolved = bars.groupBy(*KEY).agg(F.max(_resolution_struct(bars, [])).alias("_bar"))
    return resolved.select(*KEY, "_bar.*").select(*columns)


def latest_prices(bars: DataFrame) -> DataFrame:
    """Each ticker's close on its own latest date (no staleness limit).

    Columns: ticker, latest_date, latest_price.  A NULL or NaN close on the
    latest date gives a NULL price even if earlier dates have one.

    The latest date per ticker is a hash aggregate; only the bars of that
    date are joined back and resolved, so the bar table is never sorted.
    """
    bars = clean_close(bars)
    last_day = bars.groupBy("ticker").agg(F.max("date").alias("date"))
    on_last_day = bars.select("ticker", "date", "ingestion_timestamp", "close").join(
        last_day, ["ticker", "date"], "left_semi"
    )
    pick = F.max(F.struct("ingestion_timestamp", "close")).alias("_last")
    return on_last_day.groupBy("ticker", "date").agg(pick).select(
        "ticker",
        F.col("date").alias("latest_date"),
        F.col("_last.close").alias("latest_price"),
    )


def prices_as_of(bars: DataFrame, valuation_date) -> DataFrame:
    """Each ticker's last resolved close on or before ``valuation_date``.

    Columns: ticker, price_date, price.  The date filter is pushed to the scan.
    """
    on_or_before = bars.where(F.col("date") <= F.lit(valuation_date).cast("date"))
    return latest_prices(on_or_before).withColumnsRenamed(
        {"latest_date": "price_date", "latest_price": "price"}
    )


RETURN_COLUMNS = [
    "ticker",
    "date",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "adj_close",
    "previous_close",
    "daily_return_pct",
]


def returns_from_resolved(resolved: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Close-to-close returns over resolved bars (one row per ticker, date).

    ``previous_close`` is the close of the ticker's nearest earlier date,
    however long the gap; ``daily_return_pct`` is
    ``(close - previous_close) / previous_close * 100``, NULL on the first
    date, for NULL closes and for a previous close of 0.  ``keep`` names
    further columns to pass on.
    """
    by_ticker = Window.partitionBy("ticker").orderBy("date")
    prev = F.lag("close").over(by_ticker)
    out = resolved.withColumn("previous_close", prev).withColumn(
        "daily_return_pct",
        F.try_divide(F.col("close") - F.col("previous_close"), F.col("previous_close")) * F.lit(100.0),
    )
    return out.select(*RETURN_COLUMNS, *keep)


def daily_returns(bars: DataFrame) -> DataFrame:
    """Silver ``daily_returns`` from raw bars.

    The bars are hash-partitioned by ticker once; the resolution aggregate
    and the ordered window then both reuse that partitioning, so the whole
    job costs a single shuffle of the bars.
    """
    resolved = resolve_bars(bars.repartition("ticker"))
    return returns_from_resolved(resolved)

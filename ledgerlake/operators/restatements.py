"""Portfolio values as they were reported, against what is known today.

Trades and bars have two dates: the day they are about and the moment they were
written.  A month end is reported from what was written by then, and restated
from everything.  Each version of a record is what is known from the month it
arrives in until the month it is replaced in.  So a trade adds its units once,
in the month from which it counts, and takes them back in the month that
replaces it; running totals give the units of every month, and no record is
repeated for later months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import utc_date
from ledgerlake.operators.prices import clean_close
from ledgerlake.operators.skew import hot_keys, split_hot_keys_join
from ledgerlake.operators.trades import POSITION, UNITS, is_usable, worth

#: A month is reported from records written before this day after its last one.
REPORTED_AFTER = 2


def _month(date: Column) -> Column:
    """Number of the month of a date; its last day is the first month end on or
    after the date."""
    return F.year(date) * 12 + F.month(date) - 1


def _month_end(month: Column) -> Column:
    return F.last_day(F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1)))


def _known_in(date: Column, written: Column) -> Column:
    """First month whose report covers ``date`` and what was ``written`` then."""
    return _month(F.greatest(date, F.date_sub(utc_date(written), REPORTED_AFTER - 1)))


def _ledger(trades: DataFrame) -> DataFrame:
    """Units by position and month: how they change as reported and as restated."""
    # One shuffle serves both steps, and no task sorts all records of the files it reads.
    records = trades.repartition("trade_id").dropDuplicates(["trade_id", "recorded_at"])
    replaced = F.lead("recorded_at").over(Window.partitionBy("trade_id").orderBy("recorded_at"))
    versions = records.withColumn("_replaced", replaced).where(is_usable()).where("ticker IS NOT NULL")
    units = F.when(F.upper("side") == "BUY", F.col("quantity").cast(UNITS)).otherwise(-F.col("quantity").cast(UNITS))
    none = F.lit(0).cast(UNITS)
    change = lambda month, reported, restated: F.struct(
        month.alias("month"), reported.alias("reported"), restated.alias("restated")
    )
    date = F.col("trade_date")
    last = F.col("_replaced").isNull()
    changes = F.array(
        change(_known_in(date, F.col("recorded_at")), units, none),
        F.when(~last, change(_known_in(date, F.col("_replaced")), -units, none)),
        F.when(last, change(_month(date), none, units)),
    )
    return (
        versions.select(*POSITION, F.explode(F.array_compact(changes)).alias("c"))
        .groupBy(*POSITION, "c.month")
        .agg(F.sum("c.reported").alias("reported"), F.sum("c.restated").alias("restated"))
    )


def _prices(bars: DataFrame, first: int, last: int) -> DataFrame:
    """Per ticker: ``closes``, its last close above 0 as reported and as restated
    for every month from ``first`` to ``last``.

    A bar that is never replaced counts in all months from its first one on, so
    only the newest of each month is carried on; one that is replaced counts in
    the few months in between.
    """
    written = clean_close(bars).groupBy("ticker", "date", "ingestion_timestamp").agg(F.max("close").alias("close"))
    replaced = F.lead("ingestion_timestamp").over(Window.partitionBy("ticker", "date").orderBy("ingestion_timestamp"))
    versions = written.withColumn("_replaced", replaced).where("close > 0 AND close < double('Infinity')")
    date, newest = F.col("date"), F.struct("date", "close")
    known = _known_in(date, F.col("ingestion_timestamp"))
    lasting = F.col("_replaced").isNull()
    row = lambda month, column: F.struct(month.alias("month"), F.lit(column).alias("column"))
    months = F.when(lasting, F.array(row(known, "lasting"), row(_month(date), "restated"))).otherwise(
        F.transform(
            F.filter(F.sequence(known, _known_in(date, F.col("_replaced"))), lambda m: m < _known_in(date, F.col("_replaced"))),
            lambda m: row(m, "passing"),
        )
    )
    of_month = versions.select("ticker", newest.alias("bar"), F.explode(months).alias("m")).groupBy(
        "ticker", F.greatest("m.month", F.lit(first)).alias("month")
    ).agg(*(F.max(F.when(F.col("m.column") == c, F.col("bar"))).alias(c) for c in ("lasting", "restated", "passing")))
    in_order = of_month.groupBy("ticker").agg(F.sort_array(F.collect_list(F.struct("month", "lasting", "restated", "passing"))).alias("months"))

    def on(month: Column) -> Column:
        # A year has twelve entries, so looking through them is quick.
        so_far = F.filter("months", lambda m: m["month"] <= month)
        now = F.filter("months", lambda m: m["month"] == month)
        newest_of = lambda rows, c: F.array_max(F.transform(rows, lambda m: m[c]))
        reported = F.greatest(newest_of(so_far, "lasting"), newest_of(now, "passing"))
        return F.struct(reported["close"].alias("reported"), newest_of(so_far, "restated")["close"].alias("restated"))

    return in_order.select("ticker", F.transform(F.sequence(F.lit(first), F.lit(last)), on).alias("closes"))


def value_restatements(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Month ends at which a portfolio's reported value differs from the value
    by all records there are today.

    Covers the month ends between the first and the last date of the bars.
    Positions without a price add nothing.
    """
    ends_month = F.date_add("date", 1)  # the month before this day is complete
    first, last_month = bars.agg(F.min(_month(F.col("date"))), F.max(_month(ends_month) - 1)).first()
    schema = "month_end date, portfolio_id string, reported_value double, restated_value double"
    if first is None or last_month < first:
        return bars.sparkSession.createDataFrame([], schema)
    hot = hot_keys(trades, "ticker")

    changes = _ledger(trades).withColumn("month", F.greatest("month", F.lit(first))).where(F.col("month") <= last_month)
    changes = changes.groupBy(*POSITION, "month").agg(F.sum("reported").alias("reported"), F.sum("restated").alias("restated"))
    own = Window.partitionBy(*POSITION).orderBy("month")
    so_far = own.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = changes.select(
        *POSITION,
        "month",
        (F.coalesce(F.lead("month").over(own), F.lit(last_month + 1)) - 1).alias("until"),
        F.sum("reported").over(so_far).alias("reported"),
        F.sum("restated").over(so_far).alias("restated"),
    )
    priced = split_hot_keys_join(held, _prices(bars, first, last_month), "ticker", ["portfolio_id"], hot)
    monthly = priced.select("portfolio_id", "reported", "restated", "closes", F.explode(F.sequence("month", "until")).alias("month"))
    close = F.get("closes", F.col("month") - first)
    value = lambda c: F.coalesce(F.sum(worth(c, close[c])), F.lit(0).cast("decimal(38,12)"))
    totals = monthly.groupBy("portfolio_id", "month").agg(
        F.round(value("reported"), 2).cast("double").alias("reported_value"),
        F.round(value("restated"), 2).cast("double").alias("restated_value"),
    )
    return totals.where("reported_value != restated_value").select(
        _month_end(F.col("month")).alias("month_end"), "portfolio_id", "reported_value", "restated_value"
    )

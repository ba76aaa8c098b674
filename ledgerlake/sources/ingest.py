"""Ingestion of raw inputs into the bronze layer.

Reference files (holdings, security master, ESG scores) arrive as header CSV
and are loaded as text, unchanged: no trimming, no case change, no parsing.
Daily bars are scanned from landed files with a declared schema, restricted
to a trailing window and a ticker list, and stamped with one load time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerlake.functions import nan_to_null
from ledgerlake.sources.inputs import PRICE_BAR_COLUMNS, PRICE_BAR_SCHEMA
from ledgerlake.sources.storage import read_table, write_table

CSV_OPTIONS = {"header": "true", "escape": '"', "mode": "FAILFAST"}


def read_text_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A header CSV read with a declared all-text schema.

    The header must name the declared columns; empty fields read as NULL.
    """
    return spark.read.schema(schema).options(enforceSchema="false", **CSV_OPTIONS).csv(path)


def write_text_csv(df: DataFrame, path: str) -> None:
    """Writes header CSV files that :func:`read_text_csv` reads back unchanged;
    NULL and blank text both become empty fields."""
    keep_space = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    df.write.options(header="true", escape='"', nullValue="", emptyValue="", **keep_space).csv(path)


def ingest_text_file(
    spark: SparkSession, path: str, schema: StructType, root: str, name: str, format: str = "parquet"
) -> DataFrame:
    """Load a header CSV into ``root/bronze/name``, replacing any earlier load.

    Returns the stored table, read back.
    """
    write_table(read_text_csv(spark, path, schema), root, "bronze", name, format)
    return read_table(spark, root, "bronze", name, format)


def as_text(df: DataFrame) -> DataFrame:
    """Every column as text, as a text file delivers it: empty is NULL."""
    return df.select(*(F.nullif(F.col(c).cast("string"), F.lit("")).alias(c) for c in df.columns))


def lower_case_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*[c.lower() for c in df.columns])


def select_price_window(
    bars: DataFrame, tickers: Iterable[str] | DataFrame | None, as_of, months: int = 12
) -> DataFrame:
    """Bars of the listed tickers with ``as_of - months < date <= as_of``.

    Months are subtracted by calendar.  A short ticker list becomes an
    ``isin`` filter pushed into the scan; a list given as a DataFrame (for
    thousands of tickers) becomes a semi join.  ``None`` keeps all tickers.
    """
    end = F.lit(as_of).cast("date")
    window = (F.col("date") > F.add_months(end, -months)) & (F.col("date") <= end)
    kept = bars.where(window)
    if tickers is None:
        return kept
    if isinstance(tickers, DataFrame):
        return kept.join(tickers.select("ticker").distinct(), "ticker", "left_semi")
    return kept.where(F.col("ticker").isin(list(tickers)))


def stamp_ingestion(df: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Set ``ingestion_timestamp`` to one value on every row of a load.

    Without ``at`` the query's start time is used (``current_timestamp`` is
    evaluated once per query, so every row gets the same value).
    """
    stamp = F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
    return df.withColumn("ingestion_timestamp", stamp)


def conform_bars(bars: DataFrame) -> DataFrame:
    """Lower-case names, the declared bar columns and types, NaN close NULL.

    Columns a feed lacks are NULL; extra columns are dropped.
    """
    bars = lower_case_columns(bars)
    cols = []
    for field in PRICE_BAR_SCHEMA.fields:
        if field.name in bars.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return bars.select(*cols).withColumn("close", nan_to_null("close"))


def ingest_market_prices(
    bars: DataFrame,
    tickers: Iterable[str] | DataFrame | None,
    as_of,
    months: int = 12,
    at: dt.datetime | None = None,
) -> DataFrame:
    """Bronze ``market_prices``: a trailing window of bars, stamped once.

    Repeated and corrected deliveries are all kept; only the window, the
    ticker list and the load stamp are applied.
    """
    kept = select_price_window(conform_bars(bars), tickers, as_of, months)
    return stamp_ingestion(kept, at).select(*PRICE_BAR_COLUMNS)


def read_bar_files(spark: SparkSession, path: str) -> DataFrame:
    """Scan landed bar files (Parquet) with the declared bar schema."""
    return spark.read.schema(PRICE_BAR_SCHEMA).parquet(path)


def price_row_counts(bars: DataFrame) -> DataFrame:
    """Load audit: bars delivered per ticker (repeats each counted)."""
    return bars.groupBy("ticker").agg(F.count(F.lit(1)).alias("bars"))


def adjust_prices(bars: DataFrame) -> DataFrame:
    """Split- and dividend-adjusted bars from each bar's ``adj_close``.

    With ``f = adj_close / close``: open, high and low are scaled by f and
    close becomes adj_close.  A bar without adj_close is unchanged; a bar
    whose close is 0, NULL or NaN gets NULL open, high and low.
    """
    if "adj_close" not in bars.columns:
        return bars.withColumn("close", nan_to_null("close"))
    close = nan_to_null("close")
    adj = F.col("adj_close")
    f = F.try_divide(adj, F.when(close != 0, close))
    has_adj = adj.isNotNull()
    scaled = {c: F.when(has_adj, F.col(c) * f).otherwise(F.col(c)) for c in ("open", "high", "low")}
    scaled["close"] = F.when(has_adj, adj).otherwise(close)
    return bars.withColumns(scaled)


def combine_price_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Combine per-ticker feeds with differing column names, order and sets.

    Names are lower-cased, columns aligned by name (missing ones NULL) and
    each row tagged with its feed's ticker.  Suited to a handful of feeds;
    for many, land them as ``ticker=<name>`` folders and use
    :func:`read_price_feed_folder`, which is one scan.
    """
    tagged = [
        lower_case_columns(df).withColumn("ticker", F.lit(ticker)) for ticker, df in feeds.items()
    ]
    if not tagged:
        raise ValueError("no price feeds given")
    combined = tagged[0]
    for df in tagged[1:]:
        combined = combined.unionByName(df, allowMissingColumns=True)
    return conform_bars(combined)


def read_price_feed_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Scan a folder of per-ticker feeds laid out as ``ticker=<name>/``.

    Feeds may differ in column case, order and set: the Parquet schemas are
    merged by name and the ticker comes from the folder name, in one
    distributed scan however many feeds there are.  A name of digits stays as
    it is written.
    """
    schema = spark.read.option("mergeSchema", "true").parquet(folder).schema
    text = StructType([StructField(f.name, StringType() if f.name == "ticker" else f.dataType) for f in schema])
    raw = spark.read.schema(text).option("basePath", folder).parquet(folder)
    by_lower: dict[str, list[str]] = {}
    for c in raw.columns:
        by_lower.setdefault(c.lower(), []).append(c)
    merged = raw.select(
        *[
            (F.coalesce(*[F.col(f"`{c}`") for c in names]) if len(names) > 1 else F.col(f"`{names[0]}`")).alias(low)
            for low, names in by_lower.items()
        ]
    )
    return conform_bars(merged.withColumn("ticker", F.col("ticker").cast("string")))

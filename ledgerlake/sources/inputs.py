"""Raw inputs of the daily batch and their declared columns.

A source folder holds one Parquet table per input (``holdings``,
``market_prices``, ``security_master``, ``esg_scores``).  These are the
bronze tables as delivered: numbers in holdings and scores are still text.
Extra columns pass through every job untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

HOLDINGS = "holdings"
MARKET_PRICES = "market_prices"
SECURITY_MASTER = "security_master"
ESG_SCORES = "esg_scores"
# Read by some jobs only; the daily refresh doesn't need them.
TRADES = "trades"
FX_RATES = "fx_rates"
INPUTS = (HOLDINGS, MARKET_PRICES, SECURITY_MASTER, ESG_SCORES)

# Holdings lots as text, the way the book of record delivers them.
HOLDINGS_TEXT_SCHEMA = StructType(
    [
        StructField("lot_id", StringType()),
        StructField("portfolio_id", StringType()),
        StructField("ticker", StringType()),
        StructField("quantity", StringType()),
        StructField("purchase_price", StringType()),
        StructField("trade_date", StringType()),
        StructField("currency", StringType()),
    ]
)

SECURITY_MASTER_TEXT_SCHEMA = StructType(
    [
        StructField("ticker", StringType()),
        StructField("security_name", StringType()),
        StructField("sector", StringType()),
        StructField("country", StringType()),
        StructField("currency", StringType()),
        StructField("exchange", StringType()),
    ]
)

ESG_SCORES_TEXT_SCHEMA = StructType(
    [
        StructField("ticker", StringType()),
        StructField("esg_score", StringType()),
        StructField("provider", StringType()),
        StructField("rating_date", StringType()),
    ]
)

# One daily bar; column names lower case, in the vendor's order.
PRICE_BAR_SCHEMA = StructType(
    [
        StructField("date", DateType()),
        StructField("close", DoubleType()),
        StructField("high", DoubleType()),
        StructField("low", DoubleType()),
        StructField("open", DoubleType()),
        StructField("volume", LongType()),
        StructField("adj_close", DoubleType()),
        StructField("ticker", StringType()),
        StructField("ingestion_timestamp", TimestampType()),
    ]
)
PRICE_BAR_COLUMNS = [f.name for f in PRICE_BAR_SCHEMA.fields]


def input_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan one raw input table of a source folder."""
    return spark.read.parquet(input_path(source_dir, name))


def read_inputs(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """All four raw inputs, keyed by name (lazy scans)."""
    return {name: read_input(spark, source_dir, name) for name in INPUTS}

"""Daily increments of price bars merged into a keyed price table.

The table holds one bar per ticker and date, the latest-loaded delivery.
Applied increments are recorded beside the table, so a restarted run skips
what is done; because the newest delivery always wins, merging an increment
again changes nothing and the result does not depend on how the bars were
split into increments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.ingest import conform_bars
from ledgerlake.sources.inputs import PRICE_BAR_COLUMNS
from ledgerlake.sources.keyed import merge_keyed, read_keyed
from ledgerlake.sources.storage import version_entry

KEY = ["ticker", "date"]
NEWEST = ["ingestion_timestamp", "close"]


def applied_increments(spark: SparkSession, table: str) -> list[str]:
    return list((version_entry(spark, table.rstrip("/")) or {}).get("applied", []))


def apply_increments(
    spark: SparkSession, table: str, increments: DataFrame, id_column: str = "increment_id"
) -> list[str]:
    """Merge the increments not yet applied; return the ids merged now.

    ``increments`` holds the bars of any number of increments, each row
    tagged with its increment id.  Pending increments are merged together in
    one pass (the latest delivery wins either way), then recorded as applied.
    """
    done = applied_increments(spark, table)
    pending = increments.where(~F.col(id_column).isin(done)) if done else increments
    ids = sorted(r[0] for r in pending.select(id_column).distinct().collect())  # one id per increment
    if not ids:
        return []
    merge_keyed(conform_bars(pending.drop(id_column)), table, KEY, NEWEST, "date", note={"applied": done + ids})
    return ids


def read_price_table(spark: SparkSession, table: str) -> DataFrame:
    return read_keyed(spark, table).select(*PRICE_BAR_COLUMNS)

"""Current positions of every portfolio, kept up to date as trades stream in.

Two keyed tables hold the state: the latest record of every trade, and the
positions.  A batch looks up the trades that it delivers again, takes their old
effect out of the positions and puts the new one in, so a correction may also
move a trade to another portfolio or ticker, and a cancellation removes it.

Adding up differences isn't safe to repeat, so both tables record the number of
the last batch with their rows, in one step.  A batch that stopped between the
two finds the old records in the version of the trades table before its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.trades import POSITION, UNITS, is_usable, worth
from ledgerlake.sources.keyed import latest_per_key, merge_keyed, read_keyed
from ledgerlake.sources.storage import last_version, version_entry
from ledgerlake.streaming.prices import run_available

TRADE_SCHEMA = (
    "trade_id bigint, portfolio_id string, ticker string, side string, quantity double, price double, "
    "trade_date date, recorded_at timestamp"
)
LATEST_TRADES, POSITIONS = "latest_trades", "trade_positions"
#: Trades are stored in blocks of so many numbers (as a power of two): new trades
#: and their corrections have numbers close together, so a batch touches few blocks.
BLOCK_BITS = 18
POSITION_BUCKETS = 32
_SUMS = ["quantity", "invested", "trades"]


def position_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What replacing the trade records ``before`` by ``after`` adds to each
    position: units, money invested and number of trades, all exact."""

    def effect(records: DataFrame, sign: int) -> DataFrame:
        side = F.when(F.upper("side") == "BUY", F.lit(sign)).otherwise(F.lit(-sign))
        signed = side * F.col("quantity").cast(UNITS)
        return records.where(is_usable() & F.col("ticker").isNotNull()).select(
            *POSITION,
            signed.cast("decimal(38,9)").alias("quantity"),
            (side * worth("quantity", "price")).cast("decimal(38,12)").alias("invested"),
            F.lit(sign).cast("bigint").alias("trades"),
        )

    return _added_up(effect(after, 1).unionByName(effect(before, -1)))


def _added_up(rows: DataFrame) -> DataFrame:
    sums = rows.groupBy(*POSITION).agg(*(F.sum(c).alias(c) for c in _SUMS))
    return sums.select(*POSITION, *(F.col(c).cast(rows.schema[c].dataType).alias(c) for c in _SUMS))


def apply_trades(arrived: DataFrame, batch_id: int, root: str) -> None:
    """Brings the tables under ``root`` up to date with one batch of records.
    A batch that was already applied changes nothing."""
    spark = arrived.sparkSession
    trades_path, positions_path = f"{root.rstrip('/')}/{LATEST_TRADES}", f"{root.rstrip('/')}/{POSITIONS}"
    done = lambda path: (version_entry(spark, path) or {}).get("batch", -1)
    if done(positions_path) >= batch_id:
        return
    merged = done(trades_path) >= batch_id
    version = last_version(spark, trades_path) - merged
    block = F.shiftright("trade_id", BLOCK_BITS).alias("_block")
    records = latest_per_key(arrived.select("*", block), ["trade_id"], ["recorded_at"]).persist()
    try:
        blocks = [str(r[0]) for r in records.select("_block").distinct().collect()]  # one number per block
        before = read_keyed(spark, trades_path, version, blocks) if version else records.where("false")
        before = before.join(records.select("trade_id"), "trade_id", "left_semi").select(*records.columns)
        after = latest_per_key(before.unionByName(records), ["trade_id"], ["recorded_at"])
        changes = position_changes(before, after)
        if not merged:
            merge_keyed(records, trades_path, ["trade_id"], ["recorded_at"], "_block", note={"batch": batch_id})
        held = read_keyed(spark, positions_path)
        if held is not None:
            same = [held[c].eqNullSafe(changes[c]) for c in POSITION]
            touched = held.join(changes, same[0] & same[1], "left_semi").select(*changes.columns)
            changes = _added_up(changes.unionByName(touched))
        bucket = F.pmod(F.hash(*POSITION), F.lit(POSITION_BUCKETS))
        merge_keyed(
            changes.withColumns({"_version": F.lit(batch_id).cast("bigint"), "_bucket": bucket}),
            positions_path, POSITION, ["_version"], "_bucket", note={"batch": batch_id},
        )
    finally:
        records.unpersist()


def stream_trade_positions(
    spark: SparkSession, landing: str, root: str, checkpoint: str, files_per_batch: int = 1
) -> None:
    """Applies all trade files landed so far, oldest first, and stops."""
    trades = (
        spark.readStream.schema(TRADE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )
    run_available(trades.writeStream.foreachBatch(lambda batch, number: apply_trades(batch, number, root)), checkpoint)


def read_trade_positions(spark: SparkSession, root: str) -> DataFrame:
    """``portfolio_id``, ``ticker``, ``quantity`` (bought less sold), ``net_invested``
    (paid less received, in cents) and ``trades``, for positions with a trade that counts."""
    held = read_keyed(spark, f"{root.rstrip('/')}/{POSITIONS}").where("trades > 0")
    return held.select(
        *POSITION,
        F.col("quantity").cast("double").alias("quantity"),
        F.round("invested", 2).cast("double").alias("net_invested"),
        "trades",
    )

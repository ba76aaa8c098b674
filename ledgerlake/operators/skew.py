"""Joins that stay balanced when one key holds a large share of the rows.

In a book, one index-fund ticker can appear in a third of all lots.  Joining
lots to that ticker's dated rows would put all of its lots x dates in one
task.  ``hot_keys`` finds the keys that would fill a shuffle partition on their
own, and says into how many parts to split each: the larger its share and the
more partitions there are, the more parts.  ``split_hot_keys_join`` spreads the
big side's rows of such a key over its parts, and copies the small side's rows
of that key to every part.  Other keys join as usual; nothing is dropped or
sampled, and the result equals the plain inner join.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Shares of all rows from which on a key can count as hot: one percent on few
#: partitions, less on more, but never so little that over a thousand keys do.
HOT_SHARE = 0.01
LEAST_HOT_SHARE = 0.001
#: Parts that a key is split into for every partition that it would fill.
PARTS_PER_PARTITION = 4


def hot_keys(df: DataFrame, key: str, hot_share: float | None = None, partitions: int | None = None) -> dict:
    """Keys with more than ``hot_share`` of the rows and the parts to split them
    into, a power of two.  At most ``1 / hot_share`` keys reach the driver.

    By default both follow from the session's shuffle partitions.  The rows are
    counted once; only the counts are read twice.
    """
    if partitions is None:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if hot_share is None:
        hot_share = max(LEAST_HOT_SHARE, min(HOT_SHARE, 1 / partitions))
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).persist()
    try:
        total = counts.agg(F.sum("_n")).first()[0] or 0
        limit = max(1, int(hot_share * total))
        found = counts.where((F.col("_n") > limit) & F.col(key).isNotNull()).select(key, "_n").collect()
    finally:
        counts.unpersist()
    filled = {k: -(-PARTS_PER_PARTITION * partitions * n // total) for k, n in found}
    return {k: max(2, 1 << (n - 1).bit_length()) for k, n in filled.items()}


def _parts_of(key: str, hot: dict) -> Column:
    """The number of parts of a row's key; 1 for keys that aren't hot."""
    keys = defaultdict(list)
    for k, parts in hot.items():
        keys[parts].append(k)
    column = F.lit(1)
    for parts, own in keys.items():
        column = F.when(F.col(key).isin(own), F.lit(parts)).otherwise(column)
    return column


def split_hot_keys_join(
    big: DataFrame, small: DataFrame, key: str, spread_by: Sequence[str], hot: dict | None = None
) -> DataFrame:
    """Inner join on ``key`` with hot keys spread over several parts.

    ``spread_by`` names columns of ``big`` whose hash spreads a hot key's
    rows (for example the lot id).  ``hot`` may be given when known.
    """
    hot = hot_keys(big, key) if hot is None else hot
    if not hot:
        return big.join(small, key, "inner")
    parts = _parts_of(key, hot)
    split_big = big.withColumn("_split", F.pmod(F.xxhash64(*spread_by), parts).cast("int"))
    split_small = small.withColumn("_split", F.explode(F.sequence(F.lit(0), parts - 1)))
    return split_big.join(split_small, [key, "_split"], "inner").drop("_split")

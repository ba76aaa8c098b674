"""The hot-key split join returns exactly the plain inner join.  The rows
are made up: one key holds a third of the big side."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlake.operators.skew import hot_keys, split_hot_keys_join


def test_split_join_equals_plain_join(spark):
    big = spark.range(3000).select(
        F.col("id").alias("lot_id"),
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.concat(F.lit("T"), (F.col("id") % 97).cast("string"))).alias("ticker"),
    )
    small = spark.createDataFrame([("HOT",), ("T1",), ("T5",), ("NONE",)], "ticker string").select(
        "ticker", F.explode(F.sequence(F.lit(0), F.lit(19))).alias("day")
    )
    hot = hot_keys(big, "ticker", 0.05, partitions=6)
    assert hot == {"HOT": 8}
    split = split_hot_keys_join(big, small, "ticker", ["lot_id"], hot)
    plain = big.join(small, "ticker")
    lots_of = {t: n for t, n in big.groupBy("ticker").count().collect()}
    assert split.count() == plain.count() == 20 * (lots_of["HOT"] + lots_of["T1"] + lots_of["T5"])
    assert split.exceptAll(plain).count() == 0 and plain.exceptAll(split).count() == 0
    sizes = split.where("ticker = 'HOT'").groupBy(F.pmod(F.xxhash64("lot_id"), F.lit(8))).count().collect()
    assert len(sizes) == 8


def test_parts_follow_the_share_of_a_key_and_the_partitions(spark):
    share = F.when(F.col("id") < 3000, F.lit("third")).when(F.col("id") < 3060, F.lit("little")).when(F.col("id") > 8990, F.lit(None))
    rows = spark.range(9000).select(F.coalesce(share, F.when(F.col("id") <= 8990, F.col("id").cast("string"))).alias("ticker"), "id")
    assert hot_keys(rows, "ticker", partitions=8) == {"third": 16}
    assert hot_keys(rows, "ticker", partitions=3000) == {"third": 4096, "little": 128}
    small = rows.select("ticker").distinct()
    assert split_hot_keys_join(rows, small, "ticker", ["id"], {"third": 16, "little": 2}).count() == 8991
    assert hot_keys(rows.where("false"), "ticker") == {}

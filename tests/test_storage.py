"""Table storage, keyed merges, increments and the resumable refresh."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerlake.plans.increments import apply_increments, read_price_table
from ledgerlake.plans.refresh import BUILDS, Refresh, RefreshOptions, full_refresh, resume_refresh
from ledgerlake.sources.inputs import read_input, read_inputs
from ledgerlake.sources.storage import read_table, table_path, write_table

OPTS = RefreshOptions(as_of=dt.date(2025, 6, 30), at=dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc))


def test_second_write_replaces_first(spark, scratch):
    df = spark.range(10).withColumnRenamed("id", "lot_id")
    write_table(df, scratch, "silver", "t")
    write_table(df.where("lot_id % 2 = 1"), scratch, "silver", "t")
    assert sorted(r.lot_id for r in read_table(spark, scratch, "silver", "t").collect()) == [1, 3, 5, 7, 9]


def test_increments_replay_and_split_do_not_matter(spark, small_dir, scratch):
    bars = read_input(spark, small_dir, "market_prices")
    day = F.date_format("ingestion_timestamp", "yyyy-MM")
    tagged = bars.withColumn("increment_id", day)
    apply_increments(spark, f"{scratch}/a", tagged)
    apply_increments(spark, f"{scratch}/a", tagged.withColumn("increment_id", F.lit("again")))
    apply_increments(spark, f"{scratch}/b", bars.withColumn("increment_id", F.lit("all")))
    a = read_price_table(spark, f"{scratch}/a")
    b = read_price_table(spark, f"{scratch}/b")
    assert a.count() == b.count() == bars.select("ticker", "date").distinct().count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_resume_after_stop_equals_full_refresh(spark, small_dir, scratch):
    raw = read_inputs(spark, small_dir)
    clean = {(r.layer, r.table_name): r.rows for r in full_refresh(spark, raw, f"{scratch}/clean", OPTS).collect()}
    assert len(clean) == 18
    stopped = f"{scratch}/stopped"
    Refresh(spark, raw, stopped, OPTS).run([(b.layer, b.name) for b in BUILDS[:9]])
    nxt = BUILDS[9]
    raw["holdings"].limit(5).write.parquet(f"{table_path(stopped, nxt.layer, nxt.name)}/version-halfway")
    before = read_table(spark, stopped, "silver", "daily_returns").inputFiles()
    resumed = {(r.layer, r.table_name): r.rows for r in resume_refresh(spark, raw, stopped, OPTS).collect()}
    assert resumed == clean
    assert read_table(spark, stopped, "silver", "daily_returns").inputFiles() == before
    for layer, name in clean:
        a = read_table(spark, f"{scratch}/clean", layer, name)
        b = read_table(spark, stopped, layer, name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name

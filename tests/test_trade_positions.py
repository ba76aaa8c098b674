"""Positions from made-up trade records that arrive in batches."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from ledgerlake.streaming import positions

DAY = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def made_up_records(draw: random.Random, n: int) -> list[tuple]:
    """Trades, of which many are recorded again: corrected, moved or cancelled."""
    return [
        (
            draw.choice([draw.randrange(60), draw.randrange(60) + (1 << positions.BLOCK_BITS)]),
            draw.choice(["P1", "P2", None]),
            draw.choice(["A", "B", "a", None]),
            draw.choice(["BUY", "buy", "SELL", None]),
            draw.choice([0.0, 1.25, 3.0, 10.1, float("nan"), None]),
            draw.choice([0.1, 7.35, 19.99, float("inf")]),
            draw.choice([DAY.date(), DAY.date(), None]),
            DAY + dt.timedelta(minutes=i - draw.choice([0, 0, 0, 40])),
        )
        for i in range(n)
    ]


def plain_positions(records: list[tuple]) -> dict[tuple, tuple]:
    latest = {}
    for r in records:
        if r[0] not in latest or r[-1] > latest[r[0]][-1]:
            latest[r[0]] = r
    held = {}
    for _, portfolio, ticker, side, quantity, price, day, _ in latest.values():
        if ticker and side and day and quantity and quantity > 0 and price < float("inf"):
            sign = 1 if side.upper() == "BUY" else -1
            units, money, n = held.get((portfolio, ticker), (0, 0, 0))
            held[portfolio, ticker] = (units + sign * quantity, money + sign * quantity * price, n + 1)
    return held


def check(spark, root: str, records: list[tuple]) -> None:
    rows = {(r.portfolio_id, r.ticker): (r.quantity, r.net_invested, r.trades) for r in positions.read_trade_positions(spark, root).collect()}
    expected = plain_positions(records)
    assert rows.keys() == expected.keys()
    for key, (units, money, n) in expected.items():
        assert rows[key] == (pytest.approx(units), pytest.approx(money, abs=0.0051), n)


@pytest.fixture()
def records() -> list[tuple]:
    made = made_up_records(random.Random(4), 240)
    # Two records of one trade are never written at the same time, unless they are copies.
    once = {(r[0], r[-1]): r for r in made}
    return list(once.values())


def test_corrections_replace_what_came_before(spark, tmp_path, records):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "root")
    third = len(records) // 3
    for upto, again in ((third, 0), (2 * third, third - 20), (len(records), third)):
        spark.createDataFrame(records[again:upto], positions.TRADE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        positions.stream_trade_positions(spark, landing, root, f"{root}/progress")
        check(spark, root, records[:upto])


def test_a_batch_that_stopped_half_way_counts_once(spark, tmp_path, records, monkeypatch):
    root, half = str(tmp_path), len(records) // 2
    first, second = (spark.createDataFrame(part, positions.TRADE_SCHEMA) for part in (records[:half], records[half:]))
    positions.apply_trades(first, 0, root)
    merge = positions.merge_keyed

    def stops_at_positions(updates, path, *args, **kwargs):
        if path.endswith(positions.POSITIONS):
            raise OSError("stopped by the test")
        merge(updates, path, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(positions, "merge_keyed", stops_at_positions)
        with pytest.raises(OSError):
            positions.apply_trades(second, 1, root)
    check(spark, root, records[:half])
    for _ in range(2):
        positions.apply_trades(second, 1, root)
        check(spark, root, records)

"""Daily totals of holdings times dated values, without a row per holding and date.

A book's holdings times a year of dates are hundreds of rows per holding, all of
which a join and an aggregate would send over the network.  ``daily_totals``
splits portfolios and dates into blocks instead.  A block receives its holdings
once and each ticker's values of its dates as one array, both in the order of
tickers, and adds up the products in a table of its portfolios by its dates.
Only the totals leave the task.

Memory of a task is bounded by ``BLOCK_CELLS``, 25 bytes each.  More blocks of
portfolios mean more copies of the values, more blocks of dates more copies of the
holdings, so there are as few blocks as memory and the number of cores allow, and
dates are split just so far that both weigh the same.

Products are added as integers, so totals don't depend on the order of rows.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sums that one task holds at a time: portfolios (or their parts) times dates.
BLOCK_CELLS = 1 << 24
#: Rows of a batch that a task returns.
OUTPUT_ROWS = 1 << 18
#: Bytes of a shuffled holding and of a shuffled value, for the number of blocks.
HOLDING_BYTES, VALUE_BYTES = 32, 12


@dataclass(frozen=True)
class Exact:
    """Values as whole units of the last of ``places``, in two integers each:
    ``units = high * base + low``.  Values of ``limit`` or more are converted
    one by one through their decimal form."""

    places: int
    base: int
    limit: float

    def split(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        large = ~(np.abs(values) < self.limit)
        found = large.any()
        small = np.where(large, 0.0, values) if found else values
        if self.base == 10**self.places:
            high = np.floor(small)
            low = np.rint((small - high) * self.base).astype(np.int64)
            high = high.astype(np.int64)
        else:
            high, low = np.divmod(np.rint(small * 10.0**self.places).astype(np.int64), self.base)
        if found:
            for at in zip(*np.nonzero(large & np.isfinite(values))):
                units = Decimal(repr(float(values[at]))).scaleb(self.places).to_integral_value(ROUND_HALF_UP)
                high[at], low[at] = divmod(int(units), self.base)
        return high, low

    def total(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The total as a double."""
        wide = np.longdouble if self.base == 10**self.places else np.float64
        return ((high * wide(self.base) + low) / wide(10.0**self.places)).astype(np.float64)


class Cents(Exact):
    """Amounts whose total is rounded half away from zero to cents."""

    def total(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        high, low = high + low // self.base, low % self.base
        cent = self.base // 100
        cents = np.where(high >= 0, (low + cent // 2) // cent, -((cent // 2 - low) // cent))
        return (high * 100 + cents) / 100.0


PERCENT = Exact(places=12, base=1 << 24, limit=1e3)
AMOUNT = Exact(places=8, base=10**8, limit=1e9)
CENTS = Cents(places=8, base=10**8, limit=1e9)


class _Block:
    """Sums of one block: a row per key (a portfolio or a part of one), a column per date."""

    def __init__(self, days: np.ndarray, measures: int, exact: Exact, divisor: float):
        self.days, self.exact, self.divisor = days, exact, divisor
        self.rows: dict[tuple, int] = {}
        self.high = np.zeros((measures, 1024, len(days)), np.int64)
        self.low, self.known = np.zeros_like(self.high), np.zeros_like(self.high, bool)
        self.lots = np.zeros(self.high.shape[1:], np.int64)

    def rows_of(self, keys: list[tuple]) -> np.ndarray:
        found = np.fromiter((self.rows.setdefault(k, len(self.rows)) for k in keys), np.int64, len(keys))
        while len(self.rows) > len(self.lots):
            self.high, self.low, self.known, self.lots = map(self._doubled, (self.high, self.low, self.known, self.lots))
        return found

    @staticmethod
    def _doubled(sums: np.ndarray) -> np.ndarray:
        """With twice the rows; the new ones take no memory until they are used."""
        *measures, rows, days = sums.shape
        grown = np.zeros((*measures, 2 * rows, days), sums.dtype)
        grown[..., :rows, :] = sums
        return grown

    def add(self, rows: np.ndarray, weights: np.ndarray, lots: np.ndarray, periods: np.ndarray | None, days: np.ndarray, values: list) -> None:
        """Adds one ticker's holdings; without ``periods`` each is of another key."""
        at = np.searchsorted(self.days, days)
        held = np.zeros((1, len(self.days)), bool)
        held[:, at] = True
        merged = lambda a: a
        if periods is not None:
            held = held & (self.days >= periods[0][:, None]) & (self.days <= periods[1][:, None])
            order = np.argsort(rows, kind="stable")
            rows, starts = np.unique(rows[order], return_index=True)
            merged = lambda a: np.add.reduceat(a[order], starts, axis=0)
        self.lots[rows] += merged(lots[:, None] * held)
        for m, value in enumerate(values):
            dated = np.full(len(self.days), np.nan)
            dated[at] = value
            products = np.where(held, dated * weights[:, None] / self.divisor, np.nan)
            known = ~np.isnan(products)
            high, low = self.exact.split(np.where(known, products, 0.0))
            self.high[m, rows] += merged(high)
            self.low[m, rows] += merged(low)
            self.known[m, rows] |= merged(known.astype(np.int32)) > 0

    def _of_portfolio(self, sums: np.ndarray) -> np.ndarray:
        """Every key's sums replaced by those of its whole portfolio."""
        names: dict = {}
        own = np.fromiter((names.setdefault(k[0], len(names)) for k in self.rows), np.int64, len(self.rows))
        total = np.zeros((len(names), sums.shape[1]), np.int64)
        np.add.at(total, own, sums[: len(own)])
        return total[own]

    def batches(self, schema: pa.Schema, with_total: bool) -> Iterator[pa.RecordBatch]:
        if not self.rows:
            return
        keys = [pa.array(k, pa.string()) for k in zip(*self.rows)]
        whole = [self._of_portfolio(a[0]) for a in (self.high, self.low)] if with_total else None
        step = max(1, OUTPUT_ROWS // len(self.days))
        for start in range(0, len(self.rows), step):
            part = slice(start, min(start + step, len(self.rows)))
            row, day = np.nonzero(self.lots[part])
            columns = [k.take(pa.array(row + start)) for k in keys]
            columns += [pa.array(self.days[day].astype(np.int32)).cast(pa.date32()), pa.array(self.lots[part][row, day])]
            for high, low, known in zip(self.high, self.low, self.known):
                sums = self.exact.total(high[part][row, day], low[part][row, day])
                columns.append(pa.array(sums, mask=~known[part][row, day]))
            if whole:
                columns.append(pa.array(self.exact.total(*(a[part][row, day] for a in whole))))
            yield pa.RecordBatch.from_arrays(columns, schema=schema)


def _add_up(keys: int, measures: int, dates: np.ndarray, span: int, portfolio_blocks: int, exact: Exact, divisor: float,
            schema: pa.Schema, with_total: bool):
    """Batches ordered by block and ticker, a ticker's values ahead of its holdings, to totals."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, sums, ticker, series = None, None, None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            blocks, tickers = batch["_block"].to_numpy(), batch["ticker"].to_pylist()
            is_series = batch["_days"].is_valid().to_numpy(zero_copy_only=False)
            weights = batch["_weight"].to_numpy(zero_copy_only=False)
            lots = batch["_lots"].fill_null(0).to_numpy()
            periods = np.array([batch[c].fill_null(0).to_numpy() for c in ("_since", "_until")]) if "_since" in batch.schema.names else None
            names = list(zip(*(batch[f"_key{i}"].to_pylist() for i in range(keys))))
            changes = [i for i in range(1, len(tickers)) if tickers[i] != tickers[i - 1] or blocks[i] != blocks[i - 1]]
            for start, end in zip([0, *changes], [*changes, len(tickers)]):
                if blocks[start] != number:
                    if sums is not None:
                        yield from sums.batches(schema, with_total)
                    number, ticker = blocks[start], None
                    own = dates[(dates - dates[0]) // span == number // portfolio_blocks]
                    sums = _Block(own, measures, exact, divisor)
                if is_series[start]:
                    ticker = tickers[start]
                    series = [batch[c][start].values.to_numpy(zero_copy_only=False) for c in ("_days", *(f"_value{m}" for m in range(measures)))]
                    start += 1
                if start < end and tickers[start] == ticker:
                    sums.add(sums.rows_of(names[start:end]), weights[start:end], lots[start:end], None if periods is None else periods[:, start:end], series[0], series[1:])
        if sums is not None:
            yield from sums.batches(schema, with_total)

    return run


def daily_totals(
    held: DataFrame,
    values: DataFrame,
    dates: DataFrame,
    weight: str,
    measures: Sequence[str],
    exact: Exact,
    divisor: float = 1.0,
    part: str | None = None,
    lots: str | None = None,
    period: tuple[str, str] | None = None,
    book: DataFrame | None = None,
) -> DataFrame:
    """Per portfolio and date the sums of ``measure * weight / divisor``.

    ``held`` has one row per ``portfolio_id``, ``part`` (if given, a column that
    sums are kept apart by) and ``ticker``; ``values`` one per ``ticker`` and
    ``date`` with the columns ``measures``; ``dates`` has all dates of ``values``.
    The result has a row for every date on which a held ticker has a row, with
    ``lots``, the sum of that column (by default the number of holdings), and a sum per
    measure, NULL if no product is known.  With ``part`` there is ``total`` too,
    the first measure's sum over the whole portfolio.  ``period`` names two date
    columns, the first and last day that a row of ``held`` counts on; a ticker may
    then have several rows.

    The number of blocks follows the number of portfolios and tickers.  Counting them
    in ``held`` computes it once more; ``book`` may name rows with about the same
    ``portfolio_id`` and ``ticker`` that are quicker to read, such as the raw lots.
    """
    spark = held.sparkSession
    found = [r[0] for r in dates.select("date").distinct().collect() if r[0] is not None]  # one per trading day
    calendar = np.array(sorted((d - dt.date(1970, 1, 1)).days for d in found), np.int64)
    keys = ["portfolio_id", *([part] if part else [])]
    pairs = F.count(F.lit(1)) if book is None else F.approx_count_distinct(F.struct("portfolio_id", "ticker"))
    rows, groups, tickers = (held if book is None else book).agg(
        pairs, F.approx_count_distinct(F.struct(*keys)), F.approx_count_distinct("ticker")
    ).first()
    days = max(1, len(calendar))
    blocks = max(2 * spark.sparkContext.defaultParallelism, groups * days * len(measures) / BLOCK_CELLS)
    copied = tickers * days * VALUE_BYTES * len(measures) * blocks
    date_blocks = min(days, max(1, round(math.sqrt(copied / max(1, rows * HOLDING_BYTES)))))
    length = int(calendar[-1] - calendar[0] + 1) if len(calendar) else 1
    span = -(-length // date_blocks)
    portfolio_blocks = math.ceil(blocks / date_blocks)

    first = int(calendar[0]) if len(calendar) else 0
    day = F.unix_date("date")
    each = F.struct(day.alias("day"), *[F.col(m).cast("double").alias(f"v{i}") for i, m in enumerate(measures)])
    of_span = F.col("_span") * portfolio_blocks
    series = (
        values.where("ticker IS NOT NULL AND date IS NOT NULL")
        .groupBy("ticker", F.floor((day - first) / span).cast("int").alias("_span"))
        .agg(F.collect_list(each).alias("_each"))
        .select(
            F.explode(F.sequence(of_span, of_span + (portfolio_blocks - 1))).alias("_block"),
            "ticker",
            F.col("_each.day").alias("_days"),
            *[F.col(f"_each.v{i}").alias(f"_value{i}") for i in range(len(measures))],
        )
    )
    own = F.pmod(F.xxhash64("portfolio_id"), F.lit(portfolio_blocks)).cast("int")
    holdings = held.where("ticker IS NOT NULL").select(
        F.explode(F.sequence(own, own + (date_blocks - 1) * portfolio_blocks, F.lit(portfolio_blocks))).alias("_block"),
        "ticker",
        *[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)],
        F.col(weight).cast("double").alias("_weight"),
        (F.col(lots) if lots else F.lit(1)).cast("long").alias("_lots"),
        *[F.unix_date(c).alias(name) for c, name in zip(period or (), ("_since", "_until"))],
    )
    both = series.unionByName(holdings, allowMissingColumns=True)
    placed = both.repartitionById(date_blocks * portfolio_blocks, F.col("_block")).sortWithinPartitions(
        "_block", "ticker", F.col("_days").isNull()
    )
    sums = [*measures, *(["total"] if part else [])]
    schema = pa.schema(
        [(k, pa.string()) for k in keys] + [("date", pa.date32()), ("lots", pa.int64())] + [(s, pa.float64()) for s in sums]
    )
    names = ", ".join([f"`{k}` string" for k in keys] + ["date date", "lots long"] + [f"`{s}` double" for s in sums])
    add_up = _add_up(len(keys), len(measures), calendar, span, portfolio_blocks, exact, divisor, schema, part is not None)
    return placed.mapInArrow(add_up, names)

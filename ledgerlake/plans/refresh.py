"""The daily refresh: eighteen bronze, silver and gold tables in lineage order.

Each table is a build: its layer and name, the stored tables it reads, and a
DataFrame function.  ``full_refresh`` runs all builds; each reads its inputs
from storage (never from a still-open plan of another table) and replaces its
own table in one step, which also records a fingerprint of its inputs.
``resume_refresh`` runs the same list but skips every table whose inputs are
unchanged, so a refresh stopped part way (even in the middle of a write)
finishes with the same tables as a clean run.

Because every table is read back from storage, each build starts from a
short lineage: a lost executor re-runs at most one build's stages.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerlake.operators import exposure, marts, performance, prices, valuation
from ledgerlake.sources import ingest
from ledgerlake.sources.inputs import ESG_SCORES, HOLDINGS, MARKET_PRICES, SECURITY_MASTER
from ledgerlake.sources.storage import (
    DEFAULT_FORMAT,
    read_table,
    table_path,
    version_entry,
    write_table,
)

TableRef = tuple[str, str]
RESULT_SCHEMA = StructType(
    [
        StructField("layer", StringType(), False),
        StructField("table_name", StringType(), False),
        StructField("rows", LongType(), False),
    ]
)


@dataclass(frozen=True)
class RefreshOptions:
    """Parameters of one refresh.

    ``tickers`` (None: every ticker of the raw bars), ``as_of`` (today in UTC
    unless given), ``months`` and ``at`` drive the price ingestion; ``dedup``
    drops exact repeats of master and score records before they are joined.
    With ``adjusted``, everything after bronze uses prices adjusted for splits
    and dividends, so that a split is no loss in any return.
    """

    as_of: dt.date = field(default_factory=lambda: dt.datetime.now(dt.timezone.utc).date())
    months: int = 12
    at: dt.datetime | None = None
    tickers: tuple[str, ...] | None = None
    dedup: bool = False
    adjusted: bool = False
    format: str = DEFAULT_FORMAT

    def fingerprint(self) -> str:
        text = json.dumps(
            [str(self.as_of), self.months, str(self.at), self.tickers, self.dedup, self.adjusted, self.format]
        )
        return hashlib.sha256(text.encode()).hexdigest()[:16]


@dataclass(frozen=True)
class Build:
    layer: str
    name: str
    inputs: tuple[TableRef, ...]
    run: Callable[..., DataFrame]
    raw: str | None = None  # raw input a bronze build loads


def _distinct_if_dedup(df: DataFrame, opts: RefreshOptions) -> DataFrame:
    return df.distinct() if opts.dedup else df


def _bronze_prices(raw: DataFrame, opts: RefreshOptions) -> DataFrame:
    """Bars stamped with one load time; ``delivered_at`` keeps the raw one."""
    tickers = list(opts.tickers) if opts.tickers else None
    kept = ingest.select_price_window(ingest.conform_bars(raw), tickers, opts.as_of, opts.months)
    return ingest.stamp_ingestion(kept.withColumn("delivered_at", F.col("ingestion_timestamp")), opts.at)


def _usable_bars(bars: DataFrame, opts: RefreshOptions) -> DataFrame:
    """Bronze bars as later tables read them: the latest delivery wins."""
    if "delivered_at" in bars.columns:
        bars = bars.withColumn("ingestion_timestamp", F.col("delivered_at")).drop("delivered_at")
    return ingest.adjust_prices(bars) if opts.adjusted else bars


def _files_fingerprint(raw: DataFrame) -> str:
    """Changes when a file of a raw input is added, removed or replaced, also
    under the same name.  Inputs that aren't files always count as changed."""
    try:
        files = raw.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    except AnalysisException:
        return uuid.uuid4().hex
    return str(files.agg(F.count("*"), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first())


BUILDS: tuple[Build, ...] = (
    Build("bronze", HOLDINGS, (), lambda raw, o: ingest.as_text(raw), raw=HOLDINGS),
    Build("bronze", SECURITY_MASTER, (), lambda raw, o: ingest.as_text(raw), raw=SECURITY_MASTER),
    Build("bronze", ESG_SCORES, (), lambda raw, o: ingest.as_text(raw), raw=ESG_SCORES),
    Build("bronze", MARKET_PRICES, (), _bronze_prices, raw=MARKET_PRICES),
    Build("silver", "daily_returns", (("bronze", MARKET_PRICES),), lambda o, bars: prices.daily_returns(_usable_bars(bars, o))),
    Build(
        "silver",
        "portfolio_positions",
        (("bronze", HOLDINGS), ("bronze", MARKET_PRICES)),
        lambda o, h, bars: valuation.portfolio_positions(h, _usable_bars(bars, o)),
    ),
    Build(
        "silver",
        "portfolio_weights",
        (("silver", "portfolio_positions"),),
        lambda o, pos: valuation.portfolio_weights(pos),
    ),
    Build(
        "silver",
        "sector_exposure",
        (("silver", "portfolio_weights"), ("bronze", SECURITY_MASTER)),
        lambda o, w, m: exposure.sector_exposure(w, _distinct_if_dedup(m, o)),
    ),
    Build(
        "silver",
        "country_exposure",
        (("silver", "portfolio_weights"), ("bronze", SECURITY_MASTER)),
        lambda o, w, m: exposure.country_exposure(w, _distinct_if_dedup(m, o)),
    ),
    Build(
        "silver",
        "portfolio_esg_score",
        (("silver", "portfolio_weights"), ("bronze", ESG_SCORES)),
        lambda o, w, s: exposure.portfolio_esg_score(w, _distinct_if_dedup(s, o)),
    ),
    Build(
        "silver",
        "performance_attribution",
        (("silver", "daily_returns"), ("silver", "portfolio_weights")),
        lambda o, r, w: performance.performance_attribution(r, w),
    ),
    Build(
        "silver",
        "portfolio_daily_performance",
        (("silver", "daily_returns"), ("silver", "portfolio_weights")),
        lambda o, r, w: performance.portfolio_daily_performance(r, w),
    ),
    Build("gold", "dim_security", (("bronze", SECURITY_MASTER),), lambda o, m: marts.dim_security(m)),
    Build("gold", "dim_portfolio", (("silver", "portfolio_positions"),), lambda o, p: marts.dim_portfolio(p)),
    Build("gold", "dim_date", (("silver", "portfolio_daily_performance"),), lambda o, d: marts.dim_date(d)),
    Build(
        "gold",
        "fact_portfolio_daily_performance",
        (("silver", "portfolio_daily_performance"),),
        lambda o, d: marts.fact_portfolio_daily_performance(d),
    ),
    Build(
        "gold",
        "fact_performance_attribution",
        (("silver", "performance_attribution"),),
        lambda o, a: marts.fact_performance_attribution(a),
    ),
    Build(
        "gold",
        "fact_portfolio_performance",
        (("silver", "portfolio_daily_performance"),),
        lambda o, d: marts.fact_portfolio_performance(d),
    ),
)
BUILD_INDEX = {(b.layer, b.name): b for b in BUILDS}


def required_builds(targets: Iterable[TableRef]) -> list[Build]:
    """The builds needed for ``targets``, in lineage order."""
    needed: set[TableRef] = set()

    def visit(ref: TableRef) -> None:
        if ref in needed:
            return
        needed.add(ref)
        for dep in BUILD_INDEX[ref].inputs:
            visit(dep)

    for t in targets:
        visit(t)
    return [b for b in BUILDS if (b.layer, b.name) in needed]


@dataclass
class Refresh:
    """One refresh run into ``root``.

    ``raw`` maps input names to DataFrames of the raw inputs.  With
    ``bronze_is_raw`` the raw inputs are used as the bronze tables directly
    (the source folder already is the bronze layer), and bronze builds are
    not run.
    """

    spark: SparkSession
    raw: Mapping[str, DataFrame]
    root: str
    options: RefreshOptions = field(default_factory=RefreshOptions)
    bronze_is_raw: bool = False
    retries: int = 1
    raw_fingerprints: dict[str, str] = field(default_factory=dict)

    def read(self, layer: str, name: str) -> DataFrame:
        if layer == "bronze" and self.bronze_is_raw:
            return self.raw[name]
        return read_table(self.spark, self.root, layer, name, self.options.format)

    def _input_fingerprint(self, b: Build) -> str:
        parts = [self.options.fingerprint()]
        for layer, name in b.inputs if b.raw is None else (("raw", b.raw),):
            if layer == "raw" or (layer == "bronze" and self.bronze_is_raw):
                parts.append(self._raw_fingerprint(name))
            else:
                entry = version_entry(self.spark, table_path(self.root, layer, name)) or {}
                parts.append(str(entry.get("build")))
        return hashlib.sha256("|".join(parts).encode()).hexdigest()[:16]

    def _raw_fingerprint(self, name: str) -> str:
        if name not in self.raw_fingerprints:
            self.raw_fingerprints[name] = _files_fingerprint(self.raw[name])
        return self.raw_fingerprints[name]

    def build(self, b: Build, inputs: str) -> int:
        """Computes and stores one table; returns its rows."""
        for attempt in range(self.retries + 1):
            try:
                if b.raw is not None:
                    df = b.run(self.raw[b.raw], self.options)
                else:
                    df = b.run(self.options, *[self.read(layer, name) for layer, name in b.inputs])
                note = {"inputs": inputs, "build": uuid.uuid4().hex}
                return write_table(df, self.root, b.layer, b.name, self.options.format, note=note)
            except Exception:
                if attempt == self.retries:
                    raise
        raise ValueError("a build needs at least one attempt")

    def run(self, targets: Iterable[TableRef] | None = None, resume: bool = False) -> list[tuple[str, str, int]]:
        """Build ``targets`` (default: all eighteen) and their inputs."""
        builds = required_builds(targets) if targets is not None else list(BUILDS)
        if self.bronze_is_raw:
            builds = [b for b in builds if b.layer != "bronze"]
        report = []
        for b in builds:
            inputs = self._input_fingerprint(b)
            entry = version_entry(self.spark, table_path(self.root, b.layer, b.name)) if resume else None
            rows = entry["rows"] if entry and entry.get("inputs") == inputs else self.build(b, inputs)
            report.append((b.layer, b.name, int(rows)))
        return report

    def report_frame(self, report: list[tuple[str, str, int]]) -> DataFrame:
        return self.spark.createDataFrame(report, RESULT_SCHEMA)


def full_refresh(
    spark: SparkSession, raw: Mapping[str, DataFrame], root: str, options: RefreshOptions | None = None
) -> DataFrame:
    """Rebuild all eighteen tables under ``root``; rows stored per table."""
    r = Refresh(spark, raw, root, options or RefreshOptions())
    return r.report_frame(r.run())


def resume_refresh(
    spark: SparkSession, raw: Mapping[str, DataFrame], root: str, options: RefreshOptions | None = None
) -> DataFrame:
    """Finish a refresh of ``root`` that stopped part way.

    Tables whose inputs are unchanged are kept; the rest (including one whose
    write was interrupted) are rebuilt, with one retry of a failed build.
    """
    r = Refresh(spark, raw, root, options or RefreshOptions())
    return r.report_frame(r.run(resume=True))

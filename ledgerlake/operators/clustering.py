"""Grouping tickers by return behaviour.

``ticker_correlation_clusters`` links tickers whose daily returns are highly
correlated and reports the connected groups.  The correlation matrix is
computed in blocks: tickers are hashed into blocks of bounded size, each
ticker's returns go as one row to every block pair it belongs to, and one task per
block pair computes the pairwise-complete correlations of its tickers with
array arithmetic, returning one link for each connected ticker.  No row per ticker pair
is ever produced, and the memory of a task is bounded by the block size.
Connected groups of all blocks are then found from these links.

``return_regime_clusters`` groups tickers by a profile of mean return,
volatility and drawdown with k-means; ``esg_score_imputation`` estimates
missing ESG scores with a ridge model over sector, country and return
behaviour whose penalty is chosen by cross-validation.  Both use Spark ML, which trains on the executors.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerlake.functions import parse_number
from ledgerlake.operators.graphs import connected_components, local_components

#: Tickers of a block.  Every series is sent to as many tasks as there are blocks;
#: a task holds some ten matrices of a block's tickers squared (8 bytes each).
BLOCK_SIZE = 2048
LINK_SCHEMA = StructType([StructField("src", StringType()), StructField("dst", StringType())])


def _linked_pairs(min_days: int, threshold: float):
    """Per block pair: each ticker with the first one that it is connected with
    by correlations that pass."""

    def link(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ticker", ignore_index=True)
        tickers, blocks = pdf["ticker"].to_numpy(), pdf["block"].to_numpy()
        days, at = np.unique(np.concatenate(pdf["days"].to_list()), return_inverse=True)
        wide = np.full((len(days), len(pdf)), np.nan)
        wide[at, np.repeat(np.arange(len(pdf)), pdf["days"].map(len))] = np.concatenate(pdf["returns"].to_list())
        in_left, in_right = blocks == pdf["bi"].iloc[0], blocks == pdf["bj"].iloc[0]
        left, right = tickers[in_left], tickers[in_right]
        if not len(left) or not len(right):
            return pd.DataFrame({"src": [], "dst": []})
        a, b = wide[:, in_left], wide[:, in_right]
        ma, mb = ~np.isnan(a), ~np.isnan(b)
        xa, xb = np.where(ma, a, 0.0), np.where(mb, b, 0.0)
        fa, fb = ma.astype(float), mb.astype(float)
        n = fa.T @ fb
        sx, sy = xa.T @ fb, fa.T @ xb
        sxx, syy = (xa * xa).T @ fb, fa.T @ (xb * xb)
        sxy = xa.T @ xb
        with np.errstate(divide="ignore", invalid="ignore"):
            cov = sxy - sx * sy / n
            var = (sxx - sx * sx / n) * (syy - sy * sy / n)
            corr = cov / np.sqrt(var)
        ok = (n >= min_days) & (var > 0) & (corr >= threshold)
        i, j = np.nonzero(ok)
        names = np.array(sorted({*left, *right}), dtype=object)
        linked = np.zeros((len(names), len(names)), bool)
        src, dst = (np.searchsorted(names, side[at]) for side, at in ((left, i), (right, j)))
        linked[src, dst] = linked[dst, src] = True
        first = local_components(linked)
        other = np.flatnonzero(first != np.arange(len(names)))
        return pd.DataFrame({"src": names[first[other]], "dst": names[other]})

    return link


def return_series(returns: DataFrame, min_days: int) -> DataFrame:
    """One row per ticker with ``min_days`` returns or more: their ``days`` and ``returns``."""
    known = F.struct(F.unix_date("date").alias("day"), F.col("daily_return_pct").alias("r"))
    return (
        returns.where("daily_return_pct IS NOT NULL AND ticker IS NOT NULL")
        .groupBy("ticker")
        .agg(F.collect_list(known).alias("_known"))
        .where(F.size("_known") >= min_days)
        .select("ticker", F.col("_known.day").alias("days"), F.col("_known.r").alias("returns"))
    )


def block_pairs(series: DataFrame, blocks: int) -> DataFrame:
    """Every ticker's row once for each pair of blocks (``bi``, ``bj``) that its own ``block`` is in."""
    own = series.withColumn("block", (F.abs(F.xxhash64("ticker")) % F.lit(blocks)).cast("int"))
    return own.withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        *own.columns, F.least("block", "_other").alias("bi"), F.greatest("block", "_other").alias("bj")
    )


def correlation_links(returns: DataFrame, min_days: int = 120, threshold: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """(eligible tickers, linked pairs src < dst) from a daily-returns table."""
    series = return_series(returns, min_days).checkpoint()
    spread = block_pairs(series, max(1, math.ceil(series.count() / BLOCK_SIZE)))
    links = spread.groupBy("bi", "bj").applyInPandas(_linked_pairs(min_days, threshold), LINK_SCHEMA)
    return series.select("ticker"), links


def connected_groups(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(ticker, cluster_id): each node with the smallest node of its group."""
    found = connected_components(links, "src", "dst").select(F.col("node").alias("ticker"), "component")
    return nodes.select("ticker").join(found, "ticker", "left").select(
        "ticker", F.coalesce("component", "ticker").alias("cluster_id")
    )


def ticker_correlation_clusters(returns: DataFrame, min_days: int = 120, threshold: float = 0.8) -> DataFrame:
    """Clusters of tickers whose daily returns move together."""
    eligible, links = correlation_links(returns, min_days, threshold)
    groups = connected_groups(eligible, links)
    sizes = groups.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return groups.join(sizes, "cluster_id").select("ticker", "cluster_id", "cluster_size")


# ---------------------------------------------------------------------------
# Behaviour profiles, regimes and ESG estimates
# ---------------------------------------------------------------------------


def return_profile(returns: DataFrame) -> DataFrame:
    """Per ticker: mean and volatility of daily returns and the largest
    drawdown of its compounded return path."""
    r = F.col("daily_return_pct")
    w = Window.partitionBy("ticker").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    growth = returns.select(
        "ticker", "date", r, F.product(F.lit(1.0) + F.coalesce(r, F.lit(0.0)) / F.lit(100.0)).over(w).alias("_g")
    )
    growth = growth.withColumn("_peak", F.greatest(F.lit(1.0), F.max("_g").over(w)))
    return growth.groupBy("ticker").agg(
        F.count(r).alias("days"),
        F.avg(r).alias("mean_return_pct"),
        F.stddev_samp(r).alias("volatility_pct"),
        (F.min(F.col("_g") / F.col("_peak") - F.lit(1.0)) * F.lit(100.0)).alias("max_drawdown_pct"),
    )


PROFILE_FEATURES = ["mean_return_pct", "volatility_pct", "max_drawdown_pct"]


def return_regime_clusters(returns: DataFrame, k: int = 4, min_days: int = 20, seed: int = 7) -> DataFrame:
    """Assign each ticker with enough history to one of ``k`` behaviour
    groups learned by k-means over its standardised return profile."""
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    profile = return_profile(returns).where(F.col("days") >= min_days).na.drop(subset=PROFILE_FEATURES)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=PROFILE_FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="regime"),
        ]
    )
    model = pipeline.fit(profile)
    return model.transform(profile).select("ticker", "days", *PROFILE_FEATURES, F.col("regime").cast("int"))


def _ticker_scores(scores: DataFrame) -> DataFrame:
    readable = scores.withColumn("_s", parse_number("esg_score")).where(F.col("_s").isNotNull())
    return readable.groupBy("ticker").agg(F.avg("_s").alias("reported_score"))


def esg_training_frame(securities: DataFrame, returns: DataFrame, scores: DataFrame) -> DataFrame:
    """Per ticker of the security dimension: sector, country, return
    profile and the reported score (mean of readable scores, NULL if none)."""
    profile = return_profile(returns).select("ticker", "mean_return_pct", "volatility_pct")
    base = securities.select(
        "ticker",
        F.coalesce(F.col("sector"), F.lit("unknown")).alias("sector"),
        F.coalesce(F.col("country"), F.lit("unknown")).alias("country"),
    )
    return (
        base.join(profile, "ticker", "left")
        .na.fill(0.0, subset=["mean_return_pct", "volatility_pct"])
        .join(_ticker_scores(scores), "ticker", "left")
    )


REG_GRID = (0.01, 0.1, 1.0, 10.0, 100.0)


def fit_esg_model(training: DataFrame, folds: int = 3, seed: int = 11):
    """Regularised linear model of the score over sector, country and returns.

    The strength of the ridge penalty is chosen by k-fold cross-validation
    on mean absolute error, so features that carry no signal are shrunk
    towards the mean score instead of being fitted to noise.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.evaluation import RegressionEvaluator
    from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
    from pyspark.ml.regression import LinearRegression
    from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

    regression = LinearRegression(featuresCol="_features", labelCol="reported_score", elasticNetParam=0.0)
    stages = [
        StringIndexer(inputCols=["sector", "country"], outputCols=["_si", "_ci"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["_si", "_ci"], outputCols=["_sv", "_cv"], handleInvalid="keep"),
        VectorAssembler(inputCols=["mean_return_pct", "volatility_pct"], outputCol="_ret"),
        StandardScaler(inputCol="_ret", outputCol="_rets", withMean=True, withStd=True),
        VectorAssembler(inputCols=["_sv", "_cv", "_rets"], outputCol="_features"),
        regression,
    ]
    search = CrossValidator(
        estimator=Pipeline(stages=stages),
        estimatorParamMaps=ParamGridBuilder().addGrid(regression.regParam, list(REG_GRID)).build(),
        evaluator=RegressionEvaluator(labelCol="reported_score", metricName="mae"),
        numFolds=folds,
        seed=seed,
    )
    return search.fit(training.where(F.col("reported_score").isNotNull())).bestModel


def esg_score_imputation(
    securities: DataFrame, returns: DataFrame, scores: DataFrame, held_tickers: DataFrame
) -> DataFrame:
    """ESG score of every held ticker: reported where readable, else estimated.

    Columns: ticker, sector, country, esg_score, imputed.  Estimates are
    clipped to the 0-100 scale.  Held tickers with no master record get the
    'unknown' sector and country.
    """
    held = held_tickers.select("ticker").distinct()
    known = securities.select("ticker", "sector", "country")
    without_record = held.join(known, "ticker", "left_anti").select(
        "ticker", F.lit(None).cast("string").alias("sector"), F.lit(None).cast("string").alias("country")
    )
    frame = esg_training_frame(known.unionByName(without_record), returns, scores)
    candidates = frame.join(held, "ticker", "left_semi")
    model = fit_esg_model(frame)
    predicted = model.transform(candidates)
    estimate = F.least(F.lit(100.0), F.greatest(F.lit(0.0), F.col("prediction")))
    return predicted.select(
        "ticker",
        "sector",
        "country",
        F.coalesce(F.col("reported_score"), estimate).alias("esg_score"),
        F.col("reported_score").isNull().alias("imputed"),
    )


__all__ = [
    "connected_groups",
    "correlation_links",
    "esg_score_imputation",
    "return_regime_clusters",
    "ticker_correlation_clusters",
]

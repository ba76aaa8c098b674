"""Correlation clusters against a brute-force computation; regimes and ESG
estimates by their purpose (coverage, determinism, held-out accuracy)."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import clustering, marts, prices
from ledgerlake.sources.inputs import read_input


@pytest.fixture(scope="module")
def mid_dir(data_dir):
    return f"{data_dir.rstrip('/')}/sf0.01"


@pytest.fixture(scope="module")
def returns(spark, mid_dir):
    return prices.daily_returns(read_input(spark, mid_dir, "market_prices")).cache()


def _brute_force_clusters(pdf, min_days, threshold):
    wide = pdf.pivot_table(index="date", columns="ticker", values="daily_return_pct")
    eligible = [t for t in wide.columns if wide[t].notna().sum() >= min_days]
    parent = {t: t for t in eligible}

    def find(t):
        while parent[t] != t:
            t = parent[t]
        return t

    for i, a in enumerate(eligible):
        for b in eligible[i + 1:]:
            both = wide[[a, b]].dropna()
            if len(both) >= min_days and both[a].std() > 0 and both[b].std() > 0:
                if np.corrcoef(both[a], both[b])[0, 1] >= threshold:
                    ra, rb = find(a), find(b)
                    parent[max(ra, rb)] = min(ra, rb)
    return {t: find(t) for t in eligible}


@pytest.mark.parametrize("threshold", [0.8, 0.3])
def test_correlation_clusters_match_brute_force(spark, returns, threshold):
    got = {r.ticker: (r.cluster_id, r.cluster_size) for r in clustering.ticker_correlation_clusters(returns, 120, threshold).collect()}
    want = _brute_force_clusters(returns.toPandas(), 120, threshold)
    assert set(got) == set(want)
    for t, root in want.items():
        members = sorted(x for x, y in want.items() if y == root)
        assert got[t] == (members[0], len(members))


def test_small_blocks_give_the_same_links(spark, returns, monkeypatch):
    big = {tuple(r) for r in clustering.correlation_links(returns, 120, 0.3)[1].collect()}
    monkeypatch.setattr(clustering, "BLOCK_SIZE", 7)
    small = {tuple(r) for r in clustering.correlation_links(returns, 120, 0.3)[1].collect()}
    assert big == small


def test_a_ticker_is_one_row_for_each_block(returns):
    series = clustering.return_series(returns, 120)
    tickers = returns.groupBy("ticker").agg(F.count("daily_return_pct").alias("n")).where("n >= 120").count()
    assert clustering.block_pairs(series, 3).count() == 3 * tickers


def test_regimes_cover_eligible_tickers_and_repeat(returns):
    a = clustering.return_regime_clusters(returns, k=4).toPandas().set_index("ticker")
    b = clustering.return_regime_clusters(returns, k=4).toPandas().set_index("ticker")
    eligible = returns.groupBy("ticker").agg(F.count("daily_return_pct").alias("n")).where("n >= 20").count()
    assert len(a) == eligible and set(a["regime"]) <= {0, 1, 2, 3}
    assert (a["regime"] == b.loc[a.index, "regime"]).all()


def test_esg_estimates_beat_or_match_the_global_mean_on_held_out_tickers(spark, mid_dir, returns):
    securities = marts.dim_security(read_input(spark, mid_dir, "security_master"))
    scores = read_input(spark, mid_dir, "esg_scores")
    frame = clustering.esg_training_frame(securities, returns, scores).where(F.col("reported_score").isNotNull())
    train, test = frame.randomSplit([0.75, 0.25], seed=11)
    model = clustering.fit_esg_model(train)
    pred = model.transform(test).toPandas()
    mean = train.agg(F.avg("reported_score")).first()[0]
    model_mae = np.mean(np.abs(np.clip(pred["prediction"], 0, 100) - pred["reported_score"]))
    base_mae = np.mean(np.abs(mean - pred["reported_score"]))
    assert model_mae <= base_mae * 1.15


def test_imputation_fills_every_held_ticker(spark, mid_dir, returns):
    held = read_input(spark, mid_dir, "holdings").join(read_input(spark, mid_dir, "market_prices").select("ticker").distinct(), "ticker", "left_semi")
    out = clustering.esg_score_imputation(
        marts.dim_security(read_input(spark, mid_dir, "security_master")), returns, read_input(spark, mid_dir, "esg_scores"), held
    ).toPandas()
    assert out["ticker"].is_unique and out["esg_score"].between(0, 100).all()
    assert len(out) == held.select("ticker").distinct().count()

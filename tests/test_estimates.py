"""Sketch-based estimates checked against exact brute-force answers."""

import math

import pandas as pd

from reelstats.plans import estimates
from reelstats.sources.tables import Tables


def exact_ratings(small_or_odd):
    return pd.read_parquet(f"{small_or_odd}/rating_docs.parquet")


def test_distinct_raters_within_bounds(spark, odd):
    got = estimates.approx_distinct_raters(Tables(spark, odd).rating_docs).toPandas().set_index("movie_id")
    df = exact_ratings(odd).dropna(subset=["movie_id"])
    exact = df.groupby("movie_id").user_id.nunique()
    n = df.groupby("movie_id").size()
    assert (got.n == n.reindex(got.index)).all()
    for movie, users in exact.items():
        est = got.loc[movie, "users_est"]
        assert est == users if users <= 100 else abs(est - users) <= 0.1 * users


def test_rating_quantiles_within_rank_tolerance(spark, odd):
    got = estimates.approx_rating_quantiles(Tables(spark, odd).rating_docs).toPandas().set_index("movie_id")
    df = exact_ratings(odd).dropna(subset=["movie_id", "rating"])
    for movie, values in df.groupby("movie_id").rating:
        xs = sorted(values)
        m = len(xs)
        assert got.loc[movie, "m"] == m
        tol = max(1, math.floor(0.01 * m))
        for col, q in (("median", 0.5), ("p90", 0.9)):
            target = math.ceil(q * m)
            ranks = [i + 1 for i, x in enumerate(xs) if x == got.loc[movie, col]]
            assert ranks and min(abs(r - target) for r in ranks) <= tol


def test_heavy_hitters_bounds(spark, odd):
    got = dict(estimates.approx_heavy_hitters(Tables(spark, odd).rating_docs).toPandas().values.tolist())
    df = exact_ratings(odd).dropna(subset=["movie_id"])
    counts = df.groupby("movie_id").size()
    total = counts.sum()
    for movie, c in counts.items():
        if c >= 0.01 * total:
            assert movie in got
        if c < 0.9 * 0.01 * total:
            assert movie not in got
    for movie, est in got.items():
        assert counts[movie] <= est <= counts[movie] + 0.001 * total


def test_approx_latency_p95_rank(spark, odd):
    got = estimates.approx_latency_summary(Tables(spark, odd).timing_runs).toPandas()
    runs = pd.read_parquet(f"{odd}/timing_runs.parquet").dropna(subset=["elapsed_s"])
    for r in got.itertuples():
        xs = sorted(runs[(runs.store == r.store) & (runs.query_name == r.query_name)].elapsed_s)
        k = len(xs)
        assert r.trials == k and abs(r.mean_ms - 1000 * sum(xs) / k) < 1e-6
        target = math.floor(0.95 * (k - 1))
        pos = [i for i, x in enumerate(xs) if abs(1000 * x - r.p95_ms) < 1e-9]
        assert pos and min(abs(p - target) for p in pos) <= max(1, math.floor(0.01 * k))

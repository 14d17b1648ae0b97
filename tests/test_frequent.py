"""Summaries of frequent values: bounds hold, and answers drawn from them are exact."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelstats.operators.frequent import error_share, frequent_items
from reelstats.plans import analytics, estimates


@pytest.fixture(scope="module")
def skewed(spark):
    """Made-up rows: user i of 3,000 has about 20,000 / i of them, over 12 partitions; some have no user."""
    rows = spark.range(1, 3001).select(F.col("id").alias("user_id"), F.explode(F.sequence(F.lit(1), F.ceil(F.lit(20000) / F.col("id")))).alias("i"))
    nulls = spark.range(500).select(F.lit(None).cast("bigint").alias("user_id"), "id")
    return rows.union(nulls).repartition(12).cache()


@pytest.mark.parametrize("tracked", [100, 1000, 5000])
def test_counts_keep_their_bounds(skewed, tracked):
    exact = Counter(r.user_id for r in skewed.filter("user_id IS NOT NULL").select("user_id").collect())
    total = sum(exact.values())
    found = {r["item"]: r for r in frequent_items(skewed, "user_id", 50, tracked).collect()}
    slack = error_share(tracked) * total
    assert found and all(r["total"] == total for r in found.values())
    assert all(exact[i] <= r["n_est"] <= exact[i] + slack for i, r in found.items())
    assert {i for i, n in exact.most_common(10) if n > 2 * slack} <= set(found)
    if tracked > len(exact):
        assert sorted(r["n_est"] for r in found.values()) == sorted(n for _, n in exact.most_common(50))


def test_the_leader_is_exact_whether_or_not_it_stands_out(spark, skewed):
    known = skewed.filter("user_id IS NOT NULL")
    even = spark.range(40000).select((F.col("id") % 20000).alias("user_id"))
    tie = even.union(spark.createDataFrame([(7,), (5,)], "user_id bigint"))
    for rows, want in ((known, (1, 20000)), (even, (0, 2)), (tie, (5, 3))):
        for tracked in (100, 10000):
            assert [tuple(r) for r in analytics.leading_user(rows, tracked=tracked).collect()] == [want]
    assert analytics.leading_user(known.filter("false")).collect() == []


@pytest.mark.parametrize("share", [0.1, 0.01, 0.001])
def test_heavy_hitters_of_any_share(skewed, share):
    rows = skewed.select(F.col("user_id").alias("movie_id"))
    exact = Counter(r.movie_id for r in rows.filter("movie_id IS NOT NULL").collect())
    total = sum(exact.values())
    got = {r.movie_id: r.n_est for r in estimates.approx_heavy_hitters(rows, share).collect()}
    assert {m for m, n in exact.items() if n >= share * total} <= set(got)
    assert all(exact[m] >= 0.9 * share * total and exact[m] <= n <= exact[m] + 0.001 * total for m, n in got.items())

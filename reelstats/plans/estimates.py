"""Sketches, quantiles and benchmark latency reports.

Distinct counts and quantiles use mergeable sketches (DataSketches HLL,
Greenwald-Khanna via ``percentile_approx``), so every movie's state is
bounded and combined map side, whatever its number of ratings. Exact
medians are read off the per-movie histogram of rating values instead of
sorting each movie's ratings: the histogram has one row per distinct value.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.operators import aggregates as agg
from reelstats.operators.frequent import TRACKED, frequent_items
from reelstats.plans.reports import rating_distribution
from reelstats.sources.tables import Tables

# log2 of the HLL sketch's bucket count: about 0.8% relative standard error,
# and exact below a few hundred distinct values (list and set modes).
HLL_LG_K = 14
# percentile_approx accuracy: rank error at most 1/ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_raters(ratings: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    return (ratings.filter(F.col("movie_id").isNotNull()).groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("users_est")))


def approx_rating_quantiles(ratings: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx("rating", [0.5, 0.9], accuracy)
    return (ratings.filter(F.col("movie_id").isNotNull() & F.col("rating").isNotNull()).groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("m"), q.alias("__q"))
            .select("movie_id", "m", F.col("__q")[0].alias("median"), F.col("__q")[1].alias("p90")))


def exact_quantile(histogram: DataFrame, key: str, value: str, count: str, q: float, out: str) -> DataFrame:
    """The value at 1-based position ``ceil(q * m)`` of each key's ascending values.

    ``histogram`` holds one row per (key, distinct value) with its count; a
    running sum over that small window finds the position without ever
    materialising the individual values.
    """
    w = Window.partitionBy(key).orderBy(value)
    running = (histogram.withColumn("__cum", F.sum(count).over(w.rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("m", F.sum(count).over(Window.partitionBy(key))))
    hit = running.filter(F.col("__cum") >= F.ceil(F.col("m") * F.lit(q)))
    return hit.groupBy(key).agg(F.first("m").alias("m"), F.min(value).alias(out))


def movie_rating_medians(ratings: DataFrame) -> DataFrame:
    """Exact lower median per movie (no interpolation), from the rating histogram."""
    return exact_quantile(rating_distribution(ratings), "movie_id", "rating", "n", 0.5, "median")


def approx_latency_summary(runs: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Latency over all trials per (store, query); p95 from a bounded quantile sketch."""
    x = runs.filter(F.col("elapsed_s").isNotNull())
    return x.groupBy("store", "query_name").agg(
        F.count(F.lit(1)).alias("trials"), (F.avg("elapsed_s") * 1000).alias("mean_ms"),
        (F.percentile_approx("elapsed_s", 0.95, accuracy) * 1000).alias("p95_ms"))


def latency_summary(runs: DataFrame) -> DataFrame:
    """Exact mean and p95 per benchmark invocation (batch), in milliseconds."""
    return agg.latency_summary(runs, ["batch_id", "store", "query_name"]).select(
        "batch_id", "store", "query_name", "trials", "mean_ms", "p95_ms")


def approx_heavy_hitters(ratings: DataFrame, share: float = 0.01) -> DataFrame:
    """Movies holding at least ``share`` of all ratings with a non-null movie, in one pass and bounded memory.

    ``n_est`` is never below the exact count and above it by at most a thousandth of all
    ratings; no movie with under nine tenths of the share is returned. The summary tracks
    more movies the smaller the share is; the smallest possible one is 0.00005.
    """
    tracked = max(TRACKED, math.ceil(50 / share))
    found = frequent_items(ratings, "movie_id", math.ceil(1 / (0.9 * share)), tracked)
    return found.filter(F.col("n_est") >= F.lit(share) * F.col("total")).select(F.col("item").alias("movie_id"), "n_est")


def run_approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_raters(Tables(spark, data_dir).rating_docs)


def run_approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_rating_quantiles(Tables(spark, data_dir).rating_docs)


def run_movie_rating_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_rating_medians(Tables(spark, data_dir).rating_docs)


def run_approx_latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_latency_summary(Tables(spark, data_dir).timing_runs)


def run_latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return latency_summary(Tables(spark, data_dir).timing_runs)


def run_approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_heavy_hitters(Tables(spark, data_dir).rating_docs)


MOVIE_RATING_MEDIANS_SQL = """
SELECT movie_id, count(rating) AS m, list_sort(list(rating) FILTER (WHERE rating IS NOT NULL))[
         CAST(ceil(0.5 * count(rating)) AS BIGINT)] AS median
FROM rating_docs WHERE movie_id IS NOT NULL AND rating IS NOT NULL GROUP BY movie_id"""

LATENCY_SUMMARY_SQL = """
SELECT batch_id, any_value(store) AS store, any_value(query_name) AS query_name, count(*) AS trials,
       round(1000 * avg(elapsed_s), 2) AS mean_ms,
       round(1000 * list_sort(list(elapsed_s))[CAST(floor(0.95 * (count(*) - 1)) AS BIGINT) + 1], 2) AS p95_ms
FROM timing_runs WHERE elapsed_s IS NOT NULL GROUP BY batch_id"""

# Exact distinct raters: the estimate must be within 10% and exact for small sets.
EXACT_DISTINCT_RATERS_SQL = """
SELECT movie_id, count(*) AS n, count(DISTINCT user_id) AS users FROM rating_docs
WHERE movie_id IS NOT NULL GROUP BY movie_id"""

HEAVY_HITTERS_SQL = """
WITH c AS (SELECT movie_id, count(*) AS n_est FROM rating_docs WHERE movie_id IS NOT NULL GROUP BY movie_id)
SELECT movie_id, n_est FROM c WHERE n_est >= 0.01 * (SELECT sum(n_est) FROM c)"""

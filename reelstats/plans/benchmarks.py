"""Reports over benchmark measurements beyond the per-invocation summary.

First trials of an invocation are often several times slower (a cold start),
and trials can be retried; these reports separate cold from warm trials and
compare stores query by query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.functions.columns import round_binary
from reelstats.sources.tables import Tables


def _cold_flag(runs: DataFrame) -> DataFrame:
    """Successful trials, flagging the earliest one of each invocation as cold."""
    ok = runs.filter(F.col("elapsed_s").isNotNull())
    first = Window.partitionBy("batch_id").orderBy("started_at", "run_id")
    return ok.withColumn("cold", F.row_number().over(first) == 1)


def cold_start_penalty(runs: DataFrame) -> DataFrame:
    """Per store and query: mean cold-trial and warm-trial latency and their ratio."""
    flagged = _cold_flag(runs)
    out = flagged.groupBy("store", "query_name").agg(
        F.countDistinct("batch_id").alias("batches"),
        (F.avg(F.when(F.col("cold"), F.col("elapsed_s"))) * 1000).alias("cold_ms"),
        (F.avg(F.when(~F.col("cold"), F.col("elapsed_s"))) * 1000).alias("warm_ms"))
    return out.withColumn("penalty", F.try_divide(F.col("cold_ms"), F.col("warm_ms")))


def latency_by_store(runs: DataFrame) -> DataFrame:
    """Per query and store: warm-trial mean and median latency, relative to the fastest store."""
    warm = _cold_flag(runs).filter(~F.col("cold"))
    per = warm.groupBy("query_name", "store").agg(
        F.count(F.lit(1)).alias("trials"), (F.avg("elapsed_s") * 1000).alias("mean_ms"),
        (F.percentile_approx("elapsed_s", 0.5, 10_000) * 1000).alias("median_ms"))
    fastest = F.min("mean_ms").over(Window.partitionBy("query_name"))
    return per.withColumn("vs_fastest", round_binary(F.col("mean_ms") / fastest, 3))


def rating_hour_profile(ratings: DataFrame) -> DataFrame:
    """Ratings and mean rating per UTC weekday (1 = Sunday) and hour of rating time."""
    return (ratings.filter(F.col("ts").isNotNull())
            .groupBy(F.dayofweek("ts").alias("weekday"), F.hour("ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("avg_rating")))


def run_cold_start_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    return cold_start_penalty(Tables(spark, data_dir).timing_runs)


def run_latency_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return latency_by_store(Tables(spark, data_dir).timing_runs)


def run_rating_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_hour_profile(Tables(spark, data_dir).rating_docs)


_FLAGGED = """
WITH f AS (SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY started_at, run_id) = 1 AS cold
           FROM timing_runs WHERE elapsed_s IS NOT NULL)"""

COLD_START_PENALTY_SQL = _FLAGGED + """
SELECT store, query_name, count(DISTINCT batch_id) AS batches,
       1000 * avg(elapsed_s) FILTER (WHERE cold) AS cold_ms, 1000 * avg(elapsed_s) FILTER (WHERE NOT cold) AS warm_ms,
       (1000 * avg(elapsed_s) FILTER (WHERE cold)) / (1000 * avg(elapsed_s) FILTER (WHERE NOT cold)) AS penalty
FROM f GROUP BY 1, 2"""

RATING_HOUR_PROFILE_SQL = """
SELECT CAST(dayofweek(ts) + 1 AS INT) AS weekday, CAST(hour(ts) AS INT) AS hour, count(*) AS n,
       avg(rating) AS avg_rating
FROM rating_docs WHERE ts IS NOT NULL GROUP BY 1, 2"""

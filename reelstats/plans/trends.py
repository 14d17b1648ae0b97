"""Trends of any period, from sums over spans of one, two, four, ... days.

Days are numbered from 1970. The spans of level L hold 2 ** L days each and start at
multiples of that; each level is the sum of pairs of the one below. Any run of whole
days is then made up of two spans per level at most, so a trend over a year reads some
ten spans instead of a year of ratings. Only what a period cuts out of its first day is
read from the ratings themselves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators import relational as rel
from reelstats.plans import analytics
from reelstats.session import cut_lineage, work_path
from reelstats.sources.tables import Tables

SPANS = "level int, span bigint, movie_id bigint, n bigint, rating_sum double, rated bigint"
LEVELS = 12
EPOCH = dt.datetime(1970, 1, 1)
PERIODS = (1, 7, 30, 90, 365)


def _sums(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys, "movie_id").agg(F.sum("n").alias("n"), F.sum("rating_sum").alias("rating_sum"),
                                               F.sum("rated").alias("rated"))


def _day_rows(ratings: DataFrame) -> DataFrame:
    return ratings.filter(F.col("movie_id").isNotNull() & F.col("ts").isNotNull()).select(
        F.unix_date(F.col("ts").cast("date")).cast("bigint").alias("span"), "movie_id", F.lit(1).cast("bigint").alias("n"),
        F.coalesce("rating", F.lit(0.0)).alias("rating_sum"), F.col("rating").isNotNull().cast("bigint").alias("rated"))


def write_spans(ratings: DataFrame, path: str, levels: int = LEVELS) -> None:
    """Write the sums of all levels, each sorted by span, so that a reader opens few row groups."""
    level = cut_lineage(_sums(_day_rows(ratings), "span"))
    for i in range(levels):
        if i:
            level = cut_lineage(_sums(level.withColumn("span", F.floor(F.col("span") / 2)), "span"))
        level.sort("span", "movie_id").write.mode("overwrite").parquet(f"{path}/level={i}")


def cover(first: int, last: int, levels: int = LEVELS) -> list[tuple[int, int]]:
    """The fewest ``(level, span)`` that make up the days from ``first`` to before ``last``."""
    spans = []
    while first < last:
        level = 0
        while level + 1 < levels and first % (2 << level) == 0 and first + (2 << level) <= last:
            level += 1
        spans.append((level, first >> level))
        first += 1 << level
    return spans


def period_stats(spark: SparkSession, path: str, ratings: DataFrame, start: dt.datetime, last_day: int) -> DataFrame:
    """``movie_id, avg_rating, n`` over the ratings from ``start`` on, up to the end of ``last_day``."""
    whole = -((EPOCH - start) // dt.timedelta(days=1))
    chosen: dict[int, list[int]] = {}
    for level, span in cover(whole, last_day + 1):
        chosen.setdefault(level, []).append(span)
    cut_out = ratings.filter((F.col("ts") >= F.lit(start).cast("timestamp_ntz"))
                             & (F.col("ts") < F.lit(EPOCH + dt.timedelta(days=whole)).cast("timestamp_ntz")))
    parts = _day_rows(cut_out).drop("span")
    for level, spans in chosen.items():
        parts = parts.unionByName(spark.read.schema(SPANS).parquet(f"{path}/level={level}")
                                  .filter(F.col("span").isin(spans)).select(parts.columns))
    return _sums(parts).select("movie_id", F.when(F.col("rated") > 0, F.col("rating_sum") / F.col("rated")).alias("avg_rating"), "n")


def trending_periods(ratings: DataFrame, movies: DataFrame, path: str, as_of: dt.datetime,
                     periods: tuple[int, ...] = PERIODS, min_votes: int = 50, top_n: int = 20) -> DataFrame:
    """The most-rated movies of several recent periods side by side, from the span sums in ``path``.

    As in ``trending``, a period has no upper bound. Adds ``period_days`` and ``rank``.
    """
    spark = ratings.sparkSession
    last_day = spark.read.schema(SPANS).parquet(f"{path}/level=0").agg(F.max("span")).first()[0] or 0
    charts = None
    for days in periods:
        stats = period_stats(spark, path, ratings, as_of - dt.timedelta(days=days), last_day)
        chart = rel.ranked(rel.min_votes_filter(stats, min_votes), analytics.by_votes(), top_n).withColumn("period_days", F.lit(days))
        charts = chart if charts is None else charts.unionByName(chart)
    return rel.attach_titles(charts, movies).select("period_days", "rank", "movie_id", "title", "avg_rating", "n")


def run_trending_periods(spark: SparkSession, data_dir: str, as_of: dt.datetime = dt.datetime(2024, 6, 29)) -> DataFrame:
    t, path = Tables(spark, data_dir), work_path(spark, "trend_spans")
    write_spans(t.rating_docs, path)
    return trending_periods(t.rating_docs, t.movie_docs, path, as_of)


TRENDING_PERIODS_SQL = f"""
WITH s AS (SELECT d AS period_days, movie_id, avg(rating) AS avg_rating, count(*) AS n
           FROM rating_docs, unnest({list(PERIODS)}) p(d)
           WHERE movie_id IS NOT NULL AND ts >= TIMESTAMP '2024-06-29' - to_days(d::INT) GROUP BY ALL HAVING count(*) >= 50),
r AS (SELECT *, row_number() OVER (PARTITION BY period_days ORDER BY n DESC, avg_rating DESC NULLS LAST, movie_id) AS rank FROM s)
SELECT period_days, rank, movie_id, title, avg_rating, n FROM r JOIN movie_docs USING (movie_id) WHERE rank <= 20"""

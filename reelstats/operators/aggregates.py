"""Grouped aggregates over ratings.

All of them are hash aggregates with a map-side partial step, so a hot movie
or a very active user is combined inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.columns import round_binary
from reelstats.operators.relational import rating_genres


def rating_stats(ratings: DataFrame) -> DataFrame:
    """Per non-null movie: ``n`` rows (null ratings count) and the unrounded mean rating."""
    return (ratings.filter(F.col("movie_id").isNotNull())
            .groupBy("movie_id")
            .agg(F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("n")))


def user_activity(ratings: DataFrame) -> DataFrame:
    """Rating rows per user; every row counts, whatever it holds."""
    return ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))


def user_first_seen(ratings: DataFrame) -> DataFrame:
    """Earliest non-null rating time per user and its UTC day."""
    return (ratings.groupBy("user_id").agg(F.min("ts").alias("first_ts"))
            .withColumn("first_day", F.to_date("first_ts")))


def user_genre_counts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings per (user, genre) through the rated movie's genre list."""
    return rating_genres(ratings, movies).groupBy("user_id", "genre").agg(F.count(F.lit(1)).alias("n"))


def user_genre_firsts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per (user, genre): count and the smallest (movie_id, position) that contributed."""
    return (rating_genres(ratings, movies)
            .groupBy("user_id", "genre")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.min(F.struct("movie_id", "pos")).alias("first_seen")))


def table_row_counts(tables: dict[str, DataFrame], name_col: str = "table_name") -> DataFrame:
    """Row count of each table, one row per table."""
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias(name_col), "n")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_keys(df: DataFrame, key: Column, table_name: str, raw: Column | None = None) -> DataFrame:
    """Keys on two or more rows, plus one row counting null or empty keys.

    ``key`` is the parsed key; ``raw`` the original text (null or empty text
    is reported as missing, text that does not parse is ignored).
    """
    raw = key if raw is None else raw
    keyed = df.select(key.alias("id_value"), raw.alias("__raw"))
    missing = keyed.filter(F.col("__raw").isNull() | (F.col("__raw").cast("string") == F.lit("")))
    repeated = (keyed.filter(F.col("id_value").isNotNull()).groupBy("id_value")
                .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= 2))
    missing_row = (missing.agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 0)
                   .select(F.lit(None).cast("bigint").alias("id_value"), "n"))
    return repeated.unionByName(missing_row).select(F.lit(table_name).alias("table_name"), "id_value", "n")


def value_at(df: DataFrame, keys: list[str], value: str, share: float, accuracy: int = 10_000) -> DataFrame:
    """Per group, the sorted value at zero-based position ``floor(share * (k - 1))`` of its k non-null ones.

    Adds ``k`` and ``at_share`` to the keys, which must not be null. The value is exact
    and never interpolated. A quantile sketch brackets the position first; only rows
    within the bracket are told apart, the ones below are merely counted, so no task
    ever holds a large group. Groups smaller than the sketch are taken whole.
    """
    x = df.filter(F.col(value).isNotNull())
    around = [max(share - 5 / accuracy, 0.0), min(share + 5 / accuracy, 1.0)]
    bracket = x.groupBy(*keys).agg(F.count(F.lit(1)).alias("k"), F.percentile_approx(value, around, accuracy).alias("b"))
    large = F.col("k") > accuracy
    inside = (x.select(*keys, F.col(value).alias("at_share")).join(bracket, keys)
              .filter(~large | (F.col("at_share") <= F.col("b")[1]))
              .withColumn("at_share", F.when(~large | (F.col("at_share") >= F.col("b")[0]), F.col("at_share")))
              .groupBy(*keys, "k", "at_share").agg(F.count(F.lit(1)).alias("__n")))
    upto = F.sum("__n").over(Window.partitionBy(*keys).orderBy(F.col("at_share").asc_nulls_first()))
    reached = inside.withColumn("__upto", upto).filter(F.col("__upto") > F.floor(F.lit(share) * (F.col("k") - 1)))
    return reached.groupBy(*keys, "k").agg(F.min("at_share").alias("at_share"))


def latency_summary(df: DataFrame, keys: list[str], seconds: str = "elapsed_s") -> DataFrame:
    """Mean and p95 latency in milliseconds per group, to two decimals.

    p95 is the sorted sample at zero-based position ``floor(0.95 * (k - 1))``,
    never interpolated. Groups may hold any number of trials.
    """
    means = df.groupBy(*keys).agg(F.avg(seconds).alias("__mean"))
    return (value_at(df, keys, seconds, 0.95).join(means, keys)
            .select(*keys, F.col("k").alias("trials"), round_binary(F.col("__mean") * 1000, 2).alias("mean_ms"),
                    round_binary(F.col("at_share") * 1000, 2).alias("p95_ms")))

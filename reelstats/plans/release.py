"""Releasing the ratings as a public dataset that says nothing about its users but what they rated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.functions import columns as C
from reelstats.session import cut_lineage, work_path
from reelstats.sources import files
from reelstats.sources.tables import Tables

# monotonically_increasing_id holds the partition above this bit, the row below.
PARTITION_BIT = 33


def random_numbers(keys: DataFrame, name: str) -> DataFrame:
    """Gives every row of ``keys`` one of the numbers from 1 to the number of rows, at random.

    Rows are sorted by a random value, which spreads them over all tasks, and
    numbered within their task; the tasks' row counts give the offsets. Each step is
    written before the next, so a lost executor cannot draw other values.
    """
    drawn = cut_lineage(keys.withColumn("__draw", F.rand()))
    placed = cut_lineage(drawn.orderBy("__draw").withColumn("__id", F.monotonically_increasing_id()))
    part, row = F.shiftright("__id", PARTITION_BIT), F.col("__id").bitwiseAND(F.lit((1 << PARTITION_BIT) - 1))
    placed = placed.withColumn("__part", part).withColumn("__row", row)
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("__part").agg(F.count(F.lit(1)).alias("__n")).select(
        "__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    return placed.join(offsets, "__part").select(*keys.columns, (F.col("__offset") + F.col("__row") + 1).alias(name))


def released_ratings(ratings: DataFrame, movies: DataFrame, min_movies: int = 20) -> DataFrame:
    """One valid rating per user and movie, the latest, of users with ``min_movies`` or more, under new random ids."""
    valid = F.col("rating").between(0.5, 5.0) & (F.col("rating") * 2 == F.floor(F.col("rating") * 2))
    last = (ratings.filter(valid & F.col("ts").isNotNull()).join(movies.select("movie_id"), "movie_id", "left_semi")
            .groupBy("user_id", "movie_id").agg(F.max(F.struct("ts", "loaded_at", "rating")).alias("last")))
    chosen = last.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_movies).select("user_id")
    seconds = F.floor(F.timestamp_diff("MICROSECOND", C.epoch(), F.col("last.ts")) / 1_000_000)
    return last.join(random_numbers(chosen, "new_id"), "user_id").select(
        F.col("new_id").alias("user_id"), "movie_id", "last.rating", seconds.alias("epoch_s"))


def release_dataset(ratings: DataFrame, movies: DataFrame, out: str, min_movies: int = 20) -> DataFrame:
    """Write ``ratings`` and ``movies`` CSV folders in the format of the raw files; returns the released ratings.

    Ratings are ordered by user, then movie. Only movies with a released rating are
    written, their year at the end of the title.
    """
    released = cut_lineage(released_ratings(ratings, movies, min_movies).orderBy("user_id", "movie_id"))
    files.csv_sink(released, f"{out}/ratings", {"user_id": "userId", "movie_id": "movieId", "rating": "rating", "epoch_s": "timestamp"})
    title = F.coalesce("title", F.lit(""))
    dated = F.when(F.col("year").isNull(), title).otherwise(F.concat(title, F.format_string(" (%04d)", F.col("year"))))
    genres = F.coalesce(C.empty_to_null(C.join_genres("genres")), F.lit(C.NO_GENRES))
    named = movies.join(released.select("movie_id"), "movie_id", "left_semi").select(
        F.col("movie_id").alias("movieId"), dated.alias("title"), genres.alias("genres"))
    files.csv_sink(named.orderBy("movieId"), f"{out}/movies")
    return released


def run_export_public_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return release_dataset(t.rating_docs, t.movie_docs, work_path(spark, "public_dataset"))

"""Filters, lookups, joins and top-k selections over ratings, movies and users."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.columns import ntz


def since(as_of: dt.datetime | str | None, period_days: int) -> Column:
    """The inclusive lower time bound ``as_of - period_days``, folded to a literal; None means now (UTC)."""
    return ntz(as_of or dt.datetime.now(dt.UTC).replace(tzinfo=None)) - F.make_dt_interval(F.lit(period_days))


def recent_ratings(ratings: DataFrame, period_days: int, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Ratings with ``ts >= as_of - period_days``; no upper bound, null ts excluded.

    The bound is a literal, so it reaches the Parquet scan as a pushed filter.
    """
    return ratings.filter(F.col("ts") >= since(as_of, period_days))


def ratings_by_user(ratings: DataFrame, user_id: int) -> DataFrame:
    return ratings.filter(F.col("user_id") == F.lit(user_id))


def min_votes_filter(stats: DataFrame, min_votes: int) -> DataFrame:
    """HAVING ``n >= min_votes``."""
    return stats.filter(F.col("n") >= F.lit(min_votes))


def movies_by_genre(movies: DataFrame, genre: str) -> DataFrame:
    """Movies whose genre list holds an element exactly equal to ``genre``."""
    return movies.filter(F.coalesce(F.array_contains("genres", genre), F.lit(False)))


def users_by_country(users: DataFrame, country: str) -> DataFrame:
    """Users of one country; on a dataset partitioned by country this reads one folder."""
    return users.filter(F.col("country") == F.lit(country))


def ratings_by_movie(ratings: DataFrame, movie_id: int, user_id: int | None = None) -> DataFrame:
    """One movie's ratings (optionally one user's), newest first, null ts last."""
    cond = F.col("movie_id") == F.lit(movie_id)
    if user_id is not None:
        cond = cond & (F.col("user_id") == F.lit(user_id))
    return ratings.filter(cond).orderBy(F.col("ts").desc_nulls_last())


def project_nested(df: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Select and rename columns, lifting nested fields given as dotted paths."""
    return df.select([F.col(path).alias(name) for name, path in fields.items()])


def lookup_nested(left: DataFrame, right: DataFrame, local: str, foreign: str, as_: str,
                  fields: list[str]) -> DataFrame:
    """Document-store style lookup: each left row gains an array of matching right rows.

    The right side is grouped to one array per key first (partial aggregation
    keeps hot keys cheap to shuffle), then left-joined; no match gives ``[]``.
    """
    nested = (right.filter(F.col(foreign).isNotNull())
              .groupBy(F.col(foreign).alias("__key"))
              .agg(F.collect_list(F.struct(*fields)).alias(as_)))
    empty = F.array().cast(nested.schema[as_].dataType)
    return (left.join(nested, left[local] == nested["__key"], "left").drop("__key")
            .withColumn(as_, F.coalesce(F.col(as_), empty)))


def unwind(df: DataFrame, array_column: str, as_: str | None = None, position: str | None = None) -> DataFrame:
    """One row per array element; an empty or null array drops the row."""
    others = [c for c in df.columns if c != array_column]
    target = as_ or array_column
    if position:
        return df.select(*others, F.posexplode(array_column).alias(position, target))
    return df.select(*others, F.explode(array_column).alias(target))


def attach_titles(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Inner join to the catalog for titles; unknown movies are dropped."""
    return df.join(movies.select("movie_id", "title"), "movie_id", "inner")


def attach_metadata(stats: DataFrame, movies: DataFrame) -> DataFrame:
    """Left join to the catalog; unknown movies keep null title, year and genres."""
    return stats.join(movies.select("movie_id", "title", "year", "genres"), "movie_id", "left")


def rating_genres(ratings: DataFrame, movies: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per rating and genre of the rated movie, with the genre's position.

    The only fan-out of the fact table: callers aggregate straight after it.
    """
    keep = ["user_id", "movie_id"] + (extra or [])
    known = ratings.select(*keep).join(movies.select("movie_id", "genres"), "movie_id", "inner")
    return known.select(*keep, F.posexplode("genres").alias("pos", "genre"))


def orphans(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-null key has no parent row."""
    return child.filter(F.col(key).isNotNull()).join(parent.select(key), key, "left_anti")


def top_by_rating(stats: DataFrame, k: int) -> DataFrame:
    """Top k by mean (null last), then votes, then id; planned as a top-k, not a sort."""
    return stats.orderBy(F.col("avg_rating").desc_nulls_last(), F.col("n").desc(), F.col("movie_id").asc()).limit(k)


def top_by_votes(stats: DataFrame, k: int) -> DataFrame:
    return stats.orderBy(F.col("n").desc(), F.col("avg_rating").desc_nulls_last(), F.col("movie_id").asc()).limit(k)


def rank_within(df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group (row_number; Spark plans a per-group limit)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def ranked(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows in ``order`` with rank 1..k.

    The top-k is taken first (a bounded ``TakeOrderedAndProject``), so the
    global window that numbers the rows only ever sees k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def sorted_export(df: DataFrame, keys: list[Column]) -> DataFrame:
    return df.orderBy(*keys)


def latest_ratings(ratings: DataFrame, k: int = 200) -> DataFrame:
    """The newest k ratings, with a total order so results are deterministic."""
    return ratings.orderBy(F.col("ts").desc_nulls_last(), F.col("movie_id").asc_nulls_first(),
                           F.col("user_id").asc_nulls_first(), F.col("rating").asc_nulls_first(),
                           F.col("loaded_at").asc_nulls_first()).limit(k)

"""The analytical questions: best-rated, trending and most-rated movies, user
histories and the per-movie statistics job.

Each question is one lazy plan. Aggregation always happens before any join, so
the fact table is reduced to one row per movie before it meets the catalog,
and a top-k is taken as ``TakeOrderedAndProject`` instead of a full sort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators import aggregates as agg
from reelstats.operators import relational as rel
from reelstats.operators.frequent import TRACKED, error_share, frequent_items
from reelstats.session import work_path
from reelstats.sources import files
from reelstats.sources.tables import Tables

# Reference time of the sample data: the end of its main span.
REFERENCE_TIME = dt.datetime(2024, 6, 29)


def by_rating() -> list[Column]:
    """Mean rating descending (null last), then votes descending, then id."""
    return [F.col("avg_rating").desc_nulls_last(), F.col("n").desc(), F.col("movie_id").asc()]


def by_votes() -> list[Column]:
    """Votes descending, then mean rating descending (null last), then id."""
    return [F.col("n").desc(), F.col("avg_rating").desc_nulls_last(), F.col("movie_id").asc()]


def history_order() -> list[Column]:
    """Newest first (null last), then movie id, then rating."""
    return [F.col("ts").desc_nulls_last(), F.col("movie_id").asc_nulls_first(), F.col("rating").asc_nulls_first()]


def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    return agg.rating_stats(ratings).select("movie_id", "avg_rating", "n")


def top_movie_ids(ratings: DataFrame, min_votes: int = 100, top_n: int = 20) -> DataFrame:
    """Best-rated movies with enough votes, without titles; unknown movies kept."""
    stats = rel.min_votes_filter(agg.rating_stats(ratings), min_votes)
    return rel.top_by_rating(stats, top_n).select("movie_id", "avg_rating", "n")


def top_movies(ratings: DataFrame, movies: DataFrame, min_votes: int = 1000, top_n: int = 10) -> DataFrame:
    """Top movies by mean rating, then titles attached.

    The limit comes before the title join: a ranked movie missing from the
    catalog is dropped, so fewer than ``top_n`` rows may return.
    """
    top = top_movie_ids(ratings, min_votes, top_n)
    return rel.attach_titles(top, movies).orderBy(*by_rating()).select("movie_id", "title", "avg_rating", "n")


def trending(ratings: DataFrame, movies: DataFrame, period_days: int = 30, min_votes: int = 50,
             top_n: int = 20, as_of: dt.datetime | None = None) -> DataFrame:
    """Most-rated movies since ``as_of`` (now by default) minus ``period_days``; mean and threshold use that period only."""
    recent = rel.recent_ratings(ratings, period_days, as_of)
    stats = rel.min_votes_filter(agg.rating_stats(recent), min_votes)
    top = rel.top_by_votes(stats, top_n)
    return rel.attach_titles(top, movies).orderBy(*by_votes()).select("movie_id", "title", "avg_rating", "n")


def most_rated_movies(ratings: DataFrame, top_n: int = 20) -> DataFrame:
    stats = agg.rating_stats(ratings)
    return rel.ranked(stats, by_votes(), top_n).select("rank", "movie_id", "avg_rating", "n")


def most_active_user(ratings: DataFrame) -> DataFrame:
    """The user with the most rows, ties to the smallest id; empty input gives no row."""
    return agg.user_activity(ratings).orderBy(F.col("n").desc(), F.col("user_id").asc()).limit(1)


def leading_user(ratings: DataFrame, k: int = 20, tracked: int = TRACKED) -> DataFrame:
    """``most_active_user`` without a row per user in the shuffle, where one user stands out.

    A summary of fixed size names ``k`` candidates, whose ratings are then counted. The
    leader among them is the answer if it has more ratings than any other user can have
    by the bounds of the summary; otherwise all users are counted.
    """
    found = frequent_items(ratings, "user_id", k, tracked).collect()
    if found:
        leader = most_active_user(ratings.filter(F.col("user_id").isin([r["item"] for r in found])))
        n = leader.first()["n"]
        missed = 2 * error_share(tracked) * found[0]["total"]
        if n > max(missed, min(r["n_est"] for r in found) if len(found) == k else 0):
            return leader
    return most_active_user(ratings)


def top_user_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings of the most active user.

    The user id is a scalar subquery, evaluated first and pushed into the
    ratings scan as an equality filter: on a layout clustered by user,
    Parquet statistics then skip every other user's row groups, and nothing
    is shuffled or broadcast for the filter. An empty table gives a null id
    and so no rows.
    """
    top = most_active_user(ratings).select("user_id")
    return ratings.filter(F.col("user_id") == top.scalar())


def user_history(ratings: DataFrame, movies: DataFrame, limit: int = 200, limit_first: bool = False) -> DataFrame:
    """Newest ratings of the most active user, with titles.

    ``limit_first`` answers as a document store does: limit, then look up
    titles, dropping rows of unknown movies afterwards. Otherwise the join
    comes first, so unknown movies never take a place.
    """
    mine = top_user_ratings(ratings).select("movie_id", "rating", "ts")
    if limit_first:
        rows = rel.attach_titles(mine.orderBy(*history_order()).limit(limit), movies)
    else:
        rows = rel.attach_titles(mine, movies).orderBy(*history_order()).limit(limit)
    return rows.orderBy(*history_order()).select("movie_id", "rating", "ts", "title")


def movie_stats(ratings: DataFrame, movies: DataFrame, min_votes: int = 100) -> DataFrame:
    """Every movie with enough votes, with catalog metadata (left join), sorted."""
    stats = rel.min_votes_filter(agg.rating_stats(ratings), min_votes)
    return (rel.attach_metadata(stats, movies)
            .select("movie_id", "title", "year", "genres", "avg_rating", "n")
            .orderBy(F.col("avg_rating").desc_nulls_last(), F.col("n").desc(), F.col("movie_id").asc()))


def movie_stats_export(ratings: DataFrame, movies: DataFrame, out: str, min_votes: int = 100,
                       write_back: bool = False, store_path: str | None = None, store_format: str = "json",
                       store_options: dict[str, str] | None = None) -> DataFrame:
    """The statistics job: write sorted per-movie statistics to Parquet at ``out``.

    With ``write_back`` the same rows replace the ``agg_movie_stats``
    collection; that second sink reads the written Parquet instead of
    recomputing the aggregate. Returns the written result.
    """
    files.parquet_sink(movie_stats(ratings, movies, min_votes), out)
    written = ratings.sparkSession.read.parquet(out)
    if write_back:
        files.document_overwrite(written, store_path, store_format, store_options)
    return written


def run_movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_rating_stats(Tables(spark, data_dir).rating_docs)


def run_top_movie_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_movie_ids(Tables(spark, data_dir).rating_docs)


def run_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return top_movies(t.rating_docs, t.movie_docs)


def run_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return trending(t.rating_docs, t.movie_docs, as_of=REFERENCE_TIME)


def run_most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return most_rated_movies(Tables(spark, data_dir).rating_docs)


def run_most_active_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return leading_user(Tables(spark, data_dir).rating_docs)


def run_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.user_activity(Tables(spark, data_dir).rating_docs)


def run_user_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.user_first_seen(Tables(spark, data_dir).rating_docs)


def run_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rel.latest_ratings(Tables(spark, data_dir).rating_docs, 200)


def run_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return user_history(t.rating_docs, t.movie_docs, 200, limit_first=False)


def run_user_history_limit_first(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return user_history(t.rating_docs, t.movie_docs, 200, limit_first=True)


def run_movie_stats_export(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    out = work_path(spark, "movie_stats")
    return movie_stats_export(t.rating_docs, t.movie_docs, out, write_back=True,
                              store_path=f"{out}-agg_movie_stats")


_STATS_CTE = """
WITH stats AS (
  SELECT movie_id, avg(rating) AS avg_rating, count(*) AS n
  FROM rating_docs WHERE movie_id IS NOT NULL GROUP BY movie_id
)"""

MOVIE_RATING_STATS_SQL = _STATS_CTE + " SELECT movie_id, avg_rating, n FROM stats"

TOP_MOVIE_IDS_SQL = _STATS_CTE + """
SELECT movie_id, avg_rating, n FROM stats WHERE n >= 100
ORDER BY avg_rating DESC NULLS LAST, n DESC, movie_id LIMIT 20"""

TOP_MOVIES_SQL = _STATS_CTE + """,
top AS (SELECT * FROM stats WHERE n >= 1000 ORDER BY avg_rating DESC NULLS LAST, n DESC, movie_id LIMIT 10)
SELECT t.movie_id, m.title, t.avg_rating, t.n FROM top t JOIN movie_docs m USING (movie_id)
ORDER BY t.avg_rating DESC NULLS LAST, t.n DESC, t.movie_id"""

TRENDING_SQL = """
WITH stats AS (
  SELECT movie_id, avg(rating) AS avg_rating, count(*) AS n FROM rating_docs
  WHERE movie_id IS NOT NULL AND ts >= TIMESTAMP '2024-06-29 00:00:00' - INTERVAL 30 DAY
  GROUP BY movie_id
), top AS (SELECT * FROM stats WHERE n >= 50 ORDER BY n DESC, avg_rating DESC NULLS LAST, movie_id LIMIT 20)
SELECT t.movie_id, m.title, t.avg_rating, t.n FROM top t JOIN movie_docs m USING (movie_id)
ORDER BY t.n DESC, t.avg_rating DESC NULLS LAST, t.movie_id"""

MOST_RATED_MOVIES_SQL = _STATS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, avg_rating DESC NULLS LAST, movie_id) AS INT) AS rank,
       movie_id, avg_rating, n
FROM stats ORDER BY n DESC, avg_rating DESC NULLS LAST, movie_id LIMIT 20"""

MOST_ACTIVE_USER_SQL = """
SELECT user_id, count(*) AS n FROM rating_docs GROUP BY user_id ORDER BY n DESC, user_id LIMIT 1"""

USER_ACTIVITY_SQL = "SELECT user_id, count(*) AS n FROM rating_docs GROUP BY user_id"

USER_FIRST_SEEN_SQL = """
SELECT user_id, min(ts) AS first_ts, CAST(min(ts) AS DATE) AS first_day FROM rating_docs GROUP BY user_id"""

LATEST_RATINGS_SQL = """
SELECT user_id, movie_id, rating, ts, loaded_at FROM rating_docs
ORDER BY ts DESC NULLS LAST, movie_id ASC NULLS FIRST, user_id ASC NULLS FIRST,
         rating ASC NULLS FIRST, loaded_at ASC NULLS FIRST
LIMIT 200"""

_TOP_USER = """
WITH top_user AS (SELECT user_id FROM rating_docs GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1),
mine AS (SELECT r.movie_id, r.rating, r.ts FROM rating_docs r JOIN top_user USING (user_id))"""

USER_HISTORY_SQL = _TOP_USER + """
SELECT x.movie_id, x.rating, x.ts, m.title FROM mine x JOIN movie_docs m USING (movie_id)
ORDER BY x.ts DESC NULLS LAST, x.movie_id ASC NULLS FIRST, x.rating ASC NULLS FIRST LIMIT 200"""

USER_HISTORY_LIMIT_FIRST_SQL = _TOP_USER + """,
kept AS (SELECT * FROM mine ORDER BY ts DESC NULLS LAST, movie_id ASC NULLS FIRST, rating ASC NULLS FIRST LIMIT 200)
SELECT k.movie_id, k.rating, k.ts, m.title FROM kept k JOIN movie_docs m USING (movie_id)
ORDER BY k.ts DESC NULLS LAST, k.movie_id ASC NULLS FIRST, k.rating ASC NULLS FIRST"""

MOVIE_STATS_EXPORT_SQL = _STATS_CTE + """
SELECT s.movie_id, m.title, m.year, m.genres, s.avg_rating, s.n
FROM stats s LEFT JOIN movie_docs m USING (movie_id) WHERE s.n >= 100"""

"""Lookups, document-style views and data-quality checks over the collections."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats import schemas
from reelstats.operators import relational as rel
from reelstats.plans.analytics import REFERENCE_TIME
from reelstats.session import work_path
from reelstats.sources import files
from reelstats.sources.tables import Tables

RATING_COLUMNS = ["user_id", "movie_id", "rating", "ts", "loaded_at"]


def movies_with_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Each catalog movie with the array of all its ratings nested inside.

    The ratings are grouped to one array per movie (partially, map side) and
    left-joined to the catalog. A movie's array is one value, so the hottest
    movie's array is necessarily built in one task.
    """
    return rel.lookup_nested(movies, ratings, "movie_id", "movie_id", "ratings", ["user_id", "rating", "ts"])


def rating_genre_rows(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    return rel.rating_genres(ratings, movies, extra=["rating", "ts"]).select(
        "user_id", "movie_id", "rating", "ts", F.col("pos").cast("int"), "genre")


def orphan_ratings(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """Ratings whose non-null movie or whose user has no parent document.

    Both parent checks are left joins against key-only projections of the
    dimensions; Spark broadcasts them when they are small and otherwise
    shuffles, splitting hot keys with adaptive skew handling.
    """
    m = movies.select("movie_id", F.lit(True).alias("__has_movie"))
    u = users.select("user_id", F.lit(True).alias("__has_user"))
    joined = ratings.join(m, "movie_id", "left").join(u, "user_id", "left")
    bad_movie = F.col("movie_id").isNotNull() & F.col("__has_movie").isNull()
    bad_user = F.col("__has_user").isNull()
    missing = F.when(bad_movie & bad_user, "both").when(bad_movie, "movie").when(bad_user, "user")
    return joined.withColumn("missing", missing).filter(F.col("missing").isNotNull()).select(
        *RATING_COLUMNS, "missing")


def rating_value_anomalies(ratings: DataFrame) -> DataFrame:
    r = F.col("rating")
    in_range = (r >= 0.5) & (r <= 5.0)
    checks = [
        F.when(F.col("movie_id").isNull(), F.lit("null_movie")),
        F.when(r.isNull(), F.lit("null_rating")),
        F.when(~in_range, F.lit("out_of_range")),
        F.when(in_range & (r * 2 != F.floor(r * 2)), F.lit("off_step")),
        F.when(F.col("ts").isNull(), F.lit("null_ts")),
        F.when(F.col("ts") > F.col("loaded_at"), F.lit("future_ts")),
    ]
    problems = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return (ratings.withColumn("problems", problems).filter(F.size("problems") > 0)
            .select(*RATING_COLUMNS, "problems"))


def null_field_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, nulls and distinct non-null values of every top-level column.

    One aggregate per table computes every column's figures in a single scan;
    the wide result row is then turned into one row per column.
    """
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for c in df.columns:
            aggs += [F.count(F.when(F.col(c).isNull(), 1)).alias(f"{c}__nulls"),
                     F.countDistinct(F.col(c)).alias(f"{c}__distinct")]
        wide = df.agg(*aggs)
        entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__nulls").alias("nulls"),
                            F.col(f"{c}__distinct").alias("distinct_values")) for c in df.columns]
        parts.append(wide.select(F.lit(name).alias("table_name"), F.col("__rows").alias("rows"),
                                 F.explode(F.array(*entries)).alias("e"))
                     .select("table_name", "e.column_name", "rows", "e.nulls", "e.distinct_values"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def movies_without_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    # Distinct first, so a movie with many ratings reaches the join as one row per task.
    rated = ratings.select("movie_id").filter(F.col("movie_id").isNotNull()).distinct()
    return movies.join(rated, "movie_id", "left_anti")


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Each user's latest rating of each movie, with how often the pair was rated.

    A single partial aggregate per (user, movie): the maximum of
    (ts, loaded_at, rating) picks the latest row, ties to the later load and
    then the higher rating (null lowest).
    """
    return (ratings.filter(F.col("movie_id").isNotNull() & F.col("ts").isNotNull())
            .groupBy("user_id", "movie_id")
            .agg(F.max(F.struct("ts", "loaded_at", "rating")).alias("__latest"), F.count(F.lit(1)).alias("times_rated"))
            .select("user_id", "movie_id", "__latest.rating", "__latest.ts", "times_rated"))


def dedup_ratings(ratings: DataFrame) -> DataFrame:
    """Distinct rating documents (nulls equal to nulls) with their number of copies."""
    return ratings.groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def write_dedup_ratings(ratings: DataFrame, out: str) -> DataFrame:
    """Write the deduplicated collection to ``out`` and return it with copy counts."""
    files.parquet_sink(dedup_ratings(ratings), out)
    return ratings.sparkSession.read.parquet(out)


def store_users_by_country(users: DataFrame, out: str) -> None:
    """Lay the users out partitioned by country, so one country is read alone."""
    files.parquet_sink(users, out, partition_by=["country"])


def read_users_of_country(spark: SparkSession, path: str, country: str) -> DataFrame:
    """One country's users from a country-partitioned copy; other folders are pruned."""
    stored = spark.read.schema(schemas.USERS).parquet(path)
    return rel.users_by_country(stored, country).select(*schemas.USERS.fieldNames())


# ---------------------------------------------------------------- runners

def run_recent_ratings(spark: SparkSession, data_dir: str, period_days: int = 30,
                       as_of: dt.datetime = REFERENCE_TIME) -> DataFrame:
    return rel.recent_ratings(Tables(spark, data_dir).rating_docs, period_days, as_of)


def run_ratings_by_user(spark: SparkSession, data_dir: str, user_id: int = 1) -> DataFrame:
    return rel.ratings_by_user(Tables(spark, data_dir).rating_docs, user_id)


def run_movies_by_genre(spark: SparkSession, data_dir: str, genre: str = "Drama") -> DataFrame:
    return rel.movies_by_genre(Tables(spark, data_dir).movie_docs, genre)


def run_users_by_country(spark: SparkSession, data_dir: str, country: str = "DE") -> DataFrame:
    path = work_path(spark, "users_by_country")
    store_users_by_country(Tables(spark, data_dir).user_docs, path)
    return read_users_of_country(spark, path, country)


def run_ratings_by_movie(spark: SparkSession, data_dir: str, movie_id: int = 1,
                         user_id: int | None = None) -> DataFrame:
    return rel.ratings_by_movie(Tables(spark, data_dir).rating_docs, movie_id, user_id)


def run_movies_with_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return movies_with_ratings(t.movie_docs, t.rating_docs)


def run_rating_genre_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return rating_genre_rows(t.rating_docs, t.movie_docs)


def run_orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return orphan_ratings(t.rating_docs, t.movie_docs, t.user_docs)


def run_rating_value_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_value_anomalies(Tables(spark, data_dir).rating_docs)


def run_null_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return null_field_profile({"movie_docs": t.movie_docs, "user_docs": t.user_docs,
                               "rating_docs": t.rating_docs})


def run_movies_without_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return movies_without_ratings(t.movie_docs, t.rating_docs)


def run_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_ratings(Tables(spark, data_dir).rating_docs)


def run_dedup_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_dedup_ratings(Tables(spark, data_dir).rating_docs, work_path(spark, "dedup_ratings"))


RECENT_RATINGS_SQL = """
SELECT * FROM rating_docs WHERE ts >= TIMESTAMP '2024-06-29 00:00:00' - INTERVAL 30 DAY"""

RATINGS_BY_USER_SQL = "SELECT * FROM rating_docs WHERE user_id = 1"

MOVIES_BY_GENRE_SQL = "SELECT * FROM movie_docs WHERE list_contains(genres, 'Drama')"

USERS_BY_COUNTRY_SQL = "SELECT * FROM user_docs WHERE country = 'DE'"

RATINGS_BY_MOVIE_SQL = "SELECT * FROM rating_docs WHERE movie_id = 1"

RATING_GENRE_ROWS_SQL = """
SELECT r.user_id, r.movie_id, r.rating, r.ts, g.pos, g.genre FROM rating_docs r
JOIN (SELECT movie_id, unnest(genres) AS genre, CAST(unnest(range(len(genres))) AS INT) AS pos FROM movie_docs) g
USING (movie_id)"""

ORPHAN_RATINGS_SQL = """
SELECT r.*, CASE WHEN m.movie_id IS NULL AND r.movie_id IS NOT NULL AND u.user_id IS NULL THEN 'both'
                 WHEN m.movie_id IS NULL AND r.movie_id IS NOT NULL THEN 'movie' ELSE 'user' END AS missing
FROM rating_docs r LEFT JOIN movie_docs m ON m.movie_id = r.movie_id LEFT JOIN user_docs u ON u.user_id = r.user_id
WHERE (r.movie_id IS NOT NULL AND m.movie_id IS NULL) OR u.user_id IS NULL"""

RATING_VALUE_ANOMALIES_SQL = """
WITH p AS (SELECT *, list_filter([
    CASE WHEN movie_id IS NULL THEN 'null_movie' END,
    CASE WHEN rating IS NULL THEN 'null_rating' END,
    CASE WHEN rating < 0.5 OR rating > 5.0 THEN 'out_of_range' END,
    CASE WHEN rating BETWEEN 0.5 AND 5.0 AND rating * 2 <> floor(rating * 2) THEN 'off_step' END,
    CASE WHEN ts IS NULL THEN 'null_ts' END,
    CASE WHEN ts > loaded_at THEN 'future_ts' END], lambda x: x IS NOT NULL) AS problems FROM rating_docs)
SELECT * FROM p WHERE len(problems) > 0"""

MOVIES_WITHOUT_RATINGS_SQL = """
SELECT * FROM movie_docs m WHERE NOT EXISTS (SELECT 1 FROM rating_docs r WHERE r.movie_id = m.movie_id)"""

CURRENT_RATINGS_SQL = """
SELECT user_id, movie_id, arg_max_null(rating, (ts, loaded_at, coalesce(rating, -1e308))) AS rating, max(ts) AS ts,
       count(*) AS times_rated
FROM rating_docs WHERE movie_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2"""

DEDUP_RATINGS_SQL = """
SELECT user_id, movie_id, rating, ts, loaded_at, count(*) AS copies FROM rating_docs GROUP BY ALL"""


def _profile_sql(table: str, cols: list[str]) -> str:
    parts = [f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
             f"count(*) FILTER (WHERE \"{c}\" IS NULL) AS nulls, count(DISTINCT \"{c}\") AS distinct_values "
             f"FROM {table}" for c in cols]
    return " UNION ALL ".join(parts)


NULL_FIELD_PROFILE_SQL = " UNION ALL ".join([
    _profile_sql("movie_docs", schemas.MOVIES.fieldNames()),
    _profile_sql("user_docs", schemas.USERS.fieldNames()),
    _profile_sql("rating_docs", schemas.RATING_DOCS.fieldNames()),
])

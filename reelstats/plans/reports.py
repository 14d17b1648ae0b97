"""Reports over the ratings collection: genres, time series, demographics.

The pattern throughout: reduce the fact table with a partial hash aggregate
keyed as finely as the report needs (per movie, per user, per day), and only
then join the much smaller result to the movie or user dimension. Joins then
move one row per key instead of every rating, and a hot movie or user is
combined inside each task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.functions import columns as C
from reelstats.operators import aggregates as agg
from reelstats.operators import relational as rel
from reelstats.plans.analytics import REFERENCE_TIME, by_rating, by_votes
from reelstats.session import partitions_for
from reelstats.sources.tables import Tables


def _partial_stats(df: DataFrame, keys: list[str]) -> DataFrame:
    """n, sum and count of non-null ratings per key: mergeable partial statistics."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("rating_sum"),
                                 F.count("rating").alias("rated"))


def _merged_avg() -> F.Column:
    return (F.sum("rating_sum") / F.sum("rated")).alias("avg_rating")


# ---------------------------------------------------------------- genres

def genre_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Votes, mean, distinct movies and distinct raters per genre.

    Votes and means come from per-movie partial sums joined to the genre
    lists, so the ratings are never multiplied by their genres; distinct
    raters come from distinct (user, movie) pairs spread over distinct genres.
    """
    known = ratings.filter(F.col("movie_id").isNotNull())
    per_movie = _partial_stats(known, ["movie_id"])
    listed = movies.select("movie_id", F.explode("genres").alias("genre"))
    stats = (per_movie.join(listed, "movie_id").groupBy("genre")
             .agg(F.sum("n").alias("n"), _merged_avg(), F.countDistinct("movie_id").alias("movies")))
    distinct_genres = movies.select("movie_id", F.explode(F.array_distinct("genres")).alias("genre"))
    raters = (known.select("user_id", "movie_id").repartition(partitions_for(ratings), "user_id", "movie_id").distinct()
              .join(distinct_genres, "movie_id")
              .select("genre", "user_id").distinct().groupBy("genre").agg(F.count(F.lit(1)).alias("users")))
    return stats.join(raters, "genre").select("genre", "n", "avg_rating", "movies", "users")


def _genre_movies(stats: DataFrame, movies: DataFrame) -> DataFrame:
    """Per-movie statistics spread over each distinct genre of the movie."""
    return (stats.join(movies.select("movie_id", "title", "genres"), "movie_id", "inner")
            .select("movie_id", "title", "avg_rating", "n", F.explode(F.array_distinct("genres")).alias("genre")))


def top_movies_by_genre(ratings: DataFrame, movies: DataFrame, min_votes: int = 100, k: int = 10) -> DataFrame:
    stats = rel.min_votes_filter(agg.rating_stats(ratings), min_votes)
    ranked = rel.rank_within(_genre_movies(stats, movies), ["genre"], by_rating(), k)
    return ranked.select("genre", F.col("rank").cast("int"), "movie_id", "title", "avg_rating", "n")


def trending_by_genre(ratings: DataFrame, movies: DataFrame, period_days: int = 30, min_votes: int = 50,
                      k: int = 5, as_of: dt.datetime | None = None) -> DataFrame:
    stats = rel.min_votes_filter(agg.rating_stats(rel.recent_ratings(ratings, period_days, as_of)), min_votes)
    ranked = rel.rank_within(_genre_movies(stats, movies), ["genre"], by_votes(), k)
    return ranked.select("genre", F.col("rank").cast("int"), "movie_id", "title", "avg_rating", "n")


def genre_pair_counts(movies: DataFrame) -> DataFrame:
    """Movies listing each unordered pair of two different genres.

    Pairs are built per movie from its own short genre list with array
    functions, so no join is needed.
    """
    g = F.array_distinct(F.coalesce("genres", F.array().cast("array<string>")))
    pairs = F.flatten(F.transform(g, lambda a: F.transform(F.filter(g, lambda b: b > a),
                                                           lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")))))
    return (movies.select(F.explode(pairs).alias("p")).groupBy("p.genre_a", "p.genre_b")
            .agg(F.count(F.lit(1)).alias("movies")))


def user_genre_affinity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    counts = agg.user_genre_counts(ratings, movies)
    total = F.sum("n").over(Window.partitionBy("user_id"))
    return counts.withColumn("share", F.col("n") / total)


def decade_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    per_movie = _partial_stats(ratings.filter(F.col("movie_id").isNotNull()), ["movie_id"])
    joined = per_movie.join(movies.select("movie_id", "year"), "movie_id", "inner")
    decade = (F.floor(F.col("year") / 10) * 10).cast("int")
    return (joined.groupBy(decade.alias("decade"))
            .agg(F.sum("n").alias("n"), _merged_avg(), F.count(F.lit(1)).alias("movies")))


# ---------------------------------------------------------------- time series

def daily_rating_counts(ratings: DataFrame) -> DataFrame:
    return (ratings.filter(F.col("ts").isNotNull()).groupBy(C.utc_day("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("avg_rating"),
                 F.countDistinct("user_id").alias("users"), F.countDistinct("movie_id").alias("movies")))


def movie_weekly_trend(ratings: DataFrame) -> DataFrame:
    week = F.date_trunc("week", F.col("ts")).cast("date")
    return (ratings.filter(F.col("movie_id").isNotNull() & F.col("ts").isNotNull())
            .groupBy("movie_id", week.alias("week_start"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("avg_rating")))


def weekly_movie_chart(ratings: DataFrame, movies: DataFrame, top_n: int = 20) -> DataFrame:
    """Each week's most-rated movies with last week's rank, weeks on the chart and best rank so far.

    Charts hold ``top_n`` movies a week, so the history of a movie is at most
    one row per week. Movies without a catalog entry keep their rank but are
    not returned.
    """
    order = [F.col("n").desc(), F.col("avg_rating").desc_nulls_last(), F.col("movie_id").asc()]
    charts = rel.rank_within(movie_weekly_trend(ratings), ["week_start"], order, top_n)
    history = Window.partitionBy("movie_id").orderBy("week_start")
    last = F.lag(F.struct("week_start", "rank")).over(history)
    return (charts.withColumn("last", last)
            .withColumn("weeks_on_chart", F.row_number().over(history).cast("bigint"))
            .withColumn("best_rank", F.min("rank").over(history))
            .join(movies.select("movie_id", "title"), "movie_id")
            .select("week_start", "rank", "movie_id", "title", "n", "avg_rating",
                    F.when(F.date_add("last.week_start", 7) == F.col("week_start"), F.col("last.rank")).alias("previous_rank"),
                    "weeks_on_chart", "best_rank"))


def rolling_7day_movie_votes(ratings: DataFrame) -> DataFrame:
    """Votes per movie and day with trailing seven-day sums.

    Daily partial statistics first; the range window then runs over one row
    per (movie, active day), so a hot movie contributes a few hundred rows to
    its window, not its ratings.
    """
    daily = _partial_stats(ratings.filter(F.col("movie_id").isNotNull() & F.col("ts").isNotNull())
                           .withColumn("day", C.utc_day("ts")), ["movie_id", "day"])
    w = (Window.partitionBy("movie_id").orderBy(F.unix_date("day")).rangeBetween(-6, 0))
    return daily.select("movie_id", "day", F.col("n").alias("n_day"), F.sum("n").over(w).alias("n_7d"),
                        (F.sum("rating_sum").over(w) / F.sum("rated").over(w)).alias("avg_7d"))


def rating_distribution(ratings: DataFrame) -> DataFrame:
    return (ratings.filter(F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
            .groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("n")))


def late_arrivals(ratings: DataFrame, late_after_s: int = 3600) -> DataFrame:
    delay = F.timestamp_diff("SECOND", F.col("ts"), F.col("loaded_at"))
    return (ratings.withColumn("__delay", delay).groupBy(C.utc_day("loaded_at").alias("load_day"))
            .agg(F.count("ts").alias("n"),
                 F.count(F.when(F.col("__delay") > late_after_s, 1)).alias("late"),
                 F.count(F.when(F.col("__delay") < 0, 1)).alias("skewed"),
                 F.max("__delay").alias("max_delay_s"),
                 F.count(F.when(F.col("ts").isNull(), 1)).alias("missing_ts")))


# ---------------------------------------------------------------- users

def user_rating_profile(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("movie_id").alias("movies"),
        F.avg("rating").alias("avg_rating"), F.stddev_samp("rating").alias("stddev_rating"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.countDistinct(C.utc_day("ts")).alias("active_days"))


def user_sessions(ratings: DataFrame, gap_minutes: int = 30, chunk_hours: int = 1) -> DataFrame:
    """Sessions of each user's ratings, split where the gap reaches ``gap_minutes``.

    A single user may hold a large share of all rows, so no window ever spans
    a user's rows or sessions. Rows are sessionised within (user, hour)
    chunks, and reduced in the same pass to one row per (sub-session, movie).
    Every sub-session after the first of its chunk starts a session by
    construction; whether a chunk's first sub-session continues the previous
    one is decided per user over one row per active chunk (bounded by the
    time span, not by rows), which also carries the start of the most recent
    session forward. Distinct movies are then a distributed two-step count.
    """
    gap_us = gap_minutes * 60 * 1_000_000
    chunk = F.floor(C.timestamp_to_epoch("ts") / (chunk_hours * 3600))
    parts = partitions_for(ratings)
    rows = (ratings.filter(F.col("ts").isNotNull() & F.col("user_id").isNotNull()).select("user_id", "movie_id", "ts")
            .withColumn("__chunk", chunk).repartition(parts, "user_id", "__chunk"))
    w_rows = Window.partitionBy("user_id", "__chunk").orderBy("ts")
    starts = F.coalesce(F.timestamp_diff("MICROSECOND", F.lag("ts").over(w_rows), F.col("ts")) >= gap_us,
                        F.lit(True))
    rows = rows.withColumn("__sub", F.sum(starts.cast("int")).over(
        w_rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    sub = ["user_id", "__chunk", "__sub"]
    per_movie = (rows.groupBy(*sub, "movie_id")
                 .agg(F.min("ts").alias("start"), F.max("ts").alias("end"), F.count(F.lit(1)).alias("n"))
                 .withColumn("start", F.min("start").over(Window.partitionBy(*sub))))
    chunks = per_movie.groupBy("user_id", "__chunk").agg(
        F.min("start").alias("first_start"), F.max("end").alias("last_end"),
        F.max(F.when(F.col("__sub") > 1, F.col("start"))).alias("inner_break")).repartition(parts, "user_id")
    w_chunks = Window.partitionBy("user_id").orderBy("__chunk")
    first_new = F.coalesce(F.timestamp_diff("MICROSECOND", F.lag("last_end").over(w_chunks), F.col("first_start"))
                           >= gap_us, F.lit(True))
    chunks = chunks.withColumn("__first_new", first_new).withColumn(
        "__break", F.coalesce("inner_break", F.when(F.col("__first_new"), F.col("first_start"))))
    carried = F.max("__break").over(w_chunks.rowsBetween(Window.unboundedPreceding, -1))
    chunks = chunks.select("user_id", "__chunk", F.when(F.col("__first_new"), F.col("first_start"))
                           .otherwise(carried).alias("__first_session"))
    mapped = per_movie.join(chunks, ["user_id", "__chunk"]).withColumn(
        "session_start", F.when(F.col("__sub") == 1, F.col("__first_session")).otherwise(F.col("start")))
    per_session_movie = (mapped.groupBy("user_id", "session_start", "movie_id")
                         .agg(F.max("end").alias("end"), F.sum("n").alias("n")))
    return (per_session_movie.groupBy("user_id", "session_start")
            .agg(F.max("end").alias("session_end"), F.sum("n").alias("n"), F.count("movie_id").alias("movies"))
            .select("user_id", "session_start", "session_end", "n", "movies"))


def inactive_users(users: DataFrame, ratings: DataFrame, period_days: int = 90,
                   as_of: dt.datetime | None = None) -> DataFrame:
    """Users with no rating since the cut-off, counted back from ``as_of`` or now, with their last rating time.

    One aggregate per user (latest time, row count) decides both: a user is
    inactive when the latest time is before the cut-off or absent.
    """
    per_user = ratings.groupBy("user_id").agg(F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("n"))
    joined = users.select("user_id", "country", "join_date").join(per_user, "user_id", "left")
    cutoff = rel.since(as_of, period_days)
    return (joined.filter(F.col("last_ts").isNull() | (F.col("last_ts") < cutoff))
            .select("user_id", "country", "join_date", "last_ts", F.coalesce("n", F.lit(0)).alias("n")))


def country_genre_preferences(users: DataFrame) -> DataFrame:
    rows = user_preference_rows(users)
    return rows.groupBy("country", "genre").agg(F.countDistinct("user_id").alias("users"))


def user_preference_rows(users: DataFrame) -> DataFrame:
    return users.select("user_id", "country", F.posexplode("preferences.genres").alias("pos", "genre")).select(
        "user_id", "country", F.col("pos").cast("int"), "genre")


def ratings_by_country(ratings: DataFrame, users: DataFrame) -> DataFrame:
    per_user = _partial_stats(ratings, ["user_id"])
    joined = per_user.join(users.select("user_id", "country", C.age_band("age").alias("age_band")), "user_id")
    return joined.groupBy("country", "age_band").agg(F.sum("n").alias("n"), _merged_avg(),
                                                     F.count(F.lit(1)).alias("users"))


def age_band_top_movies(ratings: DataFrame, users: DataFrame, movies: DataFrame, k: int = 5) -> DataFrame:
    per_pair = _partial_stats(ratings.filter(F.col("movie_id").isNotNull()), ["user_id", "movie_id"])
    banded = users.filter(F.col("age").isNotNull()).select("user_id", C.age_band("age").alias("age_band"))
    per_band = (per_pair.join(banded, "user_id").groupBy("age_band", "movie_id")
                .agg(F.sum("n").alias("n"), _merged_avg()))
    top = rel.rank_within(per_band, ["age_band"], by_votes(), k)
    return (top.join(movies.select("movie_id", "title"), "movie_id", "left")
            .select("age_band", F.col("rank").cast("int"), "movie_id", "title", "n", "avg_rating"))


def cohort_activity(ratings: DataFrame, users: DataFrame) -> DataFrame:
    cohorts = (users.filter(F.col("join_date").isNotNull())
               .select("user_id", F.trunc("join_date", "month").alias("cohort_month")))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (ratings.filter(F.col("ts").isNotNull())
              .groupBy("user_id", F.trunc(F.to_date("ts"), "month").alias("activity_month"))
              .agg(F.count(F.lit(1)).alias("n")))
    grid = (active.join(cohorts, "user_id").groupBy("cohort_month", "activity_month")
            .agg(F.count(F.lit(1)).alias("users"), F.sum("n").alias("n")))
    months = F.months_between("activity_month", "cohort_month").cast("int")
    return grid.join(sizes, "cohort_month").select("cohort_month", "activity_month", months.alias("months_since"),
                                                   "cohort_size", "users", "n")


# ---------------------------------------------------------------- runners

def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def run_genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return genre_rating_stats(t.rating_docs, t.movie_docs)


def run_top_movies_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return top_movies_by_genre(t.rating_docs, t.movie_docs)


def run_trending_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return trending_by_genre(t.rating_docs, t.movie_docs, as_of=REFERENCE_TIME)


def run_genre_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_pair_counts(_t(spark, data_dir).movie_docs)


def run_user_genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return user_genre_affinity(t.rating_docs, t.movie_docs)


def run_decade_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return decade_stats(t.rating_docs, t.movie_docs)


def run_daily_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_rating_counts(_t(spark, data_dir).rating_docs)


def run_movie_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_weekly_trend(_t(spark, data_dir).rating_docs)


def run_weekly_movie_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return weekly_movie_chart(t.rating_docs, t.movie_docs)


def run_rolling_7day_movie_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_7day_movie_votes(_t(spark, data_dir).rating_docs)


def run_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_distribution(_t(spark, data_dir).rating_docs)


def run_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_arrivals(_t(spark, data_dir).rating_docs)


def run_user_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_rating_profile(_t(spark, data_dir).rating_docs)


def run_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_sessions(_t(spark, data_dir).rating_docs)


def run_inactive_users(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return inactive_users(t.user_docs, t.rating_docs, as_of=REFERENCE_TIME)


def run_country_genre_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    return country_genre_preferences(_t(spark, data_dir).user_docs)


def run_user_preference_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_preference_rows(_t(spark, data_dir).user_docs)


def run_ratings_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return ratings_by_country(t.rating_docs, t.user_docs)


def run_age_band_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return age_band_top_movies(t.rating_docs, t.user_docs, t.movie_docs)


def run_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return cohort_activity(t.rating_docs, t.user_docs)


_GENRE_ROWS = "(SELECT movie_id, unnest(genres) AS genre FROM movie_docs)"
_BAND = ("CASE WHEN age BETWEEN 18 AND 24 THEN '18-24' WHEN age BETWEEN 25 AND 34 THEN '25-34' "
         "WHEN age BETWEEN 35 AND 44 THEN '35-44' WHEN age BETWEEN 45 AND 60 THEN '45-60' END")

GENRE_RATING_STATS_SQL = f"""
SELECT g.genre, count(*) AS n, avg(r.rating) AS avg_rating, count(DISTINCT r.movie_id) AS movies,
       count(DISTINCT r.user_id) AS users
FROM rating_docs r JOIN {_GENRE_ROWS} g USING (movie_id) GROUP BY g.genre"""

TOP_MOVIES_BY_GENRE_SQL = """
WITH s AS (SELECT movie_id, avg(rating) AS avg_rating, count(*) AS n FROM rating_docs
           WHERE movie_id IS NOT NULL GROUP BY movie_id HAVING count(*) >= 100),
g AS (SELECT s.*, m.title, unnest(list_distinct(m.genres)) AS genre FROM s JOIN movie_docs m USING (movie_id)),
k AS (SELECT *, row_number() OVER (PARTITION BY genre ORDER BY avg_rating DESC NULLS LAST, n DESC, movie_id) AS rk
      FROM g)
SELECT genre, CAST(rk AS INT) AS rank, movie_id, title, avg_rating, n FROM k WHERE rk <= 10"""

TRENDING_BY_GENRE_SQL = """
WITH s AS (SELECT movie_id, avg(rating) AS avg_rating, count(*) AS n FROM rating_docs
           WHERE movie_id IS NOT NULL AND ts >= TIMESTAMP '2024-06-29 00:00:00' - INTERVAL 30 DAY
           GROUP BY movie_id HAVING count(*) >= 50),
g AS (SELECT s.*, m.title, unnest(list_distinct(m.genres)) AS genre FROM s JOIN movie_docs m USING (movie_id)),
k AS (SELECT *, row_number() OVER (PARTITION BY genre ORDER BY n DESC, avg_rating DESC NULLS LAST, movie_id) AS rk
      FROM g)
SELECT genre, CAST(rk AS INT) AS rank, movie_id, title, avg_rating, n FROM k WHERE rk <= 5"""

GENRE_PAIR_COUNTS_SQL = """
WITH g AS (SELECT DISTINCT movie_id, unnest(genres) AS genre FROM movie_docs)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS movies
FROM g a JOIN g b ON a.movie_id = b.movie_id AND a.genre < b.genre GROUP BY 1, 2"""

USER_GENRE_AFFINITY_SQL = f"""
WITH c AS (SELECT r.user_id, g.genre, count(*) AS n FROM rating_docs r JOIN {_GENRE_ROWS} g USING (movie_id)
           GROUP BY 1, 2)
SELECT user_id, genre, n, n / sum(n) OVER (PARTITION BY user_id) AS share FROM c"""

DECADE_STATS_SQL = """
SELECT CAST(floor(m.year / 10) * 10 AS INT) AS decade, count(*) AS n, avg(r.rating) AS avg_rating,
       count(DISTINCT r.movie_id) AS movies
FROM rating_docs r JOIN movie_docs m USING (movie_id) GROUP BY 1"""

DAILY_RATING_COUNTS_SQL = """
SELECT CAST(ts AS DATE) AS day, count(*) AS n, avg(rating) AS avg_rating, count(DISTINCT user_id) AS users,
       count(DISTINCT movie_id) AS movies
FROM rating_docs WHERE ts IS NOT NULL GROUP BY 1"""

MOVIE_WEEKLY_TREND_SQL = """
SELECT movie_id, CAST(date_trunc('week', ts) AS DATE) AS week_start, count(*) AS n, avg(rating) AS avg_rating
FROM rating_docs WHERE movie_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2"""

WEEKLY_MOVIE_CHART_SQL = """
WITH w AS (SELECT movie_id, CAST(date_trunc('week', ts) AS DATE) AS week_start, count(*) AS n, avg(rating) AS avg_rating
           FROM rating_docs WHERE movie_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2),
c AS (SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY n DESC, avg_rating DESC NULLS LAST, movie_id) AS rank
      FROM w QUALIFY rank <= 20)
SELECT c.week_start, c.rank, c.movie_id, m.title, c.n, c.avg_rating,
       (SELECT max(p.rank) FROM c p WHERE p.movie_id = c.movie_id AND p.week_start = c.week_start - 7) AS previous_rank,
       (SELECT count(*) FROM c p WHERE p.movie_id = c.movie_id AND p.week_start <= c.week_start) AS weeks_on_chart,
       (SELECT min(p.rank) FROM c p WHERE p.movie_id = c.movie_id AND p.week_start <= c.week_start) AS best_rank
FROM c JOIN movie_docs m USING (movie_id)"""

ROLLING_7DAY_MOVIE_VOTES_SQL = """
WITH d AS (SELECT movie_id, CAST(ts AS DATE) AS day, count(*) AS n, sum(rating) AS s, count(rating) AS c
           FROM rating_docs WHERE movie_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2)
SELECT a.movie_id, a.day, a.n AS n_day, sum(b.n) AS n_7d, sum(b.s) / sum(b.c) AS avg_7d
FROM d a JOIN d b ON a.movie_id = b.movie_id AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.movie_id, a.day, a.n"""

RATING_DISTRIBUTION_SQL = """
SELECT movie_id, rating, count(*) AS n FROM rating_docs
WHERE movie_id IS NOT NULL AND rating IS NOT NULL GROUP BY 1, 2"""

LATE_ARRIVALS_SQL = """
WITH d AS (SELECT *, CASE WHEN ts IS NOT NULL THEN epoch(loaded_at) - epoch(ts) END AS delay FROM rating_docs)
SELECT CAST(loaded_at AS DATE) AS load_day, count(ts) AS n, count(*) FILTER (WHERE delay > 3600) AS late,
       count(*) FILTER (WHERE delay < 0) AS skewed, CAST(max(delay) AS BIGINT) AS max_delay_s,
       count(*) FILTER (WHERE ts IS NULL) AS missing_ts
FROM d GROUP BY 1"""

USER_RATING_PROFILE_SQL = """
SELECT user_id, count(*) AS n, count(DISTINCT movie_id) AS movies, avg(rating) AS avg_rating,
       stddev_samp(rating) AS stddev_rating, min(ts) AS first_ts, max(ts) AS last_ts,
       count(DISTINCT CAST(ts AS DATE)) AS active_days
FROM rating_docs GROUP BY user_id"""

# Sessions are numbered over distinct timestamps, so rows with equal ts can
# never be ordered differently by the two window functions.
USER_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT user_id, ts FROM rating_docs WHERE ts IS NOT NULL),
o AS (SELECT user_id, ts, lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS prev FROM d),
s AS (SELECT user_id, ts, sum(CASE WHEN prev IS NULL OR ts - prev >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT r.user_id, min(r.ts) AS session_start, max(r.ts) AS session_end, count(*) AS n,
       count(DISTINCT r.movie_id) AS movies
FROM rating_docs r JOIN s USING (user_id, ts) GROUP BY r.user_id, s.sid"""

INACTIVE_USERS_SQL = """
WITH r AS (SELECT user_id, max(ts) AS last_ts, count(*) AS n FROM rating_docs GROUP BY user_id)
SELECT u.user_id, u.country, u.join_date, r.last_ts, coalesce(r.n, 0) AS n
FROM user_docs u LEFT JOIN r USING (user_id)
WHERE r.last_ts IS NULL OR r.last_ts < TIMESTAMP '2024-06-29 00:00:00' - INTERVAL 90 DAY"""

_PREF_ROWS = """(SELECT user_id, country, unnest(preferences.genres) AS genre,
                 CAST(unnest(range(len(preferences.genres))) AS INT) AS pos
          FROM user_docs WHERE len(preferences.genres) > 0)"""

USER_PREFERENCE_ROWS_SQL = f"SELECT user_id, country, pos, genre FROM {_PREF_ROWS}"

COUNTRY_GENRE_PREFERENCES_SQL = f"""
SELECT country, genre, count(DISTINCT user_id) AS users FROM {_PREF_ROWS} GROUP BY 1, 2"""

RATINGS_BY_COUNTRY_SQL = f"""
SELECT u.country, {_BAND} AS age_band, count(*) AS n, avg(r.rating) AS avg_rating,
       count(DISTINCT r.user_id) AS users
FROM rating_docs r JOIN user_docs u USING (user_id) GROUP BY 1, 2"""

AGE_BAND_TOP_MOVIES_SQL = f"""
WITH b AS (SELECT {_BAND} AS age_band, r.movie_id, count(*) AS n, avg(r.rating) AS avg_rating
           FROM rating_docs r JOIN user_docs u USING (user_id)
           WHERE u.age IS NOT NULL AND r.movie_id IS NOT NULL GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY age_band ORDER BY n DESC, avg_rating DESC NULLS LAST, movie_id) rk
      FROM b)
SELECT k.age_band, CAST(k.rk AS INT) AS rank, k.movie_id, m.title, k.n, k.avg_rating
FROM k LEFT JOIN movie_docs m USING (movie_id) WHERE k.rk <= 5"""

COHORT_ACTIVITY_SQL = """
WITH c AS (SELECT user_id, date_trunc('month', join_date) AS cohort_month FROM user_docs
           WHERE join_date IS NOT NULL),
z AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
a AS (SELECT c.cohort_month, CAST(date_trunc('month', r.ts) AS DATE) AS activity_month, r.user_id
      FROM rating_docs r JOIN c USING (user_id) WHERE r.ts IS NOT NULL)
SELECT CAST(a.cohort_month AS DATE) AS cohort_month, a.activity_month,
       CAST(datediff('month', a.cohort_month, a.activity_month) AS INT) AS months_since,
       z.cohort_size, count(DISTINCT a.user_id) AS users, count(*) AS n
FROM a JOIN z USING (cohort_month) GROUP BY 1, 2, 3, 4"""

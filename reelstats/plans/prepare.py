"""Preparation: raw movie and rating files to typed movies, ratings and users.

Preparation is forgiving: rows whose ids or rating do not parse are dropped
(and can be quarantined with a reason). Loading prepared files is strict: a
value that does not parse fails the job. Every step is a projection or a
filter over the whole file, so the raw files are scanned once and nothing is
shuffled except the per-user aggregates of the profiles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats import schemas
from reelstats.functions import columns as C
from reelstats.operators import aggregates as agg
from reelstats.plans.analytics import REFERENCE_TIME
from reelstats.session import work_path
from reelstats.sources import files
from reelstats.sources.tables import Tables, read_in_file_order

REMAP_DAYS = 180
DEFAULT_SEED = 42


# ---------------------------------------------------------------- movies

def prepare_movies(raw: DataFrame) -> DataFrame:
    """Typed movies from raw text rows; malformed ids dropped, repeats kept.

    Extra columns of ``raw`` (such as a file-order column) are carried along.
    """
    movie_id = C.parse_integer("movie_id")
    year = C.extract_year("title")
    extra = [c for c in raw.columns if c not in ("movie_id", "title", "genres")]
    return (raw.select(movie_id.alias("movie_id"), F.col("title").alias("__title"), year.alias("year"),
                       C.split_genres("genres").alias("genres"), *extra)
            .filter(F.col("movie_id").isNotNull())
            .select("movie_id", C.clean_title("__title", "year").alias("title"), "year", "genres", *extra))


def movies_csv_rows(movies: DataFrame) -> DataFrame:
    """Prepared movies in file form: genres pipe-joined, unknown year empty."""
    return movies.select(F.col("movie_id").cast("string").alias("movieId"), F.col("title"),
                         F.col("year").cast("string").alias("year"), C.join_genres("genres").alias("genres"))


def rejected_movie_rows(raw: DataFrame) -> DataFrame:
    """Raw movie rows with a malformed id (``bad_id``) or an id on several rows (``repeated_id``)."""
    keyed = raw.withColumn("__id", C.parse_integer("movie_id"))
    counts = (keyed.filter(F.col("__id").isNotNull()).groupBy("__id")
              .agg(F.count(F.lit(1)).alias("__n")).filter(F.col("__n") > 1))
    flagged = keyed.join(counts, "__id", "left")
    reason = F.when(F.col("__id").isNull(), "bad_id").when(F.col("__n").isNotNull(), "repeated_id")
    return (flagged.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("movie_id", "title", "genres", "reason"))


# ---------------------------------------------------------------- ratings

def prepare_ratings(raw: DataFrame, as_of: dt.datetime = REFERENCE_TIME, seed: int = DEFAULT_SEED,
                    remap: bool = True) -> DataFrame:
    """Typed ratings from raw text rows; unparseable rows are dropped.

    With ``remap`` the event time is ``as_of`` minus a uniform whole number of
    seconds in ``[0, 180 days]``, a hash of (seed, user, movie): the same for
    any partitioning or row order. Without it, ``epoch_s`` is read as UTC.
    """
    parsed = raw.select(C.parse_integer("user_id").alias("user_id"), C.parse_integer("movie_id").alias("movie_id"),
                        C.parse_decimal("rating").alias("rating"), F.col("epoch_s"))
    kept = parsed.filter(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
    if remap:
        ts = C.remapped_time(C.ntz(as_of), seed, REMAP_DAYS, "user_id", "movie_id")
    else:
        ts = C.epoch_to_timestamp(C.parse_integer("epoch_s"))
    return kept.select("user_id", "movie_id", "rating", ts.alias("ts"))


def rejected_rating_rows(raw: DataFrame) -> DataFrame:
    """The raw rating rows preparation drops, unchanged, with the first failing field."""
    reason = (F.when(C.parse_integer("user_id").isNull(), "user_id")
              .when(C.parse_integer("movie_id").isNull(), "movie_id")
              .when(C.parse_decimal("rating").isNull(), "rating"))
    return (raw.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("user_id", "movie_id", "rating", "epoch_s", "reason"))


def ratings_csv_rows(ratings: DataFrame) -> DataFrame:
    return ratings.select(F.col("user_id").cast("string").alias("userId"),
                          F.col("movie_id").cast("string").alias("movieId"),
                          F.col("rating").cast("string").alias("rating"),
                          C.timestamp_to_epoch("ts").cast("string").alias("timestamp"))


# ---------------------------------------------------------------- users

def last_in_file_order(movies: DataFrame, order_col: str = "file_order") -> DataFrame:
    """One row per movie id: the last one in file order."""
    return (movies.groupBy("movie_id")
            .agg(F.max_by(F.struct("title", "year", "genres"), F.col(order_col)).alias("m"))
            .select("movie_id", "m.title", "m.year", "m.genres"))


def top_genres(ratings: DataFrame, movies: DataFrame, k: int = 2) -> DataFrame:
    """Each rater's k most-rated genres, highest first, as an array.

    Ties go to the genre seen first: the smallest (movie_id, position in the
    genre list) among its ratings, then the smaller genre text. Counting is a
    partial hash aggregate per (user, genre); the per-user ranking then sees
    one row per genre of the user, never the user's ratings.
    """
    return leading_genres(agg.user_genre_firsts(ratings, movies), k)


def leading_genres(counts: DataFrame, k: int) -> DataFrame:
    """Each user's k genres of highest ``n``, as an array; ties go to the smaller ``first_seen``, then genre."""
    w = Window.partitionBy("user_id").orderBy(F.col("n").desc(), F.col("first_seen").asc(), F.col("genre").asc())
    best = counts.withColumn("__rank", F.row_number().over(w)).filter(F.col("__rank") <= k)
    return (best.groupBy("user_id")
            .agg(F.sort_array(F.collect_list(F.struct("__rank", "genre"))).alias("__ranked"))
            .select("user_id", F.transform("__ranked", lambda x: x["genre"]).alias("genres")))


def user_top_genres(ratings: DataFrame, movies: DataFrame, k: int = 2) -> DataFrame:
    """Top-k genres for every rater; raters reaching no genre get ``[]``."""
    raters = ratings.select("user_id").distinct()
    tops = top_genres(ratings, movies, k)
    return (raters.join(tops, "user_id", "left")
            .select("user_id", F.coalesce("genres", F.array().cast(schemas.GENRES)).alias("genres")))


def derive_users(ratings: DataFrame, movies: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """One profile per distinct rater of the prepared ratings.

    ``movies`` are prepared movies with a ``file_order`` column; a repeated
    movie id uses its last row. Join date is the UTC day of the earliest
    prepared time; country and age are seeded hashes of the user id.
    """
    catalog = last_in_file_order(movies) if "file_order" in movies.columns else movies
    first = agg.user_first_seen(ratings)
    tops = top_genres(ratings, catalog)
    genres = F.coalesce(F.col("genres"), F.array().cast(schemas.GENRES))
    return (first.join(tops, "user_id", "left")
            .select("user_id",
                    F.concat(F.lit("user_"), F.col("user_id").cast("string")).alias("name"),
                    F.col("first_day").alias("join_date"),
                    C.seeded_country(seed, "user_id").alias("country"),
                    C.seeded_age(seed, "user_id").alias("age"),
                    F.struct(genres.alias("genres")).alias("preferences")))


def users_csv_rows(users: DataFrame) -> DataFrame:
    return users.select(F.col("user_id").cast("string").alias("userId"), "name",
                        F.col("join_date").cast("string").alias("joinDate"), "country",
                        F.col("age").cast("string").alias("age"),
                        C.join_genres("preferences.genres").alias("genres"))


# ---------------------------------------------------------------- strict typing

# A typed column and the text of its error, null where the value is fine.
Checked = tuple[Column, Column]


def _check(raw: Column, parsed: Column, what: str, required: bool) -> Checked:
    text = F.coalesce(raw, F.lit(""))
    bad = parsed.isNull() if required else parsed.isNull() & (text != F.lit(""))
    return parsed, F.when(bad, F.concat(F.lit(f"unparseable {what}: "), text))


def _strict_int(c: str, what: str, kind: str = "bigint", required: bool = False) -> Checked:
    parsed = C.parse_integer(F.col(c))
    if kind == "int":
        parsed = F.when(parsed.between(-2**31, 2**31 - 1), parsed.cast("int"))
    return _check(F.col(c), parsed, what, required)


def _typed(rows: DataFrame, fields: dict[str, Column | Checked]) -> DataFrame:
    """The fields as columns; any error fails the job, also when only other columns or a count are asked for."""
    errors = F.coalesce(*[f[1] for f in fields.values() if isinstance(f, tuple)])
    sound = F.when(errors.isNotNull(), F.raise_error(errors).cast("boolean")).otherwise(F.lit(True))
    return rows.filter(sound).select([(f[0] if isinstance(f, tuple) else f).alias(name) for name, f in fields.items()])


def typed_users(raw: DataFrame) -> DataFrame:
    """User documents from prepared user rows; a missing or bad id, or a bad age or date, fails the job."""
    return _typed(raw, {
        "user_id": _strict_int("user_id", "user_id", required=True),
        "name": C.default_name("name", "user_id"),
        "join_date": _check(F.col("join_date"), C.parse_join_date("join_date"), "join_date", required=False),
        "country": C.empty_to_null("country"),
        "age": _strict_int("age", "age", kind="int"),
        "preferences": F.struct(C.split_preferences("genres").alias("genres")),
    })


def typed_movies(prepared: DataFrame) -> DataFrame:
    """Movie documents from prepared movie rows (movie_id, title, year, genres text)."""
    return _typed(prepared, {
        "movie_id": _strict_int("movie_id", "movie_id", required=True),
        "title": F.coalesce(F.col("title"), F.lit("")),
        "year": _strict_int("year", "year", kind="int"),
        "genres": C.split_genres("genres"),
    })


def typed_ratings(prepared: DataFrame) -> DataFrame:
    """Rating documents from prepared rating rows, no field of which may be missing; ``epoch_s`` becomes ``ts``."""
    epoch, bad_epoch = _strict_int("epoch_s", "timestamp", required=True)
    return _typed(prepared, {
        "user_id": _strict_int("user_id", "user_id", required=True),
        "movie_id": _strict_int("movie_id", "movie_id", required=True),
        "rating": _check(F.col("rating"), C.parse_decimal(F.col("rating")), "rating", required=True),
        "ts": (C.epoch_to_timestamp(epoch), bad_epoch),
    })


# ---------------------------------------------------------------- key checks

def duplicate_keys(raw_movies: DataFrame, raw_users: DataFrame) -> DataFrame:
    """Integer keys on two or more rows, and null or empty keys, per raw table."""
    return (agg.duplicate_keys(raw_movies, C.parse_integer("movie_id"), "movie_rows", F.col("movie_id"))
            .unionByName(agg.duplicate_keys(raw_users, C.parse_integer("user_id"), "user_rows", F.col("user_id"))))


# ---------------------------------------------------------------- whole preparation

def prepare_dataset(spark: SparkSession, movies_path: str, ratings_path: str, out_dir: str,
                    as_of: dt.datetime = REFERENCE_TIME, seed: int = DEFAULT_SEED, remap: bool = True,
                    raw_movies: DataFrame | None = None, raw_ratings: DataFrame | None = None) -> DataFrame:
    """Raw movie and rating files to prepared movies, ratings and users CSV files.

    Both raw inputs are checked before anything is written. The prepared
    ratings are written once and read back for the user profiles, so the
    raw file is not parsed twice. Returns the data-row count of each file.
    Raw inputs may be passed as DataFrames instead of CSV paths.
    """
    if raw_movies is None:
        raw_movies = files.csv_scan(spark, movies_path, schemas.MOVIES_CSV_HEADER)
        # Files with line breaks in their fields are read by one task each, so the ids follow the rows of a file.
        raw_movies = raw_movies.withColumn("file_order", F.struct("_metadata.file_path", F.monotonically_increasing_id()))
    if raw_ratings is None:
        raw_ratings = files.csv_scan(spark, ratings_path, schemas.RATINGS_CSV_HEADER, multi_line=False)
    movies = prepare_movies(raw_movies)
    out = out_dir.rstrip("/")
    files.csv_sink(movies_csv_rows(movies), f"{out}/movies")
    files.csv_sink(ratings_csv_rows(prepare_ratings(raw_ratings, as_of, seed, remap)), f"{out}/ratings")
    ratings = typed_ratings(files.csv_scan(spark, f"{out}/ratings", schemas.RATINGS_CSV_HEADER, multi_line=False))
    users = derive_users(ratings, movies, seed).orderBy("user_id")
    files.csv_sink(users_csv_rows(users), f"{out}/users")
    counts = {name: files.csv_scan(spark, f"{out}/{name}", {"userId" if name != "movies" else "movieId": "k"})
              for name in ("movies", "ratings", "users")}
    return agg.table_row_counts(counts)


# ---------------------------------------------------------------- runners

def run_prepare_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    movies = prepare_movies(Tables(spark, data_dir).movie_rows)
    files.csv_sink(movies_csv_rows(movies), work_path(spark, "prepared/movies"))
    return movies


def run_prepare_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = prepare_ratings(Tables(spark, data_dir).rating_rows)
    files.csv_sink(ratings_csv_rows(ratings), work_path(spark, "prepared/ratings"))
    return ratings


def run_rejected_rating_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the ratings file and write the dropped rows to a quarantine folder beside it."""
    raw = Tables(spark, data_dir).rating_rows
    root = work_path(spark, "prepared")
    files.csv_sink(ratings_csv_rows(prepare_ratings(raw)), f"{root}/ratings")
    files.parquet_sink(rejected_rating_rows(raw), f"{root}/ratings_quarantine")
    return spark.read.parquet(f"{root}/ratings_quarantine")


def run_rejected_movie_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write malformed and repeated-id movie rows to a quarantine folder."""
    out = work_path(spark, "prepared/movies_quarantine")
    files.parquet_sink(rejected_movie_rows(Tables(spark, data_dir).movie_rows), out)
    return spark.read.parquet(out)


def run_derive_users(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    movies = prepare_movies(read_in_file_order(spark, data_dir, "movie_rows"))
    users = derive_users(prepare_ratings(t.rating_rows), movies)
    files.csv_sink(users_csv_rows(users.orderBy("user_id")), work_path(spark, "prepared/users"))
    return users


def run_prepare_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return prepare_dataset(spark, "", "", work_path(spark, "prepared"),
                           raw_movies=read_in_file_order(spark, data_dir, "movie_rows"),
                           raw_ratings=t.rating_rows)


def run_typed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_users(Tables(spark, data_dir).user_rows)


def run_user_top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return user_top_genres(t.rating_docs, t.movie_docs)


def run_user_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return agg.user_genre_counts(t.rating_docs, t.movie_docs)


def run_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return duplicate_keys(t.movie_rows, t.user_rows)


# DuckDB reference SQL. The seeded hash is the first 15 hex digits of an MD5.
PARSE_INT = "CASE WHEN regexp_matches({c}, '^\\s*[+-]?[0-9]+\\s*$') THEN TRY_CAST(trim({c}) AS BIGINT) END"
PARSE_DEC = ("CASE WHEN regexp_matches({c}, '^\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$') "
             "THEN TRY_CAST(trim({c}) AS DOUBLE) END")


def _pi(c: str) -> str:
    return PARSE_INT.format(c=c)


def _pd(c: str) -> str:
    return PARSE_DEC.format(c=c)


PREPARE_MOVIES_SQL = f"""
WITH p AS (
  SELECT {_pi('movie_id')} AS movie_id, coalesce(title, '') AS t,
         TRY_CAST(NULLIF(regexp_extract(coalesce(title, ''), '\\(([0-9]{{4}})\\)\\s*$', 1), '') AS INT) AS year,
         list_filter(string_split(coalesce(genres, ''), '|'), lambda g: g <> '' AND g <> '(no genres listed)') AS genres
  FROM movie_rows)
SELECT movie_id,
       CASE WHEN year >= 1000 THEN regexp_replace(t, '\\s*\\([0-9]{{4}}\\)\\s*$', '') ELSE t END AS title,
       year, genres
FROM p WHERE movie_id IS NOT NULL"""

PREPARE_RATINGS_SQL = f"""
WITH p AS (SELECT {_pi('user_id')} AS user_id, {_pi('movie_id')} AS movie_id, {_pd('rating')} AS rating
           FROM rating_rows)
SELECT user_id, movie_id, rating,
       TIMESTAMP '2024-06-29 00:00:00' - to_seconds(
         ('0x' || substr(md5('42:ts:' || user_id || ':' || movie_id), 1, 15))::BIGINT % (180 * 86400 + 1)) AS ts
FROM p WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL"""

REJECTED_RATING_ROWS_SQL = f"""
SELECT user_id, movie_id, rating, epoch_s,
       CASE WHEN {_pi('user_id')} IS NULL THEN 'user_id' WHEN {_pi('movie_id')} IS NULL THEN 'movie_id'
            ELSE 'rating' END AS reason
FROM rating_rows
WHERE {_pi('user_id')} IS NULL OR {_pi('movie_id')} IS NULL OR {_pd('rating')} IS NULL"""

REJECTED_MOVIE_ROWS_SQL = f"""
WITH k AS (SELECT *, {_pi('movie_id')} AS id FROM movie_rows),
c AS (SELECT id, count(*) AS n FROM k WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
SELECT k.movie_id, k.title, k.genres, CASE WHEN k.id IS NULL THEN 'bad_id' ELSE 'repeated_id' END AS reason
FROM k LEFT JOIN c USING (id) WHERE k.id IS NULL OR c.n IS NOT NULL"""

DUPLICATE_KEYS_SQL = f"""
SELECT 'movie_rows' AS table_name, {_pi('movie_id')} AS id_value, count(*) AS n FROM movie_rows
WHERE {_pi('movie_id')} IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
UNION ALL
SELECT 'movie_rows', NULL, count(*) FROM movie_rows WHERE movie_id IS NULL OR movie_id = '' HAVING count(*) > 0
UNION ALL
SELECT 'user_rows', {_pi('user_id')}, count(*) FROM user_rows
WHERE {_pi('user_id')} IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
UNION ALL
SELECT 'user_rows', NULL, count(*) FROM user_rows WHERE user_id IS NULL OR user_id = '' HAVING count(*) > 0"""

USER_GENRE_COUNTS_SQL = """
SELECT r.user_id, g.genre, count(*) AS n
FROM rating_docs r JOIN (SELECT movie_id, unnest(genres) AS genre FROM movie_docs) g USING (movie_id)
GROUP BY r.user_id, g.genre"""

USER_TOP_GENRES_SQL = """
WITH g AS (SELECT movie_id, unnest(genres) AS genre, unnest(range(len(genres))) AS pos FROM movie_docs),
c AS (SELECT r.user_id, g.genre, count(*) AS n, min(g.movie_id * 1000000 + g.pos) AS first_seen
      FROM rating_docs r JOIN g USING (movie_id) GROUP BY r.user_id, g.genre),
k AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, first_seen, genre) AS rk FROM c)
SELECT u.user_id, coalesce(list(k.genre ORDER BY k.rk) FILTER (WHERE k.genre IS NOT NULL), []) AS genres
FROM (SELECT DISTINCT user_id FROM rating_docs) u LEFT JOIN k ON k.user_id = u.user_id AND k.rk <= 2
GROUP BY u.user_id"""

TYPED_USERS_SQL = """
SELECT CAST(trim(user_id) AS BIGINT) AS user_id,
       coalesce(NULLIF(name, ''), 'user_' || user_id) AS name,
       CAST(strptime(NULLIF(join_date, ''), '%Y-%m-%d') AS DATE) AS join_date,
       NULLIF(country, '') AS country,
       CAST(trim(NULLIF(age, '')) AS INT) AS age,
       {'genres': list_transform(list_filter(string_split(coalesce(genres, ''), '|'), lambda g: g <> ''),
                                 lambda g: regexp_replace(g, '^\\s+|\\s+$', '', 'g'))} AS preferences
FROM user_rows"""

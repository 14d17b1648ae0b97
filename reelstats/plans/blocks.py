"""Single building blocks applied over whole tables.

Each job here runs one operator or column function of the package over a
complete table, so every block can be checked, timed and explained on real
data on its own, outside the larger jobs that compose it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats import schemas
from reelstats.functions import columns as C
from reelstats.operators import aggregates as agg
from reelstats.operators import relational as rel
from reelstats.plans import analytics, loads, prepare
from reelstats.session import work_path
from reelstats.sources import files
from reelstats.sources.tables import Tables

TOP_K = 20
MIN_VOTES = 100


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def _stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.rating_stats(_t(spark, data_dir).rating_docs)


# ---------------------------------------------------------------- sources and sinks

def run_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw rating rows as a CSV file with its header, and read it back as text."""
    out = work_path(spark, "csv_sink")
    header = {v: k for k, v in schemas.RATINGS_CSV_HEADER.items()}
    files.csv_sink(_t(spark, data_dir).rating_rows, out, header)
    return files.csv_scan(spark, out, schemas.RATINGS_CSV_HEADER)


def run_document_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a JSON collection with the movie documents twice; one copy remains."""
    out = work_path(spark, "documents/movies")
    movies = _t(spark, data_dir).movie_docs
    files.document_overwrite(movies, out, "json")
    files.document_overwrite(movies, out, "json")
    return files.document_scan(spark, schemas.MOVIES, out, "json")


def run_document_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the rating documents to a JSON collection in two loads split by arrival time."""
    out = work_path(spark, "documents/ratings")
    ratings = _t(spark, data_dir).rating_docs
    middle = ratings.agg(F.percentile_approx("loaded_at", 0.5, 1000)).first()[0]
    files.document_append(ratings.filter(F.col("loaded_at") <= F.lit(middle)), out, "json")
    files.document_append(ratings.filter(F.col("loaded_at") > F.lit(middle)), out, "json")
    files.document_append(ratings.limit(0), out, "json")
    return files.document_scan(spark, schemas.RATING_DOCS, out, "json")


def run_parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_path(spark, "parquet_sink")
    files.parquet_sink(run_attach_metadata(spark, data_dir), out)
    return spark.read.schema(schemas.MOVIE_STATS).parquet(out)


def run_relational_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the movie file, then load it by position into the flat movies table."""
    root = work_path(spark, "relational_load")
    files.csv_sink(prepare.movies_csv_rows(prepare.prepare_movies(_t(spark, data_dir).movie_rows)), f"{root}/movies")
    return loads.relational_load(spark, f"{root}/movies", "movies_flat", schemas.FLAT_MOVIES, f"{root}/table")


def run_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a document store from the current collections, keys checked first."""
    t = _t(spark, data_dir)
    ratings = t.rating_docs.select(*schemas.RATINGS.fieldNames())
    return loads.load_documents(t.movie_docs, ratings, t.user_docs, work_path(spark, "full_refresh"))


def run_clustered_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of the ratings that serves look-ups by movie and by user (``cluster_ratings`` lays out by one key)."""
    path = work_path(spark, "clustered_by_both")
    files.interleaved_write(_t(spark, data_dir).rating_docs, ("movie_id", "user_id"), path)
    return spark.read.schema(schemas.RATING_DOCS).parquet(path)


# ---------------------------------------------------------------- typing and filters

def drop_malformed(raw: DataFrame, types: dict[str, str]) -> DataFrame:
    """Parse the named text columns (``bigint`` or ``double``), dropping rows where one fails."""
    parse = {"bigint": C.parse_integer, "double": C.parse_decimal}
    out = raw.select(*[parse[types[c]](c).alias(c) if c in types else F.col(c) for c in raw.columns])
    return out.dropna(subset=list(types))


def run_drop_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_malformed(_t(spark, data_dir).rating_rows, {"user_id": "bigint", "movie_id": "bigint",
                                                            "rating": "double"})


def run_typed_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_path(spark, "typed_movies")
    files.csv_sink(prepare.movies_csv_rows(prepare.prepare_movies(_t(spark, data_dir).movie_rows)), root)
    return prepare.typed_movies(files.csv_scan(spark, root, schemas.PREPARED_MOVIES_CSV_HEADER))


def run_typed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_path(spark, "typed_ratings")
    files.csv_sink(prepare.ratings_csv_rows(prepare.prepare_ratings(_t(spark, data_dir).rating_rows)), root)
    return prepare.typed_ratings(files.csv_scan(spark, root, schemas.RATINGS_CSV_HEADER))


def run_min_votes_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return rel.min_votes_filter(_stats(spark, data_dir), MIN_VOTES).select("movie_id", "avg_rating", "n")


def run_project_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    return rel.project_nested(_t(spark, data_dir).user_docs,
                              {"user_id": "user_id", "country": "country", "genres": "preferences.genres"})


# ---------------------------------------------------------------- joins

def run_lookup_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rated movie with the array of its catalog documents."""
    return rel.lookup_nested(_stats(spark, data_dir), _t(spark, data_dir).movie_docs, "movie_id", "movie_id",
                             "movie", ["title", "year"])


def run_unwind(spark: SparkSession, data_dir: str) -> DataFrame:
    nested = run_lookup_nested(spark, data_dir)
    return rel.unwind(nested, "movie").select("movie_id", "avg_rating", "n", "movie.title", "movie.year")


def run_attach_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return rel.attach_titles(_stats(spark, data_dir), _t(spark, data_dir).movie_docs).select(
        "movie_id", "title", "avg_rating", "n")


def run_attach_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return rel.attach_metadata(_stats(spark, data_dir),
                               _t(spark, data_dir).movie_docs).select("movie_id", "title", "year", "genres",
                                                                      "avg_rating", "n")


def run_rating_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return rel.rating_genres(t.rating_docs, t.movie_docs).select("user_id", "movie_id", F.col("pos").cast("int"),
                                                                 "genre")


def run_top_user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_user_ratings(_t(spark, data_dir).rating_docs)


# ---------------------------------------------------------------- aggregates and ordering

def run_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stats(spark, data_dir).select("movie_id", "avg_rating", "n")


def run_table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return agg.table_row_counts({"movie_docs": t.movie_docs, "user_docs": t.user_docs, "rating_docs": t.rating_docs})


def run_top_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return rel.top_by_rating(_stats(spark, data_dir), TOP_K).select("movie_id", "avg_rating", "n")


def run_top_by_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return rel.top_by_votes(_stats(spark, data_dir), TOP_K).select("movie_id", "avg_rating", "n")


def run_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-movie statistics fully sorted by mean then votes, written and read back."""
    out = work_path(spark, "sorted_export")
    keys = [F.col("avg_rating").desc_nulls_last(), F.col("n").desc(), F.col("movie_id").asc()]
    files.parquet_sink(rel.sorted_export(_stats(spark, data_dir), keys), out)
    return spark.read.parquet(out).select("movie_id", "avg_rating", "n")


def run_movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return analytics.movie_stats(t.rating_docs, t.movie_docs)


# ---------------------------------------------------------------- column functions

def run_extract_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir).movie_rows.select("movie_id", "title", C.extract_year("title").alias("year"))


def run_clean_title(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir).movie_rows.select(
        "movie_id", "title", C.clean_title("title", C.extract_year("title")).alias("clean_title"))


def run_split_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir).movie_rows.select("movie_id", "genres", C.split_genres("genres").alias("genre_list"))


def run_split_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir).user_rows.select("user_id", "genres", C.split_preferences("genres").alias("genre_list"))


def run_join_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir).movie_docs.select("movie_id", C.join_genres("genres").alias("genres_text"))


def run_optional_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country and age of the user file: empty becomes null, anything else cast strictly."""
    users = _t(spark, data_dir).user_rows
    age = C.strict(C.parse_integer(C.empty_to_null("age")).cast("int"), C.empty_to_null("age"), "age")
    return users.select("user_id", C.empty_to_null("country").alias("country"), age.alias("age"))


def run_default_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir).user_rows.select("user_id", C.default_name("name", "user_id").alias("name"))


def _epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir).rating_rows.select("epoch_s", C.parse_integer("epoch_s").alias("seconds"))


def run_epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    return _epochs(spark, data_dir).select("epoch_s", C.epoch_to_timestamp("seconds").alias("ts"))


def run_epoch_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return _epochs(spark, data_dir).select("epoch_s", C.epoch_to_date_text("seconds").alias("day"))


def run_parse_join_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join dates as days; text that is no date fails the job."""
    day = C.strict(C.parse_join_date("join_date"), "join_date", "join_date")
    return _t(spark, data_dir).user_rows.select("user_id", "join_date", day.alias("join_day"))


def run_remap_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.prepare_ratings(_t(spark, data_dir).rating_rows).select("user_id", "movie_id", "ts")


def run_assign_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded country and age for every distinct rater of the raw rating file."""
    raters = prepare.prepare_ratings(_t(spark, data_dir).rating_rows, remap=False).select("user_id").distinct()
    return raters.select("user_id", C.seeded_country(prepare.DEFAULT_SEED, "user_id").alias("country"),
                         C.seeded_age(prepare.DEFAULT_SEED, "user_id").alias("age"))


# ---------------------------------------------------------------- reference SQL

_STATS = ("(SELECT movie_id, avg(rating) AS avg_rating, count(*) AS n FROM rating_docs "
          "WHERE movie_id IS NOT NULL GROUP BY movie_id)")

CSV_SINK_SQL = "SELECT NULLIF(user_id, '') AS user_id, NULLIF(movie_id, '') AS movie_id, NULLIF(rating, '') AS rating, " \
               "NULLIF(epoch_s, '') AS epoch_s FROM rating_rows"
DOCUMENT_OVERWRITE_SQL = "SELECT * FROM movie_docs"
DOCUMENT_APPEND_SQL = "SELECT * FROM rating_docs"
PARQUET_SINK_SQL = f"""
SELECT s.movie_id, m.title, m.year, m.genres, s.avg_rating, s.n FROM {_STATS} s LEFT JOIN movie_docs m USING (movie_id)"""
MIN_VOTES_FILTER_SQL = f"SELECT movie_id, avg_rating, n FROM {_STATS} WHERE n >= 100"
PROJECT_NESTED_SQL = "SELECT user_id, country, preferences.genres AS genres FROM user_docs"
LOOKUP_NESTED_SQL = f"""
SELECT t.movie_id, t.avg_rating, t.n,
       coalesce(list({{'title': m.title, 'year': m.year}}) FILTER (WHERE m.movie_id IS NOT NULL), []) AS movie
FROM {_STATS} t LEFT JOIN movie_docs m USING (movie_id) GROUP BY t.movie_id, t.avg_rating, t.n"""
UNWIND_SQL = f"SELECT t.movie_id, t.avg_rating, t.n, m.title, m.year FROM {_STATS} t JOIN movie_docs m USING (movie_id)"
ATTACH_TITLES_SQL = f"SELECT t.movie_id, m.title, t.avg_rating, t.n FROM {_STATS} t JOIN movie_docs m USING (movie_id)"
ATTACH_METADATA_SQL = PARQUET_SINK_SQL
RATING_GENRES_SQL = """
SELECT r.user_id, r.movie_id, g.pos, g.genre FROM rating_docs r
JOIN (SELECT movie_id, unnest(genres) AS genre, CAST(unnest(range(len(genres))) AS INT) AS pos FROM movie_docs) g
USING (movie_id)"""
TOP_USER_RATINGS_SQL = """
SELECT * FROM rating_docs WHERE user_id = (SELECT user_id FROM rating_docs GROUP BY user_id
                                           ORDER BY count(*) DESC, user_id LIMIT 1)"""
RATING_STATS_SQL = f"SELECT * FROM {_STATS}"
TABLE_ROW_COUNTS_SQL = """
SELECT 'movie_docs' AS table_name, count(*) AS n FROM movie_docs UNION ALL
SELECT 'user_docs', count(*) FROM user_docs UNION ALL SELECT 'rating_docs', count(*) FROM rating_docs"""
TOP_BY_RATING_SQL = f"SELECT * FROM {_STATS} ORDER BY avg_rating DESC NULLS LAST, n DESC, movie_id LIMIT 20"
TOP_BY_VOTES_SQL = f"SELECT * FROM {_STATS} ORDER BY n DESC, avg_rating DESC NULLS LAST, movie_id LIMIT 20"
SORTED_EXPORT_SQL = f"SELECT * FROM {_STATS}"
MOVIE_STATS_SQL = f"{PARQUET_SINK_SQL} WHERE s.n >= 100"
EXTRACT_YEAR_SQL = """
SELECT movie_id, title,
       TRY_CAST(NULLIF(regexp_extract(coalesce(title, ''), '\\(([0-9]{4})\\)\\s*$', 1), '') AS INT) AS year
FROM movie_rows"""
CLEAN_TITLE_SQL = """
WITH y AS (SELECT movie_id, title,
                  TRY_CAST(NULLIF(regexp_extract(coalesce(title, ''), '\\(([0-9]{4})\\)\\s*$', 1), '') AS INT) AS year
           FROM movie_rows)
SELECT movie_id, title, CASE WHEN year >= 1000 THEN regexp_replace(coalesce(title, ''), '\\s*\\([0-9]{4}\\)\\s*$', '')
                             ELSE coalesce(title, '') END AS clean_title
FROM y"""
SPLIT_GENRES_SQL = """
SELECT movie_id, genres,
       list_filter(string_split(coalesce(genres, ''), '|'), lambda g: g <> '' AND g <> '(no genres listed)') AS genre_list
FROM movie_rows"""
SPLIT_PREFERENCES_SQL = """
SELECT user_id, genres,
       list_transform(list_filter(string_split(coalesce(genres, ''), '|'), lambda g: g <> ''),
                      lambda g: regexp_replace(g, '^\\s+|\\s+$', '', 'g')) AS genre_list
FROM user_rows"""
JOIN_GENRES_SQL = "SELECT movie_id, array_to_string(genres, '|') AS genres_text FROM movie_docs"
OPTIONAL_CAST_SQL = "SELECT user_id, NULLIF(country, '') AS country, CAST(trim(NULLIF(age, '')) AS INT) AS age FROM user_rows"
DEFAULT_NAME_SQL = "SELECT user_id, coalesce(NULLIF(name, ''), 'user_' || user_id) AS name FROM user_rows"
_EPOCH = ("CASE WHEN regexp_matches(epoch_s, '^\\s*[+-]?[0-9]+\\s*$') THEN TRY_CAST(trim(epoch_s) AS BIGINT) END")
EPOCH_TO_TIMESTAMP_SQL = f"SELECT epoch_s, TIMESTAMP '1970-01-01 00:00:00' + to_seconds({_EPOCH}) AS ts FROM rating_rows"
EPOCH_TO_DATE_SQL = f"""
SELECT epoch_s, CAST(CAST(TIMESTAMP '1970-01-01 00:00:00' + to_seconds({_EPOCH}) AS DATE) AS VARCHAR) AS day
FROM rating_rows"""
PARSE_JOIN_DATE_SQL = """
SELECT user_id, join_date, CAST(try_strptime(NULLIF(join_date, ''), '%Y-%m-%d') AS DATE) AS join_day FROM user_rows"""
REMAP_TIMESTAMPS_SQL = "SELECT user_id, movie_id, ts FROM (" + prepare.PREPARE_RATINGS_SQL + ")"
ASSIGN_DEMOGRAPHICS_SQL = """
WITH u AS (SELECT DISTINCT user_id FROM (""" + prepare.PREPARE_RATINGS_SQL + """))
SELECT user_id,
       ['TR', 'VN', 'PL', 'CA', 'US', 'DE', 'SE', 'GB', 'RU', 'UA', 'KZ', 'FR', 'ES', 'IT', 'NL'][
         ('0x' || substr(md5('42:country:' || user_id), 1, 15))::BIGINT % 15 + 1] AS country,
       CAST(18 + ('0x' || substr(md5('42:age:' || user_id), 1, 15))::BIGINT % 43 AS INT) AS age
FROM u"""
DROP_MALFORMED_SQL = f"""
WITH p AS (SELECT {prepare._pi('user_id')} AS user_id, {prepare._pi('movie_id')} AS movie_id,
                  {prepare._pd('rating')} AS rating, epoch_s FROM rating_rows)
SELECT * FROM p WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL"""
TYPED_MOVIES_SQL = prepare.PREPARE_MOVIES_SQL
TYPED_RATINGS_SQL = prepare.PREPARE_RATINGS_SQL
RELATIONAL_LOAD_SQL = """
SELECT CAST(movie_id AS INT) AS movieid, NULLIF(title, '') AS title, year, NULLIF(array_to_string(genres, '|'), '') AS genres
FROM (""" + prepare.PREPARE_MOVIES_SQL + ")"
FULL_REFRESH_SQL = """
SELECT 'movies' AS collection, count(*) AS n FROM movie_docs UNION ALL
SELECT 'ratings', count(*) FROM rating_docs UNION ALL SELECT 'users', count(*) FROM user_docs"""
CLUSTERED_WRITE_SQL = "SELECT * FROM rating_docs"

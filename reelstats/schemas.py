"""Declared schemas of every table the package reads or writes.

Raw files are read all-text and typed by the preparation jobs; document
collections and relational tables have fixed, nullable schemas so that no
read ever infers a type.
"""

from pyspark.sql import types as T

# Raw files as the preparation job reads them: every field is text.
RAW_MOVIES = T.StructType([
    T.StructField("movie_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])
RAW_RATINGS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("movie_id", T.StringType()),
    T.StructField("rating", T.StringType()),
    T.StructField("epoch_s", T.StringType()),
])
RAW_USERS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("join_date", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("age", T.StringType()),
    T.StructField("genres", T.StringType()),
])

# Header names of the CSV files, in file order, mapped to canonical columns.
MOVIES_CSV_HEADER = {"movieId": "movie_id", "title": "title", "genres": "genres"}
PREPARED_MOVIES_CSV_HEADER = {"movieId": "movie_id", "title": "title", "year": "year", "genres": "genres"}
RATINGS_CSV_HEADER = {"userId": "user_id", "movieId": "movie_id", "rating": "rating", "timestamp": "epoch_s"}
USERS_CSV_HEADER = {"userId": "user_id", "name": "name", "joinDate": "join_date",
                    "country": "country", "age": "age", "genres": "genres"}

GENRES = T.ArrayType(T.StringType())
PREFERENCES = T.StructType([T.StructField("genres", GENRES)])

MOVIES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("genres", GENRES),
])
RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("ts", T.TimestampNTZType()),
])
RATING_DOCS = T.StructType(RATINGS.fields + [T.StructField("loaded_at", T.TimestampNTZType())])
USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("join_date", T.DateType()),
    T.StructField("country", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("preferences", PREFERENCES),
])
TIMING_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("store", T.StringType()),
    T.StructField("query_name", T.StringType()),
    T.StructField("trial", T.IntegerType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("elapsed_s", T.DoubleType()),
])

# Flat relational forms: 32-bit ids, genres as pipe-joined text, epoch seconds.
FLAT_MOVIES = T.StructType([
    T.StructField("movieid", T.IntegerType(), False),
    T.StructField("title", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("genres", T.StringType()),
])
FLAT_USERS = T.StructType([
    T.StructField("userid", T.IntegerType(), False),
    T.StructField("name", T.StringType()),
    T.StructField("joindate", T.DateType()),
    T.StructField("country", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("genres", T.StringType()),
])
FLAT_RATINGS = T.StructType([
    T.StructField("userid", T.IntegerType(), False),
    T.StructField("movieid", T.IntegerType(), False),
    T.StructField("rating", T.DoubleType()),
    T.StructField("ts", T.LongType()),
])

MOVIE_STATS = T.StructType(MOVIES.fields + [
    T.StructField("avg_rating", T.DoubleType()),
    T.StructField("n", T.LongType()),
])

"""Loading prepared files into a document store and into relational tables.

Both loads validate before they write: keys are checked with aggregates and
anti joins, and only when every check passes are the collections or tables
replaced, so a rerun never duplicates rows. The collections are published
together: readers see all of the old ones or all of the new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats import schemas
from reelstats.functions import columns as C
from reelstats.operators import aggregates as agg
from reelstats.operators import relational as rel
from reelstats.plans import prepare
from reelstats.session import cut_lineage, work_path
from reelstats.sources import files, published
from reelstats.sources.tables import Tables, read_in_file_order


class KeyViolation(ValueError):
    """A load refused because keys repeat, are missing or have no parent.

    ``path`` names the Parquet folder that lists every offending key once;
    the message shows the first few.
    """

    def __init__(self, message: str, count: int, path: str, examples: list[tuple]):
        super().__init__(f"{message}: {count} keys, listed in {path}, such as {examples}")
        self.count = count
        self.path = path


EXAMPLES = 5
# The stored copies of the ratings and the keys they are laid out by.
CLUSTERED = {"ratings": "movie_id", "ratings_by_user": "user_id"}


def key_report(movies: DataFrame, users: DataFrame) -> DataFrame:
    """Movie and user keys that are null or occur more than once."""
    def bad(df: DataFrame, key: str, name: str) -> DataFrame:
        return (df.groupBy(F.col(key).alias("id_value")).agg(F.count(F.lit(1)).alias("n"))
                .filter(F.col("id_value").isNull() | (F.col("n") > 1))
                .select(F.lit(name).alias("collection"), "id_value", "n"))
    return bad(movies, "movie_id", "movies").unionByName(bad(users, "user_id", "users"))


def _refuse_if_any(report: DataFrame, message: str) -> None:
    found = cut_lineage(report.distinct())
    count = found.count()
    if count:
        path = work_path(report.sparkSession, "refused_keys")
        found.write.parquet(path)
        raise KeyViolation(message, count, path, [tuple(r) for r in found.limit(EXAMPLES).collect()])


def load_documents(movies: DataFrame, ratings: DataFrame, users: DataFrame, store: str,
                   fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Replace the movies, ratings and users collections under ``store``.

    Refuses, before writing anything, when a movie or user key repeats or is
    null. Ratings of unknown users or movies are loaded. The ratings are
    stored twice, laid out by movie then newest time and by user then newest
    time, the access paths the queries use. All four appear at once, as the
    store's newest version; ``read_documents`` reads them. Returns document
    counts. The inputs are materialised once first, so a value that does not
    parse fails the load there, before anything is replaced.
    """
    movies, ratings, users = (cut_lineage(df) for df in (movies, ratings, users))
    _refuse_if_any(key_report(movies, users), "repeated or null keys")

    def write(name: str, rows: DataFrame, path: str) -> None:
        if name in CLUSTERED:
            files.clustered_write(rows, CLUSTERED[name], path)
        else:
            files.document_overwrite(rows, path, fmt, options)

    published.publish(store, {"movies": movies, "users": users, "ratings": ratings, "ratings_by_user": ratings}, write=write)
    return agg.table_row_counts({name: read_documents(movies.sparkSession, store, name, fmt=fmt, options=options)
                                 for name in ("movies", "ratings", "users")}, name_col="collection")


def read_documents(spark: SparkSession, store: str, name: str, version: int | None = None,
                   fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """One collection of a document store: of its newest version, or of the one named."""
    schema = {"movies": schemas.MOVIES, "users": schemas.USERS}.get(name, schemas.RATINGS)
    # The clustered ratings are Parquet whatever the format of the other collections.
    if name in CLUSTERED:
        fmt, options = "parquet", None
    return published.read_collection(spark, store, name, schema, version, fmt, options)


def flat_tables(movies: DataFrame, ratings: DataFrame, users: DataFrame) -> dict[str, DataFrame]:
    """Relational forms: 32-bit ids, pipe-joined genres (NULL when none), epoch seconds."""
    def int32(c: str) -> F.Column:
        x = F.col(c)
        return F.when(x.between(-2**31, 2**31 - 1), x.cast("int")).otherwise(
            F.raise_error(F.concat(F.lit(f"{c} beyond 32 bits: "), x.cast("string"))))
    m = movies.select(int32("movie_id").alias("movieid"), "title", "year",
                      C.empty_to_null(C.join_genres("genres")).alias("genres"))
    u = users.select(int32("user_id").alias("userid"), "name", F.col("join_date").alias("joindate"), "country", "age",
                     C.empty_to_null(C.join_genres("preferences.genres")).alias("genres"))
    r = ratings.select(int32("user_id").alias("userid"), int32("movie_id").alias("movieid"), "rating",
                       C.timestamp_to_epoch("ts").alias("ts"))
    return {"movies": m, "users": u, "ratings": r}


def wide_ids(movies: DataFrame, ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Ids that do not fit the relational tables' 32-bit integer columns."""
    def outside(df: DataFrame, key: str, name: str) -> DataFrame:
        return (df.filter(~F.col(key).between(-2**31, 2**31 - 1))
                .select(F.lit(name).alias("collection"), F.col(key).alias("id_value")).distinct())
    return (outside(movies, "movie_id", "movies").unionByName(outside(users, "user_id", "users"))
            .unionByName(outside(ratings, "movie_id", "ratings")).unionByName(outside(ratings, "user_id", "ratings")))


def load_relational(movies: DataFrame, ratings: DataFrame, users: DataFrame, location: str,
                    database: str = "default", buckets: int = 8) -> DataFrame:
    """Replace the flat ``movies``, ``users`` and ``ratings`` tables, parents first.

    Primary keys (unique, non-null) and both foreign keys of the ratings are
    checked before anything is replaced; a violation fails the whole load
    and leaves the previous tables as they were. The ratings table is
    bucketed and sorted by movie then time, with a copy by user then time,
    so joins and lookups on either key read co-located, sorted data. The
    inputs are materialised once first, so unparseable values also fail the
    load before anything is replaced.
    """
    movies, ratings, users = (cut_lineage(df) for df in (movies, ratings, users))
    _refuse_if_any(key_report(movies, users), "primary key violation")
    _refuse_if_any(wide_ids(movies, ratings, users), "ids beyond 32 bits")
    orphans = (rel.orphans(ratings, movies, "movie_id").select(F.lit("movie").alias("missing"), "movie_id")
               .unionByName(rel.orphans(ratings, users, "user_id")
                            .select(F.lit("user").alias("missing"), F.col("user_id").alias("movie_id"))))
    _refuse_if_any(orphans, "foreign key violation")
    flat = flat_tables(movies, ratings, users)
    root = location.rstrip("/")
    spark = movies.sparkSession
    for name in ("movies", "users"):
        flat[name].write.mode("overwrite").option("path", f"{root}/{name}").saveAsTable(f"{database}.{name}")
    for name, key in (("ratings", "movieid"), ("ratings_by_user", "userid")):
        (flat["ratings"].write.mode("overwrite").bucketBy(buckets, key).sortBy(key, "ts")
         .option("path", f"{root}/{name}").saveAsTable(f"{database}.{name}"))
    return agg.table_row_counts({n: spark.table(f"{database}.{n}") for n in ("movies", "users", "ratings")})


def relational_load(spark: SparkSession, path: str, table: str, schema, location: str,
                    database: str = "default") -> DataFrame:
    """Load a headed CSV file by position into a typed flat table.

    Columns bind by position to ``schema``; an empty field is NULL, and any
    value that does not parse as its column's type fails the whole load
    before the table is replaced.
    """
    options = {k: v for k, v in files.CSV_READ_OPTIONS.items() if k not in ("inferSchema", "mode")}
    # Parsed in full first: a bad value must not cost the table that is there.
    rows = cut_lineage(spark.read.schema(schema).options(**options).option("mode", "FAILFAST").csv(path))
    rows.write.mode("overwrite").option("path", location).saveAsTable(f"{database}.{table}")
    return spark.table(f"{database}.{table}")


def prepared_folder(spark: SparkSession, folder: str, missing_ok: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Typed movies, ratings and users of a folder's ``movies.csv``, ``ratings.csv`` and ``users.csv``.

    Columns bind by header name. A missing file is an error, or an empty table with ``missing_ok``.
    """
    def rows(name: str, header: dict[str, str]) -> DataFrame:
        # Ratings are numbers, so their file can be split.
        return files.csv_scan(spark, f"{folder.rstrip('/')}/{name}.csv", header, missing_ok, multi_line=name != "ratings")

    return (prepare.typed_movies(rows("movies", schemas.PREPARED_MOVIES_CSV_HEADER)),
            prepare.typed_ratings(rows("ratings", schemas.RATINGS_CSV_HEADER)),
            prepare.typed_users(rows("users", schemas.USERS_CSV_HEADER)))


def load_prepared_folder(spark: SparkSession, folder: str, store: str, location: str) -> DataFrame:
    """Load a folder of prepared files into the document store and the relational tables.

    Returns ``store, table_name, n``: the rows read back from each. A missing
    file leaves its document collection empty and fails the relational load.
    """
    documents = load_documents(*prepared_folder(spark, folder, missing_ok=True), store)
    relational = load_relational(*prepared_folder(spark, folder), location)
    return (documents.select(F.lit("documents").alias("store"), F.col("collection").alias("table_name"), "n")
            .unionByName(relational.select(F.lit("relational").alias("store"), "table_name", "n")))


def cluster_ratings(ratings: DataFrame, key: str, out: str, source: str | None = None) -> DataFrame:
    """Write a copy of the ratings laid out by ``key``, newest time first, and read it back."""
    if source is not None and out.rstrip("/") == source.rstrip("/"):
        raise ValueError("the clustered copy must not overwrite the data being read")
    files.clustered_write(ratings, key, out)
    return ratings.sparkSession.read.schema(schemas.RATING_DOCS).parquet(out)


def _prepared_movies(movies: DataFrame, root: str) -> DataFrame:
    files.csv_sink(prepare.movies_csv_rows(movies), f"{root}/movies")
    return prepare.typed_movies(files.csv_scan(movies.sparkSession, f"{root}/movies", schemas.PREPARED_MOVIES_CSV_HEADER))


def prepared_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Prepare movies and ratings into files, then type them strictly with the users file."""
    t = Tables(spark, data_dir)
    root = work_path(spark, "prepared")
    files.csv_sink(prepare.ratings_csv_rows(prepare.prepare_ratings(t.rating_rows)), f"{root}/ratings")
    ratings = prepare.typed_ratings(files.csv_scan(spark, f"{root}/ratings", schemas.RATINGS_CSV_HEADER, multi_line=False))
    return _prepared_movies(prepare.prepare_movies(t.movie_rows), root), ratings, prepare.typed_users(t.user_rows)


def unique_parents(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Prepared movies and typed users with one row per id: of rows that share one, the last in file order."""
    movies = prepare.last_in_file_order(prepare.prepare_movies(read_in_file_order(spark, data_dir, "movie_rows")))
    users = read_in_file_order(spark, data_dir, "user_rows")
    fields = [c for c in users.columns if c != "file_order"]
    last = (users.groupBy(C.parse_integer("user_id").alias("id"))
            .agg(F.max_by(F.struct(*fields), "file_order").alias("row")).select("row.*"))
    return _prepared_movies(movies, work_path(spark, "prepared")), prepare.typed_users(last)


def run_load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the prepared files; if their keys are refused, load them with the last row of each id."""
    movies, ratings, users = prepared_inputs(spark, data_dir)
    store = work_path(spark, "store")
    try:
        return load_documents(movies, ratings, users, store)
    except KeyViolation:
        movies, users = unique_parents(spark, data_dir)
        return load_documents(movies, ratings, users, store)


def run_load_relational(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the prepared files; if their keys are refused, load the last row of each id and the ratings that have both parents."""
    movies, ratings, users = prepared_inputs(spark, data_dir)
    location = work_path(spark, "warehouse")
    try:
        return load_relational(movies, ratings, users, location)
    except KeyViolation:
        movies, users = unique_parents(spark, data_dir)
        ratings = (ratings.join(movies.select("movie_id"), "movie_id", "left_semi")
                   .join(users.select("user_id"), "user_id", "left_semi"))
        return load_relational(movies, ratings, users, location)


def run_cluster_ratings(spark: SparkSession, data_dir: str, key: str = "movie_id") -> DataFrame:
    from reelstats.sources.tables import table_path
    return cluster_ratings(Tables(spark, data_dir).rating_docs, key, work_path(spark, f"clustered_by_{key}"),
                           source=table_path(data_dir, "rating_docs"))


CLUSTER_RATINGS_SQL = "SELECT * FROM rating_docs"

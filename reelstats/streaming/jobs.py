"""Structured Streaming versions of the main aggregates and checks.

Every job reads the ratings collection as a file stream with a declared
schema, keeps its progress and state in a checkpoint folder, and publishes
through a sink that is exactly-once across restarts:

* appends go to Spark's file sink, whose commit log never re-emits a batch;
* aggregates in update mode publish, per batch, only the rows the batch
  changed, into a log folder of that batch id written with overwrite (a
  replayed batch rewrites the same folder); every few batches the log is
  folded into a base snapshot, and readers take the latest row per key from
  the newest base plus the batches after it, so a batch costs the size of
  its changes and a read the size of the table plus recent changes;
* tables bounded by the catalog (movie statistics, the leaderboard) are
  published whole per batch id the same way, and readers take the newest
  committed batch folder.

Event-time operators need a zoned timestamp: the zone-free ``ts`` is turned
into the same UTC instant through epoch seconds, so windows are aligned to
UTC days and hours whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reelstats import schemas
from reelstats.functions import columns as C
from reelstats.operators import relational as rel
from reelstats.plans import analytics, lookups, prepare
from reelstats.sources import files
from reelstats.session import small_tasks, work_path
from reelstats.sources.tables import Tables, table_path


def rating_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ratings collection at ``path`` (a Parquet file or folder) as a stream.

    New files are picked up in modification order, oldest first, so a
    collection that lands in ``loaded_at`` order streams in that order.
    """
    reader = spark.readStream.schema(schemas.RATING_DOCS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not _is_dir(spark, path):
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _stored(spark: SparkSession, path: str) -> DataFrame:
    """What the ratings collection at ``path`` holds now."""
    return spark.read.schema(schemas.RATING_DOCS).parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def instant(ts: str | Column) -> Column:
    """A zone-free UTC timestamp as the zoned instant event-time operators need."""
    return F.timestamp_seconds(C.timestamp_to_epoch(ts))


def as_utc_ntz(ts: str | Column) -> Column:
    """A zoned instant back to a zone-free UTC timestamp."""
    return C.epoch_to_timestamp(F.unix_seconds(C.col(ts)))


def run_until_idle(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# ---------------------------------------------------------------- per-batch tables

def publish_batch(df: DataFrame, batch_id: int, root: str) -> None:
    """Write one batch's version of a table; replays overwrite the same folder."""
    df.write.mode("overwrite").parquet(f"{root}/batch={batch_id:012d}")


def read_published(spark: SparkSession, root: str, schema) -> DataFrame:
    """The newest committed version of a table published with ``publish_batch``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    versions = []
    if fs.exists(p):
        versions = sorted(s.getPath().getName() for s in fs.listStatus(p)
                          if s.isDirectory() and s.getPath().getName().startswith("batch=")
                          and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{root}/{s.getPath().getName()}/_SUCCESS")))
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/{versions[-1]}")


# Every this many batches the changelog is folded into a base snapshot.
COMPACT_EVERY = 10


def publish_changes(df: DataFrame, batch_id: int, root: str, keys: list[str],
                    compact_every: int = COMPACT_EVERY) -> None:
    """Write the rows one batch changed, folding the log into a base every few batches.

    A replay of the batch rewrites the same log folder and, when due, the
    same base, so publishing is idempotent.
    """
    publish_batch(df, batch_id, f"{root}/log")
    if compact_every and batch_id % compact_every == compact_every - 1:
        current = read_changes(df.sparkSession, root, df.schema, keys, through=batch_id)
        current.write.mode("overwrite").parquet(f"{root}/base/upto={batch_id:012d}")


def _newest_base(spark: SparkSession, root: str, through: int | None) -> int | None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{root}/base")
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return None
    done = [int(st.getPath().getName().split("=", 1)[1]) for st in fs.listStatus(p)
            if st.getPath().getName().startswith("upto=")
            and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{root}/base/{st.getPath().getName()}/_SUCCESS"))]
    done = [b for b in done if through is None or b < through]
    return max(done) if done else None


def read_changes(spark: SparkSession, root: str, schema, keys: list[str], through: int | None = None) -> DataFrame:
    """The current table behind a changelog: for each key, its row from the latest batch.

    Reading starts from the newest base snapshot; log batches it already
    holds are skipped by partition pruning. ``through`` limits the read to
    batches up to that one.
    """
    if not files.path_exists(spark, f"{root}/log"):
        return spark.createDataFrame([], schema)
    logged = T.StructType(schema.fields + [T.StructField("batch", T.LongType())])
    rows = spark.read.schema(logged).parquet(f"{root}/log")
    if through is not None:
        rows = rows.filter(F.col("batch") <= through)
    base = _newest_base(spark, root, through)
    if base is not None:
        snapshot = spark.read.schema(schema).parquet(f"{root}/base/upto={base:012d}")
        rows = rows.filter(F.col("batch") > base).unionByName(snapshot.withColumn("batch", F.lit(base).cast("long")))
    others = [c for c in schema.fieldNames() if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), "batch").alias("__row"))
    return latest.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in others]).select(*schema.fieldNames())


def _movie_partials(stream: DataFrame) -> DataFrame:
    return (stream.filter(F.col("movie_id").isNotNull()).groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("rating_sum"),
                 F.count("rating").alias("rated")))


def _with_avg(df: DataFrame) -> DataFrame:
    return df.withColumn("avg_rating", F.when(F.col("rated") > 0, F.col("rating_sum") / F.col("rated")))


# ---------------------------------------------------------------- jobs

def streaming_movie_stats(spark: SparkSession, source: str, root: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-movie counts and means kept in checkpointed state, published after each batch.

    State is one row of mergeable sums per movie, so the whole statistics
    table is bounded by the catalog: complete mode hands it to each batch,
    which publishes it as that batch's version of the table.
    """
    stats = _movie_partials(rating_stream(spark, source, max_files_per_trigger))
    query = (stats.writeStream.outputMode("complete").option("checkpointLocation", f"{root}/checkpoint")
             .foreachBatch(lambda df, i: publish_batch(_with_avg(df).select("movie_id", "avg_rating", "n"),
                                                       i, f"{root}/table"))
             .trigger(availableNow=True).start())
    run_until_idle(query)
    return read_published(spark, f"{root}/table", _STATS_OUT)


def streaming_leaderboard(spark: SparkSession, source: str, root: str, top_n: int = 20,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """The top movies by votes over all rows seen, replaced whole after each batch.

    Complete mode hands each batch the full per-movie table (one row per
    movie, bounded by the catalog), from which the board is a top-k.
    """
    stats = _movie_partials(rating_stream(spark, source, max_files_per_trigger))

    def board(df: DataFrame, batch_id: int) -> None:
        top = rel.ranked(_with_avg(df), analytics.by_votes(), top_n)
        publish_batch(top.select("rank", "movie_id", "avg_rating", "n"), batch_id, f"{root}/board")

    query = (stats.writeStream.outputMode("complete").option("checkpointLocation", f"{root}/checkpoint")
             .foreachBatch(board).trigger(availableNow=True).start())
    run_until_idle(query)
    return read_published(spark, f"{root}/board", _BOARD_OUT)


def streaming_hourly_counts(spark: SparkSession, source: str, root: str, lateness: str = "1 day",
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly rating counts per movie by rating time; ratings later than ``lateness`` are dropped.

    The watermark bounds the state: an hour's counts are final, and its state
    evicted, once the stream has seen ratings ``lateness`` past it.
    """
    rows = (rating_stream(spark, source, max_files_per_trigger)
            .filter(F.col("movie_id").isNotNull() & F.col("ts").isNotNull())
            .withColumn("event_time", instant("ts")).withWatermark("event_time", lateness))
    hourly = (rows.groupBy(F.window("event_time", "1 hour").alias("w"), "movie_id")
              .agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("avg_rating"))
              .select(as_utc_ntz("w.start").alias("hour_start"), "movie_id", "n", "avg_rating"))
    query = (hourly.writeStream.outputMode("update").option("checkpointLocation", f"{root}/checkpoint")
             .foreachBatch(lambda df, i: publish_changes(df, i, f"{root}/table", ["hour_start", "movie_id"]))
             .trigger(availableNow=True).start())
    run_until_idle(query)
    return read_changes(spark, f"{root}/table", _HOURLY_OUT, ["hour_start", "movie_id"])


def streaming_trending_window(spark: SparkSession, source: str, root: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Seven-day windows advancing daily (UTC), per movie, with no row dropped for lateness.

    Without a watermark every window stays in state, so a late rating still
    updates its past windows; update mode publishes only the changed windows.
    """
    rows = (rating_stream(spark, source, max_files_per_trigger)
            .filter(F.col("movie_id").isNotNull() & F.col("ts").isNotNull())
            .withColumn("event_time", instant("ts")))
    windows = (rows.groupBy(F.window("event_time", "7 days", "1 day").alias("w"), "movie_id")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("rating_sum"),
                    F.count("rating").alias("rated"))
               .select(as_utc_ntz("w.start").alias("window_start"), as_utc_ntz("w.end").alias("window_end"),
                       "movie_id", "n", (F.col("rating_sum") / F.col("rated")).alias("avg_rating")))
    with small_tasks(_stored(spark, source)):
        query = (windows.writeStream.outputMode("update").option("checkpointLocation", f"{root}/checkpoint")
                 .foreachBatch(lambda df, i: publish_changes(df, i, f"{root}/table", ["window_start", "movie_id"]))
                 .trigger(availableNow=True).start())
        run_until_idle(query)
    return read_changes(spark, f"{root}/table", _WINDOW_OUT, ["window_start", "movie_id"])


def streaming_user_sessions(spark: SparkSession, source: str, root: str, gap: str = "30 minutes",
                            lateness: str = "1 day", max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-user sessions (gap-based session windows), appended once the watermark closes them."""
    rows = (rating_stream(spark, source, max_files_per_trigger).filter(F.col("ts").isNotNull())
            .withColumn("event_time", instant("ts")).withWatermark("event_time", lateness))
    sessions = (rows.groupBy("user_id", F.session_window("event_time", gap).alias("s"))
                .agg(F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
                     F.count(F.lit(1)).alias("n"))
                .select("user_id", "session_start", "session_end", "n"))
    with small_tasks(_stored(spark, source)):
        query = (sessions.writeStream.outputMode("append").format("parquet")
                 .option("checkpointLocation", f"{root}/checkpoint").option("path", f"{root}/sessions")
                 .trigger(availableNow=True).start())
        run_until_idle(query)
    return spark.read.schema(_SESSIONS_OUT).parquet(f"{root}/sessions")


def streaming_dedup_ratings(spark: SparkSession, source: str, root: str, lateness: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Pass each distinct rating document on once, in whatever order files arrive.

    The state holds every distinct document, spread over the shuffle partitions.
    Where files are known to arrive in ``loaded_at`` order, ``lateness`` bounds
    it: documents are forgotten once the stream has moved that far past their
    load time, and rows that arrive later than that are lost.
    """
    rows = rating_stream(spark, source, max_files_per_trigger)
    keys = list(lookups.RATING_COLUMNS)
    if lateness is not None:
        rows = rows.withColumn("__load", instant("loaded_at")).withWatermark("__load", lateness)
        keys.append("__load")
    distinct = rows.dropDuplicates(keys).select(*lookups.RATING_COLUMNS)
    query = (distinct.writeStream.outputMode("append").format("parquet")
             .option("checkpointLocation", f"{root}/checkpoint").option("path", f"{root}/distinct")
             .trigger(availableNow=True).start())
    run_until_idle(query)
    return spark.read.schema(schemas.RATING_DOCS).parquet(f"{root}/distinct")


def streaming_orphan_alerts(spark: SparkSession, source: str, movies: DataFrame, users: DataFrame, root: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Alerts for arriving ratings whose movie or user is missing from the catalog snapshots.

    A stateless stream-static join: each micro-batch is checked against the
    snapshots, and the alerts are appended through the file sink.
    """
    alerts = lookups.orphan_ratings(rating_stream(spark, source, max_files_per_trigger), movies, users)
    query = (alerts.writeStream.outputMode("append").format("parquet")
             .option("checkpointLocation", f"{root}/checkpoint").option("path", f"{root}/alerts")
             .trigger(availableNow=True).start())
    run_until_idle(query)
    return spark.read.schema(_ALERTS_OUT).parquet(f"{root}/alerts")


def ingest_rating_files(spark: SparkSession, landing: str, root: str,
                        max_files_per_trigger: int | None = None, null_marker: str | None = None) -> DataFrame:
    """Ingest raw rating CSV files as they land in ``landing``.

    The stream delivers the names of new files, which are read as text with their
    columns bound by each file's own header. Each micro-batch splits into good rows (parsed, real times
    kept) appended to the ratings table and bad rows, with a reason, written
    to the quarantine table; both are written into the batch's own folder
    with overwrite, so a replayed batch neither skips nor repeats a file.
    Empty fields are read as null unless ``null_marker`` names the text that
    stands for null, in which case empty fields stay empty strings.
    """
    reader = spark.readStream.format("binaryFile").schema(_FILES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    options = {} if null_marker is None else {"nullValue": null_marker, "emptyValue": ""}

    def split(arrived: DataFrame, batch_id: int) -> None:
        paths = [r["path"] for r in arrived.collect()]
        df = files.csv_scan_files(arrived.sparkSession, paths, schemas.RATINGS_CSV_HEADER, options).persist()
        prepare.prepare_ratings(df, remap=False).write.mode("overwrite").parquet(
            f"{root}/ratings/batch={batch_id:012d}")
        prepare.rejected_rating_rows(df).write.mode("overwrite").parquet(
            f"{root}/quarantine/batch={batch_id:012d}")
        df.unpersist()

    query = (reader.load(landing).select("path").writeStream.option("checkpointLocation", f"{root}/checkpoint")
             .foreachBatch(split)
             .trigger(availableNow=True).start())
    run_until_idle(query)
    return read_ingested(spark, root)


def read_ingested(spark: SparkSession, root: str, table: str = "ratings") -> DataFrame:
    schema = schemas.RATINGS if table == "ratings" else _QUARANTINE
    if not files.path_exists(spark, f"{root}/{table}"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/{table}").select(*schema.fieldNames())


# ---------------------------------------------------------------- output schemas

_STATS_OUT = T.StructType([T.StructField("movie_id", T.LongType()), T.StructField("avg_rating", T.DoubleType()),
                           T.StructField("n", T.LongType())])
_BOARD_OUT = T.StructType([T.StructField("rank", T.IntegerType())] + _STATS_OUT.fields)
_HOURLY_OUT = T.StructType([T.StructField("hour_start", T.TimestampNTZType()), T.StructField("movie_id", T.LongType()),
                            T.StructField("n", T.LongType()), T.StructField("avg_rating", T.DoubleType())])
_WINDOW_OUT = T.StructType([T.StructField("window_start", T.TimestampNTZType()),
                            T.StructField("window_end", T.TimestampNTZType()),
                            T.StructField("movie_id", T.LongType()), T.StructField("n", T.LongType()),
                            T.StructField("avg_rating", T.DoubleType())])
_SESSIONS_OUT = T.StructType([T.StructField("user_id", T.LongType()),
                              T.StructField("session_start", T.TimestampNTZType()),
                              T.StructField("session_end", T.TimestampNTZType()), T.StructField("n", T.LongType())])
_ALERTS_OUT = T.StructType(schemas.RATING_DOCS.fields + [T.StructField("missing", T.StringType())])
_FILES = "path string, modificationTime timestamp, length bigint, content binary"
_QUARANTINE = T.StructType(schemas.RAW_RATINGS.fields + [T.StructField("reason", T.StringType())])


# ---------------------------------------------------------------- runners

def _source(data_dir: str) -> str:
    return table_path(data_dir, "rating_docs")


def run_streaming_movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaming_movie_stats(spark, _source(data_dir), work_path(spark, "streaming_movie_stats"))


def run_streaming_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaming_leaderboard(spark, _source(data_dir), work_path(spark, "streaming_leaderboard"))


def run_streaming_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaming_hourly_counts(spark, _source(data_dir), work_path(spark, "streaming_hourly_counts"))


def run_streaming_trending_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaming_trending_window(spark, _source(data_dir), work_path(spark, "streaming_trending_window"))


def run_streaming_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaming_user_sessions(spark, _source(data_dir), work_path(spark, "streaming_user_sessions"))


def run_streaming_dedup_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaming_dedup_ratings(spark, _source(data_dir), work_path(spark, "streaming_dedup_ratings"))


def run_streaming_orphan_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return streaming_orphan_alerts(spark, _source(data_dir), t.movie_docs, t.user_docs,
                                   work_path(spark, "streaming_orphan_alerts"))


STREAMING_TRENDING_WINDOW_SQL = """
WITH d AS (SELECT movie_id, rating, ts, date_trunc('day', ts) AS day0 FROM rating_docs
           WHERE movie_id IS NOT NULL AND ts IS NOT NULL),
w AS (SELECT d.*, d.day0 - to_days(CAST(k AS INT)) AS window_start FROM d, range(7) t(k))
SELECT window_start, window_start + INTERVAL 7 DAY AS window_end, movie_id, count(*) AS n, avg(rating) AS avg_rating
FROM w GROUP BY 1, 2, 3"""

STREAMING_DEDUP_RATINGS_SQL = "SELECT DISTINCT user_id, movie_id, rating, ts, loaded_at FROM rating_docs"

"""Streaming jobs over a ratings collection landing in several files, with restarts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelstats.plans import analytics, lookups
from reelstats.streaming import jobs
from tests.fixtures import rating_docs, t
from tests.oracle import rows_of_spark, sort_key

# Made-up ratings in load order: repeats, nulls, a late row, an orphan movie.
ROWS = [
    (1, 10, 4.0, t(1, 9), t(1, 9, 0, 5)),
    (1, 10, 4.0, t(1, 9), t(1, 9, 0, 5)),
    (2, 10, 3.0, t(1, 9, 10), t(1, 9, 10, 2)),
    (2, 11, None, t(1, 10), t(1, 10, 0, 1)),
    (3, None, 2.5, t(2, 8), t(2, 8, 0, 3)),
    (3, 12, 5.0, None, t(2, 9)),
    (1, 11, 3.5, t(2, 12), t(2, 12, 0, 9)),
    (4, 99, 1.0, t(3, 1), t(3, 1, 0, 1)),
    (2, 10, 4.5, t(1, 11), t(4, 0)),
    (5, 12, 2.0, t(4, 6), t(4, 6, 0, 4)),
    (5, 12, 2.0, t(4, 6), t(4, 6, 0, 4)),
    (1, 10, 5.0, t(9, 7), t(9, 7, 1)),
]


def land(spark, folder, rows):
    """Append rows as one more file of the landing folder."""
    rating_docs(spark, rows).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture()
def landing(tmp_path):
    return str(tmp_path / "landing"), str(tmp_path / "job")


def chunks():
    return [ROWS[0:3], ROWS[3:6], ROWS[6:9], ROWS[9:]]


def batch_rows(spark):
    return rating_docs(spark, ROWS)


def same(a, b):
    assert sorted(rows_of_spark(a), key=sort_key) == sorted(rows_of_spark(b), key=sort_key)


def test_movie_stats_survive_restart(spark, landing):
    folder, root = landing
    parts = chunks()
    for p in parts[:2]:
        land(spark, folder, p)
    jobs.streaming_movie_stats(spark, folder, root, max_files_per_trigger=1)
    for p in parts[2:]:
        land(spark, folder, p)
    final = jobs.streaming_movie_stats(spark, folder, root, max_files_per_trigger=1)
    same(final, analytics.movie_rating_stats(batch_rows(spark)))


def test_leaderboard_equals_most_rated(spark, landing):
    folder, root = landing
    for p in chunks():
        land(spark, folder, p)
    board = jobs.streaming_leaderboard(spark, folder, root, top_n=3, max_files_per_trigger=2)
    same(board, analytics.most_rated_movies(batch_rows(spark), top_n=3))


def test_dedup_emits_each_document_once_across_restarts(spark, landing):
    folder, root = landing
    parts = chunks()
    land(spark, folder, parts[0])
    jobs.streaming_dedup_ratings(spark, folder, root)
    for p in parts[1:]:
        land(spark, folder, p)
    out = jobs.streaming_dedup_ratings(spark, folder, root, max_files_per_trigger=1)
    same(out, batch_rows(spark).distinct())


def test_dedup_keeps_rows_of_files_that_arrive_out_of_order(spark, landing):
    folder, root = landing
    for p in reversed(chunks()):
        land(spark, folder, p)
        out = jobs.streaming_dedup_ratings(spark, folder, root)
    same(out, batch_rows(spark).distinct())


def test_orphan_alerts(spark, landing):
    folder, root = landing
    for p in chunks():
        land(spark, folder, p)
    movies = spark.createDataFrame([(10, "a", None, ["x"]), (11, "b", None, []), (12, "c", None, [])],
                                   "movie_id bigint, title string, year int, genres array<string>")
    users = spark.createDataFrame([(u,) for u in (1, 2, 3, 5)], "user_id bigint")
    out = jobs.streaming_orphan_alerts(spark, folder, movies, users, root, max_files_per_trigger=1)
    same(out, lookups.orphan_ratings(batch_rows(spark), movies, users))


def test_trending_window_counts_late_rows(spark, landing):
    folder, root = landing
    for p in chunks():
        land(spark, folder, p)
    out = jobs.streaming_trending_window(spark, folder, root, max_files_per_trigger=1)
    got = {(r.window_start.date(), r.movie_id): r.n for r in out.collect()}
    jan1 = t(1).date()
    # Movie 10 on Jan 1 has three rows plus the late Jan 1 row loaded on Jan 4.
    assert got[(jan1, 10)] == 4
    # Each row lies in seven windows: those starting on Jan 1 and the six days before.
    starts = {d for (d, m) in got if m == 10 and d <= jan1}
    assert starts == {jan1 - dt.timedelta(days=i) for i in range(7)}
    assert all((r.window_end - r.window_start).days == 7 for r in out.collect())


def test_hourly_counts_and_sessions_run(spark, landing):
    folder, root = landing
    for p in chunks():
        land(spark, folder, p)
    hourly = jobs.streaming_hourly_counts(spark, folder, root + "h", max_files_per_trigger=1)
    assert hourly.filter(F.col("movie_id") == 10).agg(F.sum("n")).first()[0] >= 4
    sessions = jobs.streaming_user_sessions(spark, folder, root + "s", max_files_per_trigger=1)
    assert sessions.count() >= 1


def test_file_ingest_splits_good_and_bad_rows_once(spark, tmp_path):
    landing = tmp_path / "in"
    landing.mkdir()
    # Made-up raw rating files, the second holding malformed rows.
    (landing / "a.csv").write_text("userId,movieId,rating,timestamp\n1,1,4.0,1700000000\n2,1,3.5,\n")
    (landing / "b.csv").write_text("userId,movieId,rating,timestamp\nu3,1,4.0,1\n4,x,4.0,1\n5,2,NA,1\n6,2, 3.0,2\n")
    root = str(tmp_path / "out")
    good = jobs.ingest_rating_files(spark, str(landing), root, max_files_per_trigger=1)
    again = jobs.ingest_rating_files(spark, str(landing), root, max_files_per_trigger=1)
    assert sorted((r.user_id, r.movie_id, r.rating) for r in again.collect()) == [(1, 1, 4.0), (2, 1, 3.5), (6, 2, 3.0)]
    assert good.count() == 3
    bad = {(r.user_id, r.reason) for r in jobs.read_ingested(spark, root, "quarantine").collect()}
    assert bad == {("u3", "user_id"), ("4", "movie_id"), ("5", "rating")}


def test_changelog_compaction_keeps_the_latest_rows(spark, tmp_path):
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.LongType())])
    root = str(tmp_path / "table")
    # Made-up updates: batch i sets key i % 3 to i.
    for i in range(7):
        jobs.publish_changes(spark.createDataFrame([(i % 3, i)], schema), i, root, ["k"], compact_every=3)
    got = {r.k: r.v for r in jobs.read_changes(spark, root, schema, ["k"]).collect()}
    assert got == {0: 6, 1: 4, 2: 5}
    # A replayed batch rewrites the same log folder and base.
    jobs.publish_changes(spark.createDataFrame([(2, 5)], schema), 5, root, ["k"], compact_every=3)
    assert {r.k: r.v for r in jobs.read_changes(spark, root, schema, ["k"]).collect()} == got


@pytest.mark.parametrize("per_batch", [1, None])
def test_file_ingest_goes_by_each_files_header(spark, tmp_path, per_batch):
    landing = tmp_path / "in"
    landing.mkdir()
    # Made-up raw rating files; columns change places, one is missing, one file is empty.
    (landing / "a.csv").write_text("userId,movieId,rating,timestamp\n1,10,4.0,1700000000\n")
    (landing / "b 50%+1.csv").write_text('timestamp,"rating",movieId,userId\n1700000000,3.0,20,2\n1700000000,2.0,20,3\n')
    (landing / "c.csv").write_text("userId,rating\n4,1.0\n")
    (landing / "d.csv").write_text("")
    root = str(tmp_path / "out")
    for _ in range(2):
        rows = jobs.ingest_rating_files(spark, str(landing), root, max_files_per_trigger=per_batch).collect()
        assert sorted((r.user_id, r.movie_id, r.rating) for r in rows) == [(1, 10, 4.0), (2, 20, 3.0), (3, 20, 2.0)]
    assert [(r.user_id, r.reason) for r in jobs.read_ingested(spark, root, "quarantine").collect()] == [("4", "movie_id")]

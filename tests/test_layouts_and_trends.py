"""Layouts that serve two keys, exact positions in large groups, and trends from span sums."""

import datetime as dt
import glob
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelstats.operators import aggregates
from reelstats.plans import analytics, trends
from reelstats.sources import files
from reelstats.sources.tables import Tables
from tests.oracle import assert_same


def share_opened(path, key, values):
    """The mean share of files whose range of ``key`` holds a value."""
    ranges = []
    for name in glob.glob(f"{path}/*.parquet"):
        meta = pq.ParquetFile(name).metadata
        at = [meta.schema.column(i).name for i in range(meta.num_columns)].index(key)
        stats = [meta.row_group(i).column(at).statistics for i in range(meta.num_row_groups)]
        ranges += [(s.min, s.max) for s in stats if s.has_min_max]
    low, high = np.array(ranges).T
    return np.mean([((low <= v) & (v <= high)).mean() for v in values])


def test_one_copy_serves_both_lookups(spark, data_root, tmp_path):
    ratings = Tables(spark, f"{data_root}/sf0.01").rating_docs
    path = str(tmp_path / "both")
    files.interleaved_write(ratings, ("movie_id", "user_id"), path, rows_per_file=ratings.count() // 64)
    copy = spark.read.parquet(path)
    assert copy.schema == ratings.schema and copy.exceptAll(ratings).isEmpty() and ratings.exceptAll(copy).isEmpty()
    for key in ("movie_id", "user_id"):
        rows = [r[0] for r in ratings.select(key).dropna().collect()]
        # Look-ups of single keys, and of keys as often as they have rows.
        assert share_opened(path, key, set(rows)) < 0.25 and share_opened(path, key, rows[::50]) < 0.35


@pytest.mark.parametrize("share", [0.0, 0.5, 0.95, 1.0])
def test_positions_are_exact_in_large_groups(spark, share):
    rows = (spark.range(60_000, numPartitions=6).select((F.col("id") % 3 == 0).cast("int").alias("g"),
            F.when(F.col("id") % 7 > 0, F.pmod(F.xxhash64("id"), F.lit(5_000)) / 8).alias("v"))
            .unionByName(spark.createDataFrame([(2, 5.0), (2, 1.0), (3, None)], "g int, v double")))
    values = {}
    for g, v in rows.dropna().collect():
        values.setdefault(g, []).append(v)
    got = {r.g: (r.k, r.at_share) for r in aggregates.value_at(rows, ["g"], "v", share, accuracy=1000).collect()}
    assert got == {g: (len(v), sorted(v)[int(share * (len(v) - 1))]) for g, v in values.items()}


def test_spans_cover_periods_with_few_pieces():
    draw = random.Random(6)
    for _ in range(200):
        first = draw.randint(-500, 20_000)
        last = first + draw.randint(0, 2000)
        days = [d for level, span in trends.cover(first, last) for d in range(span << level, (span + 1) << level)]
        assert days == list(range(first, last)) and len(trends.cover(first, last)) <= 22


def test_random_periods_equal_the_direct_query(spark, odd, tmp_path):
    t, path = Tables(spark, odd), str(tmp_path / "spans")
    trends.write_spans(t.rating_docs, path)
    draw = random.Random(9)
    for _ in range(5):
        days = draw.randint(1, 400)
        as_of = dt.datetime(2024, 7, 10) - dt.timedelta(minutes=draw.randint(0, 200_000))
        got = trends.trending_periods(t.rating_docs, t.movie_docs, path, as_of, (days,), min_votes=5).orderBy("rank").collect()
        want = analytics.trending(t.rating_docs, t.movie_docs, days, 5, 20, as_of).collect()
        assert [(r.movie_id, r.title, r.n) for r in got] == [(r.movie_id, r.title, r.n) for r in want]
        assert np.allclose([r.avg_rating or 0 for r in got], [r.avg_rating or 0 for r in want])


def test_periods_side_by_side_match_sql(spark, odd):
    assert assert_same(trends.run_trending_periods(spark, odd), trends.TRENDING_PERIODS_SQL, odd) > 0


def test_periods_count_back_from_now_by_default(spark):
    now = dt.datetime.now(dt.UTC).replace(tzinfo=None)
    rows = [(1, m, 4.0, now - dt.timedelta(days=days), now) for m, days in ((1, 1), (1, 29), (2, 31))]
    ratings = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, ts timestamp_ntz, loaded_at timestamp_ntz")
    movies = spark.createDataFrame([(1, "new"), (2, "old")], "movie_id bigint, title string")
    assert [(r.title, r.n) for r in analytics.trending(ratings, movies, min_votes=1).collect()] == [("new", 2)]

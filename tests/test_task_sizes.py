"""Tasks stay small however many ratings there are."""

import datetime as dt
import re

import numpy as np
import pyarrow as pa
import pytest

from reelstats import schemas, session
from reelstats.plans import  reports
from reelstats.streaming import jobs


@pytest.fixture
def many(spark, monkeypatch):
    """Made-up ratings that count as many: ten rows fill a task."""
    monkeypatch.setattr(session, "TASK_ROWS", 10)
    rows = [(u, m, 4.0, dt.datetime(2024, 1, 1 + m, u), dt.datetime(2024, 2, 1)) for u in range(20) for m in range(10)]
    return spark.createDataFrame(rows, schemas.RATING_DOCS)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sessions_are_dealt_out_by_number_of_rows(many):
    sessions = reports.user_sessions(many)
    assert ", 20), REPARTITION_BY_NUM" in plan(sessions) and sessions.count() == 200


def test_raters_of_genres_are_dealt_out_by_number_of_rows(spark, many):
    movies = spark.createDataFrame([(m, "t", 2000, ["Drama"]) for m in range(10)], schemas.MOVIES)
    genres = reports.genre_rating_stats(many, movies)
    assert ", 20), REPARTITION_BY_NUM" in plan(genres) and genres.first()["users"] == 20


@pytest.mark.parametrize("job", [jobs.streaming_trending_window, jobs.streaming_user_sessions])
def test_streams_have_state_partitions_for_their_rows(spark, many, tmp_path, job):
    source, root = tmp_path / "ratings", tmp_path / "out"
    many.write.parquet(str(source))
    job(spark, str(source), str(root))
    started = (root / "checkpoint" / "offsets" / "0").read_text()
    assert '"spark.sql.shuffle.partitions":"20"' in started
    assert "RocksDBStateStoreProvider" in started  # by default, all state is on the heap at once


def test_small_tasks_gives_the_settings_back(spark, many):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    with pytest.raises(KeyError), session.small_tasks(many):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "20"
        raise KeyError
    assert spark.conf.get("spark.sql.shuffle.partitions") == before

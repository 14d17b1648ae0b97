"""Track records, coordinated accounts, catalog updates and the public dataset."""

import datetime as dt

import pytest

from reelstats import schemas
from reelstats.plans import prepare, release
from reelstats.sources import files
from reelstats.sources.tables import Tables
from tests.oracle import duck


def test_released_dataset_is_whole_and_readable(spark, odd, tmp_path):
    t = Tables(spark, odd)
    released = release.release_dataset(t.rating_docs, t.movie_docs, str(tmp_path), min_movies=20)
    rows = [tuple(r) for r in released.collect()]
    users = {r[0] for r in rows}
    assert users == set(range(1, len(users) + 1)) and rows == sorted(rows, key=lambda r: r[:2])
    want = duck(odd).execute("""
        WITH r AS (SELECT * FROM rating_docs WHERE movie_id IN (SELECT movie_id FROM movie_docs) AND ts IS NOT NULL
                     AND rating IN (SELECT x / 2.0 FROM range(1, 11) t(x))
                   QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, loaded_at DESC, rating DESC) = 1)
        SELECT user_id, movie_id, rating, floor(epoch_us(ts) / 1e6)::BIGINT FROM r
        QUALIFY count(*) OVER (PARTITION BY user_id) >= 20""").fetchall()

    def per_user(found):
        return sorted(sorted(r[1:] for r in found if r[0] == u) for u in {r[0] for r in found})

    assert per_user(rows) == per_user(want)
    # The files go through the preparation job as they are.
    back = files.csv_scan(spark, f"{tmp_path}/ratings", schemas.RATINGS_CSV_HEADER)
    assert prepare.typed_ratings(back).count() == len(rows)
    movies = prepare.prepare_movies(files.csv_scan(spark, f"{tmp_path}/movies", schemas.MOVIES_CSV_HEADER))
    years = {r.movie_id: r.year for r in t.movie_docs.collect()}
    assert {r.movie_id for r in movies.collect()} == {r[1] for r in rows}
    assert all(r.year == years[r.movie_id] for r in movies.collect() if years[r.movie_id])

"""Publications of several collections: all old or all new, whatever write is the last."""

import pytest

from reelstats.plans import loads
from tests.test_loads import docs

SCHEMA = "id bigint"


def test_a_failing_load_keeps_the_old_collections(spark, tmp_path, monkeypatch):
    store = str(tmp_path / "store")
    movies, ratings, users = docs(spark, [1, 2], [1, 2], [(1, 1), (2, 2), (2, 9)])
    loads.load_documents(movies, ratings, users, store)
    written = loads.files.clustered_write

    def failing(rows, key, path):
        if key == "user_id":
            raise OSError("disk full")
        written(rows, key, path)

    monkeypatch.setattr(loads.files, "clustered_write", failing)
    with pytest.raises(OSError):
        loads.load_documents(*docs(spark, [7], [7], [(7, 7)]), store)
    assert {r.movie_id for r in loads.read_documents(spark, store, "movies").collect()} == {1, 2}
    assert loads.read_documents(spark, store, "ratings").count() == loads.read_documents(spark, store, "ratings_by_user").count() == 3

"""Document and relational loads: validation before any write, idempotent reruns."""

import datetime as dt

import pytest

from reelstats import schemas
from reelstats.plans import loads


def docs(spark, movie_ids, user_ids, ratings):
    """Made-up movies, users and ratings for the load tests."""
    movies = spark.createDataFrame([(m, f"t{m}", 2000, ["Drama"]) for m in movie_ids], schemas.MOVIES)
    users = spark.createDataFrame([(u, f"user_{u}", None, "DE", 30, ([],)) for u in user_ids], schemas.USERS)
    rows = spark.createDataFrame([(u, m, 4.0, dt.datetime(2024, 1, 1, h)) for h, (u, m) in enumerate(ratings)],
                                 schemas.RATINGS)
    return movies, rows, users


def test_load_documents_replaces_collections_and_reruns_cleanly(spark, tmp_path):
    movies, ratings, users = docs(spark, [1, 2], [1, 2], [(1, 1), (2, 2), (2, 9)])
    store = str(tmp_path / "store")
    first = {r.collection: r.n for r in loads.load_documents(movies, ratings, users, store).collect()}
    again = {r.collection: r.n for r in loads.load_documents(movies, ratings, users, store).collect()}
    assert first == again == {"movies": 2, "ratings": 3, "users": 2}


def test_load_documents_refuses_repeated_keys_and_writes_nothing(spark, tmp_path):
    movies, ratings, users = docs(spark, [1, 1], [1], [(1, 1)])
    store = tmp_path / "store"
    with pytest.raises(loads.KeyViolation, match="repeated"):
        loads.load_documents(movies, ratings, users, str(store))
    assert not store.exists()


def test_load_relational_checks_keys_and_reloads(spark, tmp_path):
    movies, ratings, users = docs(spark, [1, 2], [1, 2], [(1, 1), (2, 2)])
    where = str(tmp_path / "wh")
    first = {r.table_name: r.n for r in loads.load_relational(movies, ratings, users, where).collect()}
    again = {r.table_name: r.n for r in loads.load_relational(movies, ratings, users, where).collect()}
    assert first == again == {"movies": 2, "users": 2, "ratings": 2}
    assert spark.table("default.movies").schema["genres"].dataType.simpleString() == "string"
    _, orphan, _ = docs(spark, [1, 2], [1, 2], [(1, 1), (2, 9)])
    with pytest.raises(loads.KeyViolation, match="foreign key"):
        loads.load_relational(movies, orphan, users, where)
    assert spark.table("default.ratings").count() == 2


def test_cluster_ratings_keeps_every_row_and_refuses_its_source(spark, tmp_path, small):
    from reelstats.sources.tables import Tables, table_path
    src = Tables(spark, small).rating_docs
    out = loads.cluster_ratings(src, "movie_id", str(tmp_path / "c"))
    assert sorted(out.collect(), key=str) == sorted(src.collect(), key=str)
    with pytest.raises(ValueError):
        loads.cluster_ratings(src, "movie_id", table_path(small, "rating_docs"), source=table_path(small, "rating_docs"))


def test_clustered_files_hold_keys_together_newest_first(spark, tmp_path, small):
    import glob

    import pandas as pd
    from reelstats.sources.tables import Tables
    out = str(tmp_path / "by_movie")
    loads.cluster_ratings(Tables(spark, small).rating_docs, "movie_id", out)
    seen_keys = {}
    for i, path in enumerate(sorted(glob.glob(f"{out}/*.parquet"))):
        part = pd.read_parquet(path)
        keys = part.movie_id.fillna(float("inf")).tolist()
        assert keys == sorted(keys)
        for key, grp in part.groupby(part.movie_id.fillna(float("inf"))):
            ts = grp.ts.dropna().tolist()
            assert ts == sorted(ts, reverse=True)
            seen_keys.setdefault(key, set()).add(i)
    assert seen_keys


def test_document_collections_round_trip_nested_fields(spark, tmp_path):
    from reelstats.sources import files
    users = spark.createDataFrame([(1, "a", None, None, None, (["x", ""],)), (2, "b", None, "DE", 3, None)],
                                  schemas.USERS)
    path = str(tmp_path / "users")
    files.document_overwrite(users, path, "json")
    files.document_append(users.limit(0), path, "json")
    back = files.document_scan(spark, schemas.USERS, path, "json")
    assert sorted(back.collect()) == sorted(users.collect())
    text = "".join(r.value for r in spark.read.text(path).collect())
    assert '"country":null' in text


def test_relational_load_fails_on_unparseable_values_and_keeps_empty_as_null(spark, tmp_path):
    good = tmp_path / "good"
    good.mkdir()
    # Made-up prepared movie files.
    (good / "part.csv").write_text('movieId,title,year,genres\n1,"A, b",1999,Drama|War\n2,,,\n')
    table = loads.relational_load(spark, str(good), "movies_ok", schemas.FLAT_MOVIES, str(tmp_path / "t1"))
    assert sorted(tuple(r) for r in table.collect()) == [(1, "A, b", 1999, "Drama|War"), (2, None, None, None)]
    bad = tmp_path / "bad"
    bad.mkdir()
    (bad / "part.csv").write_text("movieId,title,year,genres\n1,A,19x9,Drama\n")
    with pytest.raises(Exception):
        loads.relational_load(spark, str(bad), "movies_bad", schemas.FLAT_MOVIES, str(tmp_path / "t2"))


def test_load_relational_refuses_ids_beyond_32_bits_before_writing(spark, tmp_path):
    movies, ratings, users = docs(spark, [1, 2**31], [1], [(1, 1)])
    where = tmp_path / "wh"
    with pytest.raises(loads.KeyViolation, match="beyond 32 bits"):
        loads.load_relational(movies, ratings, users, str(where), database="default")
    assert not where.exists()


def test_unparseable_values_fail_before_any_collection_is_replaced(spark, tmp_path):
    from reelstats.plans import prepare
    # A made-up prepared movie row whose year does not parse.
    raw = spark.createDataFrame([("1", "A", "19x9", "Drama")], "movie_id string, title string, year string, genres string")
    movies = prepare.typed_movies(raw)
    _, ratings, users = docs(spark, [1], [1], [(1, 1)])
    store = tmp_path / "store"
    with pytest.raises(Exception, match="unparseable year"):
        loads.load_documents(movies, ratings, users, str(store))
    assert not store.exists()


def test_failed_reload_keeps_the_old_table(spark, tmp_path):
    good, bad = tmp_path / "good.csv", tmp_path / "bad.csv"
    good.write_text("id,n\n1,2\n3,4\n")
    # Deliberately corrupted for the test: "x" is no number.
    bad.write_text("id,n\n5,x\n")
    location = str(tmp_path / "kept_table")
    loads.relational_load(spark, str(good), "kept_after_failure", "id INT, n INT", location)
    with pytest.raises(Exception, match="(?i)malformed|parse"):
        loads.relational_load(spark, str(bad), "kept_after_failure", "id INT, n INT", location)
    assert spark.read.parquet(location).count() == 2


def test_refusal_lists_every_key(spark):
    keys = spark.range(50).selectExpr("id AS movie_id")
    users = spark.range(3).selectExpr("id AS user_id")
    with pytest.raises(loads.KeyViolation) as refused:
        loads._refuse_if_any(loads.key_report(keys.unionByName(keys), users), "repeated")
    assert refused.value.count == 50 and spark.read.parquet(refused.value.path).count() == 50


def test_folder_without_users_fills_the_documents_and_fails_the_tables(spark, tmp_path):
    # Made-up prepared files; the columns of the ratings are not in the usual order.
    (tmp_path / "movies.csv").write_text('movieId,title,year,genres\n1,"One, ""Two""\nThree",2001,Drama|War\n')
    (tmp_path / "ratings.csv").write_text("rating,userId,timestamp,movieId\n4.5,7,1700000000,1\n")
    store = str(tmp_path / "store")
    with pytest.raises(FileNotFoundError):
        loads.load_prepared_folder(spark, str(tmp_path), store, str(tmp_path / "tables"))
    assert loads.read_documents(spark, str(store), "movies").first()["title"] == 'One, "Two"\nThree'
    rating = loads.read_documents(spark, store, "ratings").first()
    assert (rating["user_id"], rating["movie_id"], rating["rating"]) == (7, 1, 4.5)
    assert loads.read_documents(spark, store, "users").count() == 0


def test_refused_files_are_loaded_with_the_last_row_of_each_id(spark, tmp_path):
    # Made-up raw files: movie 1 and user 7 occur twice, user 8 and movie 3 have no row of their own.
    tables = {"movie_rows": [("1", "Old (1999)", "Drama"), ("2", "Two", "War"), ("1", "New (2001)", "Comedy")],
              "rating_rows": [("7", "1", "4.0", "1"), ("7", "1", "4.0", "1"), ("7", "3", "2.0", "1"), ("8", "2", "3.0", "1")],
              "user_rows": [("7", "a", "2020-1-2", "DE", "30", "Drama"), ("7", "b", "2020-1-2", "DE", "31", "War")]}
    from reelstats.sources.tables import TABLE_SCHEMAS
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
    documents = {r.collection: r.n for r in loads.run_load_documents(spark, str(tmp_path)).collect()}
    assert documents == {"movies": 2, "ratings": 4, "users": 1}
    relational = {r.table_name: r.n for r in loads.run_load_relational(spark, str(tmp_path)).collect()}
    assert relational == {"movies": 2, "users": 1, "ratings": 2}
    assert spark.table("default.movies").filter("movieid = 1").first()["title"] == "New"
    assert spark.table("default.users").first()["name"] == "b"

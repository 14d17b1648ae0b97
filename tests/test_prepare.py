"""Preparation and typing on hand-worked rows, including malformed ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelstats import schemas
from reelstats.functions import columns as C
from reelstats.operators import relational as rel
from reelstats.plans import analytics, prepare
from reelstats.sources import files
from tests import fixtures


@pytest.fixture(scope="module")
def csv_dir(tmp_path_factory):
    d = tmp_path_factory.mktemp("raw")
    (d / "movies.csv").write_text(fixtures.RAW_MOVIES_CSV, encoding="utf-8")
    (d / "ratings.csv").write_text(fixtures.RAW_RATINGS_CSV, encoding="utf-8")
    (d / "users.csv").write_text(fixtures.PREPARED_USERS_CSV, encoding="utf-8")
    return d


@pytest.fixture(scope="module")
def movies(spark, csv_dir):
    raw = files.csv_scan(spark, str(csv_dir / "movies.csv"), schemas.MOVIES_CSV_HEADER)
    return prepare.prepare_movies(raw)


@pytest.fixture(scope="module")
def ratings(spark, csv_dir):
    raw = files.csv_scan(spark, str(csv_dir / "ratings.csv"), schemas.RATINGS_CSV_HEADER)
    return prepare.prepare_ratings(raw, as_of=fixtures.AS_OF, remap=False)


def test_prepare_movies_cleans_titles_years_and_genres(movies):
    got = sorted(tuple(r) for r in movies.collect())
    want = sorted((m, t, y, g) for m, t, y, g in fixtures.PREPARED_MOVIES)
    assert [(a, b, c, list(d)) for a, b, c, d in got] == want


def test_prepare_ratings_drops_malformed_rows(ratings, spark, csv_dir):
    assert ratings.count() == 10
    raw = files.csv_scan(spark, str(csv_dir / "ratings.csv"), schemas.RATINGS_CSV_HEADER)
    rejected = {(r.user_id, r.reason) for r in prepare.rejected_rating_rows(raw).collect()}
    assert rejected == {("u5", "user_id"), ("5", "rating")}


def test_remapped_times_are_seeded_in_range_and_partition_free(spark, csv_dir):
    raw = files.csv_scan(spark, str(csv_dir / "ratings.csv"), schemas.RATINGS_CSV_HEADER)
    one = prepare.prepare_ratings(raw.repartition(1), as_of=fixtures.AS_OF).collect()
    many = prepare.prepare_ratings(raw.repartition(7), as_of=fixtures.AS_OF).collect()
    assert sorted(one) == sorted(many)
    for r in one:
        assert fixtures.AS_OF - dt.timedelta(days=180) <= r.ts <= fixtures.AS_OF


def test_top_movie_ids_threshold_and_ties(ratings):
    got = [tuple(r) for r in analytics.top_movie_ids(ratings, min_votes=2, top_n=3).collect()]
    assert got == [(99, 5.0, 2), (1, 4.5, 3), (2, 4.5, 2)]


def test_top_movies_limit_then_titles(ratings, movies):
    got = [r.movie_id for r in analytics.top_movies(ratings, movies, min_votes=2, top_n=2).collect()]
    assert got == [1]


def test_trending_inclusive_cutoff_no_upper_bound(ratings, movies):
    got = [tuple(r) for r in analytics.trending(ratings, movies, period_days=30, min_votes=2,
                                                 as_of=fixtures.AS_OF).collect()]
    assert [(g[0], g[2], g[3]) for g in got] == [(1, 4.5, 3)]


def test_user_history_limit_first_versus_join_first(ratings, movies):
    first = [r.movie_id for r in analytics.user_history(ratings, movies, 2, limit_first=True).collect()]
    joined = [r.movie_id for r in analytics.user_history(ratings, movies, 2, limit_first=False).collect()]
    assert first == [3] and joined == [3, 1]


def test_movie_stats_left_join_keeps_unknown_movie(ratings, movies):
    got = {r.movie_id: r.title for r in analytics.movie_stats(ratings, movies, min_votes=2).collect()}
    assert set(got) == {99, 1, 2, 4} and got[99] is None


def test_derive_users_top_genres_and_join_dates(ratings, movies):
    users = {r.user_id: r for r in prepare.derive_users(ratings, movies).collect()}
    assert [list(users[u].preferences.genres) for u in (1, 2, 3, 4)] == [
        ["Drama", "Comedy"], ["Comedy", "Adventure"], ["Comedy", "Adventure"], []]
    assert [users[u].join_date.isoformat() for u in (1, 2, 3, 4)] == [
        "2023-10-15", "2023-11-03", "2023-07-22", "2023-11-06"]
    for u in users.values():
        assert u.country in C.COUNTRIES and 18 <= u.age <= 60 and u.name == f"user_{u.user_id}"


def test_orphans_against_movies(ratings, movies):
    got = sorted(r.user_id for r in rel.orphans(ratings, movies, "movie_id").collect())
    assert got == [1, 2]


def test_typed_users(spark, csv_dir):
    raw = files.csv_scan(spark, str(csv_dir / "users.csv"), schemas.USERS_CSV_HEADER)
    got = sorted((r.user_id, r.name, r.join_date, r.country, r.age, list(r.preferences.genres))
                 for r in prepare.typed_users(raw).collect())
    assert got == fixtures.TYPED_USERS


@pytest.mark.parametrize("field,value", [("age", "abc"), ("join_date", "2023-13-01"), ("user_id", "x1")])
def test_typed_users_fail_on_unparseable_values(spark, field, value):
    # A made-up user row with one field corrupted on purpose.
    row = {"user_id": "7", "name": "", "join_date": "2023-01-01", "country": "DE", "age": "30", "genres": ""}
    row[field] = value
    raw = spark.createDataFrame([row], schemas.RAW_USERS)
    with pytest.raises(Exception, match="unparseable"):
        prepare.typed_users(raw).collect()


def test_prepare_dataset_writes_three_files_and_reruns_identically(spark, csv_dir, tmp_path):
    out = str(tmp_path / "prepared")
    kwargs = dict(as_of=fixtures.AS_OF)
    counts = {r.table_name: r.n for r in prepare.prepare_dataset(
        spark, str(csv_dir / "movies.csv"), str(csv_dir / "ratings.csv"), out, **kwargs).collect()}
    assert counts == {"movies": 9, "ratings": 10, "users": 4}
    first = sorted(spark.read.text(f"{out}/users").collect())
    prepare.prepare_dataset(spark, str(csv_dir / "movies.csv"), str(csv_dir / "ratings.csv"), out, **kwargs).collect()
    assert sorted(spark.read.text(f"{out}/users").collect()) == first


def test_prepare_dataset_fails_on_missing_file(spark, csv_dir, tmp_path):
    with pytest.raises(FileNotFoundError):
        prepare.prepare_dataset(spark, str(csv_dir / "absent.csv"), str(csv_dir / "ratings.csv"), str(tmp_path / "o"))


def test_csv_round_trip_keeps_quotes_commas_and_spaces(spark, tmp_path):
    rows = [("1", ' a "quoted", title ', "x|y"), ("2", "", "")]
    df = spark.createDataFrame(rows, "movie_id string, title string, genres string")
    files.csv_sink(df, str(tmp_path / "m"), {"movie_id": "movieId", "title": "title", "genres": "genres"})
    back = files.csv_scan(spark, str(tmp_path / "m"), schemas.MOVIES_CSV_HEADER)
    got = sorted((r.movie_id, r.title or "", r.genres or "") for r in back.collect())
    assert got == sorted(rows)


def test_extract_year_and_clean_title_expressions(spark):
    df = spark.createDataFrame([("A (1990) (1991)",), ("(1999)",), ("B (0999)",), ("C\t(2001)\t",), (None,)], "t string")
    got = [tuple(r) for r in df.select(C.extract_year("t").alias("y"),
                                       C.clean_title("t", C.extract_year("t")).alias("c")).collect()]
    assert got == [(1991, "A (1990)"), (1999, ""), (999, "B (0999)"), (2001, "C"), (None, "")]


def test_split_genres_and_preferences(spark):
    df = spark.createDataFrame([("a||b| c|(no genres listed)|",)], "g string")
    row = df.select(C.split_genres("g").alias("x"), C.split_preferences("g").alias("y")).first()
    assert list(row.x) == ["a", "b", " c"]
    assert list(row.y) == ["a", "b", "c", "(no genres listed)"]


def test_seeded_values_do_not_depend_on_partitioning(spark):
    users = spark.range(1, 500).select(F.col("id").alias("user_id"))
    cols = [C.seeded_country(42, "user_id").alias("c"), C.seeded_age(42, "user_id").alias("a")]
    assert sorted(users.repartition(1).select("user_id", *cols).collect()) == sorted(
        users.repartition(9).select("user_id", *cols).collect())


def test_user_history_of_an_empty_table_is_empty(spark, movies):
    empty = spark.createDataFrame([], schemas.RATINGS)
    assert analytics.user_history(empty, movies, 5).count() == 0
    assert analytics.user_history(empty, movies, 5, limit_first=True).count() == 0
    assert analytics.most_active_user(empty).count() == 0


def test_history_forms_agree_without_orphans(ratings, movies):
    known = ratings.join(movies.select("movie_id"), "movie_id", "left_semi")
    for limit in (1, 2, 3, 10):
        first = [tuple(r) for r in analytics.user_history(known, movies, limit, limit_first=True).collect()]
        joined = [tuple(r) for r in analytics.user_history(known, movies, limit, limit_first=False).collect()]
        assert first == joined


@pytest.mark.parametrize("row", [("", "1", "4.0", "5"), (None, "1", "4.0", "5"), ("1", "1", "", "5"), ("1", "1", "4.0", "x")])
def test_strict_ratings_fail_a_bare_count(spark, row):
    rows = spark.createDataFrame([row], "user_id string, movie_id string, rating string, epoch_s string")
    with pytest.raises(Exception, match="unparseable"):
        prepare.typed_ratings(rows).count()


def test_last_row_of_a_repeated_movie_across_files(spark, tmp_path):
    # Made-up movie files: the second gives movie 1 another genre, and is the larger one.
    folder = tmp_path / "movies"
    folder.mkdir()
    (folder / "a.csv").write_text("movieId,title,genres\n1,Old Reel (1999),War\n")
    (folder / "b.csv").write_text("movieId,title,genres\n" + "".join(f"{i},Other (2000),War\n" for i in range(2, 400))
                                  + "1,Old Reel (1999),Drama\n")
    (tmp_path / "ratings.csv").write_text("userId,movieId,rating,timestamp\n7,1,4.0,1700000000\n")
    prepare.prepare_dataset(spark, str(folder), str(tmp_path / "ratings.csv"), str(tmp_path / "out"))
    users = spark.read.option("header", "true").csv(str(tmp_path / "out/users")).collect()
    assert [(u.userId, u.genres) for u in users] == [("7", "Drama")]

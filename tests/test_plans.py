"""Physical plans: filters reach the scan, top-k stays bounded, no Python in core queries."""

from reelstats.plans import analytics, lookups, reports
from reelstats.sources.tables import Tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_trending_pushes_time_bound_and_uses_top_k(spark, small):
    t = Tables(spark, small)
    p = plan(analytics.trending(t.rating_docs, t.movie_docs))
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts," in p
    assert "TakeOrderedAndProject" in p


def test_scans_read_only_needed_columns(spark, small):
    t = Tables(spark, small)
    p = plan(analytics.top_movie_ids(t.rating_docs))
    assert "ReadSchema: struct<movie_id:bigint,rating:double>" in p


def test_lookup_by_movie_pushes_equality(spark, small):
    p = plan(lookups.run_ratings_by_movie(spark, small))
    assert "EqualTo(movie_id,1)" in p


def test_core_queries_stay_in_the_jvm(spark, small):
    t = Tables(spark, small)
    for df in (analytics.top_movies(t.rating_docs, t.movie_docs), reports.user_sessions(t.rating_docs),
               reports.rolling_7day_movie_votes(t.rating_docs), lookups.current_ratings(t.rating_docs)):
        p = plan(df)
        assert "EvalPython" not in p and "ArrowEvalPython" not in p and "FlatMapGroupsInPandas" not in p


def test_users_by_country_prunes_partitions(spark, small):
    df = lookups.run_users_by_country(spark, small)
    p = plan(df)
    assert "PartitionFilters: [isnotnull(country" in p and "(country" in p

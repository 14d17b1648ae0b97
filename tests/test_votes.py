"""One-vote scores: any split of the arrivals, repeats, withdrawals and compaction give the same result."""

import datetime as dt

import pytest

from reelstats import schemas
from reelstats.plans import votes
from tests.oracle import assert_same


def at(hour):
    return dt.datetime(2024, 1, 1, hour)


def scores(spark, root):
    return {r.movie_id: (r.votes, r.withdrawn, r.avg_rating) for r in votes.read_scores(spark, root).collect()}


def test_votes_are_replaced_withdrawn_and_never_counted_twice(spark, tmp_path):
    # Made-up ratings: (user, movie, rating, made, loaded).
    def fold(*rows):
        votes.fold_votes(spark.createDataFrame(rows, schemas.RATING_DOCS), root)
        return scores(spark, root)

    root = str(tmp_path / "scores")
    first = (1, 7, 4.0, at(5), at(5)), (2, 7, 2.0, at(5), at(5)), (3, None, 1.0, at(5), at(5)), (3, 7, 1.0, None, at(5))
    assert fold(*first) == {7: (2, 0, 3.0)}
    assert fold(*first) == {7: (2, 0, 3.0)}
    assert fold((1, 7, 5.0, at(6), at(6)), (2, 7, 5.0, at(4), at(6))) == {7: (2, 0, 3.5)}
    assert fold((1, 7, None, at(7), at(7)), (1, 8, None, at(7), at(7))) == {7: (1, 1, 2.0), 8: (0, 1, None)}
    votes.compact(spark, root)
    assert scores(spark, root) == {7: (1, 1, 2.0), 8: (0, 1, None)}
    assert fold((1, 7, 0.5, at(8), at(8))) == {7: (2, 0, 1.25), 8: (0, 1, None)}


@pytest.mark.parametrize("runs", [1, 5])
def test_equals_one_computation_over_the_whole_table(spark, odd, runs):
    assert_same(votes.run_one_vote_scores(spark, odd, runs), votes.ONE_VOTE_SCORES_SQL, odd)

"""Movie scores with one vote per user, kept up to date as ratings arrive.

A user's vote on a movie is the latest of their ratings; a later one takes it back,
and one without a value withdraws it. Two collections are published together after
every batch: the votes that won so far, and how the numbers of votes changed per movie
and rating value. A batch adds rows to both and rewrites neither, so its cost follows
the batch and the votes it meets. Whole numbers are kept, not means, so votes can be
taken back without a trace.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats import schemas
from reelstats.plans.incremental import arrival_cutoffs, arrivals
from reelstats.session import cut_lineage, work_path
from reelstats.sources import published
from reelstats.sources.tables import Tables

VOTES = "user_id bigint, movie_id bigint, vote struct<ts:timestamp_ntz,loaded_at:timestamp_ntz,rating:double>"
CHANGES = "movie_id bigint, rating double, n bigint"


def winning_votes(rows: DataFrame) -> DataFrame:
    """The vote per user and movie: latest ts, then latest load, then higher rating (null lowest)."""
    return rows.groupBy("user_id", "movie_id").agg(F.max("vote").alias("vote"))


def fold_votes(ratings: DataFrame, root: str, delivery: str | None = None) -> int:
    """Bring the stored scores up to date with a batch of ratings; returns the store's version.

    Only votes that the batch changes are added. Sending rows again changes nothing,
    whether or not they come as the same ``delivery``.
    """
    spark = ratings.sparkSession
    batch = winning_votes(ratings.filter(F.col("movie_id").isNotNull() & F.col("ts").isNotNull())
                          .select("user_id", "movie_id", F.struct("ts", "loaded_at", "rating").alias("vote")))
    stored = published.read_collection(spark, root, "votes", VOTES)
    met = winning_votes(stored.join(batch.select("user_id", "movie_id"), ["user_id", "movie_id"], "left_semi"))
    changed = cut_lineage(batch.join(met.withColumnRenamed("vote", "old"), ["user_id", "movie_id"], "left")
                          .filter(F.col("old").isNull() | (F.col("vote") > F.col("old"))))
    moves = F.array(F.struct(F.col("vote.rating").alias("rating"), F.lit(1).cast("bigint").alias("n")),
                    F.struct(F.col("old.rating").alias("rating"), F.when(F.col("old").isNull(), 0).otherwise(-1).cast("bigint").alias("n")))
    changes = (changed.select("movie_id", F.inline(moves)).groupBy("movie_id", "rating").agg(F.sum("n").alias("n"))
               .filter(F.col("n") != 0))
    return published.publish(root, {"votes": changed.drop("old"), "changes": changes}, delivery, append=True)


def compact(spark: SparkSession, root: str) -> int:
    """Publish the same scores with one row per vote and per movie and rating value, to keep later batches fast."""
    votes = winning_votes(published.read_collection(spark, root, "votes", VOTES))
    changes = (published.read_collection(spark, root, "changes", CHANGES).groupBy("movie_id", "rating")
               .agg(F.sum("n").alias("n")).filter(F.col("n") != 0))
    return published.publish(root, {"votes": votes, "changes": changes})


def read_scores(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """``movie_id, votes, withdrawn, avg_rating`` of the newest version, or of an earlier one."""
    changes = published.read_collection(spark, root, "changes", CHANGES, version)
    held = changes.groupBy("movie_id", "rating").agg(F.sum("n").alias("n")).filter(F.col("n") > 0)
    stands = F.col("rating").isNotNull()
    return held.groupBy("movie_id").agg(
        F.coalesce(F.sum(F.when(stands, F.col("n"))), F.lit(0)).alias("votes"),
        F.coalesce(F.sum(F.when(~stands, F.col("n"))), F.lit(0)).alias("withdrawn"),
        (F.sum(F.col("rating") * F.col("n")) / F.sum(F.when(stands, F.col("n")))).alias("avg_rating"))


def fold_arrivals(ratings: DataFrame, root: str, until: dt.datetime | None = None) -> None:
    """Fold in the ratings loaded since the last run; the load time reached is published with the scores."""
    reached = published.all_contents(ratings.sparkSession, root).agg(F.max("delivery")).first()[0]
    batch = arrivals(ratings, dt.datetime.fromisoformat(reached) if reached else None, until)
    through = batch.agg(F.max("loaded_at")).first()[0]
    if through is not None:
        fold_votes(batch, root, through.isoformat(timespec="microseconds"))


def run_one_vote_scores(spark: SparkSession, data_dir: str, runs: int = 4) -> DataFrame:
    """Scores after several runs split by arrival time."""
    ratings = Tables(spark, data_dir).rating_docs.select(*schemas.RATING_DOCS.fieldNames())
    root = work_path(spark, "one_vote_scores")
    for cutoff in arrival_cutoffs(ratings, runs) + [None]:
        fold_arrivals(ratings, root, cutoff)
    return read_scores(spark, root)


ONE_VOTE_SCORES_SQL = """
WITH v AS (SELECT movie_id, rating FROM rating_docs WHERE movie_id IS NOT NULL AND ts IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
                                      ORDER BY ts DESC, loaded_at DESC, rating DESC NULLS LAST) = 1)
SELECT movie_id, count(rating) AS votes, count(*) - count(rating) AS withdrawn, avg(rating) AS avg_rating
FROM v GROUP BY movie_id"""

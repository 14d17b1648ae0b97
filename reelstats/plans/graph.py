"""Connected groups of users linked through movies they both rated.

Every rater of a movie is linked with the movie's smallest rater, which
connects the same users as all pairs would with one link each. Both steps are
over distinct (user, movie) edges, so a movie rated by a tenth of all users is
reduced map side. The links are then followed by alternating star steps, whose
rounds grow with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.components import connected_components
from reelstats.plans.similarity import rated_pairs
from reelstats.session import cut_lineage
from reelstats.sources.tables import Tables


def co_rating_components(ratings: DataFrame) -> DataFrame:
    edges = cut_lineage(rated_pairs(ratings).select("user_id", "movie_id"))
    smallest = edges.groupBy("movie_id").agg(F.min("user_id").alias("b"))
    groups = connected_components(edges.join(smallest, "movie_id").select(F.col("user_id").alias("a"), "b"))
    users = ratings.select(F.col("user_id").alias("node")).distinct()
    labels = users.join(groups, "node", "left").select(
        F.col("node").alias("user_id"), F.coalesce("component", "node").alias("component"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("users_in_component"))
    return labels.join(sizes, "component").select("user_id", "component", "users_in_component")


def run_co_rating_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return co_rating_components(Tables(spark, data_dir).rating_docs)

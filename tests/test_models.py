"""Learned and iterative jobs checked by their stated properties."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstats.plans import graph
from reelstats.sources.tables import Tables


def test_components_equal_union_find(spark, odd):
    t = Tables(spark, odd)
    got = {r.user_id: (r.component, r.users_in_component) for r in graph.co_rating_components(t.rating_docs).collect()}
    edges = t.rating_docs.filter(F.col("movie_id").isNotNull()).select("user_id", "movie_id").distinct().collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, m in edges:
        parent[find(("u", u))] = find(("m", m))
    groups = {}
    for (u,) in t.rating_docs.select("user_id").distinct().collect():
        groups.setdefault(find(("u", u)), []).append(u)
    assert got == {u: (min(g), len(g)) for g in groups.values() for u in g}


def test_components_on_a_made_up_graph(spark):
    # Made-up edges: users 1-2 share movie 10, 2-3 share 11, 4 alone, 5 only a null movie.
    rows = [(1, 10), (2, 10), (2, 11), (3, 11), (4, 12), (5, None)]
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint")
    got = {r.user_id: (r.component, r.users_in_component) for r in graph.co_rating_components(df).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1)}


def test_components_follow_long_chains(spark):
    # User i and user i + 1 share movie i, so all users hang together in one line.
    rows = [(user, movie, 3.0) for movie in range(300) for user in (movie, movie + 1)]
    ratings = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double")
    got = {r.user_id: r.component for r in graph.co_rating_components(ratings).collect()}
    assert set(got) == set(range(301)) and set(got.values()) == {0}

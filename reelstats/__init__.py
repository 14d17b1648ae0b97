"""reelstats: movie-ratings analytics on Spark.

The package prepares raw movie, rating and user files, loads them as document
collections and relational tables, and answers analytical questions about the
ratings: best-rated and trending movies, user histories, per-movie statistics,
activity series, data-quality reports, similarity and recommendation models,
and continuously maintained streaming versions of the main aggregates.

Every operator is a function from DataFrames to DataFrames built from Spark's
own expressions, so Catalyst plans, prunes and pushes down the whole query.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

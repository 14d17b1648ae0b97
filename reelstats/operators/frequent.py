"""Frequent items: the most frequent values of a column, from summaries of fixed size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Summaries merged by one task before the last step merges what those tasks give.
MERGED_AT_ONCE = 64
# Values that a summary keeps count of; Spark takes no more than a million.
TRACKED = 10_000


def error_share(tracked: int) -> float:
    """How far a summary's counts can be off, as a share of all rows.

    The summary's table has a power of two places, a quarter of which stay free, and
    its counts exceed the true ones by at most 3.5 rows in so many as it has places.
    """
    return 3.5 / (1 << max(3, (-(-tracked * 4 // 3) - 1).bit_length()))


def frequent_items(rows: DataFrame, column: str, k: int, tracked: int = TRACKED) -> DataFrame:
    """The ``k`` most frequent non-null values: ``item, n_est, total`` (all rows counted).

    ``n_est`` is never below the true count and above it by at most ``error_share`` of
    the total. Values that make up over twice that share are always found. Each task
    keeps one summary and sends nothing else, so the shuffle does not grow with the
    number of different values; with at most ``tracked`` of them all counts are exact.
    """
    known = rows.filter(F.col(column).isNotNull()).select(F.col(column).alias("item"))
    merged = (known.groupBy(F.pmod(F.spark_partition_id(), F.lit(MERGED_AT_ONCE)).alias("part"))
              .agg(F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k_accumulate(item, {tracked})").alias("summary")))
    # Grouped by a constant, as there is no summary to merge where there is no row.
    return (merged.groupBy(F.lit(1))
            .agg(F.sum("n").alias("total"), F.expr(f"approx_top_k_combine(summary, {tracked})").alias("summary"))
            .select("total", F.expr(f"inline(approx_top_k_estimate(summary, {k}))"))
            .select("item", F.col("count").alias("n_est"), "total"))

"""Reading the collections and raw files stored as Parquet tables.

A data folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``.
Every read passes a declared schema, so nothing is inferred and column pruning
and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats import schemas

TABLE_SCHEMAS = {
    "movie_rows": schemas.RAW_MOVIES,
    "rating_rows": schemas.RAW_RATINGS,
    "user_rows": schemas.RAW_USERS,
    "movie_docs": schemas.MOVIES,
    "user_docs": schemas.USERS,
    "rating_docs": schemas.RATING_DOCS,
    "timing_runs": schemas.TIMING_RUNS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder, read with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_in_file_order(spark: SparkSession, data_dir: str, name: str, order_col: str = "file_order") -> DataFrame:
    """A table with a column recording each row's position in its files.

    The position is (file path, row index within the file) taken from the
    Parquet scan's metadata, so "last row in file order" stays exact after
    any shuffle.
    """
    df = read_table(spark, data_dir, name)
    return df.withColumn(order_col, F.struct(F.col("_metadata.file_path").alias("file"),
                                             F.col("_metadata.row_index").alias("row")))


class Tables:
    """Lazy accessors for the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)

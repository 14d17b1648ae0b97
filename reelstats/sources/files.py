"""CSV files, document collections, Parquet datasets and relational tables.

The CSV options fix Spark defaults that would change data: quotes are escaped
by doubling, values are never trimmed, and an empty string is written as an
empty field. Documents are JSON lines offline; any Spark data source with the
same options (for example a document-store connector) can be named instead.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_READ_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "inferSchema": "false",
                    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                    "multiLine": "true", "encoding": "UTF-8", "mode": "PERMISSIVE"}
CSV_WRITE_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "ignoreLeadingWhiteSpace": "false",
                     "ignoreTrailingWhiteSpace": "false", "emptyValue": "", "nullValue": "",
                     "encoding": "UTF-8"}


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def csv_scan(spark: SparkSession, path: str, header: dict[str, str], missing_ok: bool = False,
             multi_line: bool = True) -> DataFrame:
    """A CSV file with a header, every column read as text and bound by name.

    ``header`` maps file header names to output column names. A missing file
    is an error unless ``missing_ok``, which returns an empty table. A header
    name absent from the file gives a null column. Only without ``multi_line``, for
    files whose fields hold no line breaks, can several tasks share a large file.
    """
    out = T.StructType([T.StructField(c, T.StringType()) for c in header.values()])
    if not path_exists(spark, path):
        if missing_ok:
            return spark.createDataFrame([], out)
        raise FileNotFoundError(path)
    return _by_name(spark.read.options(**CSV_READ_OPTIONS | {"multiLine": str(multi_line).lower()}).csv(path), header)


def _by_name(raw: DataFrame, header: dict[str, str]) -> DataFrame:
    present = set(raw.columns)
    return raw.select([(F.col(f"`{src}`") if src in present else F.lit(None).cast("string")).alias(dst)
                       for src, dst in header.items()])


def csv_scan_files(spark: SparkSession, paths: list[str], header: dict[str, str],
                   options: dict[str, str] | None = None) -> DataFrame:
    """CSV files that may each have their columns in another order, every one bound by its own header.

    Files with the same first line are read together.
    """
    rows = spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType()) for c in header.values()]))
    if not paths:
        return rows
    place = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    lines = spark.read.text(paths).select("value", F.col("_metadata.file_path").alias("file"), place.alias("place"))
    alike = (lines.groupBy("file").agg(F.min_by("value", "place").alias("first"))
             .groupBy("first").agg(F.collect_list("file").alias("files")))
    for group in alike.collect():
        raw = spark.read.options(**CSV_READ_OPTIONS | (options or {})).csv([unquote(f) for f in group["files"]])
        rows = rows.unionByName(_by_name(raw, header))
    return rows


def csv_sink(df: DataFrame, path: str, header: dict[str, str] | None = None) -> None:
    """Overwrite a CSV folder with a header row; null becomes an empty field.

    ``header`` maps column names to header names, in file order.
    """
    if header:
        df = df.select([F.col(c).alias(h) for c, h in header.items()])
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def parquet_sink(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite a Parquet dataset."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def document_scan(spark: SparkSession, schema: T.StructType, path: str | None = None,
                  fmt: str = "json", options: dict[str, str] | None = None) -> DataFrame:
    """A document collection read with a declared schema (nested fields allowed)."""
    reader = spark.read.format(fmt).schema(schema).options(**(options or {}))
    return reader.load(path) if path else reader.load()


def _document_writer(df: DataFrame, fmt: str, options: dict[str, str] | None):
    opts = dict(options or {})
    if fmt == "json":
        opts.setdefault("ignoreNullFields", "false")
    return df.write.format(fmt).options(**opts)


def document_append(df: DataFrame, path: str | None = None, fmt: str = "json",
                    options: dict[str, str] | None = None) -> None:
    """Append documents to a collection; empty input writes no documents."""
    w = _document_writer(df, fmt, options).mode("append")
    w.save(path) if path else w.save()


def document_overwrite(df: DataFrame, path: str | None = None, fmt: str = "json",
                       options: dict[str, str] | None = None) -> None:
    """Replace a collection with the rows of ``df``."""
    w = _document_writer(df, fmt, options).mode("overwrite")
    w.save(path) if path else w.save()


# Rows per file of a clustered copy, some hundred megabytes.
ROWS_PER_FILE = 4_000_000


def _file_count(rows: DataFrame, rows_per_file: int) -> int:
    return max(1, -(-rows.count() // rows_per_file))


def clustered_write(ratings: DataFrame, key: str, path: str, partitions: int | None = None) -> None:
    """Write ratings laid out for access by ``key``, newest ``ts`` first.

    Range partitioning on (key, ts) spreads a hot key over several files, so
    one movie holding a tenth of all rows does not become one giant task;
    within each file rows are sorted by key, then newest time first. Readers
    filtering on the key skip files through Parquet min/max statistics.
    """
    n = partitions or _file_count(ratings, ROWS_PER_FILE)
    laid_out = (ratings.repartitionByRange(n, F.col(key).asc_nulls_last(), F.col("ts").desc_nulls_last())
                .sortWithinPartitions(F.col(key).asc_nulls_last(), F.col("ts").desc_nulls_last()))
    laid_out.write.mode("overwrite").parquet(path)


def _rank_bits(rows: DataFrame, key: str, bits: int) -> tuple[DataFrame, str]:
    """Adds the place of ``key`` among 2 ** bits parts that hold equally many rows."""
    parts = 1 << bits
    cuts = rows.stat.approxQuantile(key, [i / parts for i in range(1, parts)], 1 / (4 * parts))
    splits = [float("-inf"), *sorted(set(cuts)), float("inf")]
    place = f"{key}__place"
    return Bucketizer(splits=splits, inputCol=key, outputCol=place, handleInvalid="keep").transform(rows), place


def interleaved_write(rows: DataFrame, keys: tuple[str, str], path: str, rows_per_file: int = ROWS_PER_FILE,
                      bits: int = 8) -> None:
    """Write one copy that serves look-ups by either of two numeric keys.

    Rows follow a curve that takes turns between the bits of both keys' places, so
    every file holds a narrow range of each key, and a look-up by one of them skips
    most files through their min/max statistics. Places come from quantiles, so the
    curve stays even when a few keys hold many rows, and a key that outgrows a file is
    cut by the other key.
    """
    placed, (a, b) = rows, keys
    placed, first = _rank_bits(placed, a, bits)
    placed, second = _rank_bits(placed, b, bits)
    curve = F.lit(0).cast("bigint")
    for i in range(bits + 1):
        for turn, place in enumerate((first, second)):
            bit = F.shiftright(F.col(place).cast("bigint"), i).bitwiseAND(F.lit(1))
            curve = curve.bitwiseOR(F.shiftleft(bit, 2 * i + turn))
    order = [F.col("__curve"), F.col(a).asc_nulls_last(), F.col(b).asc_nulls_last()]
    (placed.withColumn("__curve", curve).repartitionByRange(_file_count(rows, rows_per_file), *order)
     .sortWithinPartitions(*order).select(rows.columns).write.mode("overwrite").parquet(path))

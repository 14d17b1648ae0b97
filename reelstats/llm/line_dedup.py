"""Removing lines that several documents share, with a reversible index.

A line's key is the line stripped of ASCII white space and lower-cased in A-Z.
Keys of at least ``MIN_LINE`` characters found in two documents or more lose
their lines everywhere but in the document with the smallest id.

The index has two parts, both dealt over shards by key. The exact reference
table has a row per key and document. Each inserted batch has cuckoo filters that
hold a 16-bit mark for every key of the batch and tell in constant memory whether
a key may be known. A new batch asks the earlier filters first; only keys that may
be known are looked up in the exact table. References name their batch, so
deleting documents takes marks out of the right filter and undoes the documents'
effect on all others.

Defined cases: a null or empty text is one empty line. Rows without a doc_id
hold no references and keep all their lines. Rows that repeat a doc_id are one
document.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.session import cut_lineage
from reelstats.sources.tables import table_path

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_LINE = 10
SLOTS = 4
KICKS = 500
SHARD_KEYS = 500_000
# A key with more than this share of all entries is frequent; there are at most 1 / FREQUENT of them.
FREQUENT = 0.001


def line_key(line: bytes) -> bytes | None:
    """128-bit hash of a line's key, or None when it is too short to count."""
    # On bytes, strip and lower touch ASCII characters alone.
    key = line.strip().lower()
    if len(key) < MIN_LINE or len(key) < 4 * MIN_LINE and len(key.decode("utf-8", "replace")) < MIN_LINE:
        return None
    return xxhash.xxh3_128_digest(key)


def text_lines(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").split(b"\n")


class CuckooFilter:
    """A set of 64-bit keys that may err towards "known", with deletion.

    Each key has a 16-bit mark that lies in one of two buckets of four slots;
    either bucket is found from the other and the mark. Keys are inserted in
    rounds of whole arrays; a mark that finds no room pushes another one out.
    """

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def for_keys(cls, n: int) -> "CuckooFilter":
        return cls(np.zeros((1 << max(1, int(np.ceil(np.log2(max(n, 1) / SLOTS / 0.7)))), SLOTS), dtype=np.uint16))

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        marks = (keys >> np.uint64(48)).astype(np.uint16)
        marks[marks == 0] = 1
        return marks, (keys & np.uint64(len(self.table) - 1)).astype(np.int64)

    def _other(self, marks: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return buckets ^ (marks.astype(np.int64) * 0x5BD1E995 & len(self.table) - 1)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        marks, first = self._places(keys)
        return ((self.table[first] == marks[:, None]).any(axis=1)
                | (self.table[self._other(marks, first)] == marks[:, None]).any(axis=1))

    def insert(self, keys: np.ndarray) -> None:
        """Adds keys, each with a mark of its own; a filter made for their number has room for them."""
        marks, buckets = self._places(keys)
        random = np.random.default_rng(len(keys))
        for _ in range(KICKS):
            for _ in range(2):
                for slot in range(SLOTS):
                    free = np.flatnonzero(self.table[buckets, slot] == 0)
                    _, one = np.unique(buckets[free], return_index=True)
                    placed = free[one]
                    self.table[buckets[placed], slot] = marks[placed]
                    marks, buckets = np.delete(marks, placed), np.delete(buckets, placed)
                buckets = self._other(marks, buckets)
            if not len(marks):
                return
            _, one = np.unique(buckets, return_index=True)
            slot = random.integers(0, SLOTS, len(one))
            pushed = self.table[buckets[one], slot]
            self.table[buckets[one], slot] = marks[one]
            marks[one] = pushed
            buckets[one] = self._other(pushed, buckets[one])
        raise RuntimeError("the filter is too small for its keys")

    def remove(self, keys: np.ndarray) -> None:
        """Takes out one mark for each key; only keys that were inserted may be removed."""
        marks, first = self._places(keys)
        for mark, a, b in zip(marks, first, self._other(marks, first)):
            for bucket in (a, b):
                held = np.flatnonzero(self.table[bucket] == mark)
                if len(held):
                    self.table[bucket, held[0]] = 0
                    break


def _numbers(keys: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(keys), dtype="<u8")[::2].copy() if len(keys) else np.zeros(0, dtype=np.uint64)


@dataclass
class LineIndex:
    """References ``shard, batch, key, doc_id`` and filters ``shard, batch, filter``."""

    references: DataFrame
    filters: DataFrame
    shards: int
    batches: int = 0

    @classmethod
    def empty(cls, docs: DataFrame, shards: int) -> "LineIndex":
        spark, kind = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
        return cls(spark.createDataFrame([], f"doc_id {kind}, key binary, shard int, batch int"),
                   spark.createDataFrame([], "shard int, batch int, filter binary"), shards)

    def insert(self, entries: DataFrame) -> tuple["LineIndex", DataFrame]:
        """The index with the entries of new documents, and the keys that they share with any document.

        Shared keys come as ``key, refs, keeper``: how many documents hold the
        key and the smallest doc_id among them.
        """
        shard = F.pmod(F.xxhash64("key"), F.lit(self.shards)).cast("int")
        # Counted before the shuffle, so a line found everywhere is one row per task.
        batch = entries.groupBy("key").agg(F.count(F.lit(1)).alias("refs"), F.min("doc_id").alias("keeper"))
        kind = entries.schema["doc_id"].dataType.simpleString()

        def probe(new: pd.DataFrame, old: pd.DataFrame) -> pd.DataFrame:
            keys = _numbers(new["key"])
            known = np.zeros(len(keys), dtype=bool)
            for blob in old["filter"]:
                known |= CuckooFilter(np.frombuffer(blob, dtype=np.uint16).reshape(-1, SLOTS)).contains(keys)
            # Keys that look known go in as well: the earlier filters may err.
            added = CuckooFilter.for_keys(len(keys))
            added.insert(keys)
            # Lines that one document alone holds need no exact look-up.
            out = new[known | (new["refs"].to_numpy() > 1)].assign(known=known[known | (new["refs"].to_numpy() > 1)])
            blob = pd.DataFrame({"shard": new["shard"][:1], "filter": [added.table.tobytes()] * len(new[:1])})
            return pd.concat([out.assign(filter=None), blob])[["shard", "key", "refs", "keeper", "known", "filter"]]

        probed = cut_lineage(batch.withColumn("shard", shard).groupBy("shard")
                             .cogroup(self.filters.groupBy("shard"))
                             .applyInPandas(probe, f"shard int, key binary, refs bigint, keeper {kind}, "
                                                   "known boolean, filter binary"))
        suspects = probed.filter(F.col("key").isNotNull())
        # Counted before the join, so a frequent line's references do not meet in one task.
        earlier = (self.references.groupBy("key").agg(F.count(F.lit(1)).alias("refs"), F.min("doc_id").alias("keeper"))
                   .join(suspects.filter("known").select("key"), "key"))
        shared = (suspects.select("key", "refs", "keeper").unionByName(earlier)
                  .groupBy("key").agg(F.sum("refs").alias("refs"), F.min("keeper").alias("keeper"))
                  .filter(F.col("refs") > 1))
        number = F.lit(self.batches).alias("batch")
        filters = probed.filter(F.col("filter").isNotNull()).select("shard", number, "filter")
        index = LineIndex(self.references.unionByName(entries.select("*", shard.alias("shard"), number)),
                          self.filters.unionByName(filters), self.shards, self.batches + 1)
        return index, shared

    def delete(self, doc_ids: DataFrame) -> "LineIndex":
        """The index as if the documents had never been inserted."""
        kept = cut_lineage(self.references.join(doc_ids.select("doc_id").distinct(), "doc_id", "left_anti"))
        gone = (self.references.select("shard", "batch", "key").distinct()
                .join(kept.select("batch", "key").distinct(), ["batch", "key"], "left_anti"))

        def forget(keys: pd.DataFrame, old: pd.DataFrame) -> pd.DataFrame:
            out = []
            for blob in old["filter"]:
                held = CuckooFilter(np.frombuffer(blob, dtype=np.uint16).reshape(-1, SLOTS).copy())
                held.remove(_numbers(keys["key"]))
                out.append(held.table.tobytes())
            return old[["shard", "batch"]].assign(filter=out)

        filters = cut_lineage(gone.groupBy("shard", "batch").cogroup(self.filters.groupBy("shard", "batch"))
                              .applyInPandas(forget, "shard int, batch int, filter binary"))
        return LineIndex(kept.select(self.references.columns), filters, self.shards, self.batches)


def line_entries(docs: DataFrame) -> DataFrame:
    """``doc_id, key``: each line key that counts, once per document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [list({line_key(line) for line in text_lines(t.as_py())} - {None}) for t in batch.column(1)]
            owner = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner)), pa.array([k for ks in keys for k in ks], type=pa.binary())],
                names=["doc_id", "key"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    known = docs.filter(F.col("doc_id").isNotNull()).select("doc_id", "text")
    return known.mapInArrow(run, f"doc_id {kind}, key binary")


def mark_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with ``dropped_keys``: the keys whose lines another document keeps."""
    entries = cut_lineage(line_entries(docs))
    n = entries.count()
    index = LineIndex.empty(docs, max(1, -(-n // SHARD_KEYS)))
    # Two batches, so that the filters spare the second one most exact look-ups.
    first = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    index, early = index.insert(entries.filter(first))
    _, late = index.insert(entries.filter(~first))
    # The second batch counts the references of both for the keys that it holds.
    shared = cut_lineage(early.unionByName(late).groupBy("key")
                         .agg(F.max("refs").alias("refs"), F.min("keeper").alias("keeper")))
    # Entries of frequent keys stay where they are; only the others are dealt by key.
    frequent = F.broadcast(shared.filter(F.col("refs") > FREQUENT * n).select("key", F.col("keeper").alias("frequent")))
    marked = entries.join(frequent, "key", "left")
    held = (marked.filter(F.col("frequent").isNotNull()).withColumnRenamed("frequent", "keeper")
            .unionByName(marked.filter(F.col("frequent").isNull()).drop("frequent").join(shared.drop("refs"), "key")))
    dropped = (held.filter(F.col("doc_id") != F.col("keeper"))
               .groupBy("doc_id").agg(F.collect_set("key").alias("dropped_keys")))
    return docs.join(dropped.hint("shuffle_hash"), "doc_id", "left")


def kept_lines(text: str | None, dropped: list | None) -> list[bytes]:
    lines = text_lines(text)
    if dropped is None or not len(dropped):
        return lines
    gone = set(dropped)
    return [line for line in lines if line_key(line) not in gone]


def line_report(docs: DataFrame) -> DataFrame:
    """Lines before dropping, lines dropped and the SHA-256 of the remaining text, per document."""
    def run(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in frames:
            rows = []
            for text, dropped in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                n, kept = len(text_lines(text)), kept_lines(text, dropped)
                rows.append((n, n - len(kept), hashlib.sha256(b"\n".join(kept)).hexdigest()))
            n_lines, n_dropped, digest = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()),
                 pa.array(digest, pa.string())], names=["doc_id", "n_lines", "n_dropped", "kept_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (mark_repeated_lines(docs.select("doc_id", "text")).select("doc_id", "text", "dropped_keys")
            .mapInArrow(run, f"doc_id {kind}, n_lines bigint, n_dropped bigint, kept_sha256 string"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents without the lines that another document keeps; a null text stays null.

    All columns stay, whatever their names.
    """
    names = docs.columns

    def run(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in frames:
            row, dropped = batch.columns
            texts = [t if t is None or not d else b"\n".join(kept_lines(t, d)).decode("utf-8")
                     for t, d in zip(row.field("text").to_pylist(), dropped.to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.string()) if c == "text" else row.field(c) for c in names], names=names)

    # The columns travel in a struct, where no name can clash with the working ones.
    row = F.struct(*[F.col("`" + c.replace("`", "``") + "`") for c in names])
    marked = mark_repeated_lines(docs.select("doc_id", "text", row.alias("row")))
    return marked.select("row", "dropped_keys").mapInArrow(run, docs.schema)


def run_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_report(spark.read.parquet(table_path(data_dir, "documents")))

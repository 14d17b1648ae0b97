"""Removing long byte strings that occur more than once in a corpus.

Every byte covered by a ``LENGTH``-byte string that also starts anywhere else
(in another document or the same one) is removed.

Repeated strings are found from Burrows-Wheeler transforms of shards that are
merged by interleave refinement: starting from all suffixes in shard order, each
round moves them by the block of text before them, so after n rounds they are
ordered by their first n blocks. Where two neighbours first part gives their
common prefix; those that never part in LENGTH bytes are a repeated interval.
No suffix is sorted again, and only transforms and shard numbers are read.

So that no transform outgrows a task, text is first routed by content. In every
LENGTH-byte string the substring with the smallest hash is its anchor; equal
strings have equal anchors, and neighbouring strings mostly share one. The
strings of one anchor form a segment. Segments are counted before any text
moves, so copies travel once. Only anchors found in different segments are
worth a transform: where all segments are equal, every string is repeated. An
anchor with more than CROWD different segments is compared by the hashes of its
strings instead, which spread over all tasks.

Defined cases: null and empty texts have no bytes. Each row counts as a
document of its own, also when it repeats an id or another row.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.session import work_path
from reelstats.sources.tables import table_path

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LENGTH = 200
BLOCK = 100
ANCHOR = 32
SPAN = LENGTH - ANCHOR + 1
PART = 1 << 22
SHARD_BYTES = 1 << 19
TASK_BYTES = 1 << 21
# Segments of one anchor that a task can merge; most have less than twice LENGTH bytes.
CROWD = TASK_BYTES // (2 * LENGTH)
M1, M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * M1
    return h ^ (h >> np.uint64(29))


def _hashes(data: bytes, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes, eight or more, from every position on.

    Two hashes of neighbouring or overlapping bytes make the hash of both.
    """
    h = np.ndarray((max(len(data) - 7, 0),), dtype="<u8", buffer=data + bytes(8), strides=(1,))
    span = 8
    while span < size:
        step = min(span, size - span)
        h = _mix(h[:len(h) - step] * M2 + h[step:])
        span += step
    return h


def _minima(values: np.ndarray, span: int) -> np.ndarray:
    """Minimum of every ``span`` neighbours, from running minima within blocks of that size."""
    n = len(values)
    padded = np.full(-(-n // span) * span, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, span)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:n - span + 1], forward[span - 1:n])


def text_segments(data: bytes) -> Iterator[list[np.ndarray]]:
    """``anchor, segment, start, windows``: runs of string starts with one anchor.

    ``segment`` is the hash of the text that the run's strings cover.
    """
    low = np.uint64((1 << 24) - 1)
    for part in range(0, max(0, len(data) - LENGTH + 1), PART):
        text = data[part:part + PART + LENGTH - 1]
        hashes = _hashes(text, ANCHOR)
        # The position in the low bits lets the first of equal hashes win.
        least = _minima((hashes & ~low) | np.arange(len(hashes), dtype=np.uint64), SPAN)
        cuts = np.flatnonzero(least[1:] != least[:-1]) + 1
        starts, ends = np.r_[0, cuts], np.r_[cuts, len(least)]
        anchors = hashes[(least[starts] & low).astype(np.int64)].view(np.int64)
        digest = xxhash.xxh3_64_intdigest
        segments = [digest(text[a:b]) for a, b in zip(starts.tolist(), (ends + (LENGTH - 1)).tolist())]
        yield [anchors, np.array(segments, dtype=np.uint64).view(np.int64), part + starts, ends - starts]


def _stable_order(ranks: np.ndarray) -> np.ndarray:
    """Stable order of numbers below 2**32, by their two halves; 16-bit keys are counted, not compared."""
    halves = np.ascontiguousarray(ranks, dtype="<u4").view("<u2")
    low = np.argsort(halves[::2], kind="stable")
    high = halves[1::2][low]
    return low[np.argsort(high, kind="stable")] if high.any() else low


def shard_transform(blocks: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The transform of one shard: symbols, and the text and offset of each rotation in sorted order.

    ``blocks`` numbers the BLOCK bytes that start at each byte of the shard's
    texts. Rotations are ordered by their first LENGTH bytes; the symbol of a
    rotation is the block before it.
    """
    owner = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    first = np.repeat((np.cumsum(sizes) - sizes).astype(np.int32), sizes)
    offset, size = np.arange(len(owner), dtype=np.int32) - first, sizes.astype(np.int32)[owner]
    rank, order, step = blocks, _stable_order(blocks), BLOCK
    while step < LENGTH:
        after = rank[first + (offset + step) % size]
        order = _stable_order(after)
        order = order[_stable_order(rank[order])]
        parted = (rank[order][1:] != rank[order][:-1]) | (after[order][1:] != after[order][:-1])
        rank = np.empty_like(rank)
        rank[order[0]] = 0
        rank[order[1:]] = np.cumsum(parted, dtype=rank.dtype)
        step *= 2
    before = first[order] + (offset[order] - BLOCK) % size[order]
    return blocks[before], owner[order], offset[order]


def merge_transforms(symbols: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Interleaves shard transforms: the shard of each merged rotation, and its interval.

    Rotations in one interval agree in their first LENGTH bytes. The k-th
    rotation of a shard in the merged order is the k-th of its own order.
    """
    shard = np.repeat(np.arange(len(symbols), dtype=np.uint16), [len(s) for s in symbols])
    interval = np.zeros(len(shard), dtype=np.uint32)
    merged = np.concatenate(symbols)
    for _ in range(LENGTH // BLOCK):
        before = np.empty_like(merged)
        before[np.argsort(shard, kind="stable")] = merged
        moved = _stable_order(before)
        shard, before, interval = shard[moved], before[moved], interval[moved]
        parted = (before[1:] != before[:-1]) | (interval[1:] != interval[:-1])
        interval[0] = 0
        np.cumsum(parted, out=interval[1:])
    return shard, interval


def repeated_starts(texts: list[bytes], windows: np.ndarray, copies: np.ndarray) -> list[np.ndarray]:
    """Per text, which of its first ``windows`` strings occur twice or more, copies counted.

    Every text is at least BLOCK bytes long.
    """
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    # Each text is followed by its own beginning, since rotations run on there.
    padded = _hashes(b"".join([t + t[:BLOCK - 1] for t in texts]) + bytes(BLOCK), BLOCK)
    text_of = np.repeat(np.arange(len(texts)), sizes)
    _, blocks = np.unique(padded[np.arange(len(text_of)) + text_of * (BLOCK - 1)], return_inverse=True)
    blocks = blocks.astype(np.uint32)
    ends = np.cumsum(sizes)
    cuts = [0, *(np.flatnonzero(np.diff(ends // SHARD_BYTES)) + 1).tolist(), len(texts)]
    at = np.r_[0, ends]
    parts = [(a, *shard_transform(blocks[at[a]:at[b]], sizes[a:b])) for a, b in zip(cuts, cuts[1:])]
    shard, interval = merge_transforms([p[1] for p in parts])
    owner = np.concatenate([a + p for a, _, p, _ in parts])
    offset = np.concatenate([p[3] for p in parts])
    interval = interval[np.argsort(shard, kind="stable")]
    counted = offset < windows[owner]
    owner, offset, interval = owner[counted], offset[counted], interval[counted]
    base = np.cumsum(windows) - windows
    flags = np.zeros(int(windows.sum()), dtype=bool)
    flags[base[owner] + offset] = np.bincount(interval, weights=copies[owner])[interval] > 1
    return np.split(flags, base[1:])


def _runs(flags: np.ndarray) -> list[int]:
    """Starts and ends of the runs of true flags, flattened."""
    return np.flatnonzero(np.diff(np.r_[False, flags, False].astype(np.int8))).tolist()


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def find_repeats(docs: DataFrame) -> DataFrame:
    """``row_key, spans``: for documents with ``row_key`` and ``text``, where repeated strings start.

    ``spans`` lists structs of a segment's start and the runs of repeated
    starts within it.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["row_key", "anchor", "segment", "start", "windows"]
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for columns in text_segments((text.as_py() or "").encode("utf-8", "replace")):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(columns[0]), key)), *map(pa.array, columns)], names=names)

    schema = "row_key bigint, anchor bigint, segment bigint, start bigint, windows bigint"
    places = _stored(docs.select("row_key", "text").mapInArrow(cut, schema), "segments")
    distinct = places.groupBy("anchor", "segment").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("row_key", "start", "windows")).alias("at"))
    anchors = distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.sum("copies").alias("total"))
    repeated = _stored(distinct.join(anchors.filter(F.col("total") > 1), "anchor"), "anchors")

    # One kind of segment: all its strings are repeated.
    whole = repeated.filter(F.col("kinds") == 1).select(
        "anchor", "segment", F.array(F.lit(0).cast("bigint"), "at.windows").alias("runs"))
    mixed = (repeated.filter(F.col("kinds") > 1)
             .groupBy(F.col("at.row_key").alias("row_key"))
             .agg(F.collect_list(F.struct("anchor", "segment", "copies", "at.start", "at.windows",
                                          (F.col("kinds") > CROWD).alias("crowded"))).alias("wanted")))
    texts = docs.select("row_key", "text").join(mixed.hint("shuffle_hash"), "row_key")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["anchor", "segment", "copies", "windows", "crowded", "bytes"]
        for batch in batches:
            for text, wanted in zip(batch.column(1), batch.column(2)):
                data = text.as_py().encode("utf-8", "replace")
                rows = [(w["anchor"], w["segment"], w["copies"], w["windows"], w["crowded"],
                         data[w["start"]:w["start"] + w["windows"] + LENGTH - 1]) for w in wanted.as_py()]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=names)

    segments = _stored(texts.mapInArrow(
        extract, "anchor bigint, segment bigint, copies bigint, windows bigint, crowded boolean, bytes binary")
        .dropDuplicates(["anchor", "segment"]), "segment_texts")
    compared = segments.filter(~F.col("crowded"))
    size = compared.agg(F.coalesce(F.sum(F.length("bytes")), F.lit(0))).first()[0]

    def transform(frame: pd.DataFrame) -> pd.DataFrame:
        flags = repeated_starts(list(frame["bytes"]), frame["windows"].to_numpy(), frame["copies"].to_numpy())
        return pd.DataFrame({"anchor": frame["anchor"], "segment": frame["segment"], "runs": [_runs(f) for f in flags]})

    merged = (compared.groupBy(F.pmod("anchor", F.lit(max(1, -(-size // TASK_BYTES)))).alias("task"))
              .applyInPandas(lambda frame: transform(frame), "anchor bigint, segment bigint, runs array<bigint>"))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, segment, copies, windows, data in zip(*[c.to_pylist() for c in batch.columns]):
                marks = [xxhash.xxh3_128_digest(data[i:i + LENGTH]) for i in range(windows)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([anchor] * windows), pa.array([segment] * windows), pa.array([copies] * windows),
                     pa.array(range(windows), pa.int64()), pa.array(marks, pa.binary())],
                    names=["anchor", "segment", "copies", "at", "mark"])

    strings = (segments.filter("crowded").select("anchor", "segment", "copies", "windows", "bytes")
               .mapInArrow(spell, "anchor bigint, segment bigint, copies bigint, at bigint, mark binary"))
    twice = strings.groupBy("mark").agg(F.sum("copies").alias("n")).filter(F.col("n") > 1)
    spread = (strings.join(twice, "mark").groupBy("anchor", "segment")
              .agg(F.flatten(F.sort_array(F.collect_list(F.array(F.col("at"), F.col("at") + 1)))).alias("runs")))
    runs = whole.unionByName(merged).unionByName(spread).filter(F.size("runs") > 0)
    return (places.join(runs, ["anchor", "segment"]).groupBy("row_key")
            .agg(F.collect_list(F.struct("start", "runs")).alias("spans")))


def removed_mask(n_bytes: int, spans: list | None) -> np.ndarray:
    """Which bytes some repeated string covers."""
    runs = np.array([r + span["start"] for span in spans or [] for r in span["runs"]], dtype=np.int64)
    steps = np.bincount(runs[::2], minlength=n_bytes + 1) - np.bincount(runs[1::2] + LENGTH - 1, minlength=n_bytes + 1)
    return np.cumsum(steps[:-1]) > 0


def repeat_report(docs: DataFrame) -> DataFrame:
    """Bytes, removed bytes, removed runs and the SHA-256 of what is left, per document."""
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    marked = keyed.join(find_repeats(keyed).hint("shuffle_hash"), "row_key", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1), batch.column(2)):
                data = (text.as_py() or "").encode("utf-8", "replace")
                gone = removed_mask(len(data), spans.as_py())
                kept = np.frombuffer(data, dtype=np.uint8)[~gone].tobytes() if gone.any() else data
                rows.append((len(data), len(data) - len(kept), len(_runs(gone)) // 2, hashlib.sha256(kept).hexdigest()))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, pa.int64()) for c in columns[:3]], pa.array(columns[3], pa.string())],
                names=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return marked.select("doc_id", "text", "spans").mapInArrow(
        run, f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")


def run_repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeat_report(spark.read.parquet(table_path(data_dir, "documents")))

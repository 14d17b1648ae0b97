"""SimHash fingerprints of whole texts and near-duplicate groups.

A text's fingerprint is the majority vote of its shingle hashes. Two
fingerprints are linked when they differ in at most ``max_distance`` bits, and
links are followed to groups.

Copies share a fingerprint, so only distinct fingerprints are compared. Those
are dealt out by blocks of bits: fingerprints within distance d agree in at
least one of d + 1 blocks, hence every linked pair meets in some cell. Inside a
cell the comparison is exact and tiled: fingerprints are sorted by population
count, tiles are compared with exclusive-or and bit counts, and tile pairs
whose population counts differ by more than the distance are skipped. A cell
that outgrows a task is cut into tile pairs that different tasks compare. Tasks
return spanning links only, never all pairs of a group.

Defined cases: null, empty and blank texts have fingerprint zero and are linked
like any other. Rows without a doc_id get a fingerprint and join the group of
equal texts, but do not name or link groups themselves.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.components import connected_components
from reelstats.session import cut_lineage
from reelstats.sources.tables import table_path

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Shingle hashes whose bits are counted at once.
VOTERS = 1 << 16
# Texts hashed together.
TEXTS = 256
SEED = 42
# The five constants of XXH64.
P1, P2, P3, P4, P5 = (np.uint64(p) for p in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))
TILE = 1024
CELL_ROWS = 16 * TILE
TASK_ROWS = 100_000


def majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One 64-bit vote per slice of ``hashes``: a bit is set when over half of the slice has it."""
    votes = np.zeros(len(offsets) - 1, dtype=np.uint64)
    for i, (start, end) in enumerate(zip(offsets[:-1], offsets[1:])):
        counts = np.zeros(64, dtype=np.int64)
        for at in range(start, end, VOTERS):
            part = hashes[at:min(at + VOTERS, end)]
            counts += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.uint32)
        votes[i] = np.packbits(2 * counts > end - start, bitorder="little").view("<u8")[0]
    return votes


def xxh64(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """XXH64 with seed 42 of many slices of ``data`` at once.

    Slices under 32 bytes, nearly all shingles, are hashed as arrays; the
    library hashes the rest. ``data`` ends in eight spare bytes.
    """
    def rotate(x: np.ndarray, by: int) -> np.ndarray:
        return (x << np.uint64(by)) | (x >> np.uint64(64 - by))

    size = ends - starts
    h = size.astype(np.uint64) + np.uint64(SEED) + P5
    n = len(data) - 7
    eight = np.ndarray((n,), dtype="<u8", buffer=data, strides=(1,))
    four = np.ndarray((n,), dtype="<u4", buffer=data, strides=(1,))
    one = np.frombuffer(data, dtype=np.uint8)
    for lane in range(3):
        i = np.flatnonzero(size >= 8 * (lane + 1))
        h[i] = rotate(h[i] ^ (rotate(eight[starts[i] + 8 * lane] * P2, 31) * P1), 27) * P1 + P4
    at = starts + (size & ~7)
    i = np.flatnonzero(size & 4)
    h[i] = rotate(h[i] ^ (four[at[i]].astype(np.uint64) * P1), 23) * P2 + P3
    at[i] += 4
    for k in range(3):
        i = np.flatnonzero((size & 3) > k)
        h[i] = rotate(h[i] ^ (one[at[i] + k].astype(np.uint64) * P5), 11) * P1
    h = (h ^ (h >> np.uint64(33))) * P2
    h = (h ^ (h >> np.uint64(29))) * P3
    h ^= h >> np.uint64(32)
    for i in np.flatnonzero(size >= 32).tolist():
        h[i] = xxhash.xxh64_intdigest(data[starts[i]:ends[i]], SEED)
    return h


def fingerprints(texts: list[str | None], shingle: int) -> np.ndarray:
    """The fingerprint of each text, hashed together."""
    # Bytes split and lower-case on ASCII alone, which is the definition used here.
    words = [(t or "").encode("utf-8", "replace").lower().split() for t in texts]
    lengths = np.array([len(w) for w in words], dtype=np.int64)
    data = b" ".join([b" ".join(w) for w in words if w]) + bytes(8)
    gaps = np.flatnonzero(np.frombuffer(data, dtype=np.uint8) == 32)
    starts, ends = np.r_[0, gaps + 1], np.r_[gaps, len(data) - 8]
    runs = np.where(lengths, np.maximum(lengths - (shingle - 1), 1), 0)
    offsets = np.r_[0, np.cumsum(runs)]
    first = np.arange(offsets[-1]) + np.repeat(np.cumsum(lengths) - lengths - offsets[:-1], runs)
    last = first + np.repeat(np.minimum(lengths, shingle) - 1, runs)
    return majority_bits(xxh64(data, starts[first], ends[last]), offsets)


def add_fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, fp``: the fingerprint of every whole text as a signed 64-bit number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [np.zeros(0, dtype=np.uint64)]
            for at in range(0, batch.num_rows, TEXTS):
                marks.append(fingerprints(batch.column(1).slice(at, TEXTS).to_pylist(), shingle))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(marks).view(np.int64))], names=["doc_id", "fp"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fp bigint")


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """As few links as connect what the links a-b connect."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    linked = np.flatnonzero(label != np.arange(n))
    return linked, label[linked]


def _link_large_cell(fp: np.ndarray, at: np.ndarray, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links within one cell, tile by tile; ``at`` holds the members sorted by population count."""
    ones = np.bitwise_count(fp[at])
    for i in range(0, len(at), TILE):
        for j in range(i, len(at), TILE):
            if int(ones[j]) - int(ones[min(i + TILE, len(at)) - 1]) > max_distance:
                break
            left, right = at[i:i + TILE], at[j:j + TILE]
            x, y = np.nonzero(np.bitwise_count(fp[left][:, None] ^ fp[right][None, :]) <= max_distance)
            yield left[x], right[y]


def link_cells(cell: np.ndarray, fp: np.ndarray, max_distance: int, small: int = 32) -> tuple[np.ndarray, np.ndarray]:
    """Spanning links between rows of equal ``cell`` whose fingerprints are near.

    Small cells are compared all at once, each row with the k-th next row of
    its cell; larger ones in tiles.
    """
    n = len(fp)
    order = np.lexsort((np.bitwise_count(fp), cell))
    cells, marks = cell[order], fp[order]
    starts = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]]) if n else np.array([], dtype=np.int64)
    sizes = np.diff(np.r_[starts, n])
    found = [(np.array([], dtype=np.int64), np.array([], dtype=np.int64))]
    for k in range(1, min(small, int(sizes.max(initial=1)))):
        x = np.flatnonzero((cells[k:] == cells[:-k]) & (np.bitwise_count(marks[k:] ^ marks[:-k]) <= max_distance))
        found.append((order[x], order[x + k]))
    pending = 0
    for start, size in zip(starts[sizes > small], sizes[sizes > small]):
        for link in _link_large_cell(fp, order[start:start + size], max_distance):
            found.append(link)
            pending += len(link[0])
            if pending > 4 * TILE * TILE:
                found, pending = [_forest(np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found]), n)], 0
    return _forest(np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found]), n)


def near_links(marks: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a, b`` between the ``rep`` values of distinct fingerprints ``fp``."""
    edges = np.linspace(0, 64, max_distance + 2).astype(int)
    blocks = F.array(*[F.struct(F.lit(i).alias("block"), F.shiftrightunsigned("fp", int(lo)).bitwiseAND(
        F.lit((1 << int(hi - lo)) - 1 if hi - lo < 64 else -1)).alias("value"))
        for i, (lo, hi) in enumerate(zip(edges, edges[1:]))])
    placed = marks.select("fp", "rep", F.explode(blocks).alias("c")).select("fp", "rep", "c.block", "c.value")
    crowded = (placed.groupBy("block", "value").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > CELL_ROWS)
               .select("block", "value", F.ceil(F.col("n") / CELL_ROWS).cast("int").alias("tiles")))
    own = F.pmod(F.xxhash64("fp"), F.col("tiles")).cast("int")
    # A crowded cell is cut into tiles, and each pair of tiles is a cell of its own.
    cells = (placed.join(crowded, ["block", "value"], "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
             .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .select("fp", "rep", F.xxhash64("block", "value", F.least("own", "other"), F.greatest("own", "other"))
                     .alias("cell")))
    tasks = max(1, -(-marks.count() * (max_distance + 1) // TASK_ROWS))

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        a, b = link_cells(pdf["cell"].to_numpy(), pdf["fp"].to_numpy().view(np.uint64), max_distance)
        reps = pdf["rep"].to_numpy()
        return pd.DataFrame({"a": reps[a], "b": reps[b]})

    return (cells.withColumn("task", F.pmod("cell", F.lit(tasks))).groupBy("task")
            .applyInPandas(lambda pdf: compare(pdf), "a bigint, b bigint"))


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and group of every document.

    ``component_id`` is the smallest doc_id that can be reached over links.
    """
    marks = cut_lineage(add_fingerprints(docs, shingle))
    distinct = cut_lineage(marks.groupBy("fp").agg(F.min("doc_id").alias("rep")))
    groups = connected_components(near_links(distinct.filter(F.col("rep").isNotNull()), max_distance))
    named = (distinct.join(groups, F.col("rep") == F.col("node"), "left")
             .select("fp", F.coalesce("component", "rep").alias("component_id")))
    return marks.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """The documents without near copies: of each group, the one with the smallest doc_id stays."""
    groups = near_duplicate_groups(docs.filter(F.col("doc_id").isNotNull()), shingle, max_distance)
    copies = groups.filter(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("copy"))
    return docs.join(copies, docs["doc_id"] == copies["copy"], "left_anti")


def run_near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_duplicate_groups(spark.read.parquet(table_path(data_dir, "documents")))

"""Finding benchmark items in documents, a few edits apart.

An item may differ from a passage by ``max_errors`` of its length. Cut into one
piece more than that number of edits, at least one piece of it must stand in
the passage unchanged. One automaton finds all pieces of all items in a text;
around every hit, Myers' bit-parallel edit distance decides.

Texts are compared in lower case with white space reduced to single spaces.
The benchmark is a stated query set: it is read in blocks of bounded size, and
each block is held against all documents.

Defined cases: null and empty texts and items match nothing. An item too short for
an edit has to stand as whole words. Items of a few words are everyday phrases, which
are found but are no reason to drop a document. Of equally good matches the first
counts. Repeated items report under each of their ids; rows that repeat a doc_id
report once each. Texts of any length are searched whole. An empty table on either
side gives no matches. Extra columns are ignored, or kept where documents are
returned.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.session import cut_lineage
from reelstats.sources.tables import table_path

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_ERRORS = 0.05
MIN_WORDS = 8
BLOCK_CHARS = 8_000_000


def plain(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def cut_item(item: str, errors: int) -> list[tuple[int, str]]:
    """``errors`` + 1 pieces of nearly equal length with their offsets."""
    cuts = [len(item) * i // (errors + 1) for i in range(errors + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def best_match(item: str, text: str) -> tuple[int, int]:
    """The smallest edit distance between ``item`` and any part of ``text``, and where that part ends.

    Each bit of the vectors is a row of the alignment matrix; a column is
    updated with a handful of operations on whole integers.
    """
    m = len(item)
    mask, high = (1 << m) - 1, 1 << (m - 1)
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    up, down, score, best = mask, 0, m, (m, 0)
    for at, c in enumerate(text, 1):
        equal = places.get(c, 0)
        vertical = equal | down
        across = (((equal & up) + up) ^ up) | equal
        more, less = down | ~(across | up) & mask, up & across
        score += bool(more & high) - bool(less & high)
        more, less = more << 1 & mask, less << 1 & mask
        up, down = less | ~(vertical | more) & mask, more & vertical
        if score < best[0]:
            best = score, at
            if not score:
                break
    return best


def stands_alone(text: str, start: int, end: int) -> bool:
    """Whether a part of ``text`` begins and ends where a word does."""
    return not ((start and text[start - 1:start + 1].isalnum()) or text[end - 1:end + 1].isalnum() and end < len(text))


class ItemFinder:
    def __init__(self, items: list[tuple[int, str]], max_errors: float):
        self.items = [(item_id, text, int(len(text) * max_errors)) for item_id, text in items]
        pieces: dict[str, list] = {}
        for i, (_, text, errors) in enumerate(self.items):
            for offset, piece in cut_item(text, errors):
                pieces.setdefault(piece, []).append((i, offset))
        self.automaton = ahocorasick.Automaton()
        for piece, uses in pieces.items():
            self.automaton.add_word(piece, (len(piece), uses))
        self.automaton.make_automaton()

    def find(self, text: str | None) -> Iterator[tuple[int, int, int]]:
        """``item_id, distance, end`` of the best match of each item found."""
        text = plain(text)
        tried: dict[int, int] = {}
        best: dict[int, tuple[int, int]] = {}
        for last, (size, uses) in self.automaton.iter(text):
            for i, offset in uses:
                _, item, errors = self.items[i]
                start = last + 1 - size - offset
                if not errors:
                    if stands_alone(text, start, last + 1):
                        best.setdefault(i, (0, last + 1))
                    continue
                # The window is wide enough for all hits that start within the error budget of this one.
                if best.get(i, (1, 0))[0] == 0 or i in tried and abs(start - tried[i]) <= errors:
                    continue
                tried[i] = start
                low = max(0, start - 2 * errors)
                distance, end = best_match(item, text[low:start + len(item) + 2 * errors])
                if distance <= errors and distance < best.get(i, (errors + 1, 0))[0]:
                    best[i] = distance, low + end
        for i, (distance, end) in best.items():
            yield self.items[i][0], distance, end


def find_items(docs: DataFrame, items: DataFrame, max_errors: float = MAX_ERRORS) -> DataFrame:
    """``doc_id, item_id, distance, end`` for every document and benchmark item found in it.

    ``end`` is the position after the match in the plain text.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-chars // BLOCK_CHARS))
    found = None
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).select("item_id", "text").collect()
        query = [(r["item_id"], plain(r["text"])) for r in rows if plain(r["text"])]

        def run(batches: Iterator[pa.RecordBatch], query: list = query) -> Iterator[pa.RecordBatch]:
            finder = ItemFinder(query, max_errors)
            for batch in batches:
                hits = [(at, *hit) for at, text in enumerate(batch.column(1)) for hit in finder.find(text.as_py())]
                at, item, distance, end = zip(*hits) if hits else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at, pa.int64())), pa.array(item, pa.int64()),
                     pa.array(distance, pa.int32()), pa.array(end, pa.int64())],
                    names=["doc_id", "item_id", "distance", "end"])

        part = (docs.select("doc_id", "text") if query else docs.select("doc_id", "text").limit(0)).mapInArrow(
            run, f"doc_id {kind}, item_id bigint, distance int, end bigint")
        found = part if found is None else found.unionByName(part)
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame, max_errors: float = MAX_ERRORS,
                      min_words: int = MIN_WORDS) -> DataFrame:
    """The documents that hold no benchmark item of ``min_words`` words or more."""
    telling = items.filter(F.size(F.split(F.trim("text"), r"\s+")) >= min_words)
    found = cut_lineage(find_items(docs, telling, max_errors).select(F.col("doc_id").alias("leaked")).distinct())
    return docs.join(found, docs["doc_id"] == found["leaked"], "left_anti")


def run_find_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return find_items(spark.read.parquet(table_path(data_dir, "documents")),
                      spark.read.parquet(table_path(data_dir, "benchmark")))

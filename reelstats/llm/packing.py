"""Packing tokenised documents into sequences of fixed length.

A document's tokens are cut only when they exceed the capacity. Pieces are
then packed by minimum bin slack: each sequence starts with the longest piece
left, a bitset subset-sum over the lengths still available finds the fullest
combination for the rest, and that combination is removed, as many times as
the counts allow.

Only lengths are packed, never texts. Pieces are dealt by hash into groups of
about GROUP_PIECES that are packed independently, which costs at most about one
unfilled sequence per group.

Defined cases: a null text is empty and gives one piece holding the separator.
Repeated rows are packed once each.
"""

from __future__ import annotations

import base64
import json
import os
import re
import sys
import zlib
from array import array
from bisect import bisect_right
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.session import cut_lineage
from reelstats.sources.tables import table_path

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CAPACITY = 2048
SEPARATOR = 0
GROUP_PIECES = 250_000
# Words whose token ids a task remembers.
CACHE_WORDS = 300_000


# How the byte-level vocabulary splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class WordIds(dict):
    """Ids of each word with a space before it; None where white space beside that space leaves no sure split."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes | None:
        if len(self) > CACHE_WORDS:
            self.clear()
        self[word] = ids = self.encode(" " + word) if word and word == word.strip() else None
        return ids


class WordTokenizer:
    """Token ids of whole texts as little-endian bytes, word by word.

    ``path`` is a file of byte-level merge ranks; the JSON file beside it lists the
    added tokens, which have one id each wherever a text spells them out. The vocabulary always splits
    where a single space stands between two visible characters, so each word is
    encoded once and remembered; texts with other spacing are encoded whole.
    """

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.known = WordIds(self._encode)
        with open(os.path.splitext(path)[0] + ".json", encoding="utf-8") as vocabulary:
            added = {t["content"]: t["id"] for t in json.load(vocabulary)["added_tokens"]}
        self.added = {content: array("I", [i]).tobytes() for content, i in added.items()}
        longest_first = sorted(map(re.escape, added), key=len, reverse=True)
        self.split = re.compile(f"({'|'.join(longest_first) or '(?!)'})").split

    def _encode(self, text: str) -> bytes:
        return array("I", self.encoding.encode_ordinary(text)).tobytes()

    def encode(self, text: str) -> bytes:
        # Every other part is an added token.
        parts = self.split(text)
        return b"".join([self.added[p] if i % 2 else self._encode_words(p) for i, p in enumerate(parts)])

    def _encode_words(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        ids = [self.known[word] for word in rest]
        if None in ids or rest and first[-1:].strip() == "":
            return self._encode(text)
        # What stands first has no space before it.
        return self._encode(first) + b"".join(ids)


def cut_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of every piece of every document.

    Each document ends in the separator id. When it exceeds the capacity, all
    pieces but the first are full.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = WordTokenizer(tokenizer_path)
        end = array("I", [SEPARATOR]).tobytes()
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                ids = tokenizer.encode(text or "") + end
                n = len(ids) // 4
                cuts = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                rows += [(doc_id, k, a, b - a, zlib.crc32(ids[4 * a:4 * b]))
                         for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return (docs.select(F.col("doc_id").cast("string"), "text")
            .mapInPandas(run, "doc_id string, piece int, start bigint, length bigint, ids_crc32 bigint")
            .withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType)))


def fullest(lengths: list[int], counts: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of available lengths (ascending, with counts) with the largest sum within ``room``.

    Bit s of ``reach`` says that some combination sums to s. Copies of a length
    are added in doubling bundles; the walk back takes a bundle only where its
    sum could not be reached without it. Long pieces are tried first, and the
    search ends as soon as the room can be filled exactly.
    """
    reach, mask, steps = 1, (1 << (room + 1)) - 1, []
    for i in range(bisect_right(lengths, room) - 1, -1, -1):
        length = lengths[i]
        left, bundle = min(counts[length], room // length), 1
        while left > 0 and not reach >> room:
            bundle = min(bundle, left)
            steps.append((length, bundle, reach))
            reach |= reach << (length * bundle) & mask
            left, bundle = left - bundle, 2 * bundle
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, {}
    for length, bundle, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + bundle
            total -= length * bundle
    return chosen


def pack_lengths(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for every length."""
    order = np.argsort(lengths, kind="stable")
    values, first, n = np.unique(lengths[order], return_index=True, return_counts=True)
    counts = dict(zip(values.tolist(), n.tolist()))
    used = dict(zip(values.tolist(), first.tolist()))
    sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    made, left = 0, values.tolist()
    while left:
        longest = left[-1]
        counts[longest] -= 1
        chosen = fullest(left, counts, capacity - longest)
        counts[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times, at = min(counts[k] // c for k, c in chosen.items()), 0
        for length, copies in sorted(chosen.items(), reverse=True):
            taken = order[used[length]:used[length] + times * copies]
            sequence[taken] = made + np.repeat(np.arange(times), copies)
            offset[taken] = at + length * np.tile(np.arange(copies), times)
            at += length * copies
            used[length] += times * copies
            counts[length] -= times * copies
            if not counts[length]:
                del left[bisect_right(left, length) - 1]
        made += times
    return sequence, offset


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Every piece with the sequence that holds it and its offset there."""
    pieces = cut_lineage(cut_pieces(docs, tokenizer_path, capacity))
    groups = max(1, round(pieces.count() / GROUP_PIECES))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def pack(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = pack_lengths(frame["length"].to_numpy(), capacity)
        return frame.drop(columns="pack").assign(sequence_id=(int(key[0]) << 32) + sequence, offset=offset)

    return (pieces.withColumn("pack", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
            .groupBy("pack").applyInPandas(pack, f"doc_id {kind}, piece int, start bigint, length bigint, "
                                                 "ids_crc32 bigint, sequence_id bigint, offset bigint"))


def run_pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packs with the byte-level vocabulary in the folder named by TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(spark.read.parquet(table_path(data_dir, "documents")), path)

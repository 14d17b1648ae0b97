"""Groups spelling variants: words one edit apart, the rare ones traced to the frequent ones.

Words one edit apart are found with pivotal grams. Bigrams are ranked from rare to
frequent. A word's three rarest bigrams (with all ties) are its prefix, and
dynamic programming picks the two disjoint ones of them that fewest words hold:
the pivots. One edit cannot touch both pivots, so one of them survives in the
neighbour; it is in the neighbour's prefix, if that reaches at least as far in the
ranking, which holds in one direction or the other.

Position limits: an edit lies on one side of the surviving pivot, so the text on
the other side, up to and with the pivot, is the same in both words. The index is
therefore keyed by that text, which a frequent bigram alone would not narrow down.
Candidates are verified by edit distance.

Defined cases: null and empty texts have no words; repeated documents count
again; an empty table gives no rows; extra columns are ignored. Texts of any
length are counted whole, within bounded memory.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.session import cut_lineage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Runs of Latin letters, as bytes of Latin-1.
WORD = re.compile(rb"[A-Za-z\xc0-\xff]+")
# Distinct words that a task counts before it hands the counts on.
HELD_WORDS = 500_000
# Characters split at once.
PIECE = 1 << 20


def latin_words(text: str | None) -> Iterator[bytes]:
    """The runs of Latin letters of a text, A-Z in lower case, as Latin-1."""
    # Other characters become question marks, and bytes lower-case A-Z only.
    data = (text or "").encode("latin-1", "replace").lower()
    at = 0
    while at < len(data):
        end = at + PIECE
        while end < len(data) and WORD.match(data, end - 1, end) and WORD.match(data, end, end + 1):
            end += 1
        yield from WORD.findall(data, at, end)
        at = end


def count_words(docs: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """``word, n`` for every word of at least ``min_length`` letters that occurs ``min_count`` times or more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def handed_on() -> pa.RecordBatch:
            words = [w.decode("latin-1") for w in counts]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(counts.values(), pa.int64())],
                                              names=["word", "n"])

        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(w for w in latin_words(text.as_py()) if len(w) >= min_length)
                if len(counts) > HELD_WORDS:
                    yield handed_on()
                    counts.clear()
        yield handed_on()

    return (docs.select("text").mapInArrow(run, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count))


def choose_pivots(grams: list[tuple[int, int]], size: int = 2, pivots: int = 2) -> list[int]:
    """Positions of ``pivots`` disjoint grams that fewest words hold in all.

    ``grams`` are (position, number of words) in order of position.
    """
    best: list[list[tuple[int, tuple[int, ...]] | None]] = [[(0, ())] + [None] * pivots]
    for i, (at, held_by) in enumerate(grams):
        before = next((j + 1 for j in range(i - 1, -1, -1) if grams[j][0] + size <= at), 0)
        row = list(best[i])
        for k in range(1, pivots + 1):
            chosen = best[before][k - 1]
            if chosen is not None:
                option = (chosen[0] + held_by, (*chosen[1], at))
                row[k] = option if row[k] is None else min(row[k], option)
        best.append(row)
    return list(best[-1][pivots][1])


def near_words(words: DataFrame) -> DataFrame:
    """``word, near`` both ways for all pairs of the distinct ``word`` values, of at least four letters, one edit apart."""
    pairs = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, 2))
    # Bigrams of an alphabet are few, whatever the number of words.
    held_by = {g: n for g, n in words.select(F.explode(F.array_distinct(pairs)).alias("gram")).groupBy("gram").count()
               .collect()}
    ranks = {g: i for i, g in enumerate(sorted(held_by, key=lambda g: (held_by[g], g)))}

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for word in frame["word"]:
                grams = [word[i:i + 2] for i in range(len(word) - 1)]
                reach = sorted(ranks[g] for g in grams)[2]
                prefix = [(i, held_by[g]) for i, g in enumerate(grams) if ranks[g] <= reach]
                first, last = choose_pivots(prefix)
                rows += [(word, reach, True, "start", word[:first + 2]), (word, reach, True, "end", word[last:])]
                for i, _ in prefix:
                    rows += [(word, reach, False, "start", word[:i + 2]), (word, reach, False, "end", word[i:])]
            yield pd.DataFrame(rows, columns=["word", "reach", "pivot", "side", "part"])

    placed = cut_lineage(words.select("word").mapInPandas(
        place, "word string, reach int, pivot boolean, side string, part string"))
    pivots = placed.filter("pivot").drop("pivot")
    prefixes = placed.filter("NOT pivot").select("side", "part", F.col("word").alias("near"), F.col("reach").alias("far"))
    found = (pivots.join(prefixes, ["side", "part"])
             .filter((F.col("far") >= F.col("reach")) & (F.col("word") != F.col("near"))
                     & (F.abs(F.length("word") - F.length("near")) <= 1)
                     & (F.levenshtein("word", "near", 1) == 1))
             .select(F.least("word", "near").alias("a"), F.greatest("word", "near").alias("b")).distinct())
    ways = F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near")),
                   F.struct(F.col("b").alias("word"), F.col("a").alias("near")))
    return found.select(F.inline(ways))


def follow_forms(words: DataFrame) -> DataFrame:
    """Adds ``root``: where following ``form`` from a word ends.

    Every pass doubles the number of forms followed. Forms lead to more frequent
    words, so they never run in a circle.
    """
    links = cut_lineage(words.filter(F.col("form").isNotNull()).select("word", F.col("form").alias("root")))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = cut_lineage(links.join(onward, "root", "left"))
        links = further.select("word", F.coalesce("next", "root").alias("root"))
        if further.filter(F.col("next").isNotNull()).isEmpty():
            break
    return words.join(links, "word", "left").withColumn("root", F.coalesce("root", "word"))


def group_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """Every frequent enough word with the word it is a variant of.

    ``n_near`` counts the words one inserted, deleted or replaced letter away. The
    most frequent of them (then the first in code-point order) is the word's
    ``form`` if it occurs ``times`` as often or more, ``form_n`` its number of
    occurrences; ``root`` is the end of the chain of forms.
    """
    if min_length < 4:
        raise ValueError("pivotal grams need words of at least four letters")
    words = cut_lineage(count_words(docs, min_length, min_count))
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"),
                                    F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    is_variant = -F.col("best.col1") >= times * F.col("n")
    formed = cut_lineage(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_variant, F.col("best.near")).alias("form"), F.when(is_variant, -F.col("best.col1")).alias("form_n")))
    return follow_forms(formed).select("word", "form", "root", "n", "n_near", "form_n")

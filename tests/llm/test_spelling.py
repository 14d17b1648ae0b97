"""Spelling variants against comparing all words with all."""

import random

import pytest
from pyspark.sql import functions as F

from reelstats.llm.spelling import choose_pivots, group_variants, latin_words, near_words


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_all_near_words_are_found(spark):
    draw = random.Random(11)
    # Few letters, so that bigrams repeat within words and tie in the ranking.
    words = {"".join(draw.choice("abé") for _ in range(draw.randint(4, 8))) for _ in range(500)}
    words |= {"aaaa", "aaaaa", "aaaaaa", "abababab", "bababab"}
    got = near_words(spark.createDataFrame([(w,) for w in words], "word string").repartition(4)).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == {(a, b) for a in words for b in words if a != b and one_edit_apart(a, b)}


def test_pivots_are_the_lightest_disjoint_pair():
    assert choose_pivots([(0, 5), (1, 1), (2, 4), (3, 9)]) == [0, 2]
    assert choose_pivots([(0, 5), (1, 1), (2, 4), (3, 6)]) == [1, 3]
    assert choose_pivots([(4, 2), (5, 1), (6, 2)]) == [4, 6]


def test_forms_lead_to_the_root(spark):
    # Words made up for the test, each one letter from the next.
    counts = {"letters": 250, "lettars": 40, "lettar": 6, "Lettars": 10, "other": 300, "rareword": 4, "étoiles": 5, "Étoiles": 5}
    texts = [(i, " ".join([w] * n) + "中", "x", i) for i, (w, n) in enumerate(counts.items())]
    docs = spark.createDataFrame(texts + [(None, None, None, None), (98, "", None, None), (99, " 12 _", None, None)],
                                 "doc_id bigint, text string, word string, `n.n` int")
    got = {r["word"]: tuple(r)[1:] for r in group_variants(docs).collect()}
    assert got == {
        "letters": (None, "letters", 250, 1, None), "lettars": ("letters", "letters", 50, 2, 250),
        "lettar": ("lettars", "letters", 6, 1, 50), "étoiles": (None, "étoiles", 5, 1, None),
        "Étoiles": (None, "Étoiles", 5, 1, None)}


def test_long_and_empty_input(spark):
    text = "abcdef " * 400_000 + "g" * 3_000_000
    words = list(latin_words(text))
    assert len(words) == 400_001 and len(words[-1]) == 3_000_000
    nothing = spark.createDataFrame([], "doc_id bigint, text string")
    assert group_variants(nothing).collect() == []
    with pytest.raises(ValueError):
        group_variants(nothing, min_length=3)
    one = nothing.unionByName(spark.range(6).select(F.col("id").alias("doc_id"), F.lit("lonely").alias("text")))
    assert [tuple(r) for r in group_variants(one).collect()] == [("lonely", None, "lonely", 6, 0, None)]

"""Corpus jobs on awkward column names and items, and search against plain dynamic programming."""

import random

import numpy as np
import pytest

from reelstats.llm import decontaminate, language_id, license_scan, line_dedup, simhash_dedup, substring_dedup

WORDS = "river stone market winter garden letter window morning bridge captain silver forest".split()


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def named(spark):
    rows = [(1, "first", f"a line that is shared\n{prose(1, 30)}", "x", 1), (2, "second", f"a line that is shared\n{prose(2, 30)}", "x", 2),
            (3, None, prose(1, 30), None, None), (4, None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id bigint, dropped_keys string, text string, `a.b``c` string, component_id int")


def test_columns_with_clashing_names_stay(spark, named):
    items = spark.createDataFrame([(1, prose(2, 30))], "item_id bigint, text string")
    lines = line_dedup.drop_repeated_lines(named)
    assert lines.schema == named.schema
    assert {r[0]: r for r in lines.collect()}[2] == (2, "second", prose(2, 30), "x", 2)
    # Nothing is left of the third text, so it equals the missing one.
    for kept, ids in ((simhash_dedup.drop_near_duplicates(lines), {1, 2, 3}), (decontaminate.drop_contaminated(named, items), {1, 3, 4})):
        assert kept.columns == named.columns and {r[0] for r in kept.collect()} == ids


def test_short_items_do_not_empty_a_corpus(spark):
    texts = ["nothing of note", "they said no.", "no", "snow, (no) and ice", prose(3, 40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "no"), (2, prose(3, 12))], "item_id bigint, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_items(docs, items).collect()} == {(1, 1), (2, 1), (3, 1), (4, 2)}
    assert {r.doc_id for r in decontaminate.drop_contaminated(docs, items).collect()} == {0, 1, 2, 3}


def least_distance(item, text):
    """Smallest edit distance between the item and any part of the text, row by row."""
    row = np.arange(len(item) + 1)
    best = len(item)
    for c in text:
        new = np.empty_like(row)
        new[0] = 0
        for i, x in enumerate(item, 1):
            new[i] = min(row[i - 1] + (x != c), row[i] + 1, new[i - 1] + 1)
        row, best = new, min(best, new[-1])
    return best


def test_random_edits_agree_with_dynamic_programming():
    draw = random.Random(8)
    for trial in range(60):
        item = prose(trial, draw.randint(3, 14))
        errors = int(len(item) * 0.1)
        copy = list(item)
        for _ in range(draw.randint(0, errors + 3)):
            at = draw.randrange(len(copy))
            copy[at:at + draw.randint(0, 1)] = draw.choice(["", "x", "y"])
        text = f"{prose(-trial, 12)} {''.join(copy)} {prose(trial + 99, 12)}"
        least = least_distance(item, text)
        got = [d for _, d, _ in decontaminate.ItemFinder([(1, item)], 0.1).find(text)]
        assert got == ([least] if least <= errors else [])


def test_number_signs_are_no_letters(spark):
    rows = [(i, prose(i, 20), "en") for i in range(40)] + [(40, "½ ² Ⅷ 12", "en"), (41, "½ river stone", None), (42, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in language_id.identify_languages(docs).collect()}
    assert (got[40], got[41], got[42]) == ("und", "en", "und")


def test_licenses_equal_an_exact_scan(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")

    def shingles(text):
        words = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}

    # One-line notices stand within one window or not at all, so the whole text may be searched for them.
    notices = [(name, shingles(text)) for name, text in license_scan.TEMPLATES if text.startswith(("Licensed", "Released"))]
    want = {(r.doc_id, name) for r in docs.collect() for name, cut in notices if cut <= shingles(r.text)}
    got = {(r.doc_id, r.license) for r in license_scan.scan_licenses(docs).collect()}
    assert want and want <= got


def test_crowded_anchors_give_the_same_repeats(spark, small, monkeypatch):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    merged = substring_dedup.repeat_report(docs).collect()
    monkeypatch.setattr(substring_dedup, "CROWD", 1)
    assert sorted(substring_dedup.repeat_report(docs).collect()) == sorted(merged)

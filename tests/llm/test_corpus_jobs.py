"""Each corpus job against a brute-force version, on small rows made up for the tests."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from reelstats.llm import (decontaminate, language_id, license_scan, line_dedup, packing, quality_rules,
                           simhash_dedup, substring_dedup, toxicity, url_filter)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORDS = ("the of and to in is that it for was river stone market winter garden letter window morning bridge "
         "captain silver forest village answer journey").split()


def prose(seed, n):
    random.seed(seed)
    return " ".join(random.choice(WORDS) for _ in range(n))


LONG = prose(1, 400)
ROWS = [(1, LONG, "en"), (2, LONG, "en"), (3, LONG + " ending", None), (4, None, "en"), (5, "", "en"), (6, " \n\t ", None),
        (7, "a line that is shared\nown line of seven", "en"), (8, "A LINE that is shared \nown line of eight", "en"),
        (9, "ha " * 300, "en"), (10, prose(2, 3000), "en"), (10, prose(2, 3000), "en"), (11, "Énd ñ 🙂\nshort", "fr"),
        (12, prose(3, 60) + "\nReleased under the MIT License.\n" + prose(4, 60), "en")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t, lang in ROWS], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_counts(docs, none):
    got = {r.doc_id: r for r in quality_rules.judge_documents(docs).collect()}
    for doc_id, text, _ in ROWS:
        words = (text or "").split()
        runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        twice = {i + k for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for k in range(8)}
        row = got[doc_id]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(twice))
        assert row.base_failed == (len(words) < 20 or 100 * len(twice) > 30 * len(words))
    assert not got[9].kept and got[1].kept
    assert quality_rules.judge_documents(none).count() == 0


def test_texts_without_the_words_of_their_language_are_dropped(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    labels = spark.read.parquet(f"{small}/labels.parquet")
    good = docs.join(labels.filter("quality = 1"), "doc_id").select(docs.columns)
    # Corrupted on purpose: reversed texts, and English ones that claim to be German.
    turned = good.limit(12).selectExpr("doc_id + 1000000 as doc_id", "reverse(text) as text", "lang", "source", "n_chars")
    foreign = good.filter("lang = 'en'").limit(8).selectExpr("doc_id + 2000000 as doc_id", "text", "'de' as lang", "source", "n_chars")
    rows = quality_rules.judge_documents(docs.unionByName(turned).unionByName(foreign)).filter("n_words >= 50").collect()
    changed = [r for r in rows if r.doc_id >= 1000000]
    sound = {r.doc_id for r in good.select("doc_id").collect()}
    assert {r.doc_id // 1000000 for r in changed} == {1, 2} and not any(r.kept for r in changed)
    assert all(r.kept for r in rows if r.doc_id in sound)


def test_rare_languages_are_not_held_against_the_majority(spark):
    # Made-up Russian and Greek sentences in random order.
    russian = "в лесу и на реке было тихо а он не знал что это за город и как туда идти по старой дороге".split()
    greek = "το ποτάμι και το δάσος ήταν ήσυχα αλλά δεν ήξερε πού είναι η πόλη με τον παλιό δρόμο".split()

    def mixed(words, seed):
        return " ".join(random.Random(seed).choices(words, k=150))

    english = [mixed(WORDS, i) for i in range(100)]
    rows = ([(i, english[i % 100], "en") for i in range(15000)] + [(i, mixed(russian, i), "ru") for i in range(15000, 15014)]
            + [(15014, mixed(russian, 1), None), (15015, mixed(greek, 1), "el"), (15016, english[1], None),
               (15017, english[2].upper(), None), (15018, mixed(russian, 2)[::-1], "ru")])
    docs = spark.createDataFrame([(i, t, lang, "s", len(t)) for i, t, lang in rows], SCHEMA)
    got = {r.doc_id: r.kept for r in quality_rules.judge_documents(docs).filter("doc_id >= 14990").collect()}
    assert len(got) == 29 and {i for i, kept in got.items() if not kept} == {15017, 15018}


def test_common_words_are_ranked_before_the_shuffle(docs, capsys):
    profile = quality_rules.document_profile(docs).localCheckpoint()
    references = quality_rules.language_references(profile, common_words=3)
    references.explain()
    assert "WindowGroupLimit" in capsys.readouterr().out
    words = Counter(w.lower() for _, t, lang in ROWS if lang == "en" for w in (t or "").split() if len(w) <= 4)
    most = sorted(words.items(), key=lambda item: (item[1], item[0]))[-3:]
    assert set(references.first().ref_words) == {w for w, _ in most}


def test_simhash_links_equal_brute_force():
    random.seed(5)
    near = [random.getrandbits(64)]
    for _ in range(300):
        near.append(near[-1] ^ (1 << random.randrange(64)) ^ (1 << random.randrange(64)))
    marks = np.array(sorted({*near, *(random.getrandbits(64) for _ in range(200))}), dtype=np.uint64)
    a, b = simhash_dedup.link_cells(np.zeros(len(marks), dtype=np.int64), marks, 2)
    parent = list(range(len(marks)))

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    def groups(links):
        parent[:] = range(len(marks))
        for x, y in links:
            x, y = top(x), top(y)
            parent[max(x, y)] = min(x, y)
        return [top(x) for x in range(len(marks))]

    every = [(i, j) for i in range(len(marks)) for j in range(i) if int(marks[i] ^ marks[j]).bit_count() <= 2]
    assert groups(zip(a.tolist(), b.tolist())) == groups(every)
    assert len(a) < len(marks)


def test_near_duplicate_groups(docs, none):
    got = {r.doc_id: r for r in simhash_dedup.near_duplicate_groups(docs).collect()}
    assert got[1].component_id == got[2].component_id == 1
    assert {got[i].fingerprint for i in (4, 5, 6)} == {"0" * 16} and got[6].component_id == 4
    assert simhash_dedup.near_duplicate_groups(none).count() == 0


def test_line_report(docs, none):
    holders = defaultdict(set)
    for doc_id, text, _ in ROWS:
        for line in (text or "").split("\n"):
            holders[line.strip().lower()].add(doc_id)
    got = {r.doc_id: r for r in line_dedup.line_report(docs).collect()}
    for doc_id, text, _ in ROWS:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(x.strip()) < 10 or min(holders[x.strip().lower()]) == doc_id]
        assert got[doc_id].n_dropped == len(lines) - len(kept)
        assert got[doc_id].kept_sha256 == hashlib.sha256("\n".join(kept).encode()).hexdigest()
    assert line_dedup.line_report(none).count() == 0


def test_line_index_forgets_deleted_documents(docs):
    entries = line_dedup.line_entries(docs).cache()
    first, second = entries.filter("doc_id <= 7"), entries.filter("doc_id > 7")
    index, _ = line_dedup.LineIndex.empty(docs, 3).insert(first)
    _, shared = index.insert(second)
    key = line_dedup.line_key(b"a line that is shared")
    assert {bytes(r.key): (r.refs, r.keeper) for r in shared.collect()}[key] == (2, 7)
    _, shared = index.delete(docs.filter("doc_id = 7")).insert(second)
    assert key not in {bytes(r.key) for r in shared.collect()}


def test_line_index_keeps_keys_that_an_earlier_filter_mistakes(spark):
    # Two lines with the same odd mark are one to a filter of two buckets.
    seen = {}
    for line in (f"made-up line {i}" for i in range(100_000)):
        mark = int.from_bytes(line_dedup.line_key(line.encode())[6:8], "little")
        if mark % 2 and mark in seen:
            break
        seen[mark] = line
    docs = spark.createDataFrame([(1, seen[mark]), (2, line), (3, line)], "doc_id bigint, text string")
    entries = line_dedup.line_entries(docs).cache()
    index = line_dedup.LineIndex.empty(docs, 1)
    for i in (1, 2):
        index, shared = index.insert(entries.filter(f"doc_id = {i}"))
        assert shared.isEmpty()
    _, shared = index.delete(docs.filter("doc_id = 1")).insert(entries.filter("doc_id = 3"))
    assert [(r.refs, r.keeper) for r in shared.collect()] == [(2, 2)]


def test_cuckoo_filter():
    keys = np.random.default_rng(1).integers(0, 2**63, 20000, dtype=np.uint64)
    held = line_dedup.CuckooFilter.for_keys(10000)
    held.insert(keys[:10000])
    assert held.contains(keys[:10000]).all() and held.contains(keys[10000:]).mean() < 0.01
    held.remove(keys[:5000])
    assert held.contains(keys[5000:10000]).all() and held.contains(keys[:5000]).mean() < 0.01


@pytest.mark.parametrize("shard_bytes", [1 << 19, 700])
def test_repeat_report(docs, none, monkeypatch, shard_bytes):
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", shard_bytes)
    texts = [(i, (t or "").encode()) for i, t, _ in ROWS]
    seen = Counter(b[i:i + 200] for _, b in texts for i in range(len(b) - 199))
    want = Counter()
    for doc_id, data in texts:
        gone = {i + k for i in range(len(data) - 199) if seen[data[i:i + 200]] > 1 for k in range(200)}
        kept = bytes(c for i, c in enumerate(data) if i not in gone)
        want[doc_id, len(data), len(gone), hashlib.sha256(kept).hexdigest()] += 1
    got = substring_dedup.repeat_report(docs).select("doc_id", "n_bytes", "n_removed", "kept_sha256")
    assert Counter(map(tuple, got.collect())) == want
    assert substring_dedup.repeat_report(none).count() == 0


def test_merged_transforms_equal_direct_counts(monkeypatch):
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 900)
    texts = [(prose(i // 3, 80) + prose(i, 40)).encode() for i in range(12)]
    windows = np.array([len(t) - 199 for t in texts])
    seen = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    for text, flags in zip(texts, substring_dedup.repeated_starts(texts, windows, np.ones(12, dtype=np.int64))):
        assert flags.tolist() == [seen[text[i:i + 200]] > 1 for i in range(len(text) - 199)]


def test_find_items(spark, docs, none):
    passage = LONG[300:500]
    edited = passage[:50] + "x" + passage[51:120] + passage[122:]
    items = spark.createDataFrame([(1, passage), (2, edited), (3, prose(99, 40)), (4, None), (5, "")],
                                  "item_id bigint, text string")
    got = {(r.doc_id, r.item_id): r.distance for r in decontaminate.find_items(docs, items).collect()}
    assert got == {(d, i): n for d in (1, 2, 3) for i, n in ((1, 0), (2, 3))}
    assert decontaminate.find_items(none, items).count() == 0
    assert decontaminate.find_items(docs, items.limit(0)).count() == 0


def test_packing_is_whole_and_gapless(docs, none):
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    ranks = os.path.join(folder, "byte_bpe_50k.tiktoken")
    words = packing.WordTokenizer(ranks)
    for text in ["", " a", "a  b ", "a \n b", "it's　x 'll", "one<|endoftext|>two <|endoftext|> three <|endof", "<|endoftext|>", *[t for _, t, _ in ROWS if t]]:
        assert words.encode(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
    rows = packing.pack_documents(docs, ranks).collect()
    filled = defaultdict(list)
    for r in rows:
        filled[r.sequence_id].append((r.offset, r.length))
    for parts in filled.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(filled) == -(-sum(r.length for r in rows) // 2048)
    assert packing.pack_documents(none, ranks).count() == 0


def test_licenses(docs, none):
    assert [(r.doc_id, r.license, r.containment) for r in license_scan.scan_licenses(docs).collect()] == [(12, "MIT", 1.0)]
    assert license_scan.scan_licenses(none).count() == 0


def test_license_wordings_and_versions(spark):
    gnu = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public "
           "License as published by the Free Software Foundation; either version {} of the License, or (at your option)")
    notices = [("MIT", "Licensed under the MIT License."), ("ISC", "Released under the ISC License"),
               ("Unlicense", "This is free and unencumbered software released into the public domain."),
               ("GPL-2.0", gnu.format("General", "2")), ("GPL-3.0", gnu.format("General", "3")),
               ("LGPL-2.1", gnu.format("Lesser General", "2.1")), ("AGPL-3.0", gnu.format("Affero General", "3")),
               ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
               ("CC-BY-SA-3.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License."),
               ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License.")]
    docs = spark.createDataFrame([(i, f"{prose(i, 40)}\n{t}\n{prose(-i, 40)}") for i, (_, t) in enumerate(notices)],
                                 "doc_id bigint, text string")
    got = sorted((r.doc_id, r.license) for r in license_scan.scan_licenses(docs).collect())
    assert got == [(i, name) for i, (name, _) in enumerate(notices)]


def test_url_rules_and_mined_rules(spark):
    urls = ["http://A.Example.net/en/1", "http://x.net/a?b#c", "http://example.com/de/", "http://q.org/fr/x", None, "none",
            "http://x.net"]
    pages = spark.createDataFrame(list(enumerate(urls + ["http://spam.test/buy/1", "http://good.test/1"])), "page_id int, url string")
    labelled = spark.createDataFrame([(f"http://spam.test/buy/{i}", True) for i in range(40)]
                                     + [(f"http://good.test/{i}", False) for i in range(200)], "url string, bad boolean")
    got = {r.page_id: r for r in url_filter.filter_urls(pages, labelled).collect()}
    assert [(got[i].rule, got[i].verdict) for i in range(9)] == [
        ("example.net/en/", "allow"), ("net/", "block"), ("example.com/de/", "block"), ("org/fr/", "allow"),
        (None, "allow"), (None, "allow"), (None, "allow"), (None, "block"), (None, "allow")]
    assert (got[0].host, got[1].path, got[4].host, got[5].path) == ("a.example.net", "/a", "", "")


def test_toxicity_on_held_out_documents(spark, small, none):
    # Insults stand for toxic text in these made-up documents.
    rows = [(i, prose(i, 60) + (" you idiot loser" if i % 4 == 0 else "")) for i in range(600)] + [(600, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id bigint, toxic int")
    scored = toxicity.score_documents(docs, labels).collect()
    held = [r for r in scored if r.held_out and r.doc_id < 600]
    assert len(scored) == 601 and held and all(r.predicted == (r.doc_id % 4 == 0) for r in held)
    assert toxicity.score_documents(none, labels).count() == 0


@pytest.mark.parametrize("toxic", [range(240), range(3)])
def test_clean_documents_stay_with_many_or_few_toxic_ones(spark, toxic):
    # Insults stand for toxic text in these made-up documents.
    docs = spark.createDataFrame([(i, prose(i, 60) + (" you idiot loser" if i in toxic else "")) for i in range(600)],
                                 "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i in toxic)) for i in range(600)], "doc_id bigint, toxic int")
    kept = {r.doc_id for r in toxicity.drop_toxic(docs, labels).collect()}
    assert kept >= set(range(600)) - set(toxic) and (len(toxic) < 5 or not kept & set(toxic))


def test_rare_languages_are_learned(spark):
    latin = "gallia est omnis divisa in partes tres quarum unam incolunt belgae aliam aquitani tertiam qui lingua".split()
    rows = [(i, prose(i, 60), "en") for i in range(3000)] + [
        (i, " ".join(random.Random(i).choices(latin, k=60)), "la") for i in range(3000, 3008)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    got = language_id.identify(docs, *language_id.learn_languages(docs)).join(docs, "doc_id")
    assert got.filter("lang_pred = lang and score > 0.9").count() == 3008


def test_languages_on_held_out_documents(spark, small, none):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    got = language_id.identify_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").filter("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 0.95 * len(got)
    assert language_id.identify_languages(none).count() == 0


def test_pipeline_runs_every_stage(spark, small):
    packed = corpus_pipeline.run(spark, small)
    assert packed.count() > 0 and "sequence_id" in packed.columns

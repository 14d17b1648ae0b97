"""Rule mining on URL templates of many shared words, and against counting all combinations."""

import itertools
import random
import time

from pyspark.sql import functions as F

from reelstats.llm.url_filter import mine_rules, url_tokens


def mined(spark, pages, **options):
    labelled = spark.createDataFrame(pages, "url string, bad boolean").repartition(4)
    return {tuple(r.tokens): round(r.confidence, 9) for r in mine_rules(labelled, **options).collect()}


def test_templates_of_many_words_are_mined_in_seconds(spark):
    template = "/".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(40))
    # Made-up URLs: a template of bad pages only, and one that good pages share in part.
    pages = [(f"http://spam.test/{template}/{i}", True) for i in range(60)]
    pages += [(f"http://mixed.test/x{template.replace('/', '/x')}/{i}", i % 4 > 0) for i in range(60)]
    pages += [(f"http://good.test/page/{i}", False) for i in range(600)]
    began = time.time()
    rules = mined(spark, pages)
    assert time.time() - began < 40
    assert rules["host=spam",] == rules["path=waa",] == 1.0 and rules["host=mixed",] == rules["path=xwaa",] == 0.75
    assert all(len(r) == 1 for r in rules)


def test_rules_equal_counting_all_combinations(spark):
    draw = random.Random(12)
    pages = []
    for i in range(400):
        words = draw.sample(["red", "blue", "shop", "win", "cash", "news"], 3)
        pages.append((f"http://a.test/{'/'.join(words)}/{i}", draw.random() < (0.9 if {"win", "cash"} <= set(words) else 0.2)))
    urls = spark.createDataFrame(pages, "url string, bad boolean").select(url_tokens(F.col("url")), "bad").collect()
    share = sum(bad for _, bad in urls) / len(urls)
    tokens = sorted(set().union(*[t for t, _ in urls]))
    want = {}
    for size in (1, 2, 3, 4, 5):
        for some in itertools.combinations(tokens, size):
            on = [bad for t, bad in urls if set(some) <= set(t)]
            if sum(on) >= 20 and sum(on) / len(on) >= max(0.5, 1.5 * share):
                want[some] = round(sum(on) / len(on), 9)
    want = {r: c for r, c in want.items() if len(r) == 1 or not any(want.get((t,), 0) >= c for t in r)}
    # Tokens of every page, such as the host, add nothing; one of those alike stands for all in combinations.
    everywhere = {t for t in tokens if all(t in page for page, _ in urls)}
    got = mined(spark, pages)
    assert {r: c for r, c in got.items() if not everywhere & set(r)} == {r: c for r, c in want.items() if not everywhere & set(r)} and want

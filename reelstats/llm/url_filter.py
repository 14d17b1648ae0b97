"""URL filtering by host and path rules and by mined token combinations.

Written rules decide first: a rule such as ``example.net/en/`` covers its host,
all subdomains and every path that starts with its path; the longest rule that
fits wins. Pages without a rule are judged by association rules: FP-growth
mines combinations of URL tokens that go with bad labels, rules are pruned by
support, confidence and redundancy, and an inverted index finds the rules of a
page. Each rule is indexed under its rarest token, so that common tokens
(``net``, ``en``) never fan out.

Defined cases: a null URL, or one without ``://``, has an empty host and path,
fits no rule and is allowed. Repeated URLs get the same verdict. Without bad
labels there are no mined rules and pages without a written rule are allowed.
"""

from __future__ import annotations

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.session import cut_lineage
from reelstats.sources.tables import table_path

SITE_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
BAD = "label=bad"


def host_of(url: Column) -> Column:
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(url: Column) -> Column:
    """Distinct host labels, path words and parameter names; numbers are left out."""
    host = F.transform(F.split(host_of(url), r"\."), lambda t: F.concat(F.lit("host="), t))
    path = F.transform(F.split(F.lower(path_of(url)), r"[^\p{L}\p{N}]+"), lambda t: F.concat(F.lit("path="), t))
    query = F.transform(F.regexp_extract_all(url, F.lit(r"[?&]([^=&#]+)"), F.lit(1)),
                        lambda t: F.concat(F.lit("query="), t))
    tokens = F.concat(host, path, F.coalesce(query, F.array().cast("array<string>")))
    return F.array_distinct(F.filter(tokens, lambda t: ~t.rlike(r"=[0-9]*$")))


def site_rule(host: Column, path: Column, rules: tuple = SITE_RULES) -> Column:
    """The longest fitting rule as struct(rule, verdict), or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        site, _, rest = rule.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith("/" + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def telling_tokens(pages: DataFrame, least: float) -> DataFrame:
    """``token, alike, certain``: the tokens that can take part in a rule worth mining for.

    ``pages`` has ``page``, ``tokens`` and ``bad``. Tokens on fewer than ``least`` bad
    pages are in no rule. Tokens that stand on the very same pages say the same, so all
    are ``alike`` the first of them. A token that only bad pages have is ``certain``: no
    combination improves on it. Without these three steps, a template of a few dozen
    shared words would make billions of combinations.
    """
    held = pages.select("page", "bad", F.explode("tokens").alias("token"))
    sums = held.groupBy("token").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("bad").cast("bigint")).alias("n_bad"),
        F.bit_xor(F.xxhash64("page")).alias("a"), F.bit_xor(F.xxhash64("page", F.lit(1))).alias("b"))
    same_pages = Window.partitionBy("n", "n_bad", "a", "b")
    return (sums.filter(F.col("n_bad") >= least)
            .select("token", F.min("token").over(same_pages).alias("alike"), (F.col("n") == F.col("n_bad")).alias("certain"), "n"))


def mine_rules(labelled: DataFrame, min_support: float = 0.001, min_pages: int = 20, min_confidence: float = 0.5,
               min_lift: float = 1.5) -> DataFrame:
    """Token combinations that go with bad pages: tokens, confidence, support.

    ``labelled`` has ``url`` and ``bad``. A combination counts when it is found
    on the share ``min_support`` of the labelled pages and on ``min_pages`` at
    least, since fewer pages prove nothing. It is dropped when one of its
    tokens is already a rule of at least the same confidence. Of tokens that always
    occur together, combinations name the first only.
    """
    pages = cut_lineage(labelled.filter(F.col("url").isNotNull()).select(
        F.monotonically_increasing_id().alias("page"), url_tokens(F.col("url")).alias("tokens"),
        F.coalesce("bad", F.lit(False)).alias("bad")))
    n, n_bad = pages.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.col("bad").cast("bigint")), F.lit(0))).first()
    support = min(1.0, max(min_support, min_pages / max(n, 1)))
    telling = cut_lineage(telling_tokens(pages, support * n))
    mined = telling.filter(~F.col("certain") & (F.col("token") == F.col("alike"))).select("token")
    items = pages.select("page", F.explode("tokens").alias("token")).join(mined, "token").groupBy("page").agg(
        F.collect_list("token").alias("items"))
    baskets = cut_lineage(pages.join(items, "page", "left").select(F.concat(
        F.coalesce("items", F.array().cast("array<string>")),
        F.when(F.col("bad"), F.array(F.lit(BAD))).otherwise(F.array().cast("array<string>"))).alias("items")))
    found = (FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(baskets)
             .associationRules.filter((F.col("consequent")[0] == BAD) & (F.col("lift") >= min_lift))
             .select(F.sort_array("antecedent").alias("tokens"), "confidence", "support"))
    # Single tokens count each for itself; the certain ones have confidence 1, so their lift is one over the share of bad pages.
    sure = telling.filter(F.col("certain") & F.lit(n >= min_lift * n_bad)).select(
        F.array("token").alias("tokens"), F.lit(1.0).alias("confidence"), (F.col("n") / n).alias("support"))
    alike = telling.filter(~F.col("certain") & (F.col("token") != F.col("alike"))).select("token", F.array("alike").alias("tokens"))
    twins = found.join(alike, "tokens").select(F.array("token").alias("tokens"), "confidence", "support")
    rules = cut_lineage(found.unionByName(sure).unionByName(twins))
    parts = rules.select("tokens", "confidence", F.explode("tokens").alias("token"))
    single = rules.filter(F.size("tokens") == 1).select(F.col("tokens")[0].alias("token"),
                                                        F.col("confidence").alias("part_confidence"))
    redundant = (parts.filter(F.size("tokens") > 1).join(single, "token")
                 .filter(F.col("part_confidence") >= F.col("confidence")).select("tokens").distinct())
    return rules.join(redundant, "tokens", "left_anti")


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The most confident mined rule of each distinct URL that has one."""
    tokens = urls.select("url").distinct().withColumn("url_tokens", url_tokens(F.col("url")))
    posts = tokens.select("url", "url_tokens", F.explode("url_tokens").alias("token"))
    used = rules.select(F.explode("tokens").alias("token")).distinct()
    frequency = posts.join(used, "token", "left_semi").groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    index = (rules.select("tokens", "confidence", F.explode("tokens").alias("token"))
             .join(frequency, "token", "left")
             .groupBy("tokens", "confidence")
             .agg(F.min_by("token", F.struct(F.coalesce("n", F.lit(0)), "token")).alias("token")))
    return (posts.join(index, "token")
            .filter(F.size(F.array_except("tokens", "url_tokens")) == 0)
            .groupBy("url").agg(F.max(F.struct("confidence", "tokens")).alias("best"))
            .select("url", F.col("best.tokens").alias("mined_tokens"), F.col("best.confidence").alias("confidence")))


def filter_urls(pages: DataFrame, labelled: DataFrame, rules: tuple = SITE_RULES, **mining) -> DataFrame:
    """Host, path, written rule, verdict and mined rule of every page."""
    url = F.col("url")
    pages = pages.select("page_id", "url")
    matched = match_rules(pages.filter(url.isNotNull()), mine_rules(labelled, **mining))
    judged = (pages.withColumn("host", host_of(url)).withColumn("path", path_of(url))
              .withColumn("site", site_rule(F.col("host"), F.col("path"), rules))
              .join(matched, "url", "left"))
    mined = F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("site.rule").alias("rule"),
                         F.coalesce("site.verdict", mined).alias("verdict"), "mined_tokens", "confidence")


def run_filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages judged with rules mined from labels of low quality or toxicity."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    bad = F.coalesce((F.col("quality") == 0) | (F.col("toxic") == 1), F.lit(False))
    labelled = pages.select("page_id", "url").join(
        labels.select(F.col("doc_id").alias("page_id"), bad.alias("bad")), "page_id").select("url", "bad")
    return filter_urls(pages, labelled)

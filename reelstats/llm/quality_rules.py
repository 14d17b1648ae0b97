"""Document quality rules: base counts and distribution divergence.

A document is compared with the reference of its language: how its characters
divide into classes, and how often it uses the language's most common short
words. The distance is the Jensen-Shannon distance (square root of the
divergence in bits, 0 to 1). Encoded, shouted or table-like text differs from
running text in one of the two histograms.

Common words are a fixed part of a language, so a text without any of them has
a certain word distance, often well below that of a text that overuses them.
A text whose distance is nearer to that than to what chance alone gives a text
of its length lacks the language's words: it is reversed, gibberish or in
another language.

References are learned from the corpus itself. One pass over the texts keeps a
few counts per document; references and verdicts are then worked out from that
small table. Everything is DataFrame expressions; no text is shuffled.

Defined cases: a null text counts as empty; short documents are not compared at
all. A document whose language is null, or has too little text for a reference,
is compared with the nearest of all references. Its script may be unlike theirs,
so letters outside ASCII then count as lower-case ones, and missing common words
say nothing. Repeated rows are judged each on its own.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.session import cut_lineage
from reelstats.sources.tables import table_path

BLANKS = " \t\n\x0b\x0c\r"
SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
WINDOW = 8
CLASSES = ("lower", "upper", "digit", "space", "punctuation", "other")

# Common words are looked for among words of at most this many code points.
SHORT_WORD = 4
COMMON_WORDS = 32
# A language gets its own reference from this many documents and words on,
# however large the corpus is.
MIN_LANG_DOCS = 10
MIN_LANG_WORDS = 2000
# The only reference when no language has enough text for one.
CORPUS = "*"


def _length(column: str) -> Column:
    return F.length(column).cast("long")


def _combined(hashes: str, step: int) -> Column:
    """Hash of each element with the one ``step`` later (alone at the end)."""
    return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + step)))


def document_profile(docs: DataFrame) -> DataFrame:
    """Counts of every whole text that the rules need, one row per document.

    Window hashes are built by doubling (pairs, fours, eights), and repeated
    windows and words are found by sorting a document's own array, so a text
    that repeats itself throughout costs no more than any other.
    """
    text = docs.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text"))
    arrays = text.select(
        "doc_id", "lang", _length("text").alias("n_chars"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.split(F.btrim("text", F.lit(BLANKS)), SPACE).alias("words"),
        F.regexp_replace("text", "[a-z]+", "").alias("no_lower"))
    arrays = arrays.withColumn("words", F.when(F.get("words", F.lit(0)) == "", F.array().cast("array<string>"))
                               .otherwise(F.col("words")))
    hashed = arrays.select(
        "doc_id", "lang", "n_chars", _length("no_lower").alias("not_lower"),
        F.regexp_replace("no_lower", SPACE, "").alias("rest"),
        F.size("words").cast("long").alias("n_words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("ones"),
        F.sort_array(F.transform(F.filter("words", lambda w: F.length(w) <= SHORT_WORD), lambda w: F.lower(w)))
        .alias("short"))
    pairs = hashed.withColumn("pairs", _combined("ones", 1)).drop("ones")
    fours = pairs.withColumn("fours", _combined("pairs", 2)).drop("pairs")
    # Eight repeated words hold repeated fours, so most texts need no eights.
    eights = fours.withColumn("eights", F.when(
        (F.size("fours") > WINDOW) & (F.size(F.array_distinct("fours")) < F.size("fours")),
        F.slice(_combined("fours", 4), F.lit(1), F.size("fours") - (WINDOW - 1)))).drop("fours")
    ordered = eights.withColumn("ordered", F.when(
        F.size(F.array_distinct("eights")) < F.size("eights"),
        F.sort_array(F.transform("eights", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))).drop("eights")

    def if_repeated(pair: Column, i: Column) -> Column:
        before, after = F.get("ordered", i - 1)["h"], F.get("ordered", i + 1)["h"]
        return F.when(before.eqNullSafe(pair["h"]) | after.eqNullSafe(pair["h"]), pair["i"])

    def first_of_run(word: Column, i: Column) -> Column:
        return F.when(~word.eqNullSafe(F.get("short", i - 1)), i)

    def present(array: Column) -> Column:
        return F.filter(array, lambda x: x.isNotNull())

    starts = ordered.select(
        "*", F.sort_array(present(F.transform("ordered", if_repeated))).alias("starts"),
        present(F.transform("short", first_of_run)).alias("runs"), _length("rest").alias("n_rest"),
        *[(F.length("rest") - F.length(F.regexp_replace("rest", found, ""))).cast("long").alias(name)
          for name, found in (("n_symbols", SYMBOLS), ("upper", "[A-Z]+"), ("digit", "[0-9]+"),
                              ("other", r"[^\x00-\x7F]+"))])
    covered = F.aggregate(
        F.transform("starts", lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get("starts", i + 1) - p, F.lit(WINDOW)))),
        F.lit(0).cast("long"), lambda total, n: total + n)
    return starts.select(
        "doc_id", "lang", "n_words", (F.col("n_chars") - F.col("not_lower") + F.col("n_rest")).alias("word_chars"),
        "n_symbols", "n_dup_lines", F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.array(F.col("n_chars") - F.col("not_lower"), "upper", "digit", F.col("not_lower") - F.col("n_rest"),
                F.col("n_rest") - F.col("upper") - F.col("digit") - F.col("other"), "other").alias("classes"),
        F.transform("runs", lambda start, i: F.struct(
            F.get("short", start).alias("word"),
            (F.coalesce(F.get("runs", i + 1), F.size("short")) - start).cast("long").alias("n"))).alias("short_words"))


def language_references(profile: DataFrame, common_words: int = COMMON_WORDS, min_docs: int = MIN_LANG_DOCS,
                        min_words: int = MIN_LANG_WORDS) -> DataFrame:
    """Class shares and common-word shares of each language with enough text.

    Columns: ref_lang, ref_classes (array of shares in the order of CLASSES),
    ref_words (word to share of all words). Without any such language there is
    one row for the whole corpus.
    """
    per_lang = cut_lineage(profile.groupBy("lang").agg(
        F.count(F.lit(1)).alias("docs"), F.sum("n_words").alias("words"),
        *[F.sum(F.col("classes")[i]).alias(c) for i, c in enumerate(CLASSES)]))
    own = per_lang.filter(F.col("lang").isNotNull() & (F.col("docs") >= min_docs) & (F.col("words") >= min_words))
    if own.isEmpty():
        profile, own = profile.withColumn("lang", F.lit(CORPUS)), per_lang.withColumn("lang", F.lit(CORPUS))
    totals = own.groupBy(F.col("lang").alias("ref_lang")).agg(*[F.sum(c).alias(c) for c in ("words", *CLASSES)])
    counts = (profile.select(F.col("lang").alias("ref_lang"), F.explode("short_words").alias("s"))
              .filter(F.col("ref_lang").isNotNull())
              .groupBy("ref_lang", "s.word").agg(F.sum("s.n").alias("n")))
    # Spark cuts each language to its first ranks within every task, before the shuffle.
    by_count = Window.partitionBy("ref_lang").orderBy(F.desc("n"), F.desc("word"))
    top = (counts.withColumn("rank", F.row_number().over(by_count)).filter(F.col("rank") <= common_words)
           .groupBy("ref_lang").agg(F.sort_array(F.collect_list(F.struct("n", "word")), asc=False).alias("top")))
    chars = F.greatest(sum(F.col(c) for c in CLASSES), F.lit(1))
    return totals.join(top, "ref_lang", "left").select(
        "ref_lang", F.array(*[F.col(c) / chars for c in CLASSES]).alias("ref_classes"),
        F.map_from_entries(F.transform(F.coalesce("top", F.array().cast("array<struct<n:bigint,word:string>>")),
                                       lambda t: F.struct(t["word"], t["n"] / F.col("words")))).alias("ref_words"))


def _term(p: Column, q: Column) -> Column:
    """One bin's part of the Jensen-Shannon divergence in bits."""
    def half(x: Column) -> Column:
        return F.when(x > 0, x / 2 * F.log2(2 * x / (p + q))).otherwise(F.lit(0.0))
    return half(p) + half(q)


def _distance(divergence: Column) -> Column:
    return F.sqrt(F.greatest(F.lit(0.0), F.least(F.lit(1.0), divergence)))


def _sum(array: Column) -> Column:
    return F.aggregate(array, F.lit(0.0), lambda total, x: total + x)


def _one_script(classes: Column) -> Column:
    """Class counts or shares with the characters outside ASCII added to the lower-case letters."""
    last = len(CLASSES) - 1
    return F.array(classes[0] + classes[last], *[classes[i] for i in range(1, last)])


def _compare(pairs: DataFrame, min_chars: int, min_words: int) -> DataFrame:
    """Adds both distances between a document and the reference in its row; null for short documents."""
    words = F.col("n_words")
    class_divergence = _sum(F.zip_with(F.transform("classes", lambda n: n / F.col("n_all")), "ref_classes", _term))
    matched = _sum(F.transform("common", lambda s: _term(s["n"] / words, F.col("ref_words")[s["word"]])
                               - F.col("ref_words")[s["word"]] / 2))
    return (pairs.withColumn("common", F.filter("short_words", lambda s: F.map_contains_key("ref_words", s["word"])))
            .withColumn("n_all", _sum(F.transform("classes", lambda n: n.cast("double"))))
            .withColumn("seen", _sum(F.transform("common", lambda s: s["n"] / words)))
            .withColumn("expected", _sum(F.map_values("ref_words")))
            .withColumn("class_distance", F.when(F.col("n_all") >= min_chars, _distance(class_divergence)))
            .withColumn("word_distance", F.when(words >= min_words, _distance(
                matched + F.col("expected") / 2 + _term(1 - F.col("seen"), 1 - F.col("expected"))))))


def _lacks_words() -> Column:
    """Whether ``word_distance`` is nearer to that of a text without any common word than to chance.

    Chance adds about 1 / (8 ln 2) to the divergence for each bin and word drawn.
    """
    without = F.col("expected") / 2 + _term(F.lit(1.0), 1 - F.col("expected"))
    chance = (F.size("ref_words") + 1) / (8 * math.log(2) * F.col("n_words"))
    return (F.col("seen") < F.col("expected")) & (2 * F.pow("word_distance", F.lit(2)) > without + chance)


def judge_documents(docs: DataFrame, max_class_distance: float = 0.3, max_word_distance: float = 0.45,
                    min_chars: int = 200, min_words: int = 50) -> DataFrame:
    """Base counts, distances to the language reference and the verdict per document.

    ``base_failed``: fewer than 20 words, or over 30 % of the words repeat in
    8-word windows. Otherwise a document is kept unless a distance exceeds its
    maximum or the language's common words are missing; the class distance needs
    ``min_chars`` characters and the word distance ``min_words`` words, and is
    null below that.
    """
    profile = cut_lineage(document_profile(docs)).withColumn("row", F.monotonically_increasing_id())
    refs = F.broadcast(cut_lineage(language_references(profile)))
    own = F.col("lang") == F.col("ref_lang")
    too_far = F.col("word_distance") > max_word_distance
    judged = _compare(profile.join(refs, own), min_chars, min_words).withColumn("odd_words", too_far | _lacks_words())
    other = profile.join(refs, own, "left_anti").crossJoin(refs)
    for classes in ("classes", "ref_classes"):
        other = other.withColumn(classes, _one_script(F.col(classes)))
    counts = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    distances = ("class_distance", "word_distance", "odd_words")
    nearest = (_compare(other, min_chars, min_words)
               .withColumn("odd_words", too_far & (F.col("seen") > F.col("expected")))
               .groupBy("row", *counts).agg(*[F.min(d).alias(d) for d in distances]))
    columns = [*counts, *distances]
    scored = judged.select(columns).unionByName(nearest.select(columns)).withColumn(
        "base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
    near = ((F.coalesce("class_distance", F.lit(0.0)) <= max_class_distance)
            & ~F.coalesce("odd_words", F.lit(False)))
    return scored.select(*counts, "base_failed", (~F.col("base_failed") & near).alias("kept"),
                         "class_distance", "word_distance")


def run_judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return judge_documents(spark.read.parquet(table_path(data_dir, "documents")))

"""Languages of a document as a mixture, from letter trigrams.

Trigram counts per language are learned from labelled documents. For a text,
every word gets its likelihood under each language, and
expectation-maximisation finds the shares of the languages that explain all
words best. How many languages a text has is decided by penalised likelihood:
another language is accepted only while it gains more than half the logarithm
of the number of words, times ``penalty``.

Defined cases: a text that is null or has no letter is ``und`` with score 0.
Documents with a null language teach nothing. Every other language is learned,
however rare. If nothing can be learned, every text is ``und``.
"""

from __future__ import annotations

import re
import sys
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.sources.tables import table_path

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUCKETS = 1 << 15
# Probability that every language leaves to trigrams it was not seen with. It is
# the same for all, so that a language with little text does not attract odd words.
UNSEEN = 0.02
WORD = re.compile(r"[^\W\d_]+")
TEXTS = 256


def letter_words(text: str | None) -> list[str]:
    """The words of a text in lower case; signs for numbers, such as fractions, are no letters."""
    return [w for w in WORD.findall((text or "").lower()) if w.isalpha() or not w.isnumeric()]


def trigrams(joined: str) -> np.ndarray:
    """Bucket of the trigram that starts at each character of space-joined words."""
    codes = np.frombuffer(joined.encode("utf-32-le", "replace"), dtype="<u4").astype(np.uint64)
    mixed = codes[:-2] * np.uint64(0x9E3779B1) + codes[1:-1] * np.uint64(0x85EBCA77) + codes[2:] * np.uint64(0xC2B2AE3D)
    return ((mixed ^ (mixed >> np.uint64(15))) % np.uint64(BUCKETS)).astype(np.int64)


def learn_languages(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and the log probability of each trigram bucket in them (buckets by languages)."""
    known = docs.filter(F.col("lang").isNotNull())

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = defaultdict(lambda: np.zeros(BUCKETS, dtype=np.int64))
        for frame in frames:
            for lang, text in zip(frame["lang"], frame["text"]):
                words = letter_words(text)
                if words:
                    sums[lang] += np.bincount(trigrams(" " + " ".join(words) + "  "), minlength=BUCKETS)
        for lang, n in sums.items():
            seen = np.flatnonzero(n)
            yield pd.DataFrame({"lang": lang, "bucket": seen, "n": n[seen]})

    counts = (known.select("lang", "text")
              .mapInPandas(count, "lang string, bucket int, n bigint")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages, column = np.unique(counts["lang"].to_numpy(dtype=str), return_inverse=True)
    model = np.zeros((BUCKETS, len(languages)))
    model[counts["bucket"].to_numpy(dtype=np.int64), column] = counts["n"].to_numpy(dtype=float)
    return languages.tolist(), np.log((1 - UNSEEN) * model / model.sum(axis=0) + UNSEEN / BUCKETS)


def word_likelihoods(words: list[str], model: np.ndarray) -> np.ndarray:
    """Log likelihood of each word (rows) under each language, from the trigrams that start in it."""
    joined = " " + " ".join(words) + "  "
    scores = model[trigrams(joined)]
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    return np.add.reduceat(scores, np.cumsum(lengths + 1) - lengths - 1, axis=0)


def mixture(like: np.ndarray, offsets: np.ndarray, shares: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Language shares and log likelihood of many documents by expectation-maximisation.

    ``like`` has a row per word, ``offsets`` tell where documents start, and a
    share of zero keeps a language out.
    """
    sizes = np.diff(np.r_[offsets, len(like)])
    for _ in range(steps):
        joint = like * np.repeat(shares, sizes, axis=0)
        joint /= joint.sum(axis=1, keepdims=True)
        shares = np.add.reduceat(joint, offsets, axis=0) / sizes[:, None]
    total = np.log((like * np.repeat(shares, sizes, axis=0)).sum(axis=1))
    return shares, np.add.reduceat(total, offsets)


def infer_mixtures(texts: list[str | None], model: np.ndarray, penalty: float, steps: int = 8) -> np.ndarray:
    """Language shares per text; all zero where a text has no letter."""
    result = np.zeros((len(texts), model.shape[1]))
    index: dict[str, int] = defaultdict()
    index.default_factory = index.__len__
    words = [[index[w] for w in letter_words(t)] for t in texts]
    filled = np.array([i for i, w in enumerate(words) if w], dtype=np.int64)
    if not len(filled) or not model.shape[1]:
        return result
    logs = word_likelihoods(list(index), model)
    like = np.exp(np.maximum(logs - logs.max(axis=1, keepdims=True), -30))
    sizes = np.array([len(words[i]) for i in filled])
    like = like[np.concatenate([np.asarray(words[i], dtype=np.int64) for i in filled])]
    offsets = np.cumsum(sizes) - sizes
    n_lang = like.shape[1]
    full, _ = mixture(like, offsets, np.full((len(filled), n_lang), 1 / n_lang), steps)
    rank = np.argsort(np.argsort(-full, axis=1, kind="stable"), axis=1, kind="stable")
    best = (rank == 0).astype(float)
    _, score = mixture(like, offsets, best, 0)
    open_ = np.arange(len(filled))
    for k in range(2, n_lang + 1):
        rows = np.concatenate([np.arange(offsets[i], offsets[i] + sizes[i]) for i in open_])
        start = np.where(rank[open_] < k, np.maximum(full[open_], 1e-3), 0)
        shares, gained = mixture(like[rows], np.cumsum(sizes[open_]) - sizes[open_],
                                 start / start.sum(axis=1, keepdims=True), steps)
        better = gained - score[open_] > penalty * np.log(sizes[open_] + 1) / 2
        open_, shares, gained = open_[better], shares[better], gained[better]
        if not len(open_):
            break
        best[open_], score[open_] = shares, gained
    result[filled] = best
    return result


def identify(docs: DataFrame, languages: list[str], model: np.ndarray, penalty: float = 4.0) -> DataFrame:
    """``doc_id, lang_pred, score, lang_shares``: the main language, its share, and all shares."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), TEXTS):
                part = frame.iloc[at:at + TEXTS]
                shares = infer_mixtures(part["text"].tolist(), model, penalty)
                top, known = shares.argmax(axis=1) if languages else None, shares.sum(axis=1) > 0
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].to_numpy(),
                    "lang_pred": [languages[t] if k else "und" for t, k in zip(top, known)] if languages else "und",
                    "score": np.minimum(shares.max(axis=1, initial=0), 1.0),
                    "lang_shares": [{languages[j]: float(s[j]) for j in np.flatnonzero(s)} for s in shares]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        run, f"doc_id {kind}, lang_pred string, score double, lang_shares map<string,double>")


def identify_languages(docs: DataFrame, folds: int = 4, held: int = 2) -> DataFrame:
    """Predictions by a model that never saw the held-out fold."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == held
    predicted = identify(docs, *learn_languages(docs.filter(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "lang_shares")


def run_identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    return identify_languages(spark.read.parquet(table_path(data_dir, "documents")))

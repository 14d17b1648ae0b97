"""Quality scores from Naive Bayes support vectors.

A text is described by the n-grams it holds, each counted once: single words, word
pairs, and runs of up to three word forms. A word's form is its letter case, the
signs around it, or the remark that it repeats the word before; forms tell shouting,
sign clutter, tables and stuck text apart whatever the words are.

Every n-gram is scaled by its log-count ratio, how much larger a share of the good
documents holds it than of the bad ones. A linear model with hinge loss is fitted to
the scaled indicators by dual coordinate descent, and its margins are turned into
probabilities on documents kept out of the fit.

Training uses a bounded sample of labelled documents; scoring runs over every whole
text. Neither language, source nor document id is an input of a score.

Defined cases: null, empty and blank texts hold no n-gram and get the score of the
bias alone. Null labels count as missing; repeated labels of a document count once,
the lower one. With labels of one class only, or none, every document gets that
class's label, or 0.5. Texts of any length are read whole, a piece at a time. Empty
tables give no rows; extra columns are ignored.
"""

from __future__ import annotations

import re
import sys
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.sources.tables import table_path

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# N-grams are told apart by hash: 2 ** BITS buckets.
BITS = 20
# Bounds of the training sample: documents, and characters on average.
MAX_DOCUMENTS = 12_000
MAX_CHARACTERS = 60_000_000
CACHE_WORDS = 500_000
# Words turned into n-grams at once; whole texts are shorter as a rule.
PIECE = 200_000
ODD = np.uint64(0x9E3779B97F4A7C15)
REPEAT = np.uint64(1)
WORDS = re.compile(r"\S+")
SIGNS = re.compile(r"[^\W_]+")
# N-gram weights by bucket, bias, and the slope and offset of the probability.
Model = tuple[np.ndarray, float, float, float]


def word_form(word: str) -> str:
    """Letter case and the first signs before and after the letters."""
    letters = SIGNS.search(word)
    if not letters:
        return word[:3]
    bare = letters[0]
    case = "9" if bare.isdigit() else "A" if bare.isupper() and len(bare) > 1 else "a"
    return word[:letters.start()][:2] + case + word[letters.end():][:3]


class WordCodes(dict):
    """Hashes of each word seen (upper half) and of its form (lower half)."""

    def __missing__(self, word: str) -> int:
        if len(self) > CACHE_WORDS:
            self.clear()
        as_bytes = word.lower().encode("utf-8", "replace")
        self[word] = code = zlib.crc32(as_bytes) << 32 | zlib.crc32(word_form(word).encode("utf-8", "replace"))
        return code


def _buckets(kind: int, *codes: np.ndarray) -> np.ndarray:
    h = np.full(len(codes[0]), kind, dtype=np.uint64)
    for code in codes:
        h = (h ^ code) * ODD
        h ^= h >> np.uint64(29)
    return (h * ODD) >> np.uint64(64 - BITS)


def ngrams(text: str | None, known: WordCodes) -> np.ndarray:
    """Buckets of the n-grams that a text holds, each once."""
    found, codes = [np.zeros(0, dtype=np.uint64)], []

    def piece() -> None:
        both = np.array(codes, dtype=np.uint64)
        word, form = both >> np.uint64(32), both & np.uint64(0xFFFFFFFF)
        form[1:][word[1:] == word[:-1]] = REPEAT
        if len(found) > 1:
            # The first word only tells whether the second repeats it.
            word, form = word[1:], form[1:]
        found.append(np.unique(np.concatenate([
            _buckets(1, word), _buckets(2, word[:-1], word[1:]), _buckets(3, form),
            _buckets(4, form[:-1], form[1:]), _buckets(5, form[:-2], form[1:-1], form[2:])])))

    for word in (text or "").split() if len(text or "") < PIECE else (m[0] for m in WORDS.finditer(text)):
        codes.append(known[word])
        if len(codes) == PIECE:
            piece()
            del codes[:-3]
    if codes:
        piece()
    return (found[-1] if len(found) == 2 else np.unique(np.concatenate(found))).astype(np.int64)


def log_count_ratios(docs: list[np.ndarray], good: np.ndarray, min_documents: int = 3) -> np.ndarray:
    """Per bucket, the log of its share of good documents over its share of bad ones.

    Both shares are raised by one document of the smaller class, so an n-gram seen
    a few times says little whichever class is larger. N-grams of fewer than
    ``min_documents`` documents get 0.
    """
    def held_by(chosen: np.ndarray) -> np.ndarray:
        return np.bincount(np.concatenate([docs[i] for i in np.flatnonzero(chosen)]), minlength=1 << BITS)

    a, b, least = held_by(good), held_by(~good), 1 / min(good.sum(), (~good).sum())
    ratios = np.log((a / good.sum() + least) / (b / (~good).sum() + least))
    return np.where(a + b >= min_documents, ratios, 0)


def _scaled(doc: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    doc = doc[ratios[doc] != 0]
    values = ratios[doc]
    return doc, values / (np.sqrt(len(doc)) or 1)


def fit_hinge(rows: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray, size: int, cost: float = 1.0,
              passes: int = 20, tolerance: float = 1e-3, seed: int = 1) -> tuple[np.ndarray, float]:
    """Weights and bias minimising |w|^2 / 2 + cost * sum of hinge losses, by dual coordinate descent.

    ``rows`` hold (positions, values) of each example. One dual variable at a time
    is set to its best value between 0 and ``cost``.
    """
    w, bias = np.zeros(size), 0.0
    sign = np.where(good, 1.0, -1.0)
    dual = np.zeros(len(rows))
    squares = [float(v @ v) + 1 for _, v in rows]
    order = np.random.default_rng(seed)
    for _ in range(passes):
        largest = 0.0
        for i in order.permutation(len(rows)):
            at, values = rows[i]
            slope = sign[i] * (w[at] @ values + bias) - 1
            new = min(max(dual[i] - slope / squares[i], 0.0), cost)
            step = (new - dual[i]) * sign[i]
            if step:
                w[at] += step * values
                bias += step
                dual[i] = new
                largest = max(largest, abs(step))
        if largest < tolerance:
            break
    return w, bias


def fit_probability(margins: np.ndarray, good: np.ndarray, steps: int = 100) -> tuple[float, float]:
    """Slope and offset of the logistic curve that turns margins into probabilities, by Newton steps."""
    n_good, n_bad = good.sum(), (~good).sum()
    target = np.where(good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    x = np.column_stack([margins, np.ones(len(margins))])
    w = np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        move = np.linalg.solve(curve, x.T @ (p - target) + 1e-3 * w)
        w -= move * min(1, 2 / np.abs(move).max(initial=1e-12))
        if np.abs(move).max() < 1e-6:
            break
    return max(float(w[0]), 0.0), float(w[1])


def fit(docs: list[np.ndarray], good: np.ndarray) -> Model:
    """The model of documents given as n-gram buckets; every fifth one is kept for the probabilities."""
    nothing = np.zeros(1 << BITS, dtype=np.float32)
    if good.all() or not good.any():
        share = good.mean() if len(good) else 0.5
        return nothing, 0.0, 0.0, float(60 * share - 30)
    kept_out = np.arange(len(docs)) % 5 == 0
    if len(set(good[kept_out])) < 2 or len(set(good[~kept_out])) < 2:
        kept_out[:] = False
    ratios = log_count_ratios([d for d, out in zip(docs, kept_out) if not out], good[~kept_out])
    rows = [_scaled(d, ratios) for d in docs]
    w, bias = fit_hinge([r for r, out in zip(rows, kept_out) if not out], good[~kept_out], 1 << BITS)
    judged = kept_out if kept_out.any() else ~kept_out
    margins = np.array([w[at] @ values + bias for at, values in rows])
    slope, offset = fit_probability(margins[judged], good[judged])
    return np.where(ratios != 0, w * ratios, np.nan).astype(np.float32), bias, slope, offset


def score(text: str | None, model: Model, known: WordCodes) -> float:
    """The probability that a text is good."""
    weights = model[0][ngrams(text, known)]
    weights = weights[~np.isnan(weights)]
    margin = float(weights.sum(dtype=np.float64)) / (np.sqrt(len(weights)) or 1) + model[1]
    return float(1 / (1 + np.exp(-np.clip(model[2] * margin + model[3], -30, 30))))


def fold(doc_id: Column, folds: int) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def train(docs: DataFrame, labels: DataFrame, max_documents: int = MAX_DOCUMENTS,
          max_characters: int = MAX_CHARACTERS) -> Model:
    """Fit on the labelled documents, at most about ``max_documents`` with ``max_characters``, chosen by hash."""
    known = (labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
             .groupBy("doc_id").agg(F.min("quality").alias("quality")))
    rows, length = docs.agg(F.count(F.lit(1)), F.coalesce(F.avg(F.length("text")), F.lit(0))).first()
    n = min(max_documents, max_characters / max(length, 1))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1_000_000)) / 1_000_000
    chosen = F.broadcast(known.filter(draw < n / max(known.count(), 1)))

    def features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = WordCodes()
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"].astype(str), "good": frame["quality"] == 1,
                                "grams": [ngrams(t, codes) for t in frame["text"]]})

    sample = (docs.select("doc_id", "text").join(chosen, "doc_id")
              .mapInPandas(features, "doc_id string, good boolean, grams array<int>").toArrow()
              .sort_by("doc_id").combine_chunks())
    grams = [g.values.to_numpy() for g in sample["grams"]]
    return fit(grams, sample["good"].to_numpy())


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = 5, threshold: float = 0.3) -> DataFrame:
    """``doc_id, held_out, score, predicted`` by a model that never saw the labels of the held-out fold."""
    held_out = fold(F.col("doc_id"), folds) == 0
    model = docs.sparkSession.sparkContext.broadcast(train(docs.filter(~held_out), labels.filter(~held_out)))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordCodes()
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"],
                                "score": np.array([score(t, model.value, known) for t in frame["text"]], dtype=float)})

    scored = docs.select("doc_id", "text").mapInPandas(run, docs.select("doc_id").schema.add("score", "double"))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def run_score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_quality(spark.read.parquet(table_path(data_dir, "documents")),
                         spark.read.parquet(table_path(data_dir, "labels")))

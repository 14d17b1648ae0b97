"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

A linear model over word features is trained with the non-negative
positive-unlabelled risk: the loss on unlabelled text is corrected by the share
of toxic documents expected in it, and when that corrected part turns negative
(the model has begun to memorise) the step goes the other way.

Training uses a bounded sample of feature lists; scoring runs over every whole
text. Neither language, source nor document id is an input of a score.

Defined cases: null, empty and wordless texts get the score of the bias alone.
Labels that are null count as missing. Without any toxic example, or when too few
examples share a feature that sets them apart, every document scores 0.
"""

from __future__ import annotations

import re
import sys
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.sources.tables import table_path

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUCKETS = 1 << 20
STEM = 4
# Bounds of the training sample, in documents.
MAX_TOXIC = 3000
MAX_UNLABELLED = 9000
CACHE_WORDS = 500_000
# The bias of a model that has nothing to tell toxic text by.
NOT_TOXIC = -30.0
Model = tuple[np.ndarray, np.ndarray, float]
NOT_LETTERS = re.compile(r"[\W\d_]+")


def word_features(word: str) -> tuple[int, ...]:
    """Buckets of the bare lower-case word and of its stem (its first letters)."""
    bare = NOT_LETTERS.sub("", word)
    if not bare:
        return ()
    return (zlib.crc32(b"w" + bare.encode("utf-8", "replace")) % BUCKETS,
            zlib.crc32(b"s" + bare[:STEM].encode("utf-8", "replace")) % BUCKETS)


class WordTable(dict):
    """Remembers what ``of`` gives for each word seen; starts anew when it grows too large."""

    def __init__(self, of: Callable):
        super().__init__()
        self.of = of

    def __missing__(self, word: str):
        if len(self) > CACHE_WORDS:
            self.clear()
        self[word] = value = self.of(word)
        return value


def text_words(text: str | None) -> set[str]:
    return set((text or "").lower().split())


def fit_positive_unlabelled(positive: list, unlabelled: list, prior: float, steps: int = 60, rate: float = 0.1,
                            decay: float = 2e-4, min_documents: int = 5, min_lift: float = 3.0) -> tuple[np.ndarray, np.ndarray, float]:
    """Feature buckets, their weights and the bias minimising the non-negative risk.

    The risk is prior * E+[loss(z)] + max(0, Eu[loss(-z)] - prior * E+[loss(-z)])
    with the logistic loss. Only features are used that occur in
    ``min_documents`` positive documents or more, and ``min_lift`` times as
    often there as in clean text; the rest is the language's common stock. How
    often clean text has a feature follows from the unlabelled text and the prior.
    """
    def shares(docs: list) -> np.ndarray:
        return np.bincount(np.concatenate([np.asarray(d, dtype=np.int64) for d in docs]), minlength=BUCKETS) / len(docs)

    toxic_share, any_share = shares(positive), shares(unlabelled)
    clean_share = np.maximum(any_share - prior * toxic_share, 0) / (1 - prior)
    buckets = np.flatnonzero((toxic_share * len(positive) >= min_documents) & (toxic_share >= min_lift * clean_share))
    if not len(buckets):
        return buckets, np.zeros(0), NOT_TOXIC

    def flat(docs: list) -> tuple[np.ndarray, np.ndarray, int]:
        values = np.concatenate([np.asarray(d, dtype=np.int64) for d in docs])
        owner = np.repeat(np.arange(len(docs)), [len(d) for d in docs])
        at = np.minimum(np.searchsorted(buckets, values), len(buckets) - 1)
        known = buckets[at] == values
        return owner[known], at[known], len(docs)

    samples = [flat(positive), flat(unlabelled)]
    w = np.zeros(len(buckets) + 1)
    w[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        z = [np.bincount(o, weights=w[f], minlength=n) + w[-1] for o, f, n in samples]
        toxic = [1 / (1 + np.exp(-np.clip(x, -30, 30))) for x in z]

        def gradient(k: int, slope: np.ndarray) -> np.ndarray:
            o, f, n = samples[k]
            return np.append(np.bincount(f, weights=slope[o], minlength=len(buckets)), slope.sum()) / n

        clean_risk = np.logaddexp(0, z[1]).mean() - prior * np.logaddexp(0, z[0]).mean()
        clean = gradient(1, toxic[1]) - prior * gradient(0, toxic[0])
        g = prior * gradient(0, toxic[0] - 1) + clean if clean_risk >= 0 else -clean
        g[:-1] += decay * w[:-1]
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        w -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return buckets, w[:-1], float(w[-1])


def fold(doc_id: Column, folds: int) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def train(docs: DataFrame, labels: DataFrame, max_toxic: int = MAX_TOXIC,
          max_unlabelled: int = MAX_UNLABELLED) -> Model:
    """Fit on at most about ``max_toxic`` toxic and ``max_unlabelled`` other documents, chosen by hash."""
    known = labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
    n, toxic = known.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.col("toxic")), F.lit(0))).first()
    if not toxic:
        return np.zeros(0, dtype=np.int64), np.zeros(0), NOT_TOXIC
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    confirmed = F.broadcast(known.filter((F.col("toxic") == 1) & (draw < max_toxic / toxic))
                            .select("doc_id", F.lit(True).alias("confirmed")).distinct())
    sample = (docs.select("doc_id", "text").join(confirmed, "doc_id", "left")
              .withColumn("drawn", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1_000_000)) / 1_000_000
                          < max_unlabelled / max(docs.count(), 1))
              .filter(F.col("confirmed") | F.col("drawn")))

    def features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordTable(word_features)
        for frame in frames:
            yield pd.DataFrame({
                "confirmed": frame["confirmed"].notna(), "drawn": frame["drawn"].fillna(False),
                "features": [list(set().union(*map(known.__getitem__, text_words(t)))) for t in frame["text"]]})

    rows = (sample.select("confirmed", "drawn", "text")
            .mapInPandas(features, "confirmed boolean, drawn boolean, features array<int>").toPandas())
    positive, unlabelled = rows["features"][rows["confirmed"]], rows["features"][rows["drawn"]]
    if not len(positive) or not len(unlabelled):
        return np.zeros(0, dtype=np.int64), np.zeros(0), NOT_TOXIC
    return fit_positive_unlabelled(list(positive), list(unlabelled), min(max(toxic / n, 0.001), 0.999))


def scorer(model: Model) -> Callable[[pd.Series], np.ndarray]:
    """Scores (0 to 1) of a column of texts: the sum of the words' weights and the bias."""
    weights = dict(zip(model[0].tolist(), model[1].tolist()))
    known = WordTable(lambda word: sum(weights.get(f, 0.0) for f in word_features(word)))

    def score(texts: pd.Series) -> np.ndarray:
        z = np.array([model[2] + sum(map(known.__getitem__, text_words(t))) for t in texts], dtype=float)
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    return score


def score_documents(docs: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """Scores by a model that never saw the labels of the held-out fold."""
    held_out = fold(F.col("doc_id"), folds) == 0
    model = train(docs.filter(~held_out), labels.filter(~held_out))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        score = scorer(model)
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "score": score(frame["text"])})

    ids = docs.select("doc_id")
    scored = docs.select("doc_id", "text").mapInPandas(run, ids.schema.add("score", "double"))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents whose score stays below the threshold, with all their columns."""
    model = train(docs, labels)

    def run(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = scorer(model)
        for batch in frames:
            texts = batch.column(batch.schema.get_field_index("text")).to_pylist()
            yield batch.filter(pa.array(score(texts) < threshold))

    return docs.mapInArrow(run, docs.schema)


def run_score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_documents(spark.read.parquet(table_path(data_dir, "documents")),
                           spark.read.parquet(table_path(data_dir, "labels")))

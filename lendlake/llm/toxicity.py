"""Toxicity scores from logistic regression trained with FTRL-proximal.

Features are hashed words, word pairs and pairs with one word skipped, each counted once per
text. Every coordinate has its own learning rate, and the L1 penalty leaves few weights other
than zero, so the finished model is a short list of (feature, weight) pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import held_out, hashed_words, mix, share

BITS = 20


@dataclass(frozen=True)
class ToxicityModel:
    features: np.ndarray
    weights: np.ndarray
    bias: float


def word_features(words: np.ndarray) -> np.ndarray:
    """Hashed feature numbers of neighbouring words of one or more texts, in three parts:
    words, pairs (at their second word) and skip pairs (at their third word)."""
    shift = np.uint64(64 - BITS)
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])
    skips = mix(words[:-2] * np.uint64(5) + words[2:])
    return np.concatenate([words >> shift, pairs >> shift, skips >> shift]).astype(np.int32)


def _owners(limits: np.ndarray, n: int) -> np.ndarray:
    """The text of each feature of ``word_features``; -1 where its words are of two texts."""
    owner = np.repeat(np.arange(len(limits) - 1), np.diff(limits))
    return np.concatenate([owner, np.where(owner[1:] == owner[:-1], owner[1:], -1), np.where(owner[2:] == owner[:-2], owner[2:], -1)])


class Ftrl:
    """FTRL-proximal with per-coordinate rates; texts are sets of feature numbers."""

    def __init__(self, alpha: float, beta: float, l1: float, l2: float):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros(1 << BITS), np.zeros(1 << BITS)
        self.bias, self.bias_n = 0.0, 0.0

    def weights(self, at=slice(None)) -> np.ndarray:
        z = self.z[at]
        return np.where(np.abs(z) <= self.l1, 0, (np.sign(z) * self.l1 - z) / ((self.beta + np.sqrt(self.n[at])) / self.alpha + self.l2))

    def learn(self, features: np.ndarray, toxic: int) -> None:
        w = self.weights(features)
        g = 1 / (1 + np.exp(-np.clip(self.bias + w.sum(), -35, 35))) - toxic
        sigma = (np.sqrt(self.n[features] + g * g) - np.sqrt(self.n[features])) / self.alpha
        self.z[features] += g - sigma * w
        self.n[features] += g * g
        self.bias_n += g * g
        self.bias -= self.alpha * g / (self.beta + np.sqrt(self.bias_n))


def fit(labelled: DataFrame, text: str, label: str, *, texts: int = 12_000, alpha: float = 2.0, beta: float = 1.0,
        l1: float = 3.0, l2: float = 0.0) -> ToxicityModel:
    """Learn from at most about ``texts`` texts, drawn by their hash; copies count once.

    One task reads the sample once, in hash order, and keeps only the model's state, so
    memory does not depend on the texts. Rows without text or label are left out; with no
    rows left the model scores everything 0.5.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label")).where("text is not null and label in (0, 1)")
    total = rows.count()
    order = F.xxhash64("text")
    sample = rows.where(share(F.col("text")) < F.lit(texts / max(total, 1))).distinct()

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Ftrl(alpha, beta, l1, l2)
        for batch in batches:
            labels = batch["label"].to_numpy()
            for first, limits, words in hashed_words(batch["text"]):
                for i in range(len(limits) - 1):
                    model.learn(np.unique(word_features(words[limits[i]: limits[i + 1]])), labels[first + i])
        w = model.weights()
        used = np.flatnonzero(w)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[-1, used]), pa.array(np.r_[model.bias, w[used]])], names=["feature", "weight"])

    learnt = sample.repartition(1).sortWithinPartitions(order, "label").mapInArrow(train, "feature long, weight double").toPandas()
    bias = learnt.loc[learnt["feature"] == -1, "weight"]
    learnt = learnt[learnt["feature"] >= 0]
    return ToxicityModel(learnt["feature"].to_numpy(np.int32), learnt["weight"].to_numpy(), float(bias.iloc[0]) if len(bias) else 0.0)


def score(docs: DataFrame, model: ToxicityModel, id_col: str, text: str) -> DataFrame:
    """``id_col`` and the toxicity of every whole text, 0 to 1, one row per input row.

    A NULL or empty text has no features and gets the score of the bias alone. Ids may be
    NULL or repeated; other columns are dropped.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << BITS)
        table[model.features] = model.weights
        for batch in batches:
            total = np.full(batch.num_rows, model.bias)
            for first, limits, words in hashed_words(batch.column(1)):
                features = word_features(words)
                hit = np.flatnonzero(table[features])
                owner = _owners(limits, len(words))[hit]
                once = np.unique((owner.astype(np.int64) << BITS | features[hit])[owner >= 0])
                total[first: first + len(limits) - 1] += np.bincount(once >> BITS, table[once & (1 << BITS) - 1], len(limits) - 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(total, -35, 35))))], names=["id", "score"])

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text)).mapInArrow(apply, f"id {kind}, score double").withColumnRenamed("id", id_col)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones outside the held-out fifth."""
    docs = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").select("doc_id", "toxic")
    seen = docs.select("doc_id", "text").where(~held_out(F.col("doc_id"))).join(labels, "doc_id")
    scored = score(docs, fit(seen, "text", "toxic"), "doc_id", "text")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

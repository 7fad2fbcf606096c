"""Language identification by the nearest of several centroids per language.

Texts become TF-IDF vectors of hashed letter trigrams, scaled to length 1. For every
language, spherical k-means finds a few centroids, so a language may hold unlike kinds of
text. A text gets the language of the centroid with the largest cosine, and is rejected
where even that centroid lies much further away than from the texts of its language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import read_table
from .common import LETTER_BYTES, bounded_sample, held_out, runs, stored

BINS = 4096
UNKNOWN = "und"
# Texts with fewer trigrams than this say too little to be rejected by their distance.
LEAST_GRAMS = 40
# The share of learning texts, such as lists and codes, whose distance says nothing about a language.
ODD = 0.01


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]  # one for each centroid
    centroids: np.ndarray  # centroids x BINS, rows of length 1
    idf: np.ndarray
    floor: np.ndarray  # cosine that all but the oddest texts of each centroid's language reach


def trigram_counts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """``(first row, rows x BINS counts)`` of hashed letter trigrams, spaces run together."""
    row, held = -1, None
    for first, limits, data in runs(texts, LETTER_BYTES):
        keep = np.ones(len(data), bool)
        keep[1:] = (data[1:] != 32) | (data[:-1] != 32)
        owner = np.repeat(np.arange(len(limits) - 1), np.diff(limits))[keep]
        b = data[keep].astype(np.uint32)
        n = len(limits) - 1
        grams = (b[:-2] | b[1:-1] << 8 | b[2:] << 16) * np.uint32(2654435761) >> np.uint32(20)
        same = (owner[2:] == owner[:-2]) & (b[1:-1] != 32)
        counts = np.bincount((owner[2:] * BINS + grams)[same], minlength=n * BINS).astype(np.float32).reshape(n, BINS)
        if held is not None and first != row:
            yield row, held
            held = None
        if n == 1:
            row, held = first, counts if held is None else held + counts
        else:
            yield first, counts
    if held is not None:
        yield row, held


def unit(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    v = np.log1p(counts) * idf
    return v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-12)


def _cluster(vectors: np.ndarray, k: int, steps: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Centroids by spherical k-means, begun at texts far apart; cosine of each text to its nearest."""
    chosen = [0]
    nearest = vectors @ vectors[0]
    while len(chosen) < min(k, len(vectors)):
        chosen.append(int(np.argmin(nearest)))
        nearest = np.maximum(nearest, vectors @ vectors[chosen[-1]])
    centroids = vectors[chosen]
    for _ in range(steps):
        owner = np.argmax(vectors @ centroids.T, axis=1)
        sums = np.stack([vectors[owner == c].sum(axis=0) if (owner == c).any() else centroids[c] for c in range(len(centroids))])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centroids, (vectors @ centroids.T).max(axis=1)


def fit(labelled: DataFrame, text: str, language: str, *, texts_per_language: int = 800,
        centroids_per_language: int = 4) -> LanguageModel:
    """Learn from a sample of at most about ``texts_per_language`` texts of each language, copies
    counted once.

    Rows without text or language are left out; an empty table gives a model that knows no
    language. Texts are counted on the executors; the driver holds only the centroids.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("lang")).where("text is not null and lang is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, counts in trigram_counts(batch["text"]):
                kept = np.flatnonzero(counts.any(axis=1))
                yield pa.RecordBatch.from_pydict({
                    "lang": batch["lang"].take(pa.array(first + kept)),
                    "counts": pa.array([np.minimum(counts[i], 65535).astype(np.uint16).tobytes() for i in kept], pa.binary()),
                })

    sample = stored(bounded_sample(rows, "lang", F.col("text"), texts_per_language).select("text", "lang")
                    .mapInArrow(count, "lang string, counts binary").distinct(), "language-sample")

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(BINS), 0
        for batch in batches:
            for c in batch["counts"]:
                total += np.frombuffer(c.as_py(), np.uint16) > 0
                n += 1
        yield pa.RecordBatch.from_pydict({"n": [n], "seen": [total.tolist()]}, pa.schema([("n", pa.int64()), ("seen", pa.list_(pa.float64()))]))

    parts = sample.mapInArrow(seen, "n long, seen array<double>").select("n", F.posexplode("seen"))
    df = parts.groupBy("pos").agg(F.sum("n").alias("n"), F.sum("col").alias("df")).orderBy("pos").toPandas()
    if df.empty or not df["n"].max():
        return LanguageModel([], np.zeros((0, BINS), np.float32), np.ones(BINS, np.float32), np.zeros(0))
    idf = np.log((1 + df["n"]) / (1 + df["df"])).to_numpy(np.float32) + np.float32(0.05)

    def centroids(group: pd.DataFrame) -> pd.DataFrame:
        ordered = group["counts"].sort_values()
        counts = np.stack([np.frombuffer(c, np.uint16) for c in ordered]).astype(np.float32)
        found, cosines = _cluster(unit(counts, idf), centroids_per_language)
        long = counts.sum(axis=1) >= LEAST_GRAMS
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centroid": [c.astype(np.float32).tobytes() for c in found],
                             "floor": float(np.quantile(cosines[long if long.any() else slice(None)], ODD))})

    found = sample.groupBy("lang").applyInPandas(centroids, "lang string, centroid binary, floor double").orderBy("lang", "centroid").collect()
    return LanguageModel([r.lang for r in found], np.stack([np.frombuffer(r.centroid, np.float32) for r in found]), idf,
                         np.array([r.floor for r in found]))


def identify(docs: DataFrame, model: LanguageModel, id_col: str, text: str, *, slack: float = 0.5) -> DataFrame:
    """Language, cosine and rejection of every whole text; other columns are kept.

    Adds ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected``, replacing columns of
    these names. A NULL text, or one without any letter, is ``und`` with score 0 and rejected.
    Any other text gets its nearest language, and is rejected when its cosine is below
    ``slack`` times what nearly all longer texts of the language had in learning (short texts never are). Of
    equally near languages the first by name wins. ``id_col`` may be NULL or repeated.
    """
    schema = "lang_pred string, score double, rejected boolean"
    added = ("lang_pred", "score", "rejected")
    base = docs.drop(*(c for c in docs.columns if c in added and c not in (id_col, text)))
    at, columns = base.columns.index(text), [*base.columns, *added]
    # Python functions take no columns with dots or backticks in their names.
    plain = base.toDF(*(f"c{i}" for i in range(len(base.columns))))
    out_schema = T.StructType([*plain.schema, *T.StructType.fromDDL(schema)])

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            texts = batch.column(at)
            n = len(texts)
            best, score, rejected = np.full(n, len(names) - 1), np.zeros(n), np.ones(n, bool)
            for first, counts in trigram_counts(texts):
                if len(names) == 1:
                    continue
                cosines = unit(counts, model.idf) @ model.centroids.T
                own = slice(first, first + len(counts))
                best[own] = cosines.argmax(axis=1)
                score[own] = np.clip(cosines.max(axis=1), 0, 1)
                rejected[own] = (score[own] < slack * model.floor[best[own]]) & (counts.sum(axis=1) >= LEAST_GRAMS)
            blank = ~pc.match_substring_regex(pc.fill_null(texts, ""), r"\pL").to_numpy(zero_copy_only=False)
            best[blank], score[blank], rejected[blank] = len(names) - 1, 0, True
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names[best], pa.string()), pa.array(score), pa.array(rejected)],
                names=out_schema.names)

    return plain.mapInArrow(classify, out_schema).toDF(*columns)


def learn_from_documents(docs: DataFrame) -> LanguageModel:
    """A model from the labelled documents outside the held-out fifth."""
    return fit(docs.where(~held_out(F.col("doc_id"))), "text", "lang")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, for filtering a corpus by language and for
    measuring accuracy on the held-out fifth."""
    docs = read_table(spark, root, "documents")
    return (identify(docs.select("doc_id", "text"), learn_from_documents(docs), "doc_id", "text")
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected"))

"""Quality rules, judged by an isolation forest.

One pass over a text counts what quality rules look at: words, symbols, capitals, repeated
lines and repeated phrases. An isolation forest splits documents at random by the rates of
these counts; a document that few splits set apart from all others is unlike them. How short
a path is too short is learnt from documents labelled good or bad.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import RUN_BYTES, held_out, share, stored

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_letters", "n_capitals", "n_marks")
SCORE_DIGITS = 5  # so few different scores that the rows of any table can be counted by score
_BYTES = np.arange(256)
_SPACES = np.isin(_BYTES, list(b" \t\n\v\f\r"))
_SYMBOLS = np.isin(_BYTES, list(b"#*$%&|<>"))
_CAPITALS = (_BYTES >= 65) & (_BYTES <= 90)
_DIGITS = (_BYTES >= 48) & (_BYTES <= 57)
_CONTINUED = (_BYTES >= 128) & (_BYTES < 192)  # further bytes of a character
_LETTERS = _CAPITALS | (_BYTES >= 97) & (_BYTES <= 122) | (_BYTES >= 192)
_MARKS = (_BYTES > 32) & (_BYTES < 127) & ~_LETTERS & ~_DIGITS


def repeated(words: list[bytes], window: int = 3) -> int:
    """Words that lie in a run of ``window`` words found twice or more."""
    if len(words) <= window:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    if len(numbers) == len(words):
        return 0
    at = ids
    for i in range(1, window):
        # Numbering the runs anew at each length keeps them small enough to combine.
        at = np.unique(at[:-1] * len(numbers) + ids[i:], return_inverse=True)[1]
    twice = np.flatnonzero(np.bincount(at)[at] > 1)
    return len(np.unique(twice[:, None] + np.arange(window)))


def counts(text: str | None) -> list[int]:
    """The :data:`COUNTS` of a whole text; words end at ASCII white space. NULL counts as empty."""
    data = (text or "").encode()
    kinds = np.zeros(256, np.int64)
    for at in range(0, len(data), RUN_BYTES):
        kinds += np.bincount(np.frombuffer(data, np.uint8, min(RUN_BYTES, len(data) - at), at), minlength=256)
    words, lines = data.split(), [line for line in data.split(b"\n") if line.strip()]
    total = lambda kind: int(kinds[kind].sum())
    return [len(words), total(~_SPACES & ~_CONTINUED), total(_SYMBOLS), len(lines) - len(set(lines)), repeated(words),
            len(lines), total(_LETTERS), total(_CAPITALS), total(_MARKS)]


def rates(c: np.ndarray) -> np.ndarray:
    """What the forest compares: rates, which do not grow with the length of a text."""
    words, chars, symbols, dup_lines, repeats, lines, letters, capitals, marks = c.astype(float).T
    per = lambda a, b: a / np.maximum(b, 1)
    return np.stack([per(chars, words), per(symbols, words), per(dup_lines, lines), per(repeats, words),
                     per(capitals, letters), per(marks, words)], axis=1)


def usual_path(n) -> np.ndarray:
    """Mean path length of a search that fails in a random tree of ``n`` rows."""
    n = np.asarray(n, float)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / np.maximum(n, 1), (n == 2).astype(float))


@dataclass(frozen=True)
class Forest:
    """Trees of one depth in heap order: node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    feature: np.ndarray
    limit: np.ndarray
    path: np.ndarray  # path length of each leaf
    usual: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """0 to 1; the higher, the fewer splits set a row apart. Without trees 0."""
        total = np.zeros(len(x))
        for feature, limit, path in zip(self.feature, self.limit, self.path):
            node = np.zeros(len(x), np.int64)
            for _ in range(int(np.log2(len(path)))):
                node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] >= limit[node])
            total += path[node - len(limit)]
        return np.round(2 ** (-total / len(self.path) / self.usual), SCORE_DIGITS) if len(self.path) else total


def grow(x: np.ndarray, trees: int, rows: int, seed: int, draws: list[np.ndarray] | None = None) -> Forest:
    """A forest of ``trees``, each grown on ``rows`` rows of ``x`` drawn at random, or on about as
    many that its item of ``draws`` lists."""
    rng = np.random.default_rng(seed)
    rows = min(rows, len(x))
    depth = max(1, int(np.ceil(np.log2(max(rows, 2)))))
    inner = 2 ** depth - 1
    feature = np.zeros((trees if len(x) else 0, inner), np.int64)
    limit = np.full(feature.shape, np.inf)
    path = np.zeros((len(feature), inner + 1))
    for t in range(len(feature)):
        todo = [(0, 0, x[draws[t] if draws else rng.choice(len(x), rows, replace=False)])]
        while todo:
            node, level, own = todo.pop()
            wide = np.flatnonzero(own.min(0) < own.max(0)) if len(own) > 1 else []
            if level == depth or not len(wide):
                # A leaf above the lowest level stands for all leaves below it.
                span = 2 ** (depth - level)
                first = (node + 1) * span - 1 - inner
                path[t, first: first + span] = level + usual_path(len(own))
                continue
            f = rng.choice(wide)
            feature[t, node], limit[t, node] = f, rng.uniform(np.nextafter(own[:, f].min(), np.inf), own[:, f].max())
            right = own[:, f] >= limit[t, node]
            todo += [(2 * node + 1, level + 1, own[~right]), (2 * node + 2, level + 1, own[right])]
    return Forest(feature, limit, path, max(float(usual_path(rows)), 1.0))


@dataclass(frozen=True)
class QualityModel:
    forest: Forest
    threshold: float  # a higher score is not kept


def calibrate(scores: np.ndarray, good: np.ndarray, lost: float, times: np.ndarray | None = None) -> float:
    """The threshold that best parts bad rows from good ones while at most the share ``lost``
    of the good ones lies above it; infinite where there are not both kinds. Each score counts
    ``times`` rows, or one."""
    steps, place = np.unique(scores, return_inverse=True)
    if good.all() or not good.any() or len(steps) < 2:
        return np.inf
    times = np.ones(len(scores)) if times is None else times

    def above(kind: np.ndarray) -> np.ndarray:
        rows = np.bincount(place[kind], times[kind], len(steps))
        return 1 - np.cumsum(rows)[:-1] / rows.sum()

    gain = np.where(above(good) <= lost, above(~good) - above(good), -1)
    return float((steps[1:] + steps[:-1])[gain.argmax()] / 2) if gain.max() > 0 else np.inf


def fit(docs: DataFrame, id_col: str, text: str, labels: DataFrame, good: str, *,
        min_words: int = 50, trees: int = 100, tree_rows: int = 256, lost: float = 0.01, seed: int = 7) -> QualityModel:
    """Learn from all labelled documents.

    ``labels`` holds ``id_col`` and ``good`` (1 or 0). Texts of fewer than ``min_words`` words say
    too little and are left out. An isolation tree is grown on few rows, as more would hide what
    is rare; each draws about ``tree_rows`` of its own from all documents. The threshold comes from
    the scores of every one. Without good and bad examples the model keeps everything.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(good).cast("int").alias("good")).where("id is not null and good in (0, 1)")
    # Counted before they meet their labels, so that no text is moved.
    learnt = stored(statistics(docs, id_col, text).where(F.col("n_words") >= min_words).join(known, "id").select("id", *COUNTS, "good"), "labelled-counts")
    total = learnt.count()
    if not total:
        return QualityModel(grow(np.empty((0, 6)), trees, tree_rows, seed), np.inf)
    own = F.filter(F.sequence(F.lit(0), F.lit(trees - 1)), lambda tree: share(F.struct("id", tree, F.lit(seed))) < F.lit(tree_rows / total))
    drawn = learnt.withColumn("trees", own).where(F.size("trees") > 0).orderBy("id", *COUNTS).select(*COUNTS, "trees").toPandas()
    row, tree = np.repeat(np.arange(len(drawn)), drawn["trees"].map(len)), np.concatenate([[], *drawn["trees"]])
    forest = grow(rates(drawn[list(COUNTS)].to_numpy()), trees, min(tree_rows, total), seed, [row[tree == t] for t in range(trees)])
    met = scores(learnt, forest).groupBy("score", "good").count().toPandas()
    return QualityModel(forest, calibrate(met["score"].to_numpy(), met["good"].to_numpy() == 1, lost, met["count"].to_numpy()))


def scores(counted: DataFrame, forest: Forest) -> DataFrame:
    """``good`` and the forest's ``score`` of rows with :data:`COUNTS`."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.stack([c.to_numpy() for c in batch.columns[1:]], axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(forest.score(rates(found)))], names=["good", "score"])

    return counted.select("good", *COUNTS).mapInArrow(apply, "good int, score double")


def statistics(docs: DataFrame, id_col: str, text: str, model: QualityModel | None = None) -> DataFrame:
    """``id`` and the :data:`COUNTS` of every row, with the forest's ``score`` where a model is given."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([counts(t.as_py()) for t in batch.column(1)], np.int64).reshape(-1, len(COUNTS))
            score = model.forest.score(rates(found)) if model else np.zeros(len(found))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found.T), pa.array(score)], names=["id", *COUNTS, "score"])

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text)).mapInArrow(apply, f"id {kind}, {', '.join(f'{c} long' for c in COUNTS)}, score double")


def judge(docs: DataFrame, model: QualityModel, id_col: str, text: str, *, min_words: int = 50,
          repeats: float = 0.5) -> DataFrame:
    """``id_col``, the counts, ``score``, ``base_failed`` and ``kept`` of every row.

    Two plain rules come first: a text of fewer than ``min_words`` words, or one with more than
    the share ``repeats`` of its words in repeated phrases, fails. Others are kept up to the
    model's threshold. NULL and empty texts have no words and fail. Ids may be NULL or
    repeated; other columns are dropped.
    """
    found = statistics(docs, id_col, text, model)
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > F.lit(repeats) * F.col("n_words"))
    return found.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("score") <= F.lit(float(model.threshold)))).withColumnRenamed("id", id_col)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts of every document and whether it is kept, learnt from the labelled documents
    outside the held-out fifth."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = fit(docs, "doc_id", "text", labels.where(~held_out(F.col("doc_id"))), "quality")
    return judge(docs, model, "doc_id", "text").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")

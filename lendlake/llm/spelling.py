"""Rare spellings of frequent words, found with PartEnum signatures.

Words one edit apart (a letter put in, left out or replaced) have nearly the same letters. Seen
as a set of marks "the n-th a", "the n-th b" and so on, their letters differ in at most two
marks. All marks are dealt to four parts; two differences touch at most two of them, so two
other parts agree. Each choice of two parts gives a signature, and words meet where a signature
is equal.

Many words are made of the same letters in another order. As one edit also leaves the first or
the last half of a word as it is, words have to share that half along with the signature, which
keeps the words that meet in proportion to those that are near.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import mix, stored

PARTS = 4
DIFFERENCES = 2


def word_counts(docs: DataFrame, text: str, min_letters: int = 7, min_count: int = 2) -> DataFrame:
    """``word`` and ``n`` of all words of at least ``min_letters`` letters that occur at least
    ``min_count`` times. Words are runs of Latin letters, accented ones included; only A-Z turn
    to lower case. NULL texts have none."""
    word = re.compile(f"[A-Za-zÀ-ÿ]{{{min_letters},}}")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter[str] = Counter()
            for t in batch.column(0):
                # Bytes turn A-Z to lower case and leave other letters alone.
                seen.update(word.findall((t.as_py() or "").encode().lower().decode()))
            yield pa.RecordBatch.from_arrays([pa.array(seen, pa.string()), pa.array(seen.values(), pa.int64())], names=["word", "n"])

    return docs.select(text).mapInArrow(apply, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def signatures(words: list[str]) -> np.ndarray:
    """One row of signatures per word: a hash of the marks of each choice of parts."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
    order = np.lexsort((letters, owner))
    letters, owner = letters[order], owner[order]
    first = np.r_[True, (letters[1:] != letters[:-1]) | (owner[1:] != owner[:-1])]
    nth = np.arange(len(letters)) - np.flatnonzero(first)[np.cumsum(first) - 1]
    marks = mix(mix(letters + np.uint64(1)) + nth.astype(np.uint64))
    parts = np.zeros((len(words), PARTS), np.uint64)
    np.add.at(parts, (owner, (marks >> np.uint64(7)) % np.uint64(PARTS)), marks)
    return np.stack([mix(sum(parts[:, p] * np.uint64(2 * p + 3) for p in kept)) + np.uint64(i)
                     for i, kept in enumerate(combinations(range(PARTS), PARTS - DIFFERENCES))], axis=1)


def halves(word: str) -> list[tuple[bool, int]]:
    """``(own, hash)`` of the halves that a word shares with its near words: as the shorter of two
    words or one as long as the other (``own``), and as the longer one."""
    found = []
    for shorter in (len(word), len(word) - 1):
        cut = shorter // 2
        found += [(shorter == len(word), xxhash.xxh64_intdigest(f"{shorter} {word[:cut]}")),
                  (shorter == len(word), xxhash.xxh64_intdigest(f"{word[len(word) - shorter + cut:]} {shorter}"))]
    return found


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n``, ``other`` and ``other_n`` of all pairs of words one edit apart, each pair
    both ways. ``words`` holds distinct ``word`` values with their ``n``."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            if not texts:
                continue
            sides = [halves(w) for w in texts]
            own = np.array([[o for o, _ in s] for s in sides])
            half = np.array([[h for _, h in s] for s in sides], np.uint64)
            keys = mix(half[:, :, None] + signatures(texts)[:, None, :])
            at = np.repeat(np.arange(len(texts)), keys[0].size)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.ravel().view(np.int64)), pa.array(np.repeat(own.ravel(), keys.shape[2])), batch.column(0).take(pa.array(at)), batch.column(1).take(pa.array(at))],
                names=["key", "own", "word", "n"])

    keyed = stored(words.select("word", "n").mapInArrow(apply, "key long, own boolean, word string, n long"), "word-signatures")
    short = keyed.where("own").select("key", "word", "n")
    other = keyed.select("key", F.col("word").alias("other"), F.col("n").alias("other_n"), "own")
    # Words of one length meet both ways; one way is enough.
    near = short.join(other, (short.key == other.key) & (~F.col("own") | (F.col("word") < F.col("other")))
                      & (F.levenshtein("word", "other", 1) == 1))
    pairs = near.select("word", "n", "other", "other_n").distinct()
    both = F.array(F.struct("word", "n", "other", "other_n"), F.struct(
        F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    return pairs.select(F.inline(both))


def group(docs: DataFrame, text: str, *, min_letters: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Every word with the frequent word it is probably a misspelling of.

    ``word``, ``n`` (occurrences), ``n_near`` (words one edit apart), ``form`` and ``form_n``: the
    most frequent near word (ties: the first in code-point order) if it is at least ``ratio``
    times as frequent, else NULL; ``root``: where the chain of forms ends, the word itself
    without one. Words that occur fewer than ``min_count`` times or have fewer than
    ``min_letters`` letters are left out. An empty table gives no rows.
    """
    words = stored(word_counts(docs, text, min_letters, min_count), "words")
    # The smallest of (-n, word) is the most frequent near word.
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form"))).alias("top"))
    found = words.join(near, "word", "left")
    frequent = -F.col("top.less") >= F.lit(ratio) * F.col("n")
    found = stored(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("top.form")).alias("form"),
                                F.when(frequent, -F.col("top.less")).alias("form_n")), "word-forms")
    # Each round doubles the steps taken. A step multiplies the count, so chains are short.
    chains = found.where("form is not null").select("word", F.col("form").alias("root"))
    most, rounds = found.agg(F.max("n")).first()[0] or 1, 0
    while ratio > 1 and ratio ** (2 ** rounds) <= most:
        onward = chains.select(F.col("word").alias("root"), F.col("root").alias("next"))
        chains = stored(chains.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
        rounds += 1
    return found.join(chains, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))

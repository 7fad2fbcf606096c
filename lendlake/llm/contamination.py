"""Benchmark passages in training text, by BM25 retrieval with block-max bounds.

The test items form a small inverted index; every passage of every text is a query against
it. As in WAND, upper bounds decide what is scored at all: only passages whose terms' largest
weights within some block of items add up to the threshold. Items retrieved this way are then verified
against the whole text, question and answer apart.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import hashed_words, mix

PART = 64  # words of an indexed part; passages are two parts long and overlap by one
BLOCKS = 64  # groups of indexed parts that share one bound per term
SHINGLE = 5
K1, B = 1.2, 0.75
SHARD_CHARS = 4_000_000
# Scripts written without spaces between words.
UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"


def item_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``hashed_words``, with every letter of an unspaced script as a word of its own."""
    if pc.any(pc.match_substring_regex(texts, UNSPACED)).as_py():
        texts = pc.replace_substring_regex(texts.cast(pa.large_string()), UNSPACED, r" \1 ")
    return hashed_words(texts)


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words."""
    total = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for i in range(width):
        total = mix(total * np.uint64(31) + words[i: i + len(total)])
    return total


def split_answer(text: str) -> tuple[str, str]:
    """Question and answer: the answer is the last sentence of several, else there is none."""
    ends = [m.end() for m in re.finditer(r"[.?!]\s+", text.strip())]
    return (text[: ends[-1]], text.strip()[ends[-1]:]) if ends else (text, "")


@dataclass(frozen=True)
class Index:
    items: list[int]
    sides: list[list[tuple[int, np.ndarray]]]  # question and answer, or the whole of an item with a very short side: run length (5, or all words of a shorter item), runs
    part_item: np.ndarray
    terms: np.ndarray  # sorted word hashes
    block_bound: np.ndarray  # largest weight of each term within each block of parts
    starts: np.ndarray  # postings of term t: parts[starts[t]:starts[t + 1]]
    parts: np.ndarray
    weights: np.ndarray  # BM25 weights, as shares of the part's score for itself


def build(items: list[tuple[int, str]]) -> Index:
    hashed = lambda texts: [w[a:b] for _, lim, w in item_words(pa.array(texts, pa.string())) for a, b in zip(lim, lim[1:])]
    whole = hashed([t for _, t in items])
    pieces = [(i, w[k: k + PART]) for i, w in enumerate(whole) for k in range(0, len(w), PART)]
    lengths = np.array([len(w) for _, w in pieces])
    counted = [np.unique(w, return_counts=True) for _, w in pieces]
    part = np.repeat(np.arange(len(pieces)), [len(t) for t, _ in counted])
    terms, at, seen = np.unique(np.concatenate([t for t, _ in counted] or [np.array([], np.uint64)]), return_inverse=True, return_counts=True)
    tf = np.concatenate([c for _, c in counted] or [np.array([], int)])
    idf = np.log1p((len(pieces) - seen + 0.5) / (seen + 0.5))
    w = idf[at] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * lengths[part] / lengths.mean())) if len(part) else np.array([])
    w = w / np.bincount(part, w, len(pieces))[part] if len(part) else w
    order = np.lexsort((part, at))
    starts = np.searchsorted(at[order], np.arange(len(terms) + 1))
    block_bound = np.zeros((len(terms), BLOCKS), np.float32)
    np.maximum.at(block_bound, (at, part * BLOCKS // max(1, len(pieces))), w)
    split = [hashed(list(split_answer(t))) for _, t in items]
    # A side too short for one run would decide alone, so such an item is compared as one.
    split = [pair if min(map(len, pair)) >= SHINGLE else [w] for pair, w in zip(split, whole)]
    sides = [[(min(SHINGLE, len(w)), shingles(w, min(SHINGLE, len(w)))) for w in pair] for pair in split]
    return Index([i for i, _ in items], sides,
                 np.array([i for i, _ in pieces], int), terms, block_bound, starts, part[order], w[order])


def retrieve(index: Index, terms: np.ndarray, least: float) -> np.ndarray:
    """All indexed parts that a passage with these distinct terms scores ``least`` or more on."""
    blocks = np.flatnonzero(index.block_bound[terms].sum(axis=0) >= least)
    if not len(blocks):
        return blocks
    at = np.concatenate([np.arange(a, b) for a, b in zip(index.starts[terms], index.starts[terms + 1])])
    return np.flatnonzero(np.bincount(index.parts[at], index.weights[at]) >= least)


def passages(index: Index, limits: np.ndarray, words: np.ndarray, least: float) -> Iterator[tuple[int, np.ndarray]]:
    """``(row, parts retrieved)`` for every passage that could reach the threshold.

    Bounds are summed over half passages, each term once; a passage is two neighbouring halves.
    """
    found = np.minimum(np.searchsorted(index.terms, words), len(index.terms) - 1)
    known = index.terms[found] == words
    n = -(-np.diff(limits) // PART)
    row = np.repeat(np.arange(len(n)), n)
    if not len(row) or not known.any():
        return
    starts = limits[row] + PART * (np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n))
    half = np.repeat(np.arange(len(row)), np.diff(np.r_[starts, limits[-1]]))
    once = np.unique((half * len(index.terms) + found)[known])
    half, terms = np.divmod(once, len(index.terms))
    used, first = np.unique(half, return_index=True)
    bounds = np.zeros((len(row) + 1, BLOCKS), np.float32)
    bounds[used] = np.add.reduceat(index.block_bound[terms], first, axis=0)
    pair = np.flatnonzero(row[1:] == row[:-1])
    reach = bounds[:-1].copy()
    reach[pair] += bounds[pair + 1]
    for p in np.flatnonzero(reach.max(axis=1) >= least):
        last = p + 2 if p + 1 < len(row) and row[p + 1] == row[p] else p + 1
        parts = retrieve(index, np.unique(terms[np.searchsorted(half, p): np.searchsorted(half, last)]), least)
        if len(parts):
            yield int(row[p]), parts


def find(docs: DataFrame, id_col: str, text: str, items: DataFrame, item_id: str, item_text: str, *,
         retrieve_at: float = 0.7, overlap: float = 0.8) -> DataFrame:
    """One row per text and test item it holds: ``id_col``, ``item``, and the shares of the
    question's and the answer's five-word runs found in the text.

    A text holds an item if it has ``overlap`` of all its runs and at least half of those of
    each side. Where a side has fewer than five words, the item counts as a question without
    an answer. NULL and empty texts or items never match; ids may be NULL or repeated, other
    columns are dropped. Items are indexed in shards of about ``SHARD_CHARS`` characters, so
    what every task holds is bounded; each further shard costs one more pass over the texts.
    """
    known = items.select(F.col(item_id).cast("long").alias("item"), F.col(item_text).alias("text")).where(F.col(item_text).rlike(r"[\p{L}\p{N}]"))
    chars = known.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = -(-chars // SHARD_CHARS)
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    source = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    schema = f"id {id_type}, item long, question_overlap double, answer_overlap double"

    def scan(index: Index):
        def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, found = [], []
                for first, limits, words in item_words(batch["text"]):
                    near: dict[int, set[int]] = {}
                    for row, parts in passages(index, limits, words, retrieve_at):
                        near.setdefault(row, set()).update(index.part_item[parts].tolist())
                    for row, candidates in near.items():
                        text = words[limits[row]: limits[row + 1]]
                        own = {w: shingles(text, w) for w in {w for i in candidates for w, _ in index.sides[i]}}
                        for i in sorted(candidates):
                            met = [np.isin(runs, own[w]) for w, runs in index.sides[i]]
                            if np.concatenate(met).mean() >= overlap and min(m.mean() for m in met) >= 0.5:
                                rows.append(first + row)
                                found.append((index.items[i], met[0].mean(), met[1].mean() if len(met) > 1 else None))
                columns = list(zip(*found)) or [(), (), ()]
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(pa.array(rows, pa.int64())), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.float64()), pa.array(columns[2], pa.float64())],
                    names=["id", "item", "question_overlap", "answer_overlap"])
        return apply

    out = source.sparkSession.createDataFrame([], schema)
    for shard in range(shards):
        part = known.where(F.pmod(F.xxhash64("item", "text"), F.lit(shards)) == shard).orderBy("item", "text").collect()
        if part:
            out = out.union(source.mapInArrow(scan(build([(r.item, r.text) for r in part])), schema))
    return out.withColumnRenamed("id", id_col)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items, with the items: what must go before training."""
    return find(read_table(spark, root, "documents"), "doc_id", "text", read_table(spark, root, "benchmark"), "item_id", "text")

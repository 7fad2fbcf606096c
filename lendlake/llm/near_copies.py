"""Near-copies by SimHash: fingerprints linked at a small Hamming distance, with a pigeonring filter.

Every text gets a 64-bit fingerprint, and equal fingerprints count as one from then on, so a
page copied a million times costs no more than one. Cut a fingerprint's bits into a ring of
segments: if two fingerprints differ in few bits, some chain of neighbouring segments keeps
its running number of differences within its share of the budget at every step. Fingerprints
that share no such chain with any other are dropped. The rest are compared exactly without
listing pairs: two fingerprints are 2r bits apart or closer just when some value lies within
r bits of both, so all that meet at a value are linked to the smallest of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import components
from ..sources.tables import read_table
from .common import stored

BITS = 64
PIECE = 1 << 20
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash over all word shingles (A-Z in lower case, repeats counted), as a signed long.

    A shorter text is one shingle; a text without words has fingerprint 0.
    """
    data = (text or "").encode()
    counts, total, carry, at = np.zeros((8, BITS // 8), np.int64), 0, [], 0
    while at < len(data):
        piece = data[at: at + PIECE]
        if at + PIECE < len(data):
            # Up to the last blank; a word longer than a piece is read on to its end.
            cut = max(piece.rfind(c) for c in (b" ", b"\n", b"\t", b"\r", b"\v", b"\f")) + 1
            while not cut and at + len(piece) < len(data):
                more = data[at + len(piece): at + len(piece) + PIECE]
                found = [i for i, c in enumerate(more) if c == 32 or 9 <= c <= 13][:1]
                cut = len(piece) + found[0] + 1 if found else 0
                piece += more
            piece = piece[: cut or len(piece)]
        at += len(piece)
        words = carry + piece.lower().split()
        if at >= len(data) and not total and 0 < len(words) < shingle:
            hashes = [xxhash.xxh64_intdigest(b" ".join(words), 42)]
        else:
            hashes = [xxhash.xxh64_intdigest(b" ".join(words[i: i + shingle]), 42) for i in range(len(words) - shingle + 1)]
        carry = words[len(words) - shingle + 1:] if len(words) >= shingle else words
        total += len(hashes)
        columns = np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8)
        for b in range(8):
            counts[b] += np.bincount(columns[:, b], minlength=256) @ BYTE_BITS
    return int.from_bytes(np.packbits(counts.ravel() * 2 > total).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_col: str, text: str, shingle: int) -> DataFrame:
    """``id`` and ``fp`` of every row."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], pa.int64())], names=["id", "fp"])

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text)).mapInArrow(apply, f"id {kind}, fp long")


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def chain_masks(distance: int) -> list[int]:
    """Masks of the bits that must agree on some chain, for every start and every way its
    segments may differ within budget.

    With ``m = 2 * distance + 1`` segments, the first ``l`` segments of the chain may hold at
    most ``floor(l * distance / m)`` differences; segments that may differ are left out.
    """
    m = 2 * distance + 1
    edges = [round(i * BITS / m) for i in range(m + 1)]
    segment = [((1 << edges[i + 1]) - 1) ^ ((1 << edges[i]) - 1) for i in range(m)]
    most = (m - 1) * distance // m
    ways = [d for d in combinations(range(m - 1), most) if all(sum(x < n for x in d) <= n * distance // m for n in range(1, m))]
    return sorted({sum(segment[(start + i) % m] for i in range(m - 1) if i not in d) for start in range(m) for d in ways})


def balls(radius: int) -> list[int]:
    """All masks with at most ``radius`` bits set."""
    return [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(BITS), r)]


def _masked(masks: list[int], how) -> Column:
    return F.explode(F.array(*(F.struct(F.lit(i).alias("n"), how(F.lit(_signed(m)).cast("long")).alias("at")) for i, m in enumerate(masks)))).alias("key")


def link(fps: DataFrame, distance: int) -> DataFrame:
    """``node`` and ``root`` of all distinct ``fp`` linked to another one."""
    if distance % 2 or distance < 2:
        raise ValueError("the distance must be 2, 4, ... bits")
    keyed = fps.select("fp", _masked(chain_masks(distance), lambda m: F.col("fp").bitwiseAND(m)))
    shared = keyed.groupBy("key").agg(F.min("fp").alias("low"), F.max("fp").alias("high")).where("low < high").select("key")
    close = stored(keyed.join(shared, "key", "left_semi").select("fp").distinct(), "close-fingerprints")
    met = close.select("fp", _masked(balls(distance // 2), lambda m: F.col("fp").bitwiseXOR(m))).select("fp", "key.at")
    stars = met.groupBy("at").agg(F.min("fp").alias("low"), F.max("fp").alias("high")).where("low < high").select("at", "low")
    return components(met.join(stars, "at").select(F.col("fp").alias("a"), F.col("low").alias("b")))


def group(docs: DataFrame, id_col: str, text: str, *, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``id``, ``fp`` and ``component``: the smallest id among all texts linked to this one.

    One row per input row. NULL and empty texts share fingerprint 0 and so form one group.
    Equal texts always share a component, rows with a repeated id included; NULL ids never
    name a component unless it has no other id.
    """
    rows = stored(fingerprints(docs, id_col, text, shingle), "fingerprints")
    fps = stored(rows.groupBy("fp").agg(F.min("id").alias("first")), "distinct-fingerprints")
    rooted = fps.join(link(fps.select("fp"), distance), F.col("fp") == F.col("node"), "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component"))
    return rows.join(rooted.join(least, "root").select("fp", "component"), "fp").select("id", "fp", "component")


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-copies each document belongs to, named by its smallest id."""
    grouped = group(read_table(spark, root, "documents"), "doc_id", "text")
    return grouped.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))

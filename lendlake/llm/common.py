"""Helpers that the corpus operators share: input columns, learning splits and hashed text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir

RUN_BYTES = 1 << 20
FEW_GROUPS = 10_000
# Lower-case ASCII letters, digits and every byte of non-ASCII letters belong to words.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
LETTER_BYTES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
_FACTOR = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_POWERS = np.cumprod(np.r_[np.uint64(1), np.full(RUN_BYTES, _FACTOR, np.uint64)])
_INVERSES = np.cumprod(np.r_[np.uint64(1), np.full(RUN_BYTES, pow(_FACTOR, -1, 1 << 64), np.uint64)])


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back: computed once, lineage cut."""
    spark: SparkSession = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``docs`` has it in any case."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def column(name: str) -> Column:
    """A column by its exact name, dots and backticks included."""
    return F.col(f"`{name.replace('`', '``')}`")


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the ids kept out of learning, and for unknown ids."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(True))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes so that any of their bits can be used."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def runs(texts: pa.Array, table: bytes) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Texts in lower case as bytes, other bytes than ``table`` keeps turned to spaces.

    Yields ``(first row, row limits, bytes)`` for runs of neighbouring rows of at most about
    ``RUN_BYTES``; a longer text comes as several runs of one row, cut at a space where there
    is one. NULL is an empty text.
    """
    texts = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    limits = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = memoryview(texts.buffers()[2] or b"")
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(limits, limits[row] + RUN_BYTES, "right")) - 1)
        at, stop = int(limits[row]), int(limits[end])
        if stop - at <= RUN_BYTES:
            yield row, limits[row: end + 1] - at, np.frombuffer(bytes(data[at:stop]).translate(table), np.uint8)
        else:
            while at < stop:
                piece = bytes(data[at: min(stop, at + RUN_BYTES)]).translate(table)
                cut = piece.rfind(b" ") + 1 if at + len(piece) < stop else 0
                piece = piece[: cut or len(piece)]
                yield row, np.array([0, len(piece)]), np.frombuffer(piece, np.uint8)
                at += len(piece)
        row = end


def hashed_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, limits, word hashes)``: row ``first + i`` has ``hashes[limits[i]:limits[i + 1]]``.

    Words are runs of letters and digits, compared in lower case. Every row comes whole: the
    pieces of a very long text are put together again (8 bytes a word).
    """
    pending: list[np.ndarray] = []
    pending_row = -1
    for first, limits, data in runs(texts, WORD_BYTES):
        inside = np.zeros(len(data) + 2, np.int8)
        inside[1:-1] = data != 32
        steps = np.diff(inside)
        # A word may not cross from one row into the next.
        if len(limits) > 2 and len(data):
            inner = limits[1:-1]
            inner = inner[(inner > 0) & (inner < len(data))]
            touching = np.unique(inner[(data[inner - 1] != 32) & (data[inner] != 32)])
        else:
            touching = np.array([], np.int64)
        starts = np.sort(np.r_[np.flatnonzero(steps == 1), touching])
        ends = np.sort(np.r_[np.flatnonzero(steps == -1), touching])
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * _POWERS[: len(data)], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * _INVERSES[starts])
        bounds = np.searchsorted(starts, limits)
        if pending and first != pending_row:
            yield pending_row, np.array([0, sum(map(len, pending))]), np.concatenate(pending)
            pending = []
        if len(limits) == 2:
            pending_row, pending = first, [*pending, hashes]
        else:
            yield first, bounds, hashes
    if pending:
        yield pending_row, np.array([0, sum(map(len, pending))]), np.concatenate(pending)


def share(key: Column) -> Column:
    """A number from 0 up to 1 by a hash of ``key``, fine enough to draw a few rows of any table."""
    return F.shiftrightunsigned(F.xxhash64(key), 11) / F.lit(2.0 ** 53)


def bounded_sample(df: DataFrame, group: str, key: Column, rows: int) -> DataFrame:
    """About ``rows`` rows of each group, chosen by a hash of ``key``. Rows with equal keys come
    all or not at all, so where keys repeat the caller has to make the sample distinct.

    One aggregation counts the groups; each then keeps the share of its hash range that
    gives the wanted number, so no group is gathered anywhere. The shares are broadcast while
    there are at most ``FEW_GROUPS`` of them, so that the rows stay where they are.
    """
    shares = df.groupBy(group).agg((F.lit(float(rows)) / F.count("*")).alias("_share"))
    few = shares.limit(FEW_GROUPS + 1).collect()
    if len(few) <= FEW_GROUPS:
        shares = F.broadcast(df.sparkSession.createDataFrame(few, shares.schema))
    return df.join(shares, group).where(share(key) < F.col("_share")).drop("_share")

"""How the tokens of two tokenizers line up, and which pairs meet most often in a corpus.

Both token rows cut the same bytes, so every stretch between neighbouring cuts of either one
links one token of each. Links are counted by spilling instead of in one large table:

1. Documents are encoded in runs. A run's pair-document records stay where they are, sorted
   by pair; only its distinct pairs and their counts move, dealt by the second tokenizer's id
   to ``radixes`` parts and compressed with zstandard.
2. A part's runs are merged through a heap, second id by second id. Once an id has been passed,
   the count of each of its pairs and the largest of them are known, and go back to every run
   in that run's own order.
3. Each run adds them up for its documents.

What moves grows with the distinct pairs of a run, not with its links, so a frequent token
costs no more than its different partners.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import stored

COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
RUN = 4 << 20  # characters whose pairs are counted together
STEP = 1 << 18  # characters aligned at once
# How the byte-level vocabulary's makers split text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def pack(*columns: np.ndarray) -> bytes:
    """Columns of one length as a zstandard frame. Values are below 2**32 and stored as steps
    from one to the next, first all their low bytes, which suits sorted columns."""
    steps = np.diff(np.stack(columns).astype(np.uint32), axis=1, prepend=np.uint32(0))
    return zstandard.ZstdCompressor(level=1).compress(np.int64(len(columns)).tobytes() + steps.view(np.uint8).reshape(-1, 4).T.tobytes())


def unpack(frame: bytes) -> list[np.ndarray]:
    """The columns of :func:`pack`, as 64-bit integers."""
    data = zstandard.ZstdDecompressor().decompress(frame)
    steps = np.ascontiguousarray(np.frombuffer(data, np.uint8, offset=8).reshape(4, -1).T).view(np.uint32)
    return list(np.cumsum(steps.reshape(np.frombuffer(data, np.int64, 1)[0], -1), axis=1, dtype=np.uint32).astype(np.int64))


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: printable Latin-1
    characters stand for themselves, the other bytes in order for those from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Tokenizers:
    """Both tokenizers, made from the contents of their files, with the bytes of each id."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        import sentencepiece
        import tiktoken

        # Ids follow the order of merges, so they serve as ranks. Special tokens are no part of
        # the merges: their strings in a text are plain text.
        file, alphabet = json.loads(byte_level), byte_alphabet()
        special = {t["content"] for t in file["added_tokens"]}
        ranks = {bytes(map(alphabet.__getitem__, t)): i for t, i in file["model"]["vocab"].items() if t not in special}
        self.a = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i in range(self.b.get_piece_size()) for p in [self.b.id_to_piece(i)]]
        # How an id is written before another one of its side, at the end of its side, and at the end of its group.
        self.written = [f"{i}{end}" for end in ",|;" for i in range(max(len(self.a_bytes), len(self.b_bytes)))]
        self.sizes = [np.array([len(t) for t in side], np.int64) for side in (self.a_bytes, self.b_bytes)]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids by both; none for a text whose bytes B alters. A keeps every byte."""
        b = self.b.encode(text)
        if not text or b"".join(map(self.b_bytes.__getitem__, b)) != b" " + text.encode():
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return self.a.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64), np.array(b, np.int64)


def align_run(tok: Tokenizers, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
    """:func:`align` of many texts, a few at a time."""
    limits = list(stretches(texts, STEP))
    counts, digests, documents, links = zip(*(align(tok, texts[i:j]) for i, j in limits))
    return (np.concatenate(counts), [d for some in digests for d in some],
            np.concatenate([d + i for d, (i, _) in zip(documents, limits)]), np.concatenate(links))


def align(tok: Tokenizers, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
    """``(counts, digests, documents, pairs)``: per text the first four :data:`COUNTS` and the
    digest of its groups, then every link as its text's number and ``b id * len(a_bytes) + a id``."""
    coded = list(zip(*map(tok.encode, texts)))
    ids = [np.concatenate(side) for side in coded]
    of = [np.cumsum([0, *map(len, side)]) for side in coded]
    ends = [np.cumsum(size[i]) for size, i in zip(tok.sizes, ids)]
    merged = np.sort(np.concatenate(ends), kind="stable")
    again = merged[1:] == merged[:-1]
    cuts, both = merged[np.r_[True, ~again][: len(merged)]], merged[1:][again]
    # A link ends at each cut. Texts end at cuts of both, so none spans two texts.
    links = [i[np.searchsorted(e, cuts)] for i, e in zip(ids, ends)]
    text_ends = np.r_[0, ends[0]][of[0]]
    upto = [np.searchsorted(at, text_ends, "right") for at in (both, cuts)]
    counts = np.stack([*(np.diff(o) for o in of), *(np.diff(u) for u in upto)], axis=1)
    documents = np.repeat(np.arange(len(texts)), counts[:, 3])

    # Write both token rows group by group: a token's place is its own number plus the tokens
    # of the other side that come before it.
    group = [np.searchsorted(both, e) for e in ends]
    closes = [np.r_[g[1:] != g[:-1], True] if len(g) else np.zeros(0, bool) for g in group]
    sized = [np.cumsum(np.bincount(g, minlength=len(both))) for g in group]
    before = [np.r_[0, sized[1]][group[0]], sized[0][group[1]] if len(both) else group[1]]
    n = len(tok.written) // 3
    words = np.zeros(len(ids[0]) + len(ids[1]), np.int64)
    for side, close in enumerate((n, 2 * n)):
        words[np.arange(len(ids[side])) + before[side]] = ids[side] + close * closes[side]
    limits = of[0] + of[1]
    digests = []
    for i in range(len(texts)):
        line = "".join(map(tok.written.__getitem__, words[limits[i]: limits[i + 1]].tolist()))[:-1]
        digests.append(hashlib.sha256(line.encode()).hexdigest() if line else "")
    return counts, digests, documents, links[1] * len(tok.a_bytes) + links[0]


def stretches(texts: list[str], size: int) -> Iterator[tuple[int, int]]:
    """Limits of neighbouring texts with about ``size`` characters; a longer text stands alone."""
    at, held = 0, 0
    for i, t in enumerate(texts):
        if held and held + len(t) > size:
            yield at, i
            at, held = i, 0
        held += len(t)
    if texts:
        yield at, len(texts)


def best_counts(runs: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(counts, best)`` of each run's pairs in its own order, from runs of ``(b, a, times)``
    columns sorted by ``b`` and ``a``.

    The heap holds the next ``b`` of every run. ``counts`` are those over all runs, ``best`` says
    whether no other ``a`` has a larger one with this ``b``.
    """
    opened = [unpack(r) for r in runs]
    limits = [np.r_[np.flatnonzero(np.r_[True, b[1:] != b[:-1]]), len(b)] for b, _, _ in opened]
    counts, best = [np.zeros(len(b), np.int64) for b, _, _ in opened], [np.zeros(len(b), bool) for b, _, _ in opened]
    heap = [(int(b[0]), r, 0) for r, (b, _, _) in enumerate(opened)]
    heapq.heapify(heap)
    while heap:
        side, met = heap[0][0], []
        while heap and heap[0][0] == side:
            _, r, k = heap[0]
            met.append((r, slice(limits[r][k], limits[r][k + 1])))
            if limits[r][k + 1] < len(opened[r][0]):
                heapq.heapreplace(heap, (int(opened[r][0][limits[r][k + 1]]), r, k + 1))
            else:
                heapq.heappop(heap)
        partners, at = np.unique(np.concatenate([opened[r][1][s] for r, s in met]), return_inverse=True)
        total = np.zeros(len(partners), np.int64)
        np.add.at(total, at, np.concatenate([opened[r][2][s] for r, s in met]))
        start = 0
        for r, s in met:
            own = total[at[start: start + s.stop - s.start]]
            counts[r][s], best[r][s] = own, own == total.max()
            start += s.stop - s.start
    yield from zip(counts, best)


def compare(docs: DataFrame, id_col: str, text: str, byte_level: bytes, pieces: bytes, *, radixes: int = 256) -> DataFrame:
    """``id_col``, the :data:`COUNTS` and ``groups_sha256`` of every row.

    ``byte_level`` and ``pieces`` are the contents of a byte-level BPE's JSON file (A) and of a
    SentencePiece model (B); both encode a space followed by the text. ``n_best`` counts the links
    whose pair is the most frequent of its B id over all rows, ties included, and ``count_sum``
    adds up the frequencies. NULL and empty texts, and texts that a tokenizer alters, have no
    tokens: zeros and an empty digest. Ids may be NULL or repeated; other columns are dropped.

    A task holds the distinct pairs that all runs have in one radix, and one text whole. Raise
    ``radixes`` beyond a few hundred gigabytes of text.
    """
    kind = docs.select(id_col).schema[0].dataType.simpleString()
    fixed = ", ".join(f"{c} array<long>" for c in COUNTS[:4])

    def spill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tok, run = None, TaskContext.get().partitionId() << 32
        whole = ((b.column(0), [t or "" for t in b.column(1).to_pylist()]) for b in batches)
        for ids, texts in ((ids[i:j], texts[i:j]) for ids, texts in whole for i, j in stretches(texts, RUN)):
            tok = tok or Tokenizers(byte_level, pieces)
            counts, digests, documents, links = align_run(tok, texts)
            run += 1
            records, times = np.unique(links * len(texts) + documents, return_counts=True)
            pairs, first, pair = np.unique(records // len(texts), return_index=True, return_inverse=True)
            sums = np.add.reduceat(times, first) if len(pairs) else times
            b, a = np.divmod(pairs, len(tok.a_bytes))
            part = b % radixes
            order = np.argsort(part, kind="stable")
            limits = np.flatnonzero(np.r_[True, np.diff(part[order]) > 0, True]) if len(order) else [0]
            frames = {int(part[at[0]]): pack(b[at], a[at], sums[at]) for at in (order[i:j] for i, j in zip(limits, limits[1:]))}
            own = pack(pair, records % len(texts), times), pack(part)
            n = len(frames) + 1
            lists = [pa.array([None] * (n - 1) + [v], t) for v, t in [
                (ids, pa.list_(ids.type)), *((c.tolist(), pa.list_(pa.int64())) for c in counts.T), (digests, pa.list_(pa.string()))]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([run] * n), pa.array([*frames, -1], pa.int32()), pa.array([*frames.values(), own[0]], pa.binary()), pa.array([None] * (n - 1) + [own[1]], pa.binary()), *lists],
                names=["run", "radix", "frame", "parts", "ids", *COUNTS[:4], "digests"])

    runs = stored(docs.select(F.col(id_col), F.col(text)).mapInArrow(
        spill, f"run long, radix int, frame binary, parts binary, ids array<{kind}>, {fixed}, digests array<string>"), "aligned-runs")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for radix, names, frames in _grouped(batches):
            back = [pack(counts & 0xFFFFFFFF, counts >> 32, best) for counts, best in best_counts(frames)]
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array([radix] * len(names), pa.int32()), pa.array(back, pa.binary())], names=["run", "radix", "frame"])

    counted = runs.where("radix >= 0").select("radix", "run", "frame").repartition("radix").sortWithinPartitions("radix", "run").mapInArrow(
        merge, "run long, radix int, frame binary")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, bytes] = {}
        for batch in batches:
            for row in batch.to_pylist():
                if row["radix"] >= 0:
                    held[row["radix"]] = row["frame"]
                    continue
                part = unpack(row["parts"])[0]
                count, best = np.zeros(len(part), np.int64), np.zeros(len(part), np.int64)
                for p, frame in held.items():
                    low, high, top = unpack(frame)
                    count[part == p], best[part == p] = low | high << 32, top
                held = {}
                pair, document, times = unpack(row["frame"])
                sums = np.zeros((2, len(row["ids"])), np.int64)
                np.add.at(sums[0], document, times * best[pair])
                np.add.at(sums[1], document, times * count[pair])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["ids"], batch.schema.field("ids").type.value_type), *(pa.array(row[c], pa.int64()) for c in COUNTS[:4]), *map(pa.array, sums), pa.array(row["digests"], pa.string())],
                    names=["id", *COUNTS, "groups_sha256"])

    # A run's own records come after the counts of its parts.
    back = runs.where("radix < 0").unionByName(counted, allowMissingColumns=True)
    done = back.repartition("run").sortWithinPartitions("run", F.col("radix") < 0).mapInArrow(
        add_up, f"id {kind}, {', '.join(f'{c} long' for c in COUNTS)}, groups_sha256 string")
    return done.withColumnRenamed("id", id_col)


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[int], list[bytes]]]:
    """The runs of each radix, from rows sorted by it."""
    radix, names, frames = None, [], []
    for batch in batches:
        for row in batch.to_pylist():
            if row["radix"] != radix:
                if names:
                    yield radix, names, frames
                radix, names, frames = row["radix"], [], []
            names.append(row["run"])
            frames.append(row["frame"])
    if names:
        yield radix, names, frames


def document_alignment(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How two public tokenizers split every document. ``tokenizers`` is the folder with their
    files, by default the one that ``TOKENIZER_DIR`` names; only the driver reads it."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    files = [open(os.path.join(folder, f), "rb").read() for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return compare(read_table(spark, root, "documents"), "doc_id", "text", *files)

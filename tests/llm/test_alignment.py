"""Token alignment against a count of all overlapping token pairs, text by text."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from lendlake.llm import alignment

# Made-up texts: several scripts, blanks in rows, special-token strings and characters that a tokenizer alters.
TEXTS = ["The lender files the loan, then the loan files itself.", "the loan  \n\n\tof 1,234.50 €", "Überweisung für Ærø ñandú", "日本語のテキスト 🙂🙂",
         "plain <|endoftext|> text </s>", "a▁b", " ", "x" * 3000, "", None, "the loan", "the loan"]


@pytest.fixture(scope="module")
def files():
    read = lambda name: open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb").read()
    return read("byte_bpe_50k.json"), read("piece_bpe_32k.model")


def spans(ids, table):
    at, found = 0, []
    for i in ids:
        found.append((at, at + len(table[i]), int(i)))
        at += len(table[i])
    return found


def by_hand(tok, texts):
    """Every row's result from all pairs of overlapping byte ranges."""
    linked, rows = [], []
    for t in texts:
        a, b = (spans(ids, table) for ids, table in zip(tok.encode(t or ""), (tok.a_bytes, tok.b_bytes)))
        linked.append([(x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]])
        cuts = sorted({x[1] for x in a} & {y[1] for y in b})
        groups, low = [], 0
        for high in cuts:
            groups.append("|".join(",".join(str(x[2]) for x in side if low < x[1] <= high) for side in (a, b)))
            low = high
        rows.append([len(a), len(b), len(groups), len(linked[-1]), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""])
    counts, best = Counter(p for links in linked for p in links), defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(*r[:4], sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links), r[4]) for r, links in zip(rows, linked)]


def test_alignment_equals_a_count_by_hand(spark, files):
    docs = spark.createDataFrame([(i if i != 3 else None, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a int")
    want = by_hand(alignment.Tokenizers(*files), TEXTS)
    assert want[5][:4] == want[8][:4] == (0, 0, 0, 0) and want[4][0] > 5
    for parts, radixes in ((1, 1024), (5, 3)):
        got = alignment.compare(docs.repartition(parts), "doc_id", "text", *files, radixes=radixes).collect()
        assert sorted(map(str, map(tuple, got))) == sorted(str((i if i != 3 else None, *w)) for i, w in enumerate(want))


def test_pairs_are_counted_over_all_runs(spark, small, files):
    docs = spark.read.parquet(f"{small}/documents.parquet").limit(60)
    rows = docs.collect()
    tok = alignment.Tokenizers(*files)
    counts, _, documents, links = alignment.align(tok, [r.text or "" for r in rows])
    total = Counter(links.tolist())
    best = defaultdict(int)
    for p, n in total.items():
        best[p // len(tok.a_bytes)] = max(best[p // len(tok.a_bytes)], n)
    want = defaultdict(lambda: [0, 0])
    for d, p in zip(documents.tolist(), links.tolist()):
        want[rows[d].doc_id][0] += total[p] == best[p // len(tok.a_bytes)]
        want[rows[d].doc_id][1] += total[p]
    got = alignment.compare(spark.createDataFrame(rows, docs.schema).repartition(4), "doc_id", "text", *files).collect()
    assert {r.doc_id: [r.n_best, r.count_sum] for r in got} == {r.doc_id: want[r.doc_id] for r in rows}


def test_frames_and_empty_tables(spark, files):
    columns = [np.array([0, 5, 5, 2 ** 32 - 1]), np.array([9, 0, 1, 0])]
    assert all((x == y).all() for x, y in zip(alignment.unpack(alignment.pack(*columns)), columns))
    empty = spark.createDataFrame([], "doc_id string, text string")
    assert alignment.compare(empty, "doc_id", "text", *files).count() == 0
    assert alignment.compare(spark.createDataFrame([("x", None)], empty.schema), "doc_id", "text", *files).first().n_links == 0


def test_byte_level_ids_equal_those_of_the_vocabulary_s_own_library(files, small):
    import pandas as pd
    from tokenizers import Tokenizer

    own, tok = Tokenizer.from_str(files[0].decode()), alignment.Tokenizers(*files)
    own.encode_special_tokens = True
    for text in [*TEXTS, "it's  we'll\r\n\x85\u2003x ²½ ٣", *pd.read_parquet(f"{small}/documents.parquet", columns=["text"])["text"][:80]]:
        if text:
            assert own.encode(" " + text, add_special_tokens=False).ids == (got := tok.a.encode_to_numpy(" " + text, disallowed_special=()).tolist())
            assert b"".join(map(tok.a_bytes.__getitem__, got)) == b" " + text.encode()

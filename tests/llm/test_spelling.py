"""Spelling groups against all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from lendlake.llm import spelling


def one_edit(u: str, v: str) -> bool:
    if len(u) > len(v):
        u, v = v, u
    if len(v) - len(u) > 1 or u == v:
        return False
    return any(u[:i] + v[i] + u[i + (len(u) == len(v)):] == v for i in range(len(v)))


def by_hand(texts, ratio=10):
    n = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if len(w) >= 7)
    n = {w: c for w, c in n.items() if c >= 2}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    top = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in top.items() if n[v] >= ratio * n[w]}

    def root(w):
        while w in form:
            w = form[w]
        return w

    return sorted((w, n[w], len(near[w]), form.get(w), n.get(form.get(w)), root(w)) for w in n)


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    # Made-up words of few letters, so that many share their letters, with misspellings of misspellings.
    words = ["".join(rng.choice("abé") for _ in range(rng.randint(6, 8))) for _ in range(1500)]
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(100)]
    texts += ["interests " * 1000 + "intrests " * 90 + "intrsts " * 8 + "interestss " * 100 + "Über-GEFÜHLE gefühle gefÜhle gefÜhle", None, "", "payment;payment,PAYMENT paymemt paymemt", "é" * 5000 + " " + "é" * 5000]
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string").repartition(3)
    got = spelling.group(docs, "text").collect()
    want = by_hand(texts)
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert {r.word: r.root for r in got}["intrsts"] == "interests"
    assert sum(w[2] for w in want) > 500


def test_without_words(spark):
    assert spelling.group(spark.createDataFrame([], "text string"), "text").count() == 0
    assert spelling.group(spark.createDataFrame([(None,), ("a b c",)], "text string"), "text").count() == 0

"""Quality counts by a plain version, the forest on made-up points, and held-out documents."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from lendlake.llm import quality_rules as quality
from lendlake.llm.common import held_out


def plain_counts(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    runs = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    inside = {i + j for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    return [len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)]


def test_counts_equal_a_plain_version():
    rng = random.Random(5)
    texts = [None, "", " \n\t", "a b c", "a b c a b c", "a a a a", "é ü   x|y\n\n x|y\nx|y\rq", "same line\nsame line\nsame line \n"]
    texts += ["".join(rng.choice(["a", "b", " ", " ", "\n", "#", "é"]) for _ in range(n)) for n in range(5, 400, 7)]
    texts.append("word " * 500_000)
    for t in texts:
        assert quality.counts(t)[:5] == plain_counts(t)


def test_forest_sets_far_points_apart():
    rng = np.random.default_rng(1)
    x = np.r_[rng.normal(0, 1, (2000, 3)), rng.normal(9, 1, (40, 3))]
    score = quality.grow(x, 100, 256, 7).score(x)
    assert score[2000:].min() > np.quantile(score[:2000], 0.98)
    at = quality.calibrate(score, np.arange(len(x)) < 2000, 0.02)
    assert (score[2000:] > at).all() and (score[:2000] > at).mean() <= 0.02
    same = quality.grow(np.ones((10, 3)), 5, 256, 7).score(np.ones((2, 3)))
    assert same[0] == same[1] and quality.calibrate(same, np.array([True, True]), 0.1) == np.inf


def test_held_out_documents(spark, data_dir):
    root = str(data_dir / "sf0.01")
    judged = quality.document_quality(spark, root).where(held_out(quality.F.col("doc_id")) & ~quality.F.col("base_failed"))
    got = judged.join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").select("quality", "kept").collect()
    good, bad = ([r.kept for r in got if r.quality == q] for q in (1, 0))
    assert np.mean(good) > 0.94 and np.mean(bad) < 0.6


def test_rows_without_text_or_labels(spark):
    rows = [(1, None, 5), (1, "", 5), (None, "word " * 60, 5), (2, " ".join(map(str, range(80))), 5)]
    docs = spark.createDataFrame(rows, "id long, text string, n_words int")
    labels = spark.createDataFrame([], "id long, good int")
    got = quality.judge(docs, quality.fit(docs, "id", "text", labels, "good"), "id", "text").collect()
    assert [(r.n_words, r.base_failed, r.kept) for r in got] == [(0, True, False), (0, True, False), (60, True, False), (80, False, True)]


def test_threshold_comes_from_every_labelled_document(spark, monkeypatch):
    # Made-up texts: one good document in ten is full of marks, and so is every bad one.
    text = F.expr("repeat(if(id % 10 = 0, 'A#%| ', concat('word', id % 7, ' ')), 60)")
    docs = spark.range(30_000).select("id", text.alias("text"))
    seen, calibrate = [], quality.calibrate

    def watched(score, good, lost, times=np.ones(0)):
        seen.append(times.sum())
        return calibrate(score, good, lost, times)

    monkeypatch.setattr(quality, "calibrate", watched)
    quality.fit(docs, "id", "text", docs.selectExpr("id", "if(id % 20 = 0, 0, 1) as good"), "good")
    assert seen == [30_000]


def test_counted_scores_calibrate_like_single_ones():
    rng = np.random.default_rng(3)
    score, good = np.round(rng.random(5000), 2), rng.random(5000) < 0.9
    score[~good] = np.minimum(score[~good] + 0.5, 1)
    pairs, times = np.unique(np.stack([score, good]), axis=1, return_counts=True)
    at = quality.calibrate(score, good, 0.05)
    assert at < 1 and at == quality.calibrate(pairs[0], pairs[1] == 1, 0.05, times)

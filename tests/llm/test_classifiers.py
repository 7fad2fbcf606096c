"""Language and toxicity models against held-out rows and unusual input."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from lendlake.llm import language, toxicity
from lendlake.llm.common import hashed_words, held_out

# Made-up texts: words drawn from a few common ones.
WORDS = {
    "en": "the and of to in that it was for with are this have from they which".split(),
    "de": "der die und das nicht mit ist ein für auf sich eine auch werden über".split(),
    "fr": "le la les des une est pas que pour dans sur avec être plus très".split(),
}


def sentence(rng, words, n=30):
    return " ".join(rng.choice(words) for _ in range(n))


def test_languages_are_recognised_and_odd_texts_defined(spark):
    rng = random.Random(1)
    rows = [(sentence(rng, w), lang) for lang, w in WORDS.items() for _ in range(30)]
    learnt = spark.createDataFrame([*rows, (None, "en"), ("text", None)], "text string, lang string")
    model = language.fit(learnt, "text", "lang")
    assert set(model.languages) == set(WORDS)
    texts = [(1, sentence(rng, WORDS["de"]), 0.5), (1, sentence(rng, WORDS["fr"]).upper(), 0.5), (None, sentence(rng, WORDS["en"], 400_000), None),
             (2, None, 1.0), (3, "", 1.0), (4, "12 — 34 !?", 1.0), (5, "щ" * 500 + " жзй" * 50, 1.0), (6, "a", 1.0)]
    got = language.identify(spark.createDataFrame(texts, "doc_id long, text string, score double"), model, "doc_id", "text").collect()
    assert [r.lang_pred for r in got[:6]] == ["de", "fr", "en", "und", "und", "und"]
    assert all(r.rejected for r in got[3:7]) and not any(r.rejected for r in got[:3])
    assert got[7].lang_pred in WORDS and not got[7].rejected
    assert all(0 <= r.score <= 1 for r in got)


def test_language_of_documents_left_out_of_learning(spark, small):
    got = language.document_languages(spark, small).where("held_out").join(spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 0.95 * len(got)


def test_texts_of_an_unknown_language_are_rejected(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text", "lang")
    model = language.learn_from_documents(docs.where("lang != 'en'"))
    got = language.identify(docs.where(held_out(docs.doc_id)), model, "doc_id", "text").collect()
    unknown = [r.rejected for r in got if r.lang == "en"]
    assert sum(unknown) > 0.8 * len(unknown) and not any(r.rejected for r in got if r.lang != "en")


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, toxic int")
    model = language.fit(empty, "text", "lang")
    one = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert language.identify(one, model, "doc_id", "text").first().lang_pred == "und"
    assert language.identify(empty, model, "doc_id", "text").count() == 0
    scored = toxicity.score(one, toxicity.fit(empty, "text", "toxic"), "doc_id", "text").first()
    assert scored.score == 0.5


def test_toxic_words_are_learnt_anywhere_in_a_text(spark):
    rng = random.Random(2)
    rows = []
    for i in range(600):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.randrange(5, 200))]
        if i % 4 == 0:
            words.insert(rng.randrange(len(words)), "nastyword")  # made-up insult
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.where("doc_id < 400"), "text", "toxic")
    assert 0 < len(model.weights) < 2000
    got = {r.doc_id: r.score for r in toxicity.score(docs.where("doc_id >= 400"), model, "doc_id", "text").collect()}
    assert np.mean([(got[i] >= 0.5) == bool(t) for i, _, t in rows[400:]]) >= 0.95
    odd = toxicity.score(spark.createDataFrame([(None, None), (1, ""), (1, "x")], "doc_id long, text string"), model, "doc_id", "text").collect()
    assert len(odd) == 3 and all(0 <= r.score <= 1 for r in odd)


def test_word_hashes_do_not_depend_on_place_or_neighbours():
    long = "Alpha beta. " * 200_000
    texts = pa.array([None, "alpha", "BETA alpha", "", long, "beta-alpha", "Été été"])
    got = {}
    for first, limits, words in hashed_words(texts):
        for i in range(len(limits) - 1):
            got[first + i] = words[limits[i]: limits[i + 1]].tolist()
    alpha, beta = got[1][0], got[2][0]
    assert got[0] == [] and got[3] == [] and got[2] == [beta, alpha] and got[5] == [beta, alpha]
    assert got[4] == [alpha, beta] * 200_000
    assert len(set(got[6])) == 1

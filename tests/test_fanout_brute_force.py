"""The count-based models against a direct Python enumeration of their join chains,
on small made-up tables with repeated keys, key spellings, blanks and invalid keys."""

from __future__ import annotations

import random
from collections import Counter

from lendlake.functions.casts import loan_key
from lendlake.plans import models

SPELLINGS = {1: ["1", "001", " 1 "], 2: ["2", "+2"], 3: ["3"], 4: ["0004"], None: ["", "LN-9", "x1"]}


def _key(text):
    t = text.strip()
    if t and (t.lstrip("+-").isdigit()) and -2**31 <= int(t) < 2**31:
        return int(t)
    return None


def _random_tables(seed):
    rnd = random.Random(seed)

    def keys(n):
        out = []
        for _ in range(n):
            k = rnd.choice(list(SPELLINGS))
            out.append(rnd.choice(SPELLINGS[k]))
        return out

    return {
        "loan_master_data": keys(6),
        "borrowers_data": keys(5),
        "co_borrowers_data": keys(4),
        "collateral_details": keys(5),
        "delinquency_status": keys(5),
        "payment_history": keys(12),
        "loan_documents": keys(6),
    }


def _frames(spark, tables):
    return {t: spark.createDataFrame([(k, f"{t}-{i}") for i, k in enumerate(ks)], "loan_id string, tag string")
            for t, ks in tables.items()}


def _counts(tables):
    return {t: Counter(_key(k) for k in ks if _key(k) is not None) for t, ks in tables.items()}


def _expected(tables, driving, rule):
    n = _counts(tables)
    out = Counter()
    for k in tables[driving]:
        key = _key(k)
        times = rule(key, lambda t: n[t][key] if key is not None else 0)
        out[key] += times
    return +out


def _got(df):
    return +Counter(r.loan_id for r in df.select("loan_id").collect())


def one(x):
    return max(1, x)


def test_models_match_enumeration(spark):
    for seed in range(4):
        tables = _random_tables(seed)
        raw = _frames(spark, tables)
        for f in raw.values():
            assert f.select(loan_key("loan_id")).count() >= 0
        pay = _expected(tables, "payment_history", lambda k, c: 0 if k is None else
                        c("loan_master_data") * c("borrowers_data") * one(c("co_borrowers_data"))
                        * one(c("collateral_details")) * one(c("delinquency_status")))
        assert _got(models.payments(raw)) == pay
        docs = _expected(tables, "loan_documents", lambda k, c: 1 if k is None else
                         one(c("borrowers_data")) * one(c("co_borrowers_data")) * one(c("collateral_details"))
                         * one(c("delinquency_status")) * one(c("loan_master_data")))
        assert _got(models.documents(raw)) == docs

        def chain(k, c):
            if k is None or c("loan_master_data") == 0:
                return 1
            if c("borrowers_data") == 0:
                return c("loan_master_data")
            return c("loan_master_data") * c("borrowers_data") * one(c("co_borrowers_data"))

        col = _expected(tables, "collateral_details", chain)
        assert _got(models.collateral(raw)) == col
        per_key_col = Counter({k: v for k, v in col.items() if k is not None})
        lm = _expected(tables, "loan_master_data", lambda k, c: 1 if k is None else
                       one(c("borrowers_data")) * one(c("co_borrowers_data")) * one(per_key_col[k])
                       * one(c("delinquency_status")) * one(c("payment_history")) * one(c("loan_documents")))
        assert _got(models.loan_master(raw)) == lm
        assert _got(models.loan_master(raw, models.collateral(raw))) == lm

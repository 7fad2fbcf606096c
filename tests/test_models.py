"""The six loan models against their literal join chains in DuckDB."""

from __future__ import annotations

import pytest

from lendlake.operators.keys import bag_difference
from lendlake.plans import models as M
from lendlake.sources.tables import read_tables

from .oracle import assert_same_bag

CASES = [
    (M.payments_cleansed, M.PAYMENTS_CLEANSED_SQL),
    (M.payments_known_loans, M.PAYMENTS_KNOWN_LOANS_SQL),
    (M.delinquency_cleansed, M.DELINQUENCY_CLEANSED_SQL),
    (M.delinquency_known_loans, M.DELINQUENCY_KNOWN_LOANS_SQL),
    (M.documents_cleansed, M.DOCUMENTS_CLEANSED_SQL),
    (M.collateral_cleansed, M.COLLATERAL_CLEANSED_SQL),
    (M.loan_master_cleansed, M.LOAN_MASTER_CLEANSED_SQL),
    (M.borrowers_cleansed, M.BORROWERS_CLEANSED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_model_matches_join_chain(spark, small, job, sql):
    assert_same_bag(job(spark, small), small, sql)


@pytest.mark.parametrize("job,sql", CASES[:6], ids=[c[0].__name__ for c in CASES[:6]])
def test_model_on_odd_rows(spark, odd, job, sql):
    assert_same_bag(job(spark, odd), odd, sql)


def _raw(spark, tables):
    return {name: spark.createDataFrame(rows, schema) for name, (schema, rows) in tables.items()}


def test_payment_multiplies_by_matches(spark):
    """One payment, one borrower, two co-borrowers and two assets give four rows."""
    key = "loan_id string"
    raw = _raw(spark, {
        "payment_history": ("loan_id string, payment_date string, payment_amount string",
                            [(" 0007 ", "2025-01-31", "10.239"), ("8", "2025-02-30", "$5")]),
        "loan_master_data": (key, [("7",), ("8",)]),
        "borrowers_data": (key, [("007",), ("8",)]),
        "co_borrowers_data": (key, [("7",), ("7",)]),
        "collateral_details": (key, [("7",), ("+7",)]),
        "delinquency_status": (key, [("9",)]),
    })
    rows = M.payments(raw).collect()
    assert len(rows) == 5
    seven = [r for r in rows if r.loan_id == 7]
    assert len(seven) == 4 and str(seven[0].payment_amount) == "10.23"
    eight = [r for r in rows if r.loan_id == 8][0]
    assert eight.payment_date is None and eight.payment_amount is None
    assert M.payments(raw, fan_out=False).count() == 2


def test_counted_rows_stand_for_all_rows_of_a_model(spark, small):
    raw = read_tables(spark, small)
    for target in ("borrowers_data_cleansed", "payment_history_cleansed", "loan_documents_cleansed"):
        found = bag_difference(M.build(raw, target), M.build_counted(raw, target), "_n").first()
        assert found.asDict() == {"missing_rows": 0, "extra_rows": 0}, target

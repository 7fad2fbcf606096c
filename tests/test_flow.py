"""The whole flow on a tiny made-up bucket: load, conform, six models, data tests."""

from __future__ import annotations

import os

from lendlake.plans import flow, models
from lendlake.plans.incremental import MODEL_ORDER
from lendlake.operators.materialize import Table
from lendlake.session import fresh_database
from lendlake.sources import ingest
from lendlake.sources.tables import read_table

# Made-up lender files, one or two rows per family, with a repeated loan and a blank key.
FILES = {
    "loan_master_data.1.csv": "loan_id,loan_type,loan_amount,remaining_balance,interest_rate,origination_date,"
                              "maturity_date,payment_frequency,loan_status\n"
                              "7,Auto,100.00,50.129,5.5,2024-01-02,2029-01-02,Monthly,Active\n"
                              "7,Auto,100.00,40.00,5.5,2024-01-02,2029-01-02,Monthly,Active\n",
    "Borrowers Data.1.csv": "borrower_id,co_borrower_id,loan_id,first_name,last_name,ssn,dob,email,phone_number,"
                            "address,income,credit_score\n"
                            "AAAAAAAA-0000-4000-8000-000000000001,,007,Ann,Lee,000-00-0000,1960-05-01,a@example.com,"
                            "555-0100,\"1 Main St, Unit 2\",50000.123,0700\n",
    "co_borrowers_data.1.csv": "co_borrower_id,loan_id,first_name,last_name,relationship_to_borrower\n"
                               "bbbbbbbb-0000-4000-8000-000000000002,7,Bo,Lee,Spouse\n",
    "collateral-details.1.csv": "loan_id,collateral_type,collateral_value,vin_or_property_id\n7,Vehicle,90.5,VIN1\n",
    "delinquency_status.1.csv": "loan_id,delinquency_status,last_reported_date\n7,30,2025-01-01\n,0,2025-01-01\n",
    "payment_history.1.csv": "loan_id,payment_date,payment_amount\n7,2025-01-31,10.00\n7,2025-01-31,10.00\n8,2025-02-01,5\n",
    "loan_documents.1.csv": "loan_id,document_type,document_link\n7,Agreement,https://docs.example/7.pdf\n",
    "partner_loan_tape.1.csv": "LoanNumber,ProductCode,OrigAmt,CurrBal,NoteRate,OpenDt,MatDt,PayFreq,StatusCd,"
                               "ServicerNote\n800000001,MTG,1000.00,900.00,4.5,2020-01-01,2050-01-01,Monthly,Active,\n",
}


def test_flow_counts_match_models(spark, small, tmp_path):
    bucket = str(tmp_path / "bucket")
    os.makedirs(bucket)
    for key, text in FILES.items():
        with open(os.path.join(bucket, key), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    landed, cleansed = fresh_database(spark, "landed"), fresh_database(spark, "cleansed")
    result = flow.run(spark, bucket, landed, cleansed, read_table(spark, small, "field_mappings"),
                      read_table(spark, small, "cleansed_definitions"))
    counts = {r.table_name: r.rows for r in result.tables.collect()}
    raw = {f: ingest.read_raw(spark, landed, f) for f in
           ["loan_master_data", "borrowers_data", "co_borrowers_data", "collateral_details", "delinquency_status",
            "payment_history", "loan_documents", "partner_loan_tape"]}
    assert counts["payment_history"] == 3 and counts["partner_loans_conformed"] == 1
    for target in MODEL_ORDER:
        assert counts[target] == models.build(raw, target).count(), target
    # Payments of loan 7: 2 master rows x 1 borrower x 1 co-borrower x 1 asset x 1 report, twice.
    assert counts["payment_history_cleansed"] == 4
    tests = {(r.model, r.test): r.failures for r in result.tests.collect()}
    assert tests[("payments_cleansed", "unique")] == 1 and tests[("delinquency_cleansed", "not_null")] == 0

    # A scheduled run without new files leaves every table's rows as they are.
    state = lambda: {t: sorted(map(str, Table(spark, f"{cleansed}.{t}").read().collect())) for t in MODEL_ORDER}
    before = state()
    files = {t: sorted(spark.table(f"{cleansed}.{t}").inputFiles()) for t in MODEL_ORDER}
    again = flow.run(spark, bucket, landed, cleansed, read_table(spark, small, "field_mappings"), read_table(spark, small, "cleansed_definitions"))
    assert {r.table_name: r.rows for r in again.tables.collect()} == counts and state() == before
    assert {t: sorted(spark.table(f"{cleansed}.{t}").inputFiles()) for t in MODEL_ORDER} == files
    with open(os.path.join(bucket, "payment_history.2.csv"), "w", encoding="utf-8") as f:
        f.write("loan_id,payment_date,payment_amount\n7,2025-02-28,11.00\n")
    later = flow.run(spark, bucket, landed, cleansed, read_table(spark, small, "field_mappings"), read_table(spark, small, "cleansed_definitions"))
    assert {r.table_name: r.rows for r in later.tables.collect()}["payment_history_cleansed"] == 6
    stored = spark.table(f"{cleansed}.data_tests")
    assert stored.select("tested_at").distinct().count() == 3 and stored.count() == 3 * result.tests.count()


def test_flow_starts_before_every_family_has_landed(spark, small, tmp_path, caplog):
    bucket = str(tmp_path / "bucket")
    os.makedirs(bucket)
    landed, cleansed = fresh_database(spark, "landed"), fresh_database(spark, "cleansed")
    run = lambda: {r.table_name: r.rows for r in flow.run(
        spark, bucket, landed, cleansed, read_table(spark, small, "field_mappings"), read_table(spark, small, "cleansed_definitions")).tables.collect()}
    with open(os.path.join(bucket, "loan_master_data.1.csv"), "w", encoding="utf-8") as f:
        f.write(FILES["loan_master_data.1.csv"])
    counts = run()
    assert counts["loan_master_data"] == counts["loan_master_data_cleansed"] == 2
    assert sum(counts.values()) == 4 and counts["partner_loans_conformed"] == 0
    assert "loan_master_cleansed: unique test on loan_id fails for 1" in caplog.text
    for key, text in FILES.items():
        with open(os.path.join(bucket, key), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    counts = run()
    assert counts["partner_loans_conformed"] == 1 and counts["payment_history_cleansed"] == 4

"""Text parsers: accepted shapes, truncation, ranges and blank handling."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lendlake.functions import casts as C
from lendlake.functions.naming import family_name, is_hidden, is_listed, is_loadable


def _one(spark, expr, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_int32(spark):
    got = _one(spark, C.parse_int32, ["007", "+5", " 12 ", "-2147483648", "1.5", "2147483648", "", None, "N/A",
                                      "0800000123", "LN-10000001"])
    assert got == [7, 5, 12, -2147483648, None, None, None, None, None, 800000123, None]


def test_decimal_truncates_and_checks_range(spark):
    got = _one(spark, lambda c: C.parse_decimal(c, 9, 2),
               ["1.239", "-1.239", "9999999.999", "10000000", "12", "$5.00", "1,50", ".5", "5.", "", None])
    assert got == [Decimal("1.23"), Decimal("-1.23"), Decimal("9999999.99"), None, Decimal("12.00"),
                   None, None, None, None, None, None]


def test_double(spark):
    got = _one(spark, C.parse_double, ["1e3", " 2.5 ", "5.25%", "1d", "-0.5E-1", "", "abc"])
    assert got == [1000.0, 2.5, None, None, -0.05, None, None]


def test_date(spark):
    got = _one(spark, C.parse_date, ["1955-03-04", " 2024-01-31 ", "2020", "2020-02-30", "2020-1-5", ""])
    assert got == [dt.date(1955, 3, 4), dt.date(2024, 1, 31), None, None, None, None]


def test_uuid(spark):
    got = _one(spark, C.parse_uuid, ["8D14D2A6-2ED5-40A4-AC7B-8A13A06AE0E7", "", "123", " 03debb8a-6a65-4c33-a810-f35d7502468c "])
    assert got == ["8d14d2a6-2ed5-40a4-ac7b-8a13a06ae0e7", None, None, "03debb8a-6a65-4c33-a810-f35d7502468c"]


def test_cast_fails_ignores_blanks(spark):
    got = _one(spark, lambda c: C.cast_fails(c, "Int32"), ["", "  ", None, "N/A", "0750"])
    assert got == [False, False, False, True, False]


def test_type_names():
    assert C.spark_type("Decimal(10, 2)").simpleString() == "decimal(10,2)"
    assert C.spark_type("Int32").simpleString() == "int"
    with pytest.raises(ValueError):
        C.spark_type("Array(String)")


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 1, 2, 0),)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        ts = spark.sql("SELECT TIMESTAMP '2025-01-01 02:00:00 UTC' AS t")
        got = ts.select(C.utc_date("t", "America/New_York")).first()[0]
        assert got == dt.date(2025, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert df.count() == 1


def test_family_names_and_loadable(spark):
    keys = [("Loan Master-Data.20250112.000000.csv", 10), ("Payment History.x (1).csv", 5),
            ("_archive/loan_master_data.x.csv", 5), ("LOAN-MASTER-DATA.v2.csv", 3), ("README.000000.txt", 4),
            ("loan_documents.1.csv.tmp", 8), ("payment_history.2.csv", 0), ("2024/loans.csv", 1), ("noext", 1)]
    df = spark.createDataFrame(keys, "k string, s bigint")
    rows = df.select(family_name("k"), is_hidden("k"), is_listed("k", "s"), is_loadable("k", "s")).collect()
    assert [r[0] for r in rows] == ["loan_master_data", "payment_history", "_archive_loan_master_data",
                                    "loan_master_data", "readme", "loan_documents", "payment_history",
                                    "2024_loans", "noext"]
    assert [r[3] for r in rows] == [True, True, False, True, False, False, False, True, False]
    assert [r[2] for r in rows] == [True, True, False, True, True, True, False, True, True]


def test_a_line_break_at_either_end_is_no_value(spark):
    # Quoted CSV fields can end in a line break.
    parsers = {"12": C.parse_int32, "1.5": C.parse_decimal, "2.5": C.parse_double, "2024-02-29": C.parse_date,
               "aaaaaaaa-0000-4000-8000-000000000001": C.parse_uuid}
    for text, parse in parsers.items():
        rows = spark.createDataFrame([(f" {text} ",), (f"{text}\n",), (f"\n{text}",)], "v string")
        assert [r[0] is None for r in rows.select(parse("v")).collect()] == [False, True, True], text

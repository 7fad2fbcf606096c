"""Field mappings: issues, plans, conforming and the stores."""

from __future__ import annotations

import json

import pytest

from lendlake.operators import mappings as M
from lendlake.operators.materialize import Table
from lendlake.session import fresh_database

DEFS = [("t_clean", 1, "a", "Int32"), ("t_clean", 2, "b", "String"), ("t_clean", 2, "b", "String")]


def _defs(spark, rows=DEFS):
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, column_type string")


def _maps(spark, pairs):
    return spark.createDataFrame([(f"id{i:02d}", s, t) for i, (s, t) in enumerate(pairs)], M.MAPPING_SCHEMA)


def _conform(spark, raw, pairs, defs=DEFS):
    plan = M.mapping_plan(spark, _maps(spark, pairs), _defs(spark, defs), {"t": raw}, {"t": "t_clean"}).collect()
    d = M.target_definitions(_defs(spark, defs)).collect()
    return plan, M.conform(raw, plan, d)


def test_swap_by_mapping(spark):
    raw = spark.createDataFrame([(" 007", "x")], "a string, b string")
    plan, out = _conform(spark, raw, [("a", "b"), ("b", "a")],
                         [("t_clean", 1, "a", "String"), ("t_clean", 2, "b", "String")])
    assert [tuple(r) for r in out.collect()] == [("x", " 007")]
    assert {r.via for r in plan} == {"mapping"}


def test_same_name_fallback_and_cast(spark):
    raw = spark.createDataFrame([("0750", "y", "ignored")], "Num string, b string, extra string")
    plan, out = _conform(spark, raw, [("Num", "a"), ("Num", "a"), ("gone", "b")])
    assert [tuple(r) for r in out.collect()] == [(750, "y")]
    assert out.columns == ["a", "b"]
    assert sorted((r.target_column, r.via) for r in plan) == [("a", "mapping"), ("b", "same_name")]


def test_ambiguous_and_missing_targets_reject(spark):
    raw = spark.createDataFrame([("1", "2")], "p string, q string")
    with pytest.raises(ValueError, match="ambiguous"):
        _conform(spark, raw, [("p", "a"), ("q", "a")])
    with pytest.raises(ValueError, match="none"):
        _conform(spark, raw, [("p", "a")])


def test_mapping_issues(spark):
    # Made-up mapping rows covering every issue kind.
    rows = [("1", None, "x"), ("2", "s", " "), ("3", "s", "t"), ("4", "s", "t"), ("5", "s", "t "),
            ("6", "u", "v"), ("7", "w", "")]
    df = spark.createDataFrame(rows, M.MAPPING_SCHEMA)
    got = {r.id: r.issue for r in M.mapping_issues(df).collect()}
    assert got == {"1": "missing_source", "2": "missing_target", "3": "conflict", "4": "repeat",
                   "5": "conflict", "7": "missing_target"}


def test_mapping_store_appends_with_new_ids(spark):
    store = Table(spark, f"{fresh_database(spark, 'maps')}.field_mappings")
    pairs = spark.createDataFrame([("a", "b"), ("a", "b"), (None, "")], "source_column string, target_column string")
    M.append_mappings(store, pairs)
    M.append_mappings(store, pairs)
    rows = store.read().collect()
    assert len(rows) == 6 and len({r.id for r in rows}) == 6
    assert all(len(r.id) == 36 and r.id == r.id.lower() for r in rows)
    assert sorted(tuple(r) for r in M.read_mappings(store.read()).collect() if r.source) == [("a", "b")] * 4


def test_schema_mapping_json(spark):
    pairs = spark.createDataFrame([("A", "a"), ("A", "a"), ("B", None)], "source_column string, target_column string")
    row = M.with_pair_count(M.schema_mapping("raw", "clean", pairs)).first()
    parsed = json.loads(row.mappings)
    assert row.pair_count == 3 and sorted(p["source"] for p in parsed) == ["A", "A", "B"]
    assert (row.raw_table, row.internal_table) == ("raw", "clean")
    assert [p for p in parsed if p["source"] == "B"] == [{"source": "B", "target": None}]


def test_conform_from_two_raw_tables(spark, small):
    # Made-up borrowers: one with a co-borrower whose id differs in case, one without any.
    uid = "aaaaaaaa-0000-4000-8000-00000000000"
    b = spark.createDataFrame([(uid + "1", uid + "9", "007", "Ann", "f1"), (uid + "2", "", "8", "Bo", "f1")],
                              "borrower_id string, co_borrower_id string, loan_id string, first_name string, source_file string")
    co = spark.createDataFrame([(uid.upper() + "9", "7", "Cy", "Spouse"), ("", "8", "Di", "Friend")],
                               "co_borrower_id string, loan_id string, first_name string, relationship_to_borrower string")
    raw = M.join_raw(b, (co, ["co_borrower_id", "loan_id"]))
    defs = [("t_clean", 1, "loan_id", "Int32"), ("t_clean", 2, "first_name", "String"), ("t_clean", 3, "relationship_to_borrower", "String")]
    _, out = _conform(spark, raw, [("first_name", "first_name")], defs)
    assert sorted(tuple(r) for r in out.collect()) == [(7, "Ann", "Spouse"), (8, "Bo", None)]


def test_a_target_is_filled_from_the_first_table_that_has_a_source(spark):
    # Made-up ids; the last ones are invalid or missing and match nothing.
    a, b = "aaaaaaaa-0000-4000-8000-000000000001", "bbbbbbbb-0000-4000-8000-000000000002"
    first = spark.createDataFrame([(a, "1", "f1"), (b, "2", "f2"), ("x", "3", "f3"), (None, "4", "f4")], "id string, Num string, b string")
    other = spark.createDataFrame([(a.upper(), "o1", "z1"), (a, "o2", "z2"), ("x", "o3", "z3"), (None, "o4", "z4")], "id string, b string, c string")
    defs = [("t", 1, "a", "Int32"), ("t", 2, "b", "String"), ("t", 3, "c", "String")]
    fill = lambda pairs, defs=defs: M.conform_joined(spark, _maps(spark, pairs), _defs(spark, defs), "t", {"first": first, "other": other}, "id")
    got = fill([("Num", "a"), ("Num", "a")])
    assert got.columns == ["a", "b", "c"]
    assert sorted(map(tuple, got.collect()), key=str) == [(1, "f1", "z1"), (1, "f1", "z2"), (2, "f2", None), (3, "f3", None), (4, "f4", None)]
    with pytest.raises(ValueError, match="a: ambiguous"):
        fill([("Num", "a"), ("b", "a")])
    with pytest.raises(ValueError, match="d: none"):
        fill([("Num", "a")], [*defs, ("t", 4, "d", "String")])

"""Landing CSV files: quoting, headers bound by name, the load log and resuming."""

from __future__ import annotations

import os
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from lendlake.session import fresh_database
from lendlake.sources import ingest


def _write(root, key, text):
    path = os.path.join(root, key)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


@pytest.fixture()
def bucket(tmp_path):
    root = str(tmp_path / "bucket")
    # Made-up lender files: quoting, an embedded line break, an empty field, a second
    # template with another column order and an extra column, and objects a load skips.
    _write(root, "Loan Master-Data.20250101.csv",
           'loan_id,loan_type,note\n007,"A ""x"", y",\n 8 ,Auto,"two\nlines"\n')
    _write(root, "loan_master_data.20250201.csv", "note,loan_id,loan_type,extra\nn1,9,Auto,e\n")
    _write(root, "payment_history.20250101 (1).csv", "loan_id,amount\n1,2.50\n")
    _write(root, "payment_history.20250101.csv", "loan_id,amount\n1,2.50\n")
    _write(root, "empty.20250101.csv", "")
    _write(root, "_hidden.csv", "a\n1\n")
    _write(root, "_archive/loan_master_data.old.csv", "loan_id\n1\n")
    _write(root, "README.txt", "notes\n")
    _write(root, "header_only.20250101.csv", "loan_id\n")
    return root


def test_scan_keeps_text_exactly(spark, bucket):
    df = ingest.scan(spark, bucket, keys=["Loan Master-Data.20250101.csv", "loan_master_data.20250201.csv"])
    rows = sorted((r.loan_id, r.loan_type, r.note, r.extra, r.source_file) for r in df.collect())
    assert rows == [
        (" 8 ", "Auto", "two\nlines", None, "Loan Master-Data.20250101.csv"),
        ("007", 'A "x", y', "", None, "Loan Master-Data.20250101.csv"),
        ("9", "Auto", "n1", "e", "loan_master_data.20250201.csv"),
    ]


def test_bulk_load_log_and_tables(spark, bucket, tmp_path):
    wh = fresh_database(spark, "raw")
    log = {r.file_key: (r.table_name, r.rows) for r in ingest.load_folder(spark, bucket, wh).collect()}
    assert log == {
        "Loan Master-Data.20250101.csv": ("loan_master_data", 2),
        "loan_master_data.20250201.csv": ("loan_master_data", 1),
        "payment_history.20250101 (1).csv": ("payment_history", 1),
        "payment_history.20250101.csv": ("payment_history", 1),
        "header_only.20250101.csv": ("header_only", 0),
    }
    lm = ingest.read_raw(spark, wh, "loan_master_data")
    assert sorted(lm.columns) == ["extra", "loan_id", "loan_type", "note", "source_file"]
    assert sorted((r.loan_id, r.extra) for r in lm.collect()) == [(" 8 ", ""), ("007", ""), ("9", "e")]
    # Loading again appends again; a resumed load skips logged files.
    ingest.load_folder(spark, bucket, wh)
    assert ingest.read_raw(spark, wh, "loan_master_data").count() == 6
    assert ingest.load_folder(spark, bucket, wh, skip_loaded=True).count() == 0
    assert ingest.read_raw(spark, wh, "loan_master_data").count() == 6


def test_rows_without_log_entry_stay_invisible(spark, bucket, tmp_path):
    wh = fresh_database(spark, "raw")
    ingest.load_folder(spark, bucket, wh)
    # Rows written by a load that never logged them (a stop in between) are not read.
    rows = ingest.read_raw(spark, wh, "payment_history")
    rows.write.parquet(str(tmp_path / "stopped"))
    ingest.add_load(spark, wh, "payment_history", rows.columns[:-1], "never-logged", str(tmp_path / "stopped"))
    assert spark.table(f"{wh}.payment_history").count() == 4
    assert ingest.read_raw(spark, wh, "payment_history").count() == 2


def test_bad_headers_are_rejected():
    with pytest.raises(ValueError, match="repeated"):
        ingest.check_header("a,a", "k")
    with pytest.raises(ValueError, match="blank"):
        ingest.check_header("a,,b", "k")


def test_unify_aligns_by_name(spark):
    a = spark.createDataFrame([("1", "n", "f1")], "id string, name string, source_file string")
    b = spark.createDataFrame([("m", "2", "x", "f2")], "name string, id string, extra string, source_file string")
    u = ingest.unify({"a": a, "b": b})
    assert u.columns == ["extra", "id", "name", "ingestion_timestamp"]
    assert sorted(tuple(r)[:3] for r in u.collect()) == [("", "1", "n"), ("x", "2", "m")]


def test_keys_with_pattern_characters_and_quoted_headers(spark, tmp_path):
    root, wh = str(tmp_path / "b"), fresh_database(spark, "raw")
    # Made-up files whose names hold characters that file patterns use.
    for key in ["p.1 [2].csv", "p.{a}.csv", "p.*.csv", "p.1.csv"]:
        _write(root, key, '"loan_id","a, b"\n1,x\n')
    _write(root, "péage.1.csv", "x\n1\n")
    assert sorted((r.file_key, r.rows) for r in ingest.load_folder(spark, root, wh).collect()) == [
        ("p.*.csv", 1), ("p.1 [2].csv", 1), ("p.1.csv", 1), ("p.{a}.csv", 1)]
    assert ingest.read_raw(spark, wh, "p").columns == ["loan_id", "a, b", "source_file"]
    assert [r.reason for r in ingest.quarantined(spark, wh).collect()] == ["péage cannot name a table"]


def test_damaged_file_waits_until_it_is_whole(spark, tmp_path):
    root, wh = str(tmp_path / "b"), fresh_database(spark, "raw")
    # Deliberately damaged for the test: one row is cut short.
    _write(root, "a.1.csv", "x,y\n1,2\n")
    _write(root, "z.1.csv", "x,y\n1,2\n")
    _write(root, "z.2.csv", "x,y\n1\n")
    assert {r.file_key for r in ingest.load_folder(spark, root, wh).collect()} == {"a.1.csv", "z.1.csv"}
    damaged = ingest.quarantined(spark, wh).collect()
    assert [(r.file_key, r.reason) for r in damaged] == [("z.2.csv", "a record has 1 fields, the header 2")]
    _write(root, "z.2.csv", "x,y\n3,4\n")
    assert [r.file_key for r in ingest.load_folder(spark, root, wh, skip_loaded=True).collect()] == ["z.2.csv"]
    assert ingest.read_raw(spark, wh, "z").count() == 2


def test_jobs_do_not_grow_with_damaged_files(spark, tmp_path):
    tracker = spark.sparkContext.statusTracker()
    jobs = []
    for files in (100, 200):  # Spark lists more than 32 paths in a job of its own
        root = str(tmp_path / str(files))
        # Deliberately damaged for the test: every third file has a record too long or too short.
        for i in range(files):
            _write(root, f"a.{i:03d}.csv", "x,y\n1,2\n" + ('"q, ""r""",2,3\n' if i % 3 == 1 else "5\n" if i % 6 == 5 else '"two\nlines",4\n'))
        wh = fresh_database(spark, "raw")
        spark.sparkContext.setJobGroup(f"load-{files}", "load")
        loaded = {r.file_key: r.rows for r in ingest.load_folder(spark, root, wh).collect()}
        jobs.append(len(tracker.getJobIdsForGroup(f"load-{files}")))
        bad = {f"a.{i:03d}.csv" for i in range(files) if i % 3 == 1 or i % 6 == 5}
        assert {r.file_key for r in ingest.quarantined(spark, wh).collect()} == bad
        assert set(loaded.values()) == {2} and len(loaded) == files - len(bad)
        assert spark.table(f"{wh}.a").count() == 2 * len(loaded)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[0] == jobs[1], jobs


def test_only_files_with_quoted_line_breaks_are_read_whole(spark, tmp_path):
    root = str(tmp_path / "b")
    _write(root, "a.1.csv", 'x,y\n"q ""r""",2\n' + "1,2\n" * 50_000)
    _write(root, "a.2.csv", 'x,y\n"two\nlines",2\n')
    _write(root, "a.3.csv", "y,x\n1,2\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    try:
        found = {f["file_key"]: f for f in ingest.survey(spark, root, ingest.loadable_objects(spark, root))}
        plan, _ = ingest.plan_groups(spark, list(found.values()))
        rows = ingest.scan(spark, root)
        assert rows.where("source_file = 'a.1.csv'").select(F.spark_partition_id()).distinct().count() > 3
        assert rows.count() == 50_003 and rows.where("x = 'two\nlines'").count() == 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [found[f"a.{i}.csv"]["broken"] for i in (1, 2, 3)] == [False, True, False]
    assert found["a.1.csv"]["header"] == found["a.2.csv"]["header"] != found["a.3.csv"]["header"]
    assert sorted(names for names, _, _ in plan["a"]) == [["x", "y"], ["x", "y"], ["y", "x"]]


def test_an_empty_folder_has_no_rows(spark, tmp_path):
    assert ingest.scan(spark, str(tmp_path)).count() == 0
    assert ingest.load_folder(spark, str(tmp_path), fresh_database(spark, "raw")).count() == 0


def test_families_load_side_by_side(spark, tmp_path, monkeypatch):
    for family in ("payments", "loans"):
        (tmp_path / f"{family}.1.csv").write_text("loan_id,amount\n1,2\n3,4\n")
    # Each family waits for the other before its rows become part of a table.
    both, add_load = Barrier(2, timeout=60), ingest.add_load
    monkeypatch.setattr(ingest, "add_load", lambda *given: both.wait() is not None and add_load(*given))
    loaded = ingest.load_folder(spark, str(tmp_path), fresh_database(spark, "raw"))
    assert sorted(r[:] for r in loaded.collect()) == [("loans", "loans.1.csv", 2), ("payments", "payments.1.csv", 2)]


def test_paths_are_decoded_once(spark):
    # Made-up file names with a space, plus and percent signs.
    given = {"a%20b.csv": "a b.csv", "a+b%20c.csv": "a+b c.csv", "a%2520b+c%25.csv": "a%20b+c%.csv", "plain.csv": "plain.csv"}
    rows = spark.createDataFrame([(p,) for p in given], "p string").select("p", ingest.decoded_path("p").alias("d")).collect()
    assert {r.p: r.d for r in rows} == given

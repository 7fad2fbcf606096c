"""Landing reports on small made-up tables with known answers."""

from __future__ import annotations

import datetime as dt

from lendlake.plans import landing


def test_redelivered_files_tell_null_positions_apart(spark):
    rows = [("x", None, "f1"), (None, "x", "f2"), (None, "x", "f3")]
    listing = spark.createDataFrame([(f"f{i}", dt.datetime(2025, 1, i)) for i in (1, 2, 3)], "file_key string, modified_at timestamp")
    got = landing.redelivered(spark.createDataFrame(rows, "a string, b string, source_file string"), listing).collect()
    assert [tuple(r) for r in got] == [("f3", "f2", 1)]

"""Key filters, key merges, data tests and named tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lendlake.operators import checks
from lendlake.operators import keys as K
from lendlake.operators.materialize import Table, publish_view
from lendlake.session import fresh_database


def _keys(spark, values):
    return spark.createDataFrame([(v, f"r{i}") for i, v in enumerate(values)], "loan_id int, tag string")


def test_new_and_existing_keys(spark):
    batch, target = _keys(spark, [1, 2, None, 2]), _keys(spark, [1, None, 1])
    assert sorted(r.loan_id for r in K.new_keys(batch, target).collect()) == [2, 2]
    assert sorted(r.tag for r in K.existing_keys(batch, target).collect()) == ["r0"]


def test_high_water(spark):
    batch = _keys(spark, [3, 5, None, 9])
    assert sorted(r.loan_id for r in K.above_high_water(batch, _keys(spark, [5, None])).collect()) == [9]
    assert sorted(r.loan_id for r in K.above_high_water(batch, _keys(spark, [None])).collect()) == [3, 5, 9]
    assert sorted(r.loan_id for r in K.at_or_below_high_water(batch, _keys(spark, [5])).collect()) == [3, 5]
    assert K.at_or_below_high_water(batch, _keys(spark, [])).count() == 0


def test_replace_by_key_keeps_batch_repeats(spark):
    schema = "k string, v string"
    target = spark.createDataFrame([("1", "a"), ("1", "b"), ("2", "c"), (None, "n")], schema)
    batch = spark.createDataFrame([("1", "x"), ("1", "x"), ("3", "y"), (None, "m")], schema)
    got = sorted((r.k or "", r.v) for r in K.replace_by_key(target, batch, "k").collect())
    assert got == sorted([("1", "x"), ("1", "x"), ("2", "c"), ("3", "y"), ("", "m")])


def test_bag_difference(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "k int, v string")
    b = spark.createDataFrame([(1, None), (3, "y")], "k int, v string")
    r = K.bag_difference(a, b).first()
    assert (r.missing_rows, r.extra_rows) == (1, 2)


def test_unique_and_not_null(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (None,)], "id int")
    assert [tuple(r) for r in checks.unique(df, "id").collect()] == [(1, 2)]
    assert checks.not_null(df, "id").count() == 2
    s = checks.test_summary(df, "id").first()
    assert (s.null_rows, s.repeated_values) == (2, 1)


def test_named_tables_are_written_and_merged(spark):
    t = Table(spark, f"{fresh_database(spark, 'tables')}.plain")
    assert not t.exists()
    t.append(spark.createDataFrame([(1, "a")], "k int, v string"))
    t.append(spark.createDataFrame([(2, "b")], "k int, v string"))
    assert t.read().count() == 2
    t.replace(spark.createDataFrame([(1, "z")], "k int, v string"), ["k"])
    assert sorted(tuple(r) for r in t.read().collect()) == [(1, "z"), (2, "b")]
    # A batch may read the table that it is added to.
    t.append(t.read().where("k = 2"))
    assert sorted(r.k for r in spark.newSession().table(t.name).collect()) == [1, 2, 2]


def test_merge_replaces_only_buckets_of_the_batch(spark):
    name = f"{fresh_database(spark, 'tables')}.kept_by_key"
    t = Table(spark, name, key="k", buckets=8)
    files = lambda: {r[0]: r[1] for r in spark.table(t.name).groupBy("_bucket").agg(F.sort_array(F.collect_set("_metadata.file_path"))).collect()}
    t.overwrite(spark.createDataFrame([], "k int, v string"))
    assert t.read().collect() == [] and t.read().columns == ["k", "v"]
    t.append(spark.createDataFrame([(i, "old") for i in range(50)] + [(None, "old")], "k int, v string"))
    before = files()
    # Opened without saying how it is laid out, as by another job; keys of another width meet.
    again = Table(spark, name)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    again.replace(spark.createDataFrame([(7, "new"), (7, "new")], "k bigint, v string"), ["k"])
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == "static"
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    after = files()
    assert sum(before[b] != after[b] for b in before) == 1
    again.append(spark.createDataFrame([(7, "later")], "k int, v string"))
    want = [(i, "old") for i in range(50) if i != 7] + [(None, "old"), (7, "new"), (7, "new"), (7, "later")]
    assert sorted(map(tuple, t.read().collect()), key=str) == sorted(want, key=str)
    t.replace(spark.createDataFrame([(None, "new")], "k int, v string"), ["k"])
    assert [r.v for r in t.read().where("k is null").collect()] == ["new"]
    held = files()
    t.replace(spark.createDataFrame([], "k int, v string"), ["k"])
    assert files() == held
    with pytest.raises(ValueError):
        t.replace(spark.createDataFrame([(1, "old")], "k int, v string"), ["v"])
    # A merge may leave a bucket without rows.
    t.merge(spark.createDataFrame([(i,) for i in range(50)], "k int"), lambda rows: rows.where("k is null"))
    assert [r.k for r in t.read().collect()] == [None]


def test_table_then_filtered_view_with_data_tests(spark):
    """A model built from literal rows (1 and NULL) is written as a table; a second model
    reads it, keeps id = 1 and is published as a view; the data tests then behave as
    expected on both."""
    database = fresh_database(spark, "models")
    first = spark.createDataFrame([(1,)], "id int").unionByName(spark.createDataFrame([(None,)], "id int"))
    table = Table(spark, f"{database}.first_model").overwrite(first)
    publish_view(spark, f"{database}.second_model", f"SELECT * FROM {table.name} WHERE id = 1")
    second = spark.newSession().table(f"{database}.second_model")
    assert checks.unique(table.read(), "id").count() == 0
    assert checks.not_null(table.read(), "id").count() == 1
    assert checks.unique(second, "id").count() == 0 and checks.not_null(second, "id").count() == 0
    table.append(spark.createDataFrame([(1,)], "id int"))
    assert spark.newSession().table(f"{database}.second_model").count() == 2


def test_rows_repeat_beyond_one_chunk(spark):
    from lendlake.operators import fanout

    df = spark.createDataFrame([(1, 25_001), (2, 0), (3, 1), (4, 10_000)], "k int, n bigint")
    assert {r.k: r["count"] for r in fanout.repeat_rows(df, "n").groupBy("k").count().collect()} == {1: 25_001, 3: 1, 4: 10_000}
    tasks = fanout.repeat_rows(df.where("k = 1"), "n", spread=True).groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 1 and sum(r["count"] for r in tasks) == 25_001


def test_bag_difference_takes_rows_with_counts(spark):
    held = spark.createDataFrame([("x",), ("x",), ("y",), (None,)], "v string")
    counted = spark.createDataFrame([("x", 3), ("z", 2), (None, 1)], "v string, n bigint")
    assert K.bag_difference(held, counted, "n").first().asDict() == {"missing_rows": 3, "extra_rows": 1}

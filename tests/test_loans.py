"""Loans, people and their history against plain versions, on made-up rows and the odd tables."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F
from lendlake.operators.materialize import Table
from lendlake.plans import loans, models, views
from lendlake.session import fresh_database
from lendlake.sources.tables import LOAN_TABLES, read_table, read_tables

from .oracle import assert_same_bag, bag


def plain_groups(rows):
    """Union-find over people and loans."""
    up = {}

    def top(x):
        while up.setdefault(x, x) != x:
            up[x] = x = up[up[x]]
        return x

    for person, loan in rows:
        top(("p", person))
        if loan is not None:
            up[top(("l", loan))] = top(("p", person))
    members = defaultdict(lambda: (set(), set()))
    for kind, x in list(up):
        members[top((kind, x))][kind == "l"].add(x)
    return {p: (min(people), len(people), frozenset(held)) for people, held in members.values() for p in people}


def test_people_are_grouped_by_shared_loans(spark):
    rng = random.Random(2)
    # A chain of 1,000 loans, one loan with many people, random pairs, repeats and people without a loan.
    chain = [(f"c{rng.random()}", i) for i in range(1000)]
    rows = chain + [(chain[i][0], i + 1) for i in range(999)]
    rows += [(f"s{i}", 5000) for i in range(20_000)]
    rows += [(f"r{rng.randrange(300)}", 6000 + rng.randrange(250)) for _ in range(350)] * 2 + [("alone", None), ("r1", None)]
    rng.shuffle(rows)
    want = plain_groups(rows)
    people = spark.createDataFrame(rows + [(None, 1)], "person_id string, loan_id int")
    owed = spark.createDataFrame([(i, i) for i in range(0, 7000, 2)], "loan_id int, balance int").withColumn("balance", F.col("balance").cast("decimal(18,2)"))
    got = {r.person_id: r for r in loans.group_people(people, owed).collect()}
    assert got.keys() == want.keys()
    for p, (first, persons, held) in want.items():
        total = [x for x in held if x % 2 == 0]
        assert got[p][1:] == (first, persons, len(held), sum(total) if total else None), p


def test_overview_and_transitions_match_reference_sql(spark, odd):
    assert_same_bag(loans.loan_overview(spark, odd), odd, loans.LOAN_OVERVIEW_SQL)
    assert_same_bag(loans.delinquency_transitions(spark, odd), odd, loans.DELINQUENCY_TRANSITIONS_SQL)


def test_a_file_delivered_again_does_not_change_the_overview(spark, small, tmp_path):
    root = str(tmp_path)
    landing = read_table(spark, small, "landing_files")
    again = landing.where("size_bytes > 0").withColumn("file_key", F.concat(F.col("file_key"), F.lit(".again.csv"))).withColumn(
        "modified_at", F.col("modified_at") + F.expr("INTERVAL 400 DAYS"))
    landing.unionByName(again).write.parquet(f"{root}/landing_files.parquet")
    for name, df in read_tables(spark, small, LOAN_TABLES).items():
        df.unionByName(df.withColumn("source_file", F.concat(F.col("source_file"), F.lit(".again.csv")))).write.parquet(f"{root}/{name}.parquet")
    assert bag(map(tuple, loans.loan_overview(spark, root).collect())) == bag(map(tuple, loans.loan_overview(spark, small).collect()))


def test_views_follow_the_raw_tables(spark, odd):
    raw, cleansed = fresh_database(spark, "raw"), fresh_database(spark, "cleansed")
    tables = read_tables(spark, odd, LOAN_TABLES)
    for name, df in tables.items():
        Table(spark, f"{raw}.{name}").overwrite(df.where(F.crc32("loan_id") % 3 == 0))
    names = views.publish(spark, raw, cleansed)
    assert sorted(names) == sorted(models.MODEL_SCHEMAS)
    for name, df in tables.items():
        Table(spark, f"{raw}.{name}").append(df.where(~(F.crc32("loan_id") % 3 == 0)))
    for name in names:
        view, model = spark.newSession().table(f"{cleansed}.{name}"), models.build(tables, name)
        assert [(f.name, f.dataType) for f in view.schema] == [(f.name, f.dataType) for f in model.schema]
        hashed = lambda df: bag((r[0], r[1]) for r in df.groupBy(F.hash(*df.columns)).count().collect())
        assert hashed(view) == hashed(model), name


def test_views_count_only_tables_that_repeat_their_rows():
    reads_payments = {t for t in models.MODEL_SCHEMAS if "payment_history`" in views.model_sql(t, "raw", "cleansed")}
    assert reads_payments == {"payment_history_cleansed", "loan_master_data_cleansed"}
    assert views.model_sql("payment_history_cleansed", "raw", "cleansed").count("payment_history`") == 1

"""Plan shape (no Python UDFs, no pair-producing joins, pushed-down scans), approximate
answers within their stated error, and incremental laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lendlake.functions.casts import loan_key, parse_decimal
from lendlake.plans import incremental, landing, models, profiles, quality
from lendlake.session import fresh_database
from lendlake.sources.tables import LOAN_TABLES, RAW_TABLES, read_table, read_tables

from .oracle import bag, duck_rows

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _model(build):
    return lambda spark, root: build(read_tables(spark, root, RAW_TABLES))


@pytest.mark.parametrize("job", [_model(models.payments), _model(models.loan_master), _model(models.borrowers),
                                 _model(models.documents), quality.model_fanout_counts, quality.key_spelling_variants,
                                 profiles.column_profile, profiles.infer_join_keys])
def test_plans_stay_in_the_jvm_without_pair_joins(spark, small, job):
    plan = _plan(job(spark, small))
    assert not [f for f in FORBIDDEN if f in plan], plan


def test_scans_read_only_needed_columns(spark, small):
    plan = _plan(models.payments(read_tables(spark, small, RAW_TABLES)))
    # The borrower scan feeds only match counts: it reads loan_id and nothing else.
    assert "ReadSchema: struct<loan_id:string>" in plan


def test_approx_distinct_within_five_percent(spark, odd):
    exact = {(r.table_name, r.column_name): r.distinct_values for r in profiles.column_profile(spark, odd).collect()}
    for r in profiles.approx_column_distinct(spark, odd).collect():
        e = exact[(r.table_name, r.column_name)]
        assert (r.approx_distinct == 0) if e == 0 else abs(r.approx_distinct - e) <= 0.05 * e, (r, e)


def test_approx_distinct_loans_within_five_percent(spark, odd):
    got = {r.table_name: r.approx_loans for r in profiles.approx_distinct_loans(spark, odd).collect()}
    for t in LOAN_TABLES:
        e = read_table(spark, odd, t).select(loan_key("loan_id").alias("k")).where("k IS NOT NULL").distinct().count()
        assert abs(got[t] - e) <= 0.05 * e


def test_payment_quantiles_within_rank_window(spark, odd):
    amounts = sorted(float(r.a) for r in read_table(spark, odd, "payment_history").select(
        parse_decimal("payment_amount", 18, 2).alias("a")).where("a IS NOT NULL").collect())
    n = len(amounts)
    for r in profiles.approx_payment_quantiles(spark, odd).collect():
        lo, hi = (r.quantile - 0.01) * n, (r.quantile + 0.01) * n
        ranks = [i + 1 for i, a in enumerate(amounts) if a == r.amount]
        assert any(lo <= k <= hi for k in ranks), r


def test_incremental_payments_equal_rebuild_for_any_cut(spark, small):
    landing = read_table(spark, small, "landing_files")
    times = sorted(r.modified_at for r in landing.select("modified_at").collect())
    full = bag(tuple(r) for r in models.payments_cleansed(spark, small).collect())
    for t in (times[len(times) // 4], times[-1]):
        got = bag(tuple(r) for r in incremental.payments_incremental(spark, small, t).collect())
        assert got == full


def test_repeated_run_changes_nothing(spark, small):
    raw = read_tables(spark, small, RAW_TABLES)
    for model in ("payment_history_cleansed", "loan_documents_cleansed", "collateral_details_cleansed",
                  "delinquency_status_cleansed", "borrowers_data_cleansed"):
        t = incremental.model_target(spark, fresh_database(spark, "repeated"), model)
        incremental.run_model(spark, t, raw, model)
        before = bag(tuple(r) for r in t.read().collect())
        incremental.run_model(spark, t, raw, model)
        assert bag(tuple(r) for r in t.read().collect()) == before, model


def test_documents_replay_matches_closed_form(spark, small):
    """The replay equals: first day's rows plus, for each later loan, its rows on the
    first day it appears in the model."""
    landing = read_table(spark, small, "landing_files")
    raw = read_tables(spark, small, RAW_TABLES)
    days = incremental.landing_days(spark, landing, raw)
    expected, seen = [], set()
    for i, d in enumerate(days):
        rows = models.documents(incremental.rows_landed_on_or_before(spark, raw, landing, d)).collect()
        if i == 0:
            expected += rows
            seen |= {r.loan_id for r in rows if r.loan_id is not None}
        else:
            new = [r for r in rows if r.loan_id is not None and r.loan_id not in seen]
            expected += new
            seen |= {r.loan_id for r in new}
    got = incremental.documents_replay(spark, small).collect()
    assert bag(tuple(r) for r in got) == bag(tuple(r) for r in expected)


def test_unified_raw_table_counts(spark, small):
    u = landing.unified_raw_table(spark, small)
    n = duck_rows(small, "SELECT " + " + ".join(
        f"(SELECT count(*) FROM {t})" for t in list(LOAN_TABLES) + ["partner_loan_tape"]))[0][0]
    assert u.count() == n
    names = [c for c in u.columns if c != "ingestion_timestamp"]
    assert names == sorted(names) and "source_file" not in names
    assert u.where(F.col("loan_id").isNull()).count() == 0


def test_a_replay_gives_each_loans_rows_to_one_run_and_matches_full_runs(spark, small):
    raw, landing = read_tables(spark, small), read_table(spark, small, "landing_files")
    days = incremental.landing_days(spark, landing, raw)
    appending = ("collateral_details_cleansed", "loan_documents_cleansed", "loan_master_data_cleansed")
    work = fresh_database(spark, "full_runs")
    want = {m: incremental.model_target(spark, work, m) for m in appending}
    for day in days:
        upto = incremental.rows_landed_on_or_before(spark, raw, landing, day)
        for m in appending:
            collateral = want[appending[0]].read() if m == appending[2] else None
            incremental.run_model(spark, want[m], upto, m, collateral)
    for m, got in incremental.replay(spark, small, appending).items():
        assert incremental.key_ops.bag_difference(got.read(), want[m].read()).first()[:] == (0, 0), m
        for table, rows in incremental.rows_by_run(spark, raw, landing, m, days[0]).items():
            assert rows.count() <= raw[table].count()
            assert rows.select("run", loan_key("loan_id").alias("k")).where("k is not null").distinct().groupBy("k").count().where("count > 1").isEmpty()


def test_hot_keys_are_counted_in_partitions_that_are_not_merged(spark, small):
    report = quality.hot_key_report(spark, small)
    report.collect()
    plan = report._jdf.queryExecution().executedPlan().toString()
    counting = [line for line in plan.split("Initial Plan")[0].splitlines() if "Exchange hashpartitioning(" in line and "loan_id" in line]
    assert counting and all("REPARTITION_BY_NUM" in line for line in counting)


def test_replacing_models_replay_touched_loans_only_and_match_full_runs(spark, small):
    raw, landing = read_tables(spark, small), read_table(spark, small, "landing_files")
    days = incremental.landing_days(spark, landing, raw)
    replacing = ("borrowers_data_cleansed", "delinquency_status_cleansed", "payment_history_cleansed")
    work = fresh_database(spark, "full_runs")
    want = {m: incremental.model_target(spark, work, m) for m in replacing}
    for day in days:
        upto = incremental.rows_landed_on_or_before(spark, raw, landing, day)
        for m in replacing:
            incremental.run_model(spark, want[m], upto, m)
    for m, got in incremental.replay(spark, small, replacing).items():
        assert incremental.key_ops.bag_difference(got.read(), want[m].read()).first()[:] == (0, 0), m
        source = models.MODEL_SOURCES[m]
        last = incremental.rows_by_run(spark, raw, landing, m, days[0])[source].where(F.col("run") == F.lit(days[-1]))
        assert last.count() < raw[source].count(), m

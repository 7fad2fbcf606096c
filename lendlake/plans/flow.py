"""The whole lender flow in one run, in dependency order.

1. load every landed CSV object that is not loaded yet into the raw tables;
2. conform the partner tape through the stored field mappings;
3. run the six models on the raw tables (collateral before loan master, which counts the
   written collateral table's rows; the others side by side): built where the target is new,
   else brought up to date by each model's own rule if the raw tables changed;
4. run the not-null and unique data tests on the targets, store their results and report
   those that fail.

Raw tables and targets are named tables in a database each, so the flow can run on a
schedule: it loads only new files, and a run without any changes no table's rows. Each step
writes its tables before the next starts, so a failing step stops the run and leaves the
tables of earlier steps intact.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.casts import spark_type
from ..operators import checks
from ..operators import mappings as M
from ..operators.materialize import Table, given_partitions_only
from ..sources import ingest
from ..sources.tables import RAW_TABLES
from .incremental import MODEL_ORDER, model_target, run_model, side_by_side
from .models import MODEL_SCHEMAS, MODEL_SOURCES

LOG = logging.getLogger(__name__)

MODEL_NAMES = {
    "borrowers_data_cleansed": "borrowers_cleansed",
    "collateral_details_cleansed": "collateral_cleansed",
    "delinquency_status_cleansed": "delinquency_cleansed",
    "loan_documents_cleansed": "documents_cleansed",
    "loan_master_data_cleansed": "loan_master_cleansed",
    "payment_history_cleansed": "payments_cleansed",
}


@dataclass
class FlowResult:
    tables: DataFrame  # table_name, rows
    tests: DataFrame  # model, test, column_name, failures, passed


def raw_table(spark: SparkSession, database: str, family: str) -> DataFrame:
    """A family's raw table; without rows while none of its files has landed."""
    if Table(spark, f"{database}.{family}").exists():
        return ingest.read_raw(spark, database, family)
    columns = {source: [c for c, _ in MODEL_SCHEMAS[target]] for target, source in MODEL_SOURCES.items()}
    columns["co_borrowers_data"] = ["co_borrower_id", "loan_id", "relationship_to_borrower"]
    return spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType()) for c in [*columns.get(family, []), "source_file"]]))


def conform_partner_tape(spark: SparkSession, raw: DataFrame, field_mappings: DataFrame, definitions: DataFrame) -> DataFrame:
    """The partner tape as typed loan master rows; an empty one before its first file."""
    target = "loan_master_data_cleansed"
    defs = M.target_definitions(definitions).where(F.col("table_name") == target).collect()
    if raw.columns == ["source_file"]:
        typed = sorted((d["position"], d["column_name"], spark_type(d["column_type"])) for d in defs)
        return spark.createDataFrame([], T.StructType([T.StructField(name, kind) for _, name, kind in typed]))
    plan = M.mapping_plan(spark, field_mappings, definitions, {"partner_loan_tape": raw}, {"partner_loan_tape": target}).collect()
    return M.conform(raw, plan, defs)


def run(spark: SparkSession, bucket: str, raw_database: str, database: str, field_mappings: DataFrame,
        definitions: DataFrame, only: DataFrame | None = None) -> FlowResult:
    """One run over the objects of ``bucket``, or over those that ``only`` lists by ``file_key``."""
    ingest.load_folder(spark, bucket, raw_database, skip_loaded=True, only=only)
    raw = {f: raw_table(spark, raw_database, f) for f in RAW_TABLES}
    counts = [(f, raw[f].count()) for f in RAW_TABLES]

    conformed = Table(spark, f"{database}.partner_loans_conformed")
    conformed.overwrite(conform_partner_tape(spark, raw["partner_loan_tape"], field_mappings, definitions))
    counts.append(("partner_loans_conformed", conformed.read().count()))

    written = {t: model_target(spark, database, t) for t in MODEL_ORDER}
    state = ingest.loaded_state(spark, raw_database)

    def run_models(names: list[str]) -> None:
        for t in names:
            collateral = written["collateral_details_cleansed"].read() if t == "loan_master_data_cleansed" else None
            run_model(spark, written[t], raw, t, collateral, state=state)

    chains = side_by_side(MODEL_ORDER)
    # Set once around all models, as the setting belongs to the session that they share.
    with given_partitions_only(spark), ThreadPoolExecutor(len(chains)) as pool:
        list(pool.map(run_models, chains))
    counts += [(t, written[t].read().count()) for t in MODEL_ORDER]
    return FlowResult(spark.createDataFrame(counts, "table_name string, rows bigint"), check_targets(spark, database, written))


def check_targets(spark: SparkSession, database: str, targets: dict[str, Table]) -> DataFrame:
    """The data tests' results on the targets: added to ``data_tests`` with the time of the run, the
    failed ones logged as warnings."""
    tests = checks.summary_rows(reduce(DataFrame.unionByName, [
        checks.test_summary(table.read(), "loan_id").select(F.lit(MODEL_NAMES[t]).alias("model"), "*")
        for t, table in targets.items()
    ]), "loan_id")
    results = tests.collect()  # two rows a model
    for r in results:
        if r["failures"]:
            LOG.warning("%s: %s test on %s fails for %d rows or values", r["model"], r["test"], r["column_name"], r["failures"])
    tests = spark.createDataFrame(results, tests.schema)
    Table(spark, f"{database}.data_tests").append(tests.withColumn("tested_at", F.current_timestamp()))
    return tests

"""Data tests and key-quality reports over the raw loan tables and the models.

Keys are compared as typed loan keys (``' 0010000123'`` and ``'10000123'`` are one loan)
and borrower ids as lower-cased UUIDs, the way the models join them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.casts import loan_key, parse_uuid
from ..operators import checks
from ..sources.tables import LOAN_TABLES, read_table, read_tables
from . import duck as _d
from . import models

MODEL_QUERIES = {
    "borrowers_cleansed": "borrowers_data_cleansed",
    "collateral_cleansed": "collateral_details_cleansed",
    "delinquency_cleansed": "delinquency_status_cleansed",
    "documents_cleansed": "loan_documents_cleansed",
    "loan_master_cleansed": "loan_master_data_cleansed",
    "payments_cleansed": "payment_history_cleansed",
}

CHILD_TABLES = tuple(t for t in LOAN_TABLES if t != "loan_master_data")


def tagged_keys(raw: dict[str, DataFrame], tables=LOAN_TABLES, text: bool = False) -> DataFrame:
    """``(table_name, k)`` for every row of the given tables (plus the raw ``loan_id`` text
    when ``text``), as one union that later aggregations combine map-side."""
    parts = []
    for t in tables:
        cols = [F.lit(t).alias("table_name"), loan_key("loan_id").alias("k")]
        if text:
            cols.append(F.col("loan_id").alias("text"))
        parts.append(raw[t].select(*cols))
    return reduce(DataFrame.unionByName, parts)


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Typed loan keys held by more than one loan master row, with their row count."""
    lm = read_table(spark, root, "loan_master_data").select(loan_key("loan_id").alias("loan_id"))
    return checks.unique(lm, "loan_id")


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Cleansed borrower rows without a loan key."""
    return checks.not_null(models.borrowers(read_tables(spark, root)), "loan_id")


def model_data_tests(spark: SparkSession, root: str) -> DataFrame:
    """Not-null and unique tests on ``loan_id`` of the six models (first runs).

    For the five count-based models the failures follow from the rows each key produces
    (one aggregation of the tables' keys serves all five), so repeated rows are never
    materialised; the borrowers model is tested on its rows.
    """
    raw = read_tables(spark, root)
    counted = {name: t for name, t in MODEL_QUERIES.items() if t != "borrowers_data_cleansed"}
    per_key = models.rows_per_key(raw, counted)
    summary = per_key.groupBy("model").agg(
        F.coalesce(F.sum(F.when(F.col("loan_id").isNull(), F.col("output_rows"))), F.lit(0))
        .cast("bigint").alias("null_rows"),
        F.count_if(F.col("loan_id").isNotNull() & (F.col("output_rows") > 1)).cast("bigint")
        .alias("repeated_values"))
    names = spark.createDataFrame([(n,) for n in counted], "model string")
    summary = names.join(summary, "model", "left").fillna(0, ["null_rows", "repeated_values"])
    borrowers = checks.test_summary(models.borrowers(raw), "loan_id").select(
        F.lit("borrowers_cleansed").alias("model"), "null_rows", "repeated_values")
    return checks.summary_rows(summary.unionByName(borrowers), "loan_id")


def orphan_child_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed loan keys used by child tables that no loan master row has, with row counts."""
    raw = read_tables(spark, root)
    child = tagged_keys(raw, CHILD_TABLES).where(F.col("k").isNotNull())
    per_key = child.groupBy("table_name", "k").agg(F.count(F.lit(1)).alias("rows"))
    master = raw["loan_master_data"].select(loan_key("loan_id").alias("k")).where(F.col("k").isNotNull()).distinct()
    return per_key.join(master, "k", "left_anti").select(
        "table_name", F.col("k").alias("loan_id"), "rows")


def dangling_co_borrowers(spark: SparkSession, root: str) -> DataFrame:
    """Borrower rows naming a co-borrower id that no co-borrower row has (case ignored)."""
    b = read_table(spark, root, "borrowers_data").select(
        "borrower_id", "loan_id", parse_uuid("co_borrower_id").alias("co_borrower_id"))
    co = read_table(spark, root, "co_borrowers_data").select(
        parse_uuid("co_borrower_id").alias("co_borrower_id")).distinct()
    return b.where(F.col("co_borrower_id").isNotNull()).join(co, "co_borrower_id", "left_anti").select(
        "borrower_id", "loan_id", "co_borrower_id")


def loans_without_borrower(spark: SparkSession, root: str) -> DataFrame:
    """Loans of the master file that no borrower row refers to."""
    lm = read_table(spark, root, "loan_master_data").select(loan_key("loan_id").alias("loan_id"))
    b = read_table(spark, root, "borrowers_data").select(loan_key("loan_id").alias("loan_id")).distinct()
    return lm.where(F.col("loan_id").isNotNull()).distinct().join(b, "loan_id", "left_anti")


def key_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Loan keys written with more than one text across the loan tables."""
    keys = tagged_keys(read_tables(spark, root), text=True).where(F.col("k").isNotNull())
    spellings = keys.select("k", "text", "table_name").distinct()
    return (
        spellings.groupBy("k")
        .agg(F.count_distinct("text").alias("spellings"), F.count_distinct("table_name").alias("tables"))
        .where(F.col("spellings") >= 2)
        .select(F.col("k").alias("loan_id"), "spellings", "tables")
    )


def uuid_case_variants(spark: SparkSession, root: str) -> DataFrame:
    """Borrower ids written in more than one way, with how many loan texts they hold."""
    b = read_table(spark, root, "borrowers_data").select(
        parse_uuid("borrower_id").alias("u"), "borrower_id", "loan_id")
    return (
        b.where(F.col("u").isNotNull())
        .groupBy("u")
        .agg(F.count_distinct("borrower_id").alias("spellings"), F.count_distinct("loan_id").alias("loans"))
        .where(F.col("spellings") >= 2)
        .select(F.col("u").alias("borrower_id"), "spellings", "loans")
    )


LOAN_MASTER_VALUE_COLUMNS = ("loan_type", "loan_amount", "remaining_balance", "interest_rate",
                             "origination_date", "maturity_date", "payment_frequency", "loan_status")


def restated_loans(spark: SparkSession, root: str) -> DataFrame:
    """Loans whose master record came again with other values: versions and landing times."""
    lm = read_table(spark, root, "loan_master_data")
    landed = read_table(spark, root, "landing_files").select(
        F.col("file_key").alias("source_file"), "modified_at")
    rows = lm.select(loan_key("loan_id").alias("k"), F.struct(*LOAN_MASTER_VALUE_COLUMNS).alias("v"),
                     "source_file").where(F.col("k").isNotNull())
    with_time = rows.join(landed, "source_file", "left")
    return (
        with_time.groupBy("k")
        .agg(F.count_distinct("v").alias("versions"), F.min("modified_at").alias("first_landed"),
             F.max("modified_at").alias("last_landed"))
        .where(F.col("versions") >= 2)
        .select(F.col("k").alias("loan_id"), "versions", "first_landed", "last_landed")
    )


def max_key(spark: SparkSession, root: str) -> DataFrame:
    """Each loan table's largest typed key and how many rows carry a valid key."""
    raw = read_tables(spark, root, LOAN_TABLES)
    parts = [
        raw[t].select(loan_key("loan_id").alias("k")).agg(
            F.max("k").alias("max_loan_id"), F.count("k").alias("valid_keys")
        ).select(F.lit(t).alias("table_name"), "max_loan_id", "valid_keys")
        for t in LOAN_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


def hot_key_report(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The ``top`` loans with the most rows in each loan table (ties by smaller key).

    Rows are counted in a stated number of partitions: adaptive execution would merge them by their
    size on disk, where keys take so little that one task got all loans of a table. A loan's rows
    are first counted apart for each part of the input, so that no task gets all rows of a hot loan.
    """
    raw = read_tables(spark, root, LOAN_TABLES)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    loan = ["table_name", "loan_id"]
    keys = reduce(DataFrame.unionByName, [raw[t].select(F.lit(t).alias("table_name"), loan_key("loan_id").alias("loan_id")) for t in LOAN_TABLES])
    split = keys.where("loan_id is not null").withColumn("part", F.spark_partition_id())
    counted = split.repartition(parts, *loan, "part").groupBy(*loan, "part").agg(F.count(F.lit(1)).alias("rows"))
    counts = counted.repartition(parts, *loan).groupBy(*loan).agg(F.sum("rows").alias("rows"))
    # Each task keeps its ``top`` rows per table before they meet, so this window ranks a bounded set.
    w = Window.partitionBy("table_name").orderBy(F.col("rows").desc(), F.col("loan_id").asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top).select("table_name", "rank", "loan_id", "rows")


FANOUT_MODELS = {
    "delinquency_cleansed": "delinquency_status_cleansed",
    "documents_cleansed": "loan_documents_cleansed",
    "loan_master_cleansed": "loan_master_data_cleansed",
    "payments_cleansed": "payment_history_cleansed",
}


def model_fanout_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per model and loan: driving rows and the rows the model's joins make of them."""
    raw = read_tables(spark, root)
    return models.rows_per_key(raw, FANOUT_MODELS).where(F.col("loan_id").isNotNull())


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_K = _d.int32("loan_id")

CHECK_UNIQUE_SQL = f"""
SELECT {_K} AS loan_id, count(*) AS n FROM loan_master_data
WHERE {_K} IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""

CHECK_NOT_NULL_SQL = f"SELECT * FROM ({models.BORROWERS_CLEANSED_SQL}) WHERE loan_id IS NULL"


def _model_test_sql(name: str, sql: str) -> str:
    return f"""
    SELECT '{name}' AS model, 'not_null' AS test, 'loan_id' AS column_name,
           count(*) FILTER (WHERE loan_id IS NULL) AS failures FROM ({sql})
    UNION ALL
    SELECT '{name}', 'unique', 'loan_id',
           (SELECT count(*) FROM (SELECT loan_id FROM ({sql}) WHERE loan_id IS NOT NULL
                                  GROUP BY loan_id HAVING count(*) > 1))
    """


MODEL_DATA_TESTS_SQL = "SELECT model, test, column_name, failures, failures = 0 AS passed FROM (" + " UNION ALL ".join(
    _model_test_sql(n, s) for n, s in [
        ("borrowers_cleansed", models.BORROWERS_CLEANSED_SQL),
        ("collateral_cleansed", models.COLLATERAL_CLEANSED_SQL),
        ("delinquency_cleansed", models.DELINQUENCY_CLEANSED_SQL),
        ("documents_cleansed", models.DOCUMENTS_CLEANSED_SQL),
        ("loan_master_cleansed", models.LOAN_MASTER_CLEANSED_SQL),
        ("payments_cleansed", models.PAYMENTS_CLEANSED_SQL),
    ]) + ")"

_ALL_KEYS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {_K} AS k, loan_id AS text FROM {t}" for t in LOAN_TABLES)

ORPHAN_CHILD_ROWS_SQL = f"""
SELECT table_name, k AS loan_id, count(*) AS rows FROM ({_ALL_KEYS})
WHERE table_name <> 'loan_master_data' AND k IS NOT NULL
  AND k NOT IN (SELECT {_K} FROM loan_master_data WHERE {_K} IS NOT NULL)
GROUP BY 1, 2
"""

DANGLING_CO_BORROWERS_SQL = f"""
SELECT borrower_id, loan_id, {_d.uuid('co_borrower_id')} AS co_borrower_id FROM borrowers_data
WHERE {_d.uuid('co_borrower_id')} IS NOT NULL
  AND {_d.uuid('co_borrower_id')} NOT IN
      (SELECT {_d.uuid('co_borrower_id')} FROM co_borrowers_data WHERE {_d.uuid('co_borrower_id')} IS NOT NULL)
"""

LOANS_WITHOUT_BORROWER_SQL = f"""
SELECT DISTINCT {_K} AS loan_id FROM loan_master_data WHERE {_K} IS NOT NULL
EXCEPT SELECT {_K} FROM borrowers_data
"""

KEY_SPELLING_VARIANTS_SQL = f"""
SELECT k AS loan_id, count(DISTINCT text) AS spellings, count(DISTINCT table_name) AS tables
FROM ({_ALL_KEYS}) WHERE k IS NOT NULL GROUP BY k HAVING count(DISTINCT text) >= 2
"""

UUID_CASE_VARIANTS_SQL = f"""
SELECT {_d.uuid('borrower_id')} AS borrower_id, count(DISTINCT borrower_id) AS spellings,
       count(DISTINCT loan_id) AS loans
FROM borrowers_data WHERE {_d.uuid('borrower_id')} IS NOT NULL GROUP BY 1 HAVING count(DISTINCT borrower_id) >= 2
"""

RESTATED_LOANS_SQL = f"""
SELECT {_K} AS loan_id,
       count(DISTINCT ({", ".join(LOAN_MASTER_VALUE_COLUMNS)})) AS versions,
       min(f.modified_at) AS first_landed, max(f.modified_at) AS last_landed
FROM loan_master_data lm LEFT JOIN landing_files f ON lm.source_file = f.file_key
WHERE {_K} IS NOT NULL GROUP BY 1
HAVING count(DISTINCT ({", ".join(LOAN_MASTER_VALUE_COLUMNS)})) >= 2
"""

MAX_KEY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, max({_K}) AS max_loan_id, count({_K}) AS valid_keys FROM {t}"
    for t in LOAN_TABLES)

HOT_KEY_REPORT_SQL = f"""
SELECT table_name, rank, loan_id, rows FROM (
  SELECT table_name, k AS loan_id, count(*) AS rows,
         row_number() OVER (PARTITION BY table_name ORDER BY count(*) DESC, k) AS rank
  FROM ({_ALL_KEYS}) WHERE k IS NOT NULL GROUP BY table_name, k)
WHERE rank <= 10
"""

_FANOUT_DRIVING = {
    "delinquency_cleansed": ("delinquency_status", models.DELINQUENCY_CLEANSED_SQL),
    "documents_cleansed": ("loan_documents", models.DOCUMENTS_CLEANSED_SQL),
    "loan_master_cleansed": ("loan_master_data", models.LOAN_MASTER_CLEANSED_SQL),
    "payments_cleansed": ("payment_history", models.PAYMENTS_CLEANSED_SQL),
}

MODEL_FANOUT_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS model, dr.k AS loan_id, dr.n AS driving_rows, coalesce(o.n, 0) AS output_rows
        FROM (SELECT {_K} AS k, count(*) AS n FROM {table} WHERE {_K} IS NOT NULL GROUP BY 1) dr
        LEFT JOIN (SELECT loan_id, count(*) AS n FROM ({sql}) GROUP BY loan_id) o ON dr.k = o.loan_id"""
    for name, (table, sql) in _FANOUT_DRIVING.items())

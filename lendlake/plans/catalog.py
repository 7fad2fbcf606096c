"""Catalog listings and field-mapping jobs.

The landed tables are registered as persistent (external) tables of one database, so the
catalog describes them the way the mapping tools see them; registering points the
catalog at the existing Parquet files and copies nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import mappings as M
from ..operators.materialize import Table
from ..session import checkpoint_root, database, fresh_database
from ..sources.tables import CLEANSED, CONTROL_TABLES, RAW_TABLES, read_table, read_tables, table_path
from . import duck as _d

DEFAULT_DATABASE = "lender_raw"

# Which target definition each raw table conforms to.
TARGET_OF = {
    "loan_master_data": "loan_master_data_cleansed",
    "partner_loan_tape": "loan_master_data_cleansed",
    "borrowers_data": "borrowers_data_cleansed",
    "collateral_details": "collateral_details_cleansed",
    "delinquency_status": "delinquency_status_cleansed",
    "payment_history": "payment_history_cleansed",
    "loan_documents": "loan_documents_cleansed",
}


# Marks the catalog entries that this job made and may replace.
OWN_TABLE = "lendlake.registered"


def register_tables(spark: SparkSession, root: str, database: str = DEFAULT_DATABASE,
                    names=RAW_TABLES + CONTROL_TABLES) -> str:
    """Register the Parquet tables under ``root`` as external tables of ``database``.

    Registering again replaces the entries made here before. A table of the same name that
    someone else made is left alone and stops the job. A new database's own folder is placed
    under the shared work folder.
    """
    location = f"{checkpoint_root(spark)}/catalog/{database}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    for name in names:
        table = f"`{database}`.`{name}`"
        if spark.catalog.tableExists(table):
            if not spark.sql(f"SHOW TBLPROPERTIES {table}").where(f"key = '{OWN_TABLE}'").count():
                raise ValueError(f"{table} exists and was not registered by this job")
            spark.sql(f"DROP TABLE {table}")
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{table_path(root, name)}' TBLPROPERTIES ('{OWN_TABLE}' = 'true')")
    return database


def table_definitions(spark: SparkSession, database: str) -> DataFrame:
    """Every persistent table of ``database`` with its ordered columns and simple types
    (temporary views are skipped); no rows for a database without tables."""
    rows = []
    for t in spark.catalog.listTables(database):
        if t.isTemporary:
            continue
        for pos, c in enumerate(spark.catalog.listColumns(f"`{database}`.`{t.name}`"), start=1):
            rows.append((database, t.name, pos, c.name, c.dataType))
    return spark.createDataFrame(
        rows, "database string, table_name string, position int, column_name string, column_type string")


def distinct_columns(definitions: DataFrame) -> DataFrame:
    """Distinct column names (exact case) of all tables but the mapping store."""
    return definitions.where(F.col("table_name") != "field_mappings").select("column_name").distinct()


def table_definitions_job(spark: SparkSession, root: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Columns and types of the landed tables, registered in ``database``."""
    return table_definitions(spark, register_tables(spark, root, database))


def distinct_columns_job(spark: SparkSession, root: str) -> DataFrame:
    """Column names offered for building field mappings."""
    return distinct_columns(table_definitions_job(spark, root))


def field_mappings_append(spark: SparkSession, root: str) -> DataFrame:
    """A new mapping store after the stored pairs were submitted twice."""
    pairs = read_table(spark, root, "field_mappings").select("source_column", "target_column")
    store = Table(spark, f"{fresh_database(spark, 'mappings')}.field_mappings")
    M.append_mappings(store, pairs)
    M.append_mappings(store, pairs)
    return store.read()


def field_mappings_read(spark: SparkSession, root: str) -> DataFrame:
    """Every stored mapping as a source and target pair."""
    return M.read_mappings(read_table(spark, root, "field_mappings"))


def schema_mappings_append(spark: SparkSession, root: str) -> DataFrame:
    """Record that the partner tape feeds the loan master target, with its usable pairs."""
    tape = read_table(spark, root, "partner_loan_tape")
    pairs = read_table(spark, root, "field_mappings").where(F.col("source_column").isin(tape.columns))
    store = Table(spark, f"{fresh_database(spark, 'mappings')}.schema_mappings")
    store.append(M.schema_mapping("partner_loan_tape", "loan_master_data_cleansed", pairs))
    return M.with_pair_count(store.read())


def mapping_issues(spark: SparkSession, root: str) -> DataFrame:
    """Stored mappings that are incomplete, repeated or conflicting."""
    return M.mapping_issues(read_table(spark, root, "field_mappings"))


def plan_for(spark: SparkSession, root: str, pairs: dict[str, str]) -> DataFrame:
    tables = read_tables(spark, root, tuple(pairs))
    return M.mapping_plan(spark, read_table(spark, root, "field_mappings"),
                          read_table(spark, root, "cleansed_definitions"), tables, pairs)


def mapping_plan(spark: SparkSession, root: str) -> DataFrame:
    """Which raw column fills each target column, per raw table and its target."""
    return plan_for(spark, root, TARGET_OF)


def conform_table(spark: SparkSession, root: str, raw_table: str, target: str) -> DataFrame:
    """A raw table renamed through the stored mappings and cast to its target."""
    plan = plan_for(spark, root, {raw_table: target}).collect()
    defs = M.target_definitions(read_table(spark, root, "cleansed_definitions")).where(
        F.col("table_name") == target).collect()
    return M.conform(read_table(spark, root, raw_table), plan, defs)


def conform_partner_loans(spark: SparkSession, root: str) -> DataFrame:
    """The partner tape conformed to the typed loan master target, written and read back."""
    conformed = conform_table(spark, root, "partner_loan_tape", "loan_master_data_cleansed")
    target = Table(spark, f"{database(spark, CLEANSED)}.partner_loans_conformed")
    return target.overwrite(conformed).read()


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

FIELD_MAPPINGS_READ_SQL = "SELECT source_column AS source, target_column AS target FROM field_mappings"

FIELD_MAPPINGS_APPEND_SQL = """
SELECT uuid() AS id, source_column, target_column FROM field_mappings
UNION ALL SELECT uuid(), source_column, target_column FROM field_mappings
"""

_MISSING = "({c} IS NULL OR trim({c}) = '')"

MAPPING_ISSUES_SQL = f"""
SELECT id, source_column, target_column,
  CASE WHEN {_MISSING.format(c='source_column')} THEN 'missing_source'
       WHEN {_MISSING.format(c='target_column')} THEN 'missing_target'
       WHEN EXISTS (SELECT 1 FROM field_mappings o WHERE o.source_column = f.source_column
                    AND o.target_column = f.target_column AND o.id < f.id) THEN 'repeat'
       WHEN EXISTS (SELECT 1 FROM field_mappings o WHERE o.source_column = f.source_column
                    AND o.target_column <> f.target_column
                    AND NOT {_MISSING.format(c='o.source_column')} AND NOT {_MISSING.format(c='o.target_column')})
            THEN 'conflict' END AS issue
FROM field_mappings f WHERE issue IS NOT NULL
"""


def _conform_sql() -> str:
    """The partner tape's casts, spelled out per target column."""
    pairs = [("LoanNumber", "loan_id", "Int32"), ("ProductCode", "loan_type", "String"),
             ("OrigAmt", "loan_amount", "Decimal(18, 2)"), ("CurrBal", "remaining_balance", "Decimal(18, 2)"),
             ("NoteRate", "interest_rate", "Float64"), ("OpenDt", "origination_date", "Date"),
             ("MatDt", "maturity_date", "Date"), ("PayFreq", "payment_frequency", "String"),
             ("StatusCd", "loan_status", "String")]
    return "SELECT " + ", ".join(f"{_d.cast(s, ty)} AS {t}" for s, t, ty in pairs) + " FROM partner_loan_tape"


CONFORM_PARTNER_LOANS_SQL = _conform_sql()


def _tokens(c):
    """Lower-case name parts: 'OrigAmt' -> [orig, amt], 'loan_amount' -> [loan, amount]."""
    spaced = F.regexp_replace(c, "([a-z0-9])([A-Z])", "$1_$2")
    return F.filter(F.split(F.lower(spaced), "[^a-z0-9]+"), lambda t: t != F.lit(""))


def _abbreviates(r, t):
    """True when token ``r`` abbreviates token ``t``: same first letter and its letters in
    order ('amt' -> 'amount', 'dt' -> 'date', 'orig' -> 'origination')."""
    return F.regexp_like(t, F.concat(F.lit("^"), F.regexp_replace(r, "(.)", "$1.*")))


def _name_score(raw_name, target_name):
    """The share of the raw name's parts that abbreviate some part of the target name."""
    rt, tt = _tokens(raw_name), _tokens(target_name)
    hits = F.size(F.filter(rt, lambda r: F.exists(tt, lambda t: _abbreviates(r, t))))
    return F.when(F.size(rt) > 0, hits / F.size(rt)).otherwise(F.lit(0.0))


def suggest(spark: SparkSession, tables: dict[str, DataFrame], mappings: DataFrame, definitions: DataFrame,
            min_name_score: float = 0.5) -> DataFrame:
    """A suggested target column for each raw column that no usable stored mapping or
    same-named target covers.

    Candidates are the target columns of the raw table's definition that no other column
    fills yet. A candidate scores by how many parts of the raw name abbreviate parts of
    the target name, or of a source already mapped to that target elsewhere (what the
    stored mappings teach), plus a bonus when the raw values' inferred type equals the
    target type. The best candidate is suggested when its name score reaches
    ``min_name_score`` or when it is the table's only open target. Every uncovered column
    is listed, with no suggestion when nothing fits.
    """
    from .profiles import column_types

    pairs = {t: TARGET_OF[t] for t in tables}
    plan = M.mapping_plan(spark, mappings, definitions, tables, pairs)
    used = plan.where(F.col("source_column").isNotNull()).select(
        "raw_table", F.col("source_column").alias("column_name"))
    filled = plan.where(F.col("source_column").isNotNull()).select("raw_table", "target_column")
    types = column_types(spark, tables).select(F.col("table_name").alias("raw_table"), "column_name",
                                               "inferred_type")
    open_cols = types.join(used, ["raw_table", "column_name"], "left_anti")
    targets = (spark.createDataFrame(list(pairs.items()), "raw_table string, target_table string")
               .join(M.target_definitions(definitions).select(
                   F.col("table_name").alias("target_table"), F.col("column_name").alias("target_column"),
                   F.col("column_type").alias("target_type")), "target_table")
               .join(filled, ["raw_table", "target_column"], "left_anti"))
    open_targets = targets.groupBy("raw_table").agg(F.count(F.lit(1)).alias("open_targets"))
    aliases = mappings.where(F.col("source_column").isNotNull()).groupBy(
        F.trim("target_column").alias("target_column")).agg(F.collect_set("source_column").alias("aliases"))
    # Uncovered columns without any open target stay in the result, unsuggested.
    scored = (open_cols.join(targets, "raw_table", "left").join(open_targets, "raw_table", "left")
              .join(aliases, "target_column", "left")
              .withColumn("name_score", F.greatest(
                  _name_score(F.col("column_name"), F.col("target_column")),
                  F.coalesce(F.array_max(F.transform(F.coalesce("aliases", F.array().cast("array<string>")),
                                                     lambda a: _name_score(F.col("column_name"), a))),
                             F.lit(0.0))))
              .withColumn("type_match", F.col("inferred_type") == F.trim("target_type"))
              .withColumn("score", F.round(F.col("name_score") + F.when(F.col("type_match"), 0.25).otherwise(0.0), 4)))
    best = scored.groupBy("raw_table", "column_name").agg(
        F.max(F.struct("score", "name_score", F.col("target_column"), "target_table", "target_type",
                       "inferred_type", "type_match", "open_targets")).alias("b"))
    confident = (F.col("b.name_score") >= min_name_score) | (F.col("b.open_targets") == 1)
    return best.select(F.col("raw_table").alias("table_name"), "column_name",
                       F.col("b.target_table").alias("target_table"),
                       F.when(confident, F.col("b.target_column")).alias("suggested_target"),
                       F.col("b.score").alias("score"), F.round("b.name_score", 4).alias("name_score"),
                       F.col("b.type_match").alias("type_match"), F.col("b.inferred_type").alias("inferred_type"),
                       F.col("b.target_type").alias("target_type"))


def suggest_field_mappings(spark: SparkSession, root: str) -> DataFrame:
    """Suggested targets for the raw columns that the stored mappings leave uncovered."""
    return suggest(spark, read_tables(spark, root, tuple(TARGET_OF)), read_table(spark, root, "field_mappings"),
                   read_table(spark, root, "cleansed_definitions"))

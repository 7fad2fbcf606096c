"""Reading the landed raw tables and control tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The seven lender file families that share the loan key.
LOAN_TABLES = (
    "loan_master_data",
    "borrowers_data",
    "co_borrowers_data",
    "collateral_details",
    "delinquency_status",
    "payment_history",
    "loan_documents",
)

# Every raw text table, the partner tape included.
RAW_TABLES = LOAN_TABLES + ("partner_loan_tape",)

# The database of typed tables made from the raw ones.
CLEANSED = "lender_cleansed"

# Bookkeeping tables that hold no lender records.
CONTROL_TABLES = ("landing_files", "field_mappings", "cleansed_definitions")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table stored as Parquet under ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, names=RAW_TABLES) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}


def text_columns(df: DataFrame, exclude=("source_file",)) -> list[str]:
    """The record columns of a raw table."""
    return [c for c in df.columns if c not in exclude]

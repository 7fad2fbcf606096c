"""Data tests on tables: uniqueness and presence of a column's values.

A test returns its failing rows, so an empty result means it passed. Counting is done
with map-side combined aggregations: a hot value costs one partial row per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unique(df: DataFrame, *cols: str) -> DataFrame:
    """Each non-NULL value of ``cols`` that occurs more than once, with its count ``n``."""
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    return df.where(present).groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def not_null(df: DataFrame, col: str) -> DataFrame:
    """The rows whose ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def test_summary(df: DataFrame, col: str) -> DataFrame:
    """One row with the failures of both tests on ``col``: ``null_rows`` (rows whose value
    is NULL) and ``repeated_values`` (distinct values occurring more than once).

    Both come from one aggregation by value, whose output has one row per distinct value.
    """
    per_value = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    return per_value.agg(
        F.coalesce(F.sum(F.when(F.col(col).isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_rows"),
        F.count_if(F.col(col).isNotNull() & (F.col("n") > 1)).cast("bigint").alias("repeated_values"),
    )


def summary_rows(summary: DataFrame, col: str) -> DataFrame:
    """Rows ``(model, null_rows, repeated_values)`` as two ``(model, test, column_name,
    failures, passed)`` rows each."""
    stacked = summary.select(
        "model",
        F.explode(F.array(
            F.struct(F.lit("not_null").alias("test"), F.col("null_rows").alias("failures")),
            F.struct(F.lit("unique").alias("test"), F.col("repeated_values").alias("failures")),
        )).alias("t"))
    return stacked.select(
        "model",
        F.col("t.test").alias("test"),
        F.lit(col).alias("column_name"),
        F.col("t.failures").alias("failures"),
        (F.col("t.failures") == 0).alias("passed"),
    )

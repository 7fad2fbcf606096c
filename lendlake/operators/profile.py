"""Column profiles of raw text tables.

Tables are turned into their long form, one ``(table_name, column_name, value)`` record per
cell, and every measure is one aggregation grouped by table and column. Partial aggregates
are combined in each task (a task holds one small buffer per column), so only a handful of
rows per task are shuffled; one narrow aggregation serves any number of tables and columns,
where a wide aggregation with a buffer per column would grow its generated code with
every column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.casts import cast_fails, has_at_most_decimals, is_blank
from .materialize import staged

# Candidate types tried in order when proposing a column's type.
CANDIDATE_TYPES = ("Int32", "Decimal(18, 2)", "Float64", "Date", "UUID")

KEYS = ["table_name", "column_name"]

# A distinct-count sketch of 2 ** 14 registers is within 2.5% in all but one of a thousand cases.
SKETCH_BITS = 14


def long_form(df: DataFrame, table: str, cols: list[str], types: dict[str, str] | None = None,
              keep: list[str] = ()) -> DataFrame:
    """One row per cell of ``cols``: ``table_name``, ``column_name``, ``value`` (plus
    ``target_type`` when ``types`` is given, and the ``keep`` columns)."""
    cells = []
    for c in cols:
        fields = [F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value")]
        if types is not None:
            fields.append(F.lit(types[c]).alias("target_type"))
        cells.append(F.struct(*fields))
    return df.select(F.lit(table).alias("table_name"), *keep, F.explode(F.array(*cells)).alias("cell")).select(
        "table_name", *keep, "cell.*")


def cells_of(tables: dict[str, DataFrame], columns: dict[str, list[str]], types=None, keep=()) -> DataFrame:
    """The long forms of several tables as one DataFrame."""
    parts = [long_form(df, t, columns[t], (types or {}).get(t), keep) for t, df in tables.items() if columns[t]]
    return reduce(DataFrame.unionByName, parts)


def every_column(spark, columns: dict[str, list[str]], per_col: DataFrame, zero: list[str]) -> DataFrame:
    """``per_col`` with a row for every table and column, also for tables without rows
    (the ``zero`` counts are then 0)."""
    names = spark.createDataFrame([(t, c) for t, cs in columns.items() for c in cs],
                                  "table_name string, column_name string")
    out = names.join(per_col, KEYS, "left")
    return out.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) if c in zero else F.col(c)
                        for c in out.columns])


def fails_as(value: Column, type_col: Column, type_names) -> Column:
    """``cast_fails`` for a per-row type name among ``type_names``."""
    out = F.lit(False)
    for ty in sorted(set(type_names)):
        out = F.when(type_col == F.lit(ty), cast_fails(value, ty)).otherwise(out)
    return out


def cast_profile(cells: DataFrame, type_names) -> DataFrame:
    """Per table, column and target type: ``non_blank`` values and ``failing`` ones."""
    v, ty = F.col("value"), F.col("target_type")
    return cells.groupBy(*KEYS, "target_type").agg(
        F.count_if(~is_blank(v)).alias("non_blank"),
        F.count_if(fails_as(v, ty, type_names)).alias("failing"),
    ).withColumn("safe", F.col("failing") == 0)


def failing_values(cells: DataFrame, type_names) -> DataFrame:
    """Cells whose non-blank value does not parse as their target type."""
    return cells.where(fails_as(F.col("value"), F.col("target_type"), type_names))


def inferred_types(cells: DataFrame) -> DataFrame:
    """Per table and column: ``non_blank`` values, and for each candidate type the count
    of values that rule it out (``bad0`` ...); see :func:`choose_type`."""
    v = F.col("value")
    aggs = [F.count_if(~is_blank(v)).alias("non_blank")]
    for j, ty in enumerate(CANDIDATE_TYPES):
        bad = cast_fails(v, ty)
        if ty.startswith("Decimal"):
            bad = bad | (~is_blank(v) & ~has_at_most_decimals(v, 2))
        aggs.append(F.count_if(bad).alias(f"bad{j}"))
    return cells.groupBy(*KEYS).agg(*aggs)


def choose_type() -> Column:
    """The first candidate type no value rules out, else String (also with no values)."""
    choice = F.lit("String")
    for j in reversed(range(len(CANDIDATE_TYPES))):
        choice = F.when(F.col(f"bad{j}") == 0, F.lit(CANDIDATE_TYPES[j])).otherwise(choice)
    return F.when(F.col("non_blank") == 0, F.lit("String")).otherwise(choice)


def _blank_text(v: Column) -> Column:
    return v.isNotNull() & v.rlike(r"^\s*$")


def column_stats(cells: DataFrame) -> DataFrame:
    """Per table and column: rows, NULLs, blanks (empty after trimming white space),
    distinct non-blank values (exact text) and least and greatest length in code points."""
    v = F.col("value")
    return cells.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(v.isNull()).alias("nulls"),
        F.count_if(_blank_text(v)).alias("blanks"),
        F.count_distinct(F.when(~_blank_text(v), v)).alias("distinct_values"),
        F.min(F.length(v)).alias("min_len"),
        F.max(F.length(v)).alias("max_len"),
    )


def mergeable_stats(cells: DataFrame) -> DataFrame:
    """The measures of :func:`column_stats` with a sketch in place of the distinct count, so that
    those of several parts of a table can be merged (:func:`merged_stats`)."""
    v = F.col("value")
    return cells.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(v.isNull()).alias("nulls"), F.count_if(_blank_text(v)).alias("blanks"),
        F.hll_sketch_agg(F.when(~_blank_text(v), v), F.lit(SKETCH_BITS)).alias("values"),
        F.min(F.length(v)).alias("min_len"), F.max(F.length(v)).alias("max_len"))


def merged_stats(parts: DataFrame) -> DataFrame:
    """One row per table and column from :func:`mergeable_stats` of disjoint rows; a value that
    several parts hold counts once."""
    return parts.groupBy(*KEYS).agg(
        *(F.sum(c).alias(c) for c in ("rows", "nulls", "blanks")), F.hll_sketch_estimate(F.hll_union_agg("values")).cast("double").alias("approx_distinct"),
        F.min("min_len").alias("min_len"), F.max("max_len").alias("max_len"))


def containment(cells: DataFrame, sample: int) -> DataFrame:
    """``a``, ``b`` and ``containment``: the share of column ``a``'s distinct values that column ``b``
    holds too, for all columns that share any. ``cells`` has a ``column`` number and a ``value``.

    About ``sample`` distinct values of each column, those with the smallest hashes, stand for
    it; the error is near 1 / sqrt(4 * sample) at most. They are few whatever the size of the
    tables, so they are broadcast, and only cells that hold one of them are shuffled.
    """
    hashed = cells.select("column", F.xxhash64("value").alias("value"))
    place = F.shiftrightunsigned(F.xxhash64(F.lit(1), "value"), 11) / F.lit(2.0 ** 53)
    sizes = hashed.groupBy("column").agg(F.approx_count_distinct("value", 0.02).alias("n"))
    drawn = staged(hashed.join(F.broadcast(sizes), "column").where(place < F.lit(float(sample)) / F.col("n")).select("column", "value").distinct(), "sampled-values")
    held = hashed.join(F.broadcast(drawn.select("value").distinct()), "value").distinct()
    total = drawn.groupBy(F.col("column").alias("a")).agg(F.count("*").alias("total"))
    shared = drawn.withColumnRenamed("column", "a").join(held.withColumnRenamed("column", "b"), "value").groupBy("a", "b").agg(F.count("*").alias("shared"))
    return shared.join(total, "a").select("a", "b", (F.col("shared") / F.col("total")).alias("containment"))


def approx_distinct(cells: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per table and column: exact ``rows`` and an estimate of distinct non-blank values
    (HyperLogLog++; ``rsd`` is the relative standard deviation)."""
    v = F.col("value")
    return cells.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.when(~_blank_text(v), v), rsd).cast("double").alias("approx_distinct"),
    )

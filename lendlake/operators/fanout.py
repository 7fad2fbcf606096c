"""Join multiplication without shuffling child rows.

The loan models join a driving table to other loan tables only to filter and multiply its
rows: the joined tables add no columns. So a driving row with key ``k`` appears a number of
times that depends only on how many rows each other table holds for ``k``. Instead of
chaining wide joins, the jobs here

1. count rows per key for all other tables in ONE aggregation over the union of their keys
   (partial counts are combined map-side, so a hot key costs one row per map task),
2. turn the counts into a per-key multiplier (one row per key),
3. join the driving table to the multipliers once and repeat each row in place.

The multiplier table has one row per loan, so adaptive execution broadcasts it when its
measured size is small and otherwise runs a sort-merge join whose skewed partitions (the
pooled remittance loan) it splits. Rows are never de-duplicated: equal payments stay.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.casts import loan_key


def typed_keys(df: DataFrame, key: str = "loan_id") -> DataFrame:
    """The typed loan key of every row, as column ``k``."""
    return df.select(loan_key(key).alias("k"))


def key_counts(keys: dict[str, DataFrame], keep_null: bool = False) -> DataFrame:
    """One row per non-NULL key ``k`` with one count column per named source (plus one row
    for the NULL key when ``keep_null``).

    Each source is a DataFrame holding a typed key column ``k`` (see :func:`typed_keys`).
    A key missing from a source counts 0 there.
    """
    names = list(keys)
    parts = [df.select("k", F.lit(i).cast("tinyint").alias("src")) for i, df in enumerate(keys.values())]
    union = reduce(DataFrame.unionByName, parts)
    if not keep_null:
        union = union.where(F.col("k").isNotNull())
    return union.groupBy("k").agg(*[F.count_if(F.col("src") == i).alias(n) for i, n in enumerate(names)])


def at_least_one(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.greatest(F.lit(1).cast("bigint"), F.coalesce(col, F.lit(0).cast("bigint")))


# Copies of one row held in memory at once.
COPIES = 10_000


def repeat_rows(df: DataFrame, times: str, spread: bool = False) -> DataFrame:
    """Each row repeated ``times`` times (0 drops it); the count column is removed.

    Copies are made in chunks, so memory does not grow with the count. With ``spread`` the
    chunks are dealt to all tasks first: right for few rows with many copies each, while a
    table with many rows and few copies is better left in place.
    """
    n, done = F.col(times), F.col("_chunk") * COPIES
    chunks = df.where(n > 0).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.expr(f"(`{times}` - 1) div {COPIES}"))))
    if spread:
        # A stated number, as adaptive execution would merge partitions that are still small here.
        chunks = chunks.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return (
        chunks.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), F.least(F.lit(COPIES), n - done).cast("int"))))
        .drop("_copy", "_chunk", times)
    )


def times_inner(driving: DataFrame, multipliers: DataFrame) -> DataFrame:
    """Rows whose ``loan_id`` has a positive multiplier, each once with that number ``_n``.

    ``multipliers`` holds ``loan_id`` and ``_n``; rows with a NULL key drop out.
    """
    return driving.join(multipliers.where(F.col("_n") > 0), "loan_id", "inner").select(*driving.columns, "_n")


def multiply_inner(driving: DataFrame, multipliers: DataFrame) -> DataFrame:
    """The rows of :func:`times_inner`, each repeated ``_n`` times."""
    return repeat_rows(times_inner(driving, multipliers), "_n")


# NULL keys never match; they are given surrogate join keys outside the 32-bit key range,
# spread over this many values, so they neither pile into one shuffle partition nor need
# a second scan of the driving table.
NULL_KEY_SPREAD = 4096


def spread_null_keys(df: DataFrame, key: str = "loan_id") -> F.Column:
    """A BIGINT join key: the key itself, or for a NULL key a value no key can take."""
    spread = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), F.lit(NULL_KEY_SPREAD))
    return F.when(F.col(key).isNull(), F.lit(-(1 << 40)) - spread).otherwise(F.col(key).cast("bigint"))


def times_left(driving: DataFrame, multipliers: DataFrame) -> DataFrame:
    """Every row once with its key's multiplier ``_n``, or 1 when the key has none."""
    left = driving.withColumn("_jk", spread_null_keys(driving))
    right = multipliers.select(F.col("loan_id").cast("bigint").alias("_jk"), "_n")
    return left.join(right, "_jk", "left").select(*driving.columns, F.coalesce(F.col("_n"), F.lit(1).cast("bigint")).alias("_n"))


def multiply_left(driving: DataFrame, multipliers: DataFrame, spread: bool = False) -> DataFrame:
    """The rows of :func:`times_left`, each repeated ``_n`` times. ``spread``: see :func:`repeat_rows`."""
    return repeat_rows(times_left(driving, multipliers), "_n", spread)


def multipliers(counts: DataFrame, expr: Column) -> DataFrame:
    """``(loan_id, _n)`` from a :func:`key_counts` table and a multiplier expression."""
    return counts.select(F.col("k").alias("loan_id"), expr.cast("bigint").alias("_n"))

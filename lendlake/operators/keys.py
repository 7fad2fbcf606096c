"""Key filters and key-based merges used by incremental loads.

All of them are joins on the key, never cross products: semi and anti joins keep a batch
row at most once however often its key occurs on the other side, and the merge removes
target rows through an anti join against the batch's distinct keys (which are combined
map-side, so a hot key costs one row per task before the shuffle).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _present(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))


def target_keys(target: DataFrame, key: str = "loan_id") -> DataFrame:
    """The target's distinct non-NULL keys; de-duplicating (map-side first) keeps a hot key
    from filling one task of the following join."""
    return _present(target.select(key), [key]).distinct()


def new_keys(batch: DataFrame, target: DataFrame, key: str = "loan_id") -> DataFrame:
    """Batch rows with a key that the target does not have. NULL batch keys are dropped and
    NULL target keys exclude nothing."""
    return _present(batch, [key]).join(target_keys(target, key), key, "left_anti")


def existing_keys(batch: DataFrame, target: DataFrame, key: str = "loan_id") -> DataFrame:
    """Batch rows whose key the target has, each kept once."""
    return _present(batch, [key]).join(target_keys(target, key), key, "left_semi")


def high_water(target: DataFrame, key: str = "loan_id"):
    """The target's largest non-NULL key, or None for a target without keys."""
    return target.agg(F.max(key).alias("h")).first()["h"]


def above_high_water(batch: DataFrame, target: DataFrame, key: str = "loan_id") -> DataFrame:
    """Batch rows whose key is above the target's largest key; every keyed row when the
    target has no key. Keys that arrive late below the mark are never loaded."""
    h = high_water(target, key)
    keyed = _present(batch, [key])
    return keyed if h is None else keyed.where(F.col(key) > F.lit(h))


def at_or_below_high_water(batch: DataFrame, target: DataFrame, key: str = "loan_id") -> DataFrame:
    """Keyed batch rows that :func:`above_high_water` would never load."""
    h = high_water(target, key)
    if h is None:
        return batch.limit(0)
    return _present(batch, [key]).where(F.col(key) <= F.lit(h))


def replace_by_key(target: DataFrame, batch: DataFrame, keys: list[str] | str) -> DataFrame:
    """Target rows whose key the batch lacks, plus every batch row (no de-duplication).

    Keys compare NULL-safely, so a row with a NULL key part is replaced like any other
    instead of being added again on every run.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    batch_keys = batch.select(*[F.col(k).alias(f"_bk{i}") for i, k in enumerate(keys)]).distinct()
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_bk{i}")) for i, k in enumerate(keys)])
    kept = target.join(batch_keys, cond, "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def bag_difference(a: DataFrame, b: DataFrame, times: str | None = None) -> DataFrame:
    """One row ``(missing_rows, extra_rows)``: rows ``b`` holds more often than ``a`` and
    rows ``a`` holds more often than ``b``, comparing all columns with NULL equal to NULL.
    ``times`` names a column of ``b`` that says how many equal rows one of its rows stands for."""
    cols = a.columns
    tagged = a.select(*cols, F.lit(1).alias("_a"), F.lit(0).alias("_b")).unionByName(
        b.select(*cols, F.lit(0).alias("_a"), (F.lit(1) if times is None else F.col(times)).alias("_b")))
    per_row = tagged.groupBy(*cols).agg(F.sum("_a").alias("na"), F.sum("_b").alias("nb"))
    return per_row.agg(
        F.coalesce(F.sum(F.greatest(F.col("nb") - F.col("na"), F.lit(0))), F.lit(0)).cast("bigint").alias("missing_rows"),
        F.coalesce(F.sum(F.greatest(F.col("na") - F.col("nb"), F.lit(0))), F.lit(0)).cast("bigint").alias("extra_rows"),
    )

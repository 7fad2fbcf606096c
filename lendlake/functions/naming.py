"""Naming and selection rules for landed objects."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def family_name(key: Column | str) -> Column:
    """The raw table an object loads into: the key up to its first '.', lower-cased, with
    spaces, '-' and '/' as '_' ('Loan Master-Data.20250112.csv' -> loan_master_data)."""
    k = F.col(key) if isinstance(key, str) else key
    stem = F.substring_index(k, ".", 1)
    return F.translate(F.lower(stem), " -/", "___")


def is_hidden(key: Column | str) -> Column:
    """True when any '/'-separated segment of the key starts with '_' or '.'."""
    k = F.col(key) if isinstance(key, str) else key
    return F.concat(F.lit("/"), k).rlike(r"/[_.]")


def is_listed(key: Column | str, size: Column | str) -> Column:
    """Objects a load considers: non-empty and not hidden."""
    s = F.col(size) if isinstance(size, str) else size
    return (s > 0) & ~is_hidden(key)


def is_loadable(key: Column | str, size: Column | str) -> Column:
    """Objects a load reads: listed, and named ``*.csv``."""
    k = F.col(key) if isinstance(key, str) else key
    return is_listed(k, size) & k.endswith(".csv")

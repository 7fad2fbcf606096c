"""Text-to-type parsers for lender files.

Every raw value is text exactly as the file held it. These column expressions turn that
text into typed values with built-in Spark functions only, so they stay inside whole-stage
code generation. Each parser trims surrounding spaces first, and gives NULL for blank or
invalid text instead of failing the query; the matching ``*_fails`` predicate tells a
non-blank value that does not parse, for profiling and quarantine.

Type names are the warehouse names used by the target definitions:
``Int32``, ``Float64``, ``Date``, ``String``, ``UUID`` and ``Decimal(p, s)``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Accepted text shapes, applied after trimming; a line break is no part of them, at the end either.
INT_PATTERN = r"^[+-]?[0-9]+\z"
DOUBLE_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"

_DECIMAL_NAME = re.compile(r"^\s*Decimal(?:32|64|128)?\s*\(\s*(\d+)\s*,\s*(\d+)\s*\)\s*$")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """The value without surrounding spaces."""
    return F.trim(_col(c))


def is_blank(c: Column | str) -> Column:
    """NULL, or empty after trimming."""
    t = trimmed(c)
    return t.isNull() | (t == F.lit(""))


def decimal_truncation_pattern(scale: int) -> str:
    """Sign, digits and at most ``scale`` decimals kept; further decimals are dropped."""
    if scale == 0:
        return r"^([+-]?[0-9]+)(?:[.][0-9]+)?\z"
    return rf"^([+-]?[0-9]+(?:[.][0-9]{{1,{scale}}})?)[0-9]*\z"


def parse_int32(c: Column | str) -> Column:
    """Optional sign and digits within the 32-bit range ('007' -> 7), else NULL."""
    t = trimmed(c)
    return F.when(t.rlike(INT_PATTERN), t.try_cast(T.IntegerType()))


def parse_decimal(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Sign, digits and an optional '.' fraction, truncated (not rounded) to ``scale``
    decimals; NULL when the value does not fit ``decimal(precision, scale)``."""
    t = trimmed(c)
    kept = F.regexp_extract(t, decimal_truncation_pattern(scale), 1)
    return F.when(kept != F.lit(""), kept.try_cast(T.DecimalType(precision, scale)))


def has_at_most_decimals(c: Column | str, scale: int = 2) -> Column:
    """True when the number has no more than ``scale`` digits after the point."""
    return trimmed(c).rlike(rf"^[+-]?[0-9]+([.][0-9]{{1,{scale}}})?\z")


def parse_double(c: Column | str) -> Column:
    """A decimal number with an optional exponent ('1e3' -> 1000.0; '5.1%' -> NULL)."""
    t = trimmed(c)
    return F.when(t.rlike(DOUBLE_PATTERN), t.try_cast(T.DoubleType()))


def parse_date(c: Column | str) -> Column:
    """A valid calendar date written yyyy-MM-dd ('2020-02-30' -> NULL)."""
    t = trimmed(c)
    return F.when(t.rlike(DATE_PATTERN), t.try_cast(T.DateType()))


def parse_uuid(c: Column | str) -> Column:
    """An 8-4-4-4-12 hex id in any case, lower-cased so ids compare case-insensitively."""
    t = trimmed(c)
    return F.when(t.rlike(UUID_PATTERN), F.lower(t))


def loan_key(c: Column | str = "loan_id") -> Column:
    """The typed loan key every loan table joins on: ' 0010000123 ' and '10000123' agree."""
    return parse_int32(c)


def spark_type(type_name: str) -> T.DataType:
    """The Spark type a warehouse type name maps to."""
    name = type_name.strip()
    m = _DECIMAL_NAME.match(name)
    if m:
        return T.DecimalType(int(m.group(1)), int(m.group(2)))
    simple = {
        "Int32": T.IntegerType(),
        "Float64": T.DoubleType(),
        "Date": T.DateType(),
        "String": T.StringType(),
        "UUID": T.StringType(),
    }
    if name not in simple:
        raise ValueError(f"unsupported target type {type_name!r}")
    return simple[name]


def cast_text(c: Column | str, type_name: str) -> Column:
    """Parse text as the named warehouse type; String keeps the text unchanged."""
    name = type_name.strip()
    m = _DECIMAL_NAME.match(name)
    if m:
        return parse_decimal(c, int(m.group(1)), int(m.group(2)))
    if name == "Int32":
        return parse_int32(c)
    if name == "Float64":
        return parse_double(c)
    if name == "Date":
        return parse_date(c)
    if name == "UUID":
        return parse_uuid(c)
    if name == "String":
        return _col(c)
    raise ValueError(f"unsupported target type {type_name!r}")


def cast_fails(c: Column | str, type_name: str) -> Column:
    """True for a non-blank value that does not parse as the named type."""
    return ~is_blank(c) & cast_text(c, type_name).isNull()


def utc_date(ts: Column | str, session_time_zone: str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(_col(ts), session_time_zone))

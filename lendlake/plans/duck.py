"""DuckDB spellings of the text parsers, used to write reference SQL for the jobs.

The reference SQL states what a job returns in plain joins and aggregates over the raw
tables (registered as views under their own names); tests compare each job with it.
"""

from __future__ import annotations


def t(x: str) -> str:
    return f"trim({x})"


def int32(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({t(x)}, '[+-]?[0-9]+') THEN TRY_CAST({t(x)} AS INTEGER) END)"


def dec(x: str, p: int = 18, s: int = 2) -> str:
    pattern = f"^([+-]?[0-9]+(?:[.][0-9]{{1,{s}}})?)[0-9]*$"
    return f"TRY_CAST(NULLIF(regexp_extract({t(x)}, '{pattern}', 1), '') AS DECIMAL({p},{s}))"


def dbl(x: str) -> str:
    pattern = r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"
    return f"(CASE WHEN regexp_full_match({t(x)}, '{pattern}') THEN TRY_CAST({t(x)} AS DOUBLE) END)"


def date(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({t(x)}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({t(x)} AS DATE) END)"


def uuid(x: str) -> str:
    pattern = "[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
    return f"(CASE WHEN regexp_full_match({t(x)}, '{pattern}') THEN lower({t(x)}) END)"


def blank(x: str) -> str:
    return f"({x} IS NULL OR {t(x)} = '')"


def cast(x: str, type_name: str) -> str:
    """The DuckDB parse of a warehouse type name."""
    name = type_name.strip()
    if name.startswith("Decimal"):
        p, s = [int(v) for v in name[name.index("(") + 1 : name.index(")")].split(",")]
        return dec(x, p, s)
    return {"Int32": int32, "Float64": dbl, "Date": date, "UUID": uuid, "String": lambda v: v}[name](x)

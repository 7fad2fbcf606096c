"""The six loan models as lasting views over the raw tables.

A view is stored as SQL, so any later session reads it by name, always over the rows that the
raw tables hold then. The models' joins only repeat rows, so each view counts the other
tables' rows per loan and repeats its own rows that often, as the written models do.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from ..functions import casts
from ..operators.fanout import COPIES
from ..operators.materialize import publish_view, quoted
from .models import MODEL_SCHEMAS, MODEL_SOURCES, NEEDS, TAGS

# How often a row of each model appears, by the number of rows that other tables hold for its
# loan (the letters are those of TAGS; g counts collateral model rows), and whether a loan
# that no table knows keeps its rows.
TIMES = {
    "payment_history_cleansed": ("m * b * greatest(c, 1) * greatest(l, 1) * greatest(d, 1)", False),
    "delinquency_status_cleansed": ("m * b * greatest(c, 1) * greatest(l, 1)", False),
    "loan_documents_cleansed": ("greatest(b, 1) * greatest(c, 1) * greatest(l, 1) * greatest(d, 1) * greatest(m, 1)", True),
    "collateral_details_cleansed": ("CASE WHEN m = 0 THEN 1 WHEN b = 0 THEN m ELSE m * b * greatest(c, 1) END", True),
    "loan_master_data_cleansed": ("greatest(b, 1) * greatest(c, 1) * greatest(g, 1) * greatest(d, 1) * greatest(p, 1) * greatest(o, 1)", True),
}


def typed_sql(column: str, type_name: str) -> str:
    """SQL for a text column as the named warehouse type; NULL where it does not parse."""
    t, kind = f"trim({column})", casts.spark_type(type_name).simpleString()
    if type_name == "String":
        return column
    if type_name.startswith("Decimal"):
        scale = casts.spark_type(type_name).scale
        return f"try_cast(nullif(regexp_extract({t}, r'{casts.decimal_truncation_pattern(scale)}', 1), '') AS {kind})"
    pattern = {"Int32": casts.INT_PATTERN, "Float64": casts.DOUBLE_PATTERN, "Date": casts.DATE_PATTERN, "UUID": casts.UUID_PATTERN}[type_name]
    value = f"lower({t})" if type_name == "UUID" else f"try_cast({t} AS {kind})"
    return f"CASE WHEN {t} RLIKE r'{pattern}' THEN {value} END"


def model_sql(target: str, raw_database: str, database: str) -> str:
    """The query of one model. Loan master reads the collateral model's view."""
    raw = lambda table: quoted(f"{raw_database}.{table}")
    own = MODEL_SCHEMAS[target]
    if target == "borrowers_data_cleansed":
        columns = ", ".join(f"{typed_sql(f'b.{c}', kind)} AS {c}" for c, kind in own if c != "relationship_to_borrower")
        match = " = ".join(typed_sql(f"{t}.co_borrower_id", "UUID") for t in "bc")
        return (f"SELECT {columns}, c.relationship_to_borrower FROM {raw('borrowers_data')} b "
                f"LEFT JOIN {raw('co_borrowers_data')} c ON {match}")
    times, stays = TIMES[target]
    key = typed_sql("loan_id", "Int32")
    # Only of the tables that the model counts; payments, the largest, matter to loan master alone.
    counted = set(NEEDS[target]) - (set("lm") if target == "loan_master_data_cleansed" else set())
    keys = [f"SELECT '{tag}' AS t, {key} AS k FROM {raw(table)}" for tag, table in TAGS.items() if tag in counted]
    if target == "loan_master_data_cleansed":
        counted.add("g")
        keys.append(f"SELECT 'g' AS t, loan_id AS k FROM {quoted(f'{database}.collateral_details_cleansed')}")
    counts = ", ".join(f"count_if(t = '{tag}') AS {tag}" for tag in sorted(counted))
    names = ", ".join(c for c, _ in own)
    return f"""
WITH counts AS (SELECT k, {counts} FROM ({' UNION ALL '.join(keys)}) WHERE k IS NOT NULL GROUP BY k),
times AS (SELECT k, {times} AS n FROM counts),
typed AS (SELECT {', '.join(f'{typed_sql(c, kind)} AS {c}' for c, kind in own)} FROM {raw(MODEL_SOURCES[target])}),
repeated AS (SELECT typed.*, {'coalesce(n, 1)' if stays else 'n'} AS n FROM typed {'LEFT ' if stays else ''}JOIN times ON loan_id = k)
SELECT {names} FROM (SELECT * FROM repeated WHERE n > 0)
LATERAL VIEW explode(sequence(0L, (n - 1) div {COPIES})) chunks AS chunk
LATERAL VIEW explode(array_repeat(1, CAST(least({COPIES}, n - chunk * {COPIES}) AS INT))) copies AS one"""


def publish(spark: SparkSession, raw_database: str, database: str) -> list[str]:
    """Publish the six models over the raw tables of ``raw_database`` as views of ``database``, named
    as the models' target tables; returns the names."""
    for target in MODEL_SCHEMAS:
        publish_view(spark, f"{database}.{target}", model_sql(target, raw_database, database))
    return list(MODEL_SCHEMAS)

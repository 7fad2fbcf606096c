"""The six cleansed loan models.

Each model casts its driving raw table to the typed target and keeps the row
multiplication that its joins to the other loan tables cause (a row appears once per
combination of matches). ``fan_out=False`` variants keep one row per driving row.

Model builders take a mapping of raw table name -> DataFrame, so the same code runs over
all landed rows or over the rows of some files only (incremental runs). Jobs at the end
take ``(spark, root)`` and read the raw tables stored under ``root``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.casts import cast_text, parse_uuid
from ..operators.fanout import (
    at_least_one,
    key_counts,
    multipliers,
    multiply_inner,
    multiply_left,
    times_inner,
    times_left,
    typed_keys,
)
from ..operators.materialize import Table
from ..session import database
from ..sources.tables import CLEANSED, read_tables
from . import duck as _d

# Typed targets of the models, in column order, as warehouse type names.
MODEL_SCHEMAS = {
    "borrowers_data_cleansed": [
        ("borrower_id", "UUID"),
        ("co_borrower_id", "UUID"),
        ("loan_id", "Int32"),
        ("first_name", "String"),
        ("last_name", "String"),
        ("ssn", "String"),
        ("dob", "Date"),
        ("email", "String"),
        ("phone_number", "String"),
        ("address", "String"),
        ("income", "Decimal(9, 2)"),
        ("credit_score", "Int32"),
        ("relationship_to_borrower", "String"),
    ],
    "collateral_details_cleansed": [
        ("loan_id", "Int32"),
        ("collateral_type", "String"),
        ("collateral_value", "Decimal(10, 2)"),
        ("vin_or_property_id", "String"),
    ],
    "delinquency_status_cleansed": [
        ("loan_id", "Int32"),
        ("delinquency_status", "Int32"),
        ("last_reported_date", "Date"),
    ],
    "loan_documents_cleansed": [
        ("loan_id", "Int32"),
        ("document_type", "String"),
        ("document_link", "String"),
    ],
    "loan_master_data_cleansed": [
        ("loan_id", "Int32"),
        ("loan_type", "String"),
        ("loan_amount", "Decimal(18, 2)"),
        ("remaining_balance", "Decimal(18, 2)"),
        ("interest_rate", "Float64"),
        ("origination_date", "Date"),
        ("maturity_date", "Date"),
        ("payment_frequency", "String"),
        ("loan_status", "String"),
    ],
    "payment_history_cleansed": [
        ("loan_id", "Int32"),
        ("payment_date", "Date"),
        ("payment_amount", "Decimal(18, 2)"),
    ],
}

# Each model's driving raw table.
MODEL_SOURCES = {
    "borrowers_data_cleansed": "borrowers_data",
    "collateral_details_cleansed": "collateral_details",
    "delinquency_status_cleansed": "delinquency_status",
    "loan_documents_cleansed": "loan_documents",
    "loan_master_data_cleansed": "loan_master_data",
    "payment_history_cleansed": "payment_history",
}


def typed(df: DataFrame, target: str) -> DataFrame:
    """The driving table cast to a model's typed columns (columns it lacks are NULL)."""
    cols = []
    for name, type_name in MODEL_SCHEMAS[target]:
        src = F.col(name) if name in df.columns else F.lit(None).cast("string")
        cols.append(cast_text(src, type_name).alias(name))
    return df.select(*cols)


def _counts(raw: dict[str, DataFrame], tags: dict[str, str], extra: dict[str, DataFrame] | None = None) -> DataFrame:
    keys = {tag: typed_keys(raw[table]) for tag, table in tags.items()}
    keys.update(extra or {})
    return key_counts(keys)


def collateral_multiplier(m: F.Column, b: F.Column, c: F.Column) -> F.Column:
    """Copies of a keyed collateral row through the loan -> borrower -> co-borrower chain:
    once with no loan, once per loan with no borrower, else per loan, borrower and
    co-borrower."""
    return F.when(m == 0, F.lit(1)).when(b == 0, m).otherwise(m * b * at_least_one(c))


# Tags of the per-key count columns, one per loan table.
TAGS = {"m": "loan_master_data", "b": "borrowers_data", "c": "co_borrowers_data", "l": "collateral_details",
        "d": "delinquency_status", "p": "payment_history", "o": "loan_documents"}

# The count column of each count-based model's driving table.
DRIVING_TAG = {"payment_history_cleansed": "p", "delinquency_status_cleansed": "d",
               "loan_documents_cleansed": "o", "collateral_details_cleansed": "l", "loan_master_data_cleansed": "m"}

# Which other tables' counts each model's multiplier needs.
NEEDS = {
    "payment_history_cleansed": "mbcld",
    "delinquency_status_cleansed": "mbcl",
    "loan_documents_cleansed": "bcldm",
    "collateral_details_cleansed": "mbc",
    "loan_master_data_cleansed": "bcdpolm",
}


def multiplier(target: str, g: F.Column | None = None) -> tuple[F.Column, str]:
    """A count-based model's per-key multiplier over :data:`TAGS` count columns, and how
    keys without one behave ('inner': dropped, 'left': kept once). ``g`` overrides the
    loan master's count of collateral-model rows."""
    one, c = at_least_one, F.col
    if target == "payment_history_cleansed":
        return c("m") * c("b") * one("c") * one("l") * one("d"), "inner"
    if target == "delinquency_status_cleansed":
        return c("m") * c("b") * one("c") * one("l"), "inner"
    if target == "loan_documents_cleansed":
        return one("b") * one("c") * one("l") * one("d") * one("m"), "left"
    if target == "collateral_details_cleansed":
        return collateral_multiplier(c("m"), c("b"), c("c")), "left"
    if target == "loan_master_data_cleansed":
        if g is None:
            # Rows per loan in the collateral model, from the collateral chain rule.
            g = c("l") * collateral_multiplier(c("m"), c("b"), c("c"))
        return one("b") * one("c") * one(g) * one("d") * one("p") * one("o"), "left"
    raise ValueError(f"{target} is not a count-based model")


def plan(raw: dict[str, DataFrame], target: str, collateral_model: DataFrame | None = None):
    """How a count-based model is formed: ``(driving, multipliers, how)``.

    ``driving`` is the typed driving table, ``multipliers`` holds ``(loan_id, _n)`` per key and
    ``how`` is ``'inner'`` (keys without a multiplier drop out) or ``'left'`` (they stay once).
    ``collateral_model``, when given, is the written collateral model whose rows per loan
    the loan master model counts.
    """
    driving = typed(raw[MODEL_SOURCES[target]], target)
    tags = {t: TAGS[t] for t in NEEDS[target]}
    if target == "loan_master_data_cleansed" and collateral_model is not None:
        tags = {t: v for t, v in tags.items() if t not in "lm"}
        counts = _counts(raw, tags, {"g": collateral_model.select(F.col("loan_id").alias("k"))})
        n, how = multiplier(target, F.col("g"))
    else:
        counts = _counts(raw, tags)
        n, how = multiplier(target)
    return driving, multipliers(counts, n), how


def _formed(raw, target, collateral_model=None) -> DataFrame:
    driving, mult, how = plan(raw, target, collateral_model)
    if how == "inner":
        return multiply_inner(driving, mult)
    # A loan has few master rows, but each is repeated as often as the loan has payments.
    return multiply_left(driving, mult, spread=target == "loan_master_data_cleansed")


def payments(raw: dict[str, DataFrame], fan_out: bool = True) -> DataFrame:
    """Typed payments of loans that have a master row and a borrower.

    With ``fan_out`` each payment repeats once per master row, borrower, co-borrower,
    asset and delinquency report of its loan, as the model's joins multiply it.
    """
    if not fan_out:
        return known_loans(typed(raw["payment_history"], "payment_history_cleansed"), raw)
    return _formed(raw, "payment_history_cleansed")


def delinquency(raw: dict[str, DataFrame], fan_out: bool = True) -> DataFrame:
    """Typed delinquency reports of loans with a master row and a borrower, repeated once
    per master row, borrower, co-borrower and asset of the loan."""
    if not fan_out:
        return known_loans(typed(raw["delinquency_status"], "delinquency_status_cleansed"), raw)
    return _formed(raw, "delinquency_status_cleansed")


def known_loans(driving: DataFrame, raw: dict[str, DataFrame]) -> DataFrame:
    """Rows whose key has a loan master row and a borrower row, each kept once."""
    c = _counts(raw, {"m": "loan_master_data", "b": "borrowers_data"})
    known = c.where((F.col("m") > 0) & (F.col("b") > 0)).select(F.col("k").alias("loan_id"))
    return driving.join(known, "loan_id", "left_semi")


def documents(raw: dict[str, DataFrame]) -> DataFrame:
    """Typed document links; each repeats once per borrower, co-borrower, asset, report and
    master row of its loan, and stays once where a table has none."""
    return _formed(raw, "loan_documents_cleansed")


def collateral(raw: dict[str, DataFrame]) -> DataFrame:
    """Typed collateral through the chain collateral -> loan -> borrower -> co-borrower."""
    return _formed(raw, "collateral_details_cleansed")


def loan_master(raw: dict[str, DataFrame], collateral_model: DataFrame | None = None) -> DataFrame:
    """Typed loan master rows, each repeated once per borrower, co-borrower, cleansed
    collateral row, delinquency report, payment and document of its loan.

    ``collateral_model`` is the collateral model's table when it has been written; without
    it, its per-loan row counts follow from the collateral chain rule directly.
    """
    return _formed(raw, "loan_master_data_cleansed", collateral_model)


def all_key_counts(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows per typed key in each loan table (:data:`TAGS` columns), NULL key included, from
    one aggregation over the union of the seven tables' keys."""
    return key_counts({tag: typed_keys(raw[t]) for tag, t in TAGS.items()}, keep_null=True)


def _per_key_fields(target: str):
    n, how = multiplier(target)
    driving = F.col(DRIVING_TAG[target])
    # A NULL key never matches: inner-joined models drop its rows, left-joined ones keep them once.
    times = F.when(F.col("k").isNull(), F.lit(0 if how == "inner" else 1)).otherwise(n)
    return driving, (driving * times).cast("bigint")


def rows_per_key(raw: dict[str, DataFrame], targets: dict[str, str]) -> DataFrame:
    """Per count-based model and typed key: ``driving_rows`` and the ``output_rows`` the
    model makes from them, without materialising the repeated rows; ``targets`` maps the
    ``model`` name to report to its target.

    All models come from ONE aggregation of the seven tables' keys (:func:`all_key_counts`):
    each per-key row is expanded into one row per model. A NULL key is one group (kept
    once per row by left-joined models, dropped by inner ones).
    """
    counts = all_key_counts(raw)
    cells = []
    for name, target in targets.items():
        driving, output = _per_key_fields(target)
        cells.append(F.struct(F.lit(name).alias("model"), driving.alias("driving_rows"), output.alias("output_rows")))
    return counts.select(F.col("k").alias("loan_id"), F.explode(F.array(*cells)).alias("x")).select(
        "x.model", "loan_id", "x.driving_rows", "x.output_rows").where(F.col("driving_rows") > 0)


def borrowers(raw: dict[str, DataFrame]) -> DataFrame:
    """Typed borrower rows with their co-borrower's relationship; a borrower naming several
    co-borrower rows repeats once per match. Unmatched rows keep a NULL relationship."""
    b = typed(raw["borrowers_data"], "borrowers_data_cleansed").drop("relationship_to_borrower")
    co = raw["co_borrowers_data"].select(
        parse_uuid("co_borrower_id").alias("_jk"),
        F.col("relationship_to_borrower"),
    ).where(F.col("_jk").isNotNull())
    out_cols = [n for n, _ in MODEL_SCHEMAS["borrowers_data_cleansed"]]
    # Most borrowers name no co-borrower. Their NULL id gets a surrogate join key that no id
    # can equal ('~' never starts a UUID), spread over many values so those rows do not pile
    # into one shuffle partition.
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in b.columns]), F.lit(4096)).cast("string")
    jk = F.coalesce(F.col("co_borrower_id"), F.concat(F.lit("~"), spread))
    return b.withColumn("_jk", jk).join(co, "_jk", "left").select(*out_cols)


def build(raw: dict[str, DataFrame], target: str, collateral_model: DataFrame | None = None) -> DataFrame:
    """The named model (a ``*_cleansed`` target) over the given raw tables."""
    if target == "borrowers_data_cleansed":
        return borrowers(raw)
    return _formed(raw, target, collateral_model)


def build_counted(raw: dict[str, DataFrame], target: str) -> DataFrame:
    """The rows of :func:`build`, but each driving row once, with ``_n``, how often the model has it."""
    if target == "borrowers_data_cleansed":
        return borrowers(raw).withColumn("_n", F.lit(1).cast("bigint"))
    driving, mult, how = plan(raw, target)
    return (times_inner if how == "inner" else times_left)(driving, mult)


# ---------------------------------------------------------------------------
# Jobs over the raw tables stored under a folder.


def write_model(spark: SparkSession, df: DataFrame, target: str) -> DataFrame:
    """Build the target table of a model anew, in the database of cleansed tables, and return it."""
    return Table(spark, f"{database(spark, CLEANSED)}.{target}").overwrite(df).read()


def payments_cleansed(spark: SparkSession, root: str) -> DataFrame:
    """Typed payments of known loans and borrowers, with the model's join multiplication,
    written as payment_history_cleansed."""
    return write_model(spark, payments(read_tables(spark, root)), "payment_history_cleansed")


def payments_known_loans(spark: SparkSession, root: str) -> DataFrame:
    """Typed payments of known loans and borrowers, one row per payment."""
    return payments(read_tables(spark, root), fan_out=False)


def delinquency_cleansed(spark: SparkSession, root: str) -> DataFrame:
    """Typed delinquency reports of known loans and borrowers, with join multiplication,
    written as delinquency_status_cleansed."""
    return write_model(spark, delinquency(read_tables(spark, root)), "delinquency_status_cleansed")


def delinquency_known_loans(spark: SparkSession, root: str) -> DataFrame:
    """Typed delinquency reports of known loans and borrowers, one row per report."""
    return delinquency(read_tables(spark, root), fan_out=False)


def documents_cleansed(spark: SparkSession, root: str) -> DataFrame:
    """Typed loan documents with the model's left-join multiplication, written as
    loan_documents_cleansed."""
    return write_model(spark, documents(read_tables(spark, root)), "loan_documents_cleansed")


def collateral_cleansed(spark: SparkSession, root: str) -> DataFrame:
    """Typed collateral through the model's loan, borrower and co-borrower chain, written
    as collateral_details_cleansed."""
    return write_model(spark, collateral(read_tables(spark, root)), "collateral_details_cleansed")


def loan_master_cleansed(spark: SparkSession, root: str) -> DataFrame:
    """Typed loan master rows joined as the model does: collateral_details_cleansed is
    written first and its rows per loan are counted, then loan_master_data_cleansed is
    written."""
    raw = read_tables(spark, root)
    written_collateral = write_model(spark, collateral(raw), "collateral_details_cleansed")
    return write_model(spark, loan_master(raw, written_collateral), "loan_master_data_cleansed")


def borrowers_cleansed(spark: SparkSession, root: str) -> DataFrame:
    """Typed borrowers with their co-borrower's relationship, written as
    borrowers_data_cleansed."""
    return write_model(spark, borrowers(read_tables(spark, root)), "borrowers_data_cleansed")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above, written as the models' literal join chains.
# ``src`` maps a raw table name to the relation to read it from, so the same chains can
# be stated over the rows of some files only.


def _plain(table: str) -> str:
    return table


def _keys(src=_plain) -> str:
    return "\n".join(
        f"{tag} AS (SELECT {_d.int32('loan_id')} AS k FROM {src(table)}),"
        for tag, table in [("m", "loan_master_data"), ("b", "borrowers_data"), ("c", "co_borrowers_data"),
                           ("l", "collateral_details"), ("d", "delinquency_status"), ("p", "payment_history"),
                           ("o", "loan_documents")]
    )


def payments_sql(src=_plain) -> str:
    return f"""
WITH {_keys(src)}
pay AS (SELECT {_d.int32('loan_id')} AS loan_id, {_d.date('payment_date')} AS payment_date,
               {_d.dec('payment_amount', 18, 2)} AS payment_amount FROM {src('payment_history')})
SELECT pay.loan_id, pay.payment_date, pay.payment_amount
FROM pay JOIN m ON pay.loan_id = m.k JOIN b ON pay.loan_id = b.k
LEFT JOIN c ON pay.loan_id = c.k LEFT JOIN l ON pay.loan_id = l.k LEFT JOIN d ON pay.loan_id = d.k
"""


def payments_known_sql(src=_plain) -> str:
    return f"""
WITH {_keys(src)}
pay AS (SELECT {_d.int32('loan_id')} AS loan_id, {_d.date('payment_date')} AS payment_date,
               {_d.dec('payment_amount', 18, 2)} AS payment_amount FROM {src('payment_history')})
SELECT * FROM pay WHERE loan_id IN (SELECT k FROM m) AND loan_id IN (SELECT k FROM b)
"""


def _delinquency_rows(src) -> str:
    return f"""dq AS (SELECT {_d.int32('loan_id')} AS loan_id, {_d.int32('delinquency_status')} AS delinquency_status,
              {_d.date('last_reported_date')} AS last_reported_date FROM {src('delinquency_status')})"""


def delinquency_sql(src=_plain) -> str:
    return f"""
WITH {_keys(src)}
{_delinquency_rows(src)}
SELECT dq.loan_id, dq.delinquency_status, dq.last_reported_date
FROM dq JOIN m ON dq.loan_id = m.k JOIN b ON dq.loan_id = b.k
LEFT JOIN c ON dq.loan_id = c.k LEFT JOIN l ON dq.loan_id = l.k
"""


def delinquency_known_sql(src=_plain) -> str:
    return f"""
WITH {_keys(src)}
{_delinquency_rows(src)}
SELECT * FROM dq WHERE loan_id IN (SELECT k FROM m) AND loan_id IN (SELECT k FROM b)
"""


def documents_sql(src=_plain) -> str:
    return f"""
WITH {_keys(src)}
doc AS (SELECT {_d.int32('loan_id')} AS loan_id, document_type, document_link FROM {src('loan_documents')})
SELECT doc.loan_id, doc.document_type, doc.document_link
FROM doc LEFT JOIN b ON doc.loan_id = b.k LEFT JOIN c ON doc.loan_id = c.k
LEFT JOIN l ON doc.loan_id = l.k LEFT JOIN d ON doc.loan_id = d.k LEFT JOIN m ON doc.loan_id = m.k
"""


def _collateral_chain(src) -> str:
    return f"""
col AS (SELECT {_d.int32('loan_id')} AS loan_id, collateral_type,
               {_d.dec('collateral_value', 10, 2)} AS collateral_value, vin_or_property_id
        FROM {src('collateral_details')}),
collateral_model AS (
  SELECT col.loan_id, col.collateral_type, col.collateral_value, col.vin_or_property_id
  FROM col LEFT JOIN m ON col.loan_id = m.k LEFT JOIN b ON m.k = b.k LEFT JOIN c ON b.k = c.k)
"""


def collateral_sql(src=_plain) -> str:
    return f"""
WITH {_keys(src)}
{_collateral_chain(src)}
SELECT * FROM collateral_model
"""


def loan_master_sql(src=_plain, collateral_relation: str | None = None) -> str:
    """``collateral_relation`` is SQL for the collateral model's rows; by default the
    collateral chain over the same rows."""
    g = f"({collateral_relation})" if collateral_relation else "collateral_model"
    return f"""
WITH {_keys(src)}
{_collateral_chain(src)},
lm AS (SELECT {_d.int32('loan_id')} AS loan_id, loan_type,
              {_d.dec('loan_amount', 18, 2)} AS loan_amount, {_d.dec('remaining_balance', 18, 2)} AS remaining_balance,
              {_d.dbl('interest_rate')} AS interest_rate, {_d.date('origination_date')} AS origination_date,
              {_d.date('maturity_date')} AS maturity_date, payment_frequency, loan_status
       FROM {src('loan_master_data')})
SELECT lm.* FROM lm LEFT JOIN b ON lm.loan_id = b.k LEFT JOIN c ON lm.loan_id = c.k
LEFT JOIN (SELECT loan_id AS k FROM {g}) g ON lm.loan_id = g.k
LEFT JOIN d ON lm.loan_id = d.k LEFT JOIN p ON lm.loan_id = p.k LEFT JOIN o ON lm.loan_id = o.k
"""


def borrowers_sql(src=_plain) -> str:
    return f"""
SELECT {_d.uuid('b.borrower_id')} AS borrower_id, {_d.uuid('b.co_borrower_id')} AS co_borrower_id,
       {_d.int32('b.loan_id')} AS loan_id, b.first_name, b.last_name, b.ssn, {_d.date('b.dob')} AS dob,
       b.email, b.phone_number, b.address, {_d.dec('b.income', 9, 2)} AS income,
       {_d.int32('b.credit_score')} AS credit_score, co.relationship_to_borrower
FROM {src('borrowers_data')} b
LEFT JOIN {src('co_borrowers_data')} co ON {_d.uuid('b.co_borrower_id')} = {_d.uuid('co.co_borrower_id')}
"""


PAYMENTS_CLEANSED_SQL = payments_sql()
PAYMENTS_KNOWN_LOANS_SQL = payments_known_sql()
DELINQUENCY_CLEANSED_SQL = delinquency_sql()
DELINQUENCY_KNOWN_LOANS_SQL = delinquency_known_sql()
DOCUMENTS_CLEANSED_SQL = documents_sql()
COLLATERAL_CLEANSED_SQL = collateral_sql()
LOAN_MASTER_CLEANSED_SQL = loan_master_sql()
BORROWERS_CLEANSED_SQL = borrowers_sql()

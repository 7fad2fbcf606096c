"""Profiles of the raw text tables: cast safety, quarantine, type inference, value
statistics, approximate counts and join-key candidates."""

from __future__ import annotations

import uuid
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.casts import loan_key, parse_decimal
from ..operators import profile as P
from ..operators.mappings import target_definitions
from ..operators.materialize import Table, staged
from ..session import database, fresh_database
from ..sources.tables import CLEANSED, LOAN_TABLES, RAW_TABLES, read_table, read_tables, text_columns
from . import duck as _d

# Raw tables and the typed target each one fills by column name.
TYPED_PAIRS = {
    "loan_master_data": "loan_master_data_cleansed",
    "borrowers_data": "borrowers_data_cleansed",
    "collateral_details": "collateral_details_cleansed",
    "delinquency_status": "delinquency_status_cleansed",
    "payment_history": "payment_history_cleansed",
    "loan_documents": "loan_documents_cleansed",
}


def typed_columns(spark: SparkSession, root: str) -> dict[str, list[tuple[str, str]]]:
    """Per raw table: ``(column, target type)`` for its columns whose same-named target
    column has a type other than String (read from the small definitions table)."""
    defs = target_definitions(read_table(spark, root, "cleansed_definitions")).collect()
    out = {}
    for table, target in TYPED_PAIRS.items():
        cols = read_table(spark, root, table).columns
        types = {d["column_name"]: d["column_type"] for d in defs if d["table_name"] == target}
        out[table] = [(c, types[c]) for c in cols if c in types and types[c].strip() != "String"]
    return out


def _typed_cells(spark: SparkSession, root: str, keep=()):
    typed = typed_columns(spark, root)
    tables = {t: read_table(spark, root, t) for t, cols in typed.items() if cols}
    columns = {t: [c for c, _ in typed[t]] for t in tables}
    types = {t: dict(typed[t]) for t in tables}
    names = {ty for t in types.values() for ty in t.values()}
    return P.cells_of(tables, columns, types, keep), names


def cast_safety_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per raw column with a typed target: non-blank values and how many fail the cast."""
    cells, names = _typed_cells(spark, root)
    return P.cast_profile(cells, names).select("table_name", "column_name", "target_type", "non_blank",
                                               "failing", "safe")


def quarantine_rows(spark: SparkSession, root: str) -> DataFrame:
    cells, names = _typed_cells(spark, root, keep=["source_file"])
    return P.failing_values(cells, names).select("table_name", "source_file", "column_name", "value", "target_type")


def raw_cast_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Raw values that fail their target type, written to a quarantine table and read back;
    the models give NULL for them instead of failing."""
    target = Table(spark, f"{database(spark, CLEANSED)}.raw_cast_quarantine")
    return target.overwrite(quarantine_rows(spark, root)).read()


def _raw_cells(spark: SparkSession, root: str, with_source_file: bool):
    tables = read_tables(spark, root, RAW_TABLES)
    columns = {t: (df.columns if with_source_file else text_columns(df)) for t, df in tables.items()}
    return tables, columns, P.cells_of(tables, columns)


def column_types(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Proposed type per table and column (``source_file`` left out), in one aggregation."""
    columns = {t: text_columns(df) for t, df in tables.items()}
    per_col = P.every_column(spark, columns, P.inferred_types(P.cells_of(tables, columns)),
                             ["non_blank"] + [f"bad{j}" for j in range(len(P.CANDIDATE_TYPES))])
    return per_col.select("table_name", "column_name", "non_blank", P.choose_type().alias("inferred_type"))


def infer_column_types(spark: SparkSession, root: str) -> DataFrame:
    """A proposed target type for every raw text column, from its values."""
    return column_types(spark, read_tables(spark, root, RAW_TABLES))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, NULLs, blanks, distinct values and value lengths of every raw column."""
    _, columns, cells = _raw_cells(spark, root, True)
    out = P.every_column(spark, columns, P.column_stats(cells), ["rows", "nulls", "blanks", "distinct_values"])
    return out.select("table_name", "column_name", "rows", "nulls", "blanks", "distinct_values",
                      F.col("min_len").cast("int").alias("min_len"), F.col("max_len").cast("int").alias("max_len"))


def approx_column_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct non-blank values of every raw column, in one pass."""
    _, columns, cells = _raw_cells(spark, root, True)
    out = P.every_column(spark, columns, P.approx_distinct(cells), ["rows"])
    return out.select("table_name", "column_name", "rows",
                      F.coalesce("approx_distinct", F.lit(0.0)).alias("approx_distinct"))


def approx_distinct_loans(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct typed loans per loan table."""
    parts = [
        read_table(spark, root, t).agg(F.approx_count_distinct(loan_key("loan_id"), 0.01).alias("n"))
        .select(F.lit(t).alias("table_name"), F.col("n").cast("double").alias("approx_loans"))
        for t in LOAN_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


def related_columns(spark: SparkSession, root: str, sample: int = 4000) -> DataFrame:
    """Columns of different raw tables that hold the same values under different names: for every
    pair, the estimated share of one column's distinct trimmed values that the other has."""
    tables = read_tables(spark, root, RAW_TABLES)
    columns = [(t, c) for t, df in tables.items() for c in text_columns(df)]
    number = {tc: i for i, tc in enumerate(columns)}
    cells = reduce(DataFrame.unionByName, [df.select(F.inline(F.array(*(
        F.struct(F.lit(number[t, c]).alias("column"), F.trim(F.col(f"`{c}`")).alias("value")) for c in text_columns(df))))) for t, df in tables.items()])
    cells = cells.where("value != ''")
    filled = {r["column"] for r in cells.select("column").distinct().collect()}
    pairs = spark.createDataFrame([(*a, *b, number[a], number[b], 0.0 if number[a] in filled else None) for a in columns for b in columns
                                   if a[0] != b[0] and a[1] != b[1]],
                                  "table_a string, column_a string, table_b string, column_b string, a int, b int, least double")
    return pairs.join(P.containment(cells, sample), ["a", "b"], "left").select(
        "table_a", "column_a", "table_b", "column_b", F.coalesce("containment", "least").alias("containment"))


def add_to_profile(spark: SparkSession, store: str, tables: dict[str, DataFrame], files: DataFrame) -> None:
    """Profile the rows of those ``files`` (``source_file``) that the database ``store`` does not have
    yet. Without new files no rows are read. A run counts once its files are listed, so one
    that stops before is left out and done again."""
    parts, done = Table(spark, f"{store}.profile_parts"), Table(spark, f"{store}.profiled_files")
    new = files.select("source_file").distinct()
    new = staged(new.join(done.read(), "source_file", "left_anti") if done.exists() else new, "new-files")
    if new.isEmpty():
        return
    rows = {t: df.join(new, "source_file", "left_semi").select(*df.columns) for t, df in tables.items()}
    run = uuid.uuid4().hex
    parts.append(P.mergeable_stats(P.cells_of(rows, {t: df.columns for t, df in tables.items()})).withColumn("run", F.lit(run)))
    done.append(new.withColumn("run", F.lit(run)))


def stored_profile(spark: SparkSession, store: str, tables: dict[str, DataFrame]) -> DataFrame:
    """The profile of all rows added so far, one row per table and column."""
    runs = Table(spark, f"{store}.profiled_files").read().select("run").distinct()
    merged = P.merged_stats(Table(spark, f"{store}.profile_parts").read().join(runs, "run", "left_semi"))
    out = P.every_column(spark, {t: df.columns for t, df in tables.items()}, merged, ["rows", "nulls", "blanks"])
    return out.select("table_name", "column_name", "rows", "nulls", "blanks", F.coalesce("approx_distinct", F.lit(0.0)).alias("approx_distinct"),
                      F.col("min_len").cast("int").alias("min_len"), F.col("max_len").cast("int").alias("max_len"))


def profile_new_files(spark: SparkSession, root: str, T=None) -> DataFrame:
    """The profile of every raw column, kept current by two runs that each read only new files:
    those landed before ``T``, and all others."""
    from .incremental import files_landed, split_time

    tables, landing = read_tables(spark, root, RAW_TABLES), read_table(spark, root, "landing_files")
    store = fresh_database(spark, "profile")
    for before in (T or split_time(landing), None):
        add_to_profile(spark, store, tables, files_landed(landing, before=before))
    return stored_profile(spark, store, tables)


QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.9, 0.99)


def approx_payment_quantiles(spark: SparkSession, root: str, quantiles=QUANTILES) -> DataFrame:
    """Estimated quantiles of typed payment amounts (rank error well under 1%)."""
    amounts = read_table(spark, root, "payment_history").select(
        parse_decimal("payment_amount", 18, 2).cast("double").alias("a"))
    q = amounts.agg(F.percentile_approx("a", list(quantiles), 10000).alias("q"))
    return q.select(F.posexplode("q").alias("i", "amount")).where(F.col("amount").isNotNull()).select(
        F.element_at(F.array(*[F.lit(x) for x in quantiles]), F.col("i") + 1).alias("quantile"), "amount")


def infer_join_keys(spark: SparkSession, root: str) -> DataFrame:
    """Candidate join keys between loan tables: shared column names ranked by how many
    trimmed non-blank values both tables hold.

    Each table's distinct values are tagged with the tables holding them (at most seven),
    so value overlaps of all table pairs come from one grouping and no pairs of rows are
    ever formed.
    """
    tables = read_tables(spark, root, LOAN_TABLES)
    shared = sorted(
        (a, b, c)
        for a, b in combinations(sorted(tables), 2)
        for c in set(tables[a].columns) & set(tables[b].columns)
        if c != "source_file"
    )
    key_cols = sorted({c for _, _, c in shared})
    values = []
    for t, df in tables.items():
        for c in key_cols:
            if c in df.columns:
                v = F.trim(F.col(c))
                values.append(df.select(F.lit(t).alias("t"), F.lit(c).alias("column_name"), v.alias("v"))
                              .where(v.isNotNull() & (v != "")))
    distinct = reduce(DataFrame.unionByName, values).distinct()
    per_table = distinct.groupBy("t", "column_name").agg(F.count(F.lit(1)).alias("n"))
    holders = distinct.groupBy("column_name", "v").agg(F.array_sort(F.collect_set("t")).alias("ts"))
    pairs = holders.where(F.size("ts") > 1).select(
        "column_name", F.explode(F.expr(
            "flatten(transform(ts, (a, i) -> transform(slice(ts, i + 2, size(ts)), b -> named_struct('a', a, 'b', b))))"
        )).alias("p"))
    overlap = pairs.groupBy(F.col("p.a").alias("table_a"), F.col("p.b").alias("table_b"), "column_name").agg(
        F.count(F.lit(1)).alias("overlap"))
    cand = spark.createDataFrame(shared, "table_a string, table_b string, column_name string")
    na = per_table.select(F.col("t").alias("table_a"), "column_name", F.col("n").alias("distinct_a"))
    nb = per_table.select(F.col("t").alias("table_b"), "column_name", F.col("n").alias("distinct_b"))
    out = (cand.join(na, ["table_a", "column_name"], "left").join(nb, ["table_b", "column_name"], "left")
           .join(overlap, ["table_a", "table_b", "column_name"], "left")
           .select("table_a", "table_b", "column_name",
                   F.coalesce("distinct_a", F.lit(0)).cast("bigint").alias("distinct_a"),
                   F.coalesce("distinct_b", F.lit(0)).cast("bigint").alias("distinct_b"),
                   F.coalesce("overlap", F.lit(0)).cast("bigint").alias("overlap")))
    # A pair's candidates are its shared column names: a handful of rows per window.
    w = Window.partitionBy("table_a", "table_b").orderBy(F.col("overlap").desc(), F.col("column_name"))
    return out.withColumn("rank", F.row_number().over(w))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), for the profiles whose columns are fixed by the tables.

_TYPED = {
    "loan_master_data": [("loan_id", "Int32"), ("loan_amount", "Decimal(18, 2)"),
                         ("remaining_balance", "Decimal(18, 2)"), ("interest_rate", "Float64"),
                         ("origination_date", "Date"), ("maturity_date", "Date")],
    "borrowers_data": [("borrower_id", "UUID"), ("co_borrower_id", "UUID"), ("loan_id", "Int32"),
                       ("dob", "Date"), ("income", "Decimal(9, 2)"), ("credit_score", "Int32")],
    "collateral_details": [("loan_id", "Int32"), ("collateral_value", "Decimal(10, 2)")],
    "delinquency_status": [("loan_id", "Int32"), ("delinquency_status", "Int32"), ("last_reported_date", "Date")],
    "payment_history": [("loan_id", "Int32"), ("payment_date", "Date"), ("payment_amount", "Decimal(18, 2)")],
    "loan_documents": [("loan_id", "Int32")],
}

CAST_SAFETY_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, '{ty}' AS target_type,
               count(*) FILTER (WHERE NOT {_d.blank(c)}) AS non_blank,
               count(*) FILTER (WHERE NOT {_d.blank(c)} AND {_d.cast(c, ty)} IS NULL) AS failing,
               count(*) FILTER (WHERE NOT {_d.blank(c)} AND {_d.cast(c, ty)} IS NULL) = 0 AS safe
        FROM {t}""" for t, cols in _TYPED.items() for c, ty in cols)

RAW_CAST_QUARANTINE_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, source_file, '{c}' AS column_name, {c} AS value, '{ty}' AS target_type
        FROM {t} WHERE NOT {_d.blank(c)} AND {_d.cast(c, ty)} IS NULL""" for t, cols in _TYPED.items() for c, ty in cols)

_K = _d.int32("loan_id")

APPROX_DISTINCT_LOANS_EXACT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(DISTINCT {_K}) AS DOUBLE) AS approx_loans FROM {t}" for t in LOAN_TABLES)

# The landed raw tables' columns (source_file last), for stating the profiles in SQL.
RAW_COLUMNS = {
    "loan_master_data": ["loan_id", "loan_type", "loan_amount", "remaining_balance", "interest_rate",
                         "origination_date", "maturity_date", "payment_frequency", "loan_status", "source_file"],
    "borrowers_data": ["borrower_id", "co_borrower_id", "loan_id", "first_name", "last_name", "ssn", "dob", "email",
                       "phone_number", "address", "income", "credit_score", "source_file"],
    "co_borrowers_data": ["co_borrower_id", "loan_id", "first_name", "last_name", "relationship_to_borrower",
                          "source_file"],
    "collateral_details": ["loan_id", "collateral_type", "collateral_value", "vin_or_property_id", "source_file"],
    "delinquency_status": ["loan_id", "delinquency_status", "last_reported_date", "source_file"],
    "payment_history": ["loan_id", "payment_date", "payment_amount", "source_file"],
    "loan_documents": ["loan_id", "document_type", "document_link", "source_file"],
    "partner_loan_tape": ["LoanNumber", "ProductCode", "OrigAmt", "CurrBal", "NoteRate", "OpenDt", "MatDt",
                          "PayFreq", "StatusCd", "ServicerNote", "source_file"],
}


def _q(c: str) -> str:
    return f'"{c}"'


def _blank_ws(c: str) -> str:
    return f"({_q(c)} IS NOT NULL AND regexp_matches({_q(c)}, '^\\s*$'))"


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows,
               count(*) FILTER (WHERE {_q(c)} IS NULL) AS nulls, count(*) FILTER (WHERE {_blank_ws(c)}) AS blanks,
               count(DISTINCT CASE WHEN NOT {_blank_ws(c)} THEN {_q(c)} END) AS distinct_values,
               CAST(min(length({_q(c)})) AS INTEGER) AS min_len, CAST(max(length({_q(c)})) AS INTEGER) AS max_len
        FROM {t}""" for t, cols in RAW_COLUMNS.items() for c in cols)


def _inferred_sql(t: str, c: str) -> str:
    x = _q(c)
    nb = f"NOT {_d.blank(x)}"
    bad = {ty: f"count(*) FILTER (WHERE {nb} AND {_d.cast(x, ty)} IS NULL)" for ty in P.CANDIDATE_TYPES}
    dec_extra = f"count(*) FILTER (WHERE {nb} AND NOT regexp_full_match(trim({x}), '[+-]?[0-9]+([.][0-9]{{1,2}})?'))"
    checks = [f"WHEN {bad['Int32']} = 0 THEN 'Int32'",
              f"WHEN {bad['Decimal(18, 2)']} = 0 AND {dec_extra} = 0 THEN 'Decimal(18, 2)'",
              f"WHEN {bad['Float64']} = 0 THEN 'Float64'", f"WHEN {bad['Date']} = 0 THEN 'Date'",
              f"WHEN {bad['UUID']} = 0 THEN 'UUID'"]
    return (f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {nb}) AS non_blank, "
            f"CASE WHEN count(*) FILTER (WHERE {nb}) = 0 THEN 'String' {' '.join(checks)} ELSE 'String' END "
            f"AS inferred_type FROM {t}")


INFER_COLUMN_TYPES_SQL = " UNION ALL ".join(
    _inferred_sql(t, c) for t, cols in RAW_COLUMNS.items() for c in cols if c != "source_file")


def _join_keys_sql() -> str:
    loan = {t: cols for t, cols in RAW_COLUMNS.items() if t in LOAN_TABLES}
    parts = []
    for a, b in combinations(sorted(loan), 2):
        for c in sorted(set(loan[a]) & set(loan[b]) - {"source_file"}):
            va = f"(SELECT DISTINCT trim({_q(c)}) AS v FROM {a} WHERE NOT {_d.blank(_q(c))})"
            vb = f"(SELECT DISTINCT trim({_q(c)}) AS v FROM {b} WHERE NOT {_d.blank(_q(c))})"
            parts.append(f"SELECT '{a}' AS table_a, '{b}' AS table_b, '{c}' AS column_name, "
                         f"(SELECT count(*) FROM {va}) AS distinct_a, (SELECT count(*) FROM {vb}) AS distinct_b, "
                         f"(SELECT count(*) FROM {va} x JOIN {vb} y ON x.v = y.v) AS overlap")
    return ("SELECT *, row_number() OVER (PARTITION BY table_a, table_b ORDER BY overlap DESC, column_name) AS rank "
            f"FROM ({' UNION ALL '.join(parts)})")


INFER_JOIN_KEYS_SQL = _join_keys_sql()

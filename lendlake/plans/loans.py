"""Loans and the people on them, one row each: what every loan looks like today, who is
connected to whom through shared loans, and how loans move between delinquency statuses."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.casts import cast_text, is_blank, loan_key, parse_date, parse_int32, parse_uuid
from ..operators.components import components
from ..operators.materialize import staged
from ..sources.tables import LOAN_TABLES, read_table, read_tables
from . import duck as _d
from . import reports
from .landing import redelivered


def current_terms(spark: SparkSession, root: str, rows: DataFrame) -> DataFrame:
    """Each loan's most recently landed master record, typed."""
    return reports.typed_state(reports.latest_state(reports.landed_master_rows(spark, root, rows)))


def without_redelivered(df: DataFrame, landing: DataFrame) -> DataFrame:
    """Rows of files that do not repeat an earlier file of the same family."""
    again = redelivered(df, landing).select(F.col("file_key").alias("source_file"))
    return df.join(again, "source_file", "left_anti")


def loan_overview(spark: SparkSession, root: str) -> DataFrame:
    """One row per loan with its current terms, people, collateral, latest delinquency report,
    payments and documents. Rows of files delivered again are left out first.

    Every table is brought to few rows per loan of its own (distinct people, assets and links,
    summed payments), and one aggregation over all of them folds these into one row, without
    a join between the tables.
    """
    landing = read_table(spark, root, "landing_files")
    raw = {t: without_redelivered(df, landing) for t, df in read_tables(spark, root, LOAN_TABLES).items()}
    k = loan_key("loan_id").alias("loan_id")

    def each(table: str, *columns) -> DataFrame:
        return raw[table].select(k, *columns).distinct()

    asset = each("collateral_details", "collateral_type", "collateral_value", "vin_or_property_id")
    parts = [
        current_terms(spark, root, raw["loan_master_data"]).select(
            "loan_id", F.struct("loan_type", "loan_status", "loan_amount", "remaining_balance").alias("terms")),
        each("borrowers_data", parse_uuid("borrower_id").alias("borrower")),
        each("co_borrowers_data", parse_uuid("co_borrower_id").alias("co_borrower")),
        asset.select("loan_id", cast_text("collateral_value", "Decimal(10, 2)").alias("asset")),
        reports.latest_delinquency(raw["delinquency_status"]).select("loan_id", F.struct("delinquency_status", "last_reported_date").alias("report")),
        reports.payment_totals(reports.typed_payments(raw["payment_history"])).select("loan_id", F.struct("payments", "total_amount", "last_payment").alias("paid")),
        each("loan_documents", F.when(~is_blank("document_link"), F.col("document_link")).alias("document")),
    ]
    folded = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).where("loan_id is not null").groupBy("loan_id").agg(
        F.max("terms").alias("terms"), F.count("borrower").alias("borrowers"), F.count("co_borrower").alias("co_borrowers"),
        F.sum("asset").cast("decimal(38,2)").alias("collateral_value"), F.max("report").alias("report"), F.max("paid").alias("paid"),
        F.count("document").alias("documents"))
    return folded.where("terms is not null").select(
        "loan_id", "terms.*", "borrowers", "co_borrowers", "collateral_value", "report.*",
        F.coalesce("paid.payments", F.lit(0)).alias("payments"), F.col("paid.total_amount").alias("total_paid"), "paid.last_payment", "documents")


def group_people(people: DataFrame, loans: DataFrame) -> DataFrame:
    """One row per ``person_id`` of ``people`` (``person_id``, ``loan_id``) with the group of all who
    are connected to them by shared loans: ``group_id`` (the smallest id in it), ``persons``,
    ``loans`` and ``balance``, the sum over those loans of ``loans`` (``loan_id``, ``balance``).

    The people of a loan are each linked to its smallest one, never to each other. A row
    without a loan links nobody; rows without a person are left out.
    """
    on = staged(people.select("person_id", "loan_id").where("person_id is not null").distinct(), "people-on-loans")
    first = on.where("loan_id is not null").groupBy("loan_id").agg(F.min("person_id").alias("first"))
    roots = components(on.join(first, "loan_id").select(F.col("person_id").alias("a"), F.col("first").alias("b")))
    member = on.select("person_id").distinct().join(roots, F.col("person_id") == F.col("node"), "left").select(
        "person_id", F.coalesce("root", "person_id").alias("group_id"))
    # A loan belongs to the group of its first person.
    owed = first.join(loans, "loan_id", "left").join(member, F.col("first") == F.col("person_id")).groupBy("group_id").agg(
        F.count("*").alias("loans"), F.sum("balance").cast("decimal(38,2)").alias("balance"))
    totals = member.groupBy("group_id").agg(F.count("*").alias("persons")).join(owed, "group_id", "left")
    return member.join(totals, "group_id").select("person_id", "group_id", "persons", F.coalesce("loans", F.lit(0)).alias("loans"), "balance")


def connected_borrowers(spark: SparkSession, root: str) -> DataFrame:
    """Borrowers and co-borrowers grouped by the loans they share, directly or through others,
    with what each group owes in all."""
    raw = read_tables(spark, root, ("borrowers_data", "co_borrowers_data", "loan_master_data"))
    person = lambda table, column: raw[table].select(parse_uuid(column).alias("person_id"), loan_key("loan_id").alias("loan_id"))
    people = person("borrowers_data", "borrower_id").union(person("borrowers_data", "co_borrower_id")).union(
        person("co_borrowers_data", "co_borrower_id"))
    terms = current_terms(spark, root, raw["loan_master_data"])
    return group_people(people, terms.select("loan_id", F.col("remaining_balance").alias("balance")))


def delinquency_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How loans move from one delinquency status to the next between consecutive reports: moves,
    loans that made them and their share of all moves from the same status.

    Reports of one date count as one, with the largest status, so a loan has at most one row
    per day to put in order.
    """
    reported = read_table(spark, root, "delinquency_status").select(
        loan_key("loan_id").alias("loan_id"), parse_int32("delinquency_status").alias("to_status"), parse_date("last_reported_date").alias("date"))
    daily = reported.where("loan_id is not null and to_status is not null and date is not null").groupBy("loan_id", "date").agg(
        F.max("to_status").alias("to_status"))
    moves = daily.withColumn("from_status", F.lag("to_status").over(Window.partitionBy("loan_id").orderBy("date"))).where("from_status is not null")
    # By loan first, so that distinct loans are counted without shuffling every move.
    per_loan = moves.groupBy("from_status", "to_status", "loan_id").agg(F.count("*").alias("n"))
    counts = per_loan.groupBy("from_status", "to_status").agg(F.sum("n").alias("moves"), F.count("*").alias("loans"))
    share = F.col("moves") / F.sum("moves").over(Window.partitionBy("from_status"))
    return counts.select("from_status", "to_status", "moves", "loans", share.alias("share"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_K = _d.int32("loan_id")

DELINQUENCY_TRANSITIONS_SQL = f"""
WITH daily AS (
  SELECT {_K} AS k, {_d.date('last_reported_date')} AS d, max({_d.int32('delinquency_status')}) AS s
  FROM delinquency_status WHERE {_K} IS NOT NULL AND {_d.date('last_reported_date')} IS NOT NULL
    AND {_d.int32('delinquency_status')} IS NOT NULL GROUP BY 1, 2),
moves AS (SELECT k, s, lag(s) OVER (PARTITION BY k ORDER BY d) AS f FROM daily)
SELECT f AS from_status, s AS to_status, count(*) AS moves, count(DISTINCT k) AS loans,
       count(*) / sum(count(*)) OVER (PARTITION BY f) AS share
FROM moves WHERE f IS NOT NULL GROUP BY f, s
"""


def _loan_overview_sql() -> str:
    from .landing import REDELIVERED_FILES_SQL

    tables = ", ".join(f"{t}_once AS (SELECT * FROM {t} WHERE source_file NOT IN (SELECT file_key FROM again WHERE table_name = '{t}'))" for t in LOAN_TABLES)
    once = lambda sql: reduce(lambda s, t: s.replace(f"FROM {t}", f"FROM {t}_once"), LOAN_TABLES, sql)
    count = lambda table, value: f"(SELECT count(DISTINCT {value}) FROM {table}_once WHERE {_K} = m.loan_id)"
    return f"""
WITH again AS ({REDELIVERED_FILES_SQL}), {tables}
SELECT m.loan_id, m.loan_type, m.loan_status, m.loan_amount, m.remaining_balance,
       {count('borrowers_data', _d.uuid('borrower_id'))} AS borrowers,
       {count('co_borrowers_data', _d.uuid('co_borrower_id'))} AS co_borrowers,
       (SELECT CAST(sum({_d.dec('collateral_value', 10, 2)}) AS DECIMAL(38,2)) FROM (
          SELECT DISTINCT {_K} AS k, collateral_type, collateral_value, vin_or_property_id FROM collateral_details_once)
        WHERE k = m.loan_id) AS collateral_value,
       d.delinquency_status, d.last_reported_date, coalesce(p.payments, 0) AS payments, p.total_amount AS total_paid, p.last_payment,
       {count('loan_documents', f"CASE WHEN NOT {_d.blank('document_link')} THEN document_link END")} AS documents
FROM ({once(reports.LOAN_MASTER_LATEST_SQL)}) m
LEFT JOIN ({once(reports.DELINQUENCY_LATEST_SQL)}) d ON d.loan_id = m.loan_id
LEFT JOIN ({once(reports.PAYMENT_TOTALS_PER_LOAN_SQL)}) p ON p.loan_id = m.loan_id
"""


LOAN_OVERVIEW_SQL = _loan_overview_sql()

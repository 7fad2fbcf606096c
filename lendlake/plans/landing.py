"""Reports over the bucket listing and the landed files' records."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.casts import parse_date, utc_date
from ..functions.naming import family_name, is_listed, is_loadable
from ..operators.materialize import Table, staged
from ..session import database, session_time_zone
from ..sources import ingest
from ..sources.tables import CLEANSED, RAW_TABLES, read_table, read_tables, text_columns


# File names sent to every task at most.
FEW_FILES = 100_000


def manifest(listing: DataFrame, prefix: str = "") -> DataFrame:
    """Objects under ``prefix`` (case-sensitive) that a load would consider: non-empty and
    with no path segment starting with '_' or '.'. Non-CSV objects are listed too."""
    return listing.where(F.col("file_key").startswith(prefix) & is_listed("file_key", "size_bytes")).select(
        "file_key", "size_bytes", "modified_at")


def file_manifest(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """The objects of the bucket listing that a load would consider, with their sizes."""
    return manifest(read_table(spark, root, "landing_files"), prefix)


def raw_table_names(spark: SparkSession, root: str) -> DataFrame:
    """The raw table each listed object would load into."""
    return read_table(spark, root, "landing_files").select("file_key", family_name("file_key").alias("table_name"))


def _loadable(spark: SparkSession, root: str) -> DataFrame:
    listing = read_table(spark, root, "landing_files")
    return listing.where(is_loadable("file_key", "size_bytes")).withColumn("table_name", family_name("file_key"))


def header_groups(spark: SparkSession, root: str) -> DataFrame:
    """Loadable files per family and exact header: count, bytes and first landing."""
    return _loadable(spark, root).groupBy("table_name", "header_line").agg(
        F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("bytes"), F.min("modified_at").alias("first_seen"))


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Per family and column name: loadable files that carry it, files that lack it, and
    at how many distinct positions it occurs."""
    files = _loadable(spark, root)
    cols = files.select("table_name", "file_key", F.posexplode(F.split("header_line", ",", -1)).alias("pos", "column_name"))
    per_col = cols.groupBy("table_name", "column_name").agg(
        F.count_distinct("file_key").alias("files_with"), F.count_distinct("pos").alias("positions"))
    per_family = files.groupBy("table_name").agg(F.count_distinct("file_key").alias("n"))
    return per_col.join(per_family, "table_name").select(
        "table_name", "column_name", "files_with", (F.col("n") - F.col("files_with")).alias("files_without"),
        "positions")


def raw_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per raw table and file: its rows and the copies of rows repeated within the file."""
    parts = []
    for t, df in read_tables(spark, root).items():
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        parts.append(per_row.groupBy("source_file").agg(
            F.sum("n").alias("rows"), F.sum(F.col("n") - 1).alias("extra_copies"))
            .where(F.col("extra_copies") > 0)
            .select(F.lit(t).alias("table_name"), "source_file", "rows", "extra_copies"))
    return reduce(DataFrame.unionByName, parts)


def file_fingerprints(df: DataFrame) -> DataFrame:
    """Per ``source_file``: row count and two order-free content hashes.

    Files with equal content have equal fingerprints; equal fingerprints are then checked
    row by row, so a hash collision can never merge different files.
    """
    cols = text_columns(df)
    # Spark's hashes pass over NULLs, so which values are NULL is hashed as well.
    told = [*cols, *(F.col(f"`{c}`").isNull() for c in cols)]
    h1 = F.hash(*told).cast("bigint")
    h2 = F.pmod(F.xxhash64(*told), F.lit(2147483647)).cast("bigint")
    return df.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"), F.sum(h1).alias("h1"), F.sum(h2).alias("h2"))


def redelivered(df: DataFrame, landing: DataFrame) -> DataFrame:
    """Files whose bag of records equals an earlier file's, with that original file.

    Only the rows of files with a twin by fingerprint are compared, and while those files are
    few, no other row is shuffled.
    """
    cols = text_columns(df)
    fp = file_fingerprints(df).join(
        landing.select(F.col("file_key").alias("source_file"), "modified_at"), "source_file", "left")
    fp_key = ["rows", "h1", "h2"]
    w = Window.partitionBy(*fp_key).orderBy(F.col("modified_at").asc_nulls_last(), F.col("source_file"))
    # Candidate groups hold files of equal fingerprint; they are few and small.
    grouped = fp.withColumn("original_key", F.first("source_file").over(w)).where(
        F.col("source_file") != F.col("original_key")).select("source_file", "original_key", "rows")
    grouped = staged(grouped, "same-fingerprint")
    compared = grouped.select("source_file").union(grouped.select("original_key")).distinct()
    if grouped.count() <= FEW_FILES:
        compared = F.broadcast(compared)
    # Exact check: every distinct row of the copy occurs equally often in the original.
    per_row = df.join(compared, "source_file", "left_semi").groupBy(*cols, "source_file").agg(F.count(F.lit(1)).alias("n"))
    copy_rows = per_row.join(grouped.select("source_file", "original_key"), "source_file")
    orig_rows = per_row.select(*[F.col(f"`{c}`").alias(f"o_{c}") for c in cols],
                               F.col("source_file").alias("original_key"), F.col("n").alias("o_n"))
    cond = [copy_rows["original_key"] == orig_rows["original_key"], copy_rows["n"] == orig_rows["o_n"]]
    cond += [copy_rows[f"`{c}`"].eqNullSafe(orig_rows[f"o_{c}"]) for c in cols]
    matched = copy_rows.join(orig_rows, cond, "left").groupBy(copy_rows["source_file"]).agg(
        F.count(F.lit(1)).alias("distinct_rows"), F.count("o_n").alias("matched"))
    same = matched.where(F.col("matched") == F.col("distinct_rows")).select("source_file")
    return grouped.join(same, "source_file", "left_semi").select(
        F.col("source_file").alias("file_key"), "original_key", "rows")


def redelivered_files(spark: SparkSession, root: str) -> DataFrame:
    """Files whose records exactly repeat an earlier file of the same family."""
    landing = read_table(spark, root, "landing_files")
    parts = [redelivered(df, landing).select(F.lit(t).alias("table_name"), "file_key", "original_key", "rows")
             for t, df in read_tables(spark, root).items()]
    return reduce(DataFrame.unionByName, parts)


def late_rows_report(spark: SparkSession, root: str, lag_days: int = 60) -> DataFrame:
    """Per file of payments and delinquency reports: rows whose event date is more than
    ``lag_days`` before the file's landing date."""
    tz = session_time_zone(spark)
    landing = read_table(spark, root, "landing_files").select(
        F.col("file_key").alias("source_file"), utc_date("modified_at", tz).alias("landed"))
    parts = []
    for t, col in [("payment_history", "payment_date"), ("delinquency_status", "last_reported_date")]:
        rows = read_table(spark, root, t).select("source_file", parse_date(col).alias("d"))
        per_file = rows.join(landing, "source_file", "left").groupBy("source_file").agg(
            F.count(F.lit(1)).alias("rows"), F.count("d").alias("dated_rows"),
            F.count_if(F.datediff("landed", "d") > lag_days).alias("late_rows"), F.min("d").alias("oldest"))
        parts.append(per_file.select(F.lit(t).alias("table_name"), "source_file", "rows", "dated_rows",
                                     "late_rows", "oldest"))
    return reduce(DataFrame.unionByName, parts)


def unified_raw_table(spark: SparkSession, root: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Every record of every raw table in one wide all-text table, written ordered by
    ingestion time and read back."""
    wide = ingest.unify(read_tables(spark, root, RAW_TABLES), loaded_at)
    target = Table(spark, f"{database(spark, CLEANSED)}.unified_raw_loan_data")
    return target.overwrite(wide.sortWithinPartitions("ingestion_timestamp")).read()


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_FAMILY = "translate(lower(split_part(file_key, '.', 1)), ' -/', '___')"
_LISTED = "size_bytes > 0 AND NOT regexp_matches('/' || file_key, '/[_.]')"
_LOADABLE = f"{_LISTED} AND suffix(file_key, '.csv')"

FILE_MANIFEST_SQL = f"SELECT file_key, size_bytes, modified_at FROM landing_files WHERE {_LISTED}"

RAW_TABLE_NAMES_SQL = f"SELECT file_key, {_FAMILY} AS table_name FROM landing_files"

HEADER_GROUPS_SQL = f"""
SELECT {_FAMILY} AS table_name, header_line, count(*) AS files, sum(size_bytes) AS bytes,
       min(modified_at) AS first_seen
FROM landing_files WHERE {_LOADABLE} GROUP BY 1, 2
"""

SCHEMA_DRIFT_REPORT_SQL = f"""
WITH f AS (SELECT {_FAMILY} AS table_name, file_key, header_line FROM landing_files WHERE {_LOADABLE}),
c AS (SELECT table_name, file_key, unnest(string_split(header_line, ',')) AS column_name,
             generate_subscripts(string_split(header_line, ','), 1) AS pos FROM f),
n AS (SELECT table_name, count(DISTINCT file_key) AS n FROM f GROUP BY 1)
SELECT c.table_name, column_name, count(DISTINCT file_key) AS files_with,
       max(n.n) - count(DISTINCT file_key) AS files_without, count(DISTINCT pos) AS positions
FROM c JOIN n USING (table_name) GROUP BY 1, 2
"""

RAW_DUPLICATE_ROWS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, source_file, sum(n) AS rows, sum(n - 1) AS extra_copies
        FROM (SELECT *, count(*) AS n FROM {t} GROUP BY ALL) GROUP BY source_file
        HAVING sum(n - 1) > 0""" for t in RAW_TABLES)

LATE_ROWS_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, r.source_file, count(*) AS rows, count(d) AS dated_rows,
               count(*) FILTER (WHERE date_diff('day', d, CAST(timezone('UTC', f.modified_at) AS DATE)) > 60) AS late_rows,
               min(d) AS oldest
        FROM (SELECT source_file, (CASE WHEN regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                                   THEN TRY_CAST(trim({c}) AS DATE) END) AS d FROM {t}) r
        LEFT JOIN landing_files f ON r.source_file = f.file_key GROUP BY r.source_file"""
    for t, c in [("payment_history", "payment_date"), ("delinquency_status", "last_reported_date")])

REDELIVERED_FILES_SQL = " UNION ALL ".join(
    f"""SELECT table_name, file_key, original_key, rows FROM (
          SELECT c.*, first_value(c.file_key) OVER (
                   PARTITION BY c.content ORDER BY f.modified_at NULLS LAST, c.file_key) AS original_key
          FROM (SELECT '{t}' AS table_name, source_file AS file_key, count(*) AS rows,
                       md5(array_to_string(list_sort(list(CAST(ROW(*COLUMNS(* EXCLUDE (source_file))) AS VARCHAR))), chr(1))) AS content
                FROM {t} GROUP BY source_file) c
          LEFT JOIN landing_files f ON c.file_key = f.file_key)
        WHERE file_key <> original_key""" for t in RAW_TABLES)

"""Incremental runs of the loan models.

Each model has its own rule for later runs, as a scheduled job would apply it:

* payments, delinquency and borrowers **replace** target rows by key with the new batch
  (delinquency only refreshes loans it already holds; borrowers key on borrower and loan);
* collateral **appends** rows above the target's largest loan key (a high-water mark), so
  late rows below the mark are never loaded;
* documents and loan master **append** rows of loans they do not hold yet.

Targets are named tables (:class:`~lendlake.operators.materialize.Table`). Runs over "the data as of time T" read only the rows of
files that landed before T (a semi join of each raw table with the landing listing).
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.casts import loan_key, parse_uuid, utc_date
from ..functions.naming import is_loadable
from ..operators import keys as key_ops
from ..operators.materialize import Table, given_partitions_only, staged
from ..session import fresh_database, session_time_zone
from ..sources.tables import RAW_TABLES, read_table, read_tables
from . import models

# The rule each model's later runs follow.
STRATEGIES = {
    "payment_history_cleansed": ("replace", ["loan_id"]),
    "borrowers_data_cleansed": ("replace", ["borrower_id", "loan_id"]),
    "delinquency_status_cleansed": ("refresh_existing", ["loan_id"]),
    "collateral_details_cleansed": ("above_high_water", ["loan_id"]),
    "loan_documents_cleansed": ("new_keys", ["loan_id"]),
    "loan_master_data_cleansed": ("new_keys", ["loan_id"]),
}

# The property of a target that names the raw rows it was last brought up to date with.
STATE = "lendlake.raw_state"

# Models in dependency order: loan master counts the collateral model's rows.
MODEL_ORDER = (
    "borrowers_data_cleansed",
    "collateral_details_cleansed",
    "delinquency_status_cleansed",
    "loan_documents_cleansed",
    "loan_master_data_cleansed",
    "payment_history_cleansed",
)


def split_time(landing: DataFrame) -> dt.datetime:
    """A default cut-off: halfway between the first and last landing of a loadable file."""
    files = landing.where(is_loadable("file_key", "size_bytes"))
    row = files.agg(
        F.timestamp_seconds(
            ((F.unix_seconds(F.min("modified_at")) + F.unix_seconds(F.max("modified_at"))) / 2).cast("bigint")
        ).alias("t")
    ).first()
    return row["t"]


def files_landed(landing: DataFrame, before: dt.datetime | None = None, on_or_after: dt.datetime | None = None) -> DataFrame:
    """``source_file`` names of the files that landed in the given window."""
    f = landing
    if before is not None:
        f = f.where(F.col("modified_at") < F.lit(before))
    if on_or_after is not None:
        f = f.where(F.col("modified_at") >= F.lit(on_or_after))
    return f.select(F.col("file_key").alias("source_file"))


def rows_from(raw: dict[str, DataFrame], files: DataFrame) -> dict[str, DataFrame]:
    """Each raw table limited to rows of the given files."""
    return {name: df.join(files, "source_file", "left_semi").select(*df.columns) for name, df in raw.items()}


def rows_landed_on_or_before(spark: SparkSession, raw: dict[str, DataFrame], landing: DataFrame, day: dt.date):
    """Each raw table limited to rows whose file landed on or before a UTC date."""
    tz = session_time_zone(spark)
    files = landing.where(utc_date("modified_at", tz) <= F.lit(day)).select(F.col("file_key").alias("source_file"))
    return rows_from(raw, files)


def landing_days(spark: SparkSession, landing: DataFrame, raw: dict[str, DataFrame]) -> list[dt.date]:
    """The distinct UTC dates on which files with rows landed, ascending (a short list)."""
    tz = session_time_zone(spark)
    used = None
    for df in raw.values():
        s = df.select("source_file")
        used = s if used is None else used.unionByName(s)
    with_rows = landing.join(used.distinct().withColumnRenamed("source_file", "file_key"), "file_key", "left_semi")
    days = with_rows.select(utc_date("modified_at", tz).alias("d")).distinct().orderBy("d").collect()
    return [r["d"] for r in days]


def model_target(spark: SparkSession, database: str, model: str) -> Table:
    """A model's target table; one whose rows are replaced by key is kept by loan."""
    replaces = STRATEGIES[model][0] in ("replace", "refresh_existing")
    return Table(spark, f"{database}.{model}", key="loan_id" if replaces else None)


def run_model(
    spark: SparkSession,
    target: Table,
    raw: dict[str, DataFrame],
    model: str,
    collateral_model: DataFrame | None = None,
    few_loans: bool = False,
    state: str | None = None,
) -> Table:
    """One scheduled run of a model: build it on the first run, else apply its rule. With
    ``few_loans`` in ``raw``, only their keys are looked up among the target's.

    ``state`` names what the raw tables hold. It is kept with the target, and a run that finds the
    same one there has nothing to change."""
    if not target.exists():
        target.overwrite(models.build(raw, model, collateral_model))
    elif state is None or target.property(STATE) != state:
        rule, keys = STRATEGIES[model]
        source = models.MODEL_SOURCES[model]
        batch = models.build({**raw, source: _taken(raw[source], target.read(), rule, few_loans)}, model, collateral_model)
        if rule in ("replace", "refresh_existing"):
            target.replace(batch, keys)
        else:
            target.append(batch)
    if state is not None:
        target.set_property(STATE, state)
    return target


def _taken(rows: DataFrame, current: DataFrame, rule: str, few_loans: bool) -> DataFrame:
    """The rows of a driving table that a rule takes into the target. All rows that a model makes of
    one carry its loan key, so the others are left out before the joins repeat them."""
    keyed = rows.withColumn("_key", loan_key("loan_id"))
    held = current.select(F.col("loan_id").alias("_key"))
    if rule == "replace":
        taken = keyed.where(F.col("_key").isNotNull())
    elif rule == "refresh_existing":
        taken = key_ops.existing_keys(keyed, held, "_key")
    elif rule == "above_high_water":
        taken = key_ops.above_high_water(keyed, held, "_key")
    elif rule == "new_keys":
        if few_loans:
            held = held.join(keyed.select("_key"), "_key", "left_semi")
        taken = key_ops.new_keys(keyed, held, "_key")
    else:
        raise ValueError(rule)
    return taken.select(*rows.columns)


def side_by_side(models_to_run) -> list[list[str]]:
    """The given models in lists that do not read each other's targets: loan master follows
    collateral, each other model is alone."""
    together = [m for m in ("collateral_details_cleansed", "loan_master_data_cleansed") if m in models_to_run]
    return [c for c in (together, *([m] for m in models_to_run if m not in together)) if c]


def _inputs(spark: SparkSession, root: str):
    return read_tables(spark, root, RAW_TABLES), read_table(spark, root, "landing_files")


def two_runs(spark: SparkSession, root: str, model: str, T: dt.datetime | None = None) -> DataFrame:
    """A model's target after a first run over the files landed before ``T`` and a second,
    incremental run over all files."""
    raw, landing = _inputs(spark, root)
    before = rows_from(raw, files_landed(landing, before=T or split_time(landing)))
    first = ["collateral_details_cleansed"] if model == "loan_master_data_cleansed" else []
    return run_twice(spark, fresh_database(spark, "two_runs"), before, raw, [*first, model])[model].read()


def run_twice(spark: SparkSession, work: str, before: dict[str, DataFrame], raw: dict[str, DataFrame],
              names: list[str]) -> dict[str, Table]:
    """Targets of the named models after a first run over ``before`` and a second one over ``raw``.
    Loan master has to follow collateral, whose target it counts."""
    targets = {m: model_target(spark, work, m) for m in names}
    for rows in (before, raw):
        for m in names:
            held = targets["collateral_details_cleansed"].read() if m == "loan_master_data_cleansed" else None
            run_model(spark, targets[m], rows, m, held)
    return targets


def payments_incremental(spark: SparkSession, root: str, T: dt.datetime | None = None) -> DataFrame:
    """Payments target after a second run that replaces each loan's rows with the batch."""
    return two_runs(spark, root, "payment_history_cleansed", T)


def borrowers_incremental(spark: SparkSession, root: str, T: dt.datetime | None = None) -> DataFrame:
    """Borrowers target after a second run replacing rows by (borrower_id, loan_id)."""
    return two_runs(spark, root, "borrowers_data_cleansed", T)


def collateral_incremental(spark: SparkSession, root: str, T: dt.datetime | None = None) -> DataFrame:
    """Collateral target after a second run appending rows above the high-water mark."""
    return two_runs(spark, root, "collateral_details_cleansed", T)


def delinquency_incremental(spark: SparkSession, root: str, T: dt.datetime | None = None) -> DataFrame:
    """Delinquency target after a second run refreshing only loans it already holds."""
    return two_runs(spark, root, "delinquency_status_cleansed", T)


def documents_incremental(spark: SparkSession, root: str, T: dt.datetime | None = None) -> DataFrame:
    """Documents target after a second run appending rows of loans not yet held."""
    return two_runs(spark, root, "loan_documents_cleansed", T)


def loan_master_incremental(spark: SparkSession, root: str, T: dt.datetime | None = None) -> DataFrame:
    """Loan master target after a second run (collateral first) appending new loans."""
    return two_runs(spark, root, "loan_master_data_cleansed", T)


# ---------------------------------------------------------------------------
# Key filters between the rows landed before T (the target) and after it (the batch).


def _split_keys(spark: SparkSession, root: str, table: str, T: dt.datetime | None):
    df = read_table(spark, root, table)
    landing = read_table(spark, root, "landing_files")
    T = T or split_time(landing)
    typed = df.select(loan_key("loan_id").alias("loan_id"), "source_file")
    return _split(typed, landing, T)


def _split(df: DataFrame, landing: DataFrame, T: dt.datetime):
    """Rows of files landed before T, and the other rows, in the input's column order."""
    early = files_landed(landing, before=T)
    target = df.join(early, "source_file", "left_semi").select(*df.columns)
    batch = df.join(early, "source_file", "left_anti").select(*df.columns)
    return target, batch


def new_keys(spark: SparkSession, root: str, T: dt.datetime | None = None) -> DataFrame:
    """Loan master rows landed at or after T whose loan the earlier rows lack."""
    target, batch = _split_keys(spark, root, "loan_master_data", T)
    return key_ops.new_keys(batch, target)


def existing_keys(spark: SparkSession, root: str, T: dt.datetime | None = None) -> DataFrame:
    """Loan master rows landed at or after T whose loan the earlier rows already have."""
    target, batch = _split_keys(spark, root, "loan_master_data", T)
    return key_ops.existing_keys(batch, target)


def above_high_water(spark: SparkSession, root: str, T: dt.datetime | None = None) -> DataFrame:
    """Collateral rows landed at or after T whose loan key is above the earlier maximum."""
    target, batch = _split_keys(spark, root, "collateral_details", T)
    return key_ops.above_high_water(batch, target)


def high_water_missed_rows(spark: SparkSession, root: str, T: dt.datetime | None = None) -> DataFrame:
    """Collateral rows landed at or after T that the high-water rule never loads."""
    df = read_table(spark, root, "collateral_details")
    landing = read_table(spark, root, "landing_files")
    T = T or split_time(landing)
    typed = df.select(loan_key("loan_id").alias("loan_id"), "vin_or_property_id", "source_file")
    target, batch = _split(typed, landing, T)
    return key_ops.at_or_below_high_water(batch, target)


def replace_by_key(spark: SparkSession, root: str, T: dt.datetime | None = None) -> DataFrame:
    """Raw payments landed before T merged with the later rows by their loan_id text."""
    df = read_table(spark, root, "payment_history").select(
        "loan_id", "payment_date", "payment_amount", "source_file")
    landing = read_table(spark, root, "landing_files")
    T = T or split_time(landing)
    early, batch = _split(df, landing, T)
    target = Table(spark, f"{fresh_database(spark, 'merged')}.payment_history", key="loan_id")
    target.overwrite(early)
    target.replace(batch, ["loan_id"])
    return target.read()


# ---------------------------------------------------------------------------
# Replays over landing days and drift from a rebuild.


def rows_by_run(spark: SparkSession, raw: dict[str, DataFrame], landing: DataFrame, model: str,
                first_day: dt.date) -> dict[str, DataFrame]:
    """The raw rows that daily runs of a model can use, each with the day of its ``run``.

    An appending model takes a loan's rows on the day its driving table first names the loan, or
    never. A replacing one makes other rows of a loan only on days on which rows of that loan landed.
    So those days' runs need the loan's rows landed by then, and no other run needs any. Rows without
    a loan key are taken by the first run alone.
    """
    tz = session_time_zone(spark)
    landed = landing.groupBy(F.col("file_key").alias("source_file")).agg(F.min(utc_date("modified_at", tz)).alias("landed"))
    source = models.MODEL_SOURCES[model]
    tables = {source, "co_borrowers_data"} if model == "borrowers_data_cleansed" else {source, *(models.TAGS[tag] for tag in models.NEEDS[model])}
    dated = {t: raw[t].join(landed.where("landed is not null"), "source_file").withColumn("k", loan_key("loan_id")) for t in tables}
    keyless = dated[source].where(F.col("k").isNull() & (F.col("landed") == F.lit(first_day))).select(*raw[source].columns, F.col("landed").alias("run"))
    if model == "borrowers_data_cleansed":
        return _borrowers_by_run(raw, dated[source], dated["co_borrowers_data"], keyless)
    if STRATEGIES[model][0] in ("replace", "refresh_existing"):
        runs = reduce(DataFrame.unionByName, [df.select("k", F.col("landed").alias("run")) for df in dated.values()]).where("k is not null").distinct()
    else:
        runs = dated[source].where("k is not null").groupBy("k").agg(F.min("landed").alias("run"))
    runs = staged(runs, "runs")
    found = {}
    for t, df in dated.items():
        columns = raw[t].columns if t == source else ["loan_id"]
        rows = df.join(runs, "k").where("landed <= run").select(*columns, "run")
        found[t] = _dealt(rows.unionByName(keyless) if t == source else rows)
    return found


def _dealt(rows: DataFrame) -> DataFrame:
    return staged(rows.hint("rebalance", "run"), "rows-by-run", by="run")


def _borrowers_by_run(raw: dict[str, DataFrame], borrowers: DataFrame, co_borrowers: DataFrame, keyless: DataFrame) -> dict[str, DataFrame]:
    """:func:`rows_by_run` of the borrowers model, which replaces by borrower and loan: a pair's rows
    change on days on which the pair or a co-borrower that it names landed."""
    pair = ["k", "b"]
    # An id that does not parse is a key like any other, so it gets a value that no id has.
    named = borrowers.where("k is not null").withColumns({"b": F.coalesce(parse_uuid("borrower_id"), F.lit("")), "c": parse_uuid("co_borrower_id")})
    co = co_borrowers.withColumn("c", parse_uuid("co_borrower_id")).where("c is not null")
    runs = named.select(*pair, F.col("landed").alias("run")).union(
        named.select(*pair, "c").join(co.select("c", F.col("landed").alias("run")).distinct(), "c").select(*pair, "run")).distinct()
    source = raw["borrowers_data"].columns
    rows = _dealt(named.join(runs, pair).where("landed <= run").select(*source, "run").unionByName(keyless))
    wanted = rows.select(parse_uuid("co_borrower_id").alias("c"), "run").distinct()
    return {"borrowers_data": rows, "co_borrowers_data": _dealt(
        co.join(wanted, "c").where("landed <= run").select(*raw["co_borrowers_data"].columns, "run"))}


def replay(spark: SparkSession, root: str, models_to_run=MODEL_ORDER) -> dict[str, Table]:
    """Run the given models once per landing day, in order, over the files landed by then.

    Models that do not read each other's targets go through the days side by side, as most of a
    daily run's time is spent on starting its small jobs.
    """
    raw, landing = _inputs(spark, root)
    work = fresh_database(spark, "replay")
    targets = {m: model_target(spark, work, m) for m in models_to_run}
    days = landing_days(spark, landing, raw)
    collateral, master = "collateral_details_cleansed", "loan_master_data_cleansed"
    chains = side_by_side(models_to_run)

    def run_days(chain: list[str]) -> None:
        dealt = {m: rows_by_run(spark, raw, landing, m, days[0]) for m in chain}
        for day in days:
            for m in chain:
                held = targets[collateral].read() if m == master and collateral in targets else None
                rows = {t: df.where(F.col("run") == F.lit(day)).drop("run") for t, df in dealt[m].items()}
                run_model(spark, targets[m], rows, m, held, few_loans=True)

    if days:
        # Set once around all runs, as the setting belongs to the session that they share.
        with given_partitions_only(spark), ThreadPoolExecutor(len(chains)) as pool:
            list(pool.map(run_days, chains))
    return targets


def documents_replay(spark: SparkSession, root: str) -> DataFrame:
    """The documents target after one incremental run per landing day."""
    return replay(spark, root, ("loan_documents_cleansed",))["loan_documents_cleansed"].read()


def incremental_replay_all(spark: SparkSession, root: str) -> DataFrame:
    """All six models replayed day by day; one row per model with its final row count and
    how far it drifted from a rebuild over the final data."""
    raw, landing = _inputs(spark, root)
    days = len(landing_days(spark, landing, raw))
    targets = replay(spark, root)
    parts = []
    for m, target in targets.items():
        final = target.read()
        drift = key_ops.bag_difference(final, models.build(raw, m))
        parts.append(drift.select(
            F.lit(QUERY_NAMES[m]).alias("model"), F.lit(days).alias("landing_days"),
            F.lit(final.count()).cast("bigint").alias("rows"), "missing_rows", "extra_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


QUERY_NAMES = {
    "borrowers_data_cleansed": "borrowers_cleansed",
    "collateral_details_cleansed": "collateral_cleansed",
    "delinquency_status_cleansed": "delinquency_cleansed",
    "loan_documents_cleansed": "documents_cleansed",
    "loan_master_data_cleansed": "loan_master_cleansed",
    "payment_history_cleansed": "payments_cleansed",
}


def incremental_vs_rebuild(spark: SparkSession, root: str, T: dt.datetime | None = None) -> DataFrame:
    """Per model: rows a full rebuild has that the incremental target lacks, and the reverse."""
    raw, landing = _inputs(spark, root)
    before = rows_from(raw, files_landed(landing, before=T or split_time(landing)))
    work, chains = fresh_database(spark, "two_runs"), side_by_side(MODEL_ORDER)
    # Set once around all runs, as the setting belongs to the session that they share.
    with given_partitions_only(spark), ThreadPoolExecutor(len(chains)) as pool:
        targets = {m: t for found in pool.map(lambda names: run_twice(spark, work, before, raw, names), chains) for m, t in found.items()}
    # The rebuilt side is compared with counted rows: equal rows need not be written out to be counted.
    return reduce(DataFrame.unionByName, [
        key_ops.bag_difference(targets[m].read(), models.build_counted(raw, m), "_n").select(
            F.lit(QUERY_NAMES[m]).alias("model"), "missing_rows", "extra_rows")
        for m in MODEL_ORDER])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB). The default cut-off is computed the same way as split_time.

_T = """(SELECT to_timestamp(CAST(trunc((floor(epoch(min(modified_at))) + floor(epoch(max(modified_at)))) / 2) AS BIGINT))
        FROM landing_files WHERE size_bytes > 0 AND suffix(file_key, '.csv')
        AND NOT regexp_matches('/' || file_key, '/[_.]'))"""


def _before(table: str) -> str:
    return (f"(SELECT * FROM {table} WHERE source_file IN "
            f"(SELECT file_key FROM landing_files WHERE modified_at < {_T}))")


def _after(table: str) -> str:
    return (f"(SELECT * FROM {table} WHERE source_file NOT IN "
            f"(SELECT file_key FROM landing_files WHERE modified_at < {_T}))")


PAYMENTS_INCREMENTAL_SQL = models.payments_sql()

BORROWERS_INCREMENTAL_SQL = f"""
SELECT * FROM ({models.borrowers_sql()}) WHERE loan_id IS NOT NULL
UNION ALL SELECT * FROM ({models.borrowers_sql(_before)}) WHERE loan_id IS NULL
"""

_COLLATERAL_RUN1 = models.collateral_sql(_before)
COLLATERAL_INCREMENTAL_SQL = f"""
WITH run1 AS ({_COLLATERAL_RUN1}), h AS (SELECT max(loan_id) AS h FROM run1)
SELECT * FROM run1
UNION ALL
SELECT a.* FROM ({models.collateral_sql()}) a, h
WHERE a.loan_id IS NOT NULL AND (h.h IS NULL OR a.loan_id > h.h)
"""

DELINQUENCY_INCREMENTAL_SQL = f"""
SELECT * FROM ({models.delinquency_sql()})
WHERE loan_id IN (SELECT loan_id FROM ({models.delinquency_sql(_before)}) WHERE loan_id IS NOT NULL)
"""

DOCUMENTS_INCREMENTAL_SQL = f"""
WITH run1 AS ({models.documents_sql(_before)})
SELECT * FROM run1
UNION ALL
SELECT * FROM ({models.documents_sql()})
WHERE loan_id IS NOT NULL AND loan_id NOT IN (SELECT loan_id FROM run1 WHERE loan_id IS NOT NULL)
"""

LOAN_MASTER_INCREMENTAL_SQL = f"""
WITH run1 AS ({models.loan_master_sql(_before)})
SELECT * FROM run1
UNION ALL
SELECT * FROM ({models.loan_master_sql(collateral_relation=COLLATERAL_INCREMENTAL_SQL)})
WHERE loan_id IS NOT NULL AND loan_id NOT IN (SELECT loan_id FROM run1 WHERE loan_id IS NOT NULL)
"""

_K = "(CASE WHEN regexp_full_match(trim(loan_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(loan_id) AS INTEGER) END)"

NEW_KEYS_SQL = f"""
SELECT {_K} AS loan_id, source_file FROM {_after('loan_master_data')} x
WHERE {_K} IS NOT NULL
  AND {_K} NOT IN (SELECT {_K} FROM {_before('loan_master_data')} y WHERE {_K} IS NOT NULL)
"""

EXISTING_KEYS_SQL = f"""
SELECT {_K} AS loan_id, source_file FROM {_after('loan_master_data')} x
WHERE {_K} IN (SELECT {_K} FROM {_before('loan_master_data')} y WHERE {_K} IS NOT NULL)
"""

ABOVE_HIGH_WATER_SQL = f"""
WITH h AS (SELECT max({_K}) AS h FROM {_before('collateral_details')} y)
SELECT {_K} AS loan_id, source_file FROM {_after('collateral_details')} x, h
WHERE {_K} IS NOT NULL AND (h.h IS NULL OR {_K} > h.h)
"""

HIGH_WATER_MISSED_ROWS_SQL = f"""
WITH h AS (SELECT max({_K}) AS h FROM {_before('collateral_details')} y)
SELECT {_K} AS loan_id, vin_or_property_id, source_file FROM {_after('collateral_details')} x, h
WHERE {_K} IS NOT NULL AND {_K} <= h.h
"""

REPLACE_BY_KEY_SQL = f"""
SELECT loan_id, payment_date, payment_amount, source_file FROM {_before('payment_history')} t
WHERE NOT EXISTS (SELECT 1 FROM {_after('payment_history')} b WHERE b.loan_id IS NOT DISTINCT FROM t.loan_id)
UNION ALL
SELECT loan_id, payment_date, payment_amount, source_file FROM {_after('payment_history')} b
"""

_INC_VS_FULL = [
    ("borrowers_cleansed", BORROWERS_INCREMENTAL_SQL, models.borrowers_sql()),
    ("collateral_cleansed", COLLATERAL_INCREMENTAL_SQL, models.collateral_sql()),
    ("delinquency_cleansed", DELINQUENCY_INCREMENTAL_SQL, models.delinquency_sql()),
    ("documents_cleansed", DOCUMENTS_INCREMENTAL_SQL, models.documents_sql()),
    ("loan_master_cleansed", LOAN_MASTER_INCREMENTAL_SQL, models.loan_master_sql()),
    ("payments_cleansed", PAYMENTS_INCREMENTAL_SQL, models.payments_sql()),
]

INCREMENTAL_VS_REBUILD_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS model,
               (SELECT count(*) FROM (({full}) EXCEPT ALL ({inc}))) AS missing_rows,
               (SELECT count(*) FROM (({inc}) EXCEPT ALL ({full}))) AS extra_rows"""
    for name, inc, full in _INC_VS_FULL)

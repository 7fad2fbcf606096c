"""Landing lender CSV files as all-text raw tables.

A bucket (any folder URI Spark can read) holds CSV objects named
``<family>.<batch>.csv``. A load lists the objects, keeps the loadable ones, groups them by
family and exact header, reads every group with one all-text schema by column name, and adds
the records to the family's raw table together with ``source_file``. The load log records
each file with its record count. The number of Spark jobs depends on the families, not on the
files.

Each load is a partition of the raw table, and a file counts as loaded only once its log entry
exists. Readers see only logged loads, so a load that stops between writing rows and logging
them leaves nothing visible, and a resumed load (``skip_loaded=True``) reads the file again
without duplicating it.
"""

from __future__ import annotations

import csv
import re
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.naming import family_name, is_loadable
from ..operators.materialize import Table, quoted, staged
from ..session import fresh_dir
from . import fs
from .tables import RAW_TABLES

LOG_TABLE = "_load_log"
DAMAGED_TABLE = "_damaged_files"
LOAD_ID = "_load_id"
LOG_SCHEMA = f"table_name string, file_key string, rows bigint, {LOAD_ID} string"
DAMAGED_SCHEMA = f"table_name string, file_key string, reason string, {LOAD_ID} string"
FAULT = "_fault"

# Reader settings for lender CSV: header line and doubled quotes inside quoted fields.
CSV_OPTIONS = {"header": "true", "escape": '"'}


def qualified(spark: SparkSession, root: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    f = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(f.makeQualified(p).toString()).rstrip("/")


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """``(file_key, size_bytes, modified_at, path)`` of the objects under ``root``.

    The listing is distributed and reads no file contents. Spark's file listing already
    leaves out hidden names and zero-byte files.
    """
    base = qualified(spark, root)
    listed = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
        .select("path", F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"))
    )
    return listed.select(
        F.substring(F.col("path"), len(base) + 2, 1 << 30).alias("file_key"), "size_bytes", "modified_at", "path")


def decoded_path(c: str = "_metadata.file_path"):
    """A reader's file path with its URI escapes undone ('+' is kept as '+'). Every record needs it, so
    the common escape, of a space, is undone first, and only paths with others are decoded."""
    path = F.replace(F.col(c), F.lit("%20"), F.lit(" "))
    return F.when(F.contains(path, F.lit("%")), F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))).otherwise(path)


def check_header(header: str | None, key: str) -> list[str]:
    """The column names of a header line; blank or repeated names are rejected."""
    if header is None:
        raise ValueError(f"{key}: no header line")
    names = next(csv.reader([header]), [])
    blank = [i + 1 for i, n in enumerate(names) if n.strip() == ""]
    if blank:
        raise ValueError(f"{key}: blank column name at position(s) {blank}")
    seen, dup = set(), set()
    for n in names:
        (dup if n in seen else seen).add(n)
    if dup:
        raise ValueError(f"{key}: repeated column name(s) {sorted(dup)}")
    return names


def literal_path(key: str) -> str:
    """A key with the characters escaped that Spark would read as a file pattern."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", key)


def read_group(spark: SparkSession, root: str, keys: list[str], names: list[str], multi_line: bool = True,
               strict: bool = False) -> DataFrame:
    """Records of files that share one header, as text by column name, with ``source_file``.

    An empty field is ''. Where a record has another number of fields than the header, reading
    fails if ``strict``; else ``_fault`` is that record's text, and NULL for others."""
    found = [] if strict else [FAULT]
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names + found])
    base = qualified(spark, root)
    reader = spark.read.options(**CSV_OPTIONS, columnNameOfCorruptRecord=FAULT, multiLine=multi_line,
                                mode="FAILFAST" if strict else "PERMISSIVE").schema(schema)
    df = reader.csv([f"{root.rstrip('/')}/{literal_path(k)}" for k in keys])
    return df.select(
        *[F.coalesce(F.col(f"`{n}`"), F.lit("")).alias(n) for n in names],
        F.substring(decoded_path(), len(base) + 2, 1 << 30).alias("source_file"), *found)


def survey(spark: SparkSession, root: str, objects: DataFrame) -> list:
    """How to read each of the given objects: rows of ``file_key``, ``family``, ``path``, ``header``
    (equal for files with the same first line) and ``broken``, whether a line break may stand
    inside quotes, so that only those files must be read in one piece.

    One pass over the lines, in which a file comes to two numbers. A first line is known by its
    place in the file's first block, packed with a hash of its text.
    """
    rows = objects.select("file_key", "path", "family").collect()
    if not rows:
        return []
    base = qualified(spark, root)
    lines = spark.read.text([f"{root.rstrip('/')}/{literal_path(r['file_key'])}" for r in rows]).select(
        "value", F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("line"))
    first = F.shiftleft("line", 30).bitwiseOR(F.xxhash64("value").bitwiseAND(F.lit((1 << 30) - 1)))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    found = lines.groupBy("file").agg(
        F.min(F.when(F.col("start") == 0, first)).bitwiseAND(F.lit((1 << 30) - 1)).alias("header"), F.max(quotes % 2 == 1).alias("broken")).withColumn(
        "file_key", F.substring(decoded_path("file"), len(base) + 2, 1 << 30))
    known = {r["file_key"]: r for r in found.collect()}
    return [{**r.asDict(), "header": known[r["file_key"]]["header"], "broken": known[r["file_key"]]["broken"]}
            for r in rows if r["file_key"] in known]


def plan_groups(spark: SparkSession, surveyed: list) -> tuple[dict[str, list], list]:
    """``{family: [(column names, broken, file keys), ...]}`` and ``(family, file key, reason)`` of
    files whose name or header cannot be used. One header line is read per group of equal ones."""
    groups: dict[tuple, list] = {}
    for f in surveyed:
        groups.setdefault((f["family"], f["header"], f["broken"]), []).append(f)
    plan: dict[str, list] = {}
    bad = []
    for (family, _, broken), files in groups.items():
        keys = [f["file_key"] for f in files]
        try:
            if not re.fullmatch("[a-z0-9_]+", family):
                raise ValueError(f"{family} cannot name a table")
            plan.setdefault(family, []).append((check_header(fs.first_line(spark, files[0]["path"]), keys[0]), broken, keys))
        except ValueError as e:
            bad += [(family, k, str(e)) for k in keys]
    return plan, bad


def scan(spark: SparkSession, root: str, keys: list[str] | None = None) -> DataFrame:
    """All loadable CSV records under ``root`` (or the given keys), by header name, with
    ``source_file``. An empty field is ''; a column a file's header lacks is NULL. Reading fails
    on a record with another number of fields than its header; without files there are no rows."""
    objs = loadable_objects(spark, root)
    if keys is not None:
        objs = objs.where(F.col("file_key").isin(list(keys)))
    plan, bad = plan_groups(spark, survey(spark, root, objs))
    if bad:
        raise ValueError(bad[0][2])
    frames = [read_group(spark, root, ks, names, broken, strict=True) for family in plan.values() for names, broken, ks in family]
    none = spark.createDataFrame([], "source_file string")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames or [none])


def loadable_objects(spark: SparkSession, root: str) -> DataFrame:
    """Listed ``*.csv`` objects with the family (raw table) each loads into."""
    return list_objects(spark, root).where(is_loadable("file_key", "size_bytes")).withColumn(
        "family", family_name("file_key"))


def load_log(spark: SparkSession, database: str) -> DataFrame:
    """Every logged file: ``table_name, file_key, rows`` (plus the load id)."""
    log = Table(spark, f"{database}.{LOG_TABLE}")
    return log.read() if log.exists() else spark.createDataFrame([], LOG_SCHEMA)


def loaded_state(spark: SparkSession, database: str) -> str:
    """A name for what the raw tables hold: equal as long as the load log has the same entries."""
    log = load_log(spark, database)
    found = log.agg(F.count("*").alias("n"), F.sum(F.xxhash64(*log.columns).cast("decimal(38,0)")).alias("h")).first()
    return f"{found['n']}:{found['h'] or 0}"


def quarantined(spark: SparkSession, database: str) -> DataFrame:
    """Every damaged file met so far: ``table_name, file_key, reason`` (plus the load id). A file
    delivered again intact has entries both here and in the load log."""
    table = Table(spark, f"{database}.{DAMAGED_TABLE}")
    return table.read() if table.exists() else spark.createDataFrame([], DAMAGED_SCHEMA)


def read_raw(spark: SparkSession, database: str, family: str) -> DataFrame:
    """A family's raw table: rows of logged loads only, every value text ('' when absent)."""
    table = Table(spark, f"{database}.{family}")
    if not table.exists():
        raise FileNotFoundError(f"no raw table {family} in {database}")
    committed = load_log(spark, database).where(F.col("table_name") == family).select(LOAD_ID).distinct()
    rows = table.read().join(committed, LOAD_ID, "left_semi")
    cols = [c for c in rows.columns if c not in (LOAD_ID, "source_file")]
    return rows.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in cols], "source_file")


def add_load(spark: SparkSession, database: str, family: str, names: list[str], load_id: str, folder: str) -> None:
    """Make written records a partition of the family's raw table, where they are. The table is
    made, or gets further columns, as its files need them."""
    table = quoted(f"{database}.{family}")
    if not spark.catalog.tableExists(table):
        columns = ", ".join(f"`{n}` STRING" for n in [*names, "source_file", LOAD_ID])
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY (`{LOAD_ID}`)")
    held = spark.table(table).columns
    if added := [n for n in names if n not in held]:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(f'`{n}` STRING' for n in added)})")
    spark.sql(f"ALTER TABLE {table} ADD PARTITION (`{LOAD_ID}` = '{load_id}') LOCATION '{folder}'")


def _reason(names: Column) -> Column:
    """Why a file is damaged: how many fields one of its faulty records has (quoted ones may
    hold commas), out of how many. The record itself may hold personal data and stays out."""
    fields = F.size(F.split(F.regexp_replace(F.col(FAULT), '"[^"]*+"', ""), ",", -1))
    return F.when(F.col(FAULT).isNotNull(), F.format_string("a record has %d fields, the header %d", fields, names))


def load_folder(
    spark: SparkSession,
    root: str,
    database: str,
    skip_loaded: bool = False,
    only: DataFrame | None = None,
    objects: DataFrame | None = None,
) -> DataFrame:
    """Load every loadable CSV object under ``root`` into one raw table per family of ``database``.

    ``skip_loaded`` leaves out files already in the load log, so a stopped load can be
    resumed and a repeated run changes nothing. ``only`` limits the run to the objects
    whose ``file_key`` it lists; ``objects`` replaces the listing with given objects
    (``file_key, path, size_bytes``), as a stream of arriving files provides them.

    A file with a record that has more or fewer fields than its header is damaged. None of its
    rows reach the raw table; :func:`quarantined` names it with the reason, and as it is not
    logged, a later run loads it once it is whole. Returns the log entries of this run.
    """
    if objects is None:
        objs = loadable_objects(spark, root)
    else:
        objs = objects.where(is_loadable("file_key", "size_bytes")).withColumn("family", family_name("file_key"))
    if only is not None:
        objs = objs.join(only.select("file_key"), "file_key", "left_semi")
    if skip_loaded:
        objs = objs.join(load_log(spark, database).select("file_key"), "file_key", "left_anti")
    load_id = uuid.uuid4().hex
    plan, bad = plan_groups(spark, survey(spark, root, objs))
    log, damaged = Table(spark, f"{database}.{LOG_TABLE}"), Table(spark, f"{database}.{DAMAGED_TABLE}")
    if bad:
        damaged.append(spark.createDataFrame([(*b, load_id) for b in bad], DAMAGED_SCHEMA))
    writing = Lock()  # of the tables that all families share

    def load_family(family: str, groups: list) -> None:
        frames = [read_group(spark, root, keys, names, broken).withColumn(FAULT, _reason(F.lit(len(names)))) for names, broken, keys in groups]
        rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
        names = [c for c in rows.columns if c not in ("source_file", FAULT)]
        folder = fresh_dir(spark, "landed")
        rows.write.parquet(folder)
        written = spark.read.schema(rows.schema).parquet(folder)
        files = spark.createDataFrame([(k,) for _, _, keys in groups for k in keys], "file_key string").join(
            written.groupBy(F.col("source_file").alias("file_key")).agg(F.count("*").alias("rows"), F.min(FAULT).alias("reason")), "file_key", "left")
        files = staged(files.select(F.lit(family).alias("table_name"), "file_key", F.coalesce("rows", F.lit(0)).alias("rows"), "reason",
                                    F.lit(load_id).alias(LOAD_ID)), "loaded-files")
        faulty = files.where("reason is not null")
        if faulty.count():
            with writing:
                damaged.append(faulty.select("table_name", "file_key", "reason", LOAD_ID))
            folder = fresh_dir(spark, "landed")
            written.join(faulty.select(F.col("file_key").alias("source_file")), "source_file", "left_anti").write.parquet(folder)
        add_load(spark, database, family, names, load_id, folder)
        # Logged family by family, so a later failure does not make a resumed load read these again.
        with writing:
            log.append(files.where("reason is null").drop("reason"))

    if plan:
        # Side by side, so that the last large file of one family does not hold up the others.
        with ThreadPoolExecutor(len(RAW_TABLES)) as pool:
            list(pool.map(load_family, *zip(*sorted(plan.items()))))
    return load_log(spark, database).where(F.col(LOAD_ID) == load_id).drop(LOAD_ID)


def unify(frames: dict[str, DataFrame], loaded_at=None) -> DataFrame:
    """One wide all-text table of every record of every family: the sorted union of all
    column names (code-point order) aligned by name, '' where a family lacks a column,
    then ``ingestion_timestamp``, one value per run."""
    texts = []
    for df in frames.values():
        texts.append(df.drop("source_file"))
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), texts)
    cols = sorted(merged.columns)
    ts = F.lit(loaded_at).cast("timestamp") if loaded_at is not None else F.current_timestamp()
    return merged.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in cols],
                         ts.alias("ingestion_timestamp"))

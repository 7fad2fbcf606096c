"""Field mappings: storing them, checking them and conforming raw tables through them.

A field mapping says that a raw source column fills a target column. Mappings are global
(not tied to a table), may repeat and may conflict. Before a raw table is conformed to a
typed target, the mappings are resolved into a plan: for each target column, the single
raw column that fills it. Mapping and definition tables are small and fixed, so a plan is
collected to the driver to build one ``select`` over the raw table; the raw rows
themselves are cast by executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ..functions.casts import INT_PATTERN, cast_text, parse_uuid, trimmed
from .materialize import Table

MAPPING_SCHEMA = "id string, source_column string, target_column string"
PAIRS_JSON_SCHEMA = T.ArrayType(T.StructType([T.StructField("source", T.StringType()),
                                              T.StructField("target", T.StringType())]))


def append_mappings(store: Table, pairs: DataFrame) -> Table:
    """Store submitted ``(source_column, target_column)`` pairs as they are, each under a
    new random id; the store is created by its first write."""
    rows = pairs.select(F.expr("uuid()").alias("id"), "source_column", "target_column")
    return store.append(rows)


def read_mappings(mappings: DataFrame) -> DataFrame:
    """Every stored pair as ``source, target``, repeats included."""
    return mappings.select(F.col("source_column").alias("source"), F.col("target_column").alias("target"))


def schema_mapping(raw_table: str, internal_table: str, pairs: DataFrame) -> DataFrame:
    """One schema-mapping row: the raw table, its target and its pairs as JSON text."""
    agg = pairs.agg(F.collect_list(F.struct(F.col("source_column").alias("source"),
                                            F.col("target_column").alias("target"))).alias("p"))
    return agg.select(F.lit(raw_table).alias("raw_table"), F.lit(internal_table).alias("internal_table"),
                      F.to_json("p", {"ignoreNullFields": "false"}).alias("mappings"))


def with_pair_count(schema_mappings: DataFrame) -> DataFrame:
    return schema_mappings.withColumn("pair_count", F.size(F.from_json("mappings", PAIRS_JSON_SCHEMA)))


def _missing(c: str):
    return F.col(c).isNull() | (F.trim(F.col(c)) == F.lit(""))


def mapping_issues(mappings: DataFrame) -> DataFrame:
    """Stored mappings that cannot be used as they are, with the first issue that applies:
    a missing source, a missing target, an exact repeat of a row with a smaller id, or a
    source also mapped (by a usable row) to a different target text."""
    usable = ~_missing("source_column") & ~_missing("target_column")
    same_pair = Window.partitionBy("source_column", "target_column")
    same_source = Window.partitionBy("source_column")
    marked = mappings.select(
        "id", "source_column", "target_column",
        F.min("id").over(same_pair).alias("_first_id"),
        F.collect_set(F.when(usable, F.col("target_column"))).over(same_source).alias("_targets"),
    )
    issue = (
        F.when(_missing("source_column"), "missing_source")
        .when(_missing("target_column"), "missing_target")
        .when(F.col("_first_id") < F.col("id"), "repeat")
        .when(F.size("_targets") > 1, "conflict")
    )
    return marked.select("id", "source_column", "target_column", issue.alias("issue")).where(F.col("issue").isNotNull())


def target_definitions(definitions: DataFrame) -> DataFrame:
    """Distinct ``(table_name, position, column_name, column_type)`` rows of the typed
    target definitions."""
    return definitions.select("table_name", "position", "column_name", "column_type").distinct()


def column_listing(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """``(raw_table, column)`` for every column of the given raw tables (from their schemas)."""
    rows = [(t, c) for t, df in tables.items() for c in df.columns]
    return spark.createDataFrame(rows, "raw_table string, column string")


def mapping_plan(spark: SparkSession, mappings: DataFrame, definitions: DataFrame,
                 tables: dict[str, DataFrame], pairs: dict[str, str]) -> DataFrame:
    """For each raw table -> target pair and target column, the raw column that fills it.

    ``via`` is 'mapping' (a distinct stored pair whose source the raw table has),
    'same_name', 'none', or 'ambiguous' when two present sources map to the column.
    """
    cols = column_listing(spark, tables)
    pair_df = spark.createDataFrame(list(pairs.items()), "raw_table string, target_table string")
    targets = pair_df.join(target_definitions(definitions).withColumnRenamed("table_name", "target_table"),
                           "target_table")
    distinct_pairs = mappings.select("source_column", "target_column").distinct()
    present = distinct_pairs.join(cols, distinct_pairs["source_column"] == cols["column"]).select(
        "raw_table", "source_column", F.col("target_column").alias("column_name"))
    mapped = targets.join(present, ["raw_table", "column_name"], "left").groupBy(
        "raw_table", "target_table", "position", "column_name").agg(
        F.count_distinct("source_column").alias("sources"), F.min("source_column").alias("mapped"))
    same = cols.select("raw_table", F.col("column").alias("column_name"), F.lit(True).alias("same"))
    planned = mapped.join(same, ["raw_table", "column_name"], "left")
    via = (F.when(F.col("sources") > 1, "ambiguous").when(F.col("sources") == 1, "mapping")
           .when(F.col("same"), "same_name").otherwise("none"))
    source = (F.when(F.col("sources") == 1, F.col("mapped"))
              .when((F.col("sources") == 0) & F.col("same"), F.col("column_name")))
    return planned.select("raw_table", "target_table", "position", F.col("column_name").alias("target_column"),
                          source.alias("source_column"), via.alias("via"))


def _match_text(keys: list[str]) -> Column:
    """The key columns as one text to compare by; NULL where one of them is blank."""
    parts = []
    for k in keys:
        t = trimmed(F.col(f"`{k}`"))
        same = F.when(t.rlike(INT_PATTERN), F.regexp_replace(t, r"^[+]?0*(?=[0-9])", "")).otherwise(F.lower(t))
        parts += [F.when(t != "", same), F.lit("\n")]
    return F.concat(*parts)


def join_raw(first: DataFrame, *others: tuple[DataFrame, list[str]]) -> DataFrame:
    """One raw table from several, to conform to a target whose columns lie in more than one.

    Each of ``others`` comes with the columns it shares with ``first`` and is joined on. Whole
    numbers match by value ('007' and '7'), other keys whatever their case and outer spaces;
    blank keys match nothing. Rows of ``first`` without a match stay, those with several
    repeat. Of columns with the same name, the earliest table's is kept.
    """
    out = first
    for other, keys in others:
        # Blank keys, which may be most of them, are spread over many values that match nothing.
        blank = F.concat(F.lit("\n"), F.pmod(F.xxhash64(*(F.col(f"`{c}`") for c in first.columns)), F.lit(4096)).cast("string"))
        added = [F.col(f"`{c}`") for c in other.columns if c not in out.columns]
        right = other.select(_match_text(keys).alias("_match"), *added).where("_match is not null")
        out = out.withColumn("_match", F.coalesce(_match_text(keys), blank)).join(right, "_match", "left").drop("_match")
    return out


def conform_joined(spark: SparkSession, mappings: DataFrame, definitions: DataFrame, target: str,
                   tables: dict[str, DataFrame], key: str) -> DataFrame:
    """Fill a typed target from two raw tables, joined on the id ``key`` that both have.

    ``tables`` are in order of precedence: a target column comes from the first table that has a
    source for it. A column that none fills, or several sources of that table, rejects the
    run. Ids match as UUIDs, whatever their case; NULL and invalid ones match nothing. Every
    row of the first table stays, once per match.
    """
    planned: dict[str, dict] = {}
    for r in mapping_plan(spark, mappings, definitions, tables, dict.fromkeys(tables, target)).collect():
        planned.setdefault(r["target_column"], {})[r["raw_table"]] = r
    chosen = {c: next((by[t] for t in tables if by[t]["via"] != "none"), None) for c, by in planned.items()}
    problems = [f"{c}: {r['via'] if r else 'none'}" for c, r in chosen.items() if r is None or r["via"] == "ambiguous"]
    if problems:
        raise ValueError("mapping does not fill the target: " + ", ".join(sorted(problems)))
    types = {d["column_name"]: (d["position"], d["column_type"]) for d in target_definitions(definitions).where(F.col("table_name") == target).collect()}

    def filled(table: str) -> list[Column]:
        return [cast_text(F.col(f"`{r['source_column']}`"), types[c][1]).alias(c) for c, r in chosen.items() if r["raw_table"] == table]

    first, other = tables
    # Rows without an id are spread over many values that no id equals.
    spread = F.concat(F.lit("~"), F.pmod(F.xxhash64(*(F.col(f"`{c}`") for c in tables[first].columns)), F.lit(4096)).cast("string"))
    left = tables[first].select(F.coalesce(parse_uuid(key), spread).alias("_match"), *filled(first))
    right = tables[other].select(parse_uuid(key).alias("_match"), *filled(other)).where("_match is not null")
    return left.join(right, "_match", "left").select(*sorted(types, key=lambda c: types[c][0]))


def conform(raw: DataFrame, plan_rows: list, definitions: list) -> DataFrame:
    """Rename and cast a raw table to its target by a resolved plan.

    ``plan_rows`` are mapping-plan rows of this raw table and target; ``definitions`` the
    target's ``(position, column_name, column_type)`` rows. A target column that no source
    or several sources fill rejects the run. Columns the plan does not use are dropped.
    """
    by_col = {r["target_column"]: r for r in plan_rows}
    problems = [f"{c}: {r['via']}" for c, r in by_col.items() if r["via"] in ("ambiguous", "none")]
    if problems:
        raise ValueError("mapping does not fill the target: " + ", ".join(sorted(problems)))
    cols = []
    for d in sorted(definitions, key=lambda d: d["position"]):
        src = by_col[d["column_name"]]["source_column"]
        cols.append(cast_text(F.col(f"`{src}`"), d["column_type"]).alias(d["column_name"]))
    return raw.select(*cols)

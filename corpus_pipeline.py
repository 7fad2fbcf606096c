"""From raw documents to a training mix: five stages, each written before the next reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm import contamination, language, mixing, near_copies, repeated_lines
from lendlake.llm.common import column, free, stored
from lendlake.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised; those too far from every known one go."""
    own, names = set_aside(docs, "lang_pred", "score", "rejected")
    judged = language.identify(own, language.learn_from_documents(own), "doc_id", "text")
    return judged.where(~F.col("rejected")).select(*map(column, own.columns)).withColumnsRenamed(names)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share; ``n_chars``, where there is such
    a column, follows the text."""
    own, names = set_aside(docs, "n_lines", "n_dropped")
    kept = repeated_lines.drop(own, "doc_id", "text")
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(*map(column, own.columns)).withColumnsRenamed(names)


def set_aside(docs: DataFrame, *added: str) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with other names for the columns called like those that an operator adds, and how
    to name them back."""
    names = {c: free(docs, f"{c}_of_input") for c in docs.columns if c.lower() in added}
    return docs.withColumnsRenamed(names), {new: old for old, new in names.items()}


def with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """Adds a column, and names it, which tells rows apart whose id is NULL or repeated and sorts by
    id with the NULL ones last."""
    row = free(docs, "_row")
    return docs.withColumn(row, F.struct(
        F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("content"))), row


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-copies: the one with the smallest id. Rows with a
    repeated id or none are documents of their own, so different texts among them all stay."""
    keyed, row = with_row_key(docs)
    grouped = near_copies.group(keyed, row, "text")
    kept = grouped.where(F.col("id") == F.col("component")).select(F.col("id").alias(row)).distinct()
    return keyed.join(kept, row, "left_semi").dropDuplicates([row]).select(*map(column, docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    keyed, row = with_row_key(docs)
    held = contamination.find(keyed, row, "text", read_table(spark, sf_dir, "benchmark"), "item_id", "text")
    return keyed.join(held.select(row).distinct(), row, "left_anti").select(*map(column, docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The sources mixed to their target weights and dealt to shuffled output shards. The shard's
    column gets another name where the documents have one called ``shard``."""
    own, names = set_aside(docs, "shard")
    mixed = mixing.mix(own, "doc_id", "text", "source")
    return mixed.withColumnRenamed("shard", free(docs, "shard")).withColumnsRenamed(names)


STAGES = [
    ("language", keep_known_languages),
    ("shared lines", drop_shared_lines),
    ("near-copies", keep_one_near_copy),
    ("contamination", drop_contaminated),
    ("mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents under ``sf_dir`` after all stages, with their columns and the output shard.
    A failed stage leaves those before it written."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return docs

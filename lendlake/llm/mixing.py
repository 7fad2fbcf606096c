"""Mixing sources to target weights, as exact quotas of blocks dealt to output shards.

A seeded hash deals every source's documents into blocks. Each source repeats all its blocks
as often as its target allows and draws the rest of its quota from them in permuted order.
The drawn blocks then pass down a splitting tree: at every node a random half goes left, so
each half gets of every source what a draw without replacement would give it. Nothing but the
hash is random, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import column, free, stored

BLOCKS = 256
MOST_COPIES = 3
PARTITION_BYTES = 128 << 20


def words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def block(id_col: Column, text: Column, seed: int) -> Column:
    """The text counts too, so that rows without an id do not share one block."""
    return F.pmod(F.xxhash64(F.lit(seed), id_col, text), F.lit(BLOCKS)).cast("int")


def targets(sizes: DataFrame) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from a table with one row per source.

    Sources weigh 1, 2, 3, 1, ... by name, NULL last. None gets more than ``MOST_COPIES``
    times its size; what it leaves is shared by weight among the others. With sources in order
    of size by weight, the share per weight that this ends at is the largest of those left
    after giving all smaller ones their most.
    """
    ranked = sizes.withColumn("weight", (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % 3 + 1)
    most = F.lit(float(MOST_COPIES)) * F.col("source_size")
    order = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.coalesce(F.sum(most).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    return (ranked.withColumn("total", F.sum("source_size").over(everything))
            .withColumn("share", (F.col("total") - before) / left)
            .withColumn("share", F.max("share").over(everything))
            .select("source", "source_size", F.least(most, F.col("share") * F.col("weight")).alias("target")))


def quotas(blocks: DataFrame, seed: int) -> DataFrame:
    """``source``, ``block``, ``source_size``, ``target`` and ``copies`` of every block.

    ``blocks`` has ``source``, ``block`` and ``words``. The part of a target that is no whole
    multiple of the source is filled in permuted order with every block that still fits, and
    then with the smallest one left if that ends closer to the target.
    """
    wanted = targets(blocks.groupBy("source").agg(F.sum("words").alias("source_size")))
    size, target = F.col("source_size"), F.col("target")
    whole = F.when(size > 0, F.floor(target / size)).otherwise(1).cast("int")
    drawn = F.aggregate(
        "order", F.struct((target - whole * size).alias("left"), F.array().cast("array<int>").alias("taken")),
        lambda s, b: F.when((b["words"] <= s["left"]) & (b["words"] > 0), F.struct((s["left"] - b["words"]).alias("left"), F.array_append(s["taken"], b["block"]).alias("taken"))).otherwise(s))
    unused = F.filter("order", lambda b: (b["words"] > 0) & ~F.array_contains("drawn.taken", b["block"]))
    smallest = F.array_min(F.transform(unused, lambda b: F.struct(b["words"], b["block"])))
    taken = F.when(smallest["words"] < 2 * F.col("drawn.left"), F.array_append("drawn.taken", smallest["block"])).otherwise(F.col("drawn.taken"))
    listed = blocks.groupBy("source").agg(F.sort_array(F.collect_list(F.struct(F.xxhash64(F.lit(seed), "source", "block").alias("at"), "block", "words"))).alias("order"))
    listed = listed.withColumnRenamed("source", "_source").join(wanted, F.col("_source").eqNullSafe(F.col("source")))
    return (listed.select("source", "source_size", "target", whole.alias("whole"), drawn.alias("drawn"), "order")
            .withColumn("taken", taken)
            .select("source", "source_size", "target", "whole", "taken", F.explode("order").alias("b"))
            .select("source", F.col("b.block").alias("block"), "source_size", "target", (F.col("whole") + F.array_contains("taken", F.col("b.block")).cast("int")).alias("copies")))


def deal(quota: DataFrame, levels: int, seed: int) -> DataFrame:
    """Adds ``shards``: for each copy of a block, one of the ``2 ** levels`` output shards."""
    tickets = quota.where("copies > 0").select("source", "block", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"), F.lit(0).alias("shard"))
    for level in range(levels):
        node = Window.partitionBy("shard")
        lot = F.row_number().over(node.orderBy(F.xxhash64(F.lit(seed + level), "source", "block", "copy"), "source", "block", "copy"))
        tickets = tickets.withColumn("shard", F.col("shard") * 2 + (lot * 2 > F.count("*").over(node)).cast("int"))
    dealt = tickets.groupBy("source", "block").agg(F.sort_array(F.collect_list("shard")).alias("shards")).withColumnsRenamed({"source": "_source", "block": "_block"})
    return (quota.join(dealt, F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block")), "left")
            .drop("_source", "_block").withColumn("shards", F.coalesce("shards", F.array().cast("array<int>"))))


def plan(docs: DataFrame, id_col: str, text: str, source: str, *, levels: int = 4, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Every document's ``id``, ``source``, ``size`` in words, ``bytes``, hashed ``content`` and
    ``block``, and the blocks' quotas and shards. A NULL text has size 0; sources of size 0 are taken once."""
    sized = stored(docs.select(F.col(id_col).alias("id"), F.col(source).alias("source"), words(F.col(text)).alias("size"),
                               F.octet_length(text).cast("long").alias("bytes"), F.xxhash64(text).alias("content"), block(F.col(id_col), F.col(text), seed).alias("block")), "sizes")
    blocks = sized.groupBy("source", "block").agg(F.sum("size").alias("words"))
    return sized, stored(deal(quotas(blocks, seed), levels, seed), "quotas")


def mix(docs: DataFrame, id_col: str, text: str, source: str, *, levels: int = 4, seed: int = 7,
        partition_bytes: int = PARTITION_BYTES) -> DataFrame:
    """The mixed corpus: each document as often as its block is drawn, with its output
    ``shard``, and shuffled inside it.

    A shard is dealt at random to as many partitions as keep each near ``partition_bytes``, so
    tasks stay as small for a large corpus as for a small one. No partition mixes shards.
    """
    return draw(docs, id_col, text, source, *plan(docs, id_col, text, source, levels=levels, seed=seed), levels=levels, seed=seed, partition_bytes=partition_bytes)


def draw(docs: DataFrame, id_col: str, text: str, source: str, sized: DataFrame, quota: DataFrame, *, levels: int = 4, seed: int = 7,
         partition_bytes: int = PARTITION_BYTES) -> DataFrame:
    """The documents drawn and shuffled as ``plan`` has settled with the same ``levels`` and ``seed``."""
    total = sized.agg(F.sum("bytes")).first()[0] or 0
    parts = max(1, -(-total // (partition_bytes << levels)))
    of, at, own, shards, copy = (free(docs, c) for c in ("_source", "_block", "_own", "_shards", "_copy"))
    quota = quota.select(F.col("source").alias(of), F.col("block").alias(at), F.col("shards").alias(shards))
    kept = [column(c) for c in docs.columns if c.lower() != "shard"]
    drawn = docs.withColumn(own, block(F.col(id_col), F.col(text), seed)).join(quota, F.col(source).eqNullSafe(F.col(of)) & (F.col(own) == F.col(at)))
    drawn = drawn.select(*kept, F.posexplode(shards).alias(copy, "shard"))
    part = F.col("shard") * parts + F.pmod(F.xxhash64(F.lit(seed + 1), id_col, text, copy), F.lit(parts))
    return drawn.repartitionById(parts << levels, part.cast("int")).sortWithinPartitions(F.xxhash64(F.lit(seed), id_col, text, copy)).drop(copy)


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix of all sources holds of each document, counted in the mixed corpus."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "source")
    return words_taken(docs, *plan(docs, "doc_id", "text", "source"))


def words_taken(docs: DataFrame, sized: DataFrame, quota: DataFrame) -> DataFrame:
    """Draws and writes the mix of ``docs``, then sums its words by document. Rows that agree in
    id, source and text share their sum evenly."""
    same = ["doc_id", "source", "content"]
    mixed = stored(draw(docs, "doc_id", "text", "source", sized, quota), "mixed")
    held = (mixed.select("doc_id", "source", F.xxhash64("text").alias("content"), words(F.col("text")).alias("size"))
            .groupBy(*same).agg(F.sum("size").alias("words"), F.count("*").alias("rows")).withColumnsRenamed({c: f"_{c}" for c in same}))
    quota = quota.withColumnsRenamed({"source": "_source", "block": "_block"})
    every = (sized.join(quota, F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block"))).drop("_source", "_block")
             .join(held, F.col("id").eqNullSafe(F.col("_doc_id")) & F.col("source").eqNullSafe(F.col("_source")) & (F.col("content") == F.col("_content")), "left"))
    taken = F.coalesce((F.col("words") * F.col("copies") / F.col("rows")).cast("long"), F.lit(0).cast("long"))
    return every.select(F.col("id").alias("doc_id"), "size", "source_size", "target", taken.alias("taken"), "shards")

"""Exact nearest neighbours among 64-bit codes by incremental multi-index hashing.

Codes are indexed by each of their segments. Searching all segments within radius r finds
every code less than ``segments * (r + 1)`` bits away, since a code that misses in each
segment differs by r + 1 bits in each. So the radius grows only until the k-th distance found
lies below that line; queries that are done leave the search. A few queries are measured against
all codes first, to choose the segment length that makes the search cheapest.

Equal codes are one entry with its smallest ids. That is exact, because neighbours at the same
distance are ordered by id: no more than the first k + 1 ids of a code can ever be wanted.

The index and the results so far are small as files but many times larger in memory, so joins
shuffle them: sending one whole to every task would need more memory the more codes there are.
"""

from __future__ import annotations

from itertools import combinations
from math import prod

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import stored

BITS = 64
SAMPLE = 32  # queries measured against all codes to choose the segment length
CHUNK = 4096  # codes in one row of the index


def sign_code(vector: Column) -> Column:
    """64 sign bits of a vector; components 64 apart are summed into one bit. NULL without a vector."""
    sums = F.transform(F.sequence(F.lit(0), F.lit(BITS - 1)), lambda b: F.aggregate(
        F.filter(vector, lambda x, i: i % BITS == b), F.lit(0.0), lambda s, x: s + F.coalesce(x.cast("double"), F.lit(0.0))))
    if_set = lambda s, i: F.when(s > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long"))
    return F.when(F.size(vector) > 0, F.aggregate(F.transform(sums, if_set), F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b)))


def search_cost(count: int, segments: int, distance: int) -> float:
    """Buckets looked up plus codes compared, by the time a search of ``count`` evenly spread codes
    has proven a k-th neighbour at ``distance``."""
    length, radius = BITS / segments, distance // segments
    probes = sum(prod((length - i) / (i + 1) for i in range(r)) for r in range(min(radius, int(length)) + 1))
    return segments * probes * (1 + count / 2 ** length)


def choose_segments(count: int, distances: list[int]) -> list[tuple[int, int]]:
    """Start and length of each segment, as many as make searches that end at these distances cheapest."""
    n = min(range(4, 17), key=lambda n: (sum(search_cost(count, n, d) for d in distances), n))
    edges = [round(i * BITS / n) for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def sampled_distances(codes: DataFrame, queries: DataFrame, need: int) -> list[int]:
    """How far off the ``need``-th nearest code is for ``SAMPLE`` of the queries: a histogram of
    distances for each, from one pass over the codes."""
    few = [r["code"] for r in queries.orderBy(F.xxhash64("code"), "code").limit(SAMPLE).collect()]
    if not few:
        return []
    far = codes.select(F.posexplode(F.transform(F.lit(few).cast("array<long>"), lambda q: F.bit_count(q.bitwiseXOR(F.col("code"))))).alias("query", "distance"))
    met = F.sum("count").over(Window.partitionBy("query").orderBy("distance"))
    reached = far.groupBy("query", "distance").count().withColumn("met", met).where(F.col("met") >= need)
    return [r["distance"] for r in reached.groupBy("query").agg(F.min("distance").alias("distance")).collect()]


def _cut(code: Column, segments: list[tuple[int, int]]) -> Column:
    return F.array(*(F.struct(F.lit(i).alias("segment"), F.shiftrightunsigned(code, start).bitwiseAND(F.lit((1 << length) - 1)).alias("value"))
                     for i, (start, length) in enumerate(segments)))


def index(codes: DataFrame, segments: list[tuple[int, int]]) -> DataFrame:
    """``segment``, ``value`` and ``entries``; a large bucket takes several rows."""
    cells = codes.select(F.struct("first", "code").alias("entry"), F.explode(_cut(F.col("code"), segments)).alias("s")).select("entry", "s.*")
    chunks = cells.groupBy("segment", "value").agg(F.ceil(F.count("*") / CHUNK).alias("chunks"))
    return (cells.join(chunks.hint("merge"), ["segment", "value"]).withColumn("chunk", F.pmod(F.xxhash64("entry.code"), F.col("chunks")))
            .groupBy("segment", "value", "chunk").agg(F.collect_list("entry").alias("entries")).drop("chunk"))


def nearest(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest ``rows`` of every query, both with ``id`` and ``code``.

    Returns ``query``, ``neighbour``, ``distance`` and ``rank``, ties in order of id; a row is
    no neighbour of itself. Rows with a NULL id or code take no part. With fewer than k other
    rows, all come back.
    """
    known = rows.where("id is not null and code is not null").select("id", "code").distinct()
    place = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    members = stored(known.withColumn("place", place).where(F.col("place") <= k + 1), "code-members")
    codes = stored(members.groupBy("code").agg(F.min("id").alias("first")), "codes")
    count = codes.count()
    wanted = queries.where("id is not null and code is not null").select("id", "code").distinct()
    need = min(k + 1, count)
    if not count:
        return wanted.select(F.col("id").alias("query"), F.col("id").alias("neighbour"), F.lit(0).alias("distance"), F.lit(0).alias("rank")).limit(0)
    segments = choose_segments(count, sampled_distances(codes, wanted.select("code").distinct(), need))
    buckets = stored(index(codes, segments), "code-index")
    id_type = codes.schema["first"].dataType.simpleString()
    kind = f"array<struct<distance: int, first: {id_type}, code: long>>"
    active = stored(wanted.select("code").distinct().select("code", F.array().cast(kind).alias("best")), "search")
    done = active.limit(0)
    for radius in range(max(length for _, length in segments) + 1):
        masks = F.create_map(*(x for length in {n for _, n in segments} for x in (
            F.lit(length), F.lit([sum(1 << b for b in bits) for bits in combinations(range(length), radius)]).cast("array<long>"))))
        lengths = F.array(*(F.lit(length) for _, length in segments))
        probes = active.select("code", F.coalesce(F.when(F.size("best") >= need, F.element_at("best", need)["distance"]), F.lit(BITS)).alias("bound"), F.explode(_cut(F.col("code"), segments)).alias("s"))
        probes = probes.select("code", "bound", "s.segment", "s.value", F.explode(masks[F.get(lengths, F.col("s.segment"))]).alias("flip"))
        probes = probes.select(F.col("code").alias("query"), "bound", "segment", F.col("value").bitwiseXOR(F.col("flip")).alias("value"))
        measured = F.transform("entries", lambda e: F.struct(F.bit_count(e["code"].bitwiseXOR(F.col("query"))).cast("int").alias("distance"), e["first"].alias("first"), e["code"].alias("code")))
        near = F.slice(F.array_sort(F.filter(measured, lambda e: e["distance"] <= F.col("bound"))), 1, need)
        found = probes.join(buckets.hint("merge"), ["segment", "value"]).select("query", near.alias("near")).where(F.size("near") > 0).groupBy("query").agg(F.flatten(F.collect_list("near")).alias("near"))
        merged = F.slice(F.array_sort(F.array_distinct(F.concat("best", F.coalesce("near", F.array().cast(kind))))), 1, need)
        searched = stored(active.join(found.hint("merge"), F.col("code") == F.col("query"), "left").select("code", merged.alias("best")), "search")
        proven = (F.size("best") >= need) & (F.element_at("best", -1)["distance"] < len(segments) * (radius + 1))
        proven = F.coalesce(proven, F.lit(False))
        done, active = done.union(searched.where(proven)), searched.where(~proven)
        if active.isEmpty():
            break
    done = done.union(active)
    pairs = (wanted.withColumnRenamed("id", "query").join(done.hint("merge"), "code").select("query", F.explode("best").alias("e")).select("query", "e.distance", "e.code")
             .join(members.select("code", F.col("id").alias("neighbour")).hint("merge"), "code").where("neighbour <> query"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy("distance", "neighbour"))
    return pairs.select("query", "neighbour", "distance", rank.alias("rank")).where(F.col("rank") <= k)


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors, by sign bits, of every fiftieth one."""
    rows = read_table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), sign_code(F.col("embedding")).alias("code"))
    rows = stored(rows, "sign-codes")
    return nearest(rows, rows.where("id % 50 = 0"), 10)

"""Lines that many documents share, dropped through per-document bitmaps.

Only hashes of lines travel. They are range-partitioned and sorted by document and position, so
that first occurrences can be told as the lines stream by. What comes back to each document is
a bitmap of its lines, by which its text is put together again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import column, free, stored

BLANKS = " \t\n\v\f\r"
FREQUENT = 10_000  # a line is frequent if it makes up more than one in so many


def fold_ascii(text: Column) -> Column:
    """A-Z in lower case and no other letter, in a form that is only good for comparing.

    ``lower`` alone would also fold É. Read as Latin-1, each byte of a non-ASCII letter is a
    character of its own; lower-casing may change the first one, but the number of bytes that
    follow still tells which it was, so different texts stay different.
    """
    return F.lower(F.decode(F.encode(text, "UTF-8"), "ISO-8859-1"))


def occurrences(docs: DataFrame, id_col: str, text: str) -> DataFrame:
    """Every line that is not blank: its 128-bit hash ``a``, ``b``, its document (``id`` and
    ``content``, a hash of the text, as ids may repeat), ``pos``, and whether it is the ``first``
    of its kind there.

    Lines are dealt to tasks in ranges of hash and document and streamed in that order, by
    position. So a line that a third of all documents hold takes as many tasks as it needs.
    """
    content = F.coalesce(text, F.lit(""))
    stripped = lambda line: F.btrim(line, F.lit(BLANKS))
    key = lambda line: F.when(stripped(line) != "", F.struct(F.xxhash64(stripped(line)).alias("a"), F.xxhash64(F.lit(1), stripped(line)).alias("b")))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(content).alias("content"), F.posexplode(F.transform(F.split(fold_ascii(content), "\n"), key)).alias("pos", "key"))
    lines = rows.where("key is not null").select("key.a", "key.b", "id", "content", "pos")
    # Equal rows are documents of their own, so each has a first line.
    first = F.rank().over(Window.partitionBy("a", "b", "id", "content").orderBy("pos")) == 1
    return lines.repartitionByRange("a", "b", "id", "content").select("*", first.alias("first"))


def bitmaps(docs: DataFrame, id_col: str, text: str, *, documents: int = 10, keep_first: bool = False) -> DataFrame:
    """``id``, ``content`` (hash of the text) and ``dropped``: for every document with shared
    lines, a bitmap of them as 64-bit words by word number; words without any are left out.

    A line is shared if ``documents`` rows or more hold it, blank ends and the case of A-Z
    aside; blank lines never are. All its occurrences go, or all but the first by document
    and position with ``keep_first``.
    """
    lines = stored(occurrences(docs, id_col, text), "lines")
    place = F.struct("id", "content", "pos")
    counted = [F.count_if("first").alias("documents"), F.count("*").alias("lines"), *([F.min(place).alias("kept")] if keep_first else [])]
    shared = stored(lines.groupBy("a", "b").agg(*counted).where(F.col("documents") >= documents), "shared-lines")
    # Fewer than FREQUENT lines can be frequent; they are looked up where their occurrences are.
    # No other line has enough occurrences to fill the task that it is joined in.
    frequent = F.col("lines") * FREQUENT > lines.count()
    common, rare = (shared.where(c).drop("documents", "lines") for c in (frequent, ~frequent))
    common = F.broadcast(common)
    cells = lines.join(common, ["a", "b"]).unionByName(lines.join(common, ["a", "b"], "left_anti").join(rare, ["a", "b"]))
    if keep_first:
        cells = cells.where(~place.eqNullSafe(F.col("kept")))
    word = F.expr("pos div 64").cast("int")
    # One exchange serves both groupings.
    return (cells.repartition("id", "content").groupBy("id", "content", word.alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, pos % 64)")).alias("bits"))
            .groupBy("id", "content").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped")))


def drop(docs: DataFrame, id_col: str, text: str, **options) -> DataFrame:
    """``docs`` with shared lines taken out of ``text``, plus ``n_lines`` (before) and
    ``n_dropped``, which replace columns of these names.

    A NULL or empty text is one empty line and stays as an empty text. Rows that repeat an id
    are documents of their own.
    """
    of, hashed, dropped, own = (free(docs, c) for c in ("_id", "_content", "_dropped", "_own"))
    marks = bitmaps(docs, id_col, text, **options).withColumnsRenamed({"id": of, "content": hashed, "dropped": dropped})
    content = F.coalesce(text, F.lit(""))
    kept_columns = [c for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")]
    base = docs.select(*map(column, kept_columns), F.xxhash64(content).alias(own))
    joined = base.join(marks, F.col(id_col).eqNullSafe(F.col(of)) & (F.col(own) == F.col(hashed)), "left")
    bit = lambda i: F.coalesce(F.try_element_at(dropped, F.floor(i / 64).cast("int")), F.lit(0).cast("long")).bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), i % 64))
    kept = F.when(F.col(dropped).isNull(), content).otherwise(F.array_join(F.filter(F.split(content, "\n"), lambda line, i: bit(i) == 0), "\n"))
    n_dropped = F.coalesce(F.aggregate(F.map_values(dropped), F.lit(0).cast("long"), lambda n, bits: n + F.bit_count(bits)), F.lit(0).cast("long"))
    n_lines = (F.length(content) - F.length(F.replace(content, F.lit("\n"), F.lit(""))) + 1).cast("long")
    return joined.select(*(kept.alias(text) if c == text else column(c) for c in kept_columns), n_lines.alias("n_lines"), n_dropped.alias("n_dropped"))


def documents_without_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document loses because ten documents or more share them, and a
    digest of what stays."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return drop(docs, "doc_id", "text").select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))

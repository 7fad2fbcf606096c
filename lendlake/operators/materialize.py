"""Models kept as named tables and views of the session's catalog.

A :class:`Table` is an ordinary Parquet table that later jobs and sessions find by name. One
whose rows are replaced by key is partitioned by a hash of the key: a merge reads the
partitions that hold a key of its batch, writes their new rows beside them and puts these in
place of just those partitions, so all others keep their files.

Parquet tables have no transactions: one job at a time may write to a table, and readers
should start after it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir
from . import keys as key_ops

BUCKET = "_bucket"
KEY, BUCKETS = "lendlake.key", "lendlake.buckets"


def quoted(name: str) -> str:
    """``database.table`` as SQL names; only the first dot separates."""
    return ".".join(f"`{part}`" for part in name.split(".", 1))


def staged(df: DataFrame, name: str, by: str | None = None) -> DataFrame:
    """``df`` written to a new folder under the shared work folder and read back: computed once,
    and free of the tables it was read from. Filters on the column ``by`` read only their rows."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path, partitionBy=by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def given_partitions_only(spark: SparkSession) -> Iterator[None]:
    """Overwriting replaces only the partitions that the written rows lie in."""
    setting = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


class Table:
    """A named Parquet table, ``database.table``."""

    def __init__(self, spark: SparkSession, name: str, key: str | None = None, buckets: int = 16):
        """``key`` and ``buckets`` say how the first write lays the table out; later writers read
        that from the table's properties. Choose ``buckets`` so that one holds a few gigabytes."""
        self.spark = spark
        self.name = quoted(name)
        self.key = key
        self.buckets = buckets

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name).drop(BUCKET)

    def _properties(self) -> dict[str, str]:
        return {r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()}

    def property(self, name: str) -> str | None:
        """A note kept with the table; building the table anew drops it."""
        return self._properties().get(name)

    def set_property(self, name: str, value: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} SET TBLPROPERTIES ('{name}' = '{value}')")

    def _layout(self) -> tuple[str | None, int]:
        found = self._properties()
        return found.get(KEY), int(found.get(BUCKETS, 1))

    def overwrite(self, df: DataFrame) -> "Table":
        """Build the table anew from ``df``, which must not read the table itself."""
        if self.key is None:
            df.write.mode("overwrite").format("parquet").saveAsTable(self.name)
            return self
        # Rebalancing gathers a bucket's rows into few files and still splits a large bucket.
        dealt = df.withColumn(BUCKET, _bucket(self.key, self.buckets)).hint("rebalance", BUCKET)
        dealt.write.mode("overwrite").format("parquet").partitionBy(BUCKET).saveAsTable(self.name)
        self.spark.sql(f"ALTER TABLE {self.name} SET TBLPROPERTIES ('{KEY}' = '{self.key}', '{BUCKETS}' = '{self.buckets}')")
        return self

    def _insert(self, df: DataFrame, overwrite: bool = False) -> None:
        columns = self.spark.table(self.name).columns
        df.select(*(F.col(f"`{c}`") for c in columns)).write.insertInto(self.name, overwrite=overwrite)
        # Rows of a stream are written by a session of its own, which does not tell others of new files.
        self.spark.catalog.refreshTable(self.name)

    def append(self, df: DataFrame) -> "Table":
        """Add the rows of ``df``; the first write creates the table."""
        if not self.exists():
            return self.overwrite(df)
        key, buckets = self._layout()
        self._insert(df if key is None else df.withColumn(BUCKET, _bucket(key, buckets)).hint("rebalance", BUCKET))
        return self

    def merge(self, batch: DataFrame, change: Callable[[DataFrame], DataFrame], keeps_keys: bool = False) -> "Table":
        """Write what ``change`` makes of the table's rows, given those of all buckets that hold
        a key of ``batch``. ``change`` must leave rows of other keys as they are. An empty batch
        changes nothing. With ``keeps_keys``, ``change`` leaves rows of every key of ``batch``, so no
        bucket gets empty and the new rows are written once, without a copy in a staging folder."""
        key, buckets = self._layout()
        if key is None:
            self._insert(staged(change(self.read()), "merged-rows"), overwrite=True)
            return self
        touched = {r[0] for r in batch.select(_bucket(key, buckets)).distinct().collect()}
        if not touched:
            return self
        held = self.spark.table(self.name).where(F.col(BUCKET).isin(*touched)).drop(BUCKET)
        merged = change(held).withColumn(BUCKET, _bucket(key, buckets)).hint("rebalance", BUCKET)
        if not keeps_keys:
            merged = staged(merged, "merged-buckets")
        with given_partitions_only(merged.sparkSession):
            self._insert(merged, overwrite=True)
        if not keeps_keys:
            for bucket in touched - {r[0] for r in merged.select(BUCKET).distinct().collect()}:
                self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS PARTITION ({BUCKET} = {bucket})")
        return self

    def replace(self, batch: DataFrame, keys: list[str] | str) -> "Table":
        """Remove rows whose key the batch has, then insert every batch row. A keyed table's own
        key has to be one of ``keys``."""
        batch = staged(batch, "batch")
        if not self.exists():
            return self.overwrite(batch)
        key = self._layout()[0]
        if key is not None and key not in ([keys] if isinstance(keys, str) else keys):
            raise ValueError(f"{self.name} is kept by {key}, which is not among the keys {keys}")
        return self.merge(batch, lambda current: key_ops.replace_by_key(current, batch, keys), keeps_keys=True)


def _bucket(key: str, buckets: int) -> Column:
    """A row's bucket. Keys are hashed as text, so that an int finds an equal bigint."""
    return F.pmod(F.xxhash64(F.col(f"`{key}`").cast("string")), F.lit(buckets)).cast("int")


def publish_view(spark: SparkSession, name: str, query: str) -> None:
    """Publish a model stated in SQL as a view that outlasts the session and reads the current
    rows of its tables each time."""
    spark.sql(f"CREATE OR REPLACE VIEW {quoted(name)} AS {query}")

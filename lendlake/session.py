"""Session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. Adaptive execution re-plans joins from measured sizes
# (broadcasting a side only once its real size is known to be small), coalesces small
# shuffle partitions and splits skewed ones, which the hot remittance loan needs.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


# Starting points for a large cluster (about 100 TB of landed files). Adaptive execution
# starts from many shuffle partitions and coalesces them to the advisory size, so
# partitions stay near 256 MB whatever a job's volume; scans split files the same way.
# Skewed join partitions (the pooled remittance loan) are split once they exceed 5x the
# median and 512 MB. Broadcasts happen only for sides measured under 64 MB at run time.
CLUSTER_CONF = {
    **RECOMMENDED_CONF,
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def apply_conf(spark: SparkSession, conf: dict[str, str] = CLUSTER_CONF) -> SparkSession:
    """Set runtime SQL settings on an existing session (static ones are left alone)."""
    for k, v in conf.items():
        if spark.conf.isModifiable(k):
            spark.conf.set(k, v)
    return spark


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with the recommended settings, for local runs and tests."""
    builder = SparkSession.builder.master(master).appName("lendlake")
    settings = dict(RECOMMENDED_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings["spark.ui.enabled"] = "false"
    settings.update(conf)
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def session_time_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone", "UTC") or "UTC"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write staged tables, load logs and stream checkpoints under it, so they survive the
    loss of an executor. Only a local session without the setting gets a fresh temporary
    folder, which is then recorded in the session.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="lendlake-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared work folder for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def database(spark: SparkSession, name: str) -> str:
    """The database ``name``, made where the catalog lacks it. A new one keeps its tables under
    the shared work folder."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{fresh_dir(spark, name)}'")
    return name


def fresh_database(spark: SparkSession, name: str) -> str:
    """A new database for one run of a job."""
    return database(spark, f"{name}_{uuid.uuid4().hex[:12]}")
